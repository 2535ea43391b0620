"""Training text from chat logs: final messages out of events, then one template.

A chat service logs what happened, not how the conversation reads in the end.
The log is partitioned, sorted by sequence number and folded into final
messages.  Events only ever change their own message, so a conversation may be
spread over many tasks by message, and one conversation with most of a log's
events slows nothing down.

Each message becomes ``<s>role`` + newline + text + ``</s>``.  A control string
inside a text gets a backslash after its first character, and so does one that
has backslashes there already.  Taking one away restores the text exactly.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: What follows the first character of a control string: of <s>, </s>, [INST] and [/INST].
_REST = "(/?s>|/?INST\\])"
TURN = "(?s)^<s>([^\\n]*)\\n(.*)</s>$"


def escape(text: Column) -> Column:
    return F.regexp_replace(text, "([<\\[])(\\\\*)" + _REST, "$1\\\\$2$3")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, "([<\\[])\\\\(\\\\*)" + _REST, "$1$2$3")


def fold_events(events: DataFrame) -> DataFrame:
    """(conv_id, message, role, text): the final state of every message.

    `events` has conv_id, message (its place in the conversation), seq, kind,
    role and text.  By kind, an event's text

    * `message`, `edit`: is the message's text from now on,
    * `delta`: is added at the end,
    * `regenerate`: starts the text anew, usually empty, for deltas to follow.

    A null text is empty.  The role is the last one given, or empty.  Events with
    equal seq apply in the order of kind and text.  An unknown kind is an error.
    """

    def fold(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, role, parts = None, "", []
        for batch in batches:
            done = []
            for conversation, message, kind, by, text in zip(*(batch[c].to_pylist() for c in ("conv_id", "message", "kind", "role", "text"))):
                if key != (conversation, message):
                    if key is not None:
                        done.append((*key, role, "".join(parts)))
                    key, role, parts = (conversation, message), "", []
                if kind not in ("message", "edit", "delta", "regenerate"):
                    raise ValueError(f"unknown kind of event: {kind}")
                if kind != "delta":
                    parts = []
                parts.append(text or "")
                role = role if by is None else by
            yield _messages(done)
        if key is not None:
            yield _messages([(*key, role, "".join(parts))])

    log = events.select(F.col("conv_id").cast("long").alias("conv_id"), F.col("message").cast("long").alias("message"), "seq", "kind", "role", "text")
    ordered = log.repartition("conv_id", "message").sortWithinPartitions("conv_id", "message", "seq", "kind", "text")
    return ordered.mapInArrow(fold, "conv_id long, message long, role string, text string")


def _messages(rows: list[tuple]) -> pa.RecordBatch:
    columns = zip(*rows) if rows else [[]] * 4
    kinds = (pa.int64(), pa.int64(), pa.string(), pa.string())
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], ["conv_id", "message", "role", "text"])


def render(messages: DataFrame) -> DataFrame:
    """(conv_id, message, text, loss_start, loss_end): the template's text of each message.

    A conversation's training text is that of its messages in order, with
    nothing between.  The loss covers the code points from loss_start up to
    loss_end: the whole text of an assistant's message, and nothing (0, 0) of others.
    Roles are written as in URLs, so any string can be one.
    """
    head = F.concat(F.lit("<s>"), F.url_encode("role"), F.lit("\n"))
    body = escape(F.col("text"))
    own = F.col("role") == "assistant"
    return messages.select(
        "conv_id", "message", F.concat(head, body, F.lit("</s>")).alias("text"),
        F.when(own, F.length(head)).otherwise(0).alias("loss_start"), F.when(own, F.length(head) + F.length(body)).otherwise(0).alias("loss_end"),
    )


def read_rendered(rendered: DataFrame) -> DataFrame:
    """`rendered` with the role, text (`said`) and text under the loss (`learned`) that it was made of."""
    role = F.url_decode(F.regexp_extract("text", TURN, 1))
    learned = F.substring(F.col("text"), F.col("loss_start") + 1, F.col("loss_end") - F.col("loss_start"))
    return rendered.withColumns({"role": role, "said": unescape(F.regexp_extract("text", TURN, 2)), "learned": unescape(learned)})


def digest(rendered: DataFrame) -> DataFrame:
    """One row per conversation: counts and checksums of what its text says.

    n_turns; turns_sha256 over role, line end, text, line end of each turn;
    loss_chars and loss_sha256 of the unescaped text under the loss; and
    formatted_chars of the text as it is.  Turns are read in order and hashed one by
    one, so a conversation may be longer than a task's memory.
    """

    columns = pa.schema([
        ("conv_id", pa.int64()), ("n_turns", pa.int64()), ("turns_sha256", pa.string()),
        ("loss_chars", pa.int64()), ("loss_sha256", pa.string()), ("formatted_chars", pa.int64()),
    ])

    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current = None

        def row() -> dict:
            return dict(zip(columns.names, (current, n, turns.hexdigest(), learned_chars, loss.hexdigest(), chars)))

        n = learned_chars = chars = 0
        turns, loss = hashlib.sha256(), hashlib.sha256()
        for batch in batches:
            rows = []
            for conversation, role, said, learned, length in zip(*(batch[c].to_pylist() for c in ("conv_id", "role", "said", "learned", "length"))):
                if n and conversation != current:
                    rows.append(row())
                    n = learned_chars = chars = 0
                    turns, loss = hashlib.sha256(), hashlib.sha256()
                current = conversation
                turns.update(f"{role}\n{said}\n".encode())
                loss.update(learned.encode())
                n, learned_chars, chars = n + 1, learned_chars + len(learned), chars + length
            if rows:
                yield pa.RecordBatch.from_pylist(rows, columns)
        if n:
            yield pa.RecordBatch.from_pylist([row()], columns)

    read = read_rendered(rendered).select("conv_id", "message", "role", "said", "learned", F.length("text").alias("length"))
    ordered = read.repartition("conv_id").sortWithinPartitions("conv_id", "message")
    return ordered.mapInArrow(summed, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long")
