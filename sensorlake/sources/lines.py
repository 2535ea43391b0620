"""Typed records from delivered JSON lines.

Each delivered line is meant to be one JSON object with its feed's fields.
Real deliveries drift: keys change case, numbers arrive as strings, lines are
truncated.  ``parse_lines`` turns every line into one row of the declared
fields of all three feeds (only its own feed's fields filled), flags lines
that are not one JSON object, and keeps the raw line beside the flag so bad
lines can be traced.  ``quarantine_reason`` says why a line cannot be used.

All of it is built-in JSON, map and higher-order functions, so parsing runs
inside whole-stage code generation with no Python in the loop.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sensorlake import schemas
from sensorlake.functions.json import (
    folded_fields,
    folded_value,
    lowered_keys,
    nested_object,
    parse_object,
    text_fields,
    text_values,
    typed_value,
    wrapped_objects,
)

# Every declared field over the three feeds, in output order, with its type
# and the feeds that carry it.
PARSED_FIELDS: list[tuple[str, object, tuple[str, ...]]] = []
for _feed, (_table, _schema, _join) in schemas.FEEDS.items():
    for _f in _schema.fields:
        for i, (n, t, feeds) in enumerate(PARSED_FIELDS):
            if n == _f.name:
                PARSED_FIELDS[i] = (n, t, feeds + (_feed,))
                break
        else:
            PARSED_FIELDS.append((_f.name, _f.dataType, (_feed,)))

PARSED_COLUMNS = ["path", "line_no", "feed", "malformed"] + [n for n, _, _ in PARSED_FIELDS]


def is_blank(body: Column) -> Column:
    return F.coalesce(body.rlike(r"^\s*$"), F.lit(True))


def derive_once(df: DataFrame, **columns: Column) -> DataFrame:
    """Add columns that are computed exactly once per row.

    The columns come out of a one-element ``inline`` generator.  The
    optimizer neither pushes a filter on them below the generator nor merges
    projections through it, so an expensive parse is never copied into
    every predicate and expression that uses its result.
    """
    struct = F.struct(*[c.alias(n) for n, c in columns.items()])
    return df.select("*", F.inline(F.array(struct)))


def with_object(lines: DataFrame) -> DataFrame:
    """Add `obj`, the line's top-level entries, null unless one JSON object, and
    `_is_text`, which of its values are JSON strings."""
    body = F.col("body")
    staged = derive_once(lines, _wrapped=wrapped_objects(body), _nested=nested_object(body))
    staged = derive_once(staged, obj=parse_object(body, F.col("_wrapped"), F.col("_nested")), _is_text=text_values(F.col("_wrapped")))
    return staged.drop("_wrapped", "_nested")


def _typed(name: str, data_type) -> Column:
    """A declared field's value; a text field takes JSON strings only."""
    raw = folded_value(F.col("_fields"), name)
    if data_type.simpleString() == "string":
        return F.when(F.array_contains("_texts", name.lower()), raw)
    return typed_value(raw, data_type)


def _field(feed: Column, obj: Column, name: str, data_type, feeds) -> Column:
    return F.when(feed.isin(*feeds), _typed(name, data_type)).cast(data_type).alias(name)


def parse_lines(lines: DataFrame, keep_body: bool = True) -> DataFrame:
    """One row per delivered line: path, line_no, feed, malformed, the
    declared fields of all feeds (only the line's own feed filled) and,
    with `keep_body`, the raw line.

    Keys are folded to lower case once per line into a map of the
    unambiguous ones; each field is then one map lookup.  Lines that
    `with_keys` has been applied to are not parsed again."""
    staged = lines if "_fields" in lines.columns else with_keys(lines)
    feed, obj = F.col("feed"), F.col("obj")
    cols = [
        F.col("path"),
        F.col("line_no"),
        feed,
        obj.isNull().alias("malformed"),
    ]
    cols += [_field(feed, obj, n, t, fs) for n, t, fs in PARSED_FIELDS]
    extra = [
        c for c in lines.columns if c not in ("path", "line_no", "feed", "body", "obj", "_is_text", "_keys", "_fields", "_texts")
    ]
    if keep_body:
        cols.append(F.col("body"))
    cols += [F.col(c) for c in extra]
    return staged.select(*cols)


def parsed_feed(lines: DataFrame, feed: str, keep: tuple[str, ...] = ()) -> DataFrame:
    """Usable records of one feed, in the feed's declared schema, with the
    line's path, line number and arrival (and any `keep` columns) kept."""
    _, schema, _ = schemas.FEEDS[feed]
    parsed = parse_lines(lines.where(F.col("feed") == feed), keep_body=False)
    extra = [c for c in ("received_at", *keep) if c in parsed.columns]
    return parsed.where(~F.col("malformed")).select(
        *[F.col(f.name) for f in schema.fields], "path", "line_no", *extra
    )


def with_keys(lines: DataFrame) -> DataFrame:
    """Add `obj`, its lower-cased keys (`_keys`) and the map of keys that
    fold uniquely (`_fields`), and the keys of strings (`_texts`), once per line."""
    staged = derive_once(with_object(lines), _keys=lowered_keys(F.col("obj")))
    return derive_once(staged, _fields=folded_fields(F.col("obj"), F.col("_keys")), _texts=text_fields(F.col("_is_text"), F.col("_keys")))


def _feed_reason(schema, join_field: str) -> Column:
    """Quarantine reason for a parsed line of one feed, or null."""
    keys, fields = F.col("_keys"), F.col("_fields")
    dup = None
    bad = None
    for f in schema.fields:
        d = F.array_contains(keys, F.lit(f.name)) & ~F.map_contains_key(fields, F.lit(f.name))
        dup = d if dup is None else dup | d
        raw = folded_value(fields, f.name)
        b = raw.isNotNull() & _typed(f.name, f.dataType).isNull()
        bad = b if bad is None else bad | b
    missing = _typed(join_field, schema[join_field].dataType).isNull()
    return (
        F.when(dup, "duplicate_key")
        .when(F.coalesce(bad, F.lit(False)), "bad_value")
        .when(missing, "missing_key")
    )


def quarantine_reason(feed: Column, body: Column, obj: Column) -> Column:
    """Why a line cannot be used, or null when it can.  Needs the columns
    added by `with_keys`.

    In order: 'empty', 'malformed', 'duplicate_key' (a declared field
    matches several keys ignoring case), 'bad_value' (a declared field holds
    a value that does not convert), 'missing_key' (the feed's join field is
    absent or null).  Extra keys alone never quarantine a line.  Only the
    line's own feed's fields are examined.
    """
    by_feed = None
    for name, (_, schema, join_field) in schemas.FEEDS.items():
        r = _feed_reason(schema, join_field)
        by_feed = F.when(feed == F.lit(name), r) if by_feed is None else by_feed.when(feed == F.lit(name), r)
    return F.when(is_blank(body), "empty").when(obj.isNull(), "malformed").otherwise(by_feed)
