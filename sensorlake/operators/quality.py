"""Data-quality rules: parse, evaluate on a DataFrame, profile, publish.

A rule is one line of text such as ``ColumnCount > 0``,
``Completeness "email" >= 0.99`` or ``RowCount between 1 and 1000``.
Supported kinds:

  ColumnCount OP N        number of columns
  RowCount OP N           number of rows
  ColumnExists "c"        1 when the column exists, else 0
  IsComplete "c"          share of rows with c not null; passes at 1
  Completeness "c" OP f   the same share, compared with f
  IsUnique "c"            share of rows whose non-null c occurs in no other row
  Uniqueness "c" OP f     the same share, compared with f

OP is >, >=, <, <=, = or ``between A and B`` (inclusive).  A rule that does
not parse, or names a column the table lacks (ColumnExists aside), has
outcome 'error' and no observed value.  On an empty table a share is null
and the rule fails.  Results never gate a write: they are data.

All metrics of one table come from one aggregate pass, plus one grouped
count per column whose uniqueness is asked for; column-count rules need no
pass at all.
"""

from __future__ import annotations

import logging
import re
import uuid
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sensorlake.functions import named

#: How many rows of a table a row stands for.
COPIES = "_copies"

log = logging.getLogger(__name__)

_NUM = r"-?\d+(?:\.\d+)?"
_OP = re.compile(rf"^(>=|<=|>|<|=)\s*({_NUM})$")
_BETWEEN = re.compile(rf"^between\s+({_NUM})\s+and\s+({_NUM})$", re.IGNORECASE)
_TABLE_RULE = re.compile(r"^(ColumnCount|RowCount)\s*(.*)$")
_COLUMN_RULE = re.compile(r'^(ColumnExists|IsComplete|IsUnique|Completeness|Uniqueness)\s+"([^"]*)"\s*(.*)$')

RESULT_SCHEMA = T.StructType(
    [
        T.StructField("ruleset", T.StringType()),
        T.StructField("rule_no", T.IntegerType()),
        T.StructField("rule", T.StringType()),
        T.StructField("observed", T.DoubleType()),
        T.StructField("outcome", T.StringType()),
    ]
)


@dataclass(frozen=True)
class Rule:
    """A parsed rule: metric kind, column (if any) and a predicate."""

    text: str
    kind: str
    column: str | None
    op: str | None
    bounds: tuple[float, ...]

    def passes(self, observed: float | None) -> bool:
        if observed is None:
            return False
        if self.op is None:
            return observed == 1.0
        if self.op == "between":
            return self.bounds[0] <= observed <= self.bounds[1]
        v = self.bounds[0]
        return {
            ">": observed > v,
            ">=": observed >= v,
            "<": observed < v,
            "<=": observed <= v,
            "=": observed == v,
        }[self.op]


def _condition(text: str):
    text = text.strip()
    m = _OP.match(text)
    if m:
        return m.group(1), (float(m.group(2)),)
    m = _BETWEEN.match(text)
    if m:
        return "between", (float(m.group(1)), float(m.group(2)))
    return None


def parse_rule(text: str) -> Rule | None:
    """Parse one rule; None when the text is not a supported rule."""
    if text is None:
        return None
    body = text.strip()
    m = _TABLE_RULE.match(body)
    if m:
        cond = _condition(m.group(2))
        if cond is None:
            return None
        return Rule(text, m.group(1), None, cond[0], cond[1])
    m = _COLUMN_RULE.match(body)
    if m:
        kind, column, rest = m.group(1), m.group(2), m.group(3).strip()
        if kind in ("ColumnExists", "IsComplete", "IsUnique"):
            if rest:
                return None
            return Rule(text, kind, column, None, ())
        cond = _condition(rest)
        if cond is None:
            return None
        return Rule(text, kind, column, cond[0], cond[1])
    return None


def column_count(op: str = ">", value: float = 0) -> str:
    """Text of the column-count rule every zone job checks."""
    return f"ColumnCount {op} {value:g}"


def _metrics(frames: list[DataFrame], rules: list[Rule]) -> dict[str, float | None]:
    """Compute every metric the rules need, in as few passes as possible."""
    place = {c: frame for frame in frames for c in frame.columns if c != COPIES}
    out: dict[str, float | None] = {"columns": float(len(place))}
    if all(r.kind in ("ColumnCount", "ColumnExists") for r in rules):
        return out
    wanted = {kinds: sorted({r.column for r in rules if r.kind in kinds and r.column in place}) for kinds in (("IsComplete", "Completeness"), ("IsUnique", "Uniqueness"))}
    complete, unique = wanted.values()
    for number, frame in enumerate(frames):
        own = [c for c in complete if place[c] is frame]
        if own or not number:
            filled = [F.coalesce(F.sum(F.when(named(c).isNotNull(), F.col(COPIES))), F.lit(0)) for c in own]
            rows, *filled = frame.agg(F.coalesce(F.sum(COPIES), F.lit(0)), *filled).first()
            out["rows"] = float(rows)
            out |= {f"complete:{c}": n / rows if rows else None for c, n in zip(own, filled)}
    for c in unique:
        single = place[c].where(named(c).isNotNull()).groupBy(named(c)).agg(F.sum(COPIES).alias("_n")).where("_n = 1").count()
        out[f"unique:{c}"] = single / out["rows"] if out["rows"] else None
    return out


def _observe(rule: Rule, metrics: dict, cols: set[str]):
    """(observed, outcome) for one parsed rule."""
    if rule.kind == "ColumnCount":
        v = metrics["columns"]
    elif rule.kind == "RowCount":
        v = metrics["rows"]
    elif rule.kind == "ColumnExists":
        v = 1.0 if rule.column in cols else 0.0
        return v, "pass" if rule.passes(v) else "fail"
    elif rule.column not in cols:
        return None, "error"
    elif rule.kind in ("IsComplete", "Completeness"):
        v = metrics[f"complete:{rule.column}"]
    else:
        v = metrics[f"unique:{rule.column}"]
    return v, "pass" if rule.passes(v) else "fail"


def evaluate(table: DataFrame | list[DataFrame], rules: list[tuple[int, str]], ruleset: str = "") -> list[tuple]:
    """Evaluate numbered rule texts on a table.

    A table may come as frames that hold some of its columns each, and in `_copies`
    how many of its rows a row stands for.

    Returns rows of (ruleset, rule_no, rule, observed, outcome); the list has
    one entry per rule, so its size is that of the ruleset, not the data.
    """
    parsed = [(no, text, parse_rule(text)) for no, text in rules]
    good = [p for _, _, p in parsed if p is not None]
    frames = table if isinstance(table, list) else [table.withColumn(COPIES, F.lit(1))]
    metrics = _metrics(frames, good) if good else {}
    cols = {c for frame in frames for c in frame.columns} - {COPIES}
    out = []
    for no, text, rule in parsed:
        if rule is None:
            out.append((ruleset, no, text, None, "error"))
        else:
            observed, outcome = _observe(rule, metrics, cols)
            out.append((ruleset, no, text, observed, outcome))
    return out


def results_frame(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    return spark.createDataFrame(rows, RESULT_SCHEMA)


def profile(df: DataFrame, table_name: str) -> DataFrame:
    """Rows, nulls and distinct non-null values of every column, one row per column.

    Each column is read and counted by value on its own.  Where `df` has `_copies`, a row
    counts that often.
    """
    copies = F.col(COPIES) if COPIES in df.columns else F.lit(1)
    found = []
    for c in df.columns:
        if c != COPIES:
            values = df.groupBy(named(c).alias("value")).agg(F.sum(copies).alias("n"))
            numbers = F.coalesce(F.sum("n"), F.lit(0)), F.coalesce(F.sum(F.when(F.col("value").isNull(), F.col("n"))), F.lit(0)), F.count("value")
            names = "row_count", "null_count", "distinct_count"
            found.append(values.agg(*(n.cast("long").alias(name) for n, name in zip(numbers, names))).select(F.lit(table_name).alias("table_name"), F.lit(c).alias("column_name"), *names))
    return reduce(DataFrame.union, found)


def publish(
    spark: SparkSession,
    rows: list[tuple],
    results_table: str,
    context: str | None = None,
    run_id: str | None = None,
) -> str | None:
    """Append rule results to a catalog results table, best effort.

    Each row gets its evaluation context (the rule's ruleset followed by
    ``_quality_check`` unless one is given) and the run id.  A failure to
    publish is logged and swallowed so it never stops the job.  Returns the
    run id, or None when publishing failed.
    """
    return publish_many(spark, [(context, rows)], results_table, run_id)


def publish_many(
    spark: SparkSession,
    batches: list[tuple[str | None, list[tuple]]],
    results_table: str,
    run_id: str | None = None,
) -> str | None:
    """`publish` for several (context, rows) batches in one append."""
    run_id = run_id or uuid.uuid4().hex
    try:
        data = [
            (context or f"{r[0]}_quality_check", r[1], r[2], r[3], r[4], run_id)
            for context, rows in batches
            for r in rows
        ]
        frame = spark.createDataFrame(
            data,
            "context string, rule_no int, rule string, observed double, outcome string, run_id string",
        )
        frame.write.mode("append").format("parquet").saveAsTable(results_table)
        return run_id
    except Exception as exc:  # best effort: never fail the zone write
        log.warning("publishing quality results to %s failed: %s", results_table, exc)
        return None
