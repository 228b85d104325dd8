"""Data-quality checks evaluated as Spark aggregates.

A check never collects its batch: all row-level checks of a batch are
answered by one grouped aggregation, the uniqueness check by one extra
shuffle on the checked column, and only the small report (one row per group
and check) reaches the driver, in ``gate``.

Semantics, per group (for example per ``dt``):

* ``missing`` is NULL, or NaN in a floating column.
* ``not_null``: unexpected = missing.
* ``unique``: every row of a non-missing value that occurs twice or more.
* ``row_count``: success when ``lo <= rows <= hi``; other counts are NULL.
* ``between``: non-missing values outside ``[lo, hi]``.
* ``regex``: non-missing values the pattern does not find; ``$`` also
  matches before one final newline, as in Python's ``re``.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

REPORT_SCHEMA = T.StructType([
    T.StructField("check_name", T.StringType()),
    T.StructField("column_name", T.StringType()),
    T.StructField("element_count", T.LongType()),
    T.StructField("missing_count", T.LongType()),
    T.StructField("unexpected_count", T.LongType()),
    T.StructField("success", T.BooleanType()),
])


@dataclass(frozen=True)
class Check:
    name: str
    kind: str
    column: str | None = None
    lo: float | None = None
    hi: float | None = None
    pattern: str | None = None


def not_null(column: str, name: str = "not_null") -> Check:
    return Check(name, "not_null", column)


def unique(column: str, name: str = "unique") -> Check:
    return Check(name, "unique", column)


def row_count(lo: int, hi: int, name: str = "row_count") -> Check:
    return Check(name, "row_count", None, lo, hi)


def between(column: str, lo: float, hi: float, name: str = "between") -> Check:
    return Check(name, "between", column, lo, hi)


def matches(column: str, pattern: str, name: str = "regex") -> Check:
    return Check(name, "regex", column, pattern=pattern)


def search(column, pattern: str) -> Column:
    """Regex search with Python's ``$`` (only a final ``\\n`` may follow)."""
    column = F.col(column) if isinstance(column, str) else column
    return column.rlike("(?d)" + pattern)


def _is_floating(df: DataFrame, column: str) -> bool:
    return isinstance(df.schema[column].dataType, (T.DoubleType, T.FloatType))


def missing(df: DataFrame, column: str) -> Column:
    c = F.col(column)
    return (c.isNull() | F.isnan(c)) if _is_floating(df, column) else c.isNull()


def unexpected(df: DataFrame, check: Check) -> Column | None:
    """Row-level predicate: true when the row violates a row-level check."""
    if check.kind == "not_null":
        return missing(df, check.column)
    if check.kind not in ("between", "regex"):
        return None
    c = F.col(check.column)
    if check.kind == "between":
        return ~missing(df, check.column) & ~c.between(check.lo, check.hi)
    if check.kind == "regex":
        return ~missing(df, check.column) & ~search(c, check.pattern)
    return None


def validate(df: DataFrame, checks: Sequence[Check], by: Sequence[str] = ()) -> DataFrame:
    """One report row per group of ``by`` and check, in ``REPORT_SCHEMA`` after ``by``.

    Reads only the grouping and checked columns, in a single scan.  With at
    most one uniqueness check the aggregation has two levels: first per
    (group, checked key), which also counts every row-level check (partial
    aggregation keeps a hot key to one row per map task), then per group.
    A failing check never hides the others.
    """
    by = list(by)
    cols = sorted({c.column for c in checks if c.column}, key=df.columns.index)
    data = df.select(*by, *cols)
    uniques = [c for c in checks if c.kind == "unique"]
    key = uniques[0].column if len(uniques) == 1 else None

    # Per-row indicator columns, summed at each level.
    flags = {}
    for i, chk in enumerate(checks):
        if chk.column and chk.kind != "unique":
            flags[f"_m{i}"] = missing(data, chk.column)
        pred = unexpected(data, chk)
        if pred is not None:
            flags[f"_u{i}"] = pred
    if key is None:
        level = data.groupBy(*by).agg(F.count(F.lit(1)).alias("_n"),
                                      *[F.count_if(p).alias(n) for n, p in flags.items()])
    else:
        first = data.groupBy(*by, key).agg(F.count(F.lit(1)).alias("_n"),
                                           *[F.count_if(p).alias(n) for n, p in flags.items()])
        key_missing = missing(data, key)
        level = first.withColumn("_keymiss", key_missing).groupBy(*by).agg(
            F.coalesce(F.sum("_n"), F.lit(0)).alias("_n"),
            *[F.coalesce(F.sum(n), F.lit(0)).alias(n) for n in flags],
            F.coalesce(F.sum(F.when(F.col("_keymiss"), F.col("_n"))), F.lit(0)).alias("_kmiss"),
            F.coalesce(F.sum(F.when(~F.col("_keymiss") & (F.col("_n") > 1), F.col("_n"))), F.lit(0)).alias("_dup"))
    summary = level
    for i, chk in enumerate(checks):
        if chk.kind == "unique" and chk.column != key:
            keyed = data.where(~missing(data, chk.column)).groupBy(*by, chk.column).count()
            dup = keyed.groupBy(*by).agg(
                F.coalesce(F.sum(F.when(F.col("count") > 1, F.col("count"))), F.lit(0)).alias(f"_u{i}"))
            miss = data.where(missing(data, chk.column)).groupBy(*by).agg(F.count(F.lit(1)).alias(f"_m{i}"))
            keys = by or ["_all"]
            if not by:  # single-row sides, joined on a constant key
                summary, dup, miss = (x.withColumn("_all", F.lit(0)) for x in (summary, dup, miss))
            summary = summary.join(dup, keys, "left").join(miss, keys, "left")

    rows = []
    n = F.col("_n").cast("bigint")
    for i, chk in enumerate(checks):
        if chk.kind == "row_count":
            miss = unexp = F.lit(None).cast("bigint")
            ok = n.between(int(chk.lo), int(chk.hi))
        elif chk.kind == "unique" and chk.column == key:
            miss, unexp = F.col("_kmiss").cast("bigint"), F.col("_dup").cast("bigint")
            ok = unexp == 0
        else:
            miss = F.coalesce(F.col(f"_m{i}"), F.lit(0)).cast("bigint")
            unexp = F.coalesce(F.col(f"_u{i}"), F.lit(0)).cast("bigint")
            ok = unexp == 0
        rows.append(F.struct(
            F.lit(chk.name).alias("check_name"),
            F.lit(chk.column).cast("string").alias("column_name"),
            n.alias("element_count"), miss.alias("missing_count"),
            unexp.alias("unexpected_count"), ok.alias("success")))
    return summary.select(*by, F.inline(F.array(*rows)))


def row_reasons(df: DataFrame, checks: Sequence[Check], by: Sequence[str] = (),
                alias: str = "reasons") -> DataFrame:
    """Adds the ascending names of the row-level checks each row fails.

    ``unique`` counts each value's rows per group with a partial aggregation
    and joins the count back without sending a value's rows to one task.
    """
    from batchflow.operators.dedupe import attach_group_agg

    flags = []
    out = df.withColumn("_row_hash", F.xxhash64(*[F.col(c) for c in df.columns]))
    for chk in checks:
        if chk.kind == "unique":
            out = attach_group_agg(out, [*by, chk.column], F.count(F.lit(1)), f"_cnt_{chk.name}", "_row_hash")
            flags.append(F.when(~missing(df, chk.column) & (F.col(f"_cnt_{chk.name}") > 1), F.lit(chk.name)))
        elif chk.kind != "row_count":
            flags.append(F.when(unexpected(df, chk), F.lit(chk.name)))
    names = F.array_sort(F.filter(F.array(*flags), lambda x: x.isNotNull()))
    out = out.withColumn(alias, names)
    return out.drop("_row_hash", *[c for c in out.columns if c.startswith("_cnt_")])


class QualityGateError(AssertionError):
    """Raised when a batch fails a check; carries the collected report."""

    def __init__(self, report: list, failed: list):
        self.report = report
        self.failed = failed
        super().__init__(f"quality checks failed for {sorted(set(failed))}")


def gate(report: DataFrame | list, by: Sequence[str] = ("dt",), raise_on_failure: bool = True,
         expected: Sequence[tuple] = ()) -> tuple[list, list]:
    """Collects the (small) report, unless it is collected already; returns (passing groups, failing groups).

    An ``expected`` group that the report lacks had no rows at all, and fails.

    Every group is evaluated before the error is raised, so the error lists
    all failing groups and carries the whole report.
    """
    by = list(by)
    rows = report if isinstance(report, list) else report.collect()
    outcome: dict[tuple, bool] = {}
    reported = {tuple(r[c] for c in by) for r in rows}
    outcome.update({tuple(k): False for k in expected if tuple(k) not in reported})
    for r in rows:
        key = tuple(r[c] for c in by)
        outcome[key] = outcome.get(key, True) and bool(r["success"])
    passing = sorted(k for k, ok in outcome.items() if ok)
    failing = sorted(k for k, ok in outcome.items() if not ok)
    if failing and raise_on_failure:
        raise QualityGateError(rows, failing)
    return passing, failing
