"""Writing zones as one folder per date, ``<root>/dt=<date>/``.

Writers replace whole date folders and leave every other date untouched.
Multi-date writes use Spark's dynamic partition overwrite, which stages the
new files and swaps each date folder in at commit, so readers never see a
half-written date; ``dt`` then lives in the folder name.  A date with no
rows is cleared by writing an empty folder, since a dynamic overwrite only
touches dates present in the data.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Observation, Window
from pyspark.sql import functions as F


def observed(obs: Observation, name: str, default):
    """An observed metric after the action; an empty input reports no metrics, hence ``default``."""
    try:
        value = obs.get.get(name)
    except Exception:  # Spark raises when no partition reported the metric
        return default
    return default if value is None else value


def compact(df: DataFrame, files: int | None = None) -> DataFrame:
    """``files`` output partitions on request, else let AQE rebalance the output."""
    if files:
        return df.repartition(files)
    return df.hint("rebalance")


def write_days(df: DataFrame, root: str, dates: Sequence[str] = (), fmt: str = "parquet",
               **options) -> None:
    """Replaces the folder of every date present in ``df``; clears ``dates`` that have no rows.

    Rows are grouped by date with a rebalance, which AQE splits for large
    dates, so no single task writes a whole big date.
    """
    root = root.rstrip("/")
    # The dates written are observed during the write itself; their number
    # is bounded by the calendar span of the batch.
    obs = Observation()
    data = df.observe(obs, F.collect_set("dt").alias("dates"))
    (data.hint("rebalance", "dt").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .options(**options).partitionBy("dt").format(fmt).save(root))
    if dates:
        present = observed(obs, "dates", None)
        if present is None and not df.isEmpty():
            raise RuntimeError(f"{root}: the dates written are unknown, so none is cleared")
        present = set(present or [])
        empty = df.where(F.lit(False)).drop("dt")
        for d in dates:
            if d not in present:
                empty.write.mode("overwrite").options(**options).format(fmt).save(f"{root}/dt={d}")


def write_compacted(df: DataFrame, root: str, files: int = 1, **options) -> None:
    """Replaces the folder of every date in ``df`` by exactly ``files`` Parquet files, all in one job.

    A date with fewer rows than files gets one file for each row.  Rows are
    dealt to the files by a hash of their place in the input, and those of
    dates too small for that to fill every file in turn.
    """
    counts = {r["dt"]: r["count"] for r in df.groupBy("dt").count().collect()}
    if not counts:
        return
    first = F.create_map(*[F.lit(x) for i, d in enumerate(sorted(counts)) for x in (d, i * files)])
    small = F.col("dt").isin([d for d, n in counts.items() if files > 1 and n < 100 * files])
    placed = df.withColumn("_place", F.monotonically_increasing_id())
    dealt = placed.where(~small).withColumn("_file", F.pmod(F.xxhash64("_place"), F.lit(files)))
    if files > 1:
        turn = F.row_number().over(Window.partitionBy("dt").orderBy("_place")) % files
        dealt = dealt.unionByName(placed.where(small).withColumn("_file", turn.cast("bigint")))
    dealt = dealt.repartitionById(len(counts) * files, (first[F.col("dt")] + F.col("_file")).cast("int"))
    (dealt.drop("_place", "_file").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .options(**options).partitionBy("dt").parquet(root.rstrip("/")))


def rows_per_date(spark, root: str, schema, fmt: str = "parquet", dates: Sequence[str] | None = None,
                  **options) -> dict[str, int]:
    """Rows per date folder, read back from the written files (footers only for Parquet)."""
    df = spark.read.format(fmt).options(**options).schema(schema).option("basePath", root).load(root)
    if dates is not None:
        df = df.where(F.col("dt").isin(list(dates)))
    counts = {r["dt"]: int(r["count"]) for r in df.groupBy("dt").count().collect()}
    return {d: counts.get(d, 0) for d in (dates if dates is not None else sorted(counts))}


def write_day(df: DataFrame, root: str, ds: str, fmt: str = "parquet", files: int | None = None,
              **options) -> int:
    """Replaces ``<root>/dt=<ds>`` with the rows of ``df``; ``dt`` stays in the files.

    An empty ``df`` leaves the folder empty.  Returns the rows written.
    """
    obs = Observation()
    counted = df.observe(obs, F.count(F.lit(1)).alias("rows"))
    compact(counted, files).write.mode("overwrite").options(**options).format(fmt).save(
        f"{root.rstrip('/')}/dt={ds}")
    return int(observed(obs, "rows", 0))
