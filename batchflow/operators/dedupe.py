"""Deduplication by key, keeping the first row in a given order.

At scale one key can hold a large share of all rows (a promoted product on
every page).  ``attach_group_agg`` and what builds on it spread such keys over
all tasks.  The other operators reduce each key map-side before the shuffle:
``dedupe_by_key`` through a per-partition group limit (Catalyst inserts a
partial ``WindowGroupLimit`` for ``row_number() = 1``), ``first_per_key``
through partial aggregation, so the hot key ships one row per map task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


#: Groups that are broadcast instead of joined by shuffle: the largest ones.
HEAVY_KEYS = 1000


def _order(order_by: Sequence) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in order_by]


def dedupe_by_key(df: DataFrame, keys: Sequence[str], order_by: Sequence | None = None) -> DataFrame:
    """One whole row per key; the first in ``order_by``.

    Without an order, ties are broken on every other column so the survivor
    does not depend on partitioning.  NULL keys form one group.
    """
    if order_by is None:
        order_by = [c for c in df.columns if c not in keys]
    w = Window.partitionBy(*keys).orderBy(*_order(order_by))
    return df.withColumn("_rn", F.row_number().over(w)).where("_rn = 1").drop("_rn")


def first_per_key(df: DataFrame, keys: Sequence[str], order_by: Sequence, value: str,
                  value_alias: str = "first", count_alias: str | None = "copies") -> DataFrame:
    """Per key: the ``value`` of its first row in ``order_by`` and, optionally, its row count."""
    order = F.struct(*_order(order_by))
    aggs = [F.min_by(F.col(value), order).alias(value_alias)]
    if count_alias:
        aggs.append(F.count(F.lit(1)).alias(count_alias))
    return df.groupBy(*keys).agg(*aggs)


def attach_group_agg(df: DataFrame, keys: Sequence[str], agg: Column, alias: str, spread_by: str) -> DataFrame:
    """Adds ``alias`` = ``agg`` over each key group to every row, without skewed tasks.

    The groups come from a partial aggregation, one row per key.
    """
    groups = df.groupBy(*keys).agg(agg.alias("value"), F.count(F.lit(1)).alias("rows"))
    return attach_group_values(df, keys, groups, alias, spread_by)


def attach_group_values(df: DataFrame, keys: Sequence[str], groups: DataFrame, alias: str, spread_by: str) -> DataFrame:
    """Adds ``alias`` = ``value`` of the row's key in ``groups`` (``keys``, ``value``, ``rows`` of ``df`` with that key).

    A plain join would send all rows of a hot key to one task.  So the ``HEAVY_KEYS``
    largest groups, whatever their size, are broadcast; their rows have their
    result then, and the join only passes them through, dealt by the hash of
    ``spread_by`` to all tasks.  A group outside of these has less than one in
    ``HEAVY_KEYS`` of all rows.
    """
    groups = groups.select(*[F.col(k).alias("_w_" + k) for k in keys], F.col("value").alias("_value"), F.col("rows").alias("_rows"))
    heavy = groups.orderBy(F.desc("_rows")).limit(HEAVY_KEYS).select(
        *[F.col("_w_" + k).alias("_h_" + k) for k in keys], F.struct("_value").alias("_heavy"))

    def same(prefix: str) -> list[Column]:
        return [F.col(k).eqNullSafe(F.col(prefix + k)) for k in keys]

    rows = df.join(F.broadcast(heavy), same("_h_"), "left").drop(*["_h_" + k for k in keys])
    # Groups stand at 0; rows that have their result go anywhere else and meet none.
    rows = rows.withColumn("_deal", F.when(F.col("_heavy").isNull(), 0).otherwise(
        1 + F.pmod(F.xxhash64(spread_by), F.lit(1 << 30))).cast("bigint"))
    # (Always 0, but no literal: Spark would drop that from the join's keys.)
    groups = groups.withColumn("_w_deal", F.when(F.col("_rows") < 0, 1).otherwise(0).cast("bigint")).drop("_rows")
    joined = rows.join(groups, [*same("_w_"), F.col("_deal") == F.col("_w_deal")], "left")
    found = F.when(F.col("_heavy").isNull(), F.col("_value")).otherwise(F.col("_heavy._value"))
    return joined.withColumn(alias, found).drop("_heavy", "_deal", "_value", "_w_deal", *["_w_" + k for k in keys])


def mark_first(df: DataFrame, keys: Sequence[str], order_by: Sequence, row_key: str, flag: str = "is_first") -> DataFrame:
    """Flags each row that is the first of its key group in ``order_by``; ``row_key`` identifies a row."""
    first = F.min_by(F.col(row_key), F.struct(*_order(order_by)))
    found = attach_group_agg(df, keys, first, "_first_key", row_key)
    return found.withColumn(flag, F.coalesce(F.col("_first_key") == F.col(row_key), F.lit(False))).drop("_first_key")


def attach_group_min(df: DataFrame, keys: Sequence[str], value: str, alias: str) -> DataFrame:
    """Adds ``alias`` = min(``value``) over each key group."""
    return attach_group_agg(df, keys, F.min(value), alias, value)
