"""Joins against small per-file or per-source tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Above this size a side table is no longer broadcast; the join then
# shuffles and relies on adaptive execution to split skewed partitions.
MAX_BROADCAST_BYTES = 128 << 20
FIXED_CELL_BYTES = 16


def fits_broadcast(small: DataFrame, extra_bytes=None, max_bytes: int = MAX_BROADCAST_BYTES) -> bool:
    """True when the table's cells (texts at their length, with room for headers) take at most max_bytes.

    extra_bytes, a column or name, is added to the size of each row.
    """
    size = F.lit(FIXED_CELL_BYTES * len(small.columns)).cast("bigint")
    if extra_bytes is not None:
        size = size + F.coalesce(extra_bytes, F.lit(0))
    for name, kind in small.dtypes:
        if kind == "string":
            size = size + F.coalesce(F.octet_length(name), F.lit(0))
    return (small.agg(F.sum(size)).first()[0] or 0) <= max_bytes


def join_side(big: DataFrame, small: DataFrame, on, how: str = "inner",
              small_is_bounded: bool | None = None) -> DataFrame:
    """Join a side table, broadcasting it only when its size has been checked."""
    if small_is_bounded is None:
        small_is_bounded = fits_broadcast(small)
    return big.join(F.broadcast(small) if small_is_bounded else small, on, how)


def join_spread(big: DataFrame, small: DataFrame, key: str, spread_by: list[str], parts: int = 32) -> DataFrame:
    """Left join in which rows of a very frequent key, or of a null key, are shared out among tasks.

    A small side that fits is broadcast. Otherwise it is repeated for each of
    the parts that the big side's rows are dealt into by spread_by.
    """
    if fits_broadcast(small):
        return big.join(F.broadcast(small), key, "left")
    repeated = small.withColumn("_part", F.explode(F.sequence(F.lit(0), F.lit(parts - 1))))
    dealt = big.withColumn("_part", F.pmod(F.xxhash64(*spread_by), F.lit(parts)).cast("int"))
    return dealt.join(repeated, [key, "_part"], "left").drop("_part")
