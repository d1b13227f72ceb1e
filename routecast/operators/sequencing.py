"""Ordered positions, next-in-group and running counts without one task per key.

The alert rules are sequential per route, and one route may carry a large share
of all records. A plain ``Window.partitionBy(route)`` would sort that whole
route in a single task. These helpers split the ordering into two levels:

* a fine **bucket** (time slice, or block of positions) whose rows are small
  enough for one task, where the ordinary window runs, and
* a coarse table with **one row per bucket**, where the cross-bucket carry
  (offsets, first rows, counts) is computed. It is smaller than the data by the
  bucket size, and is joined back on ``(key, bucket)``, a key that is never hot.
  For next-in-group, running sums and running maxima that table is split the
  same way again (blocks of blocks), so even a key holding a third of all rows
  never puts more than a bounded slice in one task.

Every helper is built-in DataFrame work: window functions, aggregates and
equi-joins, all partitioned on ``(key, bucket)``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def time_bucket(ts: str | Column, bucket_seconds: int) -> Column:
    """Index of the fixed-width time slice holding ``ts``."""
    col = F.col(ts) if isinstance(ts, str) else ts
    return F.floor(F.unix_micros(col) / F.lit(int(bucket_seconds) * 1_000_000)).cast("bigint")


def positions(
    df: DataFrame,
    keys: Sequence[str],
    bucket: str,
    order: Sequence[str | Column],
    out: str = "seq",
) -> DataFrame:
    """1-based position of each row within ``keys`` by ``order``.

    ``bucket`` must be monotone in ``order`` (e.g. a time slice of the first
    ordering column). Rows are numbered inside their (keys, bucket) slice and
    shifted by the number of rows in earlier slices of the same key.
    """
    keys = list(keys)
    counts = df.groupBy(*keys, bucket).agg(F.count(F.lit(1)).alias("__n"))
    before = Window.partitionBy(*keys).orderBy(bucket).rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(
        *keys, bucket, F.coalesce(F.sum("__n").over(before), F.lit(0)).alias("__base")
    )
    inside = Window.partitionBy(*keys, bucket).orderBy(*order)
    return (
        df.join(offsets, [*keys, bucket])
        .withColumn(out, (F.col("__base") + F.row_number().over(inside)).cast("bigint"))
        .drop("__base")
    )


def block_of(seq: str | Column, block_size: int) -> Column:
    """Block index of a 1-based position: blocks hold ``block_size`` consecutive positions."""
    col = F.col(seq) if isinstance(seq, str) else seq
    return F.floor((col - F.lit(1)) / F.lit(int(block_size))).cast("bigint")


# Blocks per coarser block when a carry table is itself split again.
FANOUT = 1024


def coarser(block: str, fanout: int = FANOUT) -> Column:
    """Index of the coarser block that holds ``fanout`` blocks."""
    return F.floor(F.col(block) / F.lit(int(fanout))).cast("bigint")


def next_in_group(
    df: DataFrame,
    keys: Sequence[str],
    seq: str,
    block: str,
    out: str,
    carry: Sequence[str] = (),
    depth: int = 2,
    fanout: int = FANOUT,
) -> DataFrame:
    """Position (and chosen columns) of the next row of the same group.

    ``keys`` identify the group, ``seq`` orders it and ``block`` is a coarse,
    monotone bucket of ``seq``. Columns in ``carry`` are copied from the next
    row as ``{out}_{name}``. The last row of a group gets nulls.

    The first row of the next non-empty block comes from a table with one row
    per (group, block); that table is split the same way ``depth`` more times
    (``fanout`` blocks per coarser block), so no task orders a whole group.
    """
    keys = list(keys)
    carried = [seq, *carry]
    tag = f"d{depth}"
    first, nxt, nx = f"__first_{tag}", f"__next_first_{tag}", f"__nx_{tag}_"
    inside = Window.partitionBy(*keys, block).orderBy(seq)
    local = df
    for c in carried:
        local = local.withColumn(f"{nx}{c}", F.lead(c).over(inside))

    firsts = df.groupBy(*keys, block).agg(
        F.min_by(F.struct(*[F.col(c).alias(c) for c in carried]), F.col(seq)).alias(first)
    )
    if depth > 0:
        level = f"__lvl_{tag}"
        chained = next_in_group(firsts.withColumn(level, coarser(block, fanout)), keys, block,
                                level, f"__nb_{tag}", carry=[first], depth=depth - 1, fanout=fanout)
        firsts = chained.select(*keys, block, F.col(f"__nb_{tag}_{first}").alias(nxt))
    else:
        later = Window.partitionBy(*keys).orderBy(block)
        firsts = firsts.select(*keys, block, F.lead(first).over(later).alias(nxt))

    joined = local.join(firsts, [*keys, block], "left")
    has_local = F.col(f"{nx}{seq}").isNotNull()
    names = {seq: out, **{c: f"{out}_{c}" for c in carry}}
    for c in carried:
        joined = joined.withColumn(
            names[c], F.when(has_local, F.col(f"{nx}{c}")).otherwise(F.col(nxt)[c]))
    return joined.drop(nxt, *[f"{nx}{c}" for c in carried])


def prior_sums(
    df: DataFrame,
    keys: Sequence[str],
    seq: str,
    block: str,
    values: dict[str, str],
    depth: int = 1,
    fanout: int = FANOUT,
) -> DataFrame:
    """Sums over earlier rows of the same group (strictly before; 0 if none).

    ``values`` maps summed columns to the names of their running sums. Split like
    :func:`next_in_group`: a running sum inside each block plus the total of
    earlier blocks, itself computed the same way on the per-block table.
    """
    keys = list(keys)
    tag = f"d{depth}"
    inside = Window.partitionBy(*keys, block).orderBy(seq).rowsBetween(Window.unboundedPreceding, -1)
    totals = {f"__n_{tag}_{out}": f"__base_{tag}_{out}" for out in values.values()}
    per_block = df.groupBy(*keys, block).agg(
        *[F.sum(value).alias(total) for value, total in zip(values, totals)])
    if depth > 0:
        level = f"__lvl_{tag}"
        per_block = prior_sums(per_block.withColumn(level, coarser(block, fanout)), keys, block,
                               level, totals, depth - 1, fanout).select(*keys, block, *totals.values())
    else:
        before = Window.partitionBy(*keys).orderBy(block).rowsBetween(Window.unboundedPreceding, -1)
        per_block = per_block.select(*keys, block, *[
            F.coalesce(F.sum(total).over(before), F.lit(0)).alias(base) for total, base in totals.items()])
    local = {f"__local_{tag}_{out}": F.coalesce(F.sum(value).over(inside), F.lit(0))
             for value, out in values.items()}
    joined = df.select("*", *[c.alias(name) for name, c in local.items()]).join(per_block, [*keys, block])
    sums = {out: (F.col(base) + F.col(name)).cast("bigint")
            for out, base, name in zip(values.values(), totals.values(), local)}
    return joined.withColumns(sums).drop(*local, *totals.values())


def prior_count(
    df: DataFrame,
    keys: Sequence[str],
    seq: str,
    block: str,
    flag: str | Column,
    out: str,
    depth: int = 1,
    fanout: int = FANOUT,
) -> DataFrame:
    """Number of earlier rows of the same group where ``flag`` holds (strictly before)."""
    flag_col = F.col(flag) if isinstance(flag, str) else flag
    df = df.withColumn("__flag", F.coalesce(flag_col, F.lit(False)).cast("bigint"))
    return prior_sums(df, keys, seq, block, {"__flag": out}, depth, fanout).drop("__flag")


def prior_max(df: DataFrame, keys: Sequence[str], seq: str, block: str, value: str, out: str,
              depth: int = 2, fanout: int = FANOUT) -> DataFrame:
    """Greatest ``value`` among earlier rows of the same group (strictly before; null if none)."""
    return _prior_extreme(df, list(keys), seq, block, value, out, depth, fanout, F.max, F.greatest)


def prior_min(df: DataFrame, keys: Sequence[str], seq: str, block: str, value: str, out: str,
              depth: int = 2, fanout: int = FANOUT) -> DataFrame:
    """Least ``value`` among earlier rows of the same group (strictly before; null if none)."""
    return _prior_extreme(df, list(keys), seq, block, value, out, depth, fanout, F.min, F.least)


def _prior_extreme(df, keys, seq, block, value, out, depth, fanout, aggregate, pick) -> DataFrame:
    tag = f"d{depth}"
    top, carry, local = f"__m_{tag}", f"__carry_{tag}", f"__local_{tag}"
    inside = Window.partitionBy(*keys, block).orderBy(seq).rowsBetween(Window.unboundedPreceding, -1)
    per_block = df.groupBy(*keys, block).agg(aggregate(value).alias(top))
    if depth > 0:
        level = f"__lvl_{tag}"
        per_block = _prior_extreme(per_block.withColumn(level, coarser(block, fanout)), keys, block,
                                   level, top, carry, depth - 1, fanout, aggregate, pick)
        per_block = per_block.select(*keys, block, carry)
    else:
        before = Window.partitionBy(*keys).orderBy(block).rowsBetween(Window.unboundedPreceding, -1)
        per_block = per_block.select(*keys, block, aggregate(top).over(before).alias(carry))
    return (
        df.withColumn(local, aggregate(value).over(inside))
        .join(per_block, [*keys, block])
        .withColumn(out, pick(local, carry))
        .drop(local, carry)
    )
