"""A two-pass external shuffle of a corpus into equal shards.

Pass one scatters the records into buckets that fit in memory, by a seeded hash of their row number. Pass
two shuffles each bucket (Fisher-Yates, Spark's ``shuffle``) and writes it. Buckets stand one after
the other in the global order, which is cut into shards whose row counts differ by one at most.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from routecast.llm.staging import ROW, new_folder, shuffle_width, with_row_keys

BUCKET_BYTES = 24 << 20


def write_shards(
    docs: DataFrame,
    path: str,
    shards: int = 16,
    seed: int = 17,
    text_col: str = "text",
    bucket_bytes: int = BUCKET_BYTES,
) -> DataFrame:
    """Write ``docs`` in random order to ``path``, one folder ``shard=N`` each, and read it back.

    Adds ``shard`` and ``slot`` (place in the shard, from 0 without gaps). The order depends on the
    seed and on where a row stands in the table, never on its contents, so copies, repeated ids and rows
    without an id spread evenly. Null texts are kept. An empty table gives an empty result. Columns named
    shard or slot are replaced.
    """
    columns = [c for c in docs.columns if c not in ("shard", "slot")]
    docs = with_row_keys(docs.select(columns), "records")
    total, n_bytes = docs.agg(
        F.count(F.lit(1)), F.coalesce(F.sum(F.octet_length(text_col)), F.lit(0))
    ).first()
    buckets = max(1, math.ceil(n_bytes / bucket_bytes), shuffle_width(docs.sparkSession))
    scattered = docs.select(
        F.pmod(F.xxhash64(F.lit(seed), ROW), F.lit(buckets)).alias("bucket"),
        F.struct(F.col(ROW).alias("key"), F.struct(*columns).alias("record")).alias("row"),
    )
    by_key = lambda a, b: F.when(a["key"] < b["key"], -1).otherwise(1)
    before = Window.orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    first = (
        scattered.groupBy("bucket").count()
        .select("bucket", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("first"))
    )
    # Sorted before the shuffle, so that a task that runs again starts from the same order.
    shuffled = (
        scattered.repartition(buckets, "bucket")
        .groupBy("bucket").agg(F.array_sort(F.collect_list("row"), by_key).alias("rows"))
        .withColumn("rows", F.shuffle("rows", seed))
        .join(first, "bucket")
        .select("first", F.posexplode("rows").alias("place", "row"))
    )
    small, larger = divmod(total, shards)
    rank, edge = F.col("first") + F.col("place"), larger * (small + 1)
    in_larger = rank < edge
    placed = shuffled.select(
        "row.record.*",
        F.when(in_larger, F.floor(rank / (small + 1)))
        .otherwise(larger + F.floor((rank - edge) / max(1, small))).cast("int").alias("shard"),
        F.when(in_larger, F.pmod(rank, F.lit(small + 1)))
        .otherwise(F.pmod(rank - edge, F.lit(max(1, small)))).cast("long").alias("slot"),
    )
    placed.write.partitionBy("shard").option("compression", "zstd").parquet(path)
    return docs.sparkSession.read.schema(placed.schema).parquet(path)


def shuffled_shards(docs: DataFrame, shards: int = 16, seed: int = 17, **columns: str) -> DataFrame:
    """``write_shards`` into a fresh folder of the session's shared checkpoint folder."""
    return write_shards(docs, new_folder(docs.sparkSession, "shards"), shards, seed, **columns)
