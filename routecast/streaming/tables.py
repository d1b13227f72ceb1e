"""Live tables kept current from feed streams: timetable, best travel, waiting requests.

Each micro-batch of valid records (landed copies dropped by record identity)
is merged into a stored state table by ``routecast.plans.maintenance``: only
the route buckets the batch touches are rewritten, and the stored state is
applied before the batch, so a record that lands late is applied when read.
The stream checkpoint plus the stored table are the state a restart resumes; a
micro-batch replayed after a crash is recognised by its number and adds nothing. A job with a new
checkpoint counts its batches anew and adds to what the table holds.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from routecast.plans.maintenance import merge_slice
from routecast.session import materialize
from routecast.sources import feeds as fd
from routecast.streaming.copies import first_copies
from routecast.streaming.endpoints import running_query
from routecast.streaming.live import enable_state_store, read_feed_streams


def _valid_stream(raw_streams: dict[str, DataFrame]) -> DataFrame:
    """Valid records of all streams in one frame with their feed; copies dropped."""
    parts = []
    for feed, raw in raw_streams.items():
        rows = fd.classify(raw, feed)
        if fd.SPECS[feed].travel_type is not None:
            rows = rows.withColumn("travel_type", F.lit(fd.SPECS[feed].travel_type))
        parts.append(fd.to_landed_shape(rows, feed, others=("error",)))
    return first_copies(reduce(DataFrame.unionByName, parts), F.col("error").isNull()).drop("error")


def _split(batch: DataFrame, feeds) -> dict[str, DataFrame]:
    typed = {}
    for feed in feeds:
        spec = fd.SPECS[feed]
        cols = [F.col(c) for c in spec.columns]
        if spec.travel_type is not None:
            cols.append(F.col("travel_type"))
        typed[feed] = batch.where(F.col("feed") == feed).select(*cols, "event_ts", "partition", "offset")
    return typed


def start_state_table_job(spark: SparkSession, folders: dict[str, str], table: str, checkpoint: str,
                          *, with_requests: bool, available_now: bool = True,
                          max_files_per_trigger: int | None = None):
    """Keep the stored state table at ``table`` current from the feed streams in ``folders``."""
    enable_state_store(spark)
    feeds = list(folders)
    stream = _valid_stream(read_feed_streams(spark, folders, max_files_per_trigger))

    def merge(batch: DataFrame, batch_id: int) -> None:
        # Each feed is taken from the batch by itself, which would drop its copies anew for every feed.
        records = materialize(batch)
        merge_slice(batch.sparkSession, table, _split(records, feeds), with_requests=with_requests,
                    batch=(running_query(batch), batch_id))

    writer = stream.writeStream.foreachBatch(merge).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()
