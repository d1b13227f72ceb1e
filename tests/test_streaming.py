"""The live jobs against the batch replay, over several micro-batches and a restart."""

import datetime as dt
import os
import tempfile
from collections import Counter

import numpy as np
from pyspark.sql import functions as F
from routecast.sources import feeds as fd
from routecast.streaming import  tables
from routecast.streaming.tables import start_state_table_job


def _stage(spark, base, out, bounds, feeds=fd.FEEDS, first=0):
    """Copy each feed into ``out/feed`` as one file per event-time slice."""
    for feed in feeds:
        raw = fd.read_raw(spark, base, feed)
        for i, (lo, hi) in enumerate(zip(bounds[:-1], bounds[1:])):
            part = raw
            if lo is not None:
                part = part.where(F.col("event_ts") >= F.lit(lo))
            if hi is not None:
                part = part.where(F.col("event_ts") < F.lit(hi))
            part.coalesce(1).write.mode("overwrite").parquet(f"{out}/{feed}/slice={first + i:03d}")
    return {f: f"{out}/{f}" for f in feeds}


def _cuts(spark, base, n):
    row = fd.read_raw(spark, base, fd.TRAIN_FEED).agg(F.min("event_ts").alias("lo"),
                                                       F.max("event_ts").alias("hi")).first()
    span = row["hi"] - row["lo"]
    return [row["lo"] + span * i / n for i in range(1, n)]


def _rows(df, cols):
    return Counter(tuple(r) for r in df.select(*cols).collect())


def _deliver(spark, base, out, lo=None, hi=None):
    """Append the records of one span of event time to the feeds under ``out``."""
    for feed in fd.FEEDS:
        raw = fd.read_raw(spark, base, feed)
        since = F.lit(True) if lo is None else F.col("event_ts") >= F.lit(lo)
        until = F.lit(True) if hi is None else F.col("event_ts") < F.lit(hi)
        raw.where(since & until).repartition(2).write.mode("append").parquet(f"{out}/{feed}")
    return {f: f"{out}/{f}" for f in fd.FEEDS}


def _records(df):
    return Counter((r.key, bytes(r.value), r.event_ts, tuple((h.key, h.value and bytes(h.value)) for h in r.headers),
                    r.trigger_feed, r.trigger_partition, r.trigger_offset, r.id) for r in df.collect())


def test_a_micro_batch_is_taken_from_its_stream_once(spark, data_dir, tmp_path, monkeypatch):
    plans = []
    monkeypatch.setattr(tables, "merge_slice", lambda spark, table, typed, **_: plans.extend(
        rows._jdf.queryExecution().analyzed().toString() for rows in typed.values()))
    folders = {f: fd.feed_path(os.path.join(data_dir, "sf0.001"), f) for f in (fd.TRAIN_FEED, fd.DEPARTURE_FEED)}
    for feed, source in folders.items():
        spark.read.parquet(source).write.parquet(f"{tmp_path}/{feed}")
    start_state_table_job(spark, {f: f"{tmp_path}/{f}" for f in folders}, f"{tmp_path}/state", f"{tmp_path}/checkpoint",
                          with_requests=False).awaitTermination()
    # The stateful steps of the stream show as an RDD; stored records are read from files.
    assert len(plans) == 2 and not any("LogicalRDD" in plan for plan in plans)
