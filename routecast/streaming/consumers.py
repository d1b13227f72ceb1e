"""Consumers of the published alert feed: customer notices and the lag of the live job.

What a micro-batch adds is written to a folder of its own, which a batch that runs again replaces. So a
restart loses and repeats nothing, and results are corrected when a record arrives late.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from routecast.operators.notices import NOTICE_COLUMNS, SENT_BY, REQUEST, alert_lag, customer_notices, trigger_lags, with_triggers
from routecast.session import materialize, prepare
from routecast.sources import feeds as fd
from routecast.streaming.endpoints import Endpoint, files, running_query

BUCKETS = 64


def _bucket() -> Column:
    return F.pmod(F.xxhash64(*REQUEST), F.lit(BUCKETS)).cast("int")


def start_notice_job(spark: SparkSession, source: Endpoint, out: str, checkpoint: str, *, available_now: bool = True):
    """Keep ``out/notices`` current from the alert feed; records that can't be read go to ``out/dead_letters``.

    Valid alerts are kept under ``out/received`` by bucket of requests. A micro-batch works out anew the
    notices of the requests it brings alerts for, and rewrites only their buckets.
    """
    prepare(spark)

    def update(batch: DataFrame, number: int) -> None:
        spark = batch.sparkSession
        spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
        checked = materialize(fd.classify(batch, fd.ALERT_FEED))
        folder = f"query={running_query(batch)}/batch={number}"
        fd.invalid_rows(checked, fd.ALERT_FEED).write.mode("overwrite").parquet(f"{out}/dead_letters/{folder}")
        fresh = with_triggers(checked.where(F.col("error").isNull())).withColumn("bucket", _bucket())
        fresh = materialize(fresh)
        if fresh.isEmpty():
            return
        fresh.write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy("bucket").parquet(f"{out}/received/{folder}")
        touched = fresh.select(*REQUEST, "bucket").distinct()
        buckets = [r["bucket"] for r in fresh.select("bucket").distinct().collect()]  # at most BUCKETS
        received = spark.read.schema(fresh.schema).parquet(f"{out}/received").where(F.col("bucket").isin(buckets))
        news = customer_notices(received.join(touched, [*REQUEST, "bucket"], "left_semi")).withColumn("bucket", _bucket())
        try:
            told = spark.read.schema(news.schema).parquet(f"{out}/notices").where(F.col("bucket").isin(buckets))
            news = told.join(touched, [*REQUEST, "bucket"], "left_anti").select(news.columns).unionByName(news)
        except Exception as error:  # the first batch finds no table yet
            if "PATH_NOT_FOUND" not in str(error):
                raise
        materialize(news).write.mode("overwrite").partitionBy("bucket").parquet(f"{out}/notices")

    writer = source.stream(spark).writeStream.foreachBatch(update).option("checkpointLocation", checkpoint)
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def read_notices(spark: SparkSession, out: str) -> DataFrame:
    return spark.read.parquet(f"{out}/notices").select(*NOTICE_COLUMNS)


def start_lag_job(spark: SparkSession, source: Endpoint, out: str, checkpoint: str, *, available_now: bool = True):
    """Count the alerts of each triggering record, by the micro-batch that sent them, under ``out``."""
    prepare(spark)
    records = source.stream(spark).dropDuplicates(["partition", "offset"])
    key = [*SENT_BY, "feed", "trigger_partition", "trigger_offset", "lag"]
    counted = trigger_lags(records).groupBy(*key).agg(F.count(F.lit(1)).alias("alerts"))
    sink = files(out)
    writer = counted.writeStream.outputMode("update").option("checkpointLocation", checkpoint).foreachBatch(
        lambda batch, number: sink.send(batch, running_query(batch), number))
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def read_alert_lag(spark: SparkSession, out: str) -> DataFrame:
    """``alert_lag`` over all records read so far: of each count, the latest and largest holds."""
    counts = spark.read.parquet(out).drop("query", "batch")
    return alert_lag(counts.groupBy(*[c for c in counts.columns if c != "alerts"]).agg(F.max("alerts").alias("alerts")))
