"""What the consumers of published alerts need: news for customers, and the lag of the job that sent them.

Alerts come at least once. Both results depend on the set of records alone, not on when they arrived.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from routecast.operators.event_log import ROUTE
from routecast.operators.published import last_header, numeric_header
from routecast.operators.sequencing import coarser, next_in_group, prior_sums

REQUEST = [*ROUTE, "id"]
TOLD = ["travel_id", "departure_time", "arrival_time", "reason"]
NOTICE_COLUMNS = ["id", *ROUTE, "travel_id", "travel_type", "departure_time", "arrival_time", "reason", "event_ts", "partition", "offset"]
TRIGGER = ["trigger-feed", "trigger-partition", "trigger-offset"]
SENT_BY = ["run_id", "batch_id", "batch_time"]

# Places beyond a partition's largest offset: records of all partitions in one order.
PARTITION_STRIDE = 1 << 42


def with_triggers(alerts: DataFrame) -> DataFrame:
    """Decoded alerts with ``trigger``, the place of the record that caused each; null if a header is missing."""
    parts = [last_header(name) for name in TRIGGER]
    known = parts[0].isNotNull() & parts[1].isNotNull() & parts[2].isNotNull()
    return alerts.select(*NOTICE_COLUMNS, F.when(known, F.struct(*[p.alias(n) for p, n in zip(parts, "fpo")])).alias("trigger"))


def customer_notices(alerts: DataFrame) -> DataFrame:
    """The alerts that bring news (``NOTICE_COLUMNS``), from ``with_triggers`` rows.

    A request's records apply by partition and offset. One whose trigger an earlier record names too is a
    repeat. Of the rest, the first one and those that differ from the one before in ``TOLD`` are news. Each
    record is compared with its successor within blocks of places, so that no request needs a task of its own.
    """
    alert = F.struct(*NOTICE_COLUMNS)
    placed = alerts.dropDuplicates(["partition", "offset"]).select(
        *REQUEST, "trigger", (F.col("partition") * F.lit(PARTITION_STRIDE) + F.col("offset")).alias("seq"), alert.alias("alert"))
    sent_once = placed.where("trigger is not null").groupBy(*REQUEST, "trigger").agg(F.min(F.struct("seq", "alert")).alias("a"))
    rows = placed.where("trigger is null").select(*REQUEST, "seq", "alert").unionByName(
        sent_once.select(*REQUEST, "a.seq", "a.alert")).withColumn("block", coarser("seq"))
    told = lambda column: F.struct(*[F.col(f"{column}.{c}").alias(c) for c in TOLD])
    later = next_in_group(rows, REQUEST, "seq", "block", "next", carry=["alert"], depth=1)
    changed = later.where(F.col("next").isNotNull() & ~told("alert").eqNullSafe(told("next_alert"))).select("next_alert.*")
    first = rows.groupBy(*REQUEST).agg(F.min(F.struct("seq", "alert")).alias("a")).select("a.alert.*")
    return first.unionByName(changed)


def trigger_lags(records: DataFrame) -> DataFrame:
    """Published records by the micro-batch that sent them and the record that caused them, with their lag.

    Records that name none of these, or not readably, are left out.
    """
    milliseconds = numeric_header("batch-time", 15, "bigint")
    found = records.select(
        last_header("run-id").alias("run_id"), numeric_header("batch-id", 15, "bigint").alias("batch_id"),
        F.timestamp_millis(milliseconds).alias("batch_time"), last_header("trigger-feed").alias("feed"),
        numeric_header("trigger-partition", 15, "bigint").alias("trigger_partition"),
        numeric_header("trigger-offset", 15, "bigint").alias("trigger_offset"),
        (milliseconds * 1000 - F.unix_micros("event_ts")).alias("lag"))
    return found.dropna()


def alert_lag(triggers: DataFrame) -> DataFrame:
    """Alerts, distinct triggering records and their lags in microseconds, per micro-batch.

    ``triggers`` counts the ``alerts`` of each row of ``trigger_lags``. ``p95_lag_us`` is the smallest lag
    that at least 95% of the records do not exceed, found by running counts over minutes of lag.
    """
    by_lag = triggers.groupBy(*SENT_BY, "lag").agg(F.sum("alerts").alias("alerts"), F.count(F.lit(1)).alias("n"))
    totals = by_lag.groupBy(*SENT_BY).agg(
        F.sum("alerts").alias("alerts"), F.sum("n").alias("records"), F.min("lag").alias("min_lag_us"), F.max("lag").alias("max_lag_us"))
    minute = F.floor(F.col("lag") / F.lit(60_000_000)).cast("bigint")
    running = prior_sums(by_lag.drop("alerts").withColumn("minute", minute), SENT_BY, "lag", "minute", {"n": "before"})
    reached = running.join(totals, SENT_BY).where(100 * (F.col("before") + F.col("n")) >= 95 * F.col("records"))
    return reached.groupBy(*SENT_BY).agg(
        F.first("alerts").alias("alerts"), F.first("records").alias("records"), F.first("min_lag_us").alias("min_lag_us"),
        F.min("lag").alias("p95_lag_us"), F.first("max_lag_us").alias("max_lag_us"))
