"""Daily messages to customers: where each of their requests stood at the end of a day.

Re-plan alerts are counted, not built. A request that holds a travel is alerted on every update of its
route, so running numbers of the updates give the alerts of a day, and the last of these updates is
looked up by its number.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from routecast.operators.alerts import DEPARTED, AlertRules
from routecast.operators.event_log import ROUTE

DIGEST_COLUMNS = [
    "customer_id", "day", *ROUTE, "id", "alerts", "travel_id", "travel_type", "departure_time", "arrival_time", "reason",
    "last_alert_ts",
]


def _told(seq: Column, travel: Column, event_ts: Column, reason: str | None = None) -> Column:
    """What an alert says, in the order of alerts."""
    return F.struct(
        seq.alias("seq"), event_ts.alias("last_alert_ts"), F.lit(reason).cast("string").alias("reason"),
        *[travel[c].alias(c) for c in ("travel_id", "travel_type", "departure_time", "arrival_time")])


def daily_digests(rules: AlertRules, customers: DataFrame) -> DataFrame:
    """One row per customer, UTC day, route and request id with at least one alert (``DIGEST_COLUMNS``).

    ``customers`` names the customer of each request record (partition, offset). An alert belongs to the
    customer of the latest request record of its route and id: a later record ends what the earlier one
    held, so all alerts of one activation belong to one customer. Alerts of guests, whose customer is
    null, are left out. The travel is that of the day's last alert.
    """
    owned = rules.activations().join(
        customers.where(F.col("customer_id").isNotNull()).select(F.struct("partition", "offset").alias("asked_by"), "customer_id"),
        "asked_by")
    key = ["customer_id", *ROUTE, "id"]
    opening = F.col("first.trigger")
    opened = owned.select(*key, F.to_date(opening["event_ts"]).alias("day"), F.lit(1).cast("bigint").alias("alerts"),
                          _told(opening["seq"], F.col("first.travel"), opening["event_ts"]).alias("told"))
    close = F.col("close")
    departed = owned.where("ended_by_close").select(
        *key, F.to_date(close["event_ts"]).alias("day"), F.lit(1).cast("bigint").alias("alerts"),
        _told(close["seq"], close["prev_best"], close["event_ts"], DEPARTED).alias("told"))

    updates = rules.epochs.where(F.col("kind") == "update").select(
        *ROUTE, F.col("updates").alias("number"), F.to_date("event_ts").alias("day"), "seq", "best", "event_ts")
    days = updates.groupBy(*ROUTE, "day").agg(F.min("number").alias("day_first"), F.max("number").alias("day_last"))
    first, last = F.col("first_replan"), F.col("first_replan") + F.col("replans") - 1
    replanned = owned.where(F.col("replans") > 0).select(*key, first.alias("first"), last.alias("last"))
    # The days of the first and last re-plan are found by their numbers, and the days between are listed.
    day_of = lambda name: updates.select(*ROUTE, F.col("number").alias(name), F.col("day").alias(f"{name}_day"))
    by_day = (
        replanned.join(day_of("first"), [*ROUTE, "first"]).join(day_of("last"), [*ROUTE, "last"])
        .withColumn("day", F.explode(F.sequence("first_day", "last_day"))).join(days, [*ROUTE, "day"])
        .select(*key, "day", F.greatest("first", "day_first").alias("from"), F.least("last", "day_last").alias("number"))
    )
    again = by_day.join(updates.drop("day"), [*ROUTE, "number"]).select(
        *key, "day", (F.col("number") - F.col("from") + 1).alias("alerts"),
        _told(F.col("seq"), F.col("best"), F.col("event_ts")).alias("told"))
    return (
        opened.unionByName(departed).unionByName(again).groupBy(*key, "day")
        .agg(F.sum("alerts").alias("alerts"), F.max("told").alias("told"))
        .select("*", "told.*").select(*DIGEST_COLUMNS)
    )
