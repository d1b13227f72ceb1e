"""Settings that jobs apply to a running session."""

from routecast.session import prepare

SIZE = "spark.sql.adaptive.advisoryPartitionSizeInBytes"


def test_tasks_get_small_shares_unless_the_session_chose(spark):
    session = spark.newSession()
    assert prepare(session).conf.get(SIZE) == "16m"
    chosen = spark.newSession()
    chosen.conf.set(SIZE, "32m")
    assert prepare(chosen).conf.get(SIZE) == "32m"


def test_shares_stay_small_when_few_partitions_are_set(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "2")
    rows = prepare(session).range(1000).selectExpr("id % 10 AS k").groupBy("k").count()
    assert ", 512)" in rows._jdf.queryExecution().executedPlan().toString()
