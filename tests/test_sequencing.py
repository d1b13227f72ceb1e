"""Two-level ordering helpers against plain whole-group windows on random data."""

import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from routecast.operators.sequencing import (
    block_of, next_in_group, positions, prior_count, prior_max,
)


def _data(spark, n=400, seed=3):
    rnd = random.Random(seed)
    rows = [(rnd.choice("ab"), rnd.randrange(0, 50), rnd.randrange(0, 5), i, rnd.random() < 0.3)
            for i in range(n)]
    return spark.createDataFrame(rows, "k string, t int, g int, tie int, flag boolean")


def test_positions_match_row_number(spark):
    df = _data(spark)
    got = positions(df.withColumn("b", F.floor(F.col("t") / 7)), ["k"], "b", ["t", "tie"])
    ref = df.withColumn("ref", F.row_number().over(Window.partitionBy("k").orderBy("t", "tie")))
    joined = got.join(ref, ["k", "t", "tie"])
    assert joined.where(F.col("seq") != F.col("ref")).count() == 0
    assert joined.count() == df.count()


def test_next_prior_and_max_match_whole_windows(spark):
    df = positions(_data(spark).withColumn("b", F.floor(F.col("t") / 7)), ["k"], "b", ["t", "tie"])
    df = df.withColumn("blk", block_of("seq", 3))
    w = Window.partitionBy("k", "g").orderBy("seq")
    wk = Window.partitionBy("k").orderBy("seq").rowsBetween(Window.unboundedPreceding, -1)
    ref = (df.withColumn("ref_next", F.lead("seq").over(w))
           .withColumn("ref_next_t", F.lead("t").over(w))
           .withColumn("ref_count", F.coalesce(F.sum(F.col("flag").cast("long")).over(wk), F.lit(0)))
           .withColumn("ref_max", F.max("tie").over(wk)))
    got = next_in_group(df, ["k", "g"], "seq", "blk", "nx", carry=["t"])
    got = prior_count(got, ["k"], "seq", "blk", "flag", "cnt")
    got = prior_max(got, ["k"], "seq", "blk", "tie", "mx")
    j = got.join(ref.select("k", "seq", "ref_next", "ref_next_t", "ref_count", "ref_max"), ["k", "seq"])
    bad = j.where(~F.col("nx").eqNullSafe(F.col("ref_next")) | ~F.col("nx_t").eqNullSafe(F.col("ref_next_t"))
                  | (F.col("cnt") != F.col("ref_count")) | ~F.col("mx").eqNullSafe(F.col("ref_max")))
    assert bad.count() == 0
    assert j.count() == df.count()


def test_recursive_carry_with_tiny_fanout(spark):
    df = positions(_data(spark, n=300, seed=9).withColumn("b", F.floor(F.col("t") / 5)), ["k"], "b",
                   ["t", "tie"]).withColumn("blk", block_of("seq", 2))
    w = Window.partitionBy("k", "g").orderBy("seq")
    wk = Window.partitionBy("k").orderBy("seq").rowsBetween(Window.unboundedPreceding, -1)
    ref = (df.withColumn("ref_next", F.lead("seq").over(w))
           .withColumn("ref_count", F.coalesce(F.sum(F.col("flag").cast("long")).over(wk), F.lit(0)))
           .withColumn("ref_max", F.max("tie").over(wk)))
    got = next_in_group(df, ["k", "g"], "seq", "blk", "nx", depth=3, fanout=2)
    got = prior_count(got, ["k"], "seq", "blk", "flag", "cnt", depth=3, fanout=2)
    got = prior_max(got, ["k"], "seq", "blk", "tie", "mx", depth=3, fanout=2)
    j = got.join(ref.select("k", "seq", "ref_next", "ref_count", "ref_max"), ["k", "seq"])
    bad = j.where(~F.col("nx").eqNullSafe(F.col("ref_next")) | (F.col("cnt") != F.col("ref_count"))
                  | ~F.col("mx").eqNullSafe(F.col("ref_max")))
    assert bad.count() == 0
