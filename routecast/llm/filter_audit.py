"""How filters of a text corpus interact: what each one removes at each place of every order.

Documents are counted by the set of filters they fail, in one pass. What remains per part of the corpus
is at most one count per set, from which a decision diagram gives all orders at once.
"""

from __future__ import annotations

from collections import Counter

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from routecast.llm.decision_diagram import CountDiagram, orders_by_swaps
from routecast.llm.staging import stage

WORD_GAP = r"[\x20\x09-\x0D]+"

# Letters of the filters, in the order of their bits.
FILTERS = "ABCDE"
REPEATED = FILTERS.index("E")

STEPS = (
    "part string, filter_order string, step int, kept long, removed long, redundant long, unique_fails long, "
    "good_lost long, toxic_lost long, shapley long"
)


def text_failures(text: Column) -> Column:
    """Bit mask of the filters that a text fails by itself; null counts as empty.

    A: under 200 words. B: under half of the words are distinct. C: over 3% of the characters are capital
    letters A to Z. D: holds one of ``#$%&*|``.
    """
    text = F.coalesce(text, F.lit(""))
    words = F.array_remove(F.split(text, WORD_GAP), "")
    fails = [
        F.size(words) < 200,
        100 * F.size(F.array_distinct(words)) < 50 * F.size(words),
        100 * F.length(F.regexp_replace(text, "[^A-Z]+", "")) > 3 * F.length(text),
        text.rlike(r"[#$%&*|]"),
    ]
    return sum((failed.cast("int") * (1 << bit) for bit, failed in enumerate(fails)), F.lit(0))


def failure_counts(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """part, mask, n, good, toxic: documents of each language by the set of filters they fail.

    E, the last filter, fails a text that a document with a smaller id has too. Among equal texts one
    passes it, the one with the smallest id (null ids count as the largest; of equal ids one passes), so
    equal texts are counted together before any of them moves.
    """
    text = F.coalesce("text", F.lit(""))
    judged = stage(docs.select(
        F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("lang", F.lit("")).alias("part"),
        F.sha2(text, 256).alias("digest"), text_failures(F.col("text")).alias("mask")), "judged_texts")
    marks = labels.filter("doc_id is not null").groupBy(F.col("doc_id").cast("long").alias("doc_id")).agg(
        F.max((F.col("quality") == 1).cast("int")).alias("good"), F.max((F.col("toxic") == 1).cast("int")).alias("toxic"))
    # Rows without an id have no label; they don't take part in the join.
    labelled = judged.filter("doc_id is not null").join(marks, "doc_id", "left").unionByName(
        judged.filter("doc_id is null"), allowMissingColumns=True)
    kinds = ["part", "mask", "good", "toxic"]
    groups = stage(
        labelled.fillna(0, ["good", "toxic"]).groupBy("digest", *kinds)
        .agg(F.count(F.lit(1)).alias("n"), F.min(F.coalesce("doc_id", F.lit(2**63 - 1))).alias("doc_id")), "equal_texts")
    firsts = groups.groupBy("digest").agg(F.min_by(F.struct(*kinds), F.struct("doc_id", *kinds)).alias("first")).select("first.*")
    passing = firsts.groupBy(*kinds).agg(F.count(F.lit(1)).alias("n"))
    repeated = groups.groupBy(*kinds).agg(F.sum("n").alias("n")).unionByName(passing.withColumn("n", -F.col("n")))
    moved = repeated.groupBy(*kinds).agg(F.sum("n").alias("n")).withColumn("mask", F.col("mask") + (1 << REPEATED))
    return moved.unionByName(passing).filter("n > 0").groupBy("part", "mask").agg(
        F.sum("n").alias("n"), F.sum(F.col("n") * F.col("good")).alias("good"), F.sum(F.col("n") * F.col("toxic")).alias("toxic"))


def _audit(counts: pd.DataFrame) -> pd.DataFrame:
    """Every step of every order of the filters, for one part."""
    n = len(FILTERS)
    by_mask = {row.mask: (row.n, row.good, row.toxic) for row in counts.itertuples()}
    fails = [sum(c[0] for mask, c in by_mask.items() if mask >> f & 1) for f in range(n)]
    alone = [by_mask.get(1 << f, (0,))[0] for f in range(n)]
    diagram, removed_in_all, steps = CountDiagram(n, by_mask), Counter(), []
    for order, swapped in orders_by_swaps(n):
        if swapped is not None:
            diagram.swap(swapped)
        name = "".join(FILTERS[f] for f in order)
        for step, (f, (removed, kept)) in enumerate(zip(order, diagram.path_without()), 1):
            removed_in_all[f] += removed[0]
            steps.append((f, name, step, kept[0], removed[0], fails[f] - removed[0], alone[f], *removed[1:]))
    rows = [(counts["part"].iloc[0], *s[1:], removed_in_all[s[0]]) for s in steps]
    return pd.DataFrame(rows, columns=[c.split()[0] for c in STEPS.split(", ")])


def audit_filters(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """One row per part, order of the filters and step: what is kept, removed and lost there.

    ``docs`` has doc_id, text and lang (the part; null and empty are one); ``labels`` has doc_id, quality
    and toxic, where any row of an id counts. ``redundant`` fail the step's filter but were removed
    earlier, ``unique_fails`` fail only that filter, ``good_lost`` and ``toxic_lost`` are removed with
    quality 1 or toxic 1, and ``shapley`` sums the filter's removals over all orders. An empty table has
    no parts.
    """
    return failure_counts(docs, labels).groupBy("part").applyInPandas(_audit, STEPS)
