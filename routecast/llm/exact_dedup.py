"""Exact duplicate texts, found by merging sorted runs of text digests up a tree.

Every partition starts with a run of (digest, best document, copies). The runs are exchanged in
rounds: with ``fan_in`` F and F^m virtual partitions, round k moves a record to the partition whose
k-th base-F digit is that of the digest's home, and merges the runs that meet there. After m rounds
each digest is at home. A merge sees at most F records of one digest, however many copies a text
has, so a text that makes up a third of the corpus costs no task more than others do.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from routecast.llm.staging import ROW, shuffle_width, stage, with_row_keys, without_rows

# Blanks that do not count when texts are compared: space, tab, line feed, vertical tab, form feed, return.
BLANKS = r"[\x20\x09-\x0D]+"
# Two records only merge if all of these agree: SHA-256, an independent 64-bit hash and the length.
IDENTITY = ["digest", "check", "n_bytes"]


def normalized(text: Column) -> Column:
    """The text without any blanks; null counts as empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), BLANKS, "")


def _merge(runs: DataFrame) -> DataFrame:
    """Merge the runs that met in a virtual partition, keeping each digest's best document."""
    return runs.groupBy("slot", *IDENTITY).agg(F.max("best").alias("best"), F.sum("copies").alias("copies"))


def merge_runs(digests: DataFrame, width: int, fan_in: int = 16) -> DataFrame:
    """One row per distinct text: its identity, ``best`` (length, negated id and row key) and ``copies``."""
    rounds = max(1, math.ceil(math.log(max(2, width), fan_in) - 1e-9))
    radix = max(2, math.ceil(width ** (1 / rounds) - 1e-9))
    home = F.pmod(F.col("check"), F.lit(radix**rounds))
    runs = digests.select(
        *IDENTITY,
        F.struct("n_chars", (-F.col("doc_id")).alias("neg_id"), (-F.col(ROW)).alias("neg_row")).alias("best"),
        F.lit(1).cast("long").alias("copies"),
        F.pmod(F.spark_partition_id(), F.lit(radix**rounds)).cast("long").alias("slot"),
    )
    for k in range(rounds):
        step = radix**k
        digit = lambda c: F.pmod(F.floor(c / step), F.lit(radix))
        runs = _merge(runs.withColumn("slot", F.col("slot") + (digit(home) - digit(F.col("slot"))) * step))
    return runs.drop("slot")


def _placed(docs: DataFrame, row: Column, id_col: str, text_col: str, fan_in: int = 16) -> DataFrame:
    """The columns of ``exact_duplicates`` and the row's key, which is distinct and not null."""
    text = normalized(F.col(text_col))
    digests = stage(
        docs.select(
            row.alias(ROW),
            F.col(id_col).cast("long").alias("doc_id"),
            F.length(F.coalesce(F.col(text_col), F.lit(""))).alias("n_chars"),
            text.alias("plain"),
        ).select(
            ROW, "doc_id", "n_chars", F.octet_length("plain").alias("n_bytes"),
            F.unhex(F.sha2("plain", 256)).alias("digest"), F.xxhash64("plain").alias("check"),
        ),
        "exact_duplicates",
    )
    repeated = (
        merge_runs(digests, shuffle_width(docs.sparkSession), fan_in)
        .filter("copies > 1")
        .select(*IDENTITY, (-F.col("best.neg_id")).alias("keep_id"), (-F.col("best.neg_row")).alias("keep_row"),
                F.col("copies").alias("group_size"))
    )
    return digests.join(repeated, IDENTITY, "left").select(
        ROW,
        "doc_id",
        F.when(F.col("keep_row").isNull(), F.col("doc_id")).otherwise(F.col("keep_id")).alias("keep_id"),
        F.coalesce("group_size", F.lit(1).cast("long")).alias("group_size"),
        F.coalesce(F.col("keep_row") == F.col(ROW), F.lit(True)).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
    )


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", fan_in: int = 16) -> DataFrame:
    """Which documents have the same text, blanks aside, and which of them stays.

    Of equal texts the longest original stays, then the smallest id, and one row of those that share
    it; rows without an id come last. Null texts count as empty, and all empty texts are equal. Other
    columns of ``docs`` are ignored.

    Returns one row per row of ``docs``: doc_id, keep_id (null if the text that stays has no id),
    group_size, kept, text_sha256 (of the text without blanks).
    """
    return _placed(docs, F.monotonically_increasing_id(), id_col, text_col, fan_in).drop(ROW)


def without_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with one document of each exact text, all columns unchanged."""
    keyed = with_row_keys(docs, "texts")
    return without_rows(keyed, _placed(keyed, F.col(ROW), id_col, text_col).filter("not kept"), "exact_copies")
