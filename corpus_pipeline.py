"""From raw documents to packed training sequences, in five stages.

Each stage works on what the one before kept, and its result is written before the next one reads
it: a stage starts by deleting what the one before wrote on its way. All stages but the last return the
columns of ``documents``.
"""

from __future__ import annotations

import os
from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from routecast.llm import exact_dedup, language_id, packing, personal_data, similar_texts
from routecast.llm.staging import delete_unread, recorded_folders, stage

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]

# Folders that the last stage wrote on its way to its result.
_passed: list[str] = []


def _in_turn(apply: Stage) -> Stage:
    """Delete what the stage before left behind, unless ``docs`` was not written and still needs it."""

    @wraps(apply)
    def run_stage(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
        delete_unread(spark, _passed, docs)
        with recorded_folders() as written:
            result = apply(spark, docs, sf_dir)
        _passed[:] = written
        return result

    return run_stage


@_in_turn
def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without letters and those in no language that the corpus is labelled with."""
    return language_id.in_known_languages(docs, language_id.learn_profiles(docs))


@_in_turn
def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the longest document of each text, blanks aside."""
    return exact_dedup.without_duplicates(docs)


@_in_turn
def drop_similar_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group whose five-word n-grams have a similarity of 0.8 or more."""
    return similar_texts.without_similar(docs, threshold=0.8)


@_in_turn
def redact_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data by its kind, and count the characters anew."""
    return personal_data.redact(docs).withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


@_in_turn
def pack_into_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document, each piece with its place in a sequence of 2048 tokens."""
    return packing.pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), capacity=2048)


STAGES = [
    ("known languages", keep_known_languages),
    ("exact copies", drop_exact_copies),
    ("similar texts", drop_similar_texts),
    ("personal data", redact_personal_data),
    ("packing", pack_into_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the table ``documents`` of a folder.

    Null texts and ids are kept up to the language stage, which drops texts without letters. What a
    stage wrote on its way is deleted when the next one starts. An empty table gives an empty result.
    """
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, apply in STAGES[:-1]:
        docs = stage(apply(spark, docs, sf_dir), name.replace(" ", "_"))
    return STAGES[-1][1](spark, docs, sf_dir)
