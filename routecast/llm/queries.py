"""The operators applied to whole tables, with the parameters used in production.

Each function takes (spark, folder of the tables). Digest columns are derived from what the
operator returns, so that results can be compared without moving texts.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from routecast.llm import (
    exact_dedup, filter_audit, language_id, near_vectors, packing, personal_data, piece_codec, repeated_passages, sharding,
    similar_texts, top_products, vector_codes,
)


def _table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{sf_dir}/{name}.parquet")


def exact_duplicate_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Groups of documents with the same text, and the one of each that stays."""
    return exact_dedup.exact_duplicates(_table(spark, sf_dir, "documents").select("doc_id", "text"))


def shuffled_document_shards(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All documents in random order over 16 shards of equal row counts."""
    placed = sharding.shuffled_shards(_table(spark, sf_dir, "documents").select("doc_id", "text"), shards=16)
    text = F.coalesce("text", F.lit(""))
    return placed.select(
        "doc_id",
        (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        F.lit("rows").alias("law"),
        "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def encoded_and_decoded_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document as SentencePiece ids, and the text those ids decode to."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as f:
        model = f.read()
    tokens = piece_codec.encode_texts(_table(spark, sf_dir, "documents"), model)
    return piece_codec.decode_ids(tokens, model).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join("ids", " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def packed_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All documents packed into sequences of 2048 tokens."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    packed = packing.pack_documents(_table(spark, sf_dir, "documents"), tokenizer, capacity=2048, end_id=0)
    return packed.select(
        "doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"), "sequence_id", "offset")


def predicted_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The language of every document; a quarter of them is held out from learning to measure accuracy."""
    docs = _table(spark, sf_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    profiles = language_id.learn_profiles(docs.filter(~held_out))
    return language_id.identify_languages(docs, profiles).select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score")


def personal_data_spans(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Personal data in every document: counts by kind, and all spans."""
    docs = _table(spark, sf_dir, "documents").select("doc_id", "text")
    found = personal_data.spans_by_document(docs)
    base = F.filter("spans", lambda s: s["base"])
    joined = lambda spans: F.coalesce(F.array_join(F.transform(
        spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ","), F.lit(""))
    count = lambda kind: F.coalesce(F.size(F.filter("spans", lambda s: s["base"] & (s["kind"] == kind))), F.lit(0)).cast("long")
    return found.select(
        "doc_id",
        *[F.when(F.col("spans").isNull(), F.lit(0)).otherwise(count(k)).cast("long").alias(f"n_{k}") for k in personal_data.BASE_KINDS],
        F.sha2(joined(base), 256).alias("base_sha256"),
        joined(F.col("spans")).alias("spans"),
    )


def documents_without_repeated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document without the passages of 50 words or more that an earlier document has too."""
    docs = _table(spark, sf_dir, "documents").select("doc_id", "text")
    return repeated_passages.remove_repeated_passages(docs, size=50).select(
        "doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def similar_document_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Documents whose sets of five-word n-grams have a Jaccard similarity of 0.8 or more, in groups."""
    return similar_texts.similar_documents(_table(spark, sf_dir, "documents"), threshold=0.8, size=5)


def near_vector_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Embeddings whose cosine is 0.9 or more, in groups."""
    return near_vectors.near_vectors(_table(spark, sf_dir, "embeddings"), threshold=0.9)


def compressed_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every embedding as four bytes, with the error of its code and of all vectors with its label."""
    codes, books = vector_codes.compress_vectors(_table(spark, sf_dir, "embeddings"), parts=4, entries=256, rounds=4, scale=1024)
    by_label = codes.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error"))
    return codes.join(by_label, codes["label"].eqNullSafe(by_label["of"])).select(
        "vec_id", "code", "error", "label_error", F.lit(books.sha256() if books else None).alias("codebooks_sha256"))


def filter_interactions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What five text filters remove at each place of every order, by language."""
    return filter_audit.audit_filters(_table(spark, sf_dir, "documents"), _table(spark, sf_dir, "labels"))


def top_inner_products(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The five embeddings with the largest inner products for every fiftieth embedding."""
    return top_products.top_products(_table(spark, sf_dir, "embeddings"), F.col("vec_id") % 50 == 0, k=5, scale=256)
