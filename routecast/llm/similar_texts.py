"""Texts whose sets of word n-grams are similar, by MinHash banding and exact verification.

Texts with equal n-gram sets form a class and are compared once. Each class gets band hashes; classes
that share one meet in a bucket, and linked buckets form a cluster. The full n-gram sets then go to
their cluster once, where every pair is verified by its Jaccard similarity. Large clusters are cut into
blocks that are compared two at a time. Pairs are counted where they are verified and never written.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from routecast.llm.components import connected_components
from routecast.llm.piece_codec import slices
from routecast.llm.staging import ROW, stage, with_row_keys, without_rows
from routecast.llm.words import mix, words

BLOCK = 3000


def choose_bands(threshold: float, recall: float = 0.9999, max_hashes: int = 192) -> tuple[int, int]:
    """Number of bands and of rows in each: the most selective choice that finds a pair at the
    threshold with probability ``recall`` and needs at most ``max_hashes`` hashes."""
    best = None
    for rows in range(1, max_hashes + 1):
        bands = math.ceil(math.log(1 - recall) / math.log1p(-(threshold**rows))) if threshold < 1 else 1
        if rows * bands <= max_hashes:
            best = (bands, rows)
    if best is None:
        raise ValueError("max_hashes is too small for this recall")
    return best


def gram_sets(texts: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct word n-gram hashes of each text, sorted, and where each text's begin.

    A text with fewer words has one n-gram, all its words; one without words has none.
    """
    found = words(texts)
    counts = np.diff(found.first)
    hashes, inside = found.runs(size)
    text = np.repeat(np.arange(len(counts)), counts)[: len(hashes)][inside]
    hashes = hashes[inside]
    short = np.flatnonzero((counts > 0) & (counts < size))
    whole = [int(mix(np.array([sum(int(h) * 31**k for k, h in enumerate(found.hashes[found.first[i] : found.first[i + 1]])) % 2**64], np.uint64))[0]) for i in short]
    text, hashes = np.append(text, short), np.append(hashes, np.array(whole, np.uint64))
    order = np.lexsort((hashes, text))
    text, hashes = text[order], hashes[order]
    keep = np.append(True, (np.diff(text) > 0) | (hashes[1:] != hashes[:-1])) if len(text) else np.empty(0, bool)
    text, hashes = text[keep], hashes[keep]
    return hashes, np.searchsorted(text, np.arange(len(counts) + 1))


def _signatures(docs: DataFrame, size: int, bands: int, rows: int) -> DataFrame:
    """Row key, doc_id, a digest of the n-gram set and the band hashes; texts without words are left out."""
    rng = np.random.default_rng(23)
    factors = rng.integers(0, 2**63, bands * rows, dtype=np.uint64) * np.uint64(2) + np.uint64(1)

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for small in slices(batch, 1, 1 << 20):
                grams, first = gram_sets(small.column(1), size)
                full = np.flatnonzero(np.diff(first) > 0)
                if not len(full):
                    continue
                at = first[full]
                sums = [np.add.reduceat(mix(grams ^ np.uint64(s)), at) for s in (3, 5)]
                digest = np.stack(sums, axis=1).tobytes()
                hashes = []
                for band in range(bands):
                    total = np.full(len(full), band, np.uint64)
                    for factor in factors[band * rows : (band + 1) * rows]:
                        total = mix(total + np.minimum.reduceat(grams * factor, at))
                    hashes.append(total)
                flat = pa.array(np.stack(hashes, axis=1).view(np.int64).ravel())
                yield pa.RecordBatch.from_arrays([
                    small.column(0).take(pa.array(full)),
                    small.column(2).take(pa.array(full)),
                    pa.array([digest[16 * i : 16 * i + 16] for i in range(len(full))], pa.binary()),
                    pa.ListArray.from_arrays(pa.array(np.arange(len(full) + 1, dtype=np.int32) * bands), flat),
                ], [ROW, "doc_id", "digest", "bands"])

    return docs.select(ROW, "text", "doc_id").mapInArrow(sign, f"{ROW} long, doc_id long, digest binary, bands array<long>")


def verified_links(sets: list[np.ndarray], threshold: float) -> Iterator[tuple[int, np.ndarray]]:
    """For each set, which of all sets have at least this Jaccard similarity with it."""
    sizes = np.array([len(s) for s in sets])
    owner = np.repeat(np.arange(len(sets)), sizes)
    _, gram, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = count[gram] > 1  # the others are in no intersection
    column = np.cumsum(count > 1) - 1
    owner, gram = owner[shared], column[gram[shared]]
    width = int((count > 1).sum())
    common = np.zeros((len(sets), len(sets)), np.float32)
    step = max(256, (16 << 20) // max(1, len(sets)))
    order = np.argsort(gram, kind="stable")
    owner, gram = owner[order], gram[order]
    for at in range(0, width, step):
        low, high = np.searchsorted(gram, (at, at + step))
        part = np.zeros((len(sets), min(step, width - at)), np.float32)
        part[owner[low:high], gram[low:high] - at] = 1
        common += part @ part.T
    for i in range(len(sets)):
        union = sizes[i] + sizes - common[i]
        yield i, common[i] >= threshold * union - 1e-9


def _verify(threshold: float):
    """Compare the classes of one block pair: links of each, and its smallest linked class."""

    def verify(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        _, low, high = key
        rows = rows.sort_values("class_id", ignore_index=True)
        ids, copies, block = (rows[c].to_numpy() for c in ("class_id", "copies", "block"))
        sets = [np.frombuffer(g, np.uint64) for g in rows["grams"]]
        label, links = np.arange(len(ids)), np.zeros(len(ids), np.int64)

        def root(i: int) -> int:
            while label[i] != i:
                label[i] = label[label[i]]
                i = label[i]
            return i

        for i, similar in verified_links(sets, threshold):
            similar[i] = False
            if low != high:
                similar &= block != block[i]  # pairs within a block are compared where it meets itself
            links[i] = copies[similar].sum()
            for j in np.flatnonzero(similar[:i]):
                a, b = root(i), root(int(j))
                label[max(a, b)] = min(a, b)
        linked = np.flatnonzero(links)
        return pd.DataFrame({"class_id": ids[linked], "links": links[linked], "lowest": [ids[root(int(i))] for i in linked]})

    return verify


def _grouped(docs: DataFrame, threshold: float, size: int, recall: float, block: int) -> DataFrame:
    """The columns of ``similar_documents``, the row's key, and ``kept``: whether the row stands for its group.

    ``docs`` has row keys, doc_id and text. Classes go by the row key of their first document.
    """
    bands, rows = choose_bands(threshold, recall)
    signed = stage(_signatures(docs, size, bands, rows), "signatures")
    by_id = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", F.col(ROW).alias("row"))
    classes = stage(
        signed.groupBy("digest").agg(F.min(by_id).alias("first"), F.count(F.lit(1)).alias("copies"))
        .select("digest", F.col("first.row").alias("class_id"), "first", "copies"), "classes")

    in_bands = signed.join(classes.select(F.col("class_id").alias(ROW)), ROW, "left_semi").select(
        F.col(ROW).alias("class_id"), F.explode("bands").alias("band"))
    lowest = in_bands.groupBy("band").agg(F.min("class_id").alias("a"), F.max("class_id").alias("high")).filter("a < high")
    clusters = connected_components(in_bands.join(lowest, "band").select("a", F.col("class_id").alias("b")).distinct())
    members = clusters.select(F.col("node").alias("class_id"), F.col("component").alias("cluster")).join(classes, "class_id")
    blocks = members.groupBy("cluster").agg(F.ceil(F.count(F.lit(1)) / block).cast("int").alias("blocks"))
    members = members.join(blocks, "cluster").select(
        "cluster", "class_id", "copies", "blocks", F.pmod(F.xxhash64("class_id"), F.col("blocks")).cast("int").alias("block"))

    def to_grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for small in slices(batch, 0):
                grams, first = gram_sets(small.column(0), size)
                sets = [grams[a:b].tobytes() for a, b in zip(first[:-1], first[1:])]
                yield pa.RecordBatch.from_arrays([*small.columns[1:], pa.array(sets, pa.binary())], [*small.schema.names[1:], "grams"])

    sets = docs.join(members, docs[ROW] == members["class_id"]).select(
        "text", "cluster", "class_id", "copies", "blocks", "block"
    ).mapInArrow(to_grams, "cluster long, class_id long, copies long, blocks int, block int, grams binary")
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    found = stage(
        sets.withColumn("other", other)
        .withColumn("low", F.least("block", "other")).withColumn("high", F.greatest("block", "other"))
        .select("cluster", "low", "high", "class_id", "copies", "block", "grams")
        .groupBy("cluster", "low", "high").applyInPandas(_verify(threshold), "class_id long, links long, lowest long"),
        "links")
    groups = stage(
        connected_components(found.select(F.col("class_id").alias("a"), F.col("lowest").alias("b")))
        .withColumnRenamed("node", "class_id").join(classes.select("class_id", "first"), "class_id"), "groups")
    heads = groups.groupBy("component").agg(F.min("first").alias("head"))
    groups = groups.join(heads, "component").select("class_id", "head")
    links = found.groupBy("class_id").agg(F.sum("links").alias("links"))
    of_class = (
        classes.join(links, "class_id", "left").join(groups, "class_id", "left")
        .select("digest", F.col("first.doc_id").alias("class_id"), (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"),
                F.coalesce("head", "first").alias("head"))
    )
    placed = signed.select(ROW, "digest").join(of_class, "digest").drop("digest")
    return docs.select(ROW, "doc_id").join(placed, ROW, "left").select(
        ROW, "doc_id", F.coalesce("class_id", "doc_id").alias("class_id"),
        F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), F.coalesce("head.doc_id", "doc_id").alias("group_id"),
        F.coalesce(F.col("head.row") == F.col(ROW), F.lit(True)).alias("kept"))


def similar_documents(
    docs: DataFrame, threshold: float = 0.8, size: int = 5, id_col: str = "doc_id", text_col: str = "text",
    recall: float = 0.9999, block: int = BLOCK,
) -> DataFrame:
    """Every row of ``docs`` with its group of similar texts.

    doc_id, class_id (smallest id with the same set of ``size``-word n-grams), n_links (other
    rows with similarity of at least ``threshold``) and group_id (smallest id reachable over
    such links). Documents without words link with nothing. Ids may be null or repeated; class_id and
    group_id are null where no row of the class or group has an id.
    """
    keyed = with_row_keys(docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text")), "texts")
    return _grouped(keyed, threshold, size, recall, block).drop(ROW, "kept")


def without_similar(docs: DataFrame, threshold: float = 0.8, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with one row, the first one of the smallest id, of each group of similar texts."""
    keyed = with_row_keys(docs, "texts")
    texts = keyed.select(ROW, F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    return without_rows(keyed, _grouped(texts, threshold, 5, 0.9999, BLOCK).filter("not kept"), "similar_texts")
