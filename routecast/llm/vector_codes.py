"""Product quantisation: each part of a vector becomes the index of its nearest codebook entry.

Codebooks are learned over all vectors in a fixed number of rounds of integer arithmetic, so that every
run gives the same codes. Each round is one pass over a written table that also holds the distances of
each part to fixed pivots; per task, one row of sums per codebook entry is shuffled.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from routecast.llm.integer_vectors import as_matrix, integer_vectors
from routecast.llm.pivot_search import choose_pivots, nearest_entries, pivot_distances
from routecast.llm.staging import stage

PIVOTS = 12
BATCH = 256  # vectors compared with a codebook at a time


@dataclass
class Codebooks:
    entries: np.ndarray  # part x entry x component
    pivots: np.ndarray  # part x pivot x component

    def assign(self, vectors: np.ndarray, to_pivots: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Entry index and squared distance for every vector and part."""
        parts = len(self.entries)
        vectors, to_pivots = (a.reshape(len(a), parts, -1) for a in (vectors, to_pivots))
        found = [nearest_entries(vectors[:, p], to_pivots[:, p], self.entries[p], self.pivots[p]) for p in range(parts)]
        return np.stack([f[0] for f in found], axis=1), np.stack([f[1] for f in found], axis=1)

    def sha256(self) -> str:
        return hashlib.sha256(",".join(map(str, self.entries.ravel().tolist())).encode()).hexdigest()


def _batches(tables: Iterator[pa.RecordBatch], books: Codebooks) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    parts, _, width = books.entries.shape
    for table in tables:
        for start in range(0, len(table), BATCH):
            rows = table.slice(start, BATCH)
            to_pivots = rows["to_pivots"].flatten().to_numpy().reshape(len(rows), -1)
            yield rows, as_matrix(rows["components"], parts * width), to_pivots


def _with_pivots(books: Codebooks):
    """Adds the distance of each part to each of its pivots."""

    def add(tables: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts, _, width = books.entries.shape
        for table in tables:
            vectors = as_matrix(table["components"], parts * width).reshape(len(table), parts, width)
            distances = np.concatenate([pivot_distances(vectors[:, p], books.pivots[p]) for p in range(parts)], axis=1)
            offsets = np.arange(len(table) + 1, dtype=np.int32) * distances.shape[1]
            yield pa.RecordBatch.from_arrays(
                [*table.columns, pa.ListArray.from_arrays(offsets, distances.ravel())], [*table.schema.names, "to_pivots"])

    return add


def _entry_sums(books: Codebooks):
    """Per part and entry, the number and the sum of the vectors nearest to it in one task."""

    def add_up(tables: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts, size, width = books.entries.shape
        sums, counts = np.zeros((parts * size, width), np.int64), np.zeros(parts * size, np.int64)
        for _, vectors, to_pivots in _batches(tables, books):
            entry = books.assign(vectors, to_pivots)[0] + np.arange(parts) * size
            np.add.at(sums, entry.ravel(), vectors.reshape(-1, width))
            counts += np.bincount(entry.ravel(), minlength=parts * size)
        used = np.flatnonzero(counts)
        columns = {"entry": used, "vectors": counts[used], **{f"c{i}": sums[used, i] for i in range(width)}}
        yield pa.RecordBatch.from_pydict({n: pa.array(c, pa.int64()) for n, c in columns.items()})

    return add_up


def _codes(books: Codebooks):
    def encode(tables: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, vectors, to_pivots in _batches(tables, books):
            entry, error = books.assign(vectors, to_pivots)
            code = [bytes(e).hex() for e in entry.astype(np.uint8)]
            yield pa.RecordBatch.from_pydict({
                "vec_id": rows["vec_id"], "label": rows["label"], "code": pa.array(code, pa.string()),
                "error": pa.array(error.sum(axis=1), pa.int64())})

    return encode


def first_codebooks(rows: DataFrame, parts: int, entries: int) -> Codebooks | None:
    """The parts of the vectors with the smallest ids; None for a table without vectors."""
    dims = rows.agg(F.max(F.size("components"))).first()[0]
    if dims is None:
        return None
    first = rows.select("vec_id", "components").orderBy(F.asc_nulls_last("vec_id"), "components").limit(entries).collect()
    width = max(1, -(-dims // parts))
    matrix = as_matrix(pa.array([r["components"] for r in first], pa.list_(pa.int32())), parts * width)
    books = matrix.reshape(len(first), parts, width).transpose(1, 0, 2)
    return Codebooks(books, np.stack([choose_pivots(b, PIVOTS) for b in books]))


def compress_vectors(
    vectors: DataFrame, parts: int = 4, entries: int = 256, rounds: int = 4, scale: int = 1024, id_col: str = "vec_id",
    vector_col: str = "embedding", label_col: str = "label"
) -> tuple[DataFrame, Codebooks | None]:
    """Codes of all vectors, and the codebooks that turn them back into vectors.

    Returns vec_id, label, ``code`` (two hex digits per part, so ``entries`` is at most 256) and
    ``error``, the squared distance between the integer vector, floor(scale * x), and its entries.
    Codebooks start as the parts of the vectors with the smallest ids (null ids last; of rows with equal
    ids the smaller vector first). In each round an entry becomes the mean of its parts, rounded down;
    an unused one stays. Shorter vectors, and lengths that ``parts`` doesn't divide, are filled up with
    zeros. Vectors left out by ``integer_vectors`` get no row.
    """
    spark = vectors.sparkSession
    rows = stage(integer_vectors(vectors.withColumn("label", F.col(label_col)), scale, id_col, vector_col, "label"), "integer_vectors")
    coded = T.StructType([rows.schema["vec_id"], rows.schema["label"]]).add("code", "string").add("error", "long")
    books = first_codebooks(rows, parts, entries)
    if books is None:
        return spark.createDataFrame([], coded), None
    with_pivots = T.StructType([*rows.schema.fields, T.StructField("to_pivots", T.ArrayType(T.DoubleType()))])
    rows = stage(rows.mapInArrow(_with_pivots(books), with_pivots), "pivot_distances")
    components = [f"c{i}" for i in range(books.entries.shape[-1])]
    sums = "entry long, vectors long, " + ", ".join(f"{c} long" for c in components)
    for _ in range(rounds):
        totals = rows.mapInArrow(_entry_sums(books), sums).groupBy("entry").agg(*[F.sum(c).alias(c) for c in ["vectors", *components]])
        learned = books.entries.copy().reshape(-1, len(components))
        for row in totals.collect():  # at most parts * entries rows
            learned[row["entry"]] = [row[c] // row["vectors"] for c in components]
        books = Codebooks(learned.reshape(books.entries.shape), books.pivots)
    return stage(rows.mapInArrow(_codes(books), coded), "vector_codes"), books
