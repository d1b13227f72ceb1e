"""Removal of word passages that repeat across documents.

A window is ``size`` consecutive words. Each window is sent to a bucket chosen by its minimiser, the
smallest hash among the word n-grams in it. Neighbouring windows mostly share their minimiser, so
they travel together as one packed string; windows with equal words always meet in one bucket,
where sorting them shows the first document that has each.

Only minimisers that occur in two different texts are packed. Where one occurs very often, its windows are
grouped by a digest instead, with partial sums before the shuffle, so no task gathers a hot passage. Either
way the words themselves are compared.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from routecast.llm.piece_codec import slices
from routecast.llm.staging import ROW, stage, with_row_keys
from routecast.llm.words import Words, words

GRAM = 8
HOT = 30_000
# Rows without an id come after all others.
NO_ID = 2**63 - 1


def _minimisers(found: Words, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First window, number of windows and minimiser of every run of windows that share one."""
    grams, _ = found.runs(GRAM)
    _, inside = found.runs(size)
    width, lowest = size - GRAM + 1, grams
    reach = 1
    while reach < width:  # minimum over ``width`` n-grams by doubling
        step = min(reach, width - reach)
        lowest = np.minimum(lowest[:-step], lowest[step:]) if len(lowest) > step else lowest[:0]
        reach += step
    windows = np.flatnonzero(inside)
    if not len(windows):
        return windows, windows, windows
    value = lowest[windows]
    new = np.concatenate([[True], (value[1:] != value[:-1]) | (np.diff(windows) > 1)])
    first = np.flatnonzero(new)
    return windows[first], np.diff(np.append(first, len(windows))), value[first].view(np.int64)


def _super_runs(docs: DataFrame, size: int) -> DataFrame:
    """Row key, doc_id, start, windows and minimiser of each run, and half of the SHA-256 of all words of the text."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for small in slices(batch, 2):
                found = words(small.column(2))
                data = found.data.tobytes()
                first, n, minimiser = _minimisers(found, size)
                text = np.searchsorted(found.first, first, side="right") - 1
                whole = np.zeros((len(small), 2), np.int64)
                for t in np.unique(text):
                    own = data[found.starts[found.first[t]] : found.ends[found.first[t + 1] - 1]]
                    whole[t] = np.frombuffer(hashlib.sha256(b" ".join(own.split())).digest()[:16], np.int64)
                yield pa.RecordBatch.from_arrays(
                    [small.column(0).take(pa.array(text)), small.column(1).take(pa.array(text)),
                     pa.array((first - found.first[text]).astype(np.int32)), pa.array(n.astype(np.int32)), pa.array(minimiser),
                     pa.array(whole[text, 0]), pa.array(whole[text, 1])],
                    [ROW, "doc_id", "start", "windows", "minimiser", "text_hash", "text_check"])

    return docs.mapInArrow(
        scan, f"{ROW} long, doc_id long, start int, windows int, minimiser long, text_hash long, text_check long")


def _packed(docs_with_runs: DataFrame, size: int) -> DataFrame:
    """The words of each run as one string; the windows of hot minimisers one by one, with a digest."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["minimiser", "digest", ROW, "doc_id", "start", "packed"]
        kinds = [pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.int32(), pa.binary()]
        for batch in batches:
            for small in slices(batch, 2):
                found = words(small.column(2))
                digests = found.runs(size, 1)[0].view(np.int64)
                data = found.data.tobytes()
                rows = []
                for key, doc, at, runs in zip(small.column(0).to_pylist(), small.column(1).to_pylist(), found.first, small.column(3).to_pylist()):
                    for run in runs:
                        a = int(at) + run["start"]
                        b = a + run["windows"] + size - 2
                        if run["hot"]:
                            rows += [(run["minimiser"], int(digests[i]), key, doc, i - int(at),
                                      b" ".join(data[found.starts[i] : found.ends[i + size - 1]].split()))
                                     for i in range(a, a + run["windows"])]
                        else:
                            rows.append((run["minimiser"], None, key, doc, run["start"], data[found.starts[a] : found.ends[b]]))
                columns = zip(*rows) if rows else [[]] * 6
                yield pa.RecordBatch.from_arrays([pa.array(list(c), t) for c, t in zip(columns, kinds)], names)

    return docs_with_runs.mapInArrow(pack, f"minimiser long, digest long, {ROW} long, doc_id long, start int, packed binary")


def _bucket_repeats(size: int):
    """Windows of one sorted bucket whose words occur in an earlier document."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, seen = None, set()
        for batch in batches:
            out = []
            for minimiser, doc, key, start, packed in zip(*(c.to_pylist() for c in batch.columns)):
                if minimiser != current:
                    current, seen = minimiser, {}
                parts = packed.split()
                run = None
                for i in range(len(parts) - size + 1):
                    window = b" ".join(parts[i : i + size])
                    if seen.setdefault(window, doc) < doc:  # rows come in order of doc_id
                        if run is None:
                            run = i
                    elif run is not None:
                        out.append((key, start + run, start + i - 1 + size))
                        run = None
                if run is not None:
                    out.append((key, start + run, start + len(parts)))
            columns = zip(*out) if out else [[]] * 3
            yield pa.RecordBatch.from_arrays(
                [pa.array(list(c), t) for c, t in zip(columns, (pa.int64(), pa.int32(), pa.int32()))], [ROW, "start", "end"])

    return find


def _hot_repeats(windows: DataFrame, size: int) -> DataFrame:
    """Windows whose words occur in an earlier document, from one row per window.

    Digests are joined, not words. Where windows of different words share a digest, which is rare, its
    windows are joined by their words.
    """
    first = stage(windows.groupBy("digest").agg(
        F.min("doc_id").alias("first_id"), (F.min("packed") != F.max("packed")).alias("mixed")), "first_windows")
    plain = windows.join(first.filter("not mixed"), "digest")
    mixed = windows.join(first.filter("mixed").select("digest"), "digest")
    by_words = mixed.join(mixed.groupBy("packed").agg(F.min("doc_id").alias("first_id")), "packed")
    found = [ROW, "start", "doc_id", "first_id"]
    return plain.select(found).unionByName(by_words.select(found)).filter("doc_id > first_id").select(
        ROW, "start", (F.col("start") + size).alias("end"))


def repeated_ranges(docs: DataFrame, size: int = 50, hot: int = HOT) -> DataFrame:
    """Word ranges (row key, start, end) whose windows also occur in a document with a smaller id.

    ``docs`` has row keys, doc_id (not null) and text. Ranges may overlap. ``hot`` only decides how
    windows are grouped.
    """
    runs = stage(_super_runs(docs, size), "window_runs")
    # Documents of equal words repeat the first of them as a whole; only passages of different texts are packed.
    same = ["text_hash", "text_check", "windows"]
    texts = runs.groupBy(ROW, "doc_id", *same[:2]).agg(F.sum("windows").alias("windows"))
    originals = texts.groupBy(same).agg(F.min("doc_id").alias("first_id"), F.count(F.lit(1)).alias("n")).filter("n > 1")
    copies = texts.join(originals, same).filter("doc_id > first_id").select(
        ROW, F.lit(0).alias("start"), (F.col("windows") + size - 1).cast("int").alias("end"))
    differ = " or ".join(f"min({c}) < max({c})" for c in same[:2])
    shared = (
        runs.groupBy("minimiser").agg(F.expr(differ).alias("differ"), F.count(F.lit(1)).alias("n"))
        .filter("differ").select("minimiser", (F.col("n") > hot).alias("hot"))
    )
    by_row = (
        runs.select(ROW, "start", "windows", "minimiser").join(shared, "minimiser")
        .groupBy(ROW).agg(F.collect_list(F.struct("start", "windows", "minimiser", "hot")).alias("runs"))
    )
    packed = stage(_packed(docs.join(by_row, ROW).select(ROW, "doc_id", "text", "runs"), size), "packed_windows")
    in_buckets = (
        packed.filter("digest is null").select("minimiser", "doc_id", ROW, "start", "packed")
        .repartition("minimiser").sortWithinPartitions("minimiser", "doc_id", ROW, "start")
        .mapInArrow(_bucket_repeats(size), f"{ROW} long, start int, end int")
    )
    return copies.unionByName(in_buckets).unionByName(_hot_repeats(packed.filter("digest is not null"), size))


def remove_repeated_passages(
    docs: DataFrame, size: int = 50, id_col: str = "doc_id", text_col: str = "text", hot: int = HOT
) -> DataFrame:
    """doc_id, n_words, n_removed and ``kept``, the words that stay joined by single spaces.

    A word goes if it is covered by a window of ``size`` words that also starts in a document with a
    smaller id, judged on the texts as given. Rows with equal ids take nothing from each other, and rows
    without an id count as having the largest one. Null texts, and texts of blanks, have no words.
    """
    docs = with_row_keys(docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text")), "texts")
    ordered = docs.select(ROW, F.coalesce("id", F.lit(NO_ID)).alias("doc_id"), "text")
    ranges = repeated_ranges(ordered, size, hot).groupBy(ROW).agg(F.collect_list(F.struct("start", "end")).alias("ranges"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for small in slices(batch, 1):
                totals, removed, kept = [], [], []
                for text, spans in zip(small.column(1).to_pylist(), small.column(2).to_pylist()):
                    parts = (text or "").encode().split()
                    n = len(parts)
                    if spans:
                        change = np.zeros(n + 1, np.int64)
                        np.add.at(change, [s["start"] for s in spans], 1)
                        np.add.at(change, [s["end"] for s in spans], -1)
                        parts = [parts[i] for i in np.flatnonzero(np.cumsum(change[:-1]) == 0)]
                    totals.append(n)
                    removed.append(n - len(parts))
                    kept.append(b" ".join(parts).decode())
                yield pa.RecordBatch.from_arrays(
                    [small.column(0), pa.array(totals, pa.int64()), pa.array(removed, pa.int64()), pa.array(kept, pa.string())],
                    ["doc_id", "n_words", "n_removed", "kept"])

    return docs.join(ranges, ROW, "left").select("id", "text", "ranges").mapInArrow(cut, "doc_id long, n_words long, n_removed long, kept string")
