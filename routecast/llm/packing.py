"""Packing documents into token sequences of a fixed length.

Only the lengths matter for packing, and there are at most ``capacity`` of them. So the pieces are
counted by length, and the packing is computed on that bounded histogram: first Martello and Toth's
dominance criterion fixes small sets of lengths that some best packing must contain, then the rest
is packed best-fit, longest first. The result is a short list of runs: "pieces 1000 to 1999 of
length 700 lie at offset 1348 of sequences 5000 to 5999". Each piece finds its place by its rank
among the pieces of its length.
"""

from __future__ import annotations

import bisect
import re
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from routecast.llm.piece_codec import slices
from routecast.llm.staging import stage

MEMORY = 200_000
# A blank next to other white space.
ODD_BLANK = re.compile(r"\s | \s")


# The split pattern of byte-level BPE vocabularies of this kind.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


class ByteTokenizer:
    """Ids of a byte-level BPE vocabulary; words seen before are not encoded again."""

    def __init__(self, path: str):
        import tiktoken
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.specials = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        # The vocabulary writes each byte as one printable character: printable bytes as themselves, the rest from 256 on.
        printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
        rest = [b for b in range(256) if b not in printable]
        byte_of = {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(rest)}
        ranks = {
            bytes(byte_of[c] for c in token): i
            for token, i in self.tokenizer.get_vocab().items() if token not in self.specials
        }
        self.encode_word = tiktoken.Encoding("words", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={}).encode_ordinary
        self.words: dict[str, bytes] = {}

    def ids(self, text: str) -> bytes:
        """Ids as little-endian unsigned 32-bit integers.

        A blank between two other characters always starts a new word, so texts are cut there. Texts
        with other runs of white space at a blank, or with special tokens, are encoded whole.
        """
        if any(s in text for s in self.specials):
            return array("I", self.tokenizer.encode(text, add_special_tokens=False).ids).tobytes()
        words = text.split(" ")
        if "" in words or ODD_BLANK.search(text):
            return array("I", self.encode_word(text)).tobytes()
        words[1:] = [" " + w for w in words[1:]]
        known = self.words
        found = list(map(known.get, words))
        if None in found:
            if len(known) >= MEMORY:
                known.clear()
            for i, w in enumerate(words):
                if found[i] is None:
                    ids = known.get(w)
                    if ids is None:
                        ids = known[w] = array("I", self.encode_word(w)).tobytes()
                    found[i] = ids
        return b"".join(found)


@lru_cache(maxsize=2)
def byte_tokenizer(path: str) -> ByteTokenizer:
    return ByteTokenizer(path)


def tokenized_pieces(
    docs: DataFrame, tokenizer: str, capacity: int, end_id: int, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Token ids of each document and an end id, cut into pieces of at most ``capacity`` tokens.

    The first piece of a cut document holds what is left over, the others are full. ``part`` and
    ``rank`` number the pieces of one length within a task, ``ids`` holds unsigned 32-bit integers.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        coder = byte_tokenizer(tokenizer)
        end, part = np.array([end_id], "<u4").tobytes(), TaskContext.get().partitionId()
        seen = [0] * (capacity + 1)
        for batch in batches:
            for small in slices(batch, 1):
                rows: list[tuple] = []
                for doc, text in zip(small.column(0).to_pylist(), small.column(1).to_pylist()):
                    ids = coder.ids(text or "") + end
                    total, start, piece = len(ids) // 4, 0, 0
                    while start < total:
                        length = (total - start - 1) % capacity + 1
                        rows.append((doc, piece, start, length, part, seen[length], ids[4 * start : 4 * (start + length)]))
                        seen[length] += 1
                        start, piece = start + length, piece + 1
                columns = zip(*rows) if rows else [[]] * 7
                yield pa.RecordBatch.from_arrays([pa.array(list(c), t) for c, t in zip(columns, kinds)], names)

    names = ["doc_id", "piece", "start", "length", "part", "rank", "ids"]
    kinds = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int32(), pa.int64(), pa.binary()]
    return docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text")).mapInArrow(
        encode, "doc_id long, piece int, start long, length long, part int, rank long, ids binary")


class _Counts:
    """How many pieces of each length are left, with the lengths in order."""

    def __init__(self, counts: dict[int, int]):
        self.left = {k: n for k, n in counts.items() if n > 0}
        self.lengths = sorted(self.left)

    def take(self, length: int, n: int) -> None:
        self.left[length] -= n
        if not self.left[length]:
            del self.left[length]
            self.lengths.remove(length)

    def longest(self, limit: int) -> int:
        """The longest length up to ``limit``, or 0."""
        at = bisect.bisect_right(self.lengths, limit)
        return self.lengths[at - 1] if at else 0


def dominating_set(counts: _Counts, length: int, capacity: int) -> tuple[int, ...] | None:
    """Lengths that may fill a sequence with ``length`` in some best packing, if that can be proven.

    A set dominates another if the other's pieces can be put, several at a time, into the places of
    its own. ``length`` is taken as already removed from ``counts``.
    """
    room = capacity - length
    first = counts.longest(room)
    if not first:
        return ()
    if first == room:
        return (first,)  # whatever else fits beside it fits into this piece's place
    smallest = counts.lengths[0]
    second_smallest = smallest if counts.left[smallest] > 1 else next(iter(counts.lengths[1:]), capacity)
    if smallest + second_smallest > room:
        return (first,)  # only single pieces fit, and this is the longest
    third = smallest if counts.left[smallest] > 2 else second_smallest
    if smallest + second_smallest + third > room:  # two pieces at most
        counts_first = counts.left[first]
        others = [x for x in counts.lengths if x != first or counts_first > 1]
        at = bisect.bisect_right(others, room - first)
        if at:
            second = others[at - 1]
            longer = others[at] if at < len(others) else capacity
            if 2 * longer > room:  # the shorter of any two pieces that fit is no longer than ``second``
                return (first, second)
    return None


def pack_lengths(histogram: dict[int, int], capacity: int) -> list[tuple[int, int, int, int, int]]:
    """Runs (length, first rank, pieces, first sequence, offset): consecutive pieces of one length in
    consecutive sequences, at the same offset."""
    counts, placed, runs, sequences = _Counts(histogram), dict.fromkeys(histogram, 0), [], 0

    def put(length: int, n: int, sequence: int, offset: int) -> None:
        runs.append((length, placed[length], n, sequence, offset))
        placed[length] += n

    changed = True
    while changed:
        changed = False
        for length in list(reversed(counts.lengths)):
            while length in counts.left:
                counts.take(length, 1)
                chosen = dominating_set(counts, length, capacity)
                counts.left[length] = counts.left.get(length, 0) + 1
                if counts.left[length] == 1:
                    bisect.insort(counts.lengths, length)
                if chosen is None:
                    break
                group = (length, *chosen)
                # The proof holds again for each further copy while enough pieces of every kind are left.
                spare = 3 if chosen else 0
                times = max(1, min((counts.left[x] - spare) // group.count(x) for x in group))
                offset = 0
                for x in group:
                    put(x, times, sequences, offset)
                    counts.take(x, times)
                    offset += x
                sequences, changed = sequences + times, True

    # Best fit: open runs of sequences by the room they have left.
    rooms: list[tuple[int, int, int]] = []  # room, first sequence, number of sequences
    for length in list(reversed(counts.lengths)):
        left = counts.left[length]
        while left:
            at = bisect.bisect_left(rooms, (length, -1, -1))
            if at == len(rooms):
                each = capacity // length
                full, rest = divmod(left, each)
                for n, times in ((each, full), (rest, 1)):
                    if n and times:
                        for k in range(n):
                            put(length, times, sequences, k * length)
                        if capacity - n * length:
                            bisect.insort(rooms, (capacity - n * length, sequences, times))
                        sequences += times
                left = 0
            else:
                room, sequence, n = rooms.pop(at)
                used = min(n, left)
                put(length, used, sequence, capacity - room)
                if room > length:
                    bisect.insort(rooms, (room - length, sequence, used))
                if used < n:
                    bisect.insort(rooms, (room, sequence + used, n - used))
                left -= used
    return runs


def pack_documents(
    docs: DataFrame, tokenizer: str, capacity: int = 2048, end_id: int = 0, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Where every token of every document goes: one row per piece.

    Returns doc_id, piece, start, length, ids, sequence_id, offset. Null texts count as empty and
    give the end id alone. Rows with null or repeated ids are packed one by one. An empty table gives an
    empty result.
    """
    pieces = stage(tokenized_pieces(docs, tokenizer, capacity, end_id, id_col, text_col), "pieces")
    spark = docs.sparkSession
    # A full piece is a sequence by itself. Its number follows from its task and rank, above all others.
    whole = pieces.filter(F.col("length") == capacity).select(
        "doc_id", "piece", "start", "length", "ids",
        ((F.col("part") + 1) * F.lit(1 << 40) + F.col("rank")).alias("sequence_id"), F.lit(0).cast("long").alias("offset"))
    pieces = pieces.filter(F.col("length") < capacity)
    by_part = pieces.groupBy("part", "length").count()
    before = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    # Written first: Spark then knows its size and moves the token ids only if it is too large to broadcast.
    firsts = stage(by_part.select(
        "part", "length", "count", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("first")), "first_ranks")
    # One row per length: at most ``capacity`` rows, whatever the corpus.
    histogram = {r["length"]: r["n"] for r in firsts.groupBy("length").agg(F.sum("count").alias("n")).collect()}
    runs: dict[int, list[tuple]] = {}
    for length, rank, n, sequence, offset in pack_lengths(histogram, capacity):
        runs.setdefault(length, []).append((rank, n, sequence, offset))
    plan = spark.createDataFrame(
        [(length, *map(list, zip(*found))) for length, found in runs.items()],
        "length long, ranks array<long>, sizes array<long>, sequences array<long>, offsets array<long>",
    )
    # The runs of a length are in order of their first rank, so the last one that starts early enough holds the piece.
    places = plan.select("length", F.posexplode("ranks").alias("i", "run_start"), "sizes", "sequences", "offsets").select(
        "length", "run_start",
        (F.col("run_start") + F.get("sizes", F.col("i"))).alias("run_end"),
        F.get("sequences", F.col("i")).alias("first_sequence"),
        F.get("offsets", F.col("i")).alias("offset"),
    )
    ranked = pieces.join(firsts.drop("count"), ["part", "length"]).withColumn("rank", F.col("rank") + F.col("first"))
    at = (ranked["length"] == places["length"]) & (F.col("rank") >= F.col("run_start")) & (F.col("rank") < F.col("run_end"))
    return whole.unionByName(ranked.join(F.broadcast(places), at).select(
        "doc_id", "piece", "start", ranked["length"], "ids",
        (F.col("first_sequence") + F.col("rank") - F.col("run_start")).alias("sequence_id"), "offset",
    ))
