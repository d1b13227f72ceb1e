"""SentencePiece BPE encoding and decoding with a table of last tokens.

For every prefix of a word, exactly one vocabulary piece can be the last token of the prefix's
encoding. An automaton finds the pieces that end at each position; the longest one that is
compatible with the last token of the prefix before it is stored. The ids are then read off
backwards. Time is linear in the text, also for words of any length.

Texts are cut before each run of blanks, since no piece has a blank behind another character, and
repeated words are encoded once per worker.
"""

from __future__ import annotations

import re
from array import array
from collections.abc import Iterator
from functools import cached_property, lru_cache
from itertools import groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BLANK = "▁"
# Words and token pairs a worker remembers. Forgetting them costs time, never results.
MEMORY = 200_000
NORMAL, UNKNOWN, CONTROL, BYTE = 1, 2, 3, 6
RUNS = re.compile(f"{BLANK}+[^{BLANK}]*|[^{BLANK}]+")


class PieceCodec:
    """Encoder and decoder for one BPE model with byte fallback, identity normalisation and a dummy prefix."""

    def __init__(self, model: bytes):
        from sentencepiece import sentencepiece_model_pb2 as pb

        proto = pb.ModelProto()
        proto.ParseFromString(model)
        norm = proto.normalizer_spec
        if (proto.trainer_spec.model_type != pb.TrainerSpec.BPE or not proto.trainer_spec.byte_fallback
                or norm.precompiled_charsmap or norm.remove_extra_whitespaces or not norm.add_dummy_prefix):
            raise ValueError("only BPE models with byte fallback, a dummy prefix and no normalisation are supported")
        self.pieces = [p.piece for p in proto.pieces]
        self.kinds = [p.type for p in proto.pieces]
        self.ids = {p.piece: i for i, p in enumerate(proto.pieces) if p.type == NORMAL}
        self.scores = {p.piece: p.score for p in proto.pieces if p.type == NORMAL}
        self.bytes = {int(p.piece[3:5], 16): i for i, p in enumerate(proto.pieces) if p.type == BYTE}
        self.end_id = next(i for i, p in enumerate(self.pieces) if p == "</s>")
        self.alphabet = frozenset(p for p in self.ids if len(p) == 1)
        self.byte_of = {i: b for b, i in self.bytes.items()}
        self.surface = [
            bytes([self.byte_of[i]]) if i in self.byte_of
            else b"" if k == CONTROL else " ⁇ ".encode() if k == UNKNOWN else p.replace(BLANK, " ").encode()
            for i, (p, k) in enumerate(zip(self.pieces, self.kinds))
        ]
        self.compatible: dict[int, bool] = {}  # by left id x vocabulary size + right id
        self.words: dict[str, bytes] = {}

    @cached_property
    def automaton(self):
        """Finds every piece that ends at each character; only encoding needs it."""
        import ahocorasick

        automaton = ahocorasick.Automaton()
        for piece, i in self.ids.items():
            automaton.add_word(piece, (len(piece), i))
        automaton.make_automaton()
        return automaton

    def merged(self, text: str) -> list[str]:
        """Encoding by its definition: merge the best-scored neighbours, leftmost first, until none is left."""
        parts = list(text)
        while len(parts) > 1:
            best, at = None, -1
            for i in range(len(parts) - 1):
                score = self.scores.get(parts[i] + parts[i + 1])
                if score is not None and (best is None or score > best):
                    best, at = score, i
            if best is None:
                break
            parts[at : at + 2] = [parts[at] + parts[at + 1]]
        return parts

    def _pair_fits(self, left: int, right: int) -> bool:
        """Whether the two tokens stay apart when their joined text is encoded."""
        a, b = self.pieces[left], self.pieces[right]
        fits = self.merged(a + b) == [a, b]
        if len(self.compatible) >= 2 * MEMORY:
            self.compatible.clear()
        self.compatible[left * len(self.pieces) + right] = fits
        return fits

    def _known(self, text: str) -> list[int]:
        """Ids of a text whose characters all occur in the vocabulary."""
        last = [-1] * (len(text) + 1)
        starts = last[:]
        fits, vocabulary = self.compatible.get, len(self.pieces)
        for end, (length, token) in self.automaton.iter(text):
            end += 1
            if last[end] < 0:
                start = end - length
                if start:
                    fit = fits(last[start] * vocabulary + token)
                    if fit is None:
                        fit = self._pair_fits(last[start], token)
                    if not fit:
                        continue
                last[end] = token
                starts[end] = start
        ids, at = [], len(text)
        while at:
            ids.append(last[at])
            at = starts[at]
        ids.reverse()
        return ids

    def _word(self, word: str) -> bytes:
        if self.alphabet.issuperset(word):
            return array("i", self._known(word)).tobytes()
        ids: list[int] = []
        known = 0
        for i, char in enumerate(word):
            if char not in self.alphabet:
                ids += self._known(word[known:i]) if i > known else []
                ids += [self.bytes[b] for b in char.encode("utf-8")]
                known = i + 1
        return array("i", ids + (self._known(word[known:]) if known < len(word) else [])).tobytes()

    def encode_bytes(self, text: str | None) -> bytes:
        """Token ids as native 32-bit integers, without an end id."""
        if not text:
            return b""
        text = BLANK + text.replace(" ", BLANK)
        words = text.split(BLANK)
        del words[0]
        words = RUNS.findall(text) if "" in words else [BLANK + w for w in words]
        known = self.words
        found = list(map(known.get, words))
        if None in found:
            if len(known) >= MEMORY:
                known.clear()
            for i, w in enumerate(words):
                if found[i] is None:
                    ids = known.get(w)
                    if ids is None:
                        ids = known[w] = self._word(w)
                    found[i] = ids
        return b"".join(found)

    def encode(self, text: str | None) -> list[int]:
        """Token ids with an end id."""
        return [*array("i", self.encode_bytes(text)), self.end_id]

    def decode(self, ids: list[int]) -> str:
        """Text of the ids: bytes are joined to characters, bad ones become U+FFFD, the dummy blank goes."""
        surface = self.surface
        try:
            text = b"".join([surface[i] for i in ids]).decode("utf-8")
        except UnicodeDecodeError:
            parts = [(b is not None, surface[i]) for i, b in zip(ids, map(self.byte_of.get, ids))]
            text = "".join(
                _characters(b"".join(p for _, p in run)) if is_bytes else b"".join(p for _, p in run).decode("utf-8")
                for is_bytes, run in groupby(parts, key=lambda p: p[0])
            )
        first = next((i for i in ids if self.kinds[i] != CONTROL), None)
        return text[1:] if first is not None and self.pieces[first].startswith(BLANK) else text


def _characters(run: bytes) -> str:
    """UTF-8 text of a run of bytes, one U+FFFD for each byte that is part of no character."""
    out, at = [], 0
    while at < len(run):
        for size in (1, 2, 3, 4):
            try:
                out.append(run[at : at + size].decode("utf-8"))
                at += size
                break
            except UnicodeDecodeError:
                continue
        else:
            out.append("\ufffd")
            at += 1
    return "".join(out)


@lru_cache(maxsize=2)
def codec(model: bytes) -> PieceCodec:
    """The codec of a serialized model, built once per worker."""
    return PieceCodec(model)


def encode_texts(docs: DataFrame, model: bytes, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """doc_id and ``ids`` (array of int, end id included). Null texts encode as empty ones."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = codec(model)
        end = array("i", [coder.end_id]).tobytes()
        for batch in batches:
            for small in slices(batch, 1):
                found = [coder.encode_bytes(t) + end for t in small.column(1).to_pylist()]
                ends = np.cumsum([0, *map(len, found)]) // 4
                ids = pa.array(np.frombuffer(b"".join(found), np.int32))
                lists = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), ids)
                yield pa.RecordBatch.from_arrays([small.column(0), lists], ["doc_id", "ids"])

    return docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text")).mapInArrow(
        encode, "doc_id long, ids array<int>")


def decode_ids(tokens: DataFrame, model: bytes) -> DataFrame:
    """Adds ``decoded`` to a table with a column ``ids``; null ids give an empty text."""

    schema = tokens.drop("decoded").withColumn("decoded", F.lit("")).schema

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = codec(model)
        for batch in batches:
            at = batch.schema.get_field_index("ids")
            texts = []
            for ids in batch.column(at):
                texts.append("" if not ids.is_valid else coder.decode(ids.values.to_numpy().tolist()))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.string())], schema.names)

    return tokens.drop("decoded").mapInArrow(decode, schema)


def slices(batch: pa.RecordBatch, column: int, limit: int = 1 << 20) -> Iterator[pa.RecordBatch]:
    """Cut a batch so that the texts of each part take about ``limit`` bytes, or one long text."""
    if not batch.num_rows:
        return
    sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
    part = np.cumsum(sizes, dtype=np.int64) // limit
    edges = np.flatnonzero(np.diff(part)) + 1
    for start, end in zip([0, *edges], [*edges, batch.num_rows]):
        yield batch.slice(start, end - start)
