"""Language identification with hyperdimensional letter profiles.

Every letter has a random vector of +1 and -1. A trigram is bound from its letters' vectors, each
permuted by its place, and a text or a language is the sum (bundle) of its trigrams. A text gets the
language whose bundle has the largest cosine with its own.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from routecast.llm.piece_codec import slices
from routecast.llm.staging import ROW, stage, with_row_keys, without_rows

DIMENSIONS = 1024
LETTERS = 40  # 0 stands for everything between words; a to z have their own places, other letters share the rest
UNDETERMINED = "und"
LABELLED_TEXTS = 20  # so many labelled texts of a size tell how clean texts of that size score


class Space:
    """Letter and trigram vectors; those of trigrams are bound when first seen."""

    def __init__(self, seed: int = 5):
        signs = np.random.default_rng(seed).integers(0, 2, (LETTERS, DIMENSIONS), dtype=np.int8) * 2 - 1
        self.placed = [np.roll(signs, shift, axis=1) for shift in (2, 1, 0)]
        self.rows = np.full(LETTERS**3, -1, np.int32)
        self.vectors = np.empty((0, DIMENSIONS), np.int8)
        self.codes = np.full(0x110000, -1, np.int8)

    def letters(self, text: str) -> np.ndarray:
        """Letter codes of a text in lower case, runs of other characters as one 0."""
        points = np.frombuffer(text.lower().encode("utf-32-le", "replace"), np.uint32)
        codes = self.codes[points]
        if (codes < 0).any():
            for point in np.unique(points[codes < 0]):
                char = chr(point)
                if "a" <= char <= "z":
                    code = 1 + ord(char) - ord("a")
                else:
                    code = 27 + int(point) * 7919 % (LETTERS - 27) if unicodedata.category(char)[0] == "L" else 0
                self.codes[point] = code
            codes = self.codes[points]
        return codes[(codes > 0) | np.append(True, codes[:-1] > 0)] if len(codes) else codes

    def trigrams(self, text: str | None) -> tuple[np.ndarray, np.ndarray]:
        """Distinct trigrams of a text and their counts; none if it has no letter."""
        codes = self.letters(f" {text or ''} ").astype(np.int64)
        if not codes.any():
            return np.empty(0, np.int64), np.empty(0, np.int64)
        counts = np.bincount((codes[:-2] * LETTERS + codes[1:-1]) * LETTERS + codes[2:])
        found = np.flatnonzero(counts)
        return found, counts[found]

    def bundle(self, trigrams: np.ndarray, counts: np.ndarray) -> np.ndarray:
        new = trigrams[self.rows[trigrams] < 0]
        if len(new):
            if len(self.vectors) > 30_000:  # bounds a worker's memory; vectors are bound again when needed
                self.rows[:], self.vectors, new = -1, self.vectors[:0], trigrams
            a, b, c = new // LETTERS**2, new // LETTERS % LETTERS, new % LETTERS
            bound = self.placed[0][a] * self.placed[1][b] * self.placed[2][c]
            self.rows[new] = np.arange(len(self.vectors), len(self.vectors) + len(new))
            self.vectors = np.concatenate([self.vectors, bound])
        return counts.astype(np.float32) @ self.vectors[self.rows[trigrams]].astype(np.float32)


@lru_cache(maxsize=1)
def space() -> Space:
    return Space()


def learn_profiles(labelled: DataFrame, text_col: str = "text", lang_col: str = "lang") -> dict[str, np.ndarray]:
    """A unit vector per language, bundled from all texts of ``labelled``.

    Texts are summed on the executors; the driver gets one vector per language. Rows without a
    language, and texts without letters, teach nothing.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, np.ndarray] = {}
        for batch in batches:
            for lang, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                trigrams, counts = space().trigrams(text)
                totals.setdefault(lang, np.zeros(LETTERS**3))[trigrams] += counts
        for lang, total in totals.items():
            trigrams = np.flatnonzero(total)
            vector = np.zeros(DIMENSIONS)
            for at in range(0, len(trigrams), 4096):
                part = trigrams[at : at + 4096]
                vector += space().bundle(part, total[part])
            yield pa.RecordBatch.from_pydict({
                "lang": [lang] * DIMENSIONS, "dimension": np.arange(DIMENSIONS, dtype=np.int32), "value": vector})

    sums = (
        labelled.filter(F.col(lang_col).isNotNull()).select(lang_col, text_col)
        .mapInArrow(count, "lang string, dimension int, value double")
        .groupBy("lang", "dimension").agg(F.sum("value").alias("value"))
        .groupBy("lang").agg(F.sort_array(F.collect_list(F.struct("dimension", "value"))).alias("values"))
    )
    profiles = {r["lang"]: np.array([v["value"] for v in r["values"]]) for r in sums.collect()}
    return {lang: v / np.linalg.norm(v) for lang, v in sorted(profiles.items()) if v.any()}


def identify_languages(
    docs: DataFrame, profiles: dict[str, np.ndarray], id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """doc_id, lang_pred, score (cosine with the language's profile, 0 to 1) and breadth of every document.

    ``breadth`` is the number of trigrams that the text amounts to if all were equally frequent. It
    says how much a score tells: a word repeated a thousand times has the breadth of that word.
    Texts that are null or have no letter are ``und`` with score 0, as is every text if there are no
    profiles. Only the text is looked at.
    """
    names = list(profiles)
    matrix = np.array([profiles[n] for n in names]).reshape(len(names), DIMENSIONS)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for small in slices(batch, 1):
                langs, scores, breadths = [], [], []
                for text in small.column(1).to_pylist():
                    trigrams, counts = space().trigrams(text)
                    lang, score = UNDETERMINED, 0.0
                    if len(trigrams) and names:
                        vector = space().bundle(trigrams, counts)
                        cosines = matrix @ vector / max(np.linalg.norm(vector), 1e-9)
                        best = int(cosines.argmax())
                        lang, score = names[best], float(np.clip(cosines[best], 0, 1))
                    langs.append(lang)
                    scores.append(score)
                    breadths.append(float(counts.sum()) ** 2 / max(1.0, float((counts.astype(float) ** 2).sum())))
                yield pa.RecordBatch.from_arrays(
                    [small.column(0), pa.array(langs, pa.string()), pa.array(scores, pa.float64()), pa.array(breadths, pa.float64())],
                    ["doc_id", "lang_pred", "score", "breadth"])

    return docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text")).mapInArrow(
        predict, "doc_id long, lang_pred string, score double, breadth double")


def lowest_scores(labelled: DataFrame) -> list[float]:
    """The score that a text of a known language reaches at least, by the binary logarithm of its breadth.

    ``labelled`` has the score and breadth of texts in known languages. The limit is half of what 99
    in 100 of them reach, less the noise of the vectors. A size with few labelled texts has the limit
    of the next smaller one, as scores grow with breadth; below the first limit there is none.
    """
    sizes = labelled.filter("breadth >= 1").groupBy(F.floor(F.log2("breadth")).cast("int").alias("size")).agg(
        F.percentile_approx("score", 0.01).alias("low"), F.count(F.lit(1)).alias("texts"))
    found = {r["size"]: r["low"] / 2 - DIMENSIONS**-0.5 for r in sizes.collect() if r["texts"] >= LABELLED_TEXTS}
    limits = [0.0]
    for size in range(LETTERS.bit_length() * 3):
        limits.append(max(0.0, found.get(size, limits[-1])))
    return limits[1:]


def in_known_languages(
    docs: DataFrame, profiles: dict[str, np.ndarray], text_col: str = "text", lang_col: str = "lang"
) -> DataFrame:
    """``docs`` without texts that have no letters or resemble no language of ``profiles``.

    How much a text has to resemble one follows from the rows of ``docs`` that have a language.
    """
    keyed = with_row_keys(docs, "texts")
    found = stage(identify_languages(keyed, profiles, ROW, text_col).withColumnRenamed("doc_id", ROW), "languages")
    limits = lowest_scores(found.join(keyed.filter(F.col(lang_col).isNotNull()).select(ROW), ROW, "left_semi"))
    size = F.floor(F.log2(F.greatest("breadth", F.lit(1.0)))).cast("int")
    limit = F.element_at(F.array(*map(F.lit, limits)), size + 1)
    return without_rows(keyed, found.filter((F.col("lang_pred") == UNDETERMINED) | (F.col("score") < limit)), "other_languages")
