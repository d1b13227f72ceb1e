"""The whole corpus pipeline on small made-up tables."""

import os
import random

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
WORDS = {
    "en": "the river was wide and cold but they went on through the night with light and thought".split(),
    "de": "der Fluss war breit und kalt aber sie gingen durch die Nacht mit Licht und Gedanken über Wälder".split(),
}


def _run(spark, folder, rows):
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{folder}/documents.parquet")
    return corpus_pipeline.run(spark, str(folder)).collect()


def test_every_stage_takes_effect(spark, tmp_path):
    rng = random.Random(3)
    prose = lambda lang, n: " ".join(rng.choice(WORDS[lang]) for _ in range(n))
    texts = {i: (prose(lang, 120), lang) for i, lang in enumerate(["en", "de"] * 20)}
    texts[50] = (texts[2][0].replace(" ", "  "), "en")  # an exact copy, blanks aside, and longer
    texts[51] = (texts[4][0] + " end", None)  # a near copy
    texts[52] = (texts[5][0].split(" ", 60)[-1] + " write to someone@example.com " + prose("de", 90), "de")  # made-up address
    texts |= {60: (None, "en"), 61: ("", None), 62: ("12 34 !", "de")}
    long = (prose("en", 3000), "en")
    rows = [(i, t, lang, None, len(t or "")) for i, (t, lang) in texts.items()]
    rows += [(None, prose("en", 150), "en", "x", 1), (70, *long, "x", None), (70, *long, "x", None)]
    packed = _run(spark, tmp_path, rows)
    kept = {r.doc_id for r in packed}
    assert kept == set(texts) - {2, 51, 60, 61, 62} | {None, 70}
    assert sum(r.start == 0 for r in packed if r.doc_id == 70) == 1
    places = sorted((r.sequence_id, r.offset, r.length) for r in packed)
    for (s, o, n), (next_s, next_o, _) in zip(places, places[1:]):
        assert next_o == (o + n if s == next_s else 0) and o + n <= 2048


def test_stages_delete_only_what_the_next_one_does_not_read(spark, tmp_path):
    docs = spark.createDataFrame([(i, f"text {i % 3}", "en", None, 6) for i in range(9)], SCHEMA)
    first = corpus_pipeline.drop_exact_copies(spark, docs, "")
    second = corpus_pipeline.drop_exact_copies(spark, first, "")  # reads tables that the first call wrote
    second.write.parquet(str(tmp_path / "written"))
    left = set(first.inputFiles())
    third = corpus_pipeline.drop_exact_copies(spark, spark.read.parquet(str(tmp_path / "written")), "")
    assert third.count() == 3 and left
    assert not any(os.path.exists(f.removeprefix("file://")) for f in second.inputFiles())


def test_empty_table(spark, tmp_path):
    assert _run(spark, tmp_path, []) == []
