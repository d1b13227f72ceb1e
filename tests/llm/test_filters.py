"""The filter audit against a plain count of every order."""

import itertools
import re
from collections import defaultdict

from routecast.llm.decision_diagram import CountDiagram, orders_by_swaps
from routecast.llm.filter_audit import audit_filters

DOCS = "doc_id long, text string, lang string, extra map<string, int>"


def expected(docs, labels):
    """Rows of the audit by plain loops over all documents, for distinct ids."""
    good, toxic = ({i for i, *marks in labels if i is not None and marks[place] == 1} for place in (0, 1))
    text = {i: t or "" for i, t, *_ in docs}
    first = {}
    for i in sorted(text, key=lambda i: (i is None, i)):
        first.setdefault(text[i], i)
    parts = defaultdict(dict)
    for i, t, lang, *_ in docs:
        t = t or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", t)
        parts[lang or ""][i] = {letter for letter, fails in zip("ABCDE", (
            len(words) < 200, 100 * len(set(words)) < 50 * len(words), 100 * len(re.findall("[A-Z]", t)) > 3 * len(t),
            re.search(r"[#$%&*|]", t), first[t] != i)) if fails}
    rows = {}
    for part, fails in parts.items():
        total = defaultdict(int)
        for order in map("".join, itertools.permutations("ABCDE")):
            left = set(fails)
            for step, letter in enumerate(order, 1):
                gone = {i for i in left if letter in fails[i]}
                left -= gone
                total[letter] += len(gone)
                every = sum(letter in f for f in fails.values())
                rows[part, order, step] = [len(left), len(gone), every - len(gone), sum(f == {letter} for f in fails.values()),
                                           len(gone & good), len(gone & toxic)]
        for (p, order, step), row in rows.items():
            if p == part:
                row.append(total[order[step - 1]])
    return rows


def test_every_order_equals_plain_counts(spark):
    long = " ".join(f"word{i}" for i in range(250))
    texts = [long, long, long + " #", "same " * 300, "same " * 300 + "&", "SHOUT " * 210, "short", "", None, " \t\n", long.upper(),
             long + " x", long + " ÄÖÜ", "A" * 5, "a|b", None]
    docs = [(i, t, lang, {"a": i}) for i, (t, lang) in enumerate(itertools.product(texts, ["en", "de", None, ""]))]
    docs.append((None, long, "en", None))
    labels = [(i, i % 2, i % 3 // 2) for i in range(0, len(docs), 2)] + [(1, None, 1), (None, 1, 1), (9999, 1, 1)]
    got = audit_filters(spark.createDataFrame(docs, DOCS), spark.createDataFrame(labels, "doc_id long, quality int, toxic int")).collect()
    assert {(r.part, r.filter_order, r.step): list(r[3:]) for r in got} == expected(docs, labels)
    assert len(got) == 3 * 120 * 5


def test_repeated_rows_and_empty_tables(spark):
    labels = spark.createDataFrame([(1, 1, 0), (1, 0, 1)], "doc_id long, quality int, toxic int")
    got = audit_filters(spark.createDataFrame([(1, "x", "en", None)] * 3, DOCS), labels).collect()
    row = next(r for r in got if r.filter_order == "EABCD" and r.step == 1)
    assert (row.kept, row.removed, row.good_lost, row.toxic_lost) == (1, 2, 2, 2)
    assert audit_filters(spark.createDataFrame([], DOCS), labels).count() == 0


def test_orders_differ_by_one_swap_of_neighbours():
    orders = list(orders_by_swaps(4))
    assert {o for o, _ in orders} == set(itertools.permutations(range(4))) and len(orders) == 24
    for (before, _), (after, at) in zip(orders, orders[1:]):
        assert after == (*before[:at], before[at + 1], before[at], *before[at + 2 :])


def test_equal_parts_of_a_diagram_are_stored_once():
    assert len(CountDiagram(5, {mask: (1,) for mask in range(32)}).nodes) == 6
