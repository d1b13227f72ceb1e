"""Vector operators and components against brute force."""

import numpy as np
from pyspark.sql import functions as F

from routecast.llm.bit_slices import BitSlices
from routecast.llm.components import connected_components
from routecast.llm.near_vectors import near_vectors
from routecast.llm.pivot_search import choose_pivots, nearest_entries, pivot_distances
from routecast.llm.top_products import top_products
from routecast.llm.vector_codes import compress_vectors


def test_near_vectors(spark):
    rng = np.random.default_rng(1)
    centres = rng.normal(size=(12, 16))
    rows = [(i, (centres[i % 12] + rng.normal(size=16) * 0.15).tolist()) for i in range(150)]
    rows[20] = (20, rows[8][1])  # an exact copy
    odd = [(900, None), (901, []), (902, [0.0] * 16), (903, [None] * 16), (904, [float("nan")] * 16), (905, [1.0])]
    got = {r.vec_id: r for r in near_vectors(spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")).collect()}
    x = np.array([v for _, v in rows])
    x /= np.linalg.norm(x, axis=1)[:, None]
    links = (x @ x.T >= 0.9).sum(axis=1) - 1
    found = np.array([got[i].n_links for i in range(150)])
    assert (found <= links).all() and found.sum() >= 0.95 * links.sum()
    assert all(got[i].kept and not got[i].n_links for i, _ in odd)


def test_near_vectors_of_rows_with_equal_or_no_ids(spark):
    a, b, c = [1.0, 0.0], [0.0, 1.0], [-1.0, 0.1]
    rows = [(5, a), (5, a), (None, [1.0, 0.1]), (3, b), (None, c), (None, [-1.0, 0.2]), (None, None)]
    got = near_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()
    assert sorted(map(tuple, got), key=str) == sorted([
        (5, 2, 5, True), (5, 2, 5, True), (None, 2, 5, False), (3, 0, 3, True), (None, 1, None, True), (None, 1, None, True),
        (None, 0, None, True)], key=str)


def test_components(spark):
    edges = [(i, i + 1) for i in range(1, 30)] + [(50, 60), (60, 40), (70, 70)]
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert got == {i: 1 for i in range(1, 31)} | {40: 40, 50: 40, 60: 40, 70: 70}


VECTORS = "vec_id long, embedding array<double>, label int, components string"


def odd_vectors(seed, rows, dims):
    """Random vectors with ties, repeated ids, missing ids and labels, and some that can't take part."""
    rng = np.random.default_rng(seed)
    made = [(i, (rng.integers(-3, 4, dims) / 7).tolist(), i % 4 or None, "x") for i in range(rows)]
    made += [(i, made[0][1], 1, None) for i in range(rows, rows + 30)]  # copies
    made += [(5, made[9][1], 2, None), (None, made[3][1], None, None)]
    out = [(901, None), (902, [None] * dims), (903, [float("nan")] * dims), (904, [float("inf")] * dims), (905, [1e300] * dims)]
    return made, [(i, v, 1, None) for i, v in out]


def test_top_products_equal_brute_force(spark):
    made, out = odd_vectors(2, 400, 9)
    made += [(600, [0.5], 1, None), (650, [], 1, None)]  # count as filled up with zeros
    table = spark.createDataFrame(made + out, VECTORS)
    got = top_products(table, F.col("vec_id") % 50 == 0, k=5).collect()
    x = np.zeros((len(made), 9), int)
    for row, (_, v, *_) in zip(x, made):
        row[: len(v)] = np.floor(np.array(v) * 256)
    expected = []
    for q, (query_id, *_) in enumerate(made):
        if query_id is not None and query_id % 50 == 0:
            others = sorted((-int(x[q] @ x[i]), made[i][0] is None, made[i][0] or 0, i) for i in range(len(made)) if i != q)
            expected += [(query_id, r, made[i][0], -s) for r, (s, _, _, i) in enumerate(others[:5], 1)]
    assert sorted(map(tuple, got)) == sorted(expected)


def test_top_products_of_small_tables(spark):
    few = spark.createDataFrame([(0, [1.0, 0.0], 1, None), (1, [0.5, 9.0], 1, None), (2, [-1.0, 0.0], 1, None)], VECTORS)
    assert [tuple(r) for r in top_products(few, F.col("vec_id") == 0).orderBy("rank").collect()] == [(0, 1, 1, 32768), (0, 2, 2, -65536)]
    assert top_products(few.limit(1), F.lit(True)).count() == 0
    assert top_products(few.filter("false"), F.lit(True)).count() == 0


def test_codes_equal_plain_rounds(spark):
    made, out = odd_vectors(3, 500, 10)  # ten components: parts of three, the last one filled up
    table = spark.createDataFrame(made + out, VECTORS)
    codes, books = compress_vectors(table, parts=4, entries=32, rounds=3, scale=100)
    x = np.zeros((len(made), 12), int)
    x[:, :10] = np.floor(np.array([v for _, v, *_ in made]) * 100)
    start = sorted(range(len(made)), key=lambda i: (made[i][0] is None, made[i][0] or 0, x[i].tolist()))[:32]
    expected_code, expected_error, entries = [""] * len(made), np.zeros(len(made), int), []
    for part in np.split(x, 4, axis=1):
        book = part[start].copy()
        for round_ in range(4):
            distance = ((part[:, None] - book) ** 2).sum(axis=-1)
            nearest = distance.argmin(axis=1)
            for e in set(nearest.tolist()) if round_ < 3 else ():
                book[e] = part[nearest == e].sum(axis=0) // (nearest == e).sum()
        expected_code = [c + f"{e:02x}" for c, e in zip(expected_code, nearest)]
        expected_error += distance.min(axis=1)
        entries.append(book)
    assert (books.entries == np.stack(entries)).all()
    key = lambda row: tuple((v is None, v) for v in row)
    assert sorted(map(tuple, codes.collect()), key=key) == sorted(
        [(i, label, c, e) for (i, _, label, _), c, e in zip(made, expected_code, expected_error.tolist())], key=key)


def test_codes_of_small_tables(spark):
    table = spark.createDataFrame([(7, [0.25, -0.001], None, None), (8, None, 1, None)], VECTORS)
    codes, books = compress_vectors(table)
    assert [tuple(r) for r in codes.collect()] == [(7, None, "00000000", 0)]
    assert books.entries.ravel().tolist() == [256, -2, 0, 0]
    codes, books = compress_vectors(table.filter("false"))
    assert codes.count() == 0 and books is None


def test_pivots_never_rule_out_the_nearest_entry():
    rng = np.random.default_rng(4)
    for largest in (1, 50, 2**24):
        vectors, entries = (rng.integers(-largest, largest + 1, (n, 8)) for n in (300, 60))
        pivots = choose_pivots(entries, 6)
        distance = ((vectors[:, None] - entries) ** 2).sum(axis=-1)
        index, error = nearest_entries(vectors, pivot_distances(vectors, pivots), entries, pivots)
        assert (index == distance.argmin(axis=1)).all() and (error == distance.min(axis=1)).all()


def test_bit_slices_add_and_select_exactly():
    rng = np.random.default_rng(5)
    for rows, dims, largest in ((1, 1, 1), (70, 3, 5), (300, 6, 2**24)):
        values = rng.integers(-largest, largest + 1, (rows, dims))
        index = BitSlices(values)
        for row in range(0, rows, 7):
            sums = values @ values[row]
            best = [r for r in np.lexsort((np.arange(rows), -sums)) if r != row][:5]
            found, scores = index.top(values[row], 5, without=row)
            assert found.tolist() == best and scores.tolist() == sums[best].tolist()
