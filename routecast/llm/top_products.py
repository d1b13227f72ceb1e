"""Exact search for the vectors with the largest inner products, over a bit-sliced index.

The vectors are dealt to blocks. Each task builds the index of one block and searches it for one part
of the queries; the best rows of all blocks are then merged per query.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from routecast.llm.bit_slices import BitSlices
from routecast.llm.integer_vectors import as_matrix, integer_vectors
from routecast.llm.staging import ROW, stage, with_row_keys

BLOCK_ROWS = 16_384
QUERY_ROWS = 4_096

FOUND = f"query_key long, query_id long, vec_id long, {ROW} long, score long"


def _search(k: int):
    """The ``k`` best rows of one block for each query of one part."""

    def search(queries: pa.Table, block: pa.Table) -> pa.Table:
        found = []
        if len(queries) and len(block):
            block = block.sort_by([("vec_id", "ascending"), (ROW, "ascending")])  # null ids come last
            dims = max(pc.max(pc.list_value_length(t["components"])).as_py() for t in (queries, block))
            index = BitSlices(as_matrix(block["components"], dims))
            ids, keys = block["vec_id"].to_pylist(), block[ROW].to_pylist()
            place = {key: i for i, key in enumerate(keys)}
            weights = as_matrix(queries["components"], dims)
            for key, query_id, weight in zip(queries[ROW].to_pylist(), queries["vec_id"].to_pylist(), weights):
                rows, sums = index.top(weight, k, without=place.get(key))
                found += [(key, query_id, ids[r], keys[r], s) for r, s in zip(rows.tolist(), sums.tolist())]
        columns = list(zip(*found)) or [[]] * 5
        names = ["query_key", "query_id", "vec_id", ROW, "score"]
        return pa.table({n: pa.array(c, pa.int64()) for n, c in zip(names, columns)})

    return search


def top_products(
    vectors: DataFrame, is_query: Column, k: int = 5, scale: int = 256, id_col: str = "vec_id", vector_col: str = "embedding"
) -> DataFrame:
    """For each row that ``is_query`` holds for, the ``k`` other rows with the largest inner products.

    Returns query_id, rank (from 1), vec_id and score, an exact integer: components count as
    floor(scale * x). Equal scores go to the smaller id, then to any one of the rows with that id; null
    ids come last. Rows with equal ids are searched for one by one. Vectors left out by
    ``integer_vectors`` take no part, and shorter vectors count as filled up with zeros. With fewer than
    ``k`` other rows, all are returned.
    """
    queried = vectors.withColumn("is_query", F.coalesce(is_query, F.lit(False)))
    rows = with_row_keys(integer_vectors(queried, scale, id_col, vector_col, "is_query"), "integer_vectors")
    total, asked = rows.agg(F.count(F.lit(1)), F.count_if("is_query")).first()
    blocks, parts = max(1, -(-total // BLOCK_ROWS)), max(1, -(-asked // QUERY_ROWS))
    dealt = lambda n, seed: F.pmod(F.xxhash64(ROW, F.lit(seed)), F.lit(n)).cast("int")
    each = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    columns = ["vec_id", ROW, "components"]
    queries = rows.filter("is_query").select(dealt(parts, 1).alias("part"), each(blocks).alias("block"), *columns)
    indexed = rows.select(each(parts).alias("part"), dealt(blocks, 2).alias("block"), *columns)
    key = ["part", "block"]
    found = stage(queries.groupBy(key).cogroup(indexed.groupBy(key)).applyInArrow(_search(k), FOUND), "best_of_blocks")
    best = Window.partitionBy("query_key").orderBy(F.desc("score"), F.asc_nulls_last("vec_id"), ROW)
    return (
        found.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= k)
        .select("query_id", "rank", "vec_id", "score")
    )
