"""Embeddings with a high cosine similarity, linked with small-world graphs.

The vectors are dealt to shards by a hash, and each shard builds a graph. Every vector then searches
every shard. Each search task audits its recall against brute force for some of its vectors and
widens its beam until the audit passes. Pairs are verified in double precision.
"""

from __future__ import annotations

import pickle

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from routecast.llm.components import connected_components
from routecast.llm.small_world import SmallWorld
from routecast.llm.staging import ROW, stage, with_row_keys

SHARD_ROWS = 40_000
SHARDS = 8
AUDITED = 400


def unit_vectors(vectors: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """Row key, vec_id, dims and ``unit``, the vector as an array of double with length 1.

    Vectors that are null, empty or zero, or hold a null or non-finite component, are left out.
    """
    v = F.transform(vector_col, lambda x: x.cast("double"))
    finite = F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    largest = F.array_max(F.transform("v", F.abs))
    length = lambda a: F.sqrt(F.aggregate(a, F.lit(0.0), lambda s, x: s + x * x))
    return (
        vectors.filter(F.col(vector_col).isNotNull() & (F.size(vector_col) > 0) & finite)
        .select(ROW, F.col(id_col).cast("long").alias("vec_id"), v.alias("v"))
        .withColumn("largest", largest).filter("largest > 0")
        .withColumn("v", F.transform("v", lambda x: x / F.col("largest")))  # keeps squares in range
        .withColumn("length", length(F.col("v")))
        .select(ROW, "vec_id", F.size("v").alias("dims"), F.transform("v", lambda x: x / F.col("length")).alias("unit"))
    )


def _build(rows: pd.DataFrame) -> pd.DataFrame:
    """The graph of one shard, with its vectors and ids."""
    rows = rows.sort_values("class_id", ignore_index=True)
    vectors = np.stack(rows["unit"].to_numpy())
    graph = SmallWorld(vectors.astype(np.float32))
    body = pickle.dumps((rows["class_id"].to_numpy(), rows["copies"].to_numpy(), vectors, graph), protocol=5)
    return pd.DataFrame({"dims": rows["dims"][:1], "shard": rows["shard"][:1], "graph": [body]})


def _search(threshold: float, recall: float):
    """Links of some vectors with one shard: how many, and the smallest vector connected through them."""

    def search(queries: pd.DataFrame, graphs: pd.DataFrame) -> pd.DataFrame:
        columns = ["class_id", "links", "lowest"]
        if not len(queries) or not len(graphs):
            return pd.DataFrame({c: pd.Series(dtype="int64") for c in columns})
        ids, copies, vectors, graph = pickle.loads(graphs["graph"][0])
        own = queries["class_id"].to_numpy()
        exact = np.stack(queries["unit"].to_numpy())
        rough, least = exact.astype(np.float32), threshold - 1e-5
        audited = np.random.default_rng(7).permutation(len(own))[:AUDITED]
        truth = exact[audited] @ vectors.T >= threshold
        beam = 32
        while True:
            found = graph.within(rough[audited], least, beam)
            hits = sum(truth[i][f].sum() for i, f in enumerate(found))
            if hits >= recall * truth.sum() or beam >= len(ids):
                break
            beam *= 2
        label: dict[int, int] = {}

        def root(x: int) -> int:
            while label.setdefault(x, x) != x:
                label[x] = label[label[x]]
                x = label[x]
            return x

        counts = dict.fromkeys(own.tolist(), 0)
        for me, vector, near in zip(own.tolist(), exact, graph.within(rough, least, beam)):
            near = near[(vectors[near] @ vector >= threshold) & (ids[near] != me)]
            counts[me] += int(copies[near].sum())
            for other in ids[near].tolist():
                a, b = root(me), root(other)
                label[max(a, b)] = min(a, b)
        return pd.DataFrame([(x, counts.get(x, 0), root(x)) for x in list(label)], columns=columns)

    return search


def near_vectors(
    vectors: DataFrame, threshold: float = 0.9, id_col: str = "vec_id", vector_col: str = "embedding", recall: float = 0.99
) -> DataFrame:
    """Every vector with its links: vec_id, n_links, component_id, kept.

    Two vectors of equal length are linked if a search found them and their cosine is at least
    ``threshold``. Equal vectors are searched for once. ``kept`` marks the smallest id of each
    component. Vectors without a direction (see ``unit_vectors``) link with nothing. Rows with equal ids
    count one by one. ``component_id`` is null, and all rows are kept, where no row of a component has an id.
    """
    rows = with_row_keys(vectors.select(F.col(id_col).cast("long").alias("vec_id"), F.col(vector_col).alias("vector")), "vectors")
    units = unit_vectors(rows, "vec_id", "vector").withColumn("key", F.xxhash64("unit"))
    units = stage(units, "unit_vectors")
    classes = stage(
        units.groupBy("dims", "key", "unit").agg(F.min(ROW).alias("class_id"), F.min("vec_id").alias("least_id"), F.count(F.lit(1)).alias("copies")),
        "vector_classes")
    total = classes.count()
    shards = max(SHARDS, -(-total // SHARD_ROWS))
    parts = max(3, -(-total // SHARD_ROWS))
    graphs = stage(
        classes.drop("key", "least_id").withColumn("shard", F.pmod(F.xxhash64("class_id"), F.lit(shards)).cast("int"))
        .groupBy("dims", "shard").applyInPandas(_build, "dims int, shard int, graph binary"), "graphs")
    each = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    queries = classes.select(
        "dims", each(shards).alias("shard"), F.pmod(F.xxhash64("class_id", F.lit(1)), F.lit(parts)).cast("int").alias("part"),
        "class_id", "unit")
    key = ["dims", "shard", "part"]
    found = stage(
        queries.groupBy(key).cogroup(graphs.withColumn("part", each(parts)).groupBy(key))
        .applyInPandas(_search(threshold, recall), "class_id long, links long, lowest long"), "vector_links")
    groups = stage(
        connected_components(found.select(F.col("class_id").alias("a"), F.col("lowest").alias("b")))
        .withColumnRenamed("node", "class_id").join(classes.select("class_id", "least_id"), "class_id"), "components")
    heads = groups.groupBy("component").agg(F.min("least_id").alias("component_id"))
    groups = groups.join(heads, "component").select("class_id", "component_id")
    links = found.groupBy("class_id").agg(F.sum("links").alias("links"))
    of_class = (
        classes.join(links, "class_id", "left").join(groups, "class_id", "left")
        .select("key", "unit", (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"),
                F.coalesce("component_id", "least_id").alias("component_id"))
    )
    linked = units.join(of_class, ["key", "unit"]).select(ROW, "n_links", "component_id")
    component = F.coalesce("component_id", "vec_id")
    return rows.select(ROW, "vec_id").join(linked, ROW, "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), component.alias("component_id"),
        component.eqNullSafe(F.col("vec_id")).alias("kept"))
