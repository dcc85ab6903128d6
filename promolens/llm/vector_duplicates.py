"""Near-duplicate vectors by cosine, found with small-world graphs.

Distinct vectors are dealt into shards with one graph each, and every vector searches every
shard. A search that finds only close vectors is repeated with a wider beam, and all
searches are if an exact count for sampled vectors of every length shows that links were
missed. Each link found is checked in double precision.
"""

from __future__ import annotations

import pickle

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from promolens.llm.components import connected_components, merge_labels
from promolens.llm.small_world import SmallWorld
from promolens.llm.store import stored

SHARD_VECTORS = 200_000
BLOCK_VECTORS = 1 << 17
LEAST_SHARDS = 8
AUDITED = 1000
LEAST_AUDITED = 100


def usable(vector: Column) -> Column:
    """Whether a vector has a direction: no null or non-finite component and not all zeros."""
    finite = F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) < float("inf")) & ~F.isnan(x))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def units(column: pd.Series) -> np.ndarray:
    rows = np.array(column.tolist(), np.float64)
    rows /= np.abs(rows).max(1, keepdims=True)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def close_vectors(graph: SmallWorld, exact: np.ndarray, queries: np.ndarray, least: float, beam: int) -> tuple[np.ndarray, np.ndarray]:
    """Pairs (query, vector) with a cosine of `least` or more; the beam doubles where it holds nothing else."""
    open_, found = np.arange(len(queries)), []
    while len(open_):
        ids, near = graph.search(queries[open_], beam)
        full = (near[:, -1] >= least - 1e-3) & (beam < len(exact))
        a, b = np.nonzero((near >= least - 1e-3) & ~full[:, None])
        found.append((open_[a], ids[a, b]))
        open_, beam = open_[full], 2 * beam
    a, b = (np.concatenate(x) for x in zip(*found))
    close = np.concatenate([np.einsum("nd,nd->n", queries[a[i : i + BLOCK_VECTORS]], exact[b[i : i + BLOCK_VECTORS]]) for i in range(0, len(a), BLOCK_VECTORS)] or [np.zeros(0)]) >= least
    return a[close], b[close]


def exact_links(keyed: DataFrame, sample: pd.DataFrame, least: float) -> pd.Series:
    """Number of other distinct vectors that each sampled one links to, by id, counted against all vectors."""
    shared = keyed.sparkSession.sparkContext.broadcast({size: (part["id"].to_numpy(), units(part["vector"])) for size, part in sample.groupby("size")})

    def count(batches):
        for batch in batches:
            for size, part in batch.groupby("size"):
                ids, vectors = shared.value.get(size, (np.zeros(0, np.int64), None))
                if len(ids):
                    yield pd.DataFrame({"id": ids, "n": (units(part["vector"]) @ vectors.T >= least).sum(0)})

    counts = keyed.select("size", "vector").mapInPandas(count, "id long, n long").groupBy("id").agg(F.sum("n").alias("n")).toPandas()
    return counts.set_index("id")["n"] - 1


def sampled_vectors(keyed: DataFrame) -> pd.DataFrame:
    """id, size and vector of about AUDITED vectors, at least about LEAST_AUDITED of each length that has so many."""
    sizes = keyed.groupBy("size").count()
    wanted = max(LEAST_AUDITED, AUDITED // sizes.count())
    place = F.pmod(F.xxhash64("id", F.lit(2)), F.lit(1 << 30)) / (1 << 30)
    return keyed.join(F.broadcast(sizes), "size").where(place * F.col("count") < wanted).select("id", "size", "vector").toPandas()


def link_vectors(items: DataFrame, least: float, beam: int, recall: float) -> DataFrame:
    """id, n (copies linked to, itself included), others (distinct vectors linked to) and other (an id of the same group) for distinct vectors.

    The beam doubles until sampled vectors have found `recall` of their links on average,
    each counting alike however many links or copies it has.
    """
    total = items.count()
    shards, blocks = max(LEAST_SHARDS, -(-total // SHARD_VECTORS)), max(2, -(-total // BLOCK_VECTORS))
    keyed = items.withColumns({"size": F.size("vector"), "shard": F.pmod(F.xxhash64("id"), F.lit(shards)).cast("int"), "block": F.pmod(F.xxhash64("id", F.lit(1)), F.lit(blocks)).cast("int")})

    def build(shard: pd.DataFrame) -> pd.DataFrame:
        exact = units(shard["vector"])
        content = pickle.dumps((SmallWorld(exact), exact, shard["id"].to_numpy(), shard["copies"].to_numpy()))
        return pd.DataFrame({"size": [exact.shape[1]], "shard": [shard["shard"].iloc[0]], "graph": [content]})

    graphs = stored(keyed.groupBy("size", "shard").applyInPandas(build, "size int, shard int, graph binary"))
    truth = exact_links(keyed, sampled_vectors(keyed), least)
    truth = truth[truth > 0]
    sampled = items.sparkSession.createDataFrame([(int(i),) for i in truth.index], "id long")

    def linked(width: int) -> DataFrame:
        def search(graph: pd.DataFrame, block: pd.DataFrame) -> pd.DataFrame:
            if graph.empty or block.empty:
                return pd.DataFrame({"id": [], "n": [], "others": [], "other": []})
            world, exact, ids, copies = pickle.loads(graph["graph"].iloc[0])
            own = block["id"].to_numpy()
            a, b = close_vectors(world, exact, units(block["vector"]), least, width)
            nodes, place = np.unique(np.concatenate([own, ids]), return_inverse=True)
            labels = merge_labels(np.arange(len(nodes)), place[a], place[len(own) + b])
            n = np.zeros(len(nodes), np.int64)
            np.add.at(n, place[a], copies[b])
            others = np.bincount(place[a[own[a] != ids[b]]], minlength=len(nodes))
            return pd.DataFrame({"id": nodes, "n": n, "others": others, "other": nodes[labels]})[(n > 0) | (labels != np.arange(len(nodes)))]

        to_blocks = graphs.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
        to_shards = keyed.drop("shard", "copies").withColumn("shard", F.explode(F.sequence(F.lit(0), F.lit(shards - 1))))
        keys = ("size", "shard", "block")
        return stored(to_blocks.groupBy(*keys).cogroup(to_shards.groupBy(*keys)).applyInPandas(search, "id long, n long, others long, other long"))

    while True:
        links = linked(beam)
        if truth.empty or beam >= total:
            return links
        found = links.join(F.broadcast(sampled), "id").groupBy("id").agg(F.sum("others").alias("n")).toPandas().set_index("id")["n"]
        if (found.reindex(truth.index, fill_value=0) / truth).clip(upper=1).mean() >= recall:
            return links
        beam *= 2


def near_duplicate_vectors(vectors: DataFrame, least: float = 0.95, beam: int = 32, recall: float = 0.99) -> DataFrame:
    """vec_id, n_links, component_id and kept for every row of `vectors` (vec_id, embedding).

    n_links counts the other rows with a cosine of `least` or more, component_id is the
    smallest vec_id reachable over such links, and kept marks the row that has that id.
    Rows whose embedding is null, all zeros or holds a null or non-finite component link to
    nothing, nor do vectors of different lengths. An empty table gives no rows. vec_id is
    unique and not null.
    """
    rows = stored(vectors.select("vec_id", F.when(usable(F.col("embedding")), F.col("embedding")).alias("vector")))
    items = stored(rows.where("vector is not null").groupBy("vector").agg(F.min("vec_id").alias("id"), F.count("*").alias("copies")))
    if items.isEmpty():
        return rows.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"), F.lit(True).alias("kept"))
    links = link_vectors(items, least, beam, recall)
    counts = links.groupBy("id").agg(F.sum("n").alias("n"))
    groups = connected_components(links.select(F.col("id").alias("a"), F.col("other").alias("b"))).withColumnRenamed("node", "id")
    known = items.join(counts, "id", "left").join(groups, "id", "left").select("vector", (F.greatest(F.coalesce("n", "copies"), "copies") - 1).alias("n_links"), F.coalesce("component", "id").alias("component_id"))
    whole = rows.join(known, "vector", "left").select("vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("component_id", "vec_id").alias("component_id"))
    return whole.withColumn("kept", F.col("vec_id") == F.col("component_id"))
