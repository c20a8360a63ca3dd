"""Approximate nearest neighbours of vectors by searching a neighbour graph.

The graph starts from random blocks, inside which all vectors are compared, and is refined by NN-descent:
neighbours of a common neighbour are likely to be neighbours, so in every round each vector brings the
vectors linked to it together, and each of them keeps the nearest it has met. A query walks the graph: it
repeatedly looks at the neighbours of the nearest vectors found, until none of them is new. Both are
iterated joins. Compressed vectors are enough to build the graph; what a query reports is measured on the
original ones. Equal vectors are one node of the graph.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemill.llm.texts import column, read_corpus, settled

GRAPH_LINKS = 16
DESCENT_ROUNDS = 4
BEAM = 500
BLOCK_ROWS = 2048


def usable(vector: Column) -> Column:
    """Whether a vector is neither null nor zero and has only finite components."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < math.inf))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def euclidean(a: Column, b: Column) -> Column:
    """The distance of two vectors in double precision."""
    squares = F.zip_with(a, b, lambda x, y: (x.cast("double") - y.cast("double")) * (x.cast("double") - y.cast("double")))
    return F.sqrt(F.aggregate(squares, F.lit(0.0), lambda total, x: total + x))


def compress(vectors: DataFrame) -> DataFrame:
    """Vectors as one byte for each component, and what a byte's step is worth: (node, code, step)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            codes, steps = [], []
            for vector in batch.column("vector").to_pylist():
                values = np.array(vector, dtype=np.float64)
                steps.append(float(np.abs(values).max()) / 127)
                codes.append(np.rint(values / steps[-1]).astype(np.int8).tobytes())
            yield pa.RecordBatch.from_arrays(
                [batch.column("node"), pa.array(codes, pa.binary()), pa.array(steps, pa.float64())], names=["node", "code", "step"]
            )

    return vectors.select("node", "vector").mapInArrow(run, "node long, code binary, step double")


def nearest_in_groups(members: DataFrame, most: int) -> DataFrame:
    """Compare the members of each group: (node, near, distance).

    ``members`` has (group, node, worst, code, step). Each node reports up to ``most`` nearest members that
    are nearer than ``worst``. Groups larger than a block are compared block by block.
    """
    dealt = members.repartition("group").sortWithinPartitions("group")

    def compare(nodes: np.ndarray, worst: np.ndarray, vectors: np.ndarray) -> tuple[np.ndarray, ...]:
        nodes, first = np.unique(nodes, return_index=True)
        worst, vectors = worst[first], vectors[first]
        squares = (vectors**2).sum(axis=1)
        distance = np.sqrt(np.maximum(squares[:, None] + squares - 2 * vectors @ vectors.T, 0))
        np.fill_diagonal(distance, np.inf)
        k = min(most, len(nodes) - 1)
        near = np.argpartition(distance, k - 1, axis=1)[:, :k] if k else np.empty((len(nodes), 0), dtype=np.int64)
        found = np.take_along_axis(distance, near, axis=1)
        better = found < worst[:, None]
        return np.repeat(nodes, better.sum(axis=1)), nodes[near[better]], found[better].astype(np.float64)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []

        def groups(table: pa.Table) -> pa.RecordBatch:
            group, nodes, worst, step = (table.column(c).to_numpy() for c in ("group", "node", "worst", "step"))
            codes = np.frombuffer(b"".join(table.column("code").to_pylist()), dtype=np.int8).reshape(len(group), -1)
            vectors = codes.astype(np.float32) * step[:, None].astype(np.float32)
            starts = np.flatnonzero(np.r_[True, group[1:] != group[:-1]]).tolist()
            cuts = [c for a, b in zip(starts, [*starts[1:], len(group)], strict=True) for c in range(a, b, 2 * BLOCK_ROWS)]
            parts = [compare(nodes[a:b], worst[a:b], vectors[a:b]) for a, b in zip(cuts, [*cuts[1:], len(group)], strict=True)]
            return pa.RecordBatch.from_arrays(
                [pa.array(np.concatenate([p[i] for p in parts])) for i in range(3)], names=["node", "near", "distance"]
            )

        for batch in batches:
            if not batch.num_rows:
                continue
            group = batch.column("group").to_numpy()
            other = np.flatnonzero(group != group[-1])
            cut = int(other[-1]) + 1 if len(other) else 0
            if cut or (held and held[-1].column("group")[-1].as_py() != group[0]):
                yield groups(pa.Table.from_batches([*held, batch.slice(0, cut)]))
                held = []
            held.append(batch.slice(cut))
        if held:
            yield groups(pa.Table.from_batches(held))

    return dealt.select("group", "node", "worst", "code", "step").mapInArrow(run, "node long, near long, distance double")


def neighbour_graph(vectors: DataFrame, links: int = GRAPH_LINKS, rounds: int = DESCENT_ROUNDS) -> DataFrame:
    """Up to ``links`` near neighbours of every node: (node, near, distance), from (node, vector)."""
    codes = settled(compress(vectors))
    blocks = math.ceil(max(codes.count(), 1) / BLOCK_ROWS)

    def nearest(found: DataFrame) -> DataFrame:
        by_distance = Window.partitionBy("node").orderBy("distance", "near")
        once = found.groupBy("node", "near").agg(F.min("distance").alias("distance"))
        return settled(once.withColumn("rank", F.row_number().over(by_distance)).where(F.col("rank") <= links).drop("rank"))

    # Two ways to deal out the nodes, so that blocks are linked with each other.
    dealt = [F.pmod(F.xxhash64("node", F.lit(seed)), F.lit(blocks)) for seed in (1, 2)]
    start = codes.withColumn("worst", F.lit(math.inf)).withColumn("group", F.explode(F.array(dealt[0], -1 - dealt[1])))
    graph = nearest(nearest_in_groups(start, links))
    for _ in range(rounds):
        worst = graph.groupBy(F.col("node").alias("of")).agg(
            F.when(F.count("*") >= links, F.max("distance")).otherwise(math.inf).alias("worst")
        )
        known = codes.join(worst, F.col("node") == F.col("of"), "left").select(
            "node", "code", "step", F.coalesce("worst", F.lit(math.inf)).alias("worst")
        )
        around = both_ways(graph).select(F.col("node").alias("group"), F.col("near").alias("node"))
        graph = nearest(graph.unionByName(nearest_in_groups(around.join(known, "node"), most=links // 3)))
    return graph


def both_ways(graph: DataFrame) -> DataFrame:
    """The links of a graph in both directions: (node, near)."""
    return graph.select("node", "near").union(graph.select("near", "node")).distinct()


def search(graph: DataFrame, vectors: DataFrame, queries: DataFrame, beam: int = BEAM) -> DataFrame:
    """The nearest nodes that each query finds: (query, node, distance), at most ``beam`` of them.

    ``queries`` has (query, start, wanted): where in the graph a query starts and its vector. Every round
    looks at the neighbours of all nodes among the nearest ``beam`` that were not looked at before.
    """
    links = settled(both_ways(graph))
    nearest = Window.partitionBy("query").orderBy("distance", "node")
    wanted = queries.select(F.col("query").alias("_query"), "wanted")
    targets = vectors.select(F.col("node").alias("_node"), "vector")
    found = settled(
        queries.join(targets, F.col("start") == F.col("_node"))
        .select("query", F.col("start").alias("node"), euclidean(F.col("wanted"), F.col("vector")).alias("distance"), F.lit(False).alias("done"))
    )
    while found.where(~F.col("done")).limit(1).count():
        step = found.where(~F.col("done")).select("query", F.col("node").alias("_at"))
        reached = step.join(links, F.col("_at") == F.col("node")).select("query", F.col("near").alias("node")).distinct()
        fresh = reached.join(found.select("query", "node"), ["query", "node"], "left_anti")
        measured = (
            fresh.join(targets, F.col("node") == F.col("_node")).join(wanted, F.col("query") == F.col("_query"))
            .select("query", "node", euclidean(F.col("wanted"), F.col("vector")).alias("distance"), F.lit(False).alias("done"))
        )
        merged = found.withColumn("done", F.lit(True)).unionByName(measured)
        found = settled(merged.withColumn("rank", F.row_number().over(nearest)).where(F.col("rank") <= beam).drop("rank"))
    return found.drop("done")


def nearest_neighbours(
    table: DataFrame, is_query: Column, k: int = 10, id_col: str = "vec_id", vector_col: str = "embedding", beam: int = BEAM
) -> DataFrame:
    """The ``k`` nearest other rows that each query row finds: (query_id, rank, id, score).

    ``score`` is the Euclidean distance; ranks count from 1, and equal distances go by identifier. Rows
    whose vector is null, zero or not finite, whose identifier is null, or whose vector has another length
    than most take no part. Identifiers are integers; of rows that repeat one with the same vector, one
    counts. With ``k`` or fewer other rows, all are returned.
    """
    rows = table.select(column(id_col).cast("long").alias("id"), column(vector_col).alias("vector"), is_query.alias("asks")).where(
        usable(F.col("vector")) & F.col("id").isNotNull()
    )
    size = rows.groupBy(F.size("vector").alias("size")).count().orderBy(F.desc("count"), "size").first()
    rows = rows.where(F.size("vector") == (size["size"] if size else 0)).dropDuplicates(["id", "vector"])
    # Of equal vectors, k + 1 identifiers are enough to answer any query, its own row included.
    by_id = Window.partitionBy("vector").orderBy("id")
    nodes = settled(
        rows.withColumn("n", F.row_number().over(by_id)).where(F.col("n") <= k + 1)
        .groupBy("vector").agg(F.min("id").alias("node"), F.sort_array(F.collect_list("id")).alias("ids"))
    )
    queries = settled(
        rows.where("asks").select(F.col("id").alias("query"), F.col("vector").alias("wanted"))
        .join(nodes.select("vector", F.col("node").alias("start")), F.col("wanted") == F.col("vector")).drop("vector")
    )
    found = search(neighbour_graph(nodes, max(GRAPH_LINKS, k)), nodes, queries, max(beam, k + 1))
    ranked = Window.partitionBy("query").orderBy("distance", "id")
    return (
        found.join(nodes.select(F.col("node").alias("_node"), "ids"), F.col("node") == F.col("_node"))
        .select("query", "distance", F.explode("ids").alias("id")).where("id <> query")
        .withColumn("rank", F.row_number().over(ranked)).where(F.col("rank") <= k)
        .select(F.col("query").alias("query_id"), "rank", F.col("id").alias(id_col), F.col("distance").alias("score"))
    )


def embedding_neighbours_job(spark: SparkSession, root: str) -> DataFrame:
    """The ten nearest neighbours of every hundredth vector among all others."""
    return nearest_neighbours(read_corpus(spark, root, "embeddings"), F.col("vec_id") % 100 == 0)
