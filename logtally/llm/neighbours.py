"""Approximate nearest neighbours by a graph that is refined through neighbours of neighbours.

Equal vectors are one node. A first graph links nodes that random hyperplanes leave together.
Then each round brings the neighbours of every node together, in both directions, and compares
them with each other: neighbours of neighbours are likely neighbours. Rounds go on until hardly any
edge changes, which takes more of them the larger the graph is. Queries walk the graph,
always expanding the nearest nodes found, until those are all expanded.

Distances are Euclidean. Vectors that are null, all zero, hold null or non-finite components or
differ in length from most others take no part.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, DoubleType

from logtally.llm.tables import restored, stored

#: Neighbours kept for each node, and nearest nodes that a query expands.
DEGREE = 32
BREADTH = 160
#: The graph is done when a round changes at most this share of its edges.
LEAST_CHANGED = 0.001
#: Sets of hyperplanes for the first graph, vectors they are fitted on, and nodes compared at once.
TREES = 4
SAMPLE_VECTORS = 4096
LEAF_VECTORS = 8
GROUP_NODES = 256
#: Nodes whose neighbours one task compares.
TASK_NODES = 4000

_EDGES = "node long, other long, distance float"


def _matrix(column) -> np.ndarray:
    """The vectors of a list or binary column as rows."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    if not len(column):
        return np.zeros((0, 1), np.float32)
    if pa.types.is_binary(column.type):
        return np.frombuffer(b"".join(column.to_pylist()), np.float32).reshape(len(column), -1)
    values = column.flatten().to_numpy(zero_copy_only=False)
    return values.reshape(len(column), -1)


def usable_vectors(vectors: DataFrame) -> DataFrame:
    """Distinct (id, vector) rows that take part, the vectors as doubles."""
    value = F.col("vector").cast("array<double>")
    sound = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    rows = vectors.where("id IS NOT NULL").select("id", value.alias("vector")).where(
        F.forall("vector", sound) & F.exists("vector", lambda x: x != 0)
    )
    sizes = rows.groupBy(F.size("vector").alias("size")).count()
    usual = sizes.orderBy(F.desc("count"), "size").first()
    return rows.where(F.size("vector") == (usual["size"] if usual else 0)).distinct()


def _coded(vector: str, scale: float) -> Column:
    """Vectors in single precision with components up to 1, whose squares neither overflow nor vanish."""

    @F.arrow_udf(returnType=BinaryType())
    def code(vectors: pa.Array) -> pa.Array:
        return pa.array([row.tobytes() for row in (_matrix(vectors) / scale).astype(np.float32)], pa.binary())

    return code(vector)


@F.arrow_udf(returnType=DoubleType())
def _distance(a: pa.Array, b: pa.Array) -> pa.Array:
    return pa.array(np.sqrt(((_matrix(a) - _matrix(b)) ** 2).sum(axis=1)))


def _fit_tree(sample: np.ndarray, draw: np.random.Generator) -> list[tuple]:
    """Hyperplanes that split a sample again and again: (normal, offset, next if below, if above)."""
    tree: list[tuple] = []

    def split(rows: np.ndarray) -> int:
        at = len(tree)
        tree.append((None, 0.0, at, at))
        if len(rows) > LEAF_VECTORS:
            normal = np.subtract(*sample[draw.choice(rows, 2, replace=False)])
            along = sample[rows] @ normal
            offset = float(np.median(along))
            below = along < offset
            if below.any() and not below.all():
                tree[at] = (normal, offset, split(rows[below]), split(rows[~below]))
        return at

    split(np.arange(len(sample)))
    return tree


def _leaves(trees: list[list[tuple]]):
    """A column function: the leaf that each tree puts a vector in."""

    @F.arrow_udf(returnType="array<int>")
    def place(vectors: pa.Array) -> pa.Array:
        rows = _matrix(vectors)
        found = np.zeros((len(rows), len(trees)), np.int32)
        for t, tree in enumerate(trees):
            waiting = [(0, np.arange(len(rows)))]
            while waiting:
                at, own = waiting.pop()
                normal, offset, below, above = tree[at]
                if normal is None or not len(own):
                    found[own, t] = at
                    continue
                side = rows[own] @ normal < offset
                waiting += [(below, own[side]), (above, own[~side])]
        ends = np.arange(len(rows) + 1, dtype=np.int32) * len(trees)
        return pa.ListArray.from_arrays(ends, found.ravel())

    return place


def _nearest(edges: DataFrame, count: int) -> DataFrame:
    """The nearest `count` others of each node, each once; further columns keep their minimum."""
    best = edges.groupBy("node", "other").agg(*[F.min(c).alias(c) for c in edges.columns[2:]])
    order = Window.partitionBy("node").orderBy("distance", "other")
    return best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count)


def _first_graph(nodes: DataFrame, total: int) -> DataFrame:
    """Edges between nodes that share a leaf of some tree; large leaves are dealt out at random."""
    chosen = nodes.orderBy(F.xxhash64("node")).limit(SAMPLE_VECTORS).select("code").toArrow()
    sample, draw = _matrix(chosen["code"]), np.random.default_rng(5)
    place = _leaves([_fit_tree(sample, draw) for _ in range(TREES)])
    # Neighbouring leaves have neighbouring numbers, so small ones are joined to groups.
    per_leaf = max(1, int(GROUP_NODES * len(sample) / (2 * total * LEAF_VECTORS)))
    placed = stored(
        nodes.select("node", "code", F.posexplode(place("code")).alias("tree", "leaf")).withColumn(
            "leaf", F.floor(F.col("leaf") / (2 * per_leaf))
        )
    )
    parts = placed.groupBy("tree", "leaf").agg(F.ceil(F.count("*") / (2 * GROUP_NODES)).alias("parts"))
    grouped = placed.join(parts, ["tree", "leaf"]).withColumn(
        "part", F.pmod(F.xxhash64("node", "tree"), F.col("parts"))
    )

    def compare(table: pa.Table) -> pa.Table:
        ids, rows = table["node"].to_numpy(), _matrix(table["code"])
        squares = (rows**2).sum(axis=1)
        apart = squares[:, None] + squares - 2 * rows @ rows.T
        np.fill_diagonal(apart, np.inf)
        near = np.argsort(apart, axis=1)[:, : min(DEGREE, len(ids) - 1)]
        distance = np.sqrt(np.maximum(np.take_along_axis(apart, near, axis=1), 0))
        return pa.table(
            {
                "node": np.repeat(ids, near.shape[1]),
                "other": ids[near.ravel()],
                "distance": distance.ravel().astype(np.float32),
            }
        )

    found = grouped.groupBy("tree", "leaf", "part").applyInArrow(compare, _EDGES)
    return _nearest(found, DEGREE)


def _compare_lists(table: pa.Table) -> pa.Table:
    """Pairs of each centre's neighbours that are nearer than the farthest each one has so far."""
    order = np.argsort(table["centre"].to_numpy(), kind="stable")
    centres, ids = table["centre"].to_numpy()[order], table["node"].to_numpy()[order]
    worst, codes = table["worst"].to_numpy()[order], table["code"].combine_chunks().take(pa.array(order))
    cuts = np.append(np.flatnonzero(np.append(True, centres[1:] != centres[:-1])), len(ids))
    found = []
    for start, end in zip(cuts, cuts[1:]):
        rows = _matrix(codes.slice(start, end - start))
        squares = (rows**2).sum(axis=1)
        apart = np.sqrt(np.maximum(squares[:, None] + squares - 2 * rows @ rows.T, 0))
        np.fill_diagonal(apart, np.inf)
        a, b = np.nonzero(apart < worst[start:end, None])
        found.append((ids[start:end][a], ids[start:end][b], apart[a, b]))
    node, other, distance = (np.concatenate(c) for c in zip(*found))
    # A pair that several centres have is sent once.
    order = np.lexsort((other, node))
    node, other, distance = node[order], other[order], distance[order]
    new = np.ones(len(node), bool)
    new[1:] = (node[1:] != node[:-1]) | (other[1:] != other[:-1])
    return pa.table({"node": node[new], "other": other[new], "distance": distance[new].astype(np.float32)})


def neighbour_graph(nodes: DataFrame) -> DataFrame:
    """The approximate DEGREE nearest others of each (node, code) row: node, other, distance."""
    total = nodes.count()
    edges = stored(_first_graph(nodes, max(total, 1)).select("node", "other", "distance"))
    while True:
        reverse = edges.select(F.col("other").alias("node"), F.col("node").alias("other"), "distance")
        around = edges.union(_nearest(reverse, DEGREE).select("node", "other", "distance"))
        lists = around.select(F.col("node").alias("centre"), F.col("other").alias("node")).distinct()
        worst = edges.groupBy("node").agg(F.max("distance").alias("worst"), F.count("*").alias("known"))
        open_ = F.when(F.col("known") < DEGREE, F.lit(float("inf"))).otherwise(F.col("worst"))
        known = nodes.join(worst, "node").select("node", "code", open_.alias("worst"))
        task = F.pmod(F.xxhash64("centre"), F.lit(total // TASK_NODES + 1))
        pairs = lists.join(known, "node").groupBy(task.alias("task")).applyInArrow(_compare_lists, _EDGES)
        both = edges.withColumn("new", F.lit(False)).union(pairs.withColumn("new", F.lit(True)))
        refined = restored(_nearest(both, DEGREE).select("node", "other", "distance", "new"))
        edges = refined.drop("new")
        new, kept = refined.agg(F.count_if("new"), F.count("*")).first()
        if new <= LEAST_CHANGED * kept:
            return edges


def _search(queries: DataFrame, nodes: DataFrame, graph: DataFrame) -> DataFrame:
    """Nodes near each (query, node, code) row, found by walking the graph from its own node."""
    turned = graph.select(F.col("other").alias("node"), F.col("node").alias("other"))
    links = stored(graph.select("node", "other").union(turned).distinct())
    asked = queries.select("query", F.col("code").alias("asked"))
    order = Window.partitionBy("query").orderBy("distance", "node")
    seen = queries.select("query", "node", F.lit(0.0).alias("distance"), F.lit(False).alias("expanded"))
    while True:
        ranked = restored(seen.withColumn("near", F.row_number().over(order) <= BREADTH))
        frontier = ranked.where("near AND NOT expanded").select("query", "node")
        if frontier.isEmpty():
            return ranked
        new = frontier.join(links, "node").select("query", F.col("other").alias("node")).distinct()
        new = new.join(ranked.select("query", "node"), ["query", "node"], "left_anti")
        measured = new.join(nodes, "node").join(asked, "query").select(
            "query", "node", _distance("asked", "code").alias("distance"), F.lit(False).alias("expanded")
        )
        expanded = (F.col("expanded") | F.col("near")).alias("expanded")
        seen = ranked.select("query", "node", "distance", expanded).union(measured)


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, count: int = 10) -> DataFrame:
    """The `count` nearest found other rows for each query: query_id, rank, id and score.

    `vectors` has id and vector, `queries` the ids to ask for; score is the Euclidean distance and
    ties go to the smaller id. Fewer rows than asked for give all of them.
    """
    rows = stored(usable_vectors(vectors))
    # Rows with equal vectors: only the smallest ids can be among the nearest.
    first = Window.partitionBy("vector").orderBy("id")
    lowest = rows.groupBy("vector").agg(F.min("id").alias("node"))
    copies = rows.withColumn("rank", F.row_number().over(first)).where(F.col("rank") <= count + 1)
    placed = stored(lowest.join(copies.select("vector", "id"), "vector").select("node", "id"))
    largest = rows.agg(F.max(F.array_max(F.transform("vector", F.abs)))).first()[0] or 1.0
    nodes = stored(lowest.select("node", "vector", _coded("vector", largest).alias("code")))
    graph = neighbour_graph(nodes.select("node", "code"))
    asked = rows.join(queries.select("id").distinct(), "id").join(lowest, "vector")
    asked = stored(asked.select(F.col("id").alias("query"), "node", "vector", _coded("vector", largest).alias("code")))
    found = _search(asked.drop("vector"), nodes.select("node", "code"), graph)
    # Single precision may confuse close distances, so all that are near are measured exactly.
    best = found.where("near").select("query", "node").join(nodes.select("node", "vector"), "node").join(
        asked.select("query", F.col("vector").alias("asked")), "query"
    ).withColumn("distance", _distance("asked", "vector"))
    each = best.select("query", "node", "distance").join(placed, "node").where("id <> query")
    order = Window.partitionBy("query").orderBy("distance", "id")
    return each.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count).select(
        F.col("query").alias("query_id"), "rank", "id", F.col("distance").alias("score")
    )
