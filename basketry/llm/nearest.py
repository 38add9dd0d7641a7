"""Approximate nearest neighbours with learned partitions.

A sample of the vectors is linked to its nearest neighbours, and the graph is cut into
parts of equal size with few links between them. A small classifier learns from this which
parts hold a vector's neighbours. It puts every vector into its most probable part and
sends each query to several parts, whose vectors are then ranked exactly.

Long vectors have large inner products with many queries, so a vector is placed by its
length too: one more number completes it to the length of the longest vector. The
neighbours of a query depend on its direction alone, and there this number is zero.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from basketry.llm.storage import stored


@dataclass(frozen=True)
class PartitionedSearch:
    """Sample size, least number of parts, neighbours in the graph, recall to reach on the sample, and rows per task.

    Larger tables have a part for every ``block`` vectors, up to one for every 100 of the sample.
    """

    sample: int = 6000
    parts: int = 16
    links: int = 20
    recall: float = 0.96
    block: int = 20_000


@dataclass
class Router:
    """A classifier with one hidden layer, and the number of parts each query visits."""

    hidden: np.ndarray
    output: np.ndarray
    visits: int

    def scores(self, x: np.ndarray) -> np.ndarray:
        return _with_one(np.tanh(_with_one(x) @ self.hidden)) @ self.output


def _with_one(x: np.ndarray) -> np.ndarray:
    return np.column_stack([x, np.ones(len(x))])


def lifted(x: np.ndarray, longest: float) -> np.ndarray:
    """Vectors to be found, as the router sees them: scaled by the longest length and completed to length 1."""
    x = x / longest
    return np.column_stack([x, np.sqrt(np.maximum(0, 1 - (x**2).sum(axis=1)))])


def directions(x: np.ndarray) -> np.ndarray:
    """Queries, as the router sees them."""
    x = x / np.abs(x).max(axis=1, keepdims=True)
    return np.column_stack([x / np.linalg.norm(x, axis=1, keepdims=True), np.zeros(len(x))])


def neighbour_graph(x: np.ndarray, links: int) -> np.ndarray:
    """Per row the numbers of the rows with the largest inner product, itself left out."""
    out = np.zeros((len(x), min(links, len(x) - 1)), dtype=np.int64)
    for a in range(0, len(x), 512):
        near = x[a : a + 512] @ x.T
        near[np.arange(len(near)), np.arange(a, a + len(near))] = -np.inf
        out[a : a + 512] = np.argpartition(-near, out.shape[1] - 1, axis=1)[:, : out.shape[1]]
    return out


def balanced_parts(x: np.ndarray, graph: np.ndarray, parts: int, rounds: int = 12, slack: float = 1.05) -> np.ndarray:
    """A part for each row, of at most ``slack`` times the mean size, with few links between parts.

    Halving along the main direction gives a start; then rows move to the part that most of
    their neighbours are in, those with most to gain first, while it has room.
    """
    part = np.zeros(len(x), dtype=np.int64)
    groups = [np.arange(len(x))]
    while len(groups) < parts:
        largest = max(range(len(groups)), key=lambda k: len(groups[k]))
        rows = groups.pop(largest)
        centred = x[rows] - x[rows].mean(axis=0)
        direction = np.linalg.eigh(centred.T @ centred)[1][:, -1]
        ranked = rows[np.argsort(centred @ direction, kind="stable")]
        groups += [ranked[: len(rows) // 2], ranked[len(rows) // 2 :]]
    for k, rows in enumerate(groups):
        part[rows] = k
    both = np.concatenate([np.repeat(np.arange(len(x)), graph.shape[1]), graph.ravel()])
    ends = np.concatenate([graph.ravel(), np.repeat(np.arange(len(x)), graph.shape[1])])
    room = int(np.ceil(slack * len(x) / parts))
    for _ in range(rounds):
        votes = np.bincount(both * parts + part[ends], minlength=len(x) * parts).reshape(-1, parts)
        best = votes.argmax(axis=1)
        gain = votes[np.arange(len(x)), best] - votes[np.arange(len(x)), part]
        sizes = np.bincount(part, minlength=parts)
        moved = 0
        for row in np.argsort(-gain, kind="stable")[: int((gain > 0).sum())].tolist():
            if sizes[best[row]] < room:
                sizes[part[row]] -= 1
                sizes[best[row]] += 1
                part[row] = best[row]
                moved += 1
        if not moved:
            break
    return part


def fit_router(x: np.ndarray, longest: float, parts: int, plan: PartitionedSearch = PartitionedSearch(), steps: int = 400) -> Router:
    """Learn parts and routing from a sample; visits are set so that the sample's neighbours are found."""
    if len(x) <= 4 * parts:
        return Router(np.zeros((x.shape[1] + 2, 1)), np.zeros((2, 1)), 1)
    graph = neighbour_graph(x / longest, plan.links)
    placed, asking = lifted(x, longest), directions(x)
    part = balanced_parts(placed, graph, parts)
    width = placed.shape[1]
    wanted = np.zeros((len(x), parts))
    np.add.at(wanted, (np.repeat(np.arange(len(x)), graph.shape[1]), part[graph].ravel()), 1.0 / graph.shape[1])
    # Queries learn where their neighbours are, vectors to be found where they are themselves.
    own = np.eye(parts)[part]
    known, goal = np.concatenate([asking, placed]), np.concatenate([wanted, 0.5 * wanted + 0.5 * own])
    rng = np.random.default_rng(7)
    weights = [rng.normal(0, width**-0.5, (width + 1, 2 * width)), rng.normal(0, 0.1, (2 * width + 1, parts))]
    state = [[np.zeros_like(w), np.zeros_like(w)] for w in weights]
    for step in range(1, steps + 1):
        rows = rng.choice(len(known), min(len(known), 1024), replace=False)
        inner = _with_one(known[rows])
        middle = np.tanh(inner @ weights[0])
        outer = _with_one(middle)
        odds = outer @ weights[1]
        odds = np.exp(odds - odds.max(axis=1, keepdims=True))
        miss = (odds / odds.sum(axis=1, keepdims=True) - goal[rows]) / len(rows)
        slopes = [inner.T @ ((miss @ weights[1][:-1].T) * (1 - middle**2)), outer.T @ miss]
        for w, (mean, square), slope in zip(weights, state, slopes):
            mean += 0.1 * (slope - mean)
            square += 0.01 * (slope**2 - square)
            w -= 0.01 * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
    router = Router(weights[0], weights[1], parts)
    home = router.scores(placed).argmax(axis=1)
    place = np.argsort(np.argsort(-router.scores(asking), axis=1), axis=1)
    needed = place[np.arange(len(x))[:, None], home[graph]].ravel()
    found = np.cumsum(np.bincount(needed, minlength=parts)) / needed.size
    router.visits = int(np.searchsorted(found, plan.recall) + 1)
    return router


def usable(vector: Column, width: int | Column) -> Column:
    """Whether a vector takes part: of the right length, all numbers finite, not all zero."""
    finite = F.forall(vector, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    return F.coalesce((F.size(vector) == width) & finite & F.exists(vector, lambda v: v != 0), F.lit(False))


def _matrix(column: pa.ChunkedArray | pa.Array, width: int) -> np.ndarray:
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(-1, width)


def nearest_neighbours(vectors: DataFrame, k: int = 20, every: int = 20, plan: PartitionedSearch = PartitionedSearch()) -> DataFrame:
    """``query_id, rank, vec_id, score``: the ``k`` nearest vectors found for each query, nearest first.

    Queries are the vectors whose id is divisible by ``every``; candidates are all vectors
    with another id. Nearness is the inner product in double precision, ties go to the
    smaller id. Vectors that are null, zero, hold a null or non-finite number or have
    another length than most take no part, nor do rows without id; of rows with the same id
    the one with the smallest vector counts. Other columns are not read.
    """
    column = F.col("embedding").cast("array<double>")
    read = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), column.alias("embedding")).where("vec_id is not null")
    common = read.where("size(embedding) > 0").groupBy(F.size("embedding").alias("width")).count().orderBy(F.desc("count"), "width").first()
    width = common["width"] if common else 1
    valid = read.where(usable(F.col("embedding"), width)).groupBy("vec_id").agg(F.min("embedding").alias("embedding"))
    valid = stored(valid, "vectors")

    # The router is fitted on a sample of fixed size; every vector is indexed and searched.
    length = F.sqrt(F.aggregate("embedding", F.lit(0.0), lambda total, v: total + v * v))
    about = valid.agg(F.count("*").alias("n"), F.max(length).alias("longest")).first()
    total, longest = about["n"], about["longest"] or 1.0
    parts = max(plan.parts, min(plan.sample // 100, total // plan.block))
    chosen = F.pmod(F.xxhash64("vec_id"), F.lit(1 << 30)) < int((1 << 30) * min(1.0, 1.1 * plan.sample / max(total, 1)))
    sample = valid.where(chosen).orderBy("vec_id").limit(plan.sample).select("embedding").toArrow()
    router = fit_router(_matrix(sample.column(0), width), longest, parts, plan)
    shared = vectors.sparkSession.sparkContext.broadcast(router)

    def route(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = _matrix(batch.column("embedding"), width)
            home = pa.array(shared.value.scores(lifted(x, longest)).argmax(axis=1).astype(np.int32))
            order: list[list[int] | None] = [None] * len(x)
            asking = np.flatnonzero(batch.column("vec_id").to_numpy() % every == 0)
            if asking.size:
                scores = shared.value.scores(directions(x[asking]))
                for row, visited in zip(asking.tolist(), np.argsort(-scores, axis=1, kind="stable")[:, : shared.value.visits].tolist()):
                    order[row] = visited
            yield pa.RecordBatch.from_arrays([*batch.columns, home, pa.array(order, pa.list_(pa.int32()))], ["vec_id", "embedding", "part", "visits"])

    routed = stored(valid.mapInArrow(route, "vec_id long, embedding array<double>, part int, visits array<int>"), "routed")
    # A part with many vectors or queries is searched block by block.
    is_query = F.col("vec_id") % every == 0
    sizes = routed.groupBy("part").agg(F.count("*").alias("n"))
    asked = routed.where(is_query).select(F.explode("visits").alias("part")).groupBy("part").agg(F.count("*").alias("m"))
    blocks = sizes.join(asked, "part").select("part", F.ceil(F.col("n") / plan.block).alias("rows"), F.ceil(F.col("m") / plan.block).alias("queries"))
    spread = lambda n: F.pmod(F.xxhash64("vec_id"), n)
    each = lambda n: F.explode(F.sequence(F.lit(0).cast("long"), n - 1))
    base = routed.select("vec_id", "embedding", "part").join(blocks, "part")
    base = base.select("vec_id", "embedding", "part", spread(F.col("rows")).alias("block"), each(F.col("queries")).alias("query_block"))
    queries = routed.where(is_query).select("vec_id", "embedding", F.explode("visits").alias("part")).join(blocks, "part")
    queries = queries.select(
        F.col("vec_id").alias("asking_id"), F.col("embedding").alias("asking"), "part",
        spread(F.col("queries")).alias("query_block"), each(F.col("rows")).alias("block"),
    )

    def search(asking: pa.Table, held: pa.Table) -> pa.Table:
        return _search(asking, held, width, k)

    keys = ["part", "block", "query_block"]
    found = queries.groupBy(*keys).cogroup(base.groupBy(*keys)).applyInArrow(search, "query_id long, vec_id long, score double")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def _search(asking: pa.Table, held: pa.Table, width: int, k: int) -> pa.Table:
    """The ``k`` nearest of the held vectors for each asking one, scored one by one in double precision."""
    out: list[list[np.ndarray]] = [[np.zeros(0, np.int64)], [np.zeros(0, np.int64)], [np.zeros(0)]]
    if asking.num_rows and held.num_rows:
        queries, base = _matrix(asking.column("asking"), width), _matrix(held.column("embedding"), width)
        query_ids, base_ids = asking.column("asking_id").to_numpy(), held.column("vec_id").to_numpy()
        order = np.argsort(base_ids, kind="stable")
        base, base_ids = base[order], base_ids[order]
        step = max(1, (4 << 20) // len(base))
        for a in range(0, len(queries), step):
            near = queries[a : a + step] @ base.T
            near[query_ids[a : a + step, None] == base_ids] = -np.inf
            least = -np.partition(-near, min(k, len(base)) - 1, axis=1)[:, min(k, len(base)) - 1]
            # Products within rounding of the last place stay in until they are scored alike.
            row, col = np.nonzero((near >= (least - 1e-9 * np.maximum(1, np.abs(least)))[:, None]) & (near > -np.inf))
            score = np.concatenate([np.zeros(0), *((queries[a + row[i : i + 65536]] * base[col[i : i + 65536]]).sum(axis=1) for i in range(0, row.size, 65536))])
            ranked = np.lexsort((base_ids[col], -score, row))
            row, col, score = row[ranked], col[ranked], score[ranked]
            kept = np.arange(row.size) - np.searchsorted(row, row) < k
            for part, values in zip(out, (query_ids[a + row[kept]], base_ids[col[kept]], score[kept])):
                part.append(values)
    return pa.Table.from_arrays([pa.array(np.concatenate(c)) for c in out], names=["query_id", "vec_id", "score"])
