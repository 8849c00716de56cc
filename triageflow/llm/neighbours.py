"""Approximate nearest neighbours with learned partitions.

A sample of the vectors is joined into a neighbour graph, and the graph is cut into regions of equal
size that keep neighbours together; a sample of each region is cut into parts in the same way. Small
classifiers learn where a vector belongs. They place every vector of the table, and send a query to
the parts they find most probable; there the original vectors are compared. How many parts a query
visits is set by measurement against the whole table.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from triageflow.llm.vectors import sample_units, unit_rows, usable_vectors
from triageflow.session import cut_lineage

#: The bias of a part that does not occur.
ABSENT = -1e30


def nearest_rows(points: np.ndarray, among: np.ndarray, k: int, skip_self: bool) -> np.ndarray:
    """Row numbers of the ``k`` most similar vectors of ``among`` for each point."""
    found = []
    for i in range(0, len(points), 1024):
        scores = points[i:i + 1024] @ among.T
        if skip_self:
            scores[np.arange(len(scores)), np.arange(i, i + len(scores))] = -2
        found.append(np.argpartition(-scores, min(k, scores.shape[1]) - 1, axis=1)[:, :k])
    return np.concatenate(found)


def balanced_parts(neighbours: np.ndarray, parts: int, seed: int = 0) -> np.ndarray:
    """Cut a neighbour graph into ``parts`` (a power of two) of equal size.

    Each cut smooths random values along the graph's edges until they vary slowly, which gives
    neighbours like values, and splits at the median.
    """
    n = len(neighbours)
    a, b = np.repeat(np.arange(n), neighbours.shape[1]), neighbours.ravel()
    part, rng = np.zeros(n, dtype=np.int64), np.random.default_rng(seed)
    for _ in range(int(math.log2(parts))):
        inside = part[a] == part[b]
        x, y = a[inside], b[inside]
        degree = np.bincount(x, minlength=n) + np.bincount(y, minlength=n) + 1
        value, sizes = rng.standard_normal(n), np.bincount(part)
        for _ in range(60):
            value = (value + np.bincount(x, value[y], n) + np.bincount(y, value[x], n)) / degree
            value -= (np.bincount(part, value) / sizes)[part]
            value /= np.sqrt(np.bincount(part, value ** 2) / sizes + 1e-30)[part]
        order = np.lexsort((value, part))
        place = np.empty(n, dtype=np.int64)
        place[order] = np.arange(n) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        part = 2 * part + (place >= (sizes[part] + 1) // 2)
        part = np.unique(part, return_inverse=True)[1]
    return part


def learn_parts(units: np.ndarray, parts: int, steps: int = 200) -> tuple[np.ndarray, np.ndarray]:
    """Weights and biases of a softmax classifier from a vector to balanced parts of the sample's neighbour graph.

    A sample too small to be cut is one part; parts that do not occur have a bias of ``ABSENT``.
    """
    weights, bias = np.zeros((units.shape[1], parts)), np.full(parts, ABSENT)
    if len(units) < 4 * parts:
        bias[0] = 0
        return weights, bias
    near = nearest_rows(units, units, 10, True)
    part = balanced_parts(near, parts)
    parts = part.max() + 1
    target = (np.eye(parts)[part] * 2 + np.eye(parts)[part[near]].mean(1)) / 3
    w, b = np.zeros((units.shape[1], parts)), np.zeros(parts)
    m, v = np.zeros((units.shape[1] + 1, parts)), np.zeros((units.shape[1] + 1, parts))
    x = np.concatenate([units, np.ones((len(units), 1))], axis=1)
    for step in range(1, steps + 1):
        g = x.T @ (np.exp(log_shares(units @ w + b)) - target) / len(units)
        m, v = 0.9 * m + 0.1 * g, 0.99 * v + 0.01 * g * g
        move = 0.3 * (m / (1 - 0.9 ** step)) / (np.sqrt(v / (1 - 0.99 ** step)) + 1e-8)
        w, b = w - move[:-1], b - move[-1]
    weights[:, :parts], bias[:parts] = w, b
    return weights, bias


def log_shares(scores: np.ndarray) -> np.ndarray:
    """Logarithms of the softmax over the last axis."""
    scores = scores - scores.max(-1, keepdims=True)
    return scores - np.log(np.exp(scores).sum(-1, keepdims=True))


@dataclass
class Router:
    """Classifiers in two steps: from a vector to a region, and to a part within it.

    ``top`` holds weights (dimensions x regions) and biases, ``inner`` weights (regions x dimensions
    x parts of a region) and biases (regions x parts of a region).
    """

    top: tuple[np.ndarray, np.ndarray]
    inner: tuple[np.ndarray, np.ndarray]

    @property
    def parts(self) -> int:
        return self.inner[1].size

    def region(self, units: np.ndarray) -> np.ndarray:
        return (units @ self.top[0] + self.top[1]).argmax(1)

    def place(self, units: np.ndarray) -> np.ndarray:
        """The part that holds each vector."""
        region, part = self.region(units), np.zeros(len(units), dtype=np.int64)
        for r in np.unique(region):
            mine = region == r
            part[mine] = r * self.inner[1].shape[1] + (units[mine] @ self.inner[0][r] + self.inner[1][r]).argmax(1)
        return part

    def order(self, units: np.ndarray) -> np.ndarray:
        """All parts for each vector, the most probable ones first."""
        within = log_shares((units @ self.inner[0]).transpose(1, 0, 2) + self.inner[1])
        both = log_shares(units @ self.top[0] + self.top[1])[:, :, None] + within
        return np.argsort(-both.reshape(len(units), -1), axis=1, kind="stable")


def _looked_up(values: np.ndarray):
    """A function of a column of places in ``values``."""
    @F.arrow_udf("long")
    def value(at: pa.Array) -> pa.Array:
        return pa.array(values[at.to_numpy()].astype(np.int64))

    return value


def learn_router(rows: DataFrame, total: int, regions: int, parts: int, sample_rows: int) -> Router:
    """Learn ``regions`` from a sample of the table, then ``parts`` in each from a sample of that region.

    The regions are cut by Spark tasks, one each, so that only classifiers reach the driver.
    """
    top = learn_parts(sample_units(rows, total, sample_rows), regions)

    @F.arrow_udf("int")
    def region_of(vecs: pa.Array) -> pa.Array:
        return pa.array((unit_rows(vecs) @ top[0] + top[1]).argmax(1).astype(np.int32))

    def learn(taught: pa.Table) -> pa.Table:
        taught = taught.sort_by("id")
        weights, bias = learn_parts(unit_rows(taught["vec"]), parts)
        return pa.table({"region": taught["region"][:1], "weights": pa.array([weights.ravel()], pa.list_(pa.float32())),
                         "bias": pa.array([bias], pa.list_(pa.float32()))})

    placed, sizes = rows.select("id", "vec", region_of("vec").alias("region")), np.ones(regions)
    for r in placed.groupBy("region").count().collect():
        sizes[r["region"]] = r["count"]
    share = _looked_up(np.minimum(1.0, sample_rows / sizes) * (1 << 30))
    taught = placed.where(F.pmod(F.xxhash64(F.lit("region"), "id"), F.lit(1 << 30)) <= share("region"))
    weights, bias = np.zeros((regions, len(top[0]), parts)), np.full((regions, parts), ABSENT)
    bias[:, 0] = 0
    found = taught.groupBy("region").applyInArrow(learn, "region int, weights array<float>, bias array<float>").toArrow()
    for r, w, b in zip(found["region"].to_pylist(), found["weights"], found["bias"], strict=True):
        weights[r], bias[r] = w.values.to_numpy().reshape(-1, parts), b.values.to_numpy()
    return Router(top, (weights, bias))


def parts_to_visit(index: DataFrame, probes: pa.Table, router: Router, k: int, recall: float) -> int:
    """How many parts, the most probable ones first, hold the share ``recall`` of the probes' true neighbours.

    Each probe (``id``, ``vec``) is compared with the whole index (``id``, ``vec``, ``part``). Without probes: all parts.
    """
    if not len(probes):
        return router.parts
    own, units = probes["id"].to_numpy(), unit_rows(probes["vec"])

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best, part = np.full((len(own), k), -2.0), np.full((len(own), k), -1)
        for batch in batches:
            for i in range(0, len(batch), 4096):
                rows = batch.slice(i, 4096)
                scores = units @ unit_rows(rows["vec"]).T
                scores[own[:, None] == rows["id"].to_numpy()] = -2
                best = np.concatenate([best, scores], axis=1)
                part = np.concatenate([part, np.broadcast_to(rows["part"].to_numpy(), scores.shape)], axis=1)
                top = np.argpartition(-best, k - 1, axis=1)[:, :k]
                best, part = np.take_along_axis(best, top, axis=1), np.take_along_axis(part, top, axis=1)
        probe = np.repeat(np.arange(len(own)), k)[best.ravel() > -2]
        yield pa.RecordBatch.from_pydict({"probe": probe, "score": best[best > -2], "part": part[best > -2]})

    near = Window.partitionBy("probe").orderBy(F.desc("score"), "part")
    true = (index.select("id", "vec", "part").mapInArrow(scan, "probe long, score double, part long")
            .withColumn("rank", F.row_number().over(near)).where(F.col("rank") <= k).toArrow())
    if not len(true):
        return router.parts
    needed = np.zeros(len(true), dtype=np.int64)
    probe, part = true["probe"].to_numpy(), true["part"].to_numpy()
    for i in range(0, len(own), 64):
        place = np.argsort(router.order(units[i:i + 64]), axis=1)
        mine = (probe >= i) & (probe < i + 64)
        needed[mine] = place[probe[mine] - i, part[mine]] + 1
    return int(np.sort(needed)[math.ceil(recall * len(needed)) - 1])


def _search(k: int):
    def search(queries: pa.Table, index: pa.Table) -> pa.Table:
        out = {"query_id": [], "vec_id": [], "score": []}
        if len(queries) and len(index):
            q, c = unit_rows(queries["vec"]), unit_rows(index["vec"])
            ids, own = index["ids"].to_pylist(), queries["id"].to_pylist()
            most = min(len(c), k + 1)
            for i in range(0, len(q), 256):
                scores = q[i:i + 256] @ c.T
                least = np.partition(scores, len(c) - most, axis=1)[:, len(c) - most]
                for row, query, floor, vector in zip(scores, own[i:i + 256], least, q[i:i + 256], strict=True):
                    hits = np.flatnonzero(row >= floor - 1e-12)
                    exact = (c[hits] * vector).sum(1)
                    found = sorted((-s, v) for s, h in zip(exact.tolist(), hits, strict=True) for v in ids[h] if v != query)
                    for score, vec in found[:k]:
                        out["query_id"].append(query)
                        out["vec_id"].append(vec)
                        out["score"].append(-score)
        return pa.table({"query_id": pa.array(out["query_id"], pa.int64()), "vec_id": pa.array(out["vec_id"], pa.int64()),
                         "score": pa.array(out["score"], pa.float64())})

    return search


def nearest(queries: DataFrame, vectors: DataFrame, k: int = 5, id_col: str = "vec_id", vector_col: str = "embedding",
            recall: float = 0.97, sample_rows: int = 8192, probe_rows: int = 512, task_rows: int = 1 << 16) -> DataFrame:
    """``query_id``, ``rank`` (from 1), ``vec_id`` and ``score`` of the ``k`` nearest vectors found.

    Nearness is the cosine in double precision; ties go to the smaller id, and a query is not its
    own neighbour. Vectors that cannot be compared take no part, neither as queries nor as
    neighbours. Rows with one id count once. A query visits enough parts to find ``k`` neighbours
    wherever the table has them.

    The index holds all vectors. Its number of parts grows with the root of the table, without an
    upper end; each classifier is fitted on about ``sample_rows`` vectors. How many parts a query
    visits is measured: about ``probe_rows`` vectors, from which nothing is learned, are compared
    with the whole table. Equal vectors are compared once: the ``k + 1`` smallest ids stand for all
    copies. Parts, and the queries that visit one, are split so that no task holds more than about
    ``task_rows`` of either.
    """
    rows = usable_vectors(vectors, id_col, vector_col)
    copies = Window.partitionBy("vec").orderBy("id")
    index = (rows.distinct().withColumn("n", F.row_number().over(copies)).where(F.col("n") <= k + 1)
             .groupBy("vec").agg(F.sort_array(F.collect_list("id")).alias("ids")))
    index = cut_lineage(index.withColumn("id", F.col("ids")[0]))
    total = index.count()
    bits = max(2, round(math.log2(max(total, 1) ** 0.5 / 4)))
    probe = F.pmod(F.xxhash64(F.lit("probe"), "id"), F.lit(1 << 30)) < int(min(1 / 8, probe_rows / max(total, 1)) * (1 << 30))
    router = learn_router(index.where(~probe), total, 1 << (bits + 1) // 2, 1 << bits // 2, sample_rows)

    @F.arrow_udf("int")
    def part_of(vecs: pa.Array) -> pa.Array:
        return pa.array(router.place(unit_rows(vecs)).astype(np.int32))

    index = cut_lineage(index.withColumn("part", part_of("vec")))
    visits = parts_to_visit(index, index.where(probe).select("id", "vec").toArrow(), router, k, recall)
    size, held = np.zeros((2, router.parts), dtype=np.int64)
    for r in index.groupBy("part").agg(F.count(F.lit(1)).alias("rows"), F.sum(F.size("ids")).alias("ids")).collect():
        size[r["part"]], held[r["part"]] = r["rows"], r["ids"]
    blocks = np.maximum(1, -(-size // task_rows))
    first = np.concatenate(([0], np.cumsum(blocks)))

    @F.arrow_udf("array<int>")
    def cells_of(vecs: pa.Array) -> pa.Array:
        units, found = unit_rows(vecs), []
        for i in range(0, len(units), 64):
            order = router.order(units[i:i + 64])
            enough = np.maximum(visits, (np.cumsum(held[order], axis=1) <= k).sum(1) + 1)
            found += [[c for p in row[:n].tolist() for c in range(first[p], first[p + 1])] for row, n in zip(order, enough, strict=True)]
        return pa.array(found, pa.list_(pa.int32()))

    asked = cut_lineage(usable_vectors(queries, id_col, vector_col).dropDuplicates(["id"]).withColumn("cells", cells_of("vec")))
    slices = np.ones(first[-1], dtype=np.int64)
    for r in asked.select(F.explode("cells").alias("cell")).groupBy("cell").count().collect():
        slices[r["cell"]] = -(-r["count"] // task_rows)
    slices_of = _looked_up(slices)
    asked = asked.select("id", "vec", F.explode("cells").alias("cell")).withColumn("slice", F.pmod(F.xxhash64("id"), slices_of("cell")))
    placed = (index.withColumn("cell", (_looked_up(first)("part") + F.pmod(F.xxhash64("id"), _looked_up(blocks)("part"))).cast("int"))
              .withColumn("slice", F.explode(F.sequence(F.lit(0).cast("long"), slices_of("cell") - 1))))
    found = (asked.groupBy("cell", "slice").cogroup(placed.select("cell", "slice", "ids", "vec").groupBy("cell", "slice"))
             .applyInArrow(_search(k), "query_id long, vec_id long, score double"))
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
