"""Near-duplicate vectors by iterative quantisation.

A rotation is learned that turns vectors into binary codes with balanced bits: directions of
largest variance first, then turned until the signs lie as close to the coordinates as possible.
Two near vectors differ in few bits, so they agree on all bits of at least one of several tables,
each of which looks at bits of its own; further rotations are learned when more bits are needed.
Vectors that meet in a table are compared in their original form.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from triageflow.llm.components import connected_components
from triageflow.llm.vectors import sample_units, unit_rows, usable_vectors
from triageflow.session import cut_lineage


@dataclass
class BinaryCode:
    """Signs of ``(vector - middle) @ turn``, packed into 64 bits."""

    middle: np.ndarray
    turn: np.ndarray

    def codes(self, units: np.ndarray) -> np.ndarray:
        signs = ((units - self.middle) @ self.turn > 0).astype(np.uint64)
        return (signs << np.arange(signs.shape[1], dtype=np.uint64)).sum(1, dtype=np.uint64).astype(np.int64)


def learn_code(sample: np.ndarray, rounds: int = 50, seed: int = 0) -> BinaryCode:
    """Iterative quantisation on rows of length one."""
    middle = sample.mean(0) if len(sample) else np.zeros(sample.shape[1])
    bits = min(64, sample.shape[1])
    axes = np.linalg.eigh((sample - middle).T @ (sample - middle))[1][:, ::-1][:, :bits]
    flat = (sample - middle) @ axes
    turn = np.linalg.qr(np.random.default_rng(seed).standard_normal((bits, bits)))[0]
    for _ in range(rounds):
        left, _, right = np.linalg.svd(np.where(flat @ turn > 0, 1.0, -1.0).T @ flat)
        turn = (left @ right).T
    return BinaryCode(middle, axes @ turn)


def pairs_at(sample: np.ndarray, threshold: float, seed: int = 0) -> tuple[np.ndarray, np.ndarray]:
    """Made-up pairs of unit vectors at a cosine of ``threshold``, as many as take 64 MB at most.

    Each sampled vector is turned by that angle, in the first half towards another sampled vector
    and in the second half in any direction.
    """
    rng, dims = np.random.default_rng(seed), sample.shape[1]
    half = min(1 << 15, (1 << 22) // dims) if len(sample) else 0
    a, other = (sample[rng.integers(0, max(1, len(sample)), n)] for n in (2 * half, half))
    aside = np.concatenate([other, rng.standard_normal((half, dims))])
    aside -= (aside * a).sum(1, keepdims=True) * a
    length = np.linalg.norm(aside, axis=1, keepdims=True)
    aside = np.where(length > 1e-6, aside / np.maximum(length, 1e-6), 0)
    return a, threshold * a + math.sqrt(max(0.0, 1 - threshold ** 2)) * aside


def hash_tables(sample: np.ndarray, rows: int, threshold: float, recall: float, seed: int = 0) -> tuple[list[BinaryCode], list[tuple[int, int]]]:
    """The codes, and for each table the number of its code and the mask of the bits it looks at.

    The more rows, the more bits a table looks at (about 64 rows of a group then share a value by
    chance). No two tables share a bit: once a code is used up, another one is learned. Tables are
    added until pairs at the threshold, measured with these very codes, meet in one with
    probability ``recall``, a margin of two standard errors included. Later codes are turned in
    fewer steps and end as random ones, so that a pair missed by one is not missed by all.
    """
    if threshold <= 0:  # nothing is too far apart: one table in which all vectors meet
        return [learn_code(sample, seed=seed)], [(0, 0)]
    a, b = pairs_at(sample, threshold, seed)
    missed = np.ones((2, len(a) // 2), dtype=bool)
    rng, codes, tables, order = np.random.default_rng(seed), [], [], []
    bits = min(64, sample.shape[1])
    width = min(bits, max(6, min(16, round(math.log2(max(rows, 1) / 1024)))))
    while True:
        if len(order) < width:
            codes.append(learn_code(sample, rounds=50 >> len(codes), seed=seed + len(codes)))
            differ, order = codes[-1].codes(a) ^ codes[-1].codes(b), rng.permutation(bits).tolist()
        chosen, order = order[:width], order[width:]
        mask = sum(1 << bit for bit in chosen)
        tables.append((len(codes) - 1, mask - (1 << 64) if mask >= 1 << 63 else mask))
        missed &= ((differ & tables[-1][1]) != 0).reshape(2, -1)
        n = missed.sum(1).max()
        if n + 2 * math.sqrt(n) <= (1 - recall) * missed.shape[1]:
            return codes, tables


def _compare(tables: list[tuple[int, int]], threshold: float):

    def links(rows: pa.Table) -> pa.Table:
        """Each vector's links first met in this task, and the smallest id it is linked to here."""
        rows = rows.sort_by("cell")
        cell, id_, copies, group, block = (rows[c].to_numpy() for c in ("cell", "id", "copies", "group", "block"))
        codes = rows["codes"].combine_chunks().flatten().to_numpy().reshape(len(rows), -1)
        table, same = rows["table"].to_numpy(), rows["same"].to_numpy()
        units = unit_rows(rows["vec"])
        starts = np.flatnonzero(np.concatenate(([True], cell[1:] != cell[:-1], [True])))
        out = []
        for lo, hi in zip(starts[:-1].tolist(), starts[1:].tolist(), strict=True):
            if hi - lo < 2:
                continue
            a, b = np.nonzero(np.triu(units[lo:hi] @ units[lo:hi].T >= threshold, 1))
            a, b = a + lo, b + lo
            differ = codes[a] ^ codes[b]
            new = (group[a] == group[b]) & (id_[a] != id_[b]) & (same[a] | (block[a] != block[b]))
            for of, mask in tables[:table[lo]]:
                new &= (differ[:, of] & mask) != 0
            a, b = a[new] - lo, b[new] - lo
            if not len(a):
                continue
            n, own = hi - lo, id_[lo:hi]
            linked = np.bincount(a, copies[lo + b], n) + np.bincount(b, copies[lo + a], n)
            root = own.copy()
            while True:
                before = root.copy()
                low = np.minimum(root[a], root[b])
                np.minimum.at(root, a, low)
                np.minimum.at(root, b, low)
                if (root == before).all():
                    break
            hit = linked > 0
            out.append((own[hit], linked[hit].astype(np.int64), root[hit]))
        columns = [np.concatenate(c) for c in zip(*out, strict=True)] if out else [np.zeros(0, dtype=np.int64)] * 3
        return pa.table(dict(zip(("id", "links", "root"), columns, strict=True)))

    return links


def link_vectors(vectors: DataFrame, threshold: float = 0.93, id_col: str = "vec_id", vector_col: str = "embedding",
                 label_col: str = "label", recall: float = 0.998, sample_rows: int = 8192, block_rows: int = 1000) -> DataFrame:
    """One row per vector: ``vec_id``, ``n_links``, ``component_id`` and ``kept``.

    Vectors with the same label link at a cosine of ``threshold`` or more. ``n_links`` counts the
    vectors linked directly, ``component_id`` is the smallest id reachable by links, and ``kept``
    marks that one. A null label, and a vector that cannot be compared, links with nothing.
    Rows with one id and equal vectors count once.

    Equal vectors are compared once and weighted by their number. A table value that very many
    vectors share is cut into blocks of ``block_rows``, and pairs of blocks are compared in
    separate tasks; only counts and one link per vector leave a task, never the pairs.
    """
    rows = usable_vectors(vectors.where(F.col(label_col).isNotNull()), id_col, vector_col, F.col(label_col).alias("label"))
    key = (F.xxhash64("label", "vec").alias("k1"), F.xxhash64(F.lit(1), "label", "vec").alias("k2"))
    keyed = rows.select("id", "label", "vec", *key)
    single = (keyed.dropDuplicates(["id", "k1", "k2"]).groupBy("k1", "k2")
              .agg(F.min("id").alias("id"), F.count(F.lit(1)).alias("copies"), F.any_value("label").alias("label"), F.any_value("vec").alias("vec")))
    single = cut_lineage(single)
    total = single.count()
    learned, tables = hash_tables(sample_units(single, total, sample_rows), total, threshold, recall)

    @F.arrow_udf("array<long>")
    def codes(vecs: pa.Array) -> pa.Array:
        units = unit_rows(vecs)
        found = np.stack([code.codes(units) for code in learned], axis=1)
        return pa.ListArray.from_arrays(pa.array(np.arange(0, found.size + 1, len(learned)), pa.int32()), pa.array(found.ravel()))

    coded = single.select("id", "copies", F.xxhash64("label").alias("group"), "vec", codes("vec").alias("codes"))
    of_table = lambda values: F.element_at(F.array(*[F.lit(v).cast("long") for v in values]), F.col("table") + 1)
    code = F.element_at("codes", of_table([of + 1 for of, _ in tables]).cast("int"))
    value = F.xxhash64("group", "table", code.bitwiseAND(of_table([mask for _, mask in tables])))
    spread = lambda df: df.withColumn("table", F.explode(F.sequence(F.lit(0), F.lit(len(tables) - 1)))).withColumn("value", value)
    crowded = (spread(coded.select("group", "codes")).groupBy("value").count().where(F.col("count") > block_rows)
               .select("value", F.ceil(F.col("count") / block_rows).cast("int").alias("blocks")))
    met = spread(coded).join(crowded, "value", "left").withColumn("blocks", F.coalesce("blocks", F.lit(1)))
    met = met.withColumn("block", F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int"))
    met = met.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    met = met.withColumn("cell", F.xxhash64("value", F.least("block", "other"), F.greatest("block", "other")))
    # In the task of a block with itself all pairs count, in that of two blocks only those across.
    met = met.withColumn("same", F.col("block") == F.col("other")).drop("value", "blocks", "other")
    tasks = max(1, total * len(tables) // (4 * block_rows))
    found = cut_lineage(met.withColumn("task", F.pmod("cell", F.lit(tasks))).groupBy("task")
                        .applyInArrow(_compare(tables, threshold), "id long, links long, root long"))
    parts = connected_components(found.select(F.col("id").alias("a"), F.col("root").alias("b")))
    linked = found.groupBy("id").agg(F.sum("links").alias("links")).join(parts, "id", "left")
    groups = (single.select("k1", "k2", "id", "copies").join(linked, "id", "left")
              .select("k1", "k2", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                      F.coalesce("component", "id").alias("component_id")))
    all_ids = vectors.select(F.col(id_col).cast("long").alias("vec_id"), F.xxhash64(F.col(label_col), F.col(vector_col)).alias("k1"),
                             F.xxhash64(F.lit(1), F.col(label_col), F.col(vector_col)).alias("k2"))
    return (all_ids.join(groups, ["k1", "k2"], "left")
            .select("vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), F.coalesce("component_id", "vec_id").alias("component_id"))
            .withColumn("kept", F.col("vec_id") == F.col("component_id")))
