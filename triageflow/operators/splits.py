"""Leakage-free, stratified, seeded splits and seeded samples.

Membership is decided by ranking units on a seeded hash of their key, so it is the same for the
same input and seed however the data is partitioned. Ranks inside a stratum are computed without
a window over the whole stratum (there are only three strata, which would mean three tasks):
units are spread over hash buckets, each bucket is ranked on its own, and the sizes of the
earlier buckets (a table of at most 1,024 rows per stratum) are added as offsets. A quota divides
one bucket at most, so only that bucket's units are moved and sorted; all others stay where they are.

Quotas follow these rules: ``h = ceil((val + test) × n)`` units are held out and
``ceil(test / (val + test) × h)`` of those go to test. Each stratum's count in each split is
within one of its proportional share (a controlled rounding of the stratum × split table, which
has one row per class and is settled on the driver).
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from triageflow.functions.hashing import seeded_hash
from triageflow.session import stored

SPLITS = ("train", "val", "test")
_BUCKET_BITS = 10


def hash_rank(df: DataFrame, group: Sequence[str], key: str, seed: int, salt: str,
              out: str = "_rank", cuts: Sequence[Column] | None = None) -> DataFrame:
    """Add ``out``: the 1-based rank of each row within ``group`` by (seeded hash of key, key).

    Groups are few, such as classes. Callers that only ask whether a rank is at most one of a few
    ``cuts`` name them: then only buckets that a cut divides are sorted, and the rows of any other
    bucket all get the rank of its first row, which is on the same side of every cut. ``df`` is read
    several times.
    """
    group = list(group)
    h = seeded_hash(seed, salt, F.col(key))
    d = df.withColumn("_h", h).withColumn(
        "_hb", F.shiftrightunsigned(F.col("_h"), 64 - _BUCKET_BITS)
    )
    # Order buckets as the hash orders rows: signed order of the hash = unsigned bucket shifted.
    d = d.withColumn("_hb", F.when(F.col("_h") < 0, F.col("_hb") - (1 << _BUCKET_BITS)).otherwise(F.col("_hb")))
    sizes = d.groupBy(*group, "_hb").agg(F.count(F.lit(1)).alias("_bn"))
    before = Window.partitionBy(*group).orderBy("_hb").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(*group, "_hb", "_bn", F.coalesce(F.sum("_bn").over(before), F.lit(0)).alias("_off"))
    inside = Window.partitionBy(*group, "_hb").orderBy("_h", key)
    placed = d.join(F.broadcast(offsets), [*group, "_hb"])
    divided = F.lit(cuts is None)
    for cut in cuts or ():
        divided = divided | F.coalesce((cut > F.col("_off")) & (cut < F.col("_off") + F.col("_bn")), F.lit(False))
    whole = placed.filter(~divided).withColumn(out, F.col("_off") + 1)
    ranked = placed.filter(divided).withColumn(out, F.col("_off") + F.row_number().over(inside))
    return whole.unionByName(ranked).drop("_h", "_hb", "_off", "_bn")


def split_sizes(n: int, val_frac: float = 0.15, test_frac: float = 0.15) -> dict[str, int]:
    """Unit counts per split: h = ceil((val + test) n) held out, ceil(test / (val + test) h) to test."""
    held = math.ceil((val_frac + test_frac) * n)
    test = math.ceil(test_frac / (val_frac + test_frac) * held) if held else 0
    return {"train": n - held, "val": held - test, "test": test}


def controlled_rounding(strata: dict[str, int], totals: dict[str, int]) -> dict[str, dict[str, int]] | None:
    """Integer stratum × split counts with the given margins, each within one of its share.

    Shares are m_s × N_j / n. Floors are taken, then each stratum's remaining units go to
    splits where its share has a fraction, largest fraction first, without exceeding a split's
    remaining room. Returns None when no such table exists.
    """
    n = sum(strata.values())
    names = sorted(strata)
    splits = list(totals)
    share = {s: {j: strata[s] * totals[j] / n for j in splits} for s in names}
    alloc = {s: {j: math.floor(share[s][j]) for j in splits} for s in names}
    room = {j: totals[j] - sum(alloc[s][j] for s in names) for j in splits}
    need = {s: strata[s] - sum(alloc[s].values()) for s in names}

    def solve(i: int) -> bool:
        if i == len(names):
            return all(v == 0 for v in room.values())
        s = names[i]
        cand = sorted((j for j in splits if share[s][j] > alloc[s][j]),
                      key=lambda j: (-(share[s][j] - math.floor(share[s][j])), splits.index(j)))
        from itertools import combinations
        for pick in combinations(cand, need[s]):
            if all(room[j] > 0 for j in pick):
                for j in pick:
                    room[j] -= 1
                    alloc[s][j] += 1
                if solve(i + 1):
                    return True
                for j in pick:
                    room[j] += 1
                    alloc[s][j] -= 1
        return False

    return alloc if solve(0) else None


def assign_splits(units: DataFrame, key: str, stratum: str | None, seed: int = 42,
                  val_frac: float = 0.15, test_frac: float = 0.15) -> DataFrame:
    """Add ``split`` to a table of units (one row per ``key``), stratified by ``stratum``.

    Falls back to an unstratified split with the same totals when a stratum has one unit or a
    side would get fewer units than there are strata. The units are stored first, as they are
    counted before they are split.
    """
    units = stored(units, "units")
    if stratum is not None:
        counts = {r[0]: r[1] for r in units.groupBy(stratum).count().collect()}
    else:
        counts = {None: units.count()}
    n = sum(counts.values())
    sizes = split_sizes(n, val_frac, test_frac)
    k = len(counts)
    held = sizes["val"] + sizes["test"]
    sides = (sizes["train"], held, sizes["val"], sizes["test"])
    table = None
    if stratum is not None and min(counts.values()) > 1 and min(sides) >= k:
        table = controlled_rounding({str(s): c for s, c in counts.items()},
                                    {"test": sizes["test"], "val": sizes["val"], "train": sizes["train"]})
    if table is None:
        t, v = sizes["test"], sizes["val"]
        ranked = hash_rank(units.withColumn("_s", F.lit(0)), ["_s"], key, seed, "split", cuts=[F.lit(t), F.lit(t + v)])
        return ranked.withColumn(
            "split",
            F.when(F.col("_rank") <= t, "test").when(F.col("_rank") <= t + v, "val").otherwise("train"),
        ).drop("_rank", "_s")
    quotas = [(s, table[s]["test"], table[s]["val"]) for s in table]
    q_test = F.lit(None).cast("long")
    q_val = F.lit(None).cast("long")
    sc = F.col(stratum).cast("string")
    for s, t, v in quotas:
        q_test = F.when(sc == s, F.lit(t)).otherwise(q_test)
        q_val = F.when(sc == s, F.lit(v)).otherwise(q_val)
    ranked = hash_rank(units, [stratum], key, seed, "split", cuts=[q_test, q_test + q_val])
    return ranked.withColumn(
        "split",
        F.when(F.col("_rank") <= q_test, "test")
        .when(F.col("_rank") <= q_test + q_val, "val")
        .otherwise("train"),
    ).drop("_rank")


def row_split(labelled: DataFrame, seed: int = 42, val_frac: float = 0.15,
              test_frac: float = 0.15) -> DataFrame:
    """Each labelled image its own unit, stratified by label."""
    units = labelled.select("image_path", "label")
    return assign_splits(units, "image_path", "label", seed, val_frac, test_frac).select(
        "image_path", "label", "split"
    )


def group_split(labelled: DataFrame, majority: DataFrame, seed: int = 42, val_frac: float = 0.15,
                test_frac: float = 0.15) -> DataFrame:
    """Whole patients to one split each, stratified by their majority class.

    A row with no patient id is a unit of its own, stratified by its own class.
    """
    patients = majority.select(F.concat(F.lit("p:"), "patient_id").alias("_unit"),
                               F.col("class_name").alias("_stratum"))
    loners = labelled.filter(F.col("patient_id").isNull()).select(
        F.concat(F.lit("r:"), "image_path").alias("_unit"), F.col("class_name").alias("_stratum")
    )
    units = patients.unionByName(loners)
    assigned = assign_splits(units, "_unit", "_stratum", seed, val_frac, test_frac).select("_unit", "split")
    unit = F.when(F.col("patient_id").isNull(), F.concat(F.lit("r:"), "image_path")).otherwise(
        F.concat(F.lit("p:"), "patient_id")
    )
    return labelled.withColumn("_unit", unit).join(assigned, "_unit").drop("_unit")


def verify_no_leakage(splits: DataFrame, group: str = "patient_id") -> None:
    """Fail when a group id appears in more than one split."""
    shared = (
        splits.filter(F.col(group).isNotNull())
        .groupBy(group).agg(F.count_distinct("split").alias("_k"))
        .filter(F.col("_k") > 1).limit(1).collect()
    )
    if shared:
        raise ValueError(f"leakage: {group} {shared[0][0]} appears in more than one split")


def split_leakage(memberships: DataFrame, by: Sequence[str] = ("run_name",), set_col: str = "eval_set",
                  group: str = "patient_id", n_examples: int = 5) -> DataFrame:
    """Groups shared by each pair of sets (split_a < split_b), with counts and smallest examples.

    ``memberships`` has one row per (by, set, group) occurrence; repeats are harmless. Each group
    belongs to few sets, so pairing sets per group stays small.
    """
    by = list(by)
    m = memberships.filter(F.col(group).isNotNull()).select(*by, set_col, group).distinct()
    a = m.select(*by, F.col(set_col).alias("split_a"), group)
    b = m.select(*by, F.col(set_col).alias("split_b"), group)
    pairs = a.join(b, [*by, group]).filter(F.col("split_a") < F.col("split_b"))
    counts = pairs.groupBy(*by, "split_a", "split_b").agg(F.count(F.lit(1)).alias("n_shared"))
    w = Window.partitionBy(*by, "split_a", "split_b").orderBy(group)
    examples = (
        pairs.withColumn("_r", F.row_number().over(w)).filter(F.col("_r") <= n_examples)
        .groupBy(*by, "split_a", "split_b")
        .agg(F.array_sort(F.collect_list(group)).alias("examples"))
    )
    return counts.join(examples, [*by, "split_a", "split_b"]).select(
        *by, "split_a", "split_b", F.col("n_shared").cast("long"), "examples"
    )


def assert_no_leakage(leaks: DataFrame) -> None:
    """Guard form: fail naming the first leaking pair."""
    first = leaks.orderBy(*leaks.columns[:3]).limit(1).collect()
    if first:
        r = first[0]
        raise ValueError(f"leakage between {r['split_a']} and {r['split_b']} in {r[0]}: "
                         f"{r['n_shared']} shared, e.g. {list(r['examples'])}")


def sample_cap(df: DataFrame, by: Sequence[str] = ("run_name", "eval_set"), n: int = 32,
               seed: int = 42) -> DataFrame:
    """At most n rows per group, chosen by a seeded hash of the whole row.

    ``row_number() <= n`` over the hash is planned as a per-group limit before the shuffle, so
    each task forwards at most n rows per group.
    """
    cols = df.columns
    h = seeded_hash(seed, "sample", *[F.col(c) for c in cols])
    w = Window.partitionBy(*by).orderBy(h, *[F.col(c) for c in cols if c not in ("logits",)])
    return df.withColumn("_r", F.row_number().over(w)).filter(F.col("_r") <= n).drop("_r")


def balanced_subset(labelled: DataFrame, ratio: float = 5, seed: int = 42) -> DataFrame:
    """All urgent and uncertain rows, plus min(n1, ratio × (n0 + n2)) seeded monitor rows.

    The rows are stored first, as they are counted before they are chosen.
    """
    labelled = stored(labelled.select("image_path", "patient_id", "label"), "labelled")
    counts = {r[0]: r[1] for r in labelled.groupBy("label").count().collect()}
    n1 = counts.get(1, 0)
    keep = min(n1, int(ratio * (counts.get(0, 0) + counts.get(2, 0))))
    rare = labelled.filter(F.col("label").isin(0, 2))
    monitor = hash_rank(labelled.filter(F.col("label") == 1), ["label"], "image_path", seed, "balance",
                        cuts=[F.lit(keep)])
    monitor = monitor.filter(F.col("_rank") <= keep).drop("_rank")
    return rare.unionByName(monitor).select("image_path", "patient_id", "label")
