"""Ranks by a seeded hash, and the splits and samples chosen with them."""

from __future__ import annotations

from collections import Counter

import pytest
from counting import counted
from pyspark.sql import functions as F

from triageflow.functions.hashing import seeded_hash
from triageflow.operators import splits as SP

LABELLED = "image_path string, patient_id string, label int"


@pytest.fixture(scope="module")
def odd_rows(spark):
    """Three classes of very different size, with paths that are null or come many times."""
    rows = [(f"img{i}.jpg", f"P{i % 97}", 1) for i in range(3000)]
    rows += [("again.jpg", None, 1)] * 400 + [(None, "P1", 1)] * 300 + [(None, None, 0), ("", "P2", 2)]
    rows += [(f"rare{i}.jpg", None, 2 * (i % 2)) for i in range(300)] + [("odd.jpg", "P3", None)]
    return spark.createDataFrame(rows, LABELLED).repartition(5)


def test_ranks_near_a_cut_choose_the_same_keys(odd_rows):
    for cuts in ([0], [1], [700, 701], [1234, 2500], [3700], [9999]):
        full = SP.hash_rank(odd_rows, ["label"], "image_path", 42, "s")
        near = SP.hash_rank(odd_rows, ["label"], "image_path", 42, "s", cuts=[F.lit(c) for c in cuts])
        for cut in cuts:
            chosen = [Counter((r.label, r.image_path) for r in ranked.where(F.col("_rank") <= cut).collect())
                      for ranked in (full, near)]
            assert chosen[0] == chosen[1]
            assert sum(n for (label, _), n in chosen[1].items() if label == 1) == min(cut, 3700)


def test_only_the_bucket_that_a_cut_divides_is_sorted(odd_rows):
    ones = odd_rows.where("label = 1 and image_path like 'img%'")
    ranked = SP.hash_rank(ones, ["label"], "image_path", 42, "s", cuts=[F.lit(1500)])
    bucket = F.shiftrightunsigned(seeded_hash(42, "s", F.col("image_path")), 54)
    ranks = ranked.groupBy(bucket).agg(F.count_distinct("_rank").alias("ranks"))
    assert ranks.count() > 900
    assert ranks.where("ranks > 1").count() <= 1


def test_balanced_subset_works_out_its_rows_once(spark, odd_rows):
    labelled, seen = counted(odd_rows)
    got = Counter(r.label for r in SP.balanced_subset(labelled).collect())
    assert got == {0: 151, 1: 1510, 2: 151}
    assert seen.value == odd_rows.count()


def test_balanced_subset_of_no_rows(spark):
    assert SP.balanced_subset(spark.createDataFrame([], LABELLED)).count() == 0
    only = spark.createDataFrame([("a.jpg", None, 1)], LABELLED)
    assert SP.balanced_subset(only).count() == 0


def test_row_split_works_out_its_rows_once(odd_rows):
    labelled, seen = counted(odd_rows)
    got = Counter(r.split for r in SP.row_split(labelled).collect())
    assert got == SP.split_sizes(odd_rows.count())
    assert seen.value == odd_rows.count()


def test_row_split_with_repeated_and_missing_paths(odd_rows):
    rows = odd_rows.where("label is not null")
    got = Counter((r.label, r.split) for r in SP.row_split(rows).collect())
    sizes = SP.split_sizes(rows.count())
    for split, size in sizes.items():
        assert sum(got[label, split] for label in range(3)) == size
        for label, n in {0: 151, 1: 3700, 2: 151}.items():
            assert abs(got[label, split] - n * size / 4002) < 1


def test_stratified_split_leaves_out_rows_without_a_label(spark, odd_rows):
    unlabelled = spark.createDataFrame([(f"none{i}.jpg", None, None) for i in range(5)], LABELLED)
    rows = odd_rows.where("label is not null").union(unlabelled)
    got = SP.row_split(rows).collect()
    assert len(got) == 4002 and all(r.label is not None for r in got)


def test_unit_splits_without_strata(odd_rows):
    got = Counter(r.split for r in SP.assign_splits(odd_rows, "image_path", None).collect())
    assert got == SP.split_sizes(odd_rows.count())
