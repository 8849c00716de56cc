"""Metrics within the cohorts of each run and evaluation set."""

from __future__ import annotations

import pytest
from counting import counted

from triageflow.operators import metrics as M

SCORED = ("run_name string, eval_set string, cohort string, image_path string, label int, p_urgent double, "
          "y_pred int, decision int")


@pytest.fixture(scope="module")
def scored(spark):
    nan = float("nan")
    return spark.createDataFrame([
        ("r", "val", "male", "a.jpg", 0, 0.8, 0, 0), ("r", "val", "male", "b.jpg", 0, 0.35, 1, 2),
        ("r", "val", "male", "c.jpg", 1, 0.4, 1, 2), ("r", "val", "male", "c.jpg", 1, 0.1, 1, 1),
        ("r", "val", "female", None, 1, 0.2, 1, 1), ("r", "val", "female", None, 1, 0.2, 1, 1),
        ("r", "val", "unknown", "d.jpg", 0, nan, None, 2), ("r", "val", "unknown", "e.jpg", 1, 0.7, 0, 0),
        (None, "val", "male", "f.jpg", 0, 0.9, 0, 0), (None, "val", "male", "g.jpg", 2, 0.2, 2, 1),
    ], SCORED).repartition(3)


def test_cohorts_with_odd_rows(scored):
    got = {(r.run_name, r.cohort): tuple(r)[3:] for r in M.cohort_metrics(scored).collect()}
    assert got == {
        ("r", "male"): (4, 0.5, 1.0, 0.5, 0.75),
        ("r", "female"): (2, 0.0, 1.0, 0.0, None),
        ("r", "unknown"): (2, 0.0, 0.0, 0.5, None),
        (None, "male"): (2, 1.0, 1.0, 0.0, None),
    }


def test_cohort_metrics_work_out_their_rows_once(scored):
    rows, seen = counted(scored)
    assert len(M.cohort_metrics(rows).collect()) == 4
    assert seen.value == scored.count()
