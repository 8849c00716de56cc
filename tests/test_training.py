"""Image embedding and the end-to-end training job on the smallest table set."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from triageflow.operators import heads as H
from triageflow.operators.head_fit import Loss, _packed
from triageflow.operators.held_out import held_out_logits
from triageflow.plans import jobs, store


@pytest.fixture(scope="module")
def small(data_root) -> str:
    return f"{data_root}/sf0.001"


def test_train_run_writes_its_tables_and_gives_a_board_row(spark, sf001, tmp_path):
    files = spark.read.parquet(f"{sf001}/image_files.parquet")
    export = spark.read.parquet(f"{sf001}/lesion_export.parquet")
    (row,) = jobs.train_run(spark, files, export, str(tmp_path), image_size=16, epochs=6).collect()
    assert row.run_name == "head_pooled_projection" and row["rank"] == 1
    assert 0.0 <= row.macro_f1 <= 1.0 and 0.0 <= row.roc_auc <= 1.0
    epochs = store.read_current(spark, f"{tmp_path}/epochs").orderBy("epoch").collect()
    assert [r.epoch for r in epochs] == list(range(len(epochs))) and 1 < len(epochs) <= 6
    losses = [r.train_loss for r in epochs]
    assert losses == sorted(losses, reverse=True)
    best = max(epochs, key=lambda r: (r.val_sensitivity, r.val_macro_f1, -r.epoch))
    assert row.best_epoch == best.epoch
    assert store.read_current(spark, f"{tmp_path}/heads").count() == 3
    assert {r.eval_set for r in store.read_current(spark, f"{tmp_path}/logits").collect()} == {"val", "test"}


@pytest.mark.parametrize("gamma", [None, 2.0])
def test_fitted_heads_have_no_slope_left(spark, small, gamma):
    """Slopes by central differences of the loss, written out row by row."""
    rows = H.training_rows(spark.read.parquet(f"{small}/image_features.parquet"))
    weights = H.class_weights(rows)
    head = sorted(H.train_head(rows, weights, loss=Loss(gamma)).where("backbone = 'efficientnet_b3'").collect(),
                  key=lambda r: r.class_index)
    w = np.array([r.weight for r in sorted(weights.where("backbone = 'efficientnet_b3'").collect(), key=lambda r: r.class_index)])
    data = rows.where("backbone = 'efficientnet_b3'").collect()
    theta = np.array([[r.bias, *r.weight] for r in head])

    def objective(theta):
        total = size = 0.0
        for r in data:
            z = theta[:, 0] + theta[:, 1:] @ np.array(r.feature, dtype=np.float64)
            log_p = z - z.max() - np.log(np.exp(z - z.max()).sum())
            loss = -(0.9 * w[r.label] * log_p[r.label] + 0.1 / 3 * (w * log_p).sum())
            total += loss if gamma is None else (1 - np.exp(log_p[r.label])) ** gamma * loss
            size += w[r.label] if gamma is None else 1
        return total / size + 0.5e-4 * (theta[:, 1:] ** 2).sum()

    assert head[0].n_train == len(data)
    assert head[0].objective == pytest.approx(objective(theta), rel=1e-9)
    assert objective(theta) < objective(np.zeros_like(theta))
    for place in [(0, 0), (1, 0), (2, 5), (0, 17), (1, 64)]:
        move = np.zeros_like(theta)
        move[place] = 1e-4
        assert abs(objective(theta + move) - objective(theta - move)) / 2e-4 < 1e-5


def test_rows_that_train_many_heads_are_kept_once():
    heads, x = [["a", "b", "c"]] * 5 + [["b"]] * 2, np.arange(14.0).reshape(7, 2)
    batch = pa.RecordBatch.from_arrays([pa.array(heads), pa.array(x.tolist()), pa.array([0, 1, 2, 0, 1, 2, 0]), pa.array([False] * 7)], ["heads", "x", "y", "held"])
    blocks = [b for found in _packed(iter([batch])) for b in found.to_pylist()]
    assert [b["heads"] for b in blocks] == [["a", "b", "c"], ["b"]]
    assert b"".join(b["x"] for b in blocks) == x.tobytes()


def test_no_task_takes_all_rows_of_a_head(spark):
    """Rows meet their head where they are, also when the planner knows no sizes."""
    rows = spark.range(60).select(F.col("id").cast("string").alias("image_id"), F.lit("a").alias("backbone"), F.lit("val").alias("split"), F.lit("p").alias("image_path"),
                                  (F.col("id") % 3).alias("label"), F.array((F.col("id") % 7).cast("double"), (F.col("id") % 4).cast("double")).alias("feature"))
    heads = spark.createDataFrame([("a", c, 0.0, [1.0, 0.5 * c], 60, 1.0) for c in range(3)], H.HEAD_SCHEMA)
    tested = rows.withColumn("trains", F.array(F.lit("a/0"))).withColumn("tests", F.array(F.lit("a/0")))
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        for found in (H.head_logits(rows, heads), held_out_logits(tested)):
            assert "SortMergeJoin" not in found._jdf.queryExecution().executedPlan().toString()
            assert found.count() == 60
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


@pytest.mark.parametrize("gamma", [None, 2.0])
def test_slopes_are_those_of_the_loss(gamma):
    rng, loss, step = np.random.default_rng(1), Loss(gamma), 1e-6
    z, y, w = rng.standard_normal((3, 40)), rng.integers(0, 3, 40), np.array([0.5, 1.0, 3.0])
    _, slope, p = loss.rows(z, y, w)
    np.testing.assert_allclose(p.sum(axis=0), 1)
    for c in range(3):
        moved = np.zeros((3, 1))
        moved[c] = step
        np.testing.assert_allclose(slope[c], (loss.rows(z + moved, y, w)[0] - loss.rows(z - moved, y, w)[0]) / (2 * step), atol=1e-7)
