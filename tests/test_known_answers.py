"""Known answers from the published results and the worked examples of each rule."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from triageflow.operators import calibration as C
from triageflow.operators import heads as H
from triageflow.operators import history as HI
from triageflow.operators import manifest as MF
from triageflow.operators import metrics as M
from triageflow.operators import splits as SP
from triageflow.functions.probs import triage_decision

SCORED = "run_name string, eval_set string, image_path string, label int, p_urgent double, y_pred int, decision int"


def scored_df(spark, rows):
    return spark.createDataFrame(rows, SCORED)


def test_published_matrix_gives_published_rates(spark):
    matrix = [[40, 5, 0], [112, 298, 5], [7, 2, 0]]
    rows, k = [], 0
    for y, row in enumerate(matrix):
        for d, n in enumerate(row):
            for _ in range(n):
                rows.append(("final", "test", f"img{k}", y, 0.5, y, d))
                k += 1
    df = scored_df(spark, rows)
    r = M.triage_metrics(M.cell_counts(df)).first()
    assert r.n == 469
    assert r.sensitivity == pytest.approx(40 / 45)
    assert r.specificity == pytest.approx(305 / 424)
    assert r.abstain_rate == pytest.approx(5 / 469)
    assert (r.n_false_negative, r.n_false_positive) == (5, 119)
    cm = {(c.y_true, c.decision): (c.n, c.row_fraction) for c in M.confusion_matrix(M.cell_counts(df)).collect()}
    assert len(cm) == 9 and cm[(0, 0)] == (40, pytest.approx(40 / 45)) and cm[(2, 2)] == (0, 0.0)


def test_auc_and_average_precision_example(spark):
    rows = [("r", "val", f"i{i}", lab, p, 0, 0) for i, (p, lab) in enumerate([(0.1, 1), (0.4, 1), (0.35, 0), (0.8, 0)])]
    df = scored_df(spark, rows)
    assert M.roc_auc(df).first().roc_auc == pytest.approx(0.75)
    assert M.average_precision(df).first().average_precision == pytest.approx(0.8333333333)
    assert M.approx_roc_auc(df).first().roc_auc == pytest.approx(0.75, abs=1e-3)


def test_auc_is_null_with_one_class_or_nan(spark):
    one = scored_df(spark, [("r", "val", "a", 1, 0.2, 1, 1), ("r", "val", "b", 1, 0.9, 0, 0)])
    assert M.roc_auc(one).first().roc_auc is None
    nan = scored_df(spark, [("r", "val", "a", 0, float("nan"), None, 2), ("r", "val", "b", 1, 0.9, 0, 0)])
    assert M.roc_auc(nan).first().roc_auc is None


def test_triage_rule_examples(spark):
    df = spark.createDataFrame([(0.6,), (0.3,), (0.45,), (float("nan"),)], "p double")
    got = [r[0] for r in df.select(triage_decision(F.col("p"), 0.6, 0.3)).collect()]
    assert got == [0, 1, 2, 2]
    crossed = spark.createDataFrame([(0.5,)], "p double").select(triage_decision(F.col("p"), 0.4, 0.6)).first()[0]
    assert crossed == 1


def test_class_weights_example(spark):
    rows = spark.createDataFrame([(f"i{i}", "bb", lab) for i, lab in enumerate([0, 1, 1, 1])],
                                 "image_id string, backbone string, label int")
    w = {r.class_index: r.weight for r in H.class_weights(rows).collect()}
    assert w[0] == pytest.approx(2.0) and w[1] == pytest.approx(2 / 3) and w[2] == 1.0


def test_majority_tie_goes_to_first_name(spark):
    rows = spark.createDataFrame([("a", "P1", c) for c in ("urgent", "monitor", "uncertain")],
                                 "image_path string, patient_id string, class_name string")
    r = MF.majority_label(rows).first()
    assert (r.class_name, r.label, r.n_images) == ("monitor", 1, 3)


def test_ece_ignores_score_one(spark):
    df = scored_df(spark, [("r", "val", "a", 0, 1.0, 0, 0)])
    r = M.ece(df).first()
    assert (r.n, r.ece) == (1, 0.0)


def test_no_positives_keeps_default_thresholds(spark):
    df = scored_df(spark, [("r", "val", f"i{i}", 1, p, 1, 1) for i, p in enumerate([0.1, 0.5, 0.7])])
    r = C.tune_thresholds(df).first()
    assert (r.t_high, r.t_low, r.tuned) == (0.6, 0.3, False)


def test_published_history_stops(spark):
    history = [("smoke_test", 0.2400, 0.0000), ("baseline_b0", 0.4705, 0.4531), ("run_002_focal", 0.5411, 0.4062),
               ("run_003_focal_nodrop", 0.4986, 0.5312), ("run_003_gpu_b3_focal", 0.5971, 0.5156),
               ("run_004_b3_focal_lr", 0.5133, 0.6094), ("run_005_b3_ce", 0.4584, 0.5156),
               ("run_006_b3_focal_300", 0.4871, 0.5469), ("run_007_b0_augmented", 0.5128, 0.5156)]
    board = spark.createDataFrame(
        [("study", r, f, s, i) for i, (r, f, s) in enumerate(history)],
        "study string, run_name string, macro_f1 double, sensitivity double, k int",
    ).withColumn("finished_at", F.timestamp_seconds(F.col("k") * 3600))
    runs = board.select("study")
    r = HI.plateau_stop(runs, board).first()
    assert (r.n_runs, r.streak, r.decision) == (9, 3, "stop")
    assert (r.best_f1, r.best_sensitivity) == (pytest.approx(0.5971), pytest.approx(0.6094))
    trace = HI.study_progress(board).orderBy("seq").collect()
    assert [t.improved for t in trace] == [True] * 6 + [False] * 3


def test_plateau_fold_is_not_a_running_max(spark):
    board = spark.createDataFrame(
        [("s", f"r{i}", f, 0.0, i) for i, f in enumerate([0.500, 0.503, 0.506])],
        "study string, run_name string, macro_f1 double, sensitivity double, k int",
    ).withColumn("finished_at", F.timestamp_seconds("k"))
    trace = HI.study_progress(board).orderBy("seq").collect()
    assert [t.improved for t in trace] == [True, False, True]


def test_split_sizes(spark):
    assert SP.split_sizes(60) == {"train": 42, "val": 9, "test": 9}
    assert SP.split_sizes(50) == {"train": 35, "val": 7, "test": 8}
    rows = spark.createDataFrame([(f"img{i:03d}.jpg", i % 3) for i in range(60)], "image_path string, label int")
    got = {r.split: r["count"] for r in SP.row_split(rows).groupBy("split").count().collect()}
    assert got == {"train": 42, "val": 9, "test": 9}


def test_group_split_by_patient(spark):
    rows = [(f"p{p:02d}_{k}.jpg", f"P{p:02d}", ["urgent", "monitor", "uncertain"][(p + k) % 3]) for p in range(50) for k in range(3)]
    labelled = spark.createDataFrame(rows, "image_path string, patient_id string, class_name string").withColumn(
        "label", MF.class_index_of(F.col("class_name")))
    out = SP.group_split(labelled, MF.majority_label(labelled))
    assert out.count() == 150
    per = {r.split: r.n for r in out.groupBy("split").agg(F.count_distinct("patient_id").alias("n")).collect()}
    assert per == {"train": 35, "val": 7, "test": 8}
    SP.verify_no_leakage(out)


def test_leakage_guard_names_the_pair(spark):
    df = spark.createDataFrame([("r", "train", "P001"), ("r", "train", "P001"), ("r", "val", "P001"), ("r", "test", "P002")],
                               "run_name string, eval_set string, patient_id string")
    leaks = SP.split_leakage(df)
    rows = leaks.collect()
    assert [(r.split_a, r.split_b, r.n_shared, list(r.examples)) for r in rows] == [("train", "val", 1, ["P001"])]
    with pytest.raises(ValueError, match="leakage"):
        SP.assert_no_leakage(leaks)
    clean = spark.createDataFrame([("r", "train", "P001"), ("r", "train", "P002"), ("r", "val", "P003"), ("r", "test", "P004")],
                                  "run_name string, eval_set string, patient_id string")
    SP.assert_no_leakage(SP.split_leakage(clean))


def test_label_mapping_policies(spark):
    m = spark.createDataFrame([("a.jpg", "melanoma"), ("b.jpg", "nevus"), ("c.jpg", "other")],
                              "image_path string, diagnosis string")
    kw = dict(urgent=["Melanoma"], monitor=["nevus"])
    assert MF.map_labels(m, policy="exclude", **kw).count() == 2
    got = {r.image_path: (r.class_name, r.label) for r in MF.map_labels(m, **kw).collect()}
    assert got == {"a.jpg": ("urgent", 0), "b.jpg": ("monitor", 1), "c.jpg": ("uncertain", 2)}


def test_site_and_sex_encoding(spark):
    m = spark.createDataFrame([("a", "", "Male", 45.0), ("b", "extremity", None, None), ("c", "anterior torso", "FEMALE", 80.0),
                               ("d", "Lower Extremity", "other", 5.0), ("e", None, " male", 1.0)],
                              "image_path string, anatom_site string, sex string, age double")
    got = {r.image_path: (r.sex_idx, r.site_idx, r.age_scaled) for r in MF.encode_metadata(m).collect()}
    assert got == {"a": (0, 0, 0.45), "b": (2, 1, None), "c": (1, 3, 0.8), "d": (0, 2, 0.05), "e": (0, 6, 0.01)}


def test_required_columns_guard(spark):
    m = spark.createDataFrame([("a.jpg", None)], "image_path string, diagnosis string")
    with pytest.raises(ValueError, match="diagnosis"):
        MF.check_required(m)
    rows = {r.column_name: (r.present, r.n_null, r.ok) for r in MF.required_nulls(m.drop("diagnosis")).collect()}
    assert rows["diagnosis"] == (False, 0, False)


def test_log_loss_temperature_law(spark):
    # Made-up logits: scaling all logits by 2 is the same as halving the temperature.
    data = []
    for i in range(30):
        z = [0.0, 0.0, 0.0]
        z[i % 3] += 2.0
        z[(2 * i + 1) % 3] += 3.0 if i % 4 == 0 else 0.3
        data.append(("r", "val", f"i{i}", z, i % 3))
    rows = spark.createDataFrame(data, "run_name string, eval_set string, image_path string, logits array<double>, label int")
    fit = C.fit_temperature(rows.withColumn("scored_at", F.current_timestamp())).first()
    scaled = rows.withColumn("logits", F.transform("logits", lambda x: x * 2.0))
    fit2 = C.fit_temperature(scaled.withColumn("scored_at", F.current_timestamp())).first()
    assert fit2.temperature == pytest.approx(2 * fit.temperature, rel=1e-6)
    assert fit.log_loss_at_t <= fit.log_loss_at_1 + 1e-12
    assert math.isclose(fit.log_loss_at_t, fit2.log_loss_at_t, rel_tol=1e-9)
