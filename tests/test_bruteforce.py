"""Queries without a SQL statement, checked against plain NumPy / Python on the real tables."""

from __future__ import annotations

import json
import math

import numpy as np
import pandas as pd
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from triageflow.operators import bootstrap as B
from triageflow.operators import heads as H
from triageflow.operators import metrics as M
from triageflow.operators import scoring as S
from triageflow.plans import queries as Q


def _table(d, name) -> pd.DataFrame:
    return pq.read_table(f"{d}/{name}.parquet").to_pandas()


def _scored_np(d, eval_set=None):
    df = _table(d, "eval_logits")
    df = df[df.label.notna()]
    if eval_set:
        df = df[df.eval_set == eval_set]
    df = df.assign(_k=df.logits.map(tuple)).drop_duplicates(
        ["run_name", "eval_set", "image_path", "_k", "label", "scored_at"])
    # A two-class row gets a third logit of -inf (probability 0); a NaN logit makes p NaN.
    z = np.array([list(x) + [-np.inf] * (3 - len(x)) for x in df.logits])
    m = np.max(z, axis=1, keepdims=True)
    e = np.exp(z - m)
    p = e[:, 0] / e.sum(axis=1)
    return df.assign(p=p, y=df.label.astype(int))


def test_tune_thresholds_equals_brute_force(spark, sf001):
    got = {r.run_name: r for r in Q.tune_thresholds(spark, sf001).collect()}
    grid = [0.01 + i * (0.98 / 49) for i in range(49)] + [0.99]
    for run, g in _scored_np(sf001, "val").groupby("run_name"):
        p, pos = g.p.to_numpy(), (g.y == 0).to_numpy()
        best = None
        for a in range(50):
            for b in range(a):
                th, tl = grid[a], grid[b]
                ok = ~np.isnan(p)
                dec = np.where(~ok, 2, np.where(p <= tl, 1, np.where(p >= th, 0, 2)))
                tp = np.sum(pos & (dec == 0)); fn = np.sum(pos & (dec != 0))
                tn = np.sum(~pos & (dec != 0)); fp = np.sum(~pos & (dec == 0))
                sens = tp / (tp + fn) if tp + fn else 0.0
                spec = tn / (tn + fp) if tn + fp else 0.0
                ab = np.sum(dec == 2)
                if sens >= 0.9:
                    key = (ab, -spec, th, tl)
                    if best is None or key < best[0]:
                        best = (key, th, tl, sens, spec, ab / len(p))
        r = got[run]
        if best is None or (best[5] == 1.0 and best[4] == 0.0):
            assert (r.t_high, r.t_low, r.tuned) == (0.6, 0.3, False)
        else:
            assert (r.t_high, r.t_low, r.tuned) == (best[1], best[2], True)
            assert r.specificity == pytest.approx(best[4]) and r.abstain_rate == pytest.approx(best[5])


def _loss(z, y, t):
    a = z / t
    a = a - a.max(axis=1, keepdims=True)
    return np.mean(np.log(np.exp(a).sum(axis=1)) - a[np.arange(len(y)), y])


def test_temperature_minimises_log_loss(spark, sf001):
    got = {r.run_name: r for r in Q.fit_temperature(spark, sf001).collect()}
    df = _table(sf001, "eval_logits")
    df = df[(df.eval_set == "val") & df.label.between(0, 2) & df.logits.map(lambda x: len(x) == 3 and not np.isnan(x).any())]
    df = df.assign(_k=df.logits.map(tuple)).drop_duplicates(["run_name", "eval_set", "image_path", "_k", "label", "scored_at"])
    for run, g in df.groupby("run_name"):
        z, y = np.stack(g.logits.to_numpy()), g.label.astype(int).to_numpy()
        r = got[run]
        assert r.n == len(g)
        ts = np.exp(np.linspace(np.log(0.01), np.log(100), 4001))
        best = ts[int(np.argmin([_loss(z, y, t) for t in ts]))]
        assert r.temperature == pytest.approx(best, rel=5e-3)
        assert r.log_loss_at_1 == pytest.approx(_loss(z, y, 1.0), rel=1e-9)
        assert r.log_loss_at_t <= min(_loss(z, y, r.temperature * 1.001), _loss(z, y, r.temperature / 1.001)) + 1e-12


def _roc_points(p, pos):
    s = np.unique(p)[::-1]
    tp = np.array([np.sum(pos & (p >= x)) for x in s]); fp = np.array([np.sum(~pos & (p >= x)) for x in s])
    keep = [0] + [k for k in range(1, len(s) - 1)
                  if tp[k - 1] - 2 * tp[k] + tp[k + 1] != 0 or fp[k - 1] - 2 * fp[k] + fp[k + 1] != 0] + [len(s) - 1]
    keep = sorted(set(keep))
    return [(math.inf, 0.0, 0.0)] + [(s[k], fp[k] / (~pos).sum(), tp[k] / pos.sum()) for k in keep]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_roc_curve_points(spark, data_root, folder):
    d = f"{data_root}/{folder}"
    got = {}
    for r in Q.roc_curve(spark, d).collect():
        got.setdefault((r.run_name, r.eval_set), []).append((r.point, r.threshold, r.fpr, r.tpr))
    exp = {}
    for key, g in _scored_np(d).groupby(["run_name", "eval_set"]):
        g = g[~np.isnan(g.p)]
        pos = (g.y == 0).to_numpy()
        if pos.sum() and (~pos).sum():
            exp[key] = _roc_points(g.p.to_numpy(), pos)
    assert set(got) == set(exp)
    for key, pts in exp.items():
        mine = sorted(got[key])
        assert [m[0] for m in mine] == list(range(len(pts)))
        for (_, th, fpr, tpr), (eth, efpr, etpr) in zip(mine, pts):
            assert (th, fpr, tpr) == (pytest.approx(eth), pytest.approx(efpr), pytest.approx(etpr))


def test_approx_auc_within_bound(spark, sf001):
    approx = {(r.run_name, r.eval_set): r.roc_auc for r in Q.approx_roc_auc(spark, sf001).collect()}
    scored = Q._scored(spark, sf001).filter(~F.isnan("p_urgent"))
    exact = {(r.run_name, r.eval_set): r.roc_auc for r in M.roc_auc(scored).collect()}
    for k, v in exact.items():
        if v is not None:
            assert abs(approx[k] - v) <= 1e-3


def test_bootstrap_close_to_exact_resampling(spark, sf001):
    got = {(r.run_name, r.metric): r for r in Q.bootstrap_ci(spark, sf001).collect()}
    rng = np.random.default_rng(0)
    for run, g in _scored_np(sf001, "test").groupby("run_name"):
        pos = (g.y == 0).to_numpy()
        dec = np.where(np.isnan(g.p), 2, np.where(g.p <= 0.3, 1, np.where(g.p >= 0.6, 0, 2)))
        sens = []
        for _ in range(2000):
            idx = rng.integers(0, len(g), len(g))
            tp = np.sum(pos[idx] & (dec[idx] == 0)); P = pos[idx].sum()
            sens.append(tp / P if P else 0.0)
        lo, hi = np.percentile(sens, [2.5, 97.5])
        r = got[(run, "sensitivity")]
        assert abs(r.lower - lo) <= 0.05 and abs(r.upper - hi) <= 0.05
        assert r.value == pytest.approx(np.sum(pos & (dec == 0)) / pos.sum())
        for m in ("macro_f1", "roc_auc"):
            x = got[(run, m)]
            if x.value is not None:
                assert x.lower <= x.upper


def test_head_objective_near_minimum(spark, sf001):
    rows = H.training_rows(spark.read.parquet(f"{sf001}/image_features.parquet"))
    weights = H.class_weights(rows)
    head = H.train_head(rows, weights).collect()
    data = rows.toPandas()
    wmap = {(r.backbone, r.class_index): r.weight for r in weights.collect()}
    for bb in {r.backbone for r in head}:
        g = data[data.backbone == bb]
        X = np.stack(g.feature.to_numpy()).astype(np.float64)
        y = g.label.to_numpy().astype(int)
        w = np.array([wmap[(bb, c)] for c in range(3)])
        A = (0.9 * w[y])[:, None] * np.eye(3)[y] + 0.1 * w[None, :] / 3
        hr = sorted([r for r in head if r.backbone == bb], key=lambda r: r.class_index)
        W = np.array([r.weight for r in hr]); b = np.array([r.bias for r in hr])

        def J(W, b):
            z = X @ W.T + b
            z = z - z.max(axis=1, keepdims=True)
            logp = z - np.log(np.exp(z).sum(axis=1, keepdims=True))
            return -(A * logp).sum() / w[y].sum() + 0.5e-4 * (W ** 2).sum()

        j0 = J(W, b)
        assert hr[0].objective == pytest.approx(j0, rel=1e-9)
        # Plain gradient descent from the returned head cannot find a meaningfully lower value.
        Wc, bc = W.copy(), b.copy()
        for _ in range(300):
            z = X @ Wc.T + bc
            z = z - z.max(axis=1, keepdims=True)
            p = np.exp(z) / np.exp(z).sum(axis=1, keepdims=True)
            gz = (A.sum(axis=1, keepdims=True) * p - A) / w[y].sum()
            Wc -= 0.5 * (gz.T @ X + 1e-4 * Wc)
            bc -= 0.5 * gz.sum(axis=0)
        assert J(Wc, bc) >= j0 * (1 - 1e-3)


def test_epoch_parsing_against_python(spark, sf001):
    got = {(r.run_name, r.epoch): r for r in Q.ingest_epoch_logs(spark, sf001).collect()}
    log = _table(sf001, "epoch_log")
    best = {}
    for r in log.itertuples():
        try:
            obj = json.loads(r.line)
        except (ValueError, TypeError):
            continue
        if not isinstance(obj, dict) or not isinstance(obj.get("epoch"), int) or isinstance(obj.get("epoch"), bool):
            continue
        ts = obj.get("timestamp")
        if not isinstance(ts, str):
            continue
        try:
            t = pd.Timestamp(ts)
        except ValueError:
            continue
        if t.tzinfo is None:
            continue
        key = (r.run_name, obj["epoch"])
        cand = (t.tz_convert("UTC"), r.line_no, obj)
        if key not in best or cand[:2] > best[key][:2]:
            best[key] = cand
    assert set(got) == set(best)
    for key, (t, _, obj) in best.items():
        g = got[key]
        for k, c in (("val/macro_f1", "val_macro_f1"), ("val/urgent_sensitivity", "val_sensitivity"), ("train/loss", "train_loss")):
            v = obj.get(k)
            if v is None:
                assert g[c] is None
            elif isinstance(v, float) and math.isnan(v):
                assert math.isnan(g[c])
            else:
                assert g[c] == pytest.approx(float(v))


def test_best_epoch_fold(spark, sf001):
    epochs = Q.ingest_epoch_logs(spark, sf001).toPandas()
    got = {r.run_name: r for r in Q.best_epoch(spark, sf001).collect()}
    for run, g in epochs.groupby("run_name"):
        bs, bf, be = -1.0, -1.0, -1
        for r in g.sort_values("epoch").itertuples():
            s = -1.0 if r.val_sensitivity is None or (pd.isna(r.val_sensitivity) and not isinstance(r.val_sensitivity, float)) else r.val_sensitivity
            f = -1.0 if r.val_macro_f1 is None else r.val_macro_f1
            if s > bs or (s == bs and f > bf):
                bs, bf, be = s, f, r.epoch
        assert got[run].best_epoch == be


def test_split_invariants_and_partition_independence(spark, sf001):
    a = Q.split_dataset(spark, sf001)
    rows = a.collect()
    manifest_rows = Q.prepare_manifest(spark, sf001).count()
    assert len(rows) == manifest_rows
    by_patient = {}
    for r in rows:
        if r.patient_id is not None:
            by_patient.setdefault(r.patient_id, set()).add(r.split)
    assert all(len(s) == 1 for s in by_patient.values())
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        b = {r.image_path: r.split for r in Q.split_dataset(spark, sf001).collect()}
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert b == {r.image_path: r.split for r in rows}


def test_sample_cap_and_balanced_subset(spark, sf001):
    cap = Q.sample_cap(spark, sf001)
    counts = {(r.run_name, r.eval_set): r["count"] for r in cap.groupBy("run_name", "eval_set").count().collect()}
    full = {(r.run_name, r.eval_set): r["count"] for r in
            spark.read.parquet(f"{sf001}/eval_logits.parquet").groupBy("run_name", "eval_set").count().collect()}
    assert counts == {k: min(32, v) for k, v in full.items()}
    labelled = Q.map_labels(spark, sf001)
    n = {r.label: r["count"] for r in labelled.groupBy("label").count().collect()}
    sub = {r.label: r["count"] for r in Q.balanced_subset(spark, sf001).groupBy("label").count().collect()}
    assert sub[0] == n.get(0, 0) and sub[2] == n.get(2, 0)
    assert sub.get(1, 0) == min(n.get(1, 0), 5 * (n.get(0, 0) + n.get(2, 0)))


def test_merge_manifest_equals_prepare(spark, sf001):
    from compare import rows_of_spark
    assert rows_of_spark(Q.merge_manifest(spark, sf001)) == rows_of_spark(Q.prepare_manifest(spark, sf001))


def test_validate_image_set_counts(spark, sf001):
    r = Q.validate_image_set(spark, sf001).first()
    assert r.total == spark.read.parquet(f"{sf001}/lesion_export.parquet").count()
    assert r.n_urgent + r.n_monitor + r.n_uncertain == r.total
    assert r.is_valid == (r.n_missing == 0 and r.n_invalid_labels == 0 and r.n_duplicate_paths == 0)


def _py_round4(x):
    if x is None:
        return -1.0
    if isinstance(x, float) and math.isnan(x):
        return x
    return float(np.round(x, 4))


@pytest.mark.parametrize("folder", ["sf0.01", "sf0.1"])
def test_leaderboard_and_plateau_against_python(spark, data_root, folder):
    import hashlib

    sf001 = f"{data_root}/{folder}"
    runs = _table(sf001, "train_runs")
    last_epoch = {}
    for e in Q.ingest_epoch_logs(spark, sf001).collect():
        if e.run_name not in last_epoch or e.epoch > last_epoch[e.run_name].epoch:
            last_epoch[e.run_name] = e
    board = {r.run_name: r for r in Q.leaderboard(spark, sf001).collect()}
    finished = runs[runs.finished_at.notna()]
    assert set(board) == set(finished.run_name)
    rows = []
    for r in finished.itertuples():
        last = last_epoch.get(r.run_name)
        f1 = -1.0 if last is None else _py_round4(last.val_macro_f1)
        b = board[r.run_name]
        assert b.config_hash == hashlib.md5(r.config_yaml.encode("utf-8")).hexdigest()[:8]
        assert (b.macro_f1 == pytest.approx(f1)) or (math.isnan(b.macro_f1) and math.isnan(f1))
        rows.append((r.study, r.finished_at, r.run_name, b.macro_f1, b.sensitivity))
    for r in rows:
        f = r[3]
        higher = sum(1 for o in rows if not math.isnan(o[3]) and (math.isnan(f) or o[3] > f))
        assert board[r[2]].rank == 1 + higher
    stop = {r.study: r for r in Q.plateau_stop(spark, sf001).collect()}
    for study in runs.study.unique():
        seq = sorted([r for r in rows if r[0] == study], key=lambda r: (r[1], r[2]))
        bf, bs, k = -1.0, -1.0, 0
        for _, _, _, f, s in seq:
            if (f - bf) >= 0.005 or (s - bs) >= 0.01:
                bf, bs, k = (max(bf, f) if not math.isnan(f) else bf), (max(bs, s) if not math.isnan(s) else bs), 0
            else:
                k += 1
        got = stop[study]
        assert (got.n_runs, got.streak) == (len(seq), k)
        assert got.best_f1 == pytest.approx(bf) and got.best_sensitivity == pytest.approx(bs)
        assert got.decision == ("continue" if not seq else ("stop" if len(seq) >= 12 or k >= 3 else "continue"))


def test_run_calibration_report_against_numpy(spark, sf001):
    got = {(r.run_name, r.bin): r for r in Q.run_calibration_report(spark, sf001).collect()}
    temps = {run: r.temperature for (run, _), r in got.items()}
    df = _table(sf001, "eval_logits")
    df = df[(df.eval_set == "test") & df.label.notna() & df.run_name.isin(list(temps))]
    df = df.assign(_k=df.logits.map(tuple)).drop_duplicates(
        ["run_name", "eval_set", "image_path", "_k", "label", "scored_at"])
    edges = np.array([i / 15 for i in range(16)])
    want = {}
    for run, g in df.groupby("run_name"):
        z = np.array([list(x) + [-np.inf] * (3 - len(x)) for x in g.logits])
        y = g.label.astype(int).to_numpy()
        for side, t in (("before", 1.0), ("after", temps[run])):
            zt = z / t
            e = np.exp(zt - np.max(zt, axis=1, keepdims=True))
            p = e[:, 0] / e.sum(axis=1)
            ok = ~np.isnan(p)
            b = np.clip(np.searchsorted(edges, p[ok], side="left") - 1, 0, 14)
            for i in np.unique(b):
                m = b == i
                want.setdefault((run, int(i)), {})[side] = (int(m.sum()), p[ok][m].mean(), (y[ok][m] == 0).mean())
    assert set(got) == set(want)
    for key, sides in want.items():
        r = got[key]
        for side in ("before", "after"):
            n, mean_p, rate = sides.get(side, (0, None, None))
            assert r[f"n_{side}"] == n
            if n:
                assert r[f"mean_score_{side}"] == pytest.approx(mean_p, abs=1e-9)
                assert r[f"positive_rate_{side}"] == pytest.approx(rate, abs=1e-12)


def test_expand_grid_with_weights_against_numpy(spark):
    grid = M.threshold_grid()
    m = len(grid)
    rng = np.random.default_rng(3)
    cells = []
    for g in ("a", "b"):
        for _ in range(60):
            hi = int(rng.integers(0, m + 1))
            lo = max(0, hi - int(rng.integers(0, 2)))
            w = int(rng.integers(0, 5))
            pos = int(rng.integers(0, 2))
            cells.append((g, hi, lo, w, w * pos))
    placed = spark.createDataFrame(cells, "g string, _hi int, _lo int, _n long, _np long")
    got = {(r.g, r.i): r for r in M.expand_grid(placed, ["g"], grid).collect()}
    for g in ("a", "b"):
        mine = [c for c in cells if c[0] == g]
        for i in range(m):
            r = got[(g, i)]
            assert r.n == sum(c[3] for c in mine) and r.n_pos == sum(c[4] for c in mine)
            assert r.n_ge == sum(c[3] for c in mine if c[1] > i)
            assert r.pos_ge == sum(c[4] for c in mine if c[1] > i)
            assert r.n_le == sum(c[3] for c in mine if c[2] <= i)
            assert r.threshold == grid[i]


def test_threshold_stability_invariants(spark, sf001):
    from triageflow.operators import bootstrap as B
    from triageflow.operators import calibration as C
    from triageflow.operators.scoring import scored_rows

    scored = scored_rows(spark.read.parquet(f"{sf001}/eval_logits.parquet"), eval_set="val")
    got = {r.run_name: r for r in B.threshold_stability(scored, n_boot=50).collect()}
    again = {r.run_name: r for r in B.threshold_stability(scored.repartition(5), n_boot=50).collect()}
    point = {r.run_name: r for r in C.tune_thresholds(scored).collect()}
    grid = set(M.threshold_grid()) | {0.6, 0.3}
    assert set(got) == set(point) and got == again
    for run, r in got.items():
        assert (r.t_high, r.t_low, r.tuned) == (point[run].t_high, point[run].t_low, point[run].tuned)
        assert r.n_replicates == 50 and 0.0 <= r.tuned_share <= 1.0
        assert r.t_high_lower <= r.t_high_median <= r.t_high_upper
        assert r.t_low_lower <= r.t_low_median <= r.t_low_upper
        assert min(grid) <= r.t_high_lower and r.t_high_upper <= max(grid)


def test_best_pairs_against_all_pairs():
    """Every column of weights gets the pair that a search over all pairs of grid points finds."""
    from triageflow.operators import calibration as C

    rng, grid = np.random.default_rng(8), M.threshold_grid(steps=12)
    hi = rng.integers(0, 13, 40)
    cells = pd.DataFrame({"_hi": hi, "_lo": np.maximum(0, hi - rng.integers(0, 2, 40)), "_pos": rng.integers(0, 2, 40)})
    weights = rng.integers(0, 4, (40, 60)).astype(float)
    weights[:, 0] = 0
    weights[cells["_pos"] == 1, 1] = 0
    for target in (0.5, 0.9):
        got = C.best_pairs(cells, weights, grid, target)
        for b, w in enumerate(weights.T):
            pos = cells["_pos"].to_numpy() == 1
            pairs = []
            for high in range(1, 12):
                above = cells["_hi"].to_numpy() > high
                sens = w[pos & above].sum() / max(w[pos].sum(), 1)
                spec = w[~pos & ~above].sum() / max(w[~pos].sum(), 1)
                pairs += [(w.sum() - w[above].sum() - w[cells["_lo"] <= low].sum(), -spec, high, low) for low in range(high) if sens >= target]
            best = min(pairs, default=None)
            found = best is not None and not (best[0] == w.sum() and best[1] == 0)
            assert got["found"][b] == found
            if found:
                assert (got["t_high"][b], got["t_low"][b]) == (grid[best[2]], grid[best[3]])
                assert got["specificity"][b] == -best[1] and got["abstain_rate"][b] == best[0] / w.sum()


def test_tuning_makes_no_row_for_each_grid_point(spark):
    """A run goes through tuning as its few cells, not as fifty sorted rows in window after window."""
    from triageflow.operators import calibration as C

    rows = [("a", "val", f"i{i}", [float(i % 7), 1.0, 2.0], i % 3, None) for i in range(60)]
    logits = spark.createDataFrame(rows, "run_name string, eval_set string, image_path string, logits array<double>, label int, scored_at timestamp")
    for tuned in (C.tune_thresholds(S.scored_rows(logits)), B.threshold_stability(S.scored_rows(logits), n_boot=20)):
        plan = tuned._jdf.queryExecution().optimizedPlan().toString()
        assert "Window" not in plan and "explode" not in plan
        assert tuned.count() == 1


def test_every_replicate_draws_as_many_rows_as_there_are():
    m = np.array([3, 1, 50, 0, 946, 10**9])
    for cells in (m[:5], m):
        draws = B.resampled_counts(np.random.default_rng(1), cells, 4000)
        assert (draws.sum(axis=0) == cells.sum()).all() and (draws >= 0).all()
        spread = np.sqrt(cells * (1 - cells / cells.sum())) + 1e-9
        assert (abs(draws.mean(axis=1) - cells) < 5 * spread / 4000 ** 0.5 + 1e-6).all()
        np.testing.assert_allclose(draws.std(axis=1), spread, rtol=0.1, atol=0.05)


def test_metric_suite_against_numpy(spark):
    rng = np.random.default_rng(6)
    rows = [("a" if i % 3 else "b", "test", f"i{i}", rng.standard_normal(3).tolist(), int(rng.integers(0, 3)), None) for i in range(400)]
    logits = spark.createDataFrame(rows, "run_name string, eval_set string, image_path string, logits array<double>, label int, scored_at timestamp")
    got = {r.run_name: r for r in M.metric_suite(S.scored_rows(logits)).collect()}
    for run in ("a", "b"):
        z, y = np.array([r[3] for r in rows if r[0] == run]), np.array([r[4] for r in rows if r[0] == run])
        p = np.exp(z) / np.exp(z).sum(1, keepdims=True)
        urgent, best = p[:, 0], p.argmax(1)
        decided = np.where(urgent <= 0.3, 1, np.where(urgent >= 0.6, 0, 2))
        f1 = [2 * ((best == c) & (y == c)).sum() / ((best == c).sum() + (y == c).sum()) for c in range(3)]
        auc = np.mean([(a > b) + (a == b) / 2 for a in urgent[y == 0] for b in urgent[y != 0]])
        steps = np.unique(urgent)[::-1]
        recall = np.array([0.0, *[((urgent >= s) & (y == 0)).sum() / (y == 0).sum() for s in steps]])
        precision = np.array([((urgent >= s) & (y == 0)).sum() / (urgent >= s).sum() for s in steps])
        bins = (urgent * 15).astype(int)
        gap = sum(abs(urgent[bins == b].mean() - (y[bins == b] == 0).mean()) * (bins == b).mean() for b in np.unique(bins))
        r = got[run]
        assert (r.n, r.n_false_negative, r.n_false_positive) == (len(y), ((y == 0) & (decided != 0)).sum(), ((y != 0) & (decided == 0)).sum())
        want = [(best == y).mean(), np.mean(f1), (decided[y == 0] == 0).mean(), (decided[y != 0] != 0).mean(), (decided == 2).mean(), auc,
                (np.diff(recall) * precision).sum(), gap]
        np.testing.assert_allclose([r.accuracy, r.macro_f1, r.sensitivity, r.specificity, r.abstain_rate, r.roc_auc, r.average_precision, r.ece], want, atol=1e-9)
