"""Calibration: per-run softmax temperature and triage threshold tuning.

Temperature. Log-loss is convex in β = 1/T, with gradient mean(E_p[z] − z_y) and curvature
mean(Var_p[z]). Each Newton pass is one aggregation over the validation rows that updates every
run at once; a bracket [1/100, 1/0.01] keeps steps safe and bisects when Newton would leave it.
The per-run state is a small table joined to the data and checkpointed between passes, so the
plan never grows with the number of passes.

Thresholds. Sensitivity and specificity depend only on t_high, and abstentions are
n − #(p >= t_high) − #(p <= t_low). One pass places each row on the 50-point grid; then for each
t_high the best t_low is simply the lowest grid point with the most rows at or below it among
points under t_high. No pair enumeration over rows, and no rescans. A run then has at most two counts per
grid place, whatever its rows, and one small task step per run compares its pairs.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from triageflow.functions.probs import DEFAULT_T_HIGH, DEFAULT_T_LOW, logit_columns
from triageflow.operators import metrics as M
from triageflow.operators.scoring import scored_rows
from triageflow.session import cut_lineage, ship_package

log = logging.getLogger(__name__)

T_MIN, T_MAX = 0.01, 100.0


def loss_rows(eval_logits: DataFrame, eval_set: str | None = "val") -> DataFrame:
    """Distinct rows with a label in 0-2 and three finite logits: (run_name, z0, z1, z2, y)."""
    rows = eval_logits
    if eval_set is not None:
        rows = rows.filter(F.col("eval_set") == eval_set)
    z = F.col("logits")
    base = ["run_name", "eval_set", "image_path", "logits", "label", "scored_at"]
    rows = (
        rows.filter(F.col("label").between(0, 2) & (F.size(z) == 3))
        .filter(~F.exists(z, lambda x: F.isnan(x) | x.isNull()))
        .select(*base).dropDuplicates(base)
    )
    z0, z1, z2 = logit_columns(z)
    return rows.select("run_name", z0.alias("z0"), z1.alias("z1"), z2.alias("z2"), F.col("label").alias("y"))


def _at(beta: Column) -> tuple[Column, Column, Column]:
    """Mean loss L(β), gradient dL/dβ and curvature d²L/dβ², as aggregates."""
    z = [F.col("z0"), F.col("z1"), F.col("z2")]
    bz = [beta * zc for zc in z]
    m = F.greatest(*bz)
    e = [F.exp(x - m) for x in bz]
    s = e[0] + e[1] + e[2]
    ez = (e[0] * z[0] + e[1] * z[1] + e[2] * z[2]) / s
    var = (e[0] * (z[0] - ez) ** 2 + e[1] * (z[1] - ez) ** 2 + e[2] * (z[2] - ez) ** 2) / s
    zy = F.when(F.col("y") == 0, z[0]).when(F.col("y") == 1, z[1]).otherwise(z[2])
    return F.avg(-(beta * zy - m - F.log(s))), F.avg(ez - zy), F.avg(var)


def mean_log_loss(rows: DataFrame, temperature) -> DataFrame:
    """Per run: (n, mean −log softmax(z / T)_y); ``temperature`` is a number or a column."""
    t = temperature if isinstance(temperature, F.Column) else F.lit(float(temperature))
    loss, _, _ = _at(1.0 / F.greatest(t, F.lit(1e-6)))
    return rows.groupBy("run_name").agg(F.count(F.lit(1)).alias("n"), loss.alias("loss"))


# Values of β = 1/T that the first pass measures; the outer ones are the bounds.
FIRST_POINTS = (1.0 / T_MAX, 0.1, 0.3, 0.6, 1.0, 2.0, 5.0, 1.0 / T_MIN)


def _with_next(state: DataFrame, tol: float, newton_tol: float) -> DataFrame:
    """Add the next point to measure: Newton's inside the bracket, else the bracket's geometric middle.

    A run is ``done`` on a bound, with no gradient, in a closed bracket, or at a tiny Newton step.
    """
    newton = F.col("beta") - F.col("g") / F.col("h")
    inside = (F.col("h") > 0) & (newton > F.col("lo")) & (newton < F.col("hi"))
    done = (
        F.col("fixed").isNotNull() | F.isnan("g") | (F.abs(F.col("g")) <= tol) | (F.col("hi") / F.col("lo") - 1.0 <= tol)
        | ((F.col("h") > 0) & (F.abs(F.col("g") / F.col("h")) <= newton_tol * F.col("beta")))
    )
    return state.withColumn("next", F.when(inside, newton).otherwise(F.sqrt(F.col("lo") * F.col("hi")))).withColumn("done", done)


def fit_temperature(eval_logits: DataFrame, max_passes: int = 40, tol: float = 1e-10,
                    newton_tol: float = 1e-5) -> DataFrame:
    """Per run: the T in [0.01, 100] minimising validation log-loss, and the loss at 1 and at T.

    The first pass measures all runs at ``FIRST_POINTS``, which brackets each optimum; every later one
    measures each open run at one point. A run is settled when its bracket or gradient is within
    ``tol``, or when its Newton step is at most ``newton_tol`` of β: Newton's method converges
    quadratically, so one more step, taken without another pass, leaves a relative error of order
    ``newton_tol``². Runs still open after ``max_passes`` are logged.
    """
    rows = loss_rows(eval_logits, "val").persist()
    points = {b: _at(F.lit(b)) for b in FIRST_POINTS}
    first = rows.groupBy("run_name").agg(
        F.count(F.lit(1)).alias("n"), points[1.0][0].alias("loss_at_1"),
        F.array(*[F.struct(F.lit(b).alias("b"), g.alias("g"), h.alias("h")) for b, (_, g, h) in points.items()]).alias("at"))
    best = F.array_min(F.transform("at", lambda p: F.struct(F.abs(p["g"]).alias("size"), p.alias("p"))))["p"]
    low, high = F.col("at")[0], F.col("at")[len(FIRST_POINTS) - 1]
    state = first.select(
        "run_name", "n", "loss_at_1", best["b"].alias("beta"), best["g"].alias("g"), best["h"].alias("h"),
        F.coalesce(F.array_max(F.filter("at", lambda p: p["g"] < 0))["b"], low["b"]).alias("lo"),
        F.coalesce(F.array_min(F.filter("at", lambda p: p["g"] >= 0))["b"], high["b"]).alias("hi"),
        F.when(high["g"] <= 0, high["b"]).when(low["g"] >= 0, low["b"]).alias("fixed"))
    state = cut_lineage(_with_next(state, tol, newton_tol))
    for _ in range(max_passes):
        still = state.where(~F.col("done"))
        if still.isEmpty():
            break
        _, g, h = _at(F.col("next"))
        at = rows.join(still.select("run_name", "next"), "run_name").groupBy("run_name").agg(g.alias("g"), h.alias("h"))
        moved = still.drop("beta", "g", "h").withColumnRenamed("next", "beta").join(at, "run_name")
        moved = moved.withColumn("lo", F.when(F.col("g") < 0, F.col("beta")).otherwise(F.col("lo"))).withColumn(
            "hi", F.when(F.col("g") >= 0, F.col("beta")).otherwise(F.col("hi")))
        state = cut_lineage(state.where("done").unionByName(_with_next(moved, tol, newton_tol)))
    else:
        log.warning("temperature not settled after %d passes for %d runs", max_passes, state.where(~F.col("done")).count())
    newton = F.col("beta") - F.col("g") / F.col("h")
    polished = F.when((F.col("h") > 0) & (newton >= F.col("lo")) & (newton <= F.col("hi")), newton).otherwise(F.col("beta"))
    beta = F.coalesce(F.col("fixed"), polished)
    fitted = state.select("run_name", "n", "loss_at_1", (1.0 / beta).alias("temperature"))
    at_t = mean_log_loss(rows.join(fitted.select("run_name", "temperature"), "run_name"),
                         F.col("temperature")).select("run_name", F.col("loss").alias("log_loss_at_t"))
    out = fitted.join(at_t, "run_name").select(
        "run_name", F.col("n").cast("long"), "temperature",
        F.col("loss_at_1").alias("log_loss_at_1"), "log_loss_at_t",
    )
    out = cut_lineage(out)
    rows.unpersist()
    return out


# What ``best_pairs`` tells of a pair.
PAIR = "t_high double, t_low double, sensitivity double, specificity double, abstain_rate double, found boolean"


def best_pairs(cells: pd.DataFrame, weights: np.ndarray, grid: Sequence[float], target: float) -> pd.DataFrame:
    """The best thresholds of one group for each column of ``weights``, the rows on each of its grid ``cells``.

    That is the pair t_low < t_high reaching ``target`` sensitivity with the fewest abstentions (then
    highest specificity, lowest t_high, lowest t_low), with its sensitivity, specificity and abstain
    rate. ``found`` is false where none qualifies, or where the best abstains on everything with zero
    specificity.

    For each t_high the best t_low is the lowest grid point with the most rows at or below it
    among points under t_high, so only one candidate per t_high is compared.
    """
    at = np.arange(len(grid))[:, None]
    pos = weights * cells["_pos"].to_numpy()[:, None]
    above = (cells["_hi"].to_numpy() > at).astype(np.float64)
    n, n_pos = weights.sum(axis=0), pos.sum(axis=0)
    n_neg, n_ge, pos_ge = n - n_pos, above @ weights, above @ pos
    n_le = (cells["_lo"].to_numpy() <= at).astype(np.float64) @ weights
    sensitivity = np.where(n_pos > 0, pos_ge / np.maximum(n_pos, 1), 0.0)
    specificity = np.where(n_neg > 0, (n_neg - (n_ge - pos_ge)) / np.maximum(n_neg, 1), 0.0)

    # Of the points under t_high, the last has the most rows at or below it; the lowest with as many is t_low.
    abstain = n - n_ge[1:] - n_le[:-1]
    fewest = np.where(sensitivity[1:] >= target, abstain, np.inf)
    ties = fewest == fewest.min(axis=0)
    high = 1 + np.where(ties, specificity[1:], -1.0).argmax(axis=0)
    each = np.arange(weights.shape[1])
    low = (n_le == n_le[high - 1, each]).argmax(axis=0)
    rate = abstain[high - 1, each] / np.maximum(n, 1)
    chosen = specificity[high, each]
    points = np.asarray(grid)
    return pd.DataFrame({
        "t_high": points[high], "t_low": points[low], "sensitivity": sensitivity[high, each], "specificity": chosen,
        "abstain_rate": rate, "found": np.isfinite(fewest.min(axis=0)) & ~((rate == 1.0) & (chosen == 0.0)),
    })


def _tuned_fn(by: Sequence[str], grid: Sequence[float], target: float):
    def fn(cells: pd.DataFrame) -> pd.DataFrame:
        best = best_pairs(cells, cells[["_n"]].to_numpy(np.float64), grid, target)
        return pd.DataFrame({c: cells[c].iloc[:1] for c in by}).reset_index(drop=True).join(best)
    return fn


def tune_thresholds(scored_val: DataFrame, target_sensitivity: float = 0.90,
                    grid: Sequence[float] | None = None, by: Sequence[str] = ("run_name",),
                    default_high: float = DEFAULT_T_HIGH, default_low: float = DEFAULT_T_LOW) -> DataFrame:
    """Per run: the (t_high, t_low) pair reaching the target sensitivity with fewest abstentions.

    Ties: highest specificity, then lowest t_high, then lowest t_low. Falls back to the default
    pair (tuned false) when no pair qualifies or the best abstains on everything with zero
    specificity. Metrics are those of the pair returned.
    """
    by = list(by)
    grid = list(grid) if grid is not None else M.threshold_grid()
    ship_package(scored_val.sparkSession)
    placed = M.place_on_grid(scored_val, by, grid, by_label=True)
    best = placed.groupBy(*by).applyInPandas(
        _tuned_fn(by, grid, target_sensitivity),
        ", ".join([*[f"`{f.name}` {f.dataType.simpleString()}" for f in placed.select(*by).schema.fields], PAIR])).where("found")
    decided = scored_val.withColumn(
        "decision",
        M_decision(F.col("p_urgent"), default_high, default_low),
    )
    fallback = M.triage_metrics(M.cell_counts(decided, by), by)
    return fallback.join(best.select(
        *by, F.col("t_high").alias("_th"), F.col("t_low").alias("_tl"),
        F.col("sensitivity").alias("_se"), F.col("specificity").alias("_sp"),
        F.col("abstain_rate").alias("_ab"),
    ), by, "left").select(
        *by, "n",
        F.coalesce(F.col("_th"), F.lit(default_high)).alias("t_high"),
        F.coalesce(F.col("_tl"), F.lit(default_low)).alias("t_low"),
        F.coalesce(F.col("_se"), F.col("sensitivity")).alias("sensitivity"),
        F.coalesce(F.col("_sp"), F.col("specificity")).alias("specificity"),
        F.coalesce(F.col("_ab"), F.col("abstain_rate")).alias("abstain_rate"),
        F.col("_th").isNotNull().alias("tuned"),
    )


def M_decision(p, t_high, t_low):
    from triageflow.functions.probs import triage_decision

    return triage_decision(p, t_high, t_low)


def calibrate(eval_logits: DataFrame, target_sensitivity: float = 0.90) -> DataFrame:
    """The calibration step: fit each run's temperature, then tune thresholds at that temperature."""
    temps = fit_temperature(eval_logits)
    val = eval_logits.filter(F.col("eval_set") == "val").join(
        temps.select("run_name", F.col("temperature").alias("_t")), "run_name"
    )
    scored = scored_rows(val, temperature=F.col("_t"))
    tuned = tune_thresholds(scored, target_sensitivity)
    out = temps.join(tuned, "run_name", "left").select(
        "run_name", "temperature",
        F.coalesce(F.col("t_high"), F.lit(DEFAULT_T_HIGH)).alias("t_high"),
        F.coalesce(F.col("t_low"), F.lit(DEFAULT_T_LOW)).alias("t_low"),
        F.coalesce(F.col("tuned"), F.lit(False)).alias("tuned"),
    )
    # One row per run, read by every evaluation branch: materialise it once.
    return cut_lineage(out)


def calibration_gain(eval_logits: DataFrame, temps: DataFrame) -> DataFrame:
    """Test ECE and log-loss at T = 1 and at each run's fitted T."""
    t = temps.select("run_name", F.col("temperature").alias("_t"))
    test = eval_logits.filter(F.col("eval_set") == "test").join(t, "run_name")
    before = M.ece(scored_rows(test, temperature=1.0), ["run_name"]).select(
        "run_name", F.col("ece").alias("ece_before"))
    after = M.ece(scored_rows(test, temperature=F.col("_t")), ["run_name"]).select(
        "run_name", F.col("ece").alias("ece_after"))
    rows = loss_rows(test, "test").join(t, "run_name")
    ll1 = mean_log_loss(rows, 1.0).select("run_name", F.col("n").alias("n_test"),
                                          F.col("loss").alias("log_loss_before"))
    llt = mean_log_loss(rows, F.col("_t")).select("run_name", F.col("loss").alias("log_loss_after"))
    return (
        temps.select("run_name", "temperature")
        .join(ll1, "run_name").join(llt, "run_name")
        .join(before, "run_name", "left").join(after, "run_name", "left")
        .select("run_name", "temperature", F.col("n_test").cast("long"), "ece_before", "ece_after",
                "log_loss_before", "log_loss_after")
    )


def calibration_report(eval_logits: DataFrame, temps: DataFrame, eval_set: str = "test",
                       n_bins: int = M.N_BINS) -> DataFrame:
    """Per run and probability bin, the reliability curve of ``eval_set`` at T = 1 and at the run's
    fitted temperature side by side: the data behind a before / after calibration chart.

    Bins are (lo, hi] with 0 in the first, as in ``metrics.reliability_curve``; a bin that is empty
    on one side has nulls on that side. Runs without a temperature give no rows.
    """
    t = temps.select("run_name", F.col("temperature").alias("_t"))
    rows = eval_logits.filter(F.col("eval_set") == eval_set).join(t, "run_name")

    def curve(temperature, side: str) -> DataFrame:
        return M.reliability_curve(scored_rows(rows, temperature=temperature), ["run_name"], n_bins).select(
            "run_name", "bin", F.col("n").alias(f"n_{side}"), F.col("mean_score").alias(f"mean_score_{side}"),
            F.col("positive_rate").alias(f"positive_rate_{side}"),
        )

    both = curve(1.0, "before").join(curve(F.col("_t"), "after"), ["run_name", "bin"], "full")
    return both.join(t, "run_name").select(
        "run_name", F.col("_t").alias("temperature"), F.col("bin").cast("int").alias("bin"),
        (F.col("bin") / float(n_bins)).alias("lo"), ((F.col("bin") + 1) / float(n_bins)).alias("hi"),
        F.coalesce(F.col("n_before"), F.lit(0)).cast("long").alias("n_before"), "mean_score_before",
        "positive_rate_before",
        F.coalesce(F.col("n_after"), F.lit(0)).cast("long").alias("n_after"), "mean_score_after",
        "positive_rate_after",
    )
