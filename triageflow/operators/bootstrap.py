"""Percentile bootstrap intervals for macro F1, urgent sensitivity and ROC AUC.

A replicate draws n of the n scored rows with replacement. Rows that agree on label, arg-max,
decision and score bin are interchangeable for all three metrics, so a replicate is known by how
many of its draws fall on each such cell: a multinomial draw of n. Spark first aggregates the rows of
each group into cells (a map-side pre-aggregated count, whatever the data size), and one
Arrow-batched task per group draws the counts of all replicates, cell after cell, and evaluates
them as NumPy array operations. The work per group is bounded by the number of cells (at most
classes × predictions × decisions × bins), not by the number of rows, and all three metrics of a
replicate share one draw. Draws come from a generator seeded by (seed, group), over cells in a
fixed order, so they do not depend on partitioning.

Replicate AUCs use scores in 2,048 bins (pairs within a bin count half), which moves an AUC far
less than the resampling noise; point values are exact.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from triageflow.functions.probs import DEFAULT_T_HIGH, DEFAULT_T_LOW
from triageflow.operators import calibration as C
from triageflow.operators import metrics as M
from triageflow.session import ship_package

N_BINS = 2048
_CHUNK = 100


def _poisson_cdf(m: int) -> tuple[int, np.ndarray]:
    """First value and cumulative probabilities of Poisson(m) within 12 deviations of its mean.

    The probabilities outside are below 1e-15, so the table is exact to double precision and
    its length grows with the square root of ``m`` only.
    """
    reach = 12 * math.sqrt(m) + 25
    first = max(0, int(m - reach))
    k = np.arange(first, int(m + reach))
    steps = np.log(m) - np.log(np.maximum(k, 1))
    steps[0] = first * math.log(m) - m - math.lgamma(first + 1.0)
    cdf = np.cumsum(np.exp(np.cumsum(steps)))
    return first, cdf / cdf[-1]


def stratified_poisson(rng: np.random.Generator, m: np.ndarray, n_boot: int) -> np.ndarray:
    """(cells, n_boot) Poisson(m) draws, stratified over replicates for each cell.

    Each cell's n_boot uniforms are one per stratum [b/B, (b+1)/B) in random order (a Latin
    hypercube), which keeps every replicate an exact Poisson draw while lowering the Monte-Carlo
    error of the percentiles at a given number of replicates.
    """
    out = np.empty((len(m), n_boot), dtype=np.int64)
    tables: dict[int, tuple[int, np.ndarray]] = {}
    for i, mi in enumerate(m):
        mi = int(mi)
        if mi not in tables:
            tables[mi] = _poisson_cdf(mi)
        first, cdf = tables[mi]
        u = (rng.permutation(n_boot) + rng.random(n_boot)) / n_boot
        out[i] = first + np.searchsorted(cdf, u, side="left")
    return out


def resampled_counts(rng: np.random.Generator, m: np.ndarray, n_boot: int) -> np.ndarray:
    """(cells, n_boot) numbers of draws on cells of ``m`` rows when each replicate draws as many rows as there are.

    Each cell takes a binomial share of the draws that the cells before it left over, which
    makes every replicate exact, with no row index and no row of its own for any draw.
    """
    left, rows = np.full(n_boot, int(m.sum())), int(m.sum())
    out = np.empty((len(m), n_boot), dtype=np.int64)
    for i, own in enumerate(m.tolist()):
        out[i] = rng.binomial(left, min(1.0, own / rows))
        left, rows = left - out[i], rows - own
    return out


def _cells(scored: DataFrame, by: Sequence[str]) -> DataFrame:
    p = F.col("p_urgent")
    b = F.when(F.isnan(p), F.lit(-1)).otherwise(
        F.least(F.floor(p * float(N_BINS)), F.lit(N_BINS - 1)).cast("int"))
    return scored.groupBy(
        *by, "label", F.coalesce(F.col("y_pred"), F.lit(-1)).alias("y_pred"), "decision", b.alias("bin")
    ).agg(F.count(F.lit(1)).alias("m"))


def _replicate_metrics(cells: pd.DataFrame, weights: np.ndarray) -> dict[str, np.ndarray]:
    lab = cells["label"].to_numpy()
    pred = cells["y_pred"].to_numpy()
    dec = cells["decision"].to_numpy()
    bins = cells["bin"].to_numpy()
    W = weights.astype(np.float64)
    pos = lab == 0
    P = W[pos].sum(axis=0)
    tp = W[pos & (dec == 0)].sum(axis=0)
    sens = np.where(P > 0, tp / np.where(P > 0, P, 1), 0.0)
    classes = np.union1d(np.unique(lab), np.unique(pred[pred >= 0]))
    f1_sum = np.zeros(W.shape[1])
    present = np.zeros(W.shape[1])
    for c in classes:
        t = W[lab == c].sum(axis=0)
        pr = W[pred == c].sum(axis=0)
        hit = W[(lab == c) & (pred == c)].sum(axis=0)
        den = t + pr
        f1_sum += np.where(den > 0, 2 * hit / np.where(den > 0, den, 1), 0.0)
        present += den > 0
    f1 = np.where(present > 0, f1_sum / np.where(present > 0, present, 1), np.nan)
    valid = bins >= 0
    nan_w = W[~valid].sum(axis=0)
    posb = np.zeros((N_BINS, W.shape[1]))
    negb = np.zeros((N_BINS, W.shape[1]))
    np.add.at(posb, bins[valid & pos], W[valid & pos])
    np.add.at(negb, bins[valid & ~pos], W[valid & ~pos])
    below = np.cumsum(negb, axis=0) - negb
    Pv, Nv = posb.sum(axis=0), negb.sum(axis=0)
    num = (posb * (below + negb / 2.0)).sum(axis=0)
    ok = (Pv > 0) & (Nv > 0) & (nan_w == 0)
    auc = np.where(ok, num / np.where(ok, Pv * Nv, 1), np.nan)
    return {"macro_f1": f1, "sensitivity": sens, "roc_auc": auc}


def _interval_fn(by: Sequence[str], n_boot: int, seed: int, alpha: float):
    def fn(cells: pd.DataFrame) -> pd.DataFrame:
        cells = cells.sort_values(["label", "y_pred", "decision", "bin"], kind="mergesort").reset_index(drop=True)
        key = "\u0000".join(str(cells[c].iloc[0]) for c in by)
        rng = np.random.default_rng([seed, zlib.crc32(key.encode("utf-8"))])
        weights = resampled_counts(rng, cells["m"].to_numpy(), n_boot)
        out = {k: [] for k in ("macro_f1", "sensitivity", "roc_auc")}
        for start in range(0, n_boot, _CHUNK):
            for k, v in _replicate_metrics(cells, weights[:, start:start + _CHUNK]).items():
                out[k].append(v)
        rows = []
        for k, parts in out.items():
            v = np.concatenate(parts)
            v = v[~np.isnan(v)]
            lo, hi = (np.percentile(v, [100 * alpha / 2, 100 * (1 - alpha / 2)]) if len(v) else (np.nan, np.nan))
            rows.append({**{c: cells[c].iloc[0] for c in by}, "metric": k, "lower": float(lo), "upper": float(hi)})
        return pd.DataFrame(rows)
    return fn


def bootstrap_ci(scored: DataFrame, by: Sequence[str] = ("run_name",), n_boot: int = 500,
                 seed: int = 42, alpha: float = 0.05) -> DataFrame:
    """(by..., metric, value, lower, upper) for macro_f1, sensitivity and roc_auc."""
    by = list(by)
    ship_package(scored.sparkSession)
    cells = M.cell_counts(scored, by)
    points = (
        M.classification_metrics(cells, by).select(*by, "macro_f1")
        .join(M.triage_metrics(cells, by).select(*by, "sensitivity"), by)
        .join(M.roc_auc(scored, by).select(*by, "roc_auc"), by, "left")
    )
    point_long = points.select(*by, F.explode(F.array(
        F.struct(F.lit("macro_f1").alias("metric"), F.col("macro_f1").alias("value")),
        F.struct(F.lit("sensitivity").alias("metric"), F.col("sensitivity").alias("value")),
        F.struct(F.lit("roc_auc").alias("metric"), F.col("roc_auc").alias("value")),
    )).alias("m")).select(*by, "m.metric", "m.value")
    schema = ", ".join([f"{f.name} {f.dataType.simpleString()}" for f in scored.select(*by).schema.fields]
                       + ["metric string", "lower double", "upper double"])
    bounds = _cells(scored, by).groupBy(*by).applyInPandas(_interval_fn(by, n_boot, seed, alpha), schema)
    bounds = bounds.select(
        *by, "metric",
        F.when(~F.isnan("lower"), F.col("lower")).alias("lower"),
        F.when(~F.isnan("upper"), F.col("upper")).alias("upper"),
    )
    return point_long.join(bounds, [*by, "metric"], "left").select(*by, "metric", "value", "lower", "upper")


# How the tuned thresholds of a run vary over its replicates.
SPREAD = {"n_replicates": "bigint", "tuned_share": "double",
          **{f"{t}_{at}": "double" for t in ("t_high", "t_low") for at in ("lower", "median", "upper")}}


def _spread(values: np.ndarray, alpha: float) -> list[float]:
    """Lower bound, median and upper bound of ``values``, between neighbours in proportion."""
    ordered, out = np.sort(values), []
    for q in (alpha / 2, 0.5, 1 - alpha / 2):
        place = (len(ordered) - 1) * q
        below, above = math.floor(place), math.ceil(place)
        same = ordered[below] == ordered[above]
        out.append(float(ordered[below] if same else (above - place) * ordered[below] + (place - below) * ordered[above]))
    return out


def _replicate_pairs_fn(by: Sequence[str], n_boot: int, seed: int, grid: Sequence[float], target: float, alpha: float):
    def fn(cells: pd.DataFrame) -> pd.DataFrame:
        cells = cells.sort_values(["_hi", "_lo", "_pos"], kind="mergesort").reset_index(drop=True)
        key = "\u0000".join(str(cells[c].iloc[0]) for c in by)
        rng = np.random.default_rng([seed, zlib.crc32(("thresholds\u0000" + key).encode("utf-8"))])
        best = C.best_pairs(cells, stratified_poisson(rng, cells["_n"].to_numpy(), n_boot).astype(np.float64), grid, target)
        high = _spread(best["t_high"].where(best["found"], DEFAULT_T_HIGH).to_numpy(), alpha)
        low = _spread(best["t_low"].where(best["found"], DEFAULT_T_LOW).to_numpy(), alpha)
        return pd.DataFrame([[*[cells[c].iloc[0] for c in by], n_boot, best["found"].mean(), *high, *low]], columns=[*by, *SPREAD])
    return fn


def threshold_stability(scored_val: DataFrame, by: Sequence[str] = ("run_name",), n_boot: int = 200,
                        seed: int = 42, target_sensitivity: float = 0.90, alpha: float = 0.05) -> DataFrame:
    """Per run: the tuned threshold pair, and how it varies when the validation set is resampled.

    Validation rows are placed on the tuning grid and pre-aggregated into cells (grid place and
    label). For each run, seeded, stratified Poisson weights are drawn for each cell and replicate,
    and every replicate is tuned at once by the pair search of ``calibration.tune_thresholds``, so
    the work per run is bounded by its cells, not its rows, and draws are never stored. A replicate
    where no pair qualifies uses the default pair.
    Returns the point pair and tuned flag, the number of replicates, the share of them that found
    a pair, and the 2.5 / 50 / 97.5 percentiles of t_high and t_low over replicates.
    """
    by = list(by)
    ship_package(scored_val.sparkSession)
    grid = M.threshold_grid()
    placed = M.place_on_grid(scored_val, by, grid, by_label=True)
    schema = ", ".join([f"{f.name} {f.dataType.simpleString()}" for f in scored_val.select(*by).schema.fields]
                       + [f"{c} {kind}" for c, kind in SPREAD.items()])
    spread = placed.groupBy(*by).applyInPandas(_replicate_pairs_fn(by, n_boot, seed, grid, target_sensitivity, alpha), schema)
    point = C.tune_thresholds(scored_val, target_sensitivity, grid, by)
    return point.select(*by, "t_high", "t_low", "tuned").join(spread, by)
