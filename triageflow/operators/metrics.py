"""Evaluation metrics over scored rows, for any grouping (by default run and evaluation set).

Every metric is an aggregate of a small count table, never a rescan per metric:

* a cell table ``(group, label, y_pred, decision) -> n`` gives the confusion matrix, accuracy,
  macro F1, sensitivity, specificity, abstention and error counts;
* a score table ``(group, score) -> (pos, neg)`` gives ROC points, exact AUC and average
  precision (see :mod:`triageflow.operators.ranking`);
* a bin table ``(group, bin) -> (n, Σp, pos)`` gives ECE and the reliability curve.

Each is built with partial (map-side) aggregation, so a hot run costs one pre-aggregated row per
cell, score or bin per task before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from triageflow.functions.probs import log_softmax_at
from triageflow.operators import ranking
from triageflow.session import stored

BY = ("run_name", "eval_set")
N_BINS = 15


def _ratio(num: Column, den: Column) -> Column:
    """num / den as a double, 0.0 when den is 0."""
    return F.when(den == 0, F.lit(0.0)).otherwise(num.cast("double") / den.cast("double"))


# ---------------------------------------------------------------- cell counts


def cell_counts(scored: DataFrame, by: Sequence[str] = BY) -> DataFrame:
    """(by..., label, y_pred, decision, n): the shared count table of the decision metrics."""
    return scored.groupBy(*by, "label", "y_pred", "decision").agg(F.count(F.lit(1)).alias("n"))


def confusion_matrix(cells: DataFrame, by: Sequence[str] = BY, k: int = 3) -> DataFrame:
    """Dense k × k grid of true class against decision, with row fractions.

    Every group with rows gets all k² cells, zeros included; labels outside 0..k-1 are skipped.
    """
    by = list(by)
    counts = (
        cells.filter(F.col("label").between(0, k - 1) & F.col("decision").between(0, k - 1))
        .groupBy(*by, F.col("label").alias("y_true"), "decision")
        .agg(F.sum("n").alias("n"))
    )
    grid = (
        cells.select(*by).distinct()
        .withColumn("y_true", F.explode(F.sequence(F.lit(0), F.lit(k - 1))))
        .withColumn("decision", F.explode(F.sequence(F.lit(0), F.lit(k - 1))))
    )
    dense = grid.join(counts, [*by, "y_true", "decision"], "left").withColumn(
        "n", F.coalesce(F.col("n"), F.lit(0)).cast("long")
    )
    row_total = F.sum("n").over(Window.partitionBy(*by, "y_true"))
    return dense.select(
        *by, F.col("y_true").cast("int"), F.col("decision").cast("int"), "n",
        _ratio(F.col("n"), row_total).alias("row_fraction"),
    )


def classification_metrics(cells: DataFrame, by: Sequence[str] = BY) -> DataFrame:
    """n, accuracy and macro F1 of the arg-max prediction per group.

    Macro F1 averages 2TP / (2TP + FP + FN) over the classes seen as a label or a prediction;
    a null prediction (NaN logits) is simply wrong. Each cell contributes to its label's class
    (as truth) and its prediction's class (as a call), so one aggregation by class gives every
    class's TP, truths and calls, and a second one the group's averages.
    """
    by = list(by)
    n = F.col("n")
    hit = F.when(F.col("label") == F.col("y_pred"), n).otherwise(F.lit(0))
    parts = F.array(
        F.struct(F.col("label").alias("c"), n.alias("t"), F.lit(0).cast("long").alias("p"), hit.cast("long").alias("tp")),
        F.struct(F.col("y_pred").alias("c"), F.lit(0).cast("long").alias("t"), n.alias("p"), F.lit(0).cast("long").alias("tp")),
    )
    per_class = (
        cells.select(*by, F.explode(parts).alias("x"))
        .filter(F.col("x.c").isNotNull())
        .groupBy(*by, F.col("x.c").alias("c"))
        .agg(F.sum("x.t").alias("_t"), F.sum("x.p").alias("_p"), F.sum("x.tp").alias("_tp"))
    )
    return per_class.groupBy(*by).agg(
        F.sum("_t").alias("n"), F.sum("_tp").alias("_hit"),
        F.avg(_ratio(2 * F.col("_tp"), F.col("_t") + F.col("_p"))).alias("macro_f1"),
    ).select(*by, F.col("n").cast("long").alias("n"), _ratio(F.col("_hit"), F.col("n")).alias("accuracy"), "macro_f1")


def triage_metrics(cells: DataFrame, by: Sequence[str] = BY) -> DataFrame:
    """Sensitivity, specificity, abstention and error counts of the triage decision per group.

    Positive is label 0; only decision 0 counts as a positive call, so abstaining is negative.
    """
    pos = F.col("label") == 0
    call = F.col("decision") == 0
    n = F.col("n")
    agg = cells.groupBy(*by).agg(
        F.sum(n).alias("n"),
        F.sum(F.when(pos & call, n).otherwise(0)).alias("tp"),
        F.sum(F.when(pos & ~call, n).otherwise(0)).alias("fn"),
        F.sum(F.when(~pos & ~call, n).otherwise(0)).alias("tn"),
        F.sum(F.when(~pos & call, n).otherwise(0)).alias("fp"),
        F.sum(F.when(F.col("decision") == 2, n).otherwise(0)).alias("abstain"),
    )
    return agg.select(
        *by, F.col("n").cast("long").alias("n"),
        _ratio(F.col("tp"), F.col("tp") + F.col("fn")).alias("sensitivity"),
        _ratio(F.col("tn"), F.col("tn") + F.col("fp")).alias("specificity"),
        _ratio(F.col("abstain"), F.col("n")).alias("abstain_rate"),
        F.col("fn").cast("long").alias("n_false_negative"),
        F.col("fp").cast("long").alias("n_false_positive"),
    )


# ---------------------------------------------------------------- calibration bins


def _ece_bin(p: Column, k: int) -> Column:
    """Index i with p in [i/k, (i+1)/k), the edges computed as doubles; k for p = 1.0."""
    b0 = F.floor(p * F.lit(float(k))).cast("int")
    return (
        F.when(p < b0 / F.lit(float(k)), b0 - 1)
        .when(p >= (b0 + 1) / F.lit(float(k)), b0 + 1)
        .otherwise(b0)
    )


def _curve_bin(p: Column, k: int) -> Column:
    """Index i with p in (i/k, (i+1)/k], with p = 0 in bin 0."""
    b0 = (F.ceil(p * F.lit(float(k))) - 1).cast("int")
    b1 = (
        F.when(p <= b0 / F.lit(float(k)), b0 - 1)
        .when(p > (b0 + 1) / F.lit(float(k)), b0 + 1)
        .otherwise(b0)
    )
    return F.greatest(b1, F.lit(0))


def ece(scored: DataFrame, by: Sequence[str] = BY, n_bins: int = N_BINS,
        score: str = "p_urgent") -> DataFrame:
    """Expected calibration error of the urgent score over ``n_bins`` bins [lo, hi).

    n counts every row, even those in no bin (score 1.0 or NaN).
    """
    p = F.col(score)
    binned = scored.select(
        *by, p.alias("_p"), (F.col("label") == 0).cast("int").alias("_pos"),
        F.when(~F.isnan(p), _ece_bin(p, n_bins)).alias("_bin"),
    )
    bins = binned.groupBy(*by, "_bin").agg(
        F.count(F.lit(1)).alias("_n"), F.sum("_p").alias("_sp"), F.sum("_pos").alias("_spos")
    )
    in_bin = F.col("_bin").between(0, n_bins - 1)
    return bins.groupBy(*by).agg(
        F.sum("_n").alias("n"),
        F.sum(F.when(in_bin, F.abs(F.col("_sp") - F.col("_spos"))).otherwise(0.0)).alias("_dev"),
    ).select(*by, F.col("n").cast("long"), (F.col("_dev") / F.col("n")).alias("ece"))


def reliability_curve(scored: DataFrame, by: Sequence[str] = BY, n_bins: int = N_BINS) -> DataFrame:
    """Mean urgent score and observed urgent share per non-empty bin (lo, hi]."""
    p = F.col("p_urgent")
    return (
        scored.filter(~F.isnan(p))
        .groupBy(*by, _curve_bin(p, n_bins).alias("bin"))
        .agg(
            F.avg(p).alias("mean_score"),
            F.avg((F.col("label") == 0).cast("double")).alias("positive_rate"),
            F.count(F.lit(1)).alias("n"),
        )
    )


# ---------------------------------------------------------------- ranking metrics


def _nan_groups(scored: DataFrame, by: Sequence[str], score: str = "p_urgent") -> DataFrame:
    return scored.groupBy(*by).agg(
        F.count(F.lit(1)).alias("_rows"),
        F.sum(F.isnan(F.col(score)).cast("int")).alias("_nan"),
        F.sum((F.col("label") == 0).cast("long")).alias("_P"),
    )


def roc_auc(scored: DataFrame, by: Sequence[str] = BY, approximate: bool = False) -> DataFrame:
    """Exact tie-aware ROC AUC of urgent against the rest, with the class counts.

    Null when a class is absent or (unless ``approximate``) when any score is NaN.
    """
    by = list(by)
    cum = ranking.cumulative_counts(ranking.score_counts(scored, by), by)
    auc = ranking.auc_and_ap(cum, by)
    groups = _nan_groups(scored, by)
    out = groups.join(auc, by, "left")
    void = F.col("_nan") > 0
    if approximate:
        void = F.lit(False)
    return out.select(
        *by,
        F.when(void, F.col("_P")).otherwise(F.coalesce(F.col("tot_pos"), F.lit(0))).cast("long").alias("n_positive"),
        F.when(void, F.col("_rows") - F.col("_P")).otherwise(F.coalesce(F.col("tot_neg"), F.lit(0))).cast("long").alias(
            "n_negative"
        ),
        F.when(void, F.lit(None).cast("double")).otherwise(F.col("auc")).alias("roc_auc"),
    )


def average_precision(scored: DataFrame, by: Sequence[str] = BY) -> DataFrame:
    """Step-wise average precision of the urgent score; null with no positives or a NaN score."""
    by = list(by)
    cum = ranking.cumulative_counts(ranking.score_counts(scored, by), by)
    ap = ranking.auc_and_ap(cum, by)
    return _nan_groups(scored, by).join(ap, by, "left").select(
        *by,
        F.when(F.col("_nan") > 0, F.lit(None).cast("double")).otherwise(F.col("ap")).alias(
            "average_precision"
        ),
    )


def ranking_metrics(scored: DataFrame, by: Sequence[str] = BY, cells: DataFrame | None = None) -> DataFrame:
    """roc_auc and average_precision from one shared score scan.

    With the cell table of the same rows, NaN scores are counted from it (a NaN score is the
    only way to get a null arg-max) instead of from another pass over the rows.
    """
    by = list(by)
    cum = ranking.cumulative_counts(ranking.score_counts(scored, by), by)
    both = ranking.auc_and_ap(cum, by)
    if cells is not None:
        groups = cells.groupBy(*by).agg(F.sum(F.when(F.col("y_pred").isNull(), F.col("n")).otherwise(0)).alias("_nan"))
    else:
        groups = _nan_groups(scored, by)
    return groups.join(both, by, "left").select(
        *by,
        F.when(F.col("_nan") > 0, None).otherwise(F.col("auc")).alias("roc_auc"),
        F.when(F.col("_nan") > 0, None).otherwise(F.col("ap")).alias("average_precision"),
    )


def roc_curve(scored: DataFrame, by: Sequence[str] = BY) -> DataFrame:
    """ROC points (threshold, fpr, tpr) per group, dropping collinear interior points.

    Point 0 is (+inf, 0, 0). A point k is kept when it is the first or the last, or when the
    second difference of tp or fp there is non-zero; with cumulative counts that difference is
    the change of pos (or neg) from this score to the next lower one.
    """
    by = list(by)
    counts = ranking.score_counts(scored, by)
    cum = ranking.cumulative_counts(counts, by)
    cum = cum.filter((F.col("tot_pos") > 0) & (F.col("tot_neg") > 0))
    nxt = ranking.next_point_counts(cum, by)
    first = F.col("tp") + F.col("fp") == F.col("pos") + F.col("neg")
    last = F.col("next_pos").isNull()
    kept = nxt.withColumn(
        "_keep",
        first | last | (F.col("next_pos") != F.col("pos")) | (F.col("next_neg") != F.col("neg")),
    ).filter("_keep")
    numbered = ranking.running_count(kept, by, "_keep")
    points = numbered.select(
        *by, F.col("_keep_seq").cast("int").alias("point"), F.col("s").alias("threshold"),
        (F.col("fp") / F.col("tot_neg")).alias("fpr"), (F.col("tp") / F.col("tot_pos")).alias("tpr"),
    )
    origin = cum.select(*by).distinct().select(
        *by, F.lit(0).alias("point"), F.lit(float("inf")).alias("threshold"),
        F.lit(0.0).alias("fpr"), F.lit(0.0).alias("tpr"),
    )
    return origin.unionByName(points)


def approx_roc_auc(scored: DataFrame, by: Sequence[str] = BY, n_bins: int = 1 << 16,
                   tolerance: float = 1e-3) -> DataFrame:
    """ROC AUC from a fixed score histogram, exact where the histogram cannot guarantee ``tolerance``.

    With scores binned, pairs in different bins are ordered exactly and pairs in one bin count
    half, so the error is at most Σ_b pos_b neg_b / (2 P N). Groups whose bound exceeds the
    tolerance (scores piled into a few bins) are recomputed exactly; the rest cost one
    aggregation of at most ``n_bins`` rows per group. NaN scores are left out.
    """
    by = list(by)
    p = F.col("p_urgent")
    valid = scored.filter(~F.isnan(p))
    b = F.greatest(F.least(F.floor(p * float(n_bins)), F.lit(n_bins - 1)), F.lit(0)).cast("long")
    hist = valid.groupBy(*by, b.alias("s")).agg(
        F.sum((F.col("label") == 0).cast("long")).alias("pos"),
        F.sum((F.col("label") != 0).cast("long")).alias("neg"),
    )
    w = Window.partitionBy(*by).orderBy("s").rowsBetween(Window.unboundedPreceding, -1)
    below = hist.withColumn("_neg_below", F.coalesce(F.sum("neg").over(w), F.lit(0)))
    approx = below.groupBy(*by).agg(
        F.sum("pos").alias("_P"), F.sum("neg").alias("_N"),
        F.sum(F.col("pos").cast("double") * (F.col("_neg_below") + F.col("neg") / 2.0)).alias("_num"),
        F.sum(F.col("pos").cast("double") * F.col("neg").cast("double")).alias("_tie"),
    )
    pn = F.col("_P").cast("double") * F.col("_N").cast("double")
    approx = approx.select(
        *by, "_P", "_N",
        F.when(pn > 0, F.col("_num") / pn).alias("_auc"),
        F.when(pn > 0, F.col("_tie") / (2.0 * pn)).alias("_bound"),
    )
    loose = approx.filter(F.col("_bound") > tolerance).select(*by)
    exact = roc_auc(valid.join(loose, by, "left_semi"), by, approximate=True).select(
        *by, F.col("roc_auc").alias("_exact")
    )
    return approx.join(exact, by, "left").select(
        *by, F.col("_P").cast("long").alias("n_positive"), F.col("_N").cast("long").alias("n_negative"),
        F.coalesce(F.col("_exact"), F.col("_auc")).alias("roc_auc"),
    )


# ---------------------------------------------------------------- losses


def _loss_rows(eval_logits: DataFrame, weights: Sequence[float], smoothing: float) -> DataFrame:
    base = ["run_name", "eval_set", "image_path", "logits", "label", "scored_at"]
    z = F.col("logits")
    rows = (
        eval_logits.filter(F.col("label").between(0, 2) & (F.size(z) == 3))
        .filter(~F.exists(z, lambda x: F.isnan(x) | x.isNull()))
        .select(*base).dropDuplicates(base)
    )
    y = F.col("label")
    w = [F.lit(float(x)) for x in weights]
    k = 3.0
    wy = F.when(y == 0, w[0]).when(y == 1, w[1]).otherwise(w[2])
    logp = [log_softmax_at(z, F.lit(c)) for c in range(3)]
    a = [
        F.when(y == c, (1.0 - smoothing) * wy).otherwise(F.lit(0.0)) + smoothing * w[c] / k
        for c in range(3)
    ]
    loss = -(a[0] * logp[0] + a[1] * logp[1] + a[2] * logp[2])
    py = F.exp(F.when(y == 0, logp[0]).when(y == 1, logp[1]).otherwise(logp[2]))
    return rows.select("run_name", "eval_set", wy.alias("_wy"), loss.alias("_l"), py.alias("_py"))


def cross_entropy(eval_logits: DataFrame, weights: Sequence[float] = (1.0, 1.0, 1.0),
                  smoothing: float = 0.1) -> DataFrame:
    """Class-weighted, label-smoothed cross-entropy: Σ l / Σ w_y per run and evaluation set."""
    return _loss_rows(eval_logits, weights, smoothing).groupBy(*BY).agg(
        F.count(F.lit(1)).alias("n"), (F.sum("_l") / F.sum("_wy")).alias("loss")
    )


def focal_loss(eval_logits: DataFrame, weights: Sequence[float] = (1.0, 1.0, 1.0),
               smoothing: float = 0.1, gamma: float = 2.0) -> DataFrame:
    """Focal loss: the plain mean of (1 − p_y)^γ l per run and evaluation set."""
    rows = _loss_rows(eval_logits, weights, smoothing)
    return rows.groupBy(*BY).agg(
        F.count(F.lit(1)).alias("n"),
        F.avg(F.pow(1.0 - F.col("_py"), F.lit(float(gamma))) * F.col("_l")).alias("loss"),
    )


# ---------------------------------------------------------------- error analysis


def top_errors(scored: DataFrame, by: Sequence[str] = BY, k: int = 20) -> DataFrame:
    """The k worst false negatives (lowest score, NaN first) and false positives (highest score).

    ``row_number() <= k`` is planned as a group limit applied before the shuffle, so each task
    forwards at most k rows per group and kind.
    """
    by = list(by)
    p = F.col("p_urgent")
    errors = scored.filter(
        ((F.col("label") == 0) & (F.col("decision") != 0))
        | ((F.col("label") != 0) & (F.col("decision") == 0))
    ).withColumn(
        "kind", F.when(F.col("label") == 0, "false_negative").otherwise("false_positive")
    )
    fn_key = F.when(F.isnan(p), F.lit(float("-inf"))).otherwise(p)
    key = F.when(F.col("kind") == "false_negative", fn_key).otherwise(-p)
    w = Window.partitionBy(*by, "kind").orderBy(key.asc(), F.col("image_path").asc(), F.col("label").asc())
    ranked = errors.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= k)
    totals = errors.groupBy(*by, "kind").agg(F.count(F.lit(1)).alias("n_total"))
    return ranked.join(totals, [*by, "kind"]).select(
        *by, "kind", F.col("rank").cast("int"), "image_path", "label", "decision", "p_urgent", "n_total"
    )


# ---------------------------------------------------------------- operating points


def threshold_grid(steps: int = 50, lo: float = 0.01, hi: float = 0.99) -> list[float]:
    """The tuning grid: lo + i × (hi − lo) / (steps − 1), with the last point exactly ``hi``."""
    step = (hi - lo) / (steps - 1)
    return [lo + i * step for i in range(steps - 1)] + [hi]


def place_on_grid(scored: DataFrame, by: Sequence[str], grid: Sequence[float], by_label: bool = False) -> DataFrame:
    """Rows pre-aggregated by their place on the grid: (by..., _hi, _lo[, _pos], _n, _np).

    ``_hi`` counts grid points at or below p (so p >= g_i for i < _hi) and ``_lo`` counts points
    strictly below p (so p <= g_i for i >= _lo). NaN scores are never at or above, nor at or
    below, any point. With ``by_label`` positives and negatives are separate cells.
    """
    by = list(by)
    m = len(grid)
    g = F.array(*[F.lit(float(x)) for x in grid])
    p = F.col("p_urgent")
    nan = F.isnan(p)
    keys = [*by, "_hi", "_lo"] + (["_pos"] if by_label else [])
    return scored.select(
        *by,
        F.when(nan, F.lit(0)).otherwise(F.size(F.filter(g, lambda x: x <= p))).alias("_hi"),
        F.when(nan, F.lit(m)).otherwise(F.size(F.filter(g, lambda x: x < p))).alias("_lo"),
        (F.col("label") == 0).cast("long").alias("_pos"),
    ).groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"), F.sum("_pos").alias("_np"))


def expand_grid(placed: DataFrame, by: Sequence[str], grid: Sequence[float]) -> DataFrame:
    """Per group and grid index i, from placed cells (``_hi``, ``_lo``, ``_n``, ``_np``, where ``_n``
    may be a resampling weight): rows, positives and negatives in total, rows and positives with
    p >= g_i, and rows with p <= g_i.

    Each cell adds its weight at one index (``_hi`` − 1 for the at-or-above sums, ``_lo`` for the
    at-or-below sums); running sums over the grid's indexes, a window of ``len(grid)`` rows per
    group, finish the counts.
    """
    by = list(by)
    m = len(grid)
    g = F.array(*[F.lit(float(x)) for x in grid])
    zero = F.lit(0).cast("long")
    totals = placed.groupBy(*by).agg(F.sum("_n").alias("n"), F.sum("_np").alias("n_pos"))
    frame = totals.select(*by, F.explode(F.sequence(F.lit(0), F.lit(m - 1))).alias("i"),
                          zero.alias("_gn"), zero.alias("_gp"), zero.alias("_ln"))
    ge = placed.filter(F.col("_hi") > 0).select(
        *by, (F.col("_hi") - 1).alias("i"), F.col("_n").cast("long").alias("_gn"),
        F.col("_np").cast("long").alias("_gp"), zero.alias("_ln"))
    le = placed.filter(F.col("_lo") < m).select(
        *by, F.col("_lo").alias("i"), zero.alias("_gn"), zero.alias("_gp"), F.col("_n").cast("long").alias("_ln"))
    cells = frame.unionByName(ge).unionByName(le).groupBy(*by, "i").agg(
        F.sum("_gn").alias("_gn"), F.sum("_gp").alias("_gp"), F.sum("_ln").alias("_ln"))
    order = Window.partitionBy(*by).orderBy("i")
    at_or_above = order.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    at_or_below = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return cells.join(totals, by).select(
        *by, F.col("i").cast("int"), F.col("n").cast("long"), F.col("n_pos").cast("long"),
        (F.col("n") - F.col("n_pos")).cast("long").alias("n_neg"),
        F.element_at(g, F.col("i") + 1).alias("threshold"),
        F.sum("_gn").over(at_or_above).cast("long").alias("n_ge"),
        F.sum("_gp").over(at_or_above).cast("long").alias("pos_ge"),
        F.sum("_ln").over(at_or_below).cast("long").alias("n_le"),
    )


def grid_counts(scored: DataFrame, by: Sequence[str], grid: Sequence[float]) -> DataFrame:
    """Per group and grid index i: rows, positives and negatives with p >= g_i, and rows with p <= g_i.

    One pass: each row finds its place on the grid and rows are pre-aggregated by that place;
    only the small place table is summed along the grid.
    """
    return expand_grid(place_on_grid(scored, by, grid), by, grid)


def operating_points(scored: DataFrame, by: Sequence[str] = BY,
                     grid: Sequence[float] | None = None) -> DataFrame:
    """Sensitivity and specificity of the cut-off p >= g_i at each grid threshold."""
    grid = list(grid) if grid is not None else threshold_grid()
    gc = grid_counts(scored, by, grid)
    neg_ge = F.col("n_ge") - F.col("pos_ge")
    return gc.select(
        *by, F.col("i").alias("grid_index"), "threshold", F.col("n_ge").alias("n_at_or_above"),
        _ratio(F.col("pos_ge"), F.col("n_pos")).alias("sensitivity"),
        _ratio(F.col("n_neg") - neg_ge, F.col("n_neg")).alias("specificity"),
    )


# ---------------------------------------------------------------- suites


def metric_suite(scored: DataFrame, by: Sequence[str] = BY) -> DataFrame:
    """All metrics of each group in one row, from the three shared count tables."""
    by = list(by)
    cells = cell_counts(scored, by)
    cls = classification_metrics(cells, by)
    tri = triage_metrics(cells, by).drop("n")
    rank = ranking_metrics(scored, by, cells)
    cal = ece(scored, by).drop("n")
    return (
        cls.join(tri, by).join(rank, by, "left").join(cal, by, "left")
        .select(
            *by, "n", "accuracy", "macro_f1", "sensitivity", "specificity", "abstain_rate",
            "n_false_negative", "n_false_positive", "roc_auc", "average_precision", "ece",
        )
    )


def cohort_metrics(scored: DataFrame, by: Sequence[str] = ("run_name", "eval_set", "cohort")) -> DataFrame:
    """Triage metrics and AUC within each cohort of each group.

    The rows are stored first with the few columns that the metrics read, as each count table scans
    them anew and finding a row's cohort takes joins.
    """
    by = list(by)
    scored = stored(scored.select(*by, "label", "y_pred", "decision", "p_urgent"), "cohorts")
    tri = triage_metrics(cell_counts(scored, by), by)
    auc = roc_auc(scored, by).select(*by, "roc_auc")
    return tri.join(auc, by, "left").select(
        *by, "n", "sensitivity", "specificity", "abstain_rate", "roc_auc"
    )
