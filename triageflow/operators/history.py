"""Run history: best epoch per run, the leaderboard, and the per-study stopping rule.

The best-epoch rule is a fold over a run's epochs (a bounded sequence); it runs as a Spark
higher-order ``aggregate`` over each run's sorted epochs, so runs are processed in parallel and
nothing reaches the driver. The plateau rule is a fold over a study's runs, which may be many;
it is evaluated with sliced ordered scans and a fold over the few runs that can change its state
(see ``study_trace``). NaN never passes a comparison here, unlike Spark's default ordering where
NaN is the largest value, so the comparisons are guarded explicitly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from triageflow.functions.probs import round4
from triageflow.operators.ordered import scan_sliced, slice_by_order


def _gt(a: Column, b: Column) -> Column:
    return (a > b) & ~F.isnan(a) & ~F.isnan(b)


def _eq(a: Column, b: Column) -> Column:
    return (a == b) & ~F.isnan(a) & ~F.isnan(b)


def _ge(a: Column, b: Column) -> Column:
    return (a >= b) & ~F.isnan(a) & ~F.isnan(b)


def best_epoch(epochs: DataFrame) -> DataFrame:
    """Per run: walk epochs in order; an epoch improves on higher sensitivity, or equal with higher F1."""
    minus1 = F.lit(-1.0)
    items = F.array_sort(F.collect_list(F.struct(
        F.col("epoch").alias("e"),
        F.coalesce(F.col("val_sensitivity"), minus1).alias("s"),
        F.coalesce(F.col("val_macro_f1"), minus1).alias("f"),
    )))
    init = F.struct(minus1.alias("bs"), minus1.alias("bf"), F.lit(-1).alias("be"))

    def step(acc, x):
        better = _gt(x["s"], acc["bs"]) | (_eq(x["s"], acc["bs"]) & _gt(x["f"], acc["bf"]))
        return F.when(better, F.struct(x["s"].alias("bs"), x["f"].alias("bf"), x["e"].alias("be"))).otherwise(acc)

    return epochs.groupBy("run_name").agg(F.aggregate(items, init, step).alias("_r")).select(
        "run_name", F.col("_r.be").cast("int").alias("best_epoch"),
        F.col("_r.bs").alias("best_sensitivity"), F.col("_r.bf").alias("best_macro_f1"),
    )


def config_hash(config_yaml: Column) -> Column:
    """First 8 hex digits of the MD5 of the configuration text (UTF-8)."""
    return F.substring(F.md5(F.encode(config_yaml, "UTF-8")), 1, 8)


def _metric(c: Column) -> Column:
    return F.when(c.isNull(), F.lit(-1.0)).otherwise(round4(c))


def leaderboard(train_runs: DataFrame, epochs: DataFrame) -> DataFrame:
    """One row per finished run: last-epoch validation metrics, best epoch, config hash, rank."""
    metric_cols = ["val_macro_f1", "val_sensitivity", "val_specificity", "val_roc_auc", "val_ece"]
    last = epochs.groupBy("run_name").agg(
        F.max(F.struct("epoch", *metric_cols)).alias("_l")
    ).select("run_name", *[F.col(f"_l.{c}").alias(c) for c in metric_cols])
    best = best_epoch(epochs).select("run_name", "best_epoch")
    runs = train_runs.filter(F.col("finished_at").isNotNull())
    board = runs.join(last, "run_name", "left").join(best, "run_name", "left").select(
        "run_name", "study", "finished_at", "backbone",
        _metric(F.col("val_macro_f1")).alias("macro_f1"),
        _metric(F.col("val_sensitivity")).alias("sensitivity"),
        _metric(F.col("val_specificity")).alias("specificity"),
        _metric(F.col("val_roc_auc")).alias("roc_auc"),
        _metric(F.col("val_ece")).alias("ece"),
        "t_high", "t_low",
        F.coalesce(F.col("best_epoch"), F.lit(-1)).cast("int").alias("best_epoch"),
        "git_hash", config_hash(F.col("config_yaml")).alias("config_hash"),
    )
    return rank_descending(board, "macro_f1")


def rank_descending(board: DataFrame, column: str) -> DataFrame:
    """rank = 1 + rows with a strictly greater value of ``column``; NaN ranks last, tied.

    Scores are rounded to 4 places, so there are at most ~10⁴ distinct values (plus −1 and
    NaN): ranks come from a table of distinct values, joined back, not from a global sort.
    """
    f = F.col(column)
    values = board.groupBy(f.alias("_v")).agg(F.count(F.lit(1)).alias("_c"))
    non_nan = values.filter(~F.isnan("_v"))
    higher = Window.orderBy(F.col("_v").desc()).rowsBetween(Window.unboundedPreceding, -1)
    ranks = non_nan.select("_v", (1 + F.coalesce(F.sum("_c").over(higher), F.lit(0))).alias("_rank"))
    total = non_nan.agg(F.coalesce(F.sum("_c"), F.lit(0)).alias("_all"))
    nan_rank = total.select(F.lit(float("nan")).alias("_v"), (1 + F.col("_all")).alias("_rank"))
    table = F.broadcast(ranks.unionByName(nan_rank))
    return board.join(table, board[column].eqNullSafe(table["_v"]), "left").drop("_v").withColumn(
        "rank", F.col("_rank").cast("int")
    ).drop("_rank")


def study_trace(board: DataFrame, min_f1_delta: float = 0.005, min_sens_delta: float = 0.01) -> DataFrame:
    """Per leaderboard row: its 1-based ``seq`` in its study (by finished_at, run_name), whether
    it improved on the study's bests, and the streak and bests after it.

    The rule is a fold: a run improves when (f1 − best_f1) >= min_f1_delta or (sens −
    best_sens) >= min_sens_delta; then both bests rise to the run's values if higher and the
    streak resets, else the streak grows. It is evaluated without walking every run of a study
    in one task. With positive deltas a best always lies within its delta below the running
    maximum of earlier runs, so only a run that sets a new running maximum of F1 or sensitivity
    can pass the test. The running maxima come from a sliced ordered scan; the fold then walks
    only those record-setting runs per study (at most one per distinct rounded value, and
    improvements are fewer still, as each raises a best by a whole delta). The last improvement
    at or before each run, found by a second sliced scan, gives its streak and bests.
    """
    f, s = F.col("macro_f1"), F.col("sensitivity")
    runs = board.select(
        "study", "run_name", "finished_at", f.alias("_f"), s.alias("_s"),
        F.when(~F.isnan(f), f).alias("_fv"), F.when(~F.isnan(s), s).alias("_sv"),
    )
    order = [F.col("finished_at").asc_nulls_first(), F.col("run_name").asc_nulls_first()]
    sliced = slice_by_order(runs, ["study"], order)
    scanned = scan_sliced(sliced, ["study"], order, number="_seq", max_before=["_fv", "_sv"], keep_slice=True)

    def may_pass(x: Column, top: Column, delta: float) -> Column:
        return _gt(x, F.greatest(F.lit(-1.0), top)) if delta > 0 else ~F.isnan(x)

    candidates = scanned.filter(
        may_pass(F.col("_f"), F.col("max_before__fv"), min_f1_delta)
        | may_pass(F.col("_s"), F.col("max_before__sv"), min_sens_delta)
    )
    items = F.array_sort(F.collect_list(F.struct(
        F.col("_seq").alias("q"), F.col("_f").alias("f"), F.col("_s").alias("s"))))
    init = F.struct(
        F.lit(-1.0).alias("bf"), F.lit(-1.0).alias("bs"),
        F.array().cast("array<struct<q:bigint,bf:double,bs:double>>").alias("imps"),
    )

    def step(acc, x):
        imp = _ge(x["f"] - acc["bf"], F.lit(min_f1_delta)) | _ge(x["s"] - acc["bs"], F.lit(min_sens_delta))
        bf = F.when(imp & _gt(x["f"], acc["bf"]), x["f"]).otherwise(acc["bf"])
        bs = F.when(imp & _gt(x["s"], acc["bs"]), x["s"]).otherwise(acc["bs"])
        rec = F.struct(x["q"].alias("q"), bf.alias("bf"), bs.alias("bs"))
        imps = F.when(imp, F.concat(acc["imps"], F.array(rec))).otherwise(acc["imps"])
        return F.struct(bf.alias("bf"), bs.alias("bs"), imps.alias("imps"))

    improvements = (
        candidates.groupBy("study").agg(F.aggregate(items, init, step).alias("_fold"))
        .select(F.col("study").alias("_istudy"), F.explode("_fold.imps").alias("_imp"))
        .select("_istudy", F.col("_imp.q").alias("_iq"), "_imp")
    )
    marked = scanned.join(
        improvements,
        scanned["study"].eqNullSafe(improvements["_istudy"]) & (scanned["_seq"] == improvements["_iq"]),
        "left",
    ).drop("_istudy", "_iq", "max_before__fv", "max_before__sv")
    traced = scan_sliced(marked, ["study"], order, last_non_null=["_imp"])
    last = F.col("last__imp")
    return traced.select(
        "study", F.col("_seq").cast("int").alias("seq"), "run_name",
        F.col("_f").alias("macro_f1"), F.col("_s").alias("sensitivity"),
        F.col("_imp").isNotNull().alias("improved"),
        (F.col("_seq") - F.coalesce(last["q"], F.lit(0))).cast("int").alias("streak"),
        F.coalesce(last["bf"], F.lit(-1.0)).alias("best_f1"),
        F.coalesce(last["bs"], F.lit(-1.0)).alias("best_sensitivity"),
    )


def plateau_stop(train_runs: DataFrame, board: DataFrame, max_runs: int = 12, patience: int = 3,
                 min_f1_delta: float = 0.005, min_sens_delta: float = 0.01) -> DataFrame:
    """Per study of train_runs: stop or continue launching runs.

    The fold's final state is that after each study's last run; studies without leaderboard rows
    have no runs and continue.
    """
    trace = study_trace(board, min_f1_delta, min_sens_delta)
    final = trace.groupBy("study").agg(
        F.count(F.lit(1)).alias("n_runs"),
        F.max_by(F.struct("streak", "best_f1", "best_sensitivity"), F.col("seq")).alias("_last"),
    )
    studies = train_runs.select("study").distinct()
    out = studies.join(final, "study", "left").select(
        "study",
        F.coalesce(F.col("n_runs"), F.lit(0)).cast("long").alias("n_runs"),
        F.coalesce(F.col("_last.streak"), F.lit(0)).cast("int").alias("streak"),
        F.coalesce(F.col("_last.best_f1"), F.lit(-1.0)).alias("best_f1"),
        F.coalesce(F.col("_last.best_sensitivity"), F.lit(-1.0)).alias("best_sensitivity"),
    )
    return out.withColumn(
        "decision",
        F.when(F.col("n_runs") == 0, "continue")
        .when((F.col("n_runs") >= max_runs) | (F.col("streak") >= patience), "stop")
        .otherwise("continue"),
    )


def study_progress(board: DataFrame, max_runs: int = 12, patience: int = 3,
                   min_f1_delta: float = 0.005, min_sens_delta: float = 0.01) -> DataFrame:
    """One row per leaderboard run: its position in its study and the fold state after it.

    ``max_runs`` and ``patience`` only shape the stop decision of ``plateau_stop``; they are
    accepted here so both take the same parameters.
    """
    return study_trace(board, min_f1_delta, min_sens_delta)
