"""Scoring: logits to calibrated probabilities, predicted class, confidence and triage decision.

All of it is row-local (no shuffle). Per-run parameters (temperature, thresholds) come from a
small table joined on ``run_name``; Spark broadcasts it when its measured size allows and
shuffles otherwise, so the number of runs never has to fit in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from triageflow.functions.probs import (
    DEFAULT_T_HIGH,
    DEFAULT_T_LOW,
    argmax3,
    max3,
    softmax3,
    triage_decision,
)

BY = ("run_name", "eval_set")


def calibrated_probs(eval_logits: DataFrame, temperature=1.0) -> DataFrame:
    """One row per logits row: temperature-scaled class probabilities, arg-max class, confidence.

    ``temperature`` is a number or a column of ``eval_logits`` (for per-run temperatures).
    """
    p0, p1, p2 = softmax3(F.col("logits"), temperature)
    return (
        eval_logits.select(
            "run_name", "eval_set", "image_path", "label",
            p0.alias("p_urgent"), p1.alias("p_monitor"), p2.alias("p_uncertain"),
        )
        .withColumn("y_pred", argmax3(F.col("p_urgent"), F.col("p_monitor"), F.col("p_uncertain")))
        .withColumn("confidence", max3(F.col("p_urgent"), F.col("p_monitor"), F.col("p_uncertain")))
    )


def run_thresholds(train_runs: DataFrame) -> DataFrame:
    """(run_name, t_high, t_low) as configured for each run."""
    return train_runs.select("run_name", "t_high", "t_low").dropDuplicates(["run_name"])


def triage(eval_logits: DataFrame, thresholds: DataFrame | None = None,
           t_high: float = DEFAULT_T_HIGH, t_low: float = DEFAULT_T_LOW) -> DataFrame:
    """Urgent (0), monitor (1) or abstain (2) for every row, from its run's thresholds.

    Runs missing from ``thresholds`` use ``t_high`` / ``t_low``.
    """
    p0, _, _ = softmax3(F.col("logits"))
    rows = eval_logits.select("run_name", "eval_set", "image_path", p0.alias("p_urgent"))
    if thresholds is not None:
        th = thresholds.select(
            "run_name", F.col("t_high").alias("_th"), F.col("t_low").alias("_tl")
        )
        rows = rows.join(th, "run_name", "left")
        th_col = F.coalesce(F.col("_th"), F.lit(float(t_high)))
        tl_col = F.coalesce(F.col("_tl"), F.lit(float(t_low)))
    else:
        th_col, tl_col = F.lit(float(t_high)), F.lit(float(t_low))
    return rows.select(
        "run_name", "eval_set", "image_path", "p_urgent",
        th_col.alias("t_high"), tl_col.alias("t_low"),
        triage_decision(F.col("p_urgent"), th_col, tl_col).alias("decision"),
    )


def scored_rows(eval_logits: DataFrame, temperature=1.0, t_high=DEFAULT_T_HIGH,
                t_low=DEFAULT_T_LOW, eval_set: str | None = None) -> DataFrame:
    """The evaluation input: distinct logits rows with a label, scored and decided.

    Exact repeats (the same row delivered twice) count once. ``temperature``, ``t_high`` and
    ``t_low`` are numbers or columns of ``eval_logits``. Columns: run_name, eval_set,
    image_path, label, p_urgent, p_monitor, p_uncertain, y_pred, confidence, decision.
    """
    rows = eval_logits
    if eval_set is not None:
        rows = rows.filter(F.col("eval_set") == eval_set)
    rows = rows.filter(F.col("label").isNotNull())
    extra = [c for c in rows.columns if c.startswith("_")]
    base = ["run_name", "eval_set", "image_path", "logits", "label", "scored_at"]
    rows = rows.select(*base, *extra).dropDuplicates(base)
    p0, p1, p2 = softmax3(F.col("logits"), temperature)
    out = rows.select(
        "run_name", "eval_set", "image_path", "label", "logits", *extra,
        p0.alias("p_urgent"), p1.alias("p_monitor"), p2.alias("p_uncertain"),
    )
    th = t_high if isinstance(t_high, Column) else F.lit(float(t_high))
    tl = t_low if isinstance(t_low, Column) else F.lit(float(t_low))
    return out.select(
        "run_name", "eval_set", "image_path", "label", "logits", *extra,
        "p_urgent", "p_monitor", "p_uncertain",
        argmax3(F.col("p_urgent"), F.col("p_monitor"), F.col("p_uncertain")).alias("y_pred"),
        max3(F.col("p_urgent"), F.col("p_monitor"), F.col("p_uncertain")).alias("confidence"),
        triage_decision(F.col("p_urgent"), th, tl).alias("decision"),
    )
