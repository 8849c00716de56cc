"""Runs of a study against each other: which settings changed, and whether one really triages better."""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
import yaml
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from triageflow.functions.probs import round4
from triageflow.operators.history import study_trace
from triageflow.session import ship_package


def _text(value: object) -> str:
    if isinstance(value, list):
        return ",".join(_text(v) for v in value)
    if isinstance(value, dict):
        return ",".join(f"{k}:{_text(v)}" for k, v in value.items())
    return str(value)


def _settings(node: dict, above: str = "") -> Iterator[tuple[str, str]]:
    for key, value in node.items():
        if isinstance(value, dict) and value:
            yield from _settings(value, f"{above}{key}.")
        else:
            yield above + str(key), _text(value)


def config_settings(texts: pd.Series) -> pd.Series:
    """Settings of each YAML text: dotted names with their values as written, lists joined by commas.

    The run's name is no setting. A null text, and one that is no mapping, has none.
    """
    found = []
    for text in texts:
        node = yaml.load(text, Loader=yaml.BaseLoader) if text else None
        found.append({k: v for k, v in _settings(node) if k != "run_name"} if isinstance(node, dict) else {})
    return pd.Series(found, dtype=object)


def run_changes(train_runs: DataFrame, board: DataFrame) -> DataFrame:
    """One row per run and setting that differs from the run before in its study.

    ``board`` is the leaderboard; runs follow each other as in ``study_trace``. The changes of F1 and
    sensitivity are null where either run lacks the metric. A study's first run has nothing to differ from.
    """
    ship_package(train_runs.sparkSession)
    configs = train_runs.dropDuplicates(["run_name"]).select("run_name", F.pandas_udf(config_settings, "map<string,string>")("config_yaml").alias("now"))
    runs = study_trace(board).select("study", "seq", "run_name", "macro_f1", "sensitivity", "improved").join(configs, "run_name")
    before = runs.select(F.col("study").alias("_study"), (F.col("seq") + 1).alias("_seq"), F.col("now").alias("before"),
                         F.col("macro_f1").alias("_f1"), F.col("sensitivity").alias("_sensitivity"))
    both = runs.join(before, F.col("study").eqNullSafe(F.col("_study")) & (F.col("seq") == F.col("_seq")))
    known = lambda c: (F.col(c) != -1) & ~F.isnan(c)
    change = lambda now, then: F.when(known(now) & known(then), round4(F.col(now) - F.col(then)))
    names = F.array_union(F.map_keys("now"), F.map_keys("before"))
    each = both.select("*", F.explode(names).alias("setting"))
    old, new = F.try_element_at("before", F.col("setting")), F.try_element_at("now", F.col("setting"))
    return each.select(
        "study", "seq", "run_name", "setting", old.alias("old_value"), new.alias("new_value"),
        change("macro_f1", "_f1").alias("f1_change"), change("sensitivity", "_sensitivity").alias("sensitivity_change"), "improved",
    ).where(~F.col("old_value").eqNullSafe(F.col("new_value")))


def sign_test(fewer: Column, total: Column) -> Column:
    """Two-sided p-value of ``fewer`` heads, the rarer side, in ``total`` tosses of a fair coin.

    Binomial terms are built up as logarithms, each from the one before, so that none underflows early.
    """
    n = total.cast("double")
    first = -n * F.log(F.lit(2.0))
    begin = F.struct(first.alias("term"), F.exp(first).alias("sum"))

    def add(acc: Column, i: Column) -> Column:
        term = acc["term"] + F.log((n - i + 1) / i)
        return F.struct(term.alias("term"), (acc["sum"] + F.exp(term)).alias("sum"))

    steps = F.when(fewer > 0, F.sequence(F.lit(1).cast("long"), fewer)).otherwise(F.array().cast("array<bigint>"))
    return F.least(F.lit(1.0), 2 * F.aggregate(steps, begin, add)["sum"])


def compare_runs(scored: DataFrame, train_runs: DataFrame) -> DataFrame:
    """Every two runs of a study on the images that both have scored, with a sign test.

    ``scored`` has run_name, image_path, label, logits, decision and ``_scored_at``; a run's last row
    for an image counts. A row is right when it is urgent exactly if its label is. Images whose labels
    differ between the runs are not shared. Rows meet by image, so a study with many runs and
    images is spread over many tasks, and only counts are kept.
    """
    last = scored.groupBy("run_name", "image_path").agg(
        F.min(F.struct((-F.unix_micros("_scored_at")).alias("at"), "logits", "label", "decision")).alias("r"))
    right = ((F.col("r.decision") == 0) == (F.col("r.label") == 0)).cast("int")
    studies = train_runs.select("run_name", "study").dropDuplicates(["run_name"])
    rows = last.select("run_name", "image_path", F.col("r.label").alias("label"), right.alias("right")).join(studies, "run_name")
    a = rows.withColumnsRenamed({"run_name": "run_a", "right": "right_a"})
    b = rows.withColumnsRenamed({"run_name": "run_b", "right": "right_b"})
    only_a, only_b = F.col("right_a") > F.col("right_b"), F.col("right_b") > F.col("right_a")
    urgent = F.col("label") == 0
    counts = a.join(b, ["study", "image_path", "label"]).where("run_a < run_b").groupBy("study", "run_a", "run_b").agg(
        F.count(F.lit(1)).alias("n"), F.count_if(only_a).alias("only_a_right"), F.count_if(only_b).alias("only_b_right"),
        F.count_if(only_a & urgent).alias("urgent_only_a"), F.count_if(only_b & urgent).alias("urgent_only_b"))
    return counts.withColumn("p_value", sign_test(F.least("only_a_right", "only_b_right"), F.col("only_a_right") + F.col("only_b_right")))
