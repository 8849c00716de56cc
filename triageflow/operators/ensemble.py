"""Does averaging several backbones beat each of them alone?"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from triageflow.operators import metrics as M
from triageflow.operators.heads import class_probabilities, latest_extraction
from triageflow.session import cut_lineage

ENSEMBLE = "ensemble"
BY = ["members", "model"]


def _mean_of(probabilities: Column, c: int) -> Column:
    return F.aggregate(probabilities, F.lit(0.0), lambda total, p: total + p[c]) / F.size(probabilities)


def ensemble_rows(features: DataFrame, heads: DataFrame) -> DataFrame:
    """(members, model, label, p) of every image that two or more backbones with a head have scored.

    Each image has a row per backbone and one for the plain mean of their class probabilities. Its
    label is the only one its latest extractions name; images with none or several are left out.
    """
    probs = class_probabilities(latest_extraction(features), heads, ["label"])
    images = probs.groupBy("image_id").agg(
        F.array_sort(F.collect_list(F.struct(F.col("backbone").alias("model"), F.array("_p0", "_p1", "_p2").alias("p")))).alias("each"),
        F.collect_set("label").alias("labels"),
    ).where((F.size("each") > 1) & (F.size("labels") == 1) & F.col("labels")[0].between(0, 2))
    mean = F.array(*[_mean_of(F.col("each.p"), c) for c in range(3)])
    both = F.concat("each", F.array(F.struct(F.lit(ENSEMBLE).alias("model"), mean.alias("p"))))
    return images.select(F.array_join("each.model", "+").alias("members"), F.col("labels")[0].alias("label"),
                         F.inline(both))


def ensemble_gain(features: DataFrame, heads: DataFrame) -> DataFrame:
    """Accuracy, log loss, ROC AUC and calibration error of each backbone and of their mean, per set of backbones."""
    rows = cut_lineage(ensemble_rows(features, heads).withColumn("p_urgent", F.col("p")[0]))
    told = F.col("p")[F.col("label")]
    guess = F.array_position("p", F.array_max("p")) - 1
    loss = F.when(told > 0, -F.log(told)).otherwise(F.lit(float("inf")))
    plain = rows.groupBy(*BY).agg(F.avg((guess == F.col("label")).cast("double")).alias("accuracy"), F.avg(loss).alias("log_loss"))
    return plain.join(M.roc_auc(rows, BY), BY).join(M.ece(rows, BY), BY).select(
        *BY, "n", "accuracy", "log_loss", "roc_auc", "ece")
