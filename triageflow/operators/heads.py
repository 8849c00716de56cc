"""Linear softmax heads on pooled image features: class weights, training, fusion and scoring.

Training is in :mod:`triageflow.operators.head_fit`.

Scoring. Head weights are a few rows per backbone; they are pivoted to one row per backbone and
joined to the features (broadcast if the optimizer finds the head table small enough), then
logits are dot products computed with ``zip_with`` and ``aggregate`` inside the JVM.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from triageflow.functions.probs import (
    CLASS_NAMES,
    DEFAULT_T_HIGH,
    DEFAULT_T_LOW,
    decision_name,
    max3,
    round4,
    triage_decision,
)
from triageflow.operators.head_fit import Head, K, Loss, Pass, fit_heads
from triageflow.operators.manifest import SEX_VOCAB, SITE_VOCAB, encode_metadata

DISCLAIMER = "Research use only; not a diagnostic device."


def latest_extraction(features: DataFrame, cols: Sequence[str] = ("feature", "label")) -> DataFrame:
    """One row per (image_id, backbone): the latest extraction; ties to the smallest ``cols``, in their order."""
    key = F.struct((-F.unix_micros("extracted_at")).alias("_t"), *[F.col(c) for c in cols],
                   F.col("extracted_at"))
    return features.groupBy("image_id", "backbone").agg(F.min(key).alias("_r")).select(
        "image_id", "backbone", F.col("_r.extracted_at").alias("extracted_at"),
        *[F.col(f"_r.{c}").alias(c) for c in cols],
    )


def training_rows(features: DataFrame, cols: Sequence[str] = ("label", "feature")) -> DataFrame:
    """Latest extraction per image and backbone, with a label in 0-2.

    Ties go by label first, so that ``cols`` can leave the feature out where only labels count.
    """
    return latest_extraction(features, cols).filter(F.col("label").between(0, 2))


def class_weights(train_rows: DataFrame) -> DataFrame:
    """Per backbone and class: n_c and weight n / (k × n_c); 1.0 for an absent class."""
    counts = train_rows.groupBy("backbone", F.col("label").alias("class_index")).agg(
        F.count(F.lit(1)).alias("n")
    )
    grid = train_rows.select("backbone").distinct().withColumn(
        "class_index", F.explode(F.sequence(F.lit(0), F.lit(K - 1)))
    )
    per = grid.join(counts, ["backbone", "class_index"], "left").withColumn(
        "n", F.coalesce(F.col("n"), F.lit(0)).cast("long")
    )
    tot = per.groupBy("backbone").agg(
        F.sum("n").alias("_total"), F.sum((F.col("n") > 0).cast("int")).alias("_k")
    )
    return per.join(tot, "backbone").select(
        "backbone", F.col("class_index").cast("int"), "n",
        F.when(F.col("n") > 0, F.col("_total") / (F.col("_k") * F.col("n"))).otherwise(F.lit(1.0)).alias("weight"),
    )


def invalid_labels(features: DataFrame) -> DataFrame:
    """Feature rows whose training label is missing or not a class index."""
    return features.filter(F.col("label").isNull() | ~F.col("label").between(0, 2)).select(
        "image_id", "backbone", "extracted_at", "label"
    )


HEAD_SCHEMA = "backbone string, class_index int, bias double, weight array<double>, n_train bigint, objective double"


def head_rows(spark: SparkSession, chosen: dict[str, tuple[Head, Pass]]) -> DataFrame:
    """Fitted heads at the given passes: (backbone, class_index, bias, weight, n_train, objective)."""
    return spark.createDataFrame([
        (name, c, float(done.theta[c, 0]), done.theta[c, 1:].tolist(), head.n_train, float(done.objective))
        for name, (head, done) in chosen.items() for c in range(K)
    ], HEAD_SCHEMA)


def train_head(rows: DataFrame, weights: DataFrame, vec: str = "feature", loss: Loss = Loss(),
               max_passes: int = 500, tol: float = 5e-6) -> DataFrame:
    """Fit one linear softmax head per backbone; rows need backbone, ``vec`` (array) and label.

    Returns (backbone, class_index, bias, weight, n_train, objective).
    """
    heads = fit_heads(rows, weights, loss, vec, max_passes, tol)
    return head_rows(rows.sparkSession, {name: (h, h.passes[-1]) for name, h in heads.items() if h.passes})


def as_head_weights(head: DataFrame, version: str = "v1") -> DataFrame:
    """A trained head in the stored layout of head weights, named ``head_<backbone>_<version>``:
    (model_name, backbone, class_index, class_name, bias, weight)."""
    names = F.element_at(F.array(*[F.lit(n) for n in CLASS_NAMES]), F.col("class_index") + 1)
    return head.select(
        F.concat(F.lit("head_"), F.col("backbone"), F.lit(f"_{version}")).alias("model_name"),
        "backbone", F.col("class_index").cast("int"), names.alias("class_name"), "bias", "weight",
    )


def fuse_features(features: DataFrame, manifest: DataFrame) -> DataFrame:
    """Append scaled age, one-hot sex (3) and one-hot site (7) to each feature vector."""
    meta = encode_metadata(manifest)
    joined = features.join(
        meta.withColumnRenamed("image_path", "_path"),
        F.concat(features["image_id"], F.lit(".jpg")) == F.col("_path"), "left",
    )
    sex = F.coalesce(F.col("sex_idx"), F.lit(2))
    site = F.coalesce(F.col("site_idx"), F.lit(len(SITE_VOCAB) - 1))
    onehot_sex = [F.when(sex == i, 1.0).otherwise(0.0) for i in range(len(SEX_VOCAB))]
    onehot_site = [F.when(site == i, 1.0).otherwise(0.0) for i in range(len(SITE_VOCAB))]
    fused = F.concat(
        F.col("feature").cast("array<double>"),
        F.array(F.coalesce(F.col("age_scaled"), F.lit(0.0)), *onehot_sex, *onehot_site),
    )
    return joined.select("image_id", "backbone", "extracted_at", fused.alias("fused"), "label")


def _dot(x: Column, w: Column) -> Column:
    return F.aggregate(F.zip_with(x, w, lambda a, b: a * b), F.lit(0.0), lambda acc, v: acc + v)


def pivot_heads(heads: DataFrame) -> DataFrame:
    """One row per backbone with the biases and weight arrays of the three classes."""
    return heads.groupBy("backbone").agg(
        *[F.max(F.when(F.col("class_index") == c, F.col("bias"))).alias(f"_b{c}") for c in range(K)],
        *[F.max(F.when(F.col("class_index") == c, F.col("weight"))).alias(f"_w{c}v") for c in range(K)],
    )


def pivoted_logits() -> Column:
    """Logits of a ``feature`` by the head beside it, in the columns of ``pivot_heads``."""
    x = F.col("feature").cast("array<double>")
    return F.array(*[F.col(f"_b{c}") + _dot(x, F.col(f"_w{c}v")) for c in range(K)])


def head_logits(rows: DataFrame, heads: DataFrame) -> DataFrame:
    """Logits of each row's head, in the layout of evaluation logits; ``split`` becomes eval_set."""
    return rows.join(F.broadcast(pivot_heads(heads)), "backbone").select(
        F.concat(F.lit("head_"), "backbone").alias("run_name"), F.col("split").alias("eval_set"), "image_path",
        pivoted_logits().alias("logits"),
        F.col("label").cast("int").alias("label"), F.current_timestamp().alias("scored_at"),
    )


def stored_heads(head_weights: DataFrame) -> DataFrame:
    """The ``head_<backbone>_v1`` rows, one per (model, class) (copies collapse)."""
    return (
        head_weights.filter(F.col("model_name") == F.concat(F.lit("head_"), F.col("backbone"), F.lit("_v1")))
        .dropDuplicates(["model_name", "class_index"])
        .select("backbone", "class_index", "bias", "weight")
    )


def class_probabilities(features: DataFrame, heads: DataFrame, kept: Sequence[str] = ()) -> DataFrame:
    """(image_id, backbone, kept..., _p0, _p1, _p2) of every feature row whose backbone has a head."""
    x = F.col("feature").cast("array<double>")
    scored = features.join(pivot_heads(heads), "backbone").select(
        "image_id", "backbone", *kept, *[(F.col(f"_b{c}") + _dot(x, F.col(f"_w{c}v"))).alias(f"_z{c}") for c in range(K)])
    m = F.greatest("_z0", "_z1", "_z2")
    e = [F.exp(F.col(f"_z{c}") - m) for c in range(K)]
    s = e[0] + e[1] + e[2]
    return scored.select("image_id", "backbone", *kept, *[(e[c] / s).alias(f"_p{c}") for c in range(K)])


def score_features(features: DataFrame, heads: DataFrame, t_high: float = DEFAULT_T_HIGH,
                   t_low: float = DEFAULT_T_LOW, disclaimer: str = DISCLAIMER) -> DataFrame:
    """Prediction rows for every feature row whose backbone has a head."""
    probs = class_probabilities(features, heads)
    decision = triage_decision(F.col("_p0"), t_high, t_low)
    return probs.select(
        "image_id", "backbone", F.concat("image_id", F.lit(".jpg")).alias("image_path"),
        round4(F.col("_p0")).alias("p_urgent"), round4(F.col("_p1")).alias("p_monitor"),
        round4(F.col("_p2")).alias("p_uncertain"),
        decision_name(decision).alias("triage_decision"),
        round4(max3(F.col("_p0"), F.col("_p1"), F.col("_p2"))).alias("confidence"),
        F.lit(disclaimer).alias("disclaimer"),
    )
