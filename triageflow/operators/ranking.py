"""Score-ordered scans (ROC points, exact AUC, average precision) that scale with skewed groups.

A window partitioned only by (run, evaluation set) and ordered by score would put every distinct
score of a run into one task; a run holding a third of all rows would then stall the job. Here the
ordering is split into score buckets: running totals inside a bucket come from a window
partitioned by (group, bucket), and the totals of all higher buckets come from a small per-bucket
table (at most ``N_BUCKETS`` rows per group) whose prefix sums are joined back. Identical scores
are first collapsed by a partial aggregation, so ties never multiply rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

N_BUCKETS = 1 << 12


def score_counts(scored: DataFrame, by: Sequence[str], score: str = "p_urgent",
                 positive: F.Column | None = None, weight: F.Column | None = None) -> DataFrame:
    """(by..., s, pos, neg): positives and negatives at each distinct non-NaN score.

    Positive means label 0 unless ``positive`` is given. ``weight`` (default 1) lets bootstrap
    replicates reuse the same scan.
    """
    pos = positive if positive is not None else (F.col("label") == 0)
    w = weight if weight is not None else F.lit(1)
    return (
        scored.filter(F.col(score).isNotNull() & ~F.isnan(F.col(score)))
        .groupBy(*by, F.col(score).alias("s"))
        .agg(
            F.sum(F.when(pos, w).otherwise(0)).cast("long").alias("pos"),
            F.sum(F.when(pos, 0).otherwise(w)).cast("long").alias("neg"),
        )
    )


def _bucket(score: F.Column) -> F.Column:
    b = F.floor(score * F.lit(float(N_BUCKETS)))
    return F.greatest(F.least(b, F.lit(N_BUCKETS - 1)), F.lit(0)).cast("long")


def cumulative_counts(counts: DataFrame, by: Sequence[str]) -> DataFrame:
    """Add tp and fp: positives and negatives scoring at or above each distinct score.

    Also adds the group totals tot_pos and tot_neg. Exact, whatever the skew of the groups.
    """
    by = list(by)
    b = counts.withColumn("_b", _bucket(F.col("s")))
    per_bucket = b.groupBy(*by, "_b").agg(F.sum("pos").alias("_bp"), F.sum("neg").alias("_bn"))
    above = Window.partitionBy(*by).orderBy(F.col("_b").desc()).rowsBetween(
        Window.unboundedPreceding, -1
    )
    whole = Window.partitionBy(*by)
    offsets = per_bucket.select(
        *by, "_b",
        F.coalesce(F.sum("_bp").over(above), F.lit(0)).alias("_pos_above"),
        F.coalesce(F.sum("_bn").over(above), F.lit(0)).alias("_neg_above"),
        F.sum("_bp").over(whole).alias("tot_pos"),
        F.sum("_bn").over(whole).alias("tot_neg"),
    )
    inside = Window.partitionBy(*by, "_b").orderBy(F.col("s").desc()).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return (
        b.join(offsets, [*by, "_b"])
        .withColumn("tp", F.col("_pos_above") + F.sum("pos").over(inside))
        .withColumn("fp", F.col("_neg_above") + F.sum("neg").over(inside))
        .drop("_pos_above", "_neg_above")
    )


def auc_and_ap(cum: DataFrame, by: Sequence[str]) -> DataFrame:
    """Exact tie-aware ROC AUC and step-wise average precision per group.

    AUC = Σ_s pos_s (negatives below s + neg_s / 2) / (P N); AP = Σ_s (pos_s / P) tp_s / (tp_s + fp_s).
    """
    pos = F.col("pos").cast("double")
    neg_below = (F.col("tot_neg") - F.col("fp")).cast("double")
    return cum.groupBy(*by).agg(
        F.first("tot_pos").alias("tot_pos"),
        F.first("tot_neg").alias("tot_neg"),
        F.sum(pos * (neg_below + F.col("neg").cast("double") / 2.0)).alias("_auc_num"),
        F.sum(pos * F.col("tp").cast("double") / (F.col("tp") + F.col("fp")).cast("double")).alias(
            "_ap_num"
        ),
    ).select(
        *by, "tot_pos", "tot_neg",
        F.when((F.col("tot_pos") > 0) & (F.col("tot_neg") > 0),
               F.col("_auc_num") / (F.col("tot_pos").cast("double") * F.col("tot_neg").cast("double"))).alias("auc"),
        F.when(F.col("tot_pos") > 0, F.col("_ap_num") / F.col("tot_pos").cast("double")).alias("ap"),
    )


def next_point_counts(cum: DataFrame, by: Sequence[str]) -> DataFrame:
    """Add (next_pos, next_neg): the counts at the next lower distinct score, null at the last.

    Within a bucket this is a ``lead``; at a bucket's end it is the first score of the next
    non-empty bucket below, taken from a per-bucket table.
    """
    by = list(by)
    firsts = cum.groupBy(*by, "_b").agg(
        F.max_by(F.struct("pos", "neg"), F.col("s")).alias("_first")
    )
    down = Window.partitionBy(*by).orderBy(F.col("_b").desc())
    nxt = firsts.select(*by, "_b", F.lead("_first").over(down).alias("_next_bucket_first"))
    inside = Window.partitionBy(*by, "_b").orderBy(F.col("s").desc())
    return (
        cum.join(nxt, [*by, "_b"])
        .withColumn("_lead", F.lead(F.struct("pos", "neg")).over(inside))
        .withColumn("_n", F.coalesce(F.col("_lead"), F.col("_next_bucket_first")))
        .withColumn("next_pos", F.col("_n.pos"))
        .withColumn("next_neg", F.col("_n.neg"))
        .drop("_lead", "_n", "_next_bucket_first")
    )


def running_count(df: DataFrame, by: Sequence[str], flag: str) -> DataFrame:
    """Add ``<flag>_seq``: how many rows with ``flag`` true lie at or above each score."""
    by = list(by)
    f = F.col(flag).cast("long")
    per_bucket = df.groupBy(*by, "_b").agg(F.sum(f).alias("_k"))
    above = Window.partitionBy(*by).orderBy(F.col("_b").desc()).rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets = per_bucket.select(*by, "_b", F.coalesce(F.sum("_k").over(above), F.lit(0)).alias("_k_above"))
    inside = Window.partitionBy(*by, "_b").orderBy(F.col("s").desc()).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return (
        df.join(offsets, [*by, "_b"])
        .withColumn(f"{flag}_seq", F.col("_k_above") + F.sum(f).over(inside))
        .drop("_k_above")
    )
