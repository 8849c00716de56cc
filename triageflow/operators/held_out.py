"""Heads judged by images they never saw: label errors, learning curves, other institutions.

Each question names, for every row, the heads that it trains (``trains``) and those that it tests
(``tests``). All heads are fitted at once, in shared passes over the rows, which are stored once
however many heads they train.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from triageflow.functions.probs import argmax3, log_softmax_at, softmax3
from triageflow.functions.text import null_tokens, strip_unicode
from triageflow.operators import heads as H
from triageflow.operators import metrics as M
from triageflow.operators import ranking
from triageflow.operators.manifest import dedup_first
from triageflow.session import cut_lineage, stored

FOLDS = 5
#: Shares of the training patients, in sixteenths.
SIXTEENTHS = (1, 2, 4, 8, 16)


def _head(part: Column) -> Column:
    return F.concat_ws("/", "backbone", part.cast("string"))


def with_patients(rows: DataFrame, export: DataFrame) -> DataFrame:
    """``rows`` with ``h``, a number that all images of a patient share; an image without one stands for itself.

    They are stored, as training, sizes and tests each read them.
    """
    owners = dedup_first(export).select("image_id", null_tokens(F.col("patient_id")).alias("_patient"))
    owner = F.encode(F.coalesce("_patient", "image_id"), "UTF-8")
    return stored(rows.join(owners, "image_id", "left").withColumn(
        "h", F.conv(F.substring(F.md5(owner), 1, 8), 16, 10).cast("long")).drop("_patient"), "patients")


def held_out_logits(rows: DataFrame, *kept: str) -> DataFrame:
    """Train all heads and apply each one to the rows that test it.

    One row per row and head: image_id, backbone, ``kept``, head, label, logits, and ``n_train`` and
    ``n_urgent``, the head's training rows and the urgent ones among them.
    """
    training = rows.where(F.size("trains") > 0)
    taught = training.select(F.explode("trains").alias("backbone"), "label")
    sizes = taught.groupBy(F.col("backbone").alias("head")).agg(F.count(F.lit(1)).alias("n_train"), F.count_if(F.col("label") == 0).alias("n_urgent"))
    heads = H.pivot_heads(H.train_head(training, H.class_weights(taught))).withColumnRenamed("backbone", "head")
    tests = rows.select("image_id", "backbone", *kept, "label", "feature", F.explode("tests").alias("head"))
    # A head has one row and very many tests, which stay where they are.
    return tests.join(F.broadcast(heads.join(F.broadcast(sizes), "head")), "head").select(
        "image_id", "backbone", *kept, "head", "label", H.pivoted_logits().alias("logits"), "n_train", "n_urgent")


def _summary(scored: DataFrame, by: list[str]) -> DataFrame:
    rows = scored.select(*by, "label", softmax3(F.col("logits"))[0].alias("p_urgent"), (-log_softmax_at(F.col("logits"), F.col("label"))).alias("loss"))
    plain = rows.groupBy(*by).agg(F.count(F.lit(1)).alias("n_test"), F.count_if(F.col("label") == 0).alias("n_test_urgent"), F.avg("loss").alias("log_loss"))
    return plain.join(M.roc_auc(rows, by).select(*by, "roc_auc"), by)


def suspect_labels(rows: DataFrame, export: DataFrame) -> DataFrame:
    """Training rows by how little a head that never saw the patient believes their label.

    ``rows`` are ``heads.training_rows``. Patients fall into five folds; a row is judged by the head of
    its backbone that the other four trained. ``rank`` is 1 + the number of the backbone's rows with a
    smaller ``p_label``.
    """
    fold = F.col("h") % FOLDS
    others = F.filter(F.array(*[F.lit(f).cast("long") for f in range(FOLDS)]), lambda f: f != fold)
    rows = with_patients(rows, export).withColumn("trains", F.transform(others, _head)).withColumn("tests", F.array(_head(fold)))
    p = softmax3(F.col("logits"))
    told = F.when(F.col("label") == 0, p[0]).when(F.col("label") == 1, p[1]).otherwise(p[2])
    judged = cut_lineage(held_out_logits(rows).select("image_id", "backbone", "label", argmax3(*p).alias("predicted"), told.alias("p_label")))
    counts = ranking.cumulative_counts(ranking.score_counts(judged, ["backbone"], "p_label", positive=F.lit(True)), ["backbone"])
    ranks = counts.select("backbone", F.col("s").alias("p_label"), (1 + F.col("tot_pos") - F.col("tp")).alias("rank"))
    return judged.join(ranks, ["backbone", "p_label"]).select("rank", "image_id", "backbone", "label", "predicted", "p_label")


def learning_curve(rows: DataFrame, export: DataFrame) -> DataFrame:
    """Quality of each backbone's head after training on growing shares of the patients.

    ``rows`` are ``heads.training_rows``. A fifth of the patients is held out and tests every head; each
    share of the others contains the smaller ones.
    """
    rows = with_patients(rows, export).withColumn("held", F.col("h") % FOLDS == 0)
    shares = F.array(*[F.lit(s) for s in SIXTEENTHS])
    reached = F.filter(shares, lambda s: F.floor(F.col("h") / FOLDS) % 16 < s)
    none = F.array().cast("array<string>")
    rows = (rows.withColumn("trains", F.when(~F.col("held"), F.transform(reached, _head)).otherwise(none))
            .withColumn("tests", F.when(F.col("held"), F.transform(shares, _head)).otherwise(none)).drop("held"))
    scored = cut_lineage(held_out_logits(rows).withColumn("share", F.substring_index("head", "/", -1).cast("int") / 16))
    return _summary(scored, ["backbone", "share", "n_train", "n_urgent"]).select(
        "backbone", "share", "n_train", "n_urgent", "n_test", "roc_auc", "log_loss")


def with_institutions(rows: DataFrame, export: DataFrame) -> DataFrame:
    """``rows`` with the image's ``institution`` and its patient's ``home``; images without an institution are left out.

    The institution is the attribution up to its first colon. A patient's home is the institution with most
    of their images, ties to the smallest name; an image without a patient is at home where it was taken.
    The rows are stored, as training, sizes and tests each read them.
    """
    name = strip_unicode(F.substring_index(null_tokens(F.col("attribution")), ":", 1))
    images = dedup_first(export).select("image_id", null_tokens(F.col("patient_id")).alias("_patient"), F.nullif(name, F.lit("")).alias("institution"))
    images = images.where("institution is not null")
    counts = images.where("_patient is not null").groupBy("_patient", "institution").count()
    homes = counts.groupBy("_patient").agg(F.min(F.struct(-F.col("count"), "institution")).alias("_first")).select("_patient", F.col("_first.institution").alias("home"))
    images = images.join(homes, "_patient", "left").withColumn("home", F.coalesce("home", "institution"))
    return stored(rows.join(images.drop("_patient"), "image_id"), "institutions")


def external_logits(rows: DataFrame, export: DataFrame) -> DataFrame:
    """Logits of each institution's own images by heads that saw neither it nor its patients.

    ``rows`` are ``heads.training_rows``. Columns are those of ``held_out_logits``, with the institution.
    """
    rows = with_institutions(rows, export)
    own = F.col("institution") == F.col("home")
    tested = rows.where(own).groupBy("backbone").agg(F.sort_array(F.collect_set("institution")).alias("_tested"))
    rows = rows.join(F.broadcast(tested), "backbone")
    elsewhere = F.array_except("_tested", F.array("institution", "home"))
    none = F.array().cast("array<string>")
    return held_out_logits(rows.withColumn("trains", F.transform(elsewhere, _head))
                           .withColumn("tests", F.when(own, F.array(_head(F.col("institution")))).otherwise(none)), "institution")


def external_validation(scored: DataFrame) -> DataFrame:
    """Quality of the heads at the institution that each never saw, from ``external_logits``."""
    return _summary(scored, ["backbone", "institution", "n_train"]).select(
        "backbone", "institution", "n_train", "n_test", F.col("n_test_urgent").alias("n_urgent"), "roc_auc", "log_loss")
