"""Lists for people who review images: patients to see first, and images whose labels disagree."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from triageflow.operators.history import rank_descending
from triageflow.operators.manifest import map_labels


def label_conflicts(exports: DataFrame, features: DataFrame) -> DataFrame:
    """Images whose normalised exports and training labels name more than one class.

    Null diagnoses and labels say nothing. Each array is ascending, and empty if there is nothing to hold.
    """
    told = map_labels(exports.where("image_id is not null and diagnosis is not null"))
    votes = told.select("image_id", "diagnosis", F.col("label").cast("int").alias("exported"), F.lit(None).cast("int").alias("trained"))
    trained = features.where("image_id is not null and label is not null").select(
        "image_id", F.lit(None).cast("string").alias("diagnosis"), F.lit(None).cast("int").alias("exported"), F.col("label").alias("trained"))
    found = votes.unionByName(trained).groupBy("image_id").agg(
        F.sort_array(F.collect_set("diagnosis")).alias("diagnoses"),
        F.sort_array(F.collect_set("exported")).alias("export_labels"),
        F.sort_array(F.collect_set("trained")).alias("feature_labels"),
    )
    return found.where(F.size(F.array_union("export_labels", "feature_labels")) > 1)


def patient_worklist(predictions: DataFrame, patients: DataFrame) -> DataFrame:
    """Patients by their most urgent image: 1 + the number of rows with a greater probability is the rank.

    ``predictions`` have a row per image and backbone, with probabilities rounded to four places;
    ``patients`` give one patient_id per image_id. An image without a patient is a row of its own.
    """
    images = predictions.groupBy("image_id").agg(
        F.max("p_urgent").alias("p"), F.max((F.col("triage_decision") == "urgent").cast("long")).alias("urgent"))
    owned = images.join(patients.select("image_id", "patient_id"), "image_id", "left")
    alone = F.when(F.col("patient_id").isNull(), F.col("image_id"))
    rows = owned.groupBy("patient_id", alone.alias("alone")).agg(
        F.min(F.struct((-F.col("p")).alias("p"), "image_id")).alias("top"),
        F.count(F.lit(1)).alias("n_images"), F.sum("urgent").alias("n_urgent"),
    ).select("patient_id", (-F.col("top.p")).alias("p_urgent"), F.col("top.image_id").alias("top_image_id"), "n_images", "n_urgent")
    return rank_descending(rows, "p_urgent").select(
        F.col("rank").cast("long"), "patient_id", "p_urgent", "top_image_id", "n_images", "n_urgent")
