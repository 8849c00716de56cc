"""From raw documents to packed training sequences, stage by stage.

Every stage takes ``(spark, docs, tables_dir)`` and returns a DataFrame; ``run`` writes each result
as Parquet into the shared work folder and hands it to the next stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from triageflow.llm import credentials, language, queries, shingle_join
from triageflow.session import broadcast_if_small, fresh_dir, ship_package, use_small_batches


def keep_languages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents without a recognisable language: no text, no letters, or a text no language claims."""
    ship_package(spark)
    use_small_batches(spark)
    model = language.fit_languages(docs.where(~queries.held_out("doc_id")), "text", "lang", "doc_id")
    return language.keep_known_languages(docs, model)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the document with the smallest id of every group of near copies.

    Rows with one id and equal texts are one document, of which any one row stays. Different texts
    under one id are judged each for itself. Rows without an id stay.
    """
    ship_package(spark)
    use_small_batches(spark)
    key = ["doc_id", "_text_hash"]
    found = (shingle_join.group_documents(docs).where(F.col("doc_id").isNotNull()).withColumnRenamed("text_hash", "_text_hash")
             .groupBy(*key).agg(F.count(F.lit(1)).alias("rows"), F.min("group").alias("group")))
    firsts = found.where(F.col("group").isNotNull()).groupBy("group").agg(F.min(F.struct(*key)).alias("first"))
    stays = F.coalesce(F.struct(*key) == F.col("first"), F.lit(True))
    path = fresh_dir(spark, "near-copies")
    found.join(firsts, "group", "left").select(*key, "rows", stays.alias("stays")).where((F.col("rows") > 1) | ~F.col("stays")).write.parquet(path)
    marked = spark.read.parquet(path)
    keyed = docs.withColumn("_text_hash", shingle_join.text_hash(F.col("text")))
    single = keyed.join(broadcast_if_small(marked.select(*key), 1 << 20), key, "left_anti")
    once = keyed.join(broadcast_if_small(marked.where("stays").select(*key), 1 << 20), key, "left_semi").dropDuplicates(key)
    return single.select(*docs.columns).union(once.select(*docs.columns))


def mask_credentials(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Replace credentials that look live; copied examples and all documents stay."""
    ship_package(spark)
    use_small_batches(spark)
    masked = credentials.mask_live_credentials(docs)
    return masked.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else masked


def pack(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Pack the texts into sequences of 2048 tokens, similar documents next to each other."""
    ship_package(spark)
    use_small_batches(spark)
    return queries.packed_documents(docs)


STAGES = [
    ("language", keep_languages),
    ("near_duplicates", keep_one_of_each),
    ("credentials", mask_credentials),
    ("packing", pack),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the documents table; returns the packed pieces."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for name, stage in STAGES:
        path = fresh_dir(spark, f"corpus-{name}")
        stage(spark, docs, tables_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
