"""Each operator applied to a folder of tables: functions of ``(spark, tables_dir)``.

The results are digests: ids, counts and checksums computed from what the operators return.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from triageflow.llm import byte_bpe, chat, credentials, language, near_vectors, neighbours, packing, periodic, shingle_join, spellings, url_rules, winnowing
from triageflow.llm.url_rules import UrlRule
from triageflow.session import ship_package

#: Host rules for the crawl.
HOST_RULES = [UrlRule("block", "net/"), UrlRule("allow", "example.net/en/"), UrlRule("block", "example.com/de/"), UrlRule("allow", "org/fr/")]
#: Pages without readable text of their own, wherever they are.
PAGE_PATTERNS = [UrlRule("block", f"*/{word}/") for word in ("login", "logout", "signup", "cart", "checkout", "wp-admin", "cgi-bin")]
#: The split pattern that belongs to the rank file.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
RANK_FILE, WORD_TOKENIZER, END_ID = "byte_bpe_multi_50k.tiktoken", "word_bpe_49k.json", 1


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    ship_package(spark)
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def _tokenizer_path(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def filter_urls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The verdict on every page's URL, with the rule that decided it."""
    return url_rules.judge_urls(_table(spark, tables_dir, "pages"), HOST_RULES + PAGE_PATTERNS)


def held_out(doc_id):
    """A third of the documents, by a checksum of the id, never teaches the language model."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 3 == 1, F.lit(False))


def identify_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, learned from documents that are not held out."""
    docs = _table(spark, tables_dir, "documents")
    model = language.fit_languages(docs.where(~held_out("doc_id")), "text", "lang", "doc_id")
    found = docs.select("doc_id", held_out("doc_id").alias("held_out"), language.language_of(model, F.col("text")).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score")


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five nearest vectors of every fiftieth vector."""
    vectors = _table(spark, tables_dir, "embeddings")
    return neighbours.nearest(vectors.where(F.col("vec_id") % 50 == 0), vectors, k=5)


def near_duplicate_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Links and groups of vectors with the same label and a cosine of 0.93 or more."""
    return near_vectors.link_vectors(_table(spark, tables_dir, "embeddings"), threshold=0.93)


def conversation_digest(turns: DataFrame) -> DataFrame:
    """Format plain-text conversations, read them back, and give counts and checksums."""
    made = chat.format_conversations(turns, chat.text_parts(F.col("text")))
    whole = made.select("conv_id", chat.formatted_text(F.col("segments")).alias("whole"), chat.loss_text(F.col("segments")).alias("loss"))
    read = whole.select("conv_id", "whole", "loss", chat.read_turns(F.col("whole")).alias("turns"))
    spoken = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read.select("conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(spoken, 256).alias("turns_sha256"),
                       F.length("loss").cast("long").alias("loss_chars"), F.sha2("loss", 256).alias("loss_sha256"),
                       F.length("whole").cast("long").alias("formatted_chars"))


def packed_documents(docs: DataFrame) -> DataFrame:
    """Documents in sequences of 2048 tokens of the word tokenizer."""
    with open(_tokenizer_path(WORD_TOKENIZER), encoding="utf-8") as f:
        return packing.pack_documents(docs, f.read(), END_ID)


def pack_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every piece of every document in sequences of 2048 tokens, with a checksum of its ids."""
    packed = packed_documents(_table(spark, tables_dir, "documents"))
    return packed.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def encode_bytes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token counts and checksums of every document's ids and of the bytes they decode to."""
    bpe = byte_bpe.BpeTokenizer(spark, byte_bpe.read_ranks(_tokenizer_path(RANK_FILE)), SPLIT_PATTERN)
    ids = bpe.encode(_table(spark, tables_dir, "documents"))
    return ids.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                      F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
                      F.sha2(bpe.decode(F.col("ids")), 256).alias("decoded_sha256"))


def join_near_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents whose sets of five-word shingles have a Jaccard similarity of 0.75 or more."""
    return shingle_join.link_documents(_table(spark, tables_dir, "documents"))


def scan_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Credentials in every document, with counts and a checksum of the base kinds."""
    found = credentials.scan_credentials(_table(spark, tables_dir, "documents"))
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == credentials.KINDS.index(kind))).cast("long")
    base = F.filter("spans", lambda s: s["kind"] < len(credentials.BASE_KINDS))
    return found.select("doc_id", *[count(k).alias(f"n_{k}") for k in credentials.BASE_KINDS],
                        F.sha2(credentials.span_list(base), 256).alias("base_sha256"), credentials.span_list(F.col("spans")).alias("spans"),
                        F.size(F.filter("spans", lambda s: s["live"])).alias("n_live"))


def find_leaked_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of every document repeats ten or more words of a benchmark item, and of which items."""
    found = winnowing.find_leaks(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "benchmark"))
    n_hit = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
    return found.select("doc_id", F.col("n_words").cast("long").alias("n_words"), n_hit.alias("n_hit"), F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.size("spans") > 0).alias("contaminated"))


def spelling_variants(docs: DataFrame) -> DataFrame:
    """Words of at least six letters and five occurrences, with their likely correct spellings."""
    ship_package(docs.sparkSession)
    return spellings.group_spellings(spellings.count_words(docs))


def repetition_digest(docs: DataFrame) -> DataFrame:
    """Periodic runs of every text: their number, the longest one, and checksums of all runs and of the collapsed text."""
    ship_package(docs.sparkSession)
    found = periodic.collapse_runs(docs)
    longest = F.array_max(F.transform("runs", lambda r: F.struct(r["length"].alias("length"), (-r["start"]).alias("start"), (-r["period"]).alias("period"))))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    found = found.select("doc_id", F.size("runs").cast("long").alias("n_runs"), longest.alias("longest"),
                         F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"), F.sha2("text", 256).alias("collapsed_sha256"))
    start, length, period = -F.col("longest.start"), F.col("longest.length"), -F.col("longest.period")
    return found.select("doc_id", "n_runs", start.alias("start"), length.alias("length"), period.alias("period"),
                        F.floor(1000 * length / period).alias("exponent_milli"), "runs_sha256", "collapsed_sha256")
