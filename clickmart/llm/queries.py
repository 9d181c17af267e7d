"""Each text operator over the whole table that it is meant for, as functions of (spark, data_dir)."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickmart.llm import (
    credentials,
    decontamination,
    licenses,
    likelihood,
    minhash,
    packing,
    quality,
    sharding,
    simhash,
    suffixes,
    toxicity,
)
from clickmart.llm.texts import read_table, sent_if_few, stored


def line_cleaning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text statistics of every document and whether line-first cleaning keeps it."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    columns = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"]
    return quality.clean_documents(docs).select("doc_id", *[f"cleaning.{c}" for c in columns], "cleaning.lost_share")


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """The SimHash of every document and the near-duplicate group that it belongs to."""
    groups = simhash.near_duplicates(read_table(spark, data_dir, "documents"))
    return groups.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def minhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of every document by word shingles in common; the document with the group's smallest id is kept."""
    groups = minhash.near_duplicates(read_table(spark, data_dir, "documents"))
    return groups.withColumn("kept", F.col("doc_id") == F.col("component_id"))


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each piece of every document lies in the packed training sequences."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    pieces = packing.pack_documents(read_table(spark, data_dir, "documents"), tokenizer, end_id=2)
    return pieces.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that hold benchmark items, with the items and the largest share found of one."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    leaks = decontamination.leaked_items(docs, read_table(spark, data_dir, "benchmark"))
    items = leaks.groupBy("text_hash", "text_length").agg(
        F.concat_ws(",", F.sort_array(F.collect_set(F.col("item").cast("string")))).alias("items"), F.max("share").alias("share")
    )
    known = docs.select("doc_id", *decontamination.text_identity(F.col("text")))
    items = sent_if_few(stored(items, "leaked-items"))
    return known.join(items, ["text_hash", "text_length"]).select("doc_id", "items", "share")


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where every document holds a secret, with the secret masked but for its first four characters."""
    found = credentials.secrets(read_table(spark, data_dir, "documents"))
    masked = F.rpad(F.substring("value", 1, 4), F.length("value"), "*")
    return found.select("doc_id", "place", masked.alias("masked"), F.length("value").alias("n_chars"), "score")


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """The licenses that every document names, with plain phrases and with signature rules."""
    docs = licenses.scan_licenses(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    columns = ["n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score", "detections"]
    return docs.select("doc_id", *[f"license.{c}" for c in columns])


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """The toxicity of every document; a fifth of the documents, by a hash of the id, teaches nothing."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    scored = toxicity.score_toxicity(docs, read_table(spark, data_dir, "labels"), may_learn=~held_out)
    return scored.select(
        "doc_id", held_out.alias("held_out"), F.col("toxicity").alias("score"), (F.col("toxicity") >= 0.5).cast("int").alias("predicted")
    )


def shard_places(spark: SparkSession, data_dir: str) -> DataFrame:
    """The shard of every document and its place there; the shards hold nearly equal bytes."""
    text = F.coalesce("text", F.lit(""))
    docs = read_table(spark, data_dir, "documents").select(
        "doc_id",
        (F.octet_length(text) + 8).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        F.lit("bytes").alias("law"),
    )
    return sharding.assign_shards(docs, "doc_id", "size").withColumn("grown_shard", F.lit(None).cast("int"))


def text_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely every document is; a tenth of the documents, by a hash of the id, is held out of learning."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 10 == 0
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    scored = likelihood.score_texts(read_table(spark, data_dir, "documents"), vocabulary, learns=~held_out)
    return scored.withColumn("held_out", held_out)


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document stands in earlier ones, and a digest of what is left."""
    left = suffixes.without_repeats(read_table(spark, data_dir, "documents"))
    return left.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
