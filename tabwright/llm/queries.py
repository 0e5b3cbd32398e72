"""Jobs over the ``documents`` table: each applies one operator to all its rows and whole texts.

Every job is a function ``(spark, folder of tables) -> DataFrame``. Vocabulary
files are read from the folder that the environment variable TOKENIZER_DIR names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, functions as F

from tabwright.llm import (bpe_transducer, exact_dedup, line_dedup, ngram_join, pu_quality, quality_rules, sharding,
                           source_mix, token_alignment, token_counts, token_store, web_archives)
from tabwright.session import work_path

#: The id that closes each document of the token store.
END_ID = 2
#: Texts with more tokens do not fit the context of the model to be trained.
CONTEXT_TOKENS = 4096
SHARDS = [f"shard-{i:03d}" for i in range(64)]


def read_input(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def read_vocabulary(name: str) -> bytes:
    with open(os.path.join(os.environ["TOKENIZER_DIR"], name), "rb") as f:
        return f.read()


def token_store_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Store the ids of all texts, then find every document through the index and sum up what the store holds of it."""
    docs = read_input(spark, folder, "documents")
    store = token_store.write_store(docs, read_vocabulary("word_bpe_49k.json").decode(),
                                    work_path(spark, "token-store"), end_id=END_ID)
    keys = spark.read.parquet(f"{store.folder}/entries").select("key", "copy")
    return token_store.read_documents(store, keys).select(
        F.col("key").alias("doc_id"), "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.crc32("ids").alias("ids_crc32"))


def encode_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Encode all texts with the byte-level vocabulary and decode them again; digests of both."""
    found = bpe_transducer.encode_and_decode(read_input(spark, folder, "documents"), read_vocabulary("byte_bpe_50k.json").decode())
    return found.select("doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
                        F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def judge_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Text statistics of all documents and the verdict of the rules and of the classifier trained on ``labels``."""
    docs = read_input(spark, folder, "documents")
    return quality_rules.judge(docs, quality_rules.fit_quality_model(docs, read_input(spark, folder, "labels")))


def count_document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts of all texts, and which are too long for one context."""
    found = token_counts.count_tokens(read_input(spark, folder, "documents"), read_vocabulary("piece_bpe_32k.model"))
    return found.withColumn("over_limit", F.col("n_tokens") > CONTEXT_TOKENS)


def join_similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Classes of documents that share at least 0.8 of their 5-word n-grams, and each document's links."""
    return ngram_join.join_similar(read_input(spark, folder, "documents"))


def mark_document_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's group of exact copies (white space aside) and the copy that stays."""
    return exact_dedup.mark_copies(read_input(spark, folder, "documents"))


def shard_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents to 64 shards and list what each shard holds."""
    out = work_path(spark, "shards")
    sharding.write_shards(read_input(spark, folder, "documents"), SHARDS, out)
    return spark.read.parquet(out).select("doc_id", "slot", "shard", F.octet_length("text").alias("n_bytes"))


def clean_document_lines(spark: SparkSession, folder: str) -> DataFrame:
    """All documents without the lines that ten or more sources share."""
    return line_dedup.remove_shared_lines(read_input(spark, folder, "documents")).select("doc_id", "source", "text", "n_removed")


def mix_document_sources(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document a mix of all sources takes, at weights 1, 2, 3 and at most three repeats."""
    laid = source_mix.lay_out(read_input(spark, folder, "documents"))
    return source_mix.taken_words(laid).select(F.col("key").alias("doc_id"), "size", "source_size", "target", "taken")


def score_document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality scores of all documents from a classifier that never sees a third of the labels."""
    docs, labels = read_input(spark, folder, "documents"), read_input(spark, folder, "labels")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    seen = labels.where(~held_out)
    model = pu_quality.fit_classifier(docs, seen.where("quality = 1"), seen.select("doc_id"))
    return (pu_quality.score_documents(docs, model)
            .select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "score",
                    (F.col("score") >= 0.5).cast("int").alias("predicted")))


def archive_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages to web archives and list what the archives hold: payload sizes, digests and repeated payloads."""
    archives = web_archives.write_archives(read_input(spark, folder, "pages"), work_path(spark, "archives"))
    records = web_archives.read_archives(spark, archives, payloads=False).where("record_type is distinct from 'warcinfo'")
    key = lambda address: F.nullif(web_archives.key_of(address), F.lit("")).cast("long")
    return records.select(key("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type",
                          key("refers_to").alias("refers_to"))


def align_document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Align the tokens of two vocabularies in all texts and rate the links by how many documents have them."""
    aligned = token_alignment.align_tokens(read_input(spark, folder, "documents"), read_vocabulary("byte_bpe_50k.json").decode(),
                                           read_vocabulary("piece_bpe_32k.model"))
    path = work_path(spark, "alignment")
    aligned.write.parquet(f"{path}/documents", compression="zstd")
    aligned = spark.read.parquet(f"{path}/documents")
    token_alignment.count_pairs(aligned).write.parquet(f"{path}/pairs")
    return (token_alignment.rate_links(aligned, spark.read.parquet(f"{path}/pairs"))
            .select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"))
