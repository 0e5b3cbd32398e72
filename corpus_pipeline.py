"""A training corpus from raw documents: filter, deduplicate, mix, tokenize.

Each stage reads what the stage before it kept, as a Parquet table, and all but
the last return documents with their original columns. A document that a stage drops is gone for
all later ones.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, functions as F

from tabwright.llm import bpe_transducer, exact_dedup, ngram_join, quality_rules, source_mix
from tabwright.llm.queries import read_input, read_vocabulary
from tabwright.session import work_path


def keep_good_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that pass the text rules and the classifier trained on ``labels``."""
    model = quality_rules.fit_quality_model(docs, read_input(spark, folder, "labels"))
    return quality_rules.keep_good(docs, model)


def drop_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group that is equal but for white space."""
    return exact_dedup.keep_first(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each class that shares most of its 5-word n-grams."""
    return ngram_join.keep_one(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents as often as the target weights of their sources ask for."""
    return source_mix.mixed_documents(docs)


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of every document in the mix: doc_id, source, n_tokens and ids (32-bit little-endian).

    ``exact`` tells whether the ids decode to the very text.
    """
    text = F.coalesce("text", F.lit(""))
    found = bpe_transducer.encode_and_decode(docs.withColumn("row", F.struct("doc_id", "source", F.xxhash64(text).alias("mark"))),
                                             read_vocabulary("byte_bpe_50k.json").decode(), key="row")
    return found.select("row.doc_id", "row.source", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), "ids",
                        (F.xxhash64("decoded") == F.col("row.mark")).alias("exact"))


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("quality rules", keep_good_documents),
    ("exact dedup", drop_copies),
    ("n-gram Jaccard join", drop_near_copies),
    ("mixing sources to target weights", mix_sources),
    ("BPE encoding", encode),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the ``documents`` table; returns the tokenized corpus."""
    docs = read_input(spark, folder, "documents")
    for _, stage in STAGES:
        out = work_path(spark, "corpus")
        stage(spark, docs, folder).write.parquet(out)
        docs = spark.read.parquet(out)
    return docs
