"""Prepares training text from ``documents``: quality, language, near duplicates, mixing, tokens.

Each stage works on all that the one before kept and is written as Parquet;
an interrupted run loses its current stage at most.  All stages but the last
return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from batchflow.llm import bpe, language, mixing, neardup, quality
from batchflow.workspace import run_dir


def keep_good_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that pass the quality rules."""
    return quality.good_documents(docs).select(*docs.columns)


def keep_known_languages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents in a language that the labelled documents teach.

    What has no letters, or parses into phrases too short for any learned
    language, goes.  Languages are learned from the documents given.
    """
    samples = language.learn_languages(docs)
    judged = language.identify_languages(docs, samples)
    return judged.where((F.col("lang_pred") != language.UNKNOWN) & (
        F.col("phrase_bytes") >= language.MIN_PHRASE_BYTES)).select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Of documents that link through similar texts, the one with the smallest id.

    Rows with the same ``doc_id`` count as one document; those without one stay.
    """
    links = neardup.link_documents(docs)
    return docs.join(links.where("component_id < doc_id").select("doc_id").distinct(), "doc_id", "left_anti").select(*docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The mix of sources to their target weights: each document as often and as far as it is taken."""
    return mixing.mixed_texts(docs)


def encode_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Every document's token ids, with its id, its source and a digest of the text that the ids decode to."""
    coded = bpe.encode_texts(docs.select("doc_id", "source", "text"), bpe.tokenizer_path())
    return coded.withColumn("decoded_sha256", F.sha2(F.col("decoded").cast("binary"), 256)).drop("decoded")


STAGES = [
    ("quality rules", keep_good_documents),
    ("language ID", keep_known_languages),
    ("n-gram Jaccard join", drop_near_duplicates),
    ("mixing sources to target weights", mix_sources),
    ("BPE encoding and decoding", encode_documents),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Applies all stages to ``documents`` and returns the last one's result."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    base = run_dir(spark, "corpus_pipeline")
    for i, (_, stage) in enumerate(STAGES):
        path = f"{base}/{i}"
        stage(spark, docs, tables_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
