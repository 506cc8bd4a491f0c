"""Prepare a text corpus for training: filter, deduplicate, decontaminate, redact and mix.

``run(spark, data_dir)`` applies ``STAGES`` in order to the ``documents`` table. Each
stage takes ``(spark, docs, data_dir)`` and works on what the one before it kept, which
is written as Parquet and read again, so a lost executor costs no earlier stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from graphlens.llm import credentials, decontamination, mixing, quality, simhash
from graphlens.session import materialize, new_output_dir
from graphlens.sources.tables import read_table


def keep_good_texts(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop the documents that the quality classifier rejects."""
    labels = read_table(spark, data_dir, "labels").where(~quality.held_out())
    return quality.keep_good(docs, quality.train(docs, labels))


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return simhash.drop_near_duplicates(docs)


def drop_benchmark_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop the documents that repeat benchmark passages."""
    return decontamination.drop_contaminated(docs, read_table(spark, data_dir, "benchmark"))


def redact_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace the values of secrets in the texts, and count the characters anew."""
    return credentials.redact(docs, length="n_chars")


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Take each document as often as its source's target weight asks for."""
    return mixing.mix(docs)


STAGES = [
    ("quality classifier", keep_good_texts),
    ("near-duplicates", keep_one_of_each_group),
    ("benchmark decontamination", drop_benchmark_copies),
    ("secret scan", redact_secrets),
    ("source mix", mix_sources),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """The prepared corpus."""
    docs = read_table(spark, data_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, data_dir), new_output_dir(spark, "corpus_pipeline"))
    return docs
