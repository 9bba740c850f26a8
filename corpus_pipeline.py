"""From raw documents to packed training sequences, one written table per stage."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from veld.llm import decontamination, exact_duplicates, language, near_duplicates, packing
from veld.llm.staging import new_folder, stage
from veld.sources.tables import read_table


def known_language(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents in one of the labelled languages; texts like none of them go."""
    model = language.learn(docs.where(~language.held_out(F.col("doc_id"))))
    return language.identify(docs, model).where("NOT rejected").select(*docs.columns)


def distinct_texts(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """One document of each text, white space aside."""
    index = exact_duplicates.DigestIndex(spark, new_folder(spark, "digest-index"))
    return exact_duplicates.keep_first(docs, index).select(*docs.columns)


def no_near_copies(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return near_duplicates.keep_one_of_each(docs).select(*docs.columns)


def no_benchmark_items(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents without passages of the benchmark."""
    return decontamination.clean_documents(docs, read_table(spark, tables, "benchmark"))


def packed_sequences(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """The place of every document's tokens in sequences of 1024; ``TOKENIZER_DIR`` names the vocabulary folder."""
    return packing.pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))


STAGES = [
    ("language", known_language),
    ("exact duplicates", distinct_texts),
    ("near duplicates", no_near_copies),
    ("benchmark decontamination", no_benchmark_items),
    ("packing", packed_sequences),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """Apply all stages to the documents under ``tables``; returns the packed pieces."""
    docs = read_table(spark, tables, "documents")
    for name, function in STAGES:
        docs = stage(function(spark, docs, tables), name.replace(" ", "-"))
    return docs
