"""From raw documents to token ids: five stages, each working on what the one before it kept."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from logmart.llm.decontaminate import remove_contaminated
from logmart.llm.language import keep_identified
from logmart.llm.minhash import drop_near_duplicates
from logmart.llm.mixing import mix_sources
from logmart.llm.tables import stored
from logmart.llm.token_codes import read_documents, write_tokens
from logmart.session import work_folder


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in no known language."""
    return keep_identified(docs)


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return drop_near_duplicates(docs)


def drop_test_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that quote a benchmark item."""
    return remove_contaminated(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def balance_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Read small sources up to twice, so that no source outweighs the others as much; every document stays."""
    return mix_sources(docs).select(docs.columns)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Write token ids and list the documents as read back from them."""
    folder = f"{work_folder(spark, 'llm')}/tokens"
    write_tokens(docs, f"{os.environ['TOKENIZER_DIR']}/word_bpe_49k.json", 2, folder)
    return read_documents(spark, folder)


STAGES = [
    ("language", identify_language),
    ("near_duplicates", drop_copies),
    ("decontamination", drop_test_passages),
    ("mixing", balance_sources),
    ("tokens", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table; each result is written and read again before the next stage."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name)
    return docs
