"""Prepare a text corpus for training: from raw documents to packed sequences.

Each stage works on what the one before it kept, which is stored in between.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from ampgrid.llm.common import stored
from ampgrid.llm.language_id import identified_documents
from ampgrid.llm.ngram_join import keep_first_of_group
from ampgrid.llm.packing import packed_documents
from ampgrid.llm.secret_scan import mask_secrets
from ampgrid.llm.source_mixing import mixed_documents


def identify(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents whose language can be told."""
    return identified_documents(docs)


def deduplicate(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """One document of each group of near copies."""
    return keep_first_of_group(docs)


def mask(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """All documents, with their secrets masked."""
    return mask_secrets(docs)


def mix(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents as often as the mix of sources takes them."""
    return mixed_documents(docs)


def pack(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Token pieces with their places in training sequences."""
    return packed_documents(docs, f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.tiktoken")


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("identify languages", identify),
    ("drop near copies", deduplicate),
    ("mask secrets", mask),
    ("mix sources", mix),
    ("pack sequences", pack),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """Take ``documents`` through all stages."""
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables), name.replace(" ", "-"))
    return docs
