"""Turn raw documents into packed training sequences.

Each stage takes the documents that the one before it left, as a table written in between, so
a lost executor or a restart costs one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerhouse.llm.common import read_documents, saved
from ledgerhouse.llm.mixing import mix_documents
from ledgerhouse.llm.outliers import keep_good
from ledgerhouse.llm.packing import pack
from ledgerhouse.llm.passages import cut_repeats
from ledgerhouse.llm.simhash import drop_near_duplicates
from ledgerhouse.llm.tokens import tokenizer_file


def quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Reject documents that break the quality rules."""
    return keep_good(docs)


def near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return drop_near_duplicates(docs)


def repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut long paragraphs that an earlier document already has."""
    return cut_repeats(docs)


def mixture(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat or drop documents until each source has its target size."""
    return mix_documents(docs)


def packing(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pack the mix into sequences with a steady share of each source."""
    return pack(docs, tokenizer_file("byte_bpe_50k.json"))


STAGES = [
    ("quality rules", quality),
    ("near duplicates", near_duplicates),
    ("repeated passages", repeated_passages),
    ("mixture", mixture),
    ("packing", packing),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of ``folder``; returns the packed pieces."""
    docs = read_documents(spark, folder)
    for _, stage in STAGES[:-1]:
        docs = saved(stage(spark, docs, folder), "corpus")
    return STAGES[-1][1](spark, docs, folder)
