"""Prepare a document corpus for training: filter, de-duplicate, decontaminate, redact and encode.

Each stage takes what the one before it kept.  Its result is written as
Parquet and read again, so a lost executor or a stopped run repeats one stage.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from roadwatch.llm.byte_bpe import RANKS_FILE, encode_texts
from roadwatch.llm.common import read_documents
from roadwatch.llm.decontaminate import drop_contaminated
from roadwatch.llm.quality import drop_low_quality
from roadwatch.llm.secret_scan import redact_secrets
from roadwatch.llm.simhash import drop_near_duplicates
from roadwatch.session import stored
from roadwatch.sources.tables import read_table


def quality_rules(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Rejected documents go."""
    return drop_low_quality(docs)


def simhash_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The document with the smallest id stays of each group."""
    return drop_near_duplicates(docs)


def benchmark_decontamination(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that hold a benchmark passage go."""
    return drop_contaminated(docs, read_table(spark, folder, "benchmark"))


def secret_scans(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Credentials are replaced by marks; ``n_chars`` keeps the original length."""
    return redact_secrets(docs)


def byte_bpe_encoding(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of every document, with the byte offsets needed to decode them."""
    return encode_texts(docs, os.path.join(os.environ["TOKENIZER_DIR"], RANKS_FILE)).withColumnRenamed("id", "doc_id")


STAGES = [
    ("quality rules", quality_rules),
    ("SimHash near-duplicates", simhash_near_duplicates),
    ("benchmark decontamination", benchmark_decontamination),
    ("secret scans", secret_scans),
    ("byte-level BPE", byte_bpe_encoding),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents of a folder."""
    docs = read_documents(spark, folder)
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.lower().replace(" ", "-"))
    return docs
