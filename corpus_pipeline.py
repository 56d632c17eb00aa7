"""From raw documents to packed training sequences.

Each stage takes what the one before it kept.  ``run`` stores every stage as
Parquet in the session's shared checkpoint folder, so a lost executor or a
failed stage costs only that stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rewardscope.llm import decontaminate, packing, quality_rules, secret_scan, simhash
from rewardscope.llm.bpe import tokenizer_path
from rewardscope.sources.sinks import store_once
from rewardscope.sources.tables import table_path


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality rules reject."""
    return quality_rules.keep_good(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest doc_id of every group of near-duplicates."""
    return simhash.drop_near_duplicates(docs)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a passage of the benchmark."""
    return decontaminate.remove_contaminated(docs, spark.read.parquet(table_path(sf_dir, "benchmark")))


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace leaked credentials in the texts."""
    return secret_scan.mask_secrets(docs, secret_scan.scan(docs))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the remaining texts into 1024-token sequences."""
    return packing.pack(docs, tokenizer_path())


STAGES = [
    ("quality rules", keep_good_documents),
    ("near-duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_passages),
    ("secret scans", mask_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of a data folder."""
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    for _, stage in STAGES:
        docs = store_once(stage(spark, docs, sf_dir))
    return docs
