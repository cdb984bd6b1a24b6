"""A training corpus from raw documents: five stages, each a stored table that the next one reads.

Quality rules clean and reject documents, near duplicates leave one document of
each group, documents that repeat the benchmark go, the rest is sampled to target
shares of sources, languages and topics, and what is sampled is dealt into shards.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from strata.llm import decontamination, mixing, near_duplicates, quality, sharding
from strata.session import materialize, read_table


def clean(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Remove failing lines, and documents that fail the quality rules."""
    return quality.clean_documents(docs)


def deduplicate(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return near_duplicates.drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Remove documents that repeat items of ``<root>/benchmark.parquet``."""
    return decontamination.remove_contaminated(docs, read_table(spark, root, "benchmark"))


def mix(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Sample documents to the target shares of their source, language and topic."""
    return mixing.sample_mixture(docs)


def shard(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Add the shard of each document."""
    return sharding.with_shards(docs)


STAGES = [
    ("quality rules", clean),
    ("near duplicates", deduplicate),
    ("decontamination", decontaminate),
    ("mixing", mix),
    ("sharding", shard),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to ``<root>/documents.parquet``."""
    docs = read_table(spark, root, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, root), name.replace(" ", "-"))
    return docs
