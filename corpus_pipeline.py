"""Pipeline from raw documents to training shards: toxicity filter, deduplication, decontamination, mixing, sharding.

Every stage takes a session, the output of the previous stage, and the directory of input tables. All stages but
the last preserve the input schema. Null and empty texts pass the three filters; see the operators in
:mod:`millrace.llm` for how other edge cases are handled. An empty corpus produces an empty result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from millrace.llm.decontamination import drop_contaminated, find_leaks
from millrace.llm.frames import materialize
from millrace.llm.mixing import round_robin_weights, mix_sources
from millrace.llm.near_dedup import drop_near_duplicates
from millrace.llm.queries import SOURCE_WEIGHTS
from millrace.llm.sharding import assign_shards
from millrace.llm.toxicity import drop_toxic, train_toxicity_model
from millrace.sources.tables import read_table


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic by a model trained on the ``documents`` and ``labels`` tables.

    Texts are scored without truncation. A score of exactly 0.5 is toxic, and identical texts get the same result.
    """
    model = train_toxicity_model(
        read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "labels")
    )
    return drop_toxic(docs, model)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Cluster near-duplicates by five-word shingles and keep the document with the smallest id in each cluster.

    Texts are compared without truncation. The similarity threshold is 0.8, inclusive. Ties on the smallest id are
    broken deterministically, leaving one row.
    """
    return drop_near_duplicates(docs)


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a passage from the ``benchmark`` table.

    A passage can match anywhere in a text of any length. A match requires at least 13 of 17 words to be equal.
    """
    return drop_contaminated(
        docs, find_leaks(docs, read_table(spark, sf_dir, "benchmark")).passages
    )


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample documents (up to three times) so each source's share of words matches its weight.

    Documents are never truncated. Ties between documents of equal size are broken by a seeded hash, so the result
    does not depend on input order.
    """
    return mix_sources(docs, round_robin_weights(SOURCE_WEIGHTS)).documents()


def shard_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each row to a shard and co-locate the rows of each shard.

    Texts are never split: one that exceeds the shard limit gets its own shard. Duplicate rows share a shard if they
    fit in it.
    """
    return assign_shards(docs)


STAGES = [
    ("toxicity", remove_toxic),
    ("near_dedup", remove_near_duplicates),
    ("decontamination", remove_contaminated),
    ("mixing", mix),
    ("sharding", shard_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each stage's output as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name).table
    return docs
