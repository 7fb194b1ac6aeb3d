"""Predefined corpus jobs. Most take a SparkSession and a directory of Parquet tables, and read the tables in full.

The tables are ``documents (doc_id, text, lang, source)``, ``pages (page_id, url, html)``,
``labels (doc_id, toxic)`` and ``benchmark (item_id, text)``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, octet_length, sha2, zeroifnull

from millrace.llm.conversation_trie import build_conversation_trie
from millrace.llm.decontamination import find_leaks, mark_leaks
from millrace.llm.exact_dedup import mark_exact_duplicates
from millrace.llm.fill_in_middle import fill_in_middle, restore_text
from millrace.llm.html_extraction import extract_main_text
from millrace.llm.jaccard_join import join_similar_texts
from millrace.llm.language_id import identify_language, train_language_model
from millrace.llm.licenses import scan_licenses
from millrace.llm.minhash import MinHash
from millrace.llm.mixing import round_robin_weights, mix_sources
from millrace.llm.near_dedup import mark_near_duplicates
from millrace.llm.sharding import SHARD_COLUMNS, assign_shards, write_shards
from millrace.llm.toxicity import score_toxicity, train_toxicity_model
from millrace.llm.url_filter import ALLOW, BLOCK, UrlFilterRule, filter_urls
from millrace.session import new_work_dir
from millrace.sources.tables import read_table

URL_RULES = (
    UrlFilterRule(ALLOW, "com", "/"),
    UrlFilterRule(BLOCK, "example.com", "/en/"),
    UrlFilterRule(ALLOW, "www.example.com", "/en/"),
    UrlFilterRule(BLOCK, "net", "/es/"),
    UrlFilterRule(BLOCK, "net", "/fr/"),
)
SOURCE_WEIGHTS = (1, 2, 3)


def url_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the allow/block verdict and the matching rule for each page's URL."""
    verdicts = filter_urls(read_table(spark, sf_dir, "pages"), URL_RULES)
    return verdicts.select("page_id", "host", "path", "rule", "verdict")


def source_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report the word count sampled from each document for a corpus-sized mix capped at three epochs."""
    mix = mix_sources(
        read_table(spark, sf_dir, "documents"), round_robin_weights(SOURCE_WEIGHTS)
    )
    report = mix.report().withColumnRenamed("id", "doc_id")
    return report.select(
        "doc_id", "size", "source_size", "target", "taken", "source", "copies"
    )


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict each document's language. A third of the documents are held out for evaluation."""
    docs = read_table(spark, sf_dir, "documents").withColumn(
        "held_out", _in_fold(1, of=3)
    )
    model = train_language_model(docs.filter(~col("held_out")))
    return identify_language(docs, model).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def page_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Extract the article text of each page."""
    return extract_main_text(read_table(spark, sf_dir, "pages")).select(
        "page_id", "url", "text", "n_chars"
    )


def document_licenses(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Detect the licenses declared in each document."""
    scanned = scan_licenses(read_table(spark, sf_dir, "documents"))
    return scanned.select(
        "doc_id", "license", "license_kind", "licenses", "license_sentences"
    )


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score each document's toxicity. The labels of a fifth of the documents are held out for evaluation."""
    docs = read_table(spark, sf_dir, "documents")
    held_out = _in_fold(0, of=5)
    model = train_toxicity_model(
        docs, read_table(spark, sf_dir, "labels").filter(~held_out)
    )
    return score_toxicity(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", "predicted"
    )


def benchmark_leaks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Flag documents that contain a benchmark passage, and list the matching item classes and their members."""
    docs = read_table(spark, sf_dir, "documents")
    marked = mark_leaks(docs, find_leaks(docs, read_table(spark, sf_dir, "benchmark")))
    return marked.select(
        "doc_id", "contaminated", "item_ids", "longest_overlap", "class_ids", "members"
    )


def exact_copies(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Map each document to the canonical document among its exact duplicates, ignoring whitespace."""
    return mark_exact_duplicates(read_table(spark, sf_dir, "documents"))


def document_shards(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the corpus as shards to the shared work directory and return each document's shard assignment."""
    written = write_shards(
        assign_shards(read_table(spark, sf_dir, "documents")),
        new_work_dir(spark, "shards"),
    )
    text_bytes = zeroifnull(octet_length("text")).cast("long")
    return written.select("doc_id", *SHARD_COLUMNS, text_bytes.alias("text_bytes"))


def near_copies(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster, using four-word shingles and a similarity threshold of 0.8."""
    return mark_near_duplicates(
        read_table(spark, sf_dir, "documents"), MinHash(shingle_words=4)
    )


def similar_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's component from an exact Jaccard join on five-word shingles with a threshold of 0.8."""
    return join_similar_texts(read_table(spark, sf_dir, "documents")).members.drop(
        "class_id"
    )


def infilling_examples(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's fill-in-the-middle split, with digests of the output and the restored text."""
    examples = fill_in_middle(read_table(spark, sf_dir, "documents"))
    return examples.select(
        *("doc_id", "n", "form", "prefix_chars", "middle_chars"),
        sha2("output", 256).alias("output_sha256"),
        sha2(restore_text(col("output"), col("form")), 256).alias("restored_sha256"),
    )


def shared_prefix_report(conversations: DataFrame) -> DataFrame:
    """Report prefix sharing and token savings for each node in the trie of ``conversations (conv_id, turns)``."""
    metric_cols = ("n_convs", "n_children", "n_leaves", "saved_tokens")
    nodes = build_conversation_trie(conversations).with_ends_digest()
    return nodes.select(
        "conv_id", "depth", "parent_conv_id", *metric_cols, "ends_sha256"
    )


def _in_fold(fold: int, *, of: int) -> Column:
    return (crc32(col("doc_id").cast("string")) % of).eqNullSafe(fold)
