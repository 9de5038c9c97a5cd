"""The corpus operators applied to the tables of a data folder, with the
parameters of a production run."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fleetwatch.llm import (decontamination, jaccard_join, lexical_search, license_scan, packing, passage_dedup,
                            quality_classifier, quality_rules, secret_scan, substring_dedup, token_counts, url_filter, whitening)
from fleetwatch.llm.common import read_table

#: Hosts and folders whose pages are taken or left out, whatever else is known of them.
ADDRESS_RULES = [
    ("net", "/", "block"),
    ("example.net", "/en/", "allow"),
    ("example.com", "/de/", "block"),
    ("org", "/fr/", "allow"),
]


def secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets in every document, by kind and position."""
    found = secret_scan.secret_spans(read_table(spark, data_dir, "documents"))
    return found.select("doc_id", "n_assign", "n_access", "n_hex", "base_sha256", "spans", "n_random")


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token count of every document and whether it exceeds the context."""
    return token_counts.token_counts(read_table(spark, data_dir, "documents"))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each piece of each document lies in the training sequences."""
    return packing.pack(read_table(spark, data_dir, "documents"))


def rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents pass the quality rules."""
    return quality_rules.quality_verdicts(read_table(spark, data_dir, "documents"),
                                          read_table(spark, data_dir, "labels"))


def licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence notices in every document."""
    return license_scan.license_labels(read_table(spark, data_dir, "documents"))


def similar_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Class and number of links of every document under 80 % shared shingles."""
    return jaccard_join.similar_documents(read_table(spark, data_dir, "documents"))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark items found inside documents."""
    return decontamination.contaminated(read_table(spark, data_dir, "documents"),
                                        read_table(spark, data_dir, "benchmark"))


def passages_once(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without passages that stand elsewhere too."""
    return passage_dedup.without_repeats(read_table(spark, data_dir, "documents"))


def substrings_once(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without byte strings that stand earlier."""
    return substring_dedup.without_earlier(read_table(spark, data_dir, "documents"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Probability that each document is good, learned from its labels."""
    return quality_classifier.quality_scores(read_table(spark, data_dir, "documents"),
                                             read_table(spark, data_dir, "labels"))


def address_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each page may be used, by its address."""
    pages = read_table(spark, data_dir, "pages")
    rules = spark.createDataFrame(ADDRESS_RULES, "host string, path string, verdict string")
    return url_filter.judge(pages, rules, url_filter.unwanted_hosts(pages))


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Coordinates of every embedding along the four directions of largest variance."""
    return whitening.whiten(read_table(spark, data_dir, "embeddings"))


def found_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten documents that fit each benchmark item best."""
    return lexical_search.search(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
