"""Corpus preparation over the tables of a source folder.

Each function takes the session and the folder that holds ``documents``, ``pages``
and ``benchmark``, works on the whole table and returns one row per document, page
or match.  Files that a step writes go to the session's shared work folder.
"""

from __future__ import annotations

from importlib.resources import files

from pyspark.sql import DataFrame, SparkSession

from fleetwise.llm import (
    decontamination,
    fill_in_middle,
    html_text,
    line_quality,
    packing,
    personal_data,
    ranked_search,
    simhash,
    token_files,
    url_rules,
    web_archive,
)
from fleetwise.sources.store import work_location

# Verdict, then host and path; a rule holds for its host's subdomains too.
SITE_RULES = [
    ("allow", "org/"),
    ("block", "example.org/es/"),
    ("block", "example.org/en/1"),
    ("allow", "com/fr/"),
    ("block", "com/de/"),
]


def table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{source_dir}/{name}.parquet")


def reference_sql(name: str) -> str:
    """SQL over the raw tables that states what a query returns."""
    return files(__package__).joinpath(f"{name}.sql").read_text()


def document_tokens(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write all documents' token ids and describe them from the files read back."""
    path = work_location(spark, "token_files")
    token_files.write_token_files(table(spark, source_dir, "documents"), path)
    return token_files.with_token_crc32(token_files.read_token_files(spark, path))


def page_texts(spark: SparkSession, source_dir: str) -> DataFrame:
    """The main text of every web page."""
    return html_text.extract_text(table(spark, source_dir, "pages"))


def benchmark_leaks(spark: SparkSession, source_dir: str) -> DataFrame:
    """Documents that hold a benchmark item, with the item."""
    return decontamination.find_leaks(table(spark, source_dir, "documents"), table(spark, source_dir, "benchmark"))


def judged_urls(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every page's URL judged by SITE_RULES."""
    return url_rules.judge_urls(table(spark, source_dir, "pages"), url_rules.rule_table(spark, SITE_RULES))


def archived_pages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Archive all pages and describe their records from the archives read back."""
    archives = web_archive.write_archives(table(spark, source_dir, "pages"), work_location(spark, "web_archive"))
    return web_archive.archived_records(archives)


def packed_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """All documents packed into sequences of 4096 tokens."""
    return packing.pack_documents(table(spark, source_dir, "documents"))


def near_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document's fingerprint and near-duplicate group."""
    return simhash.near_duplicates(table(spark, source_dir, "documents"))


def document_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document's quality measures and verdict."""
    return line_quality.line_quality(table(spark, source_dir, "documents"))


def personal_data_spans(spark: SparkSession, source_dir: str) -> DataFrame:
    """Where every document holds personal data."""
    return personal_data.personal_data(table(spark, source_dir, "documents"))


def middle_filling_texts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Store all documents in frames, cut them for fill-in-the-middle training and rebuild them from the result."""
    path = work_location(spark, "framed_documents")
    fill_in_middle.store_documents(table(spark, source_dir, "documents"), path)
    return fill_in_middle.with_digests(fill_in_middle.cut_documents(fill_in_middle.read_documents(spark, path)))


def benchmark_search(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ten documents that match each benchmark item best."""
    return ranked_search.best_documents(table(spark, source_dir, "documents"), table(spark, source_dir, "benchmark"))
