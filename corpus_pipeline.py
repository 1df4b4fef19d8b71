"""From raw documents to training sequences, stage by stage.

Each stage takes (spark, docs, source_dir) and returns a DataFrame; the next one
reads what it wrote.  All but the last return documents with their columns.
``run(spark, source_dir)`` applies the stages to the ``documents`` table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetwise.llm import decontamination, line_quality, packing, personal_data, simhash
from fleetwise.llm.queries import table
from fleetwise.sources.store import work_location


def sized(docs: DataFrame) -> DataFrame:
    """``n_chars`` as the changed text has it."""
    return docs.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else docs


def drop_poor_documents(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Failed lines are removed, and documents that they were most of go; short texts stay, as packing joins them."""
    return sized(line_quality.clean_documents(docs, line_quality.LineRules(min_words=1)))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """One document of each near-duplicate group stays."""
    return simhash.first_of_each_group(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Documents that hold a benchmark item go."""
    return decontamination.without_leaks(docs, table(spark, source_dir, "benchmark"))


def mask_personal_data(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Personal data is replaced by its kind."""
    return sized(personal_data.mask_documents(docs))


def pack_sequences(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Every document's place in the training sequences."""
    return packing.pack_documents(docs)


STAGES = [
    ("quality rules", drop_poor_documents),
    ("near-duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("personal data", mask_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """The last stage's result; every stage's is written to the shared work folder."""
    docs, folder = table(spark, source_dir, "documents"), work_location(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, source_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
