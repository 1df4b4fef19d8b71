"""Streaming readers of the raw feeds.

Feeds are read with their declared schema as file streams, in file
(arrival) order.  A table stored as a single file is streamed from its
folder with a file-name filter, so other files in that folder are ignored.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from fleetwise.sources.schemas import SCHEMAS
from fleetwise.sources.tables import table_path


def _is_local_file(path: str) -> bool:
    local = path[len("file:"):] if path.startswith("file:") else path
    return "://" not in local and os.path.isfile(local)


def read_feed(spark: SparkSession, location: str, name: str, files_per_batch: int = 100) -> DataFrame:
    """Stream table ``name`` under ``location`` with its declared schema."""
    path = table_path(location, name)
    reader = spark.readStream.schema(SCHEMAS[name]).option("maxFilesPerTrigger", files_per_batch)
    if _is_local_file(path):
        folder, file_name = os.path.split(path)
        return reader.option("pathGlobFilter", file_name).parquet(folder)
    return reader.parquet(path)


def read_feed_folder(spark: SparkSession, folder: str, name: str, files_per_batch: int = 100) -> DataFrame:
    """Stream every file of a landing folder holding rows of table ``name``."""
    return spark.readStream.schema(SCHEMAS[name]).option("maxFilesPerTrigger", files_per_batch).parquet(folder)
