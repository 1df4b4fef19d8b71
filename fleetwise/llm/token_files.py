"""Token ids of documents as Parquet files that allow selective reads.

One row per document: its id, its token ids as a list, and their number.  Rows
stand in ascending document order within and across files.  Small row groups
and pages with page indexes let a reader fetch a range of documents, or only the
metadata, without touching the other token pages.
"""

from __future__ import annotations

import zlib

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetwise.llm.tokens import tokenizer_file, word_ids
from fleetwise.llm.workers import map_batches

# Parquet writer settings per encoding of the ids: a dictionary of the ids a
# column chunk holds, or bit-packed differences.
ENCODINGS = {
    "dictionary": {"parquet.enable.dictionary": "true"},
    "delta": {"parquet.enable.dictionary": "false", "parquet.writer.version": "v2"},
}


def write_token_files(
    docs: DataFrame,
    path: str,
    doc_id: str = "doc_id",
    text: str = "text",
    tokenizer: str | None = None,
    encoding: str = "dictionary",
    row_group_bytes: int = 16 << 20,
    page_bytes: int = 256 << 10,
    page_rows: int = 1_000,
) -> None:
    """Tokenize whole texts and write them to the new folder ``path``.

    A null text is an empty one; every document ends with the end id, so an empty
    text has one token.  Documents without an id come first, and rows that share
    an id stand side by side.  ``encoding`` is ``dictionary`` or ``delta``.
    """
    source = tokenizer_file(tokenizer)

    def encode(batches):
        ids_of, part, start = word_ids(source), TaskContext.get().partitionId(), 0
        for batch in batches:
            docs_ids = [ids_of.document(t) for t in batch.column("text").cast(pa.binary()).to_pylist()]
            counts = [len(ids) // 4 for ids in docs_ids]
            ends = [0]
            for n in counts:
                ends.append(ends[-1] + n)
            flat = pa.Array.from_buffers(pa.int32(), ends[-1], [None, pa.py_buffer(b"".join(docs_ids))])
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id"),
                    pa.array([part] * len(counts), pa.int32()),
                    pa.array([start + e for e in ends[:-1]], pa.int64()),
                    pa.array(counts, pa.int64()),
                    pa.ListArray.from_arrays(pa.array(ends, pa.int32()), flat),
                ],
                ["doc_id", "part", "start_in_part", "n_tokens", "tokens"],
            )
            start += ends[-1]

    rows = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    # The text's hash parts rows that share an id, so no id fills one task.
    order = ["doc_id", F.xxhash64("text")]
    ordered = rows.repartitionByRange(*order).sortWithinPartitions(*order)
    encoded = map_batches(ordered, encode, "doc_id long, part int, start_in_part long, n_tokens long, tokens array<int>")
    encoded.write.options(
        **ENCODINGS[encoding],
        **{
            "compression": "zstd",
            "parquet.block.size": str(row_group_bytes),
            "parquet.page.size": str(page_bytes),
            "parquet.page.row.count.limit": str(page_rows),
        },
    ).parquet(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """doc_id, start (tokens of all documents before it), n_tokens and tokens.

    Spark reads only the columns and document ranges that the caller keeps.
    """
    rows = spark.read.parquet(path)
    # One row per written file, so this side stays small however long the texts are.
    totals = rows.groupBy("part").agg(F.sum("n_tokens").alias("total"))
    before = F.sum("total").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    starts = totals.select("part", F.coalesce(before, F.lit(0)).alias("part_start"))
    return rows.join(F.broadcast(starts), "part").select(
        "doc_id", (F.col("part_start") + F.col("start_in_part")).alias("start"), "n_tokens", "tokens"
    )


def with_token_crc32(rows: DataFrame) -> DataFrame:
    """Replace ``tokens`` by ``ids_crc32``, the crc32 of the ids as little-endian 32-bit integers."""

    def checksums(batches):
        for batch in batches:
            lists = batch.column("tokens")
            ids = memoryview(lists.values.to_numpy(zero_copy_only=False)).cast("B")
            ends = lists.offsets.to_pylist()
            sums = [zlib.crc32(ids[4 * a : 4 * b]) for a, b in zip(ends, ends[1:])]
            kept = [batch.column(c) for c in ("doc_id", "start", "n_tokens")]
            yield pa.RecordBatch.from_arrays([*kept, pa.array(sums, pa.int64())], ["doc_id", "start", "n_tokens", "ids_crc32"])

    rows = rows.select("doc_id", "start", "n_tokens", "tokens")
    return map_batches(rows, checksums, "doc_id long, start long, n_tokens long, ids_crc32 long")
