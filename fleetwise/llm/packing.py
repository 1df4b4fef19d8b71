"""Packing documents into training sequences of a fixed length.

Vector best fit: a sequence has room for so many tokens, so many documents and
so much attention cost (the sum of squared piece lengths).  Pieces are placed
longest first, each into the open sequence with room in every respect that it
fills best: where the weighted norm of what stays free is least, or where the
weighted dot product of need and room is greatest.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetwise.llm.tokens import crc32, tokenizer_file, word_ids
from fleetwise.llm.workers import map_batches
from fleetwise.sources.store import checkpointed

# One task packs about so many tokens and pieces, which thousands of sequences
# share: at most its last few stay partly empty.
TOKENS_PER_TASK = 16_000_000
PIECES_PER_TASK = 100_000


@dataclass(frozen=True)
class Room:
    """What one sequence can hold; ``None`` sets the most that ``tokens`` allow."""

    tokens: int = 4096
    documents: int | None = None
    attention: int | None = None

    def vector(self) -> np.ndarray:
        return np.array([self.tokens, self.documents or self.tokens, self.attention or self.tokens**2], dtype=float)


def pack(
    lengths: np.ndarray, room: Room = Room(), weights=(1.0, 0.01, 0.01), select: str = "norm"
) -> tuple[np.ndarray, np.ndarray]:
    """Sequence number and offset of each piece; ``select`` is ``norm`` or ``dot``.

    A piece that fits no empty sequence (its attention cost alone is too high)
    still gets one of its own, so none is lost.
    """
    full, weight = room.vector(), np.array(weights)
    need = np.stack([lengths, np.ones(len(lengths)), lengths.astype(float) ** 2], axis=1) / full
    sequence, offset = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    free = np.zeros((1024, 3))
    used = np.zeros(1024, np.int64)
    number = np.zeros(1024, np.int64)
    n_open = made = 0
    least = need.min(axis=0) if len(need) else None
    for i in np.argsort(-lengths, kind="stable"):
        left = free[:n_open] - need[i]
        fits = np.flatnonzero((left > -1e-12).all(axis=1))
        if len(fits):
            if select == "norm":
                at = fits[np.argmin((left[fits] ** 2) @ weight)]
            else:
                at = fits[np.argmax(free[fits] @ (weight * need[i]))]
        else:
            if n_open == len(free):
                # Sequences without room for any piece leave the search.
                open_ = np.flatnonzero((free > least - 1e-12).all(axis=1))
                n_open = len(open_)
                size = max(1024, 2 * n_open)
                free, used, number = (np.resize(a[open_], (size, *a.shape[1:])) if n_open else np.zeros((size, *a.shape[1:]), a.dtype) for a in (free, used, number))
            at, n_open = n_open, n_open + 1
            free[at], used[at], number[at] = 1.0, 0, made
            made += 1
        sequence[i], offset[i] = number[at], used[at]
        free[at] -= need[i]
        used[at] += lengths[i]
    return sequence, offset


def document_pieces(
    docs: DataFrame, length: int = 4096, doc_id: str = "doc_id", text: str = "text", tokenizer: str | None = None
) -> DataFrame:
    """doc_id, piece, start, length and ids_crc32 of each piece of at most ``length`` tokens.

    A null text is an empty one, which is a piece of one token (the end id).
    """
    source = tokenizer_file(tokenizer)

    def cut(batches):
        ids_of, row = word_ids(source), 0
        for batch in batches:
            out = []
            for key, content in zip(batch.column("doc_id").to_pylist(), batch.column("text").cast(pa.binary()).to_pylist()):
                ids = memoryview(ids_of.document(content))
                for piece, at in enumerate(range(0, len(ids), 4 * length)):
                    part = ids[at : at + 4 * length]
                    out.append((key, piece, at // 4, len(part) // 4, crc32(part), row))
                    row += 1
            kinds = (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.int64())
            columns = [pa.array(c, t) for c, t in zip(zip(*out), kinds)] if out else [pa.array([], t) for t in kinds]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "piece", "start", "length", "ids_crc32", "row"])

    rows = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    return map_batches(rows, cut, "doc_id long, piece int, start long, length long, ids_crc32 long, row long")


def pack_documents(
    docs: DataFrame,
    room: Room = Room(),
    weights=(1.0, 0.01, 0.01),
    select: str = "norm",
    doc_id: str = "doc_id",
    text: str = "text",
    tokenizer: str | None = None,
) -> DataFrame:
    """The pieces of all documents with their sequence_id and offset in it.

    Only documents longer than a sequence are cut.  Pieces are dealt evenly over
    tasks (rows with one id too), and each task packs its own sequences.
    """
    pieces = checkpointed(document_pieces(docs, room.tokens, doc_id, text, tokenizer))
    tokens, count = pieces.agg(F.coalesce(F.sum("length"), F.lit(0)), F.count("*")).first()
    tasks = max(1, -(-tokens // TOKENS_PER_TASK), -(-count // PIECES_PER_TASK))

    def place(group: pa.Table) -> pa.Table:
        sequence, offset = pack(group["length"].to_numpy(), room, weights, select)
        first = group["task"][0].as_py() << 40
        placed = group.select(["doc_id", "piece", "start", "length", "ids_crc32"])
        return placed.append_column("sequence_id", pa.array(first + sequence)).append_column("offset", pa.array(offset))

    return (
        pieces.withColumn("task", F.pmod(F.xxhash64("doc_id", "piece", "row"), F.lit(tasks)))
        .groupBy("task")
        .applyInArrow(place, "doc_id long, piece int, start long, length long, ids_crc32 long, sequence_id long, offset long")
    )
