"""Fill-in-the-middle training texts, cut from seekable compressed documents.

A document is stored as independent zstandard frames with the units (a run of
ASCII letters, or any other character) and characters that lie before each.  A cut
then decompresses only the frame that holds it; all other frames go into the
reordered text as they are stored.  Texts are hashed frame by frame, so that no
task ever holds a whole one uncompressed beyond the row that it arrived in.
"""

from __future__ import annotations

from bisect import bisect_right
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetwise.llm.workers import map_batches

PREFIX, SUFFIX, MIDDLE = MARKERS = b"<P>", b"<S>", b"<M>"
FRAME_BYTES = 32_768
# Of 100 documents, so many stay as they are, and of 100 others so many put the suffix first.
PLAIN_PERCENT, SUFFIX_FIRST_PERCENT = 10, 20

STORED = pa.schema(
    [
        ("doc_id", pa.int64()),
        ("units", pa.int64()),
        ("chars", pa.int64()),
        ("has_marker", pa.bool_()),
        ("frames", pa.list_(pa.struct([("units_before", pa.int64()), ("chars_before", pa.int64()), ("data", pa.binary())]))),
    ]
)
CUT = pa.schema(
    [
        ("doc_id", pa.int64()),
        ("n", pa.int64()),
        ("form", pa.string()),
        ("prefix_chars", pa.int64()),
        ("middle_chars", pa.int64()),
        ("frames", pa.list_(pa.binary())),
    ]
)
STORED_COLUMNS = "doc_id long, units long, chars long, has_marker boolean, frames array<struct<units_before: long, chars_before: long, data: binary>>"
CUT_COLUMNS = "doc_id long, n long, form string, prefix_chars long, middle_chars long, frames array<binary>"

# Of each byte of UTF-8: 0 goes on with a character, 2 is an ASCII letter, 1 begins any other character.
KINDS = np.ones(256, np.uint8)
KINDS[0x80:0xC0] = 0
KINDS[[*b"ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz"]] = 2


def unit_starts(kinds: np.ndarray) -> np.ndarray:
    """Where units begin, given the KINDS of a text's bytes."""
    starts = kinds > 0
    starts[1:] &= (kinds[1:] != 2) | (kinds[:-1] != 2)
    return np.flatnonzero(starts)


def framed(text: bytes, compress, frame_bytes: int) -> tuple[int, int, list[dict]]:
    """Units, characters and frames of a text; frames end between characters."""
    kinds = KINDS[np.frombuffer(text, np.uint8)]
    starts, characters = unit_starts(kinds), np.flatnonzero(kinds)
    frames, at = [], 0
    while at < len(text):
        end = min(at + frame_bytes, len(text))
        while end < len(text) and not kinds[end]:
            end -= 1
        before = (int(np.searchsorted(x, at)) for x in (starts, characters))
        frames.append(dict(zip(("units_before", "chars_before", "data"), (*before, compress(text[at:end])))))
        at = end
    return len(starts), len(characters), frames


def store_documents(docs: DataFrame, path: str, doc_id: str = "doc_id", text: str = "text", frame_bytes: int = FRAME_BYTES) -> None:
    """Write every row's text as compressed frames; a null text is stored as an empty one."""

    def stored(batches):
        import zstandard

        compress = zstandard.ZstdCompressor(level=3).compress
        for batch in batches:
            rows = []
            for number, words in zip(batch.column("doc_id").to_pylist(), batch.column("text").cast(pa.binary()).to_pylist()):
                units, chars, frames = framed(words, compress, frame_bytes)
                rows.append({"doc_id": number, "units": units, "chars": chars, "has_marker": any(m in words for m in MARKERS), "frames": frames})
            yield pa.RecordBatch.from_pylist(rows, STORED)

    rows = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    map_batches(rows, stored, STORED_COLUMNS).write.option("compression", "none").parquet(path)


def read_documents(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(STORED_COLUMNS).parquet(path)


class Seekable:
    """A stored document that can be cut between any two units."""

    def __init__(self, row: dict, compress, decompress):
        self.row, self.frames, self.compress, self.decompress = row, row["frames"], compress, decompress
        self.before = [f["units_before"] for f in self.frames]

    def place(self, unit: int) -> tuple[int, int, int]:
        """Frame, byte in the frame and character in the text at which a unit begins, or at which the text ends."""
        if unit == self.row["units"]:
            return len(self.frames), 0, self.row["chars"]
        frame = bisect_right(self.before, unit) - 1
        kinds = KINDS[np.frombuffer(self.decompress(self.frames[frame]["data"]), np.uint8)]
        starts = unit_starts(kinds)
        upto = self.before[frame + 1] if frame + 1 < len(self.frames) else self.row["units"]
        # A run of letters that began in an earlier frame begins no unit here.
        byte = int(starts[unit - self.before[frame] + len(starts) - (upto - self.before[frame])])
        return frame, byte, self.frames[frame]["chars_before"] + int(np.count_nonzero(kinds[:byte]))

    def section(self, start: tuple, end: tuple) -> list[bytes]:
        """The frames between two places; only cut ones are compressed anew."""
        (first, head, _), (last, tail, _) = start, end
        if first == last:
            return [self.compress(self.decompress(self.frames[first]["data"])[head:tail])] if head < tail else []
        found = [f["data"] for f in self.frames[first:last]]
        if head:
            found[0] = self.compress(self.decompress(found[0])[head:])
        return found + ([self.compress(self.decompress(self.frames[last]["data"])[:tail])] if tail else [])


def cut_documents(stored: DataFrame, seed: int = 1) -> DataFrame:
    """Every stored document as a training text, in compressed ``frames`` that follow one another.

    ``form`` is ``psm`` (prefix, suffix, middle), ``spm`` (suffix, prefix, middle) or
    ``plain`` (the text itself, where it is empty, holds a marker or was drawn to stay).
    ``n`` counts units; ``prefix_chars`` and ``middle_chars`` are null if plain.  The cuts
    depend on seed and id alone, so rows that share an id draw the same numbers; a
    missing id counts as an empty one.
    """

    def cut(batches):
        import zstandard

        compress, decompress = zstandard.ZstdCompressor(level=3).compress, zstandard.ZstdDecompressor().decompress
        marks = [compress(m) for m in MARKERS]
        for batch in batches:
            rows = []
            for row in batch.to_pylist():
                number, n = row["doc_id"], row["units"]
                drawn = sha256(f"{seed}:{'' if number is None else number}".encode()).hexdigest()
                h1, h2, h3, h4 = (int(drawn[at : at + 8], 16) for at in range(0, 32, 8))
                out = {"doc_id": number, "n": n, "form": "plain", "prefix_chars": None, "middle_chars": None}
                if n == 0 or row["has_marker"] or h3 % 100 >= 100 - PLAIN_PERCENT:
                    rows.append(out | {"frames": [f["data"] for f in row["frames"]]})
                    continue
                text = Seekable(row, compress, decompress)
                first, last = (text.place(unit) for unit in sorted((h1 % (n + 1), h2 % (n + 1))))
                prefix, middle, suffix = (text.section(*x) for x in (((0, 0, 0), first), (first, last), (last, text.place(n))))
                out |= {"prefix_chars": first[2], "middle_chars": last[2] - first[2]}
                if h4 % 100 < SUFFIX_FIRST_PERCENT:
                    rows.append(out | {"form": "spm", "frames": [marks[1], *suffix, marks[0], *prefix, marks[2], *middle]})
                else:
                    rows.append(out | {"form": "psm", "frames": [marks[0], *prefix, marks[1], *suffix, marks[2], *middle]})
            yield pa.RecordBatch.from_pylist(rows, CUT)

    return map_batches(stored, cut, CUT_COLUMNS)


def original_frames(frames: list[bytes], form: str, decompress) -> list[bytes]:
    """The frames of a training text in the order of the document that it was cut from."""
    if form == "plain":
        return frames
    sections = {m: [] for m in MARKERS}
    for frame in frames:
        # Markers have frames of their own, and no cut document holds one.
        if (words := decompress(frame)) in sections:
            section = sections[words]
        else:
            section.append(frame)
    return [*sections[PREFIX], *sections[MIDDLE], *sections[SUFFIX]]


def with_digests(cut: DataFrame) -> DataFrame:
    """``output_sha256`` of each training text and ``restored_sha256`` of the document rebuilt from it, in place of the frames."""
    kept = [c for c in cut.columns if c != "frames"]

    def hashed(batches):
        import zstandard

        decompress = zstandard.ZstdDecompressor().decompress

        def digest(frames: list[bytes]) -> str:
            whole = sha256()
            for frame in frames:
                whole.update(decompress(frame))
            return whole.hexdigest()

        for batch in batches:
            frames, forms = batch.column("frames").to_pylist(), batch.column("form").to_pylist()
            digests = [digest(f) for f in frames], [digest(original_frames(f, form, decompress)) for f, form in zip(frames, forms)]
            yield pa.RecordBatch.from_arrays([*map(batch.column, kept), *map(pa.array, digests)], [*kept, "output_sha256", "restored_sha256"])

    columns = ", ".join(f"{c} {kind}" for c, kind in cut.dtypes if c != "frames")
    return map_batches(cut, hashed, f"{columns}, output_sha256 string, restored_sha256 string")


def with_texts(cut: DataFrame) -> DataFrame:
    """The training texts themselves as ``text``, in place of the frames."""
    kept = [c for c in cut.columns if c != "frames"]

    def read(batches):
        import zstandard

        decompress = zstandard.ZstdDecompressor().decompress
        for batch in batches:
            texts = pa.array([b"".join(map(decompress, frames)) for frames in batch.column("frames").to_pylist()], pa.binary())
            yield pa.RecordBatch.from_arrays([*map(batch.column, kept), texts.cast(pa.string())], [*kept, "text"])

    return map_batches(cut, read, ", ".join([*(f"{c} {kind}" for c, kind in cut.dtypes if c != "frames"), "text string"]))
