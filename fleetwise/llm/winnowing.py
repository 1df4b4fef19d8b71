"""Document fingerprints by winnowing, in built-in Spark functions only.

Every run of GRAM_WORDS words has a hash, and of every WINDOW_GRAMS hashes in a row
the least is kept, the rightmost of equal ones, with its position.  Two texts that
share GRAM_WORDS + WINDOW_GRAMS - 1 words in a row therefore share a kept hash, and
the positions say where.  A text of fewer words has a fingerprint of one hash.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

GRAM_WORDS = 5
WINDOW_GRAMS = 8
# A mark is a hash of 32 bits, then 31 bits that fall as the position rises.  Of equal
# hashes the least mark is thus the rightmost.
PLACES = 2**31


def with_fingerprint(rows: DataFrame, text: str, name: str, gram: int = GRAM_WORDS, window: int = WINDOW_GRAMS) -> DataFrame:
    """``rows`` with the fingerprint of column ``text`` as ``name``: the marks of the grams kept, in order of position.

    Words are parted by white space and lower-cased.  A null text or one without a
    word has an empty fingerprint.  Texts with equal words have equal fingerprints.
    """
    words, marks = f"{name}_words", f"{name}_marks"
    # Each step is a column of its own, so that Spark computes it once.
    split = F.array_remove(F.split(F.lower(F.coalesce(text, F.lit(""))), r"[\x20\x09-\x0D]+"), "")
    rows = rows.withColumn(words, F.transform(split, lambda word: F.xxhash64(word)))
    starts = F.when(F.size(words) > 0, F.sequence(F.lit(0), F.greatest(F.size(words) - gram, F.lit(0)))).otherwise(F.array().cast("array<int>"))
    hashed = lambda at: F.shiftrightunsigned(F.xxhash64(*[F.get(words, at + n) for n in range(gram)]), 32)
    rows = rows.withColumn(marks, F.transform(starts, lambda at: hashed(at) * PLACES + (PLACES - 1 - at)))
    # The last window ends with the last gram; fewer grams than a window are one.
    windows = F.slice(marks, F.lit(1), F.greatest(F.size(marks) - window + 1, F.least(F.size(marks), F.lit(1))))
    least = F.transform(windows, lambda first, at: F.least(first, *[F.get(marks, at + n) for n in range(window)]))
    return rows.withColumn(name, F.array_distinct(least)).drop(words, marks)


def positions(fingerprint: Column) -> Column:
    """The first word, from 0, of each gram kept."""
    return F.transform(fingerprint, lambda mark: (PLACES - 1 - mark % PLACES).cast("int"))


def hashes(fingerprint: Column) -> Column:
    """The 32-bit hash of each gram kept, as signed integers."""
    return F.transform(fingerprint, lambda mark: (F.shiftright(mark, 31) - PLACES).cast("int"))


def likeness(hashes: Column, others: Column) -> Column:
    """The share of two fingerprints' distinct hashes that both have, from 0 to 1; two empty ones are alike."""
    total = F.size(F.array_distinct(hashes)) + F.size(F.array_distinct(others))
    return F.when(total == 0, F.lit(1.0)).otherwise(2 * F.size(F.array_intersect(hashes, others)) / total)


def as_text(fingerprint: Column) -> Column:
    """A fingerprint as ``position:hash`` parts with hexadecimal hashes, joined by commas."""
    part = lambda mark: F.concat_ws(":", PLACES - 1 - mark % PLACES, F.lower(F.hex(F.shiftright(mark, 31))))
    return F.array_join(F.transform(fingerprint, part), ",")
