"""Documents that hold benchmark items, by MinHash containment search.

A benchmark item is short and a document may be long, so similarity of the two
says little; what counts is the share of the item's word shingles that the
document contains.  Items are partitioned by size.  Of each item, a bottom-k
MinHash sketch is kept: its k shingles with the least hashes, where k grows with
the partition's size just so that a document with enough of the item must have
one of them.  Documents that meet a sketch are candidates; counting exact shared
shingles decides.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetwise.llm.rows import ROW, same_rows, sized
from fleetwise.sources.store import checkpointed

def shingles(text: Column, words: int, of: Callable[[Column], Column] = lambda run: F.concat_ws(" ", run), whole: bool = False) -> Column:
    """``of`` each run of ``words`` words, lower-cased and without punctuation, as an array.

    A text with fewer words has none, or with ``whole`` is one run.  One without any word has none.
    """
    split = F.array_remove(F.split(F.regexp_replace(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}\p{N}]++", " "), " "), "")

    def runs(found: Column) -> Column:
        least = 1 if whole else words
        starts = F.sequence(F.lit(1), F.greatest(F.lit(1), F.size(found) - words + 1))
        return F.filter(F.transform(starts, lambda i: F.when(F.size(found) >= least, of(F.slice(found, i, F.lit(words))))), F.isnotnull)

    # Binding the words to a variable splits the text once, not once per run.
    return F.transform(F.array(split), runs)[0]


def leaking_rows(
    docs: DataFrame, items: DataFrame, words: int = 5, containment: float = 0.8, doc_id: str = "doc_id", text: str = "text", item_id: str = "item_id", item_text: str = "text"
) -> DataFrame:
    """doc_id, digest (a hash of the text), item_id and containment of every row of ``docs`` and item it holds."""
    # Distinct shingles of each item, and their hashes in order.  An item of fewer words is one shingle.
    run_hash = lambda run: F.xxhash64(run)
    item_rows = items.select(F.col(item_id).alias("item_id"), F.col(item_text).alias("text")).where("item_id IS NOT NULL")
    known = item_rows.select("item_id", F.explode(F.array_distinct(shingles(F.col("text"), words, whole=True))).alias("shingle")).distinct()
    hashed = item_rows.select("item_id", F.explode(shingles(F.col("text"), words, run_hash, whole=True)).alias("hash"))
    sizes = checkpointed(known.groupBy("item_id").agg(F.count("*").alias("size")))
    ranked = hashed.groupBy("item_id").agg(F.sort_array(F.collect_set("hash")).alias("hashes")).join(sizes, "item_id")
    # An item of n shingles is held from ceil(c * n) on, so k = n - ceil(c * n) + 1 of
    # them suffice.  The partition's largest size (a power of two) sets k for all in it.
    largest = F.pow(F.lit(2), F.ceil(F.log2("size")))
    k = (F.floor(largest * (1 - containment) + 1e-9) + 1).cast("int")
    sketch = checkpointed(ranked.select(F.explode(F.slice("hashes", F.lit(1), k)).alias("hash")).distinct())
    # Documents are searched for runs of each length that shingles have, few as those are.
    lengths = [n for (n,) in known.select(F.size(F.split("shingle", " "))).distinct().collect()]
    runs = lambda of: F.concat(*[shingles(F.col("text"), n, of) for n in sorted(lengths) or [words]])

    rows = docs.select(F.col(doc_id).alias("doc_id"), F.xxhash64(text).alias("digest"), F.col(text).alias("text"))
    hashes = rows.select(*ROW, F.explode(runs(run_hash)).alias("hash"))
    candidates = checkpointed(hashes.join(sized(sketch), "hash", "left_semi").select(*ROW).distinct())

    # Only candidates are read again, and only their shingles that an item has go on.
    likely = rows.join(*same_rows(rows, candidates), "left_semi")
    held = likely.select(*ROW, F.explode(F.array_distinct(runs(lambda run: F.concat_ws(" ", run)))).alias("shingle"))
    shared = held.join(sized(checkpointed(known)), "shingle").distinct().groupBy(*ROW, "item_id").agg(F.count("*").alias("shared"))
    return (
        shared.join(sized(sizes), "item_id")
        .where(F.col("shared") >= containment * F.col("size") - 1e-9)
        .select(*ROW, "item_id", (F.col("shared") / F.col("size")).alias("containment"))
    )


def find_leaks(
    docs: DataFrame, items: DataFrame, words: int = 5, containment: float = 0.8, doc_id: str = "doc_id", text: str = "text", item_id: str = "item_id", item_text: str = "text"
) -> DataFrame:
    """doc_id, item_id and containment of every document and item it holds.

    ``containment`` is the share of the item's distinct shingles of ``words`` words
    that the document has.  An item of fewer words must be in the document as a whole.
    Items without a word or an id match nothing.  Rows that share an id are searched
    each for itself, and the greatest containment counts; so are rows without an id, whose
    leaks have a null doc_id.
    """
    found = leaking_rows(docs, items, words, containment, doc_id, text, item_id, item_text)
    return found.groupBy("doc_id", "item_id").agg(F.max("containment").alias("containment"))


def without_leaks(docs: DataFrame, items: DataFrame, words: int = 5, containment: float = 0.8, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` without the rows that hold one of ``items``; others stay, also if they share an id with such a row.

    Few documents do as a rule, and then no text is shuffled.
    """
    leaking = checkpointed(leaking_rows(docs, items, words, containment, doc_id, text).select(*ROW).distinct())
    return docs.join(*same_rows(docs, leaking, doc_id, F.xxhash64(docs[text])), "left_anti")
