"""Ranked lexical search: the best documents for each of many items.

Terms are dealt to owners by weight, rare ones first.  Items travel in bundles from
owner to owner.  At each, a bundle meets the owner's postings and adds their whole-number
contributions to the scores that it carries; the last owner leaves the best documents.
Bundles go through each block of documents apart, so that no task holds more than a
block's scores.

What a bundle carries stays sparse without a loss: a document is left behind once its
score and the most that later owners can add stay below the last place of its block.
"""

from __future__ import annotations

from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from fleetwise.sources.store import checkpointed, work_location

# What lies between terms: ASCII other than letters and digits.
BREAKS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
# The least weight of a term at each owner but the last, which has the rest.
OWNER_WEIGHTS = (4_500, 2_200)
ITEMS_PER_BUNDLE = 256
DOCUMENTS_PER_BLOCK = 16_384
# More wanted terms than that are joined by a shuffle.
BROADCAST_TERMS = 200_000
NO_ID = -(2**63)

CARRIED = pa.schema(
    [
        ("bundle", pa.int64()),
        ("block", pa.int64()),
        *((name, pa.list_(pa.int64())) for name in ("wanting", "wanted", "owner", "most", "item", "row", "doc_id", "score")),
    ]
)
CARRIED_COLUMNS = ", ".join(["bundle long", "block long", *(f"{name} array<long>" for name in CARRIED.names[2:])])


def terms(text: Column) -> Column:
    """All terms of a text in order: runs of letters and digits, where all but ASCII counts as letters; A-Z in lower case."""
    return F.array_remove(F.split(F.translate(F.coalesce(text, F.lit("")), UPPER, UPPER.lower()), BREAKS), "")


def small(side: DataFrame, rows: int) -> DataFrame:
    return F.broadcast(side) if rows <= BROADCAST_TERMS else side


def write_postings(docs: DataFrame, vocabulary: DataFrame, path: str) -> None:
    """Write how often each document has each term of ``vocabulary`` (term, term_id).

    Each document with a term also has a posting of the term ``''``, which has number 0.
    """
    known, words = vocabulary.count(), terms(F.col("text"))
    tokens = docs.withColumns({"row": F.monotonically_increasing_id(), "words": words}).where(F.size("words") > 0)
    tokens = tokens.select("row", "doc_id", F.size("words").cast("long").alias("n"), F.explode(F.array_append("words", "")).alias("term"))
    if known <= BROADCAST_TERMS:
        counts = tokens.join(F.broadcast(vocabulary), "term").groupBy("row", "doc_id", "n", "term_id").agg(F.count("*").alias("tf"))
    else:
        # Counted first, so that a frequent term is no more than one row of each document.
        counts = tokens.groupBy("row", "doc_id", "n", "term").agg(F.count("*").alias("tf")).join(vocabulary, "term").drop("term")
    counts.write.parquet(path)


def adding(owner: int, limit: int, last: bool):
    """The work of one term owner on one bundle and block."""

    def add(carried: pa.Table, postings: pa.Table) -> pa.Table:
        if not carried.num_rows:
            return CARRIED.empty_table()
        wanting, wanted, owners, most, item, row, doc_id, score = (carried[c].combine_chunks().flatten().to_numpy() for c in CARRIED.names[2:])
        new_row, new_doc, term, gain = (postings[c].to_numpy() for c in ("row", "doc_id", "term_id", "gain"))
        rows, place = np.unique(np.concatenate([row, new_row]), return_inverse=True)
        ids = np.zeros(len(rows), np.int64)
        ids[place] = np.concatenate([doc_id, new_doc])
        items, line = np.unique(wanting, return_inverse=True)
        scores = np.zeros((len(items), len(rows)), np.int64)
        scores[np.searchsorted(items, item), place[: len(row)]] = score
        by_term = np.argsort(term, kind="stable")
        place, gain = place[len(row) :][by_term], gain[by_term]
        mine = owners == owner
        for one, of in zip(wanted[mine], line[mine]):
            start, end = np.searchsorted(term, (one, one + 1), sorter=by_term)
            scores[of, place[start:end]] += gain[start:end]
        if last:
            best = [np.lexsort((ids, -s))[:limit] for s in scores]
            of, at = np.repeat(np.arange(len(items)), [len(b) for b in best]), np.concatenate(best) if best else np.zeros(0, np.int64)
            found = scores[of, at] > 0
            of, at = of[found], at[found]
        else:
            to_come = np.bincount(line, np.where(owners > owner, most, 0), len(items)).astype(np.int64) + 1
            place_to_beat = np.partition(scores, -limit, axis=1)[:, -limit] if len(rows) > limit else np.zeros(len(items), np.int64)
            of, at = np.nonzero((scores > 0) & (scores + to_come[:, None] >= place_to_beat[:, None]))
        out = {"item": items[of], "row": rows[at], "doc_id": ids[at], "score": scores[of, at]}
        same = {c: carried[c] for c in CARRIED.names if c not in out}
        return pa.table(same | {c: pa.array([v], pa.list_(pa.int64())) for c, v in out.items()}).select(CARRIED.names).cast(CARRIED)

    return add


def best_documents(docs: DataFrame, items: DataFrame, limit: int = 10, doc_id: str = "doc_id", item_id: str = "item_id", text: str = "text") -> DataFrame:
    """item_id, rank, doc_id and score of each item's ``limit`` best documents; fewer if fewer share a term with it.

    A document scores ``w * ((10^9 * tf) div (1000 * tf + 8 * m))`` for each distinct term of the
    item, in whole numbers: ``tf`` counts the term in the document, ``m`` is 10 plus 90 times
    the document's length over the mean length, and ``w`` is 1000 times the natural logarithm of
    (2N + 2) / (2df + 1), rounded down, for N documents with terms and df that have this one.
    Equal scores rank by ascending doc_id, a missing one first.  Every row counts as a
    document or item of its own, also where ids repeat.  Texts that are null or have no
    term match nothing.
    """
    spark = docs.sparkSession
    docs = docs.select(F.coalesce(F.col(doc_id).cast("long"), F.lit(NO_ID)).alias("doc_id"), F.col(text).alias("text"))
    items = checkpointed(items.select(F.col(item_id).alias("item_id"), F.monotonically_increasing_id().alias("item"), F.array_distinct(terms(F.col(text))).alias("terms")))
    wanted = items.select("item", F.explode("terms").alias("term"))
    vocabulary = checkpointed(wanted.select("term").distinct().select("term", (F.monotonically_increasing_id() + 1).alias("term_id")))
    path = work_location(spark, "postings")
    write_postings(docs, vocabulary.union(spark.range(1).select(F.lit("").alias("term"), F.lit(0).cast("long").alias("term_id"))), path)

    postings = spark.read.parquet(path)
    texts, length = postings.where("term_id = 0").agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(0))).first()
    if not texts:
        return items.select("item_id", F.lit(1).alias("rank"), F.lit(0).cast("long").alias("doc_id"), F.lit(0).cast("long").alias("score")).limit(0)
    div = lambda a, b: F.call_function("div", a, b)
    share = div(F.col("tf") * 1_000_000_000, F.col("tf") * 1000 + 8 * (10 + div(F.col("n") * (90 * texts), F.lit(length))))
    postings = postings.where("term_id > 0").select("row", "doc_id", "term_id", share.alias("share"))
    weight = F.floor(1000 * F.log((2 * texts + F.lit(2)) / (2 * F.count("*") + 1)))
    weights = postings.groupBy("term_id").agg(weight.alias("weight"), F.max("share").alias("most")).where("weight > 0")
    owner = F.coalesce(*[F.when(F.col("weight") >= least, place) for place, least in enumerate(OWNER_WEIGHTS)], F.lit(len(OWNER_WEIGHTS)))
    weights = weights.select("term_id", "weight", (F.col("weight") * F.col("most")).alias("most"), owner.cast("long").alias("owner"))

    bundles, blocks = (ceil(count / size) for count, size in ((items.count(), ITEMS_PER_BUNDLE), (texts, DOCUMENTS_PER_BLOCK)))
    bundle = F.pmod(F.xxhash64("item"), F.lit(bundles)).alias("bundle")
    pairs = checkpointed(wanted.join(vocabulary, "term").join(weights, "term_id").select(bundle, "item", "term_id", "weight", "most", "owner"))
    parts = {"wanting": "item", "wanted": "term_id", "owner": "owner", "most": "most"}
    carried = pairs.groupBy("bundle").agg(F.collect_list(F.struct("item", "term_id", "owner", "most")).alias("pair"))
    carried = carried.select(
        "bundle",
        F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)).cast("array<long>")).alias("block"),
        *[F.col(f"pair.{part}").alias(name) for name, part in parts.items()],
        *[F.array().cast("array<long>").alias(name) for name in ("item", "row", "doc_id", "score")],
    )
    places = pairs.groupBy("term_id", "weight", "owner").agg(F.collect_set("bundle").alias("bundles"))
    gains = postings.join(small(places, vocabulary.count()), "term_id").select(
        F.explode("bundles").alias("bundle"),
        F.pmod(F.xxhash64("row"), F.lit(blocks)).alias("block"),
        "row",
        "doc_id",
        "term_id",
        "owner",
        (F.col("weight") * F.col("share")).alias("gain"),
    )
    for place in range(len(OWNER_WEIGHTS) + 1):
        owned = gains.where(F.col("owner") == place).drop("owner").groupBy("bundle", "block")
        carried = carried.groupBy("bundle", "block").cogroup(owned).applyInArrow(adding(place, limit, place == len(OWNER_WEIGHTS)), CARRIED_COLUMNS)
    found = carried.select(F.explode(F.arrays_zip("item", "doc_id", "score")).alias("f")).select("f.*")
    rank = F.row_number().over(Window.partitionBy("item").orderBy(F.desc("score"), "doc_id"))
    best = found.withColumn("rank", rank).where(F.col("rank") <= limit)
    return best.join(items.select("item", "item_id"), "item").select("item_id", "rank", F.nullif("doc_id", F.lit(NO_ID)).alias("doc_id"), "score")
