"""Near-duplicate documents by SimHash fingerprints.

Documents link when their 64-bit fingerprints differ in at most a few bits, and
linked documents form groups.  Pairs are found by meeting in the middle: every
fingerprint emits all variants within half the distance, and two fingerprints
are close exactly when they share a variant.

Variants are shuffled by their leading bits.  A fingerprint travels once to each
group of leading bits that its variants can have, and the task there spells out
those variants, so the shuffle carries dozens of numbers per fingerprint instead
of thousands.
"""

from __future__ import annotations

from hashlib import sha256
from itertools import accumulate, combinations
from math import ceil, log2

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetwise.llm.rows import ROW, same_rows
from fleetwise.llm.workers import map_batches
from fleetwise.sources.store import checkpointed

BITS = 64
SEED = 42
# Fingerprints whose variants one task spells out at once (about 2,000 each).
FINGERPRINTS_PER_TASK = 2_000
# Tasks that a crowded bucket is dealt to; each gets all of its fingerprints, 8 bytes apiece.
TASKS_PER_BUCKET = 64


def fingerprint(text: bytes, shingle: int) -> int:
    """SimHash of the lower-cased word shingles of a text; 0 if it has no word.

    A bit is set if more than half of the shingles' hashes (repeats included)
    have it set.  A text with fewer words than a shingle is one shingle.
    """
    import xxhash

    words = text.lower().split()
    if not words:
        return 0
    joined = memoryview(b" ".join(words))
    starts = [0, *accumulate(len(w) + 1 for w in words)]
    size = min(shingle, len(words))
    digest = xxhash.xxh64_intdigest
    ones, count = np.zeros(BITS, np.int64), len(words) - size + 1
    for at in range(0, count, 65_536):
        last = min(at + 65_536, count)
        hashes = [digest(joined[a : b - 1], SEED) for a, b in zip(starts[at:last], starts[at + size : last + size])]
        bits = np.unpackbits(np.array(hashes, "<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(axis=0, dtype=np.int32)
    return int(np.packbits(2 * ones > count, bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle: int = 4, doc_id: str = "doc_id", text: str = "text", **more: Column) -> DataFrame:
    """doc_id and fingerprint (its 64 bits as a long) of every document, and ``more`` longs by name."""
    names = list(more)

    def hashed(batches):
        for batch in batches:
            found = [fingerprint(t, shingle) for t in batch.column("text").cast(pa.binary()).to_pylist()]
            bits = pa.array(np.array(found, np.uint64).view(np.int64))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), bits, *map(batch.column, names)], ["doc_id", "fingerprint", *names])

    rows = docs.select(
        F.col(doc_id).cast("long").alias("doc_id"), F.coalesce(F.col(text), F.lit("")).alias("text"), *(c.alias(name) for name, c in more.items())
    )
    return map_batches(rows, hashed, ", ".join(["doc_id long", "fingerprint long", *(f"{name} long" for name in more)]))


def masks(bits: int, flips: int) -> list[int]:
    """Every number of ``bits`` bits with at most ``flips`` of them set, fewest first."""
    return [sum(1 << b for b in chosen) for k in range(flips + 1) for chosen in combinations(range(bits), k)]


def share_of(numbers: np.ndarray, shares: int) -> np.ndarray:
    """The share of 0 to ``shares`` - 1 (a power of two) that each variant belongs to.

    Every bit of the share is the parity of some of the variant's bits.  So flipping bits
    of a variant changes its share by the share of the flipped bits alone (exclusive or),
    and the variants that a fingerprint has in a share are known without making the others.
    """
    found = np.zeros(len(numbers), np.int64)
    for bit in range(shares.bit_length() - 1):
        chosen = np.uint64(int.from_bytes(sha256(b"%d" % bit).digest()[:8]))
        found |= (np.bitwise_count(numbers & chosen) & 1).astype(np.int64) << bit
    return found


def local_links(prints: np.ndarray, bucket: int, lead: int, radius: int, share: int, shares: int) -> tuple[np.ndarray, np.ndarray]:
    """Links among fingerprints that share a variant with the leading bits ``bucket``.

    Only the variants of one of ``shares`` shares are spelled out.  Returns
    fingerprints and the least-numbered fingerprint that each is linked with,
    directly or through others here.
    """
    low = np.uint64(BITS - lead)
    apart = np.bitwise_count((prints >> low) ^ np.uint64(bucket))
    base = (prints & np.uint64((1 << (BITS - lead)) - 1)) | np.uint64(bucket << (BITS - lead))
    home = share_of(base, shares)
    variants, owners = [], []
    for flips in range(radius + 1):
        # Fingerprints with so many leading bits to flip have the rest of the radius left.
        own = np.flatnonzero(apart == radius - flips).astype(np.int32)
        if not len(own):
            continue
        own = own[np.argsort(home[own], kind="stable")]
        begins = np.searchsorted(home[own], np.arange(shares + 1))
        flipped = np.array(masks(BITS - lead, flips), np.uint64)
        for mask, origin in zip(flipped, share_of(flipped, shares) ^ share):
            who = own[begins[origin] : begins[origin + 1]]
            variants.append(base[who] ^ mask)
            owners.append(who)
    empty = np.zeros(0, np.uint64)
    if not variants:
        return empty, empty
    values, owner = np.concatenate(variants), np.concatenate(owners)
    ordered = np.sort(values)
    shared = ordered[1:][ordered[1:] == ordered[:-1]]
    if not len(shared):
        return empty, empty
    place = np.searchsorted(shared, values)
    hit = np.flatnonzero(shared[np.minimum(place, len(shared) - 1)] == values)
    hit = hit[np.argsort(values[hit], kind="stable")]
    value, member = values[hit], owner[hit]
    # Each shared variant links its fingerprints with the first of them: all are
    # within the radius of the variant, so any two are within twice the radius.
    first = np.flatnonzero(np.r_[True, value[1:] != value[:-1]])
    head = np.repeat(member[first], np.diff(np.r_[first, len(value)]))
    close = (member != head) & (np.bitwise_count(prints[member] ^ prints[head]) <= 2 * radius)
    a, b = member[close], head[close]
    label = np.arange(len(prints))
    while True:
        least = np.minimum(label[a], label[b])
        new = label.copy()
        np.minimum.at(new, a, least)
        np.minimum.at(new, b, least)
        new = new[new]
        if (new == label).all():
            break
        label = new
    linked = np.flatnonzero(label != np.arange(len(prints)))
    return prints[linked], prints[label[linked]]


def close_links(prints: DataFrame, count: int, max_distance: int) -> DataFrame:
    """Links (a, b) that join all of the distinct ``fingerprint`` values within ``max_distance`` bits."""
    if max_distance % 2:
        raise ValueError("max_distance must be even, so that both fingerprints emit the same variants")
    radius = max_distance // 2
    lead = min(20, max(4, ceil(log2(max(1, count) / FINGERPRINTS_PER_TASK))))
    sent = F.explode(F.array([F.lit(m).cast("long") for m in masks(lead, radius)]))
    dealt = prints.select("fingerprint", F.shiftrightunsigned("fingerprint", BITS - lead).alias("lead_bits"), sent.alias("flipped"))
    dealt = dealt.select("fingerprint", F.col("lead_bits").bitwiseXOR(F.col("flipped")).alias("bucket"), "flipped")
    # Alike fingerprints crowd in few buckets.  A crowded bucket's variants are split into
    # shares, which are dealt to several tasks.  At most 2**lead rows are broadcast.
    crowd = F.count(F.when(F.col("flipped") == 0, 1))
    shares = dealt.groupBy("bucket").agg(F.greatest(F.lit(1), F.pow(F.lit(2), F.ceil(F.log2(crowd / (2 * FINGERPRINTS_PER_TASK))))).cast("int").alias("shares"))
    split = dealt.join(F.broadcast(shares), "bucket").select(
        "fingerprint", "bucket", "shares", F.explode(F.sequence(F.lit(0), F.least(F.col("shares"), F.lit(TASKS_PER_BUCKET)) - 1)).alias("share")
    )

    def link(group: pa.Table) -> pa.Table:
        own = np.sort(group["fingerprint"].to_numpy().view(np.uint64))
        bucket, share, shares = (group[c][0].as_py() for c in ("bucket", "share", "shares"))
        found = [local_links(own, bucket, lead, radius, s, shares) for s in range(share, shares, TASKS_PER_BUCKET)]
        a, b = map(np.concatenate, zip(*found))
        return pa.table({"a": a.view(np.int64), "b": b.view(np.int64)})

    return split.groupBy("bucket", "share").applyInArrow(link, "a long, b long").distinct()


def components(links: DataFrame) -> DataFrame:
    """Each linked ``node`` and the least node of its group as ``root``.

    Rounds of star contraction: every node's greater neighbours, then its lesser
    ones, are linked with the least neighbour, until all links lead to a root.
    The least neighbours are checkpointed before they are joined, so that Spark can
    split the links of a node that has very many.
    """
    links = checkpointed(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a != b").distinct())
    state = None
    while True:
        both = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = checkpointed(both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m")))
        large = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).where("a != b").distinct()
        large = checkpointed(large)
        lesser = checkpointed(large.groupBy("a").agg(F.min("b").alias("m")))
        small = large.join(lesser, "a")
        links = checkpointed(
            small.where("b != m").select(F.col("b").alias("a"), F.col("m").alias("b")).union(lesser.select("a", F.col("m").alias("b"))).distinct()
        )
        now = tuple(links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())
        if now == state:
            return links.select(F.col("a").alias("node"), F.col("b").alias("root"))
        state = now


def least_of_groups(rows: DataFrame, key: Column, max_distance: int) -> DataFrame:
    """Each distinct ``fingerprint`` of ``rows`` and the ``least`` key among the rows of its whole group."""
    prints = checkpointed(rows.groupBy("fingerprint").agg(F.min(key).alias("first")))
    roots = components(close_links(prints.select("fingerprint"), prints.count(), max_distance))
    rooted = prints.join(roots, prints.fingerprint == roots.node, "left").select(
        "fingerprint", "first", F.coalesce("root", "fingerprint").alias("root")
    )
    least = checkpointed(rooted.groupBy("root").agg(F.min("first").alias("least")))
    return rooted.join(least, "root").select("fingerprint", "least")


def near_duplicates(
    docs: DataFrame, shingle: int = 4, max_distance: int = 4, doc_id: str = "doc_id", text: str = "text"
) -> DataFrame:
    """doc_id, fingerprint (16 hex digits) and component_id of every document.

    ``component_id`` is the least doc_id reachable over links of at most
    ``max_distance`` differing bits.  Texts without a word share fingerprint 0.
    Rows without an id get their group's id, which is null if no row of it has one.
    """
    rows = checkpointed(fingerprints(docs, shingle, doc_id, text))
    return rows.join(least_of_groups(rows, F.col("doc_id"), max_distance), "fingerprint").select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), F.col("least").alias("component_id")
    )


def first_of_each_group(
    docs: DataFrame, shingle: int = 4, max_distance: int = 4, doc_id: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Exactly one row of each group of near-duplicates, with all its columns.

    The row with the least id stays, one without an id only if none has one.  Ids may
    repeat: rows are told apart by id and text, and of equal ones any stays.  Texts are
    not shuffled unless there are very many copies or equal rows.
    """
    digest = F.xxhash64(docs[text])
    rows = checkpointed(fingerprints(docs, shingle, doc_id, text, digest=digest))
    key = F.struct(F.col("doc_id").isNull().alias("unnamed"), *ROW)
    judged = checkpointed(
        rows.join(least_of_groups(rows, key, max_distance), "fingerprint").select(*ROW, "fingerprint", key.eqNullSafe(F.col("least")).alias("stays"))
    )
    kept = docs.join(*same_rows(docs, judged.where("NOT stays"), doc_id, digest), "left_anti")
    # All rows that stay in a group have one id and text, and so one fingerprint.
    stay = judged.where("stays").agg(F.count("*"), F.count_distinct("fingerprint")).first()
    return kept if stay[0] == stay[1] else kept.dropDuplicates([doc_id, text])
