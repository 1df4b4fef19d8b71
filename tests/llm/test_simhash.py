"""SimHash groups against a comparison of all pairs."""

from random import Random

import numpy as np
import pytest
import xxhash

from fleetwise.llm import simhash


def plain_fingerprint(text, shingle=4):
    words = text.encode().lower().split()
    runs = [words[i : i + shingle] for i in range(len(words) - shingle + 1)] or ([words] if words else [])
    hashes = [xxhash.xxh64_intdigest(b" ".join(r), 42) for r in runs]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def groups_by_all_pairs(prints, distance):
    root = list(range(len(prints)))

    def top(i):
        while root[i] != i:
            i = root[i]
        return i

    for i, a in enumerate(prints):
        for j in range(i):
            if (a ^ prints[j]).bit_count() <= distance:
                x, y = sorted((top(i), top(j)))
                root[y] = x
    return [top(i) for i in range(len(prints))]


def test_fingerprint():
    for text in ("", " \n", "One two", "a b c d", "a b c d E f g a b c d é", "x " * 100, "\x85 a\u00a0b"):
        assert simhash.fingerprint(text.encode(), 4) == plain_fingerprint(text)


@pytest.mark.parametrize("per_task", [4_000, 20])
def test_all_links_are_found(spark, monkeypatch, per_task):
    # Few fingerprints per task make crowded buckets split into shares.
    monkeypatch.setattr(simhash, "FINGERPRINTS_PER_TASK", per_task)
    random = Random(1)
    prints = [random.getrandbits(64) for _ in range(60)]
    for _ in range(240):
        changed = random.choice(prints)
        for _ in range(random.randint(1, 6)):
            changed ^= 1 << random.randrange(64)
        prints.append(changed)
    prints = sorted(set(prints))
    signed = np.array(prints, np.uint64).view(np.int64).tolist()
    frame = spark.createDataFrame([(p,) for p in signed], "fingerprint long")
    links = simhash.close_links(frame, len(prints), 4)
    roots = {r.node: r.root for r in simhash.components(links).collect()}
    wanted = groups_by_all_pairs(prints, 4)
    found = [roots.get(p, p) for p in signed]
    pairs = {(w, f) for w, f in zip(wanted, found)}
    assert len(pairs) == len(set(wanted)) == len(set(found))


def test_work_of_a_crowd_is_shared():
    """Alike fingerprints in one bucket: every variant has one share, and a share makes about its part of them."""
    crowd = np.unique(np.random.default_rng(4).integers(0, 1 << 24, 3_000, np.uint64) << np.uint64(9))
    links, made = set(), []
    for share in range(8):
        a, b = simhash.local_links(crowd, 0, 20, 2, share, 8)
        links |= set(zip(a.tolist(), b.tolist()))
        variants = crowd[:, None] ^ np.array(simhash.masks(44, 2), np.uint64)
        made.append(int((simhash.share_of(variants.ravel(), 8) == share).sum()))
    assert sum(made) == variants.size and max(made) < 1.2 * variants.size / 8
    nodes = crowd.tolist()
    root = {p: p for p in nodes}

    def top(p):
        while root[p] != p:
            p = root[p]
        return p

    for a, b in links:
        x, y = sorted((top(a), top(b)))
        root[y] = x
    wanted, found = groups_by_all_pairs(nodes, 4), [top(p) for p in nodes]
    assert len(set(zip(wanted, found))) == len(set(wanted)) == len(set(found)) < len(nodes)


def test_odd_distances_are_refused(spark):
    with pytest.raises(ValueError):
        simhash.close_links(spark.createDataFrame([(1,)], "fingerprint long"), 1, 3)


def test_long_chains_end_at_the_least_node(spark):
    chain = list(range(200))
    Random(2).shuffle(chain)
    links = spark.createDataFrame([(a, b) for a, b in zip(chain, chain[1:])] + [(500, 501)], "a long, b long")
    assert {(r.node, r.root) for r in simhash.components(links).collect()} == {(n, 0) for n in range(1, 200)} | {(501, 500)}


def test_documents(spark):
    text = "one two three four five six seven eight nine ten"
    rows = [(5, text), (2, text.upper()), (2, text.upper()), (9, "quite another text than that one is"), (7, None), (4, " "), (None, text), (None, None)]
    docs = spark.createDataFrame([(*r, 1, "x") for r in rows], "doc_id long, text string, fingerprint int, component_id string")
    groups = simhash.near_duplicates(docs)
    assert sorted((r.doc_id or 0, r.component_id) for r in groups.collect()) == [(0, 2), (0, 4), (2, 2), (2, 2), (4, 4), (5, 2), (7, 4), (9, 9)]
    assert {r.fingerprint for r in groups.where("component_id = 4").collect()} == {"0" * 16}
    kept = simhash.first_of_each_group(docs)
    assert kept.columns == docs.columns
    assert sorted((r.doc_id or 0) for r in kept.collect()) == [2, 4, 9]
    assert simhash.near_duplicates(docs.limit(0)).count() == 0


def test_every_group_keeps_one_row(spark):
    first, second, third, fourth = (" ".join(f"{name}{i}" for i in range(12)) for name in "abcd")
    # Ids repeat over different texts, and some rows have none.
    rows = [(1, first), (2, first.upper()), (2, second), (3, third), (3, third.upper()), (3, third), (None, fourth), (None, fourth), (None, fourth.upper()), (None, second)]
    kept = simhash.first_of_each_group(spark.createDataFrame(rows, "doc_id int, text string")).collect()
    assert sorted((r.doc_id or 0, r.text.lower()) for r in kept) == [(0, fourth), (1, first), (2, second), (3, third)]


def test_groups_of_a_table(spark, sf0001):
    docs = spark.read.parquet(f"{sf0001}/documents.parquet")
    rows = sorted((r.doc_id, r.text) for r in docs.collect())
    prints = [plain_fingerprint(t or "") for _, t in rows]
    wanted = {rows[i][0]: (f"{prints[i]:016x}", rows[g][0]) for i, g in enumerate(groups_by_all_pairs(prints, 4))}
    assert {r.doc_id: (r.fingerprint, r.component_id) for r in simhash.near_duplicates(docs).collect()} == wanted
