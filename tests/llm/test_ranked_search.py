"""Best documents against a score of every document."""

import math
import re
from collections import Counter
from random import Random

import pytest

from fleetwise.llm import ranked_search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def plain_search(docs, items, limit=10):
    counts = [(doc_id, Counter(TERM.findall((text or "").translate(LOWER)))) for doc_id, text in docs]
    counts = [(doc_id, c) for doc_id, c in counts if c]
    total, length = len(counts), sum(sum(c.values()) for _, c in counts)
    frequency = Counter(term for _, c in counts for term in c)
    found = []
    for item_id, text in items:
        scores = []
        for doc_id, c in counts:
            m = 10 + 90 * sum(c.values()) * total // length
            terms = set(TERM.findall((text or "").translate(LOWER))) & set(c)
            score = sum(math.floor(1000 * math.log((2 * total + 2) / (2 * frequency[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 8 * m)) for t in terms)
            if score:
                scores.append((-score, doc_id is not None, doc_id))
        found += [(item_id, rank, doc_id, -score) for rank, (score, _, doc_id) in enumerate(sorted(scores)[:limit], 1)]
    return sorted(found, key=repr)


@pytest.mark.parametrize("block, bundle, known", [(16_384, 256, 200_000), (40, 3, 1)])
def test_equals_plain_search(spark, monkeypatch, block, bundle, known):
    monkeypatch.setattr(ranked_search, "DOCUMENTS_PER_BLOCK", block)
    monkeypatch.setattr(ranked_search, "ITEMS_PER_BUNDLE", bundle)
    monkeypatch.setattr(ranked_search, "BROADCAST_TERMS", known)
    random = Random(8)
    words = ["the", "The", "É", "é", "漢字", "x1", "don't", "a-b", *(f"w{n}" for n in range(60))]
    text = lambda most: " ".join(random.choices(words, [1 / (n + 1) for n in range(len(words))], k=random.randint(1, most)))
    docs = [(n, text(80)) for n in range(300)]
    # Copies tie; ids are missing, negative or repeated; some texts have no term.
    docs += [(1000 + n, docs[7][1]) for n in range(30)] + [(None, docs[3][1]), (-5, docs[3][1]), (9, "?!"), (None, None), (4, "")]
    items = [(n, text(12)) for n in range(12)] + [(50, docs[7][1]), (51, None), (52, "..."), (53, "unheard of")]
    found = ranked_search.best_documents(
        spark.createDataFrame([(*d, 1) for d in docs], "doc_id long, text string, score int"),
        spark.createDataFrame([(*i, 1) for i in items], "item_id int, text string, rank int"),
    )
    assert found.columns == ["item_id", "rank", "doc_id", "score"]
    assert sorted(map(tuple, found.collect()), key=repr) == plain_search(docs, items)


def test_nothing_to_find(spark):
    docs = spark.createDataFrame([(1, "some words"), (2, None)], "doc_id long, text string")
    items = spark.createDataFrame([(1, "words")], "item_id long, text string")
    assert ranked_search.best_documents(docs.limit(0), items).count() == 0
    assert ranked_search.best_documents(docs.where("text IS NULL"), items).count() == 0
    assert ranked_search.best_documents(docs, items.limit(0)).count() == 0
    assert ranked_search.best_documents(docs, items).select("doc_id").collect() == [(1,)]


def test_table(spark, sf0001):
    docs, items = (spark.read.parquet(f"{sf0001}/{name}.parquet") for name in ("documents", "benchmark"))
    rows = lambda frame, key: [(r[key], r.text) for r in frame.collect()]
    assert sorted(map(tuple, ranked_search.best_documents(docs, items).collect()), key=repr) == plain_search(rows(docs, "doc_id"), rows(items, "item_id"))
