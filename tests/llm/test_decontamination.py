"""Benchmark leaks against a comparison of every document with every item."""

import re
from random import Random

import pytest

from fleetwise.llm import decontamination


def words_of(text):
    return re.sub(r"[\W_]+", " ", (text or "").lower()).split()


def runs(text, n=5):
    words = words_of(text)
    return {" ".join(words[i : i + n]) for i in range(len(words) - n + 1)}


def all_leaks(docs, items):
    found = set()
    for doc_id, text in docs:
        for item_id, item in items:
            length = min(5, len(words_of(item)))
            own, wanted = (runs(t, length) if length else set() for t in (text, item))
            if wanted and len(own & wanted) >= 0.8 * len(wanted) - 1e-9:
                found.add((doc_id, item_id))
    return found


def test_table(spark, data_root):
    folder = f"{data_root}/sf0.01"
    docs, items = spark.read.parquet(f"{folder}/documents.parquet"), spark.read.parquet(f"{folder}/benchmark.parquet")
    leaks = decontamination.find_leaks(docs, items)
    wanted = all_leaks([(r.doc_id, r.text) for r in docs.collect()], [(r.item_id, r.text) for r in items.collect()])
    assert {(r.doc_id, r.item_id) for r in leaks.collect()} == wanted and wanted
    kept = decontamination.without_leaks(docs, items)
    assert kept.count() == docs.count() - len({d for d, _ in wanted}) and kept.columns == docs.columns


def test_part_of_an_item(spark, monkeypatch):
    words = [f"w{i}" for i in range(44)]
    rows = [
        (1, "Start: " + " ".join(words[:36]) + " end"),  # 32 of 40 shingles
        (2, " ".join(words[:35]) + " end"),  # 31
        (3, "X " * 5000 + ", ".join(words).upper()),
        (3, "X " * 5000 + ", ".join(words).upper()),
        (4, None),
        (5, ""),
        (None, " ".join(words)),
        (6, "a b c d e"),
    ]
    docs = spark.createDataFrame([(*r, 1, 2) for r in rows], "doc_id long, text string, shingle int, hash int")
    items = spark.createDataFrame([(1, " ".join(words)), (2, "a b c d"), (5, "?!"), (3, None), (None, "a b c d e"), (4, "a b c d e"), (4, "a b c d e")], "item_id long, text string")
    wanted = {(1, 1, 0.8), (3, 1, 1.0), (None, 1, 1.0), (6, 4, 1.0), (6, 2, 1.0)}
    assert {tuple(r) for r in decontamination.find_leaks(docs, items).collect()} == wanted
    # Tables too large for a broadcast are shuffled.
    monkeypatch.setattr("fleetwise.llm.rows.BROADCAST_ROWS", 0)
    assert {tuple(r) for r in decontamination.find_leaks(docs, items).collect()} == wanted
    assert sorted(r.doc_id for r in decontamination.without_leaks(docs, items).collect()) == [2, 4, 5]
    assert decontamination.find_leaks(docs.limit(0), items).count() == 0
    assert decontamination.find_leaks(docs, items.limit(0)).count() == 0


@pytest.mark.parametrize("limit", [0, 1_000_000])
def test_rows_without_an_id_of_their_own(spark, monkeypatch, limit):
    """Which rows stay is as a comparison of every row with every item has it, whatever their ids."""
    monkeypatch.setattr("fleetwise.llm.rows.BROADCAST_ROWS", limit)
    random = Random(3)
    text = lambda most: " ".join(random.choices("abcdefgh", k=random.randint(0, most)))
    rows = [(random.choice([None, 1, 2, 3]), text(40)) for _ in range(120)] + [(None, None), (1, None)]
    items = [(n, text(9)) for n in range(12)] + [(20, "a b"), (21, "h"[:0])]
    docs = spark.createDataFrame(rows, "doc_id int, text string")
    bench = spark.createDataFrame(items, "item_id long, text string").where("length(text) > 5 OR item_id > 19")
    listed = [(r.item_id, r.text) for r in bench.collect()]
    clean = [(doc_id, text) for doc_id, text in rows if not all_leaks([(doc_id, text)], listed)]
    assert sorted(map(tuple, decontamination.without_leaks(docs, bench).collect()), key=repr) == sorted(clean, key=repr)
    assert {(r.doc_id, r.item_id) for r in decontamination.find_leaks(docs, bench).collect()} == all_leaks(rows, listed)
    assert 2 < len(clean) < len(rows)
