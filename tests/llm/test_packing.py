"""Packing: every token placed once, no sequence over any limit, few sequences."""

from collections import defaultdict

import numpy as np
import pytest

from fleetwise.llm import packing


@pytest.mark.parametrize("select", ["norm", "dot"])
def test_limits_hold_and_nothing_is_lost(select):
    lengths = np.random.default_rng(3).integers(1, 101, 3000)
    room = packing.Room(tokens=100, documents=6, attention=6000)
    sequence, offset = packing.pack(lengths, room, select=select)
    for s in np.unique(sequence):
        own = sequence == s
        order = np.argsort(offset[own])
        assert (offset[own][order] == np.cumsum(np.r_[0, lengths[own][order]])[:-1]).all()
        assert lengths[own].sum() <= 100 and own.sum() <= 6
        assert (lengths[own] ** 2).sum() <= 6000 or own.sum() == 1


def test_near_the_least_number_of_sequences():
    lengths = np.random.default_rng(4).integers(1, 2000, 5000)
    sequence, _ = packing.pack(lengths)
    assert sequence.max() + 1 <= np.ceil(lengths.sum() / 4096) + 1


def test_ties_and_empty():
    sequence, offset = packing.pack(np.array([50, 50, 50, 50]), packing.Room(tokens=100))
    assert sorted(zip(sequence, offset)) == [(0, 0), (0, 50), (1, 0), (1, 50)]
    assert len(packing.pack(np.zeros(0, np.int64))[0]) == 0


def test_documents(spark):
    rows = [(1, "word " * 250), (1, "word " * 250), (2, None), (None, "a b"), (3, "")]
    docs = spark.createDataFrame([(*r, 1, 2) for r in rows], "doc_id long, text string, length int, task int")
    packed = packing.pack_documents(docs, packing.Room(tokens=100)).collect()
    assert sorted((r.doc_id or 0, r.length) for r in packed) == [(0, 3)] + [(1, 51)] * 2 + [(1, 100)] * 4 + [(2, 1), (3, 1)]
    filled = defaultdict(list)
    for r in packed:
        assert r.start == 100 * r.piece
        filled[r.sequence_id].append((r.offset, r.length))
    for places in filled.values():
        places.sort()
        assert [a for a, _ in places] == np.cumsum([0, *(n for _, n in places)])[:-1].tolist()
    assert packing.pack_documents(docs.limit(0)).count() == 0
