"""Fingerprints against a plain search of every window."""

from random import Random

import pytest
from pyspark.sql import functions as F

from fleetwise.llm import winnowing


def kept_positions(grams, window):
    """Where the least hash of each window is, by upper half, the rightmost of equal ones."""
    found = []
    for at in range(max(1, len(grams) - window + 1) if grams else 0):
        part = range(at, min(at + window, len(grams)))
        best = min(part, key=lambda i: ((grams[i] % 2**64) >> 32, -i))
        if best not in found:
            found.append(best)
    return found


@pytest.mark.parametrize("gram, window", [(5, 8), (3, 1), (1, 4)])
def test_equals_plain_search(spark, gram, window):
    random = Random(5)
    texts = ["", " \n", "One", "a b c", None, "x " * 50, "é ñ\tÉ\n\nlast"] + [" ".join(random.choices("abcdefgh", k=n)) for n in (5, 12, 13, 40, 200)]
    rows = spark.createDataFrame([(i, t, "extra") for i, t in enumerate(texts)], "doc_id int, text string, words string")
    found = winnowing.with_fingerprint(rows, "text", "kept", gram, window)
    assert found.columns == ["doc_id", "text", "words", "kept"]
    found = found.withColumns({"at": winnowing.positions(F.col("kept")), "hash": winnowing.hashes(F.col("kept"))})
    runs = {}
    for i, text in enumerate(texts):
        words = (text or "").lower().split()
        runs[i] = [words[at : at + gram] for at in range(max(1, len(words) - gram + 1))] if words else []
    listed = spark.createDataFrame([(i, at, run) for i, all_runs in runs.items() for at, run in enumerate(all_runs)], "doc_id int, at int, run array<string>")
    # The hash of a run, from the hashes of its words.
    parts = [F.xxhash64(F.get("run", n)) for n in range(gram)]
    hashes = {}
    for r in listed.select("doc_id", "at", F.xxhash64(*[F.when(F.size("run") > n, part) for n, part in enumerate(parts)]).alias("h")).collect():
        hashes.setdefault(r.doc_id, {})[r.at] = r.h
    for row in found.collect():
        grams = [h for _, h in sorted(hashes.get(row.doc_id, {}).items())]
        assert row.at == (at := kept_positions(grams, window))
        assert row.hash == [(grams[i] % 2**64 >> 32) - 2**31 for i in at]


def test_shared_passages_are_found(spark):
    random = Random(6)
    word = lambda: str(random.randrange(10**6))
    shared = [word() for _ in range(winnowing.GRAM_WORDS + winnowing.WINDOW_GRAMS - 1)]
    text = lambda passage: " ".join([*(word() for _ in range(random.randrange(50))), *passage, *(word() for _ in range(random.randrange(50)))])
    rows = spark.createDataFrame([(text(shared), text(shared), text([])) for _ in range(50)], "one string, other string, apart string")
    for name in ("one", "other", "apart"):
        rows = winnowing.with_fingerprint(rows, name, f"{name}_marks")
    alike = rows.select(*[winnowing.likeness(winnowing.hashes(F.col("one_marks")), winnowing.hashes(F.col(f"{name}_marks"))) for name in ("other", "apart", "one")]).collect()
    assert all(0 < a < 1 and b == 0 and c == 1 for a, b, c in alike)


def test_text_form(spark):
    rows = winnowing.with_fingerprint(spark.createDataFrame([("a b",), (None,)], "text string"), "text", "marks")
    found = [r[0] for r in rows.select(winnowing.as_text(F.col("marks"))).collect()]
    assert found[0].startswith("0:") and found[1] == ""
    none = F.array().cast("array<int>")
    assert rows.select(winnowing.likeness(winnowing.hashes(F.col("marks")), none)).collect() == [(0.0,), (1.0,)]
