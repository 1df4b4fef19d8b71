"""Fill-in-the-middle texts against a plain rewriting of each text."""

import re
from hashlib import sha256
from random import Random

import pytest

from fleetwise.llm import fill_in_middle as fim


def plainly_cut(doc_id, text):
    units = re.findall(r"[A-Za-z]+|[^A-Za-z]", text)
    drawn = sha256(f"1:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h1, h2, h3, h4 = (int(drawn[i : i + 8], 16) for i in (0, 8, 16, 24))
    n = len(units)
    if not text or any(m in text for m in ("<P>", "<S>", "<M>")) or h3 % 100 >= 90:
        return n, "plain", None, None, text
    a, b = sorted((h1 % (n + 1), h2 % (n + 1)))
    prefix, middle, suffix = "".join(units[:a]), "".join(units[a:b]), "".join(units[b:])
    if h4 % 100 < 20:
        return n, "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return n, "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def texts():
    random = Random(3)
    pieces = ["word", "x" * 40, " ", "é", "\n", "漢字", "😀", "<", "S>", "1.5", "\x00"]
    rows = [(None, None), (None, "no id"), (1, None), (2, ""), (3, "a <P> marker"), (4, "<M>"), (5, "a" * 500), (5, "same id"), (6, "é" * 300)]
    return rows + [(i, "".join(random.choices(pieces, k=random.randint(1, 60)))) for i in range(10, 400)]


@pytest.mark.parametrize("frame_bytes", [7, 32_768])
def test_equals_plain_cutting(spark, scratch, frame_bytes):
    docs = spark.createDataFrame([(*r, "extra") for r in texts()], "doc_id long, text string, form string")
    fim.store_documents(docs, f"{scratch}/frames", frame_bytes=frame_bytes)
    cut = fim.cut_documents(fim.read_documents(spark, f"{scratch}/frames"))
    order = lambda rows: sorted(rows, key=repr)
    found = order((r.doc_id, r.n, r.form, r.prefix_chars, r.middle_chars, r.text) for r in fim.with_texts(cut).collect())
    wanted = [(doc_id, text or "", plainly_cut(doc_id, text or "")) for doc_id, text in texts()]
    assert found == order((doc_id, *rest) for doc_id, _, rest in wanted)
    assert {form for _, _, (_, form, *_) in wanted} == {"plain", "psm", "spm"}
    digest = lambda text: sha256(text.encode()).hexdigest()
    digests = order((r.doc_id, r.output_sha256, r.restored_sha256) for r in fim.with_digests(cut).collect())
    assert digests == order((doc_id, digest(rest[-1]), digest(text)) for doc_id, text, rest in wanted)


def test_empty_table(spark, scratch):
    fim.store_documents(spark.createDataFrame([], "doc_id long, text string"), f"{scratch}/frames")
    assert fim.with_digests(fim.cut_documents(fim.read_documents(spark, f"{scratch}/frames"))).count() == 0
