"""Personal data: strict patterns against plain expressions, the model on held-out lines.

All addresses and numbers here are made up.
"""

import re
from hashlib import sha256
from random import Random

import pyarrow.parquet as pq

from fleetwise.llm import personal_data

PATTERNS = [
    re.compile(p)
    for p in (
        r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        r"[0-9]([\x20-]?[0-9])+",
        r"\+[0-9][\x20().0-9-]+[0-9]",
    )
]


def plain_spans(text):
    found = []
    for kind, pattern in enumerate(PATTERNS):
        for m in pattern.finditer(text):
            digits = re.sub("[^0-9]", "", m[0])
            fits = (
                True,
                kind == 1 and all(int(p) <= 255 for p in m[0].split(".")),
                14 <= len(digits) <= 19 and personal_data.luhn(digits),
                10 <= len(digits) <= 15,
            )
            if fits[kind]:
                found.append((m.start(), m.end(), kind))
    return sorted(found, key=lambda span: (span[0], span[2]))


def test_strict_patterns(sf0001):
    random = Random(1)
    texts = ["".join(random.choices("1234567890+-. ()@ab", k=40)) for _ in range(4_000)]
    texts += ["a@b@c.de.f@g.h", "1.2.3.4.5.6.7.8", "001.2.3.255", "+1 (017) 555-7713", "4111 1111-1111 1111"]
    texts += ["4111111111111111@mail.org", "1.2.3.4@mail.org", *pq.read_table(f"{sf0001}/documents.parquet")["text"].to_pylist()]
    for text in texts:
        assert personal_data.strict_spans(text) == plain_spans(text)
    assert personal_data.strict_spans("0" * 5_000 + ".1.1.1") == [(0, 5_006, 1)]


def test_long_runs_take_no_quadratic_time():
    for text in ("1" * 200_000, "a" * 200_000, "a." * 100_000 + "@", "1.1." * 50_000, "1 " * 50_000, "+1" * 50_000, "@a" * 50_000):
        personal_data.strict_spans(text)


def test_luhn():
    assert personal_data.luhn("4111111111111111") and not personal_data.luhn("4111111111111112")


def test_held_out_lines():
    random, weights, right, missed, wrong = Random(99), personal_data.trained(), 0, 0, 0
    for _ in range(400):
        text, spans = personal_data.training_text(random)
        strict, every = personal_data.all_spans(text, weights)
        assert set(strict) <= set(every)
        right += len(set(every) & set(spans))
        missed += len(set(spans) - set(every))
        wrong += len(set(every) - set(spans))
    assert right / (right + missed) >= 0.9 and right / (right + wrong) >= 0.95


def test_best_segmentation_by_trial_of_all():
    import numpy as np

    random = Random(5)
    for _ in range(100):
        n = random.randint(1, 6)
        spans = [(i, j) for i in range(n) for j in range(i + 1, n + 1) if random.random() < 0.7]
        scores = np.array([[random.uniform(-2, 3) for _ in range(2)] for _ in spans]).reshape(-1, 2)

        def all_totals(at):
            if at == n:
                return [0.0]
            found = all_totals(at + 1)
            for (i, j), own in zip(spans, scores):
                if i == at:
                    found = found + [s + rest for s in own for rest in all_totals(j)]
            return found

        totals = all_totals(0)
        best = personal_data.best_spans(n, [(spans, scores)])
        place = {s: k for k, s in enumerate(spans)}
        assert abs(sum(scores[place[i, j]][kind] for i, j, kind in best) - max(totals)) < 1e-9
        assert abs(personal_data.forward(n, spans, scores)[n] - np.logaddexp.reduce(totals)) < 1e-9


def test_long_list_is_found_whole():
    # A made-up phone list in one line.
    weights, entry = personal_data.trained(), "555-010-1234, "
    text = entry * 2_000
    found = personal_data.all_spans(text, weights)[1]
    assert found == [(at, at + 12, 3) for at in range(0, len(text), len(entry))]


def test_pieces_change_nothing(monkeypatch):
    random, weights = Random(3), personal_data.trained()
    lines = [" ".join(personal_data.training_text(random)[0] for _ in range(30)) for _ in range(10)]
    lines.append("1 2 3 4 (555) 010-1234 jo (at) example dot org, 4111.1111.1111.1111; " * 20)
    whole = [personal_data.all_spans(text, weights) for text in lines]
    for tokens in (1, 7, 50):
        monkeypatch.setattr(personal_data, "PIECE_TOKENS", tokens)
        assert [personal_data.all_spans(text, weights) for text in lines] == whole


def test_documents(spark):
    text = "é mail jo.do@mail.example.org or jo.do (at) example.org, call +1 (017) 555-7713."
    rows = [(1, text), (1, text), (2, None), (3, ""), (None, "from 10.0.0.1 on")]
    docs = spark.createDataFrame([(*r, 1, "x") for r in rows], "doc_id long, text string, n_ip int, spans string")
    found = personal_data.personal_data(docs).collect()
    base = "email:7:29,phone:62:79"
    assert tuple(found[0]) == tuple(found[1]) == (1, 1, 0, 0, 1, sha256(base.encode()).hexdigest(), "email:7:29,email:33:55,phone:62:79")
    assert [tuple(r)[:5] for r in found[2:]] == [(2, 0, 0, 0, 0), (3, 0, 0, 0, 0), (None, 0, 1, 0, 0)]
    assert found[2].spans == "" and found[2].base_sha256 == sha256(b"").hexdigest()
    masked = personal_data.mask_documents(docs)
    assert masked.schema == docs.schema
    assert [r.text for r in masked.collect()] == ["é mail <EMAIL> or <EMAIL>, call <PHONE>."] * 2 + [None, "", "from <IP> on"]
    assert personal_data.personal_data(docs.limit(0)).count() == 0
