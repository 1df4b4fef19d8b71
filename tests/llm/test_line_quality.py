"""Quality rules: measures against plain counting, verdicts against labels."""

import re
from collections import Counter

from fleetwise.llm import line_quality

WORD = re.compile("[^\x20\x09-\x0d]+")
PROSE = "\n".join(" ".join(f"word{i}{j}" for j in range(20)) + "." for i in range(5))


def counted(text):
    words = WORD.findall(text)
    windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    found = Counter(windows)
    repeated = {i + k for i, w in enumerate(windows) if found[w] > 1 for k in range(3)}
    seen, copies = set(), 0
    for line in text.split("\n"):
        if WORD.search(line):
            copies += line in seen
            seen.add(line)
    failed = len(words) < 50 or 100 * len(repeated) > 50 * len(words)
    return len(words), sum(map(len, words)), len(re.findall("[#*$%&|<>]", text)), copies, len(repeated), failed


def test_measures(spark, data_root):
    odd = ["", " \n\t", "a a a a", "a b c a b c d", "x\ny\nx\n\n\nx\r\nx\r", "é ü \x85 \x1c", "a b a b a b a " * 30, PROSE]
    rows = [(i, t, True, "x") for i, t in enumerate([*odd, None])] + [(None, PROSE, False, None), (0, "", None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, kept boolean, n_words string")
    real = spark.read.parquet(f"{data_root}/odd/documents.parquet")
    for table in (docs, real):
        found = line_quality.line_quality(table).collect()
        texts = [r.text for r in table.collect()]
        assert [tuple(r)[1:7] for r in found] == [counted(t or "") for t in texts]
        assert not any(r.kept and r.base_failed for r in found)
    assert line_quality.line_quality(docs.limit(0)).count() == 0


def test_verdicts_agree_with_labels(spark, data_root):
    folder = f"{data_root}/sf0.1"
    rows = line_quality.line_quality(spark.read.parquet(f"{folder}/documents.parquet")).where("NOT base_failed")
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    right = rows.join(labels, "doc_id").selectExpr("avg(int(kept = (quality = 1)))").first()[0]
    assert right >= 0.98


def test_failed_lines_go(spark):
    menu, label, shout = "Home | News | Sport | About", "Read more", "BUY ALL OF THIS RIGHT NOW."
    rows = [(1, f"{menu}\n{PROSE}\n\n{label}\n{shout}", 5), (2, "\n".join([menu] * 3 + [f"{i} | {i + 1} | {i + 2}" for i in range(60)]), 5), (3, PROSE, None), (4, None, 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, kept int")
    kept = line_quality.clean_documents(docs)
    assert kept.schema == docs.schema
    assert [tuple(r) for r in kept.collect()] == [(1, f"{PROSE}\n", 5), (3, PROSE, None)]


def article(number):
    return "\n".join(" ".join(f"a{number}w{i}x{j}" for j in range(12)) + "." for i in range(6))


def test_notices_of_any_language_go(spark):
    notices = ["This site uses cookies.", "Diese Seite verwendet Cookies.", "Ce site utilise des cookies.", "Este sitio usa cookies, según la ley.", "当サイトはクッキーを使用します。"]
    rows = [(i, f"{article(i)}\n  {notices[i % 5]}\r") for i in range(60)]
    kept = line_quality.clean_documents(spark.createDataFrame(rows, "doc_id long, text string"))
    assert {r.doc_id: r.text for r in kept.collect()} == {i: article(i) for i in range(60)}


def test_copies_and_rare_lines_are_no_notices(spark):
    copies = [(i, article(0)) for i in range(50)]
    near = [(100 + i, article(1).replace("a1w2x3", f"edit{i}") if i % 3 == 0 else article(1)) for i in range(60)]
    rare = [(200 + i, f"{article(i)}\nThis stands in nine texts.") for i in range(2, 11)]
    docs = spark.createDataFrame([*copies, *near, *rare, (None, None)], "doc_id long, text string")
    assert line_quality.notices(docs, line_quality.LineRules()) == frozenset()
    kept = line_quality.clean_documents(docs)
    assert sorted(map(tuple, kept.collect())) == sorted(copies + near + rare)


def test_share_of_documents_decides(spark):
    rows = [(i, f"{article(i)}\nKnown to some." if i < 40 else article(i)) for i in range(400)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = [len(line_quality.notices(docs, line_quality.LineRules(notice_share=share))) for share in (0.1, 0.11)]
    assert found == [1, 0]
