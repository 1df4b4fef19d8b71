"""Quality rules that judge lines first, then documents.

Web text goes bad line by line: menus, notices, shouting, strings of symbols.
Failed lines are removed, and a document that would lose too much of its text
that way is rejected as a whole.  Notices are known by standing in many documents
beside different texts, whatever their language; other lines fail by themselves.
"""

from __future__ import annotations

from collections import Counter
from dataclasses import dataclass

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetwise.llm.workers import map_batches

SYMBOLS = "#*$%&|<>"
BLANKS = " \t\n\v\f\r"
SEPARATORS = "|»›•·"
LINE_ENDS = ".!?…:;,\"'”’»)]}。！？"


@dataclass(frozen=True)
class LineRules:
    """Limits for a line, as shares of its words, and for a document."""

    separators: float = 0.2  # menu separators
    symbols: float = 0.3  # characters of SYMBOLS
    exclamations: float = 0.3
    notice_chars: int = 200  # a notice is a short line
    notice_share: float = 0.001  # of all documents, that have it beside different texts
    notice_texts: int = 10  # the least number of such texts
    notice_spread: float = 0.5  # different texts for each document that has it: few if these are copies
    unended_words: int = 3  # so short a line without a closing mark is a label
    capital_words: int = 5  # so long a line in capitals only is shouting
    lost: float = 0.5  # share of a document's word characters in failed lines
    min_words: int = 50
    repeated: float = 0.5  # share of words in three-word windows that repeat


def notices(docs: DataFrame, rules: LineRules, text: str = "text") -> frozenset[int]:
    """Hashes of the short lines that many documents have beside different texts.

    A document's longest line stands for its text, so that lines of a document with
    many copies are no notices.  The share of documents that a notice needs bounds
    their number: with ten short lines a document, there are 10,000 at most.
    """
    lines = F.transform(F.split(text, "\n"), lambda line: F.trim(line, F.lit(BLANKS)))
    sized = docs.select(F.transform(lines, lambda line: F.struct(F.length(line).alias("size"), F.xxhash64(line).alias("line"))).alias("lines"))
    short = F.filter("lines", lambda line: line["size"].between(1, rules.notice_chars))["line"]
    beside = sized.select(F.array_max("lines")["line"].alias("text"), F.explode(F.array_distinct(short)).alias("line"))
    found = beside.groupBy("line", "text").count().groupBy("line").agg(F.count("*").alias("texts"), F.sum("count").alias("documents"))
    least = max(rules.notice_texts, rules.notice_share * docs.count())
    return frozenset(r.line for r in found.where((F.col("texts") >= least) & (F.col("texts") >= rules.notice_spread * F.col("documents"))).collect())


def is_notice(line: str, known: frozenset[int], rules: LineRules) -> bool:
    """Whether ``notices`` found this line; hashes are signed, as Spark has them."""
    if not known or len(line) > rules.notice_chars:
        return False
    digest = xxhash.xxh64_intdigest(line.encode("utf-8", "replace"), 42)
    return (digest - (digest >> 63 << 64)) in known


def line_fails(line: str, rules: LineRules) -> bool:
    """Whether a line that has a word is a menu, a label, shouting or symbols."""
    words = len(line.split())
    if sum(map(line.count, SEPARATORS)) > rules.separators * words:
        return True
    if sum(map(line.count, SYMBOLS)) > rules.symbols * words or line.count("!") > max(1, rules.exclamations * words):
        return True
    if words <= rules.unended_words and line.rstrip()[-1:] not in LINE_ENDS:
        return True
    return words >= rules.capital_words and line.isupper()


def repeated_words(words: list[bytes]) -> int:
    """Words that lie in a three-word window found twice or more in the text."""
    windows = list(zip(words, words[1:], words[2:]))
    if len(set(windows)) == len(windows):
        return 0
    found, covered, end = Counter(windows), 0, 0
    for at, window in enumerate(windows):
        if found[window] > 1:
            covered += at + 3 - max(at, end)
            end = at + 3
    return covered


def judge(text: str, rules: LineRules, known: frozenset[int] = frozenset()) -> tuple[tuple, str]:
    """The measures and verdicts of a text (columns of ``line_quality``), and its lines that stay."""
    words = text.encode("utf-8", "replace").split()
    n_words, n_repeat = len(words), repeated_words(words)
    size = len(text) - sum(map(text.count, BLANKS))
    seen, copies, lost, stay = set(), 0, 0, []
    for line in text.split("\n"):
        worded = line.strip(BLANKS)
        if worded:
            copies += line in seen
            seen.add(line)
            if line_fails(line, rules) or is_notice(worded, known, rules):
                lost += len(line) - sum(map(line.count, BLANKS))
                continue
        stay.append(line)
    base_failed = n_words < rules.min_words or n_repeat > rules.repeated * n_words
    kept = not base_failed and lost <= rules.lost * size
    measures = (n_words, size, sum(map(text.count, SYMBOLS)), copies, n_repeat, base_failed, kept, lost)
    return measures, "\n".join(stay)


MEASURES = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, base_failed boolean, kept boolean, lost_chars long"


def line_quality(docs: DataFrame, rules: LineRules = LineRules(), doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """doc_id, measures and verdict of every document.

    ``base_failed``: too few words or too many repeated ones.  ``kept``: neither
    that nor too much text in failed lines.  A null text has no words.
    """
    known = notices(docs, rules, text)
    names = [c.split()[0] for c in MEASURES.split(", ")]
    kinds = [pa.bool_() if c.endswith("boolean") else pa.int64() for c in MEASURES.split(", ")]

    def measure(batches):
        for batch in batches:
            rows = [judge(t, rules, known)[0] for t in batch.column("text").to_pylist()]
            columns = zip(*rows) if rows else [[] for _ in names]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), *(pa.array(c, k) for c, k in zip(columns, kinds))], ["doc_id", *names]
            )

    rows = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    return map_batches(rows, measure, f"doc_id long, {MEASURES}")


def clean_documents(docs: DataFrame, rules: LineRules = LineRules(), text: str = "text") -> DataFrame:
    """The documents that are kept, with all their columns, without their failed lines."""
    known = notices(docs, rules, text)

    def clean(batches):
        for batch in batches:
            at = batch.schema.get_field_index(text)
            judged = [judge(t or "", rules, known) for t in batch.column(at).to_pylist()]
            lines = pa.array([left for _, left in judged], batch.schema.field(at).type)
            yield batch.set_column(at, batch.schema.field(at), lines).filter(pa.array([m[6] for m, _ in judged], pa.bool_()))

    return map_batches(docs, clean, docs.schema)
