"""Personal data in whole texts: e-mail and IP addresses, card and phone numbers.

Strict patterns find what is written by the book.  A semi-Markov conditional
random field adds the rest (``name (at) host dot org``, phone numbers without a
country code, card numbers with dots): it scores whole candidate spans by
features of the whole span, and dynamic programming over spans of bounded length
picks boundaries and kinds together.
"""

from __future__ import annotations

import re
from array import array
from bisect import bisect_left
from collections.abc import Iterable, Iterator
from functools import lru_cache
from hashlib import sha256
from random import Random

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetwise.llm.workers import map_batches

KINDS = ("email", "ip", "card", "phone")
# Longest span in tokens: a card number written digit by digit.
LONGEST = 37
# Candidates that start in so many tokens are held at a time.
PIECE_TOKENS = 4_000

AT = re.compile("@")
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
# A run of digits can only start a match at its first digit, or the search would
# take quadratic time on long runs.
IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
NOT_DIGIT = re.compile(r"[^0-9]+")

SEED = re.compile(r"[0-9@][0-9@ ().+\-]*|[(\[{] ?at ?[)\]}]")
WRITTEN_AT = re.compile(r"@|(?<=[(\[{])at(?=[)\]}])|(?<=[(\[{] )at(?= [)\]}])")
TOKEN = re.compile(r"[^\W\d_]+|[0-9]+|\s+|[^\w\s]|_|\w")
WRITTEN_EMAIL = re.compile(
    r"[A-Za-z0-9._%+-]+ ?(?:@|[(\[{] ?at ?[)\]}]) ?[A-Za-z0-9-]+(?: ?(?:\.|[(\[{] ?dot ?[)\]}]| dot ) ?[A-Za-z0-9-]+)+"
)
Span = tuple[int, int, int]


def luhn(digits: str) -> bool:
    """Whether the card check digit is right."""
    odd, even = digits[-1::-2], digits[-2::-2]
    return (sum(map(int, odd)) + sum(sum(divmod(2 * int(d), 10)) for d in even)) % 10 == 0


def by_start_and_kind(span: Span) -> tuple[int, int]:
    return span[0], span[2]


def strict_spans(text: str) -> list[Span]:
    """(start, end, kind number) of all that the patterns find, by start and kind."""
    found: list[Span] = []
    after = 0
    for at in AT.finditer(text):
        start = at.start()
        while start > after and text[start - 1] in LOCAL:
            start -= 1
        if start < at.start() and (domain := DOMAIN.match(text, at.end())):
            found.append((start, domain.end(), 0))
            after = domain.end()
    for m in IP.finditer(text):
        if all(len(p) <= 3 and int(p or 0) <= 255 for p in (part.lstrip("0") for part in m[0].split("."))):
            found.append((m.start(), m.end(), 1))
    for m in CARD.finditer(text):
        if 14 <= len(digits := NOT_DIGIT.sub("", m[0])) <= 19 and luhn(digits):
            found.append((m.start(), m.end(), 2))
    if "+" in text:
        for m in PHONE.finditer(text):
            if 10 <= len(NOT_DIGIT.sub("", m[0])) <= 15:
                found.append((m.start(), m.end(), 3))
    return sorted(found, key=by_start_and_kind)


FEATURES = (
    "bias", "tokens", "strict_email", "written_email", "four_numbers", "parts_to_255", "digits_14_to_19", "luhn", "even_groups",
    "digits_10_to_15", "digits_7_to_9", "plus", "area_in_brackets", "phone_groups", "other_letters", "odd_marks",
    "touches_word", "touches_number", "money_or_date",
)


def span_features(text: str, start: int, end: int) -> list[float]:
    """Features of the whole span, in the order of FEATURES."""
    span = text[start:end]
    groups = re.findall("[0-9]+", span)
    digits = sum(map(len, groups))
    mail = WRITTEN_EMAIL.fullmatch(span) is not None
    letters = any(c.isalpha() for c in span)
    four = re.fullmatch(r"[0-9]{1,3}(?: ?\. ?[0-9]{1,3}){3}", span) is not None
    sizes = [len(g) for g in groups]
    before, behind = text[start - 1 : start], text[end : end + 1]
    return [
        1.0,
        len(span) / 20,
        mail and "@" in span and " " not in span,
        mail,
        four,
        four and all(int(g) <= 255 for g in groups),
        not letters and 14 <= digits <= 19,
        not letters and 14 <= digits <= 19 and luhn("".join(groups)),
        len(set(sizes[:-1])) <= 1 and digits >= 14,
        not letters and 10 <= digits <= 15,
        not letters and 7 <= digits <= 9,
        span[:1] == "+",
        re.match(r"(?:\+?[0-9]{1,3} ?)?\([0-9]{2,4}\)", span) is not None,
        2 <= len(groups) <= 5 and all(2 <= s <= 4 for s in sizes[1:]) and not letters,
        letters and not mail,
        re.search(r"[^\w\s@.()\[\]{}+-]|[\s.-]{2}|\n", span) is not None,
        before.isalpha() or behind.isalpha(),
        re.search(r"[0-9][ .,-]?\Z", text[max(0, start - 2) : start]) is not None or re.match(r"[ .,-]?[0-9]", text[end : end + 2]) is not None,
        re.match(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", span) is not None or text[max(0, start - 2) : start].strip() in ("$", "€", "£"),
    ]


def token_bounds(text: str, start: int, end: int) -> array:
    """Where the tokens of a stretch start, and its end; every character is in a token."""
    return array("q", [start]) + array("q", (m.end() for m in TOKEN.finditer(text, start, end)))


def candidates(text: str, bounds: array) -> tuple[list[tuple[int, int]], np.ndarray]:
    """Candidate spans as token numbers, by first token, and their features.

    A span starts and ends with a letter, a digit or an outer bracket or plus, and
    holds at least seven digits, four numbers or an at sign.
    """
    tokens = list(zip(bounds, bounds[1:]))
    spans, rows = [], []
    opens = [text[a].isalnum() or text[a] in "+(" for a, _ in tokens]
    closes = [text[b - 1].isalnum() for _, b in tokens]
    digits = np.cumsum([0, *(b - a if text[a].isdecimal() else 0 for a, b in tokens)])
    # A closing bracket may stand behind the last token.
    ats = [m.start() for m in WRITTEN_AT.finditer(text, bounds[0], bounds[-1] + 2)]
    ats = np.searchsorted(np.array(ats), bounds) if ats else None
    for i in range(len(tokens)):
        if not opens[i]:
            continue
        for j in range(i, min(len(tokens), i + LONGEST)):
            if digits[j + 1] - digits[i] > 24 or "\n" in text[tokens[j][0] : tokens[j][1]]:
                break
            if not closes[j]:
                continue
            mail = ats is not None and ats[j + 1] > ats[i]
            n = digits[j + 1] - digits[i]
            if mail or (n >= 7 or n >= 4 and text.count(".", tokens[i][0], tokens[j][1]) >= 3):
                spans.append((i, j + 1))
                rows.append(span_features(text, tokens[i][0], tokens[j][1]))
    return spans, np.array(rows, float).reshape(-1, len(FEATURES))


def forward(n: int, spans: list[tuple[int, int]], scores: np.ndarray) -> np.ndarray:
    """Log-sum over all segmentations of each prefix; a token outside spans scores 0."""
    ending: list[list[int]] = [[] for _ in range(n + 1)]
    for k, (_, j) in enumerate(spans):
        ending[j].append(k)
    alpha = np.zeros(n + 1)
    for j in range(1, n + 1):
        terms = [alpha[j - 1]]
        for k in ending[j]:
            terms.extend(alpha[spans[k][0]] + scores[k])
        alpha[j] = np.logaddexp.reduce(terms)
    return alpha


def scored_candidates(text: str, bounds: array, weights: np.ndarray) -> Iterator[tuple[list[tuple[int, int]], np.ndarray]]:
    """The candidate spans of a stretch of any length and their scores, piece by piece.

    A piece has the spans that start in it, also those that end behind it.
    """
    for first in range(0, len(bounds) - 1, PIECE_TOKENS):
        spans, rows = candidates(text, bounds[first : first + PIECE_TOKENS + LONGEST])
        own = bisect_left(spans, (PIECE_TOKENS, 0))
        yield [(first + i, first + j) for i, j in spans[:own]], rows[:own] @ weights.T


def best_spans(n: int, pieces: Iterable[tuple[list[tuple[int, int]], np.ndarray]]) -> list[tuple[int, int, int]]:
    """(first token, end token, kind) of the best segmentation.

    ``pieces`` has spans and their scores, by first token over all pieces.
    """
    best, back, kinds = array("d", [0.0]) * (n + 1), array("q", [-1]) * (n + 1), bytearray(n + 1)
    settled = 0

    def settle(end: int) -> None:
        nonlocal settled
        for j in range(settled + 1, end + 1):
            if best[j] <= best[j - 1]:
                best[j], back[j] = best[j - 1], -1
        settled = max(settled, end)

    for spans, scores in pieces:
        for (i, j), score, kind in zip(spans, scores.max(axis=1).tolist(), scores.argmax(axis=1).tolist()):
            settle(i)
            if (s := best[i] + score) > best[j]:
                best[j], back[j], kinds[j] = s, i, kind
    settle(n)
    found, j = [], n
    while j > 0:
        if back[j] < 0:
            j -= 1
        else:
            found.append((back[j], j, kinds[j]))
            j = back[j]
    return found[::-1]


def training_text(random: Random) -> tuple[str, list[Span]]:
    """A made-up line with personal data in many notations and numbers that are none, and its spans."""
    word = lambda: "".join(random.choice(("an", "the", "or", "lin", "mo", "tes", "ka", "ver", "é", "no")) for _ in range(random.randint(1, 4)))
    digits = lambda n: "".join(str(random.randrange(10)) for _ in range(n))

    def email() -> str:
        at = random.choice(("@", "@", "@", " @ ", " (at) ", "(at)", " [at] "))
        dot = "." if "@" in at else random.choice((".", " dot ", " (dot) ", "."))
        name = random.choice((f"{word()}.{word()}", f"{word()}{digits(2)}", word(), f"{word()}.{digits(2)}"))
        return re.sub("é", "e", f"{name}{at}{random.choice((word(), 'mail' + digits(1)))}{dot}{random.choice(('com', 'org', 'example.com', 'net'))}")

    def card() -> str:
        number, gap = next(n for n in iter(lambda: digits(16), "") if luhn(n)), random.choice(("", "", " ", "-", ".", " - "))
        return gap.join(number[i : i + 4] for i in range(0, 16, 4))

    def phone() -> str:
        a, b, c = digits(3), digits(3), digits(4)
        return random.choice((f"+1 ({a}) {b}-{c}", f"({a}) {b}-{c}", f"{a}-{b}-{c}", f"+{digits(2)} {a} {b} {c}", f"{a}.{b}.{c}"))

    kinds = (email, lambda: ".".join(str(random.randrange(256)) for _ in range(4)), card, phone)
    others = (
        lambda: digits(random.randint(1, 9)), lambda: f"20{digits(2)}-0{random.randint(1, 9)}-{random.randint(10, 28)}", lambda: f"version {digits(1)}.{digits(1)}",
        lambda: next(n for n in iter(lambda: digits(16), "") if not luhn(n)), lambda: f"${digits(3)},{digits(3)}", lambda: digits(random.randint(20, 30)), lambda: f"{digits(1)}.{digits(2)}.{digits(1)}", lambda: f"{word()}@{word()}",
        lambda: f"{digits(3)}.{random.randint(256, 999)}.{digits(2)}.{digits(3)}", lambda: f'token = "{random.randbytes(20).hex()}"', lambda: f"{digits(4)} {word()} {digits(4)}",
    )
    text, spans = word(), []
    for _ in range(random.randint(1, 2)):
        text += random.choice((" ", ". ", ", ")) + word() + " "
        if random.random() < 0.65:
            kind = random.randrange(len(KINDS))
            value = kinds[kind]()
            spans.append((len(text), len(text) + len(value), kind))
            text += value
        else:
            text += random.choice(others)()
        text += random.choice((" ", ". ", ", ", "!! ", "*** ", ".\n")) + word()
    return text, spans


@lru_cache(maxsize=1)
def trained(rows: int = 500, rounds: int = 60, seed: int = 7) -> np.ndarray:
    """Weights (kinds x features) fitted by gradient ascent on ``rows`` made-up lines."""
    random, cases = Random(seed), []
    for _ in range(rows):
        text, spans = training_text(random)
        bounds = token_bounds(text, 0, len(text))
        found, rows_ = candidates(text, bounds)
        place = {(bounds[i], bounds[j]): k for k, (i, j) in enumerate(found)}
        truth = [(place[a, b], kind) for a, b, kind in spans if (a, b) in place]
        if found:
            cases.append((len(bounds) - 1, found, rows_, truth))
    weights, step = np.zeros((len(KINDS), len(FEATURES))), np.full((len(KINDS), len(FEATURES)), 1e-6)
    for _ in range(rounds):
        gradient = -0.02 * weights
        for n, spans, rows_, truth in cases:
            scores = rows_ @ weights.T
            alpha = forward(n, spans, scores)
            mirrored = [(n - j, n - i) for i, j in spans]
            beta = forward(n, mirrored, scores)[::-1]
            around = np.array([alpha[i] + beta[j] for i, j in spans]) - alpha[n]
            gradient -= np.exp(scores + around[:, None]).T @ rows_
            for k, kind in truth:
                gradient[kind] += rows_[k]
        step += gradient**2
        weights += gradient / np.sqrt(step)
    return weights


def regions(text: str) -> list[tuple[int, int]]:
    """Stretches of text around figures and at signs, the only places where spans can be."""
    found: list[list[int]] = []
    for m in SEED.finditer(text):
        mail = "@" in m[0] or m[0][0] in "([{"
        if mail or sum(map(str.isdecimal, m[0])) >= 4 or m[0].endswith("."):
            far = 64 if mail else 12
            start, end = max(0, m.start() - far), min(len(text), m.end() + far)
            if found and start <= found[-1][1]:
                found[-1][1] = max(end, found[-1][1])
            else:
                found.append([start, end])
    return [(start, end) for start, end in found]


def all_spans(text: str, weights: np.ndarray) -> tuple[list[Span], list[Span]]:
    """The strict spans, and these with the model's spans that overlap none of them."""
    strict = strict_spans(text)
    taken = sorted((a, b) for a, b, _ in strict)
    added = []
    for start, end in regions(text):
        bounds = token_bounds(text, start, end)
        for i, j, kind in best_spans(len(bounds) - 1, scored_candidates(text, bounds, weights)):
            added.append((bounds[i], bounds[j], kind))
    free, at = [], 0
    for a, b, kind in added:
        while at < len(taken) and taken[at][1] <= a:
            at += 1
        if at == len(taken) or taken[at][0] >= b:
            free.append((a, b, kind))
    return strict, sorted(strict + free, key=by_start_and_kind)


def written(spans: list[Span]) -> str:
    """kind:start:end of each span (code points, end exclusive), comma-joined."""
    return ",".join(f"{KINDS[kind]}:{a}:{b}" for a, b, kind in spans)


def personal_data(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """What each whole text holds: counts of strict spans, their digest, and all spans.

    ``n_<kind>`` and ``base_sha256`` cover the strict patterns; ``spans`` has those
    and the model's.  A null text is an empty one and holds nothing.
    """
    weights = trained()

    def find(batches):
        for batch in batches:
            found = [all_spans(t, weights) for t in batch.column("text").to_pylist()]
            counts = [pa.array([sum(k == kind for _, _, k in strict) for strict, _ in found], pa.int64()) for kind in range(len(KINDS))]
            digests = pa.array([sha256(written(strict).encode()).hexdigest() for strict, _ in found], pa.string())
            spans = pa.array([written(every) for _, every in found], pa.string())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), *counts, digests, spans], ["doc_id", *(f"n_{k}" for k in KINDS), "base_sha256", "spans"]
            )

    rows = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    return map_batches(rows, find, f"doc_id long, {', '.join(f'n_{k} long' for k in KINDS)}, base_sha256 string, spans string")


def masked(text: str, spans: list[Span]) -> str:
    """The text with each span replaced by its kind, such as ``<EMAIL>``; overlapping spans as one."""
    parts, at = [], 0
    for a, b, kind in spans:
        if a >= at:
            parts += text[at:a], f"<{KINDS[kind].upper()}>"
        at = max(at, b)
    return "".join([*parts, text[at:]])


def mask_documents(docs: DataFrame, text: str = "text") -> DataFrame:
    """The documents with all their columns and with personal data masked in ``text``."""
    weights = trained()

    def mask(batches):
        for batch in batches:
            at = batch.schema.get_field_index(text)
            clean = [t and masked(t, all_spans(t, weights)[1]) for t in batch.column(at).to_pylist()]
            yield batch.set_column(at, batch.schema.field(at), pa.array(clean, batch.schema.field(at).type))

    return map_batches(docs, mask, docs.schema)
