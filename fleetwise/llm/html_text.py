"""Main text of web pages by minimum cut.

A page is a row of text blocks.  A classifier says how much each block looks
like the article or like what surrounds it (menus, notices, adverts, comments);
its log-odds, up to a limit, are the block's capacities to the two terminals.
Neighbouring blocks, and blocks with a near common ancestor, are joined by
smoothness edges of the same order.  The minimum cut parts the article from the
rest at the least total cost, so a short line amid an article stays with it, and
a sentence between menus goes with them.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, field
from functools import lru_cache
from html import unescape
from random import Random

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetwise.llm.workers import map_batches

# Elements whose content is no text of the page.
HIDDEN = frozenset("script style title template noscript iframe object svg math select textarea button datalist audio video canvas".split())
INLINE = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark meta link q rp rt ruby s samp small span strike strong "
    "sub sup time tt u var wbr".split()
)
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
ARTICLE_TAGS = frozenset("article main".split())
# Names of these tell what else the page has, such as "home has-sidebar".
PAGE_TAGS = frozenset("html body".split())
OTHER_TAGS = frozenset("nav footer aside form menu dialog fieldset".split())
# What class and id names of elements tell, by the parts of the names.
ARTICLE_NAMES = frozenset("article content post entry story main text prose body".split())
OTHER_NAMES = frozenset(
    "ad ads advert adverts advertisement banner breadcrumb breadcrumbs comment comments consent cookie cookies discussion disqus footer gdpr header "
    "login masthead menu modal nav navbar navigation newsletter notice pagination pager popup promo promoted related replies reply responses "
    "search share sharing sidebar signup social sponsor sponsored subscribe tags toolbar widget".split()
)
TAG = re.compile(r"<(/?)([A-Za-z][^\s/>]*)")
# A quoted value can hold the sign that ends a tag.
ATTRIBUTES = re.compile(r"""[^>=]*+(?:=\s*+(?:"[^"]*+"|'[^']*+'|(?!["']))[^>=]*+)*+(?=>)""")
NAMES = re.compile(r"""(?<![\w-])(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.IGNORECASE)
NAME_PARTS = re.compile(r"[a-z]+")
MODIFIERS = re.compile(r"\b(?:has|no|with|without)[-_]\S+")
LINE_ENDS = ".!?…:;\"'”’»)"

FEATURES = (
    "bias", "article_tag", "other_tag", "article_name", "other_name", "link_share", "words", "ended", "heading", "item", "copyright", "outside",
)
# Log-odds beyond this count as this much: no block alone is surer than its surroundings can be.
SURE = 4.0
# Ancestors up to which blocks are close in the page's tree, the block's own element included.
NEAR = 3


@dataclass(slots=True)
class Element:
    """An open element and what it and those around it say about their text."""

    tag: str
    holder: Element | None = None
    article: bool = False
    article_tag: bool = False
    other_tag: bool = False
    article_name: bool = False
    other_name: bool = False

    def kind(self) -> tuple[bool, ...]:
        return self.article, self.other_tag, self.article_name, self.other_name


@dataclass(slots=True)
class Block:
    """A piece of text without a block element's border in it."""

    parent: Element
    parts: list[str] = field(default_factory=list)
    linked: int = 0

    def text(self) -> str:
        return " ".join(unescape("".join(self.parts)).split())


def child(parent: Element, tag: str, attributes: str) -> Element:
    names = " ".join(found[1] or found[2] or found[3] or "" for found in NAMES.finditer(attributes)).lower()
    if tag in PAGE_TAGS:
        parts = set()
    elif tag in ARTICLE_TAGS:
        parts = set(names.split())
    else:
        parts = set(NAME_PARTS.findall(MODIFIERS.sub(" ", names)))
    named_article = not parts.isdisjoint(ARTICLE_NAMES)
    # The header of an article is part of it.
    if named_article or parent.article_name or parent.article_tag:
        parts.discard("header")
    other_tag = tag in OTHER_TAGS or tag == "header" and not parent.article_tag
    other_name = not parts.isdisjoint(OTHER_NAMES)
    # A sidebar or notice within an article is no longer the article, nor is a comment that is one itself.
    within = not other_tag and not other_name
    return Element(
        tag,
        parent,
        within and (parent.article or tag == "article"),
        within and (parent.article_tag or tag in ARTICLE_TAGS),
        parent.other_tag or other_tag,
        parent.article_name and within or named_article,
        parent.other_name or other_name,
    )


def blocks(html: str) -> list[Block]:
    """The text blocks of a page in order, each with the element that holds it."""
    stack, opened = [Element("")], {}
    found = [Block(stack[0])]
    at, links = 0, 0
    while at < len(html):
        sign = html.find("<", at)
        if sign < 0:
            sign = len(html)
        if sign > at:
            found[-1].parts.append(html[at:sign])
            found[-1].linked += (sign - at) * (links > 0)
        if sign == len(html):
            break
        tag = TAG.match(html, sign)
        if not tag:
            if html.startswith("<!--", sign):
                end = html.find("-->", sign + 4)
                at = len(html) if end < 0 else end + 3
            elif html[sign + 1 : sign + 2] in ("!", "?", "/"):
                end = html.find(">", sign)
                at = len(html) if end < 0 else end + 1
            else:
                found[-1].parts.append("<")
                at = sign + 1
            continue
        # A quote that never closes is an ordinary character.
        whole = ATTRIBUTES.match(html, tag.end())
        end = whole.end() if whole else html.find(">", tag.end())
        if end < 0:
            break
        closing, name, attributes = tag[1], tag[2].lower(), html[tag.end() : end]
        at = end + 1
        if name == "a":
            links = 0 if closing else 1
        if name in INLINE:
            continue
        if name in HIDDEN:
            if not closing and not attributes.endswith("/"):
                close = re.compile(f"</{name}", re.IGNORECASE).search(html, at)
                at = html.find(">", close.end()) + 1 if close else len(html)
                at = at or len(html)
            continue
        links = 0
        if closing:
            if opened.get(name):
                while (last := stack.pop()).tag != name:
                    opened[last.tag] -= 1
                opened[name] -= 1
        elif name not in VOID:
            if name in ("p", "li") and stack[-1].tag == name:
                stack.pop()
                opened[name] -= 1
            stack.append(child(stack[-1], name, attributes))
            opened[name] = opened.get(name, 0) + 1
        found.append(Block(stack[-1]))
    return found


def texts_of(html: str) -> tuple[list[Block], list[str], list[list[float]]]:
    """The page's blocks that have text, the texts, and what the classifier sees of them."""
    found = [(b, t) for b in blocks(html) if b.parts and (t := b.text())]
    has_article = any(b.parent.article and not b.parent.other_tag and not b.parent.other_name for b, _ in found)
    return [b for b, _ in found], [t for _, t in found], [features(b, t, has_article) for b, t in found]


def features(block: Block, text: str, has_article: bool) -> list[float]:
    """What the classifier sees of a block, in the order of FEATURES."""
    own, words = block.parent, text.count(" ") + 1
    return [
        1.0, own.article_tag, own.other_tag, own.article_name, own.other_name, min(1.0, block.linked / len(text)), min(words, 50) / 10,
        text[-1] in LINE_ENDS, own.tag in ("h1", "h2", "h3", "h4", "h5", "h6"), own.tag in ("li", "td", "th", "dt", "dd"),
        "©" in text and not own.article_tag, has_article and not own.article,
    ]


def source_side(scores: list[float], edges: list[tuple[int, int, float]]) -> list[bool]:
    """Nodes on the source's side of the minimum cut.

    A positive score is a node's capacity from the source, a negative one its
    capacity to the sink.  Flow is pushed along shortest paths, level by level.
    """
    n = len(scores)
    spare = list(scores)
    to: list[int] = []
    room: list[float] = []
    leaving: list[list[int]] = [[] for _ in range(n)]
    for a, b, capacity in edges:
        leaving[a].append(len(to))
        leaving[b].append(len(to) + 1)
        to += b, a
        room += capacity, capacity
    while True:
        level = [0 if s > 1e-9 else -1 for s in spare]
        queue = [i for i in range(n) if level[i] == 0]
        reached = False
        for i in queue:
            for e in leaving[i]:
                if room[e] > 1e-9 and level[to[e]] < 0:
                    level[to[e]] = level[i] + 1
                    reached |= spare[to[e]] < -1e-9
                    queue.append(to[e])
        if not reached:
            return [x >= 0 for x in level]
        turn = [0] * n
        for start in range(n):
            path: list[int] = []
            at = start
            while level[start] == 0 and spare[start] > 1e-9:
                if spare[at] < -1e-9:
                    flow = min(spare[start], -spare[at], *(room[e] for e in path))
                    for e in path:
                        room[e] -= flow
                        room[e ^ 1] += flow
                    spare[start] -= flow
                    spare[at] += flow
                    path, at = [], start
                elif turn[at] < len(leaving[at]):
                    e = leaving[at][turn[at]]
                    if room[e] > 1e-9 and level[to[e]] == level[at] + 1:
                        path.append(e)
                        at = to[e]
                    else:
                        turn[at] += 1
                elif path:
                    at = to[path.pop() ^ 1]
                    turn[at] += 1
                else:
                    break


def smoothness(found: list[Block], adjacent: float, related: float) -> list[tuple[int, int, float]]:
    """Edges between neighbours, and between each block and the last one before it with a near common ancestor.

    The farther up the common ancestor, the weaker the edge.  So is one between blocks
    whose elements say different things of them.
    """
    edges: list[tuple[int, int, float]] = []
    last: dict[int, int] = {}

    def join(a: int, b: int, weight: float) -> None:
        edges.append((a, b, weight if found[a].parent.kind() == found[b].parent.kind() else weight / 4))

    for i, block in enumerate(found):
        if i:
            join(i - 1, i, adjacent)
        holder, weight, joined = block.parent, related, False
        for _ in range(NEAR):
            if holder is None or holder.tag in PAGE_TAGS or not holder.tag:
                break
            if not joined and id(holder) in last:
                join(last[id(holder)], i, weight)
                joined = True
            last[id(holder)] = i
            holder, weight = holder.holder, weight / 2
    return edges


def main_text(html: str, weights: np.ndarray, adjacent: float = 1.0, related: float = 2.0) -> str:
    """The article's blocks, joined by one space; empty if there is none."""
    found, texts, seen = texts_of(html)
    if not found:
        return ""
    scores = np.clip(np.array(seen, float) @ weights, -SURE, SURE).tolist()
    return " ".join(t for t, main in zip(texts, source_side(scores, smoothness(found, adjacent, related))) if main)


# Marks text of made-up pages that is not the article's.
OTHER_MARK = "\u2063"


def training_page(random: Random) -> str:
    """A made-up page in one of many layouts; text outside its article is marked."""

    def prose(words: int, mark: str = "") -> str:
        text = " ".join("".join(random.choice(("an", "the", "or", "lin", "mo", "tes", "ka")) for _ in range(random.randint(1, 3))) for _ in range(words))
        return f"{mark}{text}{random.choice(('.', '.', '.', '!', '?', ' '))}"

    def links(n: int) -> str:
        return "".join(f'<li><a href="/{i}">{OTHER_MARK}{prose(random.randint(1, 3))[:-1]}</a></li>' for i in range(n))

    few, some, many = (lambda: random.randint(3, 15)), (lambda: random.randint(5, 30)), (lambda: random.randint(5, 80))
    name = lambda names: random.choice(("class", "id")) + f'="{random.choice(sorted(names))}"'
    if random.random() < 0.1:
        # A page may be no more than a few words.
        return f"<p>{prose(random.randint(1, 5))[:-1]}</p>"
    others = [
        lambda: f"<nav><ul>{links(few())}</ul></nav>",
        lambda: f"<div {name(OTHER_NAMES)}><ul>{links(few())}</ul></div>",
        lambda: f"<div {name(OTHER_NAMES)}>{prose(some(), OTHER_MARK)}</div>",
        lambda: f"<section {name(OTHER_NAMES)}>" + "".join(f"<p>{prose(some(), OTHER_MARK)}</p>" for _ in range(few())) + "</section>",
        lambda: f"<aside><p>{prose(some(), OTHER_MARK)}</p></aside>",
        lambda: f"<header><p>{prose(few(), OTHER_MARK)}</p></header>",
        lambda: f"<form><p>{prose(few(), OTHER_MARK)}</p><input></form>",
        lambda: f"<ul>{links(few())}</ul>",
    ]
    # Readers' comments often bear no name; then only an article element before them tells.
    comments = "<div>" + "".join(f"<div><p>{prose(some(), OTHER_MARK)}</p></div>" for _ in range(random.randint(0, 4))) + "</div>"
    start, end = random.choice(
        (
            ("<article>", "</article>"), ("<article>", f"</article>{comments}"), ("<main><article>", f"</article>{comments}</main>"),
            ("<main>", "</main>"), (f"<div {name(ARTICLE_NAMES)}>", "</div>"), ("<div>", "</div>"), ("", ""),
        )
    )
    body = f"<h1>{prose(random.randint(2, 9))[: random.choice((None, -1))]}</h1>"
    for _ in range(random.randint(2, 12)):
        kind = random.random()
        if kind < 0.8:
            body += f"<p>{prose(random.choice((many(), random.randint(1, 5))))}</p>"
        elif kind < 0.9:
            body += "<ul>" + "".join(f"<li>{prose(few())}</li>" for _ in range(3)) + "</ul>"
        elif kind < 0.93 and start not in ("", "<div>"):
            body += f"<ul>{links(few())}</ul>".replace(OTHER_MARK, "")
        else:
            body += random.choice(others[2:5])()
    around = [random.choice(others)() for _ in range(random.randint(1, 5))]
    at = random.randint(0, len(around))
    foot_tag = random.choice(("footer", "footer", "div"))
    foot = f"<{foot_tag}>{OTHER_MARK}&copy; {prose(few())}</{foot_tag}>"
    return "".join(["<html><body>", *around[:at], start, body, end, *around[at:], foot, "</body></html>"])


@lru_cache(maxsize=1)
def trained(pages: int = 300, rounds: int = 400, seed: int = 5) -> np.ndarray:
    """Weights of a logistic classifier fitted on the blocks of ``pages`` made-up pages."""
    random, rows, labels = Random(seed), [], []
    for _ in range(pages):
        found, _, seen = texts_of(training_page(random))
        rows += seen
        labels += [OTHER_MARK not in "".join(block.parts) for block in found]
    x, y = np.array(rows, float), np.array(labels, float)
    weights, step = np.zeros(len(FEATURES)), np.full(len(FEATURES), 1e-6)
    for _ in range(rounds):
        gradient = x.T @ (y - 1 / (1 + np.exp(-x @ weights))) - 0.1 * weights
        step += gradient**2
        weights += gradient / np.sqrt(step)
    return weights


def extract_text(pages: DataFrame, page_id: str = "page_id", url: str = "url", html: str = "html") -> DataFrame:
    """page_id, url, text and n_chars of every page; a null page has no text."""
    weights = trained()

    def extract(batches):
        for batch in batches:
            texts = [main_text(h, weights) for h in batch.column("html").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())],
                ["page_id", "url", "text", "n_chars"],
            )

    rows = pages.select(F.col(page_id).cast("long").alias("page_id"), F.col(url).alias("url"), F.coalesce(F.col(html), F.lit("")).alias("html"))
    return map_batches(rows, extract, "page_id long, url string, text string, n_chars long")
