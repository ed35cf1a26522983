"""Main text of web pages: a linear-chain conditional random field over the blocks of a page.

A block is a run of text that no block-level tag interrupts. Each is judged by the tags and names of
the elements around it and by its text, and together with the blocks next to it.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Iterator
from functools import lru_cache
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

#: Elements inside a line of text.
INLINE = frozenset(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd mark q ruby rb rp rt s samp small span strike strong sub sup time tt u var wbr".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())

#: Elements whose content is never shown as text of the page.
HIDDEN = frozenset("script style template noscript head title svg iframe object canvas audio video math".split())

#: Every other tag ends a block.
WITHIN = INLINE | HIDDEN

#: Elements that end an open one of the same kind, and the elements that such an end doesn't reach beyond.
ENDED_BY = {"li": ("li",), "dt": ("dt", "dd"), "dd": ("dt", "dd"), "tr": ("tr", "td", "th"), "td": ("td", "th"), "th": ("td", "th"), "option": ("option",)}
LIMITS = frozenset("ul ol dl table select button td th body".split())

_NAME = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_WORD, _DIGIT, _END = re.compile(r"\w+"), re.compile(r"\d"), re.compile(r"[.!?:;…。]\W*$")

#: Nested elements beyond this depth are still read, but no longer told apart by name.
MAX_DEPTH = 200


class Blocks(HTMLParser):
    """Collects the blocks of a page as (elements around it, container number, text, characters in links)."""

    def __init__(self, page: str):
        super().__init__(convert_charrefs=True)
        self.open, self.blocks, self.parts, self.linked = [], [], [], 0
        self.hidden, self.links, self.containers, self.count = 0, 0, 0, Counter()
        self.feed(page)
        self.close()
        self.end_block()

    def end_block(self) -> None:
        if self.parts:
            text = " ".join("".join(self.parts).split())
            if text:
                around = tuple(e[1] for e in self.open[:MAX_DEPTH] if e[1])
                # Blocks side by side share the element that holds the one they lie in.
                holders = [e[2] for e in self.open[-MAX_DEPTH:] if e[0] not in WITHIN]
                self.blocks.append((around, holders[-2] if len(holders) > 1 else 0, text, self.linked))
            self.parts, self.linked = [], 0

    def handle_starttag(self, tag: str, attributes: list) -> None:
        if tag == "br":
            self.parts.append(" ")
        if tag not in WITHIN:
            self.end_block()
            self._imply_ends(tag)
        if tag in VOID:
            return
        names = " ".join(v for k, v in attributes if k in ("class", "id", "role", "itemprop") and v)
        self.open.append((tag, () if tag in WITHIN else (tag, names[:200]), self.containers))
        self.count[tag] += 1
        self.containers += 1
        self.hidden += tag in HIDDEN
        self.links += tag == "a"

    def _imply_ends(self, tag: str) -> None:
        """End a paragraph, list item or table cell that the page leaves open."""
        ended = ENDED_BY.get(tag, ()) + (() if tag in ENDED_BY else ("p",))
        for k in range(len(self.open) - 1, max(len(self.open) - 1 - MAX_DEPTH, -1), -1):
            if self.open[k][0] in ended:
                self._cut(k)
                if tag != "tr":
                    break
            elif self.open[k][0] in LIMITS:
                break

    def _cut(self, k: int) -> None:
        for tag, _, _ in self.open[k:]:
            self.count[tag] -= 1
            self.hidden -= tag in HIDDEN
            self.links -= tag == "a"
        del self.open[k:]

    def handle_endtag(self, tag: str) -> None:
        if tag not in WITHIN:
            self.end_block()
        if not self.count[tag]:
            return None
        for k in range(len(self.open) - 1, -1, -1):
            if self.open[k][0] == tag:
                return self._cut(k)
            if tag in INLINE and self.open[k][0] not in INLINE:
                return None

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        return self.parse_bogus_comment(i)

    def handle_data(self, data: str) -> None:
        if not self.hidden:
            self.parts.append(data)
            if self.links:
                self.linked += len(data)


@lru_cache(1 << 14)
def around_features(around: tuple) -> tuple[str, ...]:
    """What the elements around a block say: their tags and names, and which tag lies in which."""
    found = set()
    tags = list(dict.fromkeys(tag for tag, _ in around))
    for tag, names in around:
        words = [w.lower() for w in _NAME.findall(names)]
        found |= {f"tag {tag}", *(f"name {w}" for w in words), *(f"start {w[:5]}" for w in words if len(w) > 5)}
    found |= {f"{a} > {b}" for a in tags for b in tags if a != b and a in ("article", "main", "aside", "nav", "footer", "header")}
    return tuple(sorted(found | {f"last {around[-1][0]}"} if around else found))


def text_features(text: str, linked: int) -> list[str]:
    n = len(_WORD.findall(text[:5000]))
    return [f"words {min(n, 4096).bit_length()}", f"links {min(4 * linked // len(text), 4)}", f"sentence {bool(_END.search(text[-20:]))}",
            f"digits {bool(_DIGIT.search(text[:200]))}", f"mark {'©' in text[:200]}", "any"]


class Model:
    """Weights of the features for the main text, and scores for what neighbouring blocks are.

    ``steps[same][a][b]`` scores label b after label a, for blocks in the same container or not.
    """

    def __init__(self, weights: dict[str, float], steps: np.ndarray):
        self.weights, self.steps = weights, steps.tolist()
        self.known = {}

    def score(self, block: tuple) -> float:
        around, _, text, linked = block
        if (base := self.known.get(around)) is None:
            if len(self.known) > 50_000:
                self.known = {}
            base = self.known[around] = sum(self.weights.get(f, 0.0) for f in around_features(around))
        return base + sum(self.weights.get(f, 0.0) for f in text_features(text, linked))

    def main_blocks(self, blocks: list[tuple]) -> list[str]:
        """Texts of the blocks that belong to the main text on the likeliest path (Viterbi)."""
        if not blocks:
            return []
        best, back = (0.0, self.score(blocks[0])), []
        for before, block in zip(blocks, blocks[1:]):
            step, own = self.steps[before[1] == block[1]], self.score(block)
            ways = [[best[a] + step[a][b] for a in (0, 1)] for b in (0, 1)]
            back.append([w[1] > w[0] for w in ways])
            best = (max(ways[0]), max(ways[1]) + own)
        label, found = int(best[1] > best[0]), []
        for block, from_ in zip(reversed(blocks), [*reversed(back), None]):
            if label:
                found.append(block[2])
            label = int(from_[label]) if from_ else label
        return found[::-1]

    def main_text(self, page: str | None) -> str:
        return "\n".join(self.main_blocks(Blocks(page or "").blocks))


def _labels(blocks: list[tuple], text: str) -> list[int]:
    """Which blocks make up a labelled main text; its lines follow in page order."""
    lines, at, found = text.split("\n"), 0, []
    for block in blocks:
        found.append(int(at < len(lines) and block[2] == lines[at]))
        at += found[-1]
    return found


def train(pages: Iterable[tuple[str, str]], rounds: int = 100, rate: float = 0.1, decay: float = 1e-4) -> Model:
    """Fit the field to labelled pages, (HTML, main text) pairs, by maximum likelihood.

    The forward-backward pass runs over all pages side by side, block by block.
    """
    read = [(b, _labels(b, text)) for page, text in pages if (b := Blocks(page).blocks)]
    n, length = len(read), max(len(b) for b, _ in read)
    index, ids, places = {}, [], []
    label, held, same = np.zeros((length, n), int), np.zeros((length, n), bool), np.zeros((length, n), int)
    for p, (blocks, labels) in enumerate(read):
        label[: len(blocks), p], held[: len(blocks), p] = labels, True
        for t, (around, container, text, linked) in enumerate(blocks):
            same[t, p] = t > 0 and blocks[t - 1][1] == container
            for feature in (*around_features(around), *text_features(text, linked)):
                ids.append(index.setdefault(feature, len(index)))
                places.append(t * n + p)
    ids, places = np.array(ids), np.array(places)
    weights, momentum = np.zeros(len(index) + 8), np.zeros((2, len(index) + 8))
    pairs = held[1:] & held[:-1]
    step_of = lambda t, a, b: same[t] * 4 + a * 2 + b
    seen = np.bincount(np.concatenate([step_of(t, label[t - 1], label[t])[pairs[t - 1]] for t in range(1, length)] or [np.zeros(0, int)]), minlength=8)
    for k in range(1, rounds + 1):
        emit = np.bincount(places, weights[ids], length * n).reshape(length, n)
        steps = weights[-8:].reshape(2, 2, 2)
        score = lambda t: np.stack([np.zeros(n), emit[t]], axis=1)
        forward, backward = np.zeros((length, n, 2)), np.zeros((length, n, 2))
        forward[0] = score(0)
        for t in range(1, length):
            new = np.logaddexp.reduce(forward[t - 1][:, :, None] + steps[same[t]], axis=1) + score(t)
            forward[t] = np.where(held[t][:, None], new, forward[t - 1])
        total = np.logaddexp.reduce(forward[-1], axis=1)
        expected = np.zeros(8)
        for t in range(length - 1, 0, -1):
            after = steps[same[t]] + (score(t) + backward[t])[:, None, :]
            both = np.exp(forward[t - 1][:, :, None] + after - total[:, None, None])[held[t]]
            np.add.at(expected.reshape(2, 2, 2), same[t][held[t]], both)
            backward[t - 1] = np.where(held[t][:, None], np.logaddexp.reduce(after, axis=2), 0.0)
        share = np.exp(forward[:, :, 1] + backward[:, :, 1] - total)
        wrong = np.where(held, label - share, 0.0).ravel()
        gradient = np.concatenate([np.bincount(ids, wrong[places], len(index)), seen - expected]) / n - decay * weights
        momentum[0] = 0.9 * momentum[0] + 0.1 * gradient
        momentum[1] = 0.99 * momentum[1] + 0.01 * gradient**2
        weights += rate * momentum[0] / (1 - 0.9**k) / (np.sqrt(momentum[1] / (1 - 0.99**k)) + 1e-8)
    return Model(dict(zip(index, weights.tolist())), weights[-8:].reshape(2, 2, 2))


def extract_text(pages: DataFrame, model: Model) -> DataFrame:
    """The main text of every page, without menus, headers, footers, sidebars, notices, adverts, forms and comments.

    ``pages`` has ``page_id``, ``url`` and ``html``; other columns are ignored. Returns ``page_id``, ``url``
    and ``text``: the page's main blocks in order, a line for each. White space inside a block is one space.
    A page that is null, empty or without main text has an empty text. Pages are read one at a time.
    """
    sent = pages.sparkSession.sparkContext.broadcast((model.weights, np.array(model.steps)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = Model(*sent.value)
        for batch in batches:
            texts = pa.array((own.main_text(page.as_py()) for page in batch.column("html")), pa.string())
            yield pa.RecordBatch.from_arrays([batch.column("page_id"), batch.column("url"), texts], ["page_id", "url", "text"])

    return pages.selectExpr("cast(page_id as long) page_id", "url", "html").mapInArrow(run, "page_id long, url string, text string")
