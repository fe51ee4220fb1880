"""Extracting the main text of web pages with a recurrent labeller of blocks.

A page becomes a sequence of leaf blocks: stretches of text between tags that end a line. Each
block is described by hashed features of its tag path and of its words. A bidirectional LSTM reads
the sequence both ways, so that every block is judged by what stands around it, and tells whether
it belongs to the article.

The labeller is trained on pages whose own markup tells the parts apart, with names hidden at
random so that it learns to do without them.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Pages that a labeller is trained on at most, blocks of each that count, and rounds over them.
SAMPLE_PAGES = 300
TRAINED_BLOCKS = 120
ROUNDS = 12
DEEPEST_PATH = 64
#: Pages that are labelled side by side.
PAGES_AT_ONCE = 64

PATH_FEATURES, WORD_FEATURES, SHAPE_FEATURES, CELLS = 48, 32, 4, 16
FEATURES = PATH_FEATURES + WORD_FEATURES + SHAPE_FEATURES

_SKIPPED = "script style noscript template svg textarea select title iframe object".split()
_INLINE = set(
    "a abbr b bdi bdo cite code data dfn em font i img kbd mark q s samp small span strong sub sup time u var wbr".split()
)
#: Tags that hold nothing. A head counts too, as it may end without a tag and has no text of its own.
_VOID = set("area base br col embed head hr img input link meta param source track wbr".split())
_CLOSES_PARAGRAPH = set(
    "address article aside blockquote div dl fieldset footer form h1 h2 h3 h4 h5 h6 header hr main nav ol p pre section table ul".split()
)
#: Parts of a page that are not the article, by tag or by a word in the class, id or role.
_OTHER_TAGS = set("nav header footer aside form menu button dialog".split())
_OTHER_NAMES = re.compile(
    r"\b(ads?|advert\w*|banner|breadcrumbs?|comments?|cookies?|consent|footer|header|menu|nav\w*|newsletter"
    r"|notice|popup|promo\w*|related|share|sidebar|social|sponsor\w*|subscribe|widget)\b"
)

# What is never closed reaches to the end of the page, so no stretch is read twice.
_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<(" + "|".join(_SKIPPED) + r")\b[^>]*>.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-zA-Z][^\s/>]*+)((?:[^>\"']++|\"[^\"]*+(?:\"|\Z)|'[^']*+(?:'|\Z))*+)(?:>|\Z)"
    r"|<[!?][^>]*+(?:>|\Z)|([^<]+|<)",
    re.S | re.I,
)
_NAME = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)


def leaf_blocks(page: str) -> list[tuple[tuple[str, ...], str]]:
    """The blocks of a page in order: tag path, names after a dot included, and text.

    Of a deeper path, the innermost DEEPEST_PATH tags count. Character references are decoded and white space is one space. Unclosed paragraphs end where
    the next block begins. Scripts, styles and comments are left out.
    """
    blocks, path, parts, opened = [], [], [], Counter()

    def flush() -> None:
        text = " ".join(html.unescape("".join(parts)).split())
        if text:
            blocks.append((tuple(path[-DEEPEST_PATH:]), text))
        parts.clear()

    for match in _TOKEN.finditer(page):
        _, closing, tag, attributes, text = match.groups()
        if text is not None:
            parts.append(text)
        elif tag is not None and (tag := tag.lower()) not in _INLINE:
            flush()
            if closing:
                inner = None
                while opened[tag] and inner != tag:
                    inner = path.pop().split(".")[0]
                    opened[inner] -= 1
            elif tag not in _VOID:
                if tag in _CLOSES_PARAGRAPH and path and path[-1].startswith("p."):
                    path.pop()
                    opened["p"] -= 1
                found = " ".join("".join(n) for n in _NAME.findall(attributes)) if attributes else ""
                path.append(f"{tag}.{found.lower()}")
                opened[path[-1].split(".")[0]] += 1
    flush()
    return blocks


def _is_article(path: tuple[str, ...]) -> bool:
    """What the markup itself says of a block."""
    return not any(p.split(".")[0] in _OTHER_TAGS or _OTHER_NAMES.search(p.split(".", 1)[1]) for p in path)


def block_features(blocks: list[tuple[tuple[str, ...], str]], hidden=None) -> np.ndarray:
    """A row of features for each block. `hidden` tells which path entries to leave out."""
    rows = np.zeros((len(blocks), FEATURES), np.float32)
    for i, (path, text) in enumerate(blocks):
        for entry in path:
            tag, names = entry.split(".", 1)
            for name in {tag, *re.findall(r"[a-z]+", names)}:
                if hidden is None or not hidden(name):
                    rows[i, crc32(name.encode()) % PATH_FEATURES] += 1
        words = text.lower().split()
        for word in words:
            rows[i, PATH_FEATURES + crc32(word.encode()) % WORD_FEATURES] += 1 / len(words)
        signs = sum(text.count(c) for c in ".,;:!?")
        rows[i, PATH_FEATURES + WORD_FEATURES :] = (
            min(len(text), 1000) / 500, signs / max(len(words), 1), i / len(blocks), len(path) / 8
        )
    return rows


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


class BlockLabeller:
    """A bidirectional LSTM over the blocks of pages, with one output per block."""

    def __init__(self, seed: int = 7) -> None:
        draw = np.random.default_rng(seed)
        size = (FEATURES + CELLS + 1, 4 * CELLS)
        self.weights = [draw.normal(0, 0.15, size).astype(np.float32) for _ in range(2)]
        for w in self.weights:
            w[-1, CELLS : 2 * CELLS] = 1  # remember by default
        self.weights.append(draw.normal(0, 0.15, 2 * CELLS + 1).astype(np.float32))

    def _read(self, x: np.ndarray, weights: np.ndarray, keep: bool = False):
        """States after each step of (steps, pages, features); what training needs if kept."""
        steps, pages, _ = x.shape
        given = x @ weights[:FEATURES] + weights[-1]
        state, cell = np.zeros((2, pages, CELLS), np.float32)
        states, kept = np.empty((steps, pages, CELLS), np.float32), []
        for t in range(steps):
            gates = given[t] + state @ weights[FEATURES:-1]
            take, hold, show = (_sigmoid(gates[:, k * CELLS : (k + 1) * CELLS]) for k in range(3))
            new, before, last = np.tanh(gates[:, 3 * CELLS :]), cell, state
            cell = hold * cell + take * new
            state = show * np.tanh(cell)
            states[t] = state
            if keep:
                kept.append((take, hold, show, new, before, cell, last))
        return states, kept

    def _back(self, x: np.ndarray, weights: np.ndarray, kept: list, slope: np.ndarray) -> np.ndarray:
        """The gradient of one direction's weights, from that of its states."""
        total = np.zeros_like(weights)
        to_state, to_cell = np.zeros((2, x.shape[1], CELLS), np.float32)
        for t in range(len(x) - 1, -1, -1):
            take, hold, show, new, before, cell, last = kept[t]
            to_state = to_state + slope[t]
            shown = np.tanh(cell)
            to_cell = to_cell + to_state * show * (1 - shown**2)
            gates = np.concatenate(
                [
                    to_cell * new * take * (1 - take),
                    to_cell * before * hold * (1 - hold),
                    to_state * shown * show * (1 - show),
                    to_cell * take * (1 - new**2),
                ],
                axis=1,
            )
            total[:FEATURES] += x[t].T @ gates
            total[FEATURES:-1] += last.T @ gates
            total[-1] += gates.sum(axis=0)
            to_state, to_cell = gates @ weights[FEATURES:-1].T, to_cell * hold
        return total

    @staticmethod
    def _both_ways(pages: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        """Pages side by side, forwards and backwards, filled up with zeros at the end."""
        ways = np.zeros((2, max(map(len, pages)), len(pages), pages[0].shape[1]), np.float32)
        for i, page in enumerate(pages):
            ways[0, : len(page), i], ways[1, : len(page), i] = page, page[::-1]
        return ways[0], ways[1]

    def label(self, pages: list[np.ndarray]) -> list[np.ndarray]:
        """For each page, which of its blocks belong to the article."""
        found: list[np.ndarray] = [np.zeros(0, bool)] * len(pages)
        order = sorted((i for i, p in enumerate(pages) if len(p)), key=lambda i: len(pages[i]))
        for at in range(0, len(order), PAGES_AT_ONCE):
            group = order[at : at + PAGES_AT_ONCE]
            ways = self._both_ways([pages[i] for i in group])
            forth, back = (self._read(x, w)[0] for x, w in zip(ways, self.weights))
            for k, i in enumerate(group):
                n = len(pages[i])
                read = np.concatenate([forth[:n, k], back[:n, k][::-1]], axis=1)
                found[i] = read @ self.weights[2][:-1] + self.weights[2][-1] > 0
        return found

    def train(self, pages: list[np.ndarray], labels: list[np.ndarray], rate: float) -> None:
        """One step of Adam on some pages."""
        ways = self._both_ways(pages)
        target = self._both_ways([y[:, None].astype(np.float32) for y in labels])[0][..., 0]
        there = self._both_ways([np.ones((len(y), 1), np.float32) for y in labels])[0][..., 0]
        (forth, kept), (back, kept_back) = (self._read(x, w, True) for x, w in zip(ways, self.weights))
        turned = np.zeros_like(back)
        for i, page in enumerate(pages):
            turned[: len(page), i] = back[: len(page), i][::-1]
        read = np.concatenate([forth, turned], axis=2)
        miss = (_sigmoid(read @ self.weights[2][:-1] + self.weights[2][-1]) - target) * there / there.sum()
        out = np.append(np.einsum("tp,tpc->c", miss, read), miss.sum())
        slope = miss[..., None] * self.weights[2][:-1]
        slope_back = np.zeros_like(back)
        for i, page in enumerate(pages):
            slope_back[: len(page), i] = slope[: len(page), i, CELLS:][::-1]
        slopes = [
            self._back(ways[0], self.weights[0], kept, slope[..., :CELLS]),
            self._back(ways[1], self.weights[1], kept_back, slope_back),
            out.astype(np.float32),
        ]
        if not hasattr(self, "moments"):
            self.moments, self.steps = [(np.zeros_like(w), np.zeros_like(w)) for w in self.weights], 0
        self.steps += 1
        for w, g, (mean, square) in zip(self.weights, slopes, self.moments):
            mean += 0.1 * (g - mean)
            square += 0.01 * (g**2 - square)
            w -= rate * (mean / (1 - 0.9**self.steps)) / (np.sqrt(square / (1 - 0.99**self.steps)) + 1e-6)


def fit_labeller(pages: DataFrame) -> BlockLabeller:
    """Train on the html of at most SAMPLE_PAGES pages, chosen by hash."""
    chosen = pages.where("html IS NOT NULL").select("html").orderBy(F.xxhash64("html")).limit(SAMPLE_PAGES)
    parsed = [b for row in chosen.collect() if (b := leaf_blocks(row.html)[:TRAINED_BLOCKS])]
    labeller, draw = BlockLabeller(), np.random.default_rng(11)
    labels = [np.array([_is_article(path) for path, _ in blocks]) for blocks in parsed]
    for turn in range(ROUNDS if parsed else 0):
        dropped = {}
        hide = lambda name: dropped.setdefault(name, draw.random() < 0.15)
        seen = []
        for blocks in parsed:
            dropped.clear()
            seen.append(block_features(blocks, hide if turn % 2 else None))
        for group in np.array_split(draw.permutation(len(parsed)), max(1, len(parsed) // 16)):
            labeller.train([seen[i] for i in group], [labels[i] for i in group], 0.02)
    return labeller


def main_text(html_: Column | str, labeller: BlockLabeller) -> Column:
    """The article of an html column: its blocks in page order, joined by two line feeds.

    Null and empty pages, and pages without an article, give an empty text.
    """
    weights = labeller.weights

    @F.arrow_udf(returnType="string")
    def extract(pages: pa.Array) -> pa.Array:
        reader, texts = BlockLabeller(), []
        reader.weights = weights
        for at in range(0, len(pages), 4 * PAGES_AT_ONCE):
            group = [leaf_blocks(p.as_py() or "") for p in pages.slice(at, 4 * PAGES_AT_ONCE)]
            for blocks, kept in zip(group, reader.label([block_features(b) for b in group])):
                texts.append("\n\n".join(text for (_, text), k in zip(blocks, kept) if k))
        return pa.array(texts, pa.string())

    return extract(html_)
