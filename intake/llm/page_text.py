"""Extract the main text of web pages with a recurrent labeller of text blocks.

A page is read as a sequence of text blocks.  A bidirectional LSTM sees every
block's tag path and words in the context of the whole page, and decides
whether the block belongs to the article.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from html.parser import HTMLParser
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from intake.llm.batches import append_columns, share_model, text_or_empty
from intake.llm.training import adam, logistic, segment_sums
from intake.llm.words import ALPHANUMERIC, hash_words, text_bytes

#: Elements whose content is not text of the page.
SILENT = {"script", "style", "template", "noscript", "title", "textarea", "select", "svg", "iframe", "object"}
#: Elements that have no content and so no end tag.
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
#: Elements within a block; all others start and end one.
INLINE = {
    "a", "abbr", "b", "bdi", "bdo", "big", "br", "cite", "code", "data", "del", "dfn", "em", "font", "i", "img", "ins", "kbd", "label",
    "mark", "q", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time", "tt", "u", "var", "wbr",
}
#: Names of elements, classes and ids around an article's text, and around what is not part of it.
ARTICLE_NAMES = ("article", "main", "content", "post", "entry", "story", "body-text")
OTHER_NAMES = (
    "nav", "menu", "header", "footer", "aside", "sidebar", "ad", "ads", "advert", "banner", "sponsored", "promo", "cookie", "notice",
    "consent", "form", "newsletter", "subscribe", "comment", "comments", "reply", "related", "share", "social", "breadcrumb", "copyright",
)
#: Elements whose type tells what they hold; others may write all of them as ``div``.
TELLING = {"article", "main", "nav", "header", "footer", "aside", "section"}
TAG_BUCKETS, WORD_BUCKETS, WIDTH, HIDDEN = 1024, 4096, 12, 12


class Blocks(HTMLParser):
    """The text blocks of a page: (text, names on the path, share of text in links)."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.path, self.found, self.parts, self.linked, self.silent = [], [], [], 0, 0

    def flush(self) -> None:
        text = " ".join("".join(self.parts).split())
        if text:
            names = [n for element in self.path if element[0] not in INLINE for n in element]
            self.found.append((text, names, min(self.linked / len(text), 1.0)))
        self.parts, self.linked = [], 0

    def handle_starttag(self, tag, attributes):
        if tag not in INLINE:
            self.flush()
            if tag in ("p", "li", "tr", "td", "th", "dd", "dt", "option") or re.fullmatch("h[1-6]", tag):
                self.close_element("p" if tag != "li" else "li", "ul", "ol", "table", "div", "article", "section")
        elif tag == "br":
            self.parts.append(" ")
        if tag not in VOID:
            labels = " ".join(v for k, v in attributes if k in ("class", "id", "role") and v).lower()
            self.path.append((tag, *re.findall(r"[a-z]+", labels)))
            self.silent += tag in SILENT

    def handle_endtag(self, tag):
        if tag not in INLINE:
            self.flush()
        self.close_element(tag)

    def close_element(self, tag: str, *within: str) -> None:
        """Close the innermost open ``tag`` and all that it holds, unless an element of ``within`` comes first."""
        for i in range(len(self.path) - 1, -1, -1):
            if self.path[i][0] == tag:
                self.silent -= sum(e[0] in SILENT for e in self.path[i:])
                del self.path[i:]
                return
            if self.path[i][0] in within:
                return

    def handle_data(self, data):
        if not self.silent:
            self.parts.append(data)
            if any(e[0] == "a" for e in self.path[-3:]):
                self.linked += len(data)


def read_blocks(html: str) -> list[tuple[str, list[str], float]]:
    parser = Blocks()
    parser.feed(html)
    parser.close()
    parser.flush()
    return parser.found


def features(pages: Sequence[Sequence[tuple[str, list[str], float]]]):
    """Word bounds, word buckets, path bounds, path buckets and numbers of all blocks of the pages."""
    blocks = [b for page in pages for b in page]
    hashes, words, _ = hash_words(*text_bytes(pa.array([b[0] for b in blocks], pa.large_string())), ALPHANUMERIC)
    names = [crc32(n.encode()) % TAG_BUCKETS for b in blocks for n in b[1]]
    paths = np.concatenate(([0], np.cumsum([len(b[1]) for b in blocks], dtype=np.int64)))
    numbers = np.array([[min(np.log2(1 + len(b[0])) / 10, 2.0), b[2]] for b in blocks]).reshape(-1, 2)
    return words, (hashes % np.uint64(WORD_BUCKETS)).astype(np.int64), paths, np.array(names, np.int64), numbers


class Labeller:
    """A bidirectional LSTM over the blocks of a page, with a logistic output for each block."""

    def __init__(self, seed: int = 3):
        random = np.random.default_rng(seed)
        normal = lambda *shape: random.normal(0, 0.2, shape)
        size = 2 * WIDTH + 3
        self.words, self.tags = normal(WORD_BUCKETS, WIDTH) * 0.1, normal(TAG_BUCKETS, WIDTH)
        self.input = [normal(size, 4 * HIDDEN) for _ in range(2)]
        self.state = [normal(HIDDEN, 4 * HIDDEN) for _ in range(2)]
        self.output = normal(2 * HIDDEN + size)

    def parameters(self) -> list[np.ndarray]:
        return [self.words, self.tags, *self.input, *self.state, self.output]

    def vectors(self, words, word_index, paths, path_index, numbers):
        many = np.maximum(np.diff(words), 1)[:, None]
        mean = segment_sums(self.words[word_index], words) / many
        path = segment_sums(self.tags[path_index], paths)
        return np.concatenate((mean, path, numbers, np.ones((len(numbers), 1))), axis=1)

    def run(self, x: np.ndarray, mask: np.ndarray, side: int):
        """Hidden states (page, block, unit) of one direction; padding leaves the state as it is."""
        pushed = x @ self.input[side]
        h = c = np.zeros((len(x), HIDDEN))
        steps, out = [], np.zeros((*mask.shape, HIDDEN))
        for t in range(mask.shape[1])[:: -1 if side else 1]:
            z = pushed[:, t] + h @ self.state[side]
            i, f, o = np.split(logistic(z[:, : 3 * HIDDEN] + np.repeat([0.0, 1.0, 0.0], HIDDEN)), 3, axis=1)
            g, m = np.tanh(z[:, 3 * HIDDEN :]), mask[:, t, None]
            new = f * c + i * g
            steps.append((t, h, c, i, f, o, g, np.tanh(new), m))
            h, c = np.where(m, o * np.tanh(new), h), np.where(m, new, c)
            out[:, t] = h
        return out, steps

    def back(self, x: np.ndarray, steps: list, out: np.ndarray, side: int):
        """Gradients of the input, the input weights and the state weights from those of the hidden states."""
        dh = dc = np.zeros((len(x), HIDDEN))
        push, state = np.zeros((*x.shape[:2], 4 * HIDDEN)), np.zeros_like(self.state[side])
        for t, h, c, i, f, o, g, curve, m in reversed(steps):
            dh = dh + out[:, t]
            cell = dc + dh * o * (1 - curve**2)
            z = np.concatenate((cell * g * i * (1 - i), cell * c * f * (1 - f), dh * curve * o * (1 - o), cell * i * (1 - g**2)), axis=1) * m
            push[:, t] = z
            state += h.T @ z
            dh, dc = np.where(m, z @ self.state[side].T, dh), np.where(m, cell * f, dc)
        return push @ self.input[side].T, np.tensordot(x, push, ((0, 1), (0, 1))), state

    def logits(self, x: np.ndarray, mask: np.ndarray):
        both = [self.run(x, mask, side) for side in (0, 1)]
        seen = np.concatenate((both[0][0], both[1][0], x), axis=2)
        return seen @ self.output, seen, both

    def gradients(self, pages_and_labels):
        pages, labels = pages_and_labels
        own = features(pages)
        words, word_index, paths, path_index, _ = own
        x, mask = padded(self.vectors(*own), [len(p) for p in pages])
        z, seen, both = self.logits(x, mask)
        error = np.where(mask, logistic(z) - padded(np.concatenate(labels)[:, None], [len(p) for p in pages])[0][:, :, 0], 0) / mask.sum()
        pushed = error[:, :, None] * self.output
        dx, inputs, states = pushed[:, :, 2 * HIDDEN :], [], []
        for side in (0, 1):
            d, given, state = self.back(x, both[side][1], pushed[:, :, side * HIDDEN : (side + 1) * HIDDEN], side)
            dx = dx + d
            inputs.append(given)
            states.append(state)
        dx = dx[mask]
        tables = np.zeros_like(self.words), np.zeros_like(self.tags)
        np.add.at(tables[0], word_index, np.repeat(dx[:, :WIDTH] / np.maximum(np.diff(words), 1)[:, None], np.diff(words), axis=0))
        np.add.at(tables[1], path_index, np.repeat(dx[:, WIDTH : 2 * WIDTH], np.diff(paths), axis=0))
        return [*tables, *inputs, *states, np.tensordot(error, seen, ((0, 1), (0, 1)))]

    def label(self, pages, group: int = 256) -> list[np.ndarray]:
        """For each page, which of its blocks belong to the article."""
        out: list = [np.zeros(0, bool)] * len(pages)
        order = sorted((i for i, p in enumerate(pages) if p), key=lambda i: len(pages[i]))
        for at in range(0, len(order), group):
            chosen = order[at : at + group]
            x, mask = padded(self.vectors(*features([pages[i] for i in chosen])), [len(pages[i]) for i in chosen])
            for i, z, m in zip(chosen, self.logits(x, mask)[0], mask):
                out[i] = z[m] > 0
        return out


def padded(rows: np.ndarray, sizes: Sequence[int]) -> tuple[np.ndarray, np.ndarray]:
    """Rows of several pages as (page, block, feature), with a mask of the places that are filled."""
    mask = np.arange(max(sizes)) < np.array(sizes)[:, None]
    out = np.zeros((*mask.shape, rows.shape[1]))
    out[mask] = rows
    return out, mask


def known_labels(page) -> np.ndarray | None:
    """1 for blocks in an article, 0 for others, where the page's own markup names its article; else None."""
    inside = [next((n in ARTICLE_NAMES for n in reversed(names) if n in ARTICLE_NAMES or n in OTHER_NAMES), False) for _, names, _ in page]
    return np.array(inside, float) if any(inside) and not all(inside) else None


def renamed(page, labels: np.ndarray, random: np.random.Generator):
    """The page with other names for the elements around its blocks, as other sites might use."""
    swap = {n: str(random.choice(ARTICLE_NAMES)) for n in ARTICLE_NAMES} | {n: str(random.choice(OTHER_NAMES)) for n in OTHER_NAMES}
    extra = [
        (text, ["html", "body", *(["article"] * bool(random.integers(2))), "div", str(random.choice(OTHER_NAMES)), *(["p"] * bool(random.integers(2)))], 0.0)
        for text, _, _ in (page[i] for i in random.integers(len(page), size=2))
    ]
    at = int(random.integers(len(page) + 1))
    own = [(text, [swap.get(n, n) for n in names], links) for text, names, links in page]
    return [*own[:at], *extra, *own[at:]], np.insert(labels, at, [0.0] * len(extra))


def unnamed(page, labels: np.ndarray, random: np.random.Generator):
    """The page with every telling element written as ``div``, and half of the time without telling classes and ids."""
    hidden = {*ARTICLE_NAMES, *OTHER_NAMES} - TELLING if random.random() < 0.5 else set()
    return [(text, ["div" if n in TELLING else n for n in names if n not in hidden], links) for text, names, links in page], labels


def varied(page, labels: np.ndarray, random: np.random.Generator, most_blocks: int):
    """A stretch of the page, most often with its markup changed, so that words, links and neighbours have to tell."""
    at = int(random.integers(max(1, len(page) - most_blocks + 1)))
    page, labels = page[at : at + most_blocks], labels[at : at + most_blocks]
    kind = random.random()
    return (page, labels) if kind < 0.3 else renamed(page, labels, random) if kind < 0.55 else unnamed(page, labels, random)


def train(pages: DataFrame, html: str = "html", sample_rows: int = 300, most_blocks: int = 120, epochs: int = 24) -> Labeller:
    """Learn from at most ``sample_rows`` pages whose markup names their article.

    No labels are given: the blocks inside elements with such names are the
    positive ones.  Most pages are shown with these names changed or hidden, so
    the labeller also finds articles that no markup names.  Each time a page
    comes up, a stretch of ``most_blocks`` blocks is drawn from all of it;
    labelling reads every page whole.
    """
    rows = pages.select(text_or_empty(pages, html).alias("html")).where("html != ''").orderBy(F.xxhash64("html"), "html").limit(sample_rows)
    known = []
    for row in rows.toLocalIterator():
        blocks = read_blocks(row.html)
        labels = known_labels(blocks) if blocks else None
        if labels is not None:
            known.append((blocks, labels))
    labeller, random = Labeller(), np.random.default_rng(5)

    def batches():
        for _ in range(epochs):
            order = random.permutation(len(known))
            for chosen in np.array_split(order, max(1, len(order) // 16)):
                yield tuple(zip(*(varied(*known[i], random, most_blocks) for i in chosen)))

    if known:
        adam(labeller.parameters(), labeller.gradients, batches(), 0.01)
    return labeller


def extract_text(pages: DataFrame, labeller: Labeller, html: str = "html", keep: Sequence[str] | None = None) -> DataFrame:
    """Append ``main_text``: the article's blocks in page order, one per line.

    Character references are decoded and white space within a block is one
    space.  A null or empty page, and one without an article, has an empty text.
    """
    shared = share_model(pages.sparkSession, labeller)

    def make(column):
        out = []
        for at in range(0, len(column), 512):
            parsed = [read_blocks(h or "") for h in column.slice(at, 512).to_pylist()]
            out += ["\n".join(b[0] for b, own in zip(page, chosen) if own) for page, chosen in zip(parsed, shared().label(parsed))]
        return [pa.array(out, pa.string())]

    return append_columns(pages, [html], make, "main_text string", keep)
