"""Main text of web pages by a graphical model on the page's tree.

Each element and each run of text is a node that is main text or not. What the
node looks like speaks for one or the other, and potentials between parent and
child make neighbours in the tree agree. Messages passed from the leaves to
the root and back give every node's exact marginal probability; runs of text
above one half are kept. Weights and potentials are learned from a small set of
labelled pages.
"""

from __future__ import annotations

import html
import re
from bisect import bisect_right
from collections import defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tidepool.llm.page_examples import PAGES
from tidepool.llm.texts import slices

MARK = "§"
BATCH_CHARACTERS = 2_000_000

BLOCKS = frozenset("""address article aside blockquote body button caption center dd details dialog div dl dt fieldset figcaption
figure footer form h1 h2 h3 h4 h5 h6 head header hr html label legend li main menu nav ol option p pre section select summary
table tbody td tfoot th thead title tr ul""".split())
"""Elements that begin and end a block of text."""

UNSEEN = frozenset(("head", "title", "select", "option", "button"))
"""Elements whose text is no part of what a page says."""

CLOSES = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"},
          "option": {"option"}}
"""Elements that an opening tag ends, without looking beyond the enclosing list or table."""

HOLDERS = frozenset(("ul", "ol", "dl", "table", "select", "menu"))
PART = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"""|<(?:svg|math)(?=[\s/>])(?:[^<>"']|"[^"<]*"|'[^'<]*')*(?<=/)>"""
    r"|<(?P<raw>script|style|template|noscript|svg|iframe|textarea|object|math)(?=[\s/>])[^>]*>.*?(?:</(?P=raw)\s*>|\Z)"
    r"""|<(?P<end>/?)(?P<tag>[a-zA-Z][^\s/>]*+)(?P<more>(?:[^<>"']++|"[^"<]*+"|'[^'<]*+')*+(?=>)|[^<>]*+)>"""
    r"|<[!?/][^>]*>|(?P<text>[^<]+|<)", re.S | re.I)
NAMED = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)
ATTRIBUTE = re.compile(r"""([^\s/>=]+)(?:\s*=\s*(?:"([^"]*)(?:"|\Z)|'([^']*)(?:'|\Z)|([^\s>]+)))?""")
NOT_SHOWN = re.compile(r"(?:^|;)\s*display\s*:\s*none\b", re.I)


def is_hidden(attributes: str) -> bool:
    """Whether a tag's attributes hide its element: ``hidden`` itself, or a style that does not display it."""
    return any(name.lower() == "hidden" or (name.lower() == "style" and bool(NOT_SHOWN.search("".join(value))))
               for name, *value in ATTRIBUTE.findall(attributes))


class Tree:
    """Nodes of one page: parents (-1 for the root), features and text runs."""

    def __init__(self, page: str):
        self.parents, self.features, self.texts = [-1], [["root"]], [None]
        stack, run, linked, in_link = [(0, "", False)], [], 0, False
        places, hidden = defaultdict(list), 0  # where each tag is open, and how many open elements are hidden

        def end(depth):
            nonlocal hidden
            for _, tag, unseen in reversed(stack[depth:]):
                places[tag].pop()
                hidden -= unseen
            del stack[depth:]

        def finish():
            nonlocal run, linked
            text = " ".join(html.unescape("".join(run)).split())
            if text and not hidden:
                self._add_text(stack[-1], text, linked / max(sum(map(len, run)), 1))
            run, linked = [], 0

        for part in PART.finditer(page):
            if text := part["text"]:
                run.append(text)
                linked += len(text) * in_link
                continue
            tag = (part["tag"] or "").lower()
            if tag == "br":
                run.append(" ")
            elif tag == "a":
                in_link = not part["end"]
            if tag not in BLOCKS:
                continue
            finish()
            in_link = False
            if part["end"]:
                if places[tag]:
                    end(places[tag][-1])
                continue
            holder = max((places[name][-1] for name in HOLDERS if places[name]), default=0)
            closed = [places[name][at] for name in ("p", *CLOSES.get(tag, ())) if (at := bisect_right(places[name], holder)) < len(places[name])]
            if closed:
                end(min(closed))
            if tag == "hr":
                continue
            names = [word for name in NAMED.findall(part["more"]) for word in re.findall(r"[a-z]+", re.sub(
                r"(?<=[a-z])(?=[A-Z])", " ", "".join(name)).lower())]
            self.parents.append(stack[-1][0])
            self.features.append([f"tag={tag}", *(f"name={name}" for name in dict.fromkeys(names))])
            self.texts.append(None)
            places[tag].append(len(stack))
            stack.append((len(self.parents) - 1, tag, tag in UNSEEN or is_hidden(part["more"])))
            hidden += stack[-1][2]
        finish()

    def _add_text(self, parent: tuple[int, str, bool], text: str, linked: float) -> None:
        words = text.count(" ") + 1
        self.parents.append(parent[0])
        self.features.append(["text", f"in={parent[1]}", f"words={min(words.bit_length(), 6)}", f"links={round(linked * 2)}",
                              f"stop={text[-1] in '.!?:'}", f"copyright={text.startswith('©')}"])
        self.texts.append(text)


class PageModel:
    """Node weights and parent-child potentials of the tree model."""

    def __init__(self, pages: tuple[str, ...] = PAGES, steps: int = 250, penalty: float = 0.02):
        trees = [Tree(page) for page in pages]
        names = sorted({name for tree in trees for node in tree.features for name in node})
        self.index = {name: n for n, name in enumerate(names)}
        self.weights = np.zeros(len(names))
        self.potentials = np.zeros((2, 2))
        labels = np.concatenate([self._labels(tree) for tree in trees])
        node, feature, parents, levels = self._layout(trees)
        sizes = [np.zeros_like(self.weights), np.zeros_like(self.potentials)]
        child = np.flatnonzero(parents >= 0)
        seen = np.zeros((2, 2))
        np.add.at(seen, (labels[child], labels[parents[child]]), 1)
        for _ in range(steps):
            score = np.bincount(node, weights=self.weights[feature], minlength=len(parents))
            p, pairs = self._marginals(score, parents, levels)
            gradients = [np.bincount(feature, weights=(labels - p)[node], minlength=len(names)), seen - pairs.sum(axis=0)]
            for value, gradient, size in zip((self.weights, self.potentials), gradients, sizes, strict=True):
                gradient = gradient - penalty * value
                size += gradient ** 2
                value += 0.3 * gradient / np.sqrt(size + 1e-9)

    @staticmethod
    def _labels(tree: Tree) -> np.ndarray:
        """1 for marked runs, and for elements most of whose text is marked."""
        kept, total = np.zeros(len(tree.parents)), np.zeros(len(tree.parents))
        for node in range(len(tree.parents) - 1, 0, -1):
            if tree.texts[node] is not None:
                total[node], kept[node] = len(tree.texts[node]), len(tree.texts[node]) * (MARK in tree.texts[node])
            total[tree.parents[node]] += total[node]
            kept[tree.parents[node]] += kept[node]
        return (2 * kept > total).astype(int)

    def _layout(self, trees: list[Tree]):
        """Known features, parents and levels of the nodes of many trees."""
        node, feature, parents, depths, offset = [], [], [], [], 0
        for tree in trees:
            depth = [0] * len(tree.parents)
            for place, parent in enumerate(tree.parents):
                if parent >= 0:
                    depth[place] = depth[parent] + 1
                for name in tree.features[place]:
                    if name in self.index:
                        node.append(offset + place)
                        feature.append(self.index[name])
            parents += [parent + offset if parent >= 0 else -1 for parent in tree.parents]
            depths += depth
            offset += len(tree.parents)
        order = np.argsort(depths, kind="stable")
        levels = np.split(order, np.cumsum(np.bincount(depths))[:-1])
        return np.array(node, dtype=int), np.array(feature, dtype=int), np.array(parents), levels

    def _marginals(self, score: np.ndarray, parents: np.ndarray, levels: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        """Each node's probability of being main text, and those of each pair with its parent."""
        up = np.column_stack([np.zeros_like(score), score])
        sent = np.zeros_like(up)
        for level in reversed(levels[1:]):
            sent[level] = np.logaddexp.reduce(up[level][:, :, None] + self.potentials, axis=1)
            np.add.at(up, parents[level], sent[level])
        whole, pairs = up.copy(), np.zeros((len(score), 2, 2))
        for level in levels[1:]:
            above = whole[parents[level]] - sent[level]
            joint = up[level][:, :, None] + self.potentials + above[:, None, :]
            whole[level] = np.logaddexp.reduce(joint, axis=2)
            pairs[level] = np.exp(joint - np.logaddexp.reduce(joint, axis=(1, 2))[:, None, None])
        return 1 / (1 + np.exp(np.clip(whole[:, 0] - whole[:, 1], -500, 500))), pairs

    def extract(self, pages: list[str | None]) -> list[str]:
        """The main text of each page, a line for each block."""
        trees = [Tree(page or "") for page in pages]
        if not trees:
            return []
        node, feature, parents, levels = self._layout(trees)
        p, _ = self._marginals(np.bincount(node, weights=self.weights[feature], minlength=len(parents)), parents, levels)
        out, offset = [], 0
        for tree in trees:
            out.append("\n".join(text for place, text in enumerate(tree.texts) if text is not None and p[offset + place] > 0.5))
            offset += len(tree.texts)
        return out


def extract_main_text(pages: DataFrame, model: PageModel | None = None) -> DataFrame:
    """The main text of every page.

    ``pages`` has html and any other columns. Returns the other columns and
    text, which replaces a column of that name. Character references are
    decoded, white space in a block becomes one space, and blocks are joined by
    line breaks in page order. A page that is null, empty or without main text
    has an empty text. Repeated rows give repeated results.
    """
    model = model or PageModel()
    kept = [field for field in pages.schema if field.name not in ("html", "text")]

    def extract(batches):
        for batch in batches:
            htmls, texts = batch.column("html").to_pylist(), []
            for part in slices([len(page or "") + 1 for page in htmls], BATCH_CHARACTERS):
                texts += model.extract(htmls[part])
            yield pa.RecordBatch.from_arrays([*(batch.column(field.name) for field in kept), pa.array(texts, pa.string())],
                                             [*(field.name for field in kept), "text"])

    schema = ", ".join([*(f"`{field.name}` {field.dataType.simpleString()}" for field in kept), "text string"])
    return pages.select(*(f"`{field.name}`" for field in kept), "html").mapInArrow(extract, schema)
