"""Personal data in texts: exact patterns and a conditional random field.

Patterns find well-formed e-mail addresses, IP addresses, card and phone
numbers. A linear-chain conditional random field over word shapes, trained
from a small table of labelled sentences, adds those written otherwise
("ann (at) example dot com", a phone number without country code).

The chain covers the words near a digit, an at sign or a spelled-out address;
a text without any of these is done after a fast scan.
"""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tidepool.llm.personal_examples import LABELLED
from tidepool.llm.texts import Taken

KINDS = ("email", "ip", "card", "phone")
TAGS = ["O", *(f"{place}-{kind}" for kind in KINDS for place in "BI")]
NEAR = 3
"""Words on either side of a word with evidence that belong to its chain."""

DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
IP = re.compile(r"[0-9]++(?:\.[0-9]++\.[0-9]++\.[0-9]++)?")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
EVIDENCE = re.compile(r"[0-9@]|[\[( ](?:dot|DOT)[\]) ]")
WORD = re.compile(r"[^ \t-\r]+")


def passes_luhn(digits: str) -> bool:
    """Whether a number's last digit is right by the Luhn rule."""
    doubled = [int(digit) * (1 + place % 2) for place, digit in enumerate(reversed(digits))]
    return sum(value - 9 * (value > 9) for value in doubled) % 10 == 0


def pattern_spans(text: str) -> dict[str, list[tuple[int, int]]]:
    """Well-formed personal data by kind, leftmost first and without overlap."""
    found = {kind: [] for kind in KINDS}
    past, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > past and text[start - 1] in LOCAL:
            start -= 1
        domain = DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            found["email"].append((start, domain.end()))
            past = domain.end()
        at = text.find("@", max(past, at + 1))
    for match in IP.finditer(text):
        parts = match[0].split(".")
        if len(parts) == 4 and all(len(part.lstrip("0")) <= 3 and int(part.lstrip("0") or 0) <= 255 for part in parts):
            found["ip"].append(match.span())
    for match in CARD.finditer(text):
        digits = match[0].replace(" ", "").replace("-", "")
        if 13 <= len(digits) <= 19 and passes_luhn(digits):
            found["card"].append(match.span())
    for match in PHONE.finditer(text):
        if 9 <= sum(map(str.isdigit, match[0])) <= 15:
            found["phone"].append(match.span())
    return found


def shape(word: str) -> str:
    """The word's pattern of letters, digits and signs, runs of letters shortened."""
    word = re.sub(r"[^\W\d_]+", lambda run: "a" if run[0].islower() else "A", word[:40])
    return re.sub(r"[0-9]{5,}", "99999", re.sub(r"[0-9]", "9", word))


def features(words: list[str]) -> list[list[str]]:
    """What the chain knows of each word: its shape and those around it."""
    shapes = ["^", *map(shape, words), "$"]
    out = []
    for place, word in enumerate(words):
        bare = word.strip(".,:;!?()[]<>\"'").lower()
        digits = sum(map(str.isdigit, word))
        cue = bare if bare.isalpha() and len(bare) <= 6 else "-"
        before = words[place - 1].strip(".,:;()[]").lower()[:8] if place else "^"
        out.append(["bias", f"s={shapes[place + 1]}", f"d={min(digits, 8)}", f"w={cue}", f"p={shapes[place]}",
                    f"n={shapes[place + 2]}", f"pw={before}",
                    f"f={'@' in word}{min(word.count('.'), 3)}{word[0] in '+('}{digits > 0}", f"l={bare.islower()}{min(digits, 4)}",
                    f"ps={shapes[place]}|{shapes[place + 1]}", f"sn={shapes[place + 1]}|{shapes[place + 2]}"])
    return out


def chains(text: str) -> list[list[tuple[int, int]]]:
    """Runs of words near evidence, as word spans."""
    runs, past = [], 0
    for sign in EVIDENCE.finditer(text):
        if sign.start() < past:
            continue
        start = sign.start() + (sign[0][0] == " ")
        for _ in range(NEAR + 1):
            start = _back(text, start)
        end = sign.end() - 1
        words = []
        for word in WORD.finditer(text, max(start, 0)):
            words.append(word.span())
            if word.end() > end and len(words) and sum(1 for w in words if w[0] > end) >= NEAR:
                break
        past = words[-1][1] if words else sign.end()
        if runs and words and words[0][0] <= runs[-1][-1][1]:
            last = runs[-1][-1][0]
            runs[-1].extend(word for word in words if word[0] > last)
        elif words:
            runs.append(words)
    return runs


def _back(text: str, place: int) -> int:
    """Start of the word that ends before ``place``, or of the one around it."""
    while place > 0 and text[place - 1] in " \t\n\v\f\r":
        place -= 1
    while place > 0 and text[place - 1] not in " \t\n\v\f\r":
        place -= 1
    return place


def labelled_sentences(table: str = LABELLED) -> list[tuple[list[str], list[str]]]:
    """Words and tags of each sentence of a labelled table."""
    out = []
    for line in table.strip().splitlines():
        words, tags = [], []
        for part in re.finditer(r"<(\w+) ([^>]*)>(\S*)|\S+", line):
            inner = part[2].split() if part[1] else [part[0]]
            if part[3]:
                inner[-1] += part[3]
            words += inner
            tags += [f"{'I' if place else 'B'}-{part[1]}" if part[1] else "O" for place in range(len(inner))]
        out.append((words, tags))
        if len(set(tags)) > 1:  # once more among words that say nothing
            out.append((["words" if tag == "O" else word for word, tag in zip(words, tags, strict=True)], tags))
    return out


class ChainTagger:
    """A linear-chain conditional random field with tags ``TAGS``."""

    def __init__(self, sentences: list[tuple[list[str], list[str]]], steps: int = 150, penalty: float = 0.02):
        rows = [features(words) for words, _ in sentences]
        self.index = {name: n for n, name in enumerate(sorted({name for row in rows for word in row for name in word}))}
        self.weights = np.zeros((len(self.index) + 1, len(TAGS)))
        self.moves = np.zeros((len(TAGS), len(TAGS)))
        ids, lengths = self._ids(rows)
        gold = np.zeros(ids.shape[:2], dtype=int)
        for row, (_, tags) in enumerate(sentences):
            gold[row, :len(tags)] = [TAGS.index(tag) for tag in tags]
        self._fit(ids, lengths, gold, steps, penalty)
        for kind in KINDS:  # an inside tag follows its own kind only
            inside = TAGS.index(f"I-{kind}")
            for tag, name in enumerate(TAGS):
                if not name.endswith(f"-{kind}"):
                    self.moves[tag, inside] = -1e4

    def _ids(self, rows: list[list[list[str]]]) -> tuple[np.ndarray, np.ndarray]:
        lengths = np.array([len(row) for row in rows])
        ids = np.full((len(rows), lengths.max(), len(rows[0][0])), len(self.index))
        for row, words in enumerate(rows):
            ids[row, :len(words)] = [[self.index.get(name, len(self.index)) for name in word] for word in words]
        return ids, lengths

    def _fit(self, ids, lengths, gold, steps, penalty):
        real = np.arange(ids.shape[1]) < lengths[:, None]
        pairs = real[:, 1:]
        hot = np.eye(len(TAGS))[gold] * real[..., None]
        seen_moves = np.einsum("rti,rtj->ij", hot[:, :-1], hot[:, 1:])
        speed = [np.zeros_like(self.weights), np.zeros_like(self.moves)]
        for _ in range(steps):
            scores = self.weights[ids].sum(axis=2)
            forward, backward = np.zeros_like(scores), np.zeros_like(scores)
            forward[:, 0] = scores[:, 0]
            for t in range(1, scores.shape[1]):
                step = np.logaddexp.reduce(forward[:, t - 1, :, None] + self.moves, axis=1) + scores[:, t]
                forward[:, t] = np.where(real[:, t, None], step, forward[:, t - 1])
            for t in range(scores.shape[1] - 2, -1, -1):
                step = np.logaddexp.reduce(self.moves + (scores[:, t + 1] + backward[:, t + 1])[:, None], axis=2)
                backward[:, t] = np.where(real[:, t + 1, None], step, 0)
            total = np.logaddexp.reduce(forward[:, -1], axis=1)
            share = np.exp(forward + backward - total[:, None, None]) * real[..., None]
            both = np.exp(forward[:, :-1, :, None] + self.moves + (scores + backward)[:, 1:, None] - total[:, None, None, None])
            gradients = [np.zeros_like(self.weights), seen_moves - (both * pairs[..., None, None]).sum(axis=(0, 1))]
            np.add.at(gradients[0], ids, (hot - share)[:, :, None])
            for value, gradient, sums in zip((self.weights, self.moves), gradients, speed, strict=True):
                gradient = gradient - penalty * value
                sums += gradient ** 2
                value += 0.5 * gradient / np.sqrt(sums + 1e-9)
            self.weights[-1] = 0

    def tag(self, sequences: list[list[str]]) -> list[np.ndarray]:
        """The likeliest tags of many word sequences, decoded together."""
        if not sequences:
            return []
        out = [None] * len(sequences)
        order = sorted(range(len(sequences)), key=lambda row: len(sequences[row]))
        first = 0
        while first < len(order):
            longest = len(sequences[order[first]]) * 2 + 8
            rows = [row for row in order[first:first + 2000] if len(sequences[row]) <= longest]
            first += len(rows)
            ids, lengths = self._ids([features(sequences[row]) for row in rows])
            scores = self.weights[ids].sum(axis=2)
            best, came = scores[:, 0], np.zeros(scores.shape, dtype=np.int8)
            for t in range(1, scores.shape[1]):
                ways = best[:, :, None] + self.moves
                came[:, t] = ways.argmax(axis=1)
                step = ways.max(axis=1) + scores[:, t]
                done = t >= lengths
                came[done, t] = np.arange(len(TAGS))
                best = np.where(done[:, None], best, step)
            tags = np.zeros(scores.shape[:2], dtype=int)
            tags[:, -1] = best.argmax(axis=1)
            for t in range(scores.shape[1] - 1, 0, -1):
                tags[:, t - 1] = came[np.arange(len(rows)), t, tags[:, t]]
            for place, row in enumerate(rows):
                out[row] = tags[place, :lengths[place]]
        return out


def tagged_spans(texts: list[str], tagger: ChainTagger) -> list[list[tuple[str, int, int]]]:
    """Spans that the chain marks in each text, without the signs around them."""
    owners, spans = [], []
    for row, text in enumerate(texts):
        for run in chains(text):
            owners.append(row)
            spans.append(run)
    tags = tagger.tag([[texts[row][a:b] for a, b in run] for row, run in zip(owners, spans, strict=True)])
    found = [[] for _ in texts]
    for row, run, run_tags in zip(owners, spans, tags, strict=True):
        place = 0
        while place < len(run):
            name = TAGS[run_tags[place]]
            last = place
            if name != "O":
                while last + 1 < len(run) and TAGS[run_tags[last + 1]] == f"I-{name[2:]}":
                    last += 1
                start, end = run[place][0], run[last][1]
                while start < end and texts[row][start] in "\"'<[:;,":
                    start += 1
                while end > start and texts[row][end - 1] in "\"'>:;,.!?":
                    end -= 1
                if plausible(name[2:], texts[row][start:end]):
                    found[row].append((name[2:], start, end))
            place = last + 1
    return found


def plausible(kind: str, text: str) -> bool:
    """Whether a marked span has the digits or the parts that its kind must have."""
    digits = "".join(filter(str.isdigit, text))
    if kind == "email":
        return bool(re.search(r"@|\bat\b", text, re.I) and re.search(r"\.|\bdot\b", text, re.I))
    if kind == "ip":
        return 4 <= len(digits) <= 12 and text.count(".") == 3
    if kind == "card":
        return 13 <= len(digits) <= 19 and digits.isascii() and passes_luhn(digits)
    return 9 <= len(digits) <= 15


def found_spans(texts: list[str], tagger: ChainTagger) -> tuple[list[list[tuple[str, int, int]]], list[list[tuple[str, int, int]]]]:
    """Spans of each text: the well-formed ones, and these with the chain's that overlap none of them."""
    exact, every = [[] for _ in texts], [[] for _ in texts]
    rows = [row for row, text in enumerate(texts) if EVIDENCE.search(text)]
    for row, marked in zip(rows, tagged_spans([texts[row] for row in rows], tagger), strict=True):
        exact[row] = [(kind, *span) for kind, spans in pattern_spans(texts[row]).items() for span in spans]
        taken = Taken(span[1:] for span in exact[row])
        more = [span for span in marked if taken.leaves(*span[1:])]
        every[row] = sorted(exact[row] + more, key=lambda span: (KINDS.index(span[0]), span[1]))
    return exact, every


def find_personal_data(documents: DataFrame, tagger: ChainTagger | None = None) -> DataFrame:
    """All personal data in every text.

    Returns doc_id, patterns and spans: arrays of (kind, start, end) in code
    points, end exclusive, sorted by kind in the order of ``KINDS`` and then
    by start. ``patterns`` has the well-formed ones; ``spans`` has these and
    the chain's that overlap none of them. A null or empty text has none.
    Repeated rows give repeated results; other columns are ignored.
    """
    tagger = tagger or ChainTagger(labelled_sentences())

    def find(batches):
        for batch in batches:
            exact, every = found_spans([text or "" for text in batch.column("text").to_pylist()], tagger)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), *(pa.array([[dict(zip(("kind", "start", "end"), span, strict=True)) for span in spans] for spans in column], SPANS)
                                           for column in (exact, every))], ["doc_id", "patterns", "spans"])

    id_type = documents.schema["doc_id"].dataType.simpleString()
    kind = "array<struct<kind:string,start:int,end:int>>"
    return documents.select("doc_id", "text").mapInArrow(find, f"doc_id {id_type}, patterns {kind}, spans {kind}")


SPANS = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))
