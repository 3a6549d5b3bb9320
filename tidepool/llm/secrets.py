"""Secrets in texts: exact patterns and a battery of randomness tests.

Patterns find assigned passwords and tokens, access keys and long hexadecimal
strings. Other keys have no fixed form, but they look random. Each long string
gets the alphabet of the encoding it seems to have (hexadecimal, base 32,
base 36 or base 64), and three tests ask whether its characters can be a
random draw from it: chi-squared on the use of the alphabet, the number of
runs above and below its middle, and the correlation of neighbours.

A text's strings are judged together. Strings whose randomness is refuted at a
controlled false-discovery rate are taken for words, names and paths. Short
strings give the tests little to go by, so their thresholds are raised in
proportion; what stays unrefuted is reported.
"""

from __future__ import annotations

import math
import re
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame

from tidepool.llm.texts import Taken

KINDS = ("assign", "access", "hex", "random")
ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{24,}+")
LONG = re.compile(r"[A-Za-z0-9+/_=-]{20,}+")

FALSE_DISCOVERIES = 0.02
"""Share of truly random strings among those refuted, at most."""

HEX_LOWER, HEX_UPPER = "0123456789abcdef", "0123456789ABCDEF"
BASE_32, BASE_36 = "ABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789", "abcdefghijklmnopqrstuvwxyz0123456789"
BASE_64 = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/"
CLASSES = ("aeiou", "tnshrdlc", "bfgjkmpqvwxyz", "AEIOU", "TNSHRDLC", "BFGJKMPQVWXYZ", "0123456789", "+/")
"""Symbols that texts use about equally often, so that chi-squared has enough of each."""


def infer_alphabet(string: str) -> str:
    """The smallest of the known alphabets that has all of a string's characters."""
    used = set(string)
    return next((known for known in (HEX_LOWER, HEX_UPPER, BASE_32, BASE_36) if used <= set(known)), BASE_64)


@lru_cache(maxsize=None)
def shares(alphabet: str) -> tuple[list[int], list[float], dict[str, int]]:
    """Each symbol's class, each class's share of the alphabet, and symbol places."""
    classes = [next(n for n, symbols in enumerate(CLASSES) if symbol in symbols) for symbol in alphabet]
    kept = sorted(set(classes))
    return ([kept.index(n) for n in classes], [classes.count(n) / len(alphabet) for n in kept],
            {symbol: place for place, symbol in enumerate(alphabet)})


def normal_tail(z: float) -> float:
    """Two-sided tail probability of a standard normal value."""
    return math.erfc(abs(z) / math.sqrt(2))


def p_random(string: str) -> float:
    """Probability of tests as extreme as these if the string is a random draw.

    The least of the three tests' values, corrected for taking the least.
    """
    string = string.strip("=").replace("-", "+").replace("_", "/")
    alphabet = infer_alphabet(string)
    classes, expected, places = shares(alphabet)
    at = [places[symbol] for symbol in string if symbol in places]
    n = len(at)
    if n < 8:
        return 0.0
    seen = [0] * len(expected)
    for place in at:
        seen[classes[place]] += 1
    chi = sum((count - n * share) ** 2 / (n * share) for count, share in zip(seen, expected, strict=True))
    df = len(expected) - 1
    uniform = 0.5 * math.erfc(((chi / df) ** (1 / 3) - 1 + 2 / (9 * df)) / math.sqrt(2 * 2 / (9 * df)))

    middle = (len(alphabet) - 1) / 2
    high = [place > middle for place in at]
    many, few = sum(high), n - sum(high)
    runs = 0.0
    if many and few:
        mean = 1 + 2 * many * few / n
        spread = (mean - 1) * (mean - 2) / (n - 1)
        changes = 1 + sum(a != b for a, b in zip(high, high[1:], strict=False))
        runs = normal_tail((changes - mean) / math.sqrt(spread)) if spread > 0 else 1.0

    off = [place - sum(at) / n for place in at]
    power = sum(value * value for value in off)
    link = sum(a * b for a, b in zip(off, off[1:], strict=False)) / power if power else 1.0
    serial = normal_tail((link + 1 / n) * math.sqrt(n))
    return min(1.0, 3 * min(uniform, runs, serial))


def unrefuted(strings: list[str]) -> list[bool]:
    """Which strings still pass for random, by a weighted step-up procedure.

    Each string's value is weighed by the mean length over its own, so that a
    short one is refuted by weaker evidence than a long one.
    """
    if not strings:
        return []
    mean = sum(map(len, strings)) / len(strings)
    values = [p_random(string) * len(string) / mean for string in strings]
    refuted = 0
    for rank, value in enumerate(sorted(values), 1):
        if value <= FALSE_DISCOVERIES * rank / len(strings):
            refuted = rank
    limit = FALSE_DISCOVERIES * refuted / len(strings)
    return [not (refuted and value <= limit) for value in values]


def pattern_spans(text: str) -> list[tuple[str, int, int]]:
    """Secrets of known form, by start and then kind."""
    found = []
    if ":" in text or "=" in text:
        found += [("assign", *match.span()) for match in ASSIGN.finditer(text) if len(match[2]) >= 6]
    if "AKIA" in text:
        found += [("access", *match.span()) for match in ACCESS.finditer(text) if len(match[0]) >= 20]
    return found


def secret_spans(text: str) -> tuple[list[tuple[str, int, int]], list[tuple[str, int, int]]]:
    """Spans of known form, and these with the random-looking strings."""
    known, strings = pattern_spans(text), []
    for match in LONG.finditer(text):
        # A hexadecimal run of this length lies inside one such string.
        known += [("hex", match.start() + run.start(), match.start() + run.end()) for run in HEX.finditer(match[0])]
        strings.append(match)
    order = lambda span: (span[1], KINDS.index(span[0]))
    known.sort(key=order)
    taken = Taken(span[1:] for span in known)
    free = [match for match in strings if taken.leaves(*match.span())]
    more = [("random", *match.span()) for match, kept in zip(free, unrefuted([match[0] for match in free]), strict=True) if kept]
    return known, sorted(known + more, key=order) if more else known


def find_secrets(documents: DataFrame) -> DataFrame:
    """All secrets in every text.

    Returns doc_id, patterns and spans: arrays of (kind, start, end) in code
    points, end exclusive, by start and then kind in the order of ``KINDS``.
    ``patterns`` has those of known form; ``spans`` has random-looking strings
    as well. A null or empty text has none. Repeated rows give repeated
    results; other columns are ignored.
    """
    def find(batches):
        for batch in batches:
            found = [secret_spans(text or "") for text in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), *(pa.array([[{"kind": kind, "start": start, "end": end} for kind, start, end in both[place]]
                                                     for both in found], SPANS) for place in (0, 1))],
                ["doc_id", "patterns", "spans"])

    id_type = documents.schema["doc_id"].dataType.simpleString()
    kind = "array<struct<kind:string,start:int,end:int>>"
    return documents.select("doc_id", "text").mapInArrow(find, f"doc_id {id_type}, patterns {kind}, spans {kind}")


def mask_secrets(documents: DataFrame, mask: str = "[secret]") -> DataFrame:
    """Replace every secret in ``text`` by ``mask``; overlapping ones by a single mask.

    All columns and rows stay. Texts without secrets, and nulls, stay as they are.
    """
    def replace(text):
        past, parts = 0, []
        for _, start, end in secret_spans(text)[1]:
            if start >= past:
                parts += [text[past:start], mask]
            past = max(past, end)
        return "".join([*parts, text[past:]]) if past else text

    def clean(batches):
        for batch in batches:
            texts = [text and replace(text) for text in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [pa.array(texts, batch.schema.field("text").type) if name == "text" else batch.column(name) for name in batch.schema.names],
                batch.schema.names)

    return documents.mapInArrow(clean, documents.schema)


SPANS = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))
