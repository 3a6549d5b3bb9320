"""Benchmark phrases in training texts, found with a compressed text index.

Each shard of texts is indexed by its Burrows-Wheeler transform. A phrase is
searched backwards, word by word: ranks in a wavelet matrix narrow the range
of suffixes that start with what has been read. Occurrences are located from
sampled suffix positions and merged into the spans to remove.

A phrase can only lie where all neighbouring words are neighbours in the
benchmark too. Only such stretches of a shard enter its index, which loses no
occurrence and leaves a small part of most corpora.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import chain, repeat
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tidepool.llm.texts import slices

WINDOW = 13
"""Words of a phrase; a benchmark item of fewer words is one phrase."""

SHARD_CHARACTERS = 1_000_000
"""Text indexed at a time; a task needs about a hundred bytes of memory for each."""

BLOCK_CHARACTERS = 20_000_000
"""Benchmark text searched at a time; a larger benchmark takes several passes."""

SAMPLE = 8
"""Every so manieth suffix position is kept."""

# A-Z in lower case; every byte that belongs to no word becomes a space.
_FOLD = bytes(n + 32 if 65 <= n <= 90 else n if n >= 128 or 48 <= n <= 57 or 97 <= n <= 122 else 32 for n in range(256))


def phrase_words(text: str | None) -> list[bytes]:
    """Runs of letters, digits and characters beyond ASCII, with A-Z in lower case."""
    return (text or "").encode("utf-8", "surrogatepass").translate(_FOLD).split()


class Phrases:
    """All phrases of a set of benchmark items, as word numbers."""

    def __init__(self, items: list[tuple[str, str | None]]):
        self.places: dict[bytes, int] = {}
        owners: dict[tuple[int, ...], set[str]] = {}
        for item, text in items:
            words = [self.places.setdefault(word, len(self.places) + 1) for word in phrase_words(text)]
            for start in range(max(len(words) - WINDOW, 0) + 1 if words else 0):
                owners.setdefault(tuple(words[start:start + WINDOW]), set()).add(item)
        self.by_length = {length: (np.array([phrase for phrase in owners if len(phrase) == length]),
                                   [sorted(owners[phrase]) for phrase in owners if len(phrase) == length])
                          for length in sorted({len(phrase) for phrase in owners})}
        self.shortest = min(self.by_length, default=0)
        self.symbols = len(self.places) + 1
        self.neighbours = np.zeros(1 << 22, dtype=bool)
        for phrases, _ in self.by_length.values():
            if phrases.shape[1] > 1:
                self.neighbours[self.pair(phrases[:, :-1], phrases[:, 1:])] = True

    @staticmethod
    def pair(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """A hashed number for each pair of neighbouring words."""
        return (left.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) + right.astype(np.uint64)
                * np.uint64(0xC2B2AE3D27D4EB4F)) >> np.uint64(42)


class WaveletMatrix:
    """Rank queries on a sequence of small numbers."""

    def __init__(self, sequence: np.ndarray, symbols: int):
        self.levels, self.size = [], len(sequence)
        for bit in range(max(int(symbols - 1).bit_length(), 1) - 1, -1, -1):
            ones = (sequence >> bit) & 1
            before = np.concatenate([[0], np.cumsum(ones)])
            self.levels.append((bit, before, len(sequence) - before[-1]))
            sequence = np.concatenate([sequence[ones == 0], sequence[ones == 1]])

    def rank(self, symbols: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """How often each symbol occurs before each end."""
        start, end = np.zeros_like(ends), ends
        for bit, before, zeros in self.levels:
            one = (symbols >> bit) & 1 == 1
            start = np.where(one, zeros + before[start], start - before[start])
            end = np.where(one, zeros + before[end], end - before[end])
        return end - start


class TextIndex:
    """FM-index of a text of word numbers; 0 separates stretches."""

    def __init__(self, text: np.ndarray, symbols: int):
        order = suffix_order(text)
        self.last = text[order - 1]  # the word before each suffix; the text starts after a separator
        self.matrix = WaveletMatrix(self.last, symbols)
        self.first = np.concatenate([[0], np.cumsum(np.bincount(text, minlength=symbols))])
        # Steps back never pass a separator, so positions after one are kept too.
        self.position = np.where((order % SAMPLE == 0) | (self.last == 0), order, -1)

    def find(self, phrases: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """All occurrences of equally long phrases: phrase numbers and text positions."""
        low, high = np.zeros(len(phrases), dtype=np.int64), np.full(len(phrases), len(self.last))
        left = np.arange(len(phrases))
        for place in range(phrases.shape[1] - 1, -1, -1):
            word = phrases[left, place]
            low = self.first[word] + self.matrix.rank(word, low)
            high = self.first[word] + self.matrix.rank(word, high)
            found = low < high
            left, low, high = left[found], low[found], high[found]
        sizes = high - low
        rows = np.repeat(high - np.cumsum(sizes), sizes) + np.arange(sizes.sum())
        steps, place = np.zeros_like(rows), self.position[rows]
        while (going := np.flatnonzero(place < 0)).size:
            word = self.last[rows[going]]
            rows[going] = self.first[word] + self.matrix.rank(word, rows[going])
            steps[going] += 1
            place[going] = self.position[rows[going]]
        return np.repeat(left, sizes), place + steps


def suffix_order(text: np.ndarray) -> np.ndarray:
    """Start positions of the suffixes in order; separators compare by position."""
    gaps = text == 0
    rank = np.where(gaps, np.cumsum(gaps) - 1, text + gaps.sum())
    length = 1
    while True:
        after = np.concatenate([rank[length:], np.full(min(length, len(text)), -1)])[:len(text)] + 1
        key = rank * (int(after.max()) + 1) + after
        order = np.argsort(key, kind="stable")
        new = np.concatenate([[0], np.cumsum(np.diff(key[order]) != 0)])
        rank = np.empty_like(new)
        rank[order] = new
        length *= 2
        if new[-1] == len(text) - 1:
            return order


def search_shard(texts: list[str | None], phrases: Phrases) -> tuple[np.ndarray, list[list[tuple[int, int]]], list[list[str]]]:
    """Word counts, merged spans of found phrases (in words) and items found, per text."""
    words = [phrase_words(text) for text in texts]
    sizes = np.fromiter(map(len, words), np.int64, len(words))
    spans, items = [[] for _ in texts], [set() for _ in texts]
    flat = np.fromiter(map(phrases.places.get, chain.from_iterable(words), repeat(0)), np.int64, int(sizes.sum()))
    ends = np.cumsum(sizes)
    if phrases.shortest and len(flat):
        joined = np.append(phrases.neighbours[phrases.pair(flat[:-1], flat[1:])] & (flat[:-1] > 0) & (flat[1:] > 0), False)
        joined[ends[sizes > 0] - 1] = False
        begin = np.flatnonzero(~np.append(False, joined[:-1]))
        size = np.diff(np.append(begin, len(flat)))
        long = (size >= phrases.shortest) & (flat[begin] > 0)
        begin, size = begin[long], size[long]
        if len(begin):
            # Stretches one after the other, each with a separator in front.
            places = np.repeat(begin - 1 - (np.cumsum(size + 1) - size - 1), size + 1) + np.arange((size + 1).sum())
            starts = np.cumsum(size + 1) - size - 1
            text = flat[places]
            text[starts] = 0
            # The last separator ends the text, which also starts after it when read as a ring.
            index = TextIndex(np.append(text[1:], 0), phrases.symbols)
            cover = np.zeros(len(flat) + 1, dtype=np.int64)
            for length, (numbers, owners) in phrases.by_length.items():
                which, at = index.find(numbers)
                at = places[at + 1]
                np.add.at(cover, at, 1)
                np.add.at(cover, at + length, -1)
                document = np.searchsorted(ends, at, side="right")
                for row, phrase in np.unique(np.column_stack([document, which]), axis=0).tolist():
                    items[row].update(owners[phrase])
            hit = np.diff(np.concatenate([[0], (np.cumsum(cover)[:-1] > 0).astype(np.int8), [0]]))
            for start, end in zip(np.flatnonzero(hit == 1).tolist(), np.flatnonzero(hit == -1).tolist(), strict=True):
                row = int(np.searchsorted(ends, start, side="right"))
                while start < end:  # phrases of neighbouring texts may touch
                    stop = min(end, int(ends[row]))
                    if start < stop:
                        spans[row].append((start - int(ends[row] - sizes[row]), stop - int(ends[row] - sizes[row])))
                    start, row = stop, row + 1
    return sizes, spans, [sorted(found) for found in items]


def find_phrases(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Find every benchmark phrase in every text.

    ``documents`` has text and any other columns; ``benchmark`` has item_id
    and text. Returns the columns of ``documents`` and n_words, spans (start
    and end in words, merged) and items (ids as strings, sorted), which replace
    columns of these names. A null text has no words; benchmark items without
    an id or words are never found. Repeated rows give repeated results.
    """
    spark = documents.sparkSession
    documents = documents.drop("n_words", "spans", "items")
    benchmark = benchmark.where("item_id is not null").select(F.col("item_id").cast("string").alias("item_id"), "text")
    total = benchmark.agg(F.coalesce(F.sum(F.length("text")), F.lit(0))).first()[0]
    blocks = max(ceil(total / BLOCK_CHARACTERS), 1)
    for block in range(blocks):
        part = benchmark.where(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == block)
        shared = spark.sparkContext.broadcast(Phrases([tuple(row) for row in part.toLocalIterator()]))
        documents = _search(documents, shared)
        if block:
            documents = documents.withColumn("spans", merged("earlier_spans", "spans")).withColumn(
                "items", F.array_sort(F.array_union("earlier_items", "items"))).drop("earlier_spans", "earlier_items")
        if block < blocks - 1:
            documents = documents.withColumnsRenamed({"spans": "earlier_spans", "items": "earlier_items"}).drop("n_words")
    return documents


def search_batches(batches: Iterable[pa.RecordBatch], phrases: Phrases) -> Iterator[pa.RecordBatch]:
    """Add n_words, spans and items to batches with a text, one shard at a time."""
    for batch in batches:
        for rows in slices(pc.fill_null(pc.binary_length(batch.column("text")), 0).to_pylist(), SHARD_CHARACTERS):
            part = batch.slice(rows.start, rows.stop - rows.start)
            sizes, spans, items = search_shard(part.column("text").to_pylist(), phrases)
            yield pa.RecordBatch.from_arrays(
                [*part.columns, pa.array(sizes), pa.array([[{"start": a, "end": b} for a, b in row] for row in spans], SPANS),
                 pa.array(items, pa.list_(pa.string()))], [*part.schema.names, "n_words", "spans", "items"])


def _search(documents: DataFrame, shared) -> DataFrame:
    """One pass with one block of phrases."""
    found = StructType.fromDDL("n_words long, spans array<struct<start:long,end:long>>, items array<string>")
    return documents.mapInArrow(lambda batches: search_batches(batches, shared.value), StructType([*documents.schema, *found]))


def merged(left: str, right: str):
    """Two columns of spans as one, overlapping and touching spans joined."""
    every = F.array_sort(F.concat(left, right))
    last = lambda spans: F.element_at(spans, -1)
    return F.aggregate(every, F.slice(every, 1, 0), lambda done, span: F.when(
        (F.size(done) > 0) & (F.get(done, F.size(done) - 1)["end"] >= span["start"]),
        F.concat(F.slice(done, 1, F.size(done) - 1), F.array(F.struct(
            last(done)["start"].alias("start"), F.greatest(last(done)["end"], span["end"]).alias("end"))))
    ).otherwise(F.concat(done, F.array(span))))


SPANS = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
