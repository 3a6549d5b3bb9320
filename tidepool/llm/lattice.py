"""Likelihood of a text under a subword lattice, all segmentations counted.

A word can be written with the pieces of an existing subword vocabulary in
many ways. The lattice of a word has an arc for each piece that fits, and the
forward recursion adds the probabilities of all paths, in log space. Pieces
never cross white space, so the probability of a text is the product over its
words, and each distinct word is worked out once for the whole corpus.

Piece weights start from the scores in the vocabulary file and are fitted to
the training words by expected counts. Words seen in training are arcs of
their own, weighted by their frequency less a discount; the discounted mass
goes to the lattice of pieces.
"""

from __future__ import annotations

import math
import os
from collections import Counter
from collections.abc import Iterator
from itertools import chain, compress, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidepool.llm.texts import folded_words
from tidepool.session import job_dir

END = b" "
"""The end of a text among the words; no word holds a space."""

DISCOUNT = 0.75
"""Taken off each seen word's count and given to the lattice of pieces."""

FREQUENT = 200_000
"""Words that make up one part in this many of the corpus, so at most that
many words, are looked up in memory; all others go through a join."""

MOST_PARTS = 8
"""Parts of the model at most, each with its own counts and weights."""

COUNTER_WORDS = 400_000
"""Distinct words a task holds before it hands its counts on."""

PRIOR_COUNT = 0.01
"""Expected count that a piece has before any word is seen, on average."""

_BASE = np.uint64(0x9E3779B97F4A7C15)


def read_pieces(path: str) -> dict[bytes, float]:
    """Lower-case pieces of a sentencepiece model and their log weights.

    A leading space stands for the start of a word. Merge-ranked vocabularies
    store the negative rank as score; it is read as a Zipf weight. Single
    bytes are added with a small weight, so that every word has a path.
    """
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=path)
    scores = {}
    for piece in range(model.get_piece_size()):
        if model.is_control(piece) or model.is_unknown(piece) or model.is_byte(piece):
            continue
        text = model.id_to_piece(piece).replace("▁", " ").encode()
        if text == text.lower() and text.strip() and b" " not in text[1:]:
            scores[text] = model.get_score(piece)
    if not all(score == int(score) for score in scores.values()):
        weights = {text: float(score) for text, score in scores.items()}
    else:
        weights = {text: -float(np.log(10 - score)) for text, score in scores.items()}
    least = min(weights.values(), default=0.0) - 3
    for byte in range(256):
        weights.setdefault(bytes([byte]), least)
    return weights


class PieceLattice:
    """Lattices of many words at once, over one set of weighted pieces."""

    def __init__(self, weights: dict[bytes, float]):
        self.pieces = list(weights)
        self.longest = max(map(len, self.pieces))
        log_weights = np.array(list(weights.values()))
        self.log_p = log_weights - np.logaddexp.reduce(log_weights)
        hashes = np.array([self._hash(piece) for piece in self.pieces], dtype=np.uint64)
        self.order = np.argsort(hashes)
        self.hashes = hashes[self.order]
        self.maybe = np.zeros(1 << 20, dtype=bool)
        self.maybe[self.hashes >> np.uint64(44)] = True

    @staticmethod
    def _hash(piece: bytes) -> int:
        value = 0
        for byte in piece:
            value = ((value + byte + 1) * int(_BASE)) & 0xFFFFFFFFFFFFFFFF
        return value

    def _arcs(self, letters: np.ndarray) -> dict[tuple[int, int], tuple[np.ndarray, np.ndarray]]:
        """Per start and end position: the words with a piece there, and the piece."""
        width, found = letters.shape[1], {}
        for start in range(width):
            value = np.zeros(len(letters), dtype=np.uint64)
            for end in range(start + 1, min(width, start + self.longest) + 1):
                value = (value + letters[:, end - 1] + np.uint64(1)) * _BASE
                rows = np.flatnonzero(self.maybe[value >> np.uint64(44)])
                if len(rows):
                    at = np.searchsorted(self.hashes, value[rows])
                    at[at == len(self.hashes)] = 0
                    right = self.hashes[at] == value[rows]
                    if right.any():
                        found[start, end] = rows[right], self.order[at[right]]
        return found

    def _groups(self, words: list[bytes]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Words of one length at a time, as a matrix of their bytes after a space."""
        lengths = np.fromiter(map(len, words), dtype=np.int64, count=len(words))
        for length in np.unique(lengths):
            rows = np.flatnonzero(lengths == length)
            step = max(1, 2_000_000 // (int(length) + 1))
            for first in range(0, len(rows), step):
                part = rows[first:first + step]
                joined = b"".join(b" " + words[row] for row in part)
                yield part, np.frombuffer(joined, dtype=np.uint8).reshape(len(part), -1).astype(np.uint64)

    def _forward(self, letters: np.ndarray, arcs: dict, log_p: np.ndarray) -> np.ndarray:
        alpha = np.full((letters.shape[1] + 1, len(letters)), -np.inf)
        alpha[0] = 0.0
        for end in range(1, letters.shape[1] + 1):
            for start in range(max(0, end - self.longest), end):
                if (start, end) in arcs:
                    rows, pieces = arcs[start, end]
                    alpha[end, rows] = np.logaddexp(alpha[end, rows], alpha[start, rows] + log_p[pieces])
        return alpha

    def log_likelihoods(self, words: list[bytes], lattices: list[PieceLattice]) -> np.ndarray:
        """Natural log of each word's probability, summed over its segmentations.

        A row for each word and a column for each of ``lattices``, which have
        the pieces of this one and weights of their own.
        """
        out = np.zeros((len(words), len(lattices)))
        for rows, letters in self._groups(words):
            arcs = self._arcs(letters) if letters.shape[1] <= 512 else {}
            for column, lattice in enumerate(lattices):
                out[rows, column] = (self._forward(letters, arcs, lattice.log_p)[-1] if arcs
                                     else [lattice._long_word(words[row]) for row in rows])
        return out

    def _long_word(self, word: bytes) -> float:
        """The same recursion for one long word, keeping only the last positions."""
        if not hasattr(self, "table"):
            self.table = dict(zip(self.pieces, self.log_p.tolist(), strict=True))
        text = b" " + word
        recent = [0.0]
        for end in range(1, len(text) + 1):
            paths = [recent[-size] + self.table[piece] for size in range(1, len(recent) + 1)
                     if (piece := text[end - size:end]) in self.table]
            top = max(paths)
            recent.append(top + float(np.log(sum(np.exp(np.array(paths) - top)))))
            recent = recent[-self.longest:]
        return recent[-1]

    def _count_long_word(self, word: bytes, share: float, counts: np.ndarray) -> None:
        """Add one long word's expected counts, without a matrix of its arcs."""
        if not hasattr(self, "numbers"):
            self.numbers = {piece: (number, log_p) for number, (piece, log_p) in enumerate(
                zip(self.pieces, self.log_p.tolist(), strict=True))}
        text, numbers = b" " + word, self.numbers
        alpha, beta = [0.0], [0.0] * (len(text) + 1)
        for end in range(1, len(text) + 1):
            paths = [alpha[start] + numbers[piece][1] for start in range(max(0, end - self.longest), end)
                     if (piece := text[start:end]) in numbers]
            top = max(paths)
            alpha.append(top + math.log(sum(math.exp(path - top) for path in paths)))
        for start in range(len(text) - 1, -1, -1):
            arcs = [(numbers[piece][0], beta[end] + numbers[piece][1])
                    for end in range(start + 1, min(len(text), start + self.longest) + 1) if (piece := text[start:end]) in numbers]
            top = max(path for _, path in arcs)
            beta[start] = top + math.log(sum(math.exp(path - top) for _, path in arcs))
            for number, path in arcs:
                counts[number] += share * math.exp(alpha[start] + path - alpha[-1])

    def expected_counts(self, words: list[bytes], shares: np.ndarray) -> np.ndarray:
        """How often each piece is expected in the segmentations of the words, each counted by its share."""
        counts = np.zeros(len(self.pieces))
        is_short = np.array([len(word) < 512 for word in words], dtype=bool)
        for row in np.flatnonzero(~is_short):
            self._count_long_word(words[row], shares[row], counts)
        short = np.flatnonzero(is_short)
        for part, letters in self._groups([words[row] for row in short]):
            weights = shares[short[part]]
            arcs, width = self._arcs(letters), letters.shape[1]
            alpha = self._forward(letters, arcs, self.log_p)
            beta = np.full((width + 1, len(letters)), -np.inf)
            beta[width] = 0.0
            for start in range(width - 1, -1, -1):
                for end in range(start + 1, min(width, start + self.longest) + 1):
                    if (start, end) in arcs:
                        rows, pieces = arcs[start, end]
                        path = beta[end, rows] + self.log_p[pieces]
                        beta[start, rows] = np.logaddexp(beta[start, rows], path)
                        share = weights[rows] * np.exp(alpha[start, rows] + path - alpha[width, rows])
                        counts += np.bincount(pieces, weights=share, minlength=len(counts))
        return counts


def count_words(documents: DataFrame, parts: int) -> DataFrame:
    """Count each distinct word, and text ends, in all texts and per part.

    Takes ``text`` and ``part``, the number of the model part that learns from
    the row, or null. Returns word (binary), total and seen, an array with
    the count in each part's training texts.
    """
    def count(batches):
        counts = {}
        for batch in batches:
            for text, part in zip(batch.column("text").to_pylist(), batch.column("part").to_pylist(), strict=True):
                words = folded_words(text)
                words.append(END)
                counts.setdefault(part, Counter()).update(words)
                if sum(map(len, counts.values())) > COUNTER_WORDS:
                    yield from rows(counts)
                    counts = {}
        yield from rows(counts)

    def rows(counts):
        for part, found in counts.items():
            yield pa.RecordBatch.from_arrays(
                [pa.array(found.keys(), pa.binary()), pa.array([part] * len(found), pa.int32()),
                 pa.array(found.values(), pa.int64())], ["word", "part", "n"])

    return (documents.select("text", "part").mapInArrow(count, "word binary, part int, n long")
            .groupBy("word").agg(F.sum("n").alias("total"), F.array(*(
                F.sum(F.when(F.col("part") == part, F.col("n")).otherwise(0)) for part in range(parts))).alias("seen")))


def fit_pieces(words: DataFrame, lattice: PieceLattice, part: int, rounds: int) -> PieceLattice:
    """Fit the piece weights by expected counts to the distinct words a part saw.

    Words not seen yet resemble rare ones more than common ones, so a word seen
    n times counts 1/n. The weights in ``lattice`` are the prior: they decide
    where the words say little.
    """
    prior = PRIOR_COUNT * len(lattice.pieces) * np.exp(lattice.log_p)
    for _ in range(rounds):
        def expect(batches, lattice=lattice):
            counts = np.zeros(len(lattice.pieces))
            for batch in batches:
                counts += lattice.expected_counts(batch.column("word").to_pylist(), 1 / batch.column("n").to_numpy())
            used = np.flatnonzero(counts)
            yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(counts[used])], ["piece", "n"])

        sums = (words.where((F.col("seen")[part] > 0) & (F.col("word") != F.lit(END))).select("word", F.col("seen")[part].alias("n"))
                .mapInArrow(expect, "piece long, n double")
                .groupBy("piece").agg(F.sum("n").alias("n")).toArrow())
        counts = prior.copy()
        counts[sums.column("piece").to_numpy()] += sums.column("n").to_numpy()
        lattice = PieceLattice(dict(zip(lattice.pieces, np.log(counts), strict=True)))
    return lattice


def score_documents(documents: DataFrame, vocabulary: str, kind: str | None = None, rounds: int = 2) -> DataFrame:
    """Log10 probability of every text under the lattice and under word counts.

    ``documents`` has doc_id, text and boolean ``training``; the model learns
    from rows where it is true (null counts as false). ``vocabulary`` is the
    path of a sentencepiece model, read by the calling process. ``kind`` names
    a column, such as the language, whose ``MOST_PARTS - 1`` most frequent
    training values get a part of the model each, the rest sharing one. Each
    part has its own word counts and piece weights, and a text's probability
    is the sum over all parts, whatever its own value is.

    Returns doc_id, training, n_tokens (words and the end), n_known (tokens
    seen in training), train_tokens, base_score (add-one word frequencies)
    and score. A null text is empty: it has only its end. Repeated rows give
    repeated results; other columns are ignored; without rows the result is
    empty.
    """
    spark = documents.sparkSession
    documents = documents.select("doc_id", "text", F.coalesce("training", F.lit(False)).alias("training"),
                                 (F.col(kind).cast("string") if kind else F.lit("")).alias("kind"))
    values = [row["kind"] for row in documents.where("training").groupBy("kind").count()
              .orderBy(F.desc("count"), "kind").limit(MOST_PARTS - 1).collect()]
    part = F.lit(len(values))
    for number, value in enumerate(values):
        part = F.when(F.col("kind").eqNullSafe(F.lit(value)), number).otherwise(part)
    folder = job_dir(spark, "word_likelihood")
    count_words(documents.withColumn("part", F.when(F.col("training"), part)), len(values) + 1).write.parquet(f"{folder}/counts")
    counts = spark.read.parquet(f"{folder}/counts")

    parts = range(len(values) + 1)
    seen = F.aggregate("seen", F.lit(0).cast("long"), lambda a, b: a + b)
    is_end = F.col("word") == F.lit(END)
    sums = counts.agg(
        F.sum("total").alias("all"), F.sum(seen).alias("tokens"), F.count_if(seen > 0).alias("distinct"),
        *(F.sum(F.col("seen")[k]).alias(f"tokens_{k}") for k in parts),
        *(F.count_if((F.col("seen")[k] > 0) & ~is_end).alias(f"distinct_{k}") for k in parts),
        *(F.max(F.when(is_end, F.col("seen")[k])).alias(f"ends_{k}") for k in parts)).first().asDict()
    sums = {name: value or 0 for name, value in sums.items()}
    tokens, distinct = sums["tokens"], sums["distinct"]
    parts = [k for k in parts if sums[f"ends_{k}"]] or [0]
    start = PieceLattice(read_pieces(vocabulary))
    lattices = [fit_pieces(counts, start, k, rounds) for k in parts]
    ends = np.array([sums[f"ends_{k}"] for k in parts])
    in_words = np.array([sums[f"tokens_{k}"] for k in parts]) - ends
    end_log_p = np.log((ends + 1) / (in_words + ends + 2))
    spare = np.where(in_words > 0, DISCOUNT * np.array([sums[f"distinct_{k}"] for k in parts]) / np.maximum(in_words, 1), 1.0)
    prior = np.log10((ends + 1) / (ends.sum() + len(parts)))

    def weigh(batches):
        for batch in batches:
            words = batch.column("word").to_pylist()
            by_part = np.stack(batch.column("seen").to_numpy(zero_copy_only=False))[:, parts]
            with np.errstate(divide="ignore"):
                whole = np.log(np.maximum(by_part - DISCOUNT, 0) / np.maximum(in_words, 1))
            spelled = start.log_likelihoods(words, lattices) + np.log(spare)
            log_p = np.logaddexp(whole, spelled) + np.log1p(-np.exp(end_log_p))
            log_p[[word == END for word in words]] = end_log_p
            n = by_part.sum(axis=1)
            yield pa.RecordBatch.from_arrays(
                [batch.column("word"), batch.column("total"), pa.array(n > 0), pa.array(np.log10((n + 1) / (tokens + distinct + 1))),
                 *(pa.array(column) for column in np.ascontiguousarray(log_p.T / np.log(10)))],
                ["word", "total", "known", "base", *names])

    names = [f"log_p_{k}" for k in range(len(parts))]
    columns = ", ".join(f"{name} double" for name in names)
    counts.mapInArrow(weigh, f"word binary, total long, known boolean, base double, {columns}").write.parquet(f"{folder}/words")
    words = spark.read.parquet(f"{folder}/words")
    frequent = words.where(F.col("total") * FREQUENT >= sums["all"]).drop("total").toArrow()
    shared = spark.sparkContext.broadcast((frequent.column("word").to_pylist(), np.column_stack(
        [frequent.column(name).to_numpy().astype(np.float64) for name in ("known", "base", *names)])))

    def look_up(batches):
        frequent_words, weights = shared.value
        places = dict(zip(frequent_words, range(len(frequent_words)), strict=True))
        weights = np.vstack([weights, np.zeros(weights.shape[1])])
        for batch in batches:
            for first in range(0, batch.num_rows, 1000):
                rows = batch.slice(first, 1000)
                texts = [folded_words(text) for text in rows.column("text").to_pylist()]
                for text in texts:
                    text.append(END)
                sizes = np.fromiter(map(len, texts), np.int64, len(texts))
                flat = list(chain.from_iterable(texts))
                ids = np.fromiter(map(places.get, flat, repeat(-1)), np.int64, len(flat))
                totals = np.add.reduceat(weights[ids], np.cumsum(sizes) - sizes)
                rest = ids < 0
                owner = pa.array(np.repeat(np.arange(len(texts)), sizes)[rest])
                marks = pa.array([hash_text(text) for text in rows.column("text").to_pylist()], pa.int64())
                head = pa.StructArray.from_arrays(
                    [pa.array(sizes), rows.column("training"), *(pa.array(column) for column in np.ascontiguousarray(totals.T))],
                    ["tokens", "training", "known", "base", *names])
                yield pa.RecordBatch.from_arrays(
                    [rows.column("doc_id"), marks, pa.array([b" %d" % mark for mark in marks.to_pylist()], pa.binary()), head],
                    ["doc_id", "mark", "word", "head"])
                yield pa.RecordBatch.from_arrays(
                    [rows.column("doc_id").take(owner), marks.take(owner),
                     pa.array(compress(flat, rest), pa.binary()), pa.nulls(len(owner), head.type)],
                    ["doc_id", "mark", "word", "head"])

    id_type = documents.schema["doc_id"].dataType.simpleString()
    head_type = ",".join(["tokens:long,training:boolean,known:double,base:double", *(f"{name}:double" for name in names)])
    tokens_found = documents.select("doc_id", "text", "training").mapInArrow(
        look_up, f"doc_id {id_type}, mark long, word binary, head struct<{head_type}>")
    # A row with a text's sums has a key that no word has, so it finds no partner.
    both = tokens_found.join(words.withColumn("known", F.col("known").cast("double")).drop("total"), "word", "left")
    summed = both.groupBy("doc_id", "mark").agg(
        F.count("head").alias("copies"), F.max("head.training").alias("training"), F.sum("head.tokens").alias("tokens"),
        *(F.sum(F.coalesce(F.col("head")[name], F.col(name))).alias(name) for name in ("known", "base", *names)))
    by_part = [F.col(name) / F.col("copies") + float(prior[k]) for k, name in enumerate(names)]
    top = F.greatest(*by_part) if len(by_part) > 1 else by_part[0]
    return (summed.withColumn("top", top)
            .select("doc_id", "training", (F.col("tokens") / F.col("copies")).cast("long").alias("n_tokens"),
                    F.round(F.col("known") / F.col("copies")).cast("long").alias("n_known"),
                    F.lit(tokens).cast("long").alias("train_tokens"), (F.col("base") / F.col("copies")).alias("base_score"),
                    (F.col("top") + F.log10(sum((F.pow(F.lit(10.0), p - F.col("top")) for p in by_part), F.lit(0.0)))).alias("score"),
                    F.explode(F.sequence(F.lit(1), F.col("copies").cast("int"))).alias("copy"))
            .drop("copy"))


def hash_text(text: str | None) -> int:
    """A number that tells texts of one id apart; null has its own."""
    import xxhash

    return -1 if text is None else xxhash.xxh3_64_intdigest(text.encode("utf-8", "surrogatepass")) >> 1


def default_vocabulary() -> str:
    """The vocabulary in the folder named by TOKENIZER_DIR."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
