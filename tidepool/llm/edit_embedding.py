"""Fingerprints under which texts a few edits apart stay alike.

A random walk reads a text from its start: at each step the walk notes the
characters under it and moves on by one or two, as a random function of the
step and the character says. All texts share these functions, so two walks
that an insertion or deletion has set apart soon fall into step again, and
edit distance turns into the number of steps whose notes differ.

The fingerprint samples the notes: step j belongs to slot j modulo ``SLOTS``,
and a slot keeps its least hashed note. Long texts are cut where their content
says so, and a walk starts at every cut, so the walks of all pieces run side
by side and an edit disturbs only its own piece.
"""

from __future__ import annotations

from collections.abc import Iterable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidepool.llm.texts import code_points, slices

SLOTS = 64
DIGITS = 4
"""Hexadecimal digits of a slot in the fingerprint."""

UNUSED = "f" * DIGITS
"""A slot without notes, in short texts."""

CUT_BITS = 9
"""A text is cut about every 2**CUT_BITS characters."""

LONGEST_PIECE = 4096
BATCH_CHARACTERS = 4_000_000
_MIX = [np.uint32(value) for value in (0x9E3779B1, 0x85EBCA77, 0xC2B2AE3D, 0x27D4EB2F, 0x165667B1)]


def embed(texts: list[str]) -> np.ndarray:
    """The fingerprints of texts, a row of ``SLOTS`` 16-bit numbers for each."""
    lengths = np.fromiter(map(len, texts), np.int64, len(texts))
    gap = "\0" * 8  # keeps the windows of one text clear of the next
    letters = code_points(gap.join([*texts, ""]))
    starts = np.cumsum(lengths + 8) - lengths - 8
    mixed = letters * _MIX[0]
    mixed ^= mixed >> np.uint32(15)
    pairs = mixed[:-1] * _MIX[1] + mixed[1:]
    notes = pairs[:-1] * _MIX[2] + mixed[2:]
    quads = pairs[:-2] * _MIX[3] + pairs[2:]
    windows = quads[:-4] * _MIX[4] + quads[4:]
    windows ^= windows >> np.uint32(16)
    cuts = np.flatnonzero(windows * _MIX[0] < np.uint32(1 << (32 - CUT_BITS))) + 8
    owner = np.searchsorted(starts, cuts, side="right") - 1
    cuts = cuts[(cuts - starts[owner] >= 8) & (cuts < starts[owner] + lengths[owner])]
    begins = np.unique(np.concatenate([starts[lengths > 0], cuts]))
    owner = np.searchsorted(starts, begins, side="right") - 1
    ends = np.minimum(np.append(begins[1:], len(letters)), starts[owner] + lengths[owner])
    long = np.flatnonzero(ends - begins > LONGEST_PIECE)
    if len(long):
        more = [np.arange(begins[row] + LONGEST_PIECE, ends[row], LONGEST_PIECE) for row in long]
        begins = np.sort(np.concatenate([begins, *more]))
        owner = np.searchsorted(starts, begins, side="right") - 1
        ends = np.minimum(np.append(begins[1:], len(letters)), starts[owner] + lengths[owner])

    order = np.argsort(begins - ends, kind="stable")
    least = np.full((SLOTS, len(begins)), 0xFFFFFFFF, dtype=np.uint32)
    at, stop = begins[order], ends[order]
    walkers = len(at)
    salts = np.random.default_rng(7).integers(1, 1 << 32, size=(LONGEST_PIECE + 1, 2), dtype=np.uint32) | np.uint32(1)
    for step in range(LONGEST_PIECE):
        walking = at[:walkers] < stop[:walkers]
        if not walking.all():
            # Those that have arrived stay in place; the longest pieces come first.
            while walkers and not walking[walkers - 1]:
                walkers = int(np.flatnonzero(walking)[-1]) + 1 if walking.any() else 0
        if not walkers:
            break
        here = at[:walkers]
        note = (notes[here] ^ salts[step, 0]) * _MIX[2]
        note ^= note >> np.uint32(15)
        note *= _MIX[1]
        walking = walking[:walkers]
        if not walking.all():
            note[~walking] = 0xFFFFFFFF
        slot = least[step % SLOTS]
        np.minimum(slot[:walkers], note, out=slot[:walkers])
        here += (1 + ((mixed[here] * salts[step, 1]) >> np.uint32(31))) * walking
    by_text = np.full((len(texts), SLOTS), 0xFFFFFFFF, dtype=np.uint32)
    if len(begins):
        inverse = np.empty_like(order)
        inverse[order] = np.arange(len(order))
        owners, first = np.unique(owner, return_index=True)
        by_text[owners] = np.minimum.reduceat(least[:, inverse], first, axis=1).T
    short = ((by_text * _MIX[3]) >> np.uint32(16)) % np.uint32(0xFFFF)
    return np.where(by_text == 0xFFFFFFFF, 0xFFFF, short).astype(np.uint16)


def fingerprints(texts: Iterable[str | None]) -> list[str]:
    """Fingerprints as hexadecimal strings; a null text counts as empty."""
    texts, out = [text or "" for text in texts], []
    for part in slices([len(text) + 8 for text in texts], BATCH_CHARACTERS):
        rows = embed(texts[part]).astype(">u2").tobytes().hex()
        width = SLOTS * DIGITS
        out += [rows[start:start + width] for start in range(0, len(rows), width)]
    return out


def add_fingerprints(documents: DataFrame, **columns: str) -> DataFrame:
    """Replace text columns by their fingerprints.

    ``columns`` maps each new column to its text column; the texts are dropped
    and all other columns stay. Equal texts have equal fingerprints; null and
    empty texts have one without notes.
    """
    kept = [field for field in documents.schema if field.name not in columns.values()]

    def replace(batches):
        for batch in batches:
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(field.name) for field in kept),
                 *(pa.array(fingerprints(batch.column(text).to_pylist()), pa.string()) for text in columns.values())],
                [*(field.name for field in kept), *columns])

    schema = ", ".join([*(f"`{field.name}` {field.dataType.simpleString()}" for field in kept),
                        *(f"`{name}` string" for name in columns)])
    return documents.mapInArrow(replace, schema)


def likeness(left: str, right: str) -> Column:
    """Estimated share of steps on which two fingerprint columns agree, 0 to 1.

    Two texts without notes are alike. Null if a fingerprint is null.
    """
    part = lambda name, slot: F.substring(F.col(name), slot, F.lit(DIGITS))
    slots = F.sequence(F.lit(1), F.lit(SLOTS * DIGITS), F.lit(DIGITS))
    used = F.size(F.filter(slots, lambda slot: (part(left, slot) != UNUSED) | (part(right, slot) != UNUSED)))
    same = F.size(F.filter(slots, lambda slot: (part(left, slot) != UNUSED) & (part(left, slot) == part(right, slot))))
    share = F.when(used > 0, same / used).otherwise(1.0)
    return F.when(F.col(left).isNotNull() & F.col(right).isNotNull(), 2 * share / (1 + share))


def near_copies(documents: DataFrame, least: float = 0.8, band: int = 4) -> DataFrame:
    """Link each text to an earlier one that it resembles.

    ``documents`` has doc_id and fingerprint. Fingerprints that agree on a
    whole band of slots are compared with the smallest id of that band. Returns
    doc_id, near_id and likeness for pairs of at least ``least``, each once.
    """
    width = band * DIGITS
    banded = documents.select("doc_id", "fingerprint", F.posexplode(F.transform(
        F.sequence(F.lit(1), F.lit(SLOTS * DIGITS), F.lit(width)),
        lambda start: F.substring(F.col("fingerprint"), start, F.lit(width)))).alias("band", "value")).where(
            F.col("value") != UNUSED * band)
    first = banded.groupBy("band", "value").agg(F.min("doc_id").alias("near_id"), F.count("*").alias("n")).where("n > 1")
    pairs = banded.join(first, ["band", "value"]).where("near_id < doc_id").select("doc_id", "near_id", "fingerprint").distinct()
    other = documents.select(F.col("doc_id").alias("near_id"), F.col("fingerprint").alias("near_fingerprint"))
    return (pairs.join(other, "near_id").withColumn("likeness", likeness("fingerprint", "near_fingerprint"))
            .where(F.col("likeness") >= least).select("doc_id", "near_id", "likeness"))
