"""Documents whose shingle sets overlap, by partition and pigeonhole.

Two sets that are similar enough differ in at most D shingles. Hashing deals
all possible shingles into more than D segments, so at least one segment of
the two sets is the same, and an index of segments finds every such pair. D
and the number of segments follow from the set's size band.

A segment can be empty in both sets and then shows nothing, so each band has
segments to spare. Most sets fill more segments than they need and index only the
fullest, as many as can differ and one more. Segments of one or two shingles are
often equal by chance, and more often the more texts there are. The fullest equal segment of two
similar sets is always among those that both index. Sets that fill too few segments
also index each with one shingle left out; this costs more, so only they pay it,
and it finds all pairs among them. Candidates are compared exactly.

Equal sets are one node from the start. Nodes that share a segment are paired
with each other if they are few. In a larger group each is paired with the
first and the one before, which settles groups of near copies; pairs between
parts of the group that are still apart are then looked at in full.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import lru_cache, wraps

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidepool.llm.texts import slices
from tidepool.session import job_dir

BATCH_CHARACTERS = 2_000_000
BATCH_BYTES = "8m"
"""Size of the batches in which rows go to Python."""

STRETCH = (1 << 17) - 1
"""Bytes of text that are hashed at a time."""

FEW = 40
"""Nodes of a segment that are all paired with each other."""

BLOCK = 4_000_000
"""Shingles of a large group that one task compares with as many others."""

WIDE_SKETCH = 64
"""64-bit words of the sketch that rules out most pairs before their sets are sent."""

STAR = 1000
"""Nodes that one task compares with a node they are paired with, in a row."""

SKETCH = 8
"""64-bit words of a set's parity sketch."""

MARKS = 1 << 22
"""Size of the filter that keeps sets without a candidate out of the shuffle."""

FLAGS = 1 << 18
"""64-bit words of the filter that keeps documents without copies out of the shuffle."""

BAND = 1.5
"""Ratio of the largest to the smallest size in a band."""

SPARE = 1.3
"""Segments of a band for each one that a set needs."""

_A, _B, _C = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F), np.uint64(0xD6E8FEB86659FD93)
_SPACE = np.isin(np.arange(256), [32, 9, 10, 11, 12, 13])


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit numbers evenly; different numbers stay different."""
    values = (values ^ (values >> np.uint64(32))) * _C
    values = (values ^ (values >> np.uint64(29))) * _B
    return values ^ (values >> np.uint64(32))


@lru_cache(maxsize=1)
def powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd number and of its inverse, modulo 2**64."""
    inverse = np.uint64(pow(int(_A), -1, 1 << 64))
    fill = lambda base: np.cumprod(np.concatenate([[np.uint64(1)], np.full(size, base, dtype=np.uint64)]), dtype=np.uint64)
    return fill(_A), fill(inverse)


def word_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A number for each word of a text's bytes, the same wherever the word stands.

    Words are hashed in stretches of ``STRETCH`` bytes, so long texts need no more memory
    than short ones; only a longer word is a stretch of its own.
    """
    hashes, first = np.empty(len(starts), dtype=np.uint64), 0
    while first < len(starts):
        base = starts[first]
        last = max(int(np.searchsorted(ends, base + STRETCH, side="right")), first + 1)
        part = data[base:ends[last - 1]].astype(np.uint64)
        up, down = powers(1 << max(len(part), STRETCH).bit_length())
        part += np.uint64(1)
        part *= up[:len(part)]
        running = np.concatenate([[np.uint64(0)], np.cumsum(part, dtype=np.uint64)])
        hashes[first:last] = (running[ends[first:last] - base] - running[starts[first:last] - base]) * down[starts[first:last] - base]
        first = last
    return mixed(hashes)


def shingle_sets(texts: list[str | None], width: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct hashed shingles of each text, ascending, one text after the other; and set sizes.

    Words lie between ASCII white space, with A-Z in lower case. A text of
    fewer than ``width`` words, but not none, has all of them as one shingle.
    """
    encoded = [(text or "").encode("utf-8", "surrogatepass").lower() for text in texts]
    data = np.frombuffer(b" " + b" ".join([*encoded, b""]), dtype=np.uint8)
    gaps = _SPACE[data]
    starts = np.flatnonzero(gaps[:-1] & ~gaps[1:]) + 1
    ends = np.flatnonzero(~gaps[:-1] & gaps[1:]) + 1
    words = word_hashes(data, starts, ends)
    bounds = np.cumsum([1, *(len(text) + 1 for text in encoded)])
    first = np.searchsorted(starts, bounds)
    n_words = np.diff(first)
    rows = np.zeros(max(len(words) - width + 1, 0), dtype=np.uint64)
    for place in range(width):
        rows = mixed(rows * _A + words[place:place + len(rows)])
    parts = []
    for start, count in zip(first[:-1].tolist(), n_words.tolist(), strict=True):
        if count >= width:
            part = np.sort(rows[start:start + count - width + 1])
            parts.append(part[np.concatenate([[True], part[1:] != part[:-1]])])
        else:
            whole = np.full(min(count, 1), count, dtype=np.uint64)
            for word in words[start:start + count]:
                whole = mixed(whole * _B + word)
            parts.append(whole)
    return np.concatenate([*parts, np.zeros(0, dtype=np.uint64)]), np.fromiter(map(len, parts), np.int64, len(parts))


def text_parts(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Consecutive rows of a batch with about ``BATCH_CHARACTERS`` bytes of text, so that no more are unpacked at a time."""
    sizes = pc.fill_null(pc.binary_length(batch.column("text")), 0).to_pylist()
    for part in slices([size + 1 for size in sizes], BATCH_CHARACTERS):
        yield batch.slice(part.start, part.stop - part.start)


def set_ids(shingles: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """A number for each set that equal sets share."""
    total = np.concatenate([[np.uint64(0)], np.cumsum(mixed(shingles), dtype=np.uint64)])
    ends = np.cumsum(sizes)
    return mixed(total[ends] - total[ends - sizes] + sizes.astype(np.uint64)).view(np.int64)


def parity_sketches(shingles: np.ndarray, sizes: np.ndarray, words: int = SKETCH) -> np.ndarray:
    """Bits that say whether an odd number of a set's shingles fall on them.

    Sets differ in at least as many shingles as their sketches do in bits.
    """
    width = words * 64
    place = np.repeat(np.arange(len(sizes)) * width, sizes) + (mixed(shingles) >> np.uint64(40)).astype(np.int64) % width
    odd = (np.bincount(place, minlength=len(sizes) * width) & 1).astype(np.uint8)
    return np.packbits(odd).view(np.int64).reshape(-1, words)


def most_apart(smaller: np.ndarray, percent: int) -> int:
    """Shingles in one but not both of two linked sets, the smaller of a given size, at most."""
    larger = smaller * 100 // percent
    worst = 0
    for total in (smaller + larger, smaller + np.maximum(larger - 1, smaller)):
        common = -(-percent * total // (100 + percent))
        worst = max(worst, int((total - 2 * common).max()))
    return worst


@lru_cache(maxsize=1024)
def band(number: int, percent: int) -> tuple[int, int, int, int]:
    """A size band: its first size, the next band's, the most apart, and segments."""
    edges = [1]
    while len(edges) < number + 2:
        edges.append(max(int(edges[-1] * BAND), edges[-1] * 100 // percent + 1))
    low, high = edges[number], edges[number + 1]
    apart = most_apart(np.arange(max(low, high - 300), high), percent)
    spare = 0
    for _ in range(8):
        empty = (apart + 1 + spare) * np.exp(-low / (apart + 1 + spare))
        spare = int(np.ceil(empty + 3 * np.sqrt(empty)))
    return low, high, apart, max(apart + 1 + spare, int(np.ceil(SPARE * (apart + 1))))


def segment_keys(shingles: np.ndarray, sizes: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Index keys of sets: the set's number and the key, for every segment.

    A set belongs to its own size band and, if a linked smaller set can be
    there, to the band below.
    """
    owners, keys = [], []
    number = 0
    while len(sizes) and band(number, percent)[0] <= sizes.max():
        low, high, apart, segments = band(number, percent)
        inside = (sizes >= low) & (sizes * percent <= (high - 1) * 100)
        rows = np.flatnonzero(inside)
        if apart and len(rows):
            own = np.repeat(inside, sizes)
            values, counts = shingles[own], sizes[rows]
            row = np.repeat(np.arange(len(rows)), counts)
            place = row * segments + ((values >> np.uint64(33)) % np.uint64(segments)).astype(np.int64)
            spread, length = mixed(values + np.uint64(number)), len(rows) * segments
            filled = np.bincount(place, minlength=length)
            # Halves of 32 bits add up exactly in floating point.
            low_sum = np.bincount(place, weights=(spread & np.uint64(0xFFFFFFFF)).astype(np.float64), minlength=length)
            high_sum = np.bincount(place, weights=(spread >> np.uint64(32)).astype(np.float64), minlength=length)
            total = low_sum.astype(np.uint64) + (high_sum.astype(np.uint64) << np.uint64(32))
            name = mixed(np.arange(length, dtype=np.uint64) % np.uint64(segments) + np.uint64(number << 32))
            used = np.flatnonzero(filled)
            n_used = np.bincount(used // segments, minlength=len(rows))
            # In this band the smaller set of a pair is below ``high``.
            largest = np.where(counts < high, counts * 100 // percent, high - 1)
            own_apart = np.minimum((counts + largest) * (100 - percent) // (100 + percent), apart)
            key = mixed(total[used] + name[used])
            fullest = np.lexsort((key, -filled[used], used // segments))
            rank = np.arange(len(used)) - np.repeat(np.cumsum(n_used) - n_used, n_used)
            indexed = fullest[rank <= np.repeat(own_apart, n_used)]
            owners.append(rows[used[indexed] // segments])
            keys.append(key[indexed])
            sparse = np.flatnonzero(n_used <= own_apart)
            if len(sparse):
                # One-deletion neighbourhoods, and the segments themselves under the same names.
                own = np.isin(row, sparse)
                again = used[np.isin(used // segments, sparse)]
                owners += [rows[row[own]], rows[again // segments]]
                keys += [mixed(total[place[own]] - spread[own] + name[place[own]] * _B), mixed(total[again] + name[again] * _B)]
                # With hardly any segment filled, single shingles are the index.
                bare = np.isin(row, np.flatnonzero(2 * n_used <= apart))
                owners.append(rows[row[bare]])
                keys.append(mixed(values[bare] + np.uint64(number)))
        number += 1
    return (np.concatenate([*owners, np.zeros(0, dtype=np.int64)]).astype(np.int64),
            np.concatenate([*keys, np.zeros(0, dtype=np.uint64)]).view(np.int64))


def pairs_by_key(keys: np.ndarray, nodes: np.ndarray, large: bool) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Pair the nodes of each key; rows are ordered by key and node.

    ``large`` says that the first key is known to have more than ``FEW`` nodes.
    Returns both ends of the pairs, and the rows of large keys that are paired with
    their key's first node; those pairs come first.
    """
    new = np.concatenate([[True], keys[1:] != keys[:-1]])
    heads, run = np.flatnonzero(new), np.cumsum(new) - 1
    many = np.diff(np.append(heads, len(keys))) > FEW
    many[0] |= large
    big = many[run]
    rest = np.flatnonzero(big & ~new)
    left, right = [nodes[heads[run[rest]]]], [nodes[rest]]
    for step in range(1, FEW):
        same = keys[step:] == keys[:-step]
        if not same.any():
            break
        at = np.flatnonzero(same & ~big[step:] if step > 1 else same)
        left.append(nodes[at])
        right.append(nodes[at + step])
    return np.concatenate(left), np.concatenate(right), rest


def shared_segments(documents: DataFrame, width: int, percent: int) -> DataFrame:
    """Pairs of set numbers (a, b) that share a segment.

    In a large group the pairs of the first node with every other have the segment's key.
    """
    def index(batches):
        seen = set()
        for batch in batches:
            for part in text_parts(batch):
                shingles, sizes = shingle_sets(part.column("text").to_pylist(), width)
                ids = set_ids(shingles, sizes)
                fresh = np.array([not (node in seen or seen.add(node)) for node in ids.tolist()])
                owner, key = segment_keys(shingles[np.repeat(fresh, sizes)], sizes[fresh], percent)
                yield pa.RecordBatch.from_arrays([pa.array(key), pa.array(ids[fresh][owner])], ["key", "node"])

    def link(batches):
        keys = nodes = np.zeros(0, dtype=np.int64)
        large = False

        def paired(keys, nodes, large):
            left, right, rest = pairs_by_key(keys, nodes, large)
            apart = left != right
            key = np.concatenate([keys[rest], np.zeros(len(left) - len(rest), dtype=np.int64)])
            return pa.RecordBatch.from_arrays(
                [pa.array(left[apart]), pa.array(right[apart]),
                 pa.array(key[apart], mask=(np.arange(len(left)) >= len(rest))[apart])], ["a", "b", "key"])

        for batch in batches:
            keys = np.concatenate([keys, batch.column("key").to_numpy()])
            nodes = np.concatenate([nodes, batch.column("node").to_numpy()])
            once = np.concatenate([[True], (keys[1:] != keys[:-1]) | (nodes[1:] != nodes[:-1])])[:len(keys)]
            keys, nodes = keys[once], nodes[once]
            if not len(keys):
                continue
            last = int(np.searchsorted(keys, keys[-1]))
            if len(keys) - last > FEW or (large and not last):
                # A large group goes on with its first node and the last one so far.
                yield paired(keys, nodes, large)
                keys, nodes, large = keys[[last, -1]], nodes[[last, -1]], True
            elif last:
                yield paired(keys[:last], nodes[:last], large)
                keys, nodes, large = keys[last:], nodes[last:], False
        if len(keys):
            yield paired(keys, nodes, large)

    return (documents.select("text").mapInArrow(index, "key long, node long")
            .repartition("key").sortWithinPartitions("key", "node").mapInArrow(link, "a long, b long, key long"))


def joining_links(nodes: np.ndarray, roots: np.ndarray, sizes: np.ndarray, shingles: np.ndarray, bits: np.ndarray,
                  rows: np.ndarray, percent: int) -> list[tuple[int, int]]:
    """Links of ``rows`` with all nodes that join different parts (roots); at most one for each part less one.

    ``shingles`` has the sets one after the other. Nodes are ordered by set size.
    """
    names = np.unique(shingles, return_inverse=True)[1]
    ends = np.cumsum(sizes)
    starts, marked, part, links = ends - sizes, np.zeros(len(shingles), dtype=bool), np.unique(roots, return_inverse=True)[1], []
    for row in rows.tolist():
        size = sizes[row]
        first, last = np.searchsorted(sizes, -(-size * percent // 100)), np.searchsorted(sizes, size * 100 // percent, side="right")
        both = sizes[first:last] + size
        apart = np.bitwise_count(bits[first:last] ^ bits[row]).sum(axis=1)
        near = np.flatnonzero((part[first:last] != part[row]) & (apart <= both - 2 * -(-both * percent // (100 + percent))))
        if not len(near):
            continue
        own = names[starts[row]:ends[row]]
        marked[own] = True
        common = np.add.reduceat(marked[names[starts[first]:ends[last - 1]]], starts[first:last] - starts[first], dtype=np.int64)[near]
        marked[own] = False
        for other in (near + first)[100 * common >= percent * (both[near] - common)].tolist():
            if part[other] != part[row]:
                part[part == part[other]] = part[row]
                links.append((nodes[row], nodes[other]))
    return links


def links_across(groups: DataFrame, with_sets: Callable[[DataFrame], DataFrame], percent: int, block: int = BLOCK) -> DataFrame:
    """Links (a, b) that join the parts of groups (key), found by comparing the parts in full.

    ``groups`` has key, node, root, n_shingles and the sketch; ``with_sets`` adds shingles (binary) to rows with
    a node. Nodes outside a group's main part, the root with most nodes, are each compared with the whole
    group. Both sides are dealt in blocks of about ``block`` shingles, so a task holds two blocks
    however large the group is, and returns fewer links than it has nodes.
    """
    sketch = [f"sketch_{k}" for k in range(SKETCH)]
    parts = groups.groupBy("key", "root").agg(F.count("*").alias("n"), F.sum("n_shingles").alias("size")).groupBy("key").agg(
        F.max(F.struct("n", "root", "size")).alias("main"), F.sum("n").alias("n"), F.sum("size").alias("size")).where("main.n < n").select(
        "key", F.col("main.root").alias("main"), F.ceil(F.col("size") / block).alias("blocks"),
        F.ceil((F.col("size") - F.col("main.size")) / block).alias("other_blocks"))
    own = lambda blocks: F.pmod(F.xxhash64("node"), F.col(blocks))
    every = lambda blocks: F.sequence(F.lit(0).cast("long"), F.col(blocks) - 1)
    place = lambda other, whole, is_other: F.struct(other.alias("other_block"), whole.alias("block"), is_other.alias("is_other"))
    outside = F.col("root") != F.col("main")
    # A node outside the main part is on both sides; where its two blocks meet it takes one row.
    dealt = groups.join(parts, "key").select("key", "node", "root", "n_shingles", *sketch, F.inline(F.concat(
        F.transform(every("other_blocks"), lambda other: place(other, own("blocks"), outside & (other == own("other_blocks")))),
        F.transform(F.filter(every("blocks"), lambda whole: outside & (whole != own("blocks"))),
                    lambda whole: place(own("other_blocks"), whole, F.lit(True))))))

    def compare(table: pa.Table) -> pa.Table:
        table = table.sort_by("n_shingles")
        node, root, n, is_other = (table.column(name).to_numpy() for name in ("node", "root", "n_shingles", "is_other"))
        bits = np.column_stack([table.column(name).to_numpy() for name in sketch]).view(np.uint64)
        shingles = np.concatenate([np.frombuffer(one.as_buffer(), dtype=np.uint64) for one in table.column("shingles")])
        links = joining_links(node, root, n, shingles, bits, np.flatnonzero(is_other), percent)
        a, b = zip(*links, strict=True) if links else ((), ())
        return pa.table({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})

    return with_sets(dealt).groupBy("key", "other_block", "block").applyInArrow(compare, "a long, b long")


def alike(left: np.ndarray, right: np.ndarray, percent: int) -> bool:
    """Whether two sets are similar enough."""
    if len(left) * 100 < len(right) * percent or len(right) * 100 < len(left) * percent:
        return False
    both = np.sort(np.concatenate([left, right]), kind="stable")
    common = int((both[1:] == both[:-1]).sum())
    return 100 * common >= percent * (len(both) - common)


def may_be_alike(left: np.ndarray, right: np.ndarray, percent: int) -> bool:
    """Whether two sets can be similar enough, from their sizes and wide sketches."""
    both = int(left[0]) + int(right[0])
    return int(np.bitwise_count(left[1:] ^ right[1:]).sum()) <= both - 2 * -(-both * percent // (100 + percent))


def verified(pairs: DataFrame, with_sets: Callable[[DataFrame], DataFrame], percent: int,
             judge: Callable[[np.ndarray, np.ndarray, int], bool] = alike) -> DataFrame:
    """The pairs (a, b) whose sets pass ``judge``; ``with_sets`` adds shingles (binary) to rows with a node.

    Pairs are arranged as stars around the node with more pairs. A star's centre is sent
    once for every ``STAR`` of its other nodes, ahead of them, so each set travels about once.
    """
    spark, folder = pairs.sparkSession, job_dir(pairs.sparkSession, "stars")
    pairs.select("a", "b").distinct().write.parquet(f"{folder}/pairs")
    pairs = spark.read.parquet(f"{folder}/pairs")
    degrees = pairs.select(F.explode(F.array("a", "b")).alias("node")).groupBy("node").count()
    rank = lambda side: degrees.select(F.col("node").alias(side), F.struct("count", "node").alias(f"{side}_rank"))
    ranked = pairs.join(rank("a"), "a").join(rank("b"), "b")
    stars = ranked.select(F.greatest("a_rank", "b_rank")["node"].alias("centre"), F.least("a_rank", "b_rank")["node"].alias("node"))
    parts = stars.groupBy("centre").agg(F.ceil(F.count("*") / STAR).alias("parts"))
    places = stars.join(parts, "centre").select(
        "node", "centre", F.pmod(F.xxhash64("node"), "parts").alias("part"), F.lit(1).alias("after")).union(
            parts.select(F.col("centre").alias("node"), "centre", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)), F.lit(0)))

    def compare(batches):
        centre = None
        for batch in batches:
            a, b = [], []
            for node, after, shingles in zip(*(batch.column(name) for name in ("node", "after", "shingles")), strict=True):
                own = np.frombuffer(shingles.as_buffer(), dtype=np.uint64)
                if not after.as_py():
                    centre, name = own.copy(), node.as_py()
                    continue
                if judge(own, centre, percent):
                    a.append(name)
                    b.append(node.as_py())
            yield pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], ["a", "b"])

    return (with_sets(places).repartition("centre", "part").sortWithinPartitions("centre", "part", "after")
            .select("node", "after", "shingles").mapInArrow(compare, "a long, b long"))


def components(links: DataFrame) -> DataFrame:
    """The smallest node that each linked node reaches: node and root.

    Every round joins each node's neighbours to the smallest of them, first the
    larger neighbours and then the smaller ones, until every node has one link
    and leads to a node with none. Rounds are written to the checkpoint folder.
    """
    spark = links.sparkSession
    folder = job_dir(spark, "components")
    links = links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    step = 0
    while True:
        links.write.parquet(f"{folder}/{step}")
        links = spark.read.parquet(f"{folder}/{step}")
        ends = links.selectExpr("a node", "1 down", "0 up").union(links.selectExpr("b", "0", "1")).groupBy("node").agg(
            F.sum("down").alias("down"), F.max("up").alias("up"))
        if not ends.where("down > 1 or down = 1 and up = 1").count():
            return links.select(F.col("a").alias("node"), F.col("b").alias("root"))
        step += 1
        both = links.union(links.select("b", "a"))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
        large = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")).union(
            least.where("least < a").select("a", F.col("least").alias("b"))).distinct()
        least = large.groupBy("a").agg(F.min("b").alias("least"))
        links = large.join(least, "a").where("b <> least").select(F.col("b").alias("a"), F.col("least").alias("b")).union(
            least.select("a", F.col("least").alias("b"))).distinct()


def merged(roots: DataFrame, links: DataFrame) -> DataFrame:
    """``roots`` (node, root) after more links (a, b): only the roots that these join are grouped again."""
    named = lambda side: roots.select(F.col("node").alias(side), F.col("root").alias(f"{side}_root"))
    between = links.join(named("a"), "a", "left").join(named("b"), "b", "left").select(
        F.coalesce("a_root", "a").alias("a"), F.coalesce("b_root", "b").alias("b"))
    above = components(between)
    # A root has no row of its own in ``roots``, so it takes its row from ``above``.
    return (roots.join(above.select(F.col("node").alias("root"), F.col("root").alias("top")), "root", "left")
            .select("node", F.coalesce("top", "root").alias("root")).union(above))


def with_small_footprint(job: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Let each step of a job take little disk and memory.

    For jobs that write every step and read it back. Spark deletes a step's shuffle files as
    soon as its result is written; otherwise the files of all steps stay until the memory of
    Spark's driver is cleaned up. Texts and sets go to Python in small batches, since the
    executor and its Python worker each hold whole ones.
    """
    settings = {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
                "spark.sql.execution.arrow.maxBytesPerBatch": BATCH_BYTES}

    @wraps(job)
    def run(documents: DataFrame, *args, **options) -> DataFrame:
        conf = documents.sparkSession.conf
        before = {name: conf.get(name, None) for name in settings}
        for name, value in settings.items():
            conf.set(name, value)
        try:
            return job(documents, *args, **options)
        finally:
            for name, value in before.items():
                if value is None:
                    conf.unset(name)
                else:
                    conf.set(name, value)

    return run


@with_small_footprint
def group_similar(documents: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """Group documents linked by similar sets of ``width``-word shingles.

    ``documents`` has doc_id and text. Two documents are linked if their
    sets' intersection is at least ``percent`` per cent of the union. Returns
    doc_id, n_shingles and component_id, the smallest doc_id that links reach.
    Texts without words, and nulls, have no shingles and stay alone. Repeated
    rows give repeated results; other columns are ignored.
    """
    spark = documents.sparkSession
    folder = job_dir(spark, "similar_sets")

    sketch = [f"sketch_{k}" for k in range(SKETCH)]

    def profile(batches):
        for batch in batches:
            for part in text_parts(batch):
                shingles, sizes = shingle_sets(part.column("text").to_pylist(), width)
                columns = np.column_stack([sizes, set_ids(shingles, sizes), parity_sketches(shingles, sizes)])
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), *map(pa.array, np.ascontiguousarray(columns.T))],
                                                 ["doc_id", "n_shingles", "node", *sketch])

    id_type = documents.schema["doc_id"].dataType.simpleString()
    documents = documents.select("doc_id", "text")
    documents.mapInArrow(profile, f"doc_id {id_type}, n_shingles long, node long, " + ", ".join(f"{name} long" for name in sketch)
                         ).write.parquet(f"{folder}/profiles")
    profiles = spark.read.parquet(f"{folder}/profiles")
    nodes = profiles.where("n_shingles > 0").groupBy("node").agg(
        F.min("doc_id").alias("doc_id"), *(F.max(name).alias(name) for name in ("n_shingles", *sketch)))

    # Most chance candidates differ in too many bits already.
    side = lambda name: nodes.select(F.col("node").alias(name), *(F.col(c).alias(f"{name}_{c}") for c in ("n_shingles", *sketch)))
    both = F.col("a_n_shingles") + F.col("b_n_shingles")
    apart = sum((F.bit_count(F.col(f"a_{name}").bitwiseXOR(F.col(f"b_{name}"))) for name in sketch), F.lit(0))
    shared_segments(documents, width, percent).write.parquet(f"{folder}/segments")
    segments = spark.read.parquet(f"{folder}/segments")
    near = apart <= both - 2 * F.ceil(both * percent / (100 + percent))
    (segments.groupBy("a", "b").agg(F.count("*").alias("n"), F.count("key").alias("n_large")).join(side("a"), "a").join(side("b"), "b")
     .select("a", "b", "n", "n_large", near.alias("near")).where("near or n_large > 0").write.parquet(f"{folder}/pairs"))
    pairs = spark.read.parquet(f"{folder}/pairs")
    candidates = pairs.where("near").select("a", "b", "n")

    used = nodes.select("node", "doc_id").join(pairs.select(F.explode(F.array("a", "b")).alias("node")).distinct(), "node")
    used.write.parquet(f"{folder}/used")
    used = spark.read.parquet(f"{folder}/used")
    mark = F.pmod(F.xxhash64("doc_id"), F.lit(MARKS)).alias("mark")

    def with_sets(rows: DataFrame, outlined: bool = False) -> DataFrame:
        """Add the sets of the nodes in ``rows``, or their sizes and wide sketches, read from one document of each.

        Making a set again costs less than storing all of them and shuffling them for every use.
        """
        needed = job_dir(spark, "needed_sets")
        rows.join(used, "node").write.parquet(f"{needed}/rows")
        rows = spark.read.parquet(f"{needed}/rows")
        marked = np.zeros(MARKS, dtype=bool)
        marked[rows.select(mark).distinct().toArrow().column("mark").to_numpy()] = True
        marked = spark.sparkContext.broadcast(np.packbits(marked))

        def read_sets(batches):
            marks, seen = np.unpackbits(marked.value).view(bool), set()
            for batch in (part for whole in batches for part in text_parts(whole)):
                batch = batch.filter(pa.array(marks[batch.column("mark").to_numpy()]))
                found = [shingle_sets([text], width) for text in batch.column("text").to_pylist()]
                nodes = [int(set_ids(*one)[0]) for one in found]
                # Repeated rows of a document give its set once.
                fresh = pa.array([not (key in seen or seen.add(key)) for key in zip(batch.column("doc_id").to_pylist(), nodes, strict=True)], pa.bool_())
                if outlined:
                    found = [(np.append(sizes, parity_sketches(shingles, sizes, WIDE_SKETCH)),) for shingles, sizes in found]
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id"), pa.array(nodes, pa.int64()), pa.array([one[0].tobytes() for one in found], pa.binary())],
                    ["doc_id", "node", "shingles"]).filter(fresh)

        return documents.select("doc_id", "text", mark).mapInArrow(
            read_sets, f"doc_id {id_type}, node long, shingles binary").join(rows, ["doc_id", "node"])

    def linked(pairs: DataFrame) -> DataFrame:
        """The pairs whose sets are similar enough; wide sketches rule out most others before sets are sent."""
        possible = verified(pairs, lambda rows: with_sets(rows, outlined=True), percent, may_be_alike)
        return verified(possible, with_sets, percent)

    # Most nodes are settled by the partner they share most segments with.
    best = candidates.select("b", F.struct("n", "a").alias("partner")).union(
        candidates.select("a", F.struct("n", F.col("b").alias("a")))).groupBy("b").agg(F.max("partner.a").alias("a"), F.max("partner").alias("partner"))
    first = best.select(F.least("b", "partner.a").alias("a"), F.greatest("b", "partner.a").alias("b")).distinct()
    linked(first).write.parquet(f"{folder}/first_links")
    links = spark.read.parquet(f"{folder}/first_links")
    roots = components(links)
    named = lambda side: roots.select(F.col("node").alias(side), F.col("root").alias(f"{side}_root"))
    open_pairs = (candidates.join(first, ["a", "b"], "left_anti").join(named("a"), "a", "left").join(named("b"), "b", "left")
                  .where(F.coalesce("a_root", "a") != F.coalesce("b_root", "b")).select("a", "b"))
    linked(open_pairs).write.parquet(f"{folder}/more_links")
    merged(roots, spark.read.parquet(f"{folder}/more_links")).write.parquet(f"{folder}/more_roots")
    roots = spark.read.parquet(f"{folder}/more_roots")
    named = lambda side: roots.select(F.col("node").alias(side), F.col("root").alias(f"{side}_root"))

    # A large group is in one part if its first node has the root of every other. Only the rest are looked at in full.
    # Near copies share many segments, so the groups of one first node are looked at together.
    grouped = pairs.where("n_large > 0")
    in_parts = (grouped.join(named("a"), "a", "left").join(named("b"), "b", "left")
                .where(F.coalesce("a_root", "a") != F.coalesce("b_root", "b")).select("a").distinct())
    members = grouped.join(in_parts, "a", "left_semi").select(F.col("a").alias("key"), F.explode(F.array("a", "b")).alias("node")).distinct()
    rooted = members.join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
    rooted.join(nodes.drop("doc_id"), "node").write.parquet(f"{folder}/groups")
    links_across(spark.read.parquet(f"{folder}/groups"), with_sets, percent).write.parquet(f"{folder}/last_links")
    merged(roots, spark.read.parquet(f"{folder}/last_links")).write.parquet(f"{folder}/last_roots")
    roots = spark.read.parquet(f"{folder}/last_roots")

    rooted = profiles.join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
    least = rooted.where("n_shingles > 0").groupBy("root").agg(F.min("doc_id").alias("component_id"))
    return rooted.join(least, "root", "left").select("doc_id", "n_shingles", F.when(
        F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id")).alias("component_id"))


def keep_first(documents: DataFrame, groups: DataFrame) -> DataFrame:
    """Keep the document with the smallest id of each group, and of repeated ids one row.

    ``groups`` has doc_id and component_id. Rows without an id stay. A filter of
    ``FLAGS`` words of 64 bits tells which documents may have to go; only their texts are
    shuffled, once, and joined to the ids.
    """
    spark, folder = documents.sparkSession, job_dir(documents.sparkSession, "copies")
    groups.where("doc_id is not null").groupBy("doc_id").agg(
        F.coalesce(F.max(F.col("component_id") < F.col("doc_id")), F.lit(False)).alias("is_copy"), F.count("*").alias("n")).where(
            "is_copy or n > 1").select("doc_id", "is_copy").write.parquet(f"{folder}/ids")
    listed = spark.read.parquet(f"{folder}/ids")
    word = F.pmod(F.xxhash64("doc_id"), F.lit(FLAGS))
    flag = F.expr("shiftleft(1L, cast(shiftrightunsigned(xxhash64(doc_id), 58) as int))")
    flags = F.broadcast(listed.select(word.alias("word_"), flag.alias("flag_")).groupBy("word_").agg(F.bit_or("flag_").alias("flags_")))
    may_go = F.col("doc_id").isNotNull() & (word == F.col("word_")) & (F.col("flags_").bitwiseAND(flag) != 0)
    kept = documents.join(flags, may_go, "left_semi").join(listed.where("is_copy"), "doc_id", "left_anti").dropDuplicates(["doc_id"])
    return documents.join(flags, may_go, "left_anti").unionByName(kept.select(documents.columns))
