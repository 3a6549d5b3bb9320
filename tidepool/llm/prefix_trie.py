"""Conversations that begin alike, as a trie of shared beginnings.

A node is a sequence of turns with which at least one conversation begins. It
is named by the smallest conversation that begins so and by its depth.

Sums over subtrees come from a centroid decomposition of the parent links: a
component is split at the node that leaves no piece with more than half of it,
and what lies at or below that node is added to each node on the way to the top.
Subtrees with few conversations are components that one task can hold; the nodes
above them form the last component, with the totals of those below. A node of a
single conversation needs no summing.
"""

from __future__ import annotations

import hashlib
from math import isqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidepool.llm.running import running_totals
from tidepool.session import job_dir

FEWEST_MEMBERS = 1000
"""A subtree with at most so many conversations, or the square root of all, is one component."""

ROWS = 200_000
"""Nodes of whole components that a task decomposes at a time, if no component has more."""

CHUNK = 1024
"""Span of conversation ids that are joined to one text before hashing."""

NO_MEMBERS = hashlib.sha256(b"").hexdigest()


def subtree_totals(parents: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Sum of ``values`` (a row for each node) over each node's subtree.

    ``parents`` has the position of each node's parent, which comes before the
    node, or -1 at the top of a tree.
    """
    parent, totals = parents.tolist(), np.array(values)
    trees: dict[int, list[int]] = {}
    tops: list[int] = []
    for node, above in enumerate(parent):
        tops.append(node if above < 0 else tops[above])
        trees.setdefault(tops[node], []).append(node)
    components = [nodes for nodes in trees.values() if len(nodes) > 1]
    sizes, piece = [0] * len(parent), [0] * len(parent)
    while components:
        nodes = components.pop()
        top = nodes[0]
        for node in nodes:
            sizes[node] = 1
        centroid = top
        for node in reversed(nodes):
            if 2 * sizes[node] >= len(nodes):
                centroid = node
                break
            sizes[parent[node]] += sizes[node]
        pieces: dict[int, list[int]] = {}
        for node in nodes:
            if node == centroid:
                piece[node] = -1
                continue
            above = piece[parent[node]] if node != top else top
            piece[node] = node if above == -1 else above
            pieces.setdefault(piece[node], []).append(node)
        below = values[centroid] + sum((values[part].sum(axis=0) for start, part in pieces.items() if start != top),
                                       np.zeros_like(values[centroid]))
        totals[centroid] += below - values[centroid]
        node = centroid
        while node != top:
            node = parent[node]
            totals[node] += below
        components += [part for part in pieces.values() if len(part) > 1]
    return totals


def rolled_up(nodes: DataFrame) -> DataFrame:
    """Add up ``leaves`` and ``saved`` over subtrees within each component (top_id, top_depth)."""
    names = ["top_id", "top_depth", "depth", "conv_id", "parent_id", "leaves", "saved"]

    def add_up(rows: np.ndarray) -> pa.RecordBatch:
        ids, depth, above = rows[:, 3], rows[:, 2], rows[:, 4]
        order = np.lexsort((ids, depth))
        rows, ids, depth, above = rows[order], ids[order], depth[order], above[order]
        place = {key: at for at, key in enumerate(zip(depth.tolist(), ids.tolist(), strict=True))}
        parents = np.array([place.get(key, -1) for key in zip((depth - 1).tolist(), above.tolist(), strict=True)])
        rows[:, 5:] = subtree_totals(parents, rows[:, 5:])
        return pa.RecordBatch.from_arrays([pa.array(column) for column in np.ascontiguousarray(rows.T)], names)

    def decompose(batches):
        kept, count = [], 0
        for batch in batches:
            rows = np.column_stack([batch.column(name).to_numpy() for name in names])
            kept.append(rows)
            count += len(rows)
            if count < ROWS:
                continue
            rows = np.concatenate(kept)
            # The last component may go on in the next batch.
            whole = int((rows[:, :2] != rows[-1, :2]).any(axis=1).sum())
            if whole:
                yield add_up(rows[:whole])
            kept, count = [rows[whole:]], len(rows) - whole
        if count:
            yield add_up(np.concatenate(kept))

    return (nodes.select(names).repartition("top_id", "top_depth").sortWithinPartitions("top_id", "top_depth")
            .mapInArrow(decompose, ", ".join(f"{name} long" for name in names)))


def halves(number: Column) -> list[Column]:
    """The upper and the lower 32 bits of a long."""
    return [F.shiftrightunsigned(number, 32), number.bitwiseAND(F.lit(0xFFFFFFFF))]


def member_digests(ends: DataFrame) -> DataFrame:
    """SHA-256 of the ascending ids (conv_id) that end at each node (node_id, depth).

    Ids are first joined to texts of bounded length, so that a node where very
    many conversations end is hashed from few rows, one after the other.
    """
    chunk = F.expr(f"(conv_id - pmod(conv_id, {CHUNK}L)) div {CHUNK}L")
    texts = ends.groupBy("node_id", "depth", chunk.alias("chunk")).agg(
        F.array_join(F.transform(F.array_sort(F.collect_list("conv_id")), lambda one: one.cast("string")), ",").alias("ids"))

    def digest(batches):
        key = state = None
        for batch in batches:
            done = []
            for node, depth, ids in zip(*(batch.column(name).to_pylist() for name in ("node_id", "depth", "ids")), strict=True):
                if key == (node, depth):
                    state.update(b"," + ids.encode())
                    continue
                if key:
                    done.append((*key, state.hexdigest()))
                key, state = (node, depth), hashlib.sha256(ids.encode())
            yield rows_of(done)
        if key:
            yield rows_of([(*key, state.hexdigest())])

    def rows_of(done):
        nodes, depths, digests = zip(*done, strict=True) if done else ((), (), ())
        return pa.RecordBatch.from_arrays([pa.array(nodes, pa.int64()), pa.array(depths, pa.int64()), pa.array(digests, pa.string())],
                                          ["conv_id", "depth", "ends_sha256"])

    return (texts.repartition("node_id", "depth").sortWithinPartitions("node_id", "depth", "chunk")
            .mapInArrow(digest, "conv_id long, depth long, ends_sha256 string"))


def numbered_turns(conversations: DataFrame) -> DataFrame:
    """Turns by their place in the conversation: conv_id, place from 1, a fingerprint (one, two) and the text's bytes.

    Turns are ordered by ``turn``, nulls first, then by role and text. A null
    role or text counts as empty.
    """
    turns = conversations.select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    turns = turns.select("*", F.xxhash64("role", "text").alias("one"), F.xxhash64("text", "role").alias("two"),
                         F.octet_length("text").cast("long").alias("bytes"), F.lit(1).cast("long").alias("place"))
    return running_totals(turns, ["conv_id"], ["turn", "role", "text"], ["place"], ["one", "two", "bytes"])


def prefix_trie(turns: DataFrame, members: DataFrame) -> DataFrame:
    """The trie of all conversations' beginnings.

    ``turns`` has conv_id, place (1 for the first turn, without gaps), one, two
    and bytes, as :func:`numbered_turns` returns them. ``members`` has a row for each
    conversation: conv_id and n_turns, 0 for one without turns. Other columns are ignored.

    Returns for each node, the empty beginning included: conv_id, depth,
    parent_conv_id (null at depth 0), n_convs, n_children, n_leaves,
    saved_tokens (bytes that all but one conversation need not repeat, over the
    subtree) and ends_sha256 (of the conversations that end here). Without any
    conversation there is no node.
    """
    spark = turns.sparkSession
    folder = job_dir(spark, "prefix_trie")
    members.select("conv_id", "n_turns").write.parquet(f"{folder}/members")
    members = spark.read.parquet(f"{folder}/members")

    # Sums of placed fingerprints name a beginning: four numbers of 32 bits a turn.
    parts = [*halves(F.xxhash64("place", "one", "two")), *halves(F.xxhash64("two", "one", "place"))]
    names = [f"sum_{k}" for k in range(4)]
    turns = turns.select("conv_id", "place", "bytes", *(part.alias(name) for part, name in zip(parts, names, strict=True)))
    begun = running_totals(turns, ["conv_id"], ["place"], names, ["place", "bytes"]).select(
        "conv_id", F.col("place").alias("depth"), "bytes",
        F.xxhash64("place", *names).alias("left"), F.xxhash64(*reversed(names), "place").alias("right"))
    nodes = begun.groupBy("left", "right").agg(F.min("conv_id").alias("node_id"), F.count("*").alias("n_convs"))

    # Each node's name and size goes ahead of its members, as a running total that they add nothing to.
    nothing = F.lit(0).cast("long")
    shared = nodes.select("left", "right", "node_id", "n_convs", *(nothing.alias(name) for name in ("conv_id", "depth", "bytes", "after"))).unionByName(
        begun.select("left", "right", "conv_id", "depth", "bytes", nothing.alias("node_id"), nothing.alias("n_convs"), F.lit(1).cast("long").alias("after")))
    running_totals(shared, ["left", "right"], ["after", "conv_id"], ["node_id", "n_convs"], ["conv_id", "depth", "bytes", "after"]).where(
        "after = 1").select("conv_id", "depth", "node_id", "n_convs", "bytes").write.parquet(f"{folder}/begun")
    begun = spark.read.parquet(f"{folder}/begun")

    top = members.agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs")).first()
    root = spark.createDataFrame([(top["conv_id"], 0, None, top["n_convs"], 0)] if top["n_convs"] else [],
                                 "conv_id long, depth long, parent_conv_id long, n_convs long, bytes long")
    above = begun.select("conv_id", (F.col("depth") + 1).alias("depth"), F.col("node_id").alias("parent_conv_id"))
    (begun.where("conv_id = node_id").join(above, ["conv_id", "depth"], "left")
     .select("conv_id", "depth", F.coalesce("parent_conv_id", F.lit(top["conv_id"])).alias("parent_conv_id"), "n_convs", "bytes")
     .unionByName(root).write.parquet(f"{folder}/nodes"))
    nodes = spark.read.parquet(f"{folder}/nodes")
    children = nodes.where("depth > 0").groupBy(F.col("parent_conv_id").alias("conv_id"), (F.col("depth") - 1).alias("depth")).agg(
        F.count("*").alias("n_children"), F.count_if(F.col("n_convs") == 1).alias("alone"))
    nodes = nodes.join(children, ["conv_id", "depth"], "left").fillna(0, ["n_children", "alone"])

    # A child of a single conversation leads to one leaf and saves nothing.
    few = max(FEWEST_MEMBERS, isqrt(top["n_convs"]))
    summed = nodes.where("n_convs > 1 or depth = 0").select(
        "conv_id", "depth", F.coalesce("parent_conv_id", F.lit(0)).alias("parent_id"), "n_convs",
        (F.col("alone") + (F.col("n_children") == 0).cast("long")).alias("leaves"), ((F.col("n_convs") - 1) * F.col("bytes")).alias("saved"))
    tops = begun.where((F.col("n_convs") > 1) & (F.col("n_convs") <= few)).groupBy("conv_id").agg(
        F.min(F.struct("depth", "node_id")).alias("top")).select("conv_id", F.col("top.node_id").alias("top_id"), F.col("top.depth").alias("top_depth"))
    small = (F.col("n_convs") <= few) & (F.col("depth") > 0)
    rolled_up(summed.where(small).join(tops, "conv_id")).write.parquet(f"{folder}/low")
    low = spark.read.parquet(f"{folder}/low")
    hung = low.where("conv_id = top_id and depth = top_depth").groupBy(
        F.col("parent_id").alias("conv_id"), (F.col("depth") - 1).alias("depth")).agg(F.sum("leaves").alias("more_leaves"), F.sum("saved").alias("more_saved"))
    high = rolled_up(summed.where(~small).join(hung, ["conv_id", "depth"], "left").select(
        "conv_id", "depth", "parent_id", *((F.col(name) + F.coalesce(f"more_{name}", F.lit(0))).alias(name) for name in ("leaves", "saved")),
        nothing.alias("top_id"), nothing.alias("top_depth")))
    sums = low.unionByName(high).select("conv_id", "depth", "leaves", "saved")

    last = members.join(begun.select("conv_id", F.col("depth").alias("n_turns"), "node_id"), ["conv_id", "n_turns"], "left").select(
        "conv_id", F.col("n_turns").alias("depth"), F.coalesce("node_id", F.lit(top["conv_id"])).alias("node_id"))
    return (nodes.join(sums, ["conv_id", "depth"], "left").join(member_digests(last), ["conv_id", "depth"], "left").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", F.coalesce("leaves", F.lit(1)).alias("n_leaves"),
        F.coalesce("saved", F.lit(0)).alias("saved_tokens"), F.coalesce("ends_sha256", F.lit(NO_MEMBERS)).alias("ends_sha256")))


def graft_beginnings(turns: DataFrame, siblings: int = 5, longest: int = 8) -> tuple[DataFrame, DataFrame]:
    """Rebuild conversations so that families of them begin alike.

    Conversations fall into families of ``siblings`` successive ids. Each takes the
    first turns of its family's first one, up to ``longest`` by a checksum of its
    id, in place of its own first turns; the family's first may be absent or shorter.
    Returns turns and members as :func:`prefix_trie` takes them.
    """
    heads = turns.where((F.col("conv_id") % siblings == 0) & (F.col("place") <= longest))
    own = turns.groupBy("conv_id").agg(F.count("*").alias("n_own")).select(
        "conv_id", "n_own", (F.col("conv_id") - F.col("conv_id") % siblings).alias("first_id"), head_length("conv_id", longest).alias("head"))
    lengths = heads.groupBy(F.col("conv_id").alias("first_id")).agg(F.count("*").alias("n_first"))
    members = own.join(lengths, "first_id", "left").select(
        "conv_id", "first_id", "head", "n_own", F.least("head", F.coalesce("n_first", F.lit(0))).alias("taken"))
    lent = members.join(heads.withColumnRenamed("conv_id", "first_id"), "first_id").where("place <= head").select(
        "conv_id", "place", "one", "two", "bytes")
    # Only where the head is shorter than asked do the other turns move up.
    short = members.where("taken < head and n_own > head").select("conv_id", (F.col("head") - F.col("taken")).alias("less"))
    rest = turns.where(F.col("place") > head_length("conv_id", longest)).join(short, "conv_id", "left").select(
        "conv_id", (F.col("place") - F.coalesce("less", F.lit(0))).alias("place"), "one", "two", "bytes")
    return lent.unionByName(rest), members.select("conv_id", (F.col("taken") + F.greatest(F.col("n_own") - F.col("head"), F.lit(0))).alias("n_turns"))


def head_length(conv_id: str, longest: int) -> Column:
    """Turns that a conversation takes from its family's first, at most."""
    return F.crc32(F.col(conv_id).cast("string")) % (longest + 1)
