"""Prefix trie of conversations, to see how many tokens shared openings would save.

A node stands for a sequence of turns that some conversation starts with.  The
trie is built from whole sequences: identical conversations are grouped into one
weighted sequence with a list of the conversations that end there, sequences that
are a proper prefix of another are told from the leaves by an anti-join, and the
prefixes of the weighted sequences are then aggregated into nodes.

Texts are read once.  After that a turn is a digest, and a prefix is known by its
depth and the XOR of 128 bits for each turn and position, so that the prefix of a
turn's parent follows from the turn itself and long conversations can be summed in blocks.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plover.llm.common import join_facts, running, staged

WORD = r"[^\x20\x09-\x0D]+"
BLOCK = 4096
FIRST_BLOCK = -(1 << 62)


@dataclass
class PrefixTrie:
    """``nodes``, one row each, and ``ends``: (node, conv_id) for the node that each conversation ends at."""

    nodes: DataFrame
    ends: DataFrame


def _node(depth: Column, high: Column, low: Column) -> Column:
    return F.struct(depth.alias("depth"), high.alias("high"), low.alias("low"))


def _paths(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """(conv_id, block, node, parent, words) for each prefix of each conversation, the empty one included."""
    role, text = (F.coalesce(turns[c].cast("string"), F.lit("")) for c in ("role", "text"))
    turn = turns["turn"].cast("long")
    rows = turns.where(turns["conv_id"].isNotNull()).select(
        turns["conv_id"].cast("long").alias("conv_id"),
        turn.alias("turn"),
        F.coalesce(F.floor(turn / BLOCK), F.lit(FIRST_BLOCK)).alias("block"),
        F.unhex(F.md5(F.concat(F.length(role).cast("string"), F.lit(":"), role, text))).alias("digest"),
        F.regexp_count(text, F.lit(WORD)).cast("long").alias("words"),
    )
    order = [F.col("turn").asc_nulls_first(), F.col("digest")]
    rows = running(staged(rows, "turns"), "conv_id", "block", order, F.sum, lambda a, b: a + b, depth=F.lit(1).cast("long"))
    high, low = F.xxhash64("depth", "digest"), F.xxhash64("digest", "depth", F.lit(1))
    rows = staged(rows.select("conv_id", "block", "depth", "words", high.alias("own_high"), low.alias("own_low")), "turns")
    xor = {"high": F.col("own_high"), "low": F.col("own_low")}
    rows = running(rows, "conv_id", "block", [F.col("depth")], F.bit_xor, lambda a, b: a.bitwiseXOR(b), **xor)
    parent = _node(F.col("depth") - 1, F.expr("high ^ own_high"), F.expr("low ^ own_low"))
    rows = rows.select("conv_id", "block", _node(*map(F.col, ("depth", "high", "low"))).alias("node"), parent.alias("parent"), "words")
    zero = F.lit(0).cast("long")
    roots = conversations.where("conv_id is not null").select(F.col("conv_id").cast("long")).distinct()
    roots = roots.select(
        "conv_id", F.lit(FIRST_BLOCK).alias("block"), _node(zero, zero, zero).alias("node"), F.lit(None).alias("parent"), zero.alias("words")
    )
    return staged(rows.unionByName(roots), "conversation-prefixes")


def build_prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> PrefixTrie:
    """Trie of conversations given as rows (conv_id, turn, role, text).

    A node has node (its key), conv_id (the smallest of its members, the
    conversations that start with it), depth (0 for the root), parent_conv_id,
    n_convs, n_children, n_leaves (childless nodes in its subtree) and saved_tokens:
    the words that need no second pass if each node of the subtree is read once.

    Turns follow each other by ``turn``, null first; rows with the same turn are
    ordered by a digest of role and text, and repeated rows are turns of their own.
    A null role or text is empty.  Rows without a conv_id belong to no conversation.
    ``conversations`` may list further ids, which have no turns and end at the root.
    Without any conversation there are no nodes.  Other columns are ignored.
    """
    known = turns.select("conv_id")
    paths = _paths(turns, known if conversations is None else known.union(conversations.select("conv_id")))

    last = paths.groupBy("conv_id").agg(F.max("node").alias("node"))
    ends = staged(last.select("node", "conv_id"), "conversation-ends")
    whole = staged(ends.groupBy("node").agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("weight")), "whole-sequences")
    prefixes = paths.where("parent is not null").select(F.col("parent").alias("node")).distinct()
    leaves = whole.join(prefixes, "node", "left_anti").select("conv_id", F.lit(1).alias("leaf"))
    weighted = staged(whole.drop("node").join(leaves, "conv_id", "left").fillna(0, ["leaf"]), "weighted-sequences")

    kept = staged(join_facts(paths.join(weighted, "conv_id", "left_semi"), weighted, "conv_id"), "weighted-prefixes")
    found = kept.groupBy("node").agg(
        F.sum("weight").alias("n_convs"), F.min("conv_id").alias("conv_id"), F.sum("leaf").cast("long").alias("n_leaves")
    )
    # The smallest member of a node owns it: each node is then saved once, and a subtree is summed along its members.
    own = kept.select("conv_id", "node", "parent", "words", (-F.col("block")).alias("block")).join(found, ["conv_id", "node"], "left")
    own = staged(own.withColumn("saved", F.coalesce((F.col("n_convs") - 1) * F.col("words"), F.lit(0))), "owned-nodes")
    below = running(own, "conv_id", "block", [F.desc("node")], F.sum, lambda a, b: a + b, saved_tokens=F.col("saved"))
    facts = ["n_convs", "n_leaves", "parent"]
    owner = F.min(F.when(F.col("n_convs").isNotNull(), F.col("conv_id"))).alias("conv_id")
    nodes = below.groupBy("node").agg(owner, F.sum("saved_tokens").alias("saved_tokens"), *[F.max(c).alias(c) for c in facts])
    nodes = staged(nodes, "trie-nodes")

    children = nodes.groupBy(F.col("parent").alias("node")).agg(F.count("*").alias("n_children"))
    parents = nodes.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    lower = join_facts(nodes.where("parent is not null"), parents, "parent")
    root = nodes.where("parent is null").withColumn("parent_conv_id", F.lit(None).cast("long"))
    nodes = lower.unionByName(root).join(children, "node", "left").select(
        "node",
        "conv_id",
        F.col("node.depth").alias("depth"),
        "parent_conv_id",
        "n_convs",
        F.coalesce("n_children", F.lit(0)).cast("long").alias("n_children"),
        "n_leaves",
        "saved_tokens",
    )
    return PrefixTrie(nodes, ends)


def end_list_digests(ends: DataFrame) -> DataFrame:
    """(node, ends_sha256): SHA-256 of each node's end list, its ids ascending and joined by commas.

    A digest needs its input in order, so one task reads a node's whole list, but
    as a stream: joined strings of at most ``BLOCK`` ids, of which one is held at a time.
    """

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([("depth", pa.int64()), ("high", pa.int64()), ("low", pa.int64()), ("ends_sha256", pa.string())])
        node, state = None, None
        for batch in batches:
            done = []
            for *at, ids in zip(*(batch.column(i).to_pylist() for i in range(4)), strict=True):
                if at == node:
                    state.update(b",")
                else:
                    if state:
                        done.append((*node, state.hexdigest()))
                    node, state = at, hashlib.sha256()
                state.update(ids.encode())
            yield pa.RecordBatch.from_pylist([dict(zip(schema.names, row)) for row in done], schema)
        if state:
            yield pa.RecordBatch.from_pylist([dict(zip(schema.names, (*node, state.hexdigest())))], schema)

    part = F.floor(F.col("conv_id") / BLOCK).alias("part")
    ids = F.array_join(F.array_sort(F.collect_list("conv_id")).cast("array<string>"), ",").alias("ids")
    lists = ends.groupBy("node", part).agg(ids).repartition("node").sortWithinPartitions("node", "part")
    found = lists.select("node.depth", "node.high", "node.low", "ids").mapInArrow(digest, "depth long, high long, low long, ends_sha256 string")
    return found.select(_node(*map(F.col, ("depth", "high", "low"))).alias("node"), "ends_sha256")
