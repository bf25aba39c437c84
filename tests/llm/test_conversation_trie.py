"""The conversation trie against a plain trie in memory."""

from __future__ import annotations

import hashlib
import random
import re
from collections import defaultdict

import pytest

from plover.llm import conversation_trie
from plover.llm.conversation_trie import build_prefix_trie, end_list_digests

SCHEMA = "conv_id long, turn long, role string, text string, depth string, words string"


def invented_turns(seed: int) -> list[tuple]:
    """Chat turns made up for this test: shared openings, copies, missing values, repeated rows and one long conversation."""
    rng = random.Random(seed)
    rows = []
    for conv_id in range(80):
        for turn in range(rng.randint(1, 5)):
            text = rng.choice(["hello there", "", None, "a b  c", "x\ty\n"]) if turn < 3 else f"{rng.randint(0, 9)} words"
            rows.append((conv_id, turn if rng.random() < 0.95 else None, rng.choice(["user", "user", None]), text))
    rows += [rows[3], rows[3], (None, 1, "user", "nobody")]
    for conv_id in (90, 91, 92):
        rows += [(conv_id, turn, "user", f"turn {turn}") for turn in range(60 + conv_id // 92)]
    return [(*r, "x", "y") for r in rows]


def plain_trie(rows: list[tuple], ids: set[int]) -> set[tuple]:
    own = defaultdict(list)
    for conv_id, turn, role, text, *_ in rows:
        if conv_id is not None:
            key = hashlib.md5(f"{len(role or '')}:{role or ''}{text or ''}".encode()).digest()
            own[conv_id].append((turn is not None, turn or 0, key, role or "", text or ""))
    whole = {c: tuple((r, t) for *_, r, t in sorted(own.get(c, []))) for c in ids | set(own)}
    members, ends, children, below = defaultdict(list), defaultdict(list), defaultdict(list), {}
    for conv_id, turns in whole.items():
        ends[turns].append(conv_id)
        for d in range(len(turns) + 1):
            members[turns[:d]].append(conv_id)
    for node in members:
        if node:
            children[node[:-1]].append(node)
    for node in sorted(members, key=len, reverse=True):
        words = len(re.findall(r"[^\x20\x09-\x0D]+", node[-1][1])) if node else 0
        saved = (len(members[node]) - 1) * words + sum(below[c][0] for c in children[node])
        below[node] = saved, sum(below[c][1] for c in children[node]) or 1
    return {
        (min(m), len(n), min(members[n[:-1]]) if n else None, len(m), len(children[n]), below[n][1], below[n][0], ",".join(map(str, sorted(ends[n]))))
        for n, m in members.items()
    }


@pytest.mark.parametrize("block", [4096, 7])
def test_trie(spark, monkeypatch, block):
    """With blocks so small that conversations and end lists are put together from several."""
    monkeypatch.setattr(conversation_trie, "BLOCK", block)
    rows = invented_turns(block)
    ids = [(c,) for c in (5, 200, 201, None)]
    trie = build_prefix_trie(spark.createDataFrame(rows, SCHEMA).repartition(5), spark.createDataFrame(ids, "conv_id long"))
    found = trie.nodes.join(end_list_digests(trie.ends), "node", "left").drop("node").collect()
    expected = {
        (*row[:-1], hashlib.sha256(row[-1].encode()).hexdigest() if row[-1] else None) for row in plain_trie(rows, {5, 200, 201})
    }
    assert len(found) == len(expected)
    assert {tuple(r) for r in found} == expected


def test_no_conversations(spark):
    trie = build_prefix_trie(spark.createDataFrame([(None, 1, "user", "x", "", "")], SCHEMA))
    assert trie.nodes.count() == trie.ends.count() == end_list_digests(trie.ends).count() == 0
