"""Duplicate finders against plain versions of their definitions."""

from __future__ import annotations

import hashlib
from collections import defaultdict

import numpy as np
import pytest
import xxhash
from corpus import SCHEMA, documents, invented_texts
from pyspark.sql import functions as F

from plover.llm.components import connected_components
from plover.llm.exact_dedup import find_exact_duplicates
from plover.llm.simhash import find_near_duplicates, near_links
from plover.llm.substring_dedup import remove_repeated_passages
from plover.llm.suffix_dedup import remove_repeated_bytes


@pytest.fixture(scope="module")
def texts():
    return invented_texts()


@pytest.fixture(scope="module")
def docs(spark, texts):
    return documents(spark, texts).cache()


def plain_components(n: int, linked) -> list[int]:
    label = list(range(n))
    for i in range(n):
        for j in range(i):
            if linked(i, j) and label[i] != label[j]:
                low, high = sorted((label[i], label[j]))
                label = [low if x == high else x for x in label]
    return label


@pytest.mark.parametrize("digest", [None, lambda t: F.substring(t, 1, 1).cast("binary")])
def test_exact_duplicates(docs, texts, digest):
    """Also with a digest that many different texts share."""
    found = {r["doc_id"]: r for r in (find_exact_duplicates(docs, digest) if digest else find_exact_duplicates(docs)).collect()}
    groups = defaultdict(list)
    for i, t in enumerate(texts):
        groups[t or ""].append(i)
    assert len(found) == len(texts)
    for i, t in enumerate(texts):
        group = groups[t or ""]
        assert (found[i]["keep_id"], found[i]["group_size"], found[i]["kept"]) == (max(group), len(group), i == max(group))


def test_exact_duplicates_without_ids(spark):
    rows = [(None, "a", None, None, None), (3, "a", None, None, None), (3, "a", None, None, None), (None, "b", None, None, None)]
    found = find_exact_duplicates(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted((r["doc_id"] or -1, r["keep_id"] or -1, r["group_size"], r["kept"]) for r in found) == [
        (-1, -1, 1, True),
        (-1, 3, 3, False),
        (3, 3, 3, True),
        (3, 3, 3, True),
    ]


def plain_fingerprint(text: str | None) -> int:
    lowered = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    words = [w for w in lowered.replace("\t", " ").replace("\n", " ").split(" ") if w]
    shingles = [" ".join(words[i : i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_near_duplicates(docs, texts):
    prints = [plain_fingerprint(t) for t in texts]
    expected = plain_components(len(texts), lambda i, j: bin(prints[i] ^ prints[j]).count("1") <= 4)
    found = {r["doc_id"]: (r["fingerprint"], r["component_id"]) for r in find_near_duplicates(docs).collect()}
    assert found == {i: (f"{p:016x}", c) for i, (p, c) in enumerate(zip(prints, expected, strict=True))}


@pytest.mark.parametrize("node_rows", [5, 100_000])
def test_links_join_all_close_fingerprints(spark, node_rows):
    """Crowded fingerprints, with nodes split over tasks and whole."""
    rng = np.random.default_rng(7)
    centres = rng.integers(0, 1 << 63, 6, dtype=np.uint64)
    values = {int(c) for c in centres}
    for c in centres:
        for _ in range(40):
            flips = rng.choice(64, rng.integers(1, 7), replace=False)
            values.add(int(c) ^ sum(1 << int(f) for f in flips))
    values = sorted(v - (1 << 64) if v >> 63 else v for v in values)
    links = near_links(spark.createDataFrame([(v,) for v in values], "fp long"), 4, node_rows)
    assert {x for r in links.collect() for x in r} <= set(values)
    roots = {r["node"]: r["root"] for r in connected_components(links).collect()}
    expected = plain_components(len(values), lambda i, j: bin((values[i] ^ values[j]) & (2**64 - 1)).count("1") <= 4)
    assert [roots.get(v, v) for v in values] == [values[i] for i in expected]


def test_components_of_chains_and_hubs(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 160)] + [(7, 7), (None, 3)]
    found = {r["node"]: r["root"] for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {i: 0 for i in range(1, 41)} | {i: 100 for i in range(101, 160)}


@pytest.mark.parametrize("size", [16, 60, 400])
def test_repeated_bytes(docs, texts, size):
    data = [(t or "").encode() for t in texts]
    count = defaultdict(int)
    for d in data:
        for i in range(len(d) - size + 1):
            count[d[i : i + size]] += 1
    found = {r["doc_id"]: r for r in remove_repeated_bytes(docs, size).collect()}
    for i, d in enumerate(data):
        gone = np.zeros(len(d) + 1, bool)
        for at in range(len(d) - size + 1):
            if count[d[at : at + size]] > 1:
                gone[at : at + size] = True
        kept = bytes(b for b, g in zip(d, gone, strict=False) if not g)
        r = found.pop(i)
        assert (r["n_bytes"], r["n_removed"], bytes(r["kept"])) == (len(d), int(gone.sum()), kept)
        assert r["n_spans"] == int((gone[1:] < gone[:-1]).sum())
        assert r["kept_sha256"] == hashlib.sha256(kept).hexdigest()
    assert not found


@pytest.mark.parametrize("size", [3, 20])
def test_repeated_passages(docs, texts, size):
    words = [(t or "").split() for t in texts]
    seen: set[tuple[str, ...]] = set()
    found = {r["doc_id"]: r for r in remove_repeated_passages(docs, size).collect()}
    for i, w in enumerate(words):
        gone = [False] * len(w)
        for at in range(len(w) - size + 1):
            window = tuple(w[at : at + size])
            if window in seen:
                gone[at : at + size] = [True] * size
            seen.add(window)
        r = found.pop(i)
        assert (r["n_words"], r["n_removed"]) == (len(w), sum(gone))
        assert r["kept"] == " ".join(x for x, g in zip(w, gone, strict=True) if not g)
        assert r["kept_sha256"] == hashlib.sha256(r["kept"].encode()).hexdigest()
        for f in r["factors"]:
            source = words[f["from_doc"]][f["from_at"] : f["from_at"] + f["n_words"]]
            assert source == w[f["at"] : f["at"] + f["n_words"]]
    assert not found


@pytest.mark.parametrize(
    "operator", [find_exact_duplicates, find_near_duplicates, remove_repeated_bytes, remove_repeated_passages]
)
def test_empty_and_odd_tables(spark, operator):
    assert operator(spark.createDataFrame([], SCHEMA)).count() == 0
    rows = [(None, None, None, None, None), (None, "a b " * 300, None, None, None), (5, None, None, None, None)]
    rows += [(6, "a b c d e " * 100, None, None, None)] * 2
    assert operator(spark.createDataFrame(rows, SCHEMA)).count() == len(rows)
