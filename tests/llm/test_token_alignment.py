"""Tokenizer alignment against a plain comparison of all token ranges."""

from __future__ import annotations

import hashlib
import os
import random
from collections import Counter

import numpy as np
import pytest
from corpus import documents, invented_texts

from plover.llm import token_alignment
from plover.llm.token_alignment import TokenizerPair, align, align_tokens, gallop, link_tokenizers

ODD_TEXTS = ["a\x00b ▁ c", "<|endoftext|> <s> hi", " " * 20_000 + "x", "漢字 mixed テキスト 😀😀", "x" * 30_000, "a\n\n\nb\t c", " "]


@pytest.fixture(scope="module")
def files():
    return [os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]


def test_gallop():
    rng = np.random.default_rng(3)
    for n in (0, 1, 5, 40, 1000):
        long = np.sort(rng.choice(5000, n, replace=False))
        short = np.sort(rng.choice(5000, n // 2, replace=False))
        assert (gallop(short, long) == np.searchsorted(long, short)).all()


def test_align():
    rng = random.Random(5)
    for size in (1, 2, 9, 60):
        ends = [np.array(sorted(rng.sample(range(1, size), rng.randint(0, size - 1))) + [size]) for _ in range(2)]
        found = align(*ends)
        starts = [[0, *e[:-1]] for e in ends]
        links = {(i, j) for i, a in enumerate(ends[0]) for j, b in enumerate(ends[1]) if starts[0][i] < b and starts[1][j] < a}
        assert set(zip(found.links_a.tolist(), found.links_b.tolist())) == links and len(found.links_a) == len(links)
        common = sorted(set(ends[0].tolist()) & set(ends[1].tolist()))
        assert ends[0][found.groups_a - 1].tolist() == ends[1][found.groups_b - 1].tolist() == common


def plain_links(texts: list[str | None], files: list[str]) -> list[tuple]:
    """Every link of every text, with tokens of the vocabularies' own libraries."""
    from sentencepiece import SentencePieceProcessor
    from tokenizers import Tokenizer

    first, second = Tokenizer.from_file(files[0]), SentencePieceProcessor(model_file=files[1])
    first.encode_special_tokens = True
    to_byte = token_alignment.printable_bytes()
    docs, count = [], Counter()
    for text in texts:
        a = [(i, bytes(to_byte[c] for c in first.id_to_token(i))) for i in first.encode(f" {text}", add_special_tokens=False).ids] if text else []
        b = [(i, second.id_to_piece(i)) for i in second.encode(text or "")]
        b = [(i, bytes([int(p[3:5], 16)]) if second.is_byte(i) else p.replace("▁", " ").encode()) for i, p in b]
        if not b"".join(t for _, t in a) == b"".join(t for _, t in b) == f" {text}".encode():
            a = b = []
        owner_a, owner_b = ([i for i, (_, t) in enumerate(side) for _ in t] for side in (a, b))
        links = sorted(set(zip(owner_a, owner_b)))
        groups, n = [], len(owner_a)
        cuts = [k for k in range(1, n + 1) if k == n or (owner_a[k] != owner_a[k - 1] and owner_b[k] != owner_b[k - 1])]
        for start, end in zip([0, *cuts], cuts):
            sides = ((side, sorted(set(owner[start:end]))) for side, owner in ((a, owner_a), (b, owner_b)))
            groups.append("|".join(",".join(str(side[i][0]) for i in places) for side, places in sides))
        pairs = [(a[i][0], b[j][0]) for i, j in links]
        count.update(set(pairs))
        docs.append((len(a), len(b), groups, pairs))
    best = {}
    for (a, _), n in count.items():
        best[a] = max(best.get(a, 0), n)
    digest = [hashlib.sha256(";".join(g).encode()).hexdigest() if g else "" for _, _, g, _ in docs]
    return [
        (i, n_a, n_b, len(g), len(pairs), sum(count[p] == best[p[0]] for p in pairs), sum(count[p] for p in pairs), digest[i])
        for i, (n_a, n_b, g, pairs) in enumerate(docs)
    ]


def test_links_of_a_corpus(spark, files, monkeypatch):
    """In chunks of few documents, so that counts of several chunks are added."""
    monkeypatch.setattr(token_alignment, "CHUNK_BYTES", 3000)
    texts = [t and t[:40_000] for t in invented_texts(6)] + ODD_TEXTS
    found = link_tokenizers(documents(spark, texts), TokenizerPair.load(*files)).collect()
    assert sorted(map(tuple, found)) == plain_links(texts, files)
    assert link_tokenizers(documents(spark, texts).limit(0), TokenizerPair.load(*files)).count() == 0


def test_aligned_tokens(spark, files):
    rows = {r["doc_id"]: r for r in align_tokens(documents(spark, ODD_TEXTS + [None]), TokenizerPair.load(*files)).collect()}
    assert rows[0]["tokens_a"] == rows[7]["tokens_a"] == rows[7]["groups_b"] == []
    assert all(len(r["groups_a"]) == len(r["groups_b"]) for r in rows.values())
    assert rows[5]["groups_a"][-1] == len(rows[5]["tokens_a"]) and rows[5]["groups_b"][-1] == len(rows[5]["tokens_b"])
