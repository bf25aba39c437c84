"""Operators on single texts and pages, the benchmark search and the shards."""

from __future__ import annotations

import os
import re
from collections import Counter

import numpy as np
import pytest
from corpus import SCHEMA, documents, invented_texts
from pyspark.sql import functions as F

from plover.llm.decontaminate import find_contamination
from plover.llm.html_text import extract_main_text, main_text
from plover.llm.language_id import identify_language, train_profiles
from plover.llm.quality import FEATURES, fit, score_quality, train_quality_model
from plover.llm.sharding import assign_shards
from plover.llm.tokenizer import Encoder, decode, decode_tokens, encode_documents, load_vocabulary

ODD_ROWS = [(None, None, None, None, None), (1, "", None, None, None), (1, "", None, None, None), (None, "a b", "en", None, 3)]


@pytest.fixture(scope="module")
def texts():
    return invented_texts(2)


@pytest.fixture(scope="module")
def docs(spark, texts):
    return documents(spark, texts).cache()


@pytest.fixture(scope="module")
def model_path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


@pytest.fixture(scope="module")
def vocabulary(model_path):
    return load_vocabulary(model_path)


def plain_shingles(text: str | None) -> set[tuple[str, ...]]:
    words = re.findall(r"[^\W_]+", (text or "").lower())
    return {tuple(words[i : i + 5]) for i in range(len(words) - 4)}


def test_contamination(spark, docs, texts):
    """Whole items, items with some words changed, and items too short to tell."""
    items = [t for t in texts if t and 20 < len(t.split()) < 120][:12]
    items += [" ".join(w if i % 30 else "zzz" for i, w in enumerate(t.split(), 5)) for t in items]
    rows = [(i, t) for i, t in enumerate([*items, "one two three", "", None])] + [(None, items[0]), (0, items[0])]
    expected = set()
    for item_id, item in {(i, t) for i, t in rows}:
        wanted = plain_shingles(item)
        for doc_id, text in enumerate(texts):
            shared = len(wanted & plain_shingles(text))
            if wanted and shared / len(wanted) >= 0.8:
                expected.add((doc_id, item_id, len(wanted), shared))
    found = find_contamination(docs, spark.createDataFrame(rows, "item_id long, text string")).collect()
    assert len(found) == len(expected) > 20
    assert {tuple(r)[:4] for r in found} == expected


def test_contamination_of_empty_tables(spark, docs):
    none = spark.createDataFrame([], "item_id long, text string")
    assert find_contamination(docs, none).count() == 0
    assert find_contamination(spark.createDataFrame(ODD_ROWS, SCHEMA), none).count() == 0


@pytest.mark.parametrize("copies", [0, 300])
def test_shards(spark, texts, copies):
    """With one text that fills more than a shard, and without."""
    texts = texts + [f"text {i}" for i in range(200)] + ["the same"] * copies
    found = {r["doc_id"]: r for r in assign_shards(documents(spark, texts)).collect()}
    assert len(found) == len(texts)
    counts = Counter(r["shard"] for r in found.values())
    assert set(counts) == set(range(8)) and max(counts.values()) - min(counts.values()) <= 1
    for s, n in counts.items():
        assert sorted(r["slot"] for r in found.values() if r["shard"] == s) == list(range(n))
    assert all(found[i]["size"] == len((t or "").encode()) + 1 for i, t in enumerate(texts))
    groups: dict[str, Counter] = {}
    for i, t in enumerate(texts):
        groups.setdefault(t or "", Counter())[found[i]["shard"]] += 1
    split = [g for t, g in groups.items() if len(g) > 1 and t != "the same"]
    assert len(split) <= 1
    if copies:
        assert len(groups["the same"]) <= 6


@pytest.mark.parametrize("copies,rows,cut", [(2, 1600, 0), (3, 1500, 16), (150, 1200, 0), (100, 1600, 0)])
def test_shards_keep_groups_whole_where_all_texts_have_copies(spark, copies, rows, cut):
    docs = spark.range(rows).selectExpr("id as doc_id", f"concat('text ', id % {rows // copies}) as text")
    found = assign_shards(docs).groupBy("text_crc32").agg(F.countDistinct("shard").alias("n"), F.count("*").alias("rows"))
    assert found.where("n > 1").count() <= cut
    counts = [r["count"] for r in assign_shards(docs).groupBy("shard").count().collect()]
    assert len(counts) == 8 and sum(counts) == rows and max(counts) - min(counts) <= 1


def test_shards_of_odd_tables(spark):
    assert assign_shards(spark.createDataFrame([], SCHEMA)).count() == 0
    assert assign_shards(spark.createDataFrame(ODD_ROWS, SCHEMA)).count() == len(ODD_ROWS)


@pytest.mark.parametrize("dropout", [0.0, 0.3])
def test_tokens_restore_the_text(spark, docs, texts, vocabulary, model_path, dropout):
    """Without dropout the tokens equal those of the model's own library."""
    from sentencepiece import SentencePieceProcessor

    odd = ["▁ the ▁▁sign", "  two  blanks ", "it's 3,141;x\t\n🙂漢字​", "don't-stop_now", "a" * 3000]
    tokens = encode_documents(documents(spark, texts + odd), vocabulary, dropout, seed=5)
    found = {r["doc_id"]: r for r in tokens.collect()}
    assert all(r["lossless"] for r in found.values())
    assert {r["doc_id"]: r["text"] for r in decode_tokens(tokens, vocabulary).collect()} == {
        i: t or "" for i, t in enumerate(texts + odd)
    }
    if not dropout:
        library = SentencePieceProcessor(model_file=model_path)
        for i, t in enumerate(texts + odd[1:], 0):
            i += i >= len(texts)
            assert found[i]["tokens"] == library.encode(t or ""), (t or "")[:80]


def test_dropout_varies_with_the_seed_only(vocabulary):
    text = "The international understanding of segmentation varies considerably."
    one, again, other = (Encoder(vocabulary, 0.3, s).encode(text) for s in (1, 1, 2))
    assert one == again != other
    assert decode(vocabulary, one) == decode(vocabulary, other) == text
    assert len(one) > len(Encoder(vocabulary, 0.0).encode(text))


def test_dropout_varies_each_occurrence_of_a_word(vocabulary):
    """Every occurrence is cut anew, in one document and in many, with the chances of single draws."""
    encoder, start = Encoder(vocabulary, 0.1), len(Encoder(vocabulary, 0.0).encode("a"))
    word = " international"
    one = decode_words(vocabulary, encoder.encode("a" + word * 4000, 1)[start:], word)
    many = [tuple(encoder.encode("a" + word, i))[start:] for i in range(4000)]
    whole = tuple(Encoder(vocabulary, 0.0).encode("a" + word))[start:]
    chance = 0.9 ** encoder.merge("▁international")[1]
    for found in (one, many):
        assert len(found) == 4000 and len(set(found)) > 20
        assert found.count(whole) / 4000 >= chance - 0.04
    assert encoder.encode("a" + word * 50, 7) == Encoder(vocabulary, 0.1).encode("a" + word * 50, 7)


def decode_words(vocabulary, tokens, word: str) -> list[tuple[int, ...]]:
    """The tokens of each occurrence of a word that is repeated without anything between."""
    found, part = [], []
    for token in tokens:
        part.append(token)
        if b"".join(vocabulary.output[t] for t in part) == word.encode():
            found.append(tuple(part))
            part = []
    return found


@pytest.mark.parametrize("dropout", [0.0, 0.1, 0.5])
def test_short_and_long_words_merge_alike(vocabulary, dropout):
    encoder = Encoder(vocabulary, dropout)
    for draw, word in enumerate(["▁", "▁aaaaaaaa", "▁international", "##########", "▁strengthening", "▁日本語テキスト", "m²."] * 20):
        assert encoder.merge_short(word, draw * 7919) == encoder.merge_long(word, draw * 7919)


def test_languages(spark):
    """Held-out sentences of made-up languages, and texts without letters."""
    rng = np.random.default_rng(3)
    languages = {"aa": ["th", "er", "in", "on"], "bb": ["sch", "ein", "ü", "ung"], "cc": ["ció", "que", "ll", "os"]}

    def text(lang: str, n: int) -> str:
        return " ".join("".join(rng.choice(languages[lang], rng.integers(1, 4))) for _ in range(n))

    rows = [(i, text(lang, 40), lang) for i, lang in enumerate(list(languages) * 30)]
    profiles = train_profiles(spark.createDataFrame(rows + [(-1, "x", None), (None, None, "aa")], "doc_id long, text string, lang string"))
    assert sorted(profiles) == sorted(languages)
    tests = [(i, text(lang, 12), lang) for i, lang in enumerate(list(languages) * 20)]
    tests += [(900, None, "und"), (901, "", "und"), (902, "12 .,!? 34", "und")]
    found = identify_language(spark.createDataFrame(tests, "doc_id long, text string, score string"), profiles).collect()
    assert {r["doc_id"]: r["lang_pred"] for r in found} == {i: lang for i, _, lang in tests}
    assert all(0 <= r["score"] <= 1 for r in found)
    assert identify_language(spark.createDataFrame(ODD_ROWS, SCHEMA), {}).where("lang_pred = 'und'").count() == len(ODD_ROWS)
    assert train_profiles(spark.createDataFrame([], SCHEMA)) == {}


def test_quality_model_learns_an_interaction():
    """Label 1 where exactly one of two features is high: no feature tells anything by itself."""
    rng = np.random.default_rng(4)
    x = rng.random((4000, len(FEATURES)))
    y = ((x[:, 2] > 0.5) != (x[:, 5] > 0.5)).astype(float)
    model = fit(x[:3000], y[:3000])
    assert (2, 5) in model.pairs
    assert ((model.score(x[3000:]) > 0.5) == (y[3000:] > 0.5)).mean() > 0.9


def test_quality_scores(spark, texts):
    good = [t for t in texts if t and len(t.split()) > 15 and len(set(t.split())) > 10]
    rows = [(i, t, 1) for i, t in enumerate(good * 4)] + [(1000 + i, t.upper().replace(" ", "!! "), 0) for i, t in enumerate(good * 4)]
    rows += [(None, None, 0), (5000, "unlabelled", None)]
    labelled = spark.createDataFrame(rows, "doc_id long, text string, quality long")
    model = train_quality_model(labelled.where("doc_id % 2 = 0"))
    scores = {r["doc_id"]: r["score"] for r in score_quality(labelled.withColumn("x", F.lit(1)), model).collect()}
    assert len(scores) == len(rows) and all(0 <= s <= 1 for s in scores.values())
    assert np.mean([(scores[i] >= 0.5) == (q == 1) for i, _, q in rows[:-2]]) > 0.95
    untrained = train_quality_model(spark.createDataFrame([], "doc_id long, text string, quality long"))
    assert [r["score"] for r in score_quality(labelled, untrained).take(1)] == [0.5]


LONG = "This is the first paragraph of the article and it has more than enough of the usual words to be content."
RUSSIAN = "Учёные нашли новый способ очищать воду в реках, и он стоит намного меньше прежнего, сообщает городская газета."
CHINESE = "研究人员发现了一种净化河水的新方法，其成本远低于以前的方法，当地报纸今天报道了这一消息，并介绍了详细情况。"
ITALIAN = "Gli studiosi hanno trovato un modo nuovo di pulire i fiumi, che costa molto meno di quello usato finora in città."
PAGES = [
    (None, ""),
    ("", ""),
    ("plain text &amp; nothing else, but long enough to be taken for the text of a page that has no blocks", None),
    (f"<body><nav><a href=x>Home</a></nav><article><h1>A title</h1><p>{LONG}<p>Short &lt;end&gt;.</article><footer>&copy; it</footer>",
     f"A title {LONG} Short <end>."),
    (f"<header><p>{LONG}</p></header><div class='post'><p>{LONG}</p><p>Then  <b>this</b>.</p></div><div id=sidebar>{LONG}</div>",
     f"{LONG} Then this."),
    (f"<main><p>{LONG}</p><form><p>{LONG}</p></form><div class='ad'>{LONG}</div><section class=\"comments\"><p>{LONG}</p></section></main>", LONG),
    (f"<div><p>{LONG}</p><ul><li><a href='>'>{LONG}</a></li></ul><script>var x = '<p>no</p>';</script><style>p{{}}</style></div>", LONG),
    ("<article><p>Brief.</p></article>", "Brief."),
    (f"<p>{LONG}<!-- <p>hidden</p> --></p><p hidden>{LONG}</p><p>a b<br>c", f"{LONG} a b c"),
    ("<p " + "x='" * 5000 + "<div" * 5000, None),
    # inline furniture ends with its own end tag
    ("<article><p>A</p><span class=\"tags\">x</span><p>B</p></article>", "A B"),
    ("<article><p>a <span class=\"ad\">x</span> b</p></article>", "a b"),
    (f"<p>{LONG} <span class='share'><span>x</span> y</span>And <i hidden>z</i>on.</p>", f"{LONG} And on."),
    (f"<article><b class='ad'><p>x</b> {LONG}</p></article>", LONG),
    # wrappers whose names only mention furniture
    (f"<div class=\"layout has-sidebar\"><article><p>{LONG}</p></article></div>", LONG),
    (f"<div class='sidebar-right'><article><p>{LONG}</p></article><div class='related'><article>{LONG} x</article></div></div>", LONG),
    (f"<div class='sidebar-right'><main><p>{LONG}</p></main></div><p>{LONG} x</p>", LONG),
    (f"<div><p>{LONG}</p></div><div class='comments'><article><p>{LONG} x</p></article></div>", LONG),
    *((f"<div class='{name}'><p>{LONG}</p><div class='comment-body text'><p>{LONG} x</p></div></div>", LONG)
      for name in ("content-area sidebar-right", "post comments-open", "entry share-enabled")),
    (f"<div><p>{LONG}</p></div><div class='post comments'><p>{LONG} x</p></div>", LONG),
    # languages without listed stop words, in plain elements between menus and comments
    *((f"<div class='menu'><a href=x>A</a></div><div><h1>{text[:9]}</h1><p>{text}</p><p>{text[:20]}</p></div>"
       f"<div class='comments'><p>{text}</p></div><footer>{text}</footer>", f"{text[:9].strip()} {text} {text[:20].strip()}")
      for text in (RUSSIAN, CHINESE, ITALIAN)),
]


@pytest.mark.parametrize("html,expected", PAGES)
def test_main_text(html, expected):
    text = main_text(html)
    assert text == (expected if expected is not None else text)


def test_pages(spark):
    """The pages are made up for this test."""
    rows = [(i, None if i % 2 else "u", h, "t") for i, (h, _) in enumerate(PAGES)]
    found = extract_main_text(spark.createDataFrame(rows + rows[:1], "page_id long, url string, html string, text string")).collect()
    assert len(found) == len(rows) + 1
    assert all(r["n_chars"] == len(r["text"]) for r in found)
