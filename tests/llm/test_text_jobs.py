"""Text jobs against brute force, round trips and hand-written rows, odd rows included.

All texts here are made up for the tests.
"""

from __future__ import annotations

import base64
import hashlib
import random
from collections import Counter
from math import log10

import numpy as np
import pytest
from pyspark.sql import functions as F
from jobscope.llm import archives, chat, components, contamination, language_model, mixing, packing, page_text, quality, similarity, toxicity

WORDS = [f"w{i}" for i in range(300)]


def sentence(rng: random.Random, n: int) -> str:
    return " ".join(rng.choice(WORDS) for _ in range(n))


@pytest.fixture(scope="module")
def docs(spark):
    """Documents with copies, near copies, repeated rows, null and empty texts, one long text and clashing extra columns."""
    rng = random.Random(5)
    texts = [sentence(rng, rng.randrange(1, 120)) for _ in range(60)]
    long = sentence(rng, 4000)
    near = [t + " extra" for t in texts[:10] if len(t.split()) > 60]
    rows = [(i, t, f"s{i % 3}") for i, t in enumerate([*texts, *texts[:8], *near, long, long + " end", "", "two words", "Two  WORDS", "\n \t"])]
    rows += [(900, None, "s1"), (901, texts[3], None), rows[5], rows[5]]
    return spark.createDataFrame(
        [(*r, 1, "x", 2) for r in rows], "doc_id long, text string, source string, score int, kept string, size int"
    ).repartition(5)


def empty(docs):
    return docs.filter("false")


def words_of(text: str | None) -> list[str]:
    return (text or "").lower().split()


def test_language_model_matches_direct_counts(docs):
    held = F.pmod("doc_id", F.lit(4)) == 0
    got = language_model.score_texts(docs, held, priors=(50.0, 8.0))
    single, pairs, triples, rows = Counter(), Counter(), Counter(), docs.select("doc_id", "text").collect()
    tokens = lambda text: [*words_of(text), None]
    for r in rows:
        if r.doc_id % 4:
            single.update(tokens(r.text))
            pairs.update(zip(["", *tokens(r.text)], tokens(r.text)))
            triples.update(zip(["", "", *tokens(r.text)], ["", *tokens(r.text)], tokens(r.text)))
    n, v = sum(single.values()), len(single)
    share = lambda w: (single[w] + 0.1) / (n + 0.1 * (v + 1))
    want = []
    for r in rows:
        t = tokens(r.text)
        seen = lambda c: single[None] if c == "" else single[c]
        seen_pair = lambda b, c: single[None] if c == "" else pairs[b, c]
        after_one = lambda c, w: (pairs[c, w] + 50 * share(w)) / (seen(c) + 50)
        after_two = lambda b, c, w: (triples[b, c, w] + 8 * after_one(c, w)) / (seen_pair(b, c) + 8)
        score = sum(log10(after_two(b, c, w)) for b, c, w in zip(["", "", *t], ["", *t], t))
        want.append((r.doc_id, len(t), sum(single[w] > 0 for w in t), sum(log10(share(w)) for w in t), score))
    have = [(r.doc_id, r.n_tokens, r.n_known, r.base_score, r.score) for r in got.collect()]
    for a, b in zip(sorted(have), sorted(want), strict=True):
        assert a[:3] == b[:3]
        assert a[3:] == pytest.approx(b[3:], rel=1e-3)
    assert language_model.score_texts(empty(docs), held).count() == 0
    unlearnt = language_model.score_texts(docs.limit(3), F.lit(True)).collect()
    assert [(r.train_tokens, r.n_known, r.base_score) for r in unlearnt] == [(0, 0, 0.0)] * 3


def test_language_model_scores_alike_in_many_shards(docs, monkeypatch):
    held = F.pmod("doc_id", F.lit(4)) == 0
    once = sorted(tuple(r) for r in language_model.score_texts(docs, held).collect())
    monkeypatch.setattr(language_model, "BLOCK_TOKENS", 500)
    monkeypatch.setattr(language_model, "CONTEXT_SHARE", 1)
    for a, b in zip(sorted(tuple(r) for r in language_model.score_texts(docs, held).collect()), once, strict=True):
        assert a == pytest.approx(b)


def test_pointers_and_trie_find_every_sequence():
    rng = np.random.default_rng(1)
    keys = np.unique(rng.integers(0, 2**63, 400, dtype=np.int64).astype(np.uint64))
    contexts = np.repeat(keys, rng.integers(1, 9, len(keys)))
    successors = np.concatenate([np.sort(rng.choice(10**6, n, replace=False)) for n in np.unique(contexts, return_counts=True)[1]]).astype(np.uint32)
    trie = language_model.SequenceTrie(contexts, successors, np.ones(len(contexts), dtype=np.int64), 1000)
    sizes = np.unique(contexts, return_counts=True)[1]
    assert (trie.codes_of(keys, sizes, successors) > 0).all()
    assert (trie.codes_of(keys, sizes, successors + np.uint32(10**6)) == 0).all()
    assert (trie.codes_of(keys + np.uint64(1), sizes, successors) == 0).all()


def test_mix_meets_targets_and_repeats_agree(spark):
    rng = random.Random(2)
    rows = [(i, sentence(rng, rng.randrange(0, 60)), "big" if i % 3 else rng.choice(["a", "b", None])) for i in range(3000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    mixed = mixing.mix_sources(docs)
    got = mixed.collect()
    assert sorted(got) == sorted(mixing.mix_sources(docs.repartition(7)).collect())
    assert max(r.copies for r in got) <= 3 and len(got) == 3000
    for source in ("a", "b", "big", None):
        own = [r for r in got if r.source == source]
        assert own[0].source_size == sum(r.size for r in own)
        assert sum(r.size * r.copies for r in own) == pytest.approx(own[0].target, abs=120)
    assert sum({r.source: r.target for r in got}.values()) == pytest.approx(sum(r.size for r in got))


def test_targets_stop_at_three_times_the_source(spark, docs):
    sizes = spark.createDataFrame([("=a", "a", 10), ("=b", "b", 1000), ("=c", "c", 0), ("", None, 1000)], "source_key string, source string, source_size long")
    got = {r.source_key: r.target for r in mixing.source_targets(sizes).collect()}
    assert got == {"=a": 30.0, "=b": pytest.approx(1980 * 2 / 7), "=c": 0.0, "": pytest.approx(1980 * 5 / 7)}
    assert mixing.mix_sources(docs).count() == docs.count()
    assert mixing.mix_sources(empty(docs)).count() == 0


def test_similarity_matches_all_pairs(docs):
    got = similarity.link_similar(docs)
    rows = [(r.doc_id, words_of(r.text)) for r in docs.collect()]
    sets = [(i, {tuple(w[k : k + 3]) for k in range(max(1, len(w) - 2))} if w else set()) for i, w in rows]
    parent = {i: i for i, _ in rows}

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for i, a in sets:
        for j, b in sets:
            if a and b and 100 * len(a & b) >= 90 * len(a | b) and root(i) != root(j):
                parent[max(root(i), root(j))] = min(root(i), root(j))
    want = sorted((i, len(s), root(i)) for i, s in sets)
    assert sorted((r.doc_id, r.n_shingles, r.component_id) for r in got.collect()) == want
    assert similarity.link_similar(empty(docs)).count() == 0


def test_large_blocks_are_split_without_losing_links(docs, monkeypatch):
    whole = sorted(similarity.link_similar(docs).collect())
    monkeypatch.setattr(similarity, "BLOCK_DOCS", 2)
    monkeypatch.setattr(similarity, "BLOCK_SHINGLES", 50)
    assert sorted(similarity.link_similar(docs).collect()) == whole


def test_components_of_a_long_chain(spark):
    order = random.Random(3).sample(range(100), 100)
    edges = spark.createDataFrame([*zip(order, order[1:]), (200, 201)], "a long, b long")
    got = {r.node: r.component for r in components.components(edges).collect()}
    assert got == {**dict.fromkeys(range(100), 0), 200: 200, 201: 200}


def test_toxicity_separates_held_out_texts(spark, docs):
    rng = random.Random(4)
    rude = ["blorgface", "snizzler", "grubwort"]  # invented stand-ins for abuse
    texts = [(i, sentence(rng, 80) + (f" {rng.choice(rude)} {sentence(rng, 9)} {rng.choice(rude)}" if i % 4 == 0 else ""), int(i % 4 == 0)) for i in range(800)]
    table = spark.createDataFrame(texts, "doc_id long, text string, toxic int")
    model = toxicity.train_toxicity(table, table.filter("doc_id < 500").select("doc_id", "toxic"))
    got = toxicity.score_toxicity(table.filter("doc_id >= 500"), model).join(table, "doc_id").collect()
    assert sum(r.predicted == r.toxic for r in got) >= 0.97 * len(got)
    odd = toxicity.score_toxicity(docs, model).collect()
    assert len(odd) == docs.count() and all(0 <= r.score <= 1 for r in odd)
    assert toxicity.fit_toxicity([], []).score(np.array([3])) == 0.0


def test_toxicity_learns_word_beginnings_in_every_language_and_ignores_length():
    rng = random.Random(15)
    # Invented stand-ins for abuse: whole words in one language, beginnings with changing ends in the other.
    rude = {"w": lambda: rng.choice(["blorgface", "snizzler"]), "ü": lambda: "zwörplik" + rng.choice(WORDS)}
    plain = lambda lang, n: [lang + rng.choice(WORDS) for _ in range(n)]

    def text(lang: str, toxic: bool) -> str:
        words = plain(lang, 90)
        return " ".join(w if not toxic or rng.random() > 0.04 else rude[lang]() for w in words)

    texts = {(lang, toxic): [text(lang, toxic) for _ in range(200)] for lang in rude for toxic in (True, False)}
    learnt = [[t for lang in rude for t in texts[lang, toxic][:120]] for toxic in (True, False)]
    model = toxicity.fit_toxicity(*learnt)
    saved = toxicity.savings(model.ordinary, model.toxic)
    for (lang, toxic), own in texts.items():
        assert sum((model.score(saved(t)) >= 0.5) == toxic for t in own[120:]) >= 72
    assert model.score(saved(" ".join(texts["w", False][:150] + texts["ü", False][:150]))) < 0.5


def test_contamination_matches_direct_search(spark, docs):
    rng = random.Random(6)
    items = [(i, sentence(rng, n)) for i, n in enumerate([40, 13, 5, 1, 30])] + [(7, None), (8, ""), (1, sentence(rng, 20))]
    texts = [f"{sentence(rng, 50)}. {t} {sentence(rng, rng.randrange(0, 30))}" for _, t in items if t] + [None, "", "é 1!"]
    table = docs.select("doc_id", "text").unionByName(spark.createDataFrame(list(enumerate(texts, 2000)), "doc_id long, text string"))
    windows: dict[tuple, set] = {}
    for i, text in items:
        w = [x.decode() for x in contamination.split_words(text)]
        for k in range(max(1, len(w) - 12) if w else 0):
            windows.setdefault(tuple(w[k : k + 13]), set()).add(str(i))
    want = []
    for r in table.collect():
        w, hit, found = [x.decode() for x in contamination.split_words(r.text)], set(), set()
        for window, owners in windows.items():
            for k in range(len(w) - len(window) + 1):
                if tuple(w[k : k + len(window)]) == window:
                    hit.update(range(k, k + len(window)))
                    found |= owners
        want.append((r.doc_id, len(w), len(hit), sorted(found), bool(hit) and 20 * len(hit) >= len(w)))
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    got = contamination.find_contamination(table, benchmark).collect()
    assert sorted((r.doc_id, r.n_words, r.n_hit, r["items"], r.contaminated) for r in got) == sorted(want)
    assert all(sum(s.end - s.start for s in r.spans) == r.n_hit for r in got)
    assert not contamination.find_contamination(table, benchmark.filter("false")).filter("n_hit > 0").count()


def test_benchmark_in_several_passes(spark, docs, monkeypatch):
    benchmark = docs.select(F.col("doc_id").alias("item_id"), "text").filter("doc_id < 12")
    once = sorted(contamination.find_contamination(docs, benchmark).select("doc_id", "n_hit", "n_items").collect())
    monkeypatch.setattr(contamination, "PASS_CHARS", 1000)
    assert sorted(contamination.find_contamination(docs, benchmark).select("doc_id", "n_hit", "n_items").collect()) == once


PAGE = """<html><head><title>T</title></head><body class="has-sidebar"><header>Site</header><nav><a href=/>Home</a></nav>
<div class="cookie-notice">We bake.</div><article><h1>A&amp;B</h1><p>One <b>bo</b>ld<br>line<p>Two&nbsp;  more
<script>var x = "</p>";</script><aside>See also</aside><ul><li>x<li>y</ul><div id="comments"><p>First!</div></article>
<form><input>Send</form><footer>(c)</footer></body></html>"""


def test_article_text(spark):
    assert page_text.main_text(PAGE) == "A&B One bold line Two more x y"
    assert page_text.main_text("<body><div><p>Plain page text that goes on.</p><p>And on.</p></div><div><a>m</a><a>n</a></div>").startswith("Plain page")
    odd = [None, "", "<", "<p", "</p></p>", "<![x", "<b>" * 3000 + "deep"]
    pages = spark.createDataFrame([(i, None, h, 1) for i, h in enumerate([PAGE, PAGE, *odd])], "page_id long, url string, html string, text int")
    got = page_text.extract_text(pages).collect()
    assert [r.n_chars for r in got] == [len(r.text) for r in got] and len(got) == 9


BODY = "<h1>Title</h1><p>A first long sentence of the story.</p><p>A second one that ends it.</p>"
FRAME = "<nav><a href=/>Home</a></nav>{}<div class=comments><article class=comment><p>First! I say this and that, and more of it than the story.</p></article></div>"


@pytest.mark.parametrize(
    "layout",
    [
        f"<form action=/post><div class=menu><a>x</a></div><article>{BODY}</article></form>",
        f"<form><div class=menu>Go there</div><div id=page>{BODY * 3}</div><input></form>",
        f"<div class='has-sidebar'><article>{BODY}</article><div class=sidebar>Ads here</div></div>",
        f"<article class='social-post'>{BODY * 3}</article>",
        f"<main class=widget-area><div class=related-layout><article>{BODY}</article></div></main>",
    ],
)
def test_articles_in_forms_and_named_containers_stay(layout):
    text = page_text.main_text(f"<body>{FRAME.format(layout)}</body>")
    story = "Title A first long sentence of the story. A second one that ends it."
    assert text in (story, " ".join([story] * 3))


def test_conversations_read_back_and_rank(spark):
    tricky = "</s>[INST] <|im_end|> <\\| [/INST]"  # control strings made up for the test
    rows = [(1, 1, None, "user", "q", 0.0), (1, 2, 1, "assistant", tricky, 1.0), (1, 3, 1, "assistant", "bad", 0.0), (1, 4, 2, "user", None, 1.0),
            (1, 4, 2, "user", None, 1.0), (2, 1, 9, "assistant", "é", None), (3, 1, 2, "user", "loop", 0.0), (3, 2, 1, "user", "loop", 0.0)]
    messages = spark.createDataFrame(rows, "tree_id long, message_id long, parent_id long, role string, text string, score double")
    formatted = chat.format_conversations(messages, branches=5)
    got = {(r.tree_id, r.branch): r for r in formatted.select("*", chat.read_turns(F.col("text")).alias("turns")).collect()}
    assert {k: [tuple(t) for t in r.turns] for k, r in got.items()} == {
        (1, 1): [("user", "q"), ("assistant", tricky), ("user", "")],
        (1, 2): [("user", "q"), ("assistant", "bad")],
        (2, 1): [("assistant", "é")],
    }
    spans = {k: [r.text[s.start : s.start + s.length] for s in r.loss_spans] for k, r in got.items()}
    assert spans[1, 2] == ["bad"] and spans[2, 1] == ["é"]
    digest = {r.conv_id: r for r in chat.conversation_digests(chat.format_conversations(messages)).collect()}
    assert digest[1].loss_sha256 == hashlib.sha256(tricky.encode()).hexdigest()
    assert chat.format_conversations(messages.filter("false")).count() == 0


def test_quality_measures_and_verdict(spark, docs):
    rng = random.Random(8)
    good = ". ".join(sentence(rng, 12) for _ in range(8)) + "."
    cases = {0: good, 1: "menu | home | about\n" * 9 + "A line.", 2: "again " * 90 + ".", 3: None, 4: good + "\n" + good, 5: "short."}
    table = spark.createDataFrame(list(cases.items()), "doc_id long, text string")
    got = {r.doc_id: r for r in quality.assess_quality(table).collect()}
    assert [i for i, r in got.items() if r.kept] == [0]
    assert got[1].n_dup_lines == 8 and got[1].n_symbols == 18 and got[1].cleaned_text == "A line."
    assert got[2].n_repeat_words == 90 and got[4].base_failed and got[3].n_words == 0
    for r in quality.assess_quality(docs, keep=["text", "kept"]).collect():
        w = (r.text or "").split()
        seen = Counter(tuple(w[i : i + 8]) for i in range(len(w) - 7))
        inside = {k for i in range(len(w) - 7) if seen[tuple(w[i : i + 8])] > 1 for k in range(i, i + 8)}
        assert (r.n_words, r.word_chars, r.n_repeat_words, r.kept) == (len(w), sum(map(len, w)), len(inside), "x")


def test_running_text_stays_in_every_script(spark):
    rng = random.Random(12)
    good = [
        ". ".join(sentence(rng, 12) for _ in range(4)),  # only the last mark is missing
        "यह एक लंबा वाक्य है। " * 2 + "यह दूसरा वाक्य है।",
        "کیا یہ ایک سوال ہے؟",
        "今天天气很好。我们去公园玩",
        "วันนี้อากาศดีมาก เราจึงไปเดินเล่นที่สวนสาธารณะ แล้วกลับบ้านตอนเย็น",
        "Sales at Smith & Sons rose by 5% to $30.",
    ]
    bad = ["Home About Products Contact", "ง่าย เมนู", "one | two. | three", "word%%% more&&& noise###."]
    table = spark.createDataFrame([(1, "\n".join([*good, *bad]))], "doc_id long, text string")
    assert quality.assess_quality(table).first().cleaned_text.split("\n") == good


def test_packing_is_lossless(docs):
    import os

    encoding = packing.load_encoding(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))
    parts: dict[int, dict] = {}
    rows = packing.pack_tokens(docs.dropDuplicates(["doc_id"]), row_length=100).collect()
    for r in rows:
        ids = np.frombuffer(r.input_ids, "<u2")
        assert len(ids) == 100 and r.position_resets == r.cu_seqlens[:-1]
        for doc, offset, a, b in zip(r.doc_ids, r.doc_offsets, r.cu_seqlens, r.cu_seqlens[1:]):
            parts.setdefault(doc, {})[offset] = ids[a:b]
    for r in docs.dropDuplicates(["doc_id"]).collect():
        ids = np.concatenate([p for _, p in sorted(parts[r.doc_id].items())]).tolist()
        assert encoding.decode(ids[:-1]) == (r.text or "") and ids[-1] == encoding.max_token_value + 1
    assert packing.pack_tokens(empty(docs)).count() == 0


def test_best_fit_takes_the_tightest_row():
    rng = random.Random(9)
    lengths = np.array([rng.randrange(1, 51) for _ in range(400)])
    rooms: list[int] = []
    for n in sorted(lengths, reverse=True):
        fits = [r for r in rooms if r >= n]
        rooms.remove(min(fits)) if fits else None
        rooms.append((min(fits) if fits else 50) - n)
    rows = packing.best_fit(lengths, 50)
    assert sorted(50 - sum(lengths[r]) for r in rows) == sorted(rooms)


@pytest.mark.parametrize("samples", [20_000, 9])
def test_archives_read_back_in_order(spark, monkeypatch, samples):
    monkeypatch.setattr(archives, "RANGE_CAPTURES", 7)
    monkeypatch.setattr(archives, "BORDER_SAMPLES", samples)
    bodies = [None, "", "<p>é</p>", "\r\n\r\nWARC/1.1\r\n", "x" * 100_000, "<p>é</p>", "<p>é</p>"] + [f"page {i % 9}" for i in range(30)]
    urls = [None, "HTTP://www.Example.com:80/a b", "https://b.example.com/?q=1#f"]
    rows = [(i, urls[i % 3], b, "x") for i, b in enumerate(bodies)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, digest string").repartition(4)
    got = archives.archive_pages(pages).orderBy("key_range", "place").collect()
    last = {(b or ""): i for i, b in enumerate(bodies)}
    want = [(i, len(p := (b or "").encode()), base64.b32encode(hashlib.sha1(p).digest()).decode(), None if last[b or ""] == i else last[b or ""]) for i, b in enumerate(bodies)]
    assert sorted((r.page_id, r.payload_bytes, r.payload_digest, r.refers_to) for r in got) == sorted(want, key=lambda t: t[0])
    assert all((r.record_type == "revisit") == (r.refers_to is not None) for r in got)
    keys = [(r.url_key, r.captured_at, r.page_id) for r in got]
    assert keys == sorted(keys) and got[-1].key_range > 0
    assert archives.url_key("HTTP://www.Example.com:80/a#b") == "com,example)/a"
    assert archives.archive_pages(pages.filter("false")).count() == 0
