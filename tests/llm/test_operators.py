"""Corpus operators against brute force, round trips and held-out labels, on small rows."""

from __future__ import annotations

import collections
import os
import zlib

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from harborline.llm import (chat, classifier, neardup, neighbours, packing, pages, queries, rules, sentencepiece,
                            sharding, textstats, tokens, urls)
from harborline.llm.components import connected_components
from tests.conftest import data_dir

# Made up: texts with runs of white space, control strings, rare letters and special token names.
ODD_TEXTS = ["", " ", "a", "a  b", " a", "a ", "\n a\n b", "a\n \nb\t\tc ", "it's 12's!!  ok", "<|endoftext|> hi <s>",
             "ñandú 漢字 🙂 ▁", "word " * 3000, "x" * 5000, "a\u00a0 b\u3000c", "\x1c \x85 y"]


def corpus(spark, rows, schema="doc_id long, text string"):
    return spark.createDataFrame(rows, schema)


def tokenizer():
    from tokenizers import Tokenizer

    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


def real_texts(count=150):
    import pyarrow.parquet as pq

    return pq.read_table(os.path.join(data_dir("sf0.001"), "documents.parquet"))["text"].to_pylist()[:count]


def test_word_encoder_equals_the_tokenizer():
    texts, whole = ODD_TEXTS + real_texts(), tokenizer()
    got = tokens.WordEncoder(tokens.default_vocabulary()).encode(texts)
    assert [np.frombuffer(g, "<u4").tolist() for g in got] == \
        [whole.encode(t, add_special_tokens=False).ids for t in texts]


@settings(max_examples=200, deadline=None)
@given(st.lists(st.text(alphabet="ab'é 1.\n\t\u00a0", max_size=20), min_size=1, max_size=5))
def test_word_encoder_on_any_white_space(texts):
    global _ENCODERS
    encoder, whole = _ENCODERS = globals().get("_ENCODERS") or (
        tokens.WordEncoder(tokens.default_vocabulary()), tokenizer())
    assert [np.frombuffer(g, "<u4").tolist() for g in encoder.encode(texts)] == \
        [whole.encode(t, add_special_tokens=False).ids for t in texts]


def test_packing_places_every_token_once(spark):
    rows = [(i, t) for i, t in enumerate(ODD_TEXTS)] + [(99, None), (3, "a  b")]
    docs = corpus(spark, rows).withColumn("Offset", F.lit("clashes"))
    packed = packing.pack_documents(docs, capacity=64, lookahead=200, most_open=3).collect()
    whole, pieces, places = tokenizer(), collections.defaultdict(list), collections.defaultdict(list)
    for r in packed:
        assert len(r.ids) == 4 * r.length and r.length <= 64
        pieces[r.doc_id].append((r.piece, r.start, np.frombuffer(r.ids, "<u4").tolist()))
        places[r.sequence_id].append((r.offset, r.length))
    for doc, text in dict(rows).items():
        if doc == 3:
            continue
        own, expected = sorted(pieces[doc]), whole.encode(text or "", add_special_tokens=False).ids + [0]
        assert [t for _, _, ids in own for t in ids] == expected
        assert [s for _, s, _ in own] == np.cumsum([0] + [len(i) for _, _, i in own])[:-1].tolist()
        assert all(len(ids) == 64 for _, _, ids in own[1:])
    assert len(pieces[3]) == 2
    for spans in places.values():
        ends = [0] + [o + n for o, n in sorted(spans)]
        assert [o for o, _ in sorted(spans)] == ends[:-1] and ends[-1] <= 64
    assert packing.pack_documents(corpus(spark, [])).count() == 0


def test_best_fit_prefers_the_tightest_space_and_closes_the_fullest():
    open_ = packing.OpenSequences(10, 2)
    assert [open_.place(n) for n in (6, 7)] == [(0, 0), (1, 0)]
    assert open_.place(3) == (1, 7)  # free spaces are 4 and 3
    assert open_.place(5) == (2, 0)
    assert open_.place(8) == (3, 0)  # sequence 0 has the least space left and closes
    assert open_.place(4) == (2, 5)


def test_pieces_equal_the_library_and_decode_again(spark):
    from sentencepiece import SentencePieceProcessor

    library = SentencePieceProcessor(model_file=sentencepiece.default_model())
    texts = ODD_TEXTS + real_texts(60)
    docs = corpus(spark, [*enumerate(texts), (1000, None)])
    got = {r.doc_id: r for r in sentencepiece.decode_ids(sentencepiece.encode_texts(docs)).collect()}
    once = {r.doc_id: r for r in sentencepiece.encode_texts(docs, decoded="decoded").collect()}
    assert {i: (r.piece_ids, r.decoded) for i, r in once.items()} == {i: (r.piece_ids, r.decoded) for i, r in got.items()}
    for i, text in enumerate(texts):
        assert got[i].piece_ids == library.encode(text), text[:50]
        assert got[i].decoded == text.replace("▁", " ")
    assert got[1000].piece_ids is None and got[1000].decoded is None


def test_shards_are_contiguous_and_balanced(spark):
    rows = [(i, (i * 37) % 100 + 1, i % 3) for i in range(2000)] + [(5000, None, 1), (5001, 90000, 0)]
    placed = sharding.shard_by_bytes(spark.createDataFrame(rows, "id long, size long, shard int").repartition(5),
                                     "size", ["id"], 8).orderBy("id").collect()
    assert len(placed) == len(rows)
    assert [r.shard for r in placed] == sorted(r.shard for r in placed)
    total, before, slots = sum(r.size or 0 for r in placed), 0, collections.Counter()
    for r in placed:
        size = r.size or 0
        assert r.shard == min(7, (2 * before + size) * 8 // (2 * total))
        assert r.slot == slots[r.shard]
        slots[r.shard] += 1
        before += size
    assert sharding.shard_by_bytes(spark.createDataFrame([], "id long, size long"), "size", ["id"]).count() == 0


def test_page_text_keeps_the_article_only(spark):
    page = """<!DOCTYPE html><html><head><title>No</title><script>var a="</p><article>";</script></head><body>
      <header><h1>Site</h1></header><nav><ul><li>Menu</ul></nav><!-- <article>no</article> -->
      <div class="top ad"><div>Buy</div> now</div><article><h1>Fish &amp;amp; chips</h1><p>One <b>bo</b>ld
      &nbsp;word<br>next<p class="notice">We use cookies<p>Last<div id=comments><p>First!</p></div>
      <form>Name</form><script>x("</div>")</script></article><aside>Side</aside><footer>&copy; us</footer>"""
    rows = [(1, "http://a.b/1", page, "x"), (2, None, None, "x"), (3, "http://a.b/2", "", "x"), (4, "u", "just text", "x")]
    got = {r.page_id: r.text for r in
           pages.extract_text(spark.createDataFrame(rows, "page_id long, url string, html string, text string")).collect()}
    assert got == {1: "Fish &amp; chips One bold word next Last", 2: "", 3: "", 4: "just text"}


def test_names_of_headings_and_sections_do_not_drop_their_text():
    page = """<article><h1 class="entry-header">Title</h1><section id="related-work"><h2 id="social-history">Social
      history</h2><p title="The hidden cost">Cost</p></section><div class="share-buttons">Share</div>
      <p hidden>No</p><p style="display: none">No</p><div class="related">No</div></article>"""
    assert [text for text, _ in pages.blocks_of(page)] == ["Title", "Social history", "Cost"]
    assert pages.blocks_of('<h2 id="social-history">Social history</h2>') == [("Social history", False)]


def test_passages_shared_by_pages_without_an_article_go(spark):
    shared = "this long line stands on every page of the whole site today"
    rows = [(i, f"https://Host.example/{i}", f"<div>{shared}</div><div>page{i} has words of its own {i}</div>") for i in range(40)]
    got = pages.extract_text(spark.createDataFrame(rows, "page_id long, url string, html string"), pool=20).collect()
    assert {r.text for r in got} == {f"page{i} has words of its own {i}" for i in range(40)}


def test_passages_that_two_pages_share_go_on_hosts_of_any_size(spark):
    rows = [(i, "http://a.b/", f"<div>words own{i}</div><div>{' '.join(f'p{i // 2}w{n}' for n in range(10))}</div>end{i}")
            for i in range(24)]
    table = spark.createDataFrame(rows, "page_id long, url string, html string")
    for pool in (5, 100):
        assert {r.page_id: r.text for r in pages.extract_text(table, pool=pool).collect()} == \
            {i: f"words own{i} end{i}" for i in range(24)}


def test_pages_with_an_article_tell_what_their_site_repeats(spark):
    footer, quote = "all the rights to these pages stay with their makers", "a line of eight words that one article holds"
    # Made-up pages: one without an article, which shows the site's footer and a line that an article holds.
    rows = [(0, "http://a.b/0", f"<div>{quote}</div><div>own words</div><div>{footer}</div>"),
            (1, "http://a.b/1", f"<article><p>First</p><p>{quote}</p></article><div>{footer}</div>"),
            (2, "http://a.b/2", f"<article><p>Second</p></article><div>{quote}</div><div>{footer}</div>"),
            (3, "http://a.b/3", f"<article><p>Third</p><p>{quote}</p></article>")]
    table = spark.createDataFrame(rows, "page_id long, url string, html string")
    for pool in (2, 100):
        assert {r.page_id: r.text for r in pages.extract_text(table, pool=pool).collect()} == \
            {0: f"{quote} own words", 1: f"First {quote}", 2: "Second", 3: f"Third {quote}"}


@settings(max_examples=60, deadline=None)
@given(st.lists(st.lists(st.integers(0, 2), max_size=12), min_size=1, max_size=4), st.integers(1, 4))
def test_shared_tokens_equal_brute_force(streams, length):
    owner = np.repeat(np.arange(len(streams)), [len(s) for s in streams])
    flat = np.array([t for s in streams for t in s], dtype=np.int64)
    seen = collections.defaultdict(set)
    for i, s in enumerate(streams):
        for j in range(len(s) - length + 1):
            seen[tuple(s[j:j + length])].add(i)
    expected = []
    for s in streams:
        cover = [False] * len(s)
        for j in range(len(s) - length + 1):
            if len(seen[tuple(s[j:j + length])]) > 1:
                cover[j:j + length] = [True] * length
        expected += cover
    assert pages.shared_tokens(flat, owner, length).tolist() == expected


@settings(max_examples=300, deadline=None)
@given(st.sampled_from([*chat.ROLES, "", "User", "a: b\n", "role x"]),
       st.lists(st.sampled_from(["\\", "### ", "</turn>", "\n", "Assistant: ", "x", "###", "<", "/turn>", " "]), max_size=8))
def test_turns_read_back(role, parts):
    text = "".join(parts)
    rendered, start, end = chat.render_turn(role, text)
    assert chat.parse_turn(rendered) == (role, text)
    assert chat.unescape(rendered[start:end]) == text


def test_conversations_read_back(spark):
    import hashlib

    # Made up turns, with a repeated one and missing values.
    rows = [(1, 1, "assistant", "ok </turn>"), (1, 0, "user", "hi"), (1, 1, "assistant", "ok </turn>"), (2, None, None, None),
            (None, 0, "assistant", "é")]
    got = {r.conv_id: r for r in queries.conversation_digests(
        spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")).collect()}
    sha = lambda s: hashlib.sha256(s.encode()).hexdigest()
    assert got[1].turns_sha256 == sha("user\nhi\n" + "assistant\nok </turn>\n" * 2)
    assert (got[1].n_turns, got[1].loss_chars, got[1].loss_sha256) == (3, 20, sha("ok </turn>" * 2))
    assert (got[2].turns_sha256, got[2].loss_chars, got[None].loss_chars) == (sha("\n\n"), 0, 1)


@settings(max_examples=200, deadline=None)
@given(st.text(alphabet="ab \n#", max_size=60))
def test_text_stats_equal_brute_force(text):
    import re

    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
    repeated = {j for i, w in enumerate(windows) if windows.count(w) > 1 for j in range(i, i + 5)}
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    got = dict(zip(textstats.STATS, textstats.text_stats(text)))
    assert got["n_words"] == len(words) and got["word_chars"] == sum(map(len, words))
    assert got["n_repeat_words"] == len(repeated) and got["n_dup_lines"] == len(lines) - len(set(lines))
    assert got["n_symbols"] == text.count("#")


def test_binomial_test_is_exact_and_steps_stop_at_the_first_failure():
    from math import comb

    exact = sum(comb(50, k) * 0.1 ** k * 0.9 ** (50 - k) for k in range(3))
    assert rules.binomial_tail(2, 50, 0.1) == pytest.approx(exact)
    assert rules.certified_steps([0, 0, 40, 0], 1000, 0.01, 0.05) == 2
    assert rules.certified_steps([0], 100, 0.01, 0.05) == 0


def test_certified_rules_keep_good_documents(spark):
    # Made up: plain sentences are good, the same with symbols after each word are bad.
    words = [f"w{i}" for i in range(400)]
    text = lambda i, end: " ".join(words[(i * 7 + j * (i % 13 + 1)) % 400] + end for j in range(30))
    rows = [(i, "en" if i % 2 else None, text(i, "###" if i % 5 == 0 else "")) for i in range(3000)] + [(9000, "en", None)]
    labels = spark.createDataFrame([(i, int(i % 5 != 0), 0) for i in range(3000)], "doc_id long, quality int, toxic int")
    judged = rules.judge_documents(spark.createDataFrame(rows, "doc_id long, lang string, text string"), labels).collect()
    assert len(judged) == len(rows)
    assert all(r.kept == (r.doc_id % 5 != 0 and not r.base_failed) for r in judged)
    assert [r.kept for r in judged if r.doc_id == 9000] == [False]


def test_neighbours_reach_recall_and_keep_ties_in_order(spark):
    draw = np.random.default_rng(3)
    vectors = draw.normal(size=(1500, 16)) * draw.uniform(0.5, 2, size=(1500, 1))
    vectors[100:160] = vectors[100]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    rows += [(9001, None), (9002, [0.0] * 16), (9003, [float("nan")] * 16), (9004, [None] * 16), (9020, [1.0] * 3)]
    index = neighbours.build_index(spark.createDataFrame(rows, "vec_id long, vector array<double>"))
    found = collections.defaultdict(list)
    for r in neighbours.search(index, F.col("vec_id") % 20 == 0, 10).orderBy("query_id", "rank").collect():
        assert r.score == pytest.approx(float(vectors[r.query_id] @ vectors[r.vec_id]), rel=1e-12)
        found[r.query_id].append(r.vec_id)
    hits = 0
    for query in range(0, 1500, 20):
        scores = vectors @ vectors[query]
        order = [i for i in np.lexsort((np.arange(1500), -scores.round(9))) if i != query][:10]
        hits += len(set(order) & set(found[query]))
    assert len(found) == 75 and hits >= 0.9 * 750
    assert neighbours.search(neighbours.build_index(spark.createDataFrame([], "vec_id long, vector array<double>")),
                             F.lit(True)).count() == 0


def test_neighbours_reach_recall_on_stored_embeddings(spark):
    folder = data_dir("sf0.1")
    rows = spark.read.parquet(os.path.join(folder, "embeddings.parquet")).orderBy("vec_id").collect()
    ids, vectors = np.array([r.vec_id for r in rows]), np.array([r.embedding for r in rows], dtype=np.float64)
    found = collections.defaultdict(set)
    for r in queries.nearest_vectors(spark, folder).collect():
        found[r.query_id].add(r.vec_id)
    hits = 0
    for query in np.flatnonzero(ids % 20 == 0):
        order = [ids[i] for i in np.argsort(-(vectors @ vectors[query]), kind="stable") if i != query][:20]
        hits += len(found[ids[query]] & set(order))
    assert hits >= 0.95 * 20 * len(found)


def test_classifier_ranks_held_out_documents(spark):
    folder = data_dir("sf0.01")
    labels = spark.read.parquet(os.path.join(folder, "labels.parquet"))
    scored = queries.quality_scores(spark, folder).join(labels, "doc_id").where("held_out").collect()
    assert np.mean([r.predicted == r.quality for r in scored]) >= 0.9
    assert all(0 <= r.score <= 1 and r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 4 == 2) for r in scored)


def test_classifier_accepts_all_documents_without_labels(spark):
    docs = corpus(spark, [(1, "some words of a text"), (2, ""), (3, None)])
    model = classifier.train_classifier(docs, spark.createDataFrame([], "doc_id long, quality int"))
    assert [r.predicted for r in classifier.score_documents(docs, model).collect()] == [1, 1, 1]


def test_near_copies_share_a_class_and_others_do_not(spark):
    draw = np.random.default_rng(5)
    text = lambda: " ".join(f"w{n}" for n in draw.integers(0, 5000, 200))
    base, rows = [text() for _ in range(40)], []
    for i, t in enumerate(base):
        words = t.split()
        changed = [*words[:90], "other", *words[91:]]
        rows += [(3 * i, t), (3 * i + 1, t), (3 * i + 2, " ".join(changed))]
    rows += [(500, None), (501, ""), (502, "!"), (None, base[0]), (503, " ".join(base[0].split()[:100] + base[1].split()[:100]))]
    got = {r.doc_id: r.class_id for r in neardup.group_near_duplicates(corpus(spark, rows)).collect()}
    assert all(got[i] == i - i % 3 for i in range(120))
    assert (got[500], got[501], got[502], got[503], got[None]) == (500, 500, 502, 503, None)
    kept = neardup.keep_one_of_each(corpus(spark, rows).withColumn("class_id", F.lit(1)))
    assert kept.columns == ["doc_id", "text", "class_id"] and kept.count() == 40 + 3
    assert neardup.group_near_duplicates(corpus(spark, [])).count() == 0


def test_copies_near_to_one_original_share_its_class_wherever_its_id_lies(spark):
    draw = np.random.default_rng(8)
    original, rows = [f"w{n}" for n in draw.integers(0, 5000, 500)], []
    for i in range(120):
        words = list(original)
        for at in draw.choice(500, 0 if i == 60 else 9, replace=False):
            words[at] = f"new{draw.integers(10 ** 9)}"
        rows.append((i, " ".join(words)))
    keys = [neardup.shingles(t) for _, t in rows]
    near = [i for i in range(120) if neardup.aligned_share(keys[i], keys[60], 0.8) >= 0.8]
    got = {r.doc_id: r.class_id for r in neardup.group_near_duplicates(corpus(spark, rows)).collect()}
    assert len(near) > 100 and {got[i] for i in near} == {min(near)}


def test_components_equal_brute_force(spark):
    draw = np.random.default_rng(1)
    links = [(int(a), int(b)) for a, b in draw.integers(0, 300, size=(170, 2))] + [(400 + i, 401 + i) for i in range(30)]
    root = {n: n for pair in links for n in pair}
    for _ in range(400):
        for a, b in links:
            root[a] = root[b] = min(root[a], root[b])
    loops = {a for a, b in links if a == b} - {n for a, b in links if a != b for n in (a, b)}
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {n: r for n, r in root.items() if n not in loops}


def test_url_parts_rules_and_terms(spark):
    rows = [("HTTP://A.Example.NET/en/x?q=1", "a.example.net", "/en/x", "example.net/en/", "allow"),
            ("http://b.net/", "b.net", "/", "net/", "block"), ("http://notnet/", "notnet", "/", None, "allow"),
            ("https://x.example.com/de/1#a://b", "x.example.com", "/de/1", "example.com/de/", "block"),
            ("http://casino-x.org/", "casino-x.org", "/", None, "block"), ("http://free-win.org/", "free-win.org", "/", None, "block"),
            ("http://free-free.org/", "free-free.org", "/", None, "allow"), ("http://freewin.org", "freewin.org", "", None, "allow"),
            (None, "", "", None, "allow"), ("no address", "", "", None, "allow"), ("", "", "", None, "allow")]
    pages_ = spark.createDataFrame([(i, r[0], "old") for i, r in enumerate(rows)], "page_id long, url string, verdict string")
    got = urls.filter_urls(pages_, queries.URL_RULES).orderBy("page_id").collect()
    assert [(r.url, r.host, r.path, r.rule, r.verdict) for r in got] == rows


def test_names_of_special_tokens_get_their_own_id():
    texts = ["<|endoftext|>", "a <|endoftext|> b", "two  <|endoftext|><|endoftext|>\n", "plain text <|endoftex", "x<|endoftext|> "]
    encoder = tokens.WordEncoder(tokens.default_vocabulary())
    assert [np.frombuffer(ids, "<u4").tolist() for ids in encoder.encode(texts)] == [
        tokenizer().encode(t, add_special_tokens=False).ids for t in texts]


@pytest.mark.parametrize("good, bad", [(700, 90), (3, 400), (64, 64)])
def test_every_labelled_document_takes_part_in_pairs(spark, good, bad):
    rows = [(i, i < good, [float(i), 1.0]) for i in range(good + bad)]
    scaled = spark.createDataFrame(rows, "doc_id long, is_good boolean, values array<double>")
    pairs = classifier.pair_groups(scaled, good, bad).collect()
    assert {v for r in pairs for v in r.good[::2]} == set(range(good))
    assert {v for r in pairs for v in r.bad[::2]} == set(range(good, good + bad))


def test_loss_slopes_equal_those_of_all_single_pairs(spark):
    draw, weights = np.random.default_rng(3), np.array([0.5, -1.0])
    groups = [(draw.normal(size=(m, 2)), draw.normal(size=(n, 2))) for m, n in ((3, 5), (1, 4))]
    rows = [(g.ravel().tolist(), b.ravel().tolist()) for g, b in groups]
    gradient, curvature = classifier.loss_slopes(spark.createDataFrame(rows, "good array<double>, bad array<double>"), weights)
    differences = np.array([x - y for g, b in groups for x in g for y in b])
    lost = 1 / (1 + np.exp(differences @ weights))
    assert np.allclose(gradient, -differences.T @ lost / len(lost))
    assert np.allclose(curvature, (differences.T * (lost * (1 - lost))) @ differences / len(lost))
