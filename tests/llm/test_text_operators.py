"""Corpus operators on small tables built here, against brute force, round trips and held-out labels.

All texts are made up from random syllables.
"""

import gzip
import io
import math
import os
import random
import zipfile
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from leadflow.llm import decontamination, embedding_dedup, jaccard_join, keep, language_mixture, main_text, sharding
from leadflow.llm import source_mixing, token_archive, token_lengths, warc_archive
from leadflow.llm.components import connected_components
from leadflow.llm.shingles import shingle_hashes
from leadflow.llm.tokens import Encoder

DOCS = "doc_id long, text string, lang string, source string, rank int, shard string"
SYLLABLES = {"xx": "ba ko ru mi ta ne lo".split(), "yy": "zhe vra plo dwi sku".split()}


def words(rng, n, lang="xx"):
    return ["".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4))) for _ in range(n)]


def odd_rows():
    """Copies, near copies, nulls in every column, an empty text, a long one, and repeated rows."""
    rng = random.Random(3)
    rows = []
    for k in range(40):
        lang = "xx" if k % 3 else "yy"
        text = words(rng, 120, lang)
        rows.append((10 * k, " ".join(text), lang, f"s{k % 4}", k, "z"))
        if k % 5 == 0:
            rows.append((10 * k + 1, " ".join(text), lang, "s0", None, None))
            near = [*text[:60], "changed", *text[61:]]
            rows.append((10 * k + 2, " ".join(near), lang, None, 1, "z"))
    rows += [(900, None, None, None, None, None), (901, "", "xx", "s1", 0, ""), (902, "*** !", None, "s1", 0, "")]
    rows += [(903, " ".join(words(rng, 30_000)), "xx", "s2", 0, ""), (904, "ba ko", "xx", "s2", 0, ""), (905, "Ba, ko!", "xx", "s2", 0, "")]
    return [*rows, rows[5]]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([*odd_rows(), (None, "no id here at all", "xx", "s1", 0, "")], DOCS)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], DOCS)


@pytest.fixture(scope="session")
def tokenizer():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def groups_by_brute_force(items, alike):
    links = {i: {j for j in items if j != i and alike(items[i], items[j])} for i in items}
    root = {}
    for i in sorted(items):
        todo = [i]
        while todo:
            at = todo.pop()
            if at not in root:
                root[at] = i
                todo += links[at]
    return {i: (root[i], len(links[i])) for i in items}


def test_components_of_a_long_path_and_a_star(spark):
    path = [(k, k + 1) for k in range(60)]
    star = [(1000, k) for k in range(500, 560)]
    edges = spark.createDataFrame([*path, *star, (7, 7), (None, 3), (5, 4)], "a long, b long")
    found = {r[0]: r[1] for r in connected_components(edges).collect()}
    assert found == {k: 0 for k in range(61)} | {k: 500 for k in [*range(500, 560), 1000]}
    assert connected_components(edges.limit(0)).count() == 0


@pytest.mark.parametrize("small", [jaccard_join.SMALL_BUCKET, 2])
def test_jaccard_groups_match_brute_force(docs, empty, monkeypatch, small):
    monkeypatch.setattr(jaccard_join, "SMALL_BUCKET", small)  # also with every bucket too large to compare at once
    monkeypatch.setattr(jaccard_join, "BLOCK_DOCS", 500 if small > 2 else 2)
    texts = {r[0]: set(shingle_hashes(r[1]).tolist()) for r in odd_rows()}
    want = groups_by_brute_force(texts, lambda a, b: bool(a and b) and len(a & b) >= 0.8 * len(a | b))
    rows = jaccard_join.jaccard_groups(docs).collect()
    assert {r.doc_id: (r.class_id, r.n_links) for r in rows} == want
    assert len(rows) == len(want)
    assert jaccard_join.jaccard_groups(empty).count() == 0


def test_shingles_ignore_case_and_marks_and_handle_short_texts():
    assert (shingle_hashes("Ba, ko-Ru mi «ta» ne") == shingle_hashes("ba ko ru mi ta ne")).all()
    assert shingle_hashes("a b").size == 1 and shingle_hashes("?!").size == shingle_hashes(None).size == 0
    long = "ba ko ru mi ta ne " * 400_000  # longer than the pieces that are hashed at once
    assert shingle_hashes(long).size == 6


@pytest.mark.parametrize("small", [embedding_dedup.SMALL_BUCKET, 3])
def test_embedding_groups_match_brute_force(spark, monkeypatch, small):
    monkeypatch.setattr(embedding_dedup, "SMALL_BUCKET", small)
    rng = np.random.default_rng(5)
    rows = []
    for k in range(60):
        v = rng.standard_normal(16)
        rows += [(3 * k, v, k % 2), (3 * k + 1, v + 0.05 * rng.standard_normal(16), k % 2), (3 * k + 2, v * 2, k % 4)]
    rows = [(i, [float(np.float32(x)) for x in v], n) for i, v, n in rows]
    bad = [(900, None, 1), (901, [0.0] * 16, 1), (902, [float("nan")] * 16, 1), (903, [None] * 16, 1), (904, [], 1), (905, rows[0][1], None), (906, [1.0, 2.0], 0)]
    table = spark.createDataFrame([*rows, *bad, rows[0]], "vec_id long, embedding array<float>, label int")

    def alike(a, b):
        (x, i), (y, j) = a, b
        return i == j and np.dot(x, y) / np.linalg.norm(x) / np.linalg.norm(y) >= 0.98

    want = groups_by_brute_force({i: (v, n) for i, v, n in rows}, alike) | {i: (i, 0) for i, *_ in bad}
    found = embedding_dedup.embedding_groups(table).collect()
    assert {r.vec_id: (r.component_id, r.n_links) for r in found} == want
    assert all(r.kept == (r.vec_id == r.component_id) for r in found) and len(found) == len(want)
    assert embedding_dedup.embedding_groups(table.limit(0)).count() == 0


def test_languages_of_held_out_and_mixed_texts(spark, docs, empty):
    rng = random.Random(8)
    model = language_mixture.fit(docs)
    assert model.languages == ["xx", "yy"]
    both = " ".join(words(rng, 300) + words(rng, 100, "yy"))
    ((first, share), (second, _)), fit = language_mixture.mixture(model, both)
    assert fit > 0
    assert (first, second) == ("xx", "yy") and 0.55 < share < 0.9
    right = [language_mixture.mixture(model, " ".join(words(rng, 40, lang)))[0][0][0] == lang for lang in ("xx", "yy") * 50]
    assert sum(right) >= 98
    found = {r.doc_id: r for r in language_mixture.predict(docs, model).collect()}
    assert {i for i, r in found.items() if r.lang_pred == "und"} == {900, 901, 902}
    assert all(0 <= r.score <= 1 for r in found.values()) and None in found
    assert language_mixture.predict(docs, language_mixture.fit(empty)).where("lang_pred != 'und'").count() == 0
    assert language_mixture.mixture(model, "\u00bd \u00b2 4") == ([], None)  # a fraction and a raised figure are no letters
    noise = " ".join("".join(rng.choices("qwxjfyc", k=6)) for _ in range(50))
    assert language_mixture.mixture(model, noise)[1] < 0


def test_rare_languages_are_learned_from_a_small_sample(spark):
    rng = random.Random(9)
    rows = [(" ".join(words(rng, 20)), "xx") for _ in range(3000)] + [(" ".join(words(rng, 20, "yy")), "yy") for _ in range(4)]
    model = language_mixture.fit(spark.createDataFrame(rows, "text string, lang string"), sample=20)
    assert model.languages == ["xx", "yy"]
    assert language_mixture.mixture(model, " ".join(words(rng, 40, "yy")))[0][0][0] == "yy"


def test_main_text_of_an_article_and_of_plain_containers():
    junk = '<nav><a href="/">Menu</a></nav><div class="cookie-notice">We use cookies</div>'
    tail = '<aside>Side</aside><div id="comments"><p>Nice!</p></div><form>Send</form><footer>(c)</footer><script>var t="</p>";</script>'
    article = "<h1>The&nbsp;title</h1><p>One &amp; two<br>\n three <b>four</b>.</p><p>Last.</p>"
    want = "The title\n\nOne & two three four.\n\nLast."
    page = f"<!DOCTYPE html><head><title>T</title><style>p{{}}</style></head><body>{junk}ARTICLE{tail}</body>"
    assert main_text.main_text(page.replace("ARTICLE", f"<article>{article}</article>")) == want
    assert main_text.main_text(page.replace("ARTICLE", f'<div class="page"><div>{article}</div></div>')) == want
    assert main_text.main_text(None) == main_text.main_text("") == main_text.main_text("<script>x</script>") == ""
    assert main_text.main_text("only text, no tags") == "only text, no tags"


@pytest.mark.parametrize(
    "wrapper",
    ['div class="content-sidebar-wrap"', 'div class="content with-sidebar"', 'div id="sidebar"', "form", 'div class="search"><article', 'div class="menu"><main'],
)
def test_layout_wrappers_and_named_parts_of_an_article_stay(wrapper):
    body = "The article goes on here with some more words. " * 4
    parts = f'<section id="related-work"><h2 id="social-impact">Social impact</h2><p>{body}</p></section><h2 id="search">Search</h2><p>{body}</p>'
    ad = '<div class="ad-slot">Buy</div><p>Last <span class="ad">Buy</span> words of it.</p><div class="comments-area"><article>Nice!</article></div>'
    page = f'<body><nav><a href="/">Menu</a></nav><{wrapper}><h1>Title</h1>{parts}{ad}</div><div class="site-footer">(c)</div>'
    text = body.strip()
    assert main_text.main_text(page).split("\n\n") == ["Title", "Social impact", text, "Search", text, "Last words of it."]


@pytest.mark.parametrize("title", ["<h1>Title</h1>", ""])
@pytest.mark.parametrize("tag", ["section", "div", "article"])
def test_short_blocks_beside_a_long_one_stay(title, tag):
    long = " ".join(f"Sentence {k} of the long part." for k in range(100))
    page = f"<p>A short lead.</p><{tag}>{title}<p>{long}</p></{tag}><{tag}><p>A short second part.</p></{tag}><div>The end.</div>"
    want = ["A short lead.", *(["Title"] if title else []), long, "A short second part.", "The end."]
    assert main_text.main_text(f"<body><div>{page}</div></body>").split("\n\n") == want


SENTENCES = "Some words of the article stand here, one after another. " * 5


def test_lists_of_links_formulas_and_icons_within_an_article():
    """Made-up pages: nothing that belongs to the article is lost or cut."""
    sources = "".join(f'<li><a href="/{k}">Source {k}</a></li>' for k in range(5))
    body = f"<p>{SENTENCES}</p><p>One <svg><path/></svg> sentence<script>x()</script> with <math><mi>x</mi><mo>=</mo><mn>2</mn></math>.</p><ul>{sources}</ul>"
    want = [SENTENCES.strip(), "One sentence with x=2.", *(f"Source {k}" for k in range(5))]
    for tag, end in (("article", "article"), ("main", "main"), ('div class="c7"', "div")):
        page = f'<body><div class="c1"><ul><li><a href="/">Home</a><li><a href="/n">News</a></ul></div><{tag}>{body}</{end}></body>'
        assert main_text.main_text(page).split("\n\n") == want


def test_pages_whose_names_mean_nothing():
    menu = "".join(f'<li><a href="/{k}">Topic {k}</a></li>' for k in range(8))
    foot = '(c) Example <a href="/p">Privacy policy</a> <a href="/t">Terms of use</a>'
    page = f'<body><div class="a1"><ul>{menu}</ul></div><div class="a2"><h1>Title</h1><p>{SENTENCES}</p><p>Short.</p></div><div class="a3">{foot}</div></body>'
    assert main_text.main_text(page).split("\n\n") == ["Title", SENTENCES.strip(), "Short."]


@pytest.mark.parametrize(
    "name", "reader-comments comments-list sidebar-left left-sidebar site-notice sponsored-content google-ad ad-top main-header article-footer cookie-notice".split()
)
def test_prose_beside_the_article_goes_by_its_name(name):
    page = f'<body><div class="{name}"><p>{SENTENCES}</p></div><div class="no-comments"><h1>Title</h1><p>{SENTENCES * 3}</p></div></body>'
    assert main_text.main_text(page).split("\n\n") == ["Title", (SENTENCES * 3).strip()]


def test_page_texts_keep_every_row(spark):
    rows = [(1, "u", "<p>a b"), (1, None, "<p>a b"), (None, "u", None), (2, "v", "<p>" + "long " * 100_000)]
    found = main_text.page_texts(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    assert sorted((r.page_id or 0, r.n_chars, len(r.text)) for r in found) == [(0, 0, 0), (1, 3, 3), (1, 3, 3), (2, 499_999, 499_999)]


def shingle_weights(words):
    return {s: min(len(s), 255) for s in (" ".join(words[k : k + 5]) for k in range(len(words) - 4))}


@pytest.mark.parametrize("few", [True, False])
def test_leaks_match_brute_force_over_every_window(spark, monkeypatch, few):
    """Made-up passages with more and more words changed, with the benchmark's shingles broadcast and joined."""
    if not few:
        monkeypatch.setattr(decontamination, "MAX_BROADCAST_SHINGLES", 0)
    rng = random.Random(6)
    items = {k: words(rng, rng.choice([20, 35, 60])) for k in range(12)} | {50: words(rng, 3)}
    texts = {}
    for k in range(60):
        passage = list(items[k % 12])
        for at in rng.sample(range(len(passage)), k // 15):
            passage[at] = "changed"
        texts[k] = [*words(rng, rng.randint(0, 30)), *passage, *words(rng, 10)]
    texts |= {70: [*words(rng, 9), *items[50], "end"], 71: items[50][:2]}

    def similarity(item, text):
        if len(item) < 5:
            return float(any(text[k : k + len(item)] == item for k in range(len(text))))
        a, best = shingle_weights(item), 0
        for k in range(len(text) - 4):
            b = shingle_weights(text[k : k + len(item) + 4])
            b = dict(list(b.items())[: len(item) - 4])
            best = max(best, sum(a[s] for s in a.keys() & b.keys()) / sum((a | b).values()))
        return best

    want = {(d, i) for d, text in texts.items() for i, item in items.items() if similarity(item, text) >= 0.8}
    docs = spark.createDataFrame([(d, " ".join(t)) for d, t in texts.items()] + [(None, " ".join(items[0]))] * 2, "doc_id long, text string")
    benchmark = spark.createDataFrame([(i, " ".join(t)) for i, t in items.items()], "item_id long, text string")
    found = [(r.doc_id, r.item_id) for r in decontamination.benchmark_leaks(docs, benchmark).collect()]
    assert set(found) == want | {(None, 0)} and len(found) == len(want) + 1 and 15 < len(want) < 60 and (70, 50) in want
    assert {i for _, i in found} - {50} == {r.item_id for r in decontamination.benchmark_leaks(docs, benchmark, short_items=False).collect()}


def test_leaks_are_found_within_the_threshold_only(spark, empty):
    rng = random.Random(4)
    items = [words(rng, n) for n in (15, 30, 50, 50, 3)]
    benchmark = spark.createDataFrame([*((k, " ".join(w)) for k, w in enumerate(items)), (8, None), (None, "")], "item_id long, text string")
    edited = [*items[2][:49], "other"]
    far = [w if k % 6 else "other" for k, w in enumerate(items[3])]
    rows = [(k, " ".join([*words(rng, 40 * k), *item, *words(rng, 20)])) for k, item in enumerate([*items[:2], edited, far])]
    rows += [(10, ", ".join(items[0]).upper()), (11, None), (12, ""), (13, "a b c"), (14, " ".join(words(rng, 20_000))), rows[1]]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("item_id", F.lit(5))
    found = decontamination.benchmark_leaks(docs, benchmark).collect()
    assert sorted((r.doc_id, r.item_id, r.first_word) for r in found) == [(0, 0, 0), (1, 1, 40), (2, 2, 80), (10, 0, 0)]
    assert all(r.similarity == 1 for r in found if r.doc_id != 2)
    assert decontamination.benchmark_leaks(empty, benchmark).count() == 0
    assert decontamination.benchmark_leaks(docs, benchmark.limit(0)).count() == 0


@pytest.mark.parametrize(
    "weights",
    [[0.5, 0.3, 0.2], [0.9, 0.05, 0.05], [1, 1, 1, 1, 1, 1, 1], [0.7, 0.1, 0.1, 0.1], [0.9996, 0.0004], [k**0.5 for k in range(1, 301)]],
)
def test_every_source_stays_within_one_block_of_its_share(weights):
    share = np.array(weights) / sum(weights)
    blocks = [math.ceil(6_000 * x) for x in share]
    blocks[-1] //= 2  # runs out early; the others then share its turns
    seen, left, target = np.zeros(len(share)), np.array(blocks, float), np.zeros(len(share))
    for s, i in source_mixing.schedule(blocks, weights):
        assert i == seen[s]
        seen[s] += 1
        turn = 1.0
        while turn > 1e-9 and (left > 1e-9).any():  # up to the next source's end, then at new rates
            rate = np.where(left > 1e-9, share, 0)
            rate /= rate.sum()
            step = min(turn, (left[rate > 0] / rate[rate > 0]).min())
            target, left, turn = target + step * rate, left - step * rate, turn - step
        assert np.abs(seen - target).max() < 1 + 1e-5
    assert seen.tolist() == blocks


def test_every_source_has_its_own_share(spark):
    rows = [(k, "x" * 99, f"s{k % 150}") for k in range(3000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    order = source_mixing.mixed_order(docs, block_chars=100).orderBy("turn").collect()
    assert [r.turn for r in order] == list(range(3000))
    assert all(len({r.source for r in order[k : k + 150]}) == 150 for k in range(0, 3000, 150))


def test_mixing_keeps_every_document_and_never_reuses_a_turn(docs, empty):
    order = source_mixing.mixed_order(docs, {"s0": 0.5, "s1": 0.2, "s2": 0.2}, block_chars=1000).collect()
    assert len(order) == docs.count()
    owner = {}
    for r in order:
        lane = r.source if r.source in ("s0", "s1", "s2") else None
        assert owner.setdefault(r.turn, (lane, r.block)) == (lane, r.block)
    mixed = source_mixing.mix(docs, block_chars=1000)
    assert mixed.columns == docs.columns and sorted(map(str, mixed.collect())) == sorted(map(str, docs.collect()))
    assert source_mixing.mixed_order(empty).count() == 0 and source_mixing.mix(empty).count() == 0


def test_token_files_round_trip(spark, docs, empty, tokenizer, tmp_path):
    encode = Encoder(tokenizer)
    files = token_archive.write_tokens(docs, str(tmp_path / "a"), tokenizer, end_id=1)
    rows = token_archive.read_tokens(files).orderBy("start").collect()
    texts = sorted(((r.doc_id is not None, r.doc_id or 0, r.text) for r in docs.collect()), key=lambda x: x[:2])
    at = 0
    for row, (known, doc_id, text) in zip(rows, texts, strict=True):
        ids = [*encode.tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        assert (row.doc_id, row.start, row.n_tokens) == (doc_id if known else None, at, len(ids))
        assert np.frombuffer(row.ids, "<u4").tolist() == ids
        at += len(ids)
    with open(files.first()["file"], "rb") as file, pytest.raises(ValueError, match="another dictionary"):
        token_archive.Reader(file, b"not the dictionary")
    assert token_archive.read_tokens(token_archive.write_tokens(empty, str(tmp_path / "b"), tokenizer)).count() == 0


@pytest.mark.parametrize("doc_id", [None, 5])
def test_dictionary_sample_is_small_whatever_the_ids(spark, tokenizer, tmp_path, monkeypatch, doc_id):
    sizes, train = [], token_archive.train_dictionary
    monkeypatch.setattr(token_archive, "train_dictionary", lambda samples: sizes.append(len(samples)) or train(samples))
    rows = spark.range(8000).select(F.lit(doc_id).cast("long").alias("doc_id"), F.concat(F.lit("ba ko "), F.col("id")).alias("text"))
    token_archive.write_tokens(rows, str(tmp_path / "a"), tokenizer)
    assert 700 < sizes[0] < 1300


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_word_by_word_ids_equal_those_of_whole_texts(name):
    encode = Encoder(os.path.join(os.environ["TOKENIZER_DIR"], name))
    texts = ["It's A.. b, c., _. 3.14. É, é. x", "tab\tand\n\nlines. End.\n", "<|endoftext|>. b", "\x1c a　b \x1d", " ", "İ Σ. ΑΣ", "Don'T. STOP,"]
    for text in texts * 2:
        assert np.frombuffer(encode(text), "<u4").tolist() == encode.tokenizer.encode(text, add_special_tokens=False).ids


def test_length_report_matches_direct_counts(spark, docs, empty, tokenizer):
    sizes = [r.n_tokens for r in token_lengths.token_counts(docs, tokenizer).collect()]
    report = token_lengths.length_report(token_lengths.token_counts(docs, tokenizer)).cache()
    for r in report.collect():
        fit = [n for n in sizes if n <= r.n_tokens]
        assert (r.fit_documents, r.fit_tokens, r.longer_documents) == (len(fit), sum(fit), len(sizes) - len(fit))
        assert r.truncated_tokens == sum(min(n, r.n_tokens) for n in sizes) and r.documents == sizes.count(r.n_tokens)
    for limit in (0, 100, 10**6):
        assert token_lengths.at_limit(report, limit).first()["truncated_tokens"] == sum(min(n, limit) for n in sizes)
    assert token_lengths.quantile_length(report, 0.5).first()[0] == sorted(sizes)[(len(sizes) - 1) // 2]
    assert token_lengths.length_report(token_lengths.token_counts(empty, tokenizer)).count() == 0


def test_shards_are_contiguous_balanced_and_whole(docs, empty):
    rows = sharding.balanced_shards(docs.where("doc_id != 903"), 4).collect()
    texts = [(r.text or "").encode() for r in docs.collect() if r.doc_id not in (None, 903)]
    assert sorted((r.size, r.text_crc32) for r in rows) == sorted((len(t) + 1, zlib.crc32(t)) for t in texts)
    rows.sort(key=lambda r: (r.shard, r.slot))
    ids = [r.doc_id for r in rows if r.doc_id is not None]
    assert ids == sorted(ids)
    target = sum(r.size for r in rows) / 4
    for k in range(4):
        own = [r for r in rows if r.shard == k]
        assert [r.slot for r in own] == list(range(len(own)))
        assert abs(sum(r.size for r in own) - target) <= max(r.size for r in rows)
    assert sharding.balanced_shards(docs, 2).count() == docs.count() and sharding.balanced_shards(empty).count() == 0


def test_archives_round_trip(spark, tmp_path):
    rows = [(1, "a", "x" * 300_000), (2, "b c", "same é"), (5, None, "same é"), (9, "d", "same é"), (3, "e", None), (4, "f", ""), (None, "g", "y")]
    files = warc_archive.write_archives(spark.createDataFrame(rows, "page_id long, url string, html string"), str(tmp_path / "a"))
    found = {r.page_id: r for r in warc_archive.read_archives(files).collect()}
    assert {i: r.refers_to for i, r in found.items()} == {1: None, 2: 9, 5: 9, 9: None, 3: 4, 4: None, None: None}
    for page_id, _, html in rows:
        payload = (html or "").encode()
        assert (found[page_id].payload_bytes, found[page_id].payload_digest) == (len(payload), warc_archive.digest(payload))
        assert found[page_id].payload == (None if found[page_id].refers_to else payload)


def test_members_of_zip_and_zip64_files():
    for wide in (False, True):
        out = io.BytesIO()
        with zipfile.ZipFile(out, "w") as package:
            package.writestr("packed", b"no" * 50, zipfile.ZIP_DEFLATED)
            with package.open(warc_archive.WARC_MEMBER, "w", force_zip64=wide) as file:
                file.write(gzip.compress(b"data"))
            for k in range(70_000 if wide else 3):  # more than 65,535 members need a ZIP64 directory
                package.writestr(f"m{k}", b"")
            package.comment = b"a comment"
        found = warc_archive.members(out)
        assert len(found) == (70_001 if wide else 4)
        member = found[warc_archive.WARC_MEMBER]
        assert gzip.decompress(out.getvalue()[member.start : member.start + member.size]) == b"data"
    with pytest.raises(ValueError, match="not a ZIP"):
        warc_archive.members(io.BytesIO(b"x" * 100))


@pytest.mark.parametrize("few", [keep.MAX_BROADCAST_IDS, 0])
def test_listed_documents_go_and_null_ids_stay(docs, monkeypatch, few):
    monkeypatch.setattr(keep, "MAX_BROADCAST_IDS", few)
    left = keep.without(docs, docs.where("doc_id < 500").select("doc_id"))
    assert left.count() == docs.where("doc_id >= 500 OR doc_id IS NULL").count()


@pytest.mark.parametrize("stored", [True, False])
def test_pipeline_stages_tell_rows_with_equal_or_null_ids_apart(spark, tmp_path, stored):
    rng = random.Random(6)
    a, b, c, d, leak = (" ".join(words(rng, 60)) for _ in range(5))
    spark.createDataFrame([(1, leak)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))

    def left(stage, rows):
        # The last columns have names that the stages might use themselves.
        made = [(i, t, "xx", f"s{k % 2}", 1, "f", 2, 3, 4) for k, (i, t) in enumerate(rows)]
        names = "_row int, _file string, _index int, _gone int, _metadata int"
        docs = spark.createDataFrame(made, f"doc_id long, text string, lang string, source string, {names}")
        if stored:
            docs.write.parquet(folder := str(tmp_path / stage.__name__))
            docs = spark.read.parquet(folder)
        found = stage(spark, docs, str(tmp_path))
        assert found.columns == docs.columns
        return sorted(((r.doc_id, r.text) for r in found.collect()), key=str)

    repeated = [(7, a), (7, a), (None, b), (None, b), (None, c), (3, c), (4, c), (7, d)]
    assert left(corpus_pipeline.drop_near_duplicates, repeated) == sorted([(7, a), (None, b), (3, c), (7, d)], key=str)
    assert left(corpus_pipeline.decontaminate, [(1, leak), (1, a), (None, leak), (None, b)]) == sorted([(1, a), (None, b)], key=str)
    assert left(corpus_pipeline.identify_language, [(1, "!"), (1, a), (None, None), (None, b)]) == sorted([(1, a), (None, b)], key=str)
    assert left(corpus_pipeline.mix_sources, repeated) == sorted(repeated, key=str)


def test_noise_is_rejected_as_no_language(spark):
    rng = random.Random(12)
    rows = [(k, " ".join(words(rng, 40)), "xx") for k in range(20)] + [(90, "qwj fycq wxj qqcj", None), (91, "7 7 7 q", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    assert sorted(r["doc_id"] for r in corpus_pipeline.identify_language(spark, docs, "").collect()) == list(range(20))


@pytest.mark.parametrize("filled", [True, False])
def test_whole_pipeline(spark, tmp_path, filled):
    rng = random.Random(13)
    texts = [" ".join(words(rng, 80)) for _ in range(12)]
    leak = " ".join(words(rng, 60))
    rows = [(k, t, "xx", f"s{k % 3}") for k, t in enumerate(texts)]
    rows += [(50, texts[0], "xx", "s1"), (51, f"{texts[1]} more", "xx", "s1"), (52, leak, "xx", "s0"), (53, None, None, None), (54, "", "xx", "s0")]
    docs = spark.createDataFrame(rows if filled else [], "doc_id long, text string, lang string, source string")
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(1, leak)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    found = corpus_pipeline.run(spark, str(tmp_path)).orderBy("start").collect()
    assert sorted(r["doc_id"] for r in found) == (list(range(12)) if filled else [])
    encode, start = Encoder(corpus_pipeline.tokenizer_file()), 0
    for r in found:
        ids = encode(texts[r["doc_id"]]) + (1).to_bytes(4, "little")
        assert (r["start"], r["n_tokens"], r["ids_crc32"]) == (start, len(ids) // 4, zlib.crc32(ids))
        start += r["n_tokens"]


def test_documents_without_an_id_are_spread_over_token_files(spark, tmp_path):
    docs = spark.range(4000).selectExpr("CASE WHEN id % 2 = 0 THEN id END AS doc_id", "concat('ba ko ', id) AS text")
    merging = "spark.sql.adaptive.coalescePartitions.enabled"  # would put so few documents into one file
    spark.conf.set(merging, "false")
    try:
        files = token_archive.write_tokens(docs, str(tmp_path / "tokens"), corpus_pipeline.tokenizer_file()).collect()
    finally:
        spark.conf.unset(merging)
    assert sum(f["documents"] for f in files) == 4000 and max(f["documents"] for f in files) < 1500
