"""Mixing, sharding, token shards, page texts and the language model on small rows.

All texts and pages are made up for the tests.
"""

import math
import os
import random
import time
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from textsift.llm import katz, mixing, pages, sharding, tokens

DOCS = "doc_id long, text string, source string, shard string"


@pytest.fixture(scope="module")
def docs(spark):
    rng = random.Random(4)
    rows = [(i, " ".join(f"w{rng.randrange(50)}" for _ in range(rng.randrange(1, 60))),
             rng.choice(["a", "a", "a", "b", "c", None]), "clash") for i in range(900)]
    return spark.createDataFrame([*rows, (900, None, "a", "x"), (901, "", "empty", "x"), (5, *rows[5][1:])], DOCS)


def test_targets_are_reached_and_capped(docs):
    rows = mixing.mixing_report(docs).collect()
    sizes, taken = {}, {}
    for r in rows:
        sizes[r.source] = sizes.get(r.source, 0) + r["size"]
        taken[r.source] = taken.get(r.source, 0) + r.taken
        assert r.source_size == pytest.approx(r.source_size) and r.taken <= 2 * r["size"]
    names = sorted((s for s in sizes if s is not None)) + [None]
    weight = {s: (5, 2, 1)[i % 3] for i, s in enumerate(names)}
    left, open_sources, target = 1.5 * sum(sizes.values()), set(names), {}
    while True:
        share = {s: left * weight[s] / sum(weight[o] for o in open_sources) for s in open_sources}
        full = {s for s in open_sources if share[s] > 2 * sizes[s]}
        if not full:
            target |= share
            break
        target |= {s: 2.0 * sizes[s] for s in full}
        left -= sum(2 * sizes[s] for s in full)
        open_sources -= full
    for r in rows:
        assert r.target == pytest.approx(target[r.source])
    assert all(abs(taken[s] - target[s]) <= 60 for s in names)
    mixed = mixing.mix(docs)
    assert mixed.columns == docs.columns and mixed.count() == sum(r.copies for r in rows)
    assert mixing.mixing_report(docs.limit(0)).count() == 0


def test_shards_fit_and_only_full_ones_are_split(docs):
    big = docs.union(docs.sparkSession.createDataFrame([(5000, "x" * 9000, "a", "y")], DOCS))
    rows = sharding.assign(big, 4000).select("doc_id", "shard", "shard_bytes", "shard_fits",
                                             F.coalesce(F.octet_length("text"), F.lit(0)).alias("n")).collect()
    held = {}
    for r in rows:
        held[r.shard] = held.get(r.shard, 0) + r.n
    assert len(rows) == 904 and all(held[r.shard] == r.shard_bytes for r in rows)
    assert {r.doc_id for r in rows if not r.shard_fits} == {5000}
    for shard in held:  # its parent would not have fitted
        assert sum(n for s, n in held.items() if s.startswith(shard[:-1])) > 4000
    assert {r.shard for r in sharding.assign(docs, 1 << 30).collect()} == {"all"}
    assert sharding.assign(docs.limit(0), 10).count() == 0


def test_token_shards_round_trip(spark, docs, work_dir):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    odd = ["  two  spaces \n\n", "日本語 текст  x", "<|endoftext|> it's", "a <|endoftext|> b", "a\x1fb\x85c"] + ["again and again " * 90] * 3
    texts = docs.limit(200).unionByName(
        spark.createDataFrame([(10_000 + i, t, "a", "x") for i, t in enumerate(odd)], DOCS))
    tokens.write_tokens(texts, path, 2, f"{work_dir}/tokens")
    blocks = spark.read.parquet(f"{work_dir}/tokens")
    encoder = Tokenizer.from_file(path)
    expected = {r.doc_id: encoder.encode(r.text or "", add_special_tokens=False).ids + [2] for r in texts.collect()}
    start = 0
    digest = {r.doc_id: r for r in tokens.token_digest(blocks).collect()}
    for doc_id in sorted(expected):
        assert (digest[doc_id].start, digest[doc_id].n_tokens) == (start, len(expected[doc_id]))
        start += len(expected[doc_id])
    some = [3, 10_001, 10_003, 10_006]
    assert {r.doc_id: r.ids for r in tokens.read_documents(blocks, some).collect()} == {d: expected[d] for d in some}


def test_grammar_expands_to_what_it_replaced():
    ids = np.random.default_rng(0).zipf(1.5, 40_000).clip(0, 90).astype(np.uint32)
    for part in (ids, ids[:0], ids[:1], np.full(999, 7, np.uint32)):
        rules, symbols = tokens.compress(part, 100)
        assert (tokens.expand(symbols, rules, 100) == part).all() and len(symbols) <= len(part)
        lengths = tokens.expanded_lengths(rules, 100)
        assert all(len(tokens.expand(np.array([100 + i]), rules, 100)) == n for i, n in enumerate(lengths))


def test_pages_keep_the_article_alone(spark):
    page = lambda body: f"""<!doctype html><title>no</title><style>p{{}}</style><body class=x><header><h1>Site</h1></header>
        <nav><a href=/>Home page</a></nav><div class="cookie-notice">We use cookies</div>{body}
        <div id="comments"><p>First comment of a reader, quite long indeed.</p></div><form>Send</form><footer>&copy; us</footer>"""
    story = '<div class="post-{}"><h2>Head&eacute;</h2><p>One <b>two</b>\n three &lt;4&gt;.<p>Next<br>line, and some more text.<!-- x --></div>'
    rows = [(i, "http://H.example:80/a", page(story.format(i)), "x") for i in range(3)]
    rows += [(3, None, page(story.format(3)), "x"), (4, "http://h.example", None, "x"), (5, "http://h.example", "", "x"),
             (6, "http://h.example", "just text", "x")]
    found = {r.page_id: r.text for r in pages.extract(
        spark.createDataFrame(rows, "page_id long, url string, html string, path string")).collect()}
    story_text = "Headé\n\nOne two three <4>.\n\nNext line, and some more text."
    assert found == {0: story_text, 1: story_text, 2: story_text, 3: story_text, 4: "", 5: "", 6: "just text"}


def test_copies_of_a_long_text_shrink_to_a_few_symbols():
    part = np.tile(np.random.default_rng(1).integers(0, 50_000, 4_999).astype(np.uint32), 30)
    rules, symbols = tokens.compress(part, 50_000)
    assert (tokens.expand(symbols, rules, 50_000) == part).all() and len(symbols) <= 90


@pytest.mark.parametrize("attributes, shown", [
    ('style="overflow:hidden"', True), ('aria-hidden="false"', True), ("data-hidden=x class='hidden id'", True),
    ('data-role="nav" title="class=nav"', True), ("hidden", False), ('id=a HIDDEN=""', False), ("role=navigation", False)])
def test_only_the_attribute_itself_hides_an_element(attributes, shown):
    blocks, _ = pages.page_blocks(f"<body><div {attributes}><p>Some text.</p></div>")
    assert [b.text for b in blocks] == ["Some text."] * shown


LONG, SHORT = "A long paragraph of the story. " * 20, "A short one."


@pytest.mark.parametrize("body", [
    f"<article><h1>Head</h1><div class=content><p>{LONG}<p>{SHORT}</div></article>",
    f"<article><h1>Head</h1><section class=a><p>{LONG}</section><section class=b><p>{SHORT}</section></article>",
    f"<main><h1>Head</h1><article><div><div><p>{LONG}</div><p>{SHORT}</div></article></main>",
    f"<div id=top><h1>Site</h1></div><div class=post><h2>Head</h2><div><div class=text><p>{LONG}<p>{SHORT}</div></div></div>",
    f"<div>Slogan</div><div class=post><h1>Head</h1><div class=a><p>{LONG}</div><p>{SHORT}</div>",
    f"<h1>Head</h1><div class=a><p>{LONG}</div><div class=b><p>{LONG[:-1]}</div><p>{SHORT}"])
def test_nested_articles_are_whole(body):
    text = pages.main_text(f"<body><nav><a href=/>Home</a></nav>{body}<footer>End</footer>", None)
    assert text.split("\n\n") == ["Head", *[LONG.strip()] * body.count(LONG[:-1]), SHORT]


@pytest.mark.parametrize("around", ["<form action=/>{}</form>", "<div class=content-sidebar-wrap>{}<div class=sidebar>Ads</div></div>",
                                    "<div class='page has-sidebar'>{}</div>"])
def test_wrappers_named_like_furniture_keep_the_article(around):
    story = f"<div class=post><h1>Head</h1><p>{LONG}</div><div class=comments><p>{LONG * 3}</div>"
    assert pages.main_text(f"<body>{around.format(story)}<div class=menu>Menu</div>", None).split("\n\n") == ["Head", LONG.strip()]


@pytest.mark.parametrize("piece", ["<div><p>text", "<!", "</p></b>", "<div class=menu>x", "<a \"", "<script "])
def test_broken_markup_takes_time_in_proportion(piece):
    def seconds(n):
        started = time.process_time()
        pages.main_text(piece * n, "html>body>div")
        return time.process_time() - started

    assert min(seconds(40_000) for _ in range(2)) < 8 * max(0.02, min(seconds(10_000) for _ in range(3)))


def plain_discounts(counts):
    n = Counter(counts.values())
    top = 6 * n[6] / n[1]
    turing = {r: ((r + 1) * n[r + 1] / (r * n[r]) - top) / (1 - top) if n[r] and top != 1 else 0 for r in range(1, 6)}
    return {r: t if 0 < t < 1 else 1 - max(0.1, n[1] / (n[1] + 2 * n[2])) / r for r, t in turing.items()}


@pytest.mark.parametrize("sizes", [(4_000_000, 2_000_000), (900, 3_000)])
def test_backoff_scores_match_a_plain_normalised_model(spark, sizes):
    """The model in dictionaries: every context must sum to one, and every text get the same score."""
    rng = random.Random(8)
    texts = [" ".join(f"W{int(rng.paretovariate(0.7)) % 400}" for _ in range(rng.randrange(60))) for _ in range(300)]
    texts += [None, "", " \t", "never seen", "a " * 3000, texts[0], texts[0]]
    sequences = [["\n\n", *(t or "").lower().split(), "\n"] for t in texts]
    learned = [s for i, s in enumerate(sequences) if i % 7 != 2]
    two = Counter(pair for s in learned for pair in zip(s, s[1:]))
    one = Counter(token for s in learned for token in s[1:])
    d1, d2, total = plain_discounts(one), plain_discounts(two), sum(one.values())
    p = {t: n * d1.get(n, 1) / total for t, n in one.items()}
    unknown = 1 - sum(p.values())
    followers = {}
    for (c, t), n in two.items():
        followers.setdefault(c, {})[t] = n
    model = {}
    for c, seen in followers.items():
        kept, whole = sum(n * d2.get(n, 1) for n in seen.values()), sum(seen.values())
        whole += kept > whole - 1e-6
        backoff = (1 - kept / whole) / (1 - sum(p[t] for t in seen))
        model[c] = {t: n * d2.get(n, 1) / whole for t, n in seen.items()}, backoff
        assert sum(model[c][0].values()) + backoff * (sum(p[t] for t in p if t not in seen) + unknown) == pytest.approx(1)

    def plain(s):
        direct = [(model.get(c, ({}, 1.0)), t) for c, t in zip(s, s[1:])]
        return sum(math.log10(seen.get(t) or backoff * p.get(t, unknown)) for (seen, backoff), t in direct)

    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, size string")
    rows = katz.score(docs.unionByName(docs.filter("doc_id = 2")), F.col("doc_id") % 7 != 2, *sizes).collect()
    assert len(rows) == len(texts) + 1
    for r in rows:
        s = sequences[r.doc_id]
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(s) - 1, sum(t in one for t in s[1:]), total)
        assert r.score == pytest.approx(plain(s))
        assert r.base_score == pytest.approx(sum(math.log10((one[t] + 1) / (total + len(one) + 1)) for t in s[1:]))


def test_backoff_model_of_nothing(spark, docs):
    assert katz.score(docs.limit(0), F.lit(True)).count() == 0
    rows = katz.score(docs, F.lit(None).cast("boolean")).collect()
    assert len(rows) == 903 and all(r.score == 0 and r.n_known == r.train_tokens == 0 for r in rows)
