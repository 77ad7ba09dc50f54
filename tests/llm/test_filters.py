"""Quality, personal data, toxicity, near duplicates and benchmark passages on small rows.

All texts, names and numbers are made up for the tests.
"""

import random
from collections import Counter

import numpy as np
import pytest

from textsift.llm import decontaminate, neardup, pii, quality, toxicity
from textsift.llm.components import connected_components

DOCS = "doc_id long, text string, lang string, source string, n_words string"


def words(rng, n, vocabulary=400):
    return [f"w{rng.randrange(vocabulary)}" for _ in range(n)]


@pytest.fixture(scope="module")
def odd_texts():
    rng = random.Random(5)
    plain = [" ".join(words(rng, 80)) for _ in range(40)]
    return [None, "", " \n\t", "a b", "a b c a b c x a b c", "x\nx\n \n \nx", "in " * 300, " $# a%\x0bb |",
            " ".join(words(rng, 30_000, 90)), plain[0], *plain]


def frame(spark, texts):
    return spark.createDataFrame([(i, t, "en" if i % 2 else None, "s", "clash") for i, t in enumerate(texts)], DOCS)


def test_text_measures_match_a_plain_count(spark, odd_texts):
    for row in quality.text_measures(frame(spark, odd_texts)).collect():
        text = odd_texts[row.doc_id] or ""
        found = text.split()
        windows = Counter(zip(found, found[1:], found[2:]))
        repeated = {i + k for i, w in enumerate(zip(found, found[1:], found[2:])) if windows[w] > 1 for k in range(3)}
        lines = [x for x in text.split("\n") if x.split()]
        assert (row.n_words, row.word_chars, row.n_repeat_words, row.n_dup_lines, row.n_symbols) == (
            len(found), sum(map(len, found)), len(repeated), len(lines) - len(set(lines)),
            sum(text.count(c) for c in "#*$%&|<>")), row.doc_id


def test_outliers_of_a_group_are_rejected(spark):
    rng = random.Random(1)
    texts = [" ".join(words(rng, 100)) for _ in range(60)] + [" ".join(w + "$$$" for w in words(rng, 100))]
    kept = {r.doc_id for r in quality.judge(frame(spark, texts)).collect() if r.kept}
    assert kept == set(range(60))
    assert quality.judge(frame(spark, texts).limit(0)).count() == 0


@pytest.mark.parametrize("n", [20, 199, 200])
def test_a_source_is_judged_by_its_own_documents(spark, n):
    rng = random.Random(2)
    rows = [(i, " ".join(words(rng, 100)), "en", "prose", "") for i in range(400)]
    rows += [(1000 + i, " ".join(w + "{$x|&y}" for w in words(rng, 100)), "en", "code", "") for i in range(n)]
    odd = (5000, " ".join(words(rng, 100)) + " <$$$>" * 60, "en", "prose", "")
    kept = {r.doc_id for r in quality.judge(spark.createDataFrame([*rows, odd], DOCS)).collect() if r.kept}
    assert kept == {r[0] for r in rows}


def test_distinct_windows_of_a_long_text_do_not_repeat(spark):
    text = " ".join(f"{i * 2654435761 % 2 ** 32:x}" for i in range(1_000_000))
    row = quality.text_measures(frame(spark, [text])).first()
    assert (row.n_words, row.n_repeat_words) == (1_000_000, 0)


def test_long_runs_of_digits_are_no_address_parts():
    assert [s[:3] for s in pii.find_spans("0" * 5000 + ".0.0.1")] == [("ip", 0, 5006)]
    assert pii.find_spans("9" * 5000 + ".0.0.1") == pii.find_spans("1.2.3." + "7" * 5000) == []


def test_personal_data_spans():
    text = "mail a.b@x.example.com_c@y.org, call +1 (415) 555-2671; 10.0.0.256 10.0.0.7 card 4111 1111 1111 1111 x"
    found = [(s.kind, text[s.start:s.end]) for s in pii.find_spans(text)]
    assert found == [("email", "a.b@x.example.com"), ("email", "_c@y.org"), ("ip", "10.0.0.7"),
                     ("card", "4111 1111 1111 1111"), ("phone", "+1 (415) 555-2671")]
    assert pii.mod97("GB82WEST12345698765432") and not pii.mod97("GB83WEST12345698765432")
    assert pii.find_spans(None) == pii.find_spans("1" * 200_000 + "." * 9 + "a" * 200_000) == []


def test_account_numbers_end_where_their_country_says():
    british, german = "GB82 WEST 1234 5698 7654 32", "DE89370400440532013000"
    for text, expected in [(f"{british} BIC DEUTDEFF", [british]), (f"{british} 100 EUR", [british]),
                           (f"{british} {german} {german}", [british, german, german]),
                           (f"GB00 WEST 1234 {german}", [german]), (f"{german}0", []), (f"IBAN {german}.", [german])]:
        assert [text[s.start:s.end] for s in pii.find_spans(text) if s.kind == "iban"] == expected, text


def test_personal_data_digest_keeps_every_row(spark, odd_texts):
    rows = pii.personal_data_digest(frame(spark, odd_texts)).collect()
    assert len(rows) == len(odd_texts) and all(r.spans == "" and r.n_email == 0 for r in rows)


def test_toxicity_finds_held_out_insults(spark):
    rng = random.Random(3)
    rows = [(i, " ".join(words(rng, 40) + (["dolt", "oaf"] if i % 4 == 0 else []))) for i in range(800)]
    docs = spark.createDataFrame([*rows, (None, None)], "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(600)], "doc_id long, toxic int")
    model = toxicity.fit(docs, labels)
    scores = {r.doc_id: r.score for r in toxicity.score(docs, model).collect()}
    assert all((scores[i] >= 0.7) == (i % 4 == 0) for i in range(600, 800)) and 0 <= scores[None] <= 1
    assert toxicity.fit(docs, labels.limit(0)).trees is None
    assert {r.doc_id for r in toxicity.without_toxic(docs, model).collect()} == {None, *(i for i in range(800) if i % 4)}


def test_bucket_links_connect_what_all_pairs_do(spark):
    rng = np.random.default_rng(2)
    seeds = rng.integers(0, 2 ** 63, 60, dtype=np.uint64)
    flips = [np.uint64(sum(1 << int(b) for b in rng.choice(64, rng.integers(0, 6), False))) for _ in range(600)]
    prints = np.unique(np.array([seeds[i % 60] ^ f for i, f in enumerate(flips)]))

    def groups(pairs):
        root = {int(p): int(p) for p in prints.view(np.int64)}
        find = lambda x: x if root[x] == x else find(root[x])
        for a, b in pairs:
            root[max(find(a), find(b))] = min(find(a), find(b))
        return {x: find(x) for x in root}

    near = np.bitwise_count(prints[:, None] ^ prints) <= 4
    expected = groups((int(prints.view(np.int64)[i]), int(prints.view(np.int64)[j])) for i, j in np.argwhere(near))
    table = spark.createDataFrame([(int(p),) for p in prints.view(np.int64)], "fingerprint long")
    links = neardup.near_links(table, 4)
    assert groups(map(tuple, links.collect())) == expected
    roots = {r.node: r.root for r in connected_components(links).collect()}
    assert {x: roots.get(x, x) for x in expected} == expected


def test_crowded_buckets_are_cut_and_lose_no_link():
    rng = np.random.default_rng(4)
    low = np.uint64((1 << 37) - 1)
    far = rng.integers(0, 2 ** 64, 20_000, dtype=np.uint64) & low
    moved = far[:300] ^ (np.uint64(1) << rng.integers(0, 37, 300).astype(np.uint64)) ^ np.uint64(0b111)
    prints = np.unique(np.concatenate([far, moved]))
    a, b = neardup.bucket_links(prints, 4)
    found = {frozenset(p) for p in zip(a.tolist(), b.tolist())}
    assert (np.bitwise_count(a ^ b) <= 4).all()
    assert all(frozenset(p) in found for p in zip(far[:300].tolist(), moved.tolist()))


def test_near_duplicates_of_odd_texts(spark, odd_texts):
    found = {r.doc_id: r for r in neardup.near_duplicates(frame(spark, odd_texts)).collect()}
    assert len(found) == len(odd_texts)
    assert found[0].fingerprint == found[1].fingerprint == 0 and found[2].component_id == 0
    assert found[10].component_id == 9
    kept = {r.doc_id for r in neardup.one_of_each(frame(spark, odd_texts)).collect()}
    assert kept == {r.component_id for r in found.values()}


def test_benchmark_passages_are_found_where_they_are(spark):
    rng = random.Random(9)
    items = [" ".join(words(rng, n, 5000)) for n in (20, 45, 70, 3)]
    changed = items[2].split()
    changed[30] = "other"
    half = " ".join(items[1].split()[:20])
    plain = lambda: " ".join(words(rng, 200, 5000))
    texts = [plain() + " " + items[0].upper() + ". " + plain(), plain() + "\n" + " ".join(changed), plain() + half,
             items[3], None, "", plain(), items[1] + ", " + items[1]]
    benchmark = spark.createDataFrame([*enumerate(items), (8, None), (9, "")], "item_id long, text string")
    found = {(r.doc_id, r.item_id): (round(r.similarity, 2), r.start)
             for r in decontaminate.find_passages(frame(spark, texts), benchmark).collect()}
    assert found == {(0, 0): (1.0, 200), (1, 2): (0.86, 200), (3, 3): (1.0, 0), (7, 1): (1.0, 0)}
    clean = decontaminate.without_passages(frame(spark, texts), benchmark)
    assert {r.doc_id for r in clean.collect()} == {2, 4, 5, 6} and "n_words" in clean.columns


def test_cut_and_edited_passages_are_found(spark):
    rng = random.Random(2)
    items = [[f"w{rng.randrange(10 ** 9)}" for _ in range(59 if i % 2 else 400)] for i in range(120)]
    texts = []
    for i, item in enumerate(items):
        if i % 4 == 1:  # the start alone
            texts.append(item[:52])
        else:  # a run of other words, or of one word, as long as the least similarity allows
            n, at = (2, 20) if i % 2 else (40, 100)
            texts.append(item[:at] + [f"x{i}y{k * (i % 3 > 0)}" for k in range(n)] + item[at + n:])
    benchmark = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(items)], "item_id long, text string")
    found = decontaminate.find_passages(frame(spark, [" ".join(t) for t in texts]), benchmark).collect()
    assert {(r.doc_id, r.item_id) for r in found} == {(i, i) for i in range(120)}
    assert {round(r.similarity, 2) for r in found if r.doc_id % 4 == 1} == {0.87}


def test_passages_match_a_plain_search(spark):
    rng = random.Random(12)
    phrase = words(rng, 30, 10 ** 6)  # stands in every item and in most documents
    items = [[*words(rng, 12 + i % 5, 10 ** 6), *phrase, *words(rng, 4, 10 ** 6)] for i in range(25)] + [phrase, ["la"] * 12]
    texts = [None, "", "la " * 40]
    for i in range(60):
        passage = list(items[i % 27])
        for _ in range(i % 4):
            at = rng.randrange(len(passage))
            passage[at:at + i % 2] = [f"x{i}"]  # a word put in or replaced
        texts.append(" ".join(words(rng, i) + passage + words(rng, 9) + phrase))

    def shingles(found):
        return Counter(tuple(found[i:i + 5]) for i in range(max(len(found) - 4, 1)))

    expected = {}
    for d, text in enumerate(texts):
        held = (text or "").split()
        for i, item in enumerate(items):
            of_item = shingles(item)
            windows = [shingles(held[s:s + len(item)]) for s in range(max(len(held) - len(item), 0) + 1)]
            best = max((w & of_item).total() / (w | of_item).total() for w in windows)
            if best >= 0.8:
                expected[d, i] = round(best, 6)
    benchmark = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(items)], "item_id long, text string")
    found = {(r.doc_id, r.item_id): round(r.similarity, 6) for r in decontaminate.find_passages(frame(spark, texts), benchmark).collect()}
    assert found == expected and len(expected) > 60
    assert decontaminate.find_passages(frame(spark, texts).limit(0), benchmark).count() == 0
    assert decontaminate.find_passages(frame(spark, texts), benchmark.limit(0)).count() == 0
