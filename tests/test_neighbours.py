"""Exact neighbours of sparse and dense vectors against all pairs."""

import numpy as np
import pytest

from textsift.operators import neighbours as N


def all_pairs(train, test, k):
    """(distance, id) of the k nearest training rows of every test row."""
    out = []
    for q in test:
        d = np.round(np.sqrt(((train - q) ** 2).sum(1)), 6)
        out.append([(d[i], i) for i in np.lexsort((np.arange(len(train)), d))[:k]])
    return out


def word_counts(rng, n, width=600, weighted=False):
    """Rows of a few frequent and some rare terms, with empty rows, copies and rows without common terms."""
    rows = np.zeros((n, width))
    for r in rows[: n - n // 10]:
        size = rng.integers(1, 60)
        np.add.at(r, (width * rng.random(size) ** 4).astype(int), 1)
    rows[::17] = rows[1]
    if weighted:
        rows *= np.linspace(0.2, 3, width)
        rows /= np.maximum(np.sqrt((rows ** 2).sum(1, keepdims=True)), 1e-300)
    return rows


def sparse_frame(spark, rows, first=0):
    data = [(first + i, int(i % 3 == 0), np.flatnonzero(r).tolist(), r[r != 0].tolist()) for i, r in enumerate(rows)]
    return spark.createDataFrame(data, "id long, label int, indices array<int>, values array<double>")


@pytest.mark.parametrize("weighted", [False, True])
def test_sparse_neighbours_match_all_pairs(spark, monkeypatch, weighted):
    for name, value in (("INDEX_ROWS", 130), ("PART_ROWS", 250), ("BLOCK_ROWS", 40)):
        monkeypatch.setattr(N, name, value)
    rng = np.random.default_rng(8)
    train, test = word_counts(rng, 700, weighted=weighted), word_counts(rng, 90, weighted=weighted)
    test[3] = 0
    test[4], test[4, 599] = 0, 1 if weighted else 7  # shares no term with most rows
    got = N.nearest(sparse_frame(spark, train), sparse_frame(spark, test, 5000), 3, 600).collect()
    assert {r.id - 5000: [(n.distance, n.id) for n in r.neighbours] for r in got} == dict(enumerate(all_pairs(train, test, 3)))
    assert N.nearest(sparse_frame(spark, train).limit(0), sparse_frame(spark, test), 3, 600).count() == 0


def test_signed_sparse_vectors_match_all_pairs():
    rng = np.random.default_rng(9)
    train, test = [word_counts(rng, n) * rng.choice([-1, 1], (n, 600)) for n in (400, 60)]
    split = lambda r: (np.flatnonzero(r), r[r != 0])
    index = N.TermIndex(np.arange(400), *zip(*map(split, train)), 600)
    for q, expected in zip(test, all_pairs(train, test, 2)):
        for limit in (np.inf, expected[1][0] + N.ROUNDING):
            rows, distances = index.search(*split(q), 2, limit)
            assert sorted(zip(np.round(distances, 6), rows))[:2] == expected


def test_few_rows_are_compared_once_a_distance_is_known():
    rng = np.random.default_rng(10)
    topics = rng.permutation(3000).reshape(60, 50)
    rows = np.zeros((4000, 3000))
    for i, r in enumerate(rows):
        r[rng.choice(topics[i % 60], 15)] = 1
        r[topics[0, :5]] += 0.1  # terms that all rows hold
    rows /= np.sqrt((rows ** 2).sum(1, keepdims=True))
    index = N.TermIndex(np.arange(3900), *zip(*[(np.flatnonzero(r), r[r != 0]) for r in rows[:3900]]), 3000)
    for q, expected in zip(rows[3900:], all_pairs(rows[:3900], rows[3900:], 2)):
        found, distances = index.search(np.flatnonzero(q), q[q != 0], 2, expected[1][0] + 0.05)
        assert sorted(zip(np.round(distances, 6), found))[:2] == expected
    assert index.compared < 0.05 * 100 * 3900


def test_dense_cells_match_all_pairs_and_skip_most_of_them():
    rng = np.random.default_rng(11)
    centres = rng.normal(size=(50, 24)) * 4
    train, test = [np.round(centres[rng.integers(50, size=n)] + rng.normal(size=(n, 24)) * 0.3, 1) for n in (4000, 100)]
    train[::9] = train[0]
    index = N.make_index(np.arange(4000), [np.arange(24)] * 4000, list(train), 24)
    for q, expected in zip(test, all_pairs(train, test, 5)):
        rows, distances = index.search(q, 5, np.inf)
        assert sorted(zip(np.round(distances, 6), rows))[:5] == expected
    assert index.compared < 0.1 * 100 * 4000


@pytest.mark.parametrize("kind", ["counts", "weights", "dense"])
def test_large_blocks_match_all_pairs(spark, monkeypatch, kind):
    """Blocks compared by matrix products, in several pieces, with copies and ties."""
    for name, value in (("INDEX_ROWS", 300), ("PART_ROWS", 400), ("FEW_ROWS", 1), ("PRODUCT_ROWS", 37),
                        ("MATRIX_VALUES", 600 * 110), ("DIFFERENCE_VALUES", 600 * 50)):
        monkeypatch.setattr(N, name, value)
    rng = np.random.default_rng(12)
    if kind == "dense":
        train, test = np.round(rng.normal(size=(900, 20)), 1), np.round(rng.normal(size=(120, 20)), 1)
        train[::7], test[5] = train[0], train[0]
    else:
        train, test = (word_counts(rng, n, weighted=kind == "weights") for n in (900, 120))
    seen = []
    compare = N.Nearest._compare_block
    monkeypatch.setattr(N.Nearest, "_compare_block", lambda self, *a: (seen.append(1), compare(self, *a)))
    near = N.Nearest(*zip(*[(np.flatnonzero(r), r[r != 0]) for r in test]), 3, train.shape[1])
    split = [(np.flatnonzero(r), r[r != 0]) for r in train]
    for at in (slice(0, 2), slice(2, 500), slice(500, 900)):
        near.compare(np.arange(900)[at], np.zeros(900, int)[at], *map(list, zip(*split[at])))
    expected = all_pairs(train, test, 3)
    assert len(seen) > 8 and [[n[:2] for n in near.found(i)] for i in range(120)] == expected


def test_search_sends_few_copies_of_many_rows():
    # One block for all test rows would send each of them to over a hundred parts.
    for n_test, n_train in ((37_500, 112_500), (225_000, 675_000), (100, 2_000_000), (500_000, 1_000)):
        blocks, parts = N.layout(n_test, n_train)
        assert n_test <= blocks * N.BLOCK_ROWS and blocks * parts <= N.MOST_GROUPS
        assert n_test * parts + n_train * blocks <= 12 * (n_test + n_train)
    assert N.layout(0, 0) == (1, 1)
