"""Common lines, the dataset manifest and hard negatives against plain versions.

All texts and vectors are made up for the tests.
"""

import hashlib
import os
import random
from collections import Counter

import duckdb
import numpy as np
import pytest
from pyspark.sql import functions as F

from textsift.llm import jobs, lines, manifest, negatives

DOCS = "doc_id long, text string, source string, lang string, n_chars long, gone string, hash string"


def sha(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def test_common_lines_match_sql(spark, sf_small):
    con = duckdb.connect()
    con.execute(f"CREATE VIEW documents AS SELECT * FROM '{os.path.join(sf_small, 'documents.parquet')}'")
    expected = con.execute(lines.COMMON_LINES_SQL).fetchall()
    got = [tuple(r) for r in jobs.common_lines(spark, sf_small).collect()]
    assert sorted(got) == sorted(expected) and sum(r[2] for r in got) > 0


def test_common_lines_of_odd_texts(spark):
    rng = random.Random(3)
    pool = ["Menu", "menu ", "\tMENU\v", "Über uns", "über uns", "", " ", *[f"line {i}" for i in range(40)]]
    texts = [None, "", "\n", "menu", "\n\nmenu\n", "one\r\ntwo", "x\n" * 5000 + "menu\n" * 5000]
    texts += ["\n".join(rng.choices(pool, k=rng.randrange(1, 9))) for _ in range(80)]
    rows = [(i, t) for i, t in enumerate(texts)] + [(3, "another text\nmenu"), (3, texts[3]), (None, "menu\nno id"), (None, None)]

    def key(line):
        return "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in line.strip(" \t\n\v\f\r"))

    held = Counter(k for _, t in rows for k in {key(x) for x in (t or "").split("\n")})
    expected = []
    for i, t in rows:
        parts = (t or "").split("\n")
        kept = [x for x in parts if not (len(key(x)) >= 1 and held[key(x)] >= 10)]
        expected.append((i, "\n".join(kept), len(parts), len(parts) - len(kept)))
    df = spark.createDataFrame([(i, t, "a", "x", 1, "gone", "hash") for i, t in rows], DOCS)
    got = [tuple(r) for r in lines.drop_common_lines(df).collect()]
    assert sorted(got, key=repr) == sorted(expected, key=repr)
    assert lines.drop_common_lines(df.limit(0)).count() == 0


def plain_tree(digests):
    """Top digest and the steps of every leaf, level by level."""
    below, steps = [[i] for i in range(len(digests))], [[] for _ in digests]
    while len(digests) > 1:
        runs = [range(a, min(a + 16, len(digests))) for a in range(0, len(digests), 16)]
        for run in runs:
            for j in run:
                for leaf in below[j]:
                    steps[leaf].append(("".join(digests[run[0]:j]), "".join(digests[j + 1:run[-1] + 1])))
        digests, below = [sha(*[digests[j] for j in run]) for run in runs], [sum([below[j] for j in run], []) for run in runs]
    return digests[0], steps


@pytest.mark.parametrize("sizes", [{"a": 300, None: 17, "é": 1, "b": 16}, {"a": 1}, {"a": 273},
                                   {f"s{i:02}": 1 for i in range(20)}, {"a": 1, "b": 2}])
def test_manifest_proofs_match_a_plain_tree(spark, sizes):
    docs = [(10 * i, f"text {i}" if i % 5 else None, s, "en", i, "gone", None)
            for i, s in enumerate(s for s, n in sizes.items() for _ in range(n))]
    leaves = spark.createDataFrame(random.Random(1).sample(docs, len(docs)), DOCS).withColumn("leaf", manifest.leaf_digest())
    got = {r.doc_id: r for r in manifest.prove(leaves).withColumn("folded", manifest.fold(F.col("leaf"), F.col("steps"))).collect()}

    written = lambda v: "-" if v is None else f"{len(str(v).encode())}:{v}"
    names = sorted(sizes, key=lambda s: (s is not None, (s or "").encode()))
    of = {s: [d for d in docs if d[2] == s] for s in names}
    trees = {s: plain_tree([sha(*map(written, (d[0], d[2], d[3], d[4], d[1]))) for d in of[s]]) for s in names}
    root, above = plain_tree([trees[s][0] for s in names])
    assert len(got) == len(docs)
    for s, more in zip(names, above):
        for d, steps in zip(of[s], trees[s][1]):
            r = got[d[0]]
            assert (r.subroot, r.root, r.folded) == (trees[s][0], root, root) and r.gone == "gone"
            assert [(x.left.hex(), x.right.hex()) for x in r.steps] == steps + more


def test_manifest_of_nothing_and_of_repeated_rows(spark):
    row = (1, "text", "a", "en", 4, None, None)
    leaves = lambda rows: spark.createDataFrame(rows, DOCS).withColumn("leaf", manifest.leaf_digest())
    assert manifest.prove(leaves([])).count() == 0
    twice = manifest.prove(leaves([row, row, (None, None, None, None, None, None, None)]))
    folded = twice.select((manifest.fold(F.col("leaf"), F.col("steps")) == F.col("root")).alias("ok")).collect()
    assert [r.ok for r in folded] == [True] * 3


def plain_negatives(rows):
    """Every anchor compared with every row."""
    rows = [(i, label, np.floor(256 * np.array(v, float)).astype(int)) for i, v, label in rows
            if i is not None and label is not None and v is not None and all(x is not None and np.isfinite(x) for x in v)]
    found = set()
    for anchor, label, q in (r for r in rows if r[0] % 10 == 0):
        scored = sorted((-int(q[:len(v)] @ v[:len(q)]), i, of) for i, of, v in rows)
        for p, positive, _ in [s for s in scored if s[2] == label and s[1] != anchor][:5]:
            near = [s for s in scored if s[2] != label and 80 * -p <= 100 * -s[0] <= 100 * -p][:5]
            found |= {(anchor, positive, rank, i, -p, -n) for rank, (n, i, _) in enumerate(near, 1)}
    return found


def test_hard_negatives_match_all_pairs(spark, monkeypatch):
    # small trees and parts, so that searches cross several of them
    for name, value in (("TREE_ROWS", 150), ("LEAF_ROWS", 4), ("PART_ROWS", 300), ("BLOCK_ANCHORS", 30)):
        monkeypatch.setattr(negatives, name, value)
    rng = np.random.default_rng(5)
    centres = rng.normal(size=(12, 6))
    rows = [(i, (centres[i % 12] + rng.normal(size=6) * (0.01, 0.3)[i % 2]).tolist(), int(rng.integers(3)))
            for i in range(900)]
    rows += [(1000 + i, [1.0, 0.5, 0.0, 0.0, 0.0, 0.0], i % 2) for i in range(60)]  # ties
    rows += [(2000, None, 1), (2010, [1.0, None], 1), (2020, [float("nan")], 1), (2030, [float("inf")], 1), (2040, [1.0], None),
             (None, [1.0], 1), (2050, [], 1), (2060, [2.0, 1.0], 0), (2070, [-1.0] * 6, 2)]
    df = spark.createDataFrame([(*r, "clash") for r in rows], "vec_id long, embedding array<double>, label int, key string")
    got = [tuple(r) for r in negatives.mine(df, F.col("vec_id") % 10 == 0).collect()]
    assert len(got) == len(set(got)) and set(got) == plain_negatives(rows)
    assert negatives.mine(df.limit(0), F.col("vec_id") % 10 == 0).count() == 0


def test_searches_skip_most_of_a_clustered_tree():
    rng = np.random.default_rng(6)
    vectors = np.round(256 * (np.repeat(rng.normal(size=(40, 16)), 100, 0) + rng.normal(size=(4000, 16)) * 0.01))
    tree = negatives.CoverTree(np.arange(4000), np.zeros(4000, int), vectors)
    read = []

    class Counted(np.ndarray):
        def __getitem__(self, at):
            read.append(at)
            return np.asarray(self)[at]

    tree.ids = tree.ids.view(Counted)
    best = [[]]
    tree.search(vectors[7], np.ones(4000, bool), [(-2 ** 62, 2 ** 62)], 5, best)
    scores = vectors @ vectors[7]
    assert [i for _, i in best[0]] == np.lexsort((np.arange(4000), -scores))[:5].tolist()
    assert sum(s.stop - s.start for s in read if isinstance(s, slice)) < 1000
