"""Near-duplicate documents by SimHash, with tables of distances to reference fingerprints.

Fingerprints of equal texts are merged first.  Two fingerprints within ``distance`` bits agree on some
``BLOCKS - distance`` of ``BLOCKS`` blocks of bits, so every pair within the radius meets in a bucket
of fingerprints with the same bits there.  In a bucket, a table holds each fingerprint's distances to
reference fingerprints.  Distances to one reference differ by no more than the two fingerprints do, so
a pair is discarded by its largest difference in that table, and only survivors are compared.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from textsift.llm.components import connected_components
from textsift.llm.tables import store
from textsift.session import ship_package

#: Blocks that a fingerprint's 64 bits are cut into, less the distance.
SHARED_BLOCKS = 3
#: Fingerprints of a bucket above which it is cut again, and how often it may be.
CROWDED, MOST_CUTS = 2_048, 2
#: Reference fingerprints: fixed bit patterns drawn from a seeded generator.
REFERENCES = np.random.default_rng(64).integers(0, 2 ** 64, 12, dtype=np.uint64)


def fingerprint(text: str | None, shingle: int = 4) -> int:
    """The SimHash of a text's word shingles; a bit is set if over half of the shingle hashes set it.

    Letters A-Z are lower-cased and words part at ASCII white space.  A shorter text is one shingle, a
    text without words has fingerprint 0.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    size = min(shingle, len(words))
    joined, digest = b" ".join, xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(joined(words[i:i + size]), 42) for i in range(len(words) - size + 1)),
                         np.uint64, len(words) - size + 1)
    ones = np.zeros(64, np.int64)
    for part in np.array_split(hashes, len(hashes) // 65_536 + 1):
        ones += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view(np.uint64)[0])


def fingerprints(docs: DataFrame, shingle: int = 4) -> DataFrame:
    """doc_id and its fingerprint as a signed long."""
    ship_package(docs.sparkSession)

    @F.pandas_udf("long")
    def simhash(texts: pd.Series) -> pd.Series:
        return pd.Series(np.array([fingerprint(t, shingle) for t in texts], np.uint64).view(np.int64))

    return docs.select("doc_id", simhash("text").alias("fingerprint"))


def sparse_pairs(prints: np.ndarray, table: np.ndarray, distance: int) -> tuple[np.ndarray, np.ndarray] | None:
    """Places of all pairs within ``distance``; none for a large bucket or if there are more than a few each."""
    if len(prints) > CROWDED:
        return None
    found, n = [np.zeros((2, 0), int)], 0
    for start in range(0, len(prints), 256):
        rows = table[start:start + 256]
        near = np.ones((len(rows), len(prints)), bool)
        for reference in range(table.shape[1]):
            near &= np.abs(rows[:, reference, None] - table[:, reference]) <= distance
        a, b = np.nonzero(near)
        a += start
        some = (a < b) & (np.bitwise_count(prints[a] ^ prints[b]) <= distance)
        found.append(np.stack([a[some], b[some]]))
        n += int(some.sum())
        if n > 4 * len(prints):
            return None
    a, b = np.concatenate(found, axis=1)
    return a, b


def bucket_links(prints: np.ndarray, distance: int, cuts: int = MOST_CUTS) -> tuple[np.ndarray, np.ndarray]:
    """Links (a, b) that connect the fingerprints of one bucket as all pairs within ``distance`` do.

    A crowded bucket is cut by the bits in which it differs: of ``distance + 1`` blocks of them, two such
    fingerprints share one, so they meet in a smaller bucket.  In a sparse bucket, all of its few links are returned.  A dense bucket is walked from fingerprint to fingerprint.  Each step looks for neighbours only among
    those not yet reached, so a dense group costs one link for each member, not one for each pair.
    """
    if len(prints) > CROWDED and cuts:
        differing = int(np.bitwise_or.reduce(prints ^ prints[0]))
        bits = [1 << b for b in range(64) if differing >> b & 1]
        if len(bits) > distance:
            found = []
            for block in np.array_split(np.array(bits, np.uint64), distance + 1):
                shared = prints & np.bitwise_or.reduce(block)
                order = np.argsort(shared, kind="stable")
                starts = np.flatnonzero(np.diff(shared[order])) + 1
                found += [bucket_links(part, distance, cuts - 1) for part in np.split(prints[order], starts) if len(part) > 1]
            return tuple(np.concatenate([np.zeros(0, np.uint64), *side]) for side in zip(*found)) if found else (prints[:0],) * 2
    table = np.bitwise_count(prints[:, None] ^ REFERENCES).astype(np.int8)
    pairs = sparse_pairs(prints, table, distance)
    if pairs is not None:
        return prints[pairs[0]], prints[pairs[1]]
    order = np.argsort(table[:, 0], kind="stable")
    prints, table = prints[order], table[order]
    left, a, b = np.arange(len(prints)), [], []
    while len(left):
        queue, left = [left[0]], left[1:]
        while queue and len(left):
            at = queue.pop()
            lo, hi = np.searchsorted(table[left, 0], [table[at, 0] - distance, table[at, 0] + distance + 1])
            near = left[lo:hi]
            near = near[np.abs(table[near] - table[at]).max(1, initial=0) <= distance]
            near = near[np.bitwise_count(prints[near] ^ prints[at]) <= distance]
            if len(near):
                a.append(np.full(len(near), prints[at]))
                b.append(prints[near])
                queue += near.tolist()
                left = left[~np.isin(left, near, assume_unique=True)]
    none = np.zeros(0, np.uint64)
    return np.concatenate([none, *a]), np.concatenate([none, *b])


def near_links(prints: DataFrame, distance: int = 4) -> DataFrame:
    """Links a, b between distinct fingerprints that connect all pairs within ``distance`` bits."""
    edges = np.linspace(0, 64, SHARED_BLOCKS + distance + 1).astype(int)
    blocks = [((1 << int(hi)) - 1) ^ ((1 << int(lo)) - 1) for lo, hi in zip(edges, edges[1:])]
    masks = [sum(c) for c in combinations(blocks, SHARED_BLOCKS)]
    signed = lambda x: x - (1 << 64) if x >> 63 else x
    keys = F.explode(F.array(*[
        F.xxhash64(F.lit(i), F.col("fingerprint").bitwiseAND(F.lit(signed(m)))) for i, m in enumerate(masks)]))
    buckets = prints.select("fingerprint", keys.alias("bucket"))
    buckets = buckets.repartition(F.col("bucket")).sortWithinPartitions("bucket")

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held_keys, held = np.zeros(0, np.int64), np.zeros(0, np.uint64)

        def linked(keys: np.ndarray, values: np.ndarray) -> pa.RecordBatch:
            starts = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]]) if len(keys) else np.zeros(0, int)
            sizes = np.diff(np.r_[starts, len(keys)])
            found = [bucket_links(values[s:s + n], distance)
                     for s, n in zip(starts[sizes > 1], sizes[sizes > 1])]
            ab = [np.concatenate([np.zeros(0, np.uint64), *x]).view(np.int64) for x in zip(*found)] or [[], []]
            return pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in ab], ["a", "b"])

        for batch in batches:
            keys = np.concatenate([held_keys, batch.column("bucket").to_numpy()])
            values = np.concatenate([held, batch.column("fingerprint").to_numpy().view(np.uint64)])
            last = np.searchsorted(keys, keys[-1]) if len(keys) else 0  # this bucket may go on
            yield linked(keys[:last], values[:last])
            held_keys, held = keys[last:], values[last:]
        yield linked(held_keys, held)

    return buckets.mapInArrow(link, "a long, b long").distinct()


def near_duplicates(docs: DataFrame, shingle: int = 4, distance: int = 4) -> DataFrame:
    """doc_id, fingerprint (signed long) and component_id, the smallest doc_id reachable by links.

    Fingerprints at most ``distance`` bits apart are linked.  Null and empty texts share fingerprint 0
    and are linked like any other.  Repeated rows repeat; a null doc_id never names a component unless
    its component has no other.  Other columns of ``docs`` are ignored.
    """
    of_docs = store(fingerprints(docs, shingle), "fingerprints")
    prints = store(of_docs.groupBy("fingerprint").agg(F.min("doc_id").alias("least")), "distinct-fingerprints")
    roots = connected_components(near_links(prints, distance)).withColumnRenamed("node", "fingerprint")
    rooted = store(prints.join(roots, "fingerprint", "left")
                   .withColumn("root", F.coalesce("root", "fingerprint")), "rooted-fingerprints")
    least = rooted.groupBy("root").agg(F.min("least").alias("component_id"))
    classes = store(rooted.join(least, "root").select("fingerprint", "component_id"), "fingerprint-components")
    return of_docs.join(classes, "fingerprint").select("doc_id", "fingerprint", "component_id")


def one_of_each(docs: DataFrame, shingle: int = 4, distance: int = 4) -> DataFrame:
    """The rows of ``docs`` whose id names their component: one document of each near-duplicate group.

    Rows that repeat an id are one document and stay or go together.  Rows without an id stay, since
    no decision can name them.
    """
    gone = store(near_duplicates(docs, shingle, distance).filter("doc_id <> component_id")
                 .select(F.col("doc_id").alias("_gone")).distinct(), "near-duplicates")
    return docs.join(gone, docs["doc_id"] == F.col("_gone"), "left_anti")
