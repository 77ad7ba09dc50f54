"""Katz backoff language model: discounted bigram counts over unigrams, scored token by token.

Counts up to ``LARGE`` are discounted by Good-Turing; the mass this frees in a context goes to the words
not seen there, in proportion to their unigram probability.  The backoff weight makes every context sum
to one exactly.  All words that training never saw are one unknown word, which takes the mass that the
discounts free among the unigrams.

Texts are held in blocks of documents.  A block names each of its distinct n-grams once, by a 64-bit
hash; sorted hashes pack into about five bytes.  Tables partitioned by ranges of the hash add up what
the blocks counted and answer each block in the order in which it asked, so neither the vocabulary nor
the bigrams need fit one task, and a frequent n-gram is one entry a block.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from textsift.llm.tables import GAP, store
from textsift.session import ship_package

#: Counts above this are taken as they are.
LARGE = 5
#: Tokens in a block before it is closed, and tokens of the corpus for each range of hashes.
BLOCK_TOKENS, RANGE_TOKENS = 4_000_000, 2_000_000
#: Hashes of two strings that no word can equal: the end of a text, and what comes before its start.
END, START = "xxhash64('\\n')", "xxhash64('\\n\\n')"
#: What a table holds: counts of unigrams, counts of bigrams, weights of contexts.
UNIGRAMS, BIGRAMS, CONTEXTS = 0, 1, 2


def pack(values: np.ndarray) -> bytes:
    """Numbers of eight bytes, compressed byte position by byte position."""
    planes = np.ascontiguousarray(values).view("u1").reshape(-1, 8).T.tobytes()
    return len(planes).to_bytes(8, "little") + pa.compress(planes, codec="zstd", asbytes=True)


def unpack(data: bytes, kind: str) -> np.ndarray:
    planes = pa.decompress(data[8:], int.from_bytes(data[:8], "little"), codec="zstd", asbytes=True)
    return np.ascontiguousarray(np.frombuffer(planes, "u1").reshape(8, -1).T).view(kind).ravel()


def pack_sorted(keys: np.ndarray) -> bytes:
    return pack(np.diff(keys, prepend=np.uint64(0)))


def unpack_sorted(data: bytes) -> np.ndarray:
    return np.cumsum(unpack(data, "<u8"), dtype=np.uint64)


def token_blocks(docs: DataFrame, trains: F.Column, block_tokens: int) -> DataFrame:
    """Blocks of whole documents: their distinct tokens and, for each place, which of them stands there."""
    ship_package(docs.sparkSession)
    lower = F.translate(F.coalesce("text", F.lit("")), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    tokens = (docs.select("doc_id", F.coalesce(trains, F.lit(False)).alias("trains"),
                          F.array_remove(F.split(lower, GAP), "").alias("words"))
              .select("doc_id", "trains",
                      F.expr(f"concat(array({START}), transform(words, w -> xxhash64(w)), array({END}))").alias("tokens")))

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        block, held, size = TaskContext.get().partitionId() << 32, [], 0

        def closed() -> pd.DataFrame:
            doc_ids, learns, texts = zip(*held)
            vocabulary, places = np.unique(np.concatenate(texts).view(np.uint64), return_inverse=True)
            return pd.DataFrame([{
                "block": block, "size": size, "doc_ids": [None if pd.isna(d) else int(d) for d in doc_ids],
                "trains": list(learns), "n_tokens": [len(t) - 1 for t in texts],
                "vocabulary": pack_sorted(vocabulary), "places": pack(places.astype("<i8"))}])

        for batch in batches:
            for row in zip(batch["doc_id"], batch["trains"], batch["tokens"]):
                held.append(row)
                size += len(row[2])
                if size >= block_tokens:
                    yield closed()
                    block, held, size = block + 1, [], 0
        if held:
            yield closed()

    return store(tokens.mapInPandas(cut, "block long, size long, doc_ids array<long>, trains array<boolean>, "
                                         "n_tokens array<long>, vocabulary binary, places binary"), "token-blocks")


class Block:
    """The n-grams of a block: ``context`` and ``token`` of every token, as places in ``vocabulary``."""

    def __init__(self, row: dict) -> None:
        self.vocabulary, places = unpack_sorted(row["vocabulary"]), unpack(row["places"], "<i8")
        self.n_tokens = np.asarray(row["n_tokens"], np.int64)
        is_token = np.ones(len(places), bool)
        is_token[np.cumsum(self.n_tokens + 1) - self.n_tokens - 1] = False
        at = np.flatnonzero(is_token)
        self.context, self.token = places[at - 1], places[at]
        self.trains = np.repeat(np.asarray(row["trains"], bool), self.n_tokens)
        hashes = self.vocabulary[self.context] * np.uint64(0x9E3779B97F4A7C15) + self.vocabulary[self.token]
        #: Hashes of the distinct bigrams, a token that ends each, and the bigram of every token.
        self.bigrams, self.example, self.bigram = np.unique(hashes, return_index=True, return_inverse=True)


def _ranges(keys: np.ndarray, bits: int) -> tuple[np.ndarray, list[slice]]:
    """The ranges of hashes that sorted keys fall in, and the keys of each."""
    number = (keys >> np.uint64(64 - bits)).astype(np.int64)
    cuts = np.r_[0, np.flatnonzero(np.diff(number)) + 1, len(keys)]
    return number[cuts[:-1]], [slice(a, b) for a, b in zip(cuts[:-1], cuts[1:])]


ASKED = "kind int, part long, block long, keys binary, counts binary"
ANSWERED = "kind int, part long, block long, answer binary, total long, distinct long, often array<long>"


def count_ngrams(blocks: DataFrame, bits: int) -> DataFrame:
    """Tables of training counts: for each block and range, the count of every n-gram it asked for.

    An answer is twice the count, plus one for the first block that holds the n-gram.  One row of a
    range also has its sum of counts, its distinct n-grams, and how many occur 1, 2, ... times.
    """
    def ask(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.to_dict("records"):
                block = Block(row)
                for kind, keys, found in ((UNIGRAMS, block.vocabulary, block.token), (BIGRAMS, block.bigrams, block.bigram)):
                    counts = np.bincount(found[block.trains], minlength=len(keys))
                    parts, slices = _ranges(keys, bits)
                    yield pd.DataFrame({"kind": kind, "part": parts, "block": row["block"],
                                        "keys": [pack_sorted(keys[s]) for s in slices],
                                        "counts": [pack(counts[s]) for s in slices]})

    def add(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("block")
        keys = [unpack_sorted(k) for k in rows["keys"]]
        _, first, place = np.unique(np.concatenate(keys), return_index=True, return_inverse=True)
        n = np.bincount(place, np.concatenate([unpack(c, "<i8") for c in rows["counts"]])).astype(np.int64)
        answer = 2 * n[place]
        answer[first] += 1
        head = np.arange(len(rows)) == 0
        often = np.bincount(np.minimum(n, LARGE + 2), minlength=LARGE + 2)[1:LARGE + 2].tolist()
        return pd.DataFrame({
            "kind": rows["kind"].to_numpy(), "part": rows["part"].to_numpy(), "block": rows["block"].to_numpy(),
            "answer": [pack(a) for a in np.split(answer, np.cumsum([len(k) for k in keys])[:-1])],
            "total": head * int(n.sum()), "distinct": head * int((n > 0).sum()),
            "often": [often if h else [0] * (LARGE + 1) for h in head]})

    return store(blocks.mapInPandas(ask, ASKED).groupBy("kind", "part").applyInPandas(add, ANSWERED), "ngram-counts")


def discounts(often: list[int]) -> np.ndarray:
    """Katz's factor for each count from 0 to ``LARGE`` + 1 and above, from how many n-grams occur 1, 2, ... times.

    Where the Good-Turing estimate leaves (0, 1), as in small or much copied corpora, the count is
    lowered by the share n1 / (n1 + 2 n2) of one instead.
    """
    n = dict(enumerate(often, 1))
    top = (LARGE + 1) * n[LARGE + 1] / n[1] if n[1] else 1.0
    found = np.ones(LARGE + 2)
    for r in range(1, LARGE + 1):
        turing = ((r + 1) * n[r + 1] / (r * n[r]) - top) / (1 - top) if n[r] and top != 1 else 0.0
        found[r] = turing if 0 < turing < 1 else 1 - max(0.1, n[1] / (n[1] + 2 * n[2]) if n[1] else 0.5) / r
    return found


class Totals(NamedTuple):
    """What holds for the whole model: training tokens, distinct ones, discounts, and the unigrams' mass."""

    tokens: int
    distinct: int
    unigram_discounts: np.ndarray
    bigram_discounts: np.ndarray
    kept: float
    whole: float

    def unigram(self, n: np.ndarray) -> np.ndarray:
        """Probability of tokens that occur ``n`` times; that of the unknown word for none."""
        return np.where(n > 0, discounted(n, self.unigram_discounts), self.whole - self.kept) / self.whole


def discounted(n: np.ndarray, factors: np.ndarray) -> np.ndarray:
    return n * factors[np.minimum(n, LARGE + 1)]


def totals(counts: DataFrame) -> Totals:
    """Sum up the tables of counts."""
    sums = [F.sum(F.col("often")[r]).alias(f"n{r + 1}") for r in range(LARGE + 1)]
    rows = {r["kind"]: r for r in counts.groupBy("kind").agg(
        F.sum("total").alias("total"), F.sum("distinct").alias("distinct"), *sums).collect()}
    often = {kind: [rows[kind][f"n{r}"] if rows else 0 for r in range(1, LARGE + 2)] for kind in (UNIGRAMS, BIGRAMS)}
    tokens, distinct = (rows[UNIGRAMS]["total"], rows[UNIGRAMS]["distinct"]) if rows else (0, 0)
    one = discounts(often[UNIGRAMS])
    kept = float(tokens - sum(r * often[UNIGRAMS][r - 1] * (1 - one[r]) for r in range(1, LARGE + 1)))
    # leaves the unknown word one count at least
    return Totals(tokens, distinct, one, discounts(often[BIGRAMS]), kept, max(tokens, kept + 1))


def _answers(rows: pd.DataFrame, kind: int, dtype: str) -> np.ndarray:
    """What the tables answered a block, in the order of its keys."""
    rows = rows[rows["kind"] == kind].sort_values("part")
    return np.concatenate([unpack(a, dtype) for a in rows["answer"]])


def weigh_contexts(blocks: DataFrame, counts: DataFrame, model: Totals, bits: int) -> DataFrame:
    """Tables of context weights: log10 of what counts are divided by, and the log10 backoff weight.

    The first block that holds a bigram adds it to its context.  A context whose counts are all large
    has no discount to share out, so one count is added to it for the words not seen there.  A context
    that training lacks backs off at no cost.
    """
    def ask(held: pd.DataFrame, answers: pd.DataFrame) -> pd.DataFrame:
        row = held.to_dict("records")[0]
        block, found = Block(row), _answers(answers, BIGRAMS, "<i8")
        n, mine = found >> 1, np.flatnonzero(found & 1)
        context, token = block.context[block.example[mine]], block.token[block.example[mine]]
        p = model.unigram(_answers(answers, UNIGRAMS, "<i8") >> 1)[token] * (n[mine] > 0)
        sums = np.stack([np.bincount(context, w, len(block.vocabulary))
                         for w in (n[mine], discounted(n[mine], model.bigram_discounts), p)], 1)
        parts, slices = _ranges(block.vocabulary, bits)
        return pd.DataFrame({"kind": CONTEXTS, "part": parts, "block": row["block"],
                             "keys": [pack_sorted(block.vocabulary[s]) for s in slices],
                             "counts": [pack(sums[s]) for s in slices]})

    def add(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("block")
        keys = [unpack_sorted(k) for k in rows["keys"]]
        _, place = np.unique(np.concatenate(keys), return_inverse=True)
        sums = np.concatenate([unpack(c, "<f8").reshape(-1, 3) for c in rows["counts"]])
        seen, kept, lower = (np.bincount(place, sums[:, i]) for i in range(3))
        whole = np.where(kept > seen - 1e-6, seen + 1, seen)
        answer = np.stack([np.log10(whole), np.log10((1 - kept / whole) / (1 - lower))], 1)[place]
        return pd.DataFrame({
            "kind": CONTEXTS, "part": rows["part"].to_numpy(), "block": rows["block"].to_numpy(),
            "answer": [pack(a) for a in np.split(answer, np.cumsum([len(k) for k in keys])[:-1])]})

    asked = blocks.groupBy("block").cogroup(counts.groupBy("block")).applyInPandas(ask, ASKED)
    return store(asked.groupBy("part").applyInPandas(add, "kind int, part long, block long, answer binary"), "context-weights")


def score(docs: DataFrame, trains: F.Column, block_tokens: int = BLOCK_TOKENS,
          range_tokens: int = RANGE_TOKENS) -> DataFrame:
    """doc_id, n_tokens, n_known, train_tokens, base_score and score of every document.

    ``score`` is the log10 probability of the text, learned from the rows where ``trains`` holds;
    ``base_score`` that of add-one unigrams.  A null or empty text is its end token.  Repeated rows are
    documents of their own.  Other columns of ``docs`` are ignored.
    """
    blocks = token_blocks(docs, trains, block_tokens)
    size = blocks.agg(F.sum("size")).first()[0] or 0
    bits = max(1, math.ceil(math.log2(size / range_tokens + 1)))
    counts = count_ngrams(blocks, bits)
    model = totals(counts)
    tables = counts.select("kind", "part", "block", "answer")
    weights = weigh_contexts(blocks, tables, model, bits)

    def evaluate(held: pd.DataFrame, answers: pd.DataFrame) -> pd.DataFrame:
        row = held.to_dict("records")[0]
        block = Block(row)
        n_token, n = _answers(answers, UNIGRAMS, "<i8") >> 1, _answers(answers, BIGRAMS, "<i8") >> 1
        whole, backoff = _answers(answers, CONTEXTS, "<f8").reshape(-1, 2).T
        context, token = block.context[block.example], block.token[block.example]
        direct = np.log10(np.maximum(discounted(n, model.bigram_discounts), 1e-300)) - whole[context]
        logp = np.where(n > 0, direct, backoff[context] + np.log10(model.unigram(n_token))[token])
        base = np.log10((n_token + 1) / (model.tokens + model.distinct + 1))
        starts = np.cumsum(block.n_tokens) - block.n_tokens
        per_text = lambda values: np.add.reduceat(values, starts)
        return pd.DataFrame({
            "doc_id": pd.array(row["doc_ids"], "Int64"), "n_tokens": block.n_tokens,
            "n_known": per_text((n_token > 0)[block.token].astype(np.int64)), "train_tokens": model.tokens,
            "base_score": per_text(base[block.token]), "score": per_text(logp[block.bigram])})

    return (blocks.groupBy("block").cogroup(tables.unionByName(weights).groupBy("block"))
            .applyInPandas(evaluate, "doc_id long, n_tokens long, n_known long, train_tokens long, "
                                     "base_score double, score double"))
