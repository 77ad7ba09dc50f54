"""Token ids in compressed shards that any document can be read from.

Documents are encoded in order of their ids and cut into blocks.  Re-Pair replaces the frequent pairs of
neighbouring ids of a block by new symbols, round after round.  A block stores its rules, the number of
ids each symbol stands for, and the remaining symbols, so one document is decoded without the others.

The format is a Parquet table, one row a block: ``shard`` and ``block`` in document order; ``doc_ids``
and ``n_tokens`` of its documents; ``rules``, two unsigned 32-bit integers for each new symbol, numbered
from ``first_rule``; ``lengths``, the ids that each new symbol expands to; ``symbols``, the sequence.
"""

from __future__ import annotations

import os
import re
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from textsift.session import run_folder, ship_package

#: Ids in a block before it is closed, and characters of text in a shard.
BLOCK_TOKENS, SHARD_CHARS = 1_000_000, 32_000_000
#: Re-Pair ends where no pair occurs this often.
LEAST_PAIRS = 24

SCHEMA = ("shard int, block int, doc_ids array<long>, n_tokens array<long>, first_rule long, "
          "rules binary, lengths binary, symbols binary")
BLOCKS = pa.schema([("shard", pa.int32()), ("block", pa.int32()), ("doc_ids", pa.list_(pa.int64())),
                    ("n_tokens", pa.list_(pa.int64())), ("first_rule", pa.int64()),
                    ("rules", pa.binary()), ("lengths", pa.binary()), ("symbols", pa.binary())])
#: Texts that are encoded at once.
BATCH_TEXTS = 2_000

#: Chunks of text, and words in them, that a worker remembers before it starts anew.
KNOWN_CHUNKS, KNOWN_WORDS = 2_000_000, 200_000
IDS = pa.large_list(pa.uint32())
#: A chunk that byte-level BPE cuts into a word and the signs behind it.
_PLAIN = re.compile(r"([A-Za-z]+)([!-/:-@\[-`{-~]*)")
#: A space in front of more white space, or at the end.
_WIDE_GAP = r" (?:[\s\v\x1C-\x1F\x{85}\p{Z}]|\z)"


class Encoder:
    """A byte-level BPE tokenizer that encodes each distinct chunk of text once.

    The tokenizer never joins what stands before a single space to what follows, so texts are cut there.
    """

    def __init__(self, path: str) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        # an added token is found in the whole text, before it is cut
        added = [re.escape(t.content) for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.uncut = "|".join([_WIDE_GAP, *added])
        self._forget()

    def _forget(self) -> None:
        self.known, self.ids = pa.array([], pa.string()), pa.array([], IDS)
        self.words: dict[str, list[int]] = {}

    def _encode(self, texts: list[str]) -> list[list[int]]:
        return [c.ids for c in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _word(self, word: str) -> list[int]:
        """Ids of a word or a run of signs, with a space before it written as in the vocabulary."""
        ids = self.words.get(word)
        if ids is None:
            ids = self.words[word] = [t.id for t in self.tokenizer.model.tokenize(word)]
        return ids

    def _learn(self, new: pa.Array) -> None:
        """Remember the ids of chunks, each with the space before it."""
        if len(self.words) > KNOWN_WORDS:
            self.words.clear()
        chunks = new.to_pylist()
        plain = [_PLAIN.fullmatch(c) for c in chunks]
        other = iter(self._encode([" " + c for c, m in zip(chunks, plain) if not m]))
        ids = [self._word("\u0120" + m[1]) + self._word(m[2]) if m else next(other) for m in plain]
        self.known = pa.concat_arrays([self.known, new])
        self.ids = pa.concat_arrays([self.ids, pa.array(ids, IDS)])

    def encode(self, texts: pa.Array) -> list[np.ndarray]:
        """The ids of every text, with no special tokens but those that it spells out."""
        if len(self.known) > KNOWN_CHUNKS:
            self._forget()
        texts = texts.fill_null("")
        whole = pc.match_substring_regex(texts, self.uncut)
        cut = pc.split_pattern(pc.if_else(whole, "", texts), " ")
        chunks = cut.flatten().dictionary_encode()
        starts = cut.offsets.to_numpy()[:-1]
        place = pc.index_in(chunks.dictionary, value_set=self.known)
        new = place.is_null().to_numpy(zero_copy_only=False)
        place = np.where(new, len(self.known) + np.cumsum(new) - 1, place.fill_null(0).to_numpy())
        self._learn(chunks.dictionary.filter(pa.array(new)))
        codes = place[chunks.indices.to_numpy()]
        # no space stands before a text's first chunk
        heads, head_of_text = np.unique(codes[starts], return_inverse=True)
        codes[starts] = len(self.known) + head_of_text
        head_ids = pa.array(self._encode(self.known.take(pa.array(heads)).to_pylist()), IDS)
        rows = pa.concat_arrays([self.ids, head_ids]).take(pa.array(codes))
        encoded = np.split(rows.flatten().to_numpy(), rows.offsets.to_numpy()[starts[1:]])[:len(texts)]
        at = np.flatnonzero(whole.to_numpy(zero_copy_only=False))
        for i, ids in zip(at, self._encode(texts.take(pa.array(at)).to_pylist())):
            encoded[i] = np.array(ids, np.uint32)
        return encoded


@lru_cache(1)
def _encoder(path: str) -> Encoder:
    return Encoder(path)


def compress(ids: np.ndarray, first_rule: int) -> tuple[np.ndarray, np.ndarray]:
    """Rules (pairs of symbols) and the sequence that is left after replacing frequent pairs.

    Each round counts neighbouring pairs and replaces those that occur often enough.  Where two
    replacements would overlap, the more frequent pair stands, so copies of a passage are replaced alike.
    A rare pair never becomes frequent, so later rounds look only at frequent pairs that were left and
    beside new symbols.
    """
    seq, rules, n_rules = ids.astype(np.int64), [], 0
    # a cell of hashed pairs below the least count holds no frequent pair
    cell = (seq[:-1] * 0x9E3779B1 + seq[1:]) & 0xFFFFF
    at = np.flatnonzero((np.bincount(cell) >= LEAST_PAIRS)[cell]) if len(cell) else cell
    while len(at):
        places, pairs = pd.factorize(seq[at] << 32 | seq[at + 1])
        counts = np.bincount(places)
        often = np.flatnonzero(counts >= LEAST_PAIRS)
        # ranks by count, in powers of two, then by hash; 0 for rare pairs
        often = often[np.lexsort((pairs[often] * 0x9E3779B97F4A7C1 & 0xFFFFFFFFFFFF, np.log2(counts[often]).astype(int)))]
        rank = np.zeros(len(pairs), np.int64)
        rank[often] = np.arange(1, len(often) + 1)
        rank = rank[places]
        at, rank = at[rank > 0], rank[rank > 0]
        if not len(at):
            break
        # of equal hits in a row, every second one stands
        first = np.r_[True, (np.diff(at) > 1) | (np.diff(rank) != 0)]
        run = np.arange(len(at)) - np.flatnonzero(first)[np.cumsum(first) - 1]
        hits, rank = at[run % 2 == 0], rank[run % 2 == 0]
        beside = np.diff(hits) == 1
        stands = ~(np.r_[beside & (rank[1:] > rank[:-1]), False] | np.r_[False, beside & (rank[:-1] > rank[1:])])
        hits, rank = hits[stands], rank[stands] - 1
        used = np.bincount(rank, minlength=len(often)) > 0
        rules.append(pairs[often[used]])
        seq[hits] = first_rule + n_rules + (np.cumsum(used) - 1)[rank]
        n_rules += int(used.sum())
        keep, look = np.ones(len(seq), bool), np.zeros(len(seq), bool)
        keep[hits + 1] = False
        look[at] = True
        seq, look = seq[keep], look[keep]
        look[np.maximum(hits - np.arange(len(hits)) - 1, 0)] = True
        look[-1] = False
        at = np.flatnonzero(look)
    pairs = np.concatenate([np.zeros(0, np.int64), *rules])
    return np.stack([pairs >> 32, pairs & 0xFFFFFFFF], 1).astype("<u4"), seq.astype("<u4")


def expanded_lengths(rules: np.ndarray, first_rule: int) -> np.ndarray:
    """How many ids each rule's symbol stands for."""
    lengths = np.zeros(len(rules), np.int64)
    while not lengths.all():
        of = lambda side: np.where(side < first_rule, 1, lengths[np.maximum(side.astype(np.int64) - first_rule, 0)]
                                   if len(rules) else 1)
        left, right = of(rules[:, 0]), of(rules[:, 1])
        lengths = np.where((left > 0) & (right > 0), left + right, 0)
    return lengths.astype("<u4")


def expand(symbols: np.ndarray, rules: np.ndarray, first_rule: int) -> np.ndarray:
    """The ids that a sequence of symbols stands for."""
    seq = symbols.astype(np.int64)
    while len(seq) and (new := seq >= first_rule).any():
        at = np.cumsum(1 + new) - 1 - new
        out = np.empty(len(seq) + int(new.sum()), np.int64)
        pair = rules[seq[new] - first_rule]
        out[at[~new]], out[at[new]], out[at[new] + 1] = seq[~new], pair[:, 0], pair[:, 1]
        seq = out
    return seq.astype("<u4")


def expand_block(symbols: np.ndarray, rules: np.ndarray, lengths: np.ndarray, first_rule: int) -> np.ndarray:
    """The ids of a whole block: every rule is expanded once, then copied wherever its symbol stands."""
    plain, places = np.unique(symbols[symbols < first_rule], return_inverse=True)
    row = symbols.astype(np.int64) - first_rule
    row[row < 0] = len(rules) + places
    ends = np.cumsum(np.r_[0, lengths, np.ones(len(plain), np.int64)])
    ids = np.r_[expand(first_rule + np.arange(len(rules)), rules, first_rule), plain].astype("<u4")
    return pa.LargeListArray.from_arrays(ends, ids).take(pa.array(row)).flatten().to_numpy()


def write_tokens(docs: DataFrame, tokenizer: str, end_id: int, path: str) -> None:
    """Encode every whole text and write the shards below ``path``, documents in ascending doc_id order.

    ``end_id`` closes each document; a null text holds nothing else.  Rows equal in doc_id are separate
    documents next to each other; null ids come first.
    """
    ship_package(docs.sparkSession)
    size = docs.agg(F.sum(F.length("text"))).first()[0] or 0
    shards = (docs.select("doc_id", "text").repartitionByRange(size // SHARD_CHARS + 1, "doc_id")
              .sortWithinPartitions("doc_id").withColumn("shard", F.spark_partition_id()))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(tokenizer)
        first_rule = max(encoder.tokenizer.get_vocab_size(), end_id + 1)
        held_ids, held, held_size, block, shard = [], [], 0, 0, 0

        def closed() -> pa.RecordBatch:
            rules, symbols = compress(np.concatenate(held), first_rule)
            return pa.RecordBatch.from_pylist([{
                "shard": shard, "block": block, "doc_ids": held_ids, "n_tokens": [len(x) for x in held],
                "first_rule": first_rule, "rules": rules.tobytes(),
                "lengths": expanded_lengths(rules, first_rule).tobytes(), "symbols": symbols.tobytes()}], BLOCKS)

        for batch in batches:
            for start in range(0, len(batch), BATCH_TEXTS):
                part = batch.slice(start, BATCH_TEXTS)
                shard = part["shard"][0].as_py()
                for doc_id, ids in zip(part["doc_id"].to_pylist(), encoder.encode(part["text"])):
                    held_ids.append(doc_id)
                    held.append(np.append(ids, np.uint32(end_id)))
                    held_size += len(ids) + 1
                    if held_size >= BLOCK_TOKENS:
                        yield closed()
                        held_ids, held, held_size, block = [], [], 0, block + 1
        if held:
            yield closed()

    shards.mapInArrow(encode, SCHEMA).write.option("compression", "zstd").parquet(path)


def block_documents(row: dict, wanted: set[int] | None = None) -> Iterator[tuple[int | None, np.ndarray]]:
    """doc_id and ids of a block's documents; with ``wanted``, only the symbols they lie in are expanded."""
    rules = np.frombuffer(row["rules"], "<u4").reshape(-1, 2)
    symbols, first = np.frombuffer(row["symbols"], "<u4"), row["first_rule"]
    ends = np.cumsum(row["n_tokens"])
    starts = ends - row["n_tokens"]
    if wanted is None:
        ids = expand_block(symbols, rules, np.frombuffer(row["lengths"], "<u4"), first)
        yield from ((d, ids[a:b]) for d, a, b in zip(row["doc_ids"], starts, ends))
        return
    lengths = np.r_[1, np.frombuffer(row["lengths"], "<u4")].astype(np.int64)
    upto = np.cumsum(lengths[np.maximum(symbols.astype(np.int64) - first + 1, 0)])
    for d, a, b in zip(row["doc_ids"], starts, ends):
        if d in wanted:
            lo, hi = np.searchsorted(upto, a, "right"), np.searchsorted(upto, b, "left") + 1
            skip = a - (upto[lo - 1] if lo else 0)
            yield d, expand(symbols[lo:hi], rules, first)[skip:skip + b - a]


def read_documents(blocks: DataFrame, doc_ids: list[int]) -> DataFrame:
    """doc_id and token ids of some documents of a written table, decoding no other document."""
    ship_package(blocks.sparkSession)
    wanted = set(doc_ids)

    def decode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.to_dict("records"):
                yield pd.DataFrame(block_documents(row, wanted), columns=["doc_id", "ids"])

    return (blocks.filter(F.arrays_overlap("doc_ids", F.array(*[F.lit(d).cast("long") for d in wanted])))
            .mapInPandas(decode, "doc_id long, ids array<long>"))


def token_digest(blocks: DataFrame) -> DataFrame:
    """doc_id, start, n_tokens and ids_crc32 of every document of a written table, from its ids.

    ``start`` counts the ids of all documents before it.  Sizes are summed per shard first, so the
    running sum over shards reads one row a shard and that within a shard one row a block.
    """
    ship_package(blocks.sparkSession)
    n = F.aggregate("n_tokens", F.lit(0).cast("long"), lambda a, x: a + x)
    sizes = blocks.select("shard", "block", n.alias("n"))
    before = lambda w: F.coalesce(F.sum("n").over(w.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    shard_starts = (sizes.groupBy("shard").agg(F.sum("n").alias("n"))
                    .select("shard", before(Window.orderBy("shard")).alias("shard_start")))
    starts = (sizes.withColumn("block_start", before(Window.partitionBy("shard").orderBy("block"))).drop("n")
              .join(shard_starts, "shard")
              .select("shard", "block", (F.col("shard_start") + F.col("block_start")).alias("block_start")))

    def digest(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.to_dict("records"):
                n = np.asarray(row["n_tokens"], np.int64)
                yield pd.DataFrame({
                    "shard": row["shard"], "block": row["block"], "offset": np.cumsum(n) - n, "n_tokens": n,
                    "doc_id": pd.array(row["doc_ids"], "Int64"),
                    "ids_crc32": [zlib.crc32(ids.tobytes()) for _, ids in block_documents(row)]})

    rows = blocks.mapInPandas(digest, "shard int, block int, offset long, n_tokens long, doc_id long, ids_crc32 long")
    return (rows.join(starts, ["shard", "block"])
            .select("doc_id", (F.col("block_start") + F.col("offset")).alias("start"), "n_tokens", "ids_crc32",
                    "shard", "block"))


def encode_and_read_back(docs: DataFrame, tokenizer: str, end_id: int) -> DataFrame:
    """Write the token shards of ``docs`` below ``spark.checkpoint.dir`` and digest what they hold."""
    path = run_folder(docs.sparkSession, "tokens", "tokens")
    write_tokens(docs, tokenizer, end_id, path)
    return token_digest(docs.sparkSession.read.parquet(path))
