"""Exact, reproducible splits, samples and shuffles keyed by seeded hashes.

Every row gets ``key = md5("<seed>:<id>")`` (salted for independent draws).
Order by ``(key, id)`` is a pseudo-random order that does not depend on
partitioning, file layout or input order.

Exact sizes without a bottleneck: a window partitioned by a binary label would
run on two tasks, so instead

1. a histogram of rows per (stratum, key bucket) is computed (one aggregate;
   its size is strata x buckets, independent of the data size);
2. per stratum, the quota's boundary bucket is found from the histogram, and
   only the rows of that one bucket are ranked to find the exact threshold key;
3. each row is assigned by comparing its key with its stratum's threshold, a
   row-local expression with no join.

Quotas follow largest-remainder allotment: test size ``t = ceil(f n)``,
training count per label ``floor((n - t) n_c / n)`` plus one for the labels
with the largest remainders (ties to the lower label).
"""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

KEY, BUCKET = "_split_key", "_split_bucket"
ROWS_PER_BUCKET = 1_000_000


def bucket_digits(n_rows: int, rows_per_bucket: int = ROWS_PER_BUCKET) -> int:
    """Hex digits of the key prefix so that a bucket holds about ``rows_per_bucket`` rows.

    At least 3 digits (4,096 buckets), at most 6; the histogram has at most
    (strata x 16^digits) rows, and the one ranked boundary bucket stays small.
    """
    need = max(1.0, n_rows / rows_per_bucket)
    return int(min(6, max(3, math.ceil(math.log(need, 16)))))


def seeded_key(id_col: str, seed: int, salt: str = "") -> Column:
    """``md5("<seed>:<salt>:<id>")`` (or ``md5("<seed>:<id>")`` without a salt)."""
    prefix = f"{seed}:{salt}:" if salt else f"{seed}:"
    return F.md5(F.concat(F.lit(prefix), F.col(id_col).cast("string")))


def _with_keys(df: DataFrame, id_col: str, seed: int, salt: str, hex_digits: int) -> DataFrame:
    key = seeded_key(id_col, seed, salt)
    return (df.withColumn(KEY, key)
              .withColumn(BUCKET, F.conv(F.substring(F.col(KEY), 1, hex_digits), 16, 10).cast("int")))


def stratified_quotas(counts: dict, test_fraction: float) -> dict:
    """Test rows per stratum: ``t = ceil(f n)``; training by largest remainder."""
    n = sum(counts.values())
    if n == 0:
        return {c: 0 for c in counts}
    t = math.ceil(Fraction(str(test_fraction)) * n)
    train_total = n - t
    base = {c: (train_total * m) // n for c, m in counts.items()}
    rem = {c: Fraction(train_total * m, n) - base[c] for c, m in counts.items()}
    missing = train_total - sum(base.values())
    order = sorted(counts, key=lambda c: (-rem[c], _sort_key(c)))
    for c in order[:missing]:
        base[c] += 1
    return {c: counts[c] - base[c] for c in counts}


def _sort_key(value):
    return (value is None, value)


def _thresholds(keyed: DataFrame, id_col: str, strata: str | None,
                quota: dict, hist: dict) -> dict:
    """Per stratum the (key, id) of its quota-th smallest row, or None / 'all'."""
    bounds, cases = {}, []
    for c, k in quota.items():
        buckets = sorted(b for (s, b) in hist if s == c)
        total = sum(hist[(c, b)] for b in buckets)
        if k <= 0:
            bounds[c] = None
            continue
        if k >= total:
            bounds[c] = "all"
            continue
        seen = 0
        for b in buckets:
            if seen + hist[(c, b)] >= k:
                cases.append((c, b, k - seen))
                break
            seen += hist[(c, b)]
    if cases:
        cond = None
        for c, b, _ in cases:
            term = (F.col(BUCKET) == b)
            if strata is not None:
                term = term & (F.col(strata) == F.lit(c))
            cond = term if cond is None else (cond | term)
        part = [F.col(strata)] if strata is not None else [F.lit(0)]
        ranked = (keyed.where(cond)
                  .select(*([strata] if strata else []), id_col, KEY)
                  .withColumn("_rn", F.row_number().over(
                      Window.partitionBy(*part).orderBy(KEY, id_col))))
        need = {c: r for c, _, r in cases}
        for row in ranked.where(F.col("_rn").isin(sorted(set(need.values())))).collect():
            c = row[strata] if strata else None
            if row["_rn"] == need[c]:
                bounds[c] = (row[KEY], row[id_col])
    return bounds


def _member(bounds: dict, strata: str | None, id_col: str, key: Column | None = None) -> Column:
    """Boolean column: the row is among its stratum's smallest keys."""
    key = F.col(KEY) if key is None else key
    ident_col = F.col(id_col)

    def inside(bound):
        if bound is None:
            return F.lit(False)
        if bound == "all":
            return F.lit(True)
        k, ident = bound
        return (key < F.lit(k)) | ((key == F.lit(k)) & (ident_col <= F.lit(ident)))
    if strata is None:
        return inside(bounds.get(None))
    expr = F.lit(False)
    for c, bound in bounds.items():
        expr = F.when(F.col(strata) == F.lit(c), inside(bound)).otherwise(expr)
    return expr


def _histogram(keyed: DataFrame, strata: str | None) -> dict:
    cols = ([strata] if strata else []) + [BUCKET]
    rows = keyed.groupBy(*cols).count().collect()
    return {((r[strata] if strata else None), r[BUCKET]): r["count"] for r in rows}


def split_column(keys: DataFrame, id_col: str, test_fraction: float, seed: int = 42,
                 strata: str | None = None, hex_digits: int | None = None) -> Column:
    """A row-local ``'train'``/``'test'`` expression with exact per-stratum test sizes.

    ``keys`` holds the rows to split (only ``id_col`` and ``strata`` are read).
    The returned expression needs only those two columns, so it can be applied
    to any table with the same rows (for example the feature table) without a
    join.  ``strata=None`` is a plain random split; a null stratum is its own
    stratum.
    """
    keys = keys.select(id_col, *([strata] if strata else []))
    hex_digits = hex_digits or bucket_digits(keys.count())
    keyed = _with_keys(keys, id_col, seed, "", hex_digits)
    hist = _histogram(keyed, strata)
    counts: dict = {}
    for (c, _), m in hist.items():
        counts[c] = counts.get(c, 0) + m
    quota = stratified_quotas(counts, test_fraction)
    bounds = _thresholds(keyed, id_col, strata, quota, hist)
    member = _member(bounds, strata, id_col, key=seeded_key(id_col, seed))
    return F.when(member, F.lit("test")).otherwise(F.lit("train"))


def exact_split(df: DataFrame, id_col: str, test_fraction: float, seed: int = 42,
                strata: str | None = None, split_col: str = "split",
                hex_digits: int | None = None) -> DataFrame:
    """Add ``split`` ('train' / 'test') with exact per-stratum sizes (see :func:`split_column`)."""
    return df.withColumn(split_col, split_column(df, id_col, test_fraction, seed, strata, hex_digits))


def exact_sample(df: DataFrame, id_col: str, size: int, seed: int = 42, salt: str = "sample",
                 hex_digits: int | None = None) -> DataFrame:
    """Exactly ``min(size, n)`` rows without replacement, chosen by a salted seeded hash."""
    keyed = _with_keys(df, id_col, seed, salt, hex_digits or bucket_digits(df.count()))
    hist = _histogram(keyed, None)
    total = sum(hist.values())
    bounds = _thresholds(keyed, id_col, None, {None: min(size, total)}, hist)
    return keyed.where(_member(bounds, None, id_col)).drop(KEY, BUCKET)


def seeded_positions(df: DataFrame, id_col: str, seed: int = 42, position_col: str = "position",
                     hex_digits: int | None = None) -> DataFrame:
    """Number rows 0..n-1 in the pseudo-random order of their seeded keys.

    Ranks are computed per key bucket (many parallel windows) and shifted by
    the bucket's offset from the bucket histogram, a table of at most
    16^hex_digits rows that is broadcast.
    """
    keyed = _with_keys(df, id_col, seed, "", hex_digits or bucket_digits(df.count()))
    counts = keyed.groupBy(BUCKET).count()
    offsets = counts.select(
        BUCKET, (F.sum("count").over(Window.orderBy(BUCKET)) - F.col("count")).alias("_offset"))
    ranked = keyed.withColumn(
        "_rn", F.row_number().over(Window.partitionBy(BUCKET).orderBy(KEY, id_col)))
    return (ranked.join(F.broadcast(offsets), BUCKET)
                  .withColumn(position_col, (F.col("_offset") + F.col("_rn") - 1).cast("long"))
                  .drop(KEY, BUCKET, "_rn", "_offset"))
