"""Quality rules whose cutoffs come from the corpus itself.

Every document gets a handful of text measures.  Mergeable quantile sketches summarise each measure
per language and source; a document is rejected where a measure lies far outside the middle half of
its own group.  The fewer documents a group has, the wider its bounds, as its quartiles are less certain.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from textsift.llm.tables import GAP, store

#: measure -> (least distance between quartiles that counts, whether low values are rejected too)
MEASURES = {
    "symbol_rate": (0.04, False),
    "repeat_rate": (0.06, False),
    "dup_line_rate": (0.15, False),
    "upper_rate": (0.05, False),
    "word_length": (0.8, True),
}


def text_measures(docs: DataFrame) -> DataFrame:
    """Word, symbol, line and repetition counts of every whole text, in the row itself.

    Returns doc_id, lang, source, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words and the
    rates of ``MEASURES``.  A null or empty text has no words: its counts are zero, its rates null.
    Other columns of ``docs`` are ignored, whatever their names; repeated rows stay.

    Three-word windows are compared by their 64-bit hashes.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    words = (docs.select("doc_id", "lang", "source", text.alias("text"))
             .withColumn("words", F.array_remove(F.split("text", GAP), ""))
             .withColumn("n_words", F.size("words").cast("long")))
    windows = words.withColumn("windows", F.expr("""
        sort_array(transform(slice(words, 1, greatest(size(words) - 2, 0)), (w, i) ->
            named_struct('h', xxhash64(w, get(words, i + 1), get(words, i + 2)), 'at', i)))"""))
    repeated = windows.withColumn("repeated", F.expr("""
        sort_array(transform(filter(windows, (x, i) ->
            x.h <=> get(windows, i - 1).h or x.h <=> get(windows, i + 1).h), x -> x.at))"""))
    covered = F.expr("""
        aggregate(repeated, named_struct('end', 0, 'n', 0L),
            (a, at) -> named_struct('end', at + 3, 'n', a.n + at + 3 - greatest(a.end, at)), a -> a.n)""")
    lines = repeated.withColumn(
        "lines", F.filter(F.split("text", "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]")))
    counts = lines.select(
        "doc_id", "lang", "source", "n_words",
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        F.length(F.regexp_replace("text", r"[^#*$%&|<>]+", "")).cast("long").alias("n_symbols"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        covered.alias("n_repeat_words"),
        F.length(F.regexp_replace("text", r"\P{Lu}+", "")).alias("n_upper"),
        F.size("lines").alias("n_lines"))
    per = lambda part, whole: F.try_divide(F.col(part), F.col(whole))
    return counts.select(
        "doc_id", "lang", "source", "n_words", "word_chars", "n_symbols", "n_dup_lines",
        "n_repeat_words",
        per("n_symbols", "n_words").alias("symbol_rate"),
        per("n_repeat_words", "n_words").alias("repeat_rate"),
        per("n_dup_lines", "n_lines").alias("dup_line_rate"),
        per("n_upper", "word_chars").alias("upper_rate"),
        per("word_chars", "n_words").alias("word_length"))


def group_fences(measures: DataFrame, reach: float = 3.0, sketch_k: int = 1600) -> DataFrame:
    """Lower and upper bounds of every measure per (lang, source), from quantile sketches.

    A bound lies ``reach`` interquartile distances outside the quartiles, so it moves with the group
    and rejects nothing where all documents are alike.  It is wider by three standard errors of the
    quartiles and their distance, each about that distance over the root of the group's documents.
    """
    sketches = store(measures.groupBy("lang", "source").agg(
        F.count("*").alias("n"),
        *[F.kll_sketch_agg_double(m, F.lit(sketch_k)).alias(m) for m in MEASURES]), "quality-sketches")
    wide = F.lit(reach) + 3 * (reach + 1) / F.sqrt("n")
    fences = []
    for m, (least, low_too) in MEASURES.items():
        low, high = [F.when(F.col(f"{m}_n") > 0, F.kll_sketch_get_quantile_double(m, F.lit(q))) for q in (0.25, 0.75)]
        spread = F.greatest(high - low, F.lit(least)) * wide
        fences.append((high + spread).alias(f"{m}_most"))
        if low_too:
            fences.append((low - spread).alias(f"{m}_least"))
    counted = sketches.select("*", *[F.kll_sketch_get_n_double(m).alias(f"{m}_n") for m in MEASURES])
    return counted.select("lang", "source", *fences)


def judge(docs: DataFrame, min_words: int = 50, max_repeat_percent: int = 50) -> DataFrame:
    """Every document with its measures, ``base_failed`` and ``kept``.

    ``base_failed`` marks texts that are too short or mostly repeat themselves, in any corpus.
    ``kept`` is false for those and for outliers of their language and source; null languages and
    sources form groups of their own.  An empty table gives an empty result.
    """
    measures = store(text_measures(docs), "quality-measures")
    fences = store(group_fences(measures), "quality-fences").select(
        F.col("lang").alias("of_lang"), F.col("source").alias("of_source"),
        *[c for m, (_, low) in MEASURES.items() for c in [f"{m}_most", f"{m}_least"][:1 + low]])
    failed = ((F.col("n_words") < min_words)
              | (100 * F.col("n_repeat_words") > max_repeat_percent * F.col("n_words")))
    fits = F.lit(True)
    for m, (_, low_too) in MEASURES.items():
        fits &= F.col(m) <= F.col(f"{m}_most")
        if low_too:
            fits &= F.col(m) >= F.col(f"{m}_least")
    return (measures
            .join(fences, F.col("lang").eqNullSafe(F.col("of_lang"))
                  & F.col("source").eqNullSafe(F.col("of_source")), "left")
            .select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                    failed.alias("base_failed"),
                    (~failed & F.coalesce(fits, F.lit(False))).alias("kept"),
                    "lang", "source", *MEASURES))
