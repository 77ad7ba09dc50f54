"""Drop lines that many documents share, such as menus, notices and license text.

Lines are compared by the hash of a normalised form.  Every document counts once for each of its lines, so
a line's count is the number of documents that hold it.  Only positions of dropped lines travel back to the
documents; texts are cut and joined again row by row.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from textsift.llm.tables import store

#: ASCII white space, which doesn't count at either end of a line.
BLANKS = " \t\n\v\f\r"

#: The same as SQL, for up to ``10`` documents and keys of one character or more.
COMMON_LINES_SQL = """
WITH split_docs AS (
    SELECT doc_id, string_split(coalesce(text, ''), chr(10)) AS parts FROM documents
), lines AS (
    SELECT doc_id, unnest(parts) AS line, unnest(range(len(parts))) AS pos FROM split_docs
), keyed AS (
    SELECT *, translate(trim(line, chr(32) || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)),
                        'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS key FROM lines
), common AS (
    SELECT key FROM keyed WHERE length(key) >= 1 GROUP BY key HAVING count(DISTINCT doc_id) >= 10
)
SELECT doc_id, count(*) AS n_lines, count(common.key) AS n_dropped,
       sha256(coalesce(string_agg(line, chr(10) ORDER BY pos) FILTER (common.key IS NULL), '')) AS kept_sha256
FROM keyed LEFT JOIN common USING (key) GROUP BY doc_id
"""


def _line_hashes(text: F.Column, least_chars: int) -> F.Column:
    """One hash for each line, null where its key is too short to count."""
    lowered = F.translate(text, ascii_uppercase, ascii_lowercase)
    keys = F.transform(F.split(lowered, "\n"), lambda line: F.btrim(line, F.lit(BLANKS)))
    return F.transform(keys, lambda key: F.when(F.length(key) >= least_chars, F.xxhash64(key)))


def drop_common_lines(docs: DataFrame, least_docs: int = 10, least_chars: int = 1) -> DataFrame:
    """doc_id, the text without common lines, n_lines before and n_dropped, for every row of ``docs``.

    A line goes from every document if at least ``least_docs`` documents hold its key: the line without
    ASCII white space at its ends and with A-Z in lower case.  Keys under ``least_chars`` characters stay.
    A null or empty text is one empty line.  Every row is a document of its own, also where ids are null
    or repeated.  Other columns are ignored.
    """
    # Id and text together name a row; rows equal in both lose the same lines.
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).withColumn("_key", F.xxhash64("text"))
    hashed = store(texts.select("doc_id", "_key", _line_hashes(F.col("text"), least_chars).alias("hashes")),
                   "line-hashes")
    common = store(hashed.select(F.explode(F.array_distinct("hashes")).alias("hash")).filter("hash is not null")
                   .groupBy("hash").count().filter(F.col("count") >= least_docs).select("hash"), "common-lines")
    gone = store(hashed.select("doc_id", "_key", F.posexplode("hashes").alias("pos", "hash")).join(common, "hash")
                 .groupBy("doc_id", "_key").agg(F.sort_array(F.collect_set("pos")).alias("gone")), "dropped-lines")
    # These grow with the documents, so they are merged with them at every size, never broadcast.
    gone = gone.select(F.col("doc_id").alias("_id"), F.col("_key").alias("_of"), "gone").hint("merge")
    cut = (texts.join(gone, F.col("doc_id").eqNullSafe(F.col("_id")) & (F.col("_key") == F.col("_of")), "left")
           .select("doc_id", F.split("text", "\n").alias("lines"), F.coalesce("gone", F.array()).alias("gone")))
    # What stays are the stretches between dropped positions.
    kept = F.expr("""flatten(transform(sequence(0, size(gone)), i ->
                     slice(lines, coalesce(get(gone, i - 1), -1) + 2,
                           coalesce(get(gone, i), size(lines)) - coalesce(get(gone, i - 1), -1) - 1)))""")
    return cut.select("doc_id", F.array_join(kept, "\n").alias("text"), F.size("lines").cast("long").alias("n_lines"),
                      F.size("gone").cast("long").alias("n_dropped"))
