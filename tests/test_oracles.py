"""Jobs whose result plain SQL can state, compared with that SQL run in DuckDB."""

import datetime
import os

import duckdb
import pytest

from textsift.plans import corpora as C

CASES = [
    (C.corpus_shape, C.CORPUS_SHAPE_SQL),
    (C.class_distribution, C.CLASS_DISTRIBUTION_SQL),
    (C.corpus_preview, C.CORPUS_PREVIEW_SQL),
    (C.numeric_summary, C.NUMERIC_SUMMARY_SQL),
    (C.urgency_rule_confusion, C.URGENCY_CONFUSION_SQL),
    (C.null_counts, C.NULL_COUNTS_SQL),
    (C.strip_punct_digits, C.STRIP_PUNCT_DIGITS_SQL),
    (C.keep_letters, C.KEEP_LETTERS_SQL),
    (C.strip_tags, C.STRIP_TAGS_SQL),
    (C.strip_urls, C.STRIP_URLS_SQL),
    (C.request_resend_report, C.REQUEST_RESEND_SQL),
    (C.request_normalize, C.REQUEST_NORMALIZE_SQL),
]


def _norm(rows):
    def cell(v):
        if isinstance(v, float):
            return round(v, 6)
        if isinstance(v, datetime.datetime):
            return v.replace(tzinfo=None)
        return v
    return sorted((tuple(cell(v) for v in r) for r in rows), key=repr)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job, sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, data_root, folder, job, sql):
    tables = os.path.join(data_root, folder)
    con = duckdb.connect()
    for name in ("news_wire", "news_labelled", "mail_messages", "mail_requests"):
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM '{os.path.join(tables, name)}.parquet'")
    expected = con.execute(sql).fetchall()
    assert _norm(job(spark, tables).collect()) == _norm(expected)
