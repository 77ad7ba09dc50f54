"""Campaigns, linked hosts, telltale terms and the embedding store against plain versions."""

import os
import re
from collections import Counter, defaultdict
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from textsift.operators.embed import HashingSentenceEncoder
from textsift.plans import corpora, reports
from textsift.plans import features as FE


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_campaigns_match_a_plain_grouping(spark, data_root, folder):
    tables = os.path.join(data_root, folder)
    mail = spark.read.parquet(f"{tables}/mail_messages.parquet").select("msg_id", "sender", "sent_at", "label", "body")
    cleaned = mail.select("*", reports.T.clean_email(F.coalesce("body", F.lit(""))).alias("cleaned")).collect()
    groups = defaultdict(list)
    for r in cleaned:
        groups[r.cleaned].append(r)
    expected = [(min(r.msg_id for r in g), len(g), len({r.sender for r in g} - {None}),
                 min((r.sent_at for r in g if r.sent_at), default=None), max((r.sent_at for r in g if r.sent_at), default=None),
                 sum(r.label == 1 for r in g)) for text, g in groups.items() if text and len(g) > 1]
    assert sorted(map(tuple, reports.phishing_campaigns(spark, tables).collect()), key=repr) == sorted(expected, key=repr) != []


def test_one_mass_mailing_is_one_campaign(spark, work_dir):
    # Made-up mail: one text in many spellings that clean alike, from many senders
    at = datetime(2008, 5, 1)
    rows = [(i, f"s{i % 700}" if i % 50 else None, at, f"Verify your ACCOUNT {i} now!", i % 2) for i in range(5000)]
    spark.createDataFrame(rows, "msg_id long, sender string, sent_at timestamp, body string, label int").write.parquet(
        f"{work_dir}/mail_messages.parquet")
    assert [tuple(r) for r in reports.phishing_campaigns(spark, work_dir).collect()] == [
        (0, 5000, len({s for _, s, *_ in rows} - {None}), at, at, 2500)]


@pytest.mark.parametrize("body, hosts", [
    ("HTTP://bank.example@Evil.example.:80/x", ["evil.example"]), ("see https://a.example/http://b.example?q", ["a.example", "b.example"]),
    ("http://http://x.example", ["http", "x.example"]), ("http:// http://. http://@", []), (None, []),
    ("http://a_b-c.example　http://a_b-c.example'", ["a_b-c.example"]), ("xhttps://u:p@q@h.example\\y", ["h.example"])])
def test_link_hosts(spark, body, hosts):
    assert spark.createDataFrame([(body,)], "b string").select(reports.link_hosts(F.col("b"))).first()[0] == hosts


def test_host_report_matches_a_plain_count(spark, sf_small):
    read = lambda name: spark.read.parquet(f"{sf_small}/{name}.parquet").collect()

    def hosts(body):
        found = re.findall(r"""(?i)(?=https?://([^/\\?#<>"'\s]*))""", body or "")
        return {re.match(r"[A-Za-z0-9._-]*", a.rpartition("@")[2])[0].lower().strip(".") for a in found} - {""}

    counts = defaultdict(lambda: [0, set(), 0, set(), set()])
    for r in read("mail_messages"):
        for h in hosts(r.body):
            counts[h][0] += 1
            counts[h][1] |= {r.sender} - {None}
            counts[h][2] += r.label == 1
    phishing = {r.request_id for r in read("request_labels") if r.label == 1}
    for r in read("mail_requests"):
        for h in hosts(r.body):
            counts[h][3].add(r.request_id)
            counts[h][4] |= {r.request_id} & phishing
    expected = {(h, a, len(b), c, len(d), len(e)) for h, (a, b, c, d, e) in counts.items()}
    assert {tuple(r) for r in reports.phishing_link_hosts(spark, sf_small).collect()} == expected


def test_telltale_terms_match_a_plain_count(spark, sf_small):
    wire = corpora.cleaned_news_wire(spark, sf_small).select("label", "cleaned")
    docs = {"news_wire": FE.with_terms(wire, 3), "news_labelled": FE.news_documents(spark, sf_small)}
    expected = []
    for corpus, df in docs.items():
        rows = df.select("label", "terms").collect()
        held = {y: Counter(t for r in rows if r.label == y for t in set(r.terms)) for y in (0, 1)}
        total = Counter(r.label for r in rows)
        scored = defaultdict(list)
        for t in held[0] | held[1]:
            a, b = held[1][t], held[0][t]
            lean, n = a * total[0] - b * total[1], a + b
            below = total[0] * total[1] * n * (len(rows) - n)
            if lean:
                scored[int(lean > 0)].append((-round(len(rows) * lean ** 2 / below if below else 0, 6), t, a, b))
        expected += [(corpus, y, i, t, a, b, -x) for y in (0, 1) for i, (x, t, a, b) in enumerate(sorted(scored[y])[:20], 1)]
    assert sorted(map(tuple, reports.news_telltale_terms(spark, sf_small).collect())) == sorted(expected)
