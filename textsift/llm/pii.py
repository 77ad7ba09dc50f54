"""Find personal data: patterns propose spans, checksums confirm them, nearby words adjust the score."""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import NamedTuple

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from textsift.session import ship_package

#: Kinds in the order in which spans are listed.  The first four need no context to count.
KINDS = ("email", "ip", "card", "phone", "iban", "local_phone", "national_id")

#: Words that make a kind likelier when they stand within ``REACH`` characters of a span.
CONTEXT = {
    "email": "mail email e-mail contact write",
    "ip": "ip address host server login",
    "card": "card visa mastercard amex credit debit payment",
    "phone": "phone tel call mobile cell fax whatsapp",
    "iban": "iban account bank transfer bic swift",
    "local_phone": "phone tel call mobile cell fax whatsapp",
    "national_id": "ssn social security taxpayer",
}
REACH = 40

#: Score of a pattern alone, what a passed checksum adds, and what a context word adds.
PATTERN, CHECKSUM, NEARBY = 0.4, 0.4, 0.2

#: Characters of an account number, without spaces, and the countries that use so many.
IBAN_LENGTHS = {
    15: "NO", 16: "BE", 18: "DK FI FK FO GL NL SD", 19: "MK SI", 20: "AT BA EE KZ LT LU MN XK",
    21: "CH HR LI LV", 22: "BG BH CR DE GB GE IE ME RS VA", 23: "AE GI IL IQ OM SO TL",
    24: "AD CZ ES MD PK RO SA SE SK TN VG", 25: "AO CV GW LY MZ PT ST", 26: "DZ IR IS TR",
    27: "BI BL CF CG CM DJ FR GA GF GP GQ GR IT KM MC MF MG MQ MR NC PF PM RE SM TD TF WF YT",
    28: "AL AZ BF BJ BY CI CY DO GT HN HU LB MA ML NE NI PL SN SV TG", 29: "BR EG PS QA UA",
    30: "JO KW MU YE", 31: "MT SC", 32: "LC", 33: "RU"}

_LOCAL = re.compile(r"[A-Za-z0-9._%+-]")
_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# A run of digits without the three further parts is taken too, so that no run is scanned twice.
_IP = re.compile(r"[0-9]++(\.[0-9]++\.[0-9]++\.[0-9]++)?")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_IBAN = re.compile(r"(?<![A-Za-z0-9])(?=[A-Z]{2}[0-9]{2})(?:" + "|".join(
    f"(?:{'|'.join(countries.split())})[0-9]{{2}}(?:\\x20?[A-Z0-9]){{{length - 4}}}"
    for length, countries in IBAN_LENGTHS.items()) + ")(?![A-Za-z0-9])")
_LOCAL_PHONE = re.compile(r"(?<![0-9+)(-])(?<!\+[0-9]\x20)\(?[2-9][0-9]{2}\)?[\x20.-][2-9][0-9]{2}[\x20.-][0-9]{4}(?![0-9-])")
_NATIONAL_ID = re.compile(r"(?<![0-9-])(?!000|666|9)[0-9]{3}-(?!00)[0-9]{2}-(?!0000)[0-9]{4}(?![0-9-])")
_WORDS = {k: re.compile(r"\b(?:" + "|".join(map(re.escape, v.split())) + r")\b", re.I)
          for k, v in CONTEXT.items()}


class Span(NamedTuple):
    kind: str
    start: int
    end: int
    score: float


def luhn(digits: str) -> bool:
    """Whether the last digit is the right check digit of the others."""
    values = [int(d) for d in reversed(digits)]
    return sum(values[::2] + [d * 2 - 9 * (d > 4) for d in values[1::2]]) % 10 == 0


def mod97(iban: str) -> bool:
    """Whether an account number, without spaces, leaves 1 when divided by 97."""
    return int("".join(str(int(c, 36)) for c in iban[4:] + iban[:4])) % 97 == 1


def _emails(text: str) -> Iterator[tuple[int, int]]:
    free, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > free and _LOCAL.match(text, start - 1):
            start -= 1
        domain = _DOMAIN.match(text, at) if start < at else None
        if domain:
            free = domain.end()
            yield start, free
        at = text.find("@", domain.end() if domain else at + 1)


def _ibans(text: str) -> Iterator[tuple[int, int]]:
    """Account numbers as long as their country's, whatever follows; a failed one may hide the next."""
    m = _IBAN.search(text)
    while m:
        valid = mod97(m[0].replace(" ", ""))
        if valid:
            yield m.span()
        m = _IBAN.search(text, m.end() if valid else m.start() + 1)


def find_spans(text: str | None, least_score: float = 0.55) -> list[Span]:
    """All personal data of a text, by kind and place; offsets are code points, the end is exclusive.

    E-mail and IP addresses, card numbers and international phone numbers always count once their
    validator agrees.  Account numbers need their checksum.  Local phone numbers and national ids have
    none and need a context word.  A null or empty text has no spans.
    """
    if not text:
        return []
    found = [("email", a, b, False) for a, b in _emails(text)]
    found += [("ip", m.start(), m.end(), False) for m in _IP.finditer(text)
              if m[1] and all(len(p) < 4 and int(p or 0) < 256 for p in re.split(r"\.0*", "." + m[0])[1:])]
    for m in _CARD.finditer(text):
        digits = m[0].replace(" ", "").replace("-", "")
        if 13 <= len(digits) <= 19 and luhn(digits):
            found.append(("card", m.start(), m.end(), True))
    found += [("phone", m.start(), m.end(), False) for m in _PHONE.finditer(text)
              if 9 <= sum(c.isdigit() for c in m[0]) <= 15]
    found += [("iban", a, b, True) for a, b in _ibans(text)]
    taken = [(a, b) for _, a, b, _ in found]
    for kind, pattern in (("local_phone", _LOCAL_PHONE), ("national_id", _NATIONAL_ID)):
        found += [(kind, m.start(), m.end(), False) for m in pattern.finditer(text)
                  if not any(a < m.end() and m.start() < b for a, b in taken)]
    spans = []
    for kind, start, end, checked in found:
        around = text[max(0, start - REACH):start] + " " + text[end:end + REACH]
        score = PATTERN + CHECKSUM * checked + NEARBY * bool(_WORDS[kind].search(around))
        if kind in KINDS[:4] or score >= least_score:
            spans.append(Span(kind, start, end, round(score, 2)))
    return spans


def personal_data(docs: DataFrame) -> DataFrame:
    """doc_id and its ``spans``: an array of (kind, start, end, score), by kind as listed, then start.

    Each row is scanned by itself, so repeated rows repeat; other columns of ``docs`` are ignored.
    """
    ship_package(docs.sparkSession)

    @F.pandas_udf("array<struct<kind:string,start:int,end:int,score:double>>")
    def spans(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: [s._asdict() for s in find_spans(t)])

    return docs.select("doc_id", spans("text").alias("spans"))


def personal_data_digest(docs: DataFrame) -> DataFrame:
    """Counts of the four basic kinds per document, a digest of their places, and all spans as text."""
    def listed(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")

    base = F.filter("spans", lambda s: s.kind.isin(*KINDS[:4]))
    count = lambda kind: F.size(F.filter("spans", lambda s: s.kind == kind)).cast("long")
    return personal_data(docs).select(
        "doc_id", *[count(k).alias(f"n_{k}") for k in KINDS[:4]],
        F.sha2(listed(base), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))
