"""Text cleaning as ``Column -> Column`` expressions.

Everything here compiles to built-in Spark expressions (regexp_replace,
regexp_extract_all, filter, array_join), so cleaning runs inside the JVM,
row-locally, in the same stage as the scan: no shuffle and no Python worker.

Two cleaners exist because the training and the serving code of the phishing
model differ: training lower-cases first, serving lower-cases last (so an
upper-case ``HTTP://`` link survives serving's case-sensitive URL rule).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from textsift.functions import patterns as P


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def lowercase(c: Column | str) -> Column:
    """Full Unicode lower case, context-sensitive forms (final sigma) included."""
    return F.lower(_col(c))


def strip_dateline(c: Column | str) -> Column:
    """Remove a leading place-and-agency dateline such as ``OSLO (Reuters) - ``."""
    return F.regexp_replace(_col(c), P.DATELINE, "")


def strip_urls_loose(c: Column | str) -> Column:
    """Delete ``http...``/``www...`` runs (news rule, no word boundary needed)."""
    return F.regexp_replace(_col(c), P.URL_LOOSE, "")


def strip_urls_scheme(c: Column | str) -> Column:
    """Delete ``http://`` and ``https://`` runs (email rule, case-sensitive)."""
    return F.regexp_replace(_col(c), P.URL_SCHEME, "")


def strip_tags_line(c: Column | str) -> Column:
    """Delete ``<...>`` markup that stays within one line (news rule)."""
    return F.regexp_replace(_col(c), P.TAG_LINE, "")


def strip_tags_span(c: Column | str) -> Column:
    """Delete ``<...>`` markup that may span lines (email rule)."""
    return F.regexp_replace(_col(c), P.TAG_SPAN, "")


def strip_punct_digits(c: Column | str) -> Column:
    """Delete ASCII punctuation and digits; everything else stays."""
    return F.regexp_replace(_col(c), P.PUNCT_DIGITS, "")


def keep_letters(c: Column | str) -> Column:
    """Keep only ASCII letters (either case) and white space."""
    return F.regexp_replace(_col(c), P.NOT_LETTER_OR_WS, "")


def whitespace_tokens(c: Column | str) -> Column:
    """Split on runs of Unicode white space, dropping empty pieces."""
    return F.regexp_extract_all(_col(c), F.lit(P.NON_WS_RUN), 0)


def split_fused_words(c: Column | str) -> Column:
    """Split cannot, gimme, gonna, gotta, lemme and wanna into two words."""
    return F.regexp_replace(_col(c), P.FUSED_WORD_HEAD, "$1 ")


def drop_stop_words(tokens: Column, min_length: int = 1,
                    stop_words: tuple[str, ...] | list[str] = tuple(P.ENGLISH_STOP_WORDS)) -> Column:
    """Keep tokens that are not stop words and have at least ``min_length`` characters."""
    stop = list(stop_words)
    if min_length > 1:
        return F.filter(tokens, lambda t: ~t.isin(stop) & (F.length(t) >= min_length))
    return F.filter(tokens, lambda t: ~t.isin(stop))


def news_tokens(c: Column | str) -> Column:
    """Token array of the news cleaner (lower, URLs, tags, punctuation, stop words)."""
    s = lowercase(c)
    s = strip_urls_loose(s)
    s = strip_tags_line(s)
    s = strip_punct_digits(s)
    return drop_stop_words(whitespace_tokens(s))


def clean_news(c: Column | str) -> Column:
    """News cleaner: tokens of :func:`news_tokens` joined by single spaces."""
    return F.array_join(news_tokens(c), " ")


def email_letters(c: Column | str, lowercase_first: bool = True) -> Column:
    """The email cleaners' text after markup, URLs and non-letters are gone.

    ``lowercase_first=True`` is the training order (lower, tags, URLs, letters);
    ``False`` is the serving order (tags, URLs, letters, then lower).
    """
    s = _col(c)
    if lowercase_first:
        s = lowercase(s)
        s = strip_tags_span(s)
        s = strip_urls_scheme(s)
        return F.regexp_replace(s, P.NOT_LOWER_OR_WS, "")
    s = strip_tags_span(s)
    s = strip_urls_scheme(s)
    s = keep_letters(s)
    return lowercase(s)


def email_tokens(c: Column | str, lowercase_first: bool = True) -> Column:
    """Token array of the email cleaner: fused words split, stop and short words dropped."""
    s = split_fused_words(email_letters(c, lowercase_first))
    return drop_stop_words(whitespace_tokens(s), min_length=3)


def clean_email(c: Column | str) -> Column:
    """Training-time email cleaner (lower-cases first)."""
    return F.array_join(email_tokens(c, True), " ")


def clean_email_serving(c: Column | str) -> Column:
    """Serving-time email cleaner (lower-cases last)."""
    return F.array_join(email_tokens(c, False), " ")


EMAIL_CLEANERS = {"training": clean_email, "serving": clean_email_serving}


def join_title_text(title: Column | str, text: Column | str) -> Column:
    """``title + ' ' + text`` with nulls as ''; the space always stays."""
    return F.concat(F.coalesce(_col(title), F.lit("")), F.lit(" "),
                    F.coalesce(_col(text), F.lit("")))


def trim_whitespace(c: Column | str) -> Column:
    """Remove leading and trailing Unicode white space (``trim`` keeps tabs)."""
    return F.regexp_replace(_col(c), "^[" + P.WS + "]+|[" + P.WS + r"]+\z", "")


def vectorizer_tokens(c: Column | str) -> Column:
    """Vectorizer tokens: maximal runs of 2+ letters, digits or underscores."""
    return F.regexp_extract_all(_col(c), F.lit(P.VECTORIZER_TOKEN), 0)
