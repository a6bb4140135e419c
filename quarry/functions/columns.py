"""Scalar column expressions: integer parsing, words, years, link targets."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters that separate words: space, tab, line feed, carriage return and
# form feed. Vertical tab, no-break space and other Unicode spaces are word
# characters.
WORD_SEPARATORS = "[ \t\n\r\f]+"

# An optional minus sign followed by decimal digits, and nothing else (``\z``
# so that a trailing line break does not pass).
INTEGER_TEXT = r"^-?[0-9]+\z"

# An article link: starts with '.', ends with '.html'; the target is the
# non-empty text after the last '/' and before '.html', without '~'.
ARTICLE_LINK = r"(?s)^\..*/([^/~]+)\.html\z"


def strict_long(text: Column) -> Column:
    """The 64-bit integer written in ``text``, or null.

    Only an optional minus sign and digits are accepted: no spaces, signs,
    decimals or exponents. Values beyond the 64-bit range give null.
    """
    return F.when(text.rlike(INTEGER_TEXT), text.try_cast("bigint"))


def year_of(date_text: Column) -> Column:
    """Integer year from the first four characters of a ``YYYYMMDD`` text."""
    return F.substring(date_text, 1, 4).try_cast("int")


def words(line: Column) -> Column:
    """Array of the words of a line, in order, with no empty entries."""
    trimmed = F.regexp_replace(line, "^" + WORD_SEPARATORS, "")
    return F.filter(F.split(trimmed, WORD_SEPARATORS), lambda w: w != F.lit(""))


def decode_link(href: Column) -> Column:
    """URL-decode an href as UTF-8 ('+' is a space); keep it as is if it fails."""
    return F.coalesce(F.try_url_decode(href), href)


def link_target(href: Column) -> Column:
    """Article name an href points to, or '' if it is not an article link."""
    return F.regexp_extract(decode_link(href), ARTICLE_LINK, 1)


def link_targets(hrefs: Column) -> Column:
    """Article targets of an array of hrefs, in order, non-targets dropped."""
    return F.filter(F.transform(hrefs, link_target), lambda t: t != F.lit(""))
