"""Text normalisation for topic documents.

Three steps, applied in order: lower-case and blank web addresses, blank markdown
punctuation and three HTML entities, then reduce everything outside ``a``-``z`` to
single spaces. All are JVM regular expressions, so they stay inside whole-stage
code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# One non-white-space character, where white space is what Python's str.split
# treats as white space: tab to carriage return, U+001C to U+0020, U+0085 and
# every Unicode separator (no-break space, en quad ... ideographic space).
NOT_SPACE = r"[^\t-\r\x1c-\x20\x85\p{Z}]"

# A run starting with "http" or "www." up to the next white space.
URL_PATTERN = rf"http{NOT_SPACE}+|www\.{NOT_SPACE}+"

ENTITY_PATTERN = "&amp;|&gt;|&lt;"

# Markdown punctuation * _ ~ ` > # [ ] ( ) and the entities &amp; &gt; &lt;.
MARKUP_PATTERN = rf"[*_~`>#\[\]()]|{ENTITY_PATTERN}"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_urls(text: Column | str) -> Column:
    """Lower-case (full Unicode) and replace each URL-like run by one space."""
    lowered = F.lower(_col(text))
    return (F.when(F.contains(lowered, F.lit("http")) | F.contains(lowered, F.lit("www.")),
                   F.regexp_replace(lowered, URL_PATTERN, " ")).otherwise(lowered))


def strip_markup(text: Column | str) -> Column:
    """Replace markdown punctuation and ``&amp;``, ``&gt;``, ``&lt;`` by one space each."""
    return F.regexp_replace(_col(text), MARKUP_PATTERN, " ")


def normalize_text(text: Column | str) -> Column:
    """Lower-case ASCII words separated by single spaces; null stays null.

    Of the markup only the entities need a step of their own: they have letters.
    """
    plain = strip_urls(text)
    cleaned = F.when(F.contains(plain, F.lit("&")), F.regexp_replace(plain, ENTITY_PATTERN, " ")).otherwise(plain)
    return F.trim(F.regexp_replace(cleaned, "[^a-z]+", " "))
