"""Text comparison helpers for catalog names and paths.

The catalog compares paths and document names the way the county's database
collation does: letter case and trailing spaces are ignored, accents are not.
Every join, grouping and ordering on such text goes through ``text_key`` so the
rule lives in one place and stays a plain JVM expression.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from scan_catalog.functions._col import as_col


def text_key(col: Column | str) -> Column:
    """Comparison key: trailing spaces removed, then lower-cased; accents count.

    NULL stays NULL, so a NULL name never matches anything in an equi-join.
    """
    return F.lower(F.rtrim(as_col(col)))


def strip_prefix(col: Column | str, prefix: str) -> Column:
    """Drop ``len(prefix)`` leading characters without checking what they are."""
    c = as_col(col)
    return c.substr(F.lit(len(prefix) + 1), F.greatest(F.length(c) - F.lit(len(prefix)), F.lit(0)))


def regex_literal(text: str) -> str:
    """Escape ``text`` for use as a literal inside a Java or RE2 regular expression."""
    special = set("\\.^$|?*+()[]{}")
    return "".join("\\" + ch if ch in special else ch for ch in text)


def replacement_literal(text: str) -> str:
    """Escape ``text`` for use as a literal replacement in ``regexp_replace``."""
    return text.replace("\\", "\\\\").replace("$", "\\$")


def replace_ignoring_case(col: Column | str, search: str, replacement: str) -> Column:
    """Replace every occurrence of ``search``, matched ignoring letter case, by ``replacement``.

    Everything else in the text is left as it is, NULL included.
    """
    pattern = "(?iu)" + regex_literal(search)
    return F.regexp_replace(as_col(col), pattern, replacement_literal(replacement))


def html_escape(col: Column | str) -> Column:
    """Write &, <, >, " and ' as HTML entities (& first, so entities are not escaped twice)."""
    c = as_col(col)
    for raw, entity in (("&", "&amp;"), ("<", "&lt;"), (">", "&gt;"), ('"', "&quot;"), ("'", "&#x27;")):
        c = F.replace(c, F.lit(raw), F.lit(entity))
    return c
