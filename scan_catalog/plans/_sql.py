"""Small SQL snippets shared by the DuckDB statements that state what each query returns.

The statements run in DuckDB over the archive's tables registered as views
under their own names; tests compare every query with its statement.
"""

from __future__ import annotations

from scan_catalog.defaults import BASE_URL, SHARE_ROOT
from scan_catalog.functions.text import regex_literal


def key(expr: str) -> str:
    """Comparison key: trailing spaces removed, lower-cased."""
    return f"lower(rtrim({expr}, ' '))"


def name(expr: str) -> str:
    """Text after the last backslash or slash."""
    return f"regexp_extract({expr}, '([^\\\\/]*)$', 1)"


def ext(name_expr: str) -> str:
    """Extension of a file name, as os.path.splitext defines it."""
    return f"regexp_extract({name_expr}, '(?s)^\\.*[^.].*(\\.[^.]*)$', 1)"


def url(expr: str, root: str = SHARE_ROOT, base: str = BASE_URL) -> str:
    """Replace the share root, matched ignoring case, by the web base."""
    return f"regexp_replace({expr}, '(?i){regex_literal(root)}', '{base}', 'g')"


def quote(text: str) -> str:
    return "'" + text.replace("'", "''") + "'"
