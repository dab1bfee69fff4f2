"""Path parsing on Columns: folder, name, stem, extension and output paths.

Catalog paths use backslashes (file share) and archive paths forward slashes;
both separators are accepted. Extensions follow ``os.path.splitext``: the last
dot of the name starts the extension only if a non-dot character comes before
it, so ``.hidden`` has none and ``a.`` has ``.``.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from scan_catalog.functions._col import as_col

# Extensions the conversion treats as scans (compared lower-cased).
SCAN_EXTENSIONS = (".tif", ".tiff", ".jpg", ".jpeg", ".pdf")

# Endings repointed to the PDF mirror when links or catalog paths are rewritten.
REPOINT_EXTENSIONS = (".jpg", ".tif", ".tiff")

_EXTENSION_PATTERN = r"(?s)^\.*[^.].*(\.[^.]*)$"


def file_name(col: Column | str) -> Column:
    """Text after the last ``\\`` or ``/``; the whole text when neither occurs."""
    return F.substring_index(F.substring_index(as_col(col), "/", -1), "\\", -1)


def folder(col: Column | str, none_value: str | None = None) -> Column:
    """Text before the last ``\\`` or ``/``; ``none_value`` (default NULL) when neither occurs."""
    c = as_col(col)
    name_len = F.length(file_name(c))
    parent = c.substr(F.lit(1), F.length(c) - name_len - F.lit(1))
    fallback = F.lit(none_value) if none_value is not None else F.lit(None).cast("string")
    return F.when(name_len < F.length(c), parent).otherwise(fallback)


def archive_folder(col: Column | str) -> Column:
    """Folder of a ``/``-separated relative path: text before the last ``/``, else ``''``."""
    c = as_col(col)
    name_len = F.length(F.substring_index(c, "/", -1))
    return F.when(name_len < F.length(c), c.substr(F.lit(1), F.length(c) - name_len - F.lit(1))).otherwise(F.lit(""))


def extension(name: Column | str) -> Column:
    """Extension of a file name (not a path), as ``os.path.splitext`` defines it; ``''`` if none."""
    return F.regexp_extract(as_col(name), _EXTENSION_PATTERN, 1)


def stem(name: Column | str) -> Column:
    """File name without its extension; trailing spaces are kept."""
    n = as_col(name)
    return n.substr(F.lit(1), F.length(n) - F.length(extension(n)))


def is_scan(ext: Column | str, extensions: Iterable[str] = SCAN_EXTENSIONS) -> Column:
    """True when an extension is one of the scan extensions, in any letter case."""
    return F.lower(as_col(ext)).isin([e.lower() for e in extensions])


def pdf_output_path(rel_path: Column | str, target: str = "pdf") -> Column:
    """Mirror path of an archive file: ``target/`` + folder + ``/`` + stem + ``.pdf``.

    The folder part is left out for files at the archive root; trailing spaces
    of the stem are kept on purpose, as the mirror has always done.
    """
    p = as_col(rel_path)
    name = F.substring_index(p, "/", -1)
    parent = archive_folder(p)
    return F.concat(
        F.lit(target.rstrip("/") + "/"),
        F.when(parent == "", F.lit("")).otherwise(F.concat(parent, F.lit("/"))),
        stem(name),
        F.lit(".pdf"),
    )


def rewrite_extension(col: Column | str, endings: Iterable[str] = REPOINT_EXTENSIONS, new: str = ".pdf") -> Column:
    """Replace a final ``.jpg``, ``.tif`` or ``.tiff`` (any case) by ``.pdf``; other text stays."""
    c = as_col(col)
    lowered = F.lower(c)
    out = None
    for ending in sorted({e.lower() for e in endings}, key=len, reverse=True):
        branch = F.concat(c.substr(F.lit(1), F.length(c) - F.lit(len(ending))), F.lit(new))
        cond = lowered.endswith(ending)
        out = F.when(cond, branch) if out is None else out.when(cond, branch)
    return c if out is None else out.otherwise(c)


def normalize_link(col: Column | str) -> Column:
    """Lower-case a path, use forward slashes and drop the extension of its last component."""
    c = F.translate(F.lower(as_col(col)), "\\", "/")
    name = F.substring_index(c, "/", -1)
    return c.substr(F.lit(1), F.length(c) - F.length(extension(name)))


def is_copy_name(name: Column | str) -> Column:
    """True when a file name without extension ends with ``copy``, ignoring case."""
    return F.lower(stem(name)).endswith("copy")


def share_path(rel_path: Column | str, share_root: str) -> Column:
    """The share path of a ``/``-separated relative path: ``share_root`` plus the path with backslashes."""
    return F.concat(F.lit(share_root), F.translate(as_col(rel_path), "/", "\\"))
