"""Column-to-Column building blocks; all are built-in Spark expressions."""
from scan_catalog.functions.fields import calculate_field
from scan_catalog.functions.geometry import lonlat_to_web_mercator, to_web_mercator
from scan_catalog.functions.paths import (
    REPOINT_EXTENSIONS,
    SCAN_EXTENSIONS,
    archive_folder,
    extension,
    file_name,
    folder,
    is_copy_name,
    is_scan,
    normalize_link,
    pdf_output_path,
    rewrite_extension,
    share_path,
    stem,
)
from scan_catalog.functions.text import html_escape, replace_ignoring_case, strip_prefix, text_key

__all__ = [
    "REPOINT_EXTENSIONS",
    "SCAN_EXTENSIONS",
    "archive_folder",
    "calculate_field",
    "extension",
    "file_name",
    "folder",
    "html_escape",
    "is_copy_name",
    "is_scan",
    "lonlat_to_web_mercator",
    "normalize_link",
    "pdf_output_path",
    "replace_ignoring_case",
    "rewrite_extension",
    "share_path",
    "stem",
    "strip_prefix",
    "text_key",
    "to_web_mercator",
]
