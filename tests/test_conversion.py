"""Converters, the conversion job's failure rows, and resuming a stopped run."""

from __future__ import annotations

import os
import re
import tempfile

import pytest
from scan_catalog.sources.tables import SCHEMAS

# Made-up stand-ins for scans.
TIFF = b"II*\x00\x08\x00\x00\x00" + b"\x00" * 16
TIFF_BE = b"MM\x00*\x00\x00\x00\x08" + b"\x00" * 16
JPEG_STUB = b"\xff\xd8\xff\xe0\x00\x10JFIF\x00\x01\x01\x00\x00\x01\x00\x01\x00\x00\xff\xd9"
JPEG_REAL = (
    b"\xff\xd8\xff\xe0\x00\x10JFIF\x00\x01\x01\x00\x00\x01\x00\x01\x00\x00"
    b"\xff\xc0\x00\x0b\x08\x00\x20\x00\x30\x01\x01\x11\x00"
    b"\xff\xda\x00\x08\x01\x01\x00\x00\x3f\x00\x00\xff\xd9"
)


def _xref_is_consistent(pdf: bytes) -> bool:
    start = int(re.search(rb"startxref\n(\d+)\n%%EOF", pdf).group(1))
    table = pdf[start:].split(b"trailer")[0].split(b"\n")[2:]
    offsets = [int(line[:10]) for line in table if line.strip() and not line.endswith(b"f ")]
    return all(re.match(rb"\d+ 0 obj", pdf[off : off + 12]) for off in offsets) and len(offsets) > 0


def _tables(spark, files, outputs):
    f = spark.createDataFrame([(p, len(c) if c is not None else 0, None, c) for p, c in files], SCHEMAS["archive_files"])
    o = spark.createDataFrame(outputs, SCHEMAS["pdf_outputs"])
    return f, o


def _is_scan(content) -> bool:
    return content is not None and (content[:3] == b"\xff\xd8\xff" or content[:4] in (b"II*\x00", b"MM\x00*"))


def _conversion_work(small_dir):
    from scan_catalog.plans.archive import _FILES_SQL
    from tests.conftest import duck

    con = duck(small_dir)
    rows = con.execute(
        f"WITH {_FILES_SQL} SELECT p.rel_path, p.output_path, a.content FROM planned p "
        "JOIN archive_files a USING (rel_path) WHERE p.route = 'convert' AND p.role = 'winner'"
    ).fetchall()
    return {r[0]: (r[1], r[2]) for r in rows}


def _info_entries(pdf: bytes) -> dict[str, str]:
    ref = int(re.search(rb"/Info (\d+) 0 R", pdf).group(1))
    body = re.search(rb"\n%d 0 obj\n<< (.*?) >>\nendobj" % ref, pdf, re.S).group(1)
    return {
        key.decode(): bytes.fromhex(value.decode()).decode("utf-16-be")
        for key, value in re.findall(rb"/(\w+) <FEFF([0-9A-F]*)>", body)
    }


def test_count_files_agrees_with_python_splitext(spark, small_dir):
    from scan_catalog.operators import archive as A
    from scan_catalog.sources.tables import read_table

    files = read_table(spark, small_dir, "archive_files")
    rows = files.select("rel_path", "size").collect()
    scans = {".tif", ".tiff", ".jpg", ".jpeg", ".pdf"}
    matched = sum(os.path.splitext(r["rel_path"].rsplit("/", 1)[-1])[1].lower() in scans for r in rows)
    got = A.count_files(files).collect()[0]
    assert tuple(got) == (len(rows), matched, len(rows) - matched, sum(r["size"] for r in rows))


SEEKING_TOOL = """
import sys
with open(sys.argv[1], "rb") as scan, open(sys.argv[-1], "wb") as pdf:
    scan.seek(-4, 2)
    end = scan.read()
    scan.seek(0)
    pdf.write(b"%PDF-" + end + scan.read(4) + sys.argv[2].encode())
"""
