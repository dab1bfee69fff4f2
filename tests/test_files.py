"""File-tree listing, content reads and atomic tree writes on a hand-made tree."""

from __future__ import annotations

import os
from collections import Counter
from scan_catalog.sources.tree import write_file_tree

# Made-up stand-ins for scans: only the leading bytes of each format.
JPEG = b"\xff\xd8\xff\xe0\x00\x10JFIF\x00" + b"\x00" * 20
TIFF = b"II*\x00\x08\x00\x00\x00" + b"\x00" * 20
PDF = b"%PDF-1.4\n%%EOF\n"

TREE = {
    "T1/CS 1.pdf": PDF,
    "T1/CS 2.PDF": PDF + b"2",
    "T1/CS 3.jpg": JPEG,
    "T2/deep/CS 4.tif": TIFF,
    "T2/CS 5 .tif": TIFF,
    "T2/p#%+[1].jpg": JPEG,
    "T2/CS 6.tif": TIFF,
    "T2/CS 6.jpg": JPEG,
    "T2/bad.tif": b"junk",
    "zero.pdf": b"",
    "_u.tif": TIFF,
    ".h.tif": TIFF,
    "_old/z.tif": TIFF,
    "Thumbs.db": b"db",
    "notes.txt": b"n",
    "noext": b"x",
    "a.sd": b"sd",
    "b.SD": b"sd",
    "T1/c.sd": b"sd",
}


def make_tree(root: str) -> None:
    for rel, data in TREE.items():
        path = os.path.join(root, rel)
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "wb") as out:
            out.write(data)


def test_write_file_tree_replaces_and_leaves_no_partial_files(spark, tmp_dir):
    os.makedirs(os.path.join(tmp_dir, "pdf/T1"))
    with open(os.path.join(tmp_dir, "pdf/T1/old.pdf"), "wb"):
        pass
    rows = [("pdf/T1/old.pdf", b"new"), ("pdf/T9/x y.pdf", b"abc"), ("pdf/none.pdf", None)]
    df = spark.createDataFrame(rows, "rel_path string, content binary").repartition(3)
    status = {r["rel_path"]: (r["status"], r["n_bytes"]) for r in write_file_tree(df, tmp_dir).collect()}
    assert status == {"pdf/T1/old.pdf": ("ok", 3), "pdf/T9/x y.pdf": ("ok", 3), "pdf/none.pdf": ("failed", None)}
    with open(os.path.join(tmp_dir, "pdf/T1/old.pdf"), "rb") as f:
        assert f.read() == b"new"
    leftovers = [n for _, _, names in os.walk(tmp_dir) for n in names if n.endswith(".part")]
    assert leftovers == [] and not os.path.exists(os.path.join(tmp_dir, "pdf/none.pdf"))
