"""Writing one file per row into a folder tree, from inside executor tasks.

Each file is written under a temporary name beside its target and then
renamed into place, so a reader never sees a partial file and a retried task
simply writes the same file again. Where nobody reads the tree until it is
complete, files can be written in place, which takes half the time for small
ones. Missing folders are created; an existing
(for example empty) file at the target is replaced. Paths go through
``pyarrow.fs``, so the root can be a local folder or any file system Arrow
supports that every executor can reach.
"""

from __future__ import annotations

import posixpath
import uuid

import pyarrow as pa
from pyarrow import fs as pafs
from pyspark.sql import DataFrame
from pyspark.sql import types as T

WRITE_RESULT_SCHEMA = T.StructType(
    [
        T.StructField("rel_path", T.StringType()),
        T.StructField("n_bytes", T.LongType()),
        T.StructField("status", T.StringType()),
        T.StructField("error", T.StringType()),
    ]
)


def resolve(root: str) -> tuple[pafs.FileSystem, str]:
    """File system and base path for a local folder or a URI."""
    if "://" in root:
        return pafs.FileSystem.from_uri(root)
    return pafs.LocalFileSystem(), posixpath.abspath(root)


def write_atomically(filesystem: pafs.FileSystem, target: str, data: bytes) -> None:
    """Write ``data`` to ``target`` via a temporary sibling and a rename; creates folders."""
    parent = posixpath.dirname(target)
    if parent:
        filesystem.create_dir(parent, recursive=True)
    temp = posixpath.join(parent, f".{posixpath.basename(target)}.{uuid.uuid4().hex}.part")
    try:
        with filesystem.open_output_stream(temp) as out:
            out.write(data)
        filesystem.move(temp, target)
    except BaseException:
        # Remove only the temporary file this call created.
        try:
            if filesystem.get_file_info(temp).type != pafs.FileType.NotFound:
                filesystem.delete_file(temp)
        finally:
            raise


def write_in_place(filesystem: pafs.FileSystem, target: str, data: bytes, folders: set[str]) -> None:
    """Write a file of a tree that nobody reads yet; ``folders`` holds the folders this task has made.

    What is already there may be the cut-off file of a failed attempt, so it is replaced by renaming.
    """
    parent = posixpath.dirname(target)
    if parent not in folders:
        filesystem.create_dir(parent, recursive=True)
        folders.add(parent)
    if filesystem.get_file_info(target).type != pafs.FileType.NotFound:
        write_atomically(filesystem, target, data)
        return
    with filesystem.open_output_stream(target) as out:
        out.write(data)


def write_file_tree(
    df: DataFrame, root: str, path_col: str = "rel_path", content_col: str = "content", unread: bool = False
) -> DataFrame:
    """Write each row's ``content`` to ``root/<path_col>`` ('/'-separated); returns one status row per input row.

    ``unread`` says that nobody reads ``root`` before all files are written. Rows
    with NULL content are reported as ``failed`` and write nothing. The
    writes happen when the returned DataFrame is evaluated, once per task
    attempt; save or count it once.
    """

    def write_batches(batches):
        filesystem, base = resolve(root)
        folders: set[str] = set()
        for batch in batches:
            paths = batch.column(path_col).to_pylist()
            contents = batch.column(content_col)
            out = {"rel_path": [], "n_bytes": [], "status": [], "error": []}
            for i, rel in enumerate(paths):
                # One file's bytes at a time become a Python object; the batch stays in Arrow memory.
                data = contents[i].as_py()
                out["rel_path"].append(rel)
                if data is None or rel is None:
                    out["n_bytes"].append(None)
                    out["status"].append("failed")
                    out["error"].append("source content is missing" if rel is not None else "path is missing")
                    continue
                try:
                    if unread:
                        write_in_place(filesystem, posixpath.join(base, rel), data, folders)
                    else:
                        write_atomically(filesystem, posixpath.join(base, rel), data)
                    out["n_bytes"].append(len(data))
                    out["status"].append("ok")
                    out["error"].append(None)
                except Exception as exc:
                    out["n_bytes"].append(None)
                    out["status"].append("failed")
                    out["error"].append(f"{type(exc).__name__}: {exc}")
            yield pa.RecordBatch.from_pydict(out, schema=pa.schema([
                ("rel_path", pa.string()), ("n_bytes", pa.int64()), ("status", pa.string()), ("error", pa.string())
            ]))

    return df.select(path_col, content_col).mapInArrow(write_batches, WRITE_RESULT_SCHEMA)
