"""Scans that were saved again with other metadata: different files that share one long run of bytes.

Two files are compared only if they have a key in common. A key is the lowest hash among
the windows of some stretch of a file. Stretches are as long as the shortest run that
counts, and every start of such a run is tried, so two files with such a run always share
a key, wherever the run stands in each. Windows are nearly half as long as the run: files
that merely begin alike or hold the same small parts seldom meet.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scan_catalog.operators.archive import classify_files

FACTOR = 0x9E3779B97F4A7C15  # odd, so that it has an inverse
BLOCK = 1 << 16


def _powers(factor: int) -> np.ndarray:
    steps = np.full(BLOCK + 1, factor, np.uint64)
    steps[0] = 1
    return np.cumprod(steps)


POWERS, INVERSE = _powers(FACTOR), _powers(pow(FACTOR, -1, 2**64))


def window_hashes(content: bytes, width: int) -> np.ndarray:
    """A 64-bit hash of every window of ``width`` bytes, each derived from the one before it."""
    values = np.frombuffer(content, np.uint8)
    hashes = np.empty(len(values) - width + 1, np.uint64)
    now = 0
    for start in range(0, width, BLOCK):
        part = values[start : min(start + BLOCK, width)].astype(np.uint64)
        now += int((part * POWERS[: len(part)]).sum(dtype=np.uint64)) * pow(FACTOR, start, 2**64)
    now, top = np.uint64(now % 2**64), np.uint64(pow(FACTOR, width, 2**64))
    for start in range(0, len(hashes), BLOCK):
        size = min(BLOCK, len(hashes) - start)
        entering = values[start + width : start + width + size].astype(np.uint64)
        change = -values[start : start + size].astype(np.uint64)
        change[: len(entering)] += entering * top
        sums = np.concatenate([[now], now + np.cumsum(change * POWERS[:size], dtype=np.uint64)]) * INVERSE[: size + 1]
        hashes[start : start + size], now = sums[:-1], sums[-1]
    hashes += POWERS[1]  # or else blank windows, whose sum is 0, would always be lowest
    hashes ^= hashes >> np.uint64(31)
    hashes *= np.uint64(FACTOR)
    return hashes ^ (hashes >> np.uint64(29))


def length_class(length: int, percent: int) -> int:
    """Lengths of one class differ by less than the share that two files must have in common."""
    return math.floor(math.log(length) / math.log(100 / percent) + 1e-9)


def run_keys(content: bytes, step: int, percent: int) -> np.ndarray:
    """Keys that ``content`` shares with every file of length class ``step`` that has a long enough run in common with it."""
    least = math.ceil((100 / percent) ** (step - 1) - 1e-6)
    starts = len(content) - least  # a run may begin at 0, or up to so much later
    if starts < 0:
        return np.zeros(0, np.uint64)
    width = max(1, least // 2)
    span = least - width + 1
    hashes = window_hashes(content, width)
    lowest = np.full(starts + 1, hashes[starts:span].min())
    if starts:
        lowest[:-1] = np.minimum(lowest[:-1], np.minimum.accumulate(hashes[:starts][::-1])[::-1])
        lowest[1:] = np.minimum(lowest[1:], np.minimum.accumulate(hashes[span:]))
    return np.unique(lowest)


def have_common_run(a: bytes, b: bytes, length: int) -> bool:
    _, at_a, at_b = np.intersect1d(window_hashes(a, length), window_hashes(b, length), return_indices=True)
    return any(a[i : i + length] == b[j : j + length] for i, j in zip(at_a, at_b, strict=True))


def longest_common_run(a: bytes, b: bytes, least: int) -> int:
    """Length of the longest run of bytes in both, or 0 if it is under ``least``."""
    low, high = 0, min(len(a), len(b)) + 1
    if least >= high or not have_common_run(a, b, least):
        return 0
    low = least
    while high - low > 1:
        middle = (low + high) // 2
        low, high = (middle, high) if have_common_run(a, b, middle) else (low, middle)
    return low


def different_contents(files: DataFrame) -> DataFrame:
    """Each content that a scan holds, once: ``path`` (the smallest that holds it) and ``content``; NULL and empty ones are left out."""
    scans = classify_files(files).where(F.col("matched") & (F.length("content") > 0))
    one = scans.groupBy(F.sha2("content", 256).alias("digest")).agg(F.min("rel_path").alias("path"), F.min_by("content", "rel_path").alias("content"))
    return one.select("path", "content")


def keyed_contents(contents: DataFrame, percent: int) -> DataFrame:
    """``path, length, step, key, guest``: keys among files of the own length class, and as a guest in the next longer one."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for path, content in zip(batch.column(0), batch.column(1), strict=True):
                path, content = path.as_py(), content.as_py()
                own = length_class(len(content), percent)
                for step in (own, own + 1):
                    rows += [(path, len(content), step, key, step > own) for key in run_keys(content, step, percent).view(np.int64).tolist()]
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows, strict=True)], names=["path", "length", "step", "key", "guest"])

    return contents.select("path", "content").mapInArrow(run, "path string, length long, step long, key long, guest boolean")


def candidate_pairs(keyed: DataFrame, percent: int) -> DataFrame:
    """``path_a, path_b`` of files with a common key whose lengths allow a long enough run. Save ``keyed`` first."""
    a, b = keyed.alias("a"), keyed.alias("b")
    lengths = F.least("a.length", "b.length") * 100 >= F.greatest("a.length", "b.length") * percent
    met = a.join(b, F.expr("a.step = b.step AND a.key = b.key AND a.path < b.path AND NOT (a.guest AND b.guest)") & lengths)
    return met.select(F.col("a.path").alias("path_a"), F.col("b.path").alias("path_b")).distinct()


def near_duplicate_scans(contents: DataFrame, pairs: DataFrame, percent: int = 90) -> DataFrame:
    """The ``pairs`` whose longest common run is ``percent`` of the longer file or more: ``path_a, path_b, n_common, n_longer``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for path_a, path_b, a, b in zip(*batch.columns, strict=True):
                a, b = a.as_py(), b.as_py()
                longer = max(len(a), len(b))
                if common := longest_common_run(a, b, -(-longer * percent // 100)):
                    rows.append((path_a.as_py(), path_b.as_py(), common, longer))
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows, strict=True)], names=["path_a", "path_b", "n_common", "n_longer"])

    for side in ("a", "b"):
        pairs = pairs.join(contents.select(F.col("path").alias(f"path_{side}"), F.col("content").alias(side)), f"path_{side}")
    return pairs.select("path_a", "path_b", "a", "b").mapInArrow(run, "path_a string, path_b string, n_common long, n_longer long")
