"""Token ids in compact binary files: patched frame-of-reference blocks with an index.

A file holds the ids of its documents one after another, cut into blocks. A block keeps
its smallest id and packs the differences to it in as many bits as most of them need; the
few that need more are kept in a list beside them. The index at the end of the file holds
where each block starts and which document has how many ids, so a reader can begin anywhere.

    blocks   smallest id u4, listed differences u4, their places u2 each, their values u4 each, packed differences
    index    start of each block u8, bits of each block u1, documents: id i8, known u1, number of ids u8
    end      number of blocks u8, number of documents u8, b"PFORIDS1"
"""

from __future__ import annotations

import os
import uuid
import zlib
from collections.abc import Iterator
from itertools import compress
from typing import BinaryIO

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from scan_catalog.llm.storage import saved, shared_path
from scan_catalog.llm.texts import AFTER_CUT, TokenTable, flat_ids, held, per_text, slices, split_parts
from scan_catalog.sources.tree import resolve

MAGIC = b"PFORIDS1"
BLOCK = 1024
#: Differences of a block that must fit its width, the rest is listed.
FITTING = 0.95
END_OF_DOCUMENT = 0


def bit_widths(differences: np.ndarray) -> np.ndarray:
    """For each block, the least width that holds at least the share FITTING of its differences."""
    at = int(np.ceil(FITTING * differences.shape[1])) - 1
    limit = np.partition(differences, at, axis=1)[:, at]
    return np.frexp(limit.astype(float))[1].astype(np.uint8)


def pack_blocks(ids: np.ndarray) -> tuple[list[bytes], np.ndarray]:
    """The bytes and the width of each block of ``ids``, whose length is a multiple of BLOCK."""
    blocks = ids.reshape(-1, BLOCK).astype(np.uint32)
    least = blocks.min(axis=1)
    differences = blocks - least[:, None]
    widths = bit_widths(differences)
    too_wide = differences >> np.minimum(widths, 31)[:, None] > 0
    too_wide[widths > 31] = False
    packed: list[bytes] = [b""] * len(blocks)
    for width in np.unique(widths):
        rows = np.flatnonzero(widths == width)
        bits = (differences[rows, :, None] >> np.arange(width, dtype=np.uint32) & 1).astype(np.uint8)
        for row, data in zip(rows, np.packbits(bits.reshape(len(rows), BLOCK * int(width)), axis=1, bitorder="little"), strict=True):
            packed[row] = data.tobytes()
    out = []
    for row, data in enumerate(packed):
        listed = np.flatnonzero(too_wide[row])
        head = np.array([least[row], len(listed)], "<u4").tobytes()
        out.append(head + listed.astype("<u2").tobytes() + differences[row, listed].astype("<u4").tobytes() + data)
    return out, widths


def unpack_blocks(data: bytes, starts: np.ndarray, widths: np.ndarray) -> np.ndarray:
    """The ids of the blocks that begin at ``starts`` in ``data``; BLOCK ids for each."""
    ids = np.zeros((len(starts), BLOCK), np.uint32)
    heads = [np.frombuffer(data, "<u4", 2, start) for start in starts.tolist()]
    for width in np.unique(widths):
        rows = np.flatnonzero(widths == width)
        size = BLOCK * int(width) // 8
        begin = [int(starts[r]) + 8 + 6 * int(heads[r][1]) for r in rows]
        packed = np.frombuffer(b"".join(data[b : b + size] for b in begin), np.uint8).reshape(len(rows), size)
        bits = np.unpackbits(packed, axis=1, bitorder="little").reshape(len(rows), BLOCK, int(width))
        for place in range(int(width)):
            ids[rows] |= bits[:, :, place].astype(np.uint32) << np.uint32(place)
    for row, (least, listed) in enumerate(heads):
        at = int(starts[row]) + 8
        ids[row, np.frombuffer(data, "<u2", listed, at)] = np.frombuffer(data, "<u4", listed, at + 2 * int(listed))
        ids[row] += least
    return ids.reshape(-1)


class TokenFileWriter:
    """Writes one file; ids are held back only until they fill a number of blocks."""

    def __init__(self, out: BinaryIO, blocks_at_once: int = 256):
        self.out, self.step = out, blocks_at_once * BLOCK
        self.waiting: list[np.ndarray] = []
        self.n_waiting = self.position = self.n_ids = 0
        self.starts: list[int] = []
        self.widths: list[np.ndarray] = []
        self.documents: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []

    def add(self, names: pa.Array, lengths: np.ndarray, ids: np.ndarray) -> None:
        """Documents with their numbers of ids, and all these ids in order."""
        self.documents.append((names.fill_null(0).to_numpy(), names.is_valid().to_numpy(zero_copy_only=False), lengths))
        self.waiting.append(ids)
        self.n_waiting += len(ids)
        self.n_ids += len(ids)
        if self.n_waiting >= self.step:
            ids = np.concatenate(self.waiting)
            whole = len(ids) // BLOCK * BLOCK
            self._write(ids[:whole])
            self.waiting, self.n_waiting = [ids[whole:]], len(ids) - whole

    def _write(self, ids: np.ndarray) -> None:
        for begin in range(0, len(ids), self.step):
            blocks, widths = pack_blocks(ids[begin : begin + self.step])
            self.widths.append(widths)
            for block in blocks:
                self.starts.append(self.position)
                self.position += len(block)
            self.out.write(b"".join(blocks))

    def close(self) -> None:
        """Writes the last, filled-up block and the index."""
        if self.n_waiting:
            ids = np.concatenate(self.waiting)
            self._write(np.concatenate([ids, np.repeat(ids[-1:], -len(ids) % BLOCK)]))
        parts = [np.array(self.starts, "<u8"), np.concatenate([np.zeros(0, "u1"), *self.widths])]
        for column, kind in enumerate(("<i8", "u1", "<u8")):
            parts.append(np.concatenate([np.zeros(0, kind), *[d[column] for d in self.documents]]).astype(kind))
        for part in parts:
            self.out.write(part.tobytes())
        self.out.write(np.array([len(self.starts), len(parts[2])], "<u8").tobytes() + MAGIC)


class TokenFile:
    """Reads a file from a seekable source: its documents, and the ids from any place on."""

    def __init__(self, source: BinaryIO):
        self.source = source
        size = source.seek(0, os.SEEK_END)
        source.seek(size - 24)
        end = source.read(24)
        if end[16:] != MAGIC:
            raise ValueError("not a complete file of token ids")
        blocks, documents = np.frombuffer(end, "<u8", 2).astype(int).tolist()
        self.index_start = size - 24 - 9 * blocks - 17 * documents
        source.seek(self.index_start)
        index = source.read(9 * blocks + 17 * documents)
        self.starts = np.frombuffer(index, "<u8", blocks).astype(np.int64)
        self.widths = np.frombuffer(index, "u1", blocks, 8 * blocks)
        at = 9 * blocks
        known = np.frombuffer(index, "u1", documents, at + 8 * documents).astype(bool)
        self.names = pa.array(np.frombuffer(index, "<i8", documents, at), mask=~known)
        self.lengths = np.frombuffer(index, "<u8", documents, at + 9 * documents).astype(np.int64)

    def ids(self, first: int, last: int) -> np.ndarray:
        """The ids at places ``first`` to ``last`` (not included) of the file, read from their blocks alone."""
        low, high = first // BLOCK, -(-last // BLOCK)
        if low >= high:
            return np.zeros(0, np.uint32)
        end = int(self.starts[high]) if high < len(self.starts) else self.index_start
        self.source.seek(int(self.starts[low]))
        data = self.source.read(end - int(self.starts[low]))
        return unpack_blocks(data, self.starts[low:high] - self.starts[low], self.widths[low:high])[first - low * BLOCK : last - low * BLOCK]


def load_byte_tokenizer(path: str) -> TokenTable:
    """Encoded parts of texts, by a byte-level tokeniser that the tokenizers library reads."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = True
    n_bytes = np.zeros(tokenizer.get_vocab_size(), np.int64)
    for token, number in tokenizer.get_vocab().items():
        n_bytes[number] = len(token)

    def encode(parts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """All parts but white space go in one call; the bytes of each token tell where a part ends.

        Each starts with one space or gets a line end in front, whose token is dropped again,
        so that nothing joins it to the part before.
        """
        spaced = np.fromiter((p[:1] == b" " and len(p) > 1 for p in parts), bool, len(parts))
        begins = np.frombuffer(b"".join([p[:1] for p in parts]), np.uint8)
        joined = spaced | AFTER_CUT[begins]
        others = [p.decode() for p in compress(parts, ~joined)]
        flat, lengths = flat_ids([e.ids for e in tokenizer.encode_batch_fast(others, add_special_tokens=False)])
        if not joined.any():
            return flat, lengths
        marked = [p if p[:1] == b" " else b"\n" + p for p in compress(parts, joined)]
        ids = np.array(tokenizer.encode_batch_fast([b"".join(marked).decode()], add_special_tokens=False)[0].ids, np.int32)
        ends = np.searchsorted(np.cumsum(n_bytes[ids]), np.cumsum(list(map(len, marked)))) + 1
        added = ~spaced[joined]
        sizes = np.empty(len(parts), np.int64)
        sizes[joined], sizes[~joined] = np.diff(ends, prepend=0) - added, lengths
        of_joined = np.repeat(joined, sizes)
        out = np.empty(len(of_joined), np.int32)
        out[of_joined], out[~of_joined] = np.delete(ids, np.concatenate([[0], ends[:-1]])[added]), flat
        return out, sizes

    return TokenTable(encode)


def write_token_files(docs: DataFrame, folder: str, text: str = "text", key: str = "doc_id", tokenizer: str | None = None) -> DataFrame:
    """Encodes whole texts into files under ``folder``, documents ordered by ``key``; returns the saved list of files.

    Every document ends with the id END_OF_DOCUMENT, so NULL and empty texts have one id.
    NULL keys come first; rows with equal keys stand next to each other in any order. The
    list has a row for each file: ``part`` (its place), ``file``, ``n_docs``, ``n_ids``. A task
    that runs again writes a new file, and only files on the list count. An empty table gives
    an empty list.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = held(load_byte_tokenizer, tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
        filesystem, base = resolve(folder)
        part, writer, n_docs = TaskContext.get().partitionId(), None, 0
        name = f"ids-{part:06d}-{uuid.uuid4().hex[:12]}.pfor"
        for batch in batches:
            for rows in slices(batch, 1):
                if writer is None:
                    filesystem.create_dir(base, recursive=True)
                    writer = TokenFileWriter(filesystem.open_output_stream(f"{base}/{name}"))
                words, codes, counts = split_parts(rows.column(1))
                ids, sizes = table.tokens(table.numbers(words)[codes])
                table.rest()
                lengths = per_text(sizes, counts)
                ids = np.insert(ids, np.cumsum(lengths), END_OF_DOCUMENT)
                writer.add(rows.column(0), lengths + 1, ids)
                n_docs += rows.num_rows
        if writer is not None:
            writer.close()
            writer.out.close()
            yield pa.RecordBatch.from_pydict({"part": [part], "file": [name], "n_docs": [n_docs], "n_ids": [writer.n_ids]})

    dealt = docs.select(F.col(key).cast("long").alias("key"), F.col(text).alias("text")).repartitionByRange("key").sortWithinPartitions("key")
    return saved(dealt.mapInArrow(run, "part long, file string, n_docs long, n_ids long"), "token-files")


def read_token_digests(files: DataFrame, folder: str, ids_at_once: int = 1 << 20) -> DataFrame:
    """``doc_id, start, n_tokens, ids_crc32`` of every document, read back from the listed files.

    ``start`` counts the ids of all documents before it, in all files.
    """
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)  # one row for each file
    placed = files.withColumn("before", F.coalesce(F.sum("n_ids").over(before), F.lit(0))).select("file", "before")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, base = resolve(folder)
        for batch in batches:
            for name, start in zip(*[c.to_pylist() for c in batch.columns], strict=True):
                with filesystem.open_input_file(f"{base}/{name}") as source:
                    own = TokenFile(source)
                    ends = np.cumsum(own.lengths)
                    sums = np.zeros(len(ends), np.int64)
                    for first in range(0, int(ends[-1]) if len(ends) else 0, ids_at_once):
                        ids = own.ids(first, min(first + ids_at_once, int(ends[-1]))).astype("<u4")
                        document, at = int(np.searchsorted(ends, first, side="right")), 0
                        while at < len(ids):
                            stop = min(len(ids), int(ends[document]) - first)
                            sums[document] = zlib.crc32(ids[at:stop], sums[document])
                            document, at = document + 1, stop
                table = pa.table({"doc_id": own.names, "start": start + ends - own.lengths, "n_tokens": own.lengths, "ids_crc32": sums})
                yield from table.to_batches(max_chunksize=100_000)

    spread = placed.repartition(max(1, files.count()), "file")
    return spread.mapInArrow(run, "doc_id long, start long, n_tokens long, ids_crc32 long")


def document_token_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents written as files of token ids, and what these files hold for each document."""
    folder = shared_path(spark, "token-ids").removeprefix("file:")
    files = write_token_files(spark.read.parquet(f"{tables_dir}/documents.parquet"), folder)
    return read_token_digests(files, folder)
