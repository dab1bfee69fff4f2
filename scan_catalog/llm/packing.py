"""Best-fit packing of tokenised documents into training sequences under several capacities.

Every sequence has room for a number of tokens, of documents and of attention cost
(the sum of squared piece lengths). Pieces are placed longest first, each into the
open sequence whose weighted rest after placing is smallest, or whose rest points
most in the direction of the piece's demand. Pieces are dealt evenly to tasks of a
bounded number of rows, so no task and no driver ever holds all of them.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, LongType, StructField, StructType

from scan_catalog.llm.storage import saved
from scan_catalog.llm.texts import TokenTable, flat_ids, held, per_text, slices, split_parts

END_OF_DOCUMENT = 1
PIECE_FIELDS = [StructField("piece", IntegerType()), *[StructField(n, LongType()) for n in ("start", "length", "ids_crc32")]]
PLACE_FIELDS = [StructField("sequence_id", LongType()), StructField("offset", LongType())]


@dataclass(frozen=True)
class Capacity:
    """What one sequence holds, and how much each kind of rest weighs in the choice."""

    tokens: int = 4096
    documents: int = 4096
    attention: int = 4096**2
    weights: tuple[float, float, float] = (1.0, 0.05, 0.05)
    rule: str = "residual"


def closed_runs(part: str) -> int:
    """How many closed runs of tokens a part has; -1 where only the tokeniser can tell."""
    if part.isalpha():
        return 1
    if not part:
        return 0
    if not part.isascii() or "'" in part or len(part.split()) > 1:
        return -1
    return len(part) if part.isdigit() else -1 if any(map(str.isalnum, part)) else 1


def load_tokenizer(path: str) -> TokenTable:
    """Encoded words of a tokeniser that ignores case, never joins text across white space and marks the ends of words."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = True
    closes = np.zeros(tokenizer.get_vocab_size(), bool)
    closes[[i for token, i in tokenizer.get_vocab().items() if token.endswith("</w>")]] = True

    def batch(words: list[str]) -> list[list[int]]:
        return [e.ids for e in tokenizer.encode_batch_fast(words, add_special_tokens=False)]

    def encode(parts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """A run of letters, a digit and a run of marks are one closed run of tokens each, so one call encodes them all."""
        texts = [p.strip().decode() for p in parts]
        runs = np.fromiter(map(closed_runs, texts), np.int64, len(texts))
        plain = runs >= 0
        ids = np.array(batch([" ".join(compress(texts, plain))])[0], np.int32)
        ends = np.concatenate([[0], np.flatnonzero(closes[ids]) + 1])
        runs = runs[plain]
        if len(ends) != runs.sum() + 1:  # some letters turn into a letter and an accent in lower case
            return flat_ids(batch(texts))
        others, sizes = flat_ids(batch(list(compress(texts, ~plain))))
        lengths = np.empty(len(texts), np.int64)
        lengths[plain], lengths[~plain] = np.diff(ends[np.cumsum(runs)], prepend=0), sizes
        of_plain = np.repeat(plain, lengths)
        flat = np.empty(len(of_plain), np.int32)
        flat[of_plain], flat[~of_plain] = ids, others
        return flat, lengths

    return TokenTable(encode)


def cut_documents(
    df: DataFrame, text: str = "text", length: int = 4096, tokenizer: str | None = None, with_ids: bool = False
) -> DataFrame:
    """One row for each piece of at most ``length`` tokens: the columns of ``df`` but ``text``, and where the piece lies.

    A document is its token ids and an end mark, so NULL and empty texts give one
    piece of one token. ``with_ids`` adds the ids themselves. Columns of ``df`` named
    like the new ones are replaced.
    """
    fields = [*PIECE_FIELDS, *[StructField("ids", ArrayType(IntegerType()))][: int(with_ids)]]
    taken = {f.name for f in [*fields, *PLACE_FIELDS]} | {text.lower()}
    kept = [F.col(f"`{c}`") for c in df.columns if c.lower() not in taken]
    df = df.select(F.col(f"`{text}`"), *kept)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = held(load_tokenizer, tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
        for batch in batches:
            for part in slices(batch, 0):
                words, codes, counts = split_parts(part.column(0))
                tokens, sizes = table.tokens(table.numbers(words)[codes])
                table.rest()
                lengths = per_text(sizes, counts) + 1
                ids = np.insert(tokens, np.cumsum(lengths - 1), END_OF_DOCUMENT).astype("<u4")
                n_pieces = -(-lengths // length)
                rows = np.repeat(np.arange(len(lengths)), n_pieces)
                piece = np.arange(len(rows)) - np.repeat(np.cumsum(n_pieces) - n_pieces, n_pieces)
                start = piece * length
                size = np.minimum(lengths[rows] - start, length)
                ends = np.cumsum(size)
                data = memoryview(ids).cast("B")
                sums = [zlib.crc32(data[4 * (end - n) : 4 * end]) for n, end in zip(size.tolist(), ends.tolist(), strict=True)]
                made = {"piece": pa.array(piece, pa.int32()), "start": start, "length": size, "ids_crc32": sums}
                if with_ids:
                    offsets = pa.array(np.concatenate([[0], ends]).astype(np.int32))
                    made["ids"] = pa.ListArray.from_arrays(offsets, pa.array(ids.astype(np.int32)))
                others = part.take(pa.array(rows)).columns[1:]
                columns = [v if isinstance(v, pa.Array) else pa.array(v, pa.int64()) for v in made.values()]
                yield pa.RecordBatch.from_arrays([*others, *columns], names=[*part.schema.names[1:], *made])

    return df.mapInArrow(run, StructType([*df.schema.fields[1:], *fields]))


def best_fit(lengths: np.ndarray, capacity: Capacity) -> tuple[np.ndarray, np.ndarray]:
    """Sequence number and offset of each piece, pieces taken longest first."""
    room = np.array([capacity.tokens, capacity.documents, capacity.attention], float)
    demand = np.stack([lengths, np.ones(len(lengths)), lengths.astype(float) ** 2], axis=1) / room
    if len(demand) and (demand > 1).any():
        raise ValueError("a piece is larger than a whole sequence")
    weights = np.array(capacity.weights)
    rest = np.empty((1024, 3))
    names = np.empty(1024, np.int64)
    used = np.zeros(len(lengths) + 1, np.int64)
    sequence, offset = np.empty(len(lengths), np.int64), np.empty(len(lengths), np.int64)
    n_open = made = 0
    least = demand.min(axis=0) if len(demand) else room
    slack = 1e-12
    for item in np.argsort(-lengths, kind="stable"):
        need = demand[item]
        left = rest[:n_open] - need
        fits = (left >= -slack).all(axis=1)
        if fits.any():
            cost = (left**2) @ weights if capacity.rule == "residual" else -(rest[:n_open] @ (weights * need))
            at = int(np.argmin(np.where(fits, cost, np.inf)))
            rest[at] = left[at]
        else:
            if n_open == len(rest):
                rest, names = np.concatenate([rest, rest]), np.concatenate([names, names])
            at, n_open = n_open, n_open + 1
            rest[at], names[at], made = 1 - need, made, made + 1
        name = names[at]
        sequence[item], offset[item] = name, used[name]
        used[name] += lengths[item]
        if (rest[at] < least - slack).any():  # nothing fits any more
            n_open -= 1
            rest[at], names[at] = rest[n_open], names[n_open]
    return sequence, offset


def pack_pieces(
    pieces: DataFrame, capacity: Capacity | None = None, rows_per_task: int = 40_000, tasks: int | None = None, most_bytes: int = 2**27
) -> DataFrame:
    """``pieces`` (rows with a ``length`` column) with the sequence and offset of each row.

    Rows are dealt round-robin to ``tasks``, by default as many as give each about
    ``rows_per_task``, for which ``pieces`` should be a saved table. Each packs its own
    share, in turns of about ``most_bytes`` if the rows are large, which costs at most a
    few part-filled sequences a turn.
    """
    capacity = capacity or Capacity()
    tasks = tasks or max(1, -(-pieces.count() // rows_per_task))
    schema = StructType([*pieces.schema.fields, *PLACE_FIELDS])
    column = pieces.columns.index("length")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        following = TaskContext.get().partitionId() << 33

        def packed(own: list[pa.RecordBatch]) -> pa.Table:
            nonlocal following
            table = pa.Table.from_batches(own)
            sequence, offset = best_fit(table.column(column).to_numpy(), capacity)
            sequence += following
            following = int(sequence.max(initial=following - 1)) + 1
            return table.append_column("sequence_id", pa.array(sequence)).append_column("offset", pa.array(offset))

        own, size = [], 0
        for batch in batches:
            own.append(batch)
            size += batch.nbytes
            if size >= most_bytes:
                yield from packed(own).to_batches()
                own, size = [], 0
        if own:
            yield from packed(own).to_batches()

    return pieces.repartition(tasks).mapInArrow(run, schema)


def pack_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """All documents cut and packed into sequences of at most 4096 tokens, one row for each piece."""
    pieces = saved(cut_documents(docs.select("doc_id", "text")), "pieces")
    return pack_pieces(pieces)


def pack_tokens(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Like ``pack_documents``, with the token ids of each piece in ``ids``: the training data itself.

    The pieces move once, with their ids, to the tasks that pack them. How many tasks there
    are follows the number of documents and of characters, of which a piece has some 16,000.
    """
    rows, characters = docs.select(F.count("*"), F.coalesce(F.sum(F.length("text")), F.lit(0))).first()
    tasks = 1 + (rows + characters // 16_000) // 40_000
    return pack_pieces(cut_documents(docs.select("doc_id", "text"), with_ids=True), tasks=tasks)


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The packing of the whole document table."""
    return pack_documents(spark, spark.read.parquet(f"{tables_dir}/documents.parquet"), tables_dir)
