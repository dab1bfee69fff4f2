"""Byte-level BPE encoding and decoding with a hierarchical-bitmap queue of merge ranks.

All distinct pre-tokens of a slice of texts are merged together in one byte string
with linked positions. A bucket for each merge rank holds the positions whose pair
has that rank; two levels of bitmaps give the lowest rank in use by find-first-set.
Entries whose pair has changed meanwhile are skipped. The cost grows with the number
of merges, so a pre-token of a million bytes is as cheap a byte as a short word.
"""

from __future__ import annotations

import base64
import hashlib
import os

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, IntegerType, LongType, StringType, StructField, StructType

from scan_catalog.llm.texts import TokenTable, flat_ids, held, per_text, split_parts, with_text_fields

#: The split pattern published with the rank files.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
LEAF_BITS = 10
LEAF_MASK = (1 << LEAF_BITS) - 1


class RankQueue:
    """Positions by merge rank; a leaf bitmap marks the ranks in use, a top bitmap the leaves in use."""

    def __init__(self, buckets: dict[int, list[int]], n_ranks: int):
        self.buckets, self.top, self.leaves = buckets, 0, [0] * ((n_ranks >> LEAF_BITS) + 1)
        for rank in buckets:
            self.mark(rank)

    def mark(self, rank: int) -> None:
        self.leaves[rank >> LEAF_BITS] |= 1 << (rank & LEAF_MASK)
        self.top |= 1 << (rank >> LEAF_BITS)

    def push(self, rank: int, position: int) -> None:
        bucket = self.buckets.get(rank)
        if bucket is None:
            self.buckets[rank] = [position]
            self.mark(rank)
        else:
            bucket.append(position)

    def pop(self) -> tuple[int, list[int]]:
        """The lowest rank in use and its positions from left to right."""
        leaf = (self.top & -self.top).bit_length() - 1
        bits = self.leaves[leaf]
        low = bits & -bits
        self.leaves[leaf] = bits = bits ^ low
        if not bits:
            self.top &= self.top - 1
        rank = (leaf << LEAF_BITS) + low.bit_length() - 1
        positions = self.buckets.pop(rank)
        positions.sort()
        return rank, positions


def pair_table(ranks: dict[bytes, int]) -> np.ndarray:
    """The rank of every pair of bytes, -1 where it is no token."""
    table = np.full(1 << 16, -1, np.int32)
    for token, rank in ranks.items():
        if len(token) == 2:
            table[token[0] << 8 | token[1]] = rank
    return table


def first_pairs(data: bytes, starts: np.ndarray, pairs: np.ndarray) -> tuple[list[int], dict[int, list[int]]]:
    """The rank of the pair at each byte, none across a word's end, and the positions of each rank."""
    codes = np.frombuffer(data, np.uint8).astype(np.int32)
    pair = np.full(len(codes) + 1, -1, np.int32)
    pair[:-2] = pairs[codes[:-1] << 8 | codes[1:]]
    pair[starts[1:] - 1] = -1
    order = np.argsort(pair, kind="stable")
    order = order[np.searchsorted(pair[order], 0) :]
    ranks, begins = np.unique(pair[order], return_index=True)
    buckets = np.split(order, begins[1:]) if len(order) else []
    return pair.tolist(), {r: places.tolist() for r, places in zip(ranks.tolist(), buckets, strict=True)}


def merge(words: list[bytes], ranks: dict[bytes, int], pairs: np.ndarray) -> list[list[int]]:
    """Token ids of each word: the adjacent pair of lowest rank, leftmost first, is joined until none has a rank."""
    if not words:
        return []
    data = b"".join(words)
    size = len(data)
    starts = np.concatenate([[0], np.cumsum([len(w) for w in words])])
    after, before = list(range(1, size + 2)), list(range(-1, size))
    first = bytearray(size + 1)  # 1 where a word starts: no pair reaches across
    np.frombuffer(first, np.uint8)[starts] = 1
    pair, buckets = first_pairs(data, starts, pairs)
    queue, get = RankQueue(buckets, len(ranks)), ranks.get
    while queue.top:
        rank, positions = queue.pop()
        lower = False
        for done, i in enumerate(positions, 1):
            if pair[i] != rank:
                continue
            gone = after[i]
            end = after[gone]
            after[i], before[end], pair[gone] = end, i, -1
            new = None if first[end] else get(data[i : after[end]])
            if new is None:
                pair[i] = -1
            else:
                pair[i] = new
                lower = new < rank
                if new in buckets:
                    buckets[new].append(i)
                else:
                    queue.push(new, i)
            if not first[i]:
                left = before[i]
                new = get(data[left:end])
                if new is None:
                    pair[left] = -1
                else:
                    pair[left] = new
                    lower = lower or new < rank
                    if new in buckets:
                        buckets[new].append(left)
                    else:
                        queue.push(new, left)
            if lower:  # a cheaper pair has appeared: it goes first, the rest of this bucket waits
                for other in positions[done:]:
                    queue.push(rank, other)
                break
    out, place = [], 0
    for end in starts[1:].tolist():
        ids = []
        while place < end:
            ids.append(ranks[data[place : after[place]]])
            place = after[place]
        out.append(ids)
    return out


class ByteBpe:
    """A vocabulary of mergeable ranks: encodes lists of texts, decodes id sequences."""

    def __init__(self, path: str):
        import regex

        with open(path, "rb") as lines:
            self.ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self.tokens = [b""] * (max(self.ranks.values()) + 1)
        for token, rank in self.ranks.items():
            self.tokens[rank] = token
        self.pairs = pair_table(self.ranks)
        self.split = regex.compile(SPLIT).findall
        self.table = TokenTable(lambda parts: flat_ids(self._encode_parts(parts)))

    def _encode_parts(self, texts: list[bytes]) -> list[list[int]]:
        """Token ids of parts of texts; most are one match of the split pattern each."""
        parts = [self.split(t.decode()) for t in texts]
        ids = {p: None for part in parts for p in part}
        known = {p: self.ranks.get(p.encode()) for p in ids}
        new = [p for p, rank in known.items() if rank is None]
        ids.update((p, [rank]) for p, rank in known.items() if rank is not None)
        ids.update(zip(new, merge([p.encode() for p in new], self.ranks, self.pairs), strict=True))
        return [ids[part[0]] if len(part) == 1 else [i for p in part for i in ids[p]] for part in parts]

    def encode(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of all texts in order, and the number of ids of each text."""
        parts, codes, counts = split_parts(pa.array(texts, pa.large_string()))
        ids, sizes = self.table.tokens(self.table.numbers(parts)[codes])
        self.table.rest()
        return ids, per_text(sizes, counts)

    def decode(self, ids: list[int]) -> bytes:
        return b"".join(map(self.tokens.__getitem__, ids))


def _vocabulary(path: str | None) -> ByteBpe:
    return held(ByteBpe, path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))


def with_token_ids(df: DataFrame, text: str = "text", out: str = "ids", ranks: str | None = None) -> DataFrame:
    """``df`` with an array column ``out``: the token ids of each whole text; NULL and empty texts have none."""

    def start():
        def encode(texts: list[str | None]) -> dict:
            ids, counts = _vocabulary(ranks).encode(texts)
            offsets = np.concatenate([[0], np.cumsum(counts)]).astype(np.int32)
            return {"ids": pa.ListArray.from_arrays(pa.array(offsets), pa.array(ids.astype(np.int32)))}

        return encode

    coded = with_text_fields(df, text, out, StructType([StructField("ids", ArrayType(IntegerType()))]), start)
    return coded.withColumn(out, F.col(f"`{out}`.ids"))


def with_decoded_bytes(df: DataFrame, ids: str = "ids", out: str = "decoded", ranks: str | None = None) -> DataFrame:
    """``df`` with a binary column ``out``: the bytes that the ids in column ``ids`` stand for; NULL stays NULL."""
    df = df.select(*[F.col(f"`{c}`") for c in df.columns if c.lower() != out.lower()])
    column = df.columns.index(ids)

    def run(batches):
        decode = _vocabulary(ranks).decode
        for batch in batches:
            values = [None if x is None else decode(x) for x in batch.column(column).to_pylist()]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(values, pa.binary())], names=[*batch.schema.names, out])

    return df.mapInArrow(run, StructType([*df.schema.fields, StructField(out, BinaryType())]))


def encoded_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Digests of every document's token ids and of the bytes decoded from them, in one pass."""
    fields = StructType([StructField("n_tokens", LongType()), *[StructField(n, StringType()) for n in ("ids_sha256", "decoded_sha256")]])

    def start():
        bpe = _vocabulary(None)
        decimal = [str(i) for i in range(len(bpe.tokens))]

        def digest(texts: list[str | None]) -> dict:
            ids, counts = bpe.encode(texts)
            out, end = {"n_tokens": counts, "ids_sha256": [], "decoded_sha256": []}, 0
            for count in counts:
                own = ids[end : end + count].tolist()
                end += count
                out["ids_sha256"].append(hashlib.sha256(",".join(map(decimal.__getitem__, own)).encode()).hexdigest())
                out["decoded_sha256"].append(hashlib.sha256(bpe.decode(own)).hexdigest())
            return out

        return digest

    documents = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    return with_text_fields(documents, "text", "coded", fields, start).select("doc_id", F.expr("coded.*"))
