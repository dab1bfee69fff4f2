"""Text columns in tasks: bounded slices of Arrow batches, and tables of words already encoded."""

from __future__ import annotations

import gc
from collections.abc import Callable, Iterator
from itertools import chain, compress

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

SLICE_BYTES = 2_000_000
WORDS_PER_CALL = 20_000
_held: dict = {}


def held(make: Callable, *arguments):
    """``make(*arguments)``, kept for later tasks of this worker until it asks for something else.

    Vocabularies and tables of words are large, so a worker never holds those of an earlier job.
    """
    key = (make.__module__, make.__qualname__, arguments)
    if key not in _held:
        _held.clear()
        _held[key] = make(*arguments)
    return _held[key]


def slices(batch: pa.RecordBatch, column: int) -> Iterator[pa.RecordBatch]:
    """Consecutive rows of a batch, each slice with texts of about SLICE_BYTES or one long text."""
    lengths = np.nan_to_num(pc.binary_length(batch.column(column)).to_numpy(zero_copy_only=False))
    ends = np.cumsum(lengths)
    start = 0
    while start < batch.num_rows:
        before = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, before + SLICE_BYTES, side="right")))
        yield batch.slice(start, stop - start)
        start = stop


def text_slices(batch: pa.RecordBatch, column: int) -> Iterator[tuple[pa.RecordBatch, list[str | None]]]:
    """Like ``slices``, each with its texts as a list."""
    for part in slices(batch, column):
        yield part, part.column(column).to_pylist()


def split_texts(texts: pa.Array, split: Callable[[pa.Array], pa.Array]) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """The distinct words of all texts, the number of each word in order, and how many words each text has.

    ``split`` gives one list of strings for each text. A NULL text has no words.
    """
    words = split(texts)
    coded = words.flatten().dictionary_encode()
    counts = np.nan_to_num(pc.list_value_length(words).to_numpy(zero_copy_only=False)).astype(np.int64)
    return coded.dictionary, coded.indices.to_numpy(), counts


#: Bytes that may follow a space where a text is cut: no white space, nor the first byte of such a character.
AFTER_CUT = np.array([b not in {*range(9, 14), *range(28, 33), 0xC2, 0xE1, 0xE2, 0xE3} for b in range(256)])
#: ASCII letters 1, digits 2, marks 4. An apostrophe may belong to the letters behind it, so it counts as none of them.
KINDS = np.array([0 if b > 126 or b < 33 or b == 39 else 1 if chr(b).isalpha() else 2 if chr(b).isdigit() else 4 for b in range(256)], np.uint8)


def split_parts(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Like ``split_texts``, cutting texts where their tokenisers do and leaving out no byte.

    The tokenisers used here never join letters, digits and marks, nor anything across a
    space with one of them behind it, so the parts can be encoded one by one. A part has at
    most one space in front; white space in a row stays whole.
    """
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets, buffer = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    begin = int(offsets[0])
    data = np.frombuffer(buffer, np.uint8)[begin : offsets[-1]] if buffer else np.zeros(0, np.uint8)
    offsets = offsets - begin
    kinds = KINDS[data]
    cut = np.ones(len(data) + 1, bool)
    cut[1:-2] = (data[1:-1] == 32) & AFTER_CUT[data[2:]]
    cut[-2:-1] = False
    cut[1:-1] |= (kinds[1:] != kinds[:-1]) & (kinds[1:] > 0) & (kinds[:-1] > 0)
    lone = np.flatnonzero((data[1:-1] > 8) & (data[1:-1] < 14) & (kinds[:-2] > 0) & (kinds[2:] > 0)) + 1  # such as one line end
    cut[lone] = cut[lone + 1] = True
    closing = offsets[1:][offsets[1:] > 0] - 1
    cut[closing[data[closing] == 32]] = False  # what follows a text's last byte is another text
    cut[offsets] = True
    ends = np.flatnonzero(cut)
    parts = pa.Array.from_buffers(pa.large_binary(), len(ends) - 1, [None, pa.py_buffer(ends), pa.py_buffer(data)])
    coded = parts.dictionary_encode()
    return coded.dictionary, coded.indices.to_numpy(), np.diff(np.searchsorted(ends, offsets))


def free_name(df: DataFrame, name: str) -> str:
    """``name``, made longer until no column of ``df`` has it."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def with_text_fields(
    df: DataFrame, text: str, out: str, fields: StructType, start: Callable[[], Callable[[list[str | None]], dict]]
) -> DataFrame:
    """``df`` with one more struct column ``out``, computed from whole texts in Arrow batches.

    ``start`` runs once in each task and returns the function that maps a list of
    texts to arrays or lists, one for each of ``fields``. A column of ``df`` already
    called ``out`` is replaced, as ``withColumn`` does; all others pass unchanged.
    """
    df = df.select(*[F.col(f"`{c}`") for c in df.columns if c.lower() != out.lower()])
    column = [c.lower() for c in df.columns].index(text.lower())
    schema = StructType([*df.schema.fields, StructField(out, fields, True)])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark.sql.pandas.types import to_arrow_type

        kinds = [pa.field(f.name, to_arrow_type(f.dataType)) for f in fields]
        measure = None
        for batch in batches:
            for part, texts in text_slices(batch, column):
                measure = measure or start()
                values = measure(texts)
                columns = [values[k.name] for k in kinds]
                columns = [c if isinstance(c, pa.Array) else pa.array(c, k.type) for c, k in zip(columns, kinds, strict=True)]
                made = pa.StructArray.from_arrays(columns, fields=kinds)
                yield pa.RecordBatch.from_arrays([*part.columns, made], names=[*part.schema.names, out])

    return df.mapInArrow(run, schema)


def flat_ids(ids: list) -> tuple[np.ndarray, np.ndarray]:
    """Lists of token ids as one array, and the length of each."""
    lengths = np.fromiter(map(len, ids), np.int64, len(ids))
    return np.fromiter(chain.from_iterable(ids), np.int32, int(lengths.sum())), lengths


class TokenTable(dict):
    """Numbers of words seen so far, and their token ids in one flat array.

    ``encode`` maps a list of new words to what ``flat_ids`` returns. Texts repeat most
    words, so a tokeniser sees each word once until the table holds ``limit``
    words. Before the next slice it then forgets all but a quarter: the words that
    most slices had, and of equal ones those it met first. This bounds its memory.
    """

    def __init__(self, encode: Callable[[list[bytes]], tuple[np.ndarray, np.ndarray]], limit: int = 200_000):
        super().__init__()
        self.encode, self.limit = encode, limit
        self.new: list[bytes] = []
        self.starts, self.lengths, self.asked = np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.int64)
        self.flat, self.used = np.zeros(1 << 16, np.int32), 0

    def __missing__(self, word: bytes) -> int:
        number = self[word] = len(self)
        self.new.append(word)
        return number

    def numbers(self, words: list[bytes] | pa.Array) -> np.ndarray:
        if isinstance(words, pa.Array):
            words = words.to_numpy(zero_copy_only=False).tolist()  # several times faster than to_pylist
        numbers = np.fromiter(map(self.__getitem__, words), np.int64, len(words))
        self.asked = np.concatenate([self.asked, np.zeros(len(self) - len(self.asked), np.int64)])
        self.asked[numbers] += 1
        return numbers

    def _encode_new(self) -> None:
        gc.disable()  # the many small lists made here hold no cycles, and looking for some takes a third of the time
        try:
            # A tokeniser notes much about each token until it returns, so it gets some words at a time.
            made = [self.encode(self.new[i : i + WORDS_PER_CALL]) for i in range(0, len(self.new), WORDS_PER_CALL)]
        finally:
            gc.enable()
        flat, lengths = map(np.concatenate, zip(*made, strict=True))
        total = len(flat)
        if self.used + total > len(self.flat):
            self.flat = np.concatenate([self.flat[: self.used], np.zeros(max(total, self.used) + (1 << 16), np.int32)])
        self.flat[self.used : self.used + total] = flat
        self.starts = np.concatenate([self.starts, self.used + np.cumsum(lengths) - lengths])
        self.lengths = np.concatenate([self.lengths, lengths])
        self.used += total
        self.new = []

    def tokens(self, numbers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of the words in order, and how many each word has."""
        if self.new:
            self._encode_new()
        lengths = self.lengths[numbers]
        ends = np.cumsum(lengths)
        total = int(ends[-1]) if len(ends) else 0
        places = np.repeat(self.starts[numbers] - (ends - lengths), lengths) + np.arange(total)
        return self.flat[places], lengths

    def rest(self) -> None:
        """Called between slices, when no numbers are in use."""
        if len(self) > self.limit:
            kept = np.sort(np.argsort(-self.asked, kind="stable")[: self.limit // 4])
            self.flat, lengths = self.tokens(kept)
            is_kept = np.zeros(len(self), bool)
            is_kept[kept] = True
            words = list(compress(self, is_kept.tolist()))
            self.clear()
            self.update(zip(words, range(len(words)), strict=True))
            self.starts, self.lengths, self.asked = np.cumsum(lengths) - lengths, lengths, self.asked[kept]
            self.used = len(self.flat)


def per_text(values: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Sums of consecutive runs of ``values``, one run of the given length for each text."""
    total = np.concatenate([[0], np.cumsum(values)])
    counts = np.asarray(counts, np.int64)
    ends = np.cumsum(counts)
    return total[ends] - total[ends - counts]
