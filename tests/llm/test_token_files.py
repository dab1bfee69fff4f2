"""Files of token ids: exact round trips of numbers, and of texts made up for the tests."""

from __future__ import annotations

import io
import os
import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from scan_catalog.llm import token_files
from scan_catalog.llm.texts import WORDS_PER_CALL, TokenTable, flat_ids, per_text, split_parts

ODD_TEXTS = [None, "", " ", "a  b", "a   b ", "a \n b", " a ", "é  漢字 “hi”   z", "a\x1c b", "don't <|endoftext|> stop", "x" * 50_000, "a\x85 \x85b"]


def path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.fixture(scope="module")
def tokenizer():
    own = Tokenizer.from_file(path())
    own.encode_special_tokens = True
    return own


def written(documents, blocks_at_once=2):
    out = io.BytesIO()
    writer = token_files.TokenFileWriter(out, blocks_at_once)
    for ids in documents:
        writer.add(pa.array([len(ids)], pa.int64()), np.array([len(ids)]), np.array(ids, np.int32))
    writer.close()
    return out


@settings(max_examples=60, deadline=None)
@given(st.lists(st.tuples(st.integers(0, 3000), st.sampled_from([1, 2, 7, 300, 50_000, 2**31 - 1])), max_size=6), st.integers(0, 10**6))
def test_any_ids_come_back_from_any_place(shapes, seed):
    pick = random.Random(seed)
    documents = [[pick.randrange(top) if pick.random() < 0.97 else pick.randrange(2**31) for _ in range(n)] for n, top in shapes]
    everything = [i for ids in documents for i in ids]
    file = token_files.TokenFile(written(documents))
    assert file.lengths.tolist() == [len(d) for d in documents]
    assert file.ids(0, len(everything)).tolist() == everything
    first = pick.randrange(len(everything) + 1)
    last = pick.randrange(first, len(everything) + 1)
    assert file.ids(first, last).tolist() == everything[first:last]


def test_a_cut_off_file_is_refused():
    data = written([[1, 2, 3]]).getvalue()
    with pytest.raises(ValueError, match="complete"):
        token_files.TokenFile(io.BytesIO(data[:-3]))


def test_rare_large_ids_do_not_widen_a_block():
    small, mixed = [5] * 900 + [9] * 124, [5] * 900 + [9] * 120 + [2**30] * 4
    assert len(written([mixed]).getvalue()) == len(written([small]).getvalue()) + 4 * 6


def test_texts_encoded_in_parts_have_the_ids_of_whole_texts(tokenizer):
    pick = random.Random(1)
    pieces = [" ", " ", "  ", "\n", "\t", "a", "é", "“", " ", "1", ".", "'s", "漢", "\x0b", "　"]
    texts = ODD_TEXTS + ["".join(pick.choices(pieces, k=pick.randrange(40))) for _ in range(2000)]
    table = token_files.load_byte_tokenizer(path())
    words, codes, counts = split_parts(pa.array(["in front", *texts, "behind"])[1:-1])
    ids, sizes = table.tokens(table.numbers(words.to_pylist())[codes])
    ends = np.cumsum(per_text(sizes, counts))
    for text, own in zip(texts, np.split(ids, ends[:-1]), strict=True):
        assert own.tolist() == tokenizer.encode(text or "", add_special_tokens=False).ids, text


def test_documents_are_read_back_in_order_of_their_ids(spark, tmp_dir, tokenizer):
    texts = ODD_TEXTS + [f"text {i} of many" for i in range(300)]
    rows = [(i * 7 % 1009, t, "extra") for i, t in enumerate(texts)] + [(None, "no id", "extra"), (5000, "twice", ""), (5000, "twice", "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, start string").repartition(5)
    files = token_files.write_token_files(docs, f"{tmp_dir}/ids")
    found = sorted(map(tuple, token_files.read_token_digests(files, f"{tmp_dir}/ids", ids_at_once=1000).collect()), key=lambda r: r[1])
    expected, start = [], 0
    for i, text, _ in sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0)):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, token_files.END_OF_DOCUMENT]
        expected.append((i, start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes())))
        start += len(ids)
    assert found == expected


def test_an_empty_table_gives_no_files(spark, tmp_dir):
    files = token_files.write_token_files(spark.createDataFrame([], "doc_id long, text string"), f"{tmp_dir}/ids")
    assert files.count() == 0
    assert token_files.read_token_digests(files, f"{tmp_dir}/ids").count() == 0


def test_a_table_of_words_forgets_the_latest_ones_and_encodes_some_at_a_time():
    calls = []

    def encode(words):
        calls.append(len(words))
        return flat_ids([[int(w)] * (int(w) % 3) for w in words])

    table = TokenTable(encode, limit=1000)
    numbered = [str(i).encode() for i in range(WORDS_PER_CALL + 5)]
    for words in (numbered, numbered[:250], numbered[240:260] + numbered[:5]):
        ids, lengths = table.tokens(table.numbers(words))
        assert ids.tolist() == [int(w) for w in words for _ in range(int(w) % 3)]
        assert lengths.tolist() == [int(w) % 3 for w in words]
        table.rest()
        assert len(table) <= 1000 and len(table.flat) <= WORDS_PER_CALL * 4
    assert calls == [WORDS_PER_CALL, 5, 10]  # the first 250 words are still known


def test_a_table_of_words_keeps_those_that_most_slices_had():
    calls = []

    def encode(words):
        calls.append(list(words))
        return flat_ids([[int(w)] for w in words])

    table = TokenTable(encode, limit=8)
    for words in ([b"1", b"2", b"3", b"4", b"5"], [b"5", b"4", b"6", b"7", b"8", b"9"]):
        table.tokens(table.numbers(words))
        table.rest()
    ids, lengths = table.tokens(table.numbers(pa.array([b"1", b"5", b"4"], pa.large_binary())))
    assert ids.tolist() == [1, 5, 4] and lengths.tolist() == [1, 1, 1]
    assert calls[2:] == [[b"1"]]
