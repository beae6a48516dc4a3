"""Exact round-trip tests for the block codec, file format, text encoder and token store."""

import hashlib
import itertools
import struct

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark import TaskContext
from tokenizers import Tokenizer

from pqrmill.llm import patched_blocks, text_encoder
from pqrmill.llm.arrays import sizes_to_offsets
from pqrmill.llm.text_encoder import DEFAULT_TOKENIZER, TextEncoder
from pqrmill.llm.token_format import (
    TokenizedDocuments,
    TokenFileReader,
    TokenFileWriter,
)
from pqrmill.llm.token_store import TokenStore
from pqrmill.llm.tokenizer_files import resolve_tokenizer_path
from pqrmill.task_files import TaskFolder
from tests.llm.texts import documents, make_prose, with_clashing_columns

FRAGMENTS = [
    " ",
    " ",
    "\n",
    "\t",
    "\r",
    "\xa0",
    "\u2003",
    "\x85",
    "\x1c",
    "\0",
    "the",
    "'s",
    "'",
]
FRAGMENTS += ["'ll", "é", "12", ".", "~", "\U0001f600", "<|endoftext|>", "<|", "x" * 30]


@pytest.fixture(scope="module")
def library() -> Tokenizer:
    return Tokenizer.from_file(str(resolve_tokenizer_path(DEFAULT_TOKENIZER)))


@pytest.fixture(scope="module")
def encoder() -> TextEncoder:
    return TextEncoder()


def reference_encode(tokenizer: Tokenizer, text: str | None) -> list[int]:
    return tokenizer.encode(text or "", add_special_tokens=False).ids


def encode_texts(encoder: TextEncoder, texts: list) -> list[list[int]]:
    offsets, ids = encoder(pa.array(texts, pa.string()))
    return [ids[start:end].tolist() for start, end in itertools.pairwise(offsets)]


def test_byte_layout_of_block_with_one_outlier():
    values = np.full(128, 1000, np.uint32)
    values[1::2], values[6] = 1001, 1000 + 0x2469
    data, offsets = patched_blocks.encode(values)
    header = struct.pack("<IBBB", 1000, 1, 1, 2)
    exception = struct.pack("<BH", 6, 0x1234)
    assert data.tobytes() == header + b"\xea" + b"\xaa" * 15 + exception
    assert offsets.tolist() == [0, 26]
    assert len(patched_blocks.encode(values, percentile=100)[0]) == 7 + 14 * 16


@pytest.mark.parametrize("percentile", [0.1, 50, 90, 100])
def test_blocks_of_every_bit_width_decode_in_bulk_and_individually(percentile):
    rng = np.random.default_rng(1)
    blocks = [rng.integers(0, 2**bit_width, 128) for bit_width in range(33)]
    blocks += [np.where(rng.random(128) < 0.05, 2**32 - 1, block) for block in blocks]
    values = np.concatenate([*blocks, [2**32 - 1] * 128, [7, 9, 2**31]]).astype(
        np.uint32
    )
    data, offsets = patched_blocks.encode(values, percentile)
    assert np.array_equal(patched_blocks.decode(data, offsets)[: len(values)], values)
    for index, block in enumerate(blocks):
        assert np.array_equal(
            patched_blocks.decode(data, offsets[index : index + 2]), block
        )


@settings(max_examples=60, deadline=None)
@given(st.lists(st.integers(0, 9) | st.integers(0, 2**32 - 1), max_size=300))
def test_pack_unpack_round_trip(values):
    packed = patched_blocks.pack(np.array(values, np.uint32))
    assert patched_blocks.unpack(packed).tolist() == values


def test_reader_supports_range_reads_and_detects_corruption():
    ids = np.random.default_rng(2).integers(0, 50_000, 1000, np.uint32)
    writer = TokenFileWriter(90)
    first = TokenizedDocuments(
        pa.array([5, None, 6]), sizes_to_offsets([100, 0, 200]), ids[:300]
    )
    second = TokenizedDocuments(pa.array([7]), sizes_to_offsets([700]), ids[300:])
    content = b"".join(
        itertools.chain(writer.add(first), writer.add(second), writer.finish())
    )

    reader = TokenFileReader(pa.BufferReader(content))

    assert (writer.n_bytes, reader.n_documents, reader.n_tokens) == (
        len(content),
        4,
        1000,
    )
    for start, end in [
        (0, 0),
        (0, 1000),
        (127, 129),
        (256, 384),
        (999, 1000),
        (1000, 1000),
    ]:
        assert np.array_equal(reader.ids(start, end), ids[start:end])
    ((_, actual),) = reader.documents()
    assert actual.doc_ids.to_pylist() == [5, None, 6, 7]
    assert actual.offsets.tolist() == [0, 100, 100, 300, 1000]
    with pytest.raises(IndexError):
        reader.ids(0, 1001)
    # Simulate a truncated file and a corrupted file.
    with pytest.raises(ValueError, match="not a complete"):
        TokenFileReader(pa.BufferReader(content[:-1]))
    with pytest.raises(ValueError, match="damaged"):
        list(
            TokenFileReader(
                pa.BufferReader(content[:20] + b"\0\0" + content[22:])
            ).documents()
        )


@settings(max_examples=400, deadline=None)
@given(
    st.lists(
        st.none() | st.lists(st.sampled_from(FRAGMENTS)).map("".join),
        min_size=1,
        max_size=5,
    )
)
def test_word_splitting_preserves_token_ids(library, encoder, texts):
    assert encoder.cuts_words
    assert encode_texts(encoder, texts) == [
        reference_encode(library, text) for text in texts
    ]


def test_word_cache_reset_preserves_token_ids(library, encoder, monkeypatch):
    monkeypatch.setattr(text_encoder, "REMEMBERED_WORDS", 10)
    for text in (make_prose(700, 1), make_prose(700, 2), make_prose(900, 1)):
        assert encode_texts(encoder, [text]) == [reference_encode(library, text)]


def test_skips_word_splitting_for_other_tokenizers():
    path = resolve_tokenizer_path("word_bpe_49k.json")
    texts = ["Two  Words\nhere", None, "é"]
    other_encoder = TextEncoder(path)
    tokenizer = Tokenizer.from_file(str(path))
    assert not other_encoder.cuts_words
    assert encode_texts(other_encoder, texts) == [
        reference_encode(tokenizer, text) for text in texts
    ]


def test_default_tokenizer_requires_tokenizer_dir(monkeypatch):
    monkeypatch.delenv("TOKENIZER_DIR")
    with pytest.raises(FileNotFoundError, match="set TOKENIZER_DIR"):
        TextEncoder()


def test_documents_round_trip_in_order_with_task_retries(
    spark, tmp_path, library, monkeypatch
):
    original_publish = TaskFolder.publish

    def publish_then_fail_first_attempt(folder, name, blocks):
        digest = original_publish(folder, name, blocks)
        if not TaskContext.get().attemptNumber():
            raise OSError("stopped by the test")
        return digest

    monkeypatch.setattr(TaskFolder, "publish", publish_then_fail_first_attempt)
    rows = [(-5, None), (0, ""), *((n, make_prose(30, n)) for n in range(1, 40))]
    rows += [
        *[(50, "copy")] * 30,
        (60, make_prose(30_000, 60)),
        (None, "without an id"),
    ]
    store = TokenStore(spark, tmp_path)

    docs_df = with_clashing_columns(documents(spark, reversed(rows)))
    files = (
        store.write(docs_df, TextEncoder(), end_id=2, file_tokens=500)
        .orderBy("file")
        .collect()
    )

    ids_per_doc = [[*reference_encode(library, text), 2] for _, text in rows]
    offsets = sizes_to_offsets([len(ids) for ids in ids_per_doc]).tolist()
    expected = [
        (row[0], start, len(ids), ids)
        for row, start, ids in zip(rows, offsets, ids_per_doc)
    ]
    assert TokenStore(spark, tmp_path).read().orderBy("start").collect() == expected
    assert len(files) > 4 and len(files) == len(list(tmp_path.rglob("*.pfor")))
    stored_ids = []
    for row in files:
        content = (tmp_path / row.file).read_bytes()
        assert (row.start, row.n_bytes) == (len(stored_ids), len(content))
        assert row.sha256 == hashlib.sha256(content).hexdigest()
        stored_ids += (
            TokenFileReader(pa.BufferReader(content)).ids(0, row.n_tokens).tolist()
        )
    assert stored_ids == list(itertools.chain(*ids_per_doc))


def test_store_handles_versions_duplicate_doc_ids_and_empty_documents(
    spark, tmp_path, library
):
    store = TokenStore(spark, tmp_path)
    with pytest.raises(FileNotFoundError):
        store.read()

    store.write(
        documents(spark, [(1, "a"), (1, "b"), (2, None), (3, "")]), TextEncoder()
    )
    rows = store.read().orderBy("start", "doc_id").collect()
    assert [row[:3] for row in rows] == [(1, 0, 1), (1, 1, 1), (2, 2, 0), (3, 2, 0)]
    assert sorted(row.token_ids for row in rows[:2]) == [
        reference_encode(library, t) for t in "ab"
    ]

    assert store.write(documents(spark, []), TextEncoder()).isEmpty()
    assert store.read().isEmpty()
