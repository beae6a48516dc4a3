"""Tests for decoding bytes into lines, without Spark. The corrupt inputs are synthetic."""

import codecs
import errno
import io
import lzma
import tracemalloc
from unittest import mock

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from pqrmill.sources import decoding
from pqrmill.sources.decoding import CODEC_SIGNATURES, UnreadableFile
from tests import mini
from tests.raw import corrupt, pack, truncated

FRAGMENTS = [
    b"\n",
    b"\r",
    b"\r\n",
    b"a",
    b" ",
    "é€".encode(),
    b"\xe9",
    b"\x0c",
    codecs.BOM_UTF8,
]


def decode_blocks(
    content: bytes, split_bytes: int = 1 << 30
) -> list[decoding.TextBlock]:
    file = pa.BufferReader(content)
    codec = decoding.detect_codec(file)
    offsets = range(0, len(content) or 1, split_bytes)
    splits = (
        decoding.read_blocks(file, codec, start, start + split_bytes)
        for start in offsets
    )
    return [block for split in splits for block in split]


def decode_lines(content: bytes, split_bytes: int = 1 << 30) -> list[str]:
    return [
        line
        for block in decode_blocks(content, split_bytes)
        for line in block.text.split("\n")
    ]


def get_decode_error(content: bytes, split_bytes: int = 1 << 30) -> str:
    with pytest.raises(UnreadableFile) as exc_info:
        decode_blocks(content, split_bytes)
    return exc_info.value.args[0]


@settings(max_examples=400, deadline=None)
@given(
    fragments=st.lists(st.sampled_from(FRAGMENTS), max_size=40),
    split_bytes=st.integers(1, 30),
    block_bytes=st.integers(1, 9),
    codec=st.sampled_from([None, None, *CODEC_SIGNATURES]),
)
def test_lines_match_text_mode_for_any_split_and_block_size(
    fragments, split_bytes, block_bytes, codec
):
    content = b"".join(fragments)
    text = io.TextIOWrapper(io.BytesIO(content), "utf-8-sig", "replace")
    expected = [line.removesuffix("\n") for line in text] or [""]
    with mock.patch.object(decoding, "BLOCK_BYTES", block_bytes):
        assert (
            decode_lines(pack(content, codec) if codec else content, split_bytes)
            == expected
        )


@pytest.mark.parametrize("codec", CODEC_SIGNATURES)
def test_decodes_concatenated_members_and_detects_truncation(codec):
    member = pack(mini.PDB, codec)
    assert decoding.detect_codec(pa.BufferReader(member)) == codec
    assert decode_lines(member * 2) == mini.PDB.splitlines() * 2
    assert {get_decode_error(member[:size]) for size in range(10, len(member))} == {
        "truncated"
    }
    assert get_decode_error(member + b"this is no member of any format") == "corrupt"


def test_text_with_bz2_prefix_is_read_as_plain_text():
    assert decode_lines(b"BZh9 is a remark\n") == ["BZh9 is a remark"]


@pytest.mark.parametrize(
    ("content", "reason"),
    [
        (corrupt(mini.PDB), "corrupt"),
        (mini.PDB.encode("utf-16"), "not_text"),
        (lzma.compress(mini.PDB.encode()), "not_text"),
        (mini.PDB.encode() + bytes(4096), "not_text"),
        (pack(pack(mini.PDB, "gzip"), "gzip"), "not_text"),
    ],
    ids=["checksum", "utf-16", "unknown format", "unwritten tail", "packed twice"],
)
def test_rejects_corrupt_or_non_text_content(content, reason):
    assert get_decode_error(content) == reason


def test_invalid_utf8_bytes_are_replaced_and_counted():
    replacement = "\N{REPLACEMENT CHARACTER}"
    (block,) = decode_blocks(b"TITLE \xe9t\xe9\n" + replacement.encode() + b"\n")
    assert block == (f"TITLE {replacement}t{replacement}\n{replacement}", 2)
    assert decode_lines(b"a\0b") == ["a\0b"]


@pytest.mark.parametrize("split_bytes", [50, 10_000])
def test_rejects_lines_exceeding_max_length(monkeypatch, split_bytes):
    monkeypatch.setattr(decoding, "BLOCK_BYTES", 16)
    monkeypatch.setattr(decoding, "LONGEST_LINE", 100)
    assert decode_lines(b"x" * 100 + b"\ny", split_bytes) == ["x" * 100, "y"]
    assert get_decode_error(b"x" * 1000, split_bytes) == "line_too_long"


def test_lines_are_batched_into_blocks():
    assert len(decode_blocks(mini.PDB.encode() * 1000)) < 30_000 / 300


def test_transient_storage_error_propagates_during_decompression():
    class FailingStream(io.BytesIO):
        def read(self, size=-1):
            raise OSError(errno.ECONNRESET, "connection reset, truncated response")

    with pytest.raises(ConnectionResetError), decoding.lasting_errors():
        list(decoding.read_blocks(FailingStream(), "gzip", 0, 10))


def test_permanent_errors_raise_unreadable_file():
    with pytest.raises(UnreadableFile, match="forbidden"), decoding.lasting_errors():
        raise OSError(errno.EACCES, "denied")


@pytest.mark.parametrize("codec", CODEC_SIGNATURES)
def test_damaged_files_do_not_leak_memory(codec):
    content_by_reason = {
        "truncated": truncated(mini.PDB, codec),
        "corrupt": pack("END", codec) + b"?" * 64,
    }
    tracemalloc.start()
    try:
        for _ in range(100):
            assert [
                get_decode_error(content) for content in content_by_reason.values()
            ] == list(content_by_reason)
        retained_bytes, _ = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert retained_bytes < 10 * decoding.BLOCK_BYTES
