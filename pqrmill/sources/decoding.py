"""Executor-side decoding of raw file bytes into blocks of complete lines.

Compression is detected from the file content alone. Non-retryable problems with the file itself
raise `UnreadableFile`. All other storage errors propagate, so that Spark retries the task.
"""

import contextlib
import errno
import io
import re
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import pyarrow as pa

PLAIN = "plain"
# Magic bytes of each compression format, keyed by Arrow codec name.
CODEC_SIGNATURES = {
    "gzip": rb"\x1f\x8b",
    "bz2": rb"BZh[1-9](?:1AY&SY|\x17rE8P\x90)",
    "zstd": rb"\x28\xb5\x2f\xfd",
    "lz4": rb"\x04\x22\x4d\x18",
}
MISSING = "missing"
# Non-retryable file system errors, mapped to their reason codes.
PERMANENT_ERRORS = {
    errno.ENOENT: MISSING,
    errno.ENOTDIR: MISSING,
    errno.EACCES: "forbidden",
    errno.EPERM: "forbidden",
    errno.ENAMETOOLONG: "bad_path",
}
BLOCK_BYTES = 1 << 15
LONGEST_LINE = 1 << 26

_LINE_BREAK = re.compile(rb"\r\n?|\n")
_ZERO_SECTOR = bytes(512)
_REPLACEMENT_CHAR = "\N{REPLACEMENT CHARACTER}"


class UnreadableFile(Exception):
    """A non-retryable read error. Its arguments are a reason code and a detail message."""


class _StorageError(Exception):
    """Wraps a storage error to distinguish it from decompression errors, which are also `OSError`s."""


class TextBlock(NamedTuple):
    """Newline-separated text in which `n_replaced` invalid byte sequences were replaced by U+FFFD."""

    text: str
    n_replaced: int = 0


@contextlib.contextmanager
def lasting_errors() -> Iterator[None]:
    """Re-raise any `PERMANENT_ERRORS` raised inside the block as `UnreadableFile`."""
    try:
        yield
    except OSError as error:
        if error.errno not in PERMANENT_ERRORS:
            raise
        raise UnreadableFile(PERMANENT_ERRORS[error.errno], str(error)) from error


def detect_codec(file: pa.NativeFile) -> str:
    """Return the codec matching the file's magic bytes, or `plain` if none matches."""
    header = file.read_at(16, 0)
    return next(
        (
            codec
            for codec, signature in CODEC_SIGNATURES.items()
            if re.match(signature, header)
        ),
        PLAIN,
    )


def _find_line_start(file: pa.NativeFile, position: int) -> int:
    """Return the offset of the first line start at or after `position`, or the end of the file."""
    if not 0 < position < file.size():
        return min(position, file.size())
    for offset in range(position - 1, position + LONGEST_LINE, BLOCK_BYTES):
        window = file.read_at(BLOCK_BYTES + 1, offset)
        line_break = _LINE_BREAK.search(window)
        if line_break and line_break.start() < BLOCK_BYTES:
            return offset + line_break.end()
        if len(window) <= BLOCK_BYTES:
            return offset + len(window)
    raise UnreadableFile("line_too_long", f"no line break follows byte {position}")


def _read_plain_chunks(file: pa.NativeFile, start: int, end: int) -> Iterator[bytes]:
    position = _find_line_start(file, start)
    end = _find_line_start(file, end)
    file.seek(position)
    # Each read from an object store is a separate request, so fetch many blocks at once.
    while position < end:
        buffer = file.read(min(end - position, 128 * BLOCK_BYTES))
        if not buffer:
            raise UnreadableFile("changed", f"it now ends at byte {position}")
        position += len(buffer)
        yield from (
            buffer[offset : offset + BLOCK_BYTES]
            for offset in range(0, len(buffer), BLOCK_BYTES)
        )


class _CompressedSource(io.RawIOBase):
    def __init__(self, file: pa.NativeFile):
        self._file = file

    def readable(self) -> bool:
        return True

    def read(self, size: int = -1) -> bytes:
        try:
            return self._file.read(size)
        except OSError as error:
            raise _StorageError from error


def _read_decompressed_chunks(file: pa.NativeFile, codec: str) -> Iterator[bytes]:
    file.seek(0)
    stream = pa.CompressedInputStream(_CompressedSource(file), codec)
    try:
        # Use `read_buffer` because PyArrow leaks the allocated buffer when `read` fails.
        while chunk := stream.read_buffer(BLOCK_BYTES).to_pybytes():
            yield chunk
    except _StorageError as storage_error:
        raise storage_error.__cause__ from None
    except OSError as error:
        reason = "truncated" if "truncated" in str(error).lower() else "corrupt"
        raise UnreadableFile(reason, str(error)) from error


def _align_chunks_to_lines(chunks: Iterable[bytes]) -> Iterator[bytes]:
    partial_line = bytearray()
    for chunk in chunks:
        # A trailing carriage return may be the first half of a CRLF that spans two chunks.
        boundary = max(chunk.rfind(b"\n"), chunk.rfind(b"\r", 0, -1)) + 1
        if boundary:
            yield bytes(partial_line) + chunk[:boundary]
            partial_line.clear()
        partial_line += chunk[boundary:]
        if len(partial_line) > LONGEST_LINE:
            raise UnreadableFile(
                "line_too_long", f"a line has more than {LONGEST_LINE} bytes"
            )
    if partial_line:
        yield bytes(partial_line)


def _decode(lines: bytes) -> TextBlock:
    lines = (
        lines.replace(b"\r\n", b"\n").replace(b"\r", b"\n") if b"\r" in lines else lines
    )
    text = lines.decode(errors="replace").removesuffix("\n")
    n_replaced = (
        0
        if text.isascii()
        else text.count(_REPLACEMENT_CHAR) - lines.count(_REPLACEMENT_CHAR.encode())
    )
    if b"\0" in lines and (n_replaced or _ZERO_SECTOR in lines):
        raise UnreadableFile(
            "not_text", "it holds binary data or a stretch that was never written"
        )
    return TextBlock(text, n_replaced)


def read_blocks(
    file: pa.NativeFile, codec: str, start: int, end: int
) -> Iterator[TextBlock]:
    """Yield blocks of the lines that start within a byte range.

    Compressed files are not splittable, so the range starting at byte 0 reads the whole file.
    Lines end with LF, CR or CRLF. A byte order mark is stripped, and an empty file yields one
    blank line.
    """
    if codec != PLAIN and start:
        return
    chunks = (
        _read_plain_chunks(file, start, end)
        if codec == PLAIN
        else _read_decompressed_chunks(file, codec)
    )
    blocks = map(_decode, _align_chunks_to_lines(chunks))
    if not start:
        first_block = next(blocks, TextBlock(""))
        yield first_block._replace(
            text=first_block.text.removeprefix("\N{BYTE ORDER MARK}")
        )
    yield from blocks
