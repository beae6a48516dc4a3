"""Binary file format for the token ids of consecutive documents.

    blocks      concatenated token ids, encoded as patched frame-of-reference (PFOR) blocks
    index       byte offset of each block, plus the end offset of the last one
    documents   per document: its id, start and end token offsets, and the CRC-32 of its token ids
    footer      block count, document count and magic bytes

Files are written in a single pass. Reading a range of token ids requires only the footer, two index
entries and a few blocks.
"""

import itertools
import math
import struct
import zlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from pqrmill.llm import patched_blocks
from pqrmill.llm.arrays import changes
from pqrmill.llm.patched_blocks import BLOCK_VALUES, INDEX_DTYPE

FORMAT_MAGIC = b"PFORIDS1"
TOKEN_ID_DTYPE = np.dtype("<u4")
DOCUMENT_DTYPE = np.dtype(
    [
        ("doc_id", "<i8"),
        ("has_id", "?"),
        ("start", "<i8"),
        ("end", "<i8"),
        ("crc32", "<u4"),
    ]
)
FOOTER_FORMAT = "<qq8s"
FOOTER_BYTES = struct.calcsize(FOOTER_FORMAT)

# Small enough for the codec's arrays to fit in the CPU cache.
_IDS_PER_BATCH = 1 << 18


class TokenizedDocuments(NamedTuple):
    """A batch of documents, where document `n` has token ids `ids[offsets[n]:offsets[n + 1]]`."""

    doc_ids: pa.Array
    offsets: np.ndarray
    ids: np.ndarray

    def checksums(self) -> np.ndarray:
        """Compute the CRC-32 of each document's token ids as little-endian 32-bit integers."""
        ids = self.ids.astype(TOKEN_ID_DTYPE, copy=False)
        spans = itertools.pairwise(self.offsets.tolist())
        return np.array([zlib.crc32(ids[start:end]) for start, end in spans], np.uint32)


class TokenFileWriter:
    """Streams documents into one token file, buffering the index and document table until the end."""

    def __init__(self, percentile: float):
        self.percentile = percentile
        self.n_documents = self.n_tokens = self.n_bytes = 0
        self._waiting = np.zeros(0, TOKEN_ID_DTYPE)
        self._index = [np.zeros(1, INDEX_DTYPE)]
        self._documents = [np.zeros(0, DOCUMENT_DTYPE)]

    def add(self, documents: TokenizedDocuments) -> Iterator[bytes]:
        """Append documents and yield the encoded bytes of any completed blocks."""
        doc_ids = documents.doc_ids
        offsets = self.n_tokens + documents.offsets
        columns = [doc_ids.fill_null(0), doc_ids.is_valid(), offsets[:-1], offsets[1:]]
        self._documents.append(
            np.rec.fromarrays([*columns, documents.checksums()], DOCUMENT_DTYPE)
        )
        self.n_documents += len(doc_ids)
        self.n_tokens += len(documents.ids)
        ids = np.concatenate([self._waiting, documents.ids])
        full_block_ids, self._waiting = np.split(
            ids, [len(ids) - len(ids) % BLOCK_VALUES]
        )
        for start in range(0, len(full_block_ids), _IDS_PER_BATCH):
            yield self._blocks(full_block_ids[start : start + _IDS_PER_BATCH])

    def finish(self) -> Iterator[bytes]:
        """Flush any buffered token ids, then yield the index, document table and footer."""
        yield self._blocks(self._waiting)
        index = np.concatenate(self._index).astype(INDEX_DTYPE)
        footer = struct.pack(
            FOOTER_FORMAT, len(index) - 1, self.n_documents, FORMAT_MAGIC
        )
        for chunk in (
            index.tobytes(),
            *(table.tobytes() for table in self._documents),
            footer,
        ):
            self.n_bytes += len(chunk)
            yield chunk

    def _blocks(self, ids: np.ndarray) -> bytes:
        data, block_offsets = patched_blocks.encode(ids, self.percentile)
        self._index.append(self.n_bytes + block_offsets[1:])
        self.n_bytes += len(data)
        return data.tobytes()


class TokenFileReader:
    """Random-access reader over an open token file, for use in training data loaders."""

    def __init__(self, file: pa.NativeFile):
        self._file = file
        footer = file.read_at(FOOTER_BYTES, max(file.size() - FOOTER_BYTES, 0))
        if len(footer) < FOOTER_BYTES or not footer.endswith(FORMAT_MAGIC):
            raise ValueError("this is not a complete token file")
        n_blocks, self.n_documents, _ = struct.unpack(FOOTER_FORMAT, footer)
        self._documents_at = (
            file.size() - FOOTER_BYTES - self.n_documents * DOCUMENT_DTYPE.itemsize
        )
        self._index_at = self._documents_at - (n_blocks + 1) * INDEX_DTYPE.itemsize
        last_entry = self._entries(max(self.n_documents - 1, 0), self.n_documents)
        self.n_tokens = int(last_entry["end"].sum())

    def _read(
        self, dtype: np.dtype, table_offset: int, start: int, end: int
    ) -> np.ndarray:
        size = (end - start) * dtype.itemsize
        offset = table_offset + start * dtype.itemsize
        return np.frombuffer(self._file.read_at(size, offset), dtype)

    def _entries(self, start: int, end: int) -> np.ndarray:
        return self._read(DOCUMENT_DTYPE, self._documents_at, start, end)

    def ids(self, start: int, end: int) -> np.ndarray:
        """Read token ids in the file-relative range [start, end), decoding only the blocks needed."""
        if not 0 <= start <= end <= self.n_tokens:
            raise IndexError(f"the file has no ids from {start} to {end}")
        first_block, n_skipped = divmod(start, BLOCK_VALUES)
        offsets = self._read(
            INDEX_DTYPE, self._index_at, first_block, math.ceil(end / BLOCK_VALUES) + 1
        )
        data = self._read(np.dtype(np.uint8), 0, offsets[0], offsets[-1])
        return patched_blocks.decode(data, offsets - offsets[0])[
            n_skipped : n_skipped + end - start
        ]

    def documents(self) -> Iterator[tuple[int, TokenizedDocuments]]:
        """Yield all documents in batches, as (token offset within the file, batch) pairs.

        Raises ValueError if a document's token ids do not match its stored checksum.
        """
        entries = self._entries(0, self.n_documents)
        batch_starts = np.flatnonzero(changes(entries["start"] // _IDS_PER_BATCH))
        for chunk in np.split(entries, batch_starts)[1:]:
            start = int(chunk["start"][0])
            end = int(chunk["end"][-1])
            doc_ids = pa.array(chunk["doc_id"].copy(), mask=~chunk["has_id"])
            batch = TokenizedDocuments(
                doc_ids, np.append(chunk["start"], end) - start, self.ids(start, end)
            )
            if (batch.checksums() != chunk["crc32"]).any():
                raise ValueError(f"the token ids between {start} and {end} are damaged")
            yield start, batch
