"""Patched frame-of-reference (PFOR) encoding of unsigned 32-bit integers (Zukowski et al., 2006).

Values are encoded in blocks of 128, as deltas from the block minimum. All fields are
little-endian:

    header      the minimum value (4 bytes), `width`, the exception count, `high_bytes`
    slots       the low `width` bits of each of the 128 deltas
    exceptions  for each delta that overflows: its slot index (1 byte), its high bits (`high_bytes`)

The bit width is chosen from a percentile of the deltas, so a few outliers do not widen every slot.
Blocks vary in size, and an index of their byte offsets lets each be decoded independently.
"""

import math
from collections.abc import Iterator

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from pqrmill.llm.arrays import sizes_to_offsets, concat_ranges

BLOCK_VALUES = 128
PERCENTILE = 90
HEADER_DTYPE = np.dtype(
    [("base", "<u4"), ("width", "u1"), ("n_exceptions", "u1"), ("high_bytes", "u1")]
)
INDEX_DTYPE = np.dtype("<i8")

_WORD_BITS = 32


def _bit_length(values: np.ndarray) -> np.ndarray:
    return np.frexp(values.astype(np.float64))[1].astype(np.int64)


def _slot_bytes(width: np.ndarray | int) -> np.ndarray | int:
    return width * (BLOCK_VALUES // 8)


def _pack_bits(blocks: np.ndarray, width: int) -> np.ndarray:
    """Bit-pack blocks, vectorized over groups of 32 values, which each fill exactly `width` words."""
    lanes = np.ascontiguousarray(blocks.reshape(-1, _WORD_BITS).T)
    words = np.zeros((width, lanes.shape[1]), "<u4")
    for lane_idx, lane in enumerate(lanes):
        word_idx, shift = divmod(lane_idx * width, _WORD_BITS)
        words[word_idx] |= lane << shift
        if shift + width > _WORD_BITS:
            words[word_idx + 1] |= lane >> (_WORD_BITS - shift)
    return np.ascontiguousarray(words.T).view(np.uint8).reshape(len(blocks), -1)


def _unpack_bits(slots: np.ndarray, width: int) -> np.ndarray:
    words = np.ascontiguousarray(slots.view("<u4").reshape(-1, width).T)
    lanes = np.empty((_WORD_BITS, words.shape[1]), np.uint32)
    for lane_idx in range(_WORD_BITS):
        word_idx, shift = divmod(lane_idx * width, _WORD_BITS)
        lanes[lane_idx] = words[word_idx] >> shift
        if shift + width > _WORD_BITS:
            lanes[lane_idx] |= words[word_idx + 1] << (_WORD_BITS - shift)
    lanes &= 2**width - 1
    return lanes.T.reshape(-1, BLOCK_VALUES)


def _group_by_width(headers: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    widths = headers["width"]
    return (
        (int(n), np.flatnonzero(widths == n)) for n in np.unique(widths[widths > 0])
    )


def _locate_exceptions(
    headers: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the block index and byte offset of each exception."""
    counts = headers["n_exceptions"].astype(np.int64)
    block_idx = np.repeat(np.arange(len(headers)), counts)
    list_offsets = (
        offsets[:-1]
        + HEADER_DTYPE.itemsize
        + _slot_bytes(headers["width"].astype(np.int64))
    )
    return block_idx, list_offsets[block_idx] + concat_ranges(0, counts) * (
        1 + headers["high_bytes"][block_idx]
    )


def encode(
    values: np.ndarray, percentile: float = PERCENTILE
) -> tuple[np.ndarray, np.ndarray]:
    """Return the encoded bytes and the block offsets, including the end offset of the last block.

    A partial last block is padded with its minimum value.
    """
    if not len(values):
        return np.zeros(0, np.uint8), np.zeros(1, INDEX_DTYPE)
    if padding := -len(values) % BLOCK_VALUES:
        values = np.pad(
            values, (0, padding), constant_values=values[padding - BLOCK_VALUES :].min()
        )
    blocks = values.astype(np.uint32, copy=False).reshape(-1, BLOCK_VALUES)
    rank = max(math.ceil(percentile / 100 * BLOCK_VALUES) - 1, 0)
    base, percentile_value, max_value = np.sort(blocks)[:, [0, rank, -1]].T
    deltas = blocks - base[:, None]
    width = _bit_length(percentile_value - base)
    masks = ((1 << width) - 1).astype(np.uint32)[:, None]
    outliers = np.flatnonzero(deltas > masks)
    counts = np.bincount(outliers // BLOCK_VALUES, minlength=len(blocks))
    high_bytes = (_bit_length(max_value - base) - width + 7) // 8
    headers = np.asarray(
        np.rec.fromarrays([base, width, counts, high_bytes], HEADER_DTYPE)
    )
    offsets = sizes_to_offsets(
        HEADER_DTYPE.itemsize + _slot_bytes(width) + counts * (1 + high_bytes)
    )

    data = np.empty(offsets[-1], np.uint8)
    header_bytes = headers.view(np.uint8).reshape(len(blocks), -1)
    sliding_window_view(data, HEADER_DTYPE.itemsize, writeable=True)[offsets[:-1]] = (
        header_bytes
    )
    for bits, selected in _group_by_width(headers):
        slots = sliding_window_view(
            data[HEADER_DTYPE.itemsize :], _slot_bytes(bits), writeable=True
        )
        slots[offsets[selected]] = _pack_bits(deltas[selected] & masks[selected], bits)
    block_idx, exception_offsets = _locate_exceptions(headers, offsets)
    data[exception_offsets] = outliers % BLOCK_VALUES
    high_bits = deltas.ravel()[outliers] >> width[block_idx]
    for byte in range(high_bytes.max()):
        has_byte = high_bytes[block_idx] > byte
        data[exception_offsets[has_byte] + 1 + byte] = (
            high_bits[has_byte] >> 8 * byte & 0xFF
        )
    return data, offsets


def decode(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Decode all 128 values of each block delimited by consecutive `offsets`."""
    values = np.zeros((len(offsets) - 1, BLOCK_VALUES), np.uint32)
    if not len(values):
        return values.ravel()
    headers = (
        sliding_window_view(data, HEADER_DTYPE.itemsize)[offsets[:-1]]
        .view(HEADER_DTYPE)
        .ravel()
    )
    for bits, selected in _group_by_width(headers):
        slots = sliding_window_view(data[HEADER_DTYPE.itemsize :], _slot_bytes(bits))
        values[selected] = _unpack_bits(slots[offsets[selected]], bits)
    block_idx, exception_offsets = _locate_exceptions(headers, offsets)
    high_bits = np.zeros(len(block_idx), np.uint32)
    high_bytes = headers["high_bytes"][block_idx]
    for byte in range(high_bytes.max(initial=0)):
        has_byte = high_bytes > byte
        high_bits[has_byte] |= (
            data[exception_offsets[has_byte] + 1 + byte].astype(np.uint32) << 8 * byte
        )
    values[block_idx, data[exception_offsets]] |= (
        high_bits << headers["width"][block_idx]
    )
    values += headers["base"][:, None]
    return values.ravel()


def pack(values: np.ndarray) -> bytes:
    """Serialize values to self-contained bytes: the value count, the offset index and the blocks."""
    data, offsets = encode(values)
    return (
        np.append(len(values), offsets).astype(INDEX_DTYPE).tobytes() + data.tobytes()
    )


def unpack(packed: bytes) -> np.ndarray:
    """Deserialize the output of `pack`."""
    count = int(np.frombuffer(packed, INDEX_DTYPE, 1)[0])
    index = np.frombuffer(packed, INDEX_DTYPE, math.ceil(count / BLOCK_VALUES) + 2)
    return decode(np.frombuffer(packed, np.uint8, offset=index.nbytes), index[1:])[
        :count
    ]
