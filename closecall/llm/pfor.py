"""Patched frame-of-reference (PFOR) encoding (Zukowski et al., 2006) of unsigned 32-bit integers.

Each block stores its values as deltas from the block minimum, bit-packed at the width needed for a
given percentile of the deltas. Values that need more bits get a patch in the block's exception
list: a one-byte position followed by the remaining high bits in little-endian byte order. An index
stores each block's start offset, so blocks can be decoded independently.
"""

import math

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

BLOCK_SIZE = 256
PERCENTILE = 90

BLOCK_INDEX_DTYPE = np.dtype(
    [
        ("start", "<i8"),
        ("base", "<u4"),
        ("width", "u1"),
        ("n_patches", "u1"),
        ("high_bytes", "u1"),
    ]
)


def block_sizes(index: np.ndarray) -> np.ndarray:
    """Return the encoded size of each block in bytes."""
    return _packed_sizes(index) + index["n_patches"] * _patch_sizes(index)


def encode_blocks(
    values: np.ndarray, percentile: float = PERCENTILE
) -> tuple[np.ndarray, bytes]:
    """Encode `values` as a block index and payload. Length must be a multiple of `BLOCK_SIZE`."""
    blocks = values.astype("<u4").reshape(-1, BLOCK_SIZE)
    sorted_blocks = np.sort(blocks, axis=1)
    bases = sorted_blocks[:, 0]
    widths = _bit_lengths(
        sorted_blocks[:, max(math.ceil(BLOCK_SIZE * percentile / 100), 1) - 1] - bases
    )
    deltas = blocks - bases[:, None]
    overflow = deltas >> widths[:, None]
    block_ids, positions = np.nonzero(overflow)

    index = np.zeros(len(blocks), BLOCK_INDEX_DTYPE)
    index["base"], index["width"] = bases, widths
    index["n_patches"] = np.bincount(block_ids, minlength=len(blocks))
    index["high_bytes"] = (_bit_lengths(sorted_blocks[:, -1] - bases) - widths + 7) // 8
    sizes = block_sizes(index)
    index["start"] = np.cumsum(sizes) - sizes

    payload = np.zeros(sizes.sum(), np.uint8)
    for width in np.unique(widths[widths > 0]).tolist():
        has_width = widths == width
        windows = sliding_window_view(payload, width * BLOCK_SIZE // 8, writeable=True)
        windows[index["start"][has_width]] = _pack(deltas[has_width], width)

    patch_offsets = _patch_offsets(index, block_ids)
    high_bytes = index["high_bytes"][block_ids]
    high_bits = overflow[block_ids, positions]
    payload[patch_offsets] = positions
    for byte in range(int(high_bytes.max(initial=0))):
        has_byte = high_bytes > byte
        payload[patch_offsets[has_byte] + 1 + byte] = (
            high_bits[has_byte] >> 8 * byte & 0xFF
        )
    return index, payload.tobytes()


def decode_blocks(index: np.ndarray, content: bytes) -> np.ndarray:
    """Decode the blocks in `index`. Start offsets are relative to the beginning of `content`."""
    payload = np.frombuffer(content, np.uint8)
    widths = index["width"].astype(np.uint32)
    deltas = np.zeros((len(index), BLOCK_SIZE), "<u4")
    for width in np.unique(widths[widths > 0]).tolist():
        has_width = widths == width
        windows = sliding_window_view(payload, width * BLOCK_SIZE // 8)
        deltas[has_width] = _unpack(windows[index["start"][has_width]], width)

    block_ids = np.repeat(np.arange(len(index)), index["n_patches"])
    patch_offsets = _patch_offsets(index, block_ids)
    high_bytes = index["high_bytes"][block_ids]
    high_bits = np.zeros(len(block_ids), np.uint32)
    for byte in range(int(high_bytes.max(initial=0))):
        has_byte = high_bytes > byte
        high_bits[has_byte] |= (
            payload[patch_offsets[has_byte] + 1 + byte].astype(np.uint32) << 8 * byte
        )
    deltas[block_ids, payload[patch_offsets]] |= high_bits << widths[block_ids]
    return (deltas + index["base"][:, None]).ravel()


def _bit_lengths(values: np.ndarray) -> np.ndarray:
    return np.frexp(values.astype(np.float64))[1].astype(np.uint32)


def _packed_sizes(index: np.ndarray) -> np.ndarray:
    return index["width"].astype(np.int64) * (BLOCK_SIZE // 8)


def _patch_sizes(index: np.ndarray) -> np.ndarray:
    return index["high_bytes"].astype(np.int64) + 1


def _patch_offsets(index: np.ndarray, block_ids: np.ndarray) -> np.ndarray:
    """Return the byte offset of each patch, given the block it belongs to."""
    counts = index["n_patches"].astype(np.int64)
    ordinals = np.arange(len(block_ids)) - (np.cumsum(counts) - counts)[block_ids]
    return (index["start"] + _packed_sizes(index))[block_ids] + ordinals * _patch_sizes(
        index
    )[block_ids]


def _pack(blocks: np.ndarray, width: int) -> np.ndarray:
    """Pack the low `width` bits of each block into consecutive bit planes of `BLOCK_SIZE` bits."""
    planes = [np.packbits(blocks & (1 << bit) != 0, axis=1) for bit in range(width)]
    return np.concatenate(planes, axis=1)


def _unpack(packed: np.ndarray, width: int) -> np.ndarray:
    blocks = np.zeros((len(packed), BLOCK_SIZE), np.uint32)
    for plane in reversed(np.split(packed, width, axis=1)):
        blocks <<= 1
        blocks |= np.unpackbits(plane, axis=1)
    return blocks
