"""Pre-tokenize batches of text and memoize per-word computations.

Words repeat often, so each task splits its texts into word-sized pieces, looks them up in a
size-bounded cache, and computes values only for the cache misses.
"""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# In UTF-8, the second-to-last byte of every non-ASCII whitespace character is one of these.
MULTIBYTE_SPACE_BYTES = (0x80, 0x81, 0x9A, 0xC2)

PIECES_PER_BATCH = 20_000


def flatten_texts(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all texts and their offsets. Nulls are treated as empty."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets_buffer, data = texts.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a zero-copy binary array from the slices of `data` between consecutive offsets."""
    buffers = [
        None,
        pa.py_buffer(np.ascontiguousarray(offsets, np.int64)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def flatten_lists(lists: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return the flattened list elements and the list offsets. Nulls are treated as empty."""
    lengths = pc.list_value_length(lists).fill_null(0).to_numpy()
    return lists.flatten(), np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def piece_starts(data: np.ndarray) -> np.ndarray:
    """Mark where whitespace follows non-whitespace, or `.` or `,` follows an ASCII letter.

    Common pre-tokenizers all split at these positions, regardless of the surrounding context.
    """
    is_space = (data == ord(" ")) | (data - ord("\t") < 5)
    is_letter = (data | 0x20) - ord("a") < 26
    is_punctuation = (data == ord(".")) | (data == ord(","))
    may_end_space = is_space.copy()
    is_non_ascii = data[1:] >= 0x80
    for byte in MULTIBYTE_SPACE_BYTES:
        may_end_space[1:] |= is_non_ascii & (data[:-1] == byte)
    starts = np.zeros(len(data) + 1, bool)
    starts[1:-1] = (is_space[1:] & ~may_end_space[:-1]) | (
        is_punctuation[1:] & is_letter[:-1]
    )
    return starts


def pretokenize(
    texts: pa.Array, find_starts: Callable[[np.ndarray], np.ndarray] = piece_starts
) -> tuple[pa.Array, np.ndarray]:
    """Split texts losslessly into a flat array of pieces, and return it with per-text offsets."""
    data, text_offsets = flatten_texts(texts)
    starts = find_starts(data)
    starts[text_offsets] = True
    piece_offsets = np.flatnonzero(starts)
    return to_binary_array(data, piece_offsets), np.searchsorted(
        piece_offsets, text_offsets
    )


def decode_utf8(pieces: pa.Array) -> list[str]:
    """Decode pieces to Python strings, replacing invalid UTF-8 with U+FFFD."""
    return [
        piece.decode(errors="replace")
        for piece in pieces.to_numpy(zero_copy_only=False)
    ]


class PieceCache:
    """A size-bounded, least-frequently-used (LFU) cache of `compute` results, keyed by piece."""

    def __init__(
        self, compute: Callable[[list[str]], pa.Array], max_bytes: int = 48 << 20
    ):
        self._compute = compute
        self._max_bytes = max_bytes
        self._pieces = pa.array([], pa.large_binary())
        self._values = compute([])
        self._uses = np.zeros(0, np.int32)

    @property
    def nbytes(self) -> int:
        return self._pieces.nbytes + self._values.nbytes

    def values(self, pieces: pa.Array) -> pa.Array:
        """Return the value for each piece, computing any that are not cached."""
        encoded = pieces.dictionary_encode()
        slots = self._slots(encoded.dictionary)
        values = self._values.take(slots).take(encoded.indices)
        while self.nbytes > self._max_bytes:
            self._forget_rare_pieces()
        # Arrow's memory pool would otherwise retain freed copies, several times the cache size.
        pa.default_memory_pool().release_unused()
        return values

    def _slots(self, unique_pieces: pa.Array) -> np.ndarray:
        """Return the cache index of each piece, computing and inserting any misses."""
        match_indices = (
            pc.index_in(self._pieces, unique_pieces).fill_null(-1).to_numpy()
        )
        hits = np.flatnonzero(match_indices >= 0)
        self._uses[hits] += 1
        slots = np.full(len(unique_pieces), -1)
        slots[match_indices[hits]] = hits

        misses = np.flatnonzero(slots < 0)
        slots[misses] = len(self._pieces) + np.arange(len(misses))
        new_pieces = unique_pieces.take(misses)
        new_values = [
            self._compute(decode_utf8(new_pieces[start : start + PIECES_PER_BATCH]))
            for start in range(0, len(new_pieces), PIECES_PER_BATCH)
        ]
        self._pieces = pa.concat_arrays([self._pieces, new_pieces])
        self._values = pa.concat_arrays([self._values, *new_values])
        self._uses = np.concatenate([self._uses, np.ones(len(new_pieces), np.int32)])
        return slots

    def _forget_rare_pieces(self) -> None:
        """Evict the least frequently used quarter of entries, oldest first on ties."""
        retained_indices = np.sort(
            np.argsort(self._uses, kind="stable")[len(self._uses) // 4 + 1 :]
        )
        self._pieces, self._values = self._pieces.take(
            retained_indices
        ), self._values.take(retained_indices)
        self._uses = self._uses[retained_indices]


def encode_by_piece(texts: pa.Array, cache: PieceCache) -> pa.ListArray:
    """Encode each text by concatenating the token ids that `cache` returns for its pieces."""
    pieces, text_offsets = pretokenize(texts)
    token_ids, piece_offsets = flatten_lists(cache.values(pieces))
    return pa.ListArray.from_arrays(
        pa.array(piece_offsets[text_offsets], pa.int32()), token_ids
    )
