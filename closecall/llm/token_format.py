"""Reader and writer for the binary token file format.

All numbers are little-endian. A file contains, in order:

1. the concatenated token ids of its documents, as patched frame-of-reference (PFOR) blocks;
2. one `pfor.BLOCK_INDEX_DTYPE` record per block;
3. one `DOCUMENT_INDEX_DTYPE` record per document;
4. the `FOOTER`: the number of blocks, the number of documents, and `MAGIC`.
"""

import struct

import numpy as np
import pyarrow as pa

from closecall.llm import pfor

MAGIC = b"TOKPFOR1"
FOOTER = struct.Struct("<qq8s")
DOCUMENT_INDEX_DTYPE = np.dtype(
    [("doc_id", "<i8"), ("has_id", "?"), ("n_tokens", "<i8")]
)

# Small enough for the codec's arrays to fit in the CPU cache.
BLOCKS_PER_STEP = 512


class TokenFileWriter:
    """Appends documents to an open file, keeping only the block and document indexes in memory."""

    def __init__(self, file: pa.NativeFile, percentile: float = pfor.PERCENTILE):
        self._file = file
        self._percentile = percentile
        self._unwritten = np.zeros(0, np.uint32)
        self._blocks = [np.zeros(0, pfor.BLOCK_INDEX_DTYPE)]
        self._documents = [np.zeros(0, DOCUMENT_INDEX_DTYPE)]

    def append(
        self, doc_ids: pa.Array, lengths: np.ndarray, token_ids: np.ndarray
    ) -> None:
        """Append documents, given their lengths and concatenated token ids."""
        fields = [doc_ids.fill_null(0), doc_ids.is_valid(), lengths]
        self._documents.append(np.rec.fromarrays(fields, DOCUMENT_INDEX_DTYPE))
        values = np.concatenate([self._unwritten, token_ids.astype(np.uint32)])
        aligned_length = len(values) - len(values) % pfor.BLOCK_SIZE
        self._write_blocks(values[:aligned_length])
        self._unwritten = values[aligned_length:].copy()

    def finish(self) -> tuple[int, int]:
        """Write the final block, indexes and footer, and return the document and token counts."""
        padding = -len(self._unwritten) % pfor.BLOCK_SIZE
        self._write_blocks(
            np.append(self._unwritten, np.repeat(self._unwritten[-1:], padding))
        )
        blocks = np.concatenate(self._blocks)
        documents = np.concatenate(self._documents)
        self._file.write(blocks.tobytes())
        self._file.write(documents.tobytes())
        self._file.write(FOOTER.pack(len(blocks), len(documents), MAGIC))
        return len(documents), int(documents["n_tokens"].sum())

    def _write_blocks(self, values: np.ndarray) -> None:
        step = BLOCKS_PER_STEP * pfor.BLOCK_SIZE
        for start in range(0, len(values), step):
            index, payload = pfor.encode_blocks(
                values[start : start + step], self._percentile
            )
            index["start"] += self._file.tell()
            self._file.write(payload)
            self._blocks.append(index)


class TokenFileReader:
    """Random-access reader for an open file. Document `i` spans tokens `bounds[i]:bounds[i+1]`."""

    def __init__(self, file: pa.NativeFile):
        self._file = file
        footer_start = file.size() - FOOTER.size
        if footer_start < 0 or not file.read_at(FOOTER.size, footer_start).endswith(
            MAGIC
        ):
            raise ValueError("not a complete token file")
        n_blocks, n_documents, _ = FOOTER.unpack(
            file.read_at(FOOTER.size, footer_start)
        )
        block_index_bytes = n_blocks * pfor.BLOCK_INDEX_DTYPE.itemsize
        index_bytes = block_index_bytes + n_documents * DOCUMENT_INDEX_DTYPE.itemsize
        indexes = file.read_at(index_bytes, footer_start - index_bytes)
        self._blocks = np.frombuffer(
            indexes[:block_index_bytes], pfor.BLOCK_INDEX_DTYPE
        )
        self.documents = np.frombuffer(
            indexes[block_index_bytes:], DOCUMENT_INDEX_DTYPE
        )
        self.bounds = np.append(0, np.cumsum(self.documents["n_tokens"]))

    def read(self, start: int, stop: int) -> np.ndarray:
        """Return the token ids in `[start, stop)`, reading only the blocks that contain them."""
        first_block, n_skipped = divmod(start, pfor.BLOCK_SIZE)
        blocks = self._blocks[first_block : -(-stop // pfor.BLOCK_SIZE)]
        chunks = [np.zeros(0, "<u4")]
        for chunk_start in range(0, len(blocks), BLOCKS_PER_STEP):
            index = blocks[chunk_start : chunk_start + BLOCKS_PER_STEP].copy()
            offset = int(index["start"][0])
            index["start"] -= offset
            payload = self._file.read_at(int(pfor.block_sizes(index).sum()), offset)
            chunks.append(pfor.decode_blocks(index, payload))
        return np.concatenate(chunks)[n_skipped : n_skipped + stop - start]
