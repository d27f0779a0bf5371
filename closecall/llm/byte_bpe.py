"""Byte-level BPE as column expressions: encode text to token ids and decode ids to bytes.

Both are row-wise transformations with no shuffle, so every row gets a result regardless of its
other columns. Text is split into pre-tokens, and `rank_queue` applies the BPE merges to each. Each
worker keeps the ids of encoded words in a bounded cache to avoid repeating the merges.
"""

import base64
import hashlib
from pathlib import Path

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf
from tokenizers import Regex
from tokenizers.pre_tokenizers import Split

from closecall.llm.documents import text_bytes
from closecall.llm.pieces import PieceCache, encode_by_piece, flatten_lists
from closecall.llm.rank_queue import PairMerger
from closecall.llm.workers import prepare_workers, get_worker_state

# GPT-2 pre-tokenization pattern: contractions, letters, digits, other symbols and whitespace.
SPLIT_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)


def parse_ranks(content: bytes) -> dict[bytes, int]:
    """Parse a rank file. Each line holds a base64 token and its rank, which is also its id."""
    pairs = (line.split() for line in content.splitlines() if line.strip())
    ranks = {base64.b64decode(token): int(rank) for token, rank in pairs}
    if any(bytes([byte]) not in ranks for byte in range(256)):
        raise ValueError(
            "a byte-level vocabulary needs a rank for each of the 256 bytes"
        )
    return ranks


class BatchCodec:
    """Encodes and decodes Arrow batches within one worker."""

    def __init__(self, ranks: dict[bytes, int]):
        id_to_token = {rank: token for token, rank in ranks.items()}
        self._tokens = pa.array(
            map(id_to_token.get, range(max(id_to_token) + 1)), pa.binary()
        )
        # This regex engine classifies letters and digits the same way as tiktoken. The `regex`
        # module uses a newer Unicode version and would split some texts differently.
        self._split = Split(Regex(SPLIT_PATTERN), "isolated").pre_tokenize_str
        self._merge = PairMerger(ranks).merge
        self._cache = PieceCache(self._encode_pieces)

    def encode(self, texts: pa.Array) -> pa.ListArray:
        return encode_by_piece(texts, self._cache)

    def decode(self, id_lists: pa.Array) -> pa.Array:
        ids, offsets = flatten_lists(id_lists)
        in_vocab = pc.and_(pc.greater_equal(ids, 0), pc.less(ids, len(self._tokens)))
        tokens = self._tokens.take(pc.if_else(in_vocab, ids, None))
        return pc.binary_join(pa.LargeListArray.from_arrays(offsets, tokens), b"")

    def _encode_pieces(self, pieces: list[str]) -> pa.ListArray:
        ids, offsets = [], [0]
        for piece in pieces:
            for pre_token, _ in self._split(piece):
                ids += self._merge(pre_token.encode())
            offsets.append(len(ids))
        return pa.ListArray.from_arrays(offsets, pa.array(ids, pa.int32()))


class ByteBpeTokenizer:
    """Byte-level BPE tokenizer loaded from a rank file on the driver. It has no special tokens."""

    def __init__(self, spark: SparkSession, rank_file: str):
        prepare_workers(spark)
        self._content = Path(rank_file).read_bytes()
        self._digest = hashlib.sha256(self._content).digest()
        self.n_tokens = len(parse_ranks(self._content))

    def encode(self, text: str | Column) -> Column:
        """Encode text to token ids. Null or empty text yields none; invalid UTF-8 becomes U+FFFD."""

        @arrow_udf("array<int>")
        def bpe_encode(texts: pa.Array) -> pa.Array:
            return self._codec().encode(texts)

        return bpe_encode(text_bytes(text))

    def decode(self, ids: str | Column) -> Column:
        """Decode token ids to bytes: empty for a null list, and null if any id is unknown."""

        @arrow_udf("binary")
        def bpe_decode(id_lists: pa.Array) -> pa.Array:
            return self._codec().decode(id_lists)

        return bpe_decode(ids)

    def round_trip(self, text: str | Column) -> Column:
        """Encode and decode text in one UDF call, returning a struct of `ids` and `decoded` bytes."""

        @arrow_udf("ids array<int>, decoded binary")
        def bpe_round_trip(texts: pa.Array) -> pa.Array:
            ids = self._codec().encode(texts)
            return pa.StructArray.from_arrays(
                [ids, self._codec().decode(ids)], ["ids", "decoded"]
            )

        return bpe_round_trip(text_bytes(text))

    def _codec(self) -> BatchCodec:
        return get_worker_state(
            self._digest, lambda: BatchCodec(parse_ranks(self._content))
        )
