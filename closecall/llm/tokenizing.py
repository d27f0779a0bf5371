"""Token ids from a tokenizer file of the `tokenizers` library."""

import hashlib
import os
from dataclasses import dataclass
from functools import partial
from pathlib import Path
from typing import Self

import pyarrow as pa
from tokenizers import Tokenizer

from closecall.llm.pieces import PieceCache, decode_utf8, encode_by_piece
from closecall.llm.workers import get_worker_state

# Made-up text with every kind of place at which `pieces` cuts.
PROBE_TEXT = "One of us, isn't it?  Yes.\n\nSee example.com, e.g. 1,5 km.\r\n\tÀ bientôt, Straße 2."


@dataclass(frozen=True)
class TextTokenizer:
    """A tokenizer's definition, which travels with the tasks. It adds no special tokens."""

    definition: bytes
    by_word: bool

    @classmethod
    def from_file(cls, path: str, by_word: bool = False) -> Self:
        """Read a tokenizer file on the application's machine.

        With `by_word`, a worker has the library encode each distinct word once. That is several
        times faster and gives the same ids, provided that the tokenizer splits text before white
        space and between a letter and `.` or `,`. A tokenizer that visibly does not is refused.
        """
        definition = Path(path).read_bytes()
        if by_word:
            encode = partial(_encode_batch, _load_tokenizer(definition))
            if encode_by_piece(pa.array([PROBE_TEXT]), PieceCache(encode)) != encode(
                [PROBE_TEXT]
            ):
                raise ValueError(
                    f"{path} has tokens that span words; leave by_word off"
                )
        return cls(definition, by_word)

    def __call__(self, texts: pa.Array) -> pa.ListArray:
        """The ids of each text, which is given in UTF-8."""
        key = hashlib.sha256(self.definition).digest(), self.by_word
        if self.by_word:
            cache = get_worker_state(
                key,
                lambda: PieceCache(
                    partial(_encode_batch, _load_tokenizer(self.definition))
                ),
            )
            return encode_by_piece(texts, cache)
        return _encode_batch(
            get_worker_state(key, lambda: _load_tokenizer(self.definition)),
            decode_utf8(texts),
        )


def _load_tokenizer(definition: bytes) -> Tokenizer:
    # A task has one core; the library's own thread pool would fight the other tasks for theirs.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_buffer(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def _encode_batch(tokenizer: Tokenizer, texts: list[str]) -> pa.ListArray:
    encodings = tokenizer.encode_batch_fast(texts, add_special_tokens=False)
    return pa.array([encoding.ids for encoding in encodings], pa.list_(pa.int32()))
