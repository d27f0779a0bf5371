"""Split text into words for the toxicity model, normalizing simple obfuscations."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import (
    array_distinct,
    array_remove,
    arrow_udf,
    concat,
    lit,
    make_valid_utf8,
)

from closecall.llm.documents import text_or_empty
from closecall.llm.pieces import pretokenize

NON_WORD_PATTERN = r"[^\p{L}\p{M}\p{N}]+"


def clean_text(text: str | Column) -> Column:
    """Prepare text for `split_words`: valid UTF-8 with a trailing newline as a text delimiter."""
    return concat(make_valid_utf8(text_or_empty(text)), lit("\n"))


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return a vocabulary, a flat array of word indices into it, and the offsets between texts.

    Words are split on whitespace, lowercased and stripped of punctuation and symbols, so
    `I.d.i.o.t!` becomes `idiot` and a punctuation-only word becomes empty. Consecutive
    single characters are merged into one word.
    """
    pieces, offsets = pretokenize(texts, _word_start_mask)
    encoded = pieces.dictionary_encode()
    lowercased = pc.utf8_lower(encoded.dictionary.cast(pa.string()))
    return (
        pc.replace_substring_regex(lowercased, NON_WORD_PATTERN, ""),
        encoded.indices.to_numpy(),
        offsets,
    )


def distinct_words(text: str | Column) -> Column:
    """Return the distinct non-empty words of a text."""

    @arrow_udf("array<string>")
    def extract_words(texts: pa.Array) -> pa.Array:
        vocabulary, indices, offsets = split_words(texts)
        return pa.ListArray.from_arrays(
            offsets.astype(np.int32), vocabulary.take(indices)
        )

    return array_remove(array_distinct(extract_words(clean_text(text))), "")


def _word_start_mask(data: np.ndarray) -> np.ndarray:
    is_space = data <= ord(" ")
    # Padded so that index i + 2 corresponds to byte i.
    padded_is_space = np.concatenate([[True, True], is_space, [True, True]])
    next_char_ends_word = np.concatenate([data < ord("0"), [True, True]])[2:]
    between_single_chars = (
        (data == ord(" "))
        & padded_is_space[:-4]
        & ~padded_is_space[1:-3]
        & ~padded_is_space[3:-1]
        & next_char_ends_word
    )
    return np.append(is_space & ~between_single_chars, False)
