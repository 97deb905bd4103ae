"""Split batches of text into dictionary-encoded words, so that each distinct word is processed only once."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tallyhall.llm.arrays import (
    to_binary_array,
    get_binary_buffers,
    sizes_to_offsets,
    parent_row_indices,
    concat_ranges,
)

_ASCII_FOLDING = bytes(
    byte if byte > 127 or chr(byte).isalnum() else ord(" ") for byte in range(256)
).lower()
_UNSPACED_SCRIPTS = "Han Hiragana Katakana Bopomofo Yi Thai Lao Khmer Myanmar Tibetan Tai_Tham Javanese Balinese"
# Kana length and voicing marks are not assigned to a specific Unicode script, so list them explicitly.
_UNSPACED = (
    "[ーｰﾞﾟ" + "".join(rf"\p{{{script}}}" for script in _UNSPACED_SCRIPTS.split()) + "]"
)


class Words(NamedTuple):
    """Dictionary-encoded words for a batch of texts: `codes` index into `vocabulary`, and `offsets` delimit the texts."""

    vocabulary: pa.Array
    codes: np.ndarray
    offsets: np.ndarray


def split_on_whitespace(texts: pa.Array) -> Words:
    """Lowercase ASCII letters and split on ASCII whitespace."""
    word_lists = pc.ascii_split_whitespace(pc.ascii_lower(texts))
    encoded = word_lists.flatten().dictionary_encode()
    return _drop_empty_words(
        encoded.dictionary, encoded.indices.to_numpy(), word_lists.offsets.to_numpy()
    )


def split_alphanumeric_words(texts: pa.Array) -> Words:
    """Split on whitespace and ASCII punctuation into lowercase alphanumeric words. Other symbols are removed."""
    data, offsets = get_binary_buffers(texts)
    folded = np.frombuffer(data.tobytes().translate(_ASCII_FOLDING), np.uint8)
    word_lists = pc.utf8_split_whitespace(
        to_binary_array(folded, offsets).view(pa.large_string())
    )
    encoded = word_lists.flatten().dictionary_encode()
    lowercased = pc.replace_substring(pc.utf8_lower(encoded.dictionary), "ß", "ss")
    normalized = pc.replace_substring_regex(
        lowercased, r"[^\pL\pM\pN]+", ""
    ).dictionary_encode()
    return _drop_empty_words(
        normalized.dictionary,
        normalized.indices.take(encoded.indices).to_numpy(),
        word_lists.offsets.to_numpy(),
    )


def split_unspaced_scripts(words: Words) -> tuple[Words, np.ndarray]:
    """Split scripts written without spaces into single-character words. Also return each word's source word index."""
    spaced = pc.replace_substring_regex(words.vocabulary, _UNSPACED, r" \0 ")
    word_lists = pc.ascii_split_whitespace(pc.ascii_trim_whitespace(spaced))
    encoded = word_lists.flatten().dictionary_encode()
    list_offsets = word_lists.offsets.to_numpy()
    sizes = np.diff(list_offsets)[words.codes]
    codes = encoded.indices.to_numpy()[concat_ranges(list_offsets[words.codes], sizes)]
    return Words(
        encoded.dictionary, codes, sizes_to_offsets(sizes)[words.offsets]
    ), parent_row_indices(sizes)


def lookup_word_indices(words: pa.Array, vocabulary: pa.Array) -> np.ndarray:
    """Return each word's index in `vocabulary`, or -1 if it is not found."""
    return (
        pc.index_in(words, value_set=vocabulary.cast(words.type))
        .fill_null(-1)
        .to_numpy()
        .astype(np.int64)
    )


def _drop_empty_words(
    vocabulary: pa.Array, codes: np.ndarray, offsets: np.ndarray
) -> Words:
    empty_positions = np.flatnonzero(codes == pc.index(vocabulary, "").as_py())
    return Words(
        vocabulary,
        np.delete(codes, empty_positions),
        offsets - np.searchsorted(empty_positions, offsets),
    )
