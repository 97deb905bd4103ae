"""Encode text to token ids using a `tokenizers` file, encoding each distinct word only once."""

import json
import os
import threading

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from tallyhall.llm.arrays import to_binary_array, get_binary_buffers, get_list_buffers

TOKEN_DTYPE = np.dtype("<u4")
CHUNK_BYTES = 4 * 2**20

_REMEMBERED_WORDS = 400_000
_MAX_CACHED_WORD_LENGTH = 64
_WORDS_PER_CALL = 2048
_IDLE_SECONDS = 15


def default_tokenizer_path() -> str:
    """Return the path of the byte-level BPE file in the directory set by the TOKENIZER_DIR environment variable."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def word_start_mask(data: np.ndarray) -> np.ndarray:
    """Return a mask of guaranteed byte-level pre-tokenizer word starts, with one entry per byte plus the end.

    A word starts at a space before a visible character, at a line feed after one, and at a full stop or
    comma after a letter. All non-ASCII Unicode spaces have the lead byte C2, E1, E2 or E3.
    """
    starts = np.zeros(len(data) + 1, bool)
    prev, curr = data[:-1], data[1:]
    starts[:-2] = (
        (prev == ord(" "))
        & (curr > ord(" "))
        & (curr != 0xC2)
        & ((curr < 0xE1) | (curr > 0xE3))
    )
    starts[1:-1] |= (curr == ord("\n")) & (prev > ord(" ")) & (prev < 0x7F)
    starts[1:-1] |= (
        ((curr == ord(".")) | (curr == ord(",")))
        & (prev >= ord("a"))
        & (prev <= ord("z"))
    )
    return starts


class Encoder:
    """A caching encoder whose ids exactly match `Tokenizer.encode(text, add_special_tokens=False)`.

    Byte-level BPE never merges across word boundaries, so texts are split into words and a bounded word
    cache avoids most of the merge work. Other tokenizer types receive unsplit texts.
    """

    def __init__(self, path: str) -> None:
        os.environ.setdefault(
            "TOKENIZERS_PARALLELISM", "false"
        )  # Spark already runs a task per core.
        self._tokenizer = Tokenizer.from_file(path)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._by_word = self._keeps_words_apart()
        self._known_words = self._known_ids = pa.array([], pa.large_binary())

    def encode(self, texts: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids, with `end_id` after each text, and the offsets of the texts."""
        data, text_offsets = get_binary_buffers(texts)
        starts = (
            word_start_mask(data) if self._by_word else np.zeros(len(data) + 1, bool)
        )
        starts[text_offsets] = True
        word_offsets = np.flatnonzero(starts)
        words = to_binary_array(data, word_offsets).dictionary_encode()
        ids, id_offsets = get_binary_buffers(
            self._encode_words(words.dictionary).take(words.indices)
        )
        offsets = (
            id_offsets[np.searchsorted(word_offsets, text_offsets)]
            // TOKEN_DTYPE.itemsize
        )
        return np.insert(
            ids.view(TOKEN_DTYPE), offsets[1:], end_id
        ), offsets + np.arange(len(offsets))

    def _encode_words(self, words: pa.Array) -> pa.Array:
        """Encode distinct words. Cached words are looked up in `words`, so the hash table holds the smaller side."""
        match_indices = pc.index_in(self._known_words, value_set=words)
        hit_indices = match_indices.drop_null().to_numpy()
        miss_indices = np.delete(np.arange(len(words)), hit_indices)
        uncached = words.take(miss_indices)
        encoded = [
            self._merge(uncached.slice(start, _WORDS_PER_CALL))
            for start in range(0, len(uncached), _WORDS_PER_CALL)
        ]
        ids = pa.concat_arrays(
            [self._known_ids.filter(match_indices.is_valid()), *encoded]
        )
        self._remember(uncached, ids[len(hit_indices) :])
        return ids.take(np.argsort(np.concatenate([hit_indices, miss_indices])))

    def _merge(self, words: pa.Array) -> pa.Array:
        decoded_words = [
            word.decode(errors="replace")
            for word in words.to_numpy(zero_copy_only=False)
        ]
        encodings = self._tokenizer.encode_batch_fast(
            decoded_words, add_special_tokens=False
        )
        return to_binary_array(
            *get_list_buffers(
                pa.array(
                    [encoding.ids for encoding in encodings], pa.list_(pa.uint32())
                )
            )
        )

    def _remember(self, words: pa.Array, ids: pa.Array) -> None:
        """Cache short words until the cache is full. Words first seen later tend to be rarer, so nothing is evicted."""
        short_indices = np.flatnonzero(
            pc.binary_length(words).to_numpy() <= _MAX_CACHED_WORD_LENGTH
        )
        indices_to_cache = short_indices[: _REMEMBERED_WORDS - len(self._known_words)]
        if len(indices_to_cache):
            self._known_words = pa.concat_arrays(
                [self._known_words, words.take(indices_to_cache)]
            )
            self._known_ids = pa.concat_arrays(
                [self._known_ids, ids.take(indices_to_cache)]
            )

    def _keeps_words_apart(self) -> bool:
        config = json.loads(self._tokenizer.to_str())
        pre_tokenizer = config["pre_tokenizer"] or {}
        is_plain_byte_level = (
            pre_tokenizer.get("type") == "ByteLevel"
            and pre_tokenizer["use_regex"]
            and not pre_tokenizer["add_prefix_space"]
        )
        crosses_word_boundary = [
            token["lstrip"]
            or token["rstrip"]
            or token["single_word"]
            or word_start_mask(
                np.frombuffer(token["content"].encode() + b"x", np.uint8)
            ).any()
            for token in config["added_tokens"]
        ]
        return (
            is_plain_byte_level
            and not config["normalizer"]
            and not any(crosses_word_boundary)
        )


_encoder_cache: dict[str, tuple[Encoder, threading.Timer]] = {}


def get_encoder(path: str) -> Encoder:
    """Return the per-process encoder for a tokenizer file, which must exist at the same path on every executor.

    The encoder is cached across tasks and evicted after an idle timeout, so workers don't retain it in later stages.
    """
    encoder, eviction_timer = _encoder_cache.pop(path, None) or (Encoder(path), None)
    if eviction_timer:
        eviction_timer.cancel()
    eviction_timer = threading.Timer(_IDLE_SECONDS, _encoder_cache.pop, (path, None))
    eviction_timer.daemon = True
    _encoder_cache[path] = encoder, eviction_timer
    eviction_timer.start()
    return encoder
