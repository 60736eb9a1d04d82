"""Fast encoding with a ``tokenizers`` vocabulary whose tokens never cross word boundaries."""

import json
import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from vaultloom.llm import ragged

_IDS_TYPE = pa.list_(pa.uint32())
_WORDS_PER_CALL = 256
_IS_LETTER = np.isin(np.arange(256), list(string.ascii_letters.encode()))
_IS_PUNCTUATION = np.isin(np.arange(256), list(b"!#$%&*,.:;?"))
_IS_SPACE = np.isin(np.arange(256), list(string.whitespace.encode()))
_PROBE_TEXT = " It's  one probe,\twith Marks!!\nCafé: 3.14 a#b$c%d&e*f;g? end. "


def _words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return words and per-text bounds, splitting at whitespace and at punctuation after a letter."""
    data, offsets = ragged.from_binary(texts)
    is_space = _IS_SPACE[data]
    is_start = np.ones(len(data) + 1, bool)
    is_start[1:-1] = is_space[:-1] | (_IS_LETTER[data[:-1]] & _IS_PUNCTUATION[data[1:]])
    is_start[offsets] = True
    non_space = np.append(~is_space, True)
    words = ragged.to_binary(data[~is_space], np.flatnonzero(is_start[non_space])).view(
        pa.string()
    )
    return words, np.searchsorted(np.flatnonzero(is_start & non_space), offsets)


class WordEncoder:
    """Batch encoder that returns the ids of ``Tokenizer.encode(text, add_special_tokens=False)``.

    If the tokenizer uses an end-of-word suffix and drops whitespace, each distinct word is encoded
    once and up to ``max_words`` words are cached. Otherwise, it falls back to encoding each text
    in full.
    """

    def __init__(self, tokenizer_json: str, max_words: int = 1_000_000):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        # Disable the BPE cache: it outlives the model, so a reused worker would leak memory per task.
        if resize_cache := getattr(self._tokenizer.model, "_resize_cache", None):
            resize_cache(0)
        self._max_words = max_words
        self._known_words = pa.array([], pa.string())
        self._known_ids = pa.array([], _IDS_TYPE)

        suffix = json.loads(tokenizer_json)["model"].get("end_of_word_suffix")
        vocabulary = self._tokenizer.get_vocab()
        self._ends_word = np.zeros(max(vocabulary.values()) + 1, bool)
        if suffix:
            self._ends_word[list(vocabulary.values())] = [
                t.endswith(suffix) for t in vocabulary
            ]
        probe = pa.array([_PROBE_TEXT])
        self._by_words = bool(suffix) and np.array_equal(
            self._encode_by_words(probe)[0], self._encode_each(probe).flatten()
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return token ids and per-text bounds. ``texts`` must not contain nulls."""
        if self._by_words:
            return self._encode_by_words(texts)
        return ragged.from_lists(self._encode_each(texts))

    def _ids(self, text: str) -> list[int]:
        return self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[
            0
        ].ids

    def _encode_each(self, texts: pa.Array) -> pa.Array:
        return pa.array(map(self._ids, texts.to_pylist()), _IDS_TYPE)

    def _encode_together(self, words: pa.Array) -> pa.Array:
        """Encode alphabetic words in one call, then split the ids at end-of-word tokens."""
        ids = np.array(self._ids(" ".join(words.to_pylist())), np.uint32)
        bounds = np.flatnonzero(np.append(True, self._ends_word[ids]))
        if len(bounds) != len(words) + 1:
            return self._encode_each(words)
        return ragged.to_lists(ids, bounds)

    def _look_up(self, words: pa.Array) -> pa.Array:
        if len(self._known_words) > self._max_words:
            # Evict the newest entries, since frequent words tend to be cached first.
            retained_size = self._max_words // 2
            self._known_words, self._known_ids = (
                self._known_words[:retained_size],
                self._known_ids[:retained_size],
            )
        cache_indices = np.array(pc.index_in(words, self._known_words).fill_null(-1))
        is_alpha = pc.utf8_is_alpha(words).to_numpy(zero_copy_only=False)
        misses = np.flatnonzero(cache_indices < 0)
        alpha_misses = misses[is_alpha[misses]]
        other_misses = misses[~is_alpha[misses]]
        encoded = [
            self._encode_together(
                words.take(alpha_misses[start : start + _WORDS_PER_CALL])
            )
            for start in range(0, len(alpha_misses), _WORDS_PER_CALL)
        ]
        new_indices = np.concatenate([alpha_misses, other_misses])
        cache_indices[new_indices] = len(self._known_words) + np.arange(
            len(new_indices)
        )
        self._known_words = pa.concat_arrays(
            [self._known_words, words.take(new_indices)]
        )
        self._known_ids = pa.concat_arrays(
            [self._known_ids, *encoded, self._encode_each(words.take(other_misses))]
        )
        return self._known_ids.take(cache_indices)

    def _encode_by_words(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        words, word_bounds = _words(texts)
        dict_encoded = words.dictionary_encode()
        ids, bounds = ragged.from_lists(
            self._look_up(dict_encoded.dictionary).take(dict_encoded.indices)
        )
        return ids, bounds[word_bounds]
