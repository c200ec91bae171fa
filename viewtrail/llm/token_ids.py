"""Batch encoding of texts to token ids, with a cache so each distinct word is tokenized once."""

import os
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from viewtrail.llm.arrays import lengths_to_offsets
from viewtrail.llm.words import split_words

CACHE_BYTES = 20 << 20

_TOKEN_IDS_TYPE = pa.large_list(pa.uint32())
_WORDS_PER_CALL = 2000


class CachingEncoder:
    """Encode texts to the same ids as the ``tokenizers`` library, without added special tokens.

    A tokenizer that drops whitespace encodes each word independently, so ids are cached per word.
    For any other tokenizer, ids are cached per whole text.
    """

    def __init__(self, tokenizer_json: str, cache_bytes: int = CACHE_BYTES) -> None:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        probe_text = " one two,\t\n three  "
        text_ids, *word_ids = self._tokenize(
            [probe_text, *probe_text.split()]
        ).to_pylist()
        self._drops_space = text_ids == list(chain.from_iterable(word_ids))
        self._cache_bytes = cache_bytes
        self._words = pa.array([], pa.large_binary())
        self._ids = pa.array([], _TOKEN_IDS_TYPE)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the offsets that delimit each text."""
        if self._drops_space:
            words, word_counts = split_words(texts)
        else:
            words = texts.cast(pa.large_binary())
            word_counts = np.ones(len(texts), int)
        dict_encoded = words.dictionary_encode()
        ids = self._ids_of(dict_encoded.dictionary).take(dict_encoded.indices)
        return (
            ids.flatten().to_numpy(),
            ids.offsets.to_numpy()[lengths_to_offsets(word_counts)],
        )

    def _ids_of(self, words: pa.Array) -> pa.Array:
        """Return the token ids of distinct ``words``, tokenizing and caching any cache misses.

        The hash table is built on ``words`` because it is smaller than the cache.
        """
        matches = pc.index_in(self._words, value_set=words).fill_null(-1).to_numpy()
        cache_indices = np.full(len(words), -1)
        cache_indices[matches[matches >= 0]] = np.flatnonzero(matches >= 0)
        new_words = words.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._words) + np.arange(len(new_words))

        decoded_words = new_words.cast(pa.large_string()).to_numpy(zero_copy_only=False)
        batches = np.array_split(decoded_words, len(new_words) // _WORDS_PER_CALL + 1)
        new_ids = (self._tokenize(batch.tolist()) for batch in batches)
        self._words = pa.concat_arrays([self._words, new_words])
        self._ids = pa.concat_arrays([self._ids, *new_ids])
        ids = self._ids.take(cache_indices)
        if self._words.nbytes > self._cache_bytes:
            self._forget_later_half()
        return ids

    def _tokenize(self, words: list[str]) -> pa.Array:
        encodings = self._tokenizer.encode_batch_fast(words, add_special_tokens=False)
        return pa.array([encoding.ids for encoding in encodings], _TOKEN_IDS_TYPE)

    def _forget_later_half(self) -> None:
        """Evict the newer half of the cache.

        Frequent words tend to appear early, so the newest entries are the least likely to recur.
        """
        half = len(self._words) // 2
        self._words, self._ids = self._words[:half], self._ids[:half]
