"""Token ids from a ``tokenizers`` file, with a word cache that makes compatible tokenizers several times faster."""

import os
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from ratehouse.llm.tasks import sizes_to_offsets
from ratehouse.llm.words import WHITE_SPACE, split_words

MEMORY_BYTES = 24 << 20

_PROBE_TEXT = " It's 12  3,\n\n a -- b\t(c) É. "
_SEPARATOR = "~"
_WORD_BATCH_SIZE = 256


class Encoder:
    """Encodes texts without adding special tokens.

    If the tokenizer discards whitespace, a text's token ids are the concatenated ids of its words. In that case each
    distinct word is encoded once and cached, up to ``memory_bytes``. Frequent words tend to appear early, so they
    are cached before the limit is reached.
    """

    def __init__(self, definition: str, memory_bytes: int = MEMORY_BYTES):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._memory_bytes = memory_bytes
        self._words = pa.array([], pa.string())
        self._word_ids = self._encode_each(self._words)
        text_ids, word_ids = (
            self._encode_each(pa.array(texts)).values
            for texts in ([_PROBE_TEXT], _PROBE_TEXT.split())
        )
        self._by_word = text_ids.equals(word_ids)
        self._divider_ids = self._encode_each(pa.array([_SEPARATOR])).values.to_numpy()

    def encode(self, texts: pa.Array) -> list[np.ndarray]:
        """Return the token ids of each text as unsigned 32-bit integers."""
        if self._by_word:
            words = split_words(texts, WHITE_SPACE)
            dict_encoded = words.values.dictionary_encode()
            ids = self._recall(dict_encoded.dictionary).take(dict_encoded.indices)
            bounds = ids.offsets.to_numpy()[words.bounds]
        else:
            ids = self._encode_each(texts)
            bounds = ids.offsets.to_numpy()
        return np.split(ids.values.to_numpy(), bounds[1:-1])

    def _encode_each(self, texts: pa.Array) -> pa.ListArray:
        encodings = self._tokenizer.encode_batch_fast(
            texts.to_pylist(), add_special_tokens=False
        )
        ids = [encoding.ids for encoding in encodings]
        offsets = sizes_to_offsets([len(text_ids) for text_ids in ids]).astype(np.int32)
        return pa.ListArray.from_arrays(
            offsets, np.fromiter(chain.from_iterable(ids), np.uint32)
        )

    def _encode_together(self, words: pa.Array) -> pa.ListArray:
        """Encode the words as one separator-delimited text, at half the cost of ``_encode_each``.

        Falls back to encoding each word separately if the separator ids cannot be distinguished from the word ids.
        """
        text = f" {_SEPARATOR} ".join([*words.to_numpy(zero_copy_only=False), ""])
        ids = self._encode_each(pa.array([text])).values.to_numpy()
        separator_positions = np.flatnonzero(np.isin(ids, self._divider_ids))
        if len(separator_positions) != len(words):
            return self._encode_each(words)
        offsets = np.append(0, separator_positions - np.arange(len(words))).astype(
            np.int32
        )
        return pa.ListArray.from_arrays(offsets, np.delete(ids, separator_positions))

    def _recall(self, words: pa.Array) -> pa.ListArray:
        """Return the token ids of distinct words, encoding only the cache misses."""
        # Build the hash table on the incoming words and probe it with the larger cache to keep the table small.
        input_positions = (
            pc.index_in(self._words, value_set=words).fill_null(-1).to_numpy()
        )
        cache_hits = np.flatnonzero(input_positions >= 0)
        indices = np.full(len(words), -1)
        indices[input_positions[cache_hits]] = np.arange(len(cache_hits))
        uncached = words.filter(indices < 0)
        indices[indices < 0] = len(cache_hits) + np.arange(len(uncached))
        starts = range(0, len(uncached) + 1, _WORD_BATCH_SIZE)
        uncached_ids = pa.concat_arrays(
            [self._encode_together(uncached.slice(i, _WORD_BATCH_SIZE)) for i in starts]
        )
        if (
            sum(
                array.nbytes
                for array in (self._words, self._word_ids, uncached, uncached_ids)
            )
            <= self._memory_bytes
        ):
            self._words = pa.concat_arrays([self._words, uncached])
            self._word_ids = pa.concat_arrays([self._word_ids, uncached_ids])
        return pa.concat_arrays([self._word_ids.take(cache_hits), uncached_ids]).take(
            indices
        )


@lru_cache(maxsize=1)
def worker_encoder(definition: str) -> Encoder:
    """Return one encoder per worker process, so its word cache is reused across tasks.

    Tokenizer parallelism is disabled by default because a task has one core and each extra thread uses more memory.
    """
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return Encoder(definition)
