"""Byte-level BPE that encodes each distinct word once.

The tokenizer never merges across a boundary where whitespace follows non-whitespace, or a comma or
period follows a letter. A text's token ids are therefore the concatenated ids of its words, each
including its leading whitespace.
"""

from functools import lru_cache
from itertools import islice

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from cinelake.llm.arrays import binary_array, byte_class, byte_view

ID_TYPE = np.dtype("<u4")
CACHED_WORDS = 600_000

_MAX_CACHED_WORD_BYTES = 32
_WORDS_PER_CALL = 512
_SPACE_OR_NEWLINE = byte_class((0x0A, 0x0A), (0x20, 0x20))
_COMMA_OR_PERIOD = byte_class((0x2C, 0x2C), (0x2E, 0x2E))
_LETTER = byte_class((0x41, 0x5A), (0x61, 0x7A))
_ENDS_WHITESPACE = np.zeros(256, bool)
_ENDS_WHITESPACE[
    [chr(code).encode()[-1] for code in range(0x3001) if chr(code).isspace()]
] = True
# Entry 256 * a + b is true if there is a word boundary between bytes a and b.
_IS_SPLIT_POINT = (
    np.outer(~_ENDS_WHITESPACE, _SPACE_OR_NEWLINE) | np.outer(_LETTER, _COMMA_OR_PERIOD)
).ravel()


class WordEncoder:
    """Caching encoder with the same ids as `Tokenizer.encode(text, add_special_tokens=False)`."""

    def __init__(self, definition: bytes):
        self._tokenizer = Tokenizer.from_buffer(definition)
        pre_tokenizer = self._tokenizer.pre_tokenizer
        is_plain_byte_level = (
            isinstance(pre_tokenizer, ByteLevel) and self._tokenizer.normalizer is None
        )
        if (
            not is_plain_byte_level
            or pre_tokenizer.add_prefix_space
            or not pre_tokenizer.use_regex
        ):
            raise ValueError(
                "Packing needs a byte-level tokenizer that leaves the text as it is."
            )
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        tokens = map(
            self._tokenizer.id_to_token, range(self._tokenizer.get_vocab_size())
        )
        # A byte-level vocabulary represents each byte as one character.
        self._token_bytes = np.array([len(token) for token in tokens])
        self._known: dict[bytes, bytes] = {}

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts, and the offsets delimiting each text."""
        data, offsets = byte_view(texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1:-1] = _IS_SPLIT_POINT.take(data[:-1] * np.uint16(256) + data[1:])
        is_boundary[offsets] = True
        word_bounds = np.flatnonzero(is_boundary)
        words = binary_array(data, word_bounds).dictionary_encode()
        encoded = self._look_up(
            words.dictionary.to_numpy(zero_copy_only=False).tolist()
        )
        ids, id_offsets = byte_view(
            pa.array(encoded, pa.large_binary()).take(words.indices)
        )
        return (
            ids.view(ID_TYPE),
            id_offsets[np.searchsorted(word_bounds, offsets)] // ID_TYPE.itemsize,
        )

    def _look_up(self, words: list[bytes]) -> list[bytes]:
        cached = list(map(self._known.get, words))
        encoded = self._encode_words(
            [word for word, ids in zip(words, cached) if ids is None]
        )
        cacheable = (
            entry
            for entry in encoded.items()
            if len(entry[0]) <= _MAX_CACHED_WORD_BYTES
        )
        self._known.update(cacheable)
        if len(self._known) > CACHED_WORDS:
            # Frequent words tend to be cached first, so evict the newest entries.
            self._known = dict(islice(self._known.items(), CACHED_WORDS * 3 // 4))
        return [ids or encoded[word] for word, ids in zip(words, cached)]

    def _encode_words(self, words: list[bytes]) -> dict[bytes, bytes]:
        """Encode words, batching those whose tokens cannot merge when concatenated."""
        batchable, batches = [], []
        for word in words:
            if _SPACE_OR_NEWLINE[word[0]] and not _ENDS_WHITESPACE[word[-1]]:
                batchable.append(word)
            else:
                batches.append([word])
        for start in range(0, len(batchable), _WORDS_PER_CALL):
            batches.append(batchable[start : start + _WORDS_PER_CALL])
        return {
            word: ids
            for batch in batches
            for word, ids in zip(batch, self._encode(batch))
        }

    def _encode(self, batch: list[bytes]) -> list[bytes]:
        encoding = self._tokenizer.encode(
            b"".join(batch).decode(), add_special_tokens=False
        )
        ids = np.array(encoding.ids, ID_TYPE)
        if len(batch) == 1:
            return [ids.tobytes()]
        word_ends = np.cumsum([0, *map(len, batch)])
        bounds = np.searchsorted(
            np.cumsum(self._token_bytes[ids]), word_ends, side="right"
        )
        return (
            binary_array(ids, bounds * ID_TYPE.itemsize)
            .to_numpy(zero_copy_only=False)
            .tolist()
        )


@lru_cache(maxsize=1)
def word_encoder(definition: bytes) -> WordEncoder:
    """Return the worker's encoder for a tokenizer file, reusing its word cache across tasks."""
    return WordEncoder(definition)
