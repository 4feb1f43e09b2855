"""Tokenisation with a per-word cache, producing the same ids as the tokenizers library does for whole texts.

The two fast paths, encoding word by word and calling the model directly, depend on how a tokenizer handles whitespace
and punctuation. Each is enabled only if it produces the same ids as the full tokenizer on a test input.
"""

from __future__ import annotations

import re
import struct
from itertools import batched, pairwise, product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

# Per-worker cache limits: the maximum number of words, and the maximum size in bytes of one word's packed ids.
_REMEMBERED_WORDS = 1_000_000
_REMEMBERED_BYTES = 64
_WORDS_PER_CALL = 128

# A plain word is one or more Latin-1 letters, followed by up to two punctuation marks.
_LETTERS = "".join(filter(str.isalpha, map(chr, range(256))))
_PUNCTUATION = ".,:;!?"
_PLAIN_WORD = re.compile(f"([{_LETTERS}]++)([{_PUNCTUATION}]{{0,2}})")


class WordEncoder:
    """Encodes texts as token ids packed as ``id_type``, caching each word's ids in ``word_cache``."""

    def __init__(
        self, tokenizer_json: bytes, id_type: np.dtype, word_cache: dict[str, bytes]
    ):
        self.tokenizer = Tokenizer.from_buffer(tokenizer_json)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.id_type, self.known, self.model = id_type, word_cache, self.tokenizer.model
        self.spellings = {ord(letter): self._spelling(letter) for letter in _LETTERS}
        self.endings = {
            "".join(marks): self._packed("".join(marks))
            for marks in product(["", *_PUNCTUATION], repeat=2)
        }

        sample_text = " It's  one,\ttwo 34 .\n\nNew York\r\v\fend "
        self.by_word = self._packed(sample_text) == b"".join(
            map(self._packed, sample_text.split())
        )
        sample_words = [
            stem + suffix
            for stem in (_LETTERS, "Thereafter", "s")
            for suffix in self.endings
        ]
        added_tokens = (
            token.content
            for token in self.tokenizer.get_added_tokens_decoder().values()
        )
        self.by_spelling = all(
            self._plain(word) == self._packed(word) for word in sample_words
        ) and all(token.strip(_LETTERS + _PUNCTUATION) for token in added_tokens)
        if self.by_word:
            # Words never contain a newline, so it can be the separator token when encoding many words in one call.
            self.tokenizer.add_special_tokens(["\n"])

    def __call__(self, texts: pa.Array) -> list[bytes]:
        if not self.by_word:
            return [self._packed(text) for text in texts.to_pylist()]
        words = pc.ascii_split_whitespace(texts)
        dict_array = words.flatten().dictionary_encode()
        ids = pa.array(
            self._words(dict_array.dictionary.to_numpy(zero_copy_only=False).tolist()),
            pa.binary(),
        )
        ids_per_text = pa.ListArray.from_arrays(
            words.offsets, ids.take(dict_array.indices)
        )
        return pc.binary_join(ids_per_text, pa.scalar(b"")).to_pylist()

    def _words(self, words: list[str]) -> list[bytes]:
        ids = list(map(self.known.get, words))
        cache_misses = [i for i, cached in enumerate(ids) if cached is None]
        for i in cache_misses if self.by_spelling else ():
            ids[i] = self._plain(words[i])
        for batch in batched(
            (i for i in cache_misses if ids[i] is None), _WORDS_PER_CALL
        ):
            for i, encoded in zip(
                batch, self._each_packed([words[i] for i in batch]), strict=True
            ):
                ids[i] = encoded
        to_cache = cache_misses[: _REMEMBERED_WORDS - len(self.known)]
        self.known.update(
            (words[i], ids[i]) for i in to_cache if len(ids[i]) <= _REMEMBERED_BYTES
        )
        return ids

    def _spelling(self, letter: str) -> str:
        """Return the letter after normalisation and pre-tokenisation, as the model receives it."""
        normalizer = self.tokenizer.normalizer
        pre_tokenizer = self.tokenizer.pre_tokenizer
        text = normalizer.normalize_str(letter) if normalizer is not None else letter
        return (
            "".join(piece for piece, _ in pre_tokenizer.pre_tokenize_str(text))
            if pre_tokenizer is not None
            else text
        )

    def _plain(self, word: str) -> bytes | None:
        """Encode a plain word directly with the model, or return None if the word is not plain.

        This skips the preprocessing steps, which cost four times as much as the model itself.
        """
        if not (match := _PLAIN_WORD.fullmatch(word)):
            return None
        ids = [
            token.id
            for token in self.model.tokenize(match[1].translate(self.spellings))
        ]
        return (
            struct.pack(f"<{len(ids)}{self.id_type.char}", *ids)
            + self.endings[match[2]]
        )

    def _ids(self, text: str) -> np.ndarray:
        return np.array(
            self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids,
            np.uint32,
        )

    def _packed(self, text: str) -> bytes:
        return self._ids(text).astype(self.id_type).tobytes()

    def _each_packed(self, words: list[str]) -> list[bytes]:
        ids = self._ids("\n".join([*words, ""]))
        separator_indices = np.flatnonzero(ids == self.tokenizer.token_to_id("\n"))
        packed = np.delete(ids, separator_indices).astype(self.id_type).tobytes()
        end_offsets = (
            separator_indices - np.arange(len(separator_indices))
        ) * self.id_type.itemsize
        return [
            packed[start:end] for start, end in pairwise([0, *end_offsets.tolist()])
        ]
