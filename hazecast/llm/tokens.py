"""Tokenization with a pretrained vocabulary in the ``tokenizers`` library format."""

from __future__ import annotations

import os
import string
from collections.abc import Callable
from functools import lru_cache
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, SparkContext
from pyspark.sql import SparkSession
from tokenizers import Tokenizer, decoders, pre_tokenizers

from hazecast.llm.batches import to_utf8_bytes

DEFAULT_VOCABULARY = "byte_bpe_50k.json"

_WORD_CACHE_SIZE = 500_000
_WORDS_PER_BATCH = 256
# The UTF-8 lead byte of every character that may be treated as whitespace.
_WHITESPACE_LEAD_BYTES = [*range(0x21), 0xC2, 0xE1, 0xE2, 0xE3]
_PUNCTUATION = ".,;:!?"
_IS_STOP, _IS_LETTER = (
    np.isin(np.arange(256), list(chars.encode()))
    for chars in (_PUNCTUATION, string.ascii_letters)
)

Decoder = Callable[[np.ndarray], str]


@lru_cache(maxsize=4)
def _broadcast_vocabulary(
    context: SparkContext, definition: str
) -> Broadcast[tuple[str, dict]]:
    """Broadcast a vocabulary with a cache for objects built from it. Python workers reuse both across tasks."""
    return context.broadcast((definition, {}))


def _read_vocabulary(path: str | None) -> str:
    return (
        Path(path) if path else Path(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY)
    ).read_text(encoding="utf-8")


def get_max_token_id(path: str | None = None) -> int:
    """Return the largest token id in a vocabulary; see :func:`broadcast_tokenizer` for ``path``."""
    return max(Tokenizer.from_str(_read_vocabulary(path)).get_vocab().values())


def broadcast_tokenizer[T](
    spark: SparkSession,
    path: str | None = None,
    special_tokens_as_text: bool = False,
    build: Callable[[Tokenizer], T] = lambda tokenizer: tokenizer,
) -> Callable[[], T]:
    """Broadcast the vocabulary at ``path`` to the executors. The default is read from ``TOKENIZER_DIR``.

    Tasks call the returned loader to get ``build(tokenizer)``, by default the tokenizer itself. Each worker caches
    the result under the qualified name of ``build``, so an encoder's word cache also persists across tasks.
    """
    broadcast = _broadcast_vocabulary(spark.sparkContext, _read_vocabulary(path))
    cache_key = build.__qualname__, special_tokens_as_text

    def load() -> T:
        definition, cache = broadcast.value
        if cache_key not in cache:
            # Spark already runs a task on every core.
            os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
            tokenizer = Tokenizer.from_str(definition)
            tokenizer.no_truncation()
            tokenizer.no_padding()
            tokenizer.encode_special_tokens = special_tokens_as_text
            cache[cache_key] = build(tokenizer)
        return cache[cache_key]

    return load


def decoder(tokenizer: Tokenizer) -> Decoder:
    """Return a decoder matching the tokenizer's output, special tokens included. Byte-level ids use a lookup table."""
    if not isinstance(tokenizer.decoder, decoders.ByteLevel):
        return lambda ids: tokenizer.decode(ids.tolist(), skip_special_tokens=False)
    # Printable bytes map to themselves; the others map to consecutive code points starting at 256.
    alphabet = set(pre_tokenizers.ByteLevel.alphabet())
    vocabulary = tokenizer.get_vocab()
    code_point_to_byte = dict(
        enumerate((byte for byte in range(256) if chr(byte) not in alphabet), 256)
    )
    id_to_bytes = np.full(max(vocabulary.values()) + 1, b"", object)
    for token, token_id in vocabulary.items():
        id_to_bytes[token_id] = (
            token.translate(code_point_to_byte).encode("latin-1")
            if alphabet.issuperset(token)
            else token.encode()
        )
    return lambda ids: b"".join(id_to_bytes[ids].tolist()).decode(errors="replace")


class WordwiseEncoder:
    """Encoder that produces the same ids as the tokenizer but tokenizes each distinct word only once.

    A byte-level tokenizer always starts a new token at a space or line feed that precedes a visible character,
    after such a line feed, and at any of ``.,;:!?`` following a letter. Splitting texts at these boundaries
    yields few distinct words. Other tokenizer types fall back to encoding whole texts.
    """

    def __init__(self, tokenizer: Tokenizer) -> None:
        pre_tokenizer = tokenizer.pre_tokenizer
        added_tokens = tokenizer.get_added_tokens_decoder()
        self._tokenizer = tokenizer
        self._can_cut = (
            isinstance(pre_tokenizer, pre_tokenizers.ByteLevel)
            and pre_tokenizer.use_regex
            and not pre_tokenizer.add_prefix_space
            and tokenizer.normalizer is None
            and all(
                tokenizer.token_to_id(byte) is not None
                for byte in pre_tokenizer.alphabet()
            )
            and not any(
                token.lstrip or token.rstrip or token.single_word
                for token in added_tokens.values()
            )
            and all(
                set(token.content).isdisjoint(f" \n{_PUNCTUATION}")
                for token in added_tokens.values()
            )
        )
        self._starts_word = np.ones(256, bool)
        self._starts_word[
            [
                *_WHITESPACE_LEAD_BYTES,
                *(token.content.encode()[0] for token in added_tokens.values()),
            ]
        ] = False
        self._cut_leads = pa.array(
            [bytes([32, byte]) for byte in np.flatnonzero(self._starts_word)],
            pa.large_binary(),
        )
        byte_lengths = {
            token_id: len(token) for token, token_id in tokenizer.get_vocab().items()
        }
        byte_lengths |= {
            token_id: len(token.content.encode())
            for token_id, token in added_tokens.items()
        }
        self._token_bytes = np.zeros(max(byte_lengths) + 1, np.int64)
        self._token_bytes[list(byte_lengths)] = list(byte_lengths.values())
        self._words = pa.array([], pa.large_string())
        self._ids = pa.array([], pa.large_list(pa.uint32()))

    def _encode(self, text: str) -> list[int]:
        return self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[
            0
        ].ids

    def _learn(self, words: pa.Array) -> None:
        """Encode and cache words. Those starting at a token boundary are batched, then split by token byte length."""
        is_batchable = pc.is_in(
            pc.binary_slice(words.cast(pa.large_binary()), 0, 2), self._cut_leads
        )
        batchable = words.filter(is_batchable)
        unbatchable = words.filter(pc.invert(is_batchable))
        batches = pa.LargeListArray.from_arrays(
            np.r_[0 : len(batchable) : _WORDS_PER_BATCH, len(batchable)], batchable
        )
        batch_texts = pc.binary_join(batches, pa.scalar("", batchable.type)).to_pylist()
        ids = np.fromiter(
            chain.from_iterable(map(self._encode, batch_texts)), np.uint32
        )
        word_ends = np.cumsum(pc.binary_length(batchable).to_numpy())
        offsets = np.r_[
            0, np.searchsorted(np.cumsum(self._token_bytes[ids]), word_ends, "right")
        ]
        unbatched_ids = pa.array(
            map(self._encode, unbatchable.to_pylist()), self._ids.type
        )
        self._words = pa.concat_arrays([self._words, batchable, unbatchable])
        self._ids = pa.concat_arrays(
            [self._ids, pa.LargeListArray.from_arrays(offsets, ids), unbatched_ids]
        )

    def _places(self, words: pa.Array) -> np.ndarray:
        """Return the cache index of each of the distinct ``words``, encoding and caching any misses.

        Cached words are looked up in ``words`` rather than the reverse, so the hash table is smaller.
        """
        cache_indices = np.full(len(words), -1)

        def fill_cache_indices(cache_start: int, word_indices: np.ndarray) -> None:
            matches = (
                pc.index_in(self._words[cache_start:], words.take(word_indices))
                .fill_null(-1)
                .to_numpy()
            )
            cache_indices[word_indices[matches[matches >= 0]]] = (
                cache_start + np.flatnonzero(matches >= 0)
            )

        fill_cache_indices(0, np.arange(len(words)))
        n_cached = len(self._words)
        misses = np.flatnonzero(cache_indices < 0)
        self._learn(words.take(misses))
        fill_cache_indices(n_cached, misses)
        return cache_indices

    def _cuts(self, data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
        """Return the split offsets in ``data``: ``text_offsets`` plus the guaranteed token boundaries within each text."""
        prev_bytes = data[:-1]
        next_bytes = data[1:]
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[text_offsets] = True
        separators = np.flatnonzero(
            (prev_bytes == ord(" ")) | (prev_bytes == ord("\n"))
        )
        separators = separators[
            self._starts_word[next_bytes[separators]] & ~is_boundary[separators + 1]
        ]
        before_punct = np.flatnonzero(_IS_STOP.take(next_bytes))
        is_boundary[
            np.r_[
                separators,
                separators[prev_bytes[separators] == ord("\n")] + 1,
                before_punct[_IS_LETTER[prev_bytes[before_punct]]] + 1,
            ]
        ] = True
        return np.flatnonzero(is_boundary)

    def encode(self, texts: pa.Array) -> list[np.ndarray]:
        """Return the token ids of each text."""
        if not self._can_cut:
            return [
                np.array(self._encode(text), np.uint32) for text in texts.to_pylist()
            ]
        data = np.frombuffer(b"".join(to_utf8_bytes(texts)), np.uint8)
        text_offsets = np.r_[0, np.cumsum(pc.binary_length(texts).to_numpy())]
        word_offsets = self._cuts(data, text_offsets)
        words = pa.LargeStringArray.from_buffers(
            len(word_offsets) - 1, pa.py_buffer(word_offsets), pa.py_buffer(data)
        )

        dict_encoded = words.dictionary_encode()
        cache_indices = self._places(dict_encoded.dictionary)
        ids = self._ids.take(cache_indices[dict_encoded.indices.to_numpy()])
        # Keep the oldest entries when trimming the cache, since frequent words tend to be seen first.
        self._words, self._ids = (
            self._words[:_WORD_CACHE_SIZE],
            self._ids[:_WORD_CACHE_SIZE],
        )
        return np.split(
            ids.values.to_numpy(),
            ids.offsets.to_numpy()[np.searchsorted(word_offsets, text_offsets[1:-1])],
        )
