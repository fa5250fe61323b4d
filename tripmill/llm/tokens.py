"""Text tokenization with a per-worker cache of token ids by word."""

import os
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer, models

from tripmill.llm.texts import fill_null_texts
from tripmill.llm.word_cache import WordCache

ID_TYPE = np.dtype("<u4")

_ID_LIST_TYPE = pa.large_list(pa.uint32())
# Word-level encoding is only enabled if it matches whole-text encoding on this text.
_PROBE_TEXT = (
    "It's  well-made\ttest,\nof café's 12 345\r\n\n words  . É ́ 中 　 文 'll "
)
_LATIN_LETTERS = "".join(filter(str.isalpha, map(chr, range(0x100))))
_PLAIN_WORD_PATTERN = f"^ ?[{_LATIN_LETTERS}]+$"
# Matches the second-to-last UTF-8 byte of every non-ASCII whitespace character.
_IS_UNICODE_SPACE_BYTE = np.isin(np.arange(0x100), (0x80, 0x81, 0x9A, 0xC2))
_IS_SEPARATOR = np.isin(np.arange(0x100), list(b" \n"))


def resolve_tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer file in ``directory`` (default: ``$TOKENIZER_DIR``)."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


def ids_to_bytes(ids: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    """Serialize the ids between consecutive offsets as little-endian uint32 values."""
    byte_offsets = (offsets - offsets[0]) * ID_TYPE.itemsize
    data = np.ascontiguousarray(ids[offsets[0] : offsets[-1]], ID_TYPE)
    buffers = [None, pa.py_buffer(byte_offsets), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


class Encoder:
    """Encodes texts like ``Tokenizer.encode`` without special tokens, appending ``end_id`` to each.

    The tokenizer file is broadcast, so executors need no local copy. Workers reuse the broadcast
    value across tasks, which also preserves the loaded tokenizer and its bounded word cache.
    """

    def __init__(self, spark: SparkSession, path: str, end_id: int):
        self.end_id = end_id
        self._shared = spark.sparkContext.broadcast({"file": Path(path).read_bytes()})

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return flattened token ids and per-text offsets. Nulls are treated as empty strings."""
        worker_state = self._shared.value
        if "tokenizer" not in worker_state:
            worker_state["tokenizer"] = _CachingTokenizer(worker_state["file"])
        ids, offsets = worker_state["tokenizer"].encode(fill_null_texts(texts))
        return np.insert(ids, offsets[1:], self.end_id), offsets + np.arange(
            len(offsets)
        )


class _CachingTokenizer:
    """Encodes texts word by word if that matches whole-text encoding on a probe input.

    It stores none of its own bound methods. This avoids reference cycles, so a worker frees it
    before loading the next tokenizer.
    """

    def __init__(self, tokenizer_json: bytes):
        self.tokenizer = Tokenizer.from_buffer(tokenizer_json)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        if isinstance(model := self.tokenizer.model, models.BPE):
            # The model only sees cache misses, so its internal cache just adds overhead.
            model._resize_cache(0)
        self.cache = WordCache(max(self.tokenizer.get_vocab().values()))
        self.spellings = {
            ord(letter): self._spelled(letter) for letter in _LATIN_LETTERS
        }
        self.spellings[ord(" ")] = self._spelled(" a").removesuffix(self._spelled("a"))
        added_tokens = [
            token.content
            for token in self.tokenizer.get_added_tokens_decoder().values()
        ]
        probe = fill_null_texts(
            pa.array([_PROBE_TEXT, _LATIN_LETTERS, " a ".join(["", *added_tokens, ""])])
        )
        self.splits_words = np.array_equal(
            self._by_words(probe)[0], self._by_texts(probe)[0]
        )

    def encode(self, texts: pa.LargeStringArray) -> tuple[np.ndarray, np.ndarray]:
        return self._by_words(texts) if self.splits_words else self._by_texts(texts)

    def _spelled(self, text: str) -> str:
        """Apply the tokenizer's normalizer and pre-tokenizer to ``text``."""
        if (normalizer := self.tokenizer.normalizer) is not None:
            text = normalizer.normalize_str(text)
        if (pre_tokenizer := self.tokenizer.pre_tokenizer) is not None:
            text = "".join(piece for piece, _ in pre_tokenizer.pre_tokenize_str(text))
        return text

    def _by_texts(self, texts: pa.LargeStringArray) -> tuple[np.ndarray, np.ndarray]:
        id_lists = self._any_texts(texts)
        return id_lists.flatten().to_numpy(), id_lists.offsets.to_numpy()

    def _by_words(self, texts: pa.LargeStringArray) -> tuple[np.ndarray, np.ndarray]:
        words, first_word_indices = _split_words(texts)
        ids, offsets = self.cache.encode(words, self._new_words)
        return ids, offsets[first_word_indices]

    def _new_words(self, words: pa.LargeStringArray) -> pa.LargeListArray:
        is_complex = ~np.asarray(pc.match_substring_regex(words, _PLAIN_WORD_PATTERN))
        plain_words = words.filter(~is_complex)
        complex_words = words.filter(is_complex)
        inverse_order = is_complex.argsort(kind="stable").argsort(kind="stable")
        return pa.concat_arrays(
            [self._plain_words(plain_words), self._any_texts(complex_words)]
        ).take(inverse_order)

    def _any_texts(self, texts: pa.LargeStringArray) -> pa.LargeListArray:
        encode = partial(self.tokenizer.encode, add_special_tokens=False)
        return pa.array([encode(text).ids for text in texts.to_pylist()], _ID_LIST_TYPE)

    def _plain_words(self, words: pa.LargeStringArray) -> pa.LargeListArray:
        """Encode letter-only words directly, skipping the splitting that dominates runtime."""
        joined_words = "\n".join(words.to_numpy(zero_copy_only=False)).translate(
            self.spellings
        )
        encodings = map(
            self.tokenizer.model.tokenize, joined_words.split("\n")[: len(words)]
        )
        return pa.array(
            [[token.id for token in tokens] for tokens in encodings], _ID_LIST_TYPE
        )


def _split_words(texts: pa.LargeStringArray) -> tuple[pa.Array, np.ndarray]:
    """Split texts at the start of whitespace, or at punctuation that follows a Latin letter.

    ``texts`` must come from ``fill_null_texts``. A single newline before a letter becomes a
    separate word. Returns the words and the index of each text's first word.
    """
    _, offset_buffer, data_buffer = texts.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64)[: len(texts) + 1]
    data = np.frombuffer(data_buffer or b"", np.uint8)[: offsets[-1]]

    # Candidate boundaries: space, newline, and the punctuation that precedes the digits in ASCII.
    positions = np.flatnonzero(data[2:] < ord("0")) + 2
    current_byte = data[positions]
    prev_byte = data[positions - 1]
    prev2_byte = data[positions - 2]
    maybe_unicode_space = (prev_byte >= 0x80) & _IS_UNICODE_SPACE_BYTE.take(prev2_byte)
    starts_whitespace = (
        _IS_SEPARATOR.take(current_byte) & (prev_byte > ord(" ")) & ~maybe_unicode_space
    )
    # This lead byte covers the letters À to ÿ, plus the multiplication and division signs.
    after_accent = (prev2_byte == 0xC3) & (prev_byte | 0x20 != 0xB7)
    ends_word = (current_byte > ord(" ")) & (_is_ascii_letter(prev_byte) | after_accent)
    line_starts = positions[starts_whitespace & (current_byte == ord("\n"))] + 1
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[positions[starts_whitespace | ends_word]] = True
    is_boundary[line_starts[_is_ascii_letter(data.take(line_starts, mode="clip"))]] = (
        True
    )
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    buffers = [None, pa.py_buffer(boundaries), pa.py_buffer(data)]
    words = pa.Array.from_buffers(pa.large_string(), len(boundaries) - 1, buffers)
    return words, np.searchsorted(boundaries, offsets)


def _is_ascii_letter(data: np.ndarray) -> np.ndarray:
    return (data | 0x20) - np.uint8(ord("a")) < 26
