from collections.abc import Callable
from functools import partial

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from tripmill.llm.word_cache import RUN_WORDS, WordCache

HIGH_ID = 1 << 20
# Words around the cache's size limits that differ only in their last byte or trailing zero bytes.
WORD_STRATEGY = st.builds(
    str.__add__,
    st.sampled_from(["", "-" * 7, "a" * 7, "-" * 13]),
    st.text("a-\0é", min_size=1),
)


def ids_of(word: str) -> list[int]:
    return [HIGH_ID - byte for byte in word.replace("-", "").encode()]


def make_cached_encoder(slot_bits: int) -> tuple[Callable, list[str]]:
    cache_misses = []

    def encode_uncached(words: pa.Array) -> pa.Array:
        cache_misses.extend(words.to_pylist())
        return pa.array(
            list(map(ids_of, words.to_pylist())), pa.large_list(pa.uint32())
        )

    return (
        partial(WordCache(HIGH_ID, slot_bits).encode, encode_new=encode_uncached),
        cache_misses,
    )


@settings(max_examples=200, deadline=None)
@given(st.lists(st.lists(WORD_STRATEGY)), st.sampled_from([1, 8]))
def test_token_ids_are_correct_after_collisions_and_evictions(blocks, slot_bits):
    encode, _ = make_cached_encoder(slot_bits)
    for words in blocks * 2:
        ids, offsets = encode(pa.array(["sliced off", *words], pa.large_string())[1:])
        assert [tokens.tolist() for tokens in np.split(ids, offsets)[1:-1]] == list(
            map(ids_of, words)
        )


def test_only_long_words_bypass_cache():
    encode, cache_misses = make_cached_encoder(12)
    short_words = ["a", "a\0", "-" * 15, "b" * 8]
    long_words = ["-" * 16, "b" * 9]
    for _ in range(2):
        encode(pa.array((short_words + long_words) * 3, pa.large_string()))
    assert cache_misses == short_words + long_words + long_words


def test_word_batches_are_concatenated_in_order():
    encode, _ = make_cached_encoder(8)
    words = [str(i % 1000) for i in range(2 * RUN_WORDS + 1)]
    ids, offsets = encode(pa.array(words, pa.large_string()))
    assert ids.tolist() == ids_of("".join(words))
    assert np.diff(offsets).tolist() == list(map(len, words))
