"""A fixed-size hash table with vectorized lookups that caches the token ids of short words."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa

from tripmill.llm.texts import lengths_to_offsets, ranges

SLOT_BITS = 20
# Linear probing checks at most this many consecutive slots per word.
MAX_PROBES = 4
# Words that exceed either the byte limit or the token limit are never cached.
WORD_BYTES, WORD_IDS = 15, 8
# Words per lookup batch, sized so that the working set fits in the CPU cache.
RUN_WORDS = 1 << 15

_BYTE_POSITIONS = np.arange(WORD_BYTES + 1)
_KEY_MASKS = (
    np.uint8(0xFF) * (_BYTE_POSITIONS < np.arange(WORD_BYTES + 2)[:, None])
).view(np.uint64)
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

# Takes distinct words and returns a list of token ids for each.
WordEncoder = Callable[[pa.LargeStringArray], pa.LargeListArray]


class WordCache:
    """Caches the results of a single ``WordEncoder``, passing it only the cache misses.

    Keys store the full word, so hash collisions cannot produce wrong ids. The table uses 35 MB
    with 16-bit ids. If all of a word's probe slots are occupied, one of their entries is evicted.
    """

    def __init__(self, max_token_id: int, slot_bits: int = SLOT_BITS):
        n_slots = (1 << slot_bits) + MAX_PROBES
        self.slot_bits = slot_bits
        self.keys = np.zeros((n_slots, 2), np.uint64)
        self.ids = np.zeros((n_slots, WORD_IDS), np.min_scalar_type(max_token_id))
        self.counts = np.zeros(n_slots, np.uint8)
        self.n_runs = 0

    def encode(
        self, words: pa.LargeStringArray, encode_new: WordEncoder
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return flattened token ids and per-word offsets. Each word must be non-empty."""
        batches = (
            words.slice(start, RUN_WORDS)
            for start in range(0, max(len(words), 1), RUN_WORDS)
        )
        ids, counts = zip(*(self._encode_run(batch, encode_new) for batch in batches))
        return np.concatenate(ids), lengths_to_offsets(np.concatenate(counts))

    def _encode_run(
        self, words: pa.LargeStringArray, encode_new: WordEncoder
    ) -> tuple[np.ndarray, np.ndarray]:
        slots = self._slots(_keys(words))
        misses = np.flatnonzero(slots < 0)
        missed_words = words.take(misses).dictionary_encode()
        codes = missed_words.indices.to_numpy()
        id_lists = encode_new(missed_words.dictionary)
        new_ids = id_lists.flatten().to_numpy()
        new_counts = id_lists.value_lengths().to_numpy()

        counts = self.counts.take(slots).astype(np.int64)
        counts[misses] = new_counts[codes]
        # Cache misses first get arbitrary placeholder ids, which is cheaper than masking them out.
        ids = self.ids.take(ranges(slots * WORD_IDS, counts), mode="clip").astype(
            np.uint32
        )
        source_indices = ranges(lengths_to_offsets(new_counts)[codes], counts[misses])
        ids[ranges(lengths_to_offsets(counts)[misses], counts[misses])] = new_ids[
            source_indices
        ]
        self._keep(missed_words.dictionary, new_ids, new_counts)
        return ids, counts

    def _homes(self, keys: np.ndarray) -> np.ndarray:
        hashes = keys[:, 0] * _HASH_MULTIPLIER
        hashes ^= hashes >> np.uint64(32)
        hashes += keys[:, 1]
        hashes *= _HASH_MULTIPLIER
        return (hashes >> np.uint64(64 - self.slot_bits)).view(np.int64)

    def _differs(self, slots: np.ndarray, keys: np.ndarray) -> np.ndarray:
        # View each pair of booleans as one uint16 to check both halves of the key at once.
        return (self.keys.take(slots, axis=0) != keys).view(np.uint16).ravel() != 0

    def _slots(self, keys: np.ndarray) -> np.ndarray:
        """Return the slot of each key, or -1 on a cache miss."""
        slots = self._homes(keys)
        unmatched = np.flatnonzero(self._differs(slots, keys))
        for _ in range(1, MAX_PROBES):
            slots[unmatched] += 1
            unmatched = unmatched[
                self._differs(slots[unmatched], keys.take(unmatched, axis=0))
            ]
        slots[unmatched] = -1
        return slots

    def _keep(
        self, words: pa.LargeStringArray, ids: np.ndarray, counts: np.ndarray
    ) -> None:
        keys = _keys(words)
        cacheable = np.flatnonzero(
            (keys.view(np.uint8)[:, -1] <= WORD_BYTES) & (counts <= WORD_IDS)
        )
        home_slots = self._homes(keys[cacheable])
        is_free = self.keys[home_slots[:, None] + np.arange(MAX_PROBES), 1] == 0
        self.n_runs += 1
        probe_offsets = np.where(
            is_free.any(axis=1), is_free.argmax(axis=1), self.n_runs % MAX_PROBES
        )
        slots, first_indices = np.unique(home_slots + probe_offsets, return_index=True)
        to_insert = cacheable[first_indices]
        self.keys[slots], self.counts[slots] = keys[to_insert], counts[to_insert]
        source_indices = ranges(
            lengths_to_offsets(counts)[to_insert], counts[to_insert]
        )
        self.ids.put(ranges(slots * WORD_IDS, counts[to_insert]), ids[source_indices])


def _keys(words: pa.LargeStringArray) -> np.ndarray:
    """Pack each word into two uint64s: zero-padded bytes, then a length byte capped at 16."""
    if not len(words):
        return np.empty((0, 2), np.uint64)
    _, offset_buffer, data_buffer = words.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64)[words.offset :][: len(words) + 1]
    padded = data_buffer[offsets[0] : offsets[-1]].to_pybytes() + bytes(WORD_BYTES)
    windows = np.ndarray(
        len(padded) - WORD_BYTES, f"V{WORD_BYTES + 1}", padded, strides=1
    )
    lengths = np.minimum(np.diff(offsets), WORD_BYTES + 1)
    keys = windows[offsets[:-1] - offsets[0]].view(np.uint64).reshape(-1, 2)
    keys &= _KEY_MASKS.take(lengths, axis=0)
    keys.view(np.uint8)[:, -1] = lengths
    return keys
