"""Language identification with hyperdimensional profiles (Joshi, Halseth and Kanerva, 2016).

Every letter has a random vector of +1 and -1 values. A trigram *binds* its letters: it is the
product of their vectors, each rotated by its position. A text's profile *bundles* its trigrams: it
is their sum, each weighted by the square root of its count so that repeated words do not dominate.
A language's prototype is the sum of the profiles of its texts, and a text is assigned the language
whose prototype has the highest cosine similarity to its profile.

Vectors are packed at four bits per dimension, with 1 encoding -1. Binding is then an XOR, and
fifteen vectors can be added as whole machine words without overflow.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from unicodedata import category

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmill.llm.columns import restore_column_names, set_aside
from tripmill.llm.texts import (
    fill_null_texts,
    run_start_mask,
    iter_text_blocks,
    with_text_columns,
)
from tripmill.runtime import collect_at_most, ensure_min_parallelism

UNDETERMINED = "und"
DIMENSIONS = 4096
# Exceeds the ISO 639-3 code count. Prototypes are collected, so labels must be languages.
MAX_LANGUAGES = 8192
TEXTS_PER_BLOCK = 256
TRIGRAMS_PER_TABLE = 1 << 13
# A cosine similarity this many standard deviations above zero is considered significant.
NOISE_THRESHOLD_STDDEVS = 4

_LANES_PER_WORD, _VECTORS_PER_SUM = 16, 15


@dataclass(frozen=True)
class LanguageProfiles:
    """Prototype vectors for ``languages``, one per row, in alphabetical order."""

    languages: tuple[str, ...]
    prototypes: np.ndarray

    @classmethod
    def fit(cls, docs: DataFrame, dimensions: int = DIMENSIONS) -> "LanguageProfiles":
        """Train on the full ``text`` of rows with a non-null ``lang``. Other columns are ignored.

        Duplicate rows count each time. A language whose texts contain no letters is skipped.
        """
        if dimensions < 4 * _LANES_PER_WORD or dimensions % _LANES_PER_WORD:
            raise ValueError(
                f"dimensions must be a multiple of {_LANES_PER_WORD}, at least 64"
            )
        labelled_docs = docs.filter("lang IS NOT NULL").selectExpr(
            "string(lang) lang", "string(text) text"
        )
        partial_sums = ensure_min_parallelism(labelled_docs).mapInArrow(
            partial(_sum_language_profiles, dimensions=dimensions),
            "lang string, sums array<long>",
        )
        prototypes = (
            partial_sums.select("lang", F.posexplode("sums"))
            .groupBy("lang", "pos")
            .agg(F.sum("col").alias("total"))
            .groupBy("lang")
            .agg(
                F.array_sort(F.collect_list(F.struct("pos", "total"))).total.alias(
                    "vector"
                )
            )
            .filter("exists(vector, total -> total != 0)")
        )
        rows = sorted(collect_at_most(prototypes, MAX_LANGUAGES, "languages"))
        vectors = np.array([row.vector for row in rows], np.int64).reshape(
            len(rows), dimensions
        )
        return cls(tuple(row.lang for row in rows), vectors)

    @property
    def chance_score(self) -> float:
        """Noise threshold: a text with no learned trigrams is very unlikely to reach this score."""
        return NOISE_THRESHOLD_STDDEVS / self.prototypes.shape[1] ** 0.5

    def predict(self, docs: DataFrame) -> DataFrame:
        """Add ``lang_pred`` and ``score`` (cosine similarity, clipped at 0) from the full ``text``.

        A text that is null or has no letters gets ``und`` and 0, as does any text if no language
        was learned. Ties resolve to the first language. All rows are returned, and existing columns
        with the output names are replaced.
        """
        schema = "lang_pred string, score double"
        return with_text_columns(docs, self._classify, schema, max_rows=TEXTS_PER_BLOCK)

    def relabel(self, docs: DataFrame) -> DataFrame:
        """Set ``lang`` to the prediction, and drop rows that score below the noise threshold."""
        predictions = self.predict(docs.select(*set_aside(docs), "text"))
        lang_index = [name.lower() for name in docs.columns].index("lang")
        confident_predictions = predictions.filter(F.col("score") >= self.chance_score)
        columns = restore_column_names(docs)
        columns[lang_index] = F.col("lang_pred").alias("lang")
        return confident_predictions.select(*columns)

    def _classify(self, texts: pa.Array) -> dict:
        profiles = _bundle_trigrams(
            _extract_trigrams(texts), len(texts), self.prototypes.shape[1]
        )
        similarities = _l2_normalize(profiles) @ _l2_normalize(self.prototypes).T
        # The first column is UNDETERMINED. It outranks a language only for an all-zero profile.
        undetermined_scores = np.where(profiles.any(axis=1), -np.inf, 0)
        similarities = np.column_stack([undetermined_scores, similarities])
        labels = np.array([UNDETERMINED, *self.languages], object)
        scores = np.clip(similarities.max(axis=1), 0, 1).round(9)
        return {"lang_pred": labels[similarities.argmax(axis=1)], "score": scores}


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    vectors = vectors.astype(np.float64)
    return (
        vectors
        / np.maximum(np.sqrt(np.einsum("ij,ij->i", vectors, vectors)), 1)[:, None]
    )


@dataclass(frozen=True)
class _Trigrams:
    """Weighted trigrams per owner (a text or language). ``codes`` index the rows of ``letters``."""

    owners: np.ndarray
    codes: np.ndarray
    weights: np.ndarray
    letters: np.ndarray


def _extract_trigrams(texts: pa.Array) -> _Trigrams:
    """Extract the distinct trigrams of each lowercased text, with one space around every word."""
    lowercased = pc.utf8_lower(fill_null_texts(texts))
    lengths = pc.utf8_length(lowercased).to_numpy() + 1
    code_points = np.frombuffer(
        " ".join(["", *lowercased.to_pylist(), ""]).encode("utf-32-le"), "<u4"
    )
    doc_indices = np.repeat(np.arange(len(texts) + 1), np.append(lengths, 1))

    alphabet = np.flatnonzero(np.bincount(code_points))
    categories = np.array([category(chr(code_point))[0] for code_point in alphabet])
    is_letter = np.zeros(alphabet[-1] + 1, bool)
    char_map = np.zeros(alphabet[-1] + 1, np.int64)
    is_letter[alphabet] = categories == "L"
    # Letters and combining marks are word characters. Everything else maps to 0, the space.
    char_map[alphabet] = alphabet * np.isin(categories, ("L", "M"))
    has_letter = np.logical_or.reduceat(
        is_letter[code_points], np.cumsum(lengths) - lengths
    )
    code_points = char_map[code_points]
    keep_mask = np.append(True, (code_points[1:] | code_points[:-1]) != 0)
    code_points = code_points[keep_mask]
    doc_indices = doc_indices[keep_mask]

    # A trigram belongs to the text of its middle character. Drop trigrams that span two texts.
    is_valid = (code_points[1:-1] != 0) | (doc_indices[:-2] == doc_indices[2:])
    is_valid &= np.append(has_letter, False)[doc_indices[1:-1]]
    keys = code_points[:-2] << 42 | code_points[1:-1] << 21 | code_points[2:]
    encoded = pa.array(keys[is_valid]).dictionary_encode()
    pairs = np.sort(doc_indices[1:-1][is_valid] << 32 | encoded.indices.to_numpy())
    starts = np.flatnonzero(run_start_mask(pairs))
    weights = np.rint(np.sqrt(np.diff(starts, append=len(pairs)))).astype(np.int64)
    letters = encoded.dictionary.to_numpy()[:, None] >> [42, 21, 0] & (1 << 21) - 1
    return _Trigrams(pairs[starts] >> 32, pairs[starts] & 0xFFFFFFFF, weights, letters)


def letter_vectors(code_points: np.ndarray, dimensions: int) -> np.ndarray:
    """Generate a packed pseudorandom vector for each code point using SplitMix64."""
    word_indices = np.arange(1, dimensions // _LANES_PER_WORD + 1, dtype=np.uint64)
    state = (
        code_points.astype(np.uint64)[:, None] << np.uint64(32) | word_indices
    ) * 0x9E3779B97F4A7C15
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB), (31, 1)):
        state = (state ^ state >> np.uint64(shift)) * np.uint64(factor)
    return state & np.uint64(0x1111111111111111)


def _bind_letter_vectors(letters: np.ndarray, dimensions: int) -> np.ndarray:
    """Bind each row of letters into one packed vector."""
    alphabet, letter_indices = np.unique(letters, return_inverse=True)
    vectors = letter_vectors(alphabet, dimensions)
    bound_vectors = vectors[letter_indices[:, 0]]
    for position in range(1, letters.shape[1]):
        bound_vectors ^= np.roll(vectors, position, axis=1)[letter_indices[:, position]]
    return bound_vectors


def _count_negatives(table: np.ndarray, row_indices: np.ndarray) -> np.ndarray:
    """Count -1 values per dimension in the given rows. The table's last row must be all zeros."""
    padded_indices = np.full(
        (_VECTORS_PER_SUM, -(-len(row_indices) // _VECTORS_PER_SUM)), len(table) - 1
    )
    padded_indices.flat[: len(row_indices)] = row_indices
    packed_sums = table[padded_indices[0]]
    for indices in padded_indices[1 : len(row_indices)]:
        packed_sums += table[indices]
    lanes = packed_sums.view(np.uint8)
    return np.concatenate(
        [nibbles.sum(axis=0, dtype=np.uint16) for nibbles in (lanes & 15, lanes >> 4)]
    )


def _bundle_trigrams(trigrams: _Trigrams, n_owners: int, dimensions: int) -> np.ndarray:
    """Return the weighted sum of trigram vectors for each owner (a text or language)."""
    negative_counts = np.zeros((n_owners, dimensions), np.int64)
    for start in range(0, len(trigrams.letters), TRIGRAMS_PER_TABLE):
        vectors = _bind_letter_vectors(
            trigrams.letters[start : start + TRIGRAMS_PER_TABLE], dimensions
        )
        table = np.pad(vectors, ((0, 1), (0, 0)))
        in_chunk = (trigrams.codes >= start) & (trigrams.codes < start + len(vectors))
        row_indices = trigrams.codes[in_chunk] - start
        weights = trigrams.weights[in_chunk]
        offsets = np.searchsorted(trigrams.owners[in_chunk], np.arange(n_owners + 1))
        for owner in np.flatnonzero(np.diff(offsets)):
            owner_slice = slice(offsets[owner], offsets[owner + 1])
            # Apply weights one octal digit at a time, repeating each vector by that digit.
            for shift in range(0, int(weights[owner_slice].max()).bit_length(), 3):
                counts = _count_negatives(
                    table,
                    np.repeat(
                        row_indices[owner_slice], weights[owner_slice] >> shift & 7
                    ),
                )
                negative_counts[owner] += counts.astype(np.int64) << shift
    total_weights = np.bincount(trigrams.owners, trigrams.weights, n_owners).astype(
        np.int64
    )
    return total_weights[:, None] - 2 * negative_counts


def _sum_language_profiles(
    batches: Iterator[pa.RecordBatch], dimensions: int
) -> Iterator[pa.RecordBatch]:
    """Sum a partition's profiles by language. Bundling is linear, so weights are summed first."""
    sums = {}
    for docs in iter_text_blocks(batches, max_rows=TEXTS_PER_BLOCK):
        labels = docs["lang"].dictionary_encode()
        trigrams = _extract_trigrams(docs["text"])
        pairs = (
            labels.indices.to_numpy().astype(np.int64)[trigrams.owners] << 32
            | trigrams.codes
        )
        pairs, pair_indices = np.unique(pairs, return_inverse=True)
        weights = np.bincount(pair_indices, trigrams.weights).astype(np.int64)
        lang_trigrams = _Trigrams(
            pairs >> 32, pairs & 0xFFFFFFFF, weights, trigrams.letters
        )
        profiles = _bundle_trigrams(lang_trigrams, len(labels.dictionary), dimensions)
        for lang, profile in zip(labels.dictionary.to_pylist(), profiles):
            sums[lang] = sums.get(lang, 0) + profile
    if sums:
        yield pa.record_batch({"lang": list(sums), "sums": list(sums.values())})
