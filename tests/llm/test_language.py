import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.support import EDGE_CASE_TEXTS, documents, prose
from tests.support import collect_sorted
from tripmill.llm.language import LanguageProfiles, letter_vectors
from tripmill.llm.queries import document_languages
from tripmill.runtime import create_small_dataframe
from tripmill.sources.tables import read_table

# Synthetic languages. The last one has more trigrams than fit in a single table.
SYLLABLES = {
    "aa": "ka ri to mu sel an",
    "bb": "ka ri é ou que an",
    "cc": "да но ст ве ль",
    "dd": " ".join(map(chr, range(0x4E00, 0x4E28))),
}
LABELLED_TEXTS = [
    (prose(900, seed, syllables), lang)
    for lang, syllables in SYLLABLES.items()
    for seed in range(16)
]


@pytest.fixture(scope="module")
def labelled(spark):
    edge_cases = [("ka ri", None), (None, "aa"), ("12 !", "zz")]
    return create_small_dataframe(
        spark, LABELLED_TEXTS + edge_cases, "text string, lang string"
    )


def reference_profile(text: str, dimensions: int) -> np.ndarray:
    normalized = " ".join(["", *re.findall(r"[^\W\d_]+", text.lower()), ""]).replace(
        " ", "\0"
    )
    trigram_counts = Counter(zip(normalized, normalized[1:], normalized[2:]))
    product = 1
    for position, letters in enumerate(zip(*trigram_counts)):
        packed = letter_vectors(np.array(list(map(ord, letters))), dimensions)
        rotated_bytes = np.roll(packed, position, axis=1).view(np.uint8)
        product = product * (
            1 - 2 * np.hstack([rotated_bytes & 15, rotated_bytes >> 4]).astype(int)
        )
    return np.rint(np.sqrt(list(trigram_counts.values()))) @ product


def test_prototypes_and_cosine_scores_match_numpy_reference(spark, labelled):
    profiles = LanguageProfiles.fit(labelled, dimensions=256)
    assert profiles.languages == tuple(SYLLABLES)
    for lang, prototype in zip(profiles.languages, profiles.prototypes):
        reference = sum(
            reference_profile(text, 256)
            for text, label in LABELLED_TEXTS
            if label == lang
        )
        np.testing.assert_array_equal(prototype, reference)

    texts = [
        "a",
        "KA ri, 7 to!",
        "...mu " * 5000,
        prose(40_000, 1, SYLLABLES["dd"]),
        "é",
    ]
    scored = collect_sorted(
        profiles.predict(documents(spark, texts).coalesce(1)), "doc_id", "score"
    )
    prototypes = profiles.prototypes / np.linalg.norm(
        profiles.prototypes, axis=1, keepdims=True
    )
    for (_, score), text in zip(scored, texts, strict=True):
        reference = reference_profile(text, 256)
        assert score == pytest.approx(
            max(*prototypes @ reference / np.linalg.norm(reference), 0), abs=1e-8
        )


def test_predict_handles_unseen_texts_edge_cases_and_unknown_script(spark, labelled):
    profiles = LanguageProfiles.fit(labelled)
    texts = [prose(40, "new", syllables) for syllables in SYLLABLES.values()]
    texts += [
        prose(40, 1, "αλ φα βη τα"),
        "12 \N{COMBINING ACUTE ACCENT} 😀",
        *EDGE_CASE_TEXTS,
    ]
    docs = documents(spark, texts).withColumns(
        {"score": F.lit("x"), "lang": F.lit("bb")}
    )
    _, langs, scores = zip(
        *collect_sorted(profiles.predict(docs), "doc_id", "lang_pred", "score")
    )
    assert langs[:4] == tuple(SYLLABLES)
    assert min(scores[:4]) > profiles.chance_score > scores[4]
    assert langs[5:9] == ("und",) * 4 and scores[5:9] == (0,) * 4
    assert set(langs[9:]) <= set(SYLLABLES)
    assert profiles.predict(docs.limit(0)).isEmpty()


def test_handles_tied_scores_and_empty_training_set(spark):
    ambiguous_df = create_small_dataframe(
        spark, [("same text", "b"), ("same text", "a")] * 2, "text string, lang string"
    )
    tied = LanguageProfiles.fit(ambiguous_df).predict(ambiguous_df)
    assert collect_sorted(tied, "lang_pred", "score") == [("a", 1)] * 4
    untrained = LanguageProfiles.fit(ambiguous_df.limit(0))
    assert (
        collect_sorted(untrained.predict(ambiguous_df), "lang_pred", "score")
        == [("und", 0)] * 4
    )


def test_held_out_accuracy(spark, medium_data):
    docs = read_table(spark, medium_data, "documents")
    held_out = (
        document_languages(spark, medium_data).filter("held_out").join(docs, "doc_id")
    )
    n_docs, n_correct = held_out.agg(
        F.count("*"), F.expr("count_if(lang = lang_pred)")
    ).first()
    assert 200 < n_docs < 300 and n_correct / n_docs > 0.98
