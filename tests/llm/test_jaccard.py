import random
import re
import string
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from tests.llm.support import EDGE_CASE_TEXTS, documents, prose
from tests.support import assert_matches_sql_definition, collect_sorted
from tripmill.llm.jaccard import JaccardJoin, drop_near_duplicates
from tripmill.llm.jaccard.components import connected_components
from tripmill.llm.queries import jaccard_components
from tripmill.runtime import create_small_dataframe

ASCII_LOWERCASE_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def shingles(text: str | None) -> frozenset:
    words = tuple(
        re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(ASCII_LOWERCASE_TABLE))
    )
    return frozenset(words[i : i + 5] for i in range(max(len(words) - 4, bool(words))))


def brute_force_similar_pairs(
    shingle_sets: list[frozenset],
) -> dict[tuple[int, int], float]:
    return {
        (a, b): len(x & y) / len(x | y)
        for (a, x), (b, y) in combinations(enumerate(shingle_sets), 2)
        if x and 4 * len(x & y) >= 3 * len(x | y)
    }


def reference_component_labels(nodes, edges) -> dict:
    labels = {node: node for node in nodes}
    while unmerged_edges := [(a, b) for a, b in edges if labels[a] != labels[b]]:
        for a, b in unmerged_edges:
            labels[a] = labels[b] = min(labels[a], labels[b])
    return labels


def apply_random_edits(text: str, n_edits: int, rng: random.Random) -> str:
    words = text.split()
    for _ in range(n_edits):
        words[rng.randrange(len(words))] = rng.choice(["", "new", "other words"])
    return " ".join(words)


@pytest.fixture(scope="module")
def texts() -> list[str | None]:
    """Build edge cases, duplicates, near-threshold variants, an edit chain and a shared passage."""
    rng = random.Random(0)
    original = prose(100, "cloud")
    chain = [prose(80, "chain")]
    for _ in range(25):
        chain.append(apply_random_edits(chain[-1], 1, rng))
    corpus = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "one two three four",
        "É",
        "é",
        *chain,
        *[prose(30, 1)] * 200,
    ]
    corpus += [apply_random_edits(original, rng.randint(1, 4), rng) for _ in range(250)]
    corpus += [
        f"{prose(60, 'passage')} {prose(rng.randint(1, 25), seed)}"
        for seed in range(40)
    ]
    # Sharing 3 of 4 shingles meets the threshold exactly; 3 of 5 falls below it.
    corpus += ["a b c d e f g", "a b c d e f g h", "p q r s t u v", "p q r s t u v w x"]
    rng.shuffle(corpus)
    return corpus


@pytest.mark.parametrize("tile_load", [1 << 20, 1 << 13])
def test_components_and_links_match_brute_force(spark, texts, tile_load):
    shingle_sets = list(map(shingles, texts))
    pairs = brute_force_similar_pairs(shingle_sets)
    roots = reference_component_labels(range(len(shingle_sets)), pairs)
    join = JaccardJoin.of(
        documents(spark, texts).withColumn("size", F.lit("x")), tile_load=tile_load
    )

    assert join.has_split_cells == (tile_load < 1 << 20)
    assert collect_sorted(join.components()) == [
        (i, len(shingle_set), roots[i]) for i, shingle_set in enumerate(shingle_sets)
    ]
    first_id_by_set = {
        shingle_set: i for i, shingle_set in reversed(list(enumerate(shingle_sets)))
    }
    assert all(
        first_id_by_set[shingle_sets[doc_id]] == set_id
        for doc_id, set_id in collect_sorted(join.members())
    )
    expected_links = [
        (*pair, similarity)
        for pair, similarity in pairs.items()
        if {*pair} <= {*first_id_by_set.values()}
    ]
    assert collect_sorted(join.links()) == sorted(expected_links)


def test_keeps_one_row_per_cluster_with_null_and_duplicate_ids(spark):
    text_a, text_b = prose(40, 1), prose(40, 2)
    docs = documents(
        spark, [text_a, text_a, text_a, text_b, text_b, None], [None, 5, -3, 7, 7, 8]
    )
    deduplicated = drop_near_duplicates(
        docs.withColumns({"row": F.lit(1), "place": F.lit(2)})
    )
    assert deduplicated.columns == [*docs.columns, "row", "place"]
    assert collect_sorted(deduplicated, "doc_id", "text") == [
        (None, text_a),
        (-3, text_a),
        (7, text_b),
        (8, None),
    ]


def test_empty_input_returns_no_components(spark):
    assert JaccardJoin.of(documents(spark, [])).components().isEmpty()


def test_connected_components_with_long_path_and_high_degree_node(spark):
    nodes = random.Random(1).sample(range(10_000), 500)
    edges = [
        *zip(nodes[:60], nodes[1:61]),
        *((max(nodes[100:]), node) for node in nodes[100:]),
    ]
    roots = reference_component_labels(nodes, edges)
    edges_df = create_small_dataframe(
        spark, [*edges, *edges[:9], (None, 4), (3, 3)], "a long, b long"
    )
    expected = sorted((node, root) for node, root in roots.items() if node != root)
    assert collect_sorted(connected_components(edges_df)) == expected


def test_jaccard_components_matches_sql_definition(spark, small_data):
    assert_matches_sql_definition(
        jaccard_components(spark, small_data), "jaccard_components", small_data
    )
