import random
from itertools import combinations

import pytest

from matinee.llm import jaccard_join, queries
from matinee.llm.components import connected_components
from matinee.llm.jaccard_join import (
    drop_near_duplicates,
    link_similar,
    similar_components,
)
from tests.llm.support import (
    assert_extra_columns_preserved,
    documents,
    generate_words,
    prose,
    split_on_whitespace,
    load_texts,
    with_clashing_columns,
)
from tests.support import create_dataframe, collect_sorted_rows


def brute_force_clusters(
    texts: dict[int, str], width: int, threshold_percent: int
) -> list[tuple]:
    shingles = {}
    for doc_id, text in texts.items():
        words = split_on_whitespace(text)
        shingles[doc_id] = {
            " ".join(words[i : i + width])
            for i in range(max(len(words) - width + 1, bool(words)))
        }
    components = {doc_id: {doc_id} for doc_id in shingles}
    n_links = dict.fromkeys(shingles, 0)
    for left, right in combinations(shingles, 2):
        overlap = len(shingles[left] & shingles[right])
        if overlap and 100 * overlap >= threshold_percent * (
            len(shingles[left]) + len(shingles[right]) - overlap
        ):
            n_links[left], n_links[right] = n_links[left] + 1, n_links[right] + 1
            merged = components[left] | components[right]
            components.update(dict.fromkeys(merged, merged))
    return sorted(
        (doc_id, len(shingles[doc_id]), min(components[doc_id]), n_links[doc_id])
        for doc_id in shingles
    )


def generate_near_duplicates(seed: int) -> list[str]:
    """Generate edited copies above and below the threshold, an overlapping chain, shared boilerplate and very short texts."""
    rng, texts = random.Random(seed), []
    for cluster, n_members in enumerate([120, 20, 20, 5, 5, 2]):
        for _ in range(n_members):
            words = generate_words(40 + 25 * cluster, cluster)
            for _ in range(rng.randint(0, 3)):
                pos = rng.randrange(len(words))
                words[pos : pos + rng.randint(0, 2)] = rng.choices(
                    "abc", k=rng.randint(0, 2)
                )
            texts.append(" ".join(words))
    chain = generate_words(400, 99)
    texts += [" ".join(chain[start : start + 100]) for start in range(0, 300, 5)]
    texts += [
        f"{prose(60, 77)} {prose(rng.randint(1, 30), 1000 + i)}" for i in range(60)
    ]
    texts += [" ".join(rng.choices("xy", k=rng.randint(0, 12))) for _ in range(60)]
    rng.shuffle(texts)
    return texts


def test_query_matches_brute_force(spark, small_dir):
    expected = brute_force_clusters(load_texts(small_dir), 4, 85)
    assert collect_sorted_rows(queries.near_duplicate_components(spark, small_dir)) == [
        row[:3] for row in expected
    ]
    assert (
        collect_sorted_rows(
            link_similar(documents(spark, load_texts(small_dir).items()), 4, 0.85)
        )
        == expected
    )


@pytest.mark.parametrize(("width", "percent", "group_sets"), [(4, 85, 7), (2, 60, 512)])
def test_matches_brute_force_across_group_sizes(spark, width, percent, group_sets):
    texts = generate_near_duplicates(width)
    result = link_similar(documents(spark, texts), width, percent / 100, group_sets)
    assert collect_sorted_rows(result) == brute_force_clusters(
        dict(enumerate(texts)), width, percent
    )


def test_similar_components_matches_brute_force(spark):
    texts = generate_near_duplicates(3)
    result = similar_components(documents(spark, texts), 4, 0.85, group_sets=4)
    assert collect_sorted_rows(result) == [
        row[:3] for row in brute_force_clusters(dict(enumerate(texts)), 4, 85)
    ]


def test_large_cluster_is_connected_in_one_visit_per_group(spark, monkeypatch, out):
    visit_counts = []
    original_links = jaccard_join._links

    def links_spy(groups, visits, threshold):
        visit_counts.append(visits.count())
        return original_links(groups, visits, threshold)

    monkeypatch.setattr(jaccard_join, "_links", links_spy)
    texts = [f"{prose(60, 5)} copy{i}" for i in range(400)]
    result = similar_components(documents(spark, texts), group_sets=20)
    assert collect_sorted_rows(result) == [(i, 57, 0) for i in range(400)]
    assert sum(visit_counts) == 400 // 20 - 1

    visit_counts.clear()
    cluster_docs = documents(
        spark, [f"{prose(60, 5)} copy{i}" for i in range(10 * jaccard_join.GROUP_SETS)]
    )
    cluster_docs.write.parquet(f"{out}/documents.parquet")
    assert collect_sorted_rows(
        queries.near_duplicate_components(spark, out).select("component_id").distinct()
    ) == [(0,)]
    assert sum(visit_counts) == 10 - 1


EDGE_CASE_DOCS = [
    (1, None),
    (2, " \n"),
    (3, " \n"),
    (4, "Two words"),
    (4, "Two words"),
    (None, "two\tWORDS"),
    (5, prose(24, 1)),
    (6, prose(20, 1)),
    (7, prose(16, 1)),
    (8, prose(100_000, 2)),
    (9, prose(99_000, 2)),
]


def test_edge_cases_and_pair_exactly_at_threshold(spark):
    rows = link_similar(
        with_clashing_columns(documents(spark, EDGE_CASE_DOCS))
    ).collect()
    assert sorted(map(tuple, rows), key=str) == [
        (1, 0, 1, 0),
        (2, 0, 2, 0),
        (3, 0, 3, 0),
        (4, 1, 4, 2),
        (4, 1, 4, 2),
        (5, 20, 5, 1),
        (6, 16, 5, 1),
        (7, 12, 7, 0),
        (8, 99_996, 8, 1),
        (9, 98_996, 8, 1),
        (None, 1, 4, 2),
    ]


@pytest.mark.parametrize("limit", [0, 1 << 20], ids=["shuffled", "broadcast"])
def test_keeps_one_document_per_component(spark, monkeypatch, limit):
    monkeypatch.setattr("matinee.llm.documents.MAX_BROADCAST_BYTES", limit)
    rows = drop_near_duplicates(
        with_clashing_columns(documents(spark, EDGE_CASE_DOCS))
    ).collect()
    assert sorted(row.doc_id for row in rows) == [1, 2, 3, 4, 5, 7, 8]
    assert_extra_columns_preserved(rows)


def test_empty_table(spark):
    assert link_similar(documents(spark, [])).collect() == []


def test_connected_components_of_path_and_star_graphs(spark):
    chain = random.Random(0).sample(range(40), 40)
    edges = [
        *zip(chain, chain[1:]),
        *((500, leaf) for leaf in range(100, 200)),
        (900, 900),
    ]
    roots = dict(
        collect_sorted_rows(
            connected_components(create_dataframe(spark, "a bigint, b bigint", edges))
        )
    )
    assert roots == dict.fromkeys(range(1, 40), 0) | dict.fromkeys(
        [*range(101, 200), 500], 100
    )
