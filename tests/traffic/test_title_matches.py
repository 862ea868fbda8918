"""Tests for title search when each query matches much of the catalogue. The titles are synthetic."""

from matinee.operators import search
from tests.support import create_dataframe, collect_sorted_rows, settings
from tests.traffic.support import NO_BROADCAST_SETTINGS, collect_shuffle_metrics


def test_query_title_pairs_are_counted_without_being_shuffled(spark, monkeypatch):
    letters = "abcdefghijklmnop"
    movies = spark.range(200).selectExpr(
        "id AS movie_id", f"IF(id = 150, '', 'The ') || '{letters}' AS title"
    )
    query_texts = sorted(
        letters[start : start + length] for start in range(10) for length in range(2, 7)
    )
    materialised_dfs = []
    original_materialise = search.materialise
    monkeypatch.setattr(
        search,
        "materialise",
        lambda df: materialised_dfs.append(df) or original_materialise(df),
    )
    with settings(spark, NO_BROADCAST_SETTINGS):
        queries = create_dataframe(spark, "query_text string", zip(query_texts))
        result = search.resolve_titles_by_substring(
            queries, search.by_substring(movies)
        )
        shuffles = [
            shuffle
            for df in (*materialised_dfs, result)
            for shuffle in collect_shuffle_metrics(df)
        ]
    assert (
        max(
            shuffle.n_rows
            for shuffle in shuffles
            if shuffle.columns & {"needle", "needle_key"}
        )
        < 200 * len(query_texts) / 10
    )
    assert collect_sorted_rows(result) == [
        (
            (text, 150, letters, 200)
            if letters.startswith(text)
            else (text, 0, f"The {letters}", 200)
        )
        for text in query_texts
    ]
