"""Batch matching of title queries against the catalogue.

A title can only contain a query if it contains all of the query's n-grams (the `fragment` column). Each distinct query
is therefore joined to titles on its rarest n-gram, and only those candidates are checked against the full query. Both
sides carry their text into the join, so the many candidate pairs are filtered and counted without being shuffled.
"""

from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_distinct,
    asc_nulls_first,
    concat,
    count,
    explode,
    expr,
    length,
    lit,
    lower,
    sha2,
)

from matinee.functions.columns import parse_exprs
from matinee.functions.text import normalize_title, words_and_pairs
from matinee.operators.joins import skew_join
from matinee.operators.ranking import top_per_group
from matinee.operators.tasks import repartition_small_input
from matinee.session import run_concurrently
from matinee.sources.buckets import BucketedTable, Buckets
from matinee.sources.releases import Release
from matinee.sources.scratch import materialise

# A substring query is split into n-grams using the largest of these lengths that fits the query.
NGRAM_LENGTHS = "array(1, 2, 4, 8, 16)"


class Searchable(NamedTuple):
    """Materialised `titles` with a searchable `text` column, and their (movie_id, fragment) n-gram postings."""

    titles: DataFrame
    fragments: DataFrame

    @classmethod
    def of(cls, titles: DataFrame, ngrams: Column) -> "Searchable":
        titles = materialise(titles)
        ngram = explode(array_distinct(ngrams)).alias("fragment")
        return cls(
            titles,
            repartition_small_input(titles, "movie_id").select("movie_id", ngram),
        )

    def candidates(self, needles: DataFrame, query_ngrams: DataFrame) -> DataFrame:
        """Join each `needle` to the titles containing its rarest n-gram. `query_ngrams` is (needle_key, fragment)."""
        postings = materialise(
            skew_join(
                self.fragments,
                query_ngrams.select("fragment").distinct(),
                "fragment",
                "left_semi",
            )
        )
        rarest = _select_rarest_ngram(needles, query_ngrams, _ngram_counts(postings))
        return (
            postings.join(rarest, "fragment", "left_semi")
            .join(self.titles, "movie_id")
            .join(rarest, "fragment")
        )

    def titles_around(self, movies: DataFrame) -> DataFrame:
        """Return a superset of the given movies' titles."""
        return self.titles

    def save(self, release: Release, name: str) -> None:
        """Write these titles as an `InvertedIndex` for reuse across searches."""
        postings = materialise(self.fragments)

        def write_table(table_name: str, df: DataFrame) -> dict:
            buckets = Buckets.sized_for(
                df, "movie_id" if table_name == "titles" else "fragment"
            )
            buckets.write(df, release.path(f"{name}/{table_name}"))
            return {"schema": df.schema.toDDL(), "buckets": list(buckets)}

        tables = zip(
            InvertedIndex._fields,
            (materialise(_ngram_counts(postings)), postings, self.titles),
        )
        release.facts[name] = run_concurrently(
            release.spark, *(partial(write_table, *table) for table in tables)
        )


class InvertedIndex(NamedTuple):
    """A saved `Searchable` with precomputed counts. Searches read only the buckets of their n-grams and candidates."""

    counts: BucketedTable
    postings: BucketedTable
    titles: BucketedTable

    @classmethod
    def load(cls, release: Release, name: str) -> "InvertedIndex | None":
        """Load the index saved under `name`, or return None if there is none."""
        if name not in release.facts:
            return None
        return cls._make(
            Buckets(*metadata["buckets"]).read(
                release.spark, metadata["schema"], release.path(f"{name}/{table_name}")
            )
            for table_name, metadata in zip(cls._fields, release.facts[name])
        )

    def candidates(self, needles: DataFrame, query_ngrams: DataFrame) -> DataFrame:
        """See `Searchable.candidates`."""
        rarest = _select_rarest_ngram(
            needles, query_ngrams, self.counts.around(query_ngrams)
        )
        postings = materialise(
            self.postings.around(rarest).join(rarest, "fragment", "left_semi")
        )
        return postings.join(self.titles_around(postings), "movie_id").join(
            rarest, "fragment"
        )

    def titles_around(self, movies: DataFrame) -> DataFrame:
        """See `Searchable.titles_around`."""
        return self.titles.around(movies)


Titles = Searchable | InvertedIndex


def title_index(catalogue: DataFrame) -> DataFrame:
    """Return one row per normalised title. Duplicates, such as remakes, resolve to the highest movie id."""
    return catalogue.groupBy(normalize_title("title").alias("norm_title")).agg(
        *parse_exprs(
            "max(movie_id) AS movie_id",
            "min(movie_id) AS first_movie_id",
            "count(*) AS n_movies",
            "max_by(title, movie_id) AS title",
        )
    )


def by_phrase(catalogue: DataFrame) -> Searchable:
    """Build a phrase index over `title_index` for `search_titles` and `resolve_titles`."""
    titles = title_index(catalogue).select(
        "movie_id",
        "first_movie_id",
        "title",
        _pad_with_spaces("norm_title").alias("text"),
    )
    return Searchable.of(titles, words_and_pairs("split(trim(text), ' ')"))


def search_titles(queries: DataFrame, phrases: Titles, n: int = 5) -> DataFrame:
    """Add (rank, movie_id, title) for the `n` shortest titles that contain `query_text` as a whole-word phrase."""
    normalised = queries.withColumn(
        "needle", _pad_with_spaces(normalize_title("query_text"))
    )
    top_matches = top_per_group(
        _phrase_matches(normalised, phrases),
        ["needle"],
        [length("text"), "first_movie_id"],
        n,
    )
    return skew_join(
        normalised, top_matches.select("needle", "rank", "movie_id", "title"), "needle"
    ).drop("needle")


def resolve_titles(queries: DataFrame, phrases: Titles) -> DataFrame:
    """Add (movie_id, title, n_matches) for the shortest whole-word match of `query_text`, so exact matches rank first."""
    normalised = queries.withColumn(
        "needle", _pad_with_spaces(normalize_title("query_text"))
    )
    return _with_best_match(
        normalised,
        _phrase_matches(normalised, phrases),
        phrases,
        "length(text)",
        "first_movie_id",
    )


def by_substring(catalogue: DataFrame) -> Searchable:
    """Build a character n-gram index of the catalogue's titles for `resolve_titles_by_substring`."""
    sliding_ngrams = f"""flatten(transform({NGRAM_LENGTHS},
        width -> regexp_extract_all(text, concat('(?s)(?=(.{{', width, '}})).'), 1)))"""
    return Searchable.of(
        catalogue.select("movie_id", "title", lower("title").alias("text")),
        expr(sliding_ngrams),
    )


def resolve_titles_by_substring(queries: DataFrame, substrings: Titles) -> DataFrame:
    """Add (movie_id, title, n_matches) for the best literal, case-insensitive match of the non-empty `query_text`.

    Prefix matches rank first, with ties broken by the lowest movie id.
    """
    normalised = queries.withColumn("needle", lower("query_text"))
    ngram_length = (
        f"array_max(filter({NGRAM_LENGTHS}, width -> width <= length(needle)))"
    )
    disjoint_ngrams = (
        f"regexp_extract_all(needle, concat('(?s).{{', {ngram_length}, '}}'), 0)"
    )
    matches = _substring_matches(normalised, expr(disjoint_ngrams), substrings)
    return _with_best_match(
        normalised, matches, substrings, "NOT startswith(text, needle)", "movie_id"
    )


def _pad_with_spaces(text: Column | str) -> Column:
    return concat(lit(" "), text, lit(" "))


def _phrase_matches(queries: DataFrame, phrases: Titles) -> DataFrame:
    return _substring_matches(
        queries, words_and_pairs("split(trim(needle), ' ')"), phrases
    )


def _substring_matches(queries: DataFrame, ngrams: Column, index: Titles) -> DataFrame:
    """Join each distinct `needle` in `queries` to every title whose `text` contains it."""
    # N-gram rows carry a hash of the query text, so a long query is not shuffled once per n-gram.
    needles = materialise(
        queries.select("needle")
        .distinct()
        .withColumn("needle_key", sha2("needle", 256))
    )
    query_ngrams = needles.select(
        "needle_key", explode(array_distinct(ngrams)).alias("fragment")
    )
    return index.candidates(needles, query_ngrams).filter("contains(text, needle)")


def _ngram_counts(postings: DataFrame) -> DataFrame:
    return postings.groupBy("fragment").agg(count("*").alias("n_titles"))


def _select_rarest_ngram(
    needles: DataFrame, query_ngrams: DataFrame, counts: DataFrame
) -> DataFrame:
    """Return each `needle` with its least frequent n-gram, dropping needles with an n-gram that no title contains."""
    with_counts = skew_join(query_ngrams, counts, "fragment", "left")
    rarest = top_per_group(
        with_counts, ["needle_key"], [asc_nulls_first("n_titles"), "fragment"], 1
    )
    return materialise(
        rarest.filter("n_titles > 0")
        .join(needles, "needle_key")
        .select("needle", "fragment")
    )


def _with_best_match(
    queries: DataFrame,
    matches: DataFrame,
    index: Titles,
    sort_key: str,
    tie_breaker: str,
) -> DataFrame:
    """Add (movie_id, title, n_matches) for each query's match with the lowest `sort_key`.

    Only numeric values are aggregated over all matches; a string or struct would force a sort-based aggregation.
    """
    best_per_key = matches.groupBy("needle", expr(f"{sort_key} AS grade")).agg(
        *parse_exprs(
            f"min_by(movie_id, {tie_breaker}) AS movie_id", "count(*) AS n_matches"
        )
    )
    best_matches = materialise(
        best_per_key.groupBy("needle").agg(
            *parse_exprs(
                "min_by(movie_id, grade) AS movie_id", "sum(n_matches) AS n_matches"
            )
        )
    )
    with_titles = (
        best_matches.join(index.titles_around(best_matches), "movie_id")
        .filter("contains(text, needle)")
        .groupBy("needle", "n_matches")
        .agg(expr(f"min_by(struct(movie_id, title), {sort_key}) AS best"))
    )
    return skew_join(queries, with_titles, "needle", "left").selectExpr(
        *queries.drop("needle").columns,
        "best.movie_id",
        "best.title",
        "coalesce(n_matches, 0) AS n_matches",
    )
