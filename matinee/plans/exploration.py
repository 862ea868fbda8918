"""Data quality checks and exploratory analysis of the source tables before modelling."""

import logging
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_if

from matinee.functions.text import NO_GENRES
from matinee.operators import profiling
from matinee.operators.joins import with_totals
from matinee.operators.quality import (
    domain_checks,
    require_ratings_on_scale,
    table_profile,
)
from matinee.session import run_concurrently
from matinee.sources.releases import Release, create_release, publish
from matinee.sources.scratch import frees_scratch, materialise
from matinee.sources.tables import Tables

log = logging.getLogger(__name__)

PROFILED_TABLES = ("ratings", "movies", "user_tags", "movie_links", "rating_feed")
OPTIONAL_TABLES = ("user_tags", "movie_links")
N_TOP_GENRES = 3


@frees_scratch
def check_tables(tables: Tables, folder: str, strict: bool = False) -> Release:
    """Publish a `profile` of the source tables and rating feed, plus domain and referential integrity `checks`."""
    sources = {name: tables[name] for name in PROFILED_TABLES}
    return publish(
        folder,
        {
            "profile": table_profile(sources),
            "checks": domain_checks(**sources, strict=strict),
        },
    )


@frees_scratch
def explore(tables: Tables, folder: str, strict: bool = False) -> Release:
    """Publish a data quality report, aggregate tables for charts, and a single-row `headline` summary.

    In strict mode, an out-of-range rating fails the job before anything is written.
    """
    ratings = tables["ratings"]
    movies = tables["movies"]
    if strict:
        require_ratings_on_scale(ratings)
    missing = [name for name in OPTIONAL_TABLES if name not in tables]
    if missing:
        log.warning("Skipping absent tables: %s.", ", ".join(missing))
    sources = {
        name: tables[name]
        for name in ("ratings", "movies", *OPTIONAL_TABLES)
        if name not in missing
    }

    release = create_release(tables.spark, folder)
    run_concurrently(
        tables.spark,
        lambda: release.write("quality", table_profile(sources)),
        lambda: release.write("genres", profiling.genre_frequency(movies)),
        lambda: release.write("months", profiling.monthly_activity(ratings)),
        partial(_write_rating_tables, release, ratings),
        partial(_write_title_tables, release, ratings, movies),
        partial(_write_activity_tables, release, ratings),
    )
    release.write("headline", _build_summary(release, movies))
    return release.publish(absent_tables=missing)


def _write_rating_tables(release: Release, ratings: DataFrame) -> None:
    distribution = release.write(
        "rating_distribution", profiling.rating_distribution(ratings)
    )
    release.write("rating_summary", profiling.rating_summary(distribution))


def _write_title_tables(
    release: Release, ratings: DataFrame, movies: DataFrame
) -> None:
    title_stats = materialise(profiling.title_totals(ratings, movies))
    release.write_all(
        most_rated_titles=profiling.most_rated_titles(title_stats),
        highest_rated_titles=profiling.highest_rated_titles(title_stats),
    )


def _write_activity_tables(release: Release, ratings: DataFrame) -> None:
    counts = materialise(profiling.activity_counts(ratings))
    release.write_all(
        activity=profiling.activity_summary(counts),
        activity_histogram=profiling.activity_histogram(counts),
        sparsity=profiling.matrix_sparsity(counts),
    )


def _build_summary(release: Release, movies: DataFrame) -> DataFrame:
    top_genres = release.read("genres").filter(f"rank <= {N_TOP_GENRES}")
    return with_totals(
        release.read("rating_summary"),
        release.read("sparsity").drop("n_ratings"),
        release.read("activity")
        .filter("side = 'user'")
        .selectExpr("coalesce(sum(n_single), 0) AS single_rating_users"),
        profiling.activity_span(release.read("months")),
        movies.agg(count_if(col("genres") == NO_GENRES).alias("no_genre_movies")),
        top_genres.selectExpr(
            "array_join(sort_array(collect_list(struct(rank, genre))).genre, '|') AS top_genres"
        ),
    )
