"""Build one text document per movie from its genres, title, user tags and genome tags."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, concat_ws, desc, lit, trim

from matinee.functions.columns import parse_exprs
from matinee.functions.text import (
    NO_GENRES,
    TITLE_STOP_WORDS,
    normalize_tag,
    genre_words,
    title_words,
    year_token,
)
from matinee.operators.ranking import top_per_group

# Cleaned genre values that indicate a missing genre.
UNUSABLE_GENRES = ("", "no genres listed", NO_GENRES)

# Tags that describe the viewer or the format rather than the movie.
NOISE_TAGS = (
    "blu-ray",
    "bluray",
    "dvd",
    "favorite",
    "favourite",
    "imax",
    "in netflix queue",
    "own",
    "seen",
    "watched",
)

# Columns concatenated into a document. Repeating a column increases its weight. Order matters because bigrams span
# adjacent columns.
DOCUMENT_COLUMNS = (
    *["genres_clean"] * 3,
    "title_tokens",
    "year_token",
    "tags_clean",
    *["genome_tags_clean"] * 2,
)


def clean_catalogue(
    movies: DataFrame, stop_words: Sequence[str] = TITLE_STOP_WORDS
) -> DataFrame:
    """Add genre, title and year tokens, and drop movies without a usable genre.

    Only the remaining movies are available for search, as seeds or as content-based recommendations.
    """
    return movies.select(
        "movie_id",
        "title",
        "genres",
        genre_words("genres").alias("genres_clean"),
        title_words("title", stop_words).alias("title_tokens"),
        year_token("title").alias("year_token"),
    ).filter(~col("genres_clean").isin(*UNUSABLE_GENRES))


def distinct_tags(
    user_tags: DataFrame, noise_tags: Sequence[str] = NOISE_TAGS
) -> DataFrame:
    """Normalize and deduplicate (movie_id, tag) pairs, dropping null, empty and noise tags.

    Supports both batch and streaming DataFrames.
    """
    normalized_tags = user_tags.select("movie_id", normalize_tag("tag").alias("tag"))
    return normalized_tags.filter(~col("tag").isin("", *noise_tags)).distinct()


def aggregate_tag_text(tags: DataFrame) -> DataFrame:
    """Sort and concatenate each movie's `distinct_tags`, returning (movie_id, tags_clean, n_tags)."""
    return tags.groupBy("movie_id").agg(
        *parse_exprs(
            "array_join(sort_array(collect_list(tag)), ' ') AS tags_clean",
            "count(*) AS n_tags",
        )
    )


def label_genome(genome_scores: DataFrame, genome_tags: DataFrame) -> DataFrame:
    """Join relevance scores to their tag text. Scores with no match in `genome_tags` are dropped."""
    return genome_scores.join(genome_tags, "tag_id").select(
        "movie_id", "tag_id", "tag", "relevance"
    )


def aggregate_genome_text(
    labelled_scores: DataFrame, n: int = 10, min_relevance: float = 0.5
) -> DataFrame:
    """Concatenate each movie's top `n` tags, most relevant first, returning (movie_id, genome_tags_clean, n_tags)."""
    relevant = labelled_scores.filter(col("relevance") >= min_relevance)
    top_tags = top_per_group(
        relevant, ["movie_id"], [desc("relevance"), "tag_id"], n
    ).withColumn("tag", normalize_tag("tag"))
    return top_tags.groupBy("movie_id").agg(
        *parse_exprs(
            "array_join(sort_array(collect_list(struct(rank, tag))).tag, ' ') AS genome_tags_clean",
            "int(count(*)) AS n_tags",
        )
    )


def with_genome_text(
    catalogue: DataFrame, genome_scores: DataFrame | None, genome_tags: DataFrame | None
) -> DataFrame:
    """Add `genome_tags_clean`, which is empty if the movie has no relevant genome tags or either table is None."""
    if genome_scores is None or genome_tags is None:
        return catalogue.withColumn("genome_tags_clean", lit(""))
    genome_text = aggregate_genome_text(label_genome(genome_scores, genome_tags)).drop(
        "n_tags"
    )
    return catalogue.join(genome_text, "movie_id", "left").fillna(
        {"genome_tags_clean": ""}
    )


def with_document(catalogue: DataFrame, tag_text: DataFrame | None) -> DataFrame:
    """Add `tags_clean`, `n_tags` and `document` to the output of `with_genome_text`.

    `tag_text` is the output of `aggregate_tag_text`, or None if there are no user tags.
    """
    if tag_text is None:
        tagged = catalogue.selectExpr("*", "'' AS tags_clean", "0L AS n_tags")
    else:
        tagged = catalogue.join(tag_text, "movie_id", "left").fillna(
            {"tags_clean": "", "n_tags": 0}
        )
    return tagged.withColumn("document", trim(concat_ws(" ", *DOCUMENT_COLUMNS)))


def movie_documents(
    movies: DataFrame,
    user_tags: DataFrame | None = None,
    genome_scores: DataFrame | None = None,
    genome_tags: DataFrame | None = None,
) -> DataFrame:
    """Return the cleaned catalogue with all text columns and `document`. The tag and genome tables are optional."""
    catalogue = with_genome_text(clean_catalogue(movies), genome_scores, genome_tags)
    return with_document(
        catalogue,
        None if user_tags is None else aggregate_tag_text(distinct_tags(user_tags)),
    )
