"""Content-based model: a TF-IDF vector for every movie in the cleaned catalogue."""

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from matinee.operators.documents import movie_documents
from matinee.operators.joins import skew_join
from matinee.operators.neighbours import (
    SEED_KEY,
    approximate_neighbours,
    exact_neighbours,
)
from matinee.operators.search import InvertedIndex, Titles, by_phrase
from matinee.operators.tasks import repartition_small_input, task_count
from matinee.operators.tfidf import (
    VOCABULARY_SIZE,
    fit_vocabulary,
    term_weights,
    tfidf_vectors,
    tokenise,
)
from matinee.sources.join_layout import BucketedLayout
from matinee.sources.releases import Release, require_release
from matinee.sources.scratch import materialise

SIMILARITY_DECIMALS = 4
SAVED_NEIGHBOURS = 200
LISTS_PER_BUCKET = (500, 5_000)
TITLE_INDEX = "title_index"


@dataclass(frozen=True)
class ContentModel:
    """TF-IDF model whose `movies` table has columns (movie_id, title, genres, term_ids, term_counts, weights).

    Neighbours are returned as (seed_movie_id, movie_ids, scores) lists, with similarities rounded after ranking. Each
    movie's top `n_saved` neighbours are precomputed during training and stored in `saved_lists`, so serving is only a
    lookup. The lists are bucketed by seed movie, so joins do not shuffle them.
    """

    movies: DataFrame
    vocabulary: DataFrame
    saved_lists: DataFrame | None = None
    n_saved: int = 0
    title_index: InvertedIndex | None = None

    @classmethod
    def fit_into(
        cls,
        release: Release,
        documents: DataFrame,
        vocabulary_size: int = VOCABULARY_SIZE,
        n_neighbours: int = SAVED_NEIGHBOURS,
    ) -> "ContentModel":
        """Fit the model on materialised `movie_documents`, writing each table to the release as it is computed."""
        tokenised = tokenise(
            repartition_small_input(
                documents.select("movie_id", "title", "genres", "document"), "movie_id"
            )
        )
        vocabulary = release.write(
            "vocabulary", fit_vocabulary(tokenised, vocabulary_size)
        )
        movies = release.write("movies", tfidf_vectors(tokenised, vocabulary))
        if n_neighbours:
            layout = BucketedLayout(
                SEED_KEY, task_count(release.spark, movies.count(), *LISTS_PER_BUCKET)
            )
            release.write_for_joins(
                "neighbours",
                _round_scores(exact_neighbours(movies, movies, n_neighbours)),
                layout,
            )
        release.facts["n_neighbours"] = n_neighbours
        return cls._read(release)

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "ContentModel":
        release = require_release(spark, folder, "content model")
        return replace(
            cls._read(release), title_index=InvertedIndex.load(release, TITLE_INDEX)
        )

    @classmethod
    def _read(cls, release: Release) -> "ContentModel":
        n_saved = release.facts.get("n_neighbours", 0)
        saved_lists = release.read_for_joins("neighbours") if n_saved else None
        return cls(
            release.read("movies"), release.read("vocabulary"), saved_lists, n_saved
        )

    def titles(self) -> Titles:
        """Return the movie titles for phrase search, using the saved index if available."""
        return self.title_index or by_phrase(self.movies)

    def weights(self) -> DataFrame:
        """Return the TF-IDF weights as (movie_id, term, term_count, weight)."""
        return term_weights(self.movies, self.vocabulary)

    def neighbours(self, n: int, seeds: DataFrame | None = None) -> DataFrame:
        """Return the `n` nearest neighbours of each known `seed_movie_id` in `seeds` (default: all movies)."""

        def filter_to_seeds(df: DataFrame, join_key: str) -> DataFrame:
            seed_ids = (
                None
                if seeds is None
                else seeds.selectExpr(f"{SEED_KEY} AS {join_key}").distinct()
            )
            return (
                df
                if seed_ids is None
                else skew_join(df, seed_ids, join_key, "left_semi")
            )

        if n > self.n_saved:
            return materialise(
                _round_scores(
                    exact_neighbours(
                        filter_to_seeds(self.movies, "movie_id"), self.movies, n
                    )
                )
            )
        truncated_columns = {
            name: F.slice(name, 1, n) for name in ("movie_ids", "scores")
        }
        return filter_to_seeds(self.saved_lists, SEED_KEY).withColumns(
            truncated_columns
        )

    def approximate_neighbours(self, n: int) -> DataFrame:
        """Return `n` approximate nearest neighbours per movie, comparing each with a small subset of the catalogue."""
        return _round_scores(approximate_neighbours(self.movies, n))

    def neighbours_of_new(self, new_movies: DataFrame, n: int) -> DataFrame:
        """Return the `n` nearest known movies for (movie_id, title, genres) rows not seen in training."""
        vectors = materialise(
            tfidf_vectors(
                materialise(tokenise(movie_documents(new_movies))), self.vocabulary
            )
        )
        return _round_scores(exact_neighbours(vectors, self.movies, n))


def _round_scores(lists: DataFrame) -> DataFrame:
    scale = f"1e{SIMILARITY_DECIMALS}"
    return lists.withColumn(
        "scores", expr(f"transform(scores, score -> rint(score * {scale}) / {scale})")
    )
