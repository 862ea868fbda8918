"""TF-IDF vectors of unigrams and bigrams, with sublinear term frequency, smoothed IDF and L2 normalisation."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc, expr

from matinee.functions.columns import parse_exprs
from matinee.functions.text import tokens, words_and_pairs
from matinee.operators.joins import with_totals
from matinee.operators.ranking import top_overall

VOCABULARY_SIZE = 8000


def tokenise(documents: DataFrame) -> DataFrame:
    """Replace each lower-case `document` with `terms`, an array of its unigrams and bigrams including duplicates."""
    with_words = documents.withColumn("words", tokens("document"))
    return with_words.withColumn("terms", words_and_pairs("words")).drop(
        "document", "words"
    )


def fit_vocabulary(
    tokenised: DataFrame, vocab_size: int = VOCABULARY_SIZE
) -> DataFrame:
    """Return (term_id, term, term_count, doc_count, idf) for the top `vocab_size` terms. Id 0 is the most frequent."""
    # Append each document's distinct terms to its full list, so one aggregation gives term and document frequency.
    exploded = tokenised.selectExpr("size(terms) AS n_terms", "terms").selectExpr(
        "n_terms", "posexplode(concat(terms, array_distinct(terms))) AS (place, term)"
    )
    term_stats = exploded.groupBy("term").agg(
        *parse_exprs(
            "count_if(place < n_terms) AS term_count",
            "count_if(place >= n_terms) AS doc_count",
        )
    )
    top_terms = top_overall(term_stats, [desc("term_count"), "term"], vocab_size)
    return with_totals(
        top_terms, tokenised.selectExpr("count(*) AS n_documents")
    ).selectExpr(
        "rank - 1 AS term_id",
        "term",
        "term_count",
        "doc_count",
        "ln((1 + n_documents) / (1 + doc_count)) + 1 AS idf",
    )


def tfidf_vectors(tokenised: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Replace each movie's `terms` with (term_ids, term_counts, weights), parallel arrays sorted by term id.

    Array length is bounded by the vocabulary size. Movies with no in-vocabulary terms get empty arrays.
    """
    sparse_vectors = (
        # A plain `explode` would add a check for empty arrays, which tokenises every document again.
        tokenised.selectExpr("movie_id", "explode_outer(terms) AS term")
        .join(vocabulary.select("term", "term_id", "idf"), "term")
        .groupBy("movie_id", "term_id")
        .agg(
            *parse_exprs(
                "count(*) AS term_count", "(1 + ln(count(*))) * max(idf) AS raw"
            )
        )
        .groupBy("movie_id")
        .agg(
            expr("sort_array(collect_list(struct(term_id, term_count, raw))) AS cells")
        )
        # Sum in term order so that identical documents get bitwise-identical weights.
        .selectExpr(
            "*",
            "sqrt(aggregate(cells.raw, 0D, (total, raw) -> total + raw * raw)) AS length",
        )
    )
    return tokenised.join(sparse_vectors, "movie_id", "left").selectExpr(
        "* EXCEPT (terms, cells, length)",
        "coalesce(cells.term_id, array()) AS term_ids",
        "coalesce(cells.term_count, array()) AS term_counts",
        "coalesce(transform(cells.raw, raw -> raw / length), array()) AS weights",
    )


def term_weights(vectors: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Explode the vectors into (movie_id, term, term_count, weight) rows."""
    exploded = vectors.selectExpr(
        "movie_id",
        "inline(arrays_zip(term_ids, term_counts, weights)) AS (term_id, term_count, weight)",
    )
    return exploded.join(vocabulary.drop("term_count"), "term_id").select(
        "movie_id", "term", "term_count", "weight"
    )
