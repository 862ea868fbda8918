"""Text normalisation and tokenisation for titles, genres and tags."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_join,
    btrim,
    coalesce,
    concat,
    expr,
    lit,
    lower,
    nullif,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    split,
    translate,
    trim,
)

# Every code point with the Unicode White_Space property. Spark's `trim` only removes ASCII spaces.
WHITE_SPACE_CODES = (
    *range(0x09, 0x0E),
    0x20,
    0x85,
    0xA0,
    0x1680,
    *range(0x2000, 0x200B),
    0x2028,
    0x2029,
    0x202F,
    0x205F,
    0x3000,
)
WHITE_SPACE = "".join(map(chr, WHITE_SPACE_CODES))

# The catalogue's placeholder for a movie with no genres.
NO_GENRES = "(no genres listed)"

# Uninformative title words: function words and sequel numbering.
TITLE_STOP_WORDS = tuple(
    "a an and as at by five for four from i ii iii in is it its iv of on one or part that the this three to two v with".split()
)

BRACKETED_YEAR = r"\(([0-9]{4})\)"

# A document token: two or more letters, digits or underscores of any script.
TOKEN = r"[\p{L}\p{N}_]{2,}+"


def strip_white_space(text: Column | str) -> Column:
    """Remove leading and trailing Unicode whitespace."""
    return btrim(text, lit(WHITE_SPACE))


def normalize_tag(tag: Column | str) -> Column:
    """Lowercase and trim a tag for comparison."""
    return strip_white_space(lower(tag))


def split_genres(genres: Column | str) -> Column:
    """Split a pipe-delimited genre list without normalising the values."""
    return split(genres, r"\|")


def genre_words(genres: Column | str) -> Column:
    """Convert genres to lowercase, space-separated words.

    Removes IMAX, which is a format rather than a genre, and hyphens, which would split a genre into two tokens.
    """
    without_imax = replace(translate(genres, "|", " "), lit("IMAX"))
    collapsed = regexp_replace(
        replace(without_imax, lit("-")), f"[{WHITE_SPACE}]+", " "
    )
    return trim(lower(collapsed))


def title_words(
    title: Column | str, stop_words: Sequence[str] = TITLE_STOP_WORDS
) -> Column:
    """Return the title's lowercase a-z words in order, space-separated, excluding bracketed years and stop words."""
    words = regexp_extract_all(
        lower(regexp_replace(title, BRACKETED_YEAR, "")), lit("[a-z]+"), 0
    )
    stop_words_col = split(lit(" ".join(stop_words)), " ")
    return array_join(
        F.filter(words, lambda word: ~array_contains(stop_words_col, word)), " "
    )


def year_token(title: Column | str) -> Column:
    """Return the title's first bracketed year as a token such as 'yr1999', or an empty string if there is none."""
    year = nullif(regexp_extract(title, BRACKETED_YEAR, 1), lit(""))
    return coalesce(concat(lit("yr"), year), lit(""))


def normalize_title(title: Column | str) -> Column:
    """Normalise a title or query to lowercase ASCII words, so matching ignores case, year and punctuation."""
    without_year = regexp_replace(lower(title), BRACKETED_YEAR, "")
    return trim(regexp_replace(without_year, "[^a-z0-9]++", " "))


def tokens(document: Column | str) -> Column:
    """Extract a document's tokens in order."""
    return regexp_extract_all(document, lit(TOKEN), 0)


def words_and_pairs(words: str) -> Column:
    """Return the unigrams of a word array column, followed by its space-joined bigrams."""
    n_bigrams = f"greatest(size({words}) - 1, 0)"
    bigrams = f"zip_with(slice({words}, 1, {n_bigrams}), slice({words}, 2, {n_bigrams}), (a, b) -> concat(a, ' ', b))"
    return expr(f"concat({words}, {bigrams})")
