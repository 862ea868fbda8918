"""Constants and column expressions for the star rating scale."""

from pyspark.sql import Column
from pyspark.sql.functions import expr, greatest, least, lit

MIN_RATING = 0.5
MAX_RATING = 5.0
LIKED_RATING = 4.0


def is_valid_rating(rating: str = "rating") -> Column:
    """Check whether the rating is within the valid range, inclusive. False for null and NaN."""
    return expr(f"coalesce({rating} BETWEEN {MIN_RATING} AND {MAX_RATING}, false)")


def is_liked(rating: str = "rating", threshold: float = LIKED_RATING) -> Column:
    """Check whether the rating is at least `threshold`. False for null (an unrated movie)."""
    return expr(f"{rating} IS NOT NULL AND {rating} >= {threshold}")


def clip_to_scale(prediction: Column) -> Column:
    """Clip a non-null prediction to the valid rating range."""
    return least(greatest(prediction, lit(MIN_RATING)), lit(MAX_RATING))
