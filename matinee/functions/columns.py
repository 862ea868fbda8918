"""Helpers for building column expressions."""

import json

from pyspark.sql import Column
from pyspark.sql.functions import asc, desc, expr, from_json, lit

# Scores are compared at this many decimal places, so floating-point summation order cannot affect tie-breaking.
RANKING_DECIMALS = 9


def parse_exprs(*sql_exprs: str) -> list[Column]:
    """Parse SQL expressions into Columns for `agg`, which has no equivalent of `selectExpr`."""
    return [expr(sql_expr) for sql_expr in sql_exprs]


def ranking_key(score: str) -> Column:
    """Scale and round a computed score to the precision used for ranking."""
    return expr(f"rint(({score}) * 1e{RANKING_DECIMALS})")


def ranking_order(score: str, tiebreak: str = "movie_id") -> list[Column]:
    """Return the sort order used by all ranked lists: rounded score descending, then `tiebreak` ascending."""
    return [desc(ranking_key(score)), asc(tiebreak)]


def nested_literal(value: list | dict, data_type: str) -> Column:
    """Build an array, map or struct literal of the given SQL type."""
    return from_json(lit(json.dumps(value)), data_type)
