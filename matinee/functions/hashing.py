"""Deterministic hash-based randomness. Values depend only on a row's keys, so task retries give the same result."""

from pyspark.sql import Column
from pyspark.sql.functions import concat_ws, conv, lit, md5, substring

DEFAULT_SEED = 42


def shuffle_key(salt: int | str, *keys: str) -> Column:
    """Return the hex MD5 of 'salt:key:key...'. Sorting by it gives a seeded shuffle reproducible in any SQL engine."""
    return md5(concat_ws(":", lit(str(salt)), *keys))


def uniform_draw(salt: int | str, *keys: str) -> Column:
    """Return a uniform value in [0, 1) derived from the first 32 bits of `shuffle_key`."""
    return conv(substring(shuffle_key(salt, *keys), 1, 8), 16, 10).cast("long") / 2**32
