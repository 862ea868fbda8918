"""Tracks the current rating of each user-movie pair in keyed state and emits the deltas caused by new events.

Python is called once per state key, so pairs are hashed into groups of about a thousand per key. An event then reads
and writes roughly 40 KB, and neither popular movies nor high-volume users skew the group sizes.
"""

import math
from collections.abc import Iterable, Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrays_zip, inline, lit, pmod, xxhash64
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from matinee.operators.interactions import USER_MOVIE_KEYS
from matinee.operators.merges import valid_events
from matinee.streaming.sinks import first_batch_of, fixed_at_first_start

PAIRS_PER_GROUP = 1024
RATING_VERSION_FIELDS = {
    "user_id": "bigint",
    "movie_id": "bigint",
    "rating": "double",
    "ts": "bigint",
    "event_id": "bigint",
}
STATE_SCHEMA = ", ".join(
    f"{name} array<{data_type}>" for name, data_type in RATING_VERSION_FIELDS.items()
)
VOTE_DELTAS_SCHEMA = "movie_id bigint, vote_count bigint, rating_sum double"
# Sentinel event ID for snapshot ratings, so that any event with the same timestamp takes precedence.
SNAPSHOT_EVENT_ID = -(2**63)


def stream_vote_deltas(ratings: DataFrame, feed: DataFrame, folder: str) -> DataFrame:
    """Return a stream of (movie_id, vote_count, rating_sum) deltas that sum to the current rating totals.

    The first batch includes all of `ratings`. A pair's current rating is the one with the latest `ts`, with ties
    broken by the highest `event_id`, so redelivered and stale events have no effect.
    """
    n_groups = fixed_at_first_start(
        feed.sparkSession,
        f"{folder}/n_groups.json",
        lambda: math.ceil((ratings.count() + 1) / PAIRS_PER_GROUP),
    )
    snapshot = first_batch_of(ratings, f"{folder}/export").withColumn(
        "event_id", lit(SNAPSHOT_EVENT_ID)
    )
    versions = snapshot.select(*RATING_VERSION_FIELDS).union(
        valid_events(feed).select(*RATING_VERSION_FIELDS)
    )
    groups = versions.withColumn(
        "group", pmod(xxhash64(*USER_MOVIE_KEYS), lit(n_groups))
    ).groupBy("group")
    return groups.applyInPandasWithState(
        _update_rating_state,
        VOTE_DELTAS_SCHEMA,
        STATE_SCHEMA,
        "append",
        GroupStateTimeout.NoTimeout,
    )


def read_current_ratings(spark: SparkSession, folder: str) -> DataFrame:
    """Read (user_id, movie_id, rating, ts) from the state store in `folder`, as of the last committed batch."""
    state = (
        spark.read.format("statestore")
        .load(f"{folder}/checkpoint")
        .select("value.groupState.*")
    )
    return state.select(inline(arrays_zip(*USER_MOVIE_KEYS, "rating", "ts")))


def _update_rating_state(
    _: tuple, arrivals: Iterable[pd.DataFrame], state: GroupState
) -> Iterator[pd.DataFrame]:
    previous = current = (
        pd.DataFrame(dict(zip(RATING_VERSION_FIELDS, state.get)))
        if state.exists
        else None
    )
    for versions in arrivals:
        # Incoming rows get index -1. Stored rows keep their index and take precedence over redelivered duplicates.
        candidates = pd.concat(
            [
                versions[list(RATING_VERSION_FIELDS)].set_axis([-1] * len(versions)),
                current,
            ]
        )
        current = candidates.sort_values(["ts", "event_id"]).drop_duplicates(
            list(USER_MOVIE_KEYS), keep="last"
        )
    state.update(tuple(current[name].tolist() for name in RATING_VERSION_FIELDS))
    yield _to_vote_deltas(current[current.index < 0], 1)
    if previous is not None:
        yield _to_vote_deltas(previous[~previous.index.isin(current.index)], -1)


def _to_vote_deltas(versions: pd.DataFrame, sign: int) -> pd.DataFrame:
    ratings = versions["rating"].to_numpy()
    return pd.DataFrame(
        {
            "movie_id": versions["movie_id"].to_numpy(),
            "vote_count": sign,
            "rating_sum": sign * ratings,
        }
    )
