"""Streaming jobs for the rating feed, which has at-least-once delivery and no ordering guarantee."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr
from pyspark.sql.streaming import StreamingQuery

from matinee.functions.columns import parse_exprs
from matinee.functions.time import month_label, month_start, utc_date
from matinee.operators.interactions import USER_MOVIE_KEYS
from matinee.operators.merges import EVENT_OK, check_events, valid_events
from matinee.operators.popularity import weighted_scores
from matinee.operators.routing import route
from matinee.sources.buckets import Buckets
from matinee.sources.tables import SCHEMAS, Tables
from matinee.streaming.current_ratings import VOTE_DELTAS_SCHEMA, stream_vote_deltas
from matinee.streaming.sinks import (
    Upserts,
    batch_folder,
    first_batch_of,
    fixed_at_first_start,
    for_each_batch,
    read_latest,
    start,
    write_batch,
)

FEED_LOG_SCHEMA = (
    f"{SCHEMAS['rating_feed']}, status string, rated_on date, destination string"
)
ROUTE_CHANGES_SCHEMA = "user_id bigint, n_before bigint, n_after bigint, route_before string, route_after string"


def ingest_ratings(
    tables: Tables, folder: str, interval: str | None = None
) -> StreamingQuery:
    """Deduplicate events, then write valid ones to `events` and invalid ones to `quarantine` with their status."""
    events = check_events(tables.stream("rating_feed").dropDuplicates(["event_id"]))
    destination = expr(f"IF(status = '{EVENT_OK}', 'events', 'quarantine')")
    routed = events.withColumns(
        {"rated_on": utc_date("ts"), "destination": destination}
    )
    writer = (
        routed.writeStream.format("parquet")
        .partitionBy("destination")
        .option("path", f"{folder}/feed_log")
    )
    return start(writer, folder, interval)


def read_feed_log(spark: SparkSession, folder: str) -> DataFrame:
    """Read the output of `ingest_ratings`. Filter on `destination` to prune to the events or quarantine partition."""
    return spark.read.schema(FEED_LOG_SCHEMA).parquet(f"{folder}/feed_log")


def track_monthly_activity(
    tables: Tables, folder: str, interval: str | None = None
) -> StreamingQuery:
    """Maintain the `months` table, aggregated by event-time month. Events received in a later month count as late."""
    monthly_activity = (
        valid_events(tables.stream("rating_feed"))
        .dropDuplicates(["event_id"])
        .withColumns(
            {
                "month": month_start(utc_date("ts")),
                "received": month_start(col("received_at").cast("date")),
            }
        )
        .groupBy("month")
        .agg(
            *parse_exprs(
                "count(*) AS n_events",
                "avg(rating) AS mean_rating",
                "count_if(received > month) AS n_late",
            )
        )
        .select(
            month_label("month").alias("year_month"),
            "n_events",
            "mean_rating",
            "n_late",
        )
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        write_batch(
            tables.spark,
            f"{folder}/months",
            batch_id,
            batch_df.coalesce(1).write.parquet,
        )

    return start(
        for_each_batch(monthly_activity, process_batch, "complete"), folder, interval
    )


def read_months(spark: SparkSession, folder: str) -> DataFrame:
    return read_latest(spark, f"{folder}/months")


def track_popularity(
    tables: Tables, folder: str, interval: str | None = None
) -> StreamingQuery:
    """Maintain the popularity `scores` table as ratings are inserted and updated.

    Current ratings are kept in state, and each batch applies its deltas to the per-movie `totals`. Every score
    depends on the global mean, so all scores are recomputed from those totals.
    """
    spark = tables.spark
    deltas = stream_vote_deltas(tables["ratings"], tables.stream("rating_feed"), folder)

    def read_totals(batch_id: int) -> DataFrame:
        return spark.read.schema(VOTE_DELTAS_SCHEMA).parquet(
            batch_folder(f"{folder}/totals", batch_id)
        )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        votes = batch_df.union(read_totals(batch_id - 1)) if batch_id else batch_df
        totals = votes.groupBy("movie_id").agg(
            *parse_exprs(
                "sum(vote_count) AS vote_count", "sum(rating_sum) AS rating_sum"
            )
        )
        write_batch(spark, f"{folder}/totals", batch_id, totals.write.parquet)
        scores = weighted_scores(read_totals(batch_id), tables["movies"]).drop(
            "title", "genres"
        )
        write_batch(spark, f"{folder}/scores", batch_id, scores.write.parquet)

    return start(for_each_batch(deltas, process_batch, "append"), folder, interval)


def read_scores(spark: SparkSession, folder: str) -> DataFrame:
    return read_latest(spark, f"{folder}/scores")


def track_route_changes(
    tables: Tables, folder: str, interval: str | None = None
) -> StreamingQuery:
    """Maintain the `route_changes` table of users whose route has changed since the `ratings` snapshot.

    State holds the rated pairs and each user's before and after counts, so a batch only includes users with a new pair.
    """
    spark = tables.spark
    pairs = tables["ratings"].select(*USER_MOVIE_KEYS)
    snapshot = first_batch_of(pairs, f"{folder}/export")
    all_pairs = snapshot.union(
        valid_events(tables.stream("rating_feed")).select(*USER_MOVIE_KEYS)
    ).dropDuplicates()
    changes = (
        snapshot.selectExpr("user_id", "true AS is_before")
        .union(all_pairs.selectExpr("user_id", "false"))
        .groupBy("user_id")
        .agg(
            *parse_exprs(
                "count_if(is_before) AS n_before", "count_if(NOT is_before) AS n_after"
            )
        )
        .withColumns(
            {"route_before": route("n_before"), "route_after": route("n_after")}
        )
        .filter("route_before != route_after")
    )
    users = pairs.select("user_id").distinct()
    n_buckets = fixed_at_first_start(
        spark, f"{folder}/n_buckets.json", lambda: Buckets.sized_for(users).n
    )
    sink = Upserts(spark, f"{folder}/route_changes", ROUTE_CHANGES_SCHEMA)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        sink.upsert(batch_df, Buckets(["user_id"], n_buckets), batch_id)

    return start(for_each_batch(changes, process_batch, "update"), folder, interval)


def read_route_changes(spark: SparkSession, folder: str) -> DataFrame:
    return Upserts(spark, f"{folder}/route_changes", ROUTE_CHANGES_SCHEMA).read()
