"""The input tables and their declared schemas."""

import uuid

from pyspark.sql import DataFrame, SparkSession

from matinee.sources.files import HadoopFileSystem

# Limits the micro-batch size so that a backlog is processed incrementally.
BATCH_BYTES_PER_CORE = 64 << 20

# `ts` is UTC epoch seconds; timestamp_ntz columns hold UTC.
SCHEMAS = {
    "ratings": "user_id bigint, movie_id bigint, rating double, ts bigint",
    "movies": "movie_id bigint, title string, genres string",
    "user_tags": "user_id bigint, movie_id bigint, tag string, ts bigint",
    "movie_links": "movie_id bigint, imdb_id string, tmdb_id bigint",
    "genome_scores": "movie_id bigint, tag_id bigint, relevance double",
    "genome_tags": "tag_id bigint, tag string",
    "csv_lines": "line_id bigint, file_name string, line_text string",
    "rating_feed": """event_id bigint, user_id bigint, movie_id bigint, rating double, ts bigint,
        received_at timestamp_ntz""",
    "audience": "user_id bigint",
    "api_requests": """request_id bigint, requested_at timestamp_ntz, endpoint string, user_id bigint,
        query_text string, n int""",
    "served_cards": """list_id bigint, slot int, served_at timestamp_ntz, user_id bigint, movie_id bigint,
        model_used string, experiment string, arm string, predicted_rating double, hybrid_score double,
        content_score double, cf_score double, weighted_score double, reply_text string""",
    "model_replies": "call_id bigint, user_id bigint, movie_id bigint, reply_text string",
}


class Tables:
    """Reads input tables stored in a folder as `<name>.parquet`, each a single file or a folder of files.

    Use `tables["ratings"]` to read a table. A DataFrame passed by keyword overrides the stored table of that name,
    which lets a job read from a catalog table or, with a streaming DataFrame, from a message queue.
    """

    def __init__(self, spark: SparkSession, folder: str, **overrides: DataFrame):
        self.spark = spark
        self.folder = str(folder).rstrip("/")
        self._stand_ins = overrides

    def __getitem__(self, name: str) -> DataFrame:
        if name in self._stand_ins:
            return self._stand_ins[name]
        return self.spark.read.schema(SCHEMAS[name]).parquet(self._path(name))

    def __contains__(self, name: str) -> bool:
        return name in self._stand_ins or HadoopFileSystem(self.spark).exists(
            self._path(name)
        )

    def get(self, name: str) -> DataFrame | None:
        """Return an optional table, or None if it does not exist."""
        return self[name] if name in self else None

    def replacing(self, **overrides: DataFrame) -> "Tables":
        """Return a copy with the given tables overridden."""
        return Tables(self.spark, self.folder, **{**self._stand_ins, **overrides})

    def stream(self, name: str) -> DataFrame:
        """Read a table as a stream, starting with existing files and picking up new ones as they arrive."""
        if name in self._stand_ins:
            return self._stand_ins[name]
        reader = self.spark.readStream.schema(SCHEMAS[name])
        reader = reader.option(
            "maxBytesPerTrigger",
            BATCH_BYTES_PER_CORE * self.spark.sparkContext.defaultParallelism,
        )
        # The file source rejects a path to a single file, but accepts a glob that matches one.
        return reader.parquet(f"{self.folder}/{{{name}.parquet}}")

    def fingerprint(self, *names: str) -> dict[str, str]:
        """Return fingerprints of the named tables for change detection. Overridden tables always count as changed."""
        fs = HadoopFileSystem(self.spark)
        return {
            self._path(name): (
                uuid.uuid4().hex
                if name in self._stand_ins
                else fs.fingerprint(self._path(name))
            )
            for name in names
            if name in self
        }

    def _path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"
