"""Versioned, atomic publishing of job output.

Each run writes its tables to a new folder, `<root>/v<number>-<id>/<table>`, and then adds a manifest. Readers use the
latest folder with a manifest. A rerun therefore replaces the output atomically, an interrupted run leaves the previous
output readable, and nothing is ever overwritten or deleted.
"""

import re
import uuid
from collections.abc import Mapping
from dataclasses import dataclass, field
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from matinee.session import run_concurrently
from matinee.sources.files import HadoopFileSystem
from matinee.sources.join_layout import BucketedLayout
from matinee.sources.scratch import make_scratch_path

MANIFEST = "_MANIFEST.json"
RELEASE_NAME_PATTERN = re.compile(r"v(\d+)-[0-9a-f]+")

# CSV follows RFC 4180 and preserves surrounding whitespace; JSON preserves null fields.
CSV_DIALECT = {"header": "true", "escape": '"', "lineSep": "\n"}
WRITE_OPTIONS = {
    "csv": {
        **CSV_DIALECT,
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
    },
    "json": {"ignoreNullFields": "false"},
}
# An unquoted empty field is always null. Overriding nullValue stops quoted empty strings from being read as null too.
READ_OPTIONS = {"csv": {**CSV_DIALECT, "multiLine": "true", "nullValue": "\0"}}


class NotPublishedError(FileNotFoundError):
    """A job depends on output that has not been published yet."""


@dataclass
class Release:
    """The output tables of one run. `facts` holds the run's settings and other metadata."""

    spark: SparkSession
    folder: str
    tables: dict[str, dict] = field(default_factory=dict)
    facts: dict = field(default_factory=dict)

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}"

    def schema(self, name: str) -> StructType:
        return StructType.fromJson(self.tables[name]["schema"])

    def read(self, name: str) -> DataFrame:
        """Read a table from this release using the schema it was written with."""
        file_format = self.tables[name]["format"]
        options = READ_OPTIONS.get(file_format, {})
        return self.spark.read.load(
            self.path(name), file_format, self.schema(name), **options
        )

    def write(
        self, name: str, df: DataFrame, file_format: str = "parquet", **options: str
    ) -> DataFrame:
        """Write a table and read it back, so that downstream steps do not recompute it."""
        df.write.save(
            self.path(name),
            file_format,
            **WRITE_OPTIONS.get(file_format, {}),
            **options,
        )
        self.tables[name] = {"format": file_format, "schema": df.schema.jsonValue()}
        return self.read(name)

    def write_for_joins(
        self,
        name: str,
        df: DataFrame,
        layout: BucketedLayout | None,
        is_partitioned: bool = False,
    ) -> None:
        """Write a bucketed table for shuffle-free joins via `read_for_joins`, or plain Parquet if `layout` is None.

        Set `is_partitioned` to skip repartitioning when `df` is already partitioned to match the layout's buckets.
        """
        if layout is None:
            self.write(name, df)
        else:
            layout.write(df if is_partitioned else layout.dealt(df), self.path(name))
            self.tables[name] = {
                "format": "parquet",
                "schema": df.schema.jsonValue(),
                "layout": list(layout),
            }

    def layout(self, name: str) -> BucketedLayout | None:
        return (
            BucketedLayout(*self.tables[name]["layout"])
            if "layout" in self.tables[name]
            else None
        )

    def read_for_joins(self, name: str) -> DataFrame:
        """Read a table with its bucketing, if any. Use `read` for skewed joins, as Spark cannot split a hot bucket."""
        layout = self.layout(name)
        return (
            self.read(name)
            if layout is None
            else layout.read(self.spark, self.schema(name), self.path(name))
        )

    def write_all(self, **dfs: DataFrame) -> None:
        """Write independent Parquet tables as concurrent Spark jobs."""
        run_concurrently(
            self.spark, *(partial(self.write, name, df) for name, df in dfs.items())
        )

    def publish(self, **facts) -> "Release":
        """Write the manifest, making this release visible to readers."""
        self.facts.update(facts)
        HadoopFileSystem(self.spark).create_json(
            self.path(MANIFEST), {"facts": self.facts, "tables": self.tables}
        )
        return self


def list_release_folders(spark: SparkSession, root: str) -> list[str]:
    """List all release folders under `root`, published or not, oldest first."""
    return [
        f"{root}/{name}"
        for name in HadoopFileSystem(spark).names_in(root)
        if RELEASE_NAME_PATTERN.fullmatch(name)
    ]


def create_release(
    spark: SparkSession, root: str, version: int | None = None
) -> Release:
    """Create a release under `root`, defaulting to the next version. It is invisible to readers until published."""
    if version is None:
        folders = list_release_folders(spark, root)
        version = (
            int(RELEASE_NAME_PATTERN.fullmatch(folders[-1].rpartition("/")[2])[1]) + 1
            if folders
            else 1
        )
    return Release(spark, f"{root}/v{version:010d}-{uuid.uuid4().hex[:8]}")


def publish(root: str, tables: Mapping[str, DataFrame], **facts) -> Release:
    """Write independent Parquet tables as a new release under `root`, and publish it."""
    release = create_release(next(iter(tables.values())).sparkSession, root)
    release.write_all(**tables)
    return release.publish(**facts)


def create_scratch_release(spark: SparkSession, prefix: str) -> Release:
    """Create a release in the shared scratch folder for intermediate tables private to one job."""
    return Release(spark, make_scratch_path(spark, prefix))


def open_release(spark: SparkSession, folder: str) -> Release | None:
    """Load the release in `folder`, or return None if it has not been published."""
    fs = HadoopFileSystem(spark)
    manifest_path = f"{folder}/{MANIFEST}"
    return (
        Release(spark, folder, **fs.read_json(manifest_path))
        if fs.exists(manifest_path)
        else None
    )


def get_latest_release(spark: SparkSession, root: str) -> Release | None:
    """Return the latest published release under `root`, or None if there is none."""
    releases = (
        open_release(spark, folder)
        for folder in reversed(list_release_folders(spark, root))
    )
    return next(filter(None, releases), None)


def require_release(spark: SparkSession, root: str, description: str) -> Release:
    """Return the latest published release under `root`, or raise `NotPublishedError` mentioning `description`."""
    release = get_latest_release(spark, root)
    if release is None:
        raise NotPublishedError(
            f"No {description} has been published under {root}. Run the job that produces it first."
        )
    return release
