"""Tests for matrix occupancy aggregation with one tile per entry."""

from pyspark.sql.functions import spark_partition_id

from matinee.operators import interactions
from tests.traffic.support import collect_shuffle_metrics


def test_tile_count_per_partition_is_bounded(spark, monkeypatch):
    monkeypatch.setattr(interactions, "NARROW_ROWS_PER_TASK", (50, 50))
    diagonal = spark.range(1000).selectExpr("id AS user_index", "id AS movie_index")
    tiles = interactions.occupancy_tiles(
        interactions.InteractionMatrix(diagonal, diagonal, diagonal), 1
    )
    assert [shuffle.columns for shuffle in collect_shuffle_metrics(tiles)] == [
        {"tile_row", "tile_col"}
    ]
    partition_sizes = [
        n
        for _, n in tiles.filter("density = 1")
        .groupBy(spark_partition_id())
        .count()
        .collect()
    ]
    assert sum(partition_sizes) == 1000 and max(partition_sizes) < 100
