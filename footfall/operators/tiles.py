"""A salted many-to-many join for keys that are skewed on both sides.

Adaptive query execution misses this skew: it measures input bytes, and only the output is large.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.session import shuffle_partitions
from footfall.workspace import store

TILE_SIZE = 1_024


def tiled_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], tile_size: int = TILE_SIZE
) -> DataFrame:
    """Inner join on `keys`, splitting each key's row pairs into tiles distributed across tasks.

    A tile has about `tile_size` rows per side. Both inputs are read twice, so materialise them.
    """
    combined_keys = left.select(*keys, F.lit(True).alias("is_left")).union(
        right.select(*keys, F.lit(False))
    )
    tile_axes = {"tile_rows": F.col("is_left"), "tile_columns": ~F.col("is_left")}
    tile_counts = (
        F.ceil(F.count_if(side_filter) / tile_size).alias(name)
        for name, side_filter in tile_axes.items()
    )
    grid_sizes = store(
        combined_keys.groupBy(*keys)
        .agg(*tile_counts)
        .filter("tile_rows > 0 AND tile_columns > 0")
    )
    salted_keys = [*keys, *tile_axes]

    def salt_and_replicate(df: DataFrame, salt_col: str, replica_col: str) -> DataFrame:
        row_hash = F.xxhash64(*df.columns)
        salted = df.join(grid_sizes, list(keys)).withColumn(
            salt_col, F.pmod(row_hash, salt_col)
        )
        replicated = salted.withColumn(
            replica_col, F.explode(F.sequence(F.lit(0), F.col(replica_col) - 1))
        )
        return replicated.repartition(shuffle_partitions(df.sparkSession), *salted_keys)

    return (
        salt_and_replicate(left, *tile_axes)
        .join(salt_and_replicate(right, *reversed(tile_axes)), salted_keys)
        .drop(*tile_axes)
    )
