"""Common DataFrame transformations."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def drop_null_rows(df: DataFrame, *columns: str) -> DataFrame:
    """Drop rows with a null in any of `columns`, using a predicate that supports pushdown."""
    return df.filter(" AND ".join(f"`{column}` IS NOT NULL" for column in columns))


def equals_any(column: str, values: Sequence[int]) -> Column:
    """Match any of `values` using equality predicates combined with OR.

    With `isin`, Parquet's page index would prune using only the minimum and maximum values.
    """

    def build_or_tree(subset: Sequence[int]) -> str:
        if mid := len(subset) // 2:
            return f"({build_or_tree(subset[:mid])} OR {build_or_tree(subset[mid:])})"
        return f"`{column}` = {subset[0]:d}"

    return F.expr(build_or_tree(values) if values else "false")


def with_column_no_pushdown(df: DataFrame, name: str, value: Column) -> DataFrame:
    """Add a column like `withColumn`, but prevent downstream filters from recomputing it.

    Spark pushes a filter below a projection by inlining the expression, regardless of its cost.
    Wrapping it in a generator blocks pushdown of any filter that depends on the result.
    """
    return df.withColumn(name, F.explode(F.array(value)))


def top_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    k: int,
    rank_col: str = "rank",
) -> DataFrame:
    """Return the top `k` rows per group, with a 1-based row number in `rank_col`.

    Spark applies the limit before the shuffle too, so each task sends at most `k` rows per group.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn(rank_col, row_number).filter(F.col(rank_col) <= k)


def shuffle_join(
    left: DataFrame, right: DataFrame, on: str | list[str], how: str = "inner"
) -> DataFrame:
    """Sort-merge join two tables that scale with the input, avoiding a broadcast via the driver.

    Spark chooses broadcast joins based on file size. Arrays, numeric sequences and rows that have
    yet to be exploded can take 100 times as much space in memory.
    """
    return left.join(right.hint("merge"), on, how)


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on `keys` using null-safe equality, keeping the left side's key columns."""
    key_aliases = {key: f"other_{key}" for key in keys}
    conditions = [
        F.col(key).eqNullSafe(F.col(alias)) for key, alias in key_aliases.items()
    ]
    return left.join(right.withColumnsRenamed(key_aliases), conditions, how).drop(
        *key_aliases.values()
    )
