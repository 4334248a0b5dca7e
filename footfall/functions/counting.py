"""Column expressions for working with counts."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def null_if_zero(count: Column) -> Column:
    """Replace a zero count with null, the convention for published counts."""
    return F.when(count > 0, count)


def ceil_div(dividend: Column, divisor: Column | int) -> Column:
    """Compute exact ceiling division of non-negative integers."""
    return F.call_function("div", dividend + divisor - 1, F.lit(divisor))


def sum_if(condition: Column, value_col: str) -> Column:
    """Sum `value_col` over the rows matching `condition`, returning 0 if none match."""
    return F.sum(F.when(condition, F.col(value_col)).otherwise(0))


def vote_sort_key(votes: Column, label: Column | str) -> Column:
    """Build a sort key that orders by votes descending, then label ascending."""
    label = F.col(label) if isinstance(label, str) else label
    return F.struct((-votes).alias("deficit"), label.alias("label"))


def weighted_mode(label: Column | str, weight_col: str) -> Column:
    """Aggregate to the label of the highest-weight row, breaking ties by lowest label."""
    return F.min(vote_sort_key(F.col(weight_col), label))["label"]
