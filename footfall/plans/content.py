"""Content queries for category rankings, affinity and navigation graph analysis."""

from pyspark.sql import DataFrame, SparkSession

from footfall.operators import affinity, itemsets, lookalikes, navigation, reports
from footfall.sources.tables import read_table


def top_categories_per_app(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten categories by distinct users per app and day."""
    return reports.get_top_categories(read_table(spark, data_dir, "event_lake"))


def category_affinity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each category's top five related categories, ranked by shared users."""
    return affinity.find_related_categories(read_table(spark, data_dir, "event_lake"))


def frequent_category_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find frequent itemsets of two to five categories visited by a user on the same day."""
    return itemsets.find_frequent_itemsets(read_table(spark, data_dir, "event_lake"))


def similar_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find up to five similar users for each user, based on the categories they visit."""
    return lookalikes.lookalikes(read_table(spark, data_dir, "event_lake"))


def category_pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each category's PageRank in the navigation graph."""
    return navigation.compute_pagerank(read_table(spark, data_dir, "event_lake"))


def category_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster categories into connected components linked by frequent transitions."""
    return navigation.cluster_categories(read_table(spark, data_dir, "event_lake"))


def category_click_depth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute click depth from the most visited category to identify hard-to-reach content."""
    return navigation.compute_click_depth(read_table(spark, data_dir, "event_lake"))
