"""Named queries over a data directory.

Every public function in these modules takes `(spark, data_dir)`, runs one job or report on the
input tables in that directory, and returns a DataFrame. Any writes go to a scratch directory.
Each module's `*_sql.py` defines the equivalent DuckDB SQL under the uppercase query name.
"""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from footfall.plans import (
    audience,
    collection,
    content,
    enrichment,
    ingestion,
    journeys,
    learning,
    maintenance,
    monitoring,
    streams,
)

Query = Callable[[SparkSession, str], DataFrame]

MODULES = (
    collection,
    ingestion,
    enrichment,
    maintenance,
    monitoring,
    audience,
    journeys,
    content,
    streams,
    learning,
)


def discover_queries() -> dict[str, Query]:
    return {
        name: function
        for module in MODULES
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
