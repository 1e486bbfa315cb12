"""Route rows to named datasets."""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, equal_null, lit, when

DATASET_COLUMN = "dataset"


@dataclass(frozen=True)
class RoutedDatasets:
    """Named datasets with a common schema; ``datasets["flats"]`` returns that DataFrame.

    They share the plan in ``combined``, whose ``dataset`` column identifies each row's dataset, so
    all of them can be computed in one pass. A dataset may be empty. ``is_stored`` indicates that
    the plan only scans a materialized table, so recomputing it costs no more than caching it.
    """

    names: tuple[str, ...]
    combined: DataFrame
    is_stored: bool = False

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self.names:
            raise KeyError(name)
        return self.combined.filter(col(DATASET_COLUMN) == name).drop(DATASET_COLUMN)


def route_name(category: Column | str, routes: Mapping[str, str]) -> Column:
    """Return the name of the route whose label exactly matches ``category``, or null."""
    return coalesce(
        *(
            when(equal_null(category, lit(label)), name)
            for name, label in routes.items()
        )
    )


def split_by_category(
    df: DataFrame, column: str, routes: Mapping[str, str]
) -> RoutedDatasets:
    """Split rows into one dataset per route by matching its label. Unmatched rows are dropped."""
    matched_df = df.filter(col(column).isin(*routes.values()))
    return RoutedDatasets(
        tuple(routes), matched_df.withColumn(DATASET_COLUMN, route_name(column, routes))
    )
