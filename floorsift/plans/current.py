"""Select the latest record for each property."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import bitwise_not, desc, isnotnull, struct

from floorsift.operators.dedup import deduplicate_by_key
from floorsift.operators.routing import DATASET_COLUMN
from floorsift.plans.curation import AREA_COLUMN


def recency_key() -> Column:
    """Return a sort key that is greatest for the latest delivery, then the lowest ``row_id``."""
    return struct("delivered_at", bitwise_not("row_id").alias("earliness"))


def get_latest_delivered(records: DataFrame) -> DataFrame:
    """Return the latest delivered record for each ``uprn``, dropping records where it is null."""
    records_with_uprn = records.filter(isnotnull("uprn"))
    return deduplicate_by_key(
        records_with_uprn, ["uprn"], [desc("delivered_at"), "row_id"]
    )


def get_latest_published(published: DataFrame) -> DataFrame:
    """Return the latest written row for each ``uprn``, breaking ties by largest floor area.

    The remaining columns break any further ties, so the result is deterministic across reruns.
    """
    primary_columns = ["uprn", "written_at", AREA_COLUMN, DATASET_COLUMN]
    tiebreakers = [name for name in published.columns if name not in primary_columns]
    order_by = [desc("written_at"), desc(AREA_COLUMN), DATASET_COLUMN, *tiebreakers]
    return deduplicate_by_key(published.filter(isnotnull("uprn")), ["uprn"], order_by)
