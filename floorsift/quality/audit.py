"""Sample curated homes for manual review."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit, xxhash64

from floorsift.operators.dedup import top_n_per_key
from floorsift.operators.joins import join_nulls_equal
from floorsift.operators.routing import DATASET_COLUMN
from floorsift.plans.curation import DEFAULT_RULES
from floorsift.sources.tables import read_table
from floorsift.workspace import materialize


def draw_audit_sample(
    spark: SparkSession, data_dir: str, sample_size: int = 20, seed: int = 0
) -> DataFrame:
    """Draw a uniform sample of ``sample_size`` homes from each dataset and district.

    Homes are ranked by a seeded hash of ``row_id``, so the sample is reproducible regardless of
    how the data is partitioned.
    """
    stratum_keys = [DATASET_COLUMN, "administrative_area"]
    homes = DEFAULT_RULES.homes(read_table(spark, data_dir, "property_rows"))
    homes = materialize(homes.select(*stratum_keys, "row_id"))
    stratum_sizes = homes.groupBy(*stratum_keys).agg(count("*").alias("stratum_rows"))
    sample = top_n_per_key(
        homes,
        stratum_keys,
        [xxhash64(lit(seed), "row_id"), "row_id"],
        sample_size,
        "pick_no",
    )
    return join_nulls_equal(sample, stratum_sizes, stratum_keys).select(
        *stratum_keys, "pick_no", "row_id", "stratum_rows"
    )
