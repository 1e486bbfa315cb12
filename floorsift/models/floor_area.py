"""Impute the floor area of records that the job drops because it is missing."""

from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    concat,
    count,
    exp,
    greatest,
    isnotnull,
    isnull,
    least,
    lit,
    ln,
    when,
)

from floorsift.functions.casts import read_float, read_int
from floorsift.functions.text import normalize_label
from floorsift.models import features
from floorsift.plans.curation import AREA_COLUMN, AREA_KNOWN_COLUMN
from floorsift.sources.tables import read_table
from floorsift.workspace import materialize

# The plausible floor area range, and the default estimate when there is no training data.
LEAST_AREA, GREATEST_AREA = 10.0, 400.0
FALLBACK_AREA = 80.0
RIDGE_PENALTY = 0.003


def estimate_floor_area(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the area of records without a usable one, and of a 20% holdout of measured records.

    Uses ridge regression on the log of the area, which limits the influence of unit errors.
    """
    property_type = normalize_label("property_type")
    rooms = features.rooms()
    features_col = features.traits(
        {
            "type": property_type,
            "rooms": rooms,
            "rooms_of_type": concat(property_type, rooms),
            "era": features.era(),
            "district": features.district(),
            "address": features.address_prefix_type(),
        }
    )
    area = col("area")
    is_measured = area.between(LEAST_AREA, GREATEST_AREA) & (
        read_int(AREA_KNOWN_COLUMN) == 1
    )
    records_df = read_table(spark, data_dir, "property_rows").withColumn(
        "area", read_float(AREA_COLUMN)
    )
    # Aggregate as decimals so that the result does not depend on row order.
    training_df = materialize(
        records_df.filter(is_measured & ~features.is_held_out())
        .groupBy(features_col.alias("traits"))
        .agg(
            count("*").alias("weight"),
            avg(ln(area).cast("decimal(12, 9)")).cast("double").alias("label"),
        )
    )
    row_role = when(isnull(area), "missing").when(
        is_measured & features.is_held_out(), "holdout"
    )
    estimator = LinearRegression(weightCol="weight", regParam=RIDGE_PENALTY)
    log_area = features.fit_linear_score(estimator, training_df)
    estimate = lit(FALLBACK_AREA) if log_area is None else exp(log_area)
    clamped_area = least(greatest(estimate, lit(LEAST_AREA)), lit(GREATEST_AREA))
    return (
        records_df.withColumns({"row_role": row_role, "traits": features_col})
        .filter(isnotnull("row_role"))
        .select("row_id", "row_role", F.round(clamped_area, 1).alias("predicted_area"))
    )
