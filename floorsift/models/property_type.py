"""Classify as flat or house the records that the split drops because their type is missing."""

from pyspark.ml.classification import LogisticRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, exp, isnotnull, isnull, lit, when

from floorsift.models import features
from floorsift.sources.tables import read_table
from floorsift.workspace import materialize

RIDGE_PENALTY = 0.01
MAX_ITERATIONS = 20


def predict_property_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the flat probability of unlabelled records and of a 20% holdout of labelled ones."""
    features_col = features.traits(
        {
            "address": features.address_prefix_type(),
            "rooms": features.rooms(),
            "size": features.floor_area_bucket(),
            "era": features.era(),
            "district": features.district(),
        }
    )
    property_type = col("property_type")
    is_labelled = property_type.isin("flat", "house")
    records_df = read_table(spark, data_dir, "property_rows")
    training_df = materialize(
        records_df.filter(is_labelled & ~features.is_held_out())
        .groupBy(
            features_col.alias("traits"),
            (property_type == "flat").cast("double").alias("label"),
        )
        .agg(count("*").alias("weight"))
    )
    row_role = when(
        isnull(property_type) | (property_type == "unknown"), "missing"
    ).when(is_labelled & features.is_held_out(), "holdout")
    estimator = LogisticRegression(
        weightCol="weight",
        regParam=RIDGE_PENALTY,
        maxIter=MAX_ITERATIONS,
        family="binomial",
    )
    log_odds = features.fit_linear_score(estimator, training_df)
    probability = lit(0.5) if log_odds is None else 1 / (1 + exp(-log_odds))
    predicted_type = when(col("flat_probability") >= 0.5, "flat").otherwise("house")
    return (
        records_df.withColumns({"row_role": row_role, "traits": features_col})
        .filter(isnotnull("row_role"))
        .select("row_id", "row_role", F.round(probability, 3).alias("flat_probability"))
        .withColumn("predicted_type", predicted_type)
    )
