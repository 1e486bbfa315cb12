"""Extract categorical features from records and fit MLlib linear models on them.

The features are coarse, so billions of records reduce to far fewer distinct combinations. Models
are fitted on those combinations, weighted by record count, after a single pass over the data.
"""

import json
from collections.abc import Mapping

import numpy as np
from pyspark.ml import Estimator
from pyspark.ml.feature import CountVectorizerModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    col,
    concat_ws,
    explode,
    from_json,
    lit,
    ln,
    lower,
    ltrim,
    pmod,
    regexp_extract,
    substring_index,
    transform,
    translate,
    xxhash64,
)

from floorsift.functions.casts import read_float
from floorsift.functions.text import normalize_label

HOLDOUT_MODULUS = 5
NUM_HASHED_FEATURES = 1 << 16


def is_held_out() -> Column:
    """Return whether a labelled record is in the holdout set used to measure accuracy."""
    return col("row_id") % HOLDOUT_MODULUS == 0


def rooms() -> Column:
    """Extract the number of habitable rooms, parsing ``10+`` as 10 and ``3.0`` as 3."""
    return regexp_extract("habitable_rooms", r"\A\d+", 0)


def era() -> Column:
    """Extract the decade in which a property was built."""
    return regexp_extract("built_year", r"\A(\d{3})\d\z", 1)


def floor_area_bucket() -> Column:
    """Bucket the floor area on a log scale, in steps of about 10%."""
    return F.round(ln(read_float("total_floor_area")), 1)


def district() -> Column:
    return normalize_label("administrative_area")


def address_prefix_type() -> Column:
    """Return the pattern of the first address token: a word like ``flat``, a number, or a mix."""
    first_word = substring_index(ltrim("address"), " ", 1)
    return lower(translate(first_word, "0123456789,", "#" * 10))


def traits(feature_cols: Mapping[str, Column]) -> Column:
    """Build an array of ``name=value`` feature strings. A missing value is its own category."""
    return array(
        *(concat_ws("=", lit(name), value) for name, value in feature_cols.items())
    )


def fit_linear_score(estimator: Estimator, training_df: DataFrame) -> Column | None:
    """Fit a linear model on ``training_df(traits, label, weight)``, or return None if it is empty.

    Returns the model's linear score as an expression over ``traits``. Feature hashing into
    ``NUM_HASHED_FEATURES`` buckets bounds the model size while giving every feature a weight.
    """
    indices = transform(
        "traits",
        lambda feature: pmod(xxhash64(feature), NUM_HASHED_FEATURES).cast("int"),
    )
    used_indices = sorted(
        index for (index,) in training_df.select(explode(indices)).distinct().collect()
    )
    if not used_indices:
        return None
    encoder = CountVectorizerModel.from_vocabulary(
        list(map(str, used_indices)), "slots", "features"
    )
    hashed_df = training_df.withColumn("slots", indices.cast("array<string>"))
    model = estimator.fit(encoder.transform(hashed_df))
    coefficients = np.zeros(NUM_HASHED_FEATURES)
    coefficients[used_indices] = model.coefficients.toArray()
    coefficients_col = from_json(
        lit(json.dumps(coefficients.tolist())), "array<double>"
    )
    return aggregate(
        indices,
        lit(float(model.intercept)),
        lambda score, index: score + coefficients_col[index],
    )
