"""Realign the fields of ragged records with their header columns.

The well-formed records of all files give per-column frequencies of value shapes (character-class
patterns), both at the start of a value and after an embedded comma. Each field of a ragged record
is scored against those frequencies, and the most likely repair that yields the expected number of
fields is applied.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    array_max,
    array_remove,
    arrays_zip,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    explode,
    expr,
    flatten,
    get,
    inline,
    length,
    lit,
    map_from_entries,
    mask,
    posexplode,
    regexp_replace,
    size,
    sort_array,
    split,
    struct,
    substring,
    substring_index,
    transform,
    try_element_at,
    when,
)

from floorsift.functions.text import normalize_label
from floorsift.operators.joins import lookup_join
from floorsift.sources import objects
from floorsift.sources.tables import RECORD_COLUMNS, read_table
from floorsift.workspace import materialize

# Prior probability of each kind of corruption, on the same scale as the learned frequencies.
LOST_FIELD_PROBABILITY = 1e-2
TRAILING_FIELD_PROBABILITY = 1e-3
STRAY_FIELD_PROBABILITY = 1e-4
UNSEEN_SHAPE_PROBABILITY = 1e-6

_RECORD_KEY = ["object_id", "line_no"]
_CONTINUATION_PREFIX = ","
_UNASSIGNED_COLUMN = -1


def realign_ragged_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each ragged record with its fields assigned to the most likely record columns.

    ``repair`` lists the corruption types, joined by ``+``: ``cut_off``, ``lost_field``,
    ``split_value`` (an unquoted comma) or ``stray_field``. Unassigned fields go to ``leftover``.
    """
    files = objects.readable_csv_files(read_table(spark, data_dir, "bucket_objects"))
    columns = [
        expr(
            f"nullif(get(aligned, int(array_position(header, '{name}')) - 1), '') AS {name}"
        )
        for name in RECORD_COLUMNS
    ]
    return realign(files).select(*_RECORD_KEY, "repair", *columns, "leftover")


def realign(files: DataFrame) -> DataFrame:
    """Realign the ragged records of readable ``files``; ``aligned`` has one value per column."""
    records = objects.records(
        files.withColumn(
            "header", transform("header", lambda name: normalize_label(name))
        )
    )
    ragged = materialize(
        records.filter(objects.is_ragged()).select(*_RECORD_KEY, "header", "fields")
    )
    field = col("field")
    shapes = ragged.select(
        *_RECORD_KEY, "header", posexplode("fields").alias("at", "field")
    ).select(
        *_RECORD_KEY,
        "header",
        "at",
        explode(array(_shape(field), _continuation_shape(field))).alias("shape"),
    )
    # Relative frequency of the field's start or continuation shape in each header column.
    column_frequencies = transform(
        "header", lambda name: coalesce(try_element_at("shares", name), lit(0.0))
    )
    observation = struct(
        "at",
        col("shape").startswith(_CONTINUATION_PREFIX),
        column_frequencies.alias("shares"),
    )
    frequencies = _shape_frequencies(records.filter(~objects.is_ragged()))
    evidence = (
        lookup_join(shapes, frequencies, ["shape"], spread_by=_RECORD_KEY, how="left")
        .groupBy(*_RECORD_KEY)
        .agg(flatten(sort_array(collect_list(observation))["shares"]).alias("evidence"))
    )
    predict_columns_udf = arrow_udf(_predict_columns, "array<int>")
    return (
        ragged.join(evidence, _RECORD_KEY)
        .withColumn("columns", predict_columns_udf(size("header"), "evidence"))
        .select(
            *_RECORD_KEY,
            "header",
            transform(
                "header", lambda _, i: array_join(_fields_for_column(i), ",")
            ).alias("aligned"),
            _fields_for_column(lit(_UNASSIGNED_COLUMN)).alias("leftover"),
            _classify_damage().alias("repair"),
        )
    )


def _fields_for_column(column_index: Column) -> Column:
    return F.filter("fields", lambda _, i: get("columns", i) == column_index)


def _classify_damage() -> Column:
    """Return the corruption types implied by the field assignments in ``columns``."""
    assigned = array_remove("columns", _UNASSIGNED_COLUMN)
    num_filled = size(array_distinct(assigned))
    num_spanned = array_max(assigned) + 1
    conditions = {
        "cut_off": num_spanned < size("header"),
        "lost_field": num_filled < num_spanned,
        "split_value": num_filled < size(assigned),
        "stray_field": size(assigned) < size("columns"),
    }
    return concat_ws(
        "+", *(when(condition, name) for name, condition in conditions.items())
    )


def _predict_columns(widths: pa.Array, evidence: pa.Array) -> pa.Array:
    """Predict each field's column index, or ``_UNASSIGNED_COLUMN``, batching same-size records."""
    widths = widths.to_numpy()
    evidence_lengths = evidence.value_lengths().to_numpy()
    scores = np.log(np.maximum(evidence.flatten().to_numpy(), UNSEEN_SHAPE_PROBABILITY))
    field_counts = evidence_lengths // (2 * widths)
    offsets = np.concatenate([[0], np.cumsum(field_counts)])
    columns = np.zeros(offsets[-1], np.int32)
    for width, num_fields in np.unique(
        np.stack([widths, field_counts], axis=1), axis=0
    ):
        batch_mask = (widths == width) & (field_counts == num_fields)
        batch_scores = scores[np.repeat(batch_mask, evidence_lengths)].reshape(
            -1, num_fields, 2, width
        )
        start_scores, continuation_scores = batch_scores.transpose(2, 1, 0, 3)
        assignments = (
            _align_extra_fields(start_scores, continuation_scores)
            if num_fields > width
            else _align_missing_fields(start_scores)
        )
        columns[np.repeat(batch_mask, field_counts)] = assignments.T.ravel()
    return pa.ListArray.from_arrays(offsets.astype(np.int32), columns)


def _align_extra_fields(
    start_scores: np.ndarray, continuation_scores: np.ndarray
) -> np.ndarray:
    """Assign columns for records with too many fields, using Viterbi decoding.

    Each field starts the next column, continues the current one after a comma, or is unassigned.
    Scores are indexed by ``[field, record, column]``. The state is the number of columns started.
    """
    num_fields, num_records, width = start_scores.shape
    skip_scores = np.log(
        [STRAY_FIELD_PROBABILITY] * width + [TRAILING_FIELD_PROBABILITY]
    )
    best_scores = np.full((num_records, width + 1), -np.inf)
    backpointers = []
    best_scores[:, 0] = 0
    for field in range(num_fields):
        candidates = np.full((3, num_records, width + 1), -np.inf)
        candidates[0, :, 1:] = best_scores[:, :-1] + start_scores[field]
        candidates[1] = best_scores + skip_scores
        candidates[2, :, 1:] = best_scores[:, 1:] + continuation_scores[field]
        best_scores = candidates.max(axis=0)
        backpointers.append(candidates.argmax(axis=0))
    num_started = np.full(num_records, width)
    columns = np.zeros((num_fields, num_records), np.int32)
    for field in reversed(range(num_fields)):
        transition = backpointers[field][np.arange(num_records), num_started]
        columns[field] = np.where(transition == 1, _UNASSIGNED_COLUMN, num_started - 1)
        num_started -= transition == 0
    return columns


def _align_missing_fields(start_scores: np.ndarray) -> np.ndarray:
    """Assign strictly increasing column indices for records with too few fields.

    Skipped columns count as lost fields, and unfilled trailing columns as truncation.
    """
    num_fields, num_records, width = start_scores.shape
    best_scores = start_scores.copy()
    for field in range(1, num_fields):
        best_scores[field, :, 0] = -np.inf
        best_scores[field, :, 1:] += np.maximum.accumulate(
            best_scores[field - 1], axis=1
        )[:, :-1]
    # The number of lost fields equals the shift of the last field, wherever the gaps are.
    best_scores[-1] += np.arange(width) * np.log(LOST_FIELD_PROBABILITY)
    upper_bound = np.full(num_records, width)
    columns = np.zeros((num_fields, num_records), np.int32)
    for field in reversed(range(num_fields)):
        masked_scores = np.where(
            np.arange(width) < upper_bound[:, None], best_scores[field], -np.inf
        )
        columns[field] = upper_bound = masked_scores.argmax(axis=1)
    return columns


def _shape_frequencies(well_formed: DataFrame) -> DataFrame:
    """Return, for each shape, a map from column name to its relative frequency in that column."""
    tokens = well_formed.select(inline(arrays_zip("header", "fields"))).select(
        col("header").alias("name"),
        posexplode(split("fields", ",")).alias("at", "piece"),
    )
    shape = when(col("at") == 0, _shape(col("piece"))).otherwise(
        _continuation_shape(col("piece"))
    )
    shape_counts = materialize(tokens.groupBy("name", shape.alias("shape")).count())
    column_totals = (
        shape_counts.filter(~col("shape").startswith(_CONTINUATION_PREFIX))
        .groupBy("name")
        .agg(F.sum("count").alias("values"))
    )
    frequency_entry = struct("name", col("count") / col("values"))
    return materialize(
        lookup_join(shape_counts, column_totals, ["name"], spread_by=["shape"])
        .groupBy("shape")
        .agg(map_from_entries(collect_list(frequency_entry)).alias("shares"))
    )


def _shape(field: Column) -> Column:
    """Return a value's shape up to its first comma: ``Flat 12`` is ``Xx nn``, ``0`` is ``0``."""
    prefix = substring_index(field, ",", 1)
    pattern = regexp_replace(mask(prefix), "(X)X++|(x)(?: ?x)++", "$1$2")
    return when(length(prefix) <= 1, prefix).otherwise(pattern)


def _continuation_shape(field: Column) -> Column:
    """Return a field's shape as a continuation after a comma: the class of its first character."""
    return concat(lit(_CONTINUATION_PREFIX), mask(substring(field, 1, 1)))
