"""Compare results as multisets of rows, ignoring row order."""

import math
from collections import Counter

from pyspark.sql import DataFrame


def collect_rows(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def assert_same_rows(result: DataFrame | list[dict], expected: list[dict]) -> None:
    """Assert equal columns and rows, ignoring row order.

    Floats are compared to ten significant digits, and NaNs compare equal.
    """
    actual = collect_rows(result) if isinstance(result, DataFrame) else result
    if actual and expected:
        assert list(actual[0]) == list(expected[0])
    actual_counts, expected_counts = (
        Counter(map(_normalize_value, rows)) for rows in (actual, expected)
    )
    unexpected = list(actual_counts - expected_counts)
    missing = list(expected_counts - actual_counts)
    assert not unexpected and not missing, (
        f"{len(unexpected)} unexpected rows, such as {sorted(unexpected, key=repr)[:3]}; "
        f"{len(missing)} missing rows, such as {sorted(missing, key=repr)[:3]}"
    )


def _normalize_value(value):
    if isinstance(value, dict):
        return tuple(map(_normalize_value, value.values()))
    if isinstance(value, list):
        return tuple(map(_normalize_value, value))
    if isinstance(value, float):
        return "NaN" if math.isnan(value) else float(f"{round(value, 12):.10g}")
    return value
