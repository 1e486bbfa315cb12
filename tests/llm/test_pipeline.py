import pytest
from floorsift.llm import queries
from floorsift.workspace import materialize

REPORTS = [
    queries.shard_layout,
    queries.benchmark_leaks,
    queries.personal_data,
    queries.repeated_passages,
    queries.sequence_layout,
    queries.leaked_secrets,
    queries.repeated_lines,
    queries.fuzzy_passages,
    queries.quality_verdicts,
    queries.near_duplicates,
]


@pytest.mark.parametrize("query", REPORTS)
def test_reports_handle_all_null_text_column(spark, tables, query):
    is_passage_report = query in (queries.repeated_passages, queries.fuzzy_passages)
    rows = query(spark, tables([(1, None), (2, None)], [(1, None)])).collect()
    assert len(rows) == (0 if is_passage_report else 2)


# The first five edge-case rows and the tenth have too few words; the seventh duplicates the sixth.
LONG_ENOUGH = [5, 6, 7, 8, 10, 11]
DISTINCT = [0, 3, 4, 5, 7, 8, 10, 11]
