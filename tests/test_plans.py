"""Tests for the physical plan properties required to scale to large inputs."""

from types import SimpleNamespace

import pytest

from floorsift import workspace
from floorsift.plans.curation import clean_and_split, output_sizing
from floorsift.quality.losses import cleaning_funnel, threshold_sweep


def get_query_plan(df, capsys) -> str:
    df.explain()
    return capsys.readouterr().out


def test_cleaning_uses_one_scan_and_one_shuffle_after_partial_window_limit(
    spark, sample_dir, capsys
):
    plan = get_query_plan(clean_and_split(spark, sample_dir), capsys)
    assert plan.count("FileScan") == 1 and plan.count("Exchange") == 1
    assert "row_number(), 1, Partial" in plan.partition("Exchange")[2]
    assert (
        "PushedFilters: [IsNotNull(total_floor_area), IsNotNull(total_floor_area_known)]"
        in plan
    )
    assert "Python" not in plan


@pytest.mark.parametrize("report", [output_sizing, threshold_sweep, cleaning_funnel])
def test_reports_scan_once_and_prune_unused_columns(spark, sample_dir, capsys, report):
    plan = get_query_plan(report(spark, sample_dir), capsys)
    assert plan.count("ReadSchema: struct<row_id") == 1
    assert "notes" not in plan and "address" not in plan


def test_materialize_writes_to_checkpoint_dir(spark):
    file, *_ = workspace.materialize(spark.range(3)).inputFiles()
    assert spark.conf.get("spark.checkpoint.dir") in file


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    fake_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.shared_folder(SimpleNamespace(conf={}, sparkContext=fake_context))
