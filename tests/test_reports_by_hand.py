"""Reports on a few made-up rows, whose results were worked out by hand."""

from datetime import datetime
from math import inf

from pytest import approx

from floorsift.analytics.housing import (
    floor_area_bands,
    homes_by_area_rollup,
    large_home_share,
    largest_homes_per_area,
)
from floorsift.analytics.releases import release_diff, validate_published_outputs
from floorsift.catalog.layout import (
    compaction_candidates,
    discover_partitions,
    file_schema_versions,
)
from floorsift.identity.files import similar_files
from floorsift.identity.recovery import match_misspelt_addresses, recover_missing_uprns
from floorsift.jobs.history import property_history
from floorsift.jobs.maintenance import (
    overwrite_area_partitions,
    repair_appended_outputs,
)
from floorsift.jobs.publish import (
    dedup_across_files,
    partition_by_area,
    split_by_every_type,
)
from floorsift.jobs.quarantine import quarantine_rejected_rows
from floorsift.jobs.upsert import upsert_published_homes
from floorsift.landing.inspection import object_manifest
from floorsift.plans.curation import cast_floor_area, dedup_per_file, prune_empty_files
from floorsift.quality.duplicates import (
    cross_file_repeats,
    duplicate_conflicts,
    uprn_spelling_variants,
)
from floorsift.quality.floor_areas import delivery_drift, floor_area_outliers
from floorsift.quality.losses import unrouted_types
from floorsift.quality.profile import area_coverage, cast_failures, column_profile
from tests.support.compare import collect_rows
from tests.support.tables import record, write_tables

JANUARY, FEBRUARY, MARCH, APRIL = (datetime(2024, month, 1) for month in range(1, 5))


def run_report(report, spark, folder, **tables) -> list[tuple]:
    rows = collect_rows(report(spark, write_tables(folder, **tables)))
    return sorted((tuple(row.values()) for row in rows), key=repr)


def published(
    uprn: str | None, dataset: str, area: float, at: datetime = JANUARY
) -> dict:
    return {
        "uprn": uprn,
        "dataset": dataset,
        "total_floor_area": area,
        "written_at": at,
    }


def with_district(row: dict, district: str | None) -> dict:
    return row | {"administrative_area": district}


def measured(home: dict, flag: int = 1) -> dict:
    return home | {"total_floor_area_known": flag}


def stored(
    key: str, rows: int | None = 1, at: datetime = JANUARY, columns: str = "a"
) -> dict:
    """A row of ``output_files``, with one integer column for each letter of ``columns``."""
    footer = [{"column_name": name, "data_type": "int"} for name in columns]
    where = {"database_name": "d", "object_key": f"output/{key}", "written_at": at}
    return where | {"row_count": rows, "size_bytes": 10, "footer_columns": footer}


def test_the_profile_counts_nulls_blanks_and_the_commonest_value(spark, tmp_path):
    postcodes = ["b", "b", "é😀é", "é😀é", "", "  ", None]
    rows = [
        record(number, postcode=postcode) for number, postcode in enumerate(postcodes)
    ]
    profile = run_report(column_profile, spark, tmp_path, property_rows=rows)
    assert len(profile) == 12
    assert ("postcode", 1, 2, 4, 0, 3, "b", 2) in profile
    assert ("notes", 7, 0, 0, None, None, None, 0) in profile


def test_the_diff_compares_the_newest_row_of_each_property(spark, tmp_path):
    old = [
        *(published("1", "flats", 90), published("1", "flats", 100, MARCH)),
        *(published("2", "houses", 100), published("3", "flats", 85)),
        *(published("4", "flats", 90), published(None, "flats", 90)),
    ]
    new = [record(number, str(number)) for number in (1, 2, 3, 5)] + [
        record(4, "4", "79")
    ]
    assert run_report(
        release_diff, spark, tmp_path, property_rows=new, published_homes=old
    ) == [
        ("2", "moved", "houses", "flats", 100, 100),
        ("3", "resized", "flats", "flats", 85, 100),
        ("4", "removed", "flats", None, 90, None),
        ("5", "added", None, "flats", None, 100),
    ]


def test_a_history_follows_delivery_time_and_a_return_is_a_new_version(spark, tmp_path):
    sightings = [
        ("90", APRIL),
        ("90", JANUARY),
        ("90.0", FEBRUARY),
        ("50", MARCH),
        ("7", MARCH),
    ]
    rows = [
        record(n, "12", area, delivered_at=at) for n, (area, at) in enumerate(sightings)
    ]
    rows += [record(10, "000"), record(11, "13", "NaN")]
    assert run_report(property_history, spark, tmp_path, property_rows=rows) == [
        ("12", 1, "flat", 90, JANUARY, MARCH, 2),
        ("12", 2, "flat", 50, MARCH, APRIL, 1),
        ("12", 3, "flat", 90, APRIL, None, 1),
    ]


def test_an_outlier_lies_strictly_beyond_three_spreads(spark, tmp_path):
    areas = [
        "59",
        "60",
        "90",
        "90",
        "95",
        "95",
        "95",
        "100",
        "100",
        "130",
        "131",
        "inf",
    ]
    rows = [record(number, area=area) for number, area in enumerate(areas)]
    rows.append(record(20, area="9999", property_type="house"))
    assert run_report(floor_area_outliers, spark, tmp_path, property_rows=rows) == [
        (0, 59, 90, 100, "low"),
        (10, 131, 90, 100, "high"),
    ]


def test_the_share_of_large_homes_takes_each_property_as_it_was_last_seen(
    spark, tmp_path
):
    rows = [
        record(n, f"1{n}", area)
        for n, area in enumerate(["200", "70", "80", "90", "99"], 2)
    ]
    rows.append(record(10, "12", "40", delivered_at=MARCH, total_floor_area_known=None))
    rows.append(record(11, "16", delivered_at=MARCH, property_type="bungalow"))
    assert run_report(large_home_share, spark, tmp_path, property_rows=rows) == [
        (None, "flat", 4, 2, 0.5, 75),
    ]


def test_bands_are_closed_below_and_open_at_both_ends(spark, tmp_path):
    homes = [
        measured(published("1", "flats", area)) for area in (-1, 100, 119.9, 9999, inf)
    ]
    homes += [measured(published("1", "flats", 99.9), flag) for flag in (0, 2)]
    assert run_report(floor_area_bands, spark, tmp_path, published_homes=homes) == [
        ("flats", "measured", 0, 1, 0.25, 0.25),
        ("flats", "measured", 100, 2, 0.5, 0.75),
        ("flats", "measured", 300, 1, 0.25, 1),
        ("flats", "modelled", 80, 1, 1, 1),
        ("flats", "unknown", 80, 1, 1, 1),
    ]


def test_the_rollup_keeps_a_missing_district_apart_from_its_totals(spark, tmp_path):
    homes = [
        with_district(measured(published("1", "flats", area)), "Ely")
        for area in (80, 100)
    ]
    homes += [
        with_district(published("1", "flats", inf), "ELY"),
        published(None, "flats", 120),
    ]
    areas = [{"administrative_area": "Ely", "region_name": "East"}]
    tables = {"published_homes": homes, "admin_areas": areas}
    assert run_report(homes_by_area_rollup, spark, tmp_path, **tables) == [
        ("flats", "area", "East", "Ely", 2, 1, 90, 1),
        ("flats", "area", None, "ELY", 1, 1, None, 0),
        ("flats", "area", None, None, 1, 0, 120, 0),
        ("flats", "region", "East", None, 2, 1, 90, 1),
        ("flats", "region", None, None, 2, 1, 120, 0),
        ("flats", "total", None, None, 4, 1, 100, 0.5),
    ]


def test_the_ten_largest_homes_count_once_and_tie_by_their_text(spark, tmp_path):
    sizes = [(str(uprn), 90) for uprn in range(120, 131)] + [
        ("13", 85),
        ("13", 95),
        ("14", 90),
    ]
    sizes += [("000", 500), ("15", inf)]
    homes = [measured(published(uprn, "flats", area)) for uprn, area in sizes]
    homes.append(published("16", "flats", 500))
    assert set(
        run_report(largest_homes_per_area, spark, tmp_path, published_homes=homes)
    ) == {
        ("flats", None, 1, "13", 95),
        *(("flats", None, rank, str(118 + rank), 90) for rank in range(2, 11)),
    }


def test_validation_counts_every_copy_and_no_null_id_as_a_repeat(spark, tmp_path):
    flats = [("1", 79, 1), ("1", inf, 0), (None, 80, 2), (None, float("nan"), 1)]
    homes = [
        measured(published(uprn, "flats", area), flag) for uprn, area, flag in flats
    ]
    homes.append(measured(published("1", "houses", 80)))
    rules = "area_finite area_minimum flag_valid one_dataset uprn_present uprn_unique".split()
    assert run_report(
        validate_published_outputs, spark, tmp_path, published_homes=homes
    ) == [
        *(("flats", rule, 4, n, False) for rule, n in zip(rules, [2, 1, 1, 2, 2, 2])),
        *(("houses", rule, 1, n, not n) for rule, n in zip(rules, [0, 0, 0, 1, 0, 0])),
    ]


def test_a_second_file_is_due_from_twice_the_rows_of_one(spark, tmp_path):
    files = [stored("full/1", 262_144), stored("full/2", 0), stored("short/p=1/1")]
    files += [stored("short/1", 262_143), stored("short/2", 0), stored("short/_3")]
    assert run_report(compaction_candidates, spark, tmp_path, output_files=files) == [
        ("d", "output/short/", 2, 1, 262_143, 20, 1, 1),
    ]


def test_partitions_decode_escapes_and_need_a_value_in_every_folder(spark, tmp_path):
    odd = "administrative_area=%C3%A9+%2"
    vacant = "administrative_area=__HIVE_DEFAULT_PARTITION__"
    files = [
        stored(f"t/{odd}/1"),
        stored(f"t/{odd}/2", None, MARCH),
        stored(f"t/{vacant}/1"),
    ]
    files += [stored(f"t/old/{odd}/1"), stored("t/1")]
    assert run_report(discover_partitions, spark, tmp_path, output_files=files) == [
        ("d", "t", odd, "é+%2", 2, 1, 20, MARCH),
        ("d", "t", vacant, None, 1, 1, 10, JANUARY),
    ]


def test_a_schema_that_returns_keeps_its_number(spark, tmp_path):
    history = [(JANUARY, "ba"), (FEBRUARY, "ab"), (FEBRUARY, "Ab"), (MARCH, "ba")]
    files = [stored(f"t/{number}", 5, *file) for number, file in enumerate(history)]
    assert run_report(file_schema_versions, spark, tmp_path, output_files=files) == [
        ("d", "t", "A:int,b:int", 2, 1, 5, FEBRUARY, FEBRUARY),
        ("d", "t", "a:int,b:int", 3, 1, 5, FEBRUARY, FEBRUARY),
        ("d", "t", "b:int,a:int", 1, 2, 10, JANUARY, MARCH),
    ]


def make_address_records(*homes: tuple[str | None, str]) -> list[dict]:
    return [
        record(n, uprn, address=at, postcode="A1 1A")
        for n, (uprn, at) in enumerate(homes)
    ]


def test_the_commonest_id_at_an_address_is_recovered(spark, tmp_path):
    seekers = [(None, " 1,, ELM st"), ("12 ", "2 elm st"), ("000", ",")]
    donors = [(uprn, "1 Elm St") for uprn in ("21", "21", "130", "130", "10")] + [
        ("14", " ")
    ]
    rows = make_address_records(*seekers, *donors)
    assert run_report(recover_missing_uprns, spark, tmp_path, property_rows=rows) == [
        (0, "130", 2, 3),
        (1, None, 0, 0),
        (2, None, 0, 0),
    ]


def test_only_the_nearest_spellings_with_the_same_numbers_suggest_an_id(
    spark, tmp_path
):
    slips = ["1 elx st", "1 ely st", "1 elm st", "2 elm st", "1 xlm sx", "1 xxx st"]
    donors = [
        ("21", "1 Elm St"),
        ("130", "1 Elk St"),
        ("130", "1 Elf St"),
        ("10", "1 Alm Sq"),
    ]
    rows = make_address_records(*((None, slip) for slip in slips), *donors)
    assert run_report(
        match_misspelt_addresses, spark, tmp_path, property_rows=rows
    ) == [
        (0, "130", 1, 2),
        (1, "130", 1, 2),
        (4, "10", 2, 2),
    ]


def test_files_are_similar_by_their_distinct_real_ids(spark, tmp_path):
    files = {
        1: "12 13 14 15",
        2: "12 13 14 16 16 000",
        3: "12 13 17 000",
        4: "000",
        5: "000",
    }
    listed = [(file_id, uprn) for file_id, ids in files.items() for uprn in ids.split()]
    rows = [
        record(n, uprn, file_id=file_id) for n, (file_id, uprn) in enumerate(listed)
    ]
    assert run_report(similar_files, spark, tmp_path, property_rows=rows) == [
        (1, 2, 0.6)
    ]


def test_across_files_only_a_newer_qualifying_record_displaces_one(spark, tmp_path):
    later = {"file_id": 2, "delivered_at": MARCH}
    rows = [
        record(1),
        record(2, area="90", property_type="house", **later),
        record(3, **later),
    ]
    rows += [record(4, area="79", delivered_at=APRIL), record(5, "13")]
    rows.append(record(6, "13", property_type="bungalow", **later))
    assert run_report(dedup_across_files, spark, tmp_path, property_rows=rows) == [
        ("12", "houses", 2, MARCH, 90, 3, 2),
    ]


def test_districts_come_back_as_exact_text_and_an_empty_one_as_null(spark, tmp_path):
    districts = ["007", "7", "a/b ", "", None]
    rows = [
        with_district(record(n, f"1{n}"), district)
        for n, district in enumerate(districts)
    ]
    assert run_report(partition_by_area, spark, tmp_path, property_rows=rows) == [
        ("flats", "007", 1, 1, 0),
        ("flats", "7", 1, 1, 1),
        ("flats", "a/b ", 1, 1, 2),
        ("flats", None, 2, 2, 3),
    ]


def test_labels_fold_in_case_and_spaces_but_not_in_ligatures(spark, tmp_path):
    labels = ["flat", "Flat ", "ﬂat", None, " "]
    rows = [record(n, f"1{n}", property_type=label) for n, label in enumerate(labels)]
    assert run_report(
        split_by_every_type, spark, tmp_path / "split", property_rows=rows
    ) == [
        ("flat", 2, 2, 2),
        ("unknown", 2, 2, 1),
        ("ﬂat", 1, 1, 1),
    ]
    assert run_report(
        unrouted_types, spark, tmp_path / "unrouted", property_rows=rows
    ) == [
        (" ", 1, 1, 0.2, None),
        ("Flat ", 1, 1, 0.2, "flats"),
        ("ﬂat", 1, 1, 0.2, None),
        (None, 1, 1, 0.2, None),
    ]


def test_only_the_latest_month_with_homes_replaces_partitions(spark, tmp_path):
    old = [with_district(published("1", "flats", 90), district) for district in "aab"]
    new = [
        with_district(record(n, f"1{n}", delivered_at=MARCH), at)
        for n, at in enumerate("ac")
    ]
    new += [
        with_district(record(5), "b"),
        with_district(record(6, "16", "9", delivered_at=APRIL), "b"),
    ]
    tables = {"published_homes": old, "property_rows": new}
    assert run_report(overwrite_area_partitions, spark, tmp_path, **tables) == [
        ("flats", "a", "replaced", 2, 1),
        ("flats", "b", "kept", 1, 1),
        ("flats", "c", "added", 0, 1),
    ]


def test_a_rejected_record_gets_the_first_reason_that_applies(spark, tmp_path):
    rows = [record(0, area=None, total_floor_area_known=None), record(1, area=None)]
    rows += [
        record(2, area="1,200"),
        record(3, area="79"),
        record(4, property_type="Flat"),
    ]
    rows += [record(5), record(6, "13", "NaN")]
    assert run_report(
        quarantine_rejected_rows, spark, tmp_path, property_rows=rows
    ) == [
        (0, 1, "12", None, "null_flag", None),
        (1, 1, "12", None, "null_area", None),
        (2, 1, "12", "1,200", "malformed_area", None),
        (3, 1, "12", "79", "too_small", None),
        (4, 1, "12", "100", "other_type", None),
        (5, 1, "12", "100", "duplicate", 4),
    ]


def test_copies_differ_in_nothing_but_their_run(spark, tmp_path):
    homes = [published(None, "flats", 90, at) for at in (MARCH, JANUARY, MARCH)]
    homes.append(published(None, "flats", 91))
    assert run_report(
        repair_appended_outputs, spark, tmp_path, published_homes=homes
    ) == [
        (None, "flats", None, None, None, 90, None, JANUARY, MARCH, 3, 2),
        (None, "flats", None, None, None, 91, None, JANUARY, JANUARY, 1, 1),
    ]


def test_an_incoming_record_wins_unless_it_is_older(spark, tmp_path):
    old = [published("1", "houses", 200), published(None, "flats", 90)]
    old += [published("2", dataset, 95, MARCH) for dataset in ("houses", "flats")]
    tables = {
        "published_homes": old,
        "property_rows": [record(n, str(n)) for n in (1, 2, 3)],
    }
    assert run_report(upsert_published_homes, spark, tmp_path, **tables) == [
        ("1", "flats", 100, JANUARY, "updated"),
        ("2", "flats", 95, MARCH, "kept"),
        ("3", "flats", 100, JANUARY, "inserted"),
    ]


def test_only_the_exact_end_of_a_key_gives_its_kind(spark, tmp_path):
    bodies = {"_a.xlsx.csv": b"", "a.CSV": "é".encode(), "a.csv/b.xlsx": None}
    objects = [{"object_key": key, "body": body} for key, body in bodies.items()]
    manifest = run_report(object_manifest, spark, tmp_path, bucket_objects=objects)
    assert [row[3:5] for row in manifest] == [("csv", 0), ("other", 2), ("xlsx", None)]


def test_each_step_of_the_job_on_the_same_four_records(spark, tmp_path):
    rows = [
        record(1, None, "79.999999", total_floor_area_known="yes"),
        record(2, None, None),
    ]
    rows += [record(3, None, " 1e2"), record(4, None, "1,200", file_id=2)]
    files = [{"file_id": file_id, "file_name": "a.csv"} for file_id in (1, 2, 3)]

    def after(step) -> list[tuple]:
        folder = tmp_path / step.__name__
        return run_report(step, spark, folder, property_rows=rows, source_files=files)

    assert [row[3:] for row in after(cast_floor_area)] == [
        (80, None),
        (100, 1),
        (None, 1),
    ]
    assert after(prune_empty_files) == [(1, "a.csv", 2)]
    assert [row[:3] for row in after(dedup_per_file)] == [(1, None, 3), (2, None, 1)]


def test_coverage_suggests_a_name_that_differs_only_in_case_and_spaces(spark, tmp_path):
    rows = [
        with_district(record(n), name)
        for n, name in enumerate(["Ely", "MÔN ", "Mon", None])
    ]
    areas = [{"administrative_area": name} for name in ("Ely", "Môn")]
    assert run_report(
        area_coverage, spark, tmp_path, property_rows=rows, admin_areas=areas
    ) == [
        ("Ely", "delivered", 1, 1, JANUARY, None),
        ("Mon", "unknown", 1, 1, JANUARY, None),
        ("MÔN ", "unknown", 1, 1, JANUARY, "Môn"),
        ("Môn", "never_delivered", 0, 0, None, None),
        (None, "unknown", 1, 1, JANUARY, None),
    ]


def test_cast_failures_count_files_and_known_senders(spark, tmp_path):
    rows = [
        record(n, area="n/a", file_id=file_id)
        for n, file_id in enumerate([1, 1, 2, 3], 1)
    ]
    rows += [record(5, area="1e2", total_floor_area_known="1e2"), record(6, area=None)]
    files = [{"file_id": 1, "sender": "north"}, {"file_id": 2}]
    assert run_report(
        cast_failures, spark, tmp_path, property_rows=rows, source_files=files
    ) == [
        ("total_floor_area", "n/a", 4, 3, 1, 1),
        ("total_floor_area_known", "1e2", 1, 1, 1, 5),
    ]


def test_duplicates_conflict_within_a_file_and_repeat_across_files(spark, tmp_path):
    later = {"file_id": 2, "delivered_at": MARCH}
    rows = [record(1, area="90"), record(2, area="90.0")]
    rows += [record(3, area="90", property_type="house", **later), record(4, **later)]
    rows += [record(5, None, property_type=None), record(6, None, property_type="Flat")]
    assert run_report(
        duplicate_conflicts, spark, tmp_path / "within", property_rows=rows
    ) == [
        (1, None, 2, 2, 100, 100, False),
        (2, "12", 2, 2, 90, 100, True),
    ]
    assert run_report(
        cross_file_repeats, spark, tmp_path / "across", property_rows=rows
    ) == [
        ("12", 1, 1, True, JANUARY, MARCH, 1),
    ]


def test_spellings_of_an_id_are_missed_duplicates_only_within_a_file(spark, tmp_path):
    rows = [
        record(n, uprn) for n, uprn in enumerate(["12", "012", "12", "0", "00", "13"])
    ]
    rows += [record(10, "012", file_id=2), record(11, "12 ", file_id=3)]
    assert run_report(uprn_spelling_variants, spark, tmp_path, property_rows=rows) == [
        ("000000000012", 3, 5, "012", 1),
    ]


def test_drift_counts_the_bands_that_a_file_lacks(spark, tmp_path):
    rows = [record(n, area=area) for n, area in enumerate(["80", "119", "inf"])]
    rows.append(record(3, area="200", file_id=2))
    assert run_report(delivery_drift, spark, tmp_path, property_rows=rows) == [
        approx((1, 3, 1 / 3, 0, 0.25)),
        approx((2, 1, 0, 1, 0.75)),
    ]
