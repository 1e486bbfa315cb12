"""Tests for storage settings and paginated listings. All endpoints, keys and secrets are fake."""

import random
import sys
from bisect import bisect_right
from datetime import UTC, datetime
from types import SimpleNamespace

import pytest
from pyarrow.fs import LocalFileSystem
from pyspark.sql.functions import input_file_name

from floorsift.jobs.bucket import curate_validated_bucket
from floorsift.sinks.files import write_files
from floorsift.sources import pages
from floorsift.sources.bucket import CsvBucket
from floorsift.sources.listing import PAGE_SIZE, build_listing, walk
from floorsift.sources.pages import (
    FOLDER,
    ListingEntry,
    KeyRangePager,
    Pager,
    create_pager,
)
from floorsift.storage import Storage
from floorsift.stores import FolderConfig
from tests.support.buckets import SAMPLE_HOMES_CSV, make_bucket

ROOT_ENTRY = ListingEntry("", todo=FOLDER)


def make_session(spark, settings: dict[str, str]):
    session = spark.newSession()
    for name, value in settings.items():
        session.conf.set(name, value)
    return session


def get_arrow_options(
    spark, location: str, settings: dict[str, str]
) -> tuple[dict, str]:
    file_system, path = (
        Storage(make_session(spark, settings)).for_tasks(location).open()
    )
    return file_system.__reduce__()[1][0], path


def test_tasks_inherit_s3_settings_from_their_own_session(spark):
    settings = {"access.key": "id", "secret.key": "key", "endpoint": "store.example"}
    settings |= {
        "endpoint.region": "north",
        "bucket.landing.endpoint": "landing.example",
    }
    settings |= {"proxy.host": "proxy.example", "proxy.port": "3128"}
    settings = {f"fs.s3a.{name}": value for name, value in settings.items()}
    options, path = get_arrow_options(spark, "s3a://landing/in put/", settings)
    assert path == "landing/in put"
    assert (options["access_key"], options["endpoint_override"]) == (
        "id",
        "landing.example",
    )
    assert options["proxy_options"]["port"] == 3128
    assert (
        get_arrow_options(spark, "s3a://other", settings)[0]["endpoint_override"]
        == "store.example"
    )
    assert "endpoint_override" not in Storage(spark).for_tasks("s3a://landing").settings


def test_tasks_inherit_gcs_and_azure_settings(spark):
    session = make_session(
        spark,
        {
            "fs.gs.storage.root.url": "http://store.example:4443/",
            "fs.gs.auth.type": "UNAUTHENTICATED",
            "fs.azure.account.key.homes.dfs.store.example": "a2V5",
        },
    )
    assert Storage(session).for_tasks("gs://landing/in").settings == {
        "scheme": "http",
        "endpoint_override": "store.example:4443",
        "anonymous": True,
    }
    assert Storage(session).for_tasks(
        "abfss://landing@homes.dfs.store.example/in"
    ).settings == {
        "account_name": "homes",
        "account_key": "a2V5",
        "blob_storage_authority": ".blob.store.example",
        "dfs_storage_authority": ".dfs.store.example",
    }


def test_session_setting_applies_to_listing_validation_and_writes(spark, tmp_path):
    make_bucket(tmp_path, {"a.csv": SAMPLE_HOMES_CSV})
    session = make_session(
        spark, {"fs.viewfs.mounttable.stores.link./landing": tmp_path.as_uri()}
    )
    files_df = session.createDataFrame(
        [("b.csv", SAMPLE_HOMES_CSV.encode())], "path string, body binary"
    )
    write_files(files_df, "viewfs://stores/landing/not/yet there")
    run = curate_validated_bucket(CsvBucket(session, "viewfs://stores/landing"))
    assert run.file_count == 2 and run.homes().count() == 4
    assert list((tmp_path / "output" / "flats").glob("*.parquet"))


def test_large_folder_listing_is_paginated_across_tasks(spark, tmp_path):
    for index in range(100_000):
        open(f"{tmp_path}/{index}.csv", "w").close()
    first_task_pages = list(
        walk(create_pager(FolderConfig(tmp_path.as_uri()), PAGE_SIZE), [ROOT_ENTRY], 0)
    )
    assert max(map(len, first_task_pages)) == PAGE_SIZE
    assert (
        sum(entry.todo is None for page in first_task_pages for entry in page)
        == PAGE_SIZE
    )

    listing = build_listing(spark, str(tmp_path))
    assert (
        listing.count
        == listing.objects.select("object_key").distinct().count()
        == 100_000
    )
    rows_per_file = listing.objects.groupBy(input_file_name()).count().collect()
    assert max(count for _, count in rows_per_file) < 30_000


def list_keys_by_pass(pager: Pager) -> list[list[list[str]]]:
    """Return the listed keys grouped by pass and task, using one task per pending entry."""
    passes, pending = [], [ROOT_ENTRY]
    while pending:
        pages_by_task = [
            list(walk(pager, [entry], spare_folders=1)) for entry in pending
        ]
        assert all(
            len(page) <= pager.page_entries for task in pages_by_task for page in task
        )
        entries_by_task = [
            [entry for page in task for entry in page] for task in pages_by_task
        ]
        passes.append(
            [[e.object_key for e in task if e.todo is None] for task in entries_by_task]
        )
        pending = [entry for task in entries_by_task for entry in task if entry.todo]
    return passes


def test_store_without_native_pagination_is_listed_in_pages(tmp_path):
    keys = [
        f"{folder}{index}" for folder in ("", "a/", "a/b/", "c/") for index in range(7)
    ]
    pager = Pager(LocalFileSystem(), make_bucket(tmp_path, dict.fromkeys(keys, "x")), 3)
    listed_keys = [
        key for tasks in list_keys_by_pass(pager) for task in tasks for key in task
    ]
    assert sorted(listed_keys) == sorted(keys)


class FakeS3Client:
    """Fake S3 client that serves listing requests from in-memory keys."""

    def __init__(self, keys: list[str]):
        self.keys, self.requests = sorted(keys), 0

    def list_objects_v2(self, **request) -> dict:
        self.requests += 1
        start = bisect_right(
            self.keys, request.get("ContinuationToken") or request["StartAfter"]
        )
        candidates = self.keys[start : start + request["MaxKeys"] + 1]
        keys = [key for key in candidates if key.startswith(request["Prefix"])]
        page = keys[: request["MaxKeys"]]
        modified_at = datetime(2025, 1, 1, tzinfo=UTC)
        contents = [
            {"Key": key, "Size": 1, "LastModified": modified_at} for key in page
        ]
        response = (
            {"Contents": contents, "NextContinuationToken": page[-1]} if page else {}
        )
        return response | {"IsTruncated": len(keys) > len(page)}


@pytest.mark.parametrize(
    "name",
    [
        lambda index: f"delivery-{index:08}.csv",
        lambda index: f"{random.Random(index).getrandbits(64):016x}.csv",
        lambda index: f"{'é~ A'[index % 4]}/{index}.csv",
    ],
)
def test_flat_s3_prefix_is_partitioned_by_key_range(name):
    keys = list(map(name, range(100_000)))
    client = FakeS3Client(
        ["a", "in/", "in/marker/", "inn/x", *(f"in/{key}" for key in keys)]
    )
    passes = list_keys_by_pass(KeyRangePager(None, "landing/in", 50, client))
    assert sorted(key for tasks in passes for task in tasks for key in task) == sorted(
        keys
    )
    assert (
        max(len(task) for tasks in passes for task in tasks)
        <= 50 * pages.PAGES_PER_RANGE
    )
    assert len(passes) <= 12 and client.requests < 2 * len(keys) / 50


def test_s3_listing_uses_same_settings_as_reads(monkeypatch):
    client_calls = []
    boto3 = SimpleNamespace(
        client=lambda _, **options: client_calls.append(options) or FakeS3Client([])
    )
    monkeypatch.setitem(sys.modules, "boto3", boto3)
    monkeypatch.setattr(pages, "find_spec", lambda _: boto3)
    settings = {
        "endpoint_override": "store.example",
        "scheme": "http",
        "region": "north",
    }
    settings |= {"access_key": "id", "secret_key": "key"}
    assert isinstance(
        create_pager(FolderConfig("s3a://landing", settings), 10), KeyRangePager
    )
    (options,) = client_calls
    assert (options["endpoint_url"], options["aws_access_key_id"]) == (
        "http://store.example",
        "id",
    )
