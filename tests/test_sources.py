"""Tests for schema validation, scratch storage, the versioned store and keyed tables."""

from datetime import date, datetime, timedelta
from types import SimpleNamespace

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from signupsieve import Settings, Store, Warehouse
from signupsieve.plans.validation import source_validation
from signupsieve.sources.files import Folder
from signupsieve.sources.keyed_table import KeyedTable
from signupsieve.sources.schemas import SCHEMAS, SourceSchemaError
from signupsieve.sources.scratch import (
    materialize,
    get_checkpoint_folder,
    short_lived_scratch,
)
from tests.support import make_df
from tests.tables import (
    make_activity,
    add_file,
    at,
    make_registration,
    make_softblock,
    write_sources,
)


def test_sample_tables_pass_schema_validation(spark, small_data):
    Warehouse(spark, small_data).checked(*SCHEMAS)


def test_schema_validation_reports_all_errors(spark, tmp_path):
    pq.write_table(
        pa.table({"header": [{"user_id": "7"}]}), tmp_path / "profile_pics.parquet"
    )
    with pytest.raises(SourceSchemaError) as exc_info:
        Warehouse(spark, tmp_path).checked("profile_pics", "flags")
    assert "profile_pics: column header.user_id is string, not bigint" in str(
        exc_info.value
    )
    assert "profile_pics: column event_timestamp is missing" in str(exc_info.value)
    assert "flags: table is missing" in str(exc_info.value)


@pytest.mark.parametrize("job", [source_validation])
@pytest.mark.parametrize(
    "kinds, problem", [(None, "is missing"), ([1], "is bigint, not string")]
)
def test_schema_mismatch_in_single_file_fails_job(spark, tmp_path, job, kinds, problem):
    source = write_sources(
        tmp_path / "raw data", files=3, softblocks=[make_softblock(1)] * 3
    )
    invalid_path = f"{source}/softblocks.parquet/part-1.parquet"
    column = "user_softblock_change_type"
    table = pq.read_table(invalid_path).drop_columns(column)
    pq.write_table(
        table.append_column(column, [kinds]) if kinds else table, invalid_path
    )
    with pytest.raises(
        SourceSchemaError, match=f"column {column} {problem} in .*/part-1.parquet$"
    ):
        job(spark, source, str(tmp_path / "output"))
    assert not (tmp_path / "output").exists()


def test_partition_column_is_not_reported_missing(spark, tmp_path):
    table = pa.table({"zip": ["1", "2"], "state_name": ["AA", "BB"]})
    pq.write_to_dataset(
        table, tmp_path / "zip_state.parquet", partition_cols=["state_name"]
    )
    assert (
        Warehouse(spark, tmp_path).checked("zip_state").table("zip_state").count() == 2
    )


def test_read_accepts_narrower_types_and_extra_columns(spark, tmp_path):
    header = pa.array([{"user_id": 7}], pa.struct({"user_id": pa.int32()}))
    table = pa.table(
        {"extra": [1], "event_timestamp": [datetime(2024, 1, 2)], "header": header}
    )
    pq.write_table(table, tmp_path / "profile_pics.parquet")
    events_df = (
        Warehouse(spark, tmp_path).checked("profile_pics").events("profile_pics")
    )
    assert events_df.toArrow().to_pylist() == [
        {"user_id": 7, "event_timestamp": at("2024-01-02")}
    ]


def test_partitioned_table_exposes_only_declared_columns(spark, tmp_path):
    table = pa.table({"domain": ["a.test", "a.test"], "loaded": [1, 2]})
    pq.write_to_dataset(
        table, tmp_path / "domain_list.parquet", partition_cols=["loaded"]
    )
    warehouse = Warehouse(spark, tmp_path).checked("domain_list")
    assert warehouse.table("domain_list").collect() == [("a.test",)] * 2
    assert warehouse.raw_stream("domain_list").columns == ["domain"]


def test_point_in_time_read_excludes_cutoff_timestamp_and_date(spark, tmp_path):
    source = write_sources(
        tmp_path,
        registrations=[
            make_registration(1, "2024-01-29 23:59"),
            make_registration(2, "2024-01-30"),
        ],
        active_metrics=[
            make_activity(1, date(2024, 1, 29)),
            make_activity(2, date(2024, 1, 30)),
        ],
    )
    snapshot = Warehouse(spark, source, known_before=at("2024-01-30"))
    assert [row.user_id for row in snapshot.events("registrations").collect()] == [1]
    assert [row.user_id for row in snapshot.table("active_metrics").collect()] == ["1"]


def test_fingerprint_changes_when_file_is_added(spark, tmp_path):
    warehouse = Warehouse(spark, write_sources(tmp_path))
    initial_fingerprint = warehouse.fingerprint("registrations")
    assert warehouse.fingerprint("registrations") == initial_fingerprint
    add_file(tmp_path, "registrations", [make_registration(1)])
    assert warehouse.fingerprint("registrations") != initial_fingerprint


def test_fingerprint_changes_when_file_is_overwritten_with_same_size(spark, tmp_path):
    file_path = tmp_path / "domain_list.parquet" / "loaded=1" / "part.parquet"
    file_path.parent.mkdir(parents=True)
    sizes, fingerprints = set(), set()
    for domain in ("a.test", "b.test"):
        pq.write_table(pa.table({"domain": [domain]}), file_path)
        sizes.add(file_path.stat().st_size)
        fingerprints.add(Warehouse(spark, tmp_path).fingerprint("domain_list"))
    assert (len(sizes), len(fingerprints)) == (1, 2)


@pytest.mark.parametrize(
    "wrong",
    [
        {"run_instant": datetime(2024, 1, 1)},
        {"window": timedelta(0)},
        {"app_token": ""},
        {"combo_slots": 0},
        {"train_fraction": 10},
        {"max_training_rows": 0},
    ],
)
def test_invalid_settings_are_rejected(wrong):
    with pytest.raises(ValueError, match=next(iter(wrong))):
        Settings(**wrong)


def test_materialize_writes_to_checkpoint_dir(spark):
    df = materialize(spark.range(5), "numbers")
    assert df.count() == 5
    assert all(
        get_checkpoint_folder(spark).removeprefix("file:") in path
        for path in df.inputFiles()
    )


def test_short_lived_scratch_deletes_only_its_own_files_on_exit(spark):
    before_df = materialize(spark.range(5), "lasting")
    with short_lived_scratch():
        scoped_df = materialize(before_df, "passing")
    after_df = materialize(before_df, "lasting")
    files_exist = [
        Folder(spark, df.inputFiles()[0]).exists()
        for df in (before_df, scoped_df, after_df)
    ]
    assert files_exist == [True, False, True]


def test_checkpoint_dir_is_required_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_folder(SimpleNamespace(conf={}, sparkContext=context))
    configured_spark = SimpleNamespace(
        conf={"spark.checkpoint.dir": "hdfs:///scratch"}, sparkContext=context
    )
    assert get_checkpoint_folder(configured_spark) == "hdfs:///scratch"


def test_readers_see_only_committed_rows(spark, tmp_path):
    store = Store(spark, tmp_path)
    original_df = store.publish("numbers", spark.range(2))
    staged_part = store.stage(spark.range(3))
    assert Store(spark, tmp_path).read("numbers").count() == 2

    store.commit({"numbers": staged_part}, reason="newer")
    reopened = Store(spark, tmp_path)
    assert (reopened.read("numbers").count(), reopened.notes) == (
        3,
        {"reason": "newer"},
    )
    assert original_df.count() == 2
    (superseded_path,) = reopened.superseded()
    assert spark.read.parquet(superseded_path).count() == 2


def test_store_opens_at_latest_version(spark, tmp_path):
    for version in range(10):
        store = Store(spark, tmp_path)
        assert store.version == version
        store.commit({})


def test_stale_writer_cannot_commit(spark, tmp_path):
    stale_store = Store(spark, tmp_path)
    Store(spark, tmp_path).commit({}, writer="quick")
    with pytest.raises(FileExistsError):
        stale_store.commit({}, writer="slow")
    assert Store(spark, tmp_path).notes == {"writer": "quick"}


def test_concurrent_publish_once_keeps_first_commit(spark, tmp_path):
    stale_store = Store(spark, tmp_path)
    assert (
        Store(spark, tmp_path).publish_once("numbers", lambda: spark.range(2)).count()
        == 2
    )
    assert stale_store.publish_once("numbers", lambda: spark.range(3)).count() == 2
    assert Store(spark, tmp_path).publish_once("numbers", pytest.fail).count() == 2


def test_reading_unknown_table_fails(spark, tmp_path):
    with pytest.raises(KeyError, match="scores"):
        Store(spark, tmp_path).read("scores")


def test_stage_by_includes_empty_partitions(spark, tmp_path):
    store = Store(spark, tmp_path)
    store.commit(
        store.stage_by(make_df(spark, day=["a", "a", "b"], n=[1, 2, 3]), "day", "abc")
    )
    values_by_day = {
        day: sorted(n for (n,) in store.read(day).collect()) for day in store.names()
    }
    assert values_by_day == {"a": [1, 2], "b": [3], "c": []}


def test_keyed_table_preserves_upserts_and_deletes_across_compaction(spark, tmp_path):
    store = Store(spark, tmp_path)
    table = KeyedTable(store, "t", ["key"], max_parts=3).create(
        "key BIGINT, value BIGINT"
    )
    expected = {}
    for changes in ({1: 10, 2: 20}, {2: 21, 3: 30}, {1: -1}, {1: 12, 3: -1}, {4: 40}):
        changes_df = make_df(spark, key=list(changes), value=list(changes.values()))
        store.commit(table.stage(changes_df, delete_where=changes_df.value < 0))
        table.compact()
        expected = {
            key: value for key, value in (expected | changes).items() if value >= 0
        }
        assert sorted(table.read().collect()) == sorted(expected.items())
        assert len(store.parts) <= 3
    assert table.read(only=make_df(spark, key=[2, 3, 9])).collect() == [(2, 21)]


def test_compacting_small_changes_does_not_rewrite_large_base_part(spark, tmp_path):
    store = Store(spark, tmp_path)
    table = KeyedTable(store, "t", ["id"]).create("id BIGINT")
    table.upsert(spark.range(1000))
    base_part = store.parts[store.names()[-1]]
    for row_id in range(18):
        changes_df = spark.range(row_id, row_id + 1, numPartitions=1)
        store.commit(table.stage(changes_df, delete_where=changes_df.id % 2 == 0))
        table.compact()
    assert base_part in store.parts.values() and len(store.parts) <= table.max_parts
    assert table.read().count() == 1000 - 9
