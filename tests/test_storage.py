"""Tests for the warehouse, scratch storage and the typed CSV loader."""

from __future__ import annotations

from pathlib import Path
from unittest.mock import Mock

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from monthwise.schemas import BUILD_INPUT_SCHEMAS, SchemaError
from monthwise.session import estimated_bytes
from monthwise.sources.compaction import compact
from monthwise.sources.csv_tables import (
    CsvError,
    compute_column_stats,
    load_csv_tables,
    read_csv,
)
from monthwise.sources.inputs import Inputs
from monthwise.sources.scratch import (
    SHARED_FOLDER_SETTING,
    Workspace,
    materialize,
    scratch_folder,
    scratch_table,
)
from tests.builders import (
    SimulatedCrash,
    CrashingWarehouse,
    company,
    csv_bytes,
    rate,
    submission,
    write_csv_inputs,
)
from tests.compare import assert_same_rows
from tests.messy import messy_tables


def collect_sorted_ids(df) -> list[int]:
    return sorted(row.id for row in df.collect())


def test_draft_commits_provide_snapshot_isolation(spark, warehouse):
    warehouse.publish("left", spark.range(1))
    previous_release = warehouse.current()
    draft = warehouse.draft()
    draft.replace("left", spark.range(2))
    draft.replace("right", spark.range(3))
    assert collect_sorted_ids(warehouse.read("left")) == [0]
    with pytest.raises(KeyError, match="right"):
        warehouse.read("right")

    draft.commit().create_views()
    assert (
        collect_sorted_ids(spark.table("left")),
        collect_sorted_ids(warehouse.read("right")),
    ) == ([0, 1], [0, 1, 2])
    assert collect_sorted_ids(previous_release.read("left")) == [0]
    assert [release.number for release in warehouse.history()] == [1, 2]


def test_second_concurrent_commit_fails(spark, warehouse):
    stale_draft = warehouse.draft()
    stale_draft.replace("table", spark.range(5))
    warehouse.publish("table", spark.range(1))
    with pytest.raises(FileExistsError):
        stale_draft.commit()
    assert collect_sorted_ids(warehouse.read("table")) == [0]


def test_partition_overwrite_preserves_other_partitions(spark, warehouse):
    draft = warehouse.draft()
    draft.put_many("table", range(3), spark.range(6), F.col("id") % 3)
    unchanged_folder = draft.folders("table")["2"]
    draft.put_many("table", [0, 1], spark.range(30, 31), F.col("id") % 3)
    release = draft.commit()
    assert collect_sorted_ids(release.read("table")) == [2, 5, 30]
    assert release.folders("table")["2"] == unchanged_folder
    assert collect_sorted_ids(release.read("table", [1])) == []


def test_partition_schema_must_match_table_schema(spark, warehouse):
    draft = warehouse.draft()
    draft.put("table", "first", spark.range(1))
    with pytest.raises(SchemaError):
        draft.put("table", "second", spark.range(1).toDF("other"))


def test_scratch_tables_use_shared_folder_and_are_deleted_on_context_exit(spark):
    shared_folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or ""
    assert all(
        f"{shared_folder}/monthwise-test-" in path
        for path in materialize(spark.range(3), "test").inputFiles()
    )
    with scratch_table(spark, spark.range(3), "test") as df:
        files = [Path(path.removeprefix("file://")) for path in df.inputFiles()]
        assert files and all(path.exists() for path in files)
    assert not any(path.exists() for path in files)


def test_csv_round_trip_preserves_values(warehouse, tmp_path):
    tables = {**messy_tables(seed=2), "kpi_overrides": []}
    tables["companies"] += [
        company(
            "#HASH",
            company_name='back\\slash \\" and\rreturn',
            sector="007",
            fund="null",
        )
    ]
    loaded = load_csv_tables(write_csv_inputs(tmp_path, **tables), warehouse)
    for table, schema in BUILD_INPUT_SCHEMAS.items():
        assert loaded.read(table).dtypes == list(schema.items())
        expected = [
            [None if row.get(name) == "" else row.get(name) for name in schema]
            for row in tables[table]
        ]
        assert_same_rows(loaded.read(table), expected)

    stats = {
        (row.table_name, row.column_name): row[2:]
        for row in compute_column_stats(loaded).collect()
    }
    assert stats["currency_aliases", "raw_currency"] == (3, 0, 2, 5)
    assert stats["kpi_overrides", "metric"] == (0, 0, 0, 0)
    assert stats["kpi_overrides", "corrected_value"] == (0, 0, 0, None)


# Each function deliberately corrupts the contents of a valid CSV file.
CORRUPTIONS = {
    "swapped columns": lambda content: content.replace(b"revenue,arr", b"arr,revenue"),
    "header in capitals": lambda content: content.replace(b"revenue,", b"REVENUE,"),
    "text for a number": lambda content: content.replace(b",1200,", b",n/a,"),
    "extra cell": lambda content: content.replace(b",1200,", b",1,200,"),
    "unclosed quote": lambda content: content.replace(b",2025-02-07", b',"2025-02-07'),
    "zero bytes": lambda content: b"",
    "invalid byte": lambda content: content.replace(b"GBP", b"\xa3"),
    "not a number": lambda content: content.replace(b",1.0,", b",NaN,"),
    "number with a suffix": lambda content: content.replace(b",1.0,", b",1d,"),
}


@pytest.mark.parametrize("corruption", CORRUPTIONS)
def test_malformed_csv_fails_load_and_preserves_previous_release(
    warehouse, tmp_path, corruption
):
    folder = write_csv_inputs(tmp_path, kpi_monthly=[submission("ALPHAA", "2025-01")])
    load_csv_tables(folder, warehouse, ["kpi_monthly"])
    path = tmp_path / "kpi_monthly.csv"
    path.write_bytes(CORRUPTIONS[corruption](path.read_bytes()))
    with pytest.raises(CsvError, match="kpi_monthly.csv"):
        load_csv_tables(folder, warehouse, ["companies", "kpi_monthly"])
    assert warehouse.read("kpi_monthly").first().arr == 1200
    assert "companies" not in warehouse.current()


def test_large_csv_is_read_in_parallel_and_preserves_multiline_values(spark, tmp_path):
    rates = [
        rate("2025-01", "EUR", float(n), rate_source=f"one\r\ntwo\n{'x' * 1000}")
        for n in range(3500)
    ]
    (tmp_path / "fx_rates_monthly.csv").write_bytes(
        csv_bytes("fx_rates_monthly", rates, lineterminator="\r\n")
    )
    loaded = read_csv(spark, str(tmp_path), "fx_rates_monthly", chunk_bytes=200_000)
    assert_same_rows(loaded, [tuple(row.values()) for row in rates])
    assert len(loaded.inputFiles()) > 1


def test_scratch_storage_requires_shared_folder_on_cluster():
    mock_spark = Mock(
        **{
            "conf.get.return_value": None,
            "sparkContext.getCheckpointDir.return_value": None,
        }
    )
    mock_spark.sparkContext.master = "yarn"
    with pytest.raises(RuntimeError, match=SHARED_FOLDER_SETTING):
        scratch_folder(mock_spark, "test")


def test_workspace_deletes_intermediate_files_and_retains_results(spark):
    with Workspace(spark, "test") as workspace:
        intermediate = workspace.store(spark.range(3))
        files = intermediate.inputFiles()
        result = workspace.keep(intermediate.distinct())
    assert not any(Path(path.removeprefix("file://")).exists() for path in files)
    assert collect_sorted_ids(result) == [0, 1, 2]


def test_compaction_is_crash_safe_and_deletes_only_current_run_files(
    spark, warehouse, tmp_path
):
    for number in range(5):
        draft = warehouse.draft()
        draft.append("table", spark.range(number, number + 1, numPartitions=1))
        draft.commit()
    previous_run_folder = (
        tmp_path / "ware house" / "data" / "table" / "of-an-earlier-run"
    )
    spark.range(1, numPartitions=1).write.parquet(str(previous_run_folder))
    with pytest.raises(SimulatedCrash):
        compact(CrashingWarehouse(warehouse), "table")
    assert collect_sorted_ids(warehouse.read("table")) == [0, 1, 2, 3, 4]

    assert compact(warehouse, "table") == (7, 2, [f"file:{previous_run_folder}"])
    compacted = warehouse.current()
    assert previous_run_folder.exists() and list(compacted.folders("table")) == ["1..5"]
    assert (
        collect_sorted_ids(compacted.read("table"))
        == collect_sorted_ids(compacted.read("table", [3]))
        == [0, 1, 2, 3, 4]
    )
    assert (
        compact(warehouse, "table").files_after == 2
        and warehouse.current().number == compacted.number
    )


def test_schema_is_revalidated_after_file_is_overwritten(spark, messy_folder, tmp_path):
    rates = pq.read_table(f"{messy_folder}/fx_rates_monthly.parquet")
    path = tmp_path / "fx_rates_monthly.parquet"
    pq.write_table(rates, path)
    assert Inputs.from_folder(spark, str(tmp_path)).fx_rates_monthly.count() == len(
        rates
    )
    pq.write_table(rates.rename_columns({"rate": "fare"}), path)
    with pytest.raises(SchemaError, match="rate"):
        Inputs.from_folder(spark, str(tmp_path)).table("fx_rates_monthly")


def test_stored_tables_are_smaller_than_default_parquet(spark, tmp_path, warehouse):
    df = spark.range(50_000, numPartitions=1).selectExpr(
        "format_string('PC-%08d', pmod(hash(id), 1000000)) AS code"
    )
    df.write.parquet(str(tmp_path / "plain"))
    baseline_bytes = estimated_bytes(spark.read.parquet(str(tmp_path / "plain")))
    for stored in (warehouse.write("table", df).rows, materialize(df, "table")):
        assert estimated_bytes(stored) < 0.75 * baseline_bytes


def test_column_stats_count_numeric_values_without_casting_to_string(
    models_of, warehouse, capsys
):
    submissions = [
        submission("ÄB", "2025-01", gross_churn_pct=churn)
        for churn in (0.0, -0.0, 1.5, None)
    ]
    inputs = models_of(kpi_monthly=submissions).inputs
    draft = warehouse.draft()
    for table in BUILD_INPUT_SCHEMAS:
        draft.replace(table, inputs.table(table))
    stats = compute_column_stats(draft)
    stats.explain()
    assert "as string" not in capsys.readouterr().out
    actual = {
        row.column_name: row[2:]
        for row in stats.collect()
        if row.table_name == "kpi_monthly"
    }
    assert (actual["gross_churn_pct"], actual["company_code"]) == (
        (4, 1, 2, None),
        (4, 0, 1, 12),
    )
