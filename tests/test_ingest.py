"""Tests for landing, validating and loading delivered files. The malformed files are synthetic test data."""

from __future__ import annotations

import csv
import hashlib
import io
from datetime import date, datetime
from itertools import product
from random import Random

import pyarrow as pa
import pytest
from pyspark.errors import PythonException
from pyspark.sql import functions as F

from monthwise.definitions import get_sql_definition
from monthwise.ingest import transfer
from monthwise.ingest.assurance import (
    count_deliveries_by_checksum,
    check_freshness,
    summarize_loads,
    reconcile,
)
from monthwise.ingest.changes import merge_company_history
from monthwise.ingest.landing import CHUNK_BYTES, LandingFolder
from monthwise.ingest.queries import raw_submission_rows, reconcile_raw_load
from monthwise.ingest.raw_layer import RawLayer, load_files
from monthwise.ingest.records import (
    count_records,
    has_column_count,
    try_split_lines,
    lines_have_column_count,
    split_records,
)
from monthwise.ingest.validation import validate_files
from monthwise.schemas import EXTRACT_SCHEMAS, SUBMISSION_COLUMNS
from monthwise.sources.inputs import Inputs
from tests.builders import (
    SimulatedCrash,
    CrashingWarehouse,
    company,
    csv_bytes,
    delivery,
    rate,
    submission,
)
from tests.compare import assert_matches_sql, assert_same_rows, rows_of

RATES = "fx_rates_monthly"
HEADER = b"month,from_ccy,to_ccy,rate,rate_source"


@pytest.fixture
def files_of(models_of):
    return lambda *deliveries: models_of(
        extract_files=list(deliveries)
    ).inputs.extract_files


@pytest.fixture
def landing(spark, tmp_path):
    return LandingFolder(spark, str(tmp_path / "landing zone"))


def parse(content: bytes) -> list[list[str | None]]:
    """Parse file content into records with Python's standard CSV reader."""
    records = csv.reader(io.StringIO(content.decode("utf-8-sig"), newline=""))
    return [[cell or None for cell in record] for record in records if record]


def test_file_validation_results(files_of):
    all_columns = list(EXTRACT_SCHEMAS[RATES])
    cases = {
        HEADER: ("ok", 0, [], []),
        b"\xef\xbb\xbf\r\n"
        + HEADER
        + b"\r\n\r\n1,2,3,4,5\r\n\n,,,,": ("ok", 2, [], []),
        b'"month"'
        + HEADER[5:]
        + b'\n"a,b","c""d","e\n\nf",5" disk,\r': ("ok", 1, [], []),
        b"": ("bad_header", None, all_columns, []),
        b"x,"
        + HEADER.replace(b"to_ccy", b"TO_CCY")
        + b",x\n1": ("bad_header", None, ["to_ccy"], ["x", "TO_CCY", "x"]),
        HEADER.replace(b"from_ccy,to_ccy", b"to_ccy,from_ccy"): (
            "bad_header",
            None,
            [],
            [],
        ),
        HEADER + b"\n1,2,3,4": ("bad_row", None, [], []),
        HEADER + b"\n1,2,3,4,5,\n": ("bad_row", None, [], []),
        HEADER + b"\n \n": ("bad_row", None, [], []),
        HEADER + b'\n1,2,3,4,"5""\n': ("bad_row", None, [], []),
        b"wrong\n1,2,\xa3": ("not_utf8", None, None, None),
        HEADER + b"\n1,2,3,4,\xed\xa0\x80": ("not_utf8", None, None, None),
    }
    validated_df = validate_files(
        files_of(
            *(delivery(f"{n:02d}", RATES, content) for n, content in enumerate(cases))
        )
    )
    actual_df = validated_df.orderBy("file_name").select(
        "verdict", "row_count", "missing_columns", "extra_columns"
    )
    assert rows_of(actual_df) == list(cases.values())


def test_large_files_and_cells_do_not_overflow_stack(files_of):
    content = (
        HEADER
        + b'\n1,2,3,4,"'
        + b'say ""hi"",\n' * 100_000
        + b'"\n'
        + b'1,"2",3,4,5\r\n' * 100_000
    )
    assert (
        validate_files(files_of(delivery("long", RATES, content))).first().row_count
        == 100_001
    )


def test_line_splitting_matches_regex_parsing_for_all_short_inputs(spark, monkeypatch):
    texts_df = spark.createDataFrame(
        pa.table({"text": list(map("".join, product(["", *'a,"\r\n'], repeat=6)))})
    )
    text = F.col("text")
    lines = try_split_lines(text)
    monkeypatch.setattr("monthwise.ingest.records.MAX_LINEWISE_BYTES", -1)
    line_result = F.struct(
        lines,
        F.array_size(lines),
        *(lines_have_column_count(lines, width) for width in (1, 2, 3)),
    )
    regex_result = F.struct(
        split_records(text),
        count_records(text),
        *(has_column_count(text, width) for width in (1, 2, 3)),
    )
    assert (
        rows_of(texts_df.where(lines.isNotNull() & (line_result != regex_result))) == []
    )
    assert rows_of(texts_df.where(lines.isNull() & ~text.contains('"'))) == []
    quoted_df = texts_df.where(text.isin('"a"\r\n,', '"\n"')).select(text, lines)
    assert dict(rows_of(quoted_df)) == {'"a"\r\n,': ['"a"', ","], '"\n"': None}


def test_large_load_partition_count_is_multiple_of_core_count(spark, landing):
    cores = spark.sparkContext.defaultParallelism
    files = landing.open(
        spark.range(cores * 128 + 130).selectExpr(
            "string(id) AS file_name", "1048576L AS size_bytes"
        )
    )
    assert files.read(files.chunks()).rdd.getNumPartitions() % cores == 0


@pytest.mark.parametrize("chunk_bytes", [7, 150, CHUNK_BYTES])
def test_load_result_is_independent_of_chunk_size(
    spark, tmp_path, warehouse, files_of, chunk_bytes
):
    rng = Random(chunk_bytes)
    tokens = [
        "a",
        "é",
        "\N{GRINNING FACE}",
        " ",
        ",",
        '"',
        "\n",
        "\r\n",
        "\n\n",
        "\N{ZERO WIDTH NO-BREAK SPACE}",
    ]

    def make_cell() -> str:
        text = "".join(rng.choices(tokens, k=rng.randrange(6)))
        return rng.choice(
            ['"' + text.replace('"', '""') + '"', "007", "", '5" disk', '"ab"c"d']
        )

    def make_file() -> bytes:
        lines = [
            ",".join(make_cell() for _ in range(5)) + rng.choice(["\n", "\r\n", "\n\n"])
            for _ in range(40)
        ]
        prefix = rng.choice([b"", b"\xef\xbb\xbf"]) + b"\n" * rng.choice([0, 20])
        return prefix + HEADER + b"\n" + "".join(lines).encode()

    valid_files = {f"sound{n}": make_file() for n in range(6)}
    invalid_suffixes = {
        "unclosed": b'1,2,3,4,"5\n' + b"1,2,3,4,5\n" * 50,
        "narrow": b"1,2",
        "bytes": b"\xff",
    }
    invalid_files = {
        name: make_file() + suffix for name, suffix in invalid_suffixes.items()
    }
    landing = LandingFolder(spark, str(tmp_path / "landing"), chunk_bytes)
    contents = {**valid_files, **invalid_files, "twin": valid_files["sound0"]}
    landing.deliver(
        files_of(
            *(delivery(name, RATES, content) for name, content in contents.items())
        )
    )
    raw = load_files(landing, warehouse)

    assert_same_rows(
        raw.rows(RATES).select("_file_name", "_row_number", *EXTRACT_SCHEMAS[RATES]),
        [
            (name, n, *record)
            for name, content in valid_files.items()
            for n, record in enumerate(parse(content))
            if n
        ],
    )
    assert_same_rows(
        raw.ledger()
        .where("outcome <> 'loaded'")
        .select("file_name", "verdict", "duplicate_of", F.isnotnull("alert")),
        [
            ("unclosed", "bad_row", None, True),
            ("narrow", "bad_row", None, True),
            ("bytes", "not_utf8", None, True),
            ("twin", "ok", "sound0", False),
        ],
    )
    if chunk_bytes < CHUNK_BYTES:
        chunks_df = landing.open(landing.manifest()).chunks()
        assert chunks_df.groupBy("file_name").count().agg(F.min("count")).first()[0] > 3


def test_duplicate_content_is_skipped_regardless_of_chunk_size(
    spark, tmp_path, monkeypatch, warehouse, files_of
):
    monkeypatch.setattr("monthwise.ingest.landing.DIGEST_BYTES", 64)
    rates = [rate("2025-01", "EUR", float(n)) for n in range(20)]
    for name, chunk_bytes, rows in (
        ("a", 50, rates),
        ("b", CHUNK_BYTES, rates),
        ("c", 170, rates[::-1]),
    ):
        landing = LandingFolder(spark, str(tmp_path / "landing"), chunk_bytes)
        landing.deliver(files_of(delivery(name, RATES, rows)))
        raw = load_files(landing, warehouse)
    assert_same_rows(
        raw.ledger().select("file_name", "outcome"),
        [("a", "loaded"), ("b", "skipped"), ("c", "loaded")],
    )


def test_load_outcomes_and_alerts_for_incomplete_and_redelivered_files(
    tmp_path, landing, warehouse, files_of
):
    folder = tmp_path / "landing zone" / "files"
    names = ["mended", "same", "changed", "short", "lost"]
    contents = {
        name: csv_bytes(RATES, [rate("2025-01", "EUR", 0.8, rate_source=name)])
        for name in names
    }
    landing.deliver(
        files_of(
            *(
                delivery(name, RATES, file)
                for name, file in (contents | {"mended": b"bad"}).items()
            )
        )
    )
    (folder / "short").write_bytes(HEADER)
    (folder / "lost").unlink()
    load_files(landing, warehouse)

    contents["changed"] += b"2025-02,EUR,GBP,0.9,x\n"
    for name in names[:3]:
        (folder / name).write_bytes(contents[name])
    landing.deliver(
        files_of(
            *(delivery(name, RATES, contents[name], "2026-09-11") for name in names[:3])
        )
    )
    ledger_df = load_files(landing, warehouse).ledger_with_row_counts()
    assert_same_rows(
        ledger_df.select(
            "load_number",
            "file_name",
            "verdict",
            "outcome",
            F.isnotnull("alert"),
            "rows_loaded",
        ),
        [
            (1, "mended", "bad_header", "rejected", True, 0),
            (1, "same", "ok", "loaded", False, 1),
            (1, "changed", "ok", "loaded", False, 1),
            (1, "short", "incomplete", "rejected", True, 0),
            (1, "lost", "incomplete", "rejected", True, 0),
            (2, "mended", "ok", "loaded", False, 1),
            (2, "same", "ok", "skipped", False, 0),
            (2, "changed", "ok", "rejected", True, 0),
        ],
    )


def test_landing_supports_special_characters_in_file_names(
    tmp_path, landing, warehouse, files_of
):
    names = [
        "_hidden.csv",
        ".dot.csv",
        "a b%20c.csv",
        "10:30.csv",
        "x[1]*.csv",
        "räte.csv.gz",
    ]
    contents = {
        name: csv_bytes(RATES, [rate("2025-01", "EUR", 0.8, rate_source=name)])
        for name in names
    }
    landing.deliver(
        files_of(
            *(delivery(name, RATES, content) for name, content in contents.items())
        )
    )
    assert {
        path.name: path.read_bytes()
        for path in (tmp_path / "landing zone" / "files").iterdir()
    } == contents
    assert_same_rows(
        load_files(landing, warehouse)
        .rows(RATES)
        .select("_file_name", "rate_source", "_file_checksum"),
        [
            (name, name, hashlib.sha256(content).hexdigest())
            for name, content in contents.items()
        ],
    )


def test_landing_rejects_overwrites_and_path_traversal(landing, files_of):
    landing.deliver(files_of(delivery("rates", RATES, HEADER)))
    for name, expected_error in (
        ("rates", "other content"),
        ("../rates", "not the name of a file"),
    ):
        with pytest.raises(PythonException, match=expected_error):
            landing.deliver(files_of(delivery(name, RATES, HEADER + b"\n")))


def test_loads_append_skip_duplicate_files_and_recover_from_crash(
    landing, warehouse, files_of
):
    rows = [submission("ALPHAA", "2025-01")] * 2
    original = delivery("july", "kpi_monthly", rows, "2026-07-10")
    landing.deliver(files_of(original))
    load_files(landing, warehouse)

    backdated_copy = delivery("copy", "kpi_monthly", rows, "2026-06-10", feed_id=2)
    landing.deliver(
        files_of(
            original,
            backdated_copy,
            delivery("august", "kpi_monthly", rows * 2, "2026-08-10"),
        )
    )
    with pytest.raises(SimulatedCrash):
        load_files(landing, CrashingWarehouse(warehouse))
    assert RawLayer(warehouse.current()).rows("kpi_monthly").count() == 2

    raw = load_files(landing, warehouse)
    assert_same_rows(
        raw.ledger_with_row_counts().select(
            "file_name", "outcome", "duplicate_of", "rows_loaded"
        ),
        [
            ("july", "loaded", None, 2),
            ("copy", "skipped", "july", 0),
            ("august", "loaded", None, 4),
        ],
    )
    assert_same_rows(
        summarize_loads(raw).drop("table_name"),
        [(date(2026, 7, 10), 1, 2, 0), (date(2026, 8, 10), 1, 4, 0)],
    )
    assert_same_rows(
        count_deliveries_by_checksum(raw).drop("table_name", "verdict"),
        [("copy", 2, 1, 2), ("august", 1, 1, 4)],
    )
    assert load_files(landing, warehouse).release.number == raw.release.number


def test_raw_table_matches_sample_files(spark, data_root):
    folder = str(data_root / "sf0.001")
    raw_df = raw_submission_rows(spark, folder)
    loaded_names = {
        name for (name,) in raw_df.select("_file_name").distinct().collect()
    }
    files = [
        file
        for file in Inputs.from_folder(spark, folder).extract_files.collect()
        if file.file_name in loaded_names
    ]
    assert len(files) > 1
    assert_same_rows(
        raw_df.select(
            "_file_name", "_extract_date", "_row_number", *SUBMISSION_COLUMNS
        ),
        [
            (file.file_name, file.extract_date, row_number, *cells)
            for file in files
            for row_number, cells in enumerate(parse(file.content)[1:], start=1)
        ],
    )
    assert raw_df.select(
        "_file_checksum", "_loaded_at"
    ).dropna().distinct().count() == len(files)


def test_raw_load_reconciles_with_source_files(spark, messy_folder):
    contents = dict(
        rows_of(
            Inputs.from_folder(spark, messy_folder).extract_files.select(
                "file_name", "content"
            )
        )
    )
    results = reconcile_raw_load(spark, messy_folder).collect()
    assert results
    for row in results:
        header, *records = parse(contents[row.file_name])
        non_empty_cells = [
            cell.encode()
            for record in records
            if (cell := record[header.index(row.column_name)])
        ]
        actual = (
            row.source_rows,
            row.loaded_rows,
            row.filled_cells,
            row.cell_bytes,
            row.is_match,
        )
        assert actual == (
            len(records),
            len(records),
            len(non_empty_cells),
            sum(map(len, non_empty_cells)),
            True,
        )


def test_reconciliation_detects_modified_cell(landing, warehouse, files_of):
    header_only = delivery("none", "companies", [])
    landing.deliver(
        files_of(delivery("rates", RATES, [rate("2025-01", "eur", 0.8)]), header_only)
    )
    raw_df = load_files(landing, warehouse).rows(RATES)
    warehouse.publish(
        f"raw_{RATES}", raw_df.withColumn("from_ccy", F.upper("from_ccy"))
    )
    results = reconcile(landing, RawLayer(warehouse.current())).collect()
    assert len(results) == 15
    assert [
        (row.file_name, row.column_name) for row in results if not row.is_match
    ] == [("rates", "from_ccy")]


def test_freshness_counts_only_valid_non_empty_files(files_of):
    rows = [submission("ALPHAA", "2025-01")]
    files_df = files_of(
        delivery(
            "may",
            "kpi_monthly",
            rows,
            "2026-06-10",
            delivered_at=datetime(2026, 6, 12, 23, 59),
        ),
        delivery(
            "june",
            "kpi_monthly",
            rows,
            "2026-07-10",
            delivered_at=datetime(2026, 7, 13),
        ),
        delivery("july", "kpi_monthly", [], "2026-08-10"),
        delivery("august", "companies", [company("ALPHAA")], "2026-09-10"),
    )
    statuses_df = (
        check_freshness(files_df, validate_files(files_df))
        .orderBy("period_month")
        .select("status")
    )
    assert rows_of(statuses_df) == [("on_time",), ("late",), ("overdue",), ("pending",)]


def test_company_history_is_independent_of_arrival_order(
    spark, messy_folder, landing, warehouse
):
    files_df = Inputs.from_folder(spark, messy_folder).extract_files
    # Bucket by content hash so duplicate files arrive together and the same copy is loaded as in a single load.
    bucket = F.pmod(F.xxhash64("content"), F.lit(3))
    for bucket_id in range(3):
        landing.deliver(files_df.where(bucket == bucket_id))
        raw = load_files(landing, warehouse)
        history_df = merge_company_history(raw, warehouse)
    assert_matches_sql(
        history_df, get_sql_definition("company_master_history"), messy_folder
    )
    assert_same_rows(
        merge_company_history(RawLayer(warehouse.current()), warehouse), history_df
    )


def test_delivery_sends_small_arrow_batches_to_python(
    spark, tmp_path, monkeypatch, models_of
):
    def reject_large_batches(_folder, batches):
        for batch in batches:
            if batch.nbytes > 2 << 20:
                raise MemoryError(batch.nbytes)
            yield batch.drop_columns(["content"])

    monkeypatch.setattr(transfer, "write_files", reject_large_batches)
    monkeypatch.setattr("monthwise.ingest.landing.spread", lambda df: df.coalesce(1))
    files = [delivery(f"{n}.csv", RATES, b"x" * 100_000) for n in range(60)]
    landing = LandingFolder(spark, str(tmp_path / "landing"))
    landing.deliver(models_of(extract_files=files).inputs.extract_files)
    assert landing.manifest().count() == 60


def assert_read_in_small_batches(folder, digest_bytes: int | None) -> None:
    files = [
        {"file_name": f"{n}.csv", "size_bytes": 100_000, "start": 0, "stop": 100_000}
        for n in range(60)
    ]
    for file in files:
        (folder / file["file_name"]).write_bytes(b"x" * 100_000)
    batches = list(
        transfer.read_ranges(
            folder.as_uri(), digest_bytes, iter([pa.RecordBatch.from_pylist(files)])
        )
    )
    assert max(batch.nbytes for batch in batches) < 2 << 20
    assert [
        len(content.as_py()) for batch in batches for content in batch["content"]
    ] == [100_000] * 60


def test_read_ranges_yields_small_batches_with_digests(tmp_path):
    assert_read_in_small_batches(tmp_path, 1 << 20)


def test_read_ranges_yields_small_batches_without_digests(tmp_path):
    assert_read_in_small_batches(tmp_path, None)
