"""Scalability tests for physical query plans and data skew handling."""

from __future__ import annotations

import re
from functools import partial
from itertools import product
from random import Random

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from monthwise import session
from monthwise.cli import QUERIES
from monthwise.config import DEFAULT_CONFIG
from monthwise.ingest.records import unquote
from monthwise.operators.lookups import (
    join_skewed,
    lookup_join,
    semi_join,
    anti_join,
    add_salt,
    required_salt_buckets,
)
from monthwise.operators.staging import find_new_submissions
from monthwise.operators.versions import repartition_by_company
from monthwise.plans.models import Models
from monthwise.profiling.submissions import churn_units, restatements
from monthwise.session import HOT_GROUP_SETTING, setting
from monthwise.sources.literals import literal_table
from tests.builders import company, months, review, submission
from tests.compare import assert_same_rows
from tests.usage import usage_of


@pytest.fixture
def plan_of(capsys):
    def explain(df: DataFrame) -> str:
        df.explain()
        return capsys.readouterr().out

    return explain


@pytest.fixture
def nothing_is_small(spark):
    """Disable automatic broadcast joins and lower the hot-key threshold so small groups trigger skew handling."""
    with setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"), setting(
        spark, HOT_GROUP_SETTING, "3"
    ):
        yield


def largest_partition_share(df: DataFrame) -> float:
    """Return the fraction of rows in the largest partition."""
    partitions = (
        df.withColumn("partition", F.spark_partition_id())
        .toArrow()["partition"]
        .to_pandas()
    )
    return partitions.value_counts(normalize=True).max()


def test_fact_plan_reuses_company_partitioning(spark, messy_folder, plan_of):
    plan = plan_of(
        Models.from_folder(spark, messy_folder, DEFAULT_CONFIG).company_kpi_monthly
    )
    shuffles = [
        re.sub(r"#\d+", "", keys)
        for keys in re.findall(r"Exchange hashpartitioning\((.*?), \d+\)", plan)
    ]
    # Companies and latest versions shuffle on company_id; versions and the small corrections table on composite keys.
    assert shuffles.count("company_id") == 2
    assert len([keys for keys in shuffles if keys.startswith("company_id, ")]) == 2
    assert not re.search("Cartesian|NestedLoop|SinglePartition|Python|_salt", plan)


def test_status_report_prunes_unused_windows(spark, messy_folder, plan_of):
    assert "Window" not in plan_of(QUERIES["company_month_status"](spark, messy_folder))


@pytest.mark.usefixtures("nothing_is_small")
def test_joins_respect_broadcast_threshold(spark, messy_folder, plan_of):
    assert "Broadcast" not in plan_of(
        Models.from_folder(spark, messy_folder, DEFAULT_CONFIG).portfolio_kpi_monthly
    )


@pytest.mark.usefixtures("nothing_is_small")
def test_hot_submission_key_is_distributed_across_partitions(spark, models_of):
    models = models_of(
        companies=[company("LOUDLY")],
        kpi_overrides=[review("loudly", "2025-01", "arr", 5.0)],
        kpi_monthly=[
            submission("LOUDLY", "2025-01", revenue=revenue) for revenue in range(3000)
        ],
    )
    with setting(spark, "spark.sql.adaptive.enabled", "false"), setting(
        spark, "spark.sql.shuffle.partitions", "32"
    ):
        assert largest_partition_share(models.staged_submissions) < 0.25
        assert largest_partition_share(models.versioned_submissions) < 0.34


@pytest.mark.usefixtures("nothing_is_small")
def test_aqe_splits_skewed_partitions_in_salted_join(spark, plan_of):
    df = add_salt(
        spark.range(200_000, numPartitions=8).selectExpr(
            "0L AS key", "xxhash64(id) AS n"
        ),
        ["n"],
    )
    lookup = spark.range(10).groupBy(F.col("id").alias("key")).count()
    with (
        setting(spark, "spark.sql.shuffle.partitions", "64"),
        setting(
            spark, "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "20k"
        ),
        setting(spark, "spark.sql.adaptive.advisoryPartitionSizeInBytes", "20k"),
    ):
        joined = lookup_join(df, lookup, ["key"])
        assert joined.toArrow().num_rows == 200_000
        assert "skew=true" in plan_of(joined)


@pytest.mark.usefixtures("nothing_is_small")
def test_salting_preserves_join_results(spark):
    df = literal_table(
        spark, {"key": "string", "n": "int"}, product(["a", "b", None], range(40))
    )
    lookup = literal_table(
        spark,
        {"key": "string", "low": "int"},
        [("a", 10), ("a", 30), ("c", 0), (None, 0)],
    )
    in_range = F.col("n") >= F.col("low")
    unsalted = df.join(
        lookup.withColumnRenamed("key", "other"),
        F.expr("key = other") & in_range,
        "left",
    )
    assert_same_rows(
        lookup_join(add_salt(df, ["n"]), lookup, ["key"], where=in_range).drop("_salt"),
        unsalted.drop("other"),
    )
    assert_same_rows(semi_join(df, lookup, ["key"]), df.where("key = 'a'"))
    assert_same_rows(
        anti_join(df, lookup, ["key"]), df.where("key IS DISTINCT FROM 'a'")
    )


@pytest.mark.usefixtures("nothing_is_small")
def test_skewed_join_salts_only_hot_keys(spark):
    df = spark.range(3000).selectExpr("if(id % 3 = 0, 0, id) AS key", "id AS n")
    lookup = spark.range(2000).selectExpr("id AS key", "-id AS value")
    with setting(spark, "spark.sql.adaptive.enabled", "false"), setting(
        spark, "spark.sql.shuffle.partitions", "32"
    ):
        joined = join_skewed(df, lookup, ["key"], "left", slice_rows=50)
        assert largest_partition_share(joined) < 0.12
        assert_same_rows(joined, df.join(lookup, "key", "left"))


@pytest.mark.usefixtures("nothing_is_small")
def test_lookup_rows_are_replicated_only_for_hot_keys(spark):
    df = spark.range(3000).selectExpr(
        "if(id % 3 = 0, 0, nullif(id, 7)) AS key", "id AS n"
    )
    lookup = spark.range(2000).selectExpr("id AS key", "-id AS value")
    salt_buckets = required_salt_buckets(df, ["key"])
    assert_same_rows(
        lookup.select("key", salt_buckets.alias("copies")).where("copies != 1"),
        [(0, 334)],
    )
    with setting(spark, "spark.sql.adaptive.enabled", "false"), setting(
        spark, "spark.sql.shuffle.partitions", "32"
    ):
        joined = lookup_join(
            add_salt(df, ["n"]), lookup, ["key"], slices=salt_buckets
        ).drop("_salt")
        assert largest_partition_share(joined) < 0.08
        assert_same_rows(joined, df.join(lookup, "key", "left"))


@pytest.mark.usefixtures("nothing_is_small")
def test_hot_key_counts_reuse_subquery_and_deduplication_shuffle(
    spark, messy_folder, plan_of
):
    staged = Models.from_folder(spark, messy_folder, DEFAULT_CONFIG).staged_submissions
    staged.toArrow()
    plan = plan_of(staged)
    assert "ReusedSubquery" in plan and re.search(
        r"ReusedExchange \[[^]]*source_extract_date", plan
    )


@pytest.mark.usefixtures("nothing_is_small")
def test_find_new_submissions_uses_one_shuffle(models_of, plan_of):
    old = submission(None, "2025-01", revenue=None)
    new = submission(None, "2025-01", revenue=1)
    stored, batch = (
        models_of(kpi_monthly=rows).inputs.kpi_monthly
        for rows in ([old], [old, new, new])
    )
    new_submissions = find_new_submissions(batch, stored)
    assert plan_of(new_submissions).count("Exchange") == 1
    assert_same_rows(new_submissions, batch.where("revenue = 1").distinct())


def test_calendar_partitioning_accounts_for_month_expansion(monkeypatch, models_of):
    models = models_of(companies=[company(f"CO{number:04d}") for number in range(500)])
    monkeypatch.setattr(
        session,
        "STORED_BYTES_PER_TASK",
        session.estimated_bytes(models.inputs.companies),
    )
    assert largest_partition_share(models.company_months) < 0.1


def test_profiles_do_not_shuffle_metrics_of_unflagged_rows(spark, models_of):
    keys = product(range(50), months("2024-09", "2026-08"))
    rows = [
        submission(f"CO{code}", month, gross_churn_pct=1 + n / 1000)
        for n, (code, month) in enumerate(keys)
    ]
    submissions = models_of(kpi_monthly=rows).inputs.kpi_monthly
    with usage_of(spark) as usage:
        assert (
            restatements(submissions).collect()
            == churn_units(submissions, DEFAULT_CONFIG).collect()
            == []
        )
    assert usage.shuffled_rows < 1.2 * len(rows)


def test_staged_metrics_are_stored_only_when_different_from_raw(spark, messy_folder):
    models = Models.from_folder(spark, messy_folder, DEFAULT_CONFIG)
    staged = models.staged_once().staged_submissions
    assert_same_rows(staged, models.staged_submissions)
    stored = spark.read.parquet(*staged.inputFiles())
    assert (
        stored.where("revenue IS NOT NULL").count()
        == staged.where("NOT revenue <=> raw_revenue").count()
    )


def test_repartition_by_company_preserves_rows_and_reduces_shuffle_bytes(
    spark, models_of, messy_folder, warehouse
):
    messy = QUERIES["versioned_submissions"](spark, messy_folder).where("is_latest")
    assert_same_rows(repartition_by_company(messy), messy)

    codes = [f"CO{number:04d}" for number in range(100)]
    random_int = partial(Random(1).randrange, 10**7)
    keys = product(codes, months("2024-09", "2026-08"))
    rows = [
        submission(
            *key, revenue=random_int(), arr=random_int(), headcount=random_int() % 500
        )
        for key in keys
    ]
    versions = models_of(
        companies=list(map(company, codes)), kpi_monthly=rows
    ).versioned_submissions
    latest = warehouse.publish("versions", versions).coalesce(1)
    with usage_of(spark) as baseline:
        expected = latest.repartition("company_id").collect()
    with usage_of(spark) as optimized:
        assert_same_rows(repartition_by_company(latest).collect(), expected)
    assert optimized.shuffled_bytes < 0.9 * baseline.shuffled_bytes


@pytest.mark.parametrize(("width", "is_fused"), [(1, True), (24, False)])
def test_whole_stage_codegen_is_used_only_within_jvm_method_limit(
    spark, width, is_fused
):
    columns = [
        unquote((F.col("id") + n).cast("string")).alias(f"cell_{n}")
        for n in range(width)
    ]
    df = spark.range(1).select(*columns)
    assert tuple(df.collect()[0]) == tuple(map(str, range(width)))
    pipeline_time = (
        df._jdf.queryExecution().executedPlan().metrics().apply("pipelineTime")
    )
    assert pipeline_time.isZero() != is_fused
