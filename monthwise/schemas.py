"""Schemas, keys and accepted values for the input tables and the two marts."""

from __future__ import annotations

from collections.abc import Mapping
from itertools import zip_longest

from pyspark.sql import DataFrame

# Column name to Spark type, in column order.
Schema = Mapping[str, str]

METRIC_TYPES: Schema = {
    "revenue": "bigint",
    "arr": "bigint",
    "gross_churn_pct": "double",
    "headcount": "int",
}
METRICS = list(METRIC_TYPES)

COMPANY_MONTH = ["company_id", "period_month"]
NODE_MONTH = ["period_month", "node_type", "node_name"]

EXITED = "Exited"
COMPANY_STATUSES = ("Active", EXITED)

# Tables exported by the monitoring tool.
EXTRACT_SCHEMAS: Mapping[str, Schema] = {
    "kpi_monthly": {
        "company_code": "string",
        "period_month": "string",
        "period_end_date": "date",
        "currency": "string",
        **METRIC_TYPES,
        "source_extract_date": "date",
    },
    "companies": {
        "company_id": "string",
        "company_code": "string",
        "company_name": "string",
        "fund": "string",
        "sector": "string",
        "hq_country": "string",
        "reporting_currency": "string",
        "investment_date": "date",
        "status": "string",
        "exit_date": "date",
    },
    "fx_rates_monthly": {
        "month": "string",
        "from_ccy": "string",
        "to_ccy": "string",
        "rate": "double",
        "rate_source": "string",
    },
}
SUBMISSION_COLUMNS = list(EXTRACT_SCHEMAS["kpi_monthly"])

_SIGN_OFF_SCHEMA: Schema = {"reason": "string", "approved_by": "string"}

# Manually maintained corrections applied by the monthly build.
CORRECTION_SCHEMAS: Mapping[str, Schema] = {
    "company_code_aliases": {
        "raw_code": "string",
        "company_id": "string",
        "valid_from": "string",
        "valid_to": "string",
        **_SIGN_OFF_SCHEMA,
    },
    "currency_aliases": {
        "raw_currency": "string",
        "currency": "string",
        "reason": "string",
    },
    "kpi_overrides": {
        "company_id": "string",
        "metric": "string",
        "period_month": "string",
        "corrected_value": "double",
        **_SIGN_OFF_SCHEMA,
    },
    "fx_rate_overrides": {
        "month": "string",
        "from_ccy": "string",
        "rate": "double",
        **_SIGN_OFF_SCHEMA,
    },
}

# Manually maintained tables used only by some reports.
REVIEW_SCHEMAS: Mapping[str, Schema] = {
    "kpi_value_confirmations": {
        "company_id": "string",
        "metric": "string",
        "period_month": "string",
        "confirmed_value": "double",
        **_SIGN_OFF_SCHEMA,
    },
    "period_overrides": {
        "company_id": "string",
        "period_month": "string",
        "source_extract_date": "date",
        "confirmed_month": "string",
        **_SIGN_OFF_SCHEMA,
    },
    "finance_holidays": {"holiday_date": "date", "holiday_name": "string"},
}

# Metadata for a delivered file.
DELIVERY_SCHEMA: Schema = {
    "file_name": "string",
    "feed_id": "bigint",
    "table_name": "string",
    "extract_date": "date",
    "delivered_at": "timestamp_ntz",
}

BUILD_INPUT_SCHEMAS: Mapping[str, Schema] = {**EXTRACT_SCHEMAS, **CORRECTION_SCHEMAS}
INPUT_SCHEMAS: Mapping[str, Schema] = {
    **BUILD_INPUT_SCHEMAS,
    **REVIEW_SCHEMAS,
    "extract_files": {**DELIVERY_SCHEMA, "content": "binary"},
}

RESTATEMENT_SCHEMA: Schema = {
    "is_revenue_restated": "boolean",
    "is_arr_restated": "boolean",
    "is_gross_churn_restated": "boolean",
    "is_headcount_restated": "boolean",
    "is_restated": "boolean",
    "original_extract_date": "date",
    "original_revenue_local": "bigint",
    "original_arr_local": "bigint",
    "original_gross_churn_pct": "double",
    "original_headcount": "int",
    "revenue_restatement_delta_local": "bigint",
    "arr_restatement_delta_local": "bigint",
    "gross_churn_restatement_delta_pp": "double",
    "headcount_restatement_delta": "int",
}

FACT_SCHEMA: Schema = {
    "company_id": "string",
    "period_month": "date",
    "period_end_date": "date",
    "company_code": "string",
    "company_name": "string",
    "fund": "string",
    "sector": "string",
    "company_status": "string",
    "reporting_status": "string",
    "submission_due_date": "date",
    "source_extract_date": "date",
    "as_of_date": "date",
    "currency": "string",
    "revenue_local": "bigint",
    "arr_local": "bigint",
    "fx_rate": "double",
    "revenue_gbp": "double",
    "arr_gbp": "double",
    "gross_churn_pct": "double",
    "headcount": "int",
    "is_headcount_included": "boolean",
    "is_churn_value_outlier": "boolean",
    "is_headcount_outlier": "boolean",
    "arr_gbp_prior_month": "double",
    "arr_gbp_prior_year": "double",
    "arr_growth_mom_pct": "double",
    "arr_growth_yoy_pct": "double",
    "revenue_gbp_prior_month": "double",
    "revenue_gbp_prior_year": "double",
    "revenue_growth_mom_pct": "double",
    "revenue_growth_yoy_pct": "double",
    "revenue_ltm_months_available": "bigint",
    "revenue_ltm_gbp": "double",
    "revenue_per_head_gbp": "double",
    **RESTATEMENT_SCHEMA,
    "dq_flags": "array<string>",
}

ROLLUP_SCHEMA: Schema = {
    "period_month": "date",
    "node_type": "string",
    "node_name": "string",
    "companies_expected": "bigint",
    "companies_reported": "bigint",
    "companies_headcount_flagged": "bigint",
    "companies_churn_flagged": "bigint",
    "arr_gbp": "double",
    "revenue_gbp": "double",
    "headcount": "bigint",
    "gross_churn_pct_arr_weighted": "double",
    "revenue_per_head_gbp": "double",
    "arr_growth_mom_lfl_pct": "double",
    "arr_growth_yoy_lfl_pct": "double",
    "revenue_growth_mom_lfl_pct": "double",
    "revenue_growth_yoy_lfl_pct": "double",
}


class SchemaError(ValueError):
    """Raised when a table does not match its expected schema."""


def to_ddl(schema: Schema) -> str:
    """Convert a schema to a DDL string for Spark's readers."""
    return ", ".join(f"`{name}` {data_type}" for name, data_type in schema.items())


def require_schema(df: DataFrame, schema: Schema) -> DataFrame:
    """Return `df` if its column names, order and types exactly match `schema`; otherwise raise `SchemaError`."""
    mismatches = [
        f"column {position}: expected {expected}, found {actual}"
        for position, (expected, actual) in enumerate(
            zip_longest(schema.items(), df.dtypes), start=1
        )
        if expected != actual
    ]
    if mismatches:
        raise SchemaError("; ".join(mismatches))
    return df
