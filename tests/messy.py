"""Synthetic portfolio data, sampled from small value sets so that ties, key collisions, nulls and zeros are common."""

from __future__ import annotations

import csv
from datetime import date, datetime, timedelta
from random import Random

from monthwise.schemas import METRICS
from tests.builders import (
    alias,
    company,
    csv_bytes,
    delivery,
    last_day,
    months,
    rate,
    review,
    submission,
)

CODES = [
    "ALPHAA",
    "ALPHAB",
    "BRAVOS",
    "CARBON",
    "DELTAS",
    "ECHOES",
    "FOXTRO",
    "GOLFER",
    "HOTELS",
    "INDIGO",
]
HOMOGLYPH_CODE = "C\N{CYRILLIC CAPITAL LETTER A}RBON"
PADDED = [" BRAVOS\N{NO-BREAK SPACE}", "\tDELTAS", "ECHOES\n"]
MISTYPED = ["alphaa", *PADDED, HOMOGLYPH_CODE, "ALPHA", "ALPHAX", "FORMER", "", None]
CURRENCIES = (
    ["GBP"] * 8 + ["EUR"] * 4 + ["USD", "SEK", "eur ", "$", "KR", "XXX", " ", "", None]
)
QUOTES = [0.8] * 6 + [0.82, 0.88, 1.25, 0.0, None]
MONTHS = months("2024-06", "2026-09")
EXTRACT_DAYS = ["2026-06-10", "2026-07-10", "2026-08-10", "2026-09-10", "2026-09-17"]


def messy_tables(seed: int) -> dict[str, list[dict]]:
    """Generate rows for all input tables."""
    rng = Random(seed)
    company_ids = [*map(str.lower, CODES), "nobody"]
    month_bounds = [None] * 12 + MONTHS
    companies = _companies(rng)
    submissions = _submissions(rng)
    rates = [
        rate(month, currency, rng.choice(QUOTES), to_ccy=rng.choice(["GBP", "gbp "]))
        for month in MONTHS
        for currency in ("EUR", "EUR", "USD", " sek", "GBP")
        if rng.random() < 0.8
    ]

    def make_reviews(values: list[float | None]) -> list[dict]:
        metrics = [*METRICS, "headcount", "REVENUE"]
        return [
            review(*map(rng.choice, (company_ids, MONTHS, metrics, values)))
            for _ in range(150)
        ] * 2

    return {
        "companies": companies,
        "kpi_monthly": submissions,
        "fx_rates_monthly": rates,
        "company_code_aliases": [
            alias(
                *map(
                    rng.choice,
                    (
                        ["FORMER", HOMOGLYPH_CODE, "GOLFER", "former", "UNUSED", ""],
                        company_ids,
                        month_bounds,
                        month_bounds,
                    ),
                )
            )
            for _ in range(12)
        ],
        "currency_aliases": [
            {"raw_currency": raw, "currency": code}
            for raw, code in (("$", "USD"), ("KR", "SEK"), ("KR", "NOK"))
        ],
        "kpi_overrides": make_reviews([10.5, 11.5, 0.0, 100.0, -2.5, None]),
        "fx_rate_overrides": [
            rate(
                *map(
                    rng.choice,
                    (MONTHS, ["EUR", "usd", "GBP", "JPY"], [0.81, 0.79, None]),
                ),
                reason="checked",
            )
            for _ in range(25)
        ],
        "kpi_value_confirmations": make_reviews([100.0, 0.0, 31.0, 0.01, 12.0, None]),
        "period_overrides": [
            {
                **row,
                "company_id": row["company_code"].lower(),
                "confirmed_month": rng.choice(MONTHS),
            }
            for row in rng.choices(
                [row for row in submissions if row["company_code"] in CODES], k=300
            )
        ],
        "finance_holidays": [
            {"holiday_date": date(2025, 12, 1) + timedelta(rng.randrange(70))}
            for _ in range(120)
        ],
        "extract_files": _files(rng, companies, submissions, rates),
    }


def _companies(rng: Random) -> list[dict]:
    def make_company(code: str, **overrides: object) -> dict:
        random_fields = {
            "company_name": rng.choice(
                ['"Big", Little\r\n& Co', "Plain Ltd", " padded ", None]
            ),
            "fund": rng.choice(["Fund I", "Fund I", "fund i", "Fund II", None]),
            "sector": rng.choice(["Payroll", "Tax", "Unknown", None]),
            "hq_country": rng.choice(["Wales", "Spain", None]),
            "reporting_currency": rng.choice(["GBP", "EUR", " eur", "", None]),
            "investment_date": rng.choice(
                [date(2020, 1, 1)] * 4 + [date(2025, 2, 28), date(2027, 1, 1), None]
            ),
            "status": rng.choice(["Active", "Active", "Exited", "exited", None]),
            "exit_date": rng.choice(
                [None] * 5 + [date(2025, 3, 14), date(2026, 8, 1), date(2024, 1, 1)]
            ),
        }
        return company(code, **random_fields | overrides)

    code_overrides = {"TWIN": "hotels ", "COPY": "INDIGO", "BLANK": "", "NULL": None}
    return [
        *map(make_company, CODES),
        *(
            make_company(name, company_code=code)
            for name, code in code_overrides.items()
        ),
    ]


def _submissions(rng: Random) -> list[dict]:
    def make_submission(code: str | None, month: str) -> dict:
        period_end = last_day(month) + timedelta(rng.choice([0] * 16 + [1, -1, 40]))
        return submission(
            code,
            month,
            lag=rng.choice([7] * 8 + [-3, 0, 6, 10, 11, 17, 31, 32, 95]),
            period_end_date=rng.choice([period_end] * 20 + [None]),
            currency=rng.choice(CURRENCIES),
            revenue=rng.choice([100, 100, 160, 161, 201, 2**40, 0, -50, None]),
            arr=rng.choice([1200, 1200, 2400, 2401, 96, 0, -700, None]),
            gross_churn_pct=rng.choice(
                [1.0, 1.0, 3.0, 0.5, 0.1, 0.01, 10.0, 12.0, 0.0, -0.0, -1.0, None]
            ),
            headcount=rng.choice([10, 10, 10, 15, 30, 31, 8, 100, 0, -10, None]),
        )

    rows = [
        make_submission(code, month)
        for code in CODES[1:]
        for month in MONTHS
        for _ in range(rng.choice([0, 1, 1, 1, 2, 4]))
    ]
    rows += [
        make_submission(rng.choice(MISTYPED), rng.choice(MONTHS)) for _ in range(90)
    ]
    rows += [make_submission("BRAVOS", "2025-05") for _ in range(200)]
    rows += [
        submission(CODES[0], month, revenue=100 + n, gross_churn_pct=0.01)
        for n, month in enumerate(MONTHS)
    ]
    rows += rng.choices(rows, k=60)
    rng.shuffle(rows)
    return rows


def _files(
    rng: Random, companies: list[dict], submissions: list[dict], rates: list[dict]
) -> list[dict]:
    """Generate deliveries for three feeds. Each extract samples different rows; some are corrupted on purpose."""
    mutations = [
        lambda content: b"\xef\xbb\xbf" + content,
        lambda content: content.rstrip(b"\r\n"),
        lambda content: b"\n" + content + b"\r\n\n",
        lambda content: content + b"\xa3",
        lambda content: content + b"1,2\n",
        lambda content: content + b'1,"2\n',
        lambda content: content.upper(),
        lambda content: b"x,x," + content,
        lambda content: content.splitlines()[0],
        lambda content: b"",
    ]
    files = []
    for feed in (1, 2, 3):
        company_rows = companies[feed - 1 :: 3]
        kpi_rows = [
            row for row in submissions if row["company_code"] in CODES[feed - 1 :: 3]
        ][:60]
        for day in EXTRACT_DAYS:
            rng.choice(company_rows := [dict(row) for row in company_rows])["fund"] = (
                rng.choice(["Fund I", "Fund II"])
            )
            rng.choice(kpi_rows := [dict(row) for row in kpi_rows])["headcount"] = (
                rng.choice(["n/a", "1,204", "012", " 9"])
            )
            for table, rows in (
                ("companies", company_rows),
                ("kpi_monthly", kpi_rows),
                ("fx_rates_monthly", rates),
            ):
                dialect = {
                    "lineterminator": rng.choice(["\n", "\r\n"]),
                    "quoting": rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL]),
                }
                content = csv_bytes(
                    table, [row for row in rows if rng.random() < 0.9], **dialect
                )
                content = (
                    rng.choice(mutations)(content) if rng.random() < 0.4 else content
                )
                for copy_index in range(rng.choice([0, 1, 1, 1, 1, 2])):
                    delivered_at = datetime.fromisoformat(day) + timedelta(
                        days=rng.choice([0, 0, 2, 3, 45])
                    )
                    feed_id = 0 if table == "fx_rates_monthly" else feed
                    name = f"{table} {day} #{feed}.{copy_index}.csv"
                    files.append(
                        delivery(
                            name,
                            table,
                            content,
                            day,
                            feed_id=feed_id,
                            delivered_at=delivered_at,
                        )
                    )
    return files
