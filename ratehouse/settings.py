"""Warehouse configuration, including the tracked currencies and the run date."""

from dataclasses import dataclass
from datetime import date

# The currencies that every warehouse is seeded with: ISO 4217 code and name.
DEFAULT_CURRENCIES = (
    ("USD", "US Dollar"),
    ("THB", "Thai Baht"),
    ("JPY", "Japanese Yen"),
    ("EUR", "Euro"),
    ("GBP", "British Pound Sterling"),
    ("SGD", "Singapore Dollar"),
)


@dataclass(frozen=True)
class Settings:
    """Configuration for a single pipeline run.

    The daily request fetches the rates from ``base`` to each of ``quotes`` from ``provider``, up to
    ``run_date``; an empty warehouse starts at ``backfill_date``. The date dimension spans
    ``calendar_start`` through ``calendar_end``. With ``guard_watermark``, future dates do not advance the
    request watermark.

    The data quality checks require non-null values in ``required_columns``, and rates strictly between
    ``lowest_rate`` and ``highest_rate``; either bound may be None.
    """

    run_date: date
    provider: str = "central_ref"
    base: str = "USD"
    quotes: tuple[str, ...] = ("THB", "JPY", "EUR", "GBP", "SGD")
    backfill_date: date = date(2024, 1, 1)
    calendar_start: date = date(2020, 1, 1)
    calendar_end: date = date(2030, 12, 31)
    guard_watermark: bool = False
    required_columns: tuple[str, ...] = (
        "source_date",
        "base_currency",
        "target_currency",
        "rate",
    )
    lowest_rate: float | None = 0
    highest_rate: float | None = None


# Queries over a directory of input tables default to a fixed run date, so that their results are reproducible.
DEFAULT_SETTINGS = Settings(run_date=date(2024, 3, 1))
