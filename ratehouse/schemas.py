"""Schemas, keys and partitioning for every table that the warehouse reads or writes."""

from dataclasses import dataclass

from pyspark.sql.types import StructType

PAIR = ("base_currency", "target_currency")
RATE_KEY = ("source_date", *PAIR)
FACT_KEY = ("date_key", *PAIR)
RAW_COLUMNS = ("id", "fetched_at", "source", "payload")
METRICS = ("prev_rate", "daily_change_pct", "ma_7d", "ma_30d", "volatility_30d")
WIDE_COLUMNS = (*RATE_KEY, "rate", *METRICS)

# Sort orders for deduplication: the last rate for each date and currency pair is the current one.
FETCH_ORDER = ("fetched_at", "id", "pos")
PUBLICATION_ORDER = ("published_at", "record_id")


@dataclass(frozen=True)
class TableSpec:
    """A table's schema, merge key and storage layout.

    Attributes:
        columns: the schema as DDL; ``not null`` is enforced on every write.
        key: the merge key columns for upserts.
        stamp: the audit timestamp column, which an upsert sets to its run time.
        recency: if given, an upsert keeps an existing row unless the incoming row sorts after it by these columns.
        part_of: the SQL expression for the integer partition key.
        arrives_clustered: whether incoming rows are already grouped by partition, so writes can skip the shuffle.
    """

    name: str
    columns: str
    key: tuple[str, ...] = ()
    stamp: str | None = None
    recency: tuple[str, ...] = ()
    part_of: str | None = None
    arrives_clustered: bool = False
    file_format: str = "parquet"

    @property
    def schema(self) -> StructType:
        return StructType.fromDDL(self.columns)


IDS_PER_PARTITION = 1_000_000
PAIR_BUCKETS = 8
NAME_BUCKETS = 256


def _month_partition_sql(date_column: str) -> str:
    """Return SQL for months since December 1999, clamped so mistyped years cannot create thousands of partitions."""
    return f"least(greatest((year({date_column}) - 2000) * 12 + month({date_column}), 0), 601)"


_BY_MONTH = _month_partition_sql("source_date")
_BY_MONTH_AND_PAIR = (
    f"{_BY_MONTH} * {PAIR_BUCKETS} + pmod(xxhash64({', '.join(PAIR)}), {PAIR_BUCKETS})"
)
_BY_ID_RANGE = f"id div {IDS_PER_PARTITION}"

_PAIR_DDL = "base_currency string not null, target_currency string not null"
_EXACT_RATE_DDL = f"source_date date not null, {_PAIR_DDL}, rate decimal(12,6) not null"
_PUBLISHED_RATE_DDL = (
    "source_date date, base_currency string, target_currency string, rate decimal(12,6)"
)
_FLOAT_RATE_DDL = (
    "source_date date, base_currency string, target_currency string, rate double"
)
_PUBLICATION_DDL = "record_id bigint not null, published_at timestamp not null"
_EXACT_METRICS_DDL = (
    "prev_rate decimal(12,6), daily_change_pct decimal(20,4), ma_7d decimal(12,6), ma_30d decimal(12,6), "
    "volatility_30d double"
)
_FLOAT_METRICS_DDL = ", ".join(f"{name} double" for name in METRICS)
_REJECT_DDL = "id bigint not null, pos int not null, source string, reason string not null, content string"

# External source feeds.
INBOX = TableSpec(
    "response_inbox",
    "file_name string not null, received_at timestamp not null, source string not null, body string",
)
EXPORT_LINES = TableSpec(
    "export_lines",
    "file_name string not null, line_no bigint not null, line_text string not null",
)
PROVIDER_RATES = TableSpec(
    "provider_rates",
    f"{_PUBLICATION_DDL}, provider string not null, {_PUBLISHED_RATE_DDL}",
)

# Raw layer. file_name is set on batches loaded from a file, so that no file is ingested twice.
RAW = TableSpec(
    "api_response",
    "id bigint not null, fetched_at timestamp not null, source string not null, payload string not null, "
    "file_name string",
    key=("id",),
    part_of=_BY_ID_RANGE,
    arrives_clustered=True,
)
LANDED_NAMES = TableSpec(
    "landed_names",
    "file_name string not null",
    part_of=f"pmod(xxhash64(file_name), {NAME_BUCKETS})",
)
MIRROR = TableSpec(
    "mirror_response",
    "id bigint not null, fetched_at timestamp, source string, payload string",
    key=("id",),
    part_of=_BY_ID_RANGE,
    arrives_clustered=True,
)
EXPORT = TableSpec("raw_export", "line_text string not null", file_format="text")
IMPORTED = TableSpec(
    "imported_response",
    "file_name string not null, id bigint, fetched_at timestamp, source string, payload string",
)

# Staging layer.
STAGING = TableSpec(
    "stg_exchange_rate",
    f"{_EXACT_RATE_DDL}, loaded_at timestamp_ntz not null",
    key=RATE_KEY,
    stamp="loaded_at",
    part_of=_BY_MONTH,
)
INCREMENTAL_STAGING = TableSpec(
    "stg_incremental_rate",
    f"{_EXACT_RATE_DDL}, fetched_at timestamp not null, response_id bigint not null",
    key=RATE_KEY,
    recency=("fetched_at", "response_id"),
    part_of=_BY_MONTH,
)

# Star schema.
DIM_DATE = TableSpec(
    "dim_date",
    "date_key bigint not null, full_date date not null, year_number int not null, quarter_number int not null, "
    "month_number int not null, month_name string not null, week_of_year int not null, "
    "day_of_week int not null, day_name string not null",
    key=("date_key",),
)
STORED_CALENDAR = TableSpec("stored_calendar", DIM_DATE.columns, key=DIM_DATE.key)
DIM_CURRENCY = TableSpec(
    "dim_currency",
    "currency_code string not null, currency_name string not null",
    key=("currency_code",),
)
FACT = TableSpec(
    "fact_exchange_rate",
    f"date_key int not null, {_PAIR_DDL}, rate decimal(12,6) not null, refreshed_at timestamp_ntz not null",
    key=FACT_KEY,
    stamp="refreshed_at",
    part_of="least(greatest(date_key div 100, 199912), 205001)",
)

# Wide tables: floating-point (full rebuild), decimal (incremental) and streaming. The floating-point table is never
# partially rewritten, so it keeps the window's sort order (currency pair, date) and needs no shuffle by month.
WIDE = TableSpec("wide_rates", f"{_FLOAT_RATE_DDL}, {_FLOAT_METRICS_DDL}", key=RATE_KEY)
EXACT_WIDE = TableSpec(
    "wide_rates_exact",
    f"{_EXACT_RATE_DDL}, {_EXACT_METRICS_DDL}, refreshed_at timestamp_ntz not null",
    key=RATE_KEY,
    stamp="refreshed_at",
    part_of=_BY_MONTH_AND_PAIR,
)
LIVE_WIDE = TableSpec(
    "wide_rates_live",
    f"{_EXACT_RATE_DDL}, {_EXACT_METRICS_DDL}, {_PUBLICATION_DDL}",
    key=RATE_KEY,
    recency=PUBLICATION_ORDER,
    part_of=_BY_MONTH_AND_PAIR,
)

# Quarantine and audit.
REJECTED_BODIES = TableSpec(
    "rejected_bodies", f"{INBOX.columns}, reason string not null", key=("file_name",)
)
REJECTED_FILES = TableSpec(
    "rejected_files", "file_name string not null, n_bad_lines bigint not null"
)
REJECTED_ELEMENTS = TableSpec("rejected_elements", _REJECT_DDL, key=("id", "pos"))
REJECTED_FLOAT_ELEMENTS = TableSpec(
    "rejected_float_elements", _REJECT_DDL, key=("id", "pos")
)
ORPHANED_RATES = TableSpec(
    "orphaned_rates", f"{_EXACT_RATE_DDL}, failed_checks array<string> not null"
)
QUARANTINED_RATES = TableSpec(
    "held_rates", f"{_FLOAT_RATE_DDL}, failed_checks array<string> not null"
)
FAILED_RECORDS = TableSpec(
    "failed_records",
    f"record_id bigint not null, check_name string not null, provider string, {_PUBLISHED_RATE_DDL}",
)
TEST_RESULTS = TableSpec(
    "test_results",
    "suite string not null, check_name string not null, column_name string, n_rows bigint not null, "
    "failures bigint not null, passed boolean not null",
)

# Stream monitoring: a log of processed records and the tables derived from it.
QUALITY_FLAGS = ("incomplete", "bad_rate", "future", "unknown_code")
_WINDOW_DDL = "provider string not null, window_date date not null"
QUALITY_LEDGER = TableSpec(
    "quality_ledger",
    f"record_id bigint not null, {_WINDOW_DDL}, "
    + ", ".join(f"{flag} boolean" for flag in QUALITY_FLAGS),
    key=("record_id",),
    part_of=_month_partition_sql("window_date"),
)
QUALITY_COUNTS = TableSpec(
    "quality_counts",
    f"{_WINDOW_DDL}, "
    + ", ".join(f"n_{name} bigint" for name in ("records", *QUALITY_FLAGS, "clean")),
    key=("provider", "window_date"),
    part_of=QUALITY_LEDGER.part_of,
)
PUBLICATIONS = TableSpec(
    "publications",
    f"record_id bigint not null, provider string not null, source_date date not null, {_PAIR_DDL}, "
    "published_at timestamp not null, rate decimal(12,6) not null",
    key=("record_id",),
    part_of=_BY_MONTH_AND_PAIR,
)
CORRECTIONS = TableSpec(
    "rate_corrections",
    f"{PUBLICATIONS.columns}, prev_record_id bigint not null, prev_rate decimal(12,6) not null",
    key=("record_id",),
    part_of=_BY_MONTH_AND_PAIR,
)
