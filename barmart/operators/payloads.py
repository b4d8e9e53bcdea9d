"""Parse the price source's JSON responses into typed bars using only built-in functions.

A response contains a *series*: an object with one entry per minute. A payload is *valid* if its
body is well-formed JSON with a non-empty series whose entries all pass validation.
"""

import secrets
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import inline, regexp_replace

from barmart.functions.times import to_day
from barmart.operators.ordering import first_row_per_key


class EntryField(NamedTuple):
    """A field of a series entry: its JSON member, expected format, and target column and type.

    The methods return SQL expressions. Predicates evaluate to false or null for invalid values.
    """

    label: str
    member: str | None
    pattern: str
    column: str
    kind: str

    def text(self, entry: str) -> str:
        """Return SQL for the raw value in a map entry, or its key if ``member`` is not set."""
        return f"{entry}.value.`{self.member}`" if self.member else f"{entry}.key"

    def valid(self, entry: str) -> str:
        """Return SQL checking that an entry's field is well formed and casts to a usable value."""
        cast_sql = f"try_cast({self.text(entry)} AS {self.kind})"
        return rf"{self.text(entry)} RLIKE r'^{self.pattern}\z' AND {self._usable(cast_sql)}"

    def texts(self, series: str) -> str:
        """Return SQL for the array of raw values across all entries of a series."""
        return (
            f"map_values({series}).`{self.member}`"
            if self.member
            else f"map_keys({series})"
        )

    def values(self, series: str) -> str:
        """Return SQL for the array of typed values in a series, with null where a cast fails."""
        return f"try_cast({self.texts(series)} AS ARRAY<{self.kind}>)"

    def all_valid(self, series: str, values: str) -> str:
        """Return SQL checking `valid` for every entry of a series, given its typed `values`."""
        joined = f"array_join({self.texts(series)}, ';')"
        matches_pattern = rf"{joined} RLIKE r'^{self.pattern}(?:;{self.pattern})*+\z'"
        return (
            f"{matches_pattern} AND forall({values}, value -> {self._usable('value')})"
        )

    def _usable(self, value_sql: str) -> str:
        return (
            f"abs({value_sql}) < double('inf')"
            if self.kind == "DOUBLE"
            else f"{value_sql} IS NOT NULL"
        )


# Casts alone would accept padding, dates without a time and numbers such as "1f".
_TIMESTAMP_PATTERN = r"(?!0000)\d{4}-\d\d-\d\d \d\d:\d\d:\d\d"
_DECIMAL_PATTERN = r"[0-9.eE+-]+"
_INTEGER_PATTERN = r"[+-]?\d+"

# JSON member names in the source's response format.
SERIES_KEY = "Time Series (1min)"
ENTRY_FIELDS = (
    EntryField("ts", None, _TIMESTAMP_PATTERN, "ts", "TIMESTAMP_NTZ"),
    EntryField("open", "1. open", _DECIMAL_PATTERN, "open_price", "DOUBLE"),
    EntryField("high", "2. high", _DECIMAL_PATTERN, "high_price", "DOUBLE"),
    EntryField("low", "3. low", _DECIMAL_PATTERN, "low_price", "DOUBLE"),
    EntryField("close", "4. close", _DECIMAL_PATTERN, "close_price", "DOUBLE"),
    EntryField("volume", "5. volume", _INTEGER_PATTERN, "volume", "BIGINT"),
)
_ENTRY_TYPE = (
    f"STRUCT<{', '.join(f'`{f.member}`: STRING' for f in ENTRY_FIELDS if f.member)}>"
)

# An unguessable key, so a response body cannot inject JSON that closes or reopens its envelope.
_SENTINEL = f"seal_{secrets.token_hex(16)}"


def _parse_json_sql(entry_type: str) -> str:
    """Return SQL that parses ``body`` as strict JSON.

    ``from_json`` stops after the first value. To detect trailing content, the body is wrapped in
    an array that must parse to exactly that value followed by a sentinel.
    """
    document_schema = (
        f"STRUCT<`{SERIES_KEY}`: MAP<STRING, {entry_type}>, {_SENTINEL}: BOOLEAN>"
    )
    return f"""from_json(
        concat('{{"{_SENTINEL}": [', body, ', {{"{_SENTINEL}": true}}]}}'),
        '{_SENTINEL} ARRAY<{document_schema}>, error STRING',
        map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false',
            'columnNameOfCorruptRecord', 'error'))"""


def _extract_series_sql(envelope: str) -> str:
    documents = f"{envelope}.{_SENTINEL}"
    is_well_formed = f"{envelope}.error IS NULL AND size({documents}) = 2 AND get({documents}, 1).{_SENTINEL}"
    return f"CASE WHEN {is_well_formed} THEN {documents}[0].`{SERIES_KEY}` END"


def _pushdown_barrier_sql(*columns: str) -> str:
    """Return SQL that wraps ``columns`` in a one-row generator to block predicate pushdown.

    Spark inlines a projected expression into each filter on it, which would reparse the body for
    every predicate. Filters are not pushed through a generator.
    """
    return f"inline(array(struct({', '.join(columns)})))"


def with_series(payloads: DataFrame) -> DataFrame:
    """Add ``series``, a map from each entry's key to its fields as strings.

    It is null unless the body is a single well-formed JSON object whose series is an object.
    """
    # A non-object entry makes the typed parse fail. Reparse those bodies with VARIANT entries so
    # they are reported as bad values rather than as a missing series.
    cast_entry = f"(name, entry) -> try_cast(entry AS {_ENTRY_TYPE})"
    fallback_series = f"transform_values({_extract_series_sql('_loose')}, {cast_entry})"
    return (
        payloads.selectExpr("*", f"{_parse_json_sql(_ENTRY_TYPE)} AS _typed")
        .selectExpr(
            "*",
            f"IF(_typed.error IS NULL, NULL, {_parse_json_sql('VARIANT')}) AS _loose",
        )
        .selectExpr(
            *payloads.columns,
            _pushdown_barrier_sql(
                f"coalesce({_extract_series_sql('_typed')}, {fallback_series}) AS series"
            ),
        )
    )


def parse_payloads(payloads: DataFrame) -> DataFrame:
    """Add each payload's ``status``, typed ``bars`` and raw ``invalid_entries``.

    The status is 'missing_series', 'empty_series', 'bad_value' or, for a valid payload, 'ok'.
    Both arrays are null if the series is missing. Each body is parsed once, without a shuffle.
    """
    # Cast and validate whole arrays at once, which halves the cost for valid payloads. Only
    # invalid payloads are checked entry by entry.
    all_valid = " AND ".join(
        field.all_valid("series", field.column) for field in ENTRY_FIELDS
    )
    entry_valid = " AND ".join(field.valid("entry") for field in ENTRY_FIELDS)
    invalid_entries = (
        f"filter(map_entries(series), entry -> ({entry_valid}) IS NOT TRUE)"
    )
    bars = f"arrays_zip({', '.join(field.column for field in ENTRY_FIELDS)}) AS bars"
    status = """CASE WHEN series IS NULL THEN 'missing_series'
                     WHEN cardinality(series) = 0 THEN 'empty_series'
                     WHEN cardinality(invalid_entries) > 0 THEN 'bad_value'
                     ELSE 'ok' END AS status"""
    return (
        with_series(payloads)
        .selectExpr(
            "*",
            *(f"{field.values('series')} AS {field.column}" for field in ENTRY_FIELDS),
        )
        .selectExpr(
            "*", f"IF({all_valid}, array(), {invalid_entries}) AS invalid_entries"
        )
        .selectExpr(
            *payloads.columns, _pushdown_barrier_sql(status, bars, "invalid_entries")
        )
    )


def with_quoted_numbers(payloads: DataFrame) -> DataFrame:
    """Quote numeric literals in the entries of valid JSON so the parser does not reformat them."""
    member_pattern = "|".join(
        rf"\Q{field.member}\E" for field in ENTRY_FIELDS if field.member
    )
    unquoted_number_pattern = rf'("(?:{member_pattern})"\s*:\s*)(-?\d[0-9.eE+-]*)'
    return payloads.withColumn(
        "body", regexp_replace("body", unquoted_number_pattern, '$1"$2"')
    )


def prepare_payloads(payloads: DataFrame) -> DataFrame:
    """Parse payloads for loading, keeping ``bars`` for valid ones and ``body`` for invalid ones."""
    return parse_payloads(payloads).selectExpr(
        "payload_id",
        "ticker",
        "run_date",
        "status",
        "IF(status = 'ok', bars, NULL) AS bars",
        "IF(status = 'ok', NULL, body) AS body",
    )


def filter_valid_payloads(parsed_payloads: DataFrame) -> DataFrame:
    """Return the payloads that passed validation."""
    return parsed_payloads.filter("status = 'ok'").select(
        "payload_id", "ticker", "run_date", "bars"
    )


def filter_invalid_payloads(parsed_payloads: DataFrame) -> DataFrame:
    """Return the payloads that failed validation, with their body and rejection ``reason``."""
    rejected = parsed_payloads.filter("status != 'ok'")
    return rejected.selectExpr(
        "payload_id", "ticker", "run_date", "body", "status AS reason"
    )


def get_latest_fetch(
    payloads: DataFrame, per: Sequence[str] = ("ticker", "run_date")
) -> DataFrame:
    """Return the latest row for each ``per`` key, by run date and then payload id."""
    return first_row_per_key(payloads, per, "run_date DESC, payload_id DESC")


def select_snapshots(parsed_payloads: DataFrame) -> DataFrame:
    """Return the latest valid payload for each ticker and run."""
    return get_latest_fetch(filter_valid_payloads(parsed_payloads))


def get_rejected_payloads(
    parsed_payloads: DataFrame, companies: DataFrame
) -> DataFrame:
    """Return invalid payloads, plus snapshots whose ticker is missing from ``companies``."""
    unmatched = (
        select_snapshots(parsed_payloads)
        .join(companies, "ticker", "left_anti")
        .selectExpr("payload_id", "ticker", "run_date", "'unknown_ticker' AS reason")
    )
    return filter_invalid_payloads(parsed_payloads).unionByName(
        unmatched, allowMissingColumns=True
    )


def explode_bars(valid_payloads: DataFrame) -> DataFrame:
    """Explode payloads to one row per bar, with its ``day``, payload id, ticker and run date."""
    bars = valid_payloads.select("payload_id", "ticker", "run_date", inline("bars"))
    return bars.withColumn("day", to_day("ts"))
