"""Tests for parsing source JSON payloads. All bodies, including corrupted ones, are synthetic."""

import json
import math
import random
import re
from datetime import timedelta

import pytest

from barmart.operators import payloads as intake
from barmart.quality import responses
from tests.compare import assert_rows_equal, to_sorted_rows
from tests.samples import (
    ENTRY_KEYS,
    SERIES_KEY,
    parse_ts,
    bar,
    make_response_body,
    make_df,
    parse_date,
)

RUN_DATE = parse_date("2024-01-05")
ENTRY_TIMESTAMP = "2024-01-04 09:30:00"
ENTRY = json.dumps(dict(zip(ENTRY_KEYS, ["1.5", "2", "1", "1.75", "700"], strict=True)))
SECOND_ENTRY = f', "2024-01-04 09:31:00": {ENTRY}'


def series(entry: str = ENTRY, name: str = ENTRY_TIMESTAMP, more: str = "") -> str:
    return f'{{"{SERIES_KEY}": {{"{name}": {entry}{more}}}}}'


def with_open(text: str) -> str:
    return series(ENTRY.replace('"1.5"', text))


def with_volume(text: str) -> str:
    return series(ENTRY.replace('"700"', text))


VALID_BODIES = [
    series(),
    f" \n{series()}\r\n",
    series()[:-1]
    + ', "error": 1, "ended": false, "documents": [], "Time Series (5min)": 3}',
    series(ENTRY[:-1] + ', "venue": {"name": [1]}}'),
    series(name="2025-03-09 02:30:00"),
    series(name="2024-02-29 23:59:59"),
    *map(with_open, ["1.5", "0", '"-3"', "1e2", '"1E-2"', '".5"']),
    *map(with_volume, ["700", '"-1"', "9223372036854775807", '"-9223372036854775808"']),
]
MISSING_SERIES_BODIES = [
    None,
    "",
    "null",
    "<html>",
    '{"Note": "slow down"}',
    series()[:-1],
    series()[:-1] + ', "Header": {"sym',
    *(
        series() + suffix
        for suffix in (" x", "}", "]", "]}", ",", series(), "," + series())
    ),
    *(
        series() + suffix
        for suffix in ('], "ended": true} junk', '], "x": [1', ", {}]}")
    ),
    f"[{series()}]",
    series().replace('"', "'"),
    series(more=","),
    series().replace("1min", "5min"),
    series().replace("Time", "time"),
    with_open("NaN"),
    with_volume("0700"),
    *(
        f'{{"{SERIES_KEY}": {value}}}'
        for value in ("null", "[]", '""', "5", f"[{series()}]")
    ),
]
BAD_TIMES = [
    "2024-14-04 09:30:00",
    "2023-02-29 09:30:00",
    "2024-01-04 24:00:00",
    "2024-01-04",
]
BAD_TIMES += [
    "2024-1-4 9:30:00",
    "2024-01-04T09:30:00",
    f"{ENTRY_TIMESTAMP}.0",
    f"{ENTRY_TIMESTAMP} ",
    ENTRY_TIMESTAMP + "\\n",
]
BAD_PRICES = [
    "null",
    '""',
    '"x"',
    '"NaN"',
    '"Infinity"',
    '"1e999"',
    "1e999",
    '"1,5"',
    '" 1"',
]
BAD_PRICES += ['"1f"', '"0x1p3"', '"1.2.3"', '"-"', '"1;1"', "true", "[1]", "{}"]
BAD_VOLUMES = [
    '"1.5"',
    "1.0",
    '"1e3"',
    "1e3",
    '"9223372036854775808"',
    '"7 "',
    '"٧"',
    "null",
]
SINGLE_BAD_VALUE_BODIES = [
    *(series(name=timestamp) for timestamp in BAD_TIMES),
    *map(with_open, BAD_PRICES),
    *map(with_volume, BAD_VOLUMES),
    series(ENTRY.replace("2. high", "2. High")),
]
NON_OBJECT_VALUES = ["null", "5", '""', '"x"', "[]", f"[{ENTRY}]", json.dumps(ENTRY)]


def make_payloads_df(spark, bodies):
    return make_df(
        spark, "payloads", [(n, "AAA", RUN_DATE, body) for n, body in enumerate(bodies)]
    )


@pytest.mark.parametrize(
    ("bodies", "verdict"),
    [
        (VALID_BODIES, ("ok", 1, 0)),
        (MISSING_SERIES_BODIES, ("missing_series", None, None)),
        ([f'{{"{SERIES_KEY}": {{ }}}}'], ("empty_series", 0, 0)),
        (SINGLE_BAD_VALUE_BODIES, ("bad_value", 1, 1)),
        (
            [series(entry, more=SECOND_ENTRY) for entry in NON_OBJECT_VALUES],
            ("bad_value", 2, 1),
        ),
    ],
    ids=["sound", "without series", "empty", "one bad value", "entry is not an object"],
)
def test_classifies_payloads_and_quarantines_invalid_ones(
    spark, warehouse, bodies, verdict
):
    report_df = responses.classify_payloads(warehouse, make_payloads_df(spark, bodies))
    actual = {bodies[row.payload_id]: tuple(row[3:]) for row in report_df.collect()}
    assert actual == dict.fromkeys(bodies, verdict)
    quarantined = [] if verdict[0] == "ok" else [(body, verdict[0]) for body in bodies]
    assert_rows_equal(
        warehouse.rejected_payloads.read().select("body", "reason"), quarantined
    )


def reference_parse_payload(text: str) -> tuple:
    """Return (status, entry count, invalid entry count) using the standard library JSON parser."""
    try:
        document = json.loads(text, parse_float=str, parse_int=str, parse_constant=int)
    except ValueError:
        document = None
    entries = document.get(SERIES_KEY) if isinstance(document, dict) else None
    if not isinstance(entries, dict):
        return "missing_series", None, None
    num_invalid = sum(
        not is_valid_entry(name, entry) for name, entry in entries.items()
    )
    return (
        "bad_value" if num_invalid else "ok" if entries else "empty_series",
        len(entries),
        num_invalid,
    )


def is_valid_entry(name: str, entry) -> bool:
    decimal_pattern = re.compile(r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?")
    try:
        *prices, volume = (entry[key] for key in ENTRY_KEYS)
        return bool(
            f"{parse_ts(name):%Y-%m-%d %H:%M:%S}".zfill(len(ENTRY_TIMESTAMP)) == name
            and all(
                decimal_pattern.fullmatch(price) and math.isfinite(float(price))
                for price in prices
            )
            and re.fullmatch(r"[+-]?\d+", volume)
            and -(2**63) <= int(volume) < 2**63
        )
    except (KeyError, TypeError, ValueError):
        return False


def test_fuzzed_body_classification_matches_strict_json_parser(spark, warehouse):
    rng = random.Random(6)
    bars = [
        bar("", "2024-01-04 09:30", 10.5),
        bar("", "2025-12-31 23:59", volume=2**63 - 1),
    ]
    bodies = []
    for _ in range(5000):
        body = make_response_body(bars, quoted=rng.random() < 0.6)
        for _ in range(rng.choice([1, 1, 2])):
            start = rng.randrange(len(body) + 1)
            end = start + rng.choice([0, 1, 1, 1, 20, 100])
            body = body[:start] + rng.choice(["", *'{}[]":,\\ 019.-e']) + body[end:]
        bodies.append(body)
    report_df = responses.classify_payloads(warehouse, make_payloads_df(spark, bodies))
    for payload_id, _, _, *classification in report_df.collect():
        assert tuple(classification) == reference_parse_payload(
            bodies[payload_id]
        ), bodies[payload_id]


def test_invalid_values_report_only_the_invalid_field(spark):
    invalid_df = responses.find_invalid_values(
        make_payloads_df(
            spark, SINGLE_BAD_VALUE_BODIES + VALID_BODIES + MISSING_SERIES_BODIES
        )
    )
    fields = (
        ["ts"] * len(BAD_TIMES)
        + ["open"] * len(BAD_PRICES)
        + ["volume"] * len(BAD_VOLUMES)
    )
    assert_rows_equal(
        invalid_df.select("payload_id", "field"), enumerate([*fields, "high"])
    )


def test_distinguishes_missing_from_invalid_values(spark):
    invalid_df = responses.find_invalid_values(
        make_payloads_df(spark, map(with_open, ["null", '""', '"1,5"']))
    )
    expected = [("missing", None), ("invalid", ""), ("invalid", "1,5")]
    assert_rows_equal(invalid_df.select("problem", "raw_value"), expected)


def test_invalid_numbers_preserve_raw_text(spark):
    volumes = ["1.50", "1e3", "12345678.5", "-0.0"]
    bodies = [*map(with_volume, volumes), with_open("1e999").replace(": ", "\n:\t")]
    invalid_df = responses.find_invalid_values(make_payloads_df(spark, bodies))
    assert_rows_equal(
        invalid_df.select("payload_id", "raw_value"), enumerate([*volumes, "1e999"])
    )


@pytest.mark.parametrize("quoted", [True, False])
def test_bars_round_trip_through_json(spark, quoted):
    bars = [
        bar("AAA", "2025-03-09 02:30", 0.1 + 0.2, 1e22, 5e-324, -1.5, 2**63 - 1),
        bar("AAA", "2024-11-03 01:30", 0, volume=-7),
    ]
    parsed_df = intake.prepare_payloads(
        make_payloads_df(spark, [make_response_body(bars, quoted)])
    )
    actual_df = intake.explode_bars(intake.filter_valid_payloads(parsed_df)).drop(
        "payload_id", "run_date", "day"
    )
    assert to_sorted_rows(actual_df) == to_sorted_rows(row[:-1] for row in bars)


def test_detects_invalid_value_at_end_of_large_payload(spark, warehouse):
    minute_bars = [
        bar("AAA", parse_ts("2024-01-01") + timedelta(minutes=n)) for n in range(45_000)
    ]
    bodies = [
        make_response_body(minute_bars),
        make_response_body([*minute_bars, bar("AAA", "2024-03-01", volume=1.5)]),
    ]
    report_df = responses.classify_payloads(warehouse, make_payloads_df(spark, bodies))
    assert_rows_equal(
        report_df.select("entries", "bad_entries"), [(45_000, 0), (45_001, 1)]
    )


def test_later_invalid_payload_does_not_supersede_valid_snapshot(spark):
    parsed_df = intake.prepare_payloads(
        make_payloads_df(spark, [series(), series(), "<html>"])
    )
    assert to_sorted_rows(intake.select_snapshots(parsed_df).select("payload_id")) == [
        (1,)
    ]
