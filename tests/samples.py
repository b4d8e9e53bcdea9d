"""Builders for small test inputs. All tickers, names, prices and malformed bodies are synthetic."""

import json
import math
import random
from collections.abc import Iterable, Sequence
from datetime import date, datetime, time, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from barmart import schemas
from barmart.operators.ticker_days import BUSY_ROWS_PER_DAY
from barmart.runtime import create_local_df

NAN, INF = math.nan, math.inf
SERIES_KEY = "Time Series (1min)"
ENTRY_KEYS = ["1. open", "2. high", "3. low", "4. close", "5. volume"]
TABLE_SCHEMAS = {
    "bars": schemas.BAR_DELIVERIES,
    "payloads": schemas.PAYLOADS,
    "core_history": schemas.CORE_HISTORY,
    "core_recent": schemas.CORE_HISTORY,
    "companies": schemas.COMPANIES,
    "company_renames": schemas.COMPANY_RENAMES,
    "watchlists": schemas.WATCHLISTS,
    "trading_days": schemas.TRADING_DAYS,
}

parse_ts = datetime.fromisoformat
parse_date = date.fromisoformat


def bar(
    ticker, ts, open_=10, high=None, low=None, close=None, volume=100, loaded_at=None
) -> tuple:
    """Build a bar delivery row. Prices default to the open and ``loaded_at`` to 01:00 the next day."""
    ts = parse_ts(ts) if isinstance(ts, str) else ts
    prices = [
        float(open_ if price is None else price) for price in (open_, high, low, close)
    ]
    default_loaded_at = datetime.combine(ts.date() + timedelta(days=1), time(1))
    return (
        ticker,
        ts,
        *prices,
        volume,
        parse_ts(loaded_at) if loaded_at else default_loaded_at,
    )


def make_response_body(bars: Iterable[tuple], quoted: bool = True) -> str:
    """Serialize bar delivery rows as a JSON response body."""
    series = {
        str(ts): dict(
            zip(ENTRY_KEYS, map(str, ohlcv) if quoted else ohlcv, strict=True)
        )
        for _, ts, *ohlcv, _ in bars
    }
    return json.dumps(
        {"Header": {"step": "1min"}, SERIES_KEY: series}, indent=None if quoted else 1
    )


def make_history_row(
    ticker: str, day: date | str, close: float | None = 10.0, **overrides
) -> tuple:
    """Build a ``core_history`` row from plausible defaults and per-column ``overrides``."""
    day = parse_date(day) if isinstance(day, str) else day
    start = datetime.combine(day, time(9, 30))
    end = datetime.combine(day, time(16))
    row = dict.fromkeys(schemas.CORE_HISTORY.names, start)
    row |= dict.fromkeys(["day_open", "day_close", "high", "low"], close)
    row |= {"trade_date": day, "date_end": end, "diff_exchange": 0.0, "ticker": ticker}
    row |= {"day_volume": 1000, "max_volume": 100, "company": f"{ticker} Ltd"}
    return tuple((row | overrides).values())


def make_df(spark: SparkSession, table: str, rows: Iterable[Sequence]) -> DataFrame:
    """Create a DataFrame from ``rows`` with the schema of an input table."""
    return create_local_df(spark, rows, TABLE_SCHEMAS[table])


def make_core_df(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Create a DataFrame with the core layer's schema from `make_history_row` rows."""
    history_df = make_df(spark, "core_history", rows).withColumnRenamed(
        "trade_date", "day"
    )
    return history_df.selectExpr("*", "CAST(day AS TIMESTAMP_NTZ) AS date")


def make_price_history(
    ticker: str, returns: Iterable[float], start: str = "2024-01-01"
) -> list[tuple]:
    """Build history rows for consecutive days, compounding ``returns`` from a close of 100."""
    closes = [100.0]
    for daily_return in returns:
        closes.append(closes[-1] * (1 + float(daily_return)))
    return [
        make_history_row(ticker, parse_date(start) + timedelta(n), c)
        for n, c in enumerate(closes)
    ]


def write_file(path: Path, table: str, rows: Iterable[Sequence]) -> None:
    """Write ``rows`` as one Parquet file with the schema of an input table."""
    schema = to_arrow_schema(TABLE_SCHEMAS[table])
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(records, schema), path)


def write_tables(folder: Path, **tables: Iterable[Sequence]) -> str:
    """Write all input tables to ``folder``. Omitted tables are written empty."""
    for table in TABLE_SCHEMAS:
        write_file(folder / f"{table}.parquet", table, tables.get(table, []))
    return str(folder)


# Unsorted, with a duplicate, ties on high, low and max volume, and a volume equal to another day's max.
GOLDEN_BARS = [
    bar("AAA", "2024-01-04 09:32", 103, 103.5, 101, 102, 200),
    bar("AAA", "2024-01-04 09:30", 100, 101, 99, 100.5, 500),
    bar("AAA", "2024-01-04 09:31", 100.5, 104, 100, 103, 900),
    bar("AAA", "2024-01-04 09:31", 100.5, 104, 100, 103, 900),
    bar("AAA", "2024-01-05 09:30", 200, 205, 198, 201, 900),
    bar("AAA", "2024-01-05 09:31", 201, 205, 190, 195, 1000),
    bar("AAA", "2024-01-05 09:32", 195, 196, 190, 190, 1000),
    bar("BBB", "2024-01-04 19:59", 50, 51, 49, 50, 500),
]

# Tickers that differ only in case, padding or Unicode normalization, that are unsafe in paths,
# and that sort differently in UTF-8 and UTF-16.
EDGE_CASE_TICKERS = [
    "AAA",
    "aaa",
    "AAA ",
    "",
    "B/=%+.1",
    "É",
    "É",
    "Ａ",
    "\U0001d400",
    "007",
]
EDGE_CASE_NAMES = [
    None,
    "",
    " pad ",
    "O'Neil",
    'A, "B"',
    "two\r\nlines",
    "back\\",
    "Жук",
    "x" * 40_000,
]


def make_edge_case_tables(seed: int = 7) -> dict[str, list[tuple]]:
    """Generate small input tables with many ties, gaps, nulls and boundary values."""
    rng = random.Random(seed)
    days = [parse_date("2024-10-01") + timedelta(n) for n in range(164)]
    trading_days = [
        day for day in days if day.weekday() < 5 and day != parse_date("2025-01-01")
    ]
    bars = _make_edge_case_bars(rng)
    edit_times = [
        None,
        parse_ts("2025-01-05 09:00"),
        parse_ts("2025-01-05 10:00"),
        parse_ts("2025-03-09 02:30"),
    ]
    names = [*EDGE_CASE_NAMES[:4], "O'NEIL"]
    return {
        "bars": bars,
        "payloads": _make_edge_case_payloads(rng),
        "core_history": _make_edge_case_history(rng, days[:135], trading_days),
        "companies": [
            *zip(EDGE_CASE_TICKERS[:-1], EDGE_CASE_NAMES, strict=True),
            ("IDLE", "Never Traded"),
        ],
        "company_renames": [
            (
                n,
                rng.choice([*EDGE_CASE_TICKERS[:4], "NEW"]),
                *map(rng.choice, (names, edit_times)),
            )
            for n in range(60)
        ],
        "watchlists": [
            (rng.randrange(7), rng.choice([*EDGE_CASE_TICKERS, None, "?"]))
            for _ in range(30)
        ],
        "trading_days": [
            (
                day,
                parse_ts(f"{day} 04:00"),
                parse_ts(f"{day} 17:00" if day.day == 7 else f"{day} 20:00"),
            )
            for day in trading_days[3:]
        ],
    }


def _make_edge_case_bars(rng: random.Random) -> list[tuple]:
    # 2025-03-09 is the Sunday when DST starts in New York: clocks skip from 02:00 to 03:00.
    days = [
        "2025-02-28",
        "2025-03-06",
        "2025-03-07",
        "2025-03-08",
        "2025-03-09",
        "2025-03-11",
    ]
    times = """00:00 00:14 01:59 02:00 02:30 03:00 04:00 04:59 05:00 06:01 09:29:59.5 09:30 09:45
        10:00:00.000001 10:15 15:59 16:00 17:00 18:59 19:00 20:00 23:59""".split()
    prices = [10.0, 10.0, 10.1, 10.25, 9.9, 11.0, 12.0] * 12
    prices += [100.0, 0.0, -1.0, NAN, INF, -INF, None]
    volumes = [100, 100, 200, 300, 700] * 5 + [0, -50, 3_000_000_000, None]
    delays = [
        timedelta(hours=hours) for hours in (-1, 0, 5, 5, 5, 20, 30, 48, 48.001, 200)
    ]
    rows = [
        (
            "ONLY_BROKEN",
            None,
            None,
            None,
            None,
            None,
            None,
            parse_ts("2025-03-01 01:00"),
        )
    ] * 2
    for ticker in EDGE_CASE_TICKERS:
        for day in rng.sample(days, 4):
            for _ in range(rng.choice([1, 4, 25])):
                ts = parse_ts(f"{day} {rng.choice(times)}")
                values = (ticker, ts, *rng.choices(prices, k=4), rng.choice(volumes))
                num_copies = rng.choice([1, 3])
                rows += [(*values, ts + rng.choice(delays)) for _ in range(num_copies)]
    rows += [bar("aaa", "2025-03-07 12:00")] * (BUSY_ROWS_PER_DAY + 1)
    rng.shuffle(rows)
    return rows


def _make_edge_case_payloads(rng: random.Random) -> list[tuple]:
    def make_random_body(run_date: date) -> str:
        start = datetime.combine(run_date, time(2, 30)) - timedelta(days=3)
        timestamps = [
            start + timedelta(hours=6 * n) for n in range(14) if rng.random() < 0.4
        ]
        ohlcv_choices = (
            [0, 10, 10],
            [11, 11, 12],
            [9, 9, -1],
            [10, 10, 10.5],
            [100, 100, -5],
        )
        bars = [
            bar("", ts, *map(rng.choice, ohlcv_choices)) for ts in timestamps or [start]
        ]
        return make_response_body(bars, quoted=rng.random() < 0.7)

    def corrupt_body(body: str) -> str | None:
        replacements = [("1. open", "1. Open"), (":30:00", ":61:00")]
        replacements += [('"100"', '"1.5"'), ('"9.0"', '"NaN"')]
        invalid_bodies = [
            None,
            "",
            "<html>",
            body[:-1],
            json.dumps({SERIES_KEY: {}}),
            '{"Note": "slow down"}',
        ]
        return rng.choice(
            invalid_bodies + [body.replace(old, new, 2) for old, new in replacements]
        )

    rows = []
    clean_runs = [parse_date("2025-03-08"), parse_date("2025-03-10")]
    for run_date in [
        parse_date("2025-02-11"),
        *clean_runs,
        parse_date("2025-03-09"),
        parse_date("2025-03-12"),
    ]:
        is_clean_run = run_date in clean_runs
        for ticker in rng.sample(
            EDGE_CASE_TICKERS[:-1] if is_clean_run else EDGE_CASE_TICKERS, 8
        ):
            for _ in range(rng.choice([1, 2, 3])):
                body = make_random_body(run_date)
                is_intact = is_clean_run or rng.random() < 0.6
                rows.append(
                    (ticker, run_date, body if is_intact else corrupt_body(body))
                )
    rng.shuffle(rows)
    return [(payload_id, *row) for payload_id, row in enumerate(rows)]


def _make_edge_case_history(
    rng: random.Random, days: list[date], trading_days: list[date]
) -> list[tuple]:
    market_returns = {day: rng.gauss(0, 0.05) for day in days}
    edge_cases = [
        {"day_close": None},
        {"day_close": NAN},
        {"day_close": 0.0},
        {"day_open": 0.0, "diff_exchange": None},
        {"day_open": NAN, "diff_exchange": NAN},
        {"day_volume": None},
        {"day_volume": 5},
        {"day_volume": 2**53 + 1},
        {"high": INF},
        {"low": 500.0},
        {"max_volume": -1},
        {"low_interval": parse_ts("2025-03-09 02:30:00.000001")},
        {"high_interval": parse_ts("2024-11-03 01:30")},
        {"date_end": parse_ts("2024-01-01 12:00")},
        *({"company": name} for name in EDGE_CASE_NAMES[:-1]),
    ]
    rows = [make_history_row("FLAT", day) for day in trading_days[:70]]
    rows += [make_history_row("ONCE", "2025-01-02", company=EDGE_CASE_NAMES[-1])]
    rows += [
        make_history_row(t, "2025-03-11", date_end=parse_ts("2025-03-11"))
        for t in EDGE_CASE_TICKERS[:5]
    ]
    for index, ticker in enumerate(EDGE_CASE_TICKERS):
        close = 50.0
        for day in days[index * 3 :]:
            if rng.random() > (0.9 if day in trading_days else 0.05):
                continue
            open_ = close
            daily_return = market_returns[day] * (index % 3 > 0) + rng.gauss(
                0, 0.005 * (index % 5)
            )
            close = round(close * (1 + daily_return), 1)
            metrics = {
                "day_open": open_,
                "high": max(open_, close) + rng.choice([0, 0.5]),
                "low": min(open_, close),
                "day_volume": rng.choice([1000, 1000, 1001, 2000, 3000, 9000]),
            }
            for _ in range(rng.choice([1, 1, 2, 3])):
                overrides = rng.choice(edge_cases) if rng.random() < 0.25 else {}
                rows.append(
                    make_history_row(ticker, day, close, **(metrics | overrides))
                )
    rng.shuffle(rows)
    return rows
