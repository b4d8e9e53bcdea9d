"""Per-ticker trend analytics across days. All functions take core rows as stored."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, when

from barmart.analytics.series import (
    TICKER_DATE_WINDOW,
    get_valid_close_days,
    get_daily_records,
    get_valid_volume_days,
)
from barmart.functions.prices import (
    diff_exchange,
    is_finite,
    is_positive,
    percent_change,
)
from barmart.functions.times import explode_periods


def roll_up_by_period(core_df: DataFrame) -> DataFrame:
    """Aggregate daily summaries by week and by month."""
    return (
        get_daily_records(core_df, through="low_interval")
        .filter(is_finite("day_volume", "day_open", "day_close", "high", "low"))
        .select("*", explode_periods("trade_date", "week", "month"))
        .groupBy("ticker", "grain", "period_start")
        .agg(
            expr("int(count(*)) AS day_count"),
            expr("sum(day_volume) AS volume"),
            expr("min_by(day_open, trade_date) AS period_open"),
            expr("max_by(day_close, trade_date) AS period_close"),
            diff_exchange("period_open", "period_close").alias("diff_exchange"),
            expr("max(high) AS high"),
            expr("min_by(high_interval, struct(-high, trade_date)) AS high_interval"),
            expr("min(low) AS low"),
            expr("min_by(low_interval, struct(low, trade_date)) AS low_interval"),
        )
    )


def compute_daily_changes(core_df: DataFrame) -> DataFrame:
    """Compute the overnight gap, close-to-close return and cumulative return, in percent."""
    lagged_df = get_valid_close_days(core_df).selectExpr(
        "*",
        f"lag(trade_date) OVER ({TICKER_DATE_WINDOW}) AS previous_date",
        f"lag(day_close) OVER ({TICKER_DATE_WINDOW}) AS previous_close",
        f"first(day_close) OVER ({TICKER_DATE_WINDOW}) AS first_close",
    )
    gap_pct = when(
        is_positive("day_open"), percent_change("day_open", "previous_close")
    )
    return lagged_df.select(
        "ticker",
        "trade_date",
        "day_close",
        "previous_date",
        "previous_close",
        gap_pct.alias("gap_pct"),
        percent_change("day_close", "previous_close").alias("return_pct"),
        percent_change("day_close", "first_close").alias("total_pct"),
    )


def _rolling_aggregate_sql(aggregate: str, window_size: int) -> str:
    """Build SQL for a per-ticker rolling aggregate that is null until the window is full."""
    window_spec = f"{TICKER_DATE_WINDOW} ROWS {window_size - 1} PRECEDING"
    return f"IF(row_number() OVER ({TICKER_DATE_WINDOW}) >= {window_size}, {aggregate} OVER ({window_spec}), NULL)"


def compute_bollinger_bands(
    core_df: DataFrame,
    short_window: int = 20,
    long_window: int = 50,
    num_std: float = 2,
) -> DataFrame:
    """Compute two SMAs of the close, with bands ``num_std`` deviations around the short one."""
    return (
        get_valid_close_days(core_df)
        .selectExpr(
            "ticker",
            "trade_date",
            "day_close",
            f"{_rolling_aggregate_sql('avg(day_close)', short_window)} AS sma_{short_window}",
            f"{_rolling_aggregate_sql('avg(day_close)', long_window)} AS sma_{long_window}",
            f"{num_std}D * {_rolling_aggregate_sql('stddev_pop(day_close)', short_window)} AS spread",
        )
        .selectExpr(
            "* EXCEPT (spread)",
            f"sma_{short_window} + spread AS upper_band",
            f"sma_{short_window} - spread AS lower_band",
        )
    )


def detect_breakouts(
    core_df: DataFrame, calendar_days: int = 90, min_rows: int = 20
) -> DataFrame:
    """Find closes strictly above or below all closes in the preceding ``calendar_days``."""
    lookback_window = f"""(PARTITION BY ticker ORDER BY day_number
                     RANGE BETWEEN {calendar_days} PRECEDING AND 1 PRECEDING)"""
    extremes_df = (
        get_valid_close_days(core_df)
        .selectExpr(
            "ticker", "trade_date", "day_close", "unix_date(trade_date) AS day_number"
        )
        .selectExpr(
            "*",
            f"count(*) OVER {lookback_window} AS earlier_rows",
            f"max(struct(day_close AS close, trade_date)) OVER {lookback_window} AS top",
            f"max(struct(-day_close AS negated, trade_date)) OVER {lookback_window} AS bottom",
        )
    )
    return (
        extremes_df.filter(f"earlier_rows >= {min_rows}")
        .filter("day_close > top.close OR day_close < -bottom.negated")
        .selectExpr(
            "ticker",
            "trade_date",
            "IF(day_close > top.close, 'high', 'low') AS kind",
            "day_close",
            "IF(day_close > top.close, top.close, -bottom.negated) AS previous_extreme",
            "IF(day_close > top.close, top.trade_date, bottom.trade_date) AS previous_date",
        )
    )


def compute_max_drawdowns(core_df: DataFrame) -> DataFrame:
    """Compute each ticker's maximum drawdown, with its peak, trough and recovery dates."""
    # Negate the close so that ties between equal peaks resolve to the earliest date.
    running_peak_sql = f"min(struct(-day_close AS negated, trade_date)) OVER ({TICKER_DATE_WINDOW}) AS peak"
    drawdowns_df = (
        get_valid_close_days(core_df)
        .selectExpr("ticker", "trade_date", "day_close", running_peak_sql)
        .withColumn("fall", diff_exchange("(-peak.negated)", "day_close"))
    )
    max_drawdown_sql = (
        "min(struct(-fall, trade_date, fall, peak)) OVER (PARTITION BY ticker) AS worst"
    )
    is_recovered_sql = """worst.fall > 0 AND trade_date > worst.trade_date
                  AND day_close >= -worst.peak.negated"""
    return (
        drawdowns_df.selectExpr("*", max_drawdown_sql)
        .groupBy("ticker")
        .agg(
            expr("max(fall) AS drawdown_pct"),
            expr("min(worst.peak.trade_date) FILTER (WHERE fall > 0) AS peak_date"),
            expr("min(worst.trade_date) FILTER (WHERE fall > 0) AS trough_date"),
            expr(f"min(trade_date) FILTER (WHERE {is_recovered_sql}) AS recovery_date"),
        )
    )


def detect_streaks(core_df: DataFrame, min_days: int = 3) -> DataFrame:
    """Find streaks of at least ``min_days`` consecutive 'up' closes or 'down' closes."""
    direction_sql = (
        "CASE WHEN day_close > before THEN 'up' WHEN day_close < before THEN 'down' END"
    )
    streaks_df = (
        get_valid_close_days(core_df)
        .selectExpr("*", f"lag(day_close) OVER ({TICKER_DATE_WINDOW}) AS before")
        .selectExpr("*", f"{direction_sql} AS direction")
        .selectExpr(
            "*",
            f"direction IS DISTINCT FROM lag(direction) OVER ({TICKER_DATE_WINDOW}) AS turned",
        )
        .selectExpr("*", f"sum(int(turned)) OVER ({TICKER_DATE_WINDOW}) AS run")
    )
    change_pct = percent_change(
        "max_by(day_close, trade_date)", "min_by(before, trade_date)"
    )
    return (
        streaks_df.filter("direction IS NOT NULL")
        .groupBy("ticker", "run", "direction")
        .agg(
            expr("min(trade_date) AS start_date"),
            expr("max(trade_date) AS end_date"),
            expr("int(count(*)) AS day_count"),
            change_pct.alias("change_pct"),
        )
        .filter(f"day_count >= {min_days}")
        .select(
            "ticker", "start_date", "end_date", "direction", "day_count", "change_pct"
        )
    )


def detect_volume_surges(
    core_df: DataFrame, factor: float = 3, lookback_days: int = 20
) -> DataFrame:
    """Find days with at least ``factor`` times the median volume of the preceding trading days."""
    lookback_window = (
        f"{TICKER_DATE_WINDOW} ROWS BETWEEN {lookback_days} PRECEDING AND 1 PRECEDING"
    )
    median_sql = f"(double(earlier[{(lookback_days - 1) // 2}]) + earlier[{lookback_days // 2}]) / 2"
    return (
        get_valid_volume_days(core_df, through="max_volume_interval")
        .selectExpr(
            "*",
            f"sort_array(collect_list(day_volume) OVER ({lookback_window})) AS earlier",
        )
        .selectExpr(
            "*",
            f"IF(array_size(earlier) = {lookback_days}, {median_sql}, NULL) AS usual_volume",
        )
        .filter(f"day_volume >= {factor}D * usual_volume")
        .selectExpr(
            "ticker",
            "trade_date",
            "day_volume",
            "usual_volume",
            "day_volume / usual_volume AS ratio",
            "diff_exchange",
            "max_volume_interval",
        )
    )
