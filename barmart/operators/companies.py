"""Join company names, classify edits to the lookup table and build the name history."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, expr

from barmart.functions.times import to_day
from barmart.operators.ordering import first_row_per_key, with_adjacent_rows

_VALID_EDIT_CONDITION = "company IS NOT NULL AND changed_at IS NOT NULL"


def with_company(summaries: DataFrame, companies: DataFrame) -> DataFrame:
    """Add the ``company`` column, dropping tickers that are missing from the lookup."""
    return summaries.join(companies, "ticker")


def unknown_tickers(df: DataFrame, companies: DataFrame) -> DataFrame:
    """Return the distinct tickers missing from the lookup, with a rejection ``reason``."""
    unmatched = df.select("ticker").distinct().join(companies, "ticker", "left_anti")
    return unmatched.selectExpr("ticker", "'unknown_ticker' AS reason")


def refresh_company_names(core: DataFrame, companies: DataFrame) -> DataFrame:
    """Update each row to its ticker's current company name; unknown tickers keep the stored one.

    ``label_status`` marks the stored name as 'same', 'changed' or 'unknown'.
    Only exact duplicates can skew a ticker here. Salting cannot separate them, but adaptive query
    execution splits the skewed partition, since nothing after the join depends on its partitioning.
    """
    current_names = companies.selectExpr(
        "ticker", "company AS current_name", "true AS known"
    )
    status = """CASE WHEN known IS NULL THEN 'unknown'
                     WHEN company <=> current_name THEN 'same'
                     ELSE 'changed' END"""
    updates = {
        "company": expr("IF(known, current_name, company)"),
        "label_status": expr(status),
    }
    return (
        core.join(current_names, "ticker", "left")
        .withColumns(updates)
        .drop("current_name", "known")
    )


def find_invalid_edits(renames: DataFrame) -> DataFrame:
    """Return edits with a missing name or timestamp, with a rejection ``reason``."""
    reason = "IF(company IS NULL, 'missing_name', 'missing_time') AS reason"
    return renames.filter(f"NOT ({_VALID_EDIT_CONDITION})").selectExpr("*", reason)


def classify_lookup_changes(companies: DataFrame, renames: DataFrame) -> DataFrame:
    """Classify each ticker's latest valid edit as 'inserted', 'updated' or 'unchanged'."""
    edits = first_row_per_key(
        renames.filter(_VALID_EDIT_CONDITION),
        ["ticker"],
        "changed_at DESC, rename_id DESC",
    )
    stored_names = companies.selectExpr(
        "ticker", "company AS stored_name", "true AS known"
    )
    action = """CASE WHEN known IS NULL THEN 'inserted'
                     WHEN company <=> stored_name THEN 'unchanged'
                     ELSE 'updated' END AS action"""
    joined = edits.join(stored_names, "ticker", "left")
    return joined.selectExpr("ticker", "company", action, "changed_at")


def build_name_history(companies: DataFrame, renames: DataFrame) -> DataFrame:
    """Build a versioned (SCD Type 2) name history per ticker, with contiguous validity periods."""
    edits = first_row_per_key(
        renames.filter(_VALID_EDIT_CONDITION),
        ["ticker", "changed_at"],
        "rename_id DESC",
    )
    timeline = (
        edits.selectExpr("ticker", "company", "changed_at AS ts")
        .unionByName(companies, allowMissingColumns=True)
        .withColumn("day", coalesce(to_day("ts"), expr("DATE '0001-01-01'")))
    )
    changes = (
        with_adjacent_rows(timeline, "company")
        .filter("previous IS NULL OR company IS DISTINCT FROM previous.company")
        .select(*timeline.columns)
    )
    return with_adjacent_rows(changes).selectExpr(
        "ticker",
        "int(position) AS version",
        "company",
        "ts AS valid_from",
        "following.ts AS valid_to",
        "following IS NULL AS is_current",
    )
