"""Surrogate keys."""

from pyspark.sql import Column
from pyspark.sql.functions import expr


def surrogate_key(natural_key: str) -> Column:
    """Hash a natural key into a deterministic, non-negative 60-bit surrogate key.

    No sequence or lookup table is needed, so keys are stable as other values are added or removed,
    and any database with MD5 can recompute them.
    """
    return expr(f"CAST(conv(substring(md5({natural_key}), 1, 15), 16, 10) AS BIGINT)")
