"""Registry of built-in jobs and reports. Each takes a SparkSession and the input directory."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from barmart.analytics import queries as analytics
from barmart.models import queries as models
from barmart.operators import queries as operators
from barmart.plans import queries as plans
from barmart.quality import queries as quality
from barmart.streaming import queries as streaming

QUERIES: dict[str, Callable[..., DataFrame]] = {
    name: function
    for module in (plans, operators, quality, analytics, models, streaming)
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and not name.startswith("_")
}
