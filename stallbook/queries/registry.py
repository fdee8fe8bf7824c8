"""Registry of public query functions, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from stallbook.queries import (
    catalogue,
    forecasting,
    ingest,
    orders,
    quality,
    sales,
    staging,
    stock,
)

QUERIES: dict[str, Callable[..., DataFrame]] = {
    name: function
    for module in (
        ingest,
        staging,
        orders,
        sales,
        catalogue,
        stock,
        forecasting,
        quality,
    )
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and not name.startswith("_")
}
