"""Registry of queries by name, used by the CLI."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tallyhall.plans.judge import queries as judge
from tallyhall.plans.medals import queries as medals
from tallyhall.plans.social import queries as social
from tallyhall.plans.transport import queries as transport
from tallyhall.streaming import queries as streaming

Query = Callable[[SparkSession, str], DataFrame]

QUERIES: dict[str, Query] = {
    name: function
    for module in (medals, judge, social, transport, streaming)
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}
