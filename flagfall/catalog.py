"""Registry of the named queries that can be run on a dataset directory."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from flagfall.models import queries as models
from flagfall.network import queries as network
from flagfall.plans import queries as plans
from flagfall.quality import queries as quality
from flagfall.reports import queries as reports
from flagfall.streaming import queries as streaming

QUERIES: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: function
    for module in (plans, quality, reports, network, models, streaming)
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and name[0] != "_"
}
