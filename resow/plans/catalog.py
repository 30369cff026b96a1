"""Registry of predefined queries by name, used by the CLI and tests."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from resow.plans.campaigns import queries as campaigns
from resow.plans.contacts import queries as contacts
from resow.plans.features import queries as features
from resow.plans.intake import queries as intake
from resow.plans.models import queries as models
from resow.plans.products import queries as products
from resow.plans.retention import queries as retention
from resow.plans.upkeep import queries as upkeep
from resow.streaming import queries as streams

QUERY_MODULES = (
    intake,
    retention,
    features,
    products,
    contacts,
    campaigns,
    models,
    upkeep,
    streams,
)

QUERIES: dict[str, Callable[..., DataFrame]] = {
    name: query
    for module in QUERY_MODULES
    for name, query in vars(module).items()
    if inspect.isfunction(query)
    and query.__module__ == module.__name__
    and not name.startswith("_")
}


def get_query_summary(name: str) -> str:
    """Return the first line of the query's docstring."""
    return inspect.getdoc(QUERIES[name]).partition("\n")[0]


def accepts_argument(name: str, argument: str) -> bool:
    """Return whether the query accepts an argument, such as ``settings`` or ``store_dir``."""
    return argument in inspect.signature(QUERIES[name]).parameters
