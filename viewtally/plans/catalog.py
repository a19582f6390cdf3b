"""Registry of the built-in queries, keyed by name."""

import inspect
import sys
from collections.abc import Callable

from pyspark.sql import DataFrame

from viewtally.plans import (
    attention,
    campaign_lists,
    data_quality,
    estimates,
    lifecycle,
    live_views,
    messages,
    modelling,
    report_streams,
    statements,
    stored_reports,
    topic_watch,
    traffic,
)

_MODULES = (
    report_streams,
    lifecycle,
    live_views,
    messages,
    stored_reports,
    campaign_lists,
    data_quality,
    topic_watch,
    traffic,
    attention,
    statements,
    estimates,
    modelling,
)

QUERIES: dict[str, Callable[..., DataFrame]] = {
    name: member
    for module in _MODULES
    for name, member in vars(module).items()
    if inspect.isfunction(member)
    and member.__module__ == module.__name__
    and not name.startswith("_")
}


def get_query_sql(name: str) -> str | None:
    """Return the reference SQL for the named query, or None if it has none."""
    return getattr(sys.modules[QUERIES[name].__module__], f"{name.upper()}_SQL", None)
