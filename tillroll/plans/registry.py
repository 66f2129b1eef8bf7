"""Registry of plans by name, used by the CLI."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from tillroll.plans import (
    baskets,
    estimates,
    loads,
    orders,
    pricing,
    quality,
    sales,
    streams,
)

PLANS: dict[str, Callable[..., DataFrame]] = {
    name: member
    for module in (orders, quality, loads, sales, pricing, baskets, streams, estimates)
    for name, member in vars(module).items()
    if inspect.isfunction(member)
    and member.__module__ == module.__name__
    and name[0] != "_"
}


def get_plan_sql(name: str) -> str | None:
    """Return a plan's DuckDB reference query, or None if it has no exact SQL equivalent."""
    return getattr(inspect.getmodule(PLANS[name]), f"{name.upper()}_SQL", None)


def describe_plans() -> str:
    """Return one line per plan with its name and the first line of its docstring."""
    summaries = {
        name: inspect.getdoc(plan).splitlines()[0] for name, plan in PLANS.items()
    }
    width = max(map(len, PLANS))
    return "\n".join(
        f"{name:{width}}  {summary}" for name, summary in summaries.items()
    )
