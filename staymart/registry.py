"""Every job by name. A job is a function of a session and a data folder that returns a DataFrame."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from staymart.cleaning import jobs as cleaning
from staymart.guests import jobs as guests
from staymart.history import jobs as history
from staymart.market import jobs as market
from staymart.market import lookups
from staymart.models import jobs as models
from staymart.plans import jobs as plans
from staymart.pricing import jobs as pricing
from staymart.quality import jobs as quality
from staymart.sources import jobs as sources
from staymart.streaming import jobs as streaming

JOBS: dict[str, Callable[..., DataFrame]] = {
    name: job
    for module in (
        plans,
        sources,
        cleaning,
        quality,
        market,
        pricing,
        guests,
        history,
        streaming,
        models,
        lookups,
    )
    for name, job in vars(module).items()
    if inspect.isfunction(job)
    and job.__module__ == module.__name__
    and not name.startswith("_")
}
