"""Job registry: public functions that take ``spark`` and ``data_dir`` and return a DataFrame."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from kerbline.analytics import (
    design,
    hotspots,
    network,
    pavement,
    permits,
    rankings,
    resurfacing,
    robustness,
    routes,
    screening,
    summaries,
    timing,
    traffic,
)
from kerbline.incremental import all_models, as_it_was, corridors, crashes, streets
from kerbline.learning import frequency, outcomes, profiles, volumes
from kerbline.plans import build, loads
from kerbline.quality import catalog, match_audits, recovery, source_audits, validation
from kerbline.streaming import alerts, live_tables, monitors

_MODULES = (
    *(build, loads),
    *(validation, catalog, source_audits, match_audits, recovery),
    *(rankings, robustness, screening, hotspots, design, summaries, timing),
    *(pavement, resurfacing, traffic, permits, network, routes),
    *(frequency, outcomes, volumes, profiles),
    *(crashes, corridors, streets, all_models, as_it_was),
    *(live_tables, monitors, alerts),
)

JOBS: dict[str, Callable[..., DataFrame]] = {
    name: function
    for module in _MODULES
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and not name.startswith("_")
    and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
    and inspect.signature(function).return_annotation is DataFrame
}
