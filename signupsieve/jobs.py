"""Job registry. A job is a public function whose first parameters are ``spark`` and ``data_dir``."""

from __future__ import annotations

import inspect
from collections.abc import Callable
from types import ModuleType

from pyspark.sql import DataFrame

from signupsieve.accounts import queries as account_queries
from signupsieve.analysis import queries as analysis_queries
from signupsieve.links import queries as link_queries
from signupsieve.models import queries as model_queries
from signupsieve.plans import (
    case_files,
    export,
    full_run,
    list_renewal,
    monitoring,
    refresh,
    reputation,
    score_log,
    validation,
)
from signupsieve.scoring import queries as scoring_queries
from signupsieve.streaming import alerts, fallout, ingest, scoring

_PUBLISHING_MODULES = (
    full_run,
    export,
    monitoring,
    refresh,
    reputation,
    score_log,
    validation,
)
_ANALYST_MODULES = (case_files, list_renewal)
_QUERY_MODULES = (
    scoring_queries,
    analysis_queries,
    account_queries,
    link_queries,
    model_queries,
)
_STREAMING_MODULES = (ingest, scoring, alerts, fallout)


def discover_jobs(*modules: ModuleType) -> dict[str, Callable[..., DataFrame]]:
    """Return the job functions found in the given modules, keyed by name."""
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
    }


JOBS = discover_jobs(
    *_PUBLISHING_MODULES, *_ANALYST_MODULES, *_QUERY_MODULES, *_STREAMING_MODULES
)
