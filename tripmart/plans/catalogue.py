"""Registry of all jobs, keyed by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from tripmart.plans import (
    cleaning,
    dashboard,
    deliveries,
    exploration,
    features,
    forecasting,
    mining,
    olap,
    requests,
    steps,
    streams,
    warehouse,
)

JOB_MODULES = (
    steps,
    cleaning,
    deliveries,
    warehouse,
    olap,
    exploration,
    features,
    mining,
    forecasting,
    requests,
    dashboard,
    streams,
)


def _is_job(member: object) -> bool:
    return inspect.isfunction(member) and inspect.getfullargspec(member).args == [
        "spark",
        "data_dir",
        "output_dir",
    ]


JOBS: dict[str, Callable[..., DataFrame]] = {
    name: member
    for module in JOB_MODULES
    for name, member in vars(module).items()
    if _is_job(member)
}
