"""Catalogue of the jobs by name, for the command line and schedulers."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from campusflow.plans import integrity, payroll, reports, requests, routines, transitions
from campusflow.streaming import jobs as streams

Job = Callable[[SparkSession, str], DataFrame]


def catalogue() -> dict[str, Job]:
    """Every job of ``(spark, location)`` the library offers, by name."""
    modules = (integrity, reports, payroll, transitions, requests, routines, streams)
    found: dict[str, Job] = {}
    for module in modules:
        for name in getattr(module, "JOBS", ()):
            found[name] = getattr(module, name)
    return found
