"""Shipping Python-worker code with the task.

Modules whose functions run inside Spark's Python workers (Arrow-batched
pandas operators) are registered for pickling by value, so executors do not
need this package installed: the functions and classes travel with the task.
"""

from __future__ import annotations

import sys

from pyspark import cloudpickle


def ship_with_tasks(module_name: str) -> None:
    """Pickle the functions and classes of ``module_name`` by value."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])
