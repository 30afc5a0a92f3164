"""Shipping of this package's code to Python workers, and values that workers keep.

Functions handed to ``mapInPandas`` or ``applyInPandasWithState`` are pickled
with the task.  When the package is not installed on the executors, pickling
its functions by value lets the tasks run anyway; when it is installed, the
values are merely a little larger.
"""

from __future__ import annotations

import sys
from collections.abc import Callable, Hashable
from types import ModuleType
from typing import TypeVar

T = TypeVar("T")


def ship_package_code() -> None:
    from pyspark import cloudpickle

    package = sys.modules[__name__.split(".")[0]]
    if package.__name__ not in cloudpickle.list_registry_pickle_by_value():
        cloudpickle.register_pickle_by_value(package)


def kept_in_worker(key: Hashable, make: Callable[[], T]) -> T:
    """A value that a Python worker makes once and keeps for later tasks.

    Shipped functions get new globals in each task, so the value lives in a module of its
    own.  In those globals, each task would leave one behind until Python looks for cycles."""
    kept = sys.modules.setdefault("_pagetide_kept", ModuleType("_pagetide_kept")).__dict__.setdefault("values", {})
    if key not in kept:
        kept[key] = make()
    return kept[key]
