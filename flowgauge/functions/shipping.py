"""Serialize Python helpers used in tasks so they need not be installed on executors."""

import sys

from pyspark import cloudpickle


def pickle_module_by_value(module_name: str) -> None:
    """Register a module to be pickled by value, so its functions are serialized with the tasks."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])
