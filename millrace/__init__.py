"""Millrace turns raw logs and metric samples into typed, enriched tables with Spark."""

import sys

from pyspark import cloudpickle

from millrace.session import configure, get_session
from millrace.settings import SettingError

__all__ = ["SettingError", "configure", "get_session"]
__version__ = "0.1.0"

# Pickle the helpers that run inside tasks by value, so the package need not be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
