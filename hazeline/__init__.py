"""Hazeline: Spark jobs that ingest, validate, calibrate and publish air-quality sensor data."""

import sys

from pyspark import cloudpickle

from hazeline.config import Settings
from hazeline.session import build_session, configure

__all__ = ["Settings", "build_session", "configure"]

# Pickle the few helpers that run inside tasks by value, so the package doesn't need to be
# installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
