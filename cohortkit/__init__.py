"""Build and describe cohorts from linked administrative records, on Apache Spark."""

import sys

from pyspark import cloudpickle

from cohortkit.session import build_session
from cohortkit.sources.project_area import ProjectArea
from cohortkit.sources.release import Release

__all__ = ["ProjectArea", "Release", "build_session"]

# Pickle this package by value, so that it does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
