"""Spark jobs that ingest mainframe feeds into a data lake and validate the loaded data."""

import sys

from pyspark import cloudpickle

# Pickle the few Python helpers used in tasks by value, so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
