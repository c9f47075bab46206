"""Support-ticket triage and workload analytics on Apache Spark.

``plans`` contains the runnable jobs. They read a directory of tables through ``sources`` and compose the
DataFrame transformations in ``operators``, ``learning`` and ``streaming``.
"""

import sys

from pyspark import cloudpickle

from queuelens.settings import DEFAULTS, Settings

__all__ = ["DEFAULTS", "Settings"]

# Pickle the helpers that run in Python workers by value, so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
