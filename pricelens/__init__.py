"""pricelens: Spark-native property valuation and pricing-anomaly analytics.

Completed house sales go through audit, cleaning, feature derivation, market
segmentation, time-ordered model fitting, local conformal intervals and an
anomaly ledger with slice diagnostics.  Every step is a DataFrame operator
that runs on a Spark cluster; only small fitted statistics reach the driver.
"""

__version__ = "0.1.0"

import sys as _sys

from pyspark import cloudpickle as _cloudpickle

# Functions of this package that run inside Spark tasks (Arrow batch
# functions and their helpers) travel with the task by value, so executors
# need not have the package installed.
_cloudpickle.register_pickle_by_value(_sys.modules[__name__])
