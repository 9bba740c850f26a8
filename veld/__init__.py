"""veld: Spark jobs for retail, customer-profile, telecom usage, forex, CRM and expense-ledger data.

Operators are ``DataFrame -> DataFrame`` functions built on Spark's public API;
``veld.plans`` composes them into the batch jobs and ``veld.streaming`` into the
Structured Streaming jobs.
"""

import sys as _sys

from pyspark import cloudpickle as _cloudpickle

# Python row functions defined in this package travel to executors by value,
# so executors need no separate install of the package.
_cloudpickle.register_pickle_by_value(_sys.modules[__name__])
