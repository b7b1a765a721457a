"""Find the accounts in a ledger of bank transfers that are likely to be flagged next."""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle task-side functions by value so the package does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
