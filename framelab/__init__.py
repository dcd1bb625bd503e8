"""framelab: distributed preparation, classification and evaluation of wide image tables.

Camera frames (one gray-level pixel array per row) are cleaned, labelled, split,
standardized and fed to lasso/ridge logistic regressions (MLlib) or small dense
sigmoid networks trained by full-batch gradient descent as Spark jobs.  Saved
scores are evaluated with log loss, accuracy and confusion tables, and models are
compared on leaderboards.  Everything is expressed with DataFrames so that the
same code runs on a laptop and on a large cluster.
"""

__version__ = "0.1.0"

import sys

from pyspark import cloudpickle

# Functions of this package run inside Python workers; they are shipped by value, so that
# executors need no installed copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
