"""Model training: boosted trees, time-ordered search, scoring, explanation.

What tasks run of this package travels with them, so executors need not have it installed.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
