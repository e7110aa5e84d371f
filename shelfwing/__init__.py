"""Book similarity and flight delay reporting on Apache Spark.

``functions`` contains column expressions, ``operators`` DataFrame transformations, ``sources``
readers and writers, ``plans`` end-to-end batch jobs and ``streaming`` the streaming jobs.
``kernels`` contains the NumPy code that operators run inside tasks, and ``llm`` the optional
operators that prepare training data.
"""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle task code by value, so executors need NumPy and Arrow installed but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
