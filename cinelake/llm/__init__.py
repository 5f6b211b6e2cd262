"""Operators that prepare text for training language models.

Each module holds one operator over a DataFrame and a ``*_job(spark, folder)``
form that applies it to a whole table of a lake folder. No other part of the
library imports this subpackage.
"""

import os
from pathlib import Path

from pyspark import SparkContext

# Python workers import these modules too. On this machine they find them where this process has.
_root = str(Path(__file__).resolve().parents[2])
_paths = os.environ.get("PYTHONPATH", "").split(os.pathsep)
if _root not in _paths:
    os.environ["PYTHONPATH"] = os.pathsep.join([_root, *filter(None, _paths)])
    if SparkContext._active_spark_context:
        SparkContext._active_spark_context.environment.setdefault("PYTHONPATH", _root)
