"""Predefined jobs over a directory of tables, each a function of ``(spark, data_dir)`` that returns a DataFrame.

Jobs only wire input tables to the library's operations. A job that writes does so under
``spark.checkpoint.dir``, using a copy if it modifies a stored table, and returns what it wrote; the
input directory is never modified. Where a result can be expressed in SQL, ``sql/`` holds the equivalent query.
"""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from wattloom.plans import analysis, ingestion, inspection, live, upkeep

Job = Callable[[SparkSession, str], DataFrame]
