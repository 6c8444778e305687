"""Ingestion, maintenance and analysis of building-sensor telemetry on Apache Spark."""

import sys

from pyspark import cloudpickle

from wattloom.sensors import GAS, GEMS, HEAT, IAQ, SENSORS, TEST, SensorType

__all__ = ["GAS", "GEMS", "HEAT", "IAQ", "SENSORS", "TEST", "SensorType"]
__version__ = "0.1.0"

# Pickle the NumPy helpers by value so that executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
