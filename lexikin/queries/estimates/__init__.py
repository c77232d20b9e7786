"""Approximate queries that are much cheaper than their exact equivalents."""

from pyspark.sql import DataFrame, SparkSession

from lexikin.operators import counts
from lexikin.operators.associations import ASSOCIATIONS
from lexikin.queries import inputs
from lexikin.sources.scratch import materialize
from lexikin.sources.tables import write_and_reload

PERCENTILES = (1, 5, 25, 50, 75, 95, 99)
