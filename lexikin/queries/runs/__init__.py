"""Queries for comparing the configured runs, ranging from a single file to the full corpus."""

from pyspark.sql import DataFrame, SparkSession
from lexikin.queries import inputs
from lexikin.sources.tables import read_table
