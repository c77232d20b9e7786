"""Queries for training, evaluating and applying the relatedness classifier."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from lexikin.ml import dataset, folds
from lexikin.operators import requests
from lexikin.operators.associations import measure_associations
from lexikin.operators.gold import PAIR_KEY
from lexikin.operators.similarity import compare_pairs
from lexikin.queries import inputs
from lexikin.session import run_in_parallel
from lexikin.sources.scratch import materialize
from lexikin.sources.tables import read_table, write_and_reload

PREDICTION_COLUMNS = ["p_true", "predicted"]
