"""Streaming jobs that serve pair requests, score vectors and monitor predictions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexikin.functions import ieee
from lexikin.ml import metrics
from lexikin.ml.models import Scorer
from lexikin.operators import requests
from lexikin.operators.gold import PAIR_KEY, explode_pair_sides
from lexikin.operators.similarity import SIMILARITY_COLUMNS, compare_associations
from lexikin.sources import vector_files
from lexikin.sources.scratch import materialize
from lexikin.sources.vector_index import VectorIndex
from lexikin.streaming.job import AppendOnlyTable, RunningAggregateTable, StreamJob


class PairRequestHandler(StreamJob):
    """Respond to each pair request once, with 24 similarity scores from the association index."""

    input_table = "pair_requests"
    message_id = "request_id"

    def __init__(self, spark: SparkSession, output: str, associations: VectorIndex):
        super().__init__(spark, output)
        self.associations = associations
        self.answers = AppendOnlyTable(spark, f"{output}/answers")

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        stemmed_df = requests.stem_requests(batch_df)
        pairs_df = materialize(requests.get_requested_pairs(stemmed_df))
        similarities_df = compare_associations(
            pairs_df, self.associations.look_up(explode_pair_sides(pairs_df))
        )
        self.answers.append(
            requests.join_responses(stemmed_df, similarities_df), batch_id
        )

    def result(self) -> DataFrame:
        return self.answers.read()


class VectorScorer(StreamJob):
    """Classify incoming vector lines with a saved scorer and quarantine malformed lines."""

    input_table = "vector_lines"

    def __init__(self, spark: SparkSession, output: str, scorer_folder: str):
        super().__init__(spark, output)
        self.scorer = Scorer.load(spark, scorer_folder)
        self.scores = AppendOnlyTable(spark, f"{output}/scores")
        self.quarantine = AppendOnlyTable(spark, f"{output}/quarantine")

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        n_replaced_sql = " + ".join(
            f"int(NOT {ieee.is_finite(name)})" for name in SIMILARITY_COLUMNS
        )
        parsed_df = vector_files.parse_vector_lines(batch_df)
        vectors_df = parsed_df.withColumn("n_replaced", F.expr(n_replaced_sql))
        scored_df = self.scorer.score(vectors_df)
        self.scores.append(
            scored_df.select(
                "vector_id", *PAIR_KEY, "n_replaced", "p_true", "predicted"
            ),
            batch_id,
        )
        self.quarantine.append(
            vector_files.get_malformed_vector_lines(batch_df), batch_id
        )

    def result(self) -> DataFrame:
        return self.scores.read()


class ModelMonitor(StreamJob):
    """Maintain confusion matrix counts per model and scoring date."""

    input_table = "prediction_log"

    def __init__(self, spark: SparkSession, output: str):
        super().__init__(spark, output)
        self.day = ["model_name", "scored_on"]
        aggregations = dict.fromkeys(metrics.CONFUSION_COLUMNS, F.sum)
        self.cells = RunningAggregateTable(
            spark, f"{output}/daily_cells", self.day, **aggregations
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        predictions_df = batch_df.selectExpr(
            "*", "related AS label", "date(scored_at) AS scored_on"
        )
        self.cells.add(
            metrics.count_outcomes(
                metrics.filter_valid_predictions(predictions_df), self.day
            ),
            batch_id,
        )

    def result(self) -> DataFrame:
        """Return daily confusion matrix counts with accuracy, precision, recall and F1."""
        return metrics.with_rates(self.cells.read()).drop("n_scored")
