"""Streaming jobs for the corpus line feed. Messages are deduplicated by ``feed_id``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexikin.functions.columns import checked_sum
from lexikin.operators import arcs
from lexikin.operators.counts import aggregate_tokens
from lexikin.streaming.job import AppendOnlyTable, RunningAggregateTable, StreamJob


class FeedJob(StreamJob):
    """Base class for jobs that read ``arc_feed`` files."""

    input_table = "arc_feed"
    message_id = "feed_id"


class LineIngest(FeedJob):
    """Parse valid lines into an append-only table and quarantine invalid lines."""

    def __init__(self, spark: SparkSession, output: str):
        super().__init__(spark, output)
        self.parsed = AppendOnlyTable(spark, f"{output}/parsed_lines")
        self.quarantine = AppendOnlyTable(spark, f"{output}/quarantine")

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        self.parsed.append(arcs.parse_lines(batch_df), batch_id)
        self.quarantine.append(arcs.get_rejected_lines(batch_df), batch_id)

    def result(self) -> DataFrame:
        """Return one row per message, with ``status`` set to "valid" or the rejection reason."""
        valid_df = self.parsed.read().selectExpr(
            "feed_id", "'valid' AS status", "root", "features", "total_count"
        )
        rejected_df = self.quarantine.read().selectExpr("feed_id", "reason AS status")
        return valid_df.unionByName(rejected_df, allowMissingColumns=True)


class PairCounter(FeedJob):
    """Maintain a running ``count_lf`` and the latest ``sent_at`` per lexeme and feature."""

    def __init__(self, spark: SparkSession, output: str):
        super().__init__(spark, output)
        self.counts = RunningAggregateTable(
            spark,
            f"{output}/pair_counts",
            ["lexeme", "feature"],
            count_lf=checked_sum,
            last_sent_at=F.max,
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        tokens_df = arcs.explode_tokens(arcs.get_valid_lines(batch_df)).filter(
            "head_word IS NOT NULL"
        )
        agg_exprs = [
            checked_sum("total_count").alias("count_lf"),
            F.max("sent_at").alias("last_sent_at"),
        ]
        self.counts.add(
            aggregate_tokens(tokens_df, agg_exprs).withColumn("lexeme", F.col("head")),
            batch_id,
        )

    def result(self) -> DataFrame:
        return self.counts.read()


class VolumeMonitor(FeedJob):
    """Count total, invalid and late messages in hourly event-time windows.

    Event time is ``parsed_at``, falling back to ``sent_at`` when null. A message is late if it
    was sent more than an hour after its event time.
    """

    def __init__(self, spark: SparkSession, output: str):
        super().__init__(spark, output)
        aggregations = dict.fromkeys(
            ["n_lines", "n_invalid", "n_late", "total_count"], checked_sum
        )
        self.hours = RunningAggregateTable(
            spark, f"{output}/hourly_volume", ["hour_start"], **aggregations
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        events_df = arcs.validate_lines(batch_df).withColumn(
            "made_at", F.coalesce("parsed_at", "sent_at")
        )
        # Unlike date_trunc, window never converts a TIMESTAMP_NTZ through the session time zone.
        hourly_df = events_df.withColumn(
            "hour", F.window("made_at", "1 hour")
        ).selectExpr(
            "hour.start AS hour_start",
            "1L AS n_lines",
            "bigint(reason IS NOT NULL) AS n_invalid",
            "bigint(sent_at > made_at + INTERVAL 1 HOUR) AS n_late",
            "if(reason IS NULL, total_count, 0) AS total_count",
        )
        self.hours.add(hourly_df, batch_id)

    def result(self) -> DataFrame:
        return self.hours.read()


class NewLexemeDetector(FeedJob):
    """Track lexemes in the feed that are missing from the stored table ``known_lexemes_df``."""

    def __init__(self, spark: SparkSession, output: str, known_lexemes_df: DataFrame):
        super().__init__(spark, output)
        self.known = known_lexemes_df
        self.lexemes = RunningAggregateTable(
            spark,
            f"{output}/new_lexemes",
            ["lexeme"],
            first_sent_at=F.min,
            n_messages=F.sum,
            count_l=checked_sum,
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        lexeme_stats_df = (
            arcs.parse_lines(batch_df)
            .withColumn("lexeme", F.explode("lexemes"))
            .groupBy("lexeme")
            .agg(
                F.min("sent_at").alias("first_sent_at"),
                F.count_distinct("feed_id").alias("n_messages"),
                checked_sum("total_count").alias("count_l"),
            )
        )
        self.lexemes.add(
            lexeme_stats_df.join(self.known, "lexeme", "left_anti"), batch_id
        )

    def result(self) -> DataFrame:
        return self.lexemes.read()
