"""Process user requests for word pairs, given as rows of ``request_id, word1, word2``."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexikin.functions.porter import stem
from lexikin.operators.gold import PAIR_KEY
from lexikin.sources.scratch import materialize


def with_stems(word_pairs: DataFrame) -> DataFrame:
    """Add ``l1`` and ``l2``, the stems of ``word1`` and ``word2``. Null words have null stems."""
    return word_pairs.withColumns({"l1": stem("word1"), "l2": stem("word2")})


def stem_requests(requests: DataFrame) -> DataFrame:
    """Deduplicate and stem the requests into a materialized table of ``request_id, l1, l2``."""
    distinct_requests = requests.select("request_id", "word1", "word2").distinct()
    return materialize(with_stems(distinct_requests).select("request_id", *PAIR_KEY))


def get_requested_pairs(stemmed_requests: DataFrame) -> DataFrame:
    """Return the distinct non-null stem pairs, so that a popular pair is compared only once."""
    return stemmed_requests.select(*PAIR_KEY).dropna().distinct()


def join_responses(stemmed_requests: DataFrame, results: DataFrame) -> DataFrame:
    """Join each request to the result for its pair and add a ``status`` column.

    The status is ``invalid`` if a word is null, ``unknown`` if the pair has no result, and ``ok``
    otherwise.
    """
    status_sql = """
        CASE WHEN l1 IS NULL OR l2 IS NULL THEN 'invalid' WHEN answered THEN 'ok' ELSE 'unknown' END
        AS status
    """
    flagged_results = materialize(results.withColumn("answered", F.lit(True)))
    return stemmed_requests.join(flagged_results, PAIR_KEY, "left").selectExpr(
        "request_id", *PAIR_KEY, status_sql, *results.drop(*PAIR_KEY).columns
    )
