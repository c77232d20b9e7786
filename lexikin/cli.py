"""Command-line interface for the two batch flows, the streaming jobs and the queries."""

import argparse
import inspect
import json
import logging
from collections.abc import Sequence

from pyspark.sql import SparkSession

from lexikin import queries
from lexikin.ml.models import MODELS
from lexikin.operators.arcs import FatalLineError
from lexikin.plans.classifier_flow import run_classifier
from lexikin.plans.flow_reports import analyse_errors, list_holdout
from lexikin.plans.input_check import check_input_lists
from lexikin.plans.similarity_flow import FlowError, FlowOutput, SimilarityFlow
from lexikin.plans.stages import ASSOCIATIONS
from lexikin.session import get_session
from lexikin.sources.vector_index import VectorIndex
from lexikin.streaming import feed, serving
from lexikin.streaming.job import StreamJob

STREAM_JOBS = {
    "ingest": feed.LineIngest,
    "pair-counts": feed.PairCounter,
    "hourly-volume": feed.VolumeMonitor,
    "model-metrics": serving.ModelMonitor,
}
# Jobs that require a stored input (--using), each paired with the loader for that input.
STREAM_JOBS_WITH_INPUT = {
    "new-lexemes": (
        feed.NewLexemeDetector,
        lambda spark, path: spark.read.parquet(path),
    ),
    "answers": (serving.PairRequestHandler, VectorIndex),
    "scores": (serving.VectorScorer, lambda spark, path: path),
}
FLOW_REPORTS = {"errors": analyse_errors, "holdout": list_holdout}

_logger = logging.getLogger("lexikin")


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    _logger.setLevel(logging.INFO)
    try:
        options.run(options)
    except (FlowError, FatalLineError, FileNotFoundError, FileExistsError) as error:
        _logger.error("%s", error)
        return 1
    return 0


def _run_flow(options: argparse.Namespace) -> None:
    spark = get_session()
    flow = SimilarityFlow(
        spark, options.corpus, options.gold, options.output, options.strict
    )
    output = flow.run(options.resume)
    _logger.info("The pair vectors are in %s", output.vector_folder())
    for folder in output.superseded_folders():
        _logger.info("No longer needed: %s", folder)


def _scan(options: argparse.Namespace) -> None:
    report = check_input_lists(get_session(), [options.corpus]).drop("input_list")
    for row in report.orderBy("path").toLocalIterator():
        if row.format is None:
            raise FlowError(f"No file matches {row.path}")
        print(json.dumps(row.asDict()))


def _run_report(options: argparse.Namespace) -> None:
    FLOW_REPORTS[options.kind](
        get_session(), options.flow, options.gold, options.output
    ).show()


def _build_index(options: argparse.Namespace) -> None:
    flow = FlowOutput.finished(get_session(), options.flow)
    VectorIndex.write(
        flow.stages.read(ASSOCIATIONS), options.output, options.group_rows
    )


def _run_classify(options: argparse.Namespace) -> None:
    spark = get_session()
    vectors_path = options.vectors or FlowOutput(spark, options.flow).vector_folder()
    run_classifier(
        spark,
        vectors_path,
        options.gold,
        options.output,
        options.model,
        options.rebuild,
    )


def _run_stream(options: argparse.Namespace) -> None:
    _create_stream_job(get_session(), options).start(
        options.arrivals, options.interval
    ).awaitTermination()


def _create_stream_job(spark: SparkSession, options: argparse.Namespace) -> StreamJob:
    if options.job in STREAM_JOBS:
        return STREAM_JOBS[options.job](spark, options.output)
    if options.using is None:
        raise FlowError(f"The {options.job} job needs --using")
    job_class, load_input = STREAM_JOBS_WITH_INPUT[options.job]
    return job_class(spark, options.output, load_input(spark, options.using))


def _run_query(options: argparse.Namespace) -> None:
    query = queries.discover_queries()[options.name]
    parameters = dict(options.set)
    if options.output:
        parameters["output"] = options.output
    if unknown := parameters.keys() - inspect.signature(query).parameters:
        raise FlowError(
            f"The query {options.name} takes no {', '.join(sorted(unknown))}"
        )
    result = query(get_session(), options.data, **parameters)
    if options.result:
        result.write.parquet(options.result)
    else:
        result.show()


def _list_queries(_: argparse.Namespace) -> None:
    for name, query in sorted(queries.discover_queries().items()):
        print(f"{name:<26} {inspect.getdoc(query).splitlines()[0]}")


def _parse_parameter(text: str) -> tuple[str, object]:
    name, value = text.split("=", 1)
    try:
        return name, json.loads(value)
    except json.JSONDecodeError:
        return name, value


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="lexikin")
    commands = parser.add_subparsers(required=True)

    flow = commands.add_parser(
        "flow", help="from corpus files to 24 similarities per gold pair"
    )
    flow.add_argument(
        "--corpus", required=True, help="comma-separated files, folders or patterns"
    )
    flow.add_argument("--gold", required=True, help="the gold standard file")
    flow.add_argument("--output", required=True)
    flow.add_argument(
        "--resume", action="store_true", help="keep the stages that are finished"
    )
    flow.add_argument(
        "--strict", action="store_true", help="fail on a line of broken structure"
    )
    flow.set_defaults(run=_run_flow)

    scan = commands.add_parser(
        "scan", help="count the lines of each file that a flow would read"
    )
    scan.add_argument(
        "--corpus", required=True, help="comma-separated files, folders or patterns"
    )
    scan.set_defaults(run=_scan)

    report = commands.add_parser(
        "report", help="list held-out predictions for a finished flow"
    )
    report.add_argument("kind", choices=FLOW_REPORTS)
    report.add_argument(
        "--flow", required=True, help="the output folder of a finished flow"
    )
    report.add_argument("--gold", required=True, help="the gold standard file")
    report.add_argument("--output", required=True)
    report.set_defaults(run=_run_report)

    index = commands.add_parser(
        "index", help="lay a flow's associations out for lookups"
    )
    index.add_argument(
        "--flow", required=True, help="the output folder of a finished flow"
    )
    index.add_argument("--output", required=True)
    index.add_argument(
        "--group-rows", type=int, help="the fewest rows that a lookup reads at once"
    )
    index.set_defaults(run=_build_index)

    classify = commands.add_parser(
        "classify", help="cross-validate a model on pair vectors"
    )
    source = classify.add_mutually_exclusive_group(required=True)
    source.add_argument("--vectors", help="a folder of pair-vector files")
    source.add_argument("--flow", help="the output folder of a finished flow")
    classify.add_argument("--gold", required=True, help="the gold standard file")
    classify.add_argument("--output", required=True)
    classify.add_argument("--model", choices=MODELS, default="random_forest")
    classify.add_argument(
        "--rebuild", action="store_true", help="prepare the training data anew"
    )
    classify.set_defaults(run=_run_classify)

    stream = commands.add_parser("stream", help="process Parquet files as they arrive")
    stream.add_argument("job", choices=[*STREAM_JOBS, *STREAM_JOBS_WITH_INPUT])
    stream.add_argument("--arrivals", required=True, help="the folder to watch")
    stream.add_argument("--output", required=True)
    stream.add_argument("--using", help="the stored lexeme counts, index or scorer")
    stream.add_argument(
        "--interval", help='such as "5 minutes"; without it, catch up and stop'
    )
    stream.set_defaults(run=_run_stream)

    query = commands.add_parser(
        "query", help="run a query over a folder of Parquet tables"
    )
    query.add_argument(
        "name", choices=sorted(queries.discover_queries()), metavar="NAME"
    )
    query.add_argument("--data", required=True, help="the folder of input tables")
    query.add_argument(
        "--output", help="where to keep the tables and models that the query stores"
    )
    query.add_argument(
        "--result", help="where to write the returned rows, in place of a preview"
    )
    query.add_argument(
        "--set",
        type=_parse_parameter,
        action="append",
        default=[],
        metavar="NAME=VALUE",
    )
    query.set_defaults(run=_run_query)

    commands.add_parser("list", help="list the queries").set_defaults(run=_list_queries)
    return parser
