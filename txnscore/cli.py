"""Credit scores from payment transactions. Each command runs one Spark job."""

from __future__ import annotations

import json
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence

from pyspark.sql import SparkSession

from txnscore.functions.times import parse_start_times
from txnscore.jobs import dataset, ingest, monitoring, report, scoring, training
from txnscore.jobs.feature_store import FeatureStore
from txnscore.models.base import ModelUnavailableError
from txnscore.models.families import BOOSTING, FAMILIES, LOGISTIC, ForestFamily
from txnscore.models.registry import version_record
from txnscore.operators.metrics import METRICS
from txnscore.operators.segments import DEFAULT_CLUSTERS
from txnscore.queries import catalog
from txnscore.schema import DEFAULT_SEED, UnusableInputError
from txnscore.session import get_session
from txnscore.sources.csv_exports import read_lines
from txnscore.sources.outputs import OutputFolder
from txnscore.sources.tables import read_requests, read_table, read_transactions
from txnscore.streaming import requests, transactions
from txnscore.streaming.runner import request_stream, transaction_stream

# Maps each streaming command to (source reader, job, whether the job takes a model).
_STREAMS = {
    "stream-responses": (request_stream, requests.serve_requests, True),
    "stream-current-scores": (request_stream, requests.keep_current_scores, True),
    "stream-hourly-report": (request_stream, requests.keep_hourly_report, True),
    "stream-customer-scores": (
        transaction_stream,
        transactions.keep_customer_scores,
        True,
    ),
    "stream-aggregates": (
        transaction_stream,
        transactions.keep_customer_aggregates,
        False,
    ),
    "stream-daily-profile": (
        transaction_stream,
        transactions.keep_daily_profile,
        False,
    ),
}
_TIME_FORMAT_HELP = (
    "a pattern such as 'dd/MM/yyyy HH:mm' for UTC times that aren't ISO 8601"
)


def main(argv: Sequence[str] | None = None) -> None:
    """Run a CLI command. On invalid input or a missing model, exit with a message and status 1."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    try:
        args.run(get_session(), args)
    except (UnusableInputError, ModelUnavailableError) as error:
        parser.exit(1, f"{error}\n")


def _ingest(spark: SparkSession, args: Namespace) -> None:
    _print_output_path(
        ingest.ingest_exports(read_lines(spark, args.input), args.output)
    )


def _profile(spark: SparkSession, args: Namespace) -> None:
    df = parse_start_times(read_table(spark, args.input, args.format), args.time_format)
    _print_output_path(report.write_report(df, args.output))


def _build_dataset(spark: SparkSession, args: Namespace) -> None:
    job = dataset.build_training_set if args.decimal_values else dataset.build_dataset
    job(spark, args.input, args.output, args.clusters, args.seed, args.time_format)
    _print_output_path(OutputFolder(spark, args.output))


def _merge_features(spark: SparkSession, args: Namespace) -> None:
    delivery_id = args.delivery or args.input
    valid_df, quarantine_df = read_transactions(
        spark, args.input, args.time_format, args.format
    )
    is_new = FeatureStore(spark, args.output).merge(
        valid_df, delivery_id, quarantine_df
    )
    print(f"Merged {delivery_id}" if is_new else f"{delivery_id} was merged before")


def _train(spark: SparkSession, args: Namespace) -> None:
    families = (LOGISTIC, ForestFamily(args.forest_rows), BOOSTING)
    runs = training.train_and_register(
        spark,
        args.input,
        args.experiment,
        args.output,
        families=[family for family in families if family.name in args.families],
        exclude=args.exclude,
        labels=read_table(spark, args.labels) if args.labels else None,
        n_clusters=args.clusters,
        seed=args.seed,
        time_format=args.time_format,
        file_format=args.format,
    )
    runs.select("model_family", "params", "cv_score", *METRICS, "is_best").show(
        truncate=False
    )
    print(f"Registered the winner in {args.output}/registry")


def _score_requests(spark: SparkSession, args: Namespace) -> None:
    requests_df = read_requests(spark, args.input, args.format)
    _print_output_path(
        scoring.score_requests(requests_df, args.output, args.registry, args.model)
    )


def _score_book(spark: SparkSession, args: Namespace) -> None:
    folder = scoring.score_files(
        spark,
        args.input,
        args.output,
        args.registry,
        args.model,
        args.time_format,
        args.format,
    )
    _print_output_path(folder)


def _drift(spark: SparkSession, args: Namespace) -> None:
    txn_df = parse_start_times(
        read_table(spark, args.input, args.format), args.time_format
    )
    requests_df = read_requests(spark, args.requests)
    _print_output_path(
        monitoring.write_drift_report(
            txn_df, requests_df, args.output, args.registry, args.model
        )
    )


def _lineage(spark: SparkSession, args: Namespace) -> None:
    print(json.dumps(version_record(spark, args.registry, args.version), indent=2))


def _stream(spark: SparkSession, args: Namespace) -> None:
    read_stream, job, takes_model = _STREAMS[args.command]
    model_kwargs = (
        {"registry": args.registry, "model": args.model} if takes_model else {}
    )
    stream_df = read_stream(spark, args.input, args.files_per_batch)
    job(
        stream_df, args.output, interval=args.interval, **model_kwargs
    ).awaitTermination()


def _query(spark: SparkSession, args: Namespace) -> None:
    result = catalog()[args.name](spark, args.input)
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(truncate=40)


def _print_output_path(folder: OutputFolder) -> None:
    print(f"The output is in {folder.editions[-1].path}")


def _build_parser() -> ArgumentParser:
    paths, formats, labelling, model, streaming = (
        ArgumentParser(add_help=False) for _ in range(5)
    )
    paths.add_argument("--input", required=True, help="a file, folder or glob")
    paths.add_argument("--output", required=True, help="a folder, created if need be")
    formats.add_argument(
        "--format", choices=("csv", "parquet"), help="by default, told by file names"
    )
    formats.add_argument("--time-format", help=_TIME_FORMAT_HELP)
    labelling.add_argument("--clusters", type=int, default=DEFAULT_CLUSTERS)
    labelling.add_argument("--seed", type=int, default=DEFAULT_SEED)
    model.add_argument(
        "--registry", help="a folder of models, whose latest is used by default"
    )
    selector = model.add_mutually_exclusive_group()
    selector.add_argument("--model", help="the path of a saved model")
    selector.add_argument(
        "--version", dest="model", type=int, metavar="N", help="a registered one"
    )
    streaming.add_argument(
        "--interval", help="such as '1 minute'; without it, stop when caught up"
    )
    streaming.add_argument("--files-per-batch", type=int)

    parser = ArgumentParser(prog="txnscore", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")

    def add_command(
        name: str, run: Callable, summary: str, *parents: ArgumentParser
    ) -> ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=summary, description=summary, parents=parents
        )
        subparser.set_defaults(run=run)
        return subparser

    add_command(
        "ingest",
        _ingest,
        "Load CSV exports into a typed table and a quarantine.",
        paths,
    )
    add_command(
        "profile",
        _profile,
        "Write the exploratory report of any table.",
        paths,
        formats,
    )
    build = add_command(
        "build-dataset", _build_dataset, "Write the modeling table.", paths, labelling
    )
    build.add_argument("--time-format", help=_TIME_FORMAT_HELP)
    build.add_argument(
        "--decimal-values", action="store_true", help="read Value as train does"
    )
    merge = add_command(
        "merge-features", _merge_features, "Add to a feature store.", paths, formats
    )
    merge.add_argument(
        "--delivery", help="the name by which it is known; by default its path"
    )
    train = add_command(
        "train", _train, "Tune models and register the best.", paths, formats, labelling
    )
    family_names = [family.name for family in FAMILIES]
    train.add_argument("--experiment", default="proxy_label")
    train.add_argument(
        "--families", nargs="+", choices=family_names, default=family_names
    )
    train.add_argument("--exclude", nargs="+", default=(), metavar="FEATURE")
    train.add_argument(
        "--labels", help="a table of customer_id and is_high_risk to learn instead"
    )
    train.add_argument(
        "--forest-rows", type=int, help="fit forests on at most so many customers"
    )
    score = add_command(
        "score-requests", _score_requests, "Answer JSON requests.", paths, model
    )
    score.add_argument("--format", choices=("json", "parquet"))
    add_command(
        "score-book", _score_book, "Score every customer.", paths, formats, model
    )
    drift = add_command(
        "drift",
        _drift,
        "Compare requests with the customer book.",
        paths,
        formats,
        model,
    )
    drift.add_argument("--requests", required=True, help="a file, folder or glob")
    lineage = add_command(
        "lineage", _lineage, "Show the run behind a registered model version."
    )
    lineage.add_argument("--registry", required=True)
    lineage.add_argument(
        "--version", type=int, metavar="N", help="by default the latest"
    )
    for name, (_, job, takes_model) in _STREAMS.items():
        summary = job.__doc__.splitlines()[0].replace("``", "")
        add_command(
            name, _stream, summary, paths, streaming, *([model] if takes_model else [])
        )
    query = add_command(
        "query", _query, "Run a ready-made query on a folder of Parquet tables."
    )
    query.add_argument(
        "name", choices=sorted(catalog()), metavar="NAME", help="one of %(choices)s"
    )
    query.add_argument("--input", required=True, help="the folder of tables")
    query.add_argument(
        "--output", help="a new Parquet folder; without it, show the first rows"
    )
    return parser
