"""Command-line interface with one subcommand per job, for use with a scheduler or spark-submit."""

from __future__ import annotations

import argparse
import inspect
import logging
import pkgutil
from collections.abc import Callable, Sequence
from pathlib import Path

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom.assistant import catalog, retrieval, sandbox
from orderloom.assistant.answers import Assistant
from orderloom.assistant.documentation import describe_star_schema, document_warehouse
from orderloom.ingest.extract import extract_tables
from orderloom.ingest.load import LoadRejected, load_tables, read_rejections
from orderloom.ingest.publish import load_database
from orderloom.ingest.quarantine import quarantine_records
from orderloom.jobs import build, refresh
from orderloom.ml import score, train
from orderloom.ml.registry import NoChampionError, Registry
from orderloom.ml.specs import DELAY, DEMAND, MODELS
from orderloom.monitoring.monitor import monitor_classifier
from orderloom.plans.reports import REPORTS
from orderloom.plans.warehouse import Warehouse, read_mart
from orderloom.session import (
    build_session,
    checkpoint_to_shared_folder,
    create_local_df,
)
from orderloom.sources.csv_files import BadHeader
from orderloom.sources.database import Database
from orderloom.sources.schemas import SOURCE_TABLES
from orderloom.sources.tables import SourceFolder, read_input, replace_table, table_path
from orderloom.streaming import jobs as streams
from orderloom.streaming.runner import Sink, read_stream

SHOWN_ROWS = 200
EXIT_FAILED = 1

Args = argparse.Namespace
# A command handler returns an exit code or None.
Command = Callable[[SparkSession, Args], int | None]

_MODELS = {spec.endpoint: spec for spec in MODELS}
_COMMANDS: dict[str, tuple[Command, tuple[str, ...]]] = {}
# Input errors that are logged without a stack trace.
_EXPECTED_ERRORS = (
    AnalysisException,
    BadHeader,
    FileNotFoundError,
    LoadRejected,
    NoChampionError,
    train.EmptyTrainingSetError,
    sandbox.SandboxViolationError,
)
_log = logging.getLogger("orderloom")


def _parse_key_value(text: str) -> tuple[str, str]:
    key, value = text.split("=", 1)
    return key.strip(), value.strip()


def _path_option(help_text: str) -> dict:
    return {"required": True, "metavar": "PATH", "help": help_text}


def _flag_option(help_text: str) -> dict:
    return {"action": "store_true", "help": help_text}


def _table_mapping_option(help_text: str) -> dict:
    return {
        "type": _parse_key_value,
        "action": "append",
        "default": [],
        "metavar": "TABLE=NAME",
        "help": help_text,
    }


def _plugin_option(help_text: str, required: bool = False) -> dict:
    return {
        "type": pkgutil.resolve_name,
        "required": required,
        "metavar": "MODULE:FUNCTION",
        "help": help_text,
    }


_OPTIONS = {
    "--exports": _path_option("folder of the nine CSV files"),
    "--export": _path_option("one CSV file, or a folder of files with the same header"),
    "--sources": _path_option("folder of the nine source tables"),
    "--inputs": _path_option(
        "folder of the input tables, such as scoring_requests.parquet"
    ),
    "--warehouse": _path_option("folder of the marts"),
    "--registry": _path_option("folder of the model registry"),
    "--output": _path_option("folder in which the result tables are stored"),
    "--index": _path_option("folder of the assistant's catalog and vector table"),
    "--documented": _path_option("JSON metadata with the hand-written descriptions"),
    "--physical": _path_option("JSON metadata with the columns found in the database"),
    "--lenient": _flag_option("reject bad rows and load the rest, instead of failing"),
    "--raw": _flag_option("the sources are unchecked raw_ exports, not loaded tables"),
    "--facts-by-month": _flag_option(
        "partition the fact table, so that merge-facts can maintain it"
    ),
    "--json-lines": _flag_option("the metadata files hold one document per line"),
    "--if-absent": _flag_option("keep an existing vector table"),
    "--file": _table_mapping_option("a CSV file that is not called TABLE.csv"),
    "--table": _table_mapping_option("a table that has another name in the database"),
    "--encoder": _plugin_option("text encoder; by default words are compared"),
    "--sql-model": _plugin_option("language model that writes the SQL", required=True),
    "--answer-model": _plugin_option(
        "language model that words the answers; by default a template does"
    ),
    "--url": {"required": True, "help": "JDBC address"},
    "--properties": {
        "type": Path,
        "help": "local file of NAME=VALUE connection properties, such as the password",
    },
    "--connections": {
        "type": int,
        "default": Database.connections,
        "help": "parallel connections",
    },
    "--since": {
        "metavar": "DATE",
        "help": "merge only orders purchased from this day on, and undated ones",
    },
    "--year": {
        "type": int,
        "help": "one year only, for the reports by month and of top categories by revenue",
    },
    "--k": {"type": int, "help": "how many rows a top list has"},
    "--weeks": {
        "type": int,
        "default": score.FORECAST_WEEKS,
        "help": "how far ahead to forecast",
    },
    "--timeout": {
        "type": float,
        "metavar": "SECONDS",
        "help": "time limit for each generated statement",
    },
    "--calls": {
        "type": int,
        "default": 1,
        "help": "open calls to the language model per Spark task",
    },
    "--every": {
        "type": int,
        "metavar": "SECONDS",
        "help": "keep running; by default stop when all input is handled",
    },
    "model": {"choices": _MODELS},
    "source": {"choices": SOURCE_TABLES},
    "report": {"choices": REPORTS},
    "statement": {"help": "a Spark SQL query"},
    "question": {"help": "a question in plain words"},
}
_ASSISTANT_OPTIONS = ("--index", "--output", "--sql-model", "--encoder", "--calls")
_ANSWER_OPTIONS = (*_ASSISTANT_OPTIONS, "--warehouse", "--answer-model", "--timeout")
_DATABASE_OPTIONS = ("--url", "--properties", "--connections")
_STREAM_OPTIONS = ("--inputs", "--output", "--every")


def _command(name: str, *options: str) -> Callable[[Command], Command]:
    """Register a command with its options. A trailing question mark makes a required option optional."""

    def register(handler: Command) -> Command:
        _COMMANDS[name] = handler, options
        return handler

    return register


def _show(df: DataFrame) -> None:
    df.show(SHOWN_ROWS, truncate=False)


def _show_or_write(df: DataFrame, output_folder: str | None, table_name: str) -> None:
    """Print the first rows, or write all rows to ``table_name`` if an output folder is given."""
    if output_folder is None:
        _show(df)
    else:
        path = table_path(output_folder, table_name)
        print(
            f"{replace_table(sandbox.deduplicate_column_names(df), path).count()} rows stored in {path}"
        )


def _database_from_args(args: Args) -> Database:
    lines = args.properties.read_text().splitlines() if args.properties else []
    return Database(
        args.url,
        dict(_parse_key_value(line) for line in lines if "=" in line),
        args.connections,
    )


def _get_exit_code(result: refresh.RefreshResult) -> int:
    _show(result.report.filter(F.col("status") == "fail"))
    return EXIT_FAILED if result.failed_tests else 0


def _assistant_from_args(args: Args) -> Assistant:
    return Assistant(
        args.index,
        args.sql_model,
        args.answer_model,
        args.encoder,
        args.timeout,
        args.calls,
    )


@_command("load", "--exports", "--sources", "--lenient", "--file")
def _load(spark: SparkSession, args: Args) -> None:
    """Check the CSV exports and replace the source tables."""
    _show(
        load_tables(
            spark, args.exports, args.sources, not args.lenient, dict(args.file)
        )
    )
    _show(
        read_rejections(spark, args.sources)
        .groupBy("table_name", "reject_reason")
        .count()
        .orderBy(F.desc("count"))
    )


@_command(
    "load-database", "--exports", "--sources", *_DATABASE_OPTIONS, "--lenient", "--file"
)
def _load_database(spark: SparkSession, args: Args) -> int:
    """Check the CSV exports and replace the tables of the transactional database."""
    report_df = load_database(
        spark,
        args.exports,
        args.sources,
        _database_from_args(args),
        not args.lenient,
        dict(args.file),
    )
    _show(report_df)
    return (
        0 if report_df.filter("rows_loaded != database_rows").isEmpty() else EXIT_FAILED
    )


@_command("quarantine", "source", "--export", "--output")
def _quarantine(spark: SparkSession, args: Args) -> None:
    """Split one damaged export into typed rows and the records that cannot be read."""
    records_df = quarantine_records(
        spark, args.export, SOURCE_TABLES[args.source], args.output
    )
    _show(records_df.groupBy("status", "bad_column").count())


@_command("extract", *_DATABASE_OPTIONS, "--sources", "--table")
def _extract(spark: SparkSession, args: Args) -> int:
    """Copy the source tables out of the transactional database."""
    report_df = extract_tables(
        spark, _database_from_args(args), args.sources, dict(args.table)
    )
    _show(report_df)
    return 0 if report_df.filter(~F.col("complete")).isEmpty() else EXIT_FAILED


@_command("refresh", "--sources", "--warehouse", "--raw", "--facts-by-month")
def _refresh(spark: SparkSession, args: Args) -> int:
    """Rebuild all marts, run the data tests and list those that fail."""
    return _get_exit_code(
        refresh.refresh_warehouse(
            spark, args.sources, args.warehouse, not args.raw, args.facts_by_month
        )
    )


@_command("load-and-refresh", "--exports", "--output", "--lenient", "--file")
def _load_and_refresh(spark: SparkSession, args: Args) -> int:
    """Go from CSV exports to a tested warehouse in one run."""
    result = refresh.load_and_refresh_warehouse(
        spark, args.exports, args.output, not args.lenient, dict(args.file)
    )
    _show(result.summary())
    return _get_exit_code(result)


@_command("merge-facts", "--sources", "--warehouse", "--raw", "--since")
def _merge_facts(spark: SparkSession, args: Args) -> None:
    """Merge new and changed order items into a fact table that is stored by month."""
    facts_df = Warehouse(SourceFolder(spark, args.sources, not args.raw))["fact_orders"]
    if args.since:
        facts_df = facts_df.filter(
            (F.col("order_date") >= args.since) | F.isnull("order_date")
        )
    _show(
        build.merge_facts(checkpoint_to_shared_folder(facts_df), args.warehouse)
        .groupBy("action")
        .count()
    )


@_command("report", "report", "--warehouse", "--year", "--k", "--output?")
def _report(spark: SparkSession, args: Args) -> None:
    """Answer one of the standard business questions."""
    report_fn = REPORTS[args.report]
    report_kwargs = {
        name: value
        for name, value in (("year", args.year), ("k", args.k))
        if value is not None
    }
    unsupported_options = sorted(
        report_kwargs.keys() - inspect.signature(report_fn).parameters.keys()
    )
    if unsupported_options:
        raise SystemExit(f"{args.report} takes no --{unsupported_options[0]}")
    _show_or_write(
        report_fn(Warehouse.from_marts(spark, args.warehouse), **report_kwargs),
        args.output,
        args.report,
    )


@_command("sql", "statement", "--warehouse", "--output?")
def _sql(spark: SparkSession, args: Args) -> None:
    """Run a read-only query on the star schema."""
    _show_or_write(
        sandbox.StarSchema(spark, args.warehouse).query(args.statement),
        args.output,
        "query_result",
    )


@_command("train", "model", "--warehouse", "--registry")
def _train(spark: SparkSession, args: Args) -> None:
    """Train a new version of a model, and promote it if it beats the champion."""
    train.train_from_warehouse(
        spark, _MODELS[args.model], args.warehouse, args.registry
    )
    _history(spark, args)


@_command("history", "--registry")
def _history(spark: SparkSession, args: Args) -> None:
    """List all model versions with their metrics, and which ones are served."""
    runs_df = Registry(spark, args.registry).history().orderBy("model_name", "version")
    _show(
        runs_df.select(
            "model_name",
            "version",
            "registered_at",
            "promoted",
            "is_champion",
            "metrics",
        )
    )


@_command("score", "model", "--inputs", "--registry", "--output")
def _score(spark: SparkSession, args: Args) -> None:
    """Score the logged requests to one model with its champion."""
    requests_df = read_input(spark, args.inputs, "scoring_requests")
    scored_df = score.score_requests(
        requests_df, _MODELS[args.model], Registry(spark, args.registry), args.output
    )
    _show(scored_df.groupBy("status").count())


@_command("score-open-orders", "--warehouse", "--registry", "--output")
def _score_open_orders(spark: SparkSession, args: Args) -> None:
    """Find the orders under way that are likely to arrive late."""
    warehouse = Warehouse.from_marts(spark, args.warehouse)
    scored_df = score.score_open_orders(
        warehouse, Registry(spark, args.registry), args.output
    )
    _show(scored_df.groupBy(DELAY.decision_column).count())


@_command("forecast", "--warehouse", "--registry", "--output", "--weeks")
def _forecast(spark: SparkSession, args: Args) -> None:
    """Forecast each category's demand for the coming weeks."""
    weekly_demand_df = read_mart(spark, args.warehouse, DEMAND.mart)
    forecasts_df = score.forecast_ahead(
        weekly_demand_df, Registry(spark, args.registry), args.weeks
    )
    stored_df = replace_table(forecasts_df, table_path(args.output, "demand_forecast"))
    _show(
        stored_df.groupBy("week_start").sum(DEMAND.score_column).orderBy("week_start")
    )


@_command("monitor", "--warehouse", "--registry", "--output")
def _monitor(spark: SparkSession, args: Args) -> None:
    """Report the drifted columns and the quality of the late-delivery champion."""
    report = monitor_classifier(spark, args.warehouse, args.registry, args.output)
    _show(report.drift.filter("drifted"))
    _show(report.confusion)


@_command("catalog", "--documented", "--physical", "--index", "--json-lines")
def _catalog(spark: SparkSession, args: Args) -> None:
    """Build the assistant's catalog from two metadata files."""
    catalog_df = catalog.refresh_catalog(
        spark, args.documented, args.physical, args.index, args.json_lines
    )
    _show(catalog_df.select("table_name", F.size("columns").alias("columns")))


@_command("describe", "--warehouse", "--index")
def _describe(spark: SparkSession, args: Args) -> None:
    """Build the assistant's catalog from the stored star schema and its built-in documentation."""
    catalog_df = catalog.write_catalog(
        catalog.build_catalog(describe_star_schema(spark, args.warehouse)), args.index
    )
    _show(catalog_df.select("table_name", F.size("columns").alias("columns")))


@_command("document", "--warehouse", "--inputs", "--index", "--encoder")
def _document(spark: SparkSession, args: Args) -> None:
    """Build the catalog and the vector table from the stored marts and the descriptions in catalog_nodes."""
    _show(
        document_warehouse(
            args.warehouse,
            read_input(spark, args.inputs, "catalog_nodes"),
            args.index,
            args.encoder,
        )
    )


@_command("index", "--index", "--encoder", "--if-absent")
def _index(spark: SparkSession, args: Args) -> None:
    """Embed the catalog into the assistant's vector table."""
    vectors_df = retrieval.build_vector_table(
        spark, args.index, args.encoder, args.if_absent
    )
    _show(vectors_df.select("table_name", F.size("embedding").alias("dimensions")))


@_command("to-sql", "--inputs", *_ASSISTANT_OPTIONS)
def _to_sql(spark: SparkSession, args: Args) -> None:
    """Turn the table of questions into screened SQL."""
    assistant = Assistant(
        args.index, args.sql_model, encoder=args.encoder, calls_per_task=args.calls
    )
    screened_df = assistant.questions_to_sql(
        read_input(spark, args.inputs, "chat_questions"), args.output
    )
    _show(screened_df.groupBy("reason").count())


@_command("answer", "--inputs", *_ANSWER_OPTIONS)
def _answer(spark: SparkSession, args: Args) -> None:
    """Answer the table of questions from the warehouse."""
    questions_df = read_input(spark, args.inputs, "chat_questions")
    _show(
        _assistant_from_args(args)
        .answer_questions(questions_df, args.warehouse, args.output)
        .groupBy("status")
        .count()
    )


@_command("ask", "question", *_ANSWER_OPTIONS)
def _ask(spark: SparkSession, args: Args) -> None:
    """Answer a single question from the warehouse."""
    question_df = create_local_df(
        spark, [(1, args.question)], "question_id bigint, question string"
    )
    _assistant_from_args(args).answer_questions(
        question_df, args.warehouse, args.output
    ).show(truncate=False, vertical=True)


@_command("stream-reviews", *_STREAM_OPTIONS)
def _stream_reviews(spark: SparkSession, args: Args) -> None:
    """Upsert arriving review records into a stored table."""
    reviews_df = read_stream(spark, args.inputs, "raw_order_reviews")
    streams.upsert_reviews(
        reviews_df, Sink(args.output, "current_reviews", args.every)
    ).awaitTermination()


@_command("stream-demand", *_STREAM_OPTIONS, "--sources", "--raw")
def _stream_demand(spark: SparkSession, args: Args) -> None:
    """Keep weekly demand current as order items arrive."""
    items_df = read_stream(spark, args.inputs, "raw_order_items")
    sources = SourceFolder(spark, args.sources, not args.raw)
    streams.maintain_weekly_demand(
        items_df, sources, Sink(args.output, "weekly_demand", args.every)
    ).awaitTermination()


@_command("stream-scores", *_STREAM_OPTIONS, "--registry")
def _stream_scores(spark: SparkSession, args: Args) -> None:
    """Serve all three champions over arriving requests."""
    requests_df = read_stream(spark, args.inputs, "scoring_requests")
    registry = Registry(spark, args.registry)
    streams.score_requests(
        requests_df, registry, Sink(args.output, "scored_requests", args.every)
    ).awaitTermination()


@_command("stream-drift", *_STREAM_OPTIONS, "--warehouse")
def _stream_drift(spark: SparkSession, args: Args) -> None:
    """Watch arriving late-delivery requests for drift away from the training data."""
    requests_df = read_stream(spark, args.inputs, "scoring_requests")
    training_df = read_mart(spark, args.warehouse, DELAY.mart)
    streams.watch_request_drift(
        requests_df, training_df, Sink(args.output, "request_drift", args.every)
    ).awaitTermination()


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="orderloom", description="Order analytics on Spark."
    )
    parser.add_argument(
        "--master", help="Spark master; leave it out under spark-submit"
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for name, (handler, options) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for option in options:
            flag = option.removesuffix("?")
            subparser.add_argument(
                flag, **_OPTIONS[flag] | ({} if flag == option else {"required": False})
            )
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run one command. The exit code is 1 if the input is rejected or missing, or if a data test fails."""
    args = _parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(message)s")
    _log.setLevel(logging.INFO)
    try:
        return args.run(spark or build_session(args.master), args) or 0
    except _EXPECTED_ERRORS as error:
        _log.error("%s", str(error).strip().partition("\n")[0])
        return EXIT_FAILED
