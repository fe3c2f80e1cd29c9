"""Command-line interface. Run `python -m cinelake COMMAND`, or pass this file to `spark-submit`."""

from __future__ import annotations

import argparse
import dataclasses
import inspect
import json
import logging
import pkgutil
import sys
from collections.abc import Callable, Sequence

from pyspark.errors import AnalysisException
from pyspark.logger import PySparkLogger
from pyspark.sql import SparkSession

from cinelake.assistant.answering import make_answerer, ask
from cinelake.assistant.models import PromptedModel, TemplateModel
from cinelake.concurrency import DEFAULT_WORKERS, ClusterFault
from cinelake.grading.benchmark import (
    FIRST_REPLY,
    LAST_REPLY,
    WITH_RETRIES,
    WORDY_REPLY,
    Benchmark,
)
from cinelake.grading.execution import export_select
from cinelake.lake.catalog import (
    Tables,
    describe_catalog,
    summarize_error,
    read_tables_with_aliases,
)
from cinelake.lake.listing import CLEANED_LAYER
from cinelake.lake.sync import sync_lake
from cinelake.lake.verify import verify_lake
from cinelake.learning.sql_templates import SqlTemplates
from cinelake.plans.read_only import MAX_RESULT_ROWS, ReadOnlySql
from cinelake.reports import find_reports
from cinelake.session import build_session
from cinelake.sources.csv_files import write_csv
from cinelake.sources.object_store import ObjectStore
from cinelake.sources.tables import FILM_TABLES, SCHEMAS, load, resolve_table
from cinelake.streaming.live_table import LiveTable
from cinelake.streaming.monitors import FINISHED_TRACES, HOURLY_ERRORS, RUN_SCORES

RULES = {
    "first-reply": FIRST_REPLY,
    "last-reply": LAST_REPLY,
    "wordy-reply": WORDY_REPLY,
    "with-retries": WITH_RETRIES,
}
MONITORS = {
    "run-scores": RUN_SCORES,
    "hourly-errors": HOURLY_ERRORS,
    "finished-traces": FINISHED_TRACES,
}
MAX_DISPLAY_ROWS = 100


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run one command and return its exit status."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(message)s")
    logging.getLogger("cinelake").setLevel(logging.INFO)
    if args.run is list_reports:
        return list_reports()
    try:
        return args.run(spark or _create_quiet_session(args), args) or 0
    except (OSError, ValueError, AnalysisException, ClusterFault) as exc:
        print(f"error: {summarize_error(exc)}", file=sys.stderr)
        return 1


def list_reports() -> int:
    """List the reports and their parameters."""
    for name, report_func in find_reports().items():
        defaults = [
            f"{key}={value!r}"
            for key, value in (report_func.__kwdefaults__ or {}).items()
        ]
        print(
            f"{name}({', '.join(defaults)})\n    {inspect.getdoc(report_func).splitlines()[0]}"
        )
    return 0


def report(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a report, and show its first rows or write the full result."""
    report_func = find_reports().get(args.name)
    if report_func is None:
        raise ValueError(f"There is no report named {args.name}; see the list command")
    result_df = report_func(
        spark,
        _resolve_table_paths(args),
        **_parse_parameters(report_func, dict(args.set)),
    )
    if not args.out:
        result_df.show(MAX_DISPLAY_ROWS, truncate=80)
    elif args.format == "csv":
        write_csv(result_df, args.out)
    else:
        result_df.write.format(args.format).save(args.out)


def describe(spark: SparkSession, args: argparse.Namespace) -> None:
    """Describe the columns of the catalog's tables."""
    description_df = describe_catalog(
        spark, _load_catalog(spark, args), store=args.store
    )
    description_df.show(description_df.count(), truncate=80)


def sql(spark: SparkSession, args: argparse.Namespace) -> int:
    """Run a read-only SELECT, print its first rows, and optionally write the full result."""
    sql_runner = _gate(spark, args)
    if args.out:
        result = export_select(sql_runner, sql_runner.clean(args.text), args.out)
    else:
        result = sql_runner.fetch_reply(args.text, args.cap)
    if not result.ran:
        print(f"{result.status}: {result.error}", file=sys.stderr)
        return 1
    for row in [result.columns, *result.rows]:
        print(*row, sep="\t")
    if args.out:
        print(f"All {result.row_count} rows are in {args.out}", file=sys.stderr)
    elif result.is_cut:
        print(f"Only the first {args.cap} rows are shown.", file=sys.stderr)
    return 0


def question(spark: SparkSession, args: argparse.Namespace) -> int:
    """Answer a natural-language question using the given model, or templates from the run log."""
    sql_runner = _gate(spark, args)
    model = args.model or TemplateModel(
        SqlTemplates(load(spark, _resolve_table_paths(args), "run_log")),
        sql_runner.tables,
    )
    answer = ask(sql_runner, model, args.text, args.out)
    print(answer.sql_text, answer.answer, sep="\n\n")
    if answer.result_path:
        print(
            f"All {answer.row_count} rows are in {answer.result_path}", file=sys.stderr
        )
    return int(answer.status not in ("ok", "empty"))


def benchmark(spark: SparkSession, args: argparse.Namespace) -> None:
    """Grade recorded or newly generated replies against a suite, and print the score as JSON."""
    sql_runner = _gate(spark, args)
    if args.model:
        attempts = make_answerer(sql_runner, args.model)
    else:
        attempts = load(spark, _resolve_table_paths(args), "suite_attempts")
    grader = Benchmark(
        spark,
        sql_runner,
        args.suite,
        attempts,
        args.log,
        rules=RULES[args.rules],
        workers=args.workers,
    )
    run_benchmark = {
        "append": grader.run,
        "fresh": grader.run_afresh,
        "resume": grader.resume,
    }[args.mode]
    print(json.dumps(dataclasses.asdict(run_benchmark(args.offset, args.limit))))


def sync(spark: SparkSession, args: argparse.Namespace) -> None:
    """Mirror a layer's Parquet files incrementally."""
    copied_df = sync_lake(
        spark, args.source, args.mirror, layer=args.layer, store=args.store
    )
    copied_df.show(MAX_DISPLAY_ROWS, truncate=False)


def verify(spark: SparkSession, args: argparse.Namespace) -> None:
    """Discover, count and sample the tables in a directory."""
    verify_lake(spark, args.folder).summary.show(MAX_DISPLAY_ROWS, truncate=False)


def watch(spark: SparkSession, args: argparse.Namespace) -> None:
    """Keep a table up to date by streaming new files from an input directory."""
    live_table = LiveTable(spark, MONITORS[args.monitor], args.arrivals, args.home)
    live_table.start(
        interval=args.every, files_per_batch=args.files_per_batch
    ).awaitTermination()
    live_table.read().show(MAX_DISPLAY_ROWS)


def _create_quiet_session(args: argparse.Namespace) -> SparkSession:
    """Create a session with minimal logging, as the commands expect and report SQL errors."""
    spark = build_session(
        master=args.master, store=args.store, settings=dict(args.conf)
    )
    spark.sparkContext.setLogLevel(spark.conf.get("spark.log.level", None) or "FATAL")
    PySparkLogger.getLogger("SQLQueryContextLogger").setLevel(logging.CRITICAL)
    return spark


def _resolve_table_paths(args: argparse.Namespace) -> dict[str, str]:
    lake_paths = (
        {table: resolve_table(args.lake, table) for table in SCHEMAS}
        if args.lake
        else {}
    )
    return lake_paths | dict(args.table)


def _load_catalog(spark: SparkSession, args: argparse.Namespace) -> Tables:
    """Return the queryable tables: film and user-supplied tables, excluding the suite and logs."""
    hidden_tables = SCHEMAS.keys() - FILM_TABLES
    tables = {
        name: path
        for name, path in _resolve_table_paths(args).items()
        if name not in hidden_tables
    }
    return (
        read_tables_with_aliases(spark, tables, store=args.store)
        if args.service_names
        else tables
    )


def _gate(spark: SparkSession, args: argparse.Namespace) -> ReadOnlySql:
    return ReadOnlySql(
        spark,
        _load_catalog(spark, args),
        store=args.store,
        timeout_seconds=args.timeout,
    )


def _parse_parameters(
    report_func: Callable, raw_params: dict[str, str]
) -> dict[str, object]:
    """Parse report parameters as JSON, leaving those annotated as strings unchanged."""
    defaults = report_func.__kwdefaults__ or {}
    type_hints = report_func.__annotations__
    if unknown := raw_params.keys() - defaults.keys():
        raise ValueError(
            f"{report_func.__name__} takes {sorted(defaults)}, not {sorted(unknown)}"
        )
    return {
        name: text if type_hints[name].startswith("str") else json.loads(text)
        for name, text in raw_params.items()
    }


def _assignment(text: str) -> tuple[str, str]:
    name, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"expected NAME=VALUE, not {text}")
    return name, value


def _model(name: str) -> PromptedModel:
    try:
        return PromptedModel(pkgutil.resolve_name(name))
    except (ImportError, AttributeError) as exc:
        raise argparse.ArgumentTypeError(str(exc)) from exc


def _build_parser() -> argparse.ArgumentParser:
    key_value_kwargs = {
        "type": _assignment,
        "action": "append",
        "default": [],
        "metavar": "NAME=VALUE",
    }
    model_kwargs = {
        "type": _model,
        "metavar": "MODULE:FUNCTION",
        "help": "completes a prompt",
    }

    cluster_parser = argparse.ArgumentParser(add_help=False)
    cluster_parser.add_argument("--master", help="Spark master URL")
    cluster_parser.add_argument("--conf", **key_value_kwargs, help="a Spark setting")
    cluster_parser.add_argument(
        "--s3-endpoint", dest="store", type=ObjectStore, metavar="URL"
    )
    tables_parser = argparse.ArgumentParser(add_help=False, parents=[cluster_parser])
    tables_parser.add_argument(
        "--lake", help="folder that holds NAME.parquet for each table"
    )
    tables_parser.add_argument(
        "--table", **key_value_kwargs, help="the location of one table"
    )
    tables_parser.add_argument(
        "--service-names", action="store_true", help="add roles and full_name"
    )
    query_parser = argparse.ArgumentParser(add_help=False, parents=[tables_parser])
    query_parser.add_argument(
        "--timeout", type=float, help="seconds that one statement may take"
    )

    parser = argparse.ArgumentParser(prog="cinelake")
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, handler: Callable, *parents: argparse.ArgumentParser
    ) -> Callable:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__, parents=parents
        )
        subparser.set_defaults(run=handler)
        return subparser.add_argument

    add_command("list", list_reports)
    add_command("describe", describe, tables_parser)

    add_argument = add_command("report", report, tables_parser)
    add_argument("name")
    add_argument("--set", **key_value_kwargs, help="a parameter of the report")
    add_argument("--out", help="new folder for the whole result")
    add_argument("--format", choices=["parquet", "csv", "json"], default="parquet")

    add_argument = add_command("sql", sql, query_parser)
    add_argument("text")
    add_argument("--cap", type=int, default=MAX_RESULT_ROWS, help="most rows to fetch")
    add_argument("--out", help="new folder for the whole result")

    add_argument = add_command("ask", question, query_parser)
    add_argument("text")
    add_argument("--model", **model_kwargs)
    add_argument("--out", help="folder below which the whole result is stored")

    add_argument = add_command("benchmark", benchmark, query_parser)
    add_argument(
        "--suite", required=True, help="CSV file with the columns question and gold_sql"
    )
    add_argument("--log", required=True, help="folder of the verdict log")
    add_argument("--model", **model_kwargs)
    add_argument("--rules", choices=RULES, default="first-reply")
    add_argument("--mode", choices=["append", "fresh", "resume"], default="append")
    add_argument("--offset", type=int, default=0)
    add_argument("--limit", type=int)
    add_argument(
        "--workers", type=int, default=DEFAULT_WORKERS, help="cases handled at once"
    )

    add_argument = add_command("sync", sync, cluster_parser)
    add_argument("source")
    add_argument("mirror")
    add_argument("--layer", default=CLEANED_LAYER)

    add_argument = add_command("verify", verify, cluster_parser)
    add_argument("folder")

    add_argument = add_command("watch", watch, cluster_parser)
    add_argument("monitor", choices=MONITORS)
    add_argument("arrivals", help="folder in which Parquet files arrive")
    add_argument("home", help="folder for the table and the stream's checkpoint")
    add_argument("--every", help='keep running at an interval such as "1 minute"')
    add_argument("--files-per-batch", type=int)
    return parser


if __name__ == "__main__":
    sys.exit(main())
