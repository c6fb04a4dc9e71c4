"""Command-line interface. See `python -m feedloom --help`."""

import argparse
import datetime
import inspect
import sys
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from feedloom.catalog import JOBS, STREAMS, get_job_description
from feedloom.errors import DataQualityError
from feedloom.feeds import AddedColumn
from feedloom.plans.routing import Route
from feedloom.session import build_session, local_session
from feedloom.sources.landing import FILE_SCHEMAS, Landing
from feedloom.storage.warehouse import Warehouse, is_warehouse
from feedloom.streaming.packing import start_file_compaction
from feedloom.streaming.runner import TriggerConfig


def _parse_route(text: str) -> Route:
    pattern, table = text.rsplit("=", 1)
    return Route(pattern, table or None)


def _parse_added_column(text: str) -> AddedColumn:
    return AddedColumn(*text.split(":"))


# Options for the `run` command. Each is passed to the job parameter of the same name.
_JOB_OPTIONS = {
    "output_dir": {"help": "the warehouse to write to; a scratch folder if left out"},
    "strict": {
        "action": "store_const",
        "const": True,
        "help": "stop on any value that does not fit the fact",
    },
    "source": {"help": "the source tag to reload"},
    "cutoff": {
        "type": datetime.date.fromisoformat,
        "help": "the day that divides earlier from later files",
    },
    "report_date": {
        "type": datetime.date.fromisoformat,
        "help": "the day that recency is counted to",
    },
    "mapping": {"help": "a client's mapping file"},
    "routes": {
        "nargs": "+",
        "type": _parse_route,
        "metavar": "PATTERN=TABLE",
        "help": "where files go; the first that fits",
    },
    "senders": {
        "nargs": "+",
        "type": int,
        "metavar": "ID",
        "help": "the senders whose files to take back",
    },
    "files": {"nargs": "+", "metavar": "NAME", "help": "the files to take back"},
    "columns": {
        "nargs": "+",
        "type": _parse_added_column,
        "metavar": "NAME:TYPE:XML_PATH:JSON_PATH",
        "help": "what to add",
    },
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit status."""
    arguments = _build_parser().parse_args(argv)
    try:
        arguments.command(arguments)
    except (
        AnalysisException,
        DataQualityError,
        FileNotFoundError,
        ValueError,
    ) as error:
        print("feedloom:", str(error).strip().partition("\n")[0], file=sys.stderr)
        return 1
    return 0


def _build_parser() -> argparse.ArgumentParser:
    session_options = argparse.ArgumentParser(add_help=False)
    session_options.add_argument(
        "--local",
        type=int,
        metavar="CORES",
        help="run on this machine, not where spark-submit says",
    )
    output_options = argparse.ArgumentParser(add_help=False, parents=[session_options])
    output_options.add_argument(
        "--save", metavar="PATH", help="write the whole result to a new Parquet folder"
    )
    output_options.add_argument(
        "--show",
        type=int,
        default=20,
        metavar="ROWS",
        help="rows to print when not saving",
    )
    trigger_options = argparse.ArgumentParser(add_help=False, parents=[session_options])
    trigger_options.add_argument(
        "--every",
        metavar="INTERVAL",
        help="keep running, e.g. '1 minute'; else stop when caught up",
    )
    trigger_options.add_argument(
        "--max-bytes", metavar="BYTES", help="the most input to take in one batch"
    )

    parser = argparse.ArgumentParser(
        prog="feedloom", description="Load, check and report on dirty sales feeds."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, command, *parents: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, parents=parents, help=command.__doc__, description=command.__doc__
        )
        subparser.set_defaults(command=command)
        return subparser

    add_command("list", _list_jobs)
    run_parser = add_command("run", _run_job, output_options)
    run_parser.add_argument("job", choices=JOBS, metavar="job")
    run_parser.add_argument(
        "data_dir", help="a landing area or, for most checks and reports, a warehouse"
    )
    for name, settings in _JOB_OPTIONS.items():
        run_parser.add_argument(_to_cli_flag(name), **settings)
    stream_parser = add_command("stream", _run_stream, trigger_options)
    stream_parser.add_argument("stream", choices=STREAMS)
    stream_parser.add_argument("landing_dir")
    stream_parser.add_argument("warehouse_dir")
    pack_parser = add_command("pack", _pack_landing_files, trigger_options)
    pack_parser.add_argument("file_format", choices=FILE_SCHEMAS)
    pack_parser.add_argument("landing_dir")
    pack_parser.add_argument("packed_dir")
    sql_parser = add_command("sql", _run_sql, output_options)
    sql_parser.add_argument("warehouse_dir")
    sql_parser.add_argument("query")
    add_command("compact", _compact_fact, session_options).add_argument("warehouse_dir")
    add_command("unused", _list_unused_folders, session_options).add_argument(
        "warehouse_dir"
    )
    return parser


def _list_jobs(arguments: argparse.Namespace) -> None:
    """List the jobs."""
    for name in JOBS:
        print(f"{name:<28} {get_job_description(name)}")


def _run_job(arguments: argparse.Namespace) -> None:
    """Run a job."""
    job = JOBS[arguments.job]
    options = {
        name: value
        for name in _JOB_OPTIONS
        if (value := getattr(arguments, name)) is not None
    }
    if unsupported := options.keys() - inspect.signature(job).parameters.keys():
        raise ValueError(
            f"{arguments.job} does not take {', '.join(map(_to_cli_flag, sorted(unsupported)))}."
        )
    _save_or_show(
        job(_create_session(arguments), arguments.data_dir, **options), arguments
    )


def _run_stream(arguments: argparse.Namespace) -> None:
    """Run a streaming query on a landing area."""
    spark = _create_session(arguments)
    landing = Landing(spark, arguments.landing_dir)
    warehouse = Warehouse(spark, arguments.warehouse_dir)
    STREAMS[arguments.stream](
        landing, warehouse, _build_trigger_config(arguments)
    ).awaitTermination()


def _pack_landing_files(arguments: argparse.Namespace) -> None:
    """Compact new landing files into Parquet tables in a separate landing area."""
    landing = Landing(_create_session(arguments), arguments.landing_dir)
    start_file_compaction(
        landing,
        arguments.packed_dir,
        arguments.file_format,
        _build_trigger_config(arguments),
    ).awaitTermination()


def _run_sql(arguments: argparse.Namespace) -> None:
    """Query a warehouse's bronze, silver, quarantine and ledger tables."""
    warehouse = _open_warehouse(arguments)
    warehouse.register_views()
    _save_or_show(warehouse.spark.sql(arguments.query), arguments)


def _compact_fact(arguments: argparse.Namespace) -> None:
    """Compact the fact table, removing rows superseded by merges."""
    _open_warehouse(arguments).compact()


def _list_unused_folders(arguments: argparse.Namespace) -> None:
    """List warehouse folders that are no longer referenced by any table."""
    for folder in _open_warehouse(arguments).unused_folders():
        print(folder)


def _create_session(arguments: argparse.Namespace) -> SparkSession:
    return local_session(arguments.local) if arguments.local else build_session()


def _build_trigger_config(arguments: argparse.Namespace) -> TriggerConfig:
    return TriggerConfig(
        arguments.every,
        {"maxBytesPerTrigger": arguments.max_bytes} if arguments.max_bytes else {},
    )


def _open_warehouse(arguments: argparse.Namespace) -> Warehouse:
    spark = _create_session(arguments)
    if not is_warehouse(spark, arguments.warehouse_dir):
        raise FileNotFoundError(
            f"Nothing has been loaded into {arguments.warehouse_dir}."
        )
    return Warehouse(spark, arguments.warehouse_dir)


def _save_or_show(df: DataFrame, arguments: argparse.Namespace) -> None:
    if arguments.save:
        df.write.parquet(arguments.save)
    else:
        df.show(arguments.show, truncate=60)


def _to_cli_flag(parameter: str) -> str:
    return "--" + parameter.replace("_", "-")
