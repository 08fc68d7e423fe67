"""Command-line interface to load exports into the star schema, run a single job, or keep a database up to date."""

import argparse
import inspect
import logging
from collections.abc import Sequence

from tallystar.errors import ValidationError
from tallystar.jobs import all_jobs
from tallystar.plans.config import LoadConfig
from tallystar.plans.etl import run_load
from tallystar.plans.routines import ROUTINES
from tallystar.runtime import build_session
from tallystar.streaming.base import get_stream_jobs
from tallystar.warehouse.tables import Warehouse

logger = logging.getLogger("tallystar")


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command. Return 1 if the data fails validation and 0 on success."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logger.setLevel(logging.INFO)
    try:
        args.action(args)
    except ValidationError as error:
        logger.error("Refused: %s", error)
        return 1
    return 0


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="tallystar", description="Work-tracking analytics on Spark."
    )
    subparsers = parser.add_subparsers(required=True)

    load = subparsers.add_parser("load", help="load CSV exports into the star schema")
    load.add_argument(
        "config", type=_read_config, help="a JSON file with the inputs and the database"
    )
    load.set_defaults(action=_handle_load)

    subparsers.add_parser(
        "list", help="describe what run, update and stream can do"
    ).set_defaults(action=_handle_list)

    run = subparsers.add_parser(
        "run", help="run one job over a folder of Parquet tables"
    )
    update = subparsers.add_parser(
        "update", help="bring a lasting database up to date with such a folder"
    )
    stream = subparsers.add_parser(
        "stream",
        help="apply the files that land in such a folder to a lasting database",
    )
    for command, registry in zip(
        (run, update, stream), _get_command_registries().values()
    ):
        command.add_argument(
            "name", choices=registry, metavar="name", help="a name from the list"
        )
        command.add_argument(
            "data_dir",
            help="the folder that holds allocations.parquet and the other tables",
        )
    for command in (update, stream):
        command.add_argument(
            "database", help="the catalog database; every stream needs one of its own"
        )
        command.add_argument(
            "--location",
            help="the folder for its tables; by default the catalog decides",
        )

    run.add_argument(
        "--output",
        help="a new folder for the result; without it the first rows are shown",
    )
    stream.add_argument(
        "--every", help="keep watching at this interval, such as '1 minute'"
    )
    stream.add_argument(
        "--batch-bytes",
        type=int,
        help="read at most about so many bytes in one micro-batch",
    )
    run.set_defaults(action=_handle_run)
    update.set_defaults(action=_handle_update)
    stream.set_defaults(action=_handle_stream)
    return parser


def _get_command_registries() -> dict[str, dict]:
    return {"run": all_jobs(), "update": ROUTINES, "stream": get_stream_jobs()}


def _read_config(path: str) -> LoadConfig:
    try:
        return LoadConfig.from_file(path)
    except (OSError, TypeError, ValueError) as error:
        raise argparse.ArgumentTypeError(str(error)) from error


def _build_warehouse(args: argparse.Namespace) -> Warehouse:
    return Warehouse(build_session(), args.database, args.location)


def _handle_load(args: argparse.Namespace) -> None:
    run_load(build_session(), args.config)


def _handle_list(_args: argparse.Namespace) -> None:
    for command, registry in _get_command_registries().items():
        for name, job in registry.items():
            print(f"{command} {name}: {inspect.getdoc(job).splitlines()[0]}")


def _handle_run(args: argparse.Namespace) -> None:
    result = all_jobs()[args.name](build_session(), args.data_dir)
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show()


def _handle_update(args: argparse.Namespace) -> None:
    ROUTINES[args.name](_build_warehouse(args), args.data_dir)
    logger.info("%s is up to date", args.database)


def _handle_stream(args: argparse.Namespace) -> None:
    stream_job = get_stream_jobs()[args.name].open(
        _build_warehouse(args), args.data_dir
    )
    read_options = (
        {"maxBytesPerTrigger": str(args.batch_bytes)} if args.batch_bytes else {}
    )
    stream_job.start(args.data_dir, args.every, **read_options).awaitTermination()
