"""Command-line interface for scheduled jobs. Exits with status 3 if a data quality check or a strict load fails."""

import argparse
import importlib
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame

from dealhouse.functions.dates import utc_now
from dealhouse.loading.ledger import load_new_files
from dealhouse.loading.loader import LoadRules, load_files_strict
from dealhouse.models.catalog import LAYERS, Catalog
from dealhouse.operators.series import parse_day_range
from dealhouse.plans import nightly
from dealhouse.quality.checks import ChecksFailed, require_checks_passed
from dealhouse.session import create_session
from dealhouse.sources.csv_files import load_csv
from dealhouse.sources.exports import write_extracts
from dealhouse.sources.objects import OBJECTS_BY_NAME
from dealhouse.sources.readers import read_extracts
from dealhouse.sources.tables import TableNotFound
from dealhouse.sources.warehouse import MARTS, Warehouse
from dealhouse.streaming.ingest import ingest

log = logging.getLogger("dealhouse")

QUERY_PACKAGES = (
    "plans",
    "loading",
    "models",
    "reports",
    "quality",
    "incremental",
    "history",
    "salesops",
    "scoring",
    "streaming",
)

# Exit codes for non-retryable failures. A crash exits with 1 and is safe to retry.
BAD_USAGE, BAD_DATA = 2, 3

_MAX_DISPLAY_ROWS = 100


def main(argv: Sequence[str] | None = None) -> int:
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    log.setLevel(logging.INFO)
    options = _build_parser().parse_args(argv)
    try:
        return options.run(options) or 0
    except ChecksFailed as error:
        log.error("%s", error)
        return BAD_DATA
    except TableNotFound as error:
        log.error("%s", error)
        return BAD_USAGE


def discover_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions of each query package's ``queries`` module, keyed by name."""
    modules = (
        importlib.import_module(f"dealhouse.{package}.queries")
        for package in QUERY_PACKAGES
    )
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def _init(options: argparse.Namespace) -> None:
    """Create any missing raw tables."""
    _open_warehouse(options).create_raw_layer(options.tables)


def _refresh(options: argparse.Namespace) -> None:
    """Load the extracts, rebuild the models and run the checks."""
    require_checks_passed(
        nightly.refresh(
            _open_warehouse(options), options.extracts, options.as_of, options.since
        )
    )


def _load(options: argparse.Namespace) -> int:
    """Load new extracts into the raw tables."""
    warehouse = _open_warehouse(options)
    files = read_extracts(warehouse.spark, options.extracts, options.since)
    if not options.strict:
        load_new_files(warehouse, files, _build_load_rules(options))
        return 0
    result = load_files_strict(
        warehouse, files, options.set_aside, _build_load_rules(options)
    )
    _show(result.summary)
    if result.failure:
        log.error("the load stopped at %s", result.failure)
    return BAD_DATA if result.failure else 0


def _follow(options: argparse.Namespace) -> None:
    """Ingest one object's extracts as a stream, processing each file once."""
    warehouse = _open_warehouse(options)
    crm_object = OBJECTS_BY_NAME[options.object]
    rules = _build_load_rules(options)
    ingest(
        warehouse,
        options.extracts,
        crm_object,
        options.every,
        rules,
        options.files_per_batch,
    ).awaitTermination()


def _build(options: argparse.Namespace) -> None:
    """Rebuild and publish the models."""
    warehouse = _open_warehouse(options)
    _show(
        nightly.build(
            Catalog.of_warehouse(warehouse, options.as_of),
            warehouse,
            options.layer or LAYERS,
        )
    )


def _check(options: argparse.Namespace) -> None:
    """Run the data quality checks."""
    warehouse = _open_warehouse(options)
    report = nightly.check(Catalog.of_warehouse(warehouse), warehouse)
    _show(report)
    require_checks_passed(report)


def _snapshot(options: argparse.Namespace) -> None:
    """Update the account and contact history tables."""
    warehouse = _open_warehouse(options)
    nightly.take_snapshots(Catalog.of_warehouse(warehouse), warehouse, utc_now())


def _unused(options: argparse.Namespace) -> None:
    """List the data folders that no current table references, for a retention job."""
    warehouse = _open_warehouse(options)
    for layer, name in warehouse.stored_tables():
        for folder in warehouse.table(layer, name).unused_folders():
            print(folder)


def _preview(options: argparse.Namespace) -> None:
    """Show a few rows of a table or model."""
    Catalog.of_warehouse(_open_warehouse(options)).preview(
        options.table, options.limit
    ).show(options.limit)


def _export(options: argparse.Namespace) -> None:
    """Write a raw table as JSON extracts."""
    crm_object = OBJECTS_BY_NAME[options.object]
    raw_df = _open_warehouse(options).raw(crm_object).read()
    write_extracts(raw_df, crm_object, options.folder, fractions=options.fractions)


def _load_csv(options: argparse.Namespace) -> None:
    """Overwrite a lookup table from a CSV file."""
    column_types = dict(declaration.split("=", 1) for declaration in options.type)
    load_csv(
        _open_warehouse(options).table(MARTS, options.table), options.file, column_types
    )


def _clone(options: argparse.Namespace) -> None:
    """Expose another warehouse's tables in this one, as views."""
    warehouse = _open_warehouse(options)
    source = Warehouse(warehouse.spark, options.source)
    for layer, name in source.stored_tables():
        log.info(
            "%s/%s: %s",
            layer,
            name,
            warehouse.clone(source, layer, name, options.full_refresh),
        )


def _query(options: argparse.Namespace) -> None:
    """Run a predefined query."""
    query = discover_queries()[options.name]
    available_kwargs = {
        "warehouse_dir": options.warehouse,
        **dict(zip(("first", "last"), options.days or ())),
    }
    query_kwargs = {
        name: value
        for name, value in available_kwargs.items()
        if name in inspect.signature(query).parameters
    }
    result = query(create_session(), options.data, **query_kwargs)
    if options.output:
        result.write.parquet(options.output)
    else:
        _show(result)


def _queries(_: argparse.Namespace) -> None:
    """List the predefined queries."""
    for name, query in discover_queries().items():
        print(f"{name}: {inspect.getdoc(query).splitlines()[0]}")


def _open_warehouse(options: argparse.Namespace) -> Warehouse:
    return Warehouse(create_session(), options.warehouse)


def _build_load_rules(options: argparse.Namespace) -> LoadRules:
    return LoadRules(options.fractions, repeated_ids=not options.refuse_repeated_ids)


def _show(df: DataFrame) -> None:
    df.show(_MAX_DISPLAY_ROWS, truncate=40)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="dealhouse", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")
    shared_arguments = {
        "warehouse": {"help": "the warehouse's root folder"},
        "extracts": {
            "help": "a folder of JSON files, or a table of them whose name ends in .parquet"
        },
        "object": {
            "choices": OBJECTS_BY_NAME,
            "metavar": "object",
            "help": "a CRM object, such as accounts",
        },
        "--as-of": {
            "type": date.fromisoformat,
            "default": utc_now().date(),
            "help": "count ages up to this day",
        },
        "--since": {
            "type": datetime.fromisoformat,
            "help": "skip the files delivered before this UTC time",
        },
        "--fractions": {
            "action": "store_true",
            "help": "timestamps may have microseconds",
        },
        "--refuse-repeated-ids": {
            "action": "store_true",
            "help": "reject a file that has an id twice",
        },
    }

    def add_command(name: str, handler: Callable, *arguments: str) -> Callable:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for argument in arguments:
            subparser.add_argument(argument, **shared_arguments.get(argument, {}))
        return subparser.add_argument

    add_arg = add_command("init", _init, "warehouse")
    add_arg(
        "--tables",
        help="a folder of Parquet tables, such as raw_accounts.parquet, to start from",
    )

    add_command("refresh", _refresh, "warehouse", "extracts", "--as-of", "--since")

    add_arg = add_command(
        "load",
        _load,
        "warehouse",
        "extracts",
        "--since",
        "--fractions",
        "--refuse-repeated-ids",
    )
    add_arg(
        "--strict",
        action="store_true",
        help="stop at the first bad file instead of quarantining it",
    )
    add_arg(
        "--set-aside",
        type=int,
        action="append",
        default=[],
        metavar="FILE_ID",
        help="with --strict: skip this file",
    )

    add_arg = add_command(
        "follow",
        _follow,
        "warehouse",
        "extracts",
        "object",
        "--fractions",
        "--refuse-repeated-ids",
    )
    add_arg(
        "--every",
        help="keep running at this interval, such as '5 minutes', instead of stopping when caught up",
    )
    add_arg("--files-per-batch", type=int)

    add_arg = add_command("build", _build, "warehouse", "--as-of")
    add_arg("--layer", choices=LAYERS, action="append", help="build only this layer")

    add_command("check", _check, "warehouse")
    add_command("snapshot", _snapshot, "warehouse")
    add_command("unused", _unused, "warehouse")

    add_arg = add_command("preview", _preview, "warehouse", "table")
    add_arg("--limit", type=int, default=20)

    add_command("export", _export, "warehouse", "object", "folder", "--fractions")

    add_arg = add_command("load-csv", _load_csv, "warehouse", "table", "file")
    add_arg(
        "--type",
        action="append",
        default=[],
        metavar="COLUMN=TYPE",
        help="declare a type instead of inferring it",
    )

    add_arg = add_command("clone", _clone, "warehouse", "source")
    add_arg(
        "--full-refresh",
        action="store_true",
        help="also replace the tables that this warehouse already has",
    )

    add_arg = add_command("query", _query)
    add_arg(
        "name",
        choices=discover_queries(),
        metavar="name",
        help="one of those that the command 'queries' lists",
    )
    add_arg(
        "data",
        help="a folder of Parquet tables; a warehouse's root also does for queries that read no extracts",
    )
    add_arg("--warehouse", help="where the query keeps the tables that it stores")
    add_arg(
        "--days",
        type=parse_day_range,
        metavar="YYYYMMDD,YYYYMMDD",
        help="the range of a query that covers days",
    )
    add_arg(
        "--output",
        help="write the whole result to this new Parquet folder instead of showing its first rows",
    )

    add_command("queries", _queries)
    return parser
