"""Upload a season's files, run its jobs, fetch what they stored, or run a single query."""

import argparse
import logging
import sys
from collections.abc import Callable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from resow import jobs
from resow.config import Settings
from resow.feature_table import FeatureTable
from resow.plans import catalog
from resow.session import start_session
from resow.sources.export_files import import_export_files, write_export_files
from resow.sources.exports import read_validated_lines, decode_quarantined_lines
from resow.sources.inbox import UPLOAD_KINDS, UploadedTables, upload_file
from resow.sources.schemas import EXPORT_KINDS
from resow.sources.tables import Tables
from resow.storage.exact_csv import csv_writer
from resow.storage.expiry import build_inventory
from resow.storage.store import NotStoredError, ConcurrentWriteError, Store
from resow.upkeep import update_ledger

MAX_DISPLAY_ROWS = 100
PATH_ERROR_CONDITIONS = ("PATH_NOT_FOUND", "PATH_ALREADY_EXISTS")


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command. Expected errors are reported in one line, with exit status 1."""
    arguments = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("resow").setLevel(logging.INFO)
    try:
        arguments.command(arguments)
    except (
        NotStoredError,
        ConcurrentWriteError,
        ValueError,
        FileNotFoundError,
    ) as error:
        return _report_error(error)
    except AnalysisException as error:
        if error.getCondition() not in PATH_ERROR_CONDITIONS:
            raise
        return _report_error(error)
    return 0


def _report_error(error: Exception) -> int:
    print(f"resow: {error}", file=sys.stderr)
    return 1


def _upload(arguments: argparse.Namespace) -> None:
    _show_or_write_csv(
        upload_file(_store(arguments), arguments.kind, arguments.season, arguments.file)
    )


def _show_quarantine(arguments: argparse.Namespace) -> None:
    validated_lines = read_validated_lines(
        _store(arguments), EXPORT_KINDS[arguments.kind], arguments.season
    )
    _show_or_write_csv(decode_quarantined_lines(validated_lines), csv_dir=arguments.to)


def _save_tables(arguments: argparse.Namespace) -> None:
    UploadedTables(_store(arguments), arguments.season).save_as_tables(arguments.to)


def _export(arguments: argparse.Namespace) -> None:
    kind = EXPORT_KINDS[arguments.kind]
    write_export_files(_tables(arguments).read(kind.table), kind, arguments.to)


def _import(arguments: argparse.Namespace) -> None:
    kind = EXPORT_KINDS[arguments.kind]
    _show_or_write_csv(
        import_export_files(_spark(arguments), arguments.files, kind, arguments.tables)
    )


def _bucket(arguments: argparse.Namespace) -> None:
    _tables(arguments).save_bucketed(arguments.to, arguments.buckets)


def _merge(arguments: argparse.Namespace) -> None:
    table = FeatureTable(_store(arguments), _settings(arguments))
    if not table.merge(_tables(arguments).orders, arguments.load):
        print(f"{arguments.load} was merged before; nothing has changed")
    _show_or_write_csv(table.read(), csv_dir=arguments.to)


def _list_versions(arguments: argparse.Namespace) -> None:
    _show_or_write_csv(build_inventory(_store(arguments)), csv_dir=arguments.to)


def _pin(arguments: argparse.Namespace) -> None:
    store = _store(arguments)
    store.pin(
        arguments.label,
        arguments.output,
        store.path_of(arguments.output, arguments.season),
    )


def _unpin(arguments: argparse.Namespace) -> None:
    _store(arguments).unpin(arguments.label)


def _run_job(arguments: argparse.Namespace) -> None:
    settings = _settings(arguments)
    store = _store(arguments)
    jobs.run(
        arguments.action, arguments.season, _inputs(arguments, store), store, settings
    )


def _update_ledger(arguments: argparse.Namespace) -> None:
    settings = _settings(arguments)
    store = _store(arguments)
    _show_or_write_csv(
        update_ledger(store, _inputs(arguments, store).orders, settings),
        csv_dir=arguments.to,
    )


def _fetch(arguments: argparse.Namespace) -> None:
    reader = jobs.TABLE_READERS[arguments.output]
    _show_or_write_csv(
        reader(_store(arguments), arguments.season), csv_dir=arguments.to
    )


def _list_outputs(arguments: argparse.Namespace) -> None:
    _show_or_write_csv(jobs.list_outputs(_store(arguments)))


def _list_queries(_: argparse.Namespace) -> None:
    width = max(map(len, catalog.QUERIES))
    for name in catalog.QUERIES:
        print(f"{name:{width}}  {catalog.get_query_summary(name)}")


def _run_query(arguments: argparse.Namespace) -> None:
    available_options = {"settings": _settings(arguments), "store_dir": arguments.store}
    options = {
        key: value
        for key, value in available_options.items()
        if catalog.accepts_argument(arguments.name, key)
    }
    result_df = catalog.QUERIES[arguments.name](
        _spark(arguments), arguments.tables, **options
    )
    if arguments.to:
        result_df.write.parquet(arguments.to)
    else:
        _show_or_write_csv(result_df)


def _spark(arguments: argparse.Namespace) -> SparkSession:
    return SparkSession.getActiveSession() or start_session(arguments.master)


def _store(arguments: argparse.Namespace) -> Store:
    return Store(_spark(arguments), arguments.store)


def _tables(arguments: argparse.Namespace) -> Tables:
    return Tables(_spark(arguments), arguments.tables)


def _inputs(arguments: argparse.Namespace, store: Store) -> jobs.Inputs:
    return (
        _tables(arguments)
        if arguments.tables
        else UploadedTables(store, arguments.season)
    )


def _settings(arguments: argparse.Namespace) -> Settings:
    overrides = {"run_season": arguments.season} if arguments.season is not None else {}
    if arguments.settings:
        return Settings.from_toml(arguments.settings, **overrides)
    return Settings(**overrides)


def _show_or_write_csv(df: DataFrame, csv_dir: str | None = None) -> None:
    if csv_dir:
        csv_writer(df).save(csv_dir)
    else:
        df.show(MAX_DISPLAY_ROWS, truncate=False)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="resow", description=__doc__)
    subparsers = parser.add_subparsers(dest="action", required=True)
    shared_options = {
        "store": {"help": "the folder that keeps uploads, models and results"},
        "season": {
            "help": "the season, named by the year it ends in",
            "type": jobs.year,
        },
        "tables": {"help": "a folder of Parquet input tables"},
        "settings": {"help": "a TOML file of settings that differ from the defaults"},
        "to": {"help": "a folder that does not exist yet, to receive all rows"},
        "master": {"help": "the Spark master, unless spark-submit sets it"},
    }

    def add_command(
        name: str,
        handler: Callable,
        description: str,
        required: Sequence[str],
        optional: Sequence[str],
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=description, description=description
        )
        subparser.set_defaults(command=handler)
        for option in (*required, *optional):
            subparser.add_argument(
                f"--{option}", required=option in required, **shared_options[option]
            )
        return subparser

    season_options = ["store", "season"]
    description = "Store and load a file, replacing the run season's earlier one."
    upload_parser = add_command(
        "upload", _upload, description, season_options, ["master"]
    )
    upload_parser.add_argument("kind", choices=UPLOAD_KINDS)
    upload_parser.add_argument("file", help="a semicolon-separated .csv file")

    description = "Show the lines of an uploaded export that could not be loaded, or copy them as CSV."
    quarantine_parser = add_command(
        "quarantine", _show_quarantine, description, season_options, ["to", "master"]
    )
    quarantine_parser.add_argument("kind", choices=EXPORT_KINDS)

    description = (
        "Write the run season's uploaded files as a folder of tables for the queries."
    )
    add_command(
        "tables", _save_tables, description, [*season_options, "to"], ["master"]
    )

    description = "Write an input table as a folder of export files."
    export_parser = add_command(
        "export", _export, description, ["tables", "to"], ["master"]
    )
    export_parser.add_argument("kind", choices=EXPORT_KINDS)

    description = "Load export files of any size as an input table, and show the records left out."
    import_parser = add_command("import", _import, description, ["tables"], ["master"])
    import_parser.add_argument("kind", choices=EXPORT_KINDS)
    import_parser.add_argument(
        "files", help="a semicolon-separated file, or a folder of such"
    )

    description = (
        "Copy the tables into buckets by customer, which spares later jobs a shuffle."
    )
    bucket_parser = add_command(
        "bucket", _bucket, description, ["tables", "to"], ["master"]
    )
    bucket_parser.add_argument(
        "buckets", type=int, help="about one for every 256 MB of order lines"
    )

    description = (
        "Merge the tables' order lines, as one load, into the stored customer features."
    )
    merge_parser = add_command(
        "merge",
        _merge,
        description,
        [*season_options, "tables"],
        ["settings", "to", "master"],
    )
    merge_parser.add_argument(
        "load", help="a name for these lines; a load is merged only once"
    )

    for action, job in jobs.ACTIONS.items():
        add_command(
            action,
            _run_job,
            job.__doc__,
            season_options,
            ["tables", "settings", "master"],
        )

    description = (
        "Bring the customer ledger up to the season, and show it or copy it as CSV."
    )
    add_command(
        "ledger",
        _update_ledger,
        description,
        season_options,
        ["tables", "settings", "to", "master"],
    )

    description = "Show the start of a stored output, or copy all of it as CSV."
    fetch_parser = add_command(
        "fetch", _fetch, description, season_options, ["to", "master"]
    )
    fetch_parser.add_argument("output", choices=jobs.TABLE_READERS)

    add_command(
        "list", _list_outputs, "List the stored outputs.", ["store"], ["master"]
    )

    description = "List every write to the store with its state, bytes and path, or copy that as CSV."
    add_command("versions", _list_versions, description, ["store"], ["to", "master"])

    description = (
        "Keep a season's output as it is now from expiring when it is replaced."
    )
    pin_parser = add_command("pin", _pin, description, season_options, ["master"])
    pin_parser.add_argument(
        "output", help="the name of a stored output, such as model or report"
    )
    unpin_parser = add_command(
        "unpin", _unpin, "Let go of what a pin keeps.", ["store"], ["master"]
    )
    for command_parser in (pin_parser, unpin_parser):
        command_parser.add_argument("label", help="the name of the pin")

    add_command("queries", _list_queries, "List the ready-made queries.", [], [])

    description = "Show the start of a query's result, or write all of it as Parquet."
    query_parser = add_command(
        "query",
        _run_query,
        description,
        ["tables"],
        [*season_options, "settings", "to", "master"],
    )
    query_parser.add_argument("name", choices=catalog.QUERIES, metavar="NAME")
    return parser
