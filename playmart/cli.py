"""Command-line interface for running jobs with ``python -m playmart`` or ``spark-submit``."""

import argparse
import logging
from collections.abc import Callable, Sequence
from datetime import UTC, datetime
from pkgutil import resolve_name

from pyspark.sql import DataFrame, SparkSession

from playmart.artists.backfill import run_backfill
from playmart.artists.catalog import Catalog, ServiceCatalog
from playmart.ingest.loading import (
    RejectedInputError,
    load_new_snapshots,
    load_with_daily_totals,
    rebuild_plays,
)
from playmart.marts.publishing import (
    DATABASE,
    MARTS,
    build_marts,
    publish_views,
    publish_warehouse,
    read_published_tables,
)
from playmart.plans.refresh import refresh
from playmart.quality import gate
from playmart.quality.data_tests import run_and_record_tests
from playmart.registry import discover_queries
from playmart.serving.dashboard import build_dashboard_sections
from playmart.serving.getters import get_listener_rows
from playmart.session import build_session, materialize
from playmart.sources.inputs import FILE_FORMATS, read_files, stream_files
from playmart.sources.warehouse import MissingTableError, Warehouse
from playmart.streaming import loads, timelines, totals
from playmart.streaming.catalog_index import IndexedCatalog

logger = logging.getLogger(__name__)

# Maximum number of rows a command prints. Use --output to write the full result.
PREVIEW_ROWS = 40

# Optional tables that the stream command can maintain from the snapshot log.
LIVE_TABLES = {
    "daily-totals": totals.maintain_daily_totals,
    "sessions": timelines.maintain_sessions,
    "silences": timelines.maintain_silences,
}


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run one command and return its exit status."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("playmart").setLevel(logging.INFO)
    try:
        return options.run(spark or build_session(master=options.master), options) or 0
    except (MissingTableError, RejectedInputError) as error:
        logger.error("%s", error)
        return 1


def _init(spark: SparkSession, options: argparse.Namespace) -> None:
    """Initialize the warehouse tables by copying existing Parquet files into monthly partitions."""
    warehouse = Warehouse(spark, options.warehouse)
    for table in ("snapshots", "plays", "artists"):
        if path := getattr(options, table):
            getattr(warehouse, table).start_from(path, copy=True)


def _refresh(spark: SparkSession, options: argparse.Namespace) -> None:
    """Load the landed responses, publish the marts and test them."""
    responses = read_files(spark, options.responses, "poll_responses", options.format)
    warehouse = Warehouse(spark, options.warehouse)
    catalog = _build_catalog(warehouse, options)
    _write_or_show(
        refresh(warehouse, responses, catalog, options.now, options.database).report,
        options,
    )


def _stream(spark: SparkSession, options: argparse.Namespace) -> None:
    """Stream files landed since the last run into the snapshot log and the play and artist tables."""
    warehouse = Warehouse(spark, options.warehouse)
    responses = stream_files(spark, options.responses, "poll_responses", options.format)
    loads.log_response_stream(warehouse, responses, options.now)
    loads.load_play_stream(warehouse, warehouse.snapshots.read_stream())
    loads.enrich_from_stream(
        warehouse, responses, _build_catalog(warehouse, options), options.now
    )
    for table in options.live:
        LIVE_TABLES[table](warehouse, warehouse.snapshots.read_stream())


def _load(spark: SparkSession, options: argparse.Namespace) -> None:
    """Merge the logged snapshots beyond the high-water marks into the play table."""
    load = load_with_daily_totals if options.daily_totals else load_new_snapshots
    load(Warehouse(spark, options.warehouse).holding("snapshots"), options.strict)


def _rebuild(spark: SparkSession, options: argparse.Namespace) -> None:
    """Rebuild the play table from the full snapshot log, overwriting its contents."""
    rebuild_plays(
        Warehouse(spark, options.warehouse).holding("snapshots"), options.strict
    )


def _backfill(spark: SparkSession, options: argparse.Namespace) -> None:
    """Add missing artists and repair incomplete ones."""
    warehouse = Warehouse(spark, options.warehouse).holding("snapshots")
    _write_or_show(
        run_backfill(
            warehouse, _build_catalog(warehouse, options), options.now, options.dry_run
        ).plan,
        options,
    )


def _publish(spark: SparkSession, options: argparse.Namespace) -> None:
    """Write the nine marts from the stored plays and artists, and publish them as tables."""
    publish_warehouse(
        Warehouse(spark, options.warehouse).holding("plays"), options.database
    )


def _check(spark: SparkSession, options: argparse.Namespace) -> int:
    """Count and store the failures of each data test; exit with 1 if any test fails or the log is stale."""
    warehouse = Warehouse(spark, options.warehouse).holding("plays")
    marts = build_marts(
        warehouse.plays.read(), warehouse.artists.read(), share_work=True
    )
    test_results = run_and_record_tests(warehouse, marts)
    _write_or_show(test_results, options)

    is_stale = not gate.passes_gate(
        gate.check_log_freshness(warehouse.snapshots.read(), options.now)
    )
    if is_stale:
        logger.error("The snapshot log is stale.")
    return int(is_stale or not test_results.filter("status = 'fail'").isEmpty())


def _run_quality_gate(spark: SparkSession, options: argparse.Namespace) -> int:
    """Report rows that fail data tests and check log freshness; exit with 1 on errors but not on warnings."""
    plays, artists, snapshots = _read_tables(
        spark, options, "plays", "artists", "snapshots"
    )
    marts = build_marts(plays, artists, share_work=True)
    findings = materialize(
        gate.findings(plays, marts, snapshots, options.now), "findings"
    )
    _write_or_show(findings, options)
    return int(not gate.passes_gate(findings))


def _dashboard(spark: SparkSession, options: argparse.Namespace) -> None:
    """Build all dashboard sections for one listener, from published tables or views over plays and artists."""
    if options.database:
        marts = read_published_tables(spark, options.database)
    else:
        marts = publish_views(
            build_marts(*_read_tables(spark, options, "plays", "artists"))
        )
    _write_or_show(
        build_dashboard_sections(marts, options.listener).orderBy(
            "section", "position"
        ),
        options,
    )


def _show(spark: SparkSession, options: argparse.Namespace) -> None:
    """Show one listener's rows of a mart, in display order and computed from their plays alone."""
    warehouse = Warehouse(spark, options.warehouse).holding("plays")
    marts = build_marts(warehouse.plays.read(), warehouse.artists.read())
    _write_or_show(get_listener_rows(marts[options.mart], options.listener), options)


def _query(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run a predefined query on a directory of input tables."""
    _write_or_show(discover_queries()[options.name](spark, options.data_dir), options)


def _read_tables(
    spark: SparkSession, options: argparse.Namespace, *tables: str
) -> list[DataFrame]:
    """Read each table from the Parquet path in its CLI option, falling back to the warehouse."""

    def read_table(table: str) -> DataFrame:
        if path := getattr(options, table):
            return read_files(spark, path, table)
        if not options.warehouse:
            raise MissingTableError(
                f"There is no {table} table: give --{table} or --warehouse."
            )
        return getattr(
            Warehouse(spark, options.warehouse).holding("plays"), table
        ).read()

    return [read_table(table) for table in tables]


def _build_catalog(warehouse: Warehouse, options: argparse.Namespace) -> Catalog:
    if options.service:
        return ServiceCatalog(resolve_name(options.service))
    return IndexedCatalog(warehouse, options.lookups, options.format)


def _write_or_show(result: DataFrame, options: argparse.Namespace) -> None:
    if options.output:
        result.write.parquet(options.output)
    else:
        result.show(PREVIEW_ROWS, truncate=40)


def _build_parser() -> argparse.ArgumentParser:
    def build_parent_parser() -> argparse.ArgumentParser:
        return argparse.ArgumentParser(add_help=False)

    def build_path_args(*tables: str) -> argparse.ArgumentParser:
        path_args = build_parent_parser()
        for table in tables:
            path_args.add_argument(
                f"--{table}", metavar="PATH", help=f"Parquet files of the {table}"
            )
        return path_args

    (
        warehouse_args,
        fallback_args,
        time_args,
        response_args,
        catalog_args,
        strict_args,
        database_args,
        listener_args,
        output_args,
    ) = (build_parent_parser() for _ in range(9))
    warehouse_args.add_argument(
        "--warehouse", required=True, help="folder of the stored tables"
    )
    fallback_args.add_argument(
        "--warehouse", help="folder of the stored tables, for those not given as files"
    )
    time_args.add_argument(
        "--now",
        type=datetime.fromisoformat,
        default=datetime.now(UTC),
        help="ISO 8601, UTC",
    )
    response_args.add_argument(
        "--responses", required=True, help="files of landed poll responses"
    )
    source_group = catalog_args.add_mutually_exclusive_group(required=True)
    source_group.add_argument("--lookups", help="files of landed catalog answers")
    source_group.add_argument(
        "--service",
        metavar="MODULE:FUNCTION",
        help="fetches the documents of artist ids",
    )
    catalog_args.add_argument(
        "--format", choices=FILE_FORMATS, default="parquet", help="of the landed files"
    )
    strict_args.add_argument(
        "--strict",
        action="store_true",
        help="fail on bad input instead of quarantining it",
    )
    database_args.add_argument(
        "--database", default=DATABASE, help="where the marts are published"
    )
    listener_args.add_argument(
        "--listener", type=int, required=True, help="the listener's id"
    )
    output_args.add_argument(
        "--output",
        help="new folder for the whole result as Parquet, instead of a preview",
    )

    parser = argparse.ArgumentParser(
        prog="playmart", description="Listening-history analytics on Spark."
    )
    parser.add_argument(
        "--master", help="such as local[8]; leave out under spark-submit"
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, handler: Callable, *parents: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__, parents=parents
        )
        subparser.set_defaults(run=handler)
        return subparser

    add_command(
        "init", _init, warehouse_args, build_path_args("snapshots", "plays", "artists")
    )
    add_command(
        "refresh",
        _refresh,
        warehouse_args,
        time_args,
        response_args,
        catalog_args,
        database_args,
        output_args,
    )
    stream_parser = add_command(
        "stream", _stream, warehouse_args, time_args, response_args, catalog_args
    )
    stream_parser.add_argument(
        "--live",
        nargs="*",
        choices=LIVE_TABLES,
        default=[],
        help="also keep these current",
    )
    load_parser = add_command("load", _load, warehouse_args, strict_args)
    load_parser.add_argument(
        "--daily-totals",
        action="store_true",
        help="keep stored daily totals from now on",
    )
    add_command("rebuild", _rebuild, warehouse_args, strict_args)
    backfill_parser = add_command(
        "backfill", _backfill, warehouse_args, time_args, catalog_args, output_args
    )
    backfill_parser.add_argument(
        "--dry-run", action="store_true", help="only list what would be looked up"
    )
    add_command("publish", _publish, warehouse_args, database_args)
    add_command("check", _check, warehouse_args, time_args, output_args)
    add_command(
        "gate",
        _run_quality_gate,
        build_path_args("snapshots", "plays", "artists"),
        fallback_args,
        time_args,
        output_args,
    )
    dashboard_parser = add_command(
        "dashboard",
        _dashboard,
        build_path_args("plays", "artists"),
        fallback_args,
        listener_args,
        output_args,
    )
    dashboard_parser.add_argument(
        "--database", help="read the marts that were published there"
    )
    show_parser = add_command("show", _show, warehouse_args, listener_args, output_args)
    show_parser.add_argument("mart", choices=MARTS, metavar="MART", help="%(choices)s")
    query_parser = add_command("query", _query, output_args)
    query_parser.add_argument(
        "name", choices=sorted(discover_queries()), metavar="NAME", help="%(choices)s"
    )
    query_parser.add_argument("data_dir", metavar="DATA_DIR")
    return parser
