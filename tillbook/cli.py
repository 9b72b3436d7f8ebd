"""Run the layers or a stream, ask SQL questions of a stored run, or run any named query."""

import argparse
import importlib
import inspect
import json
import logging
import pkgutil
from collections.abc import Callable, Sequence
from datetime import UTC, datetime
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from tillbook import queries
from tillbook.operators.sql_kpis import SilverTables, run_sql
from tillbook.plans import bronze, full_run, gold, silver
from tillbook.session import create_session
from tillbook.storage.scratch import write_table
from tillbook.storage.snapshots import SnapshotStore, format_run_id
from tillbook.storage.sql_tables import (
    CatalogTarget,
    FolderTarget,
    JdbcTarget,
    SqlTarget,
)
from tillbook.streaming import kpis as live_kpis
from tillbook.streaming import layers, loading
from tillbook.streaming.arrivals import read_file_stream, parse_order_lines
from tillbook.streaming.job import SalesJob

Query = Callable[[SparkSession, str], DataFrame]

# Where under the output folder the SQL tables are published, unless another target is named.
PUBLISHED_DIR = "tables"

STREAM_JOBS = {
    job.table_name: job
    for job in (
        layers.FilesToGold,
        loading.FileIngest,
        loading.SilverOrders,
        loading.DistinctLines,
        live_kpis.MonthlyTrends,
        live_kpis.DailyRegionalRevenue,
        live_kpis.TopCustomers,
        live_kpis.RepeatCustomers,
        live_kpis.CustomerLifetime,
        live_kpis.QualityMonitor,
    )
}


def discover_queries() -> dict[str, Query]:
    """The public functions of (spark, data_dir) in the `queries` package."""
    found = {}
    for entry in pkgutil.iter_modules(queries.__path__, f"{queries.__name__}."):
        functions = inspect.getmembers(
            importlib.import_module(entry.name), inspect.isfunction
        )
        for name, function in functions:
            parameters = list(inspect.signature(function).parameters)
            if parameters == ["spark", "data_dir"] and not name.startswith("_"):
                found[name] = function
    return found


def _build_sources(options: argparse.Namespace) -> bronze.Sources:
    if options.bulk or options.splittable:
        return bronze.BulkExports(options.customers, options.orders, options.splittable)
    return bronze.Deliveries(options.customers, options.orders)


def _resolve_run_time(options: argparse.Namespace) -> datetime:
    """Whole seconds, so that a run's id gives its exact time when it is to be resumed."""
    return options.run_time or datetime.now(UTC).replace(microsecond=0)


def _build_sql_target(options: argparse.Namespace) -> SqlTarget:
    if options.jdbc:
        return JdbcTarget(**json.loads(options.jdbc.read_text(encoding="utf-8")))
    if options.database:
        return CatalogTarget(options.database)
    return FolderTarget(f"{options.output}/{PUBLISHED_DIR}")


def _resolve_stored_run(
    spark: SparkSession, options: argparse.Namespace, layer: str
) -> tuple[SnapshotStore, datetime]:
    """The store and the chosen run time; by default that of the latest run with the layer."""
    store = SnapshotStore(spark, options.output)
    if options.run_time:
        return store, options.run_time
    if not (run_ids := store.run_ids(layer)):
        raise SystemExit(f"No run in {options.output} has a complete {layer} layer")
    return store, datetime.fromisoformat(
        store.load(layer, run_ids[-1]).manifest["run_time"]
    )


def _load_silver_tables(
    spark: SparkSession, options: argparse.Namespace
) -> SilverTables:
    store, run_time = _resolve_stored_run(spark, options, silver.LAYER)
    snapshot = store.load(silver.LAYER, format_run_id(run_time))
    return SilverTables(*map(snapshot.table, silver.DATASETS))


def _run(spark: SparkSession, options: argparse.Namespace) -> dict[str, DataFrame]:
    """Run all layers and the SQL cross-check. Give a stopped run's time to resume it."""
    run = full_run.run_all(
        spark,
        _build_sources(options),
        options.output,
        _resolve_run_time(options),
        further_metrics=not options.kpis_only,
        sql_target=_build_sql_target(options),
    )
    kpis = gold.read_kpis(run.layers[gold.LAYER]).in_order()
    return {**kpis._asdict(), "summary": run.summary()}


def _bronze(spark: SparkSession, options: argparse.Namespace) -> dict[str, DataFrame]:
    """Ingest the sources into a bronze snapshot."""
    store = SnapshotStore(spark, options.output)
    snapshot = bronze.run_bronze(
        store, _build_sources(options), _resolve_run_time(options)
    )
    return {name: snapshot.table(name) for name in snapshot.table_names}


def _silver(spark: SparkSession, options: argparse.Namespace) -> dict[str, DataFrame]:
    """Clean, check and enrich a stored bronze snapshot, and publish it as SQL tables."""
    run = _resolve_stored_run(spark, options, bronze.LAYER)
    snapshot = silver.run_silver_step(*run, _build_sql_target(options)).snapshot
    return {name: snapshot.table(name) for name in ("checks", "statistics")}


def _gold(spark: SparkSession, options: argparse.Namespace) -> dict[str, DataFrame]:
    """Compute KPIs, metrics and reports from a stored silver snapshot."""
    snapshot = gold.run_gold(
        *_resolve_stored_run(spark, options, silver.LAYER), not options.kpis_only
    )
    kpis = gold.read_kpis(snapshot).in_order()
    return {**kpis._asdict(), "tables": gold.control_totals(snapshot)}


def _sql(spark: SparkSession, options: argparse.Namespace) -> dict[str, DataFrame]:
    """Run SQL over silver_customers and silver_orders: as published, or of a given run."""
    if options.run_time:
        tables = _load_silver_tables(spark, options)
    else:
        tables = silver.read_published_silver(spark, _build_sql_target(options))
    return {"result": run_sql(tables, options.statement, dict(options.param))}


def _stream(spark: SparkSession, options: argparse.Namespace) -> dict[str, DataFrame]:
    """Keep a table current as XML files arrive, matching them to a stored run's customers."""
    job_type = STREAM_JOBS[options.table]
    arguments = [spark, f"{options.output}/live/{options.table}"]
    if issubclass(job_type, SalesJob):
        arguments.append(_load_silver_tables(spark, options).silver_customers)
    job = job_type(*arguments, state_partitions=options.state_partitions)
    stream = read_file_stream(spark, options.orders)
    if isinstance(job, layers.FilesToGold):
        if not options.customers:
            raise SystemExit(f"The table {options.table} needs --customers too")
        stream = layers.union_feeds(read_file_stream(spark, options.customers), stream)
    elif isinstance(job, loading.FileIngest):
        job.inbox = options.orders
    else:
        stream = parse_order_lines(stream)
    job.start(stream, options.every).awaitTermination()
    return {options.table: job.result()} if job.table.exists() else {}


def _query(spark: SparkSession, options: argparse.Namespace) -> dict[str, DataFrame]:
    """Run a named query over a folder of raw Parquet tables."""
    result = discover_queries()[options.name](spark, options.data_dir)
    return {options.name: write_table(result, options.save) if options.save else result}


def _build_parser() -> argparse.ArgumentParser:
    store, sources, metrics, target = (
        argparse.ArgumentParser(add_help=False) for _ in range(4)
    )
    store.add_argument("--output", required=True, help="folder that holds the runs")
    store.add_argument(
        "--run-time", type=datetime.fromisoformat, help="ISO time or id of the run"
    )
    sources.add_argument("--customers", required=True, help="CSV file, folder or glob")
    sources.add_argument("--orders", required=True, help="XML file, folder or glob")
    sources.add_argument(
        "--bulk", action="store_true", help="large files with a single layout"
    )
    sources.add_argument(
        "--splittable", action="store_true", help="bulk, and safe to cut up"
    )
    metrics.add_argument(
        "--kpis-only", action="store_true", help="leave out the further metrics"
    )
    target.add_argument(
        "--database", help="keep the SQL tables in this database of the catalog"
    )
    target.add_argument(
        "--jdbc", type=Path, help="JSON file with a database's url and options"
    )

    parser = argparse.ArgumentParser(prog="tillbook", description=__doc__)
    parser.add_argument(
        "--rows", type=int, default=20, help="rows to show of each result"
    )
    commands = parser.add_subparsers(required=True)

    def command(
        action: Callable, *parents: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        name = action.__name__.removeprefix("_")
        added = commands.add_parser(name, parents=parents, help=action.__doc__)
        added.set_defaults(action=action)
        return added

    command(_run, sources, store, metrics, target)
    command(_bronze, sources, store)
    command(_silver, store, target)
    command(_gold, store, metrics)
    sql = command(_sql, store, target)
    sql.add_argument("statement")
    sql.add_argument(
        "--param", nargs=2, action="append", default=[], metavar=("NAME", "VALUE")
    )
    stream = command(_stream, store)
    stream.add_argument("table", choices=STREAM_JOBS)
    stream.add_argument(
        "--orders", required=True, help="folder in which the XML files arrive"
    )
    stream.add_argument(
        "--customers", help="for kpis: folder in which the CSV files arrive"
    )
    stream.add_argument(
        "--state-partitions", type=int, help="tasks that share the state, for good"
    )
    stream.add_argument("--every", help="go on at this interval, such as '5 minutes'")
    query = command(_query)
    query.add_argument(
        "name", choices=sorted(discover_queries()), metavar="name", help="%(choices)s"
    )
    query.add_argument("data_dir")
    query.add_argument("--save", help="new folder for the whole result as Parquet")
    return parser


def main(arguments: Sequence[str] | None = None) -> None:
    """Carry out one command and show the first rows of its results."""
    options = _build_parser().parse_args(arguments)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("tillbook").setLevel(logging.INFO)
    spark = SparkSession.getActiveSession() or create_session()
    for title, result in options.action(spark, options).items():
        print(title)
        result.show(options.rows, truncate=40)
