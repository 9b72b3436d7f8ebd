"""Tests for snapshots, batch tables, incremental loads and SQL targets."""

from datetime import UTC, datetime, timedelta, timezone
from unittest.mock import Mock

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from tests.comparison import assert_rows_equal, sql_rows
from tests.shops import (
    RUN_TIME,
    cleaned_customers,
    cleaned_lines,
    make_customer,
    line,
    make_raw_df,
)
from tillbook.operators import enrichment
from tillbook.plans import incremental, silver
from tillbook.plans.orders_table import SilverOrdersTable
from tillbook.queries import runs
from tillbook.queries.shop import ShopDataset
from tillbook.session import session_settings
from tillbook.storage import files, scratch
from tillbook.storage.batch_tables import BatchTable, KeyedTable
from tillbook.storage.snapshots import SnapshotStore, format_run_id
from tillbook.storage.sql_tables import (
    CatalogTarget,
    FolderTarget,
    JdbcTarget,
    StoredTable,
)


def test_scratch_tables_use_configured_checkpoint_dir(spark, tmp_path):
    with session_settings(
        spark, {"spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false"}
    ):
        with session_settings(spark, {scratch.CHECKPOINT_DIR_SETTING: str(tmp_path)}):
            assert scratch.materialize(spark.range(3), "numbers").count() == 3
    assert list(tmp_path.rglob("*.parquet"))


def test_scratch_scope_deletes_only_its_own_temporary_tables(spark):
    existing_df = scratch.materialize(spark.range(1), "earlier")
    with scratch.passing_tables(spark):
        temp_df = scratch.materialize(existing_df, "step")
        result_df = scratch.materialize(temp_df, "result", lasting=True)
    assert existing_df.count() == result_df.count() == 1
    assert not any(files.exists(spark, file) for file in temp_df.inputFiles())


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_shared_checkpoint_dir(master):
    session = Mock(
        sparkContext=Mock(master=master, getCheckpointDir=lambda: None), conf={}
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_checkpoint_dir(session)


def test_run_id_is_formatted_in_utc():
    utc_plus_two = timezone(timedelta(hours=2))
    assert (
        format_run_id(datetime(2026, 1, 5, 1, tzinfo=utc_plus_two)) == "20260104_230000"
    )


def test_reads_only_committed_snapshots_and_retains_earlier_runs(spark, tmp_path):
    store = SnapshotStore(spark, str(tmp_path))
    attempts = [(1, 1, True), (2, 2, True), (2, 3, True), (2, 4, False), (3, 5, False)]
    for day, num_rows, should_commit in attempts:
        pending_snapshot = store.begin("silver", datetime(2026, 1, day, tzinfo=UTC))
        pending_snapshot.write("orders", spark.range(num_rows))
        if should_commit:
            pending_snapshot.commit()
    committed_run_ids = store.run_ids("silver")
    row_counts = {
        run_id: store.load("silver", run_id).table("orders").count()
        for run_id in committed_run_ids
    }
    assert row_counts == {"20260101_000000": 1, "20260102_000000": 3}
    with pytest.raises(FileNotFoundError):
        store.load("silver", "20260103_000000")


def test_append_is_atomic_and_idempotent(spark, tmp_path, monkeypatch):
    table = BatchTable(spark, str(tmp_path))
    table.append(9, spark.range(2))
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr("tillbook.storage.files.write_json", Mock(side_effect=OSError))
        table.append(10, spark.range(2, 4))
    assert_rows_equal(table.read(), [(0,), (1,)])
    for _ in range(2):
        table.append(10, spark.range(2, 4))
    assert_rows_equal(table.read_with_batch_ids(), [(0, 9), (1, 9), (2, 10), (3, 10)])


def test_compaction_preserves_upserts(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), ["id"], compact_after=2)
    for batch_id in range(5):
        table.upsert(
            batch_id,
            spark.range(batch_id, batch_id + 2).withColumn("v", F.lit(batch_id)),
        )
    assert_rows_equal(table.read(), [(0, 0), (1, 1), (2, 2), (3, 3), (4, 4), (5, 4)])
    assert_rows_equal(table.read(before=2), [(0, 0), (1, 1), (2, 1)])
    assert len(get_load_dirs(table.read())) == 2


def get_load_dirs(df) -> set[str]:
    return {file.split("/")[-3] for file in df.inputFiles()}


def test_appends_are_compacted_without_listing_commit_log(spark, tmp_path, monkeypatch):
    list_names_spy = Mock(wraps=files.list_names)
    monkeypatch.setattr(files, "list_names", list_names_spy)
    table = BatchTable(spark, str(tmp_path), part=F.col("id") % 2, compact_after=3)
    for batch_id in [*range(9), 4]:
        table.append(batch_id, spark.range(batch_id, batch_id + 1))
    table.append(20, spark.range(20, 21).withColumn("note", F.lit("new")))
    assert not any("_loaded" in call.args[1] for call in list_names_spy.call_args_list)

    reopened_table = BatchTable(spark, str(tmp_path))
    assert [n for n in range(22) if reopened_table.is_loaded(n)] == [*range(9), 20]
    stored_df = reopened_table.read_with_batch_ids()
    assert_rows_equal(stored_df, [*((n, n, None) for n in range(9)), (20, 20, "new")])
    assert len(get_load_dirs(stored_df)) == 2
    assert_rows_equal(
        reopened_table.read(lambda partition: partition == "1").select("id"),
        zip(range(1, 9, 2)),
    )


def test_refresh_writes_only_affected_months(spark, tmp_path):
    table = incremental.MonthlyTrendsTable(spark, str(tmp_path))
    empty_customers_df = cleaned_customers(spark, [])
    first_batch_df = cleaned_lines(
        spark, [line(time="2025-01-01"), line(time="2025-02-01")]
    )
    second_batch_df = cleaned_lines(
        spark, [line(time="2025-02-02"), line(time="2025-03-01")]
    )
    for batch_id, lines_df in [
        (0, first_batch_df),
        (1, second_batch_df),
        (1, second_batch_df),
    ]:
        table.refresh(batch_id, lines_df, empty_customers_df)
    assert_rows_equal(
        table.changes_since(1),
        [
            ("2025-01", 1, 100, 100, "unchanged"),
            ("2025-02", 1, 200, 100, "updated"),
            ("2025-03", 1, 100, None, "inserted"),
        ],
    )
    written_df = BatchTable(
        spark, str(tmp_path / "monthly_trends")
    ).read_with_batch_ids()
    assert_rows_equal(
        written_df.filter("_batch = 1").select("month"), [("2025-02",), ("2025-03",)]
    )


def test_merge_ignores_stale_and_duplicate_updates(spark, tmp_path):
    table = incremental.CustomerTable(spark, str(tmp_path))
    table.start_from(cleaned_customers(spark, [make_customer()]))
    newer = make_customer(
        name=None, exported_at=datetime(2025, 2, 1, tzinfo=UTC), update_no=1
    )
    older = make_customer(
        name="Old", exported_at=datetime(2025, 1, 1, tzinfo=UTC), update_no=2
    )
    for batch_id, update in enumerate([newer, older, newer]):
        table.merge(batch_id, make_raw_df(spark, "customer_updates", [update]))
        assert_rows_equal(table.read(), [tuple(newer.values())])


def test_publish_replaces_tables_and_retains_snapshots(spark, small_shop, awkward_shop):
    old_snapshot, new_snapshot = (
        ShopDataset(spark, shop).store_silver() for shop in (small_shop, awkward_shop)
    )
    for snapshot in (old_snapshot, new_snapshot, new_snapshot):
        silver.publish_silver(snapshot, CatalogTarget("sales"))
    assert_rows_equal(
        spark.sql("SELECT * FROM sales.silver_orders"), new_snapshot.table("orders")
    )
    assert_rows_equal(
        old_snapshot.table("customers"), sql_rows(small_shop, "silver_customers")
    )


def test_jdbc_write_is_retried_when_rows_are_duplicated(spark, tmp_path, monkeypatch):
    source_df = scratch.write_table(spark.range(5), str(tmp_path / "rows"))
    original_jdbc, modes = DataFrameWriter.jdbc, []

    def duplicate_first_write(writer, url, table, mode, properties):
        for write_mode in [mode] if modes else [mode, "append"]:
            modes.append(write_mode)
            original_jdbc(writer, url, table, write_mode, properties)

    monkeypatch.setattr(DataFrameWriter, "jdbc", duplicate_first_write)
    target = JdbcTarget("jdbc:derby:memory:retry;create=true")
    target.replace(
        spark, "numbers", StoredTable(str(tmp_path / "rows"), source_df.schema)
    )
    assert modes == ["overwrite", "append", "overwrite"]
    assert_rows_equal(target.read(spark, "numbers"), source_df)


def test_failed_replace_preserves_existing_table(spark, tmp_path, monkeypatch):
    old_table, new_table = (
        StoredTable(str(tmp_path / str(n)), spark.range(0).schema) for n in (2, 3)
    )
    for num_rows, table in enumerate((old_table, new_table), start=2):
        scratch.write_table(spark.range(num_rows), table.folder)
    folder_target = FolderTarget(str(tmp_path / "tables"))
    catalog_target = CatalogTarget("failing")
    jdbc_target = JdbcTarget("jdbc:derby:memory:failing;create=true", attempts=1)
    for target in (folder_target, catalog_target, jdbc_target):
        target.replace(spark, "numbers", old_table)
    monkeypatch.setattr(JdbcTarget, "row_count", Mock(return_value=1))
    failure_cases = [
        (
            FolderTarget(folder_target.folder, approve=Mock(side_effect=OSError)),
            new_table,
            OSError,
        ),
        (
            catalog_target,
            new_table._replace(folder=str(tmp_path / "absent")),
            AnalysisException,
        ),
        (jdbc_target, new_table, RuntimeError),
    ]
    for target, table, expected_error in failure_cases:
        with pytest.raises(expected_error):
            target.replace(spark, "numbers", table)
        assert target.read(spark, "numbers").count() == 2


def test_restatement_matches_full_rebuild_and_is_idempotent(
    spark, awkward_shop, tmp_path
):
    dataset = ShopDataset(spark, awkward_shop)
    customer_table = incremental.CustomerTable(spark, str(tmp_path / "customers"))
    orders_table = SilverOrdersTable(spark, str(tmp_path / "orders"))
    customer_table.start_from(dataset.customers)
    orders_table.append(0, dataset.silver.silver_orders)
    updates_df = dataset.table("customer_updates")
    stored_files = []
    for batch_id in (1, 1, 2):
        incremental.apply_customer_updates(
            customer_table, orders_table, batch_id, updates_df
        )
        stored_files.append(set(orders_table.read().inputFiles()))
    current_customers_df = enrichment.enrich_customers(customer_table.read(), RUN_TIME)
    rebuilt_df = enrichment.enrich_orders(dataset.lines, current_customers_df, RUN_TIME)
    assert orders_table.read().dtypes == rebuilt_df.dtypes
    assert_rows_equal(orders_table.read(), rebuilt_df)
    assert stored_files[0] == stored_files[1] == stored_files[2]


@pytest.mark.parametrize("shop_name", ["awkward_shop", "empty_shop"])
def test_compaction_writes_one_file_per_small_month_partition(
    spark, request, shop_name
):
    data_dir = request.getfixturevalue(shop_name)
    result_df = runs.silver_orders_compaction(spark, data_dir).filter("total_bytes > 0")
    assert_rows_equal(
        result_df.drop("total_bytes"),
        [(*row, 1) for row in sql_rows(data_dir, "monthly_loads")],
    )


def test_compaction_meets_target_size_and_is_atomic_and_idempotent(
    spark, tmp_path, monkeypatch
):
    order_time = F.timestamp_seconds(F.col("id") * 250)
    target_bytes = 100_000
    orders_df = spark.range(20_000).select(order_time, F.md5(order_time.cast("string")))
    orders_df = orders_df.toDF("order_date_time", "order_id")
    table = SilverOrdersTable(spark, str(tmp_path))
    table.append(
        0, orders_df.withColumn("day", F.crc32("order_id") % 30), load_date="day"
    )
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(files, "write_json", Mock(side_effect=OSError))
        table.compact(target_bytes)
    assert_rows_equal(table.read(), orders_df)

    table.compact(target_bytes)
    compacted_files = table.files().collect()
    assert_rows_equal(table.read(), orders_df)
    for month in ("1970-01", "1970-02"):
        file_sizes = [
            file.file_bytes
            for file in compacted_files
            if file.month == file.part == month
        ]
        assert 1 < len(file_sizes) <= 1 + 2 * sum(file_sizes) / target_bytes
        assert len(table.read(month).inputFiles()) == len(file_sizes)
    table.compact(target_bytes)
    assert sorted(table.files().collect()) == sorted(compacted_files)
