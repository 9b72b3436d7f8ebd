"""Tests for input split sizes when scanning raw tables. The dataset is synthetic."""

from collections.abc import Iterator

import pyarrow.parquet as pq
import pytest

from tests.comparison import query_duckdb, assert_rows_equal
from tests.shops import make_arrow_table, make_customer, line, write_raw_tables
from tillbook import schema
from tillbook.queries import kpis, silver
from tillbook.queries.sql import statement
from tillbook.session import session_settings

NUM_FILES = 12
SPLIT_SIZE_KEY = "spark.sql.files.maxPartitionBytes"


@pytest.fixture(autouse=True)
def large_files(spark) -> Iterator[None]:
    """Treat each file as 8 MB and stop Spark from shrinking splits to fill idle cores."""
    settings = {
        "spark.sql.files.openCostInBytes": "8m",
        "spark.sql.files.minPartitionNum": "1",
    }
    with session_settings(spark, settings):
        yield


@pytest.fixture(scope="module")
def shop_in_files(tmp_path_factory) -> str:
    data_dir = tmp_path_factory.mktemp("files")
    tables = {
        "raw_customers": [
            make_customer(f"C{n % 40}", f"N{n}", f"555{n % 30:07d}") for n in range(60)
        ],
        "raw_order_lines": [
            line(f"O{n % 175}", f"555{n % 35:07d}") for n in range(600)
        ],
    }
    for name in schema.TABLE_SCHEMAS:
        table = make_arrow_table(name, tables.get(name, []))
        rows_per_file = len(table) // NUM_FILES
        (data_dir / f"{name}.parquet").mkdir()
        for n in range(NUM_FILES):
            pq.write_table(
                table.slice(n * rows_per_file, rows_per_file),
                data_dir / f"{name}.parquet/{n}.parquet",
            )
    return str(data_dir)


def count_files_per_task(df, table_name: str) -> list[int]:
    """Return the number of files each task reads, across all scans of the table."""
    leaves = df._jdf.queryExecution().sparkPlan().collectLeaves()
    scans = (leaves.apply(n) for n in range(leaves.size()))
    table_scans = (
        scan
        for scan in scans
        if table_name in scan.relation().location().rootPaths().toString()
    )
    return [
        len(partition.files())
        for scan in table_scans
        for partition in scan.inputRDD().partitions()
    ]


def test_sql_repeat_customers_scans_lines_in_small_splits(spark, shop_in_files):
    repeat_customers_df = kpis.sql_repeat_customers(spark, shop_in_files)
    assert count_files_per_task(repeat_customers_df, "raw_order_lines") == [2] * 6
    assert_rows_equal(
        repeat_customers_df,
        query_duckdb(shop_in_files, statement("sql_repeat_customers"))[1],
    )


def test_silver_orders_scans_lines_and_customers_in_small_splits(spark, shop_in_files):
    lines_df = silver.silver_orders(spark, shop_in_files)
    assert count_files_per_task(lines_df, "raw_order_lines") == [2] * 6
    assert set(count_files_per_task(lines_df, "raw_customers")) == {2}
    assert_rows_equal(
        lines_df, query_duckdb(shop_in_files, statement("silver_orders"))[1]
    )


@pytest.mark.parametrize(("size", "files"), [("8m", 1), ("1g", 2)])
def test_split_size_is_capped_without_changing_caller_session(
    spark, shop_in_files, size, files
):
    with session_settings(spark, {SPLIT_SIZE_KEY: size}):
        repeat_customers_df = kpis.sql_repeat_customers(spark, shop_in_files)
        assert set(count_files_per_task(repeat_customers_df, "raw_order_lines")) == {
            files
        }
        assert (
            repeat_customers_df.sparkSession is spark
            and spark.conf.get(SPLIT_SIZE_KEY) == size
        )


def test_small_splits_respect_caller_read_settings(spark, tmp_path):
    data_dir = write_raw_tables(tmp_path, raw_customers=[make_customer()])
    # Deliberately corrupt this file to exercise ignoreCorruptFiles.
    (tmp_path / "raw_order_lines.parquet").write_text("not a table of any kind")
    with session_settings(spark, {"spark.sql.files.ignoreCorruptFiles": "true"}):
        assert_rows_equal(kpis.sql_repeat_customers(spark, data_dir), [])
