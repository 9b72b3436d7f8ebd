"""Column lists and schemas of the jobs' input tables."""

CUSTOMER_FIELDS = ("customer_id", "customer_name", "mobile_number", "region")
ORDER_FIELDS = (
    "order_id",
    "mobile_number",
    "order_date_time",
    "sku_id",
    "sku_count",
    "total_amount",
)
# Partition columns of stored order lines, which enable partition pruning for date range queries.
ORDER_MONTH = ("order_year", "order_month")


def string_columns_ddl(names: tuple[str, ...]) -> str:
    """Return DDL that declares each name as a string column."""
    return ", ".join(f"{name} string" for name in names)


_LINEAGE_DDL = "_ingestion_timestamp timestamp, _source_file string"

RAW_CUSTOMERS_SCHEMA = (
    f"_row_order bigint, {string_columns_ddl(CUSTOMER_FIELDS)}, {_LINEAGE_DDL}"
)
RAW_ORDER_LINES_SCHEMA = (
    f"{string_columns_ddl(ORDER_FIELDS)}, _xml_order_index bigint, {_LINEAGE_DDL}"
)
CUSTOMER_UPDATES_SCHEMA = f"update_no bigint, {string_columns_ddl(CUSTOMER_FIELDS)}, exported_at timestamp, {_LINEAGE_DDL}"
CUSTOMER_SIGNUPS_SCHEMA = (
    f"signup_no bigint, {string_columns_ddl(CUSTOMER_FIELDS)}, {_LINEAGE_DDL}"
)
DELIVERED_FILES_SCHEMA = "file_name string, delivered_at timestamp, file_text string"

TABLE_SCHEMAS = {
    "raw_customers": RAW_CUSTOMERS_SCHEMA,
    "raw_order_lines": RAW_ORDER_LINES_SCHEMA,
    "customer_updates": CUSTOMER_UPDATES_SCHEMA,
    "customer_signups": CUSTOMER_SIGNUPS_SCHEMA,
    "customer_csv_files": DELIVERED_FILES_SCHEMA,
    "order_xml_files": DELIVERED_FILES_SCHEMA,
}
