"""Reading raw tables and reading or writing stored marts."""

from martcraft.sources.raw import (
    RAW_TABLES,
    read_category_lookup_csv,
    read_raw_csv,
    read_raw_csv_tables,
    read_raw_table,
    table_path,
)
from martcraft.sources.storage import (
    JdbcConfig,
    load_table,
    materialize,
    read_jdbc_table,
    read_parquet_mart,
    snapshot_marts,
    sql_query,
    write_jdbc_table,
)

__all__ = [
    "RAW_TABLES",
    "JdbcConfig",
    "load_table",
    "materialize",
    "read_category_lookup_csv",
    "read_jdbc_table",
    "read_parquet_mart",
    "read_raw_csv",
    "read_raw_csv_tables",
    "read_raw_table",
    "snapshot_marts",
    "sql_query",
    "table_path",
    "write_jdbc_table",
]
