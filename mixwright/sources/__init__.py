"""Reading and writing tables."""

from mixwright.sources.tables import (
    publish_table,
    read_csv,
    read_parquet,
    read_partition_slice,
    read_table,
    write_csv,
    write_parquet,
)

__all__ = [
    "publish_table",
    "read_csv",
    "read_parquet",
    "read_partition_slice",
    "read_table",
    "write_csv",
    "write_parquet",
]
