"""Reading and writing the card-transaction tables."""

from twinrows.sources.tables import (
    load_table,
    read_csv_table,
    read_table,
    table_path,
    table_shape,
    write_csv_table,
    write_table,
)

__all__ = [
    "load_table",
    "read_csv_table",
    "read_table",
    "table_path",
    "table_shape",
    "write_csv_table",
    "write_table",
]
