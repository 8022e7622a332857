"""Readers and writers: price-link JSON Lines, stored tables and work folders."""

from chainprice.sources.price_json import (
    PRICE_LINK_SCHEMA,
    read_price_json,
    read_price_table,
    write_price_json,
)
from chainprice.sources.tables import (
    load_table,
    read_back,
    work_path,
    write_partitioned_table,
    write_table,
)

__all__ = [
    "PRICE_LINK_SCHEMA",
    "load_table",
    "read_back",
    "read_price_json",
    "read_price_table",
    "work_path",
    "write_partitioned_table",
    "write_price_json",
    "write_table",
]
