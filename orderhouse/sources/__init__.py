"""Readers and writers: raw tables, the message topic, the lake and the warehouse."""

from orderhouse.sources.csv import read_order_csv
from orderhouse.sources.lake import Lake, shared_root
from orderhouse.sources.tables import read_table

__all__ = [
    "Lake",
    "read_order_csv",
    "read_table",
    "shared_root",
]
