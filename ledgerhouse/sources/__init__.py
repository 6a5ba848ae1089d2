"""Schemas, readers and writers."""

from ledgerhouse.sources.schemas import SCHEMAS
from ledgerhouse.sources.raw import read_table, read_tables

__all__ = ["SCHEMAS", "read_table", "read_tables"]
