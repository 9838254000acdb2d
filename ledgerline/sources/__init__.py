"""Table definitions, readers and writers."""

from ledgerline.sources.catalog import TABLES, AIRLINE_TABLES, DENTAL_TABLES, TableSpec
from ledgerline.sources.tables import read_table

__all__ = ["TABLES", "AIRLINE_TABLES", "DENTAL_TABLES", "TableSpec", "read_table"]
