"""Reading warehouse tables and publishing report snapshots."""

from storepulse.sources.snapshots import SnapshotStore
from storepulse.sources.warehouse import (
    JdbcWarehouse, Warehouse, conform, read_jdbc_table, read_table,
)

__all__ = ["JdbcWarehouse", "SnapshotStore", "Warehouse", "conform", "read_jdbc_table",
           "read_table"]
