"""Readers of the raw tables and writers of the job outputs."""

from clientele.sources.tables import (
    read_customer_master,
    read_customer_updates,
    read_fx_rates,
    read_table,
    read_txn_log,
)

__all__ = ["read_customer_master", "read_customer_updates", "read_fx_rates", "read_table", "read_txn_log"]
