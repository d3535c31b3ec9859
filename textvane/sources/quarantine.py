"""Quarantine invalid rows for later inspection."""

import logging

from pyspark.sql import DataFrame

from textvane.sources.versions import publish_table

log = logging.getLogger(__name__)


def set_aside(rows: DataFrame, quarantine: str, kind: str) -> int:
    """Write the rows to ``<quarantine>/<kind>``, then log and return the row count."""
    folder = publish_table(rows.hint("rebalance"), f"{quarantine}/{kind}")
    n_rows = rows.sparkSession.read.schema(rows.schema).parquet(folder).count()
    log.info("set aside %d row(s) in %s", n_rows, folder)
    return n_rows
