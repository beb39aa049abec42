"""Helpers for quarantining invalid rows with a rejection reason instead of failing the job."""

import logging

from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import expr

from itemlens.sources.tables import Table

log = logging.getLogger(__name__)


def overwrite_and_count(table: Table, df: DataFrame) -> int:
    """Overwrite the table and return the number of rows written."""
    observation = Observation()
    table.replace(df.observe(observation, expr("count(1) AS rows")))
    return observation.get["rows"]


def quarantine_rows(table: Table, rejected_df: DataFrame, message: str) -> None:
    """Overwrite the quarantine table with the rejected rows and log a warning if there are any."""
    row_count = overwrite_and_count(table, rejected_df)
    if row_count:
        log.warning("%d %s; see %s", row_count, message, table.path)
