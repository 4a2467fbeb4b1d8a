"""Labels and predicates for the catalog tables."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

from termloom.settings import SyncSettings

MAPS_TO = "Maps to"
IS_A = "Is a"
REPLACED_BY = "Replaced by"


def is_managed_vocabulary(vocabulary_id_col: str, settings: SyncSettings) -> Column:
    """Check whether the vocabulary id in the given column matches the sync prefix."""
    column = F.col(vocabulary_id_col)
    if settings.literal_prefix:
        return column.startswith(settings.prefix)
    # The prefix before the first wildcard is redundant with LIKE, but it is pushed down to the Parquet scan.
    pushdown_prefix = re.split("[_%]", settings.prefix)[0]
    return column.startswith(pushdown_prefix) & column.like(
        settings.prefix.replace("\\", "\\\\") + "%"
    )


def build_validity_columns(settings: SyncSettings) -> dict[str, Column]:
    """Build the validity columns for every concept and edge that the sync writes."""
    return {
        "valid_start_date": F.expr(f"DATE '{settings.valid_start}'"),
        "valid_end_date": F.expr(f"DATE '{settings.valid_end}'"),
        "invalid_reason": F.expr("CAST(NULL AS string)"),
    }
