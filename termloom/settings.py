"""Catalog sync settings."""

from __future__ import annotations

import os
from dataclasses import dataclass
from datetime import date

# Concept ids at or above this value are reserved for a site's local concepts.
LOCAL_ID_FLOOR = 2_000_000_000
# Environment variable that overrides the run date (yyyy-mm-dd), for backfills and tests.
RUN_DATE_ENV_VAR = "TERMLOOM_RUN_DATE"


def default_run_date() -> date:
    """Return the date in ``TERMLOOM_RUN_DATE`` if set, otherwise today's date."""
    date_override = os.environ.get(RUN_DATE_ENV_VAR)
    return date.fromisoformat(date_override) if date_override else date.today()


@dataclass(frozen=True)
class SyncSettings:
    """Settings that control which catalog rows the sync owns and the values of the rows it generates.

    Attributes:
        marker: The ``vocabulary_reference`` of vocabulary rows that the sync writes and may delete.
        prefix: The vocabulary id prefix of concepts that the sync owns and may delete.
        id_floor: The minimum id for a new concept. Raise it to reserve ids.
        run_date: The version assigned to newly registered vocabularies. Defaults to ``default_run_date()``.
        valid_start: The validity start date of generated concepts and edges.
        valid_end: The validity end date of generated concepts and edges.
        reverse_label: The label of the edge from a target back to its local concept.
        literal_prefix: Match the prefix literally. Otherwise it is a ``LIKE`` pattern, so
            ``CH_`` also matches a vocabulary called ``CHEMREG``.
        one_concept_per_triple: Create one concept per distinct vocabulary, code and description,
            and deduplicate new edges. Otherwise k rows with the same triple produce k concepts, each
            with k edges in each direction.
    """

    marker: str = "CH generated"
    prefix: str = "CH_"
    id_floor: int = LOCAL_ID_FLOOR
    run_date: date | None = None
    valid_start: date = date(1970, 1, 1)
    valid_end: date = date(2099, 12, 31)
    reverse_label: str = "Maps from"
    literal_prefix: bool = False
    one_concept_per_triple: bool = False

    def __post_init__(self) -> None:
        literal_part = self.prefix if self.literal_prefix else self.prefix.strip("_%")
        if not literal_part:
            raise ValueError(
                f"prefix {self.prefix!r} would let the sync delete from every vocabulary"
            )


DEFAULT_SETTINGS = SyncSettings()

# Recommended for new sites: avoids accidental prefix matches and fan-out from duplicate mappings.
SAFE_SETTINGS = SyncSettings(
    id_floor=3_000_000_000,
    reverse_label="Mapped from",
    literal_prefix=True,
    one_concept_per_triple=True,
)
