"""The three catalog tables as one value, and the key rules that a sync relies on."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame

CATALOG_TABLES = ("vocabulary", "concept", "concept_relationship")


@dataclass(frozen=True)
class Catalog:
    vocabulary: DataFrame
    concept: DataFrame
    edges: DataFrame

    @classmethod
    def load(cls, read: Callable[[str], DataFrame]) -> Catalog:
        """The catalog from a function that reads a table by name."""
        return cls(*map(read, CATALOG_TABLES))


class InvalidKeysError(ValueError):
    """The input has null or repeated keys, with which a sync would delete or keep the wrong rows."""


def require_sound_keys(catalog: Catalog, mappings: DataFrame) -> None:
    """Raise ``BrokenKeysError``, naming every rule that is broken. All rules are checked in one action."""
    offenders = {
        "null concept ids": catalog.concept.filter("concept_id IS NULL"),
        "repeated concept ids": catalog.concept.groupBy("concept_id")
        .count()
        .filter("count > 1")
        .dropna(),
        "edges with a null end": catalog.edges.filter(
            "concept_id_1 IS NULL OR concept_id_2 IS NULL"
        ),
        "vocabularies with a null id": catalog.vocabulary.filter(
            "vocabulary_id IS NULL"
        ),
        "concepts with a null vocabulary": catalog.concept.filter(
            "vocabulary_id IS NULL"
        ),
        "mappings with a null vocabulary": mappings.filter(
            "source_vocabulary_id IS NULL"
        ),
    }
    labelled = (
        rows.selectExpr(f"'{rule}' AS rule") for rule, rows in offenders.items()
    )
    broken = reduce(DataFrame.union, labelled).groupBy("rule").count().collect()
    if broken:
        raise InvalidKeysError(
            "; ".join(f"{rule}: {count}" for rule, count in sorted(broken))
        )
