"""Declared schemas of the stored tables. Schemas are never inferred from files."""

from __future__ import annotations

from collections.abc import Mapping

VOCABULARY = {
    "vocabulary_id": "string",
    "vocabulary_name": "string",
    "vocabulary_reference": "string",
    "vocabulary_version": "string",
    "vocabulary_concept_id": "bigint",
}

CONCEPT = {
    "concept_id": "bigint",
    "concept_name": "string",
    "domain_id": "string",
    "vocabulary_id": "string",
    "concept_class_id": "string",
    "standard_concept": "string",
    "concept_code": "string",
    "valid_start_date": "date",
    "valid_end_date": "date",
    "invalid_reason": "string",
}

EDGE = {
    "concept_id_1": "bigint",
    "concept_id_2": "bigint",
    "relationship_id": "string",
    "valid_start_date": "date",
    "valid_end_date": "date",
    "invalid_reason": "string",
}

LOCAL_CODE = {
    "source_code": "string",
    "source_vocabulary_id": "string",
    "source_code_description": "string",
}

MAPPING = {**LOCAL_CODE, "target_concept_id": "bigint"}

UPLOAD_LINE = {
    "upload_id": "bigint",
    "line_number": "int",
    "uploaded_at": "timestamp_ntz",
    "line_text": "string",
}

SUBMISSION = {
    "submission_id": "bigint",
    "source_value": "string",
    "concept_id": "bigint",
    "site_name": "string",
    "usage_count": "bigint",
    "remark": "string",
    "submitted_at": "timestamp_ntz",
}

SOURCE_RECORD = {
    "record_id": "bigint",
    "person_id": "bigint",
    "facility": "string",
    "source_vocabulary_id": "string",
    "source_code": "string",
    "value_as_number": "double",
    "unit_source_value": "string",
    "event_at": "timestamp_ntz",
    "loaded_at": "timestamp_ntz",
}

DRUG_RECORD = {
    "order_id": "bigint",
    "line_number": "int",
    "ndc": "string",
    "person_id": "bigint",
    "source_system": "string",
    "quantity": "double",
    "dispensed_at": "timestamp_ntz",
    "loaded_at": "timestamp_ntz",
}

TABLES = {
    "vocabulary": VOCABULARY,
    "concept": CONCEPT,
    "concept_relationship": EDGE,
    "concept_release": {**CONCEPT, "release_date": "date"},
    "source_to_concept_map": MAPPING,
    "mapping_snapshots": {"snapshot_date": "date", **MAPPING},
    "mapping_archive": {"snapshot_date": "date", **MAPPING},
    "mapping_upload_lines": UPLOAD_LINE,
    "local_codes": LOCAL_CODE,
    "submissions": SUBMISSION,
    "source_records": SOURCE_RECORD,
    "drug_records": DRUG_RECORD,
}

# Composite key of a local code; the same code string can appear in multiple vocabularies.
CODE = ["source_vocabulary_id", "source_code"]
# Key of a link, which maps a local code to one target concept.
LINK = [*CODE, "target_concept_id"]
# Key of an edge, excluding its validity columns.
EDGE_KEY = ["concept_id_1", "concept_id_2", "relationship_id"]


def to_ddl(schema: Mapping[str, str]) -> str:
    """Convert a schema to a DDL string for Spark readers."""
    return ", ".join(f"`{name}` {dtype}" for name, dtype in schema.items())
