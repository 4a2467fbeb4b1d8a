"""Parse and apply CSV mapping files uploaded by curators."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termloom.functions.delimited import split_csv_fields, parse_csv_field
from termloom.functions.evaluation import computed_once
from termloom.operators.joins import anti_join, skew_join
from termloom.sources.schemas import CODE, MAPPING, UPLOAD_LINE
from termloom.sources.scratch import materialize


def parse_lines(lines: DataFrame) -> DataFrame:
    """Parse each non-header line into a ``status`` and, if that is ``ok``, the four mapping columns.

    Lines are parsed independently, so an unclosed quote can't affect subsequent lines.
    """
    text = F.expr(r"regexp_replace(line_text, r'\r\z', '')")
    status_sql = r"""
        CASE WHEN fields IS NULL THEN 'malformed'
             WHEN source_code IS NULL OR source_vocabulary_id IS NULL THEN 'missing_key'
             WHEN target_concept_id RLIKE r'\A\d{1,18}\z' THEN 'ok'
             ELSE 'bad_target' END AS status"""
    return (
        lines.filter("line_number != 1")
        .withColumn("fields", computed_once(split_csv_fields(text, len(MAPPING))))
        .withColumns(
            {
                name: parse_csv_field(f"fields[{position}]")
                for position, name in enumerate(MAPPING)
            }
        )
        .selectExpr("*", status_sql)
        .selectExpr(
            *UPLOAD_LINE,
            "status",
            *(
                f"if(status = 'ok', try_cast({name} AS {data_type}), NULL) AS {name}"
                for name, data_type in MAPPING.items()
            ),
        )
    )


def apply_uploads(mappings: DataFrame, parsed: DataFrame) -> DataFrame:
    """Replace each uploaded code's mappings with its most recently uploaded valid rows, tagged with ``upload_id``."""
    valid_rows = materialize(
        parsed.filter("status = 'ok'").selectExpr(*MAPPING, "upload_id", "uploaded_at")
    )
    latest_uploads = valid_rows.groupBy(*CODE).agg(
        F.expr("max(struct(uploaded_at, upload_id)).upload_id AS upload_id")
    )
    uploaded = (
        skew_join(valid_rows, latest_uploads, [*CODE, "upload_id"], "left_semi")
        .selectExpr(*MAPPING, "upload_id")
        .distinct()
    )
    return uploaded.unionByName(
        anti_join(mappings, valid_rows, CODE), allowMissingColumns=True
    )
