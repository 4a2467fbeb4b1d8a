"""Tests for NDC codes, uploaded CSV lines and TSV files. Malformed values are synthetic."""

from datetime import date, datetime

import pyarrow.parquet as pq
import pytest
from pyspark.errors import SparkRuntimeException

from termloom.operators import drugs
from termloom.plans.catalog.jobs import concept_files_round_trip
from termloom.plans.drugs.jobs import ndc_invalid_repair, ndc_match_concepts
from termloom.plans.mappings.jobs import mapping_upload_load
from termloom.sources.schemas import CONCEPT
from termloom.sources.text_files import read_tab_separated
from termloom.sources.warehouse import Warehouse
from tests.support import (
    make_arrow_table,
    to_multiset,
    concept,
    make_file_backed_df,
    write_tables,
)

INVALID_CODES = [
    "1234-567-89",
    "123456-789-01",
    "12345-6789",
    "1234A-678-90",
    "1234-5678-90\n",
    "١٢٣٤٥٦٧٨٩٠",
    "",
    None,
]
VALID_CODE_CASES = [
    ("9999-9999-99", "4-4-2", "09999-9999-99", "09999999999"),
    ("99999-999-99", "5-3-2", "99999-0999-99", "99999099999"),
    ("99999-9999-9", "5-4-1", "99999-9999-09", "99999999909"),
    ("12345-6789-01", "5-4-2", "12345-6789-01", "12345678901"),
    ("00012034501", "plain11", "00012-0345-01", "00012034501"),
    ("1234567890", "ambiguous10", None, None),
    *((code, "invalid", None, None) for code in INVALID_CODES),
]


def test_normalize_detects_and_converts_ndc_formats(spark, tmp_path):
    codes_df = make_file_backed_df(
        spark,
        tmp_path / "codes",
        {"raw code": "string"},
        [row[:1] for row in VALID_CODE_CASES],
    )
    assert to_multiset(
        drugs.normalize(codes_df, "raw code").select(
            "raw code", "ndc_format", "ndc_542", "ndc11"
        )
    ) == to_multiset(VALID_CODE_CASES)


def test_ndc_normalization_is_idempotent(spark, tmp_path):
    expected = [row[2:] for row in VALID_CODE_CASES for _ in range(2)]
    codes_df = make_file_backed_df(
        spark,
        tmp_path / "codes",
        {"ndc": "string"},
        [(code,) for row in VALID_CODE_CASES for code in row[2:]],
    )
    assert to_multiset(
        drugs.normalize(codes_df).select("ndc_542", "ndc11")
    ) == to_multiset(expected)


def test_ndc_typos_are_repaired(spark, tmp_path):
    typos = [
        "NDC 1234-5678-90",
        "1234 5678 90\n",
        "*1234-5678-9O",
        "1234\u20135678\u201390",
        "0123456789\uff10",
    ]
    expected_statuses = {
        **dict.fromkeys(typos, "repaired"),
        " 9999-9999-99": "unconfirmed",
        "n/a": "beyond_repair",
    }
    records = [
        (1, 1, code, None, None, None, None, datetime(2024, 1, 1))
        for code in [*expected_statuses, "1234-5678-90", None]
    ]
    source = write_tables(
        tmp_path,
        concept=[concept(1, "package", "NDC", "01234567890")],
        drug_records=records,
    )
    assert to_multiset(
        ndc_invalid_repair(spark, source).select("ndc", "status")
    ) == to_multiset(expected_statuses.items())


def test_ndc_matching_accepts_custom_column_and_vocabulary(spark, tmp_path):
    concepts = [
        concept(1, "wanted", "PACK", "01234567890"),
        concept(2, "other", "NDC", "01234567890"),
    ]
    source = write_tables(tmp_path, concept=concepts)
    records = make_arrow_table(
        {"order_id": "bigint", "package": "string"}, [(7, "1234-5678-90"), (8, "n/a")]
    )
    pq.write_table(records, tmp_path / "drug_records.parquet")
    matched_df = ndc_match_concepts(
        spark, source, code_column="package", vocabulary="PACK"
    )
    assert to_multiset(
        matched_df.select("order_id", "package", "concept_id")
    ) == to_multiset([(7, "1234-5678-90", 1), (8, "n/a", None)])


def test_uploaded_lines_are_parsed_or_quarantined(spark, tmp_path):
    long_text = 'a "quoted", long text ' * 20_000
    valid_lines = {
        '007,CH_LAB,"say ""hi"", twice",12\r': ("007", "CH_LAB", 'say "hi", twice', 12),
        ' x ,NULL,"",0': (" x ", "NULL", None, 0),
        'a\\,"b","c\\","0009"': ("a\\", "b", "c\\", 9),
        'a,b,"{}",1'.format(long_text.replace('"', '""')): ("a", "b", long_text, 1),
    }
    invalid_lines = {
        'a,b,"unclosed,1': "malformed",
        'a,b,5" nail,1': "malformed",
        "a,b,c,1,": "malformed",
        None: "malformed",
        '"",b,c,x': "missing_key",
        "a,b,c,1.5": "bad_target",
        "a,b,c,": "bad_target",
    }
    lines = ["\ufeffcode,vocabulary,description,target", *invalid_lines, *valid_lines]
    rows = [
        (1, line_number, datetime(2024, 1, 1), line)
        for line_number, line in enumerate(lines, 1)
    ]
    source = write_tables(tmp_path, mapping_upload_lines=rows * 2)
    mapping_upload_load(spark, source, source)
    warehouse = Warehouse(spark, source)
    assert to_multiset(
        row[-4:] for row in warehouse.read("uploaded_mappings").collect()
    ) == to_multiset(valid_lines.values())
    assert to_multiset(
        warehouse.read("quarantined_lines").select("line_text", "status")
    ) == to_multiset(invalid_lines.items())


def test_edge_case_concepts_round_trip_through_tsv(spark, tmp_path):
    texts = [
        None,
        "",
        "NULL",
        "\\N",
        " 007 ",
        "a\tb",
        "a\nb\r\nc\r",
        '"',
        '""',
        "\\",
        "\\\\t",
        "\\\t",
        "\0",
        "\\000",
    ]
    texts += ["\ufeffé🧪\u2028\x85", "#", "\x01", "\t".join(CONCEPT), "long " * 30_000]
    vocabularies = [
        "CH",
        "ch",
        "",
        "a/b=c%20",
        "é",
        "_hidden",
        " ",
        "__HIVE_DEFAULT_PARTITION__",
        "007",
    ]
    dates = [None, date(1, 1, 1), date(1582, 10, 10), date(9999, 12, 31)]
    rows = [
        (
            (-1) ** n * (2**63 - 1 - n),
            text,
            text,
            vocabularies[n % 9],
            text,
            text,
            text,
            dates[n % 4],
            dates[n % 3],
            text,
        )
        for n, text in enumerate(texts)
    ]
    source = write_tables(tmp_path / "source", concept=rows)
    assert to_multiset(
        concept_files_round_trip(spark, source, str(tmp_path / "files"))
    ) == to_multiset(rows)
    assert len(list(tmp_path.glob("files/*=*"))) == len(vocabularies)
    headers = {
        file.read_bytes().split(b"\n")[0].decode()
        for file in tmp_path.glob("files/*/part-*")
    }
    assert headers == {"\t".join(CONCEPT)}


@pytest.mark.parametrize(
    "line",
    ["1\tx", "1\tx\t2024-01-01\textra", "one\tx\t2024-01-01", "1\tx\t2024-02-30", ""],
)
def test_tsv_schema_mismatch_raises_even_on_count(spark, tmp_path, line):
    (tmp_path / "rows.tsv").write_text(f"id\tname\tday\n2\tfine\t\\N\n{line}\n")
    with pytest.raises(SparkRuntimeException, match="does not fit the schema"):
        read_tab_separated(
            spark, str(tmp_path), {"id": "bigint", "name": "string", "day": "date"}
        ).count()
