"""Generate small tables of edge-case rows. All values, including the corrupted ones, are synthetic.

Values are sampled from short lists, so nulls, duplicates, near matches, branches and cycles are common.
Sampling is skewed: the first value of each list appears in about a third of the rows.
"""

import random
from datetime import date, datetime, timedelta

from tests.support import LOCAL

VOCABULARIES = ["CH_LAB", "CH_", "CH", "CHEM", "ch_lab", "LOCAL", "CH\n", ""]
CODES = ["A", "a", "A ", "007", "7", "", None, "é", "🧪", "\uff21"]
NAMES = [
    "glucose serum",
    "Glucose Serum",
    " glucose serum\t",
    "",
    None,
    "NULL",
    'a "b", c\\n',
    "ÉTÉ",
    " \r\n",
    "\xa0",
]
DOMAINS = ["Measurement", "Drug", "Spec/Site", "", None]
CLASSES = ["Ingredient", "Lab Test", None]
LABELS = [
    "Maps to",
    "Is a",
    "Is a",
    "Replaced by",
    "Replaced by",
    "Mapped from",
    "Maps from",
    "Subsumes",
    "maps to",
]
PACKAGES = [
    "01234567890",
    "12345067890",
    "12345678900",
    "00000000000",
    "01234567891",
    "0123456789",
    None,
]
DRUG_CODES = [
    *[
        "1234-5678-90",
        "12345-678-90",
        "12345-6789-0",
        "01234-5678-90",
        "01234567890",
        "1234-5678-99",
        "99999-9999-9",
    ],
    *["1234567890", "0000000000", "1234567891", "5555555555"],
    *[
        None,
        "",
        "1234-5678-90\n",
        " 1234567890",
        "1234-567-89",
        "١٢٣٤-5678-90",
        "1234–5678–90",
        "123456-789-01",
        "--",
    ],
]
# These timestamps span a daylight saving time transition.
START = datetime(2024, 3, 3, 2, 30)
TIMES = [
    START + timedelta(hours=hours)
    for hours in (0, 1, 167, 168, 169, 660, 684, 5000, -9000)
]
DAYS = [
    None,
    date(1, 1, 1),
    date(2024, 3, 3),
    date(2024, 3, 10),
    date(2024, 3, 30),
    date(9999, 12, 31),
]
# Some records are loaded before the first archive date, and some exactly on an archive date.
ARCHIVE_DAYS = [TIMES[3].date() + timedelta(days=days) for days in (0, 1, 22, 90, 2000)]
FIELDS = [
    "A",
    '"A"',
    "007",
    "CH_LAB",
    "",
    '""',
    '"a,b"',
    '"a""b"',
    '""""',
    " x ",
    "NULL",
    "\\",
    "l\nm",
]
BROKEN_LINES = [
    None,
    "",
    "\r",
    "a,b,c",
    "a,b,c,1,",
    'a,b,"c,1',
    'a,b"b,c,1',
    'a,"b"b,c,1',
    ' "a",b,c,1',
    "a,b,c,1\r\r",
]
TARGET_FIELDS = [
    "1",
    '"2"',
    "0003",
    "9" * 18,
    "9" * 19,
    "-1",
    "1.0",
    " 1",
    "",
    "1\n",
    "٣",
]


def make_edge_case_tables(seed):
    rng = random.Random(seed)

    def pick(values):
        return values[0] if rng.random() < 0.3 else rng.choice(values)

    def shuffle_with_duplicates(rows):
        return rng.sample(rows + rows[::5], k=len(rows) + len(rows[::5]))

    concept_ids = [1, 0, -7, *range(2, 30), *range(LOCAL, LOCAL + 30), 2**32 + 1]
    # The IDs just above the current maximum do not exist yet, but the next sync will assign them.
    endpoint_ids = [*concept_ids, 999, 2**32 + 2, 2**32 + 3]

    def make_concept(concept_id):
        vocabulary, code = (
            ("NDC", pick(PACKAGES))
            if 16 <= concept_id < 30
            else (pick(VOCABULARIES), pick(CODES))
        )
        validity = pick(DAYS), pick(DAYS), pick([None, "U", "D", ""])
        standard = pick(["S", "S", "C", "s", None])
        return (
            concept_id,
            pick(NAMES),
            pick(DOMAINS),
            vocabulary,
            pick(CLASSES),
            standard,
            code,
            *validity,
        )

    def make_edge():
        return (
            pick([2, *endpoint_ids]),
            pick(endpoint_ids),
            pick(LABELS),
            pick(DAYS),
            pick(DAYS),
            pick([None] * 6 + ["D", ""]),
        )

    def make_mapping():
        return (
            pick(CODES),
            pick(VOCABULARIES),
            pick(NAMES),
            pick([*endpoint_ids, None, None, 0, 0]),
        )

    def make_csv_line():
        if rng.random() < 0.2:
            return rng.choice(BROKEN_LINES)
        fields = (
            pick(FIELDS),
            pick(["CH_LAB", *FIELDS]),
            pick(FIELDS),
            pick(TARGET_FIELDS),
        )
        return ",".join(fields) + rng.choice(["", "\r"])

    def make_vocabulary():
        name = pick([*VOCABULARIES, "CH_OLD", "UNUSED"])
        return (
            name,
            pick([name, "other", None]),
            pick(["CH generated", "ch generated", None]),
            pick(["1", None]),
            0,
        )

    def make_source_record():
        id_fields = (
            pick([1, -1, *range(2, 70), 2**40]),
            pick([1, None, -64, *range(2, 9), 65]),
            pick(["north", "", None]),
        )
        value_and_unit = pick(
            [1.5, -2.0, 0.0, None, float("nan"), float("inf"), 9999999.0]
        ), pick(["mg", "MG", "", None])
        return (
            *id_fields,
            pick([*VOCABULARIES, None]),
            pick(CODES),
            *value_and_unit,
            pick([*TIMES, None]),
            pick(TIMES),
        )

    def make_drug_record():
        id_fields = (
            pick(range(40)),
            pick([1, 2]),
            pick(DRUG_CODES),
            pick([1, 2, 3, None]),
            pick(["pharmacy", "ward", None]),
        )
        return (*id_fields, pick([1.0, -1.0, None]), pick([*TIMES, None]), pick(TIMES))

    def make_submission(submission_id):
        optional_fields = (
            pick(["north", "North", "south", "", None]),
            pick([None, 0, 5]),
            pick(NAMES),
            pick([*TIMES, None]),
        )
        return (
            submission_id,
            pick(NAMES),
            pick([*concept_ids[:8], 999, None]),
            *optional_fields,
        )

    cycle_edges = [
        (cycle[i - 1], cycle[i], label, None, None, None)
        for label in LABELS
        for cycle in [rng.sample(endpoint_ids, k=rng.choice([2, 3, 5]))]
        for i in range(len(cycle))
    ]
    mappings = [make_mapping() for _ in range(50)]
    return {
        "vocabulary": shuffle_with_duplicates([make_vocabulary() for _ in range(10)]),
        "concept": [make_concept(concept_id) for concept_id in concept_ids],
        "concept_relationship": shuffle_with_duplicates(
            [make_edge() for _ in range(400)] + cycle_edges
        ),
        "concept_release": shuffle_with_duplicates(
            [
                (*make_concept(concept_id), day)
                for day in DAYS[2:4]
                for concept_id in rng.sample(endpoint_ids[:-2], k=25)
            ]
        ),
        "source_to_concept_map": shuffle_with_duplicates(mappings),
        "mapping_snapshots": shuffle_with_duplicates(
            [
                (day, *(row if rng.random() < 0.8 else make_mapping()))
                for day in DAYS[2:5]
                for row in mappings
            ]
        ),
        "mapping_upload_lines": shuffle_with_duplicates(
            [
                (upload_id, line_number, pick(TIMES), make_csv_line())
                for upload_id in range(4)
                for line_number in range(1, 40)
            ]
        ),
        "local_codes": shuffle_with_duplicates(
            [make_mapping()[:3] for _ in range(120)]
        ),
        "submissions": [make_submission(submission_id) for submission_id in range(200)],
        "source_records": shuffle_with_duplicates(
            [make_source_record() for _ in range(500)]
        ),
        "drug_records": shuffle_with_duplicates(
            [make_drug_record() for _ in range(300)]
        ),
        "mapping_archive": shuffle_with_duplicates(
            [
                (day, *(row if rng.random() < 0.7 else make_mapping()))
                for day in ARCHIVE_DAYS
                for row in mappings
            ]
        ),
    }
