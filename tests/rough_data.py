"""Generate a deliberately corrupted copy of a sample dataset. All data quality issues are synthetic."""

import random
from datetime import date
from pathlib import Path

import pyarrow.parquet as pq

from cohortlift.sources.schemas import PARTITION_DATE_COLUMNS, SOURCE_SCHEMAS
from tests.builders import Row, write_sources

EDGE_CASE_STRINGS = (
    "",
    " ",
    " x ",
    "0",
    "000",
    "00 7",
    "\t1",
    "a,b",
    'say "hi"',
    "line\nbreak",
    "return\r\nfeed",
    "back\\slash\\",
    "#comment",
    "null",
    "é星",
    "￮",
    "😀",
)
EDGE_CASE_DATES = (
    date(2024, 2, 29),
    date(2024, 12, 31),
    date(2026, 2, 28),
    date(2026, 3, 31),
    date(2027, 1, 1),
)
# Codes with characters that need escaping in CSV, directory names or LIKE patterns, plus one that is too short.
RENAMED_CAMPAIGNS = {"KNC": 'a,"', "KAC": "%_/", "KWN": "é\n ", "JB2": "AB"}
# Primary keys of the lookup tables, which the sources guarantee to be non-null and unique.
KEY_COLUMNS = {
    "client_profiles": {"clnt_no"},
    "client_relationships": {"clnt_no"},
    "campaign_catalog": {"mne"},
    "group_labels": {"mne", "grp_field", "grp_cd"},
}
SKEWED_CLIENT_KEYS = {
    "assignments": {"tactic_evnt_id": "000000000077"},
    "card_txns": {"clnt_crd_no": "9000010000000770"},
}


def write_dirty_copy(sample_dir: Path, output_dir: Path) -> str:
    """Copy a dataset, injecting nulls, edge-case values, duplicates, renamed campaigns and a skewed client key."""
    rng = random.Random(7)
    tables = {}
    for table in SOURCE_SCHEMAS:
        rows = [
            _corrupt_row(table, row, rng)
            for row in pq.read_table(sample_dir / f"{table}.parquet").to_pylist()
        ]
        tables[table] = (
            rows
            if table in KEY_COLUMNS
            else rows + rng.choices(rows, k=len(rows) // 10)
        )
    return write_sources(output_dir, **tables)


def _corrupt_row(table: str, row: Row, rng: random.Random) -> Row:
    if rng.random() < 0.1:
        row |= SKEWED_CLIENT_KEYS.get(table, {})
    for column, data_type in SOURCE_SCHEMAS[table].items():
        if column in ("mne", "tactic_id", "treatment_id") and row[column]:
            prefix = row[column][:-3]
            campaign_code = row[column][-3:]
            row[column] = prefix + RENAMED_CAMPAIGNS.get(campaign_code, campaign_code)
        if (
            column in KEY_COLUMNS.get(table, ())
            or column == PARTITION_DATE_COLUMNS.get(table)
            or column.endswith("_metric")
        ):
            continue
        if rng.random() < 0.03:
            row[column] = None
        elif rng.random() < 0.03 and data_type in ("string", "date"):
            row[column] = rng.choice(
                EDGE_CASE_STRINGS if data_type == "string" else EDGE_CASE_DATES
            )
    return row
