"""Generate a deliberately corrupted copy of the sample tables for testing.

Only the input tables' guaranteed constraints are preserved. The copy adds nulls, empty strings, duplicate
rows, fuzzed text and key skew: one supplier and one buyer each account for a third of the lines.
"""

from __future__ import annotations

from pathlib import Path
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq

_LINE_COLUMNS = {"iss_id", "item_no", "wr_dt", "sup_rgno"}
_CLEAN_LINE_COLUMNS = {*_LINE_COLUMNS, "byr_rgno", "item_qt", "item_up", "sup_amt"}
_NON_NULLABLE_COLUMNS = {
    "invoice_lines": {*_LINE_COLUMNS, "feed", "rcv_ts"},
    "base_lines": {*_CLEAN_LINE_COLUMNS, "clean_nm", "item_sz"},
    "tagged_lines": {*_CLEAN_LINE_COLUMNS, "item_nm"},
    "item_dictionary": {"clean_nm", "item_sz", "item", "saw"},
    "tag_reviews": set(),
    "item_master": {"item"},
    "menus": {"mn_id"},
    "filter_rules": {"fltr_id", "item_col_cd", "cnd_opr"},
    "companies": {"com_rgno", "src"},
    "buildings": {"idx", "bd_mng_no"},
    "address_searches": {"search_id", "searched_ts"},
    "control_lists": {"list_cd", "code", "code2", "val", "seq"},
}
_TABLES_ALLOWING_DUPLICATES = {
    "invoice_lines",
    "base_lines",
    "tagged_lines",
    "tag_reviews",
    "filter_rules",
    "control_lists",
}

_CODES = [
    ";",
    ";",
    ";",
    ":",
    ",",
    ";;",
    "03",
    "3",
    "01",
    "04",
    "05",
    "14",
    "0",
    "2000000000001",
    "12345678901",
]
_WORDS = [
    "가정",
    "유흥",
    "(유)",
    "RFID",
    "라거",
    "ab",
    "㎖",
    "ℓ",
    "生",
    "L",
    "1.5",
    "*20",
    "2층",
    "😀",
    "null",
]
_SPECIAL_CHARS = [
    " ",
    " ",
    "\t",
    "\n",
    "\r\n",
    "\u3000",
    "-",
    "/",
    "//",
    "(",
    ")",
    "[",
    '"',
    "'",
    "\\",
    ".",
    "%",
    "#",
    "=",
]


def _generate_fuzz_text(rng: Random) -> str:
    return "".join(
        rng.choices(_CODES * 2 + _WORDS + _SPECIAL_CHARS, k=rng.randrange(9))
    )


def _corrupt_row(row: dict, table_name: str, rng: Random) -> dict:
    corrupted = dict(row)
    for column, value in row.items():
        if column == "item_nm" and rng.random() < 0.1:
            corrupted[column] = _generate_fuzz_text(rng)
        elif column not in _NON_NULLABLE_COLUMNS[table_name] and rng.random() < 0.04:
            corrupted[column] = (
                rng.choice([None, "", _generate_fuzz_text(rng)])
                if isinstance(value, str)
                else None
            )
    if table_name == "tagged_lines":
        corrupted["item_qt"] += rng.choice([0, 0, 0.25, 0.5])
    return corrupted


def write_corrupted_tables(source_dir: Path, target_dir: Path, seed: int = 1) -> None:
    """Write corrupted copies of the tables in ``source_dir`` to ``target_dir``, split into small row groups."""
    rng = Random(seed)
    for name in _NON_NULLABLE_COLUMNS:
        table = pq.read_table(source_dir / f"{name}.parquet")
        original_rows = table.to_pylist()
        rows = [_corrupt_row(row, name, rng) for row in original_rows]
        for column in sorted({"sup_rgno", "byr_rgno"}.intersection(table.column_names)):
            for row in rng.sample(rows, len(rows) // 3):
                row[column] = original_rows[0][column]
        if name in _TABLES_ALLOWING_DUPLICATES:
            rows += rng.sample(rows, len(rows) // 20)
        rng.shuffle(rows)
        pq.write_table(
            pa.Table.from_pylist(rows, table.schema),
            target_dir / f"{name}.parquet",
            row_group_size=5000,
        )
