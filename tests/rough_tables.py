"""Fuzzed copies of the test tables with many more edge cases. All injected values are synthetic."""

import json
import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from leeway.sources.schemas import TABLES
from leeway.sources.tables import table_path
from tests.support import NAN

ROW_ID_COLUMNS = {"txn_id", "contact_id", "message_id", "line_id", "entry_id"}
KEY_COLUMNS = {"event_id", "batch_id", "monitor_id", "file_name"}
NON_NULL_COLUMNS = (
    ROW_ID_COLUMNS | KEY_COLUMNS | {"received_at", "window_end", "record_count"}
)

EDGE_CASE_STRINGS = [
    "",
    " ",
    "__null__",
    "unknown",
    "V1",
    "a=b",
    'say "a,b"',
    "two\nlines",
    "📈",
    "ｚ",
]
EDGE_CASE_VALUES_BY_TYPE = {
    pa.float64(): [None, NAN, -0.0, 0.0, 0.25, 1e6, -3.0],
    pa.int32(): [None, -1, 0, 2, 1_000_000],
    pa.string(): [None, *EDGE_CASE_STRINGS],
    pa.bool_(): [None, True],
}
EDGE_CASE_JSON_VALUES = [
    None,
    NAN,
    True,
    7,
    -0.5,
    "7",
    [],
    {"event_id": "inner"},
    *EDGE_CASE_STRINGS,
]


def write_fuzzed_copy(source: str, target: Path) -> str:
    """Write a fuzzed, shuffled copy of each table as three files. Duplicates of one event make up a third of each lake."""
    rng = random.Random(11)
    for name in TABLES:
        table = pq.read_table(table_path(source, name))
        rows = table.to_pylist()
        if name.endswith("_lake"):
            events = {
                (row["batch_id"], row["event_id"]): _fuzz_row(row, table.schema, rng)
                for row in rows
            }
            rows = [events[row["batch_id"], row["event_id"]] for row in rows]
            rows += [rows[len(rows) // 2]] * (len(rows) // 2)
        elif name not in ("stored_models", "profile_files"):
            rows = [_fuzz_row(row, table.schema, rng) for row in rows]
        rng.shuffle(rows)
        table_dir = Path(table_path(str(target), name))
        table_dir.mkdir()
        for part in range(3):
            pq.write_table(
                pa.Table.from_pylist(rows[part::3], table.schema),
                table_dir / f"part-{part}.parquet",
            )
    return str(target)


def _fuzz_row(row: dict, schema: pa.Schema, rng: random.Random) -> dict:
    row = {
        name: (value - 50) * 10**12 if name in ROW_ID_COLUMNS else value
        for name, value in row.items()
    }
    if "batch_id" in row:
        row["batch_id"] -= 5
    column = rng.choice([name for name in row if name not in NON_NULL_COLUMNS])
    if rng.random() < 0.6:
        return row
    if column in ("payload", "entry_json", "line_text"):
        return row | {
            column: _fuzz_json(row[column], rng, may_break=column != "entry_json")
        }
    return row | {
        column: rng.choice(
            EDGE_CASE_STRINGS
            if column == "feature"
            else EDGE_CASE_VALUES_BY_TYPE[schema.field(column).type]
        )
    }


def _fuzz_json(text: str | None, rng: random.Random, may_break: bool) -> str | None:
    if not text:
        return text
    if not text.endswith("}") or (may_break and rng.random() < 0.2):
        return rng.choice([text[: rng.randrange(len(text))], f"{text} x", f" {text} "])
    document = json.loads(text)
    target = (
        document["features"]
        if isinstance(document.get("features"), dict) and rng.random() < 0.5
        else document
    )
    target[rng.choice(list(target))] = rng.choice(EDGE_CASE_JSON_VALUES)
    return json.dumps(document)
