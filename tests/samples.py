"""Test data builders. All schools, students and data corruption are synthetic."""

import random
from datetime import UTC, date, datetime
from itertools import count
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from rollcall.schemas import REPORT_COLUMNS, SCHEMAS, parse_schema

# Synthetic values and line fragments used to corrupt test data.
EDGE_CASE_VALUES = [
    *[
        None,
        "",
        " ",
        "\t",
        "\xa0",
        "\N{EM SPACE}7\N{IDEOGRAPHIC SPACE}",
        "+12",
        "-3",
        "007",
        "1e3",
        "7.",
        ".5",
        "NaN",
    ],
    *[
        "9" * 19,
        "\N{ARABIC-INDIC DIGIT THREE}",
        "2/29/25",
        "2/29/24",
        "1/1/49",
        "1/1/50",
        "13/1/2025",
        "2025-02-30",
    ],
    *["1/1/0025", "12/31/9999", "10/10/1582", "0001-01-01"],
    *[
        "24:00:00",
        "9:5:7",
        " yes ",
        "ae",
        " A",
        "F",
        "/",
        '"',
        'a"b',
        "a,b",
        "back\\slash\\",
        "two\nlines",
        "null",
    ],
]
EDGE_CASE_FRAGMENTS = [
    '"',
    '""',
    ",",
    ",,",
    " ",
    "\t",
    "\xa0",
    "\\",
    "x",
    "(",
    "%",
    "0",
]


def make_df(spark: SparkSession, schema_ddl: str, rows) -> DataFrame:
    """Create a DataFrame from tuples and a ``"name type, ..."`` schema string."""
    schema = parse_schema(schema_ddl)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, to_arrow_schema(schema)))


def make_lines_df(spark: SparkSession, files: dict[int, list[str]]) -> DataFrame:
    """Create a DataFrame of the files' numbered lines in random order."""
    lines = [
        (file_id, line_no, text)
        for file_id, texts in files.items()
        for line_no, text in enumerate(texts, start=1)
    ]
    random.Random(0).shuffle(lines)
    return make_df(spark, "file_id bigint, line_no bigint, line_text string", lines)


def build_csv_line(fields: dict[int, str]) -> str:
    """Build a CSV line from a position-to-value mapping, leaving unspecified fields empty."""
    return ",".join(fields.get(position, "") for position in range(max(fields) + 1))


def write_file(folder: Path, path: str, content: str) -> None:
    (folder / path).parent.mkdir(parents=True, exist_ok=True)
    (folder / path).write_bytes(content.encode())


class SampleExports:
    """Builds raw test tables one file at a time. Each table is a directory, so it can also be a streaming source."""

    def __init__(self, folder: Path):
        self.folder = str(folder)
        self._file_ids = count(1)
        self._parts = count()
        for table in SCHEMAS:
            (folder / f"{table}.parquet").mkdir(parents=True)
            self.add(table, [])

    def add(self, table: str, rows: list[dict]) -> None:
        part_path = (
            Path(self.folder) / f"{table}.parquet" / f"{next(self._parts)}.parquet"
        )
        pq.write_table(
            pa.Table.from_pylist(rows, to_arrow_schema(SCHEMAS[table])), part_path
        )

    def drop(
        self, report: str, run_date: str, content: list, school_id: int = 1, **overrides
    ) -> int:
        """Add a file of row dicts or text lines, register it in ``drop_files`` and return its ID."""
        metadata = {
            "file_id": next(self._file_ids),
            "school_id": school_id,
            "run_date": date.fromisoformat(run_date),
        }
        if report in REPORT_COLUMNS:
            self.add(report, [metadata | row for row in content])
        else:
            lines = [
                {"line_no": line_no, "line_text": text}
                for line_no, text in enumerate(content, start=1)
            ]
            self.add(
                "report_lines",
                [metadata | line | {"report_type": report} for line in lines],
            )
        arrived_at = datetime.fromisoformat(run_date).replace(hour=12, tzinfo=UTC)
        defaults = {
            "report_type": report,
            "file_path": f"{report}/{metadata['file_id']}.csv",
            "arrived_at": arrived_at,
        }
        self.add("drop_files", [metadata | defaults | overrides])
        return metadata["file_id"]


def copy_with_corruption(source: str, target: Path, seed: int = 1) -> str:
    """Copy raw tables, corrupting values and lines, duplicating rows and omitting some ``drop_files`` entries."""
    rng = random.Random(seed)
    for name in SCHEMAS:
        table = pq.read_table(Path(source) / f"{name}.parquet")
        rows = table.to_pylist()
        if name in ("report_lines", "export_lines"):
            for row in rng.sample(rows, len(rows) // 12):
                row["line_text"] = _corrupt_line(row["line_text"], rng)
        elif name == "drop_files":
            rows = rng.sample(rows, len(rows) * 9 // 10)
        elif name != "export_files":
            string_columns = [
                field.name
                for field in table.schema
                if field.type in (pa.string(), pa.large_string())
            ]
            for row in rng.sample(rows, len(rows) // 8):
                row[rng.choice(string_columns)] = rng.choice(EDGE_CASE_VALUES)
            rows += rng.sample(rows, len(rows) // 20)
        rng.shuffle(rows)
        pq.write_table(
            pa.Table.from_pylist(rows, table.schema),
            target / f"{name}.parquet",
            row_group_size=5_000,
        )
    return str(target)


def _corrupt_line(line: str, rng: random.Random) -> str:
    position = rng.choice(
        [0, len(line), *[i + 1 for i, char in enumerate(line) if char == ","]]
    )
    return rng.choice(
        [
            line[:position] + rng.choice(EDGE_CASE_FRAGMENTS) + line[position:],
            line[:position] + line[position + 1 :],
            line[: rng.randint(0, len(line))],
        ]
    )
