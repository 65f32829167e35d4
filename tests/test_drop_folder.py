"""Tests for CSV ingestion into raw tables, the raw zone and target tables. All people and records are synthetic."""

import csv
import hashlib
from datetime import date

import pytest

from rollcall import Workspace
from rollcall.cli import main
from rollcall.jobs import JOBS
from rollcall.loads.academics import SCHEDULES, TRANSCRIPTS
from rollcall.loads.marks import ATTENDANCE_DETAIL, HALF_DAY
from rollcall.loads.scorecards import DATA_QUALITY
from rollcall.loads.students import MEDICAL_COMPLIANCE, ROSTER
from rollcall.loads.swipes import HALL_SWEEPS
from rollcall.plans.folder_run import run_drop_folder
from rollcall.plans.intake import Intake
from rollcall.plans.landing import RAW_ZONE, export_landed_files, list_landed_files
from rollcall.sinks.modes import ARCHIVE
from rollcall.sinks.quarantine import QUARANTINE
from rollcall.sinks.store import Store
from rollcall.sources.drop_folder import (
    INVALID_PATH_REASON,
    list_files,
    read_cells,
    read_lines,
)
from rollcall.sources.exports import Exports
from rollcall.sources.row_reports import RowReports
from rollcall.streaming.loads import start_drop_folder_stream
from tests.compare import assert_same_rows
from tests.samples import write_file
from tests.task_figures import stages_run

BOM = "\N{BYTE ORDER MARK}"
ROSTER_HEADER = "Homeroom,Locker,Name,Student ID,YOG"


@pytest.fixture
def drops(tmp_path):
    return tmp_path / "7" / "2020-01-01" / "drop folder"


def test_line_numbers_are_independent_of_input_splits(spark, drops):
    lines = [
        f'{line_no},"Doe, Ann",' if line_no % 5 else "" for line_no in range(1, 2001)
    ]
    lines[700] = "x" * 100_000
    path = "grades/a+b %41 \N{LATIN SMALL LETTER E WITH ACUTE}.csv"
    write_file(drops, f"1/2025-09-06/{path}", "\r\n".join(lines) + "\r\n")
    write_file(drops, "1/2025-09-06/grades/notes.txt", "not a report\n")
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "999")

    assert_same_rows(
        read_cells(session, str(drops)).select(
            "school_id", "run_date", "file_path", "line_no", "cells"
        ),
        [
            (1, date(2025, 9, 6), path, line_no, cells)
            for line_no, cells in enumerate(csv.reader(lines), start=1)
        ],
    )


def test_intake_maps_headers_parses_multiline_records_and_is_idempotent(
    spark, drops, tmp_path
):
    exports_dir = str(tmp_path / "raw")
    batch_dir = drops / "1" / "2025-09-06"
    write_file(
        batch_dir,
        "roster_rows/a.csv",
        f'{BOM}{ROSTER_HEADER}\r\nH1,9,"Doe,\r\n\r\nAnn",1,2027\r\n\r\n',
    )
    write_file(
        batch_dir,
        "roster_rows/cut.csv",
        f'{ROSTER_HEADER}\nH2,9,Bo,2,2027\nH3,9,"Roe, ',
    )
    write_file(batch_dir, "roster_rows/other.csv", "Name,YOG\nCy,2027\n")
    write_file(
        batch_dir,
        "medical_notes/a.csv",
        "School,Notes\nHigh,Student # 1 is not compliant for Shots\n",
    )
    write_file(
        batch_dir,
        "mail_accounts/a.csv",
        "," * 39 + "\nAnn,Doe,ann@school.example,,,/Staff,,Active\n",
    )
    write_file(drops, "stray.csv", "lost\n")
    Intake(str(drops)).run(spark, exports_dir)
    write_file(
        drops,
        "2/2025-09-07/roster_rows/a.csv",
        f'{ROSTER_HEADER}\nH4,9,"Di\r\n",4,2028',
    )
    Intake(str(drops)).run(spark, exports_dir)
    store = Intake(str(drops)).run(spark, exports_dir)

    assert store.version == 2
    work = Workspace(spark, exports_dir)
    assert_same_rows(
        ROSTER.compute(work).drop("entry_id"),
        [
            (1, 1, "Doe,\n\nAnn", 2027, "H1"),
            (1, 2, "Bo", 2027, "H2"),
            (2, 4, "Di\r\n", 2028, "H4"),
        ],
    )
    assert_same_rows(
        MEDICAL_COMPLIANCE.compute(work), [(1, 20250906, 1, None, "Shots")]
    )
    assert_same_rows(
        store.read("mail_accounts").select("org_unit", "account_status"),
        [("/Staff", "Active")],
    )
    assert work.exports.table("schedule_rows").isEmpty()
    assert_same_rows(
        store.read(QUARANTINE).select("source_text", "rejection"),
        [
            ("Name,YOG", "the header lacks Student ID, Homeroom"),
            ('H3,9,"Roe, ', "the file ends inside a quotation"),
            ("stray.csv", "the file is not under <school>/<run date>/<report>"),
        ],
    )


def test_detects_extra_fields_without_splitting_records(spark, drops, capsys):
    bad_line = 'H1,9,"Roe, Bo",2,2027,more'
    write_file(
        drops,
        "1/2025-09-06/roster_rows/a.csv",
        f'\r\n{ROSTER_HEADER}\r\nH,9,"Doe, A",1,2027\r\n{bad_line}\r\n',
    )
    files_df = list_files(spark, str(drops))
    errors_df = RowReports(
        files_df, read_lines(files_df, str(drops)), ["roster_rows"]
    ).problems()
    errors_df.explain()
    assert "regexp_extract_all" not in capsys.readouterr().out
    assert_same_rows(errors_df.select("line_no", "source_text"), [(4, bad_line)])


def test_loads_drop_folder_with_source_system_headers(spark, drops, exports, standing):
    swipe_header = "Swipe_Time,Student_ID,Division,Student_Name,Status,Period_Cause,Row_Number,Textbox6"
    files = {
        "attendance_marks/_a.csv": [
            "Student > Name,Student > Student ID,Date,Code,Master > Class,Master > Description,Period,Tardy?,Absent?,"
            'Student > YOG,"Checked',
            'by"',
            '"Doe, Ann",7,9/4/25,A,MA1081R-012,Algebra,02',
            '"Doe, Ann",7,9/5/25,T,MA1081R-012,Algebra,02,Y,N,2027,me,one cell too many',
        ],
        "attendance_marks/empty.csv": [],
        "attendance_marks/other.CSV": ["not counted"],
        "half_day_marks/.a [1].csv": [
            "",
            "PcntAbs,Date,Student > Name,Student > Grade,Student ID,Code,Excused?,Date",
            '0.5,9/3/2025,"Doe, Ann",11,7,H,Y,1/1/2000',
        ],
        "schedule_rows/a.csv": [
            "LastName,FirstName,MiddleName,Student ID,SpecialEdStus,Grade,Homeroom,Class,Description,Name,Schedule,"
            "Inclusion?,SecType,Clssrm,Total,Max",
            'Doe,Ann,,7,N,11,H1,MA1081R-012,Algebra,"Roe, Ty",02,N,,101,20,30',
        ],
        "transcript_rows/a.csv": [
            "Name,ID,Year,Grade,Number,Description,Credit,Term,Final,Section,Name,Credit,Name"
            + ",More" * 9,
            '"Doe, Ann",7,2025,10,MA1081R,MA1 Algebra,0.5,S1,B,012,"Roe, Ty",1,High',
        ],
        "transcript_rows/narrow.csv": ["Name,ID", "Bo,8"],
        "hall_sweeps/a.csv": [
            "Title",
            "Sweeps",
            "",
            swipe_header,
            "2025-09-02 10:15:00,7,H1,Ann,In Hall,03,1,1",
        ],
        "hall_sweeps/b.csv": ["Title", "Sweeps", "", "Swipe_Time,Student_ID"],
    }
    for path, lines in files.items():
        write_file(
            drops, f"1/2025-09-06/{path}", "".join(f"{line}\r\n" for line in lines)
        )
    write_file(
        drops,
        "1/2025-10-06/schedule_rows/later.csv",
        "Student ID,Class\n8,MA1081R-012\n",
    )

    for _ in range(2):
        assert_same_rows(
            run_drop_folder(
                spark, Intake(str(drops), "W02"), exports.folder, standing
            ).drop("school_id"),
            [
                (
                    "attendance_detail_load",
                    2,
                    1,
                    1,
                    1,
                    date(2025, 9, 4),
                    date(2025, 9, 4),
                ),
                ("half_day_load", 1, 0, 1, 1, date(2025, 9, 3), date(2025, 9, 3)),
                ("schedules_load", 2, 1, 1, 1, None, None),
                ("transcripts_load", 2, 1, 1, 1, None, None),
                ("hall_sweeps_load", 2, 1, 1, 1, date(2025, 9, 2), date(2025, 9, 2)),
            ],
        )
    work = Workspace(spark, exports.folder, standing)
    expected = {
        ATTENDANCE_DETAIL: {
            "code": "A",
            "course": "MA1081R-012",
            "class": "Algebra",
            "period": "02",
        },
        HALF_DAY: {
            "week": "W02",
            "id": 7,
            "yog": 2027,
            "code": "H",
            "excused": True,
            "percent_abs": 0.5,
        },
        SCHEDULES: {
            "id": 7,
            "class": "Algebra",
            "teacher": "Roe, Ty",
            "period": "02",
            "semester": "S1",
        },
        TRANSCRIPTS: {
            "grade_taken": 10,
            "credits_earned": 0.5,
            "final_grade": "B",
            "term": "S1",
            "school": "High",
        },
        HALL_SWEEPS: {
            "line_no": 5,
            "status": "In Hall",
            "period": "03",
            "time": "10:15:00",
        },
    }
    for load, expected_row in expected.items():
        store = work.store(load.name)
        assert (store.version, store.read().select(*expected_row).first().asDict()) == (
            1,
            expected_row,
        )


def test_landing_preserves_bytes_and_is_idempotent(
    spark, drops, exports, standing, tmp_path
):
    contents = {
        "exports/a/s.csv": "x\r\n\n\N{SLIGHTLY SMILING FACE}\n",
        "exports/b/s.csv": f"{BOM}x\ny",
        "exports/b/marked.csv": f"{BOM}\n",
        "exports/a/empty.csv": "",
        "exports/_old/a.csv": "\n\n",
        "exports/a/_b.csv": "b\n",
        "exports/a/.c.csv": "c",
    }
    ignored_paths = [
        "exports/top.csv",
        "exports/a/deep/s.csv",
        "exports/a/S.CSV",
        "grades/a/s.csv",
    ]
    for path, content in {**contents, **dict.fromkeys(ignored_paths, "x\n")}.items():
        write_file(drops, f"1/2025-09-06/{path}", content)
        exports.drop("nested_export", "2025-09-06", [], file_path=path)
    exports.drop(
        "nested_export",
        "2025-09-06",
        ["listed", "but absent"],
        file_path="exports/a/absent.csv",
    )
    write_file(drops, "1/last week/exports/a/s.csv", "x\n")
    output_dir = tmp_path / "out"
    for _ in range(2):
        main(
            [
                "land",
                "--drops",
                str(drops),
                "--warehouse",
                standing.warehouse_dir,
                "--export-to",
                str(output_dir),
            ]
        )

    store = Store(spark, f"{standing.warehouse_dir}/{RAW_ZONE}")
    assert store.version == 1
    assert_same_rows(
        store.read(QUARANTINE).select("source_text"), [("1/last week/exports/a/s.csv",)]
    )
    landed_df = list_landed_files(
        store, Exports(spark, exports.folder).table("drop_files")
    )
    assert_same_rows(
        landed_df.select(
            "file_id", "folder", "landed_name", "line_count", "byte_count"
        ),
        [
            (1, "a", "20250906_s.csv", 3, 9),
            (2, "b", "20250906_s.csv", 2, 6),
            (3, "b", "20250906_marked.csv", 1, 4),
            (4, "a", "20250906_empty.csv", 0, 0),
            (5, "_old", "20250906_a.csv", 2, 2),
            (6, "a", "20250906__b.csv", 1, 2),
            (7, "a", "20250906_.c.csv", 1, 1),
        ],
    )

    manifest = export_landed_files(store, str(output_dir)).collect()
    assert (
        len(manifest)
        == len(contents)
        == sum(path.is_file() for path in output_dir.rglob("*"))
    )
    for entry in manifest:
        source_bytes = contents[
            f"exports/{entry.folder}/{entry.landed_name[9:]}"
        ].encode()
        assert (
            output_dir / "1" / entry.folder / entry.landed_name
        ).read_bytes() == source_bytes
        assert (entry.byte_count, entry.sha256) == (
            len(source_bytes),
            hashlib.sha256(source_bytes).hexdigest(),
        )


def test_watcher_loads_new_files_of_its_report_type_exactly_once(
    spark, drops, exports, standing
):
    def run_watcher() -> Store:
        path_args = [
            "--drops",
            str(drops),
            "--exports",
            exports.folder,
            "--warehouse",
            standing.warehouse_dir,
        ]
        main(["watch", "roster", *path_args])
        return Workspace(spark, exports.folder, standing).store(ROSTER.name)

    write_file(
        drops,
        "1/2025-09-06/roster_rows/a.csv",
        f"{ROSTER_HEADER}\nH1,9,Ann,1,2027\n,,,,\nH1,9,Bo,x,2027\n",
    )
    write_file(drops, "1/2025-09-06/grades/a.csv", f"{ROSTER_HEADER}\nH1,9,Cy,3,2027\n")
    run_watcher()
    write_file(
        drops, "1/2025-09-05/roster_rows/a.csv", f"{ROSTER_HEADER}\nH1,9,Ann,1,2027\n"
    )
    run_watcher()

    store = run_watcher()
    assert_same_rows(
        store.read().select("entry_id", "id"), [(202509061, 1), (202509051, 1)]
    )
    assert (
        store.version,
        store.read(ARCHIVE).count(),
        store.read(QUARANTINE).count(),
    ) == (2, 2, 1)

    write_file(
        drops,
        "1/2025-09-07/roster_rows/_hidden.csv",
        f"{ROSTER_HEADER}\nH1,9,Di,4,2027\n",
    )
    write_file(drops, "1/2025-09-07/roster_rows/empty.csv", "")
    write_file(
        drops, "1/last week/roster_rows/a.csv", f"{ROSTER_HEADER}\nH1,9,Ed,5,2027\n"
    )
    run_watcher()
    store = run_watcher()
    assert_same_rows(store.read().select("id"), [(1,), (1,), (4,)])
    rejected_df = (
        store.read(QUARANTINE)
        .filter("run_date IS DISTINCT FROM '2025-09-06'")
        .select("rejection")
    )
    assert_same_rows(rejected_df, [("the file has no header",), (INVALID_PATH_REASON,)])


def test_watcher_avoids_one_task_per_directory_or_file(spark, drops, exports, standing):
    session = spark.newSession()
    num_schools = 40 + 4 * spark.sparkContext.defaultParallelism
    original_conf = session.conf.getAll
    for school in range(num_schools):
        write_file(
            drops,
            f"{school}/2025-09-06/roster_rows/a.csv",
            f"{ROSTER_HEADER}\nH1,9,Ann,1,2027\n",
        )
    work = Workspace(session, exports.folder, standing)
    with stages_run(spark) as stages:
        watcher = start_drop_folder_stream(ROSTER, str(drops), work)
        assert [query.id for query in session.streams.active] == [watcher.id]
        watcher.awaitTermination()

    assert max(stage.tasks for stage in stages) < num_schools / 2
    assert_same_rows(
        work.store(ROSTER.name).read().select("school_id"),
        [(school,) for school in range(num_schools)],
    )
    assert session.conf.getAll == original_conf


def test_cli_loads_files_into_tables_end_to_end(
    spark, drops, tmp_path, standing, capsys
):
    exports_dir = str(tmp_path / "raw")
    output_dir = str(tmp_path / "result")
    write_file(
        drops,
        "1/2025-09-06/data_quality/a.csv",
        "Area,Measure\r\nMail,No phone,20%,3,1.5%,A\r\n",
    )
    write_file(
        tmp_path,
        "totals.csv",
        "school_id,run_date,error_count,percent_error,grade\n1,2025-09-06,4,2.5,B\n",
    )
    path_args = ["--exports", exports_dir, "--warehouse", standing.warehouse_dir]

    manual_input_args = [
        "--week",
        "W02",
        "--clerk-totals",
        str(tmp_path / "totals.csv"),
    ]
    assert (
        main(
            [
                "intake",
                "--drops",
                str(drops),
                "--exports",
                exports_dir,
                *manual_input_args,
            ]
        )
        == 0
    )
    assert main(["run", "data_quality_load", *path_args, "--output", output_dir]) == 0
    expected = [("A", 3, "W02"), ("B", 4, "W02"), ("B", 4, "W02"), ("B", None, "W02")]
    assert_same_rows(
        spark.read.parquet(output_dir).select("grade", "error_count", "week"), expected
    )
    assert (
        Workspace(spark, exports_dir, standing).store(DATA_QUALITY.name).read().count()
        == 4
    )

    assert main(["group", "daily_attendance", *path_args]) == 0
    assert main(["compact", exports_dir]) == 0
    assert (
        main(
            [
                "sql",
                "SELECT min(measure) m FROM data_quality",
                "--warehouse",
                standing.warehouse_dir,
            ]
        )
        == 0
    )
    assert main(["list"]) == 0
    stdout = capsys.readouterr().out
    assert (
        "|loaded|" in stdout
        and "|No phone|" in stdout
        and all(job in stdout for job in JOBS)
    )
