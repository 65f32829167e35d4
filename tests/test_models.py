"""Tests for model accuracy on held-out data and for data leakage."""

import random

import numpy as np
import pytest
from pyspark.ml import PipelineModel

from rollcall import Workspace
from rollcall.cli import main
from rollcall.loads.academics_sql import GRADES_SQL
from rollcall.loads.swipes import SWIPE_HEADER
from rollcall.models.early_warning import (
    absence_watchlist,
    chronic_absence_model,
    final_grade_model,
)
from rollcall.models.report_types import (
    extract_file_features,
    predict_layouts,
    report_type_model,
)
from rollcall.models.segments import SEGMENT_TABLE, attendance_segments
from rollcall.models.training import ModelNotFoundError
from rollcall.reports.absences_sql import DATED_MARKS_SQL
from tests.compare import assert_same_rows, query_rows
from tests.samples import make_lines_df, build_csv_line


def outcomes_sql(source: str, keys: str, label: str, predicate: str) -> str:
    return f"""SELECT {keys}, id % 5 = 0, {label} FROM ({source}) WHERE entry_id >= 20260501 AND {predicate}
               QUALIFY row_number() OVER (PARTITION BY {keys} ORDER BY entry_id DESC, file_id DESC, line_no DESC) = 1"""


def test_grade_model_beats_mean_baseline_on_held_out_students(spark, sample_dir):
    rows = final_grade_model(spark, sample_dir).collect()
    predicate = "course IS NOT NULL AND grade_percent BETWEEN 0 AND 100"
    expected = query_rows(
        outcomes_sql(GRADES_SQL, "school_id, id, course", "grade_percent", predicate),
        sample_dir,
    )
    assert_same_rows([row[:-1] for row in rows], expected)
    assert all(0 <= row.predicted_percent <= 100 for row in rows)

    train_mean = np.mean([row.final_percent for row in rows if not row.held_out])
    actual, predicted = np.array([row[-2:] for row in rows if row.held_out]).T
    assert np.linalg.norm(actual - predicted) <= 0.6 * np.linalg.norm(
        actual - train_mean
    )


@pytest.mark.parametrize("model", [chronic_absence_model, final_grade_model])
def test_held_out_labels_and_post_cutoff_batches_do_not_leak_into_predictions(
    spark, exports, model
):
    rng = random.Random(1)

    def add_batch(run_date, students):
        days = [
            build_csv_line({0: str(student), 10: "100", 13: str(rng.randint(80, 100))})
            for student in students
        ]
        grades = [
            build_csv_line({4: str(student), 5: "Art", 9: str(rng.randint(40, 100))})
            for student in students
        ]
        absent = rng.choices(students, k=20)
        marks = [
            {"student_id": str(student), "mark_date": "9/5/25", "mark_code": "A"}
            for student in absent
        ]
        exports.drop("total_attendance", run_date, ["Title"] * 5 + days)
        exports.drop("grades", run_date, grades)
        exports.drop("attendance_marks", run_date, marks)

    students = range(10_000_000, 10_000_040)
    add_batch("2025-12-31", students[5:])
    add_batch("2026-05-01", students)
    initial_predictions = {
        row.id: row[-1] for row in model(spark, exports.folder).collect()
    }
    add_batch("2026-01-01", students)
    add_batch("2026-06-01", students[::5])
    assert {
        row.id: row[-1] for row in model(spark, exports.folder).collect()
    } == pytest.approx(initial_predictions)
    assert set(initial_predictions) == set(students)


def test_watchlist_scores_unlabeled_students_with_saved_model(spark, exports, standing):
    def add_day_counts(run_date, students, school_id):
        days = [
            build_csv_line(
                {0: str(student), 10: "100", 13: "70" if student % 2 else "99"}
            )
            for student in students
        ]
        exports.drop(
            "total_attendance", run_date, ["Title"] * 5 + days, school_id=school_id
        )

    for run_date in ("2025-12-01", "2026-06-01"):
        add_day_counts(run_date, range(10_000_000, 10_000_020), school_id=1)
    chronic_absence_model(spark, exports.folder, standing)
    add_day_counts("2025-12-01", [20_000_001, 20_000_002], school_id=2)
    roster = [
        {"student_id": student}
        for student in ("20000001", "20000002", "20000003", None)
    ]
    exports.drop("roster_rows", "2025-12-01", roster, school_id=2)

    often_absent, rarely_absent, no_history = (
        absence_watchlist(spark, exports.folder, standing).orderBy("id").collect()
    )
    assert (
        rarely_absent.risk < 0.2
        and often_absent.risk > 0.8
        and 0 <= no_history.risk <= 1
    )
    store = Workspace(spark, exports.folder, standing).store("chronic_absence_model")
    assert store.version == 1

    midyear_args = [
        "run",
        "absence_watchlist",
        "--exports",
        exports.folder,
        "--as-of",
        "2026-01-15",
    ]
    with pytest.raises(ModelNotFoundError, match="model_dir"):
        main(midyear_args)
    main(
        [
            *midyear_args,
            "--model-dir",
            store.notes["model"],
            "--output",
            f"{standing.warehouse_dir}/list",
        ]
    )
    assert_same_rows(
        spark.read.parquet(f"{standing.warehouse_dir}/list"),
        [often_absent, rarely_absent, no_history],
    )


def test_layout_classifier_generalizes_to_held_out_schools_and_new_files(
    spark, sample_dir, standing
):
    held_out = [
        row
        for row in report_type_model(spark, sample_dir, standing).collect()
        if row.held_out
    ]
    assert len(held_out) >= 50
    assert np.mean([row.layout == row.predicted_layout for row in held_out]) >= 0.95

    model = PipelineModel.load(
        Workspace(spark, sample_dir, standing).store("report_type_model").notes["model"]
    )
    swipes = ["Textbox1,Textbox2", "High,Swipes", "", ",".join(SWIPE_HEADER.names)]
    balances = ["name,id,yog,balance", '"Doe, Ann",1,2027,(5.00)']
    features_df = extract_file_features(
        make_lines_df(spark, {1: swipes, 2: balances}), ["file_id"]
    )
    assert_same_rows(
        predict_layouts(model, features_df).drop("traits"),
        [(1, "swipes"), (2, "balance_list")],
    )


def test_segments_explain_most_of_the_variance(spark, sample_dir, standing):
    rows = attendance_segments(spark, sample_dir, standing).collect()
    aggs = [
        f"count(DISTINCT date) FILTER (kind IN ({kinds}))"
        for kinds in ("'a'", "'ae'", "'t', 'te'")
    ]
    counts_sql = f"SELECT school_id, id, {', '.join(aggs)} FROM ({DATED_MARKS_SQL}) WHERE id IS NOT NULL GROUP BY ALL"
    assert_same_rows([row[:-1] for row in rows], query_rows(counts_sql, sample_dir))
    assert len({row[2:] for row in rows}) == len({row[2:-1] for row in rows})

    points = np.log1p([row[2:-1] for row in rows])
    segments = np.array([row.segment for row in rows])
    clusters = [points[segments == segment] for segment in range(4)]
    assert (
        sum(len(c) * c.var(axis=0).sum() for c in clusters)
        <= 0.45 * len(points) * points.var(axis=0).sum()
    )
    centroids = (
        Workspace(spark, sample_dir, standing)
        .store("attendance_segments")
        .read(SEGMENT_TABLE)
        .collect()
    )
    assert np.allclose(
        sorted(centroids),
        [(segment, len(c), *c.mean(axis=0)) for segment, c in enumerate(clusters)],
    )


@pytest.mark.parametrize("patterns", [1, 4])
def test_segment_count_matches_distinct_patterns_up_to_four(spark, exports, patterns):
    absence_counts = [1] * 50 + list(range(1, patterns + 1))
    marks = [
        {"student_id": str(student), "mark_date": f"9/{day + 1}/25", "mark_code": "A"}
        for student, days in enumerate(absence_counts)
        for day in range(days)
    ]
    exports.drop("attendance_marks", "2025-10-01", marks)
    assert (
        len(
            {
                row.segment
                for row in attendance_segments(spark, exports.folder).collect()
            }
        )
        == patterns
    )


@pytest.mark.parametrize(
    ("school", "layout"), [(5, None), (6, "grades")], ids=["held out", "trained on"]
)
def test_models_handle_single_student_in_single_school(
    spark, exports, work, school, layout
):
    student = str(10_000_000 + school)
    exports.drop(
        "grades",
        "2026-05-01",
        [build_csv_line({4: student, 5: "Art", 9: "80"})],
        school_id=school,
    )
    assert [
        row.predicted_layout
        for row in report_type_model(spark, exports.folder).collect()
    ] == [layout]
    exports.drop(
        "total_attendance",
        "2026-05-01",
        [build_csv_line({0: student, 10: "100", 13: "50"})] * 6,
        school_id=school,
    )
    assert (
        0
        <= chronic_absence_model(spark, exports.folder, work.settings).first().risk
        <= 1
    )
    assert (
        0
        <= final_grade_model(spark, exports.folder, work.settings)
        .first()
        .predicted_percent
        <= 100
    )
    for model_name in ("chronic_absence_model", "final_grade_model"):
        assert ("untrained_constant" in work.store(model_name).notes["quality"]) == (
            layout is None
        )
