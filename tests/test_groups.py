from dataclasses import replace

import pytest

from rollcall import Workspace
from rollcall.loads.academics import SCHEDULES
from rollcall.loads.students import MEDICAL_COMPLIANCE, ROSTER
from rollcall.loads.swipes import HALL_SWEEPS
from rollcall.plans.groups import STEPS, GroupRun
from tests.compare import assert_same_rows


@pytest.fixture
def work(spark, exports, standing) -> Workspace:
    exports.drop("roster_rows", "2025-09-01", [{"student_id": "1"}])
    exports.drop(
        "schedule_rows", "2025-09-01", [{"student_id": "1"}, {"student_id": "2"}]
    )
    return Workspace(spark, exports.folder, standing)


def with_clean_error(load, error):
    def raise_error(df, work):
        raise error

    return replace(load, clean=raise_error)


def run(work, loads) -> GroupRun:
    group = GroupRun(work, "test", loads)
    group.finish(parallel_steps=1)
    return group


def test_failed_and_skipped_steps_do_not_block_later_steps(work):
    group = run(
        work,
        [
            with_clean_error(ROSTER, RuntimeError("made to fail")),
            HALL_SWEEPS,
            MEDICAL_COMPLIANCE,
            SCHEDULES,
        ],
    )
    assert_same_rows(
        group.steps(),
        [
            (1, "roster_load", "failed", "RuntimeError: made to fail", None, None),
            (2, "hall_sweeps_load", "skipped", None, None, None),
            (3, "medical_compliance_load", "loaded", None, 0, 0),
            (4, "schedules_load", "loaded", None, 2, 1),
        ],
    )


def test_interrupted_run_resumes_pending_steps_and_next_run_starts_over(work, exports):
    with pytest.raises(SystemExit):
        run(work, [ROSTER, with_clean_error(SCHEDULES, SystemExit())])
    exports.drop("roster_rows", "2025-09-02", [{"student_id": "2"}])

    run(work, [ROSTER, SCHEDULES])
    run(work, [ROSTER, SCHEDULES])
    step_log_df = (
        work.store("runs/test").read(STEPS).select("run_no", "step", "table_rows")
    )
    assert_same_rows(step_log_df, [(1, 1, 1), (1, 2, 2), (2, 1, 2), (2, 2, 2)])
    assert work.store(SCHEDULES.name).version == 1
