"""Registry of all loads, for jobs that operate across them."""

from rollcall.loads.academics import ASSIGNMENT_COUNTS, GRADES, SCHEDULES, TRANSCRIPTS
from rollcall.loads.balances import SIGNED_BALANCES, STATEMENT_BALANCES
from rollcall.loads.behavior import BEHAVIOR_EVENTS, BEHAVIOR_REFERRALS
from rollcall.loads.daily_totals import DAILY_TOTALS
from rollcall.loads.day_counts import (
    LEGACY_ATTENDANCE,
    TOTAL_ATTENDANCE,
    WEEKLY_ATTENDANCE,
)
from rollcall.loads.marks import ATTENDANCE_DETAIL, HALF_DAY
from rollcall.loads.scorecards import DATA_QUALITY
from rollcall.loads.students import (
    ALL_STUDENTS,
    MEDICAL_COMPLIANCE,
    ROSTER,
    STUDENT_EMAILS,
)
from rollcall.loads.swipes import HALL_SWEEPS, SWIPE_LOG, TARDY_SWIPES

# STUDENT_EMAILS comes last because it depends on the roster table.
LOADS = (
    ROSTER,
    ALL_STUDENTS,
    MEDICAL_COMPLIANCE,
    ATTENDANCE_DETAIL,
    HALF_DAY,
    TOTAL_ATTENDANCE,
    WEEKLY_ATTENDANCE,
    LEGACY_ATTENDANCE,
    DAILY_TOTALS,
    SWIPE_LOG,
    TARDY_SWIPES,
    HALL_SWEEPS,
    SCHEDULES,
    GRADES,
    ASSIGNMENT_COUNTS,
    TRANSCRIPTS,
    STATEMENT_BALANCES,
    SIGNED_BALANCES,
    BEHAVIOR_EVENTS,
    BEHAVIOR_REFERRALS,
    DATA_QUALITY,
    STUDENT_EMAILS,
)
