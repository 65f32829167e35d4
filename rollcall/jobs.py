"""Job registry. Each job takes a SparkSession, a raw table directory and settings, and returns a DataFrame."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from rollcall.audits import drops, layouts, reconciliation, values
from rollcall.loads import (
    academics,
    balances,
    behavior,
    current_roster,
    daily_totals,
    day_counts,
    marks,
    scorecards,
    students,
    swipes,
)
from rollcall.models import early_warning, report_types, segments
from rollcall.plans import archives, drills, groups, publishing
from rollcall.reports import (
    absences,
    courses,
    grades,
    identities,
    newsletter,
    rates,
    rosters,
    tardies,
    welfare,
)
from rollcall.settings import Settings

type Job = Callable[[SparkSession, str, Settings], DataFrame]

JOBS_BY_KIND: dict[str, tuple[Job, ...]] = {
    "Loads": (
        marks.attendance_detail_load,
        marks.half_day_load,
        day_counts.total_attendance_load,
        day_counts.weekly_attendance_load,
        swipes.swipe_log_load,
        swipes.tardy_swipes_load,
        swipes.hall_sweeps_load,
        students.roster_load,
        current_roster.roster_upsert,
        students.all_students_rebuild,
        students.student_email_match,
        students.medical_compliance_load,
        academics.schedules_load,
        academics.grades_load,
        academics.assignment_counts_load,
        academics.transcripts_load,
        balances.statement_balances_load,
        balances.signed_balances_load,
        behavior.behavior_events_load,
        behavior.behavior_referrals_load,
        scorecards.data_quality_load,
    ),
    "CSV exports": (
        day_counts.legacy_attendance_export,
        daily_totals.daily_totals_pivot_export,
        balances.letter_balances_export,
        archives.referrals_csv_round_trip,
    ),
    "Runs, archives and drills": (
        groups.weekly_report_run,
        groups.newsletter_run,
        groups.daily_attendance_run,
        publishing.warehouse_publish,
        archives.archive_snapshots,
        archives.archive_restore_as_of,
        drills.append_restart_once,
        drills.replace_interrupted,
    ),
    "Audits": (
        drops.header_check,
        drops.rejection_summary,
        drops.repeated_files,
        drops.drop_freshness,
        values.standard_times,
        values.rejected_values,
        values.unknown_students,
        values.approx_column_profile,
        layouts.drop_empty_columns,
        layouts.clear_and_compact_cells,
        layouts.attendance_sections,
        layouts.first_run_shift,
        layouts.multiline_csv_records,
        reconciliation.range_replace_audit,
        reconciliation.data_quality_recount,
        reconciliation.balance_reconciliation,
    ),
    "Reports": (
        rates.attendance_rates_rollup,
        rates.chronic_absence,
        rates.attendance_most_improved,
        absences.absence_streaks,
        absences.class_weekly_marks,
        absences.class_cuts,
        absences.approx_students_marked,
        newsletter.newsletter_weekly_figures,
        tardies.tardy_leaders,
        tardies.swipe_mark_reconciliation,
        rosters.roster_changes,
        rosters.roster_history,
        rosters.student_transfers,
        rosters.roster_for_transcripts,
        rosters.medical_names_from_roster,
        identities.mail_near_matches,
        identities.student_identity_groups,
        grades.grade_changes,
        grades.teacher_grade_distribution,
        grades.approx_grade_quantiles,
        courses.catalog_courses_in_use,
        courses.classes_offered,
        courses.transcript_credit_audit,
        courses.course_code_families,
        welfare.behavior_monthly_summary,
        welfare.student_profile,
        welfare.exposure_hops,
    ),
    "Models": (
        early_warning.chronic_absence_model,
        early_warning.absence_watchlist,
        early_warning.final_grade_model,
        report_types.report_type_model,
        segments.attendance_segments,
    ),
}

JOBS: dict[str, Job] = {
    job.__name__: job for jobs in JOBS_BY_KIND.values() for job in jobs
}
