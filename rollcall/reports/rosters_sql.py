"""DuckDB SQL for the roster reports."""

from rollcall.functions.forms_sql import integer, latest
from rollcall.loads.current_roster_sql import CURRENT_ROSTER_SQL, ROSTER_LISTINGS_SQL
from rollcall.loads.students_sql import MEDICAL_COMPLIANCE_SQL, ROSTER_SQL

_SNAPSHOT_CTES = f"""
listings AS (
    SELECT *, dense_rank() OVER (PARTITION BY school_id ORDER BY entry_id) AS snapshot_no FROM ({ROSTER_LISTINGS_SQL})),
snapshots AS (SELECT DISTINCT school_id, snapshot_no, entry_id FROM listings)"""

ROSTER_CHANGES_SQL = f"""
WITH {_SNAPSHOT_CTES},
pairs AS (
    SELECT school_id, snapshot_no, id,
           CASE WHEN o.entry_id IS NULL THEN 'added' WHEN n.entry_id IS NULL THEN 'dropped'
                WHEN o.name IS DISTINCT FROM n.name OR o.yog IS DISTINCT FROM n.yog
                     OR o.homeroom IS DISTINCT FROM n.homeroom THEN 'changed' END AS change,
           o.name AS old_name, o.yog AS old_yog, o.homeroom AS old_homeroom,
           n.name AS new_name, n.yog AS new_yog, n.homeroom AS new_homeroom
    FROM (SELECT * REPLACE (snapshot_no + 1 AS snapshot_no) FROM listings) o
    FULL JOIN listings n USING (school_id, snapshot_no, id))
SELECT school_id, entry_id, pairs.* EXCLUDE (school_id, snapshot_no)
FROM pairs JOIN snapshots USING (school_id, snapshot_no) WHERE snapshot_no > 1 AND change IS NOT NULL
"""

ROSTER_HISTORY_SQL = f"""
WITH {_SNAPSHOT_CTES},
runs AS (
    SELECT *, snapshot_no - row_number() OVER (PARTITION BY school_id, id, name, yog, homeroom ORDER BY entry_id) AS run
    FROM listings),
spans AS (
    SELECT school_id, id, name, yog, homeroom, run, min(entry_id) AS valid_from, max(snapshot_no) + 1 AS snapshot_no,
           count(*) AS length
    FROM runs GROUP BY ALL)
SELECT school_id, id, valid_from, entry_id AS valid_to, name, yog, homeroom, length AS snapshots
FROM spans LEFT JOIN snapshots USING (school_id, snapshot_no)
"""

STUDENT_TRANSFERS_SQL = f"""
WITH stays AS (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY first_entry_id, school_id) AS stay
    FROM ({CURRENT_ROSTER_SQL}))
SELECT a.id, a.school_id AS from_school_id, b.school_id AS to_school_id, a.last_entry_id AS left_entry_id,
       b.first_entry_id AS joined_entry_id, a.last_entry_id >= b.first_entry_id AS listed_twice,
       coalesce(a.name = b.name, false) AS same_name
FROM stays a JOIN stays b ON b.id = a.id AND b.stay = a.stay + 1
"""

ROSTER_FOR_TRANSCRIPTS_SQL = f"""
SELECT school_id, entry_id, id, name, yog
FROM ({ROSTER_SQL})
SEMI JOIN (SELECT school_id, {integer("student_id")} AS id FROM {latest("transcript_rows")}) USING (school_id, id)
"""

MEDICAL_NAMES_SQL = f"""
SELECT school_id, entry_id, id, coalesce(m.name, r.name) AS name, homeroom, reason, active IS NOT NULL AS on_roster
FROM ({MEDICAL_COMPLIANCE_SQL}) m LEFT JOIN ({CURRENT_ROSTER_SQL}) r USING (school_id, id)
"""
