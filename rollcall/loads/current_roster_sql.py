"""DuckDB SQL for the merged roster."""

from rollcall.loads.students_sql import ROSTER_SQL

ROSTER_LISTINGS_SQL = f"""
SELECT * FROM ({ROSTER_SQL}) WHERE id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY school_id, entry_id, id
                           ORDER BY name DESC NULLS LAST, yog DESC NULLS LAST, homeroom DESC NULLS LAST) = 1
"""

CURRENT_ROSTER_SQL = f"""
SELECT school_id, id, name, yog, homeroom, min(entry_id) OVER (PARTITION BY school_id, id) AS first_entry_id,
       entry_id AS last_entry_id, entry_id = max(entry_id) OVER (PARTITION BY school_id) AS active
FROM ({ROSTER_LISTINGS_SQL})
QUALIFY entry_id = max(entry_id) OVER (PARTITION BY school_id, id)
"""
