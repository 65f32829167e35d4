"""Entity resolution for students with multiple name spellings and ids."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollcall.functions.text import empty_as_null, normalize_text
from rollcall.loads.students import ALL_STUDENTS, ROSTER, get_active_student_accounts
from rollcall.operators.graphs import with_connected_component
from rollcall.operators.lookups import anti_join, lookup
from rollcall.operators.near_matches import find_fuzzy_matches
from rollcall.operators.ranking import first_row_per_group
from rollcall.session import materialize
from rollcall.settings import DEFAULTS, Settings
from rollcall.workspace import Workspace


def mail_near_matches(
    spark: SparkSession, exports_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Suggest a student id for each active account with no exact name match in its school's rosters.

    Names are trimmed and lowercased for fuzzy matching. ``id`` is the smallest id among the ``candidates``
    at the minimum edit ``distance``, or null if no name is within two edits.
    """
    workspace = Workspace(spark, exports_dir, settings)
    match_key = ["school_id", "spelling"]
    roster = materialize(
        ROSTER.table(workspace, having=["name"])
        .select("school_id", "name", "id")
        .distinct()
    )
    accounts = (
        get_active_student_accounts(workspace.exports.table("mail_accounts"))
        .select("school_id", "name")
        .dropna()
    )
    unmatched = materialize(anti_join(accounts.distinct(), roster, accounts.columns))
    unmatched = unmatched.withColumn("spelling", normalize_text("name"))
    students = roster.dropna().select(
        "school_id", normalize_text("name").alias("spelling"), "id"
    )

    fuzzy_matches = find_fuzzy_matches(unmatched, students, ["school_id"], "spelling")
    candidates_by_distance = (
        lookup(
            fuzzy_matches,
            students.withColumnRenamed("spelling", "match"),
            ["school_id", "match"],
            "inner",
        )
        .groupBy(*match_key, "distance")
        .agg(F.min("id").alias("id"), F.count_distinct("id").alias("candidates"))
    )
    best_matches = first_row_per_group(
        candidates_by_distance, match_key, ["distance"], ["id", "candidates"]
    )
    suggestions = lookup(unmatched, best_matches, match_key).fillna({"candidates": 0})
    return suggestions.select(
        "school_id", F.col("name").alias("account_name"), "id", "distance", "candidates"
    )


def student_identity_groups(
    spark: SparkSession, exports_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Group the ids that belong to the same person across schools, matching on name and birth date.

    An id may be listed under several names, so matches are followed transitively. ``person_id`` is
    the smallest id in the connected component.
    """
    all_students = ALL_STUDENTS.table(Workspace(spark, exports_dir, settings))
    students = materialize(
        all_students.select(
            "school_id",
            "id",
            "dob",
            empty_as_null(normalize_text("name")).alias("name"),
        )
    )
    matchable = students.dropna(subset=["dob", "name"])
    min_ids = matchable.groupBy("dob", "name").agg(F.min("id").alias("least_id"))
    edges = lookup(matchable, min_ids, ["dob", "name"]).select("id", "least_id")

    components = with_connected_component(
        students.select("id", "school_id").distinct(), "id", edges, "person_id"
    )
    component_stats = components.groupBy("person_id").agg(
        F.count_distinct("id").alias("group_size"),
        F.count_distinct("school_id").alias("schools"),
    )
    return lookup(
        components.select("id", "person_id").distinct(), component_stats, ["person_id"]
    )
