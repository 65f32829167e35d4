"""Compare the distributed operators with pure Python reference implementations on random data."""

import csv
import random
from collections import Counter
from itertools import accumulate, pairwise, product

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from rollcall.operators.columns import MissingColumnsError, conform_to_schema
from rollcall.operators.copies import find_duplicate_files
from rollcall.operators.fields import (
    INTEGER,
    US_DATE,
    Field,
    copy_text_columns,
    parse_fields,
)
from rollcall.operators.graphs import hops_from_sources, with_connected_component
from rollcall.operators.layout import shift_first_run, drop_empty_columns
from rollcall.operators.lookups import (
    semi_join_any_key,
    skew_safe_left_join,
    lookup_with_fallback,
)
from rollcall.operators.near_matches import find_fuzzy_matches
from rollcall.operators.ranking import most_frequent, rank_descending
from rollcall.operators.records import parse_csv_records
from rollcall.operators.running import (
    LINES_PER_BLOCK,
    with_running_values,
    forward_fill,
    running_sum,
)
from rollcall.schemas import parse_schema
from tests.brute_force import edit_distance, nearest_sources
from tests.compare import assert_same_rows
from tests.samples import make_df, make_lines_df


@pytest.fixture(params=[7, 1000], ids=["many blocks", "one block"])
def blocked(request, spark):
    session = spark.newSession()
    session.conf.set(LINES_PER_BLOCK, str(request.param))
    return session


def test_running_values_span_blocks_and_gaps_but_reset_per_file(blocked):
    rng = random.Random(1)
    files = {
        file_id: [
            (line_no, rng.choice([None] * 9 + [-2, 5]))
            for line_no in sorted(rng.sample(range(1, 400), 90))
        ]
        for file_id in range(4)
    }
    files[4] = [(1, None), (2, 3), (5, None)]
    rows = [(file_id, *line) for file_id, lines in files.items() for line in lines]
    value_col = F.col("value")
    result_df = with_running_values(
        make_df(blocked, "file_id bigint, line_no bigint, value bigint", rows),
        filled=forward_fill(value_col),
        earlier=forward_fill(value_col).before(),
        upcoming=running_sum(value_col).from_the_end(),
    )

    expected = []
    for file_id, lines in files.items():
        values = [value for _, value in lines]
        filled = [None, *accumulate(values, lambda acc, x: acc if x is None else x)]
        for i, (line_no, _) in enumerate(lines):
            expected.append(
                (
                    file_id,
                    line_no,
                    filled[i + 1],
                    filled[i],
                    sum(filter(None, values[i:])),
                )
            )
    assert_same_rows(
        result_df.select("file_id", "line_no", "filled", "earlier", "upcoming"),
        expected,
    )


def test_parsed_records_match_python_csv_module(blocked):
    rng = random.Random(2)
    files = {
        file_id: [
            "".join(rng.choices('aa,"\\', k=rng.randrange(5)))
            for _ in range(rng.randrange(1, 60))
        ]
        for file_id in range(150)
    }
    files[150] = [
        'a,"opens',
        *["", "no quote"] * 20,
        'closes",b',
        "",
        '"never closes',
        *["x"] * 20,
    ]

    expected = []
    for file_id, lines in files.items():
        # A record with an unclosed quote consumes the sentinel line, so both are dropped together.
        reader = csv.reader([f"{line}\n" for line in [*lines, "end"]])
        records = [(0, []), *[(reader.line_num, cells) for cells in reader]][:-1]
        spans = [
            (prev_end + 1, end, cells)
            for (prev_end, _), (end, cells) in pairwise(records)
            if cells
        ]
        expected += [
            (file_id, record_no, *span) for record_no, span in enumerate(spans, start=1)
        ]
    assert_same_rows(parse_csv_records(make_lines_df(blocked, files)), expected)


def test_shifts_only_first_contiguous_run_per_file(blocked):
    overflows = {
        1: [None] * 5 + ["x"] * 12 + [" "] + ["y"] * 3,
        2: ["z"] * 9,
        3: [None, ""],
    }
    rows = [
        (file_id, i, "old", value)
        for file_id, values in overflows.items()
        for i, value in enumerate(values, start=1)
    ]
    lines_df = make_df(
        blocked, "file_id bigint, line_no bigint, grade string, overflow string", rows
    )
    expected = [
        (
            (file_id, line_no, value, None, True)
            if value in ("x", "z")
            else (file_id, line_no, grade, value, False)
        )
        for file_id, line_no, grade, value in rows
    ]
    assert_same_rows(shift_first_run(lines_df, "overflow", "grade"), expected)


def test_empty_columns_are_dropped_per_file(spark):
    result_df = drop_empty_columns(
        make_lines_df(spark, {1: ["a,,, ", ",,", ',"",b'], 2: [",c"], 3: ["", ","]})
    )
    assert_same_rows(
        result_df.select("file_id", "line_no", "positions", "cells"),
        [
            (1, 1, [0, 2, 3], ["a", "", " "]),
            (1, 3, [0, 2, 3], ["", "b", ""]),
            (2, 1, [1], ["c"]),
        ],
    )


def test_duplicate_file_detection_handles_hash_collisions(spark):
    lines_df = make_lines_df(
        spark,
        {1: ["a", "b"], 2: ["b", "a"], 3: ["b", "a"], 4: ["a", "b", ""], 5: ["a", "b"]},
    )
    hashes = [lambda line_no, text: F.length(text), F.xxhash64]
    duplicates_df = find_duplicate_files(lines_df, scope=[], order=[], hashes=hashes)
    assert_same_rows(
        duplicates_df.select("file_id", "original_file_id"), [(3, 2), (5, 1)]
    )


def test_connected_components_handle_long_chains_stars_and_cycles(spark):
    rng = random.Random(3)
    shuffled = rng.sample(range(1000, 1200), 200)
    components = [
        list(range(300)),
        shuffled,
        [2999, *range(2000, 2100)],
        [5000],
        [6000],
    ]
    edges = [
        *pairwise(components[0]),
        *pairwise(shuffled),
        (shuffled[0], shuffled[-1]),
        (5000, 5000),
        (6000, None),
    ]
    edges += [(2999, leaf) for leaf in components[2]] * 2
    nodes_df = make_df(
        spark,
        "node bigint",
        [(node,) for component in components for node in component],
    )
    result_df = with_connected_component(
        nodes_df, "node", make_df(spark, "a bigint, b bigint", edges), "root"
    )
    assert_same_rows(
        result_df,
        [(node, min(component)) for component in components for node in component],
    )


def test_hop_counts_match_breadth_first_search(spark):
    rng = random.Random(4)
    memberships = [
        (member, rng.randrange(70))
        for member in range(100)
        for _ in range(rng.randint(1, 2))
    ]
    memberships += [(0, None), (100, None)]
    sources = {0, 1, 2, 3, 4, 5}
    rows = [
        (member, group, member if member in sources else None)
        for member, group in memberships
    ]
    labelled_df = make_df(spark, "id bigint, class bigint, source bigint", rows)
    assert_same_rows(
        hops_from_sources(labelled_df, ["id"], ["class"], "source"),
        nearest_sources(memberships, sources),
    )


def test_long_chain_search_does_not_rewrite_visited_members_or_other_schools(
    spark, monkeypatch
):
    paths, write = [], DataFrameWriter.parquet
    monkeypatch.setattr(
        DataFrameWriter,
        "parquet",
        lambda writer, path: (write(writer, path), paths.append(path)),
    )
    chain = [
        (1, member, member + offset, None if member else 0)
        for member in range(201)
        for offset in (0, 1)
    ]
    unreachable = [
        (2 + member % 5, member, member % 50, None) for member in range(5000)
    ]
    memberships_df = make_df(
        spark,
        "school_id bigint, id bigint, class bigint, source bigint",
        chain + unreachable,
    )

    hops_df = hops_from_sources(
        memberships_df, ["school_id", "id"], ["school_id", "class"], "source"
    )
    assert_same_rows(
        hops_df,
        [(1, hops, hops, 0) for hops in range(201)]
        + [(*row[:2], None, None) for row in unreachable],
    )
    rows_written = sum(
        pq.read_table(path.removeprefix("file:")).num_rows for path in paths
    )
    assert rows_written < len(unreachable) + 4 * len(chain)


def assert_fuzzy_matches(spark, queries, candidates):
    matches_df = find_fuzzy_matches(
        make_df(
            spark,
            "school bigint, name string",
            [(1, None), (2, "a"), *[(1, name) for name in queries]],
        ),
        make_df(
            spark,
            "school bigint, name string",
            [(1, None), *[(1, name) for name in candidates] * 2],
        ),
        ["school"],
        "name",
    )
    pairs = [
        (query, candidate)
        for query in queries
        for candidate in candidates
        if abs(len(query) - len(candidate)) <= 2
    ]
    scored_pairs = [(1, *names, edit_distance(*names)) for names in pairs]
    assert_same_rows(matches_df, [pair for pair in scored_pairs if pair[3] <= 2])


def test_finds_all_fuzzy_matches_at_any_name_length(spark):
    rng = random.Random(5)
    alphabet = "ab\N{LATIN SMALL LETTER E WITH ACUTE}\N{SLIGHTLY SMILING FACE}"

    def apply_random_edits(name):
        for _ in range(rng.randrange(4)):
            pos = rng.randint(0, len(name))
            name = (
                name[:pos]
                + rng.choice(["", *alphabet])
                + name[pos + rng.randrange(2) :]
            )
        return name

    lengths = [*range(8), *range(37, 45), 90]
    candidates = {
        "".join(rng.choices(alphabet, k=length)) for length in lengths for _ in range(2)
    }
    queries = {
        apply_random_edits(name) for name in sorted(candidates) for _ in range(12)
    }
    assert_fuzzy_matches(spark, queries, candidates)


def test_finds_all_fuzzy_matches_among_names_with_common_prefix(spark):
    queries = [
        "Lee" + "".join(suffix)
        for length in range(9)
        for suffix in product("ab", repeat=length)
    ]
    candidates = [
        *random.Random(7).sample(queries, 60),
        "Lee",
        "Le",
        "Liababab",
        "Roeabab",
    ]
    assert_fuzzy_matches(spark, queries, set(candidates))


def test_ranking_handles_ties_across_blocks(spark):
    rng = random.Random(6)
    rows = [(rng.randrange(3), rng.randrange(-20, 40) / 8) for _ in range(300)]
    ranked_df = rank_descending(
        make_df(spark, "school bigint, share double", rows),
        ["school"],
        "share",
        "rank",
        step=0.5,
    )
    expected = [
        (*row, 1 + sum(other[0] == row[0] and other[1] > row[1] for other in rows))
        for row in rows
    ]
    assert_same_rows(ranked_df, expected)


def test_most_frequent_breaks_ties_by_smallest_value(spark):
    rows = [
        (1, "b", None),
        (1, "a", None),
        (1, None, None),
        (1, None, None),
        *[(2, "z", "x")] * 2,
        (2, "a", "w"),
    ]
    df = make_df(spark, "class bigint, teacher string, period string", rows)
    assert_same_rows(
        most_frequent(df, ["class"], ["teacher", "period"]),
        [(1, "a", None), (2, "z", "x")],
    )


def test_rejection_reason_lists_every_invalid_field(spark):
    df = make_df(
        spark, "id string, day string", [("7", " "), ("", None), ("x", "2/30/25")]
    )
    parsed_df = parse_fields(
        df, id=Field("id", INTEGER, required=True), day=Field("day", US_DATE)
    )
    both_errors = "id is not an integer; day is not a date as M/D/Y"
    assert_same_rows(
        parsed_df,
        [
            (7, None, None),
            (None, None, "id is not an integer"),
            (None, None, both_errors),
        ],
    )


def test_column_names_can_be_swapped_and_missing_columns_raise(spark):
    df = make_df(spark, "name string, type string", [("Skipping", "")])
    assert_same_rows(
        copy_text_columns(df, {"name": "type", "type": "name"}), [(None, "Skipping")]
    )
    with pytest.raises(MissingColumnsError, match="id, yog"):
        conform_to_schema(df, parse_schema("id bigint, name string, yog bigint"))


def test_lookups_return_one_row_per_match_and_never_match_null_keys(spark):
    codes_df = make_df(
        spark, "code string", [("one",), ("two",), ("both",), ("none",), (None,)]
    )
    entries = [
        ("A", "one", None),
        ("A", "one", None),
        ("B", None, "two"),
        ("", "both", "x"),
        ("C", "y", "both"),
    ]
    catalog_df = make_df(
        spark,
        "title string, first string, second string",
        [*entries, ("D", None, None)],
    )
    a, _, b, _, c = entries
    unmatched = [("none", None, None, None), (None, None, None, None)]
    assert_same_rows(
        lookup_with_fallback(
            codes_df, "code", catalog_df, "first", "second", decisive="title"
        ),
        [("one", *a), ("one", *a), ("two", *b), ("both", *c), *unmatched],
    )
    assert_same_rows(
        semi_join_any_key(catalog_df, ["first", "second"], codes_df.union(codes_df)),
        entries,
    )
    titles_df = skew_safe_left_join(
        codes_df, catalog_df.select(F.col("first").alias("code"), "title"), ["code"]
    )
    assert Counter(row.title for row in titles_df.collect()) == {"A": 2, "": 1, None: 3}
