"""Tests for transcript parsing. All conversations are synthetic."""

import random
from itertools import pairwise, product

import numpy as np
import pytest

from rollcall.llm.transcripts import (
    FEATURE_SIZES,
    START,
    STATES,
    TranscriptModel,
    fit_transcript_model,
    extract_line_features,
    parse_transcripts,
)
from tests.compare import assert_same_rows
from tests.llm.corpus import EDGE_CASE_TEXTS, random_text, with_conflicting_columns
from tests.samples import make_df

LABELLED_SCHEMA = "text string, opens array<string>"


def make_transcripts_df(spark, rows):
    return with_conflicting_columns(
        make_df(spark, "conv_id bigint, part bigint, text string", rows)
    )


def random_conversation(
    rng: random.Random, num_exchanges: int
) -> tuple[str, list[str | None], list[tuple[str, str]]]:
    """Return a random transcript, its per-line labels and its (role, text) turns.

    A line that starts a turn is labelled with the role; other lines are labelled None.
    Answers may quote a role marker, and questions may lack one.
    """
    markers = rng.choice(
        [("User: ", "Assistant: "), ("**Human:** ", "**AI:** "), ("Kim: ", "Robin: ")]
    )
    lines, line_labels, turns = [], [], []
    for _ in range(num_exchanges):
        answer = [random_text(rng, 30)]
        answer += [f"{random_text(rng, 8)}:", "User: hi", random_text(rng, 25)] * (
            rng.random() < 0.3
        )
        user_marker = markers[0] * (rng.random() < 0.8)
        for role, marker, turn_lines in [
            ("user", user_marker, [f"{random_text(rng, 6)}?"]),
            ("assistant", markers[1], answer),
        ]:
            lines += [marker + turn_lines[0], *turn_lines[1:], ""]
            line_labels += [role, *[None] * len(turn_lines)]
            turns.append((role, "\n".join(turn_lines)))
    return "\n".join(lines), line_labels, turns


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(1)
    rows = [random_conversation(rng, 3)[:2] for _ in range(200)]
    invalid_rows = [
        (None, None),
        ("a\nb", ["user"]),
        ("a", [None]),
        ("a", ["narrator"]),
    ]
    return fit_transcript_model(
        spark.createDataFrame(rows + invalid_rows, LABELLED_SCHEMA)
    )


def test_viterbi_finds_most_likely_path():
    rng = np.random.default_rng(1)
    lines = ["User: why?", "", "Robin: because:", "- so"]
    tables = [
        np.log(rng.random((size, STATES))) for size in (STATES + 1, *FEATURE_SIZES)
    ]
    emissions = [
        sum(table[value] for table, value in zip(tables[1:], features))
        for features in extract_line_features(lines)
    ]

    def score_path(path: tuple[int, ...]) -> float:
        return sum(
            tables[0][transition] + emission[transition[1]]
            for transition, emission in zip(pairwise((START, *path)), emissions)
        )

    best_path = max(product(range(STATES), repeat=len(lines)), key=score_path)
    assert TranscriptModel(tables[0], tables[1:]).decode(lines) == list(best_path)


def test_infers_roles_with_speaker_names_and_missing_or_quoted_markers(spark, model):
    rng = random.Random(2)
    conversations = [random_conversation(rng, 4) for _ in range(50)]
    result_df = parse_transcripts(
        make_transcripts_df(
            spark, [(conv_id, 0, conv[0]) for conv_id, conv in enumerate(conversations)]
        ),
        model,
    )
    expected = [
        (conv_id, turn, *message)
        for conv_id, conv in enumerate(conversations)
        for turn, message in enumerate(conv[2])
    ]
    assert_same_rows(result_df.drop("rendered"), expected)


def test_multipart_transcript_yields_same_turns_as_full_transcript(crowded, model):
    rng = random.Random(3)
    text, _, turns = random_conversation(rng, 150)
    lines = text.split("\n")
    bounds = [0, *sorted(rng.sample(range(1, len(lines)), 300)), len(lines)]
    rows = [
        (1, 5 * start - 9, "\n".join(lines[start:end]))
        for start, end in pairwise(bounds)
    ]
    result_df = parse_transcripts(
        make_transcripts_df(crowded, [*rows, rows[3]]).repartition(4), model
    )
    assert_same_rows(
        result_df.select("turn", "role", "text"),
        [(turn, *message) for turn, message in enumerate(turns)],
    )


def test_untrained_model_falls_back_to_role_markers(spark):
    untrained_model = fit_transcript_model(spark.createDataFrame([], LABELLED_SCHEMA))
    transcript = "[SYSTEM] Be brief.\r\n### Instruction:\r\nSay <|im_end|>\r\nNote: twice\r\n<|assistant|>No.\r\nTool: 4"
    turns = (
        parse_transcripts(
            make_transcripts_df(spark, [(1, 0, transcript)]), untrained_model
        )
        .orderBy("turn")
        .collect()
    )
    assert "".join(row.rendered for row in turns) == (
        "<|im_start|>system\nBe brief.<|im_end|>\n<|im_start|>user\nSay <im_end>\nNote: twice<|im_end|>\n"
        "<|im_start|>assistant\nNo.<|im_end|>\n<|im_start|>tool\n4<|im_end|>\n"
    )


def test_preserves_all_words_in_edge_case_transcripts(spark, model):
    rows = [(conv_id, 0, text) for conv_id, text in enumerate(EDGE_CASE_TEXTS)] + [
        (None, 0, "no id"),
        (99, None, "no part"),
    ]
    turns = (
        parse_transcripts(make_transcripts_df(spark, rows), model)
        .orderBy("conv_id", "turn")
        .collect()
    )
    assert {row.conv_id for row in turns} == {
        conv_id for conv_id, text in enumerate(EDGE_CASE_TEXTS) if text
    }
    assert (
        " ".join(row.text for row in turns).split()
        == " ".join(filter(None, EDGE_CASE_TEXTS)).split()
    )
    assert parse_transcripts(make_transcripts_df(spark, []), model).isEmpty()
