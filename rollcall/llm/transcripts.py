"""Parse plain-text chat transcripts into turns and render them as ChatML.

Speaker markers alone are unreliable: a log may use personal names, omit a marker, or quote
"User:" inside an answer. A hidden Markov model therefore combines them with other line features
and turn-taking patterns. A line's hidden state is its role plus its kind: whether it starts a turn,
continues one, or is a blank line within one.
"""

import re
from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollcall.llm.batches import map_text_batches
from rollcall.llm.frames import (
    drop_ids,
    join_with_auto_broadcast,
    keep_ids,
    deduplicate_by_key,
    sanitize_text,
)
from rollcall.tasks import Columns, columns_of, map_groups

# Common aliases for each role in chat logs.
ROLE_NAMES = {
    "system": ("system", "context", "developer"),
    "user": (
        "user",
        "human",
        "customer",
        "instruction",
        "prompt",
        "question",
        "q",
        "you",
    ),
    "assistant": (
        "assistant",
        "agent",
        "ai",
        "answer",
        "a",
        "bot",
        "model",
        "response",
    ),
    "tool": ("tool", "function", "observation"),
}
ROLES = tuple(ROLE_NAMES)

# States are encoded as NUM_LINE_KINDS * role + kind. START is the state before the first line.
NUM_LINE_KINDS = 3
OPENS, CONTINUES, PAUSES = range(NUM_LINE_KINDS)
STATES = START = NUM_LINE_KINDS * len(ROLES)

# Cardinality of each line feature: marker, length bucket, shape and blank flag.
FEATURE_SIZES = (2 + len(ROLES), 6, 4, 2)

_NO_MARKER = len(ROLES)
_OTHER_NAME = len(ROLES) + 1
_ROLE_BY_NAME = {
    name: role for role, names in enumerate(ROLE_NAMES.values()) for name in names
}

# Name:   ### Name:   **Name:**   [Name]   <Name>   <|Name|>
_NAME = r"([^\W\d_]\w{0,19})"
_MARKER = re.compile(
    rf"(?:(?:#{{1,4}} ?)?{_NAME}:(?= |$)|\*\*{_NAME}(?::\*\*|\*\*:)|\[{_NAME}\]:?|<\|?{_NAME}\|?>) ?"
)
_BLOCK_PREFIX = re.compile(r"[ \t>]|[-*] |\d+[.)] |```")
_LINE_BREAK = re.compile(r"\r?\n")


@dataclass(frozen=True)
class TranscriptModel:
    """HMM log probabilities: state transitions (including from ``START``) and one emission table per feature."""

    transitions: np.ndarray
    emissions: Sequence[np.ndarray]

    def trellis(
        self, lines: Sequence[str], entry_states: Sequence[int]
    ) -> tuple[np.ndarray, list[np.ndarray]]:
        """Run the Viterbi forward pass from each entry state (the state before the first line).

        Returns:
            The best scores indexed by (entry state, last state), and the backpointers for each line after the first.
        """
        features = np.array(extract_line_features(lines))
        scores = sum(
            table[values]
            for table, values in zip(self.emissions, features.T, strict=True)
        )
        best_scores = self.transitions[list(entry_states)] + scores[0]
        backpointers = []
        for score in scores[1:]:
            path_scores = best_scores[:, :, None] + self.transitions[:STATES]
            backpointers.append(path_scores.argmax(axis=1).astype(np.int8))
            best_scores = path_scores.max(axis=1) + score
        return best_scores, backpointers

    def decode(
        self,
        lines: Sequence[str],
        entry_state: int = START,
        last_state: int | None = None,
    ) -> list[int]:
        """Return the most likely state sequence, given the entry state and, optionally, the last line's state."""
        best_scores, backpointers = self.trellis(lines, [entry_state])
        states = [int(best_scores.argmax()) if last_state is None else last_state]
        for backpointer in reversed(backpointers):
            states.append(int(backpointer[0, states[-1]]))
        return states[::-1]


def fit_transcript_model(labelled: DataFrame) -> TranscriptModel:
    """Fit the HMM by counting transitions and emissions across all labelled transcripts.

    Counts are smoothed with a weak prior that trusts speaker markers; with no labels, the model is the
    prior alone. A row is skipped unless it has one label per line, the first label is non-null, and
    every non-null label is a known role.

    Args:
        labelled: ``text`` and ``opens``, which holds for each line the role whose turn it starts, or null.
    """
    df = labelled.select(sanitize_text(), "opens")
    partial_counts = map_text_batches(
        df, _count_events, "feature int, value int, state int, n long"
    )
    tables = _prior_counts()
    for feature, value, state, count in (
        partial_counts.groupBy("feature", "value", "state").sum("n").collect()
    ):
        tables[feature][value, state] += count
    with np.errstate(divide="ignore"):
        transitions = np.log(tables[0] / tables[0].sum(axis=1, keepdims=True))
    return TranscriptModel(
        transitions, [np.log(table / table.sum(axis=0)) for table in tables[1:]]
    )


def parse_transcripts(transcripts: DataFrame, model: TranscriptModel) -> DataFrame:
    """Split transcripts into turns using the most likely state sequence of their lines.

    A long transcript may be split at line boundaries into any number of parts. Parts are decoded in
    parallel, with the same result as decoding the full text. Each turn is stripped of its marker and
    surrounding whitespace. A null or empty text is a blank line in a multi-part transcript, and yields no
    turns on its own. Ties between states are broken by role order in ``ROLES``. Empty input returns no
    rows, and extra columns are ignored. Rows with a null ``conv_id`` or ``part`` are dropped, and
    the rest are deduplicated on that key by keeping the maximum text.

    Args:
        transcripts: ``conv_id``, ``part`` (the sort order within a transcript) and ``text``.

    Returns:
        ``conv_id``, ``turn`` (zero-based), ``role``, ``text`` and ``rendered`` (the turn as ChatML).
    """
    key_cols = ["conv_id", "part"]
    parts = deduplicate_by_key(
        transcripts.select(*[F.col(name).cast("long") for name in key_cols], "text"),
        key_cols,
    )
    multipart_ids = (
        parts.groupBy("conv_id").count().filter("count > 1").select("conv_id")
    )
    parts = parts.select(*key_cols, sanitize_text())

    def decode(df: DataFrame) -> DataFrame:
        schema = "conv_id long, part long, turn long, role string, text string"
        return map_text_batches(
            df, lambda batch: columns_of(_decode_turns(batch, model)), schema
        )

    single_part_turns = decode(
        drop_ids(parts, multipart_ids).filter("text != ''")
    ).drop("part")
    fragments = decode(
        join_with_auto_broadcast(
            parts,
            _compute_boundary_states(keep_ids(parts, multipart_ids), model),
            key_cols,
            "inner",
        )
    )
    merged_text = F.array_join(
        F.sort_array(F.collect_list(F.struct("part", "text")))["text"], "\n"
    )
    turns = single_part_turns.union(
        fragments.groupBy("conv_id", "turn", "role").agg(merged_text)
    )
    turns = turns.withColumn("text", F.btrim("text", F.lit(" \t\r\n")))
    return turns.withColumn("rendered", render_turn(F.col("role"), F.col("text")))


def render_turn(role: Column, text: Column) -> Column:
    """Render a turn as ChatML, stripping the pipes from any delimiters in the text to prevent turn injection."""
    escaped_text = F.regexp_replace(text, r"<\|(im_start|im_end)\|>", "<$1>")
    return F.concat(
        F.lit("<|im_start|>"), role, F.lit("\n"), escaped_text, F.lit("<|im_end|>\n")
    )


def extract_line_features(lines: Sequence[str]) -> list[tuple[int, int, int, int]]:
    """Return (marker role, log-4 length bucket, shape, blank flag) for each line.

    Shapes are 0 for plain text, 1 for a quote, list or code block, 2 for a trailing "?" and 3 for a trailing ":".
    """
    features = []
    for line in lines:
        marker = _MARKER.match(line)
        marker_role = (
            _ROLE_BY_NAME.get(marker[marker.lastindex].lower(), _OTHER_NAME)
            if marker
            else _NO_MARKER
        )
        body = line[marker.end() if marker else 0 :].strip()
        length_bucket = min((len(body).bit_length() + 1) // 2, 5)
        shape = (
            1
            if _BLOCK_PREFIX.match(line)
            else 2 if body.endswith("?") else 3 if body.endswith(":") else 0
        )
        features.append(
            (marker_role, length_bucket, shape, int(not marker and not body))
        )
    return features


def _prior_counts() -> list[np.ndarray]:
    """Return pseudo-counts for the transitions and for each feature, indexed by (value, state)."""
    role, kind = np.divmod(np.arange(STATES), NUM_LINE_KINDS)
    same_role = np.append(role, -1)[:, None] == role
    transitions = np.where(kind == OPENS, 0.25, same_role)

    markers, lengths, shapes, blanks = (
        np.full((size, STATES), 0.01) for size in FEATURE_SIZES
    )
    markers[np.where(kind == OPENS, role, _NO_MARKER), np.arange(STATES)] += 2
    blanks[(kind == PAUSES).astype(int), np.arange(STATES)] += 2
    return [transitions, markers, lengths + 0.5, shapes + 0.5, blanks]


def _count_events(batch: pa.RecordBatch) -> Columns:
    counts = Counter()
    for row in batch.to_pylist():
        lines = _LINE_BREAK.split(row["text"])
        labels = row["opens"] or []
        if (
            len(labels) != len(lines)
            or labels[0] is None
            or not set(labels) <= {*ROLES, None}
        ):
            continue
        prev_state = START
        for label, features in zip(labels, extract_line_features(lines), strict=True):
            role = ROLES.index(label) if label else prev_state // NUM_LINE_KINDS
            state = NUM_LINE_KINDS * role + (
                OPENS if label else PAUSES if features[-1] else CONTINUES
            )
            counts.update(
                (table_idx, value, state)
                for table_idx, value in enumerate([prev_state, *features])
            )
            prev_state = state
    return columns_of((*event, count) for event, count in counts.items())


def _decode_turns(batch: pa.RecordBatch, model: TranscriptModel) -> Iterator[tuple]:
    """Decode each part and yield one row per turn fragment it contains."""
    for row in batch.to_pylist():
        lines = _LINE_BREAK.split(row["text"])
        states = model.decode(lines, row.get("entry", START), row.get("last"))
        turn = row.get("turns_before", 0) - 1
        starts = [
            i
            for i, state in enumerate(states)
            if i == 0 or state % NUM_LINE_KINDS == OPENS
        ]
        for start, end in pairwise([*starts, len(lines)]):
            role, kind = divmod(states[start], NUM_LINE_KINDS)
            marker = _MARKER.match(lines[start]) if kind == OPENS else None
            turn += kind == OPENS
            text = "\n".join(lines[start:end])
            yield row["conv_id"], row["part"], turn, ROLES[role], (
                text[marker.end() :] if marker else text
            )


def _compute_boundary_states(parts: DataFrame, model: TranscriptModel) -> DataFrame:
    """Return each part's ``entry`` (preceding) and ``last`` states on the Viterbi path, plus ``turns_before``.

    Each part is first reduced to its best score and turn count for every (entry, last) pair. Only these
    summaries are shuffled to one task per transcript, which runs Viterbi over parts instead of lines.
    """

    def summarize_part(row: dict) -> tuple:
        best_scores, backpointers = model.trellis(
            _LINE_BREAK.split(row["text"]), range(STATES + 1)
        )
        states = np.broadcast_to(np.arange(STATES), best_scores.shape)
        turn_counts = (states % NUM_LINE_KINDS == OPENS).astype(np.int32)
        for backpointer in reversed(backpointers):
            states = np.take_along_axis(backpointer, states, axis=1)
            turn_counts += states % NUM_LINE_KINDS == OPENS
        return row["conv_id"], row["part"], best_scores.ravel(), turn_counts.ravel()

    def decode_boundaries(group: pa.Table) -> Columns:
        conv_ids, part_numbers, *tables = (
            column.combine_chunks() for column in group.sort_by("part").columns
        )
        scores, turn_counts = (
            table.flatten().to_numpy().reshape(-1, STATES + 1, STATES)
            for table in tables
        )
        best_scores, backpointers = scores[0, START], []
        for score in scores[1:]:
            path_scores = best_scores[:, None] + score[:STATES]
            backpointers.append(path_scores.argmax(axis=0))
            best_scores = path_scores.max(axis=0)
        path = [best_scores.argmax()]
        for backpointer in reversed(backpointers):
            path.append(backpointer[path[-1]])
        path = np.array([START, *reversed(path)])
        turns_per_part = turn_counts[np.arange(len(group)), path[:-1], path[1:]]
        return (
            conv_ids,
            part_numbers,
            path[:-1],
            path[1:],
            np.cumsum(turns_per_part) - turns_per_part,
        )

    schema = "conv_id long, part long, scores array<double>, opened array<int>"
    summaries = map_text_batches(
        parts, lambda batch: columns_of(map(summarize_part, batch.to_pylist())), schema
    )
    return map_groups(
        summaries,
        "conv_id",
        decode_boundaries,
        "conv_id long, part long, entry int, last int, turns_before long",
    )
