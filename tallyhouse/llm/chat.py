"""Parse plain-text chat transcripts into turns and render them in a canonical format.

A hidden Markov model labels each line of a transcript. Each state combines a role with whether the
line starts or continues a turn, and the observations are the features from
:mod:`tallyhouse.llm.chat_lines`. Viterbi decoding finds the most likely states of all lines
jointly, so a quoted "User:" need not start a turn, and turns without a marker still get a role.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_type

from tallyhouse.llm.chat_lines import (
    AFTER_BLANK,
    FEATURE_SHAPES,
    FIRST_STRANGER,
    MARKED,
    NOBODY,
    ROLES,
    RUNNING,
    UNMARKED,
    USUAL,
    TranscriptLines,
    extract_line_features,
)
from tallyhouse.llm.tables import map_texts
from tallyhouse.llm.words import split_batches_by_size

# State 2r starts a turn of role r, and state 2r + 1 continues it.
NUM_STATES = 2 * len(ROLES)
OPENS = slice(0, None, 2)
GOES_ON = slice(1, None, 2)

# Weight of the prior, as a pseudocount of labelled lines per state.
PRIOR_LINES = 20

TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>"

TURN_TYPE = pa.struct({"line": pa.int32(), "role": pa.string(), "text": pa.string()})
PARSED_TRANSCRIPT_TYPE = pa.struct(
    {
        "turns": pa.list_(TURN_TYPE),
        "rendered": pa.string(),
        "assistant_spans": pa.list_(
            pa.struct({"start": pa.int64(), "end": pa.int64()})
        ),
    }
)


@dataclass(frozen=True)
class TranscriptModel:
    """Log-probability tables with one row per state: transitions (``next``) and feature emissions.

    ``first`` has a single row: the initial state distribution, for the first non-blank line.
    """

    tables: Mapping[str, np.ndarray]

    def likeliest_states(self, features: Mapping[str, np.ndarray]) -> np.ndarray:
        """Return the Viterbi path for the given line features. Ties go to the lower state index."""
        emissions = sum(
            self.tables[name][:, values] for name, values in features.items()
        ).T
        best_scores = self.tables["first"][0] + emissions[0]
        backpointers = np.zeros(emissions.shape, np.int8)
        for line in range(1, len(emissions)):
            path_scores = best_scores[:, None] + self.tables["next"]
            backpointers[line] = path_scores.argmax(axis=0)
            best_scores = path_scores.max(axis=0) + emissions[line]
        states = np.full(len(emissions), best_scores.argmax())
        for line in range(len(emissions) - 1, 0, -1):
            states[line - 1] = backpointers[line, states[line]]
        return states


def default_model() -> TranscriptModel:
    """Return the prior-only model, for common transcript formats when there is no labelled data."""
    return _model_from_counts(_prior_counts())


def fit(labelled_df: DataFrame) -> TranscriptModel:
    """Fit a model by adding state and feature counts from labelled transcripts to the prior.

    Each row has the transcript in ``text``, and ``starts``, which gives each turn's first ``line``
    (0-based) and its ``role``. Null or out-of-range starts are ignored, as are the lines of a turn
    with an unknown role. Duplicate rows are each counted; empty input yields the default model.
    """

    def count_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = {name: np.zeros_like(table) for name, table in _prior_counts().items()}
        for chunk in split_batches_by_size(batches):
            for row in chunk.to_pylist():
                _accumulate_counts(
                    counts, extract_line_features(row["text"]), row["starts"] or []
                )
        for name, table in counts.items():
            cells = np.arange(table.size)
            yield pa.record_batch(
                {"table": [name] * table.size, "cell": cells, "n": table.ravel()}
            )

    labelled_df = labelled_df.select("text", "starts")
    partial_counts_df = labelled_df.mapInArrow(
        count_partition, "table string, cell long, n double"
    )
    counts = _prior_counts()
    for name, cell, count in (
        partial_counts_df.groupBy("table", "cell").sum("n").collect()
    ):
        counts[name].flat[cell] += count
    return _model_from_counts(counts)


def parse_transcripts(
    transcripts_df: DataFrame, model: TranscriptModel | None = None
) -> DataFrame:
    """Replace each row's ``text`` with its ``turns``, their ``rendered`` form and a loss mask.

    Each turn has its first ``line``, its ``role``, and its ``text`` with the marker and surrounding
    blank lines stripped. ``rendered`` is ChatML, escaped so that a turn's text cannot inject a turn
    boundary. ``assistant_spans`` holds the code point offsets of the assistant's content in
    ``rendered``, including the end-of-turn token.

    A null or blank transcript has no turns and renders as an empty string. All rows are preserved,
    including duplicates, as are their other columns, except that any named like the three output
    columns are replaced. No shuffle is required.
    """
    model = model or default_model()

    def parse_batch(texts: pa.Array) -> pa.Array:
        parsed = [
            _render_turns(_extract_turns(extract_line_features(text), model))
            for text in texts.to_pylist()
        ]
        return pa.array(parsed, PARSED_TRANSCRIPT_TYPE)

    nested_df = map_texts(
        transcripts_df.drop(*PARSED_TRANSCRIPT_TYPE.names),
        parse_batch,
        from_arrow_type(PARSED_TRANSCRIPT_TYPE),
    )
    return nested_df.select("row.*", "result.*").drop("text")


def _extract_turns(lines: TranscriptLines, model: TranscriptModel) -> list[dict]:
    first_nonblank = next(
        (index for index, line in enumerate(lines.texts) if line.strip()), None
    )
    if first_nonblank is None:
        return []
    states = model.likeliest_states(
        {name: values[first_nonblank:] for name, values in lines.features.items()}
    )
    turn_starts = (first_nonblank + np.flatnonzero(states % 2 == 0)).tolist()
    turns = []
    for start, stop in pairwise([*turn_starts, len(lines.texts)]):
        text = "\n".join(lines.texts[start:stop])[lines.marker_lengths[start] :]
        role = ROLES[states[start - first_nonblank] // 2]
        turns.append({"line": start, "role": role, "text": text.strip("\n")})
    return turns


def _render_turns(turns: Sequence[Mapping]) -> dict:
    parts, spans, offset = [], [], 0
    for turn in turns:
        header = f"{TURN_START}{turn['role']}\n"
        body = turn["text"].replace("<|im_", "<| im_") + TURN_END
        if turn["role"] == "assistant":
            spans.append(
                {"start": offset + len(header), "end": offset + len(header) + len(body)}
            )
        parts.append(f"{header}{body}\n")
        offset += len(parts[-1])
    return {"turns": turns, "rendered": "".join(parts), "assistant_spans": spans}


def _accumulate_counts(
    counts: Mapping[str, np.ndarray],
    lines: TranscriptLines,
    starts: Sequence[Mapping | None],
) -> None:
    num_lines = len(lines.texts)
    role_by_line = {start["line"]: start["role"] for start in starts if start}
    states = np.full(num_lines, -1)
    for start, stop in pairwise(
        [*sorted(role_by_line.keys() & range(num_lines)), num_lines]
    ):
        if role_by_line[start] in ROLES:
            states[start:stop] = 2 * ROLES.index(role_by_line[start]) + 1
            states[start] -= 1
    is_labelled = states >= 0
    is_labelled_pair = is_labelled[:-1] & is_labelled[1:]
    np.add.at(counts["first"][0], states[is_labelled][:1], 1)
    np.add.at(
        counts["next"], (states[:-1][is_labelled_pair], states[1:][is_labelled_pair]), 1
    )
    for name, values in lines.features.items():
        np.add.at(counts[name], (states[is_labelled], values[is_labelled]), 1)


def _prior_counts() -> dict[str, np.ndarray]:
    """Return the prior pseudocounts: relative weights scaled so each row sums to ``PRIOR_LINES``."""
    system, user, assistant = range(0, NUM_STATES, 2)
    initial = np.zeros((1, NUM_STATES))
    initial[0, [system, user, assistant]] = 2, 7, 1

    # Usually a turn continues or the other party replies; any other transition is rare.
    transitions = np.zeros((NUM_STATES, NUM_STATES))
    transitions[:, OPENS] = 1
    for start_state, reply_state in (
        (system, user),
        (user, assistant),
        (assistant, user),
    ):
        transitions[start_state : start_state + 2, [start_state + 1, reply_state]] = (
            60,
            40,
        )

    # A trusted marker starts a turn of its role. Of two unknown speakers, the first is the user.
    marker = np.full((NUM_STATES, *FEATURE_SHAPES["marker"]), 0.001)
    marker[GOES_ON, :, USUAL + 1 :] = 1
    marker[:, FIRST_STRANGER:NOBODY, USUAL] = 1
    marker[GOES_ON, NOBODY, USUAL] = marker[OPENS, NOBODY, USUAL, UNMARKED] = 100
    marker[[system, user, assistant], range(len(ROLES)), USUAL, MARKED] = 100
    marker[[user, assistant], [FIRST_STRANGER, FIRST_STRANGER + 1], USUAL, MARKED] = 20

    # Without markers, only a blank line can separate two turns, and it usually does.
    layout = np.ones((NUM_STATES, *FEATURE_SHAPES["layout"]))
    layout[OPENS] = 0.001
    layout[OPENS, AFTER_BLANK] = 4
    layout[OPENS, RUNNING, MARKED] = 1
    layout[GOES_ON, AFTER_BLANK, UNMARKED] = 0.2

    weights = {
        name: np.ones((NUM_STATES, math.prod(shape)))
        for name, shape in FEATURE_SHAPES.items()
    }
    weights |= {"first": initial, "next": transitions}
    weights |= {
        "marker": marker.reshape(NUM_STATES, -1),
        "layout": layout.reshape(NUM_STATES, -1),
    }
    return {
        name: PRIOR_LINES * _normalise_rows(table) for name, table in weights.items()
    }


def _normalise_rows(table: np.ndarray) -> np.ndarray:
    return table / table.sum(axis=1, keepdims=True)


def _model_from_counts(counts: Mapping[str, np.ndarray]) -> TranscriptModel:
    with np.errstate(divide="ignore"):
        return TranscriptModel(
            {name: np.log(_normalise_rows(table)) for name, table in counts.items()}
        )
