"""Extract per-line speaker marker and layout features from chat transcripts."""

from __future__ import annotations

import re
from collections import Counter
from typing import NamedTuple

import numpy as np

ROLES = ("system", "user", "assistant")

# Common speaker names for each role.
SPEAKER_ALIASES = {
    "system": ("system", "sys", "developer", "context"),
    "user": ("user", "human", "customer", "question", "q", "prompt", "instruction"),
    "assistant": (
        "assistant",
        "ai",
        "bot",
        "agent",
        "answer",
        "a",
        "response",
        "model",
    ),
}
ROLE_INDEX_BY_SPEAKER = {
    name: ROLES.index(role) for role, names in SPEAKER_ALIASES.items() for name in names
}

# Speaker marker formats, matched at the start of a line after an optional timestamp.
SPEAKER_NAME_PATTERN = r"(\w{1,24}(?: \w{1,24})?)"
MARKER_STYLES = (
    rf"#{{1,4}} {SPEAKER_NAME_PATTERN}(?::|$)",
    rf"\*\*{SPEAKER_NAME_PATTERN}(?::\*\*|\*\*:)",
    rf"<\|{SPEAKER_NAME_PATTERN}\|>",
    rf"<{SPEAKER_NAME_PATTERN}>",
    rf"\[{SPEAKER_NAME_PATTERN}\]:?",
    rf"{SPEAKER_NAME_PATTERN}:(?= |$)",
)
MARKER_PATTERN = re.compile(
    r"(?:\[?\d\d?:\d\d(?::\d\d)?\]? )?(?:" + "|".join(MARKER_STYLES) + ") ?"
)

# Speaker codes: the known roles, then the first, second and any other unknown speaker, then no speaker.
FIRST_STRANGER = len(ROLES)
NOBODY = len(ROLES) + 3

# Marker confidence levels: in the transcript's primary style, in another style, or inside a code fence.
USUAL, UNUSUAL, FENCED = range(3)

NUM_SIZE_BUCKETS = 13

# Cardinality of each feature's components, used to flatten them into a single index.
FEATURE_SHAPES = {
    "marker": (
        NOBODY + 1,
        3,
        2,
    ),  # speaker, confidence, whether the transcript uses markers
    "layout": (
        3,
        2,
        2,
    ),  # line is blank, follows a blank or neither; uses markers; uses blank lines
    "line_size": (NUM_SIZE_BUCKETS,),
    "passage_size": (NUM_SIZE_BUCKETS,),
    "question": (2,),
}
BLANK, AFTER_BLANK, RUNNING = range(3)
UNMARKED, MARKED = range(2)


class TranscriptLines(NamedTuple):
    """A transcript's lines, with the marker length and feature values of each."""

    texts: list[str]
    marker_lengths: list[int]
    features: dict[str, np.ndarray]


def extract_line_features(transcript: str | None) -> TranscriptLines:
    """Split a transcript into lines and compute their features. Null is treated as one empty line."""
    lines = re.split(r"\r?\n", transcript or "")
    markers = [MARKER_PATTERN.match(line) for line in lines]
    marker_lengths = [marker.end() if marker else 0 for marker in markers]
    is_fence = [
        line.startswith("```", offset)
        for line, offset in zip(lines, marker_lengths, strict=True)
    ]
    fences_before = np.cumsum(is_fence) - is_fence
    # Ignore an unclosed fence, so the rest of the transcript is not treated as code.
    in_code_block = (fences_before % 2 == 1) & (fences_before < sum(is_fence))
    speaker, confidence = _detect_speakers(markers, in_code_block)

    sizes = np.array([len(line.strip()) for line in lines])
    is_blank = sizes == 0
    layout = np.where(
        is_blank, BLANK, np.where(np.append(True, is_blank[:-1]), AFTER_BLANK, RUNNING)
    )
    has_speaker = (speaker != NOBODY) & (confidence == USUAL)
    uses_markers = MARKED if has_speaker.any() else UNMARKED
    uses_blanks = int((layout == AFTER_BLANK).sum() > 1)
    passage_ids = np.cumsum(has_speaker if uses_markers else layout == AFTER_BLANK)
    components = {
        "marker": (speaker, confidence, uses_markers),
        "layout": (layout, uses_markers, uses_blanks),
        "line_size": (_size_bucket(sizes),),
        "passage_size": (_size_bucket(np.bincount(passage_ids, sizes))[passage_ids],),
        "question": (np.array([line.rstrip().endswith("?") for line in lines], int),),
    }
    features = {
        name: np.ravel_multi_index(components[name], shape)
        for name, shape in FEATURE_SHAPES.items()
    }
    return TranscriptLines(lines, marker_lengths, features)


def _detect_speakers(
    markers: list[re.Match | None], in_code_block: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the speaker code and marker confidence level of each line.

    The primary style is that of the first marker outside code that names a known role or whose
    style occurs more than once.
    """
    parsed_markers = [
        (line_idx, marker.lastindex, marker[marker.lastindex].lower())
        for line_idx, marker in enumerate(markers)
        if marker
    ]
    prose_markers = [
        (style, name)
        for line_idx, style, name in parsed_markers
        if not in_code_block[line_idx]
    ]
    style_counts = Counter(style for style, _ in prose_markers)
    primary_style = next(
        (
            s
            for s, name in prose_markers
            if name in ROLE_INDEX_BY_SPEAKER or style_counts[s] > 1
        ),
        None,
    )

    speaker = np.full(len(markers), NOBODY)
    confidence = np.where(in_code_block, FENCED, USUAL)
    unknown_speakers: dict[str, int] = {}
    for line_idx, style, name in parsed_markers:
        if style != primary_style and not in_code_block[line_idx]:
            confidence[line_idx] = UNUSUAL
        if name not in ROLE_INDEX_BY_SPEAKER and confidence[line_idx] == USUAL:
            unknown_speakers.setdefault(
                name, min(FIRST_STRANGER + len(unknown_speakers), NOBODY - 1)
            )
        speaker[line_idx] = ROLE_INDEX_BY_SPEAKER.get(
            name, unknown_speakers.get(name, NOBODY - 1)
        )
    return speaker, confidence


def _size_bucket(sizes: np.ndarray) -> np.ndarray:
    return np.minimum(np.ceil(np.log2(sizes + 1)).astype(int), NUM_SIZE_BUCKETS - 1)
