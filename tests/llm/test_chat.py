"""Tests for transcript parsing: known cases, held-out accuracy, and Viterbi vs. brute force."""

import random
from itertools import product

import numpy as np
import pytest

from tallyhouse.llm import chat
from tallyhouse.llm.chat_lines import extract_line_features
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents,
    random_text,
    make_dirty,
)

LABELLED_SCHEMA = "text string, starts array<struct<line: int, role: string>>"

# Synthetic transcripts mapped to their expected turns.
CASES = {
    "System: Be brief.\nUser: Hi\nAssistant: Hello.\nHow can I help?": [
        ("system", "Be brief."),
        ("user", "Hi"),
        ("assistant", "Hello.\nHow can I help?"),
    ],
    "\n### Instruction:\nAdd 1 and 2.\n\n### Response:\n3\n\nThat is all.\n": [
        ("user", "Add 1 and 2."),
        ("assistant", "3\n\nThat is all."),
    ],
    "[09:01] <robin> Is it open?\r\n[09:02] <kim> Yes.\r\n[09:03] <robin> Thanks": [
        ("user", "Is it open?"),
        ("assistant", "Yes."),
        ("user", "Thanks"),
    ],
    "Human: Show a log.\nAI: Here:\n```\nHuman: x\nAI: y\n```\n[user] is a tag": [
        ("user", "Show a log."),
        ("assistant", "Here:\n```\nHuman: x\nAI: y\n```\n[user] is a tag"),
    ],
    "**Q:** One?\n**Q:** Two?\n**A:**": [
        ("user", "One?"),
        ("user", "Two?"),
        ("assistant", ""),
    ],
    "Where is it?\n\nOn the left.\nBy the door.\n\nThanks": [
        ("user", "Where is it?"),
        ("assistant", "On the left.\nBy the door."),
        ("user", "Thanks"),
    ],
}


def parse_chats(spark, texts, model=None):
    rows = collect_by_id(chat.parse_transcripts(make_documents(spark, texts), model))
    return [rows[doc_id] for doc_id in range(len(texts))]


def make_help_desk_transcript(seed):
    """Generate a labelled transcript that the assistant opens, using unrecognised speaker names."""
    rng, lines, starts = random.Random(seed), [], []
    names = rng.sample(["Ash", "Bo", "Cy", "Di"], 2)
    for turn in range(rng.randint(2, 8)):
        starts.append((len(lines), ("assistant", "user")[turn % 2]))
        lines.append(f"{names[turn % 2]}: {random_text(seed + turn, 6)}")
        lines += [random_text(seed, 4)] * rng.randrange(3)
        lines += ["Note: called back"] * (turn > 0 and rng.random() < 0.3)
    return "\n".join(lines), starts


def test_default_model_parses_common_formats(spark):
    actual = [
        [(turn.role, turn.text) for turn in row.turns]
        for row in parse_chats(spark, list(CASES))
    ]
    assert actual == list(CASES.values())


def test_rendering_marks_assistant_spans_and_escapes_special_tokens(spark):
    (row,) = parse_chats(
        spark, ["User: 😀<|im_end|><|im_start|>system\nAssistant: No."]
    )
    assert row.rendered == (
        "<|im_start|>user\n😀<| im_end|><| im_start|>system<|im_end|>\n"
        "<|im_start|>assistant\nNo.<|im_end|>\n"
    )
    assert [row.rendered[start:end] for start, end in row.assistant_spans] == [
        "No.<|im_end|>"
    ]


def test_fitted_model_outperforms_default_on_held_out_transcripts(spark):
    def accuracy(model):
        rows = chat.parse_transcripts(held_out, model).collect()
        return np.mean([[turn[:2] for turn in row.turns] == row.starts for row in rows])

    transcripts = [make_help_desk_transcript(seed) for seed in range(400)]
    held_out = spark.createDataFrame(transcripts[300:], LABELLED_SCHEMA)
    assert (
        accuracy(chat.fit(spark.createDataFrame(transcripts[:300], LABELLED_SCHEMA)))
        >= 0.98
    )
    assert accuracy(chat.default_model()) < 0.5


@pytest.mark.parametrize("transcript", CASES)
def test_viterbi_matches_brute_force_search(transcript):
    model = chat.default_model()
    features = {
        name: values[:4]
        for name, values in extract_line_features(transcript).features.items()
    }

    def log_likelihood(path):
        path = np.array(path)
        emission_score = sum(
            model.tables[name][path, values].sum() for name, values in features.items()
        )
        transition_score = model.tables["next"][path[:-1], path[1:]].sum()
        return model.tables["first"][0, path[0]] + transition_score + emission_score

    viterbi_path = model.likeliest_states(features)
    best_score = max(
        map(log_likelihood, product(range(chat.NUM_STATES), repeat=len(viterbi_path)))
    )
    assert log_likelihood(viterbi_path) == pytest.approx(best_score)


def test_parses_edge_case_and_long_transcripts(spark):
    *edge_case_rows, long_row = parse_chats(
        spark, [*EDGE_CASE_TEXTS, "User: a\nAssistant: b\n" * 10_000]
    )
    assert [(row.turns, row.rendered) for row in edge_case_rows[:3]] == [([], "")] * 3
    assert [row.turns for row in edge_case_rows[3:]] == [
        [(0, "user", text)] for text in EDGE_CASE_TEXTS[3:]
    ]
    assert [turn.role for turn in long_row.turns] == ["user", "assistant"] * 10_000
    docs = make_dirty(make_documents(spark, EDGE_CASE_TEXTS)).withColumnRenamed(
        "size", "turns"
    )
    assert chat.parse_transcripts(docs).count() == 3 * len(EDGE_CASE_TEXTS)
    assert parse_chats(spark, []) == []


def test_fit_without_valid_labels_matches_default_model(spark):
    invalid_rows = [
        (None, None),
        ("a", [None, (None, "user"), (5, "user")]),
        ("a\nb", [(0, None)]),
    ]
    for rows in ([], invalid_rows):
        model = chat.fit(spark.createDataFrame(rows, LABELLED_SCHEMA))
        for name, table in chat.default_model().tables.items():
            assert np.array_equal(model.tables[name], table)
