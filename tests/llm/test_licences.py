"""Tests for licence detection, checked against a brute-force phrase search."""

import random
import re

import pytest

from tallyhouse.errors import InvalidOption
from tallyhouse.llm import jobs, licence_templates, licences
from tallyhouse.llm.licence_templates import LicenceTemplate
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents,
    write_data_dir,
    lower_ascii,
    random_text,
    uses_python_workers,
    make_dirty,
)
from tests.plans import executed_plans

LICENCE_FAMILIES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}
MIT_NOTICE = licence_templates.NOTICE_TEMPLATES[0].text


def searched(text):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower_ascii(text))
    matches = [
        (start, label)
        for phrase, label in LICENCE_FAMILIES.items()
        for start in range(len(words))
        if words[start : start + len(phrase.split())] == phrase.split()
    ]
    starts = [start for start, _ in matches]
    labels = ",".join(sorted({label for _, label in matches}))
    return (
        len(words),
        len(matches),
        min(starts, default=None),
        max(starts, default=None),
        labels,
    )


def detect_labels(spark, texts, **options):
    rows_by_id = collect_by_id(
        licences.detect_licences(make_documents(spark, texts), **options)
    )
    return [
        [notice.label for notice in rows_by_id[doc_id].notices]
        for doc_id in range(len(texts))
    ]


def test_finds_all_licence_family_mentions(spark, tmp_path):
    rng = random.Random(1)
    fragments = [
        *LICENCE_FAMILIES,
        *"GNU General public LICENSE CC by mit Apache é x2 the".split(),
    ]
    fuzzed_texts = [
        "".join(rng.choice(fragments) + rng.choice(" \n-_.é") for _ in range(i % 30))
        for i in range(150)
    ]
    long_texts = [random_text(0, 100_000) + " MIT License", "cc by " * 20_000]
    texts = [
        *EDGE_CASE_TEXTS,
        *fuzzed_texts,
        *long_texts,
        "license",
        "by cc",
        "public license gnu general",
    ]
    data_dir = write_data_dir(
        tmp_path, documents=make_dirty(make_documents(spark, texts))
    )
    result = jobs.licence_report(spark, data_dir)
    report = collect_by_id(result)
    assert [tuple(report[doc_id])[1:6] for doc_id in sorted(report)] == list(
        map(searched, texts)
    )
    for row in report.values():
        assert set(row.base_labels.split(",")) - {""} <= set(row.labels.split(","))
        assert row.score == (1 if row.labels else 0)
    assert not uses_python_workers(result)


def test_versions_and_variants_add_specific_labels(spark):
    texts = [
        "Licensed under CC BY-NC 4.0.",
        "the Apache License, Version 2.0",
        "version 2.0",
    ]
    assert detect_labels(spark, texts) == [
        ["cc-by", "cc-by-nc"],
        ["apache", "apache-2.0"],
        [],
    ]


def test_notice_matching_allows_rewording_but_requires_key_phrases(spark):
    texts = [
        f"# Copyright (c) Nobody\n# {MIT_NOTICE}",
        MIT_NOTICE.replace("any person", "any person or company").replace(
            "merge, ", ""
        ),
        MIT_NOTICE.replace("without restriction", "with restriction"),
        MIT_NOTICE.replace("a copy", "a copy " + random_text(1, 40)),
        "Permission is hereby granted " + random_text(2, 24) + " without restriction",
    ]
    assert detect_labels(spark, texts) == [["mit"], ["mit"], [], [], []]


def test_rare_words_have_higher_weight(spark):
    template = LicenceTemplate("own", "key common rare the of and", ("key",))
    texts = [
        "key common x",
        "key x rare",
        *["the of and common"] * 10,
        *["the of and"] * 30,
    ]
    rows_by_id = collect_by_id(
        licences.detect_licences(make_documents(spark, texts), [template], min_score=0)
    )
    assert 0 < rows_by_id[0].notices[0].score < rows_by_id[1].notices[0].score < 1


def test_tokenizes_once_and_stages_outlines_only_for_candidates(spark, tmp_path):
    texts = [
        "Under the MIT License, of course.",
        "a license to " + random_text(3, 50),
        None,
    ]
    data_dir = write_data_dir(tmp_path, documents=make_documents(spark, texts))
    with executed_plans(spark) as plans:
        result = jobs.licence_report(spark, data_dir)
    assert not any("documents.parquet" in file for file in result.inputFiles())
    (staged_df,) = plans
    assert [row.doc_id for row in staged_df.collect() if row.outline] == [0]
    report = sorted(
        result.select("doc_id", "n_words", "first_word", "labels").collect()
    )
    assert report == [(0, 6, 2, "mit"), (1, 53, None, ""), (2, 0, None, "")]


@pytest.mark.parametrize("wording", ["kit license", "École license"])
def test_matching_is_case_insensitive_for_ascii_only(spark, wording):
    # Synthetic spellings that would match if non-ASCII letters were also lowercased.
    names = [
        "KIT",
        "é KIT",
        "\N{KELVIN SIGN}it",
        "\N{KELVIN SIGN} Kit",
        "KİT",
        "ÉCOLE",
        "école",
    ]
    texts = [f"{name} LICENSE" for name in names]
    expected = [
        ["own"] * lower_ascii(text).endswith(lower_ascii(wording)) for text in texts
    ]
    actual = detect_labels(
        spark, texts + EDGE_CASE_TEXTS, templates=[LicenceTemplate("own", wording)]
    )
    assert actual == expected + [[]] * len(EDGE_CASE_TEXTS)


def test_empty_input_and_invalid_templates(spark):
    assert licences.detect_licences(make_documents(spark, [])).collect() == []
    for templates in (
        [],
        [LicenceTemplate("own", "a b", ("c",))],
        [LicenceTemplate("own", "...")],
    ):
        with pytest.raises(InvalidOption):
            licences.detect_licences(make_documents(spark, []), templates)
