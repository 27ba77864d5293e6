"""Detect licence notices using a positional inverted index of their rarest words.

1. Compute the IDF of each template word over the corpus. The rarer half of a template's words,
   with their offsets, form its postings.
2. Each occurrence of an indexed word in a document implies a start position for the template.
   Postings that imply the same start, within a few words, count towards the same notice.
3. Use the rarest word of each key phrase as an anchor, and verify the phrase around it.

The texts are read once, and the intermediate data is staged in the shared directory. Only the few
indexed words of each text are shuffled, and no Python runs on the executors.
"""

from __future__ import annotations

import json
import math
import re
import string
from collections.abc import Iterator, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_compact,
    array_contains,
    array_distinct,
    array_join,
    array_remove,
    broadcast,
    col,
    collate,
    collect_list,
    collect_set,
    exists,
    explode,
    flatten,
    forall,
    from_json,
    get,
    greatest,
    inline,
    inline_outer,
    least,
    lit,
    lower,
    size,
    sort_array,
    split,
    struct,
    transform,
    translate,
    when,
)

from tallyhouse.errors import InvalidOption
from tallyhouse.llm import licence_templates
from tallyhouse.llm.licence_templates import LicenceTemplate
from tallyhouse.llm.tables import stage, get_document_texts

# All non-alphanumeric ASCII characters. They are listed individually because Java's regex engine
# uses a lookup table for single characters but tests ranges one by one.
SEPARATORS = "".join(rf"\x{code:02X}" for code in range(128) if not chr(code).isalnum())

POSTING_SCHEMA = """
    word string, template int, label string, offset int, weight long, total_weight long,
    n_phrases int, anchors array<struct<phrase: int, lead: int, words: array<string>>>
"""


def detect_licences(
    docs: DataFrame,
    templates: Sequence[LicenceTemplate] = licence_templates.ALL_TEMPLATES,
    min_score: float = 0.6,
    slack: int = 6,
) -> DataFrame:
    """Return each document's ``n_words`` and its licence ``notices``, ordered by position.

    Each notice has the ``start`` of its first key phrase (a zero-based word offset), the index of
    its ``template``, the template's ``label``, and a ``score``: the IDF-weighted fraction of the
    template's postings found within ``slack`` words of their expected position. A match requires
    all key phrases and a score of at least ``min_score``, so a single-phrase template matches
    exactly where that phrase occurs.

    Null or empty texts have no words and no notices. Rows with a null ``doc_id`` are dropped, rows
    are deduplicated by ``doc_id``, and other columns are ignored. Empty input gives empty output.
    """
    if not templates:
        raise InvalidOption("A licence scan needs at least one template.")
    vocabulary = {
        word for template in templates for word in _tokenize_string(template.text)
    }
    tokenized_df = get_document_texts(docs).select(
        "doc_id", _tokenize_column(col("text"), vocabulary).alias("words")
    )
    masked_df = stage(_mask_non_template_words(tokenized_df, templates, vocabulary))
    idf = _compute_idf(masked_df, vocabulary)
    postings = [
        posting
        for template_index, template in enumerate(templates)
        for posting in _build_postings(template_index, template, idf)
    ]
    context_size = max(
        len(anchor["words"]) for posting in postings for anchor in posting["anchors"]
    )
    hits_df = _find_posting_hits(
        masked_df, {posting["word"] for posting in postings}, context_size
    )
    # The index is small enough to broadcast: at most one row per word of the templates.
    index_df = broadcast(_postings_to_df(docs.sparkSession, postings))
    return _match_notices(
        _verify_key_phrases(hits_df.join(index_df, "word", "left"), context_size),
        min_score,
        slack,
    )


def _tokenize_column(text: Column, vocabulary: set[str]) -> Column:
    """Split text into words, lowercased for ASCII case-insensitive matching on ``vocabulary``."""
    lowercased = translate(text, string.ascii_uppercase, string.ascii_lowercase)
    if all(word.isascii() for word in vocabulary):
        # Unicode lowercasing is much cheaper, and only the Kelvin sign can make it turn a non-ASCII
        # word into an ASCII one. The collation makes the result independent of the JVM locale.
        unicode_lowercased = collate(lower(collate(text, "UNICODE")), "UTF8_BINARY")
        lowercased = when(text.contains("\N{KELVIN SIGN}"), lowercased).otherwise(
            unicode_lowercased
        )
    return array_remove(split(lowercased, f"[{SEPARATORS}]+"), "")


def _tokenize_string(text: str) -> list[str]:
    return re.findall(f"[^{SEPARATORS}]+", text.encode().lower().decode())


def _mask_non_template_words(
    tokenized_df: DataFrame, templates: Sequence[LicenceTemplate], vocabulary: set[str]
) -> DataFrame:
    """Return each text's ``n_words``, its template words (``used``) and masked text (``outline``).

    The masked text is the words joined by spaces, with non-template words replaced by empty strings
    to preserve positions. It is empty unless the text contains every key phrase word of at least
    one template, since no notice can match otherwise.
    """

    def in_vocabulary(word: Column) -> Column:
        return word.isin(*sorted(vocabulary))

    def contains_all(words: Column) -> Column:
        return forall(words, lambda word: array_contains("used", word))

    required_words = [
        _tokenize_string(" ".join(template.key_phrases) or template.text)
        for template in templates
    ]
    is_candidate = exists(
        lit(required_words).cast("array<array<string>>"), contains_all
    )
    masked_words = transform(
        "words", lambda word: when(in_vocabulary(word), word).otherwise("")
    )
    return tokenized_df.withColumn(
        "used", array_distinct(F.filter("words", in_vocabulary))
    ).select(
        "doc_id",
        size("words").cast("long").alias("n_words"),
        "used",
        when(is_candidate, array_join(masked_words, " "))
        .otherwise("")
        .alias("outline"),
    )


def _compute_idf(masked_df: DataFrame, vocabulary: set[str]) -> dict[str, int]:
    """Return each template word's IDF, scaled by 1000 and rounded so that sums are exact."""
    doc_words_df = masked_df.select(explode("used").alias("word"))
    doc_frequency = dict(doc_words_df.groupBy("word").count().collect())
    doc_count = masked_df.count()
    return {
        word: round(
            1000 * (1 + math.log((doc_count + 1) / (doc_frequency.get(word, 0) + 1)))
        )
        for word in vocabulary
    }


def _build_postings(
    template_index: int, template: LicenceTemplate, idf: Mapping[str, int]
) -> Iterator[dict]:
    words = _tokenize_string(template.text)
    offsets_by_idf = sorted(range(len(words)), key=lambda offset: -idf[words[offset]])
    anchors_by_offset = {
        offset: [] for offset in offsets_by_idf[: math.ceil(len(words) / 2)]
    }
    phrases = [_tokenize_string(phrase) for phrase in template.key_phrases] or [words]
    for phrase_index, phrase in enumerate(phrases):
        start = next(
            (pos for pos in range(len(words)) if words[pos:][: len(phrase)] == phrase),
            None,
        )
        if start is None or not phrase:
            raise InvalidOption(
                f"A key phrase of {template.label} is not part of its text."
            )
        offset = next(
            pos for pos in offsets_by_idf if start <= pos < start + len(phrase)
        )
        anchor = {"phrase": phrase_index, "lead": offset - start, "words": phrase}
        anchors_by_offset.setdefault(offset, []).append(anchor)
    for offset, anchors in anchors_by_offset.items():
        yield {
            "word": words[offset],
            "template": template_index,
            "label": template.label,
            "offset": offset,
            "weight": idf[words[offset]],
            "total_weight": sum(idf[words[pos]] for pos in anchors_by_offset),
            "n_phrases": len(phrases),
            "anchors": anchors,
        }


def _postings_to_df(spark: SparkSession, postings: Sequence[dict]) -> DataFrame:
    """Build a DataFrame from a JSON literal, as ``createDataFrame`` would start Python workers."""
    rows = from_json(lit(json.dumps(postings)), f"array<struct<{POSTING_SCHEMA}>>")
    return spark.range(1, numPartitions=1).select(inline(rows))


def _find_posting_hits(
    masked_df: DataFrame, indexed_words: set[str], context_size: int
) -> DataFrame:
    """Return one row per occurrence of an indexed word, with ``context_size`` words around it.

    A text with no occurrences gets a single row with null hit columns.
    """

    def build_hit(position: Column) -> Column:
        context = F.slice(
            "words", greatest(position - context_size, lit(0)) + 1, 2 * context_size
        )
        word = get("words", position)
        return struct(
            position.alias("place"), word.alias("word"), context.alias("context")
        )

    positions = transform(
        "words",
        lambda word, position: when(word.isin(*sorted(indexed_words)), position),
    )
    hits = transform(array_compact(positions), build_hit)
    tokenized_df = masked_df.withColumn("words", split("outline", " "))
    return tokenized_df.withColumn("hits", hits).select(
        "doc_id", "n_words", inline_outer("hits")
    )


def _verify_key_phrases(hits_df: DataFrame, context_size: int) -> DataFrame:
    """Keep only the anchors whose phrase matches the context, then drop the word data."""
    position_in_context = least(col("place"), lit(context_size))

    def phrase_matches(anchor: Column) -> Column:
        actual_words = F.slice(
            "context", position_in_context - anchor["lead"] + 1, size(anchor["words"])
        )
        return when(
            position_in_context >= anchor["lead"], actual_words == anchor["words"]
        )

    anchors = transform(
        F.filter("anchors", phrase_matches), lambda anchor: anchor.dropFields("words")
    )
    return hits_df.withColumn("anchors", anchors).drop("word", "context")


def _match_notices(hits_df: DataFrame, min_score: float, slack: int) -> DataFrame:
    """Score hits that imply the same template start and collect the matches per document."""
    start_window = (
        Window.partitionBy("doc_id", "template")
        .orderBy(col("place") - col("offset"))
        .rangeBetween(-slack, slack)
    )
    windowed_df = hits_df.repartition("doc_id").withColumns(
        {
            "found": collect_set(struct("offset", "weight")).over(start_window),
            "phrases": collect_set("anchors.phrase").over(start_window),
        }
    )
    score = aggregate("found.weight", lit(0.0), lambda acc, weight: acc + weight)
    score = score / col("total_weight")
    first_anchor = get(F.filter("anchors", lambda anchor: anchor["phrase"] == 0), 0)
    has_all_phrases = size(array_distinct(flatten("phrases"))) == col("n_phrases")
    start = col("place") - first_anchor["lead"]
    notice = when(
        first_anchor.isNotNull() & has_all_phrases & (score >= min_score),
        struct(
            start.cast("long").alias("start"), "template", "label", score.alias("score")
        ),
    )
    notices = sort_array(collect_list(notice))
    return windowed_df.groupBy("doc_id", "n_words").agg(notices.alias("notices"))
