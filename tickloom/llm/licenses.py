"""Licence scanning with a positional index of rare words, using built-in Spark functions.

Each template is indexed by its words with the highest inverse document frequency across templates. Every indexed word
in a document votes for the template start position it implies. When a position gets enough votes, the surrounding words
are checked for the template's key phrases. The index is a literal in the query plan, so scanning needs no shuffle.
"""

import json
from collections import Counter, defaultdict
from collections.abc import Sequence
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    array_intersect,
    array_join,
    col,
    concat,
    flatten,
    forall,
    from_json,
    get,
    greatest,
    lit,
    size,
    sort_array,
    struct,
    transform,
    translate,
    when,
)

from tickloom.llm.columns import PassthroughColumns, null_to_empty, split_at_spaces
from tickloom.llm.license_templates import TEMPLATES, LicenseTemplate
from tickloom.plans.frames import evaluate_once

INDEXED_WORDS = 8
MIN_MATCHING_POSTINGS = 3
# Maximum shift, in words, allowed for insertions and deletions in a notice.
POSITION_TOLERANCE = 8

# Words are runs of ASCII alphanumerics and non-ASCII characters. Lower-case ASCII letters and map separators to spaces.
_SEPARATORS = "".join(
    character for character in map(chr, range(128)) if not character.isalnum()
)
_NORMALIZATION_CHARS = ascii_uppercase + _SEPARATORS, ascii_lowercase + " " * len(
    _SEPARATORS
)
_INDEX_TYPE = "map<string, array<struct<template: int, position: int>>>"
_RULES_TYPE = "array<struct<label: string, words: array<string>, keys: array<string>, needed: int, slack: int>>"


def _tokenize(text: str) -> list[str]:
    return [
        word
        for word in text.translate(str.maketrans(*_NORMALIZATION_CHARS)).split(" ")
        if word
    ]


def _build_index(
    templates: Sequence[LicenseTemplate],
) -> tuple[dict[str, list[dict]], list[dict]]:
    """Build the postings list for each indexed word and the matching rule for each template."""
    tokenized = [_tokenize(template.text) for template in templates]
    if not tokenized or not all(tokenized):
        raise ValueError("there must be templates, and each must have words")
    doc_freq = Counter(word for words in tokenized for word in set(words))
    index, rules = defaultdict(list), []
    for template_id, (template, words) in enumerate(
        zip(templates, tokenized, strict=True)
    ):
        rarest = sorted(
            enumerate(words), key=lambda entry: (doc_freq[entry[1]], -len(entry[1]))
        )[:INDEXED_WORDS]
        for position, word in rarest:
            index[word].append({"template": template_id, "position": position})
        rules.append(
            {
                "label": template.label,
                "words": words,
                "keys": [
                    f" {' '.join(_tokenize(phrase))} "
                    for phrase in template.key_phrases or [template.text]
                ],
                "needed": min(MIN_MATCHING_POSTINGS, len(rarest)),
                "slack": POSITION_TOLERANCE if template.key_phrases else 0,
            }
        )
    return index, rules


def _generate_votes(words: Column, index: dict[str, list[dict]]) -> Column:
    """Return a sorted array of (`start`, `template`) votes, one per posting of each indexed word in the document."""
    postings = from_json(lit(json.dumps(index)), _INDEX_TYPE)
    positions = array_compact(
        transform(words, lambda word, pos: when(word.isin(list(index)), pos))
    )

    def get_votes_at(pos: Column) -> Column:
        return transform(
            postings[words[pos]],
            lambda posting: struct(
                (pos - posting.position).alias("start"),
                posting.template.alias("template"),
            ),
        )

    return sort_array(flatten(transform(positions, get_votes_at)))


def _select_candidates(votes: Column, rules: Column) -> Column:
    """Return the distinct votes that reach their template's minimum vote count."""

    def starts_qualifying_run(vote: Column, i: Column) -> Column:
        return ~vote.eqNullSafe(get(votes, i - 1)) & (
            vote == get(votes, i + rules[vote.template].needed - 1)
        )

    return F.filter(votes, starts_qualifying_run)


def _verify_candidate(vote: Column, words: Column, rules: Column) -> Column:
    """Return the match for a candidate vote, or null if a key phrase is missing from the surrounding words."""
    rule = rules[vote.template]
    window_start = greatest(vote.start - rule.slack, lit(0))
    window_words = F.slice(
        words,
        window_start + 1,
        vote.start + size(rule.words) + rule.slack - window_start,
    )
    window_text = concat(lit(" "), array_join(window_words, " "), lit(" "))
    match = struct(
        rule.label.alias("label"),
        vote.template.alias("template"),
        greatest(vote.start, lit(0)).cast("long").alias("start"),
        (
            size(array_intersect(rule.words, window_words))
            / size(array_distinct(rule.words))
        ).alias("score"),
    )
    return when(
        forall(rule["keys"], lambda phrase: window_text.contains(phrase)), match
    )


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] = TEMPLATES,
    *,
    text_col: str = "text",
) -> DataFrame:
    """Add `n_words` and `licenses`, an array of all matches in the full text, ordered by position.

    Each match has the template's `label` and index (`template`), a zero-based word offset (`start`), and the fraction
    of the template's distinct words found there (`score`). ASCII case, punctuation and line breaks are ignored.
    Overlapping templates all match, and an edited notice may match at multiple offsets.

    Null and empty texts have no words and no matches. All rows are preserved, including duplicates. Existing `n_words`
    and `licenses` columns are overwritten; other columns pass through.
    """
    index, rules = _build_index(templates)
    rule_table = from_json(lit(json.dumps(rules)), _RULES_TYPE)
    passthrough = PassthroughColumns(docs, text=null_to_empty(docs[text_col]))
    df = passthrough.rows.withColumn(
        "words",
        evaluate_once(split_at_spaces(translate("text", *_NORMALIZATION_CHARS))),
    )
    words = col("words")
    df = df.withColumn("votes", evaluate_once(_generate_votes(words, index)))
    matches = transform(
        _select_candidates(col("votes"), rule_table),
        lambda vote: _verify_candidate(vote, words, rule_table),
    )
    return passthrough.restore(
        df, n_words=size(words).cast("long"), licenses=array_compact(matches)
    )


def format_labels(matches: Column) -> Column:
    """Return the distinct match labels as a sorted, comma-separated string."""
    return array_join(sort_array(array_distinct(matches.label)), ",")
