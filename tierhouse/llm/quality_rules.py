"""Rule-based cleaning: remove lines that fail quality rules, then evaluate each document by how much was removed.

This is a single projection of built-in Spark functions. There is no shuffle, so no input can cause skew.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_join,
    coalesce,
    concat_ws,
    explode,
    flatten,
    get,
    greatest,
    least,
    length,
    lit,
    regexp_replace,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    translate,
    when,
    xxhash64,
)

from tierhouse.llm.columns import (
    has_word,
    let,
    text_or_empty,
    with_struct_fields,
    split_words,
)

SYMBOLS = "#*$%&|<>"
SENTENCE_MARKS = ".!?…。！？؟।"
# Separators between menu or breadcrumb entries.
MENU_SEPARATORS = "|>›•·"
# Common web page boilerplate phrases.
BOILERPLATE = (
    "all rights reserved",
    "back to top",
    "click here",
    "cookie policy",
    "enable javascript",
    "lorem ipsum",
    "privacy policy",
    "skip to content",
    "subscribe to our newsletter",
    "terms of service",
    "terms of use",
    "use cookies",
    "uses cookies",
)
REPEAT_NGRAM_SIZE = 5


@dataclass(frozen=True)
class QualityRules:
    """Line-level and document-level thresholds. Rates are relative to the line's word count."""

    max_symbol_rate: float = 0.5
    max_exclamation_rate: float = 0.5
    max_separator_rate: float = 0.15
    boilerplate: tuple[str, ...] = BOILERPLATE
    # Longer lines are treated as prose even if they contain a boilerplate phrase.
    max_boilerplate_words: int = 25
    max_lost_percent: int = 30
    min_words: int = 10
    max_repeat_percent: int = 20


def apply_quality_rules(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Add each document's cleaned text, quality metrics and pass/fail flags.

    Lines are split on ``\\n`` and words on ASCII whitespace. A non-blank line can fail these rules:

    - ``navigation``: it is a list of entries delimited by menu separators;
    - ``boilerplate``: it is short and contains a boilerplate phrase;
    - ``punctuation``: it has no sentence-ending punctuation, or too many symbols or exclamation marks.

    ``clean_text`` is the text without those lines. ``n_<rule>_lines`` counts them under the first rule
    they fail, and ``lost_share`` is the fraction of word characters removed.

    ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines`` (non-blank lines that duplicate an earlier one)
    and ``n_repeat_words`` (words covered by repeated 5-grams) are computed on the original text.
    ``base_failed`` flags too few words or too many repeated words. A document is ``kept`` unless it is
    flagged or loses more than ``max_lost_percent``; values exactly at a threshold pass. A null or empty text
    has all counts 0 and is not kept.
    """
    evaluated_lines = transform(
        split(text_or_empty(), "\n"), lambda line: _evaluate_line(line, rules)
    )
    # Wrap the report in a generator (explode) so that downstream filters do not recompute it.
    return with_struct_fields(
        docs,
        explode(
            array(
                let(evaluated_lines, lambda lines: _build_quality_report(lines, rules))
            )
        ),
    )


def _evaluate_line(line: Column, rules: QualityRules) -> Column:
    def build_result(parsed_line: Column) -> Column:
        words = parsed_line["words"]
        marks = parsed_line["marks"]

        def count_chars(characters: str) -> Column:
            return when(marks == "", 0).otherwise(
                length(marks) - length(translate(marks, characters, ""))
            )

        def exceeds_rate(characters: str, max_rate: float) -> Column:
            return count_chars(characters) > greatest(size(words) * max_rate, lit(1))

        phrase_pattern = "|".join(map(re.escape, rules.boilerplate)) or "(?!)"
        has_excess_marks = exceeds_rate(SYMBOLS, rules.max_symbol_rate) | exceeds_rate(
            "!", rules.max_exclamation_rate
        )
        failed_rule = (
            when(size(words) == 0, None)
            .when(exceeds_rate(MENU_SEPARATORS, rules.max_separator_rate), "navigation")
            .when(
                (size(words) <= rules.max_boilerplate_words)
                & line.rlike(f"(?iu){phrase_pattern}"),
                "boilerplate",
            )
            .when(has_excess_marks | ~line.rlike(f"[{SENTENCE_MARKS}]"), "punctuation")
        )
        return struct(
            line.alias("line"),
            words.alias("words"),
            count_chars(SYMBOLS).alias("symbols"),
            length(array_join(words, "")).alias("chars"),
            failed_rule.alias("failed"),
        )

    # Extract all the characters to be counted in a single scan. Most lines have none.
    extracted_marks = regexp_replace(
        line, f"[^{re.escape(SYMBOLS + MENU_SEPARATORS)}!]+", ""
    )
    return let(
        struct(split_words(line).alias("words"), extracted_marks.alias("marks")),
        build_result,
    )


def _array_sum(values: Column) -> Column:
    return aggregate(values, lit(0).cast("long"), lambda total, value: total + value)


def _build_quality_report(lines: Column, rules: QualityRules) -> Column:
    def build_report(counts: Column) -> Column:
        n_words, n_repeats, n_chars, n_removed_chars = (
            counts[name] for name in ("n_words", "repeats", "chars", "lost")
        )
        base_failed = (n_words < rules.min_words) | (
            100 * n_repeats > rules.max_repeat_percent * n_words
        )
        n_dup_lines = let(
            F.filter(lines["line"], has_word),
            lambda non_blank: size(non_blank) - size(array_distinct(non_blank)),
        )
        return struct(
            n_words.alias("n_words"),
            n_chars.alias("word_chars"),
            _array_sum(lines["symbols"]).alias("n_symbols"),
            n_dup_lines.cast("long").alias("n_dup_lines"),
            n_repeats.alias("n_repeat_words"),
            base_failed.alias("base_failed"),
            (
                ~base_failed
                & (100 * n_removed_chars <= rules.max_lost_percent * n_chars)
            ).alias("kept"),
            *(
                count_failed_lines(rule)
                for rule in ("punctuation", "navigation", "boilerplate")
            ),
            (n_removed_chars / greatest(n_chars, lit(1))).alias("lost_share"),
            concat_ws(
                "\n", F.filter(lines, lambda line: line["failed"].isNull())["line"]
            ).alias("clean_text"),
        )

    def count_failed_lines(rule: str) -> Column:
        return (
            size(F.filter(lines, lambda line: line["failed"] == rule))
            .cast("long")
            .alias(f"n_{rule}_lines")
        )

    counts = struct(
        _array_sum(transform(lines, lambda line: size(line["words"]))).alias("n_words"),
        let(flatten(lines["words"]), _count_repeated_ngram_words).alias("repeats"),
        _array_sum(lines["chars"]).alias("chars"),
        _array_sum(
            F.filter(lines, lambda line: line["failed"].isNotNull())["chars"]
        ).alias("lost"),
    )
    return let(counts, build_report)


def _count_repeated_ngram_words(words: Column) -> Column:
    """Count the words covered by repeated n-grams. Sorting by hash makes identical n-grams adjacent."""

    def get_ngram(start: Column) -> Column:
        return F.slice(words, start, REPEAT_NGRAM_SIZE)

    def ngrams_equal(left: Column, right: Column) -> Column:
        return when(
            left["hash"] == right["hash"],
            get_ngram(left["start"]) == get_ngram(right["start"]),
        )

    def find_repeated_starts(ordered: Column) -> Column:
        duplicates = F.filter(
            ordered,
            lambda entry, i: ngrams_equal(entry, get(ordered, i - 1))
            | ngrams_equal(entry, get(ordered, i + 1)),
        )
        return sort_array(duplicates["start"])

    def count_covered_words(starts: Column) -> Column:
        increments = transform(
            starts,
            lambda start, i: least(start - get(starts, i - 1), lit(REPEAT_NGRAM_SIZE)),
        )
        return _array_sum(increments)

    def count_repeated_words(hashes: Column) -> Column:
        entries = transform(
            hashes,
            lambda ngram_hash, i: struct(
                ngram_hash.alias("hash"), (i + 1).alias("start")
            ),
        )
        has_duplicates = size(array_distinct(hashes)) < size(hashes)
        return when(
            has_duplicates,
            let(let(sort_array(entries), find_repeated_starts), count_covered_words),
        )

    starts = sequence(lit(1), size(words) - REPEAT_NGRAM_SIZE + 1)
    hashes = transform(starts, lambda start: xxhash64(get_ngram(start)))
    return coalesce(
        when(size(words) > REPEAT_NGRAM_SIZE, let(hashes, count_repeated_words)), lit(0)
    )
