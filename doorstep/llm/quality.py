"""Line-level quality filtering: drop failing lines, then assess documents by the amount removed.

All checks run as a single expression over each document's text, so no shuffle is required.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_remove,
    concat_ws,
    exists,
    flatten,
    floor,
    get,
    greatest,
    length,
    lit,
    lower,
    regexp_count,
    rtrim,
    sequence,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    substr,
    transform,
    when,
)

from doorstep.functions import let
from doorstep.llm.frames import coalesce_to_empty, total, with_struct_fields

_SPACE = r"[\x20\x09-\x0D]"
_SYMBOL = r"[#*$%&|<>]"
_SENTENCE_END = r"[.!?…。！？؟।]|[:;]\s*$"
_NOISE = r"[#*$%&<>=~^!?]{2,}"
_SEPARATOR = r"[|•·]| [>»›/] "
_REPEAT_WINDOW = 3

# Menu, button and pagination labels. A line fails if it consists solely of one of these.
NAVIGATION_PHRASES = (
    "about us",
    "back to top",
    "contact us",
    "home",
    "log in",
    "log out",
    "menu",
    "next page",
    "previous page",
    "read more",
    "search",
    "share this",
    "sign in",
    "sign up",
    "skip to content",
)
# Footer, consent banner and placeholder phrases. A short line fails if it contains one.
BOILERPLATE_PHRASES = (
    "accept cookies",
    "all rights reserved",
    "cookie policy",
    "enable javascript",
    "lorem ipsum",
    "privacy policy",
    "subscribe to our newsletter",
    "terms of service",
    "terms of use",
    "use cookies",
    "uses cookies",
)


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for the line-level and document-level quality checks."""

    min_words: int = 50
    max_repeat_percent: int = 50
    """Maximum percentage of a document's words covered by repeated word trigrams."""
    max_lost_percent: int = 30
    """Maximum percentage of a document's characters in removed lines."""
    max_noise_per_word: float = 0.25
    max_separators_per_word: float = 0.2
    max_boilerplate_words: int = 30
    navigation_phrases: tuple[str, ...] = NAVIGATION_PHRASES
    boilerplate_phrases: tuple[str, ...] = BOILERPLATE_PHRASES


def assess_quality(docs: DataFrame, rules: QualityRules = QualityRules()) -> DataFrame:
    """Add the cleaned ``text``, pass/fail flags and the underlying quality metrics.

    A removed line is attributed to the first rule it fails; blank lines are always kept.

    - Navigation: the line is a row of links, or consists solely of a menu phrase.
    - Boilerplate: the line is short and contains a footer or consent phrase.
    - Punctuation: the line has too many symbol runs, or no sentence terminator in its second half.

    The added columns are ``clean_text``, ``lost_chars``, removed line counts per rule
    (``n_navigation_lines``, ``n_boilerplate_lines``, ``n_punctuation_lines``), and metrics on the
    original text: ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines`` and
    ``n_repeat_words``. ``base_failed`` is true if a document is too short or too repetitive.
    ``kept`` is true if it passes both checks and is within ``max_lost_percent``.

    Each row is evaluated independently and in full, ignoring its other columns. A value equal to a
    threshold passes. Null text is treated as empty, so it fails as too short. Existing columns with
    the same names as the added ones are overwritten.
    """

    def build_result(metrics: Column) -> Column:
        words, lines = metrics["words"], metrics["lines"]
        is_repetitive = (
            100 * words["n_repeat_words"] > rules.max_repeat_percent * words["n_words"]
        )
        base_failed = (words["n_words"] < rules.min_words) | is_repetitive
        within_loss_limit = (
            100 * lines["lost_chars"] <= rules.max_lost_percent * lines["all_chars"]
        )
        return struct(
            words["n_words"].alias("n_words"),
            words["word_chars"].alias("word_chars"),
            regexp_count(text, lit(_SYMBOL)).cast("long").alias("n_symbols"),
            lines["n_dup_lines"].alias("n_dup_lines"),
            words["n_repeat_words"].alias("n_repeat_words"),
            base_failed.alias("base_failed"),
            (~base_failed & within_loss_limit).alias("kept"),
            *[lines[name].alias(name) for name in _LINE_COUNTS.values()],
            lines["lost_chars"].alias("lost_chars"),
            lines["clean_text"].alias("clean_text"),
        )

    text = coalesce_to_empty("text")
    lines = transform(split(text, "\n"), lambda line: _evaluate_line(line, rules))
    return with_struct_fields(
        docs, let(let(lines, _compute_quality_metrics), build_result)
    )


_LINE_COUNTS = {
    rule: f"n_{rule}_lines" for rule in ("navigation", "boilerplate", "punctuation")
}


def _evaluate_line(line: Column, rules: QualityRules) -> Column:
    """Return a struct of the line's ``text``, ``words`` and the first rule it ``fails``, if any."""

    def count_matches(pattern: str) -> Column:
        return regexp_count(line, lit(pattern))

    def apply_rules(words: Column) -> Column:
        n_words = size(words)
        phrase = lower(array_join(words, " "))
        is_short = n_words <= rules.max_boilerplate_words
        is_menu = count_matches(_SEPARATOR) > rules.max_separators_per_word * n_words
        is_navigation_phrase = is_short & phrase.isin(*rules.navigation_phrases)
        boilerplate = lit(list(rules.boilerplate_phrases)).cast("array<string>")
        is_boilerplate = is_short & let(
            phrase, lambda p: exists(boilerplate, lambda b: p.contains(b))
        )
        second_half = substr(line, floor(length(rtrim(line)) / 2) + 1)
        is_unterminated = ~second_half.rlike(_SENTENCE_END)
        is_noisy = count_matches(_NOISE) > greatest(
            rules.max_noise_per_word * n_words, lit(1)
        )
        failed_rule = (
            when(n_words == 0, None)
            .when(is_menu | is_navigation_phrase, "navigation")
            .when(is_boilerplate, "boilerplate")
            .when(is_unterminated | is_noisy, "punctuation")
        )
        return struct(
            line.alias("text"), words.alias("words"), failed_rule.alias("fails")
        )

    return let(array_remove(split(line, _SPACE), ""), apply_rules)


def _compute_quality_metrics(lines: Column) -> Column:
    def count_chars(selected_lines: Column) -> Column:
        return total(transform(selected_lines["text"], lambda text: length(text)))

    def count_failures(rule: str) -> Column:
        return size(
            F.filter(lines["fails"], lambda failed_rule: failed_rule == rule)
        ).cast("long")

    non_blank = F.filter(lines, lambda line: size(line["words"]) > 0)["text"]
    valid_lines = F.filter(lines, lambda line: line["fails"].isNull())
    line_metrics = struct(
        (size(non_blank) - size(array_distinct(non_blank)))
        .cast("long")
        .alias("n_dup_lines"),
        *[count_failures(rule).alias(name) for rule, name in _LINE_COUNTS.items()],
        count_chars(lines).alias("all_chars"),
        count_chars(F.filter(lines, lambda line: line["fails"].isNotNull())).alias(
            "lost_chars"
        ),
        array_join(valid_lines["text"], "\n").alias("clean_text"),
    )
    word_metrics = let(flatten(lines["words"]), _compute_word_metrics)
    return struct(line_metrics.alias("lines"), word_metrics.alias("words"))


def _compute_word_metrics(words: Column) -> Column:
    return struct(
        size(words).cast("long").alias("n_words"),
        length(array_join(words, "")).cast("long").alias("word_chars"),
        _count_repeated_words(words).cast("long").alias("n_repeat_words"),
    )


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by an n-gram that occurs more than once.

    Sorting makes duplicate n-grams adjacent. The first pass sorts longs that pack each n-gram's
    hash (high bits) and position (low bits), leaving a few candidates. The second pass sorts the
    candidates by their words to rule out hash collisions.
    """

    def get_ngram(start: Column) -> list[Column]:
        return [words[start + offset] for offset in range(_REPEAT_WINDOW)]

    def find_duplicates(values: Column, key: Callable[[Column], Column]) -> Column:
        def is_duplicate(sorted_values: Column, value: Column, index: Column) -> Column:
            prev_key, next_key = (
                key(get(sorted_values, index + step)) for step in (-1, 1)
            )
            return (key(value) == prev_key) | (key(value) == next_key)

        return let(
            sort_array(values),
            lambda s: F.filter(s, lambda v, i: is_duplicate(s, v, i)),
        )

    def resolve_ngram(packed: Column) -> Column:
        start = packed.bitwiseAND(0x7FFFFFFF).cast("int")
        return struct(
            concat_ws(" ", *get_ngram(start)).alias("words"), start.alias("start")
        )

    starts = sequence(lit(0), size(words) - _REPEAT_WINDOW)
    packed = transform(
        starts, lambda i: shiftleft(F.hash(*get_ngram(i)).cast("long"), 32) + i
    )
    candidates = transform(
        find_duplicates(packed, lambda x: shiftright(x, 32)), resolve_ngram
    )
    repeat_starts = find_duplicates(candidates, lambda candidate: candidate["words"])[
        "start"
    ]
    covered = flatten(
        transform(repeat_starts, lambda i: sequence(i, i + _REPEAT_WINDOW - 1))
    )
    return when(size(words) < _REPEAT_WINDOW, 0).otherwise(
        size(array_distinct(covered))
    )
