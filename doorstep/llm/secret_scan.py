"""Detect credentials in text using known patterns and a randomness score.

Two character-level Markov chains are trained on labelled samples: one on random strings and one on
ordinary identifiers. A long token is flagged as a secret if it is much more likely under the
first. The scan is a single per-row expression, so it needs no shuffle.
"""

from __future__ import annotations

import math
import string
from collections import Counter
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    coalesce,
    col,
    concat,
    explode,
    get,
    greatest,
    instr,
    lit,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    zeroifnull,
    zip_with,
)

from doorstep.functions import constant, let
from doorstep.llm.frames import coalesce_to_empty, running, with_struct_fields

# This order breaks ties between spans with the same start.
SECRET_KINDS = ("assign", "access", "hex", "random")
# Credential patterns. The last group of each captures the secret and ends where the match ends.
_ASSIGNMENT_PATTERN = r"""(?i)(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
_MIN_ASSIGNED_VALUE_LENGTH = 8
_ACCESS_KEY_PATTERN = r"(AKIA[A-Z0-9]{12,})"
_HEX_KEY_PATTERN = r"([0-9a-f]{32,})"

# Token characters. State 0 is the start state, and the i-th character (1-based) maps to state i.
ALPHABET = string.ascii_lowercase + string.ascii_uppercase + string.digits + "+/_-"
_TOKEN_CHARACTER = "[A-Za-z0-9+/_-]"
_N_STATES = len(ALPHABET) + 1


@dataclass(frozen=True)
class RandomnessModel:
    """Holds log P(transition | random) - log P(transition | ordinary) for each state transition."""

    log_ratios: tuple[float, ...]

    def score(self, token: Column) -> Column:
        """Return a token's log-likelihood ratio in nats. Positive means more likely random."""
        lookup = constant(self.log_ratios, "array<double>")
        return aggregate(
            _encode_transitions(token),
            lit(0.0),
            lambda acc, transition: acc + lookup[transition],
        )


def train_model(samples: DataFrame, smoothing: float = 0.5) -> RandomnessModel:
    """Fit both Markov chains to ``sample`` strings labelled by ``is_random``.

    Spark counts the transitions; only the 2 * 67^2 counters are collected to the driver. Rows with
    a null are skipped. With no samples the chains are identical and every token scores 0.
    """
    transitions_df = samples.select(
        "is_random", explode(_encode_transitions(col("sample"))).alias("step")
    )
    counts = Counter(
        {
            row[:2]: row[2]
            for row in transitions_df.groupBy(*transitions_df.columns).count().collect()
        }
    )
    outgoing_counts: Counter = Counter()
    for (is_random, transition), count in counts.items():
        outgoing_counts[is_random, transition // _N_STATES] += count

    def log_prob(is_random: bool, transition: int) -> float:
        observed = counts[is_random, transition]
        total = outgoing_counts[is_random, transition // _N_STATES]
        return math.log((observed + smoothing) / (total + smoothing * _N_STATES))

    ratios = (
        log_prob(True, transition) - log_prob(False, transition)
        for transition in range(_N_STATES**2)
    )
    return RandomnessModel(tuple(round(ratio, 3) for ratio in ratios))


def find_secrets(
    docs: DataFrame,
    model: RandomnessModel,
    min_length: int = 20,
    min_log_ratio: float = 12.0,
    *,
    whole_assignments: bool = False,
) -> DataFrame:
    """Add ``secrets``: (``kind``, ``start``, ``end``) spans in ``text``, sorted by start and kind.

    Offsets are zero-based code points, and ends are exclusive. Spans of one kind never overlap.

    - ``assign``: a value of 8 or more characters assigned to a password, secret, token or API key.
      With ``whole_assignments`` the span starts at that name instead of at the value.
    - ``access``: a cloud access key id.
    - ``hex``: 32 or more lower-case hexadecimal digits.
    - ``random``: a token of ``min_length`` or more that scores at least ``min_log_ratio``.

    Each row is scanned independently and in full, so duplicate rows give duplicate results. Null
    and empty texts have no spans. An existing ``secrets`` column is replaced.
    """
    text = coalesce_to_empty("text")
    assignments = _find_match_spans(
        text, _ASSIGNMENT_PATTERN, whole_match=whole_assignments
    )
    tokens = _find_match_spans(
        text, f"(?<!{_TOKEN_CHARACTER})({_TOKEN_CHARACTER}{{{min_length},}}={{0,2}})"
    )
    spans_by_kind = [
        F.filter(
            assignments,
            lambda span: F.length(span["value"]) >= _MIN_ASSIGNED_VALUE_LENGTH,
        ),
        _find_match_spans(text, _ACCESS_KEY_PATTERN),
        _find_match_spans(text, _HEX_KEY_PATTERN),
        F.filter(tokens, lambda span: model.score(span["value"]) >= min_log_ratio),
    ]

    def build_sort_keys(kind_index: int) -> Column:
        return transform(
            spans_by_kind[kind_index],
            lambda span: array(span["start"], lit(kind_index), span["end"]),
        )

    def to_span_struct(sort_key: Column) -> Column:
        kind = lit(list(SECRET_KINDS))[sort_key[1]]
        return struct(
            kind.alias("kind"), sort_key[0].alias("start"), sort_key[2].alias("end")
        )

    sorted_keys = sort_array(concat(*map(build_sort_keys, range(len(SECRET_KINDS)))))
    return with_struct_fields(
        docs, struct(transform(sorted_keys, to_span_struct).alias("secrets"))
    )


def redact(text: Column, spans: Column, mask: str = "[SECRET]") -> Column:
    """Replace sorted spans with ``mask``, merging overlaps. Text with no spans is unchanged."""

    def apply_mask(characters: Column, max_ends: Column) -> Column:
        def get_gap(index: Column) -> Column:
            """Return the text before a span (or after the last); null if earlier spans overlap."""
            start = zeroifnull(get(max_ends, index - 1))
            end = coalesce(get(spans, index)["start"], size(characters))
            gap_chars = transform(sequence(start, end - 1), lambda i: characters[i])
            return when(start < end, array_join(gap_chars, "")).when(start == end, "")

        return array_join(transform(sequence(lit(0), size(spans)), get_gap), mask)

    # Index into a character array: substring rescans from the start, too slow for many spans.
    max_ends = running(spans["end"], greatest)
    redacted = let(
        split(text, ""), lambda c: let(max_ends, lambda ends: apply_mask(c, ends))
    )
    return when(size(spans) > 0, redacted).otherwise(text)


def _encode_transitions(token: Column) -> Column:
    """Encode each of a token's state transitions as ``state * _N_STATES + next_state``."""
    characters = regexp_extract_all(token, lit(_TOKEN_CHARACTER), 0)
    return let(
        transform(characters, lambda character: instr(lit(ALPHABET), character)),
        lambda s: transform(
            s, lambda next_state, i: zeroifnull(get(s, i - 1)) * _N_STATES + next_state
        ),
    )


def _find_match_spans(
    text: Column, pattern: str, *, whole_match: bool = False
) -> Column:
    """Return the ``start``, ``end`` and ``value`` of the pattern's single group for each match.

    Spark does not expose match offsets, so they are derived from the cumulative lengths of the
    matches and the gaps before them. With ``whole_match``, ``start`` is the start of the match.
    """

    def attach_length(match: Column, value: Column) -> Column:
        length = F.length(match if whole_match else value)
        return struct(length.alias("length"), value.alias("value"))

    def build_span(capture: Column, end: Column) -> Column:
        start = end - capture["length"]
        return struct(
            start.alias("start"), end.alias("end"), capture["value"].alias("value")
        )

    def locate_matches(values: Column) -> Column:
        gaps = F.slice(split(text, pattern), 1, size(values))
        matches = regexp_extract_all(text, lit(pattern), 0)
        lengths = zip_with(
            gaps, matches, lambda gap, match: F.length(gap) + F.length(match)
        )
        ends = running(lengths, lambda acc, length: acc + length)
        spans = zip_with(zip_with(matches, values, attach_length), ends, build_span)
        return when(size(values) > 0, spans).otherwise(array())

    return let(regexp_extract_all(text, lit(pattern), 1), locate_matches)
