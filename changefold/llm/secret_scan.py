"""Detect credentials in text using known regex patterns and entropy analysis.

The scan is a single projection of built-in functions, with no shuffle or Python UDFs.
"""

import math
import re
import string
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from changefold.llm.columns import let, running_totals, text_or_empty


@dataclass(frozen=True)
class SecretPattern:
    """A regex rule that reports the full match if ``group`` is at least ``min_length`` long."""

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 0


@dataclass(frozen=True)
class CharacterClass:
    """A rule flagging windows of ``alphabet`` with at least ``min_entropy`` bits per character."""

    kind: str
    alphabet: str
    min_entropy: float
    window: int = 20

    @property
    def candidates(self) -> SecretPattern:
        char_pattern = f"[{re.escape(self.alphabet)}]"
        return SecretPattern(self.kind, f"{char_pattern}{{{self.window},}}+")


SECRET_PATTERNS = (
    SecretPattern(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
        r"([A-Za-z0-9+/_.=-]+)",
        group=2,
        min_length=8,
    ),
    SecretPattern("access", "AKIA[A-Z0-9]{12,}+"),
    SecretPattern("hex", "[0-9a-f]{32,}+"),
)

# Random 20-character strings from these alphabets have about 3.35, 3.85 and 4.05 bits of entropy
# per character, respectively.
CHARACTER_CLASSES = (
    CharacterClass("entropy_hex", string.hexdigits, 3.0),
    CharacterClass("entropy_upper", string.ascii_uppercase + string.digits, 3.6),
    CharacterClass("entropy_mixed", string.ascii_letters + string.digits + "+/_-", 3.9),
)

# Candidates containing a match for any of these patterns are ignored, regardless of entropy.
ALLOW_LIST = (
    # Words, identifiers and numbers, alone or joined as in a path.
    r"\A[/_+-]*+(?:(?:(?:[A-Z]?+[a-z]{2,}+)++|[A-Z]++|[a-z]|[0-9]++)(?:[/_+-]++|\z))++\z",
    # UUIDs.
    r"\A\p{XDigit}{8}(?:-\p{XDigit}{4}){3}-\p{XDigit}{12}\z",
    # Placeholders and sequential characters.
    r"(?i)example|placeholder|changeme|xxxxxx|abcdefgh|01234567",
)

_SPANS_TYPE = "ARRAY<STRUCT<start: INT, end: INT>>"
_FIXED_POINT = 2**30


def scan_secrets(
    docs: DataFrame,
    patterns: Sequence[SecretPattern] = SECRET_PATTERNS,
    char_classes: Sequence[CharacterClass] = CHARACTER_CLASSES,
    allow_list: Sequence[str] = ALLOW_LIST,
) -> DataFrame:
    """Return doc_id and the detected ``spans``, an array of (kind, start, end), for each input row.

    Offsets are zero-based code point positions with exclusive ends. Spans are sorted by start, then
    by rule order; spans of different kinds may overlap. The allow list applies only to entropy
    rules. Each row is scanned independently and in full, so null ids and duplicate rows are
    preserved. Null or empty text has no spans, and empty input returns an empty DataFrame.
    """
    text = text_or_empty()
    rule_spans = [_pattern_spans(text, rule) for rule in patterns]
    rule_spans += [
        _entropy_spans(text, char_class, allow_list) for char_class in char_classes
    ]
    kinds = F.lit([rule.kind for rule in (*patterns, *char_classes)])

    def add_rank(rank: int, spans: Column) -> Column:
        rank_col = F.lit(rank).alias("rank")
        return F.transform(
            spans,
            lambda s: F.struct(s.start.alias("start"), rank_col, s.end.alias("end")),
        )

    sorted_spans = F.sort_array(
        F.concat(*(add_rank(rank, spans) for rank, spans in enumerate(rule_spans)))
    )
    spans = F.transform(
        sorted_spans,
        lambda s: F.struct(
            kinds[s.rank].alias("kind"), s.start.alias("start"), s.end.alias("end")
        ),
    )
    return docs.select("doc_id", spans.alias("spans"))


def _span(start: Column, end: Column) -> Column:
    return F.struct(start.alias("start"), end.alias("end"))


def _find_matches(text: Column, rule: SecretPattern) -> Column:
    """Return (value, start) for each match, using cumulative gap and match lengths as offsets."""

    def build_match(match: Column, end: Column) -> Column:
        return F.struct(match.alias("value"), (end - F.length(match)).alias("start"))

    def extract_group(match: Column) -> Column:
        return (
            F.regexp_extract(match, rule.pattern, rule.group) if rule.group else match
        )

    def add_offsets(matches: Column) -> Column:
        text_to_split = F.when(F.size(matches) > 0, text).otherwise("")
        gaps = F.slice(F.split(text_to_split, rule.pattern), 1, F.size(matches))
        lengths = F.zip_with(
            gaps, matches, lambda gap, match: F.length(gap) + F.length(match)
        )
        return F.zip_with(matches, running_totals(lengths), build_match)

    all_matches = let(F.regexp_extract_all(text, F.lit(rule.pattern), 0), add_offsets)
    return F.filter(
        all_matches, lambda m: F.length(extract_group(m.value)) >= rule.min_length
    )


def _pattern_spans(text: Column, rule: SecretPattern) -> Column:
    return F.transform(
        _find_matches(text, rule), lambda m: _span(m.start, m.start + F.length(m.value))
    )


def _entropy_spans(
    text: Column, char_class: CharacterClass, allow_list: Sequence[str]
) -> Column:
    candidates = _find_matches(text, char_class.candidates)
    if allow_list:
        allow_regex = "|".join(f"(?:{pattern})" for pattern in allow_list)
        candidates = F.filter(
            candidates, lambda candidate: ~candidate.value.rlike(allow_regex)
        )

    def scan_candidate(candidate: Column) -> Column:
        alphabet = F.lit(char_class.alphabet)
        symbols = F.transform(
            F.split(candidate.value, ""), lambda c: F.instr(alphabet, c) - 1
        )
        return let(
            symbols, lambda col: _scan_entropy_windows(col, candidate.start, char_class)
        )

    return F.flatten(F.transform(candidates, scan_candidate))


def _scan_entropy_windows(
    symbols: Column, offset: Column, char_class: CharacterClass
) -> Column:
    """Return the merged spans of a candidate's high-entropy sliding windows.

    A window of w symbols with counts c has entropy log2(w) - mass / w, where mass is the sum of
    c * log2(c). Each slide changes two counts and updates the mass with two table lookups. The mass
    is a fixed-point integer, which avoids floating-point drift on long candidates.
    """
    width = char_class.window
    terms = [
        round(count * math.log2(count or 1) * _FIXED_POINT)
        for count in range(width + 2)
    ]
    deltas = F.array(
        *(F.lit(curr - prev).cast("long") for prev, curr in zip(terms, terms[1:]))
    )
    max_mass = round(width * (math.log2(width) - char_class.min_entropy) * _FIXED_POINT)

    def flush_span(state: Column) -> Column:
        all_spans = F.array_append(
            state.spans, _span(offset + state.start, offset + state.end)
        )
        return F.when(state.end > 0, all_spans).otherwise(state.spans)

    def slide_window(state: Column, end: Column) -> Column:
        entering = symbols[end - 1]
        leaving = F.coalesce(F.get(symbols, end - 1 - width), F.lit(-1))
        counts = F.transform(
            state.counts,
            lambda n, s: n + (s == entering).cast("int") - (s == leaving).cast("int"),
        )
        loss = F.when(leaving >= 0, deltas[state.counts[leaving] - 1]).otherwise(0)
        change = F.when(entering == leaving, 0).otherwise(
            deltas[state.counts[entering]] - loss
        )
        mass = state.mass + change
        is_high_entropy = (end >= width) & (mass <= max_mass)
        is_new_span = is_high_entropy & (end - width > state.end)
        return F.struct(
            counts.alias("counts"),
            mass.alias("mass"),
            F.when(is_new_span, flush_span(state))
            .otherwise(state.spans)
            .alias("spans"),
            F.when(is_new_span, end - width).otherwise(state.start).alias("start"),
            F.when(is_high_entropy, end).otherwise(state.end).alias("end"),
        )

    initial_state = F.struct(
        F.array_repeat(F.lit(0), len(char_class.alphabet)).alias("counts"),
        F.lit(0).cast("long").alias("mass"),
        F.array().cast(_SPANS_TYPE).alias("spans"),
        F.lit(0).alias("start"),
        F.lit(0).alias("end"),
    )
    return F.aggregate(
        F.sequence(F.lit(1), F.size(symbols)), initial_state, slide_window, flush_span
    )
