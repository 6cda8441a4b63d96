"""Detect credentials in text using fixed patterns and formats inferred from examples.

The patterns match easily recognisable credentials. One automaton per label is learned from labelled
credentials, and every long token is then scored against those automata. This also detects keys
that are truncated or appear without an identifying name.
"""

import math
import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cache
from string import ascii_lowercase, ascii_uppercase, digits
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, inline

from kerbside.llm.automata import Automaton, infer_automaton
from kerbside.llm.batches import map_texts
from kerbside.llm.ordering import sample_by_hash
from kerbside.session import materialize

# Maps each kind to a regex whose last group is the credential, and that group's minimum length.
PATTERNS = {
    "assign": (
        r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?"""
        r"([A-Za-z0-9+/_.=-]+)",
        12,
    ),
    "access": (r"(AKIA[A-Z0-9]+)", 18),
    "hex": (r"([0-9a-f]{16,})", 16),
}
INFERRED = "inferred"
HARMLESS = "harmless"

_SECRET_KINDS = [*PATTERNS, INFERRED]
_ANY_PATTERN = "|".join(pattern for pattern, _ in PATTERNS.values())
_CANDIDATE_PATTERN = re.compile(r"[A-Za-z0-9+/_-]{12,}={0,2}")
_CHARACTER_CLASSES = tuple(
    map(set, (ascii_lowercase, ascii_uppercase, digits, "+/_-="))
)
_LENGTH_BITS = 5
_SPANS_TYPE = "array<struct<kind: string, start: bigint, end: bigint, format: string, score: double>>"


class Span(NamedTuple):
    """A secret at code points ``[start, end)``, with its most likely ``format`` and ``score``."""

    kind: str
    start: int
    end: int
    format: str | None
    score: float | None


@dataclass(frozen=True)
class SecretScanner:
    """A scanner with one automaton per format, one for harmless tokens, and a score threshold."""

    formats: dict[str, Automaton]
    harmless: Automaton
    min_score: float = 10.0

    def score(self, token: str) -> tuple[str | None, float | None]:
        """Return the most likely format and its log-likelihood ratio, in bits, against the better
        of two baselines: a harmless token, or random draws from the token's character classes.
        """
        if not self.formats:
            return None, None
        bits, label = min(
            (model.bits(token), label) for label, model in self.formats.items()
        )
        alphabet_size = sum(
            len(chars) for chars in _CHARACTER_CLASSES if not chars.isdisjoint(token)
        )
        random_bits = len(token) * math.log2(max(alphabet_size, 1)) + _LENGTH_BITS
        return label, min(self.harmless.bits(token), random_bits) - bits

    def scan(self, texts: list[bytes]) -> list[list[Span]]:
        """Return the secret spans in each text, sorted by start offset and then by kind."""
        score_fn = cache(self.score)
        return [
            self._spans(text, matches, score_fn)
            for text, matches in _find_pattern_matches(texts)
        ]

    def _spans(
        self, text: str, matches: list[tuple[str, re.Match]], score_fn: Callable
    ) -> list[Span]:
        spans = [
            Span(kind, *match.span(), *score_fn(match.groups()[-1]))
            for kind, match in matches
        ]
        for candidate in _find_unmatched_candidates(text, matches):
            label, bits = score_fn(candidate[0])
            if label is not None and bits >= self.min_score:
                spans.append(Span(INFERRED, *candidate.span(), label, bits))
        return sorted(
            spans, key=lambda span: (span.start, _SECRET_KINDS.index(span.kind))
        )


def label_credentials(docs: DataFrame) -> DataFrame:
    """Extract ``(label, value)`` training examples from ``docs``. Pattern matches are labelled by
    kind, and the other long tokens in the same documents are labelled ``HARMLESS``."""

    def extract_examples(texts: list[bytes]) -> list[list[tuple[str, str]]]:
        return [
            (
                [(kind, match.groups()[-1]) for kind, match in matches]
                + [
                    (HARMLESS, token[0])
                    for token in _find_unmatched_candidates(text, matches)
                ]
                if matches
                else []
            )
            for text, matches in _find_pattern_matches(texts)
        ]

    return docs.select(
        inline(
            map_texts(extract_examples, "array<struct<label: string, value: string>>")
        )
    )


def learn_formats(
    examples: DataFrame, max_examples: int = 1_000, max_length: int = 256
) -> SecretScanner:
    """Infer one automaton per label in ``examples``. Assumes a small number of labels.

    Each is fitted to at most ``max_examples`` distinct values of up to ``max_length`` characters.
    Null labels and values are ignored. With no examples, the scanner uses only the fixed patterns.
    """
    valid_examples = examples.filter(
        f"label IS NOT NULL AND length(value) <= {max_length}"
    )
    distinct_examples = materialize(valid_examples.select("label", "value").distinct())
    automata = {}
    for (label,) in sorted(distinct_examples.select("label").distinct().collect()):
        sample = sample_by_hash(
            distinct_examples.filter(col("label") == label), "value", max_examples
        )
        automata[label] = infer_automaton(row.value for row in sample.collect())
    harmless = automata.pop(HARMLESS, None) or infer_automaton([])
    return SecretScanner(automata, harmless)


def find_secrets(docs: DataFrame, scanner: SecretScanner) -> DataFrame:
    """Add a ``secrets`` column with all spans found in the text, empty for null or empty text.

    Matches of the same pattern never overlap, but matches of different patterns may. Inferred spans
    never overlap a pattern match. Requires no shuffle.
    """
    return docs.withColumn("secrets", map_texts(scanner.scan, _SPANS_TYPE))


def redact_secrets(
    docs: DataFrame, scanner: SecretScanner, marker: str = "[SECRET]"
) -> DataFrame:
    """Replace each secret, or run of overlapping secrets, with ``marker``. Texts without secrets,
    including nulls, are unchanged, and all rows and other columns are preserved."""

    def redact_texts(texts: list[bytes]) -> list[str | None]:
        return [
            (
                _redact_spans(text.decode(errors="replace"), spans, marker)
                if spans
                else None
            )
            for text, spans in zip(texts, scanner.scan(texts), strict=True)
        ]

    return docs.withColumn("text", coalesce(map_texts(redact_texts, "string"), "text"))


def _find_pattern_matches(
    texts: list[bytes],
) -> Iterator[tuple[str, list[tuple[str, re.Match]]]]:
    """Yield each text with its matches of sufficient length. A fast prefilter skips most scans."""
    match_mask = pc.match_substring_regex(
        pa.array(texts, pa.large_binary()), _ANY_PATTERN
    )
    for encoded, has_match in zip(texts, match_mask.to_pylist(), strict=True):
        text = encoded.decode(errors="replace")
        matches = [
            (kind, match)
            for kind, (pattern, min_length) in PATTERNS.items()
            if has_match
            for match in re.finditer(pattern, text, re.ASCII)
            if len(match.groups()[-1]) >= min_length
        ]
        yield text, matches


def _find_unmatched_candidates(
    text: str, matches: list[tuple[str, re.Match]]
) -> Iterator[re.Match]:
    """Yield the long candidate tokens that lie outside the pattern matches."""
    position = 0
    for start, end in sorted(match.span() for _, match in matches):
        yield from _CANDIDATE_PATTERN.finditer(text, position, start)
        position = max(position, end)
    yield from _CANDIDATE_PATTERN.finditer(text, position)


def _redact_spans(text: str, spans: list[Span], marker: str) -> str:
    parts, position = [], 0
    for span in spans:
        if span.start >= position:
            parts += [text[position : span.start], marker]
        position = max(position, span.end)
    return "".join(parts) + text[position:]
