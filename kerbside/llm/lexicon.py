"""Lexicon for the abuse grammar: built-in English cue words and insults learned from labels."""

import re
from collections import Counter
from collections.abc import Iterator
from functools import cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Row

from kerbside.functions.sql import to_aliased_columns
from kerbside.llm.batches import lengths_to_offsets, split_text_batches, to_utf8
from kerbside.llm.transducers import (
    INSULT,
    INTENSIFIER,
    INTENT,
    NEGATION,
    QUOTE,
    REPORTING,
    TARGET,
    VIOLENCE,
)
from kerbside.session import materialize

TOKEN_PATTERN = re.compile(r"""[^\W_]+(?:'[^\W_]+)?|["“”«»]""")

# English cue words, grouped by the grammar's token class.
_CUE_WORDS = {
    INSULT: """asshole bastard bitch cretin dimwit dumbass halfwit idiot idiotic idiots imbecile
        jackass loser losers moron moronic morons nitwit scum scumbag stupid""",
    INTENSIFIER: "absolute bloody complete damn fucking so such total utter utterly",
    VIOLENCE: "beat choke destroy hurt kill murder punch rape shoot stab strangle torture",
    INTENT: "going gonna i'll shall should wanna we'll will",
    TARGET: "he he's her him she she's them they they're u you you're your yourself",
    NEGATION: "ain't aren't can't don't hardly isn't never no nobody not wasn't won't wouldn't",
    REPORTING: "alleged called claimed claims quoted reported said says shouted told wrote yelled",
    QUOTE: '" “ ” « »',
}
ENGLISH_CUES = {
    word: cue for cue, words in _CUE_WORDS.items() for word in words.split()
}

_STEM_LENGTHS = range(3, 8)
_SATURATION_MATCHES = 5
# Penalise short stems, which are more likely to match benign words missing from the sample.
_STEM_RISK = 0.5
_CHUNK_BYTES = 2 << 20
# Minimum ratio of a candidate's frequency in toxic documents to its frequency in clean ones.
_MIN_LIFT = 5
# Minimum gain to learn a term, both as a count and as a fraction of the toxic documents.
_MIN_GAIN, _MIN_GAIN_SHARE = 1.5, 0.002
_TERM_SORT_ORDER = [
    ("gain", "descending"),
    ("shortfall", "ascending"),
    ("term", "ascending"),
]


def normalise(text: bytes) -> str:
    """Decode and lowercase the text, replacing curly apostrophes with straight ones."""
    return text.decode(errors="replace").lower().replace("’", "'")


def terms_of(word: str) -> list[str]:
    """Return the lexicon terms that match a word: the word itself and its ``*``-suffixed stems."""
    return [
        word,
        *(word[:length] + "*" for length in _STEM_LENGTHS if length < len(word)),
    ]


def learn_insults(sample: DataFrame) -> dict[str, float]:
    """Learn weighted words and stems that identify the ``toxic`` texts in a bounded sample.

    ``text_id`` must be unique. Each iteration greedily selects the term that covers the most
    uncovered toxic texts, so benign words in a heavily duplicated toxic text are not learned along
    with its insults. Spark scores all candidates in every iteration, and only the best is collected
    to the driver. A term's weight is its precision.
    """
    toxic_ids = np.sort(
        sample.filter("toxic").select("text_id").toArrow()["text_id"].to_numpy()
    )
    min_gain = max(_MIN_GAIN, _MIN_GAIN_SHARE * len(toxic_ids))
    # Every iteration scans all candidates, so coalesce them to run in a single wave of tasks.
    parallelism = sample.sparkSession.sparkContext.defaultParallelism
    candidates = materialize(
        _find_candidate_terms(sample, toxic_ids, min_gain)
    ).coalesce(parallelism)

    insults, uncovered = {}, np.ones(len(toxic_ids))
    while (
        best := _select_best_term(candidates, uncovered, set(insults))
    ) and best.gain >= min_gain:
        counts = np.array(best.counts)
        hits = _compute_match_strength(counts).sum()
        insults[best.term] = round(hits / (hits + best.false_alarms + 1), 6)
        matches = np.bincount(best.texts, counts, len(toxic_ids))
        uncovered = np.maximum(uncovered - matches / _SATURATION_MATCHES, 0)
    return insults


def _compute_match_strength(counts: np.ndarray) -> np.ndarray:
    """Convert per-text match counts to confidence scores between 0 and 1."""
    return 1 - 0.5**counts


def _find_candidate_terms(
    sample: DataFrame, toxic_ids: np.ndarray, min_gain: float
) -> DataFrame:
    """Return each candidate term with the toxic ``texts`` that contain it and its ``counts``.

    Gains never increase, so terms that start below ``min_gain`` can be pruned up front.
    """

    def count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            _count_term_occurrences(batch, toxic_ids)
            for batch in split_text_batches(batches, _CHUNK_BYTES)
        )

    n_toxic = len(toxic_ids)
    n_clean = sample.filter("NOT toxic").count()
    schema = "term string, misses bigint, false_alarms double, texts array<int>, counts array<int>"
    aggregations = to_aliased_columns(
        hits="sum(size(texts))",
        misses="sum(misses)",
        false_alarms="sum(false_alarms)",
        found="collect_list(IF(size(texts) > 0, struct(texts, counts), NULL))",
    )
    postings = to_aliased_columns(
        texts="flatten(found.texts)", counts="flatten(found.counts)"
    )
    return (
        sample.selectExpr("text_id", f"{to_utf8()} AS text", "toxic")
        .mapInArrow(count_terms, schema)
        .groupBy("term")
        .agg(*aggregations)
        .filter(f"hits > 1 AND hits * {n_clean} > {_MIN_LIFT} * misses * {n_toxic}")
        .filter(f"round(hits - false_alarms, 6) >= {min_gain}D")
        .select(
            "term",
            "false_alarms",
            *to_aliased_columns(shortfall="misses - hits"),
            *postings,
        )
    )


def _count_term_occurrences(
    batch: pa.RecordBatch, toxic_ids: np.ndarray
) -> pa.RecordBatch:
    """Compute each term's totals over the batch's clean texts and its count in each toxic text.

    Toxic texts are identified by their index in the sorted ``toxic_ids``.
    """
    cached_terms_of = cache(terms_of)
    tokenized = (
        TOKEN_PATTERN.findall(normalise(text)) for text in batch["text"].to_pylist()
    )
    counters = [
        Counter(chain.from_iterable(map(cached_terms_of, tokens)))
        for tokens in tokenized
    ]
    terms = pa.array(
        list(chain.from_iterable(counters)), pa.string()
    ).dictionary_encode()
    term_idx = terms.indices.to_numpy()
    n_terms = len(terms.dictionary)
    counts = np.fromiter(chain.from_iterable(map(Counter.values, counters)), np.int32)
    row_idx = np.repeat(np.arange(len(counters)), list(map(len, counters)))
    is_toxic = batch["toxic"].to_numpy(zero_copy_only=False)[row_idx]
    text_idx = np.searchsorted(toxic_ids, batch["text_id"].to_numpy()).astype(np.int32)[
        row_idx
    ]

    hits = np.flatnonzero(is_toxic)[np.argsort(term_idx[is_toxic], kind="stable")]
    offsets = pa.array(
        lengths_to_offsets(np.bincount(term_idx[hits], minlength=n_terms)), pa.int32()
    )
    # A single match is not enough to flag a clean text, so it carries only a small penalty.
    false_positives = np.bincount(
        term_idx, _compute_match_strength(counts) ** 3 * ~is_toxic, n_terms
    )
    return pa.record_batch(
        {
            "term": terms.dictionary,
            "misses": np.bincount(term_idx[~is_toxic], minlength=n_terms),
            "false_alarms": pa.array(false_positives, pa.float64()),
            "texts": pa.ListArray.from_arrays(offsets, text_idx[hits]),
            "counts": pa.ListArray.from_arrays(offsets, counts[hits]),
        }
    )


def _select_best_term(
    candidates: DataFrame, uncovered: np.ndarray, learned: set[str]
) -> Row | None:
    """Return the candidate with the highest ``gain`` that does not overlap a ``learned`` term.

    Two terms overlap if one matches every word that the other matches.
    """
    subsuming_terms = set(chain.from_iterable(map(terms_of, learned)))

    def select_best_per_batch(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            terms, term_idx = (
                batch["term"].to_pylist(),
                batch["texts"].value_parent_indices().to_numpy(),
            )
            text_idx, counts = (
                batch[name].flatten().to_numpy() for name in ("texts", "counts")
            )
            coverage = np.bincount(
                term_idx,
                _compute_match_strength(counts) * uncovered[text_idx],
                len(terms),
            )
            stem_discount = np.array(
                [1 - _STEM_RISK / len(t) if t.endswith("*") else 1 for t in terms]
            )
            gains = np.round(
                stem_discount * (coverage - batch["false_alarms"].to_numpy()), 6
            )
            scored = batch.append_column("gain", pa.array(gains))
            for idx in pc.sort_indices(scored, _TERM_SORT_ORDER).to_numpy().tolist():
                if terms[idx] not in subsuming_terms and learned.isdisjoint(
                    terms_of(terms[idx])
                ):
                    yield scored.take([idx])
                    break

    top_candidates = candidates.mapInArrow(
        select_best_per_batch, f"{candidates.schema.toDDL()}, gain double"
    )
    sort_cols, directions = zip(*_TERM_SORT_ORDER, strict=True)
    return top_candidates.orderBy(
        *sort_cols, ascending=[d == "ascending" for d in directions]
    ).first()
