"""Score toxicity by matching clauses against a weighted finite-state grammar.

A lexicon maps words to classes, each clause is run through the composed transducers, and the
clause weights of a text are converted to a probability calibrated on labelled data.
"""

import re
from collections.abc import Mapping
from dataclasses import dataclass, field, replace
from functools import cache

import ahocorasick
import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, monotonically_increasing_id

from kerbside.functions.sql import to_aliased_columns
from kerbside.llm.batches import map_texts
from kerbside.llm.lexicon import (
    ENGLISH_CUES,
    TOKEN_PATTERN,
    learn_insults,
    normalise,
    terms_of,
)
from kerbside.llm.ordering import sample_by_hash
from kerbside.llm.transducers import INSULT, VIOLENCE, WORD, Transducer, abuse_grammar
from kerbside.session import materialize

THRESHOLD = 0.7

_CLAUSE_END_PATTERN = re.compile(r"[.!?;\n]|, but ")
# Default coefficients when there are no labels, and the strength of L2 regularization towards them.
_PRIOR, _PRIOR_STRENGTH = (-4.0, 5.0, 0.0), 0.5
_NEWTON_STEPS = 100


@dataclass(frozen=True)
class ToxicityModel:
    """A toxicity classifier made of word classes (``cues``), learned weights for ``insults``, a
    ``grammar``, and ``coefficients`` for :meth:`features`. The defaults score English text without
    training."""

    cues: Mapping[str, int] = field(default_factory=ENGLISH_CUES.copy)
    insults: Mapping[str, float] = field(default_factory=dict)
    grammar: Transducer = field(default_factory=abuse_grammar)
    coefficients: tuple[float, ...] = _PRIOR

    def classify(self, word: str) -> tuple[int, float]:
        """Return the class and weight of a word."""
        if word in self.cues:
            return self.cues[word], 1.0
        weight = max(self.insults.get(term, 0.0) for term in terms_of(word))
        return (INSULT, weight) if weight else (WORD, 1.0)

    def features(self, texts: list[bytes]) -> np.ndarray:
        """Return one feature row per text: intercept, log1p of total clause weight, log1p of length.

        The length is in kilobytes, or zero if no clause matched. It lets a fitted model discount an
        incidental match in a long text.
        """
        classify = cache(self.classify)
        triggers = self._triggers()
        weights = np.zeros(len(texts))
        for i, text in enumerate(texts if len(triggers) else ()):
            for clause in _CLAUSE_END_PATTERN.split(normalise(text)):
                if any(triggers.iter(clause)):
                    weights[i] += self.grammar.weigh(
                        map(classify, TOKEN_PATTERN.findall(clause))
                    )
        kilobytes = np.array([len(text) for text in texts]) / 1_000 * (weights > 0)
        return np.column_stack(
            [np.ones(len(texts)), np.log1p(weights), np.log1p(kilobytes)]
        )

    def scores(self, texts: list[bytes]) -> np.ndarray:
        """Return the probability that each text is toxic."""
        return _sigmoid((self.features(texts) * self.coefficients).sum(axis=1))

    def _triggers(self) -> ahocorasick.Automaton:
        """Build an Aho-Corasick prefilter. Clauses with none of its terms have zero weight."""
        automaton = ahocorasick.Automaton()
        abusive_cues = [
            word
            for word, word_class in self.cues.items()
            if word_class in (INSULT, VIOLENCE)
        ]
        for term in (*abusive_cues, *self.insults):
            automaton.add_word(term.removesuffix("*"), True)
        automaton.make_automaton()
        return automaton


def train_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_rows: int = 20_000,
    cues: Mapping[str, int] = ENGLISH_CUES,
) -> ToxicityModel:
    """Learn insult weights and calibrate scores on at most ``max_rows`` labelled documents.

    ``labels`` has the columns ``doc_id`` and ``toxic`` (0 or 1). Null labels are ignored, a
    document with conflicting labels is treated as toxic, and duplicate texts count once. If there
    are no labels, the default model is returned.
    """
    doc_labels = (
        labels.filter("doc_id IS NOT NULL AND toxic IS NOT NULL")
        .groupBy("doc_id")
        .agg(*to_aliased_columns(toxic="bool_or(boolean(toxic))"))
    )
    sampled_labels = broadcast(sample_by_hash(doc_labels, "doc_id", max_rows))
    labelled_docs = docs.select("doc_id", "text").join(sampled_labels, "doc_id")
    texts = labelled_docs.select("text", "toxic").distinct()
    training_set = materialize(
        texts.withColumn("text_id", monotonically_increasing_id())
    )

    model = ToxicityModel(cues, learn_insults(training_set))
    features = map_texts(lambda texts: model.features(texts).tolist(), "array<double>")
    rows = sorted(training_set.select(features, "toxic").collect())
    if not rows:
        return model
    return replace(
        model,
        coefficients=_fit_logistic_regression(*map(np.array, zip(*rows, strict=True))),
    )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add a toxicity ``score`` from 0 to 1 for each row's full text, without a shuffle.

    The score depends only on the text. Null or empty texts score the same as texts with no matches.
    """
    return docs.withColumn("score", map_texts(model.scores, "double"))


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the rows that score below ``threshold``, unchanged."""
    return docs.filter(map_texts(model.scores, "double") < threshold)


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))


def _fit_logistic_regression(
    features: np.ndarray, labels: np.ndarray
) -> tuple[float, ...]:
    """Fit a logistic regression with clipped Newton steps, L2-regularized towards the prior."""
    coefficients = np.array(_PRIOR)
    for _ in range(_NEWTON_STEPS):
        scores = _sigmoid(features @ coefficients)
        gradient = features.T @ (scores - labels) + _PRIOR_STRENGTH * (
            coefficients - _PRIOR
        )
        hessian = (features.T * scores * (1 - scores)) @ features
        step = np.linalg.solve(
            hessian + _PRIOR_STRENGTH * np.eye(len(_PRIOR)), gradient
        )
        coefficients -= step / max(1.0, np.linalg.norm(step))
    return tuple(coefficients.round(6).tolist())
