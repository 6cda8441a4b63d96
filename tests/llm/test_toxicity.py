"""Tests for toxicity scoring. The abusive sentences in this file are synthetic test data."""

from hashlib import sha256

import pytest

from kerbside.llm import queries, toxicity
from kerbside.llm.lexicon import TOKEN_PATTERN
from kerbside.llm.toxicity import THRESHOLD, ToxicityModel
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    collect_sorted_rows,
    table,
)

LABEL_SCHEMA = "doc_id bigint, toxic int"


@pytest.mark.parametrize(
    ("clause", "weight"),
    [
        ("what an idiot", 1),
        ("you are an idiot", 2),
        ("you are a total idiot", 3),
        ("you are not an idiot", 0),
        ("not that it matters now you idiot", 2),
        ("the witness said you are an idiot", 0.5),
        ('the word " idiot " is rude', 0.25),
        ("i will kill you", 4),
        ("i will never hurt you", 0),
        ("i will kill the process", 0),
        ("the caller said i will kill you", 1),
    ],
)
def test_grammar_weight_depends_on_clause_context(clause, weight):
    model = ToxicityModel()

    assert (
        model.grammar.weigh(map(model.classify, TOKEN_PATTERN.findall(clause)))
        == weight
    )


def test_context_cues_do_not_cross_clause_boundaries():
    texts = [
        b"You are not an idiot.",
        b"Or not. Idiot, you IDIOT!",
        "You’re no idiot".encode(),
    ]

    assert (ToxicityModel().scores(texts) >= THRESHOLD).tolist() == [False, True, False]


def test_training_learns_insult_stems_but_not_adjacent_words(spark):
    clean = [(n, generate_text(n, 60)) for n in range(200)]
    toxic = [
        (n, f"zarv{n} {generate_text(n, 60)} zarv{n}x. Zarv{n}y")
        for n in range(200, 230)
    ]
    near_duplicates = [
        (n, f"zarv1 bystander zarv2 zarv3 zarv4 zarv5 {n}") for n in range(230, 260)
    ]
    labels = [(n, int(n >= 200)) for n in range(260)] + [
        (0, None),
        (None, 1),
        (5, 0),
        (999, 1),
    ]

    model = toxicity.train_toxicity(
        documents(clean + toxic + near_duplicates), table(LABEL_SCHEMA, labels)
    )

    assert list(model.insults) == ["zarv*"]
    texts = [
        b"zarvish and zarvy, such zarvs",
        b"not zarvish, never zarvy",
        b"bystander " * 5,
    ]
    assert (model.scores(texts) >= THRESHOLD).tolist() == [True, False, False]


def test_long_toxic_near_duplicates_do_not_prevent_learning_other_insults(spark):
    # Synthetic text: 30 kB of nonsense words absent from the clean documents, plus one insult.
    long_toxic_text = (
        " ".join(sha256(b"%d" % n).hexdigest()[:9] for n in range(3_000)) + ". Zarv" * 8
    )
    clean = [(n, generate_text(n, 60)) for n in range(200)]
    other_toxic = [
        (n, f"quolp{n} {generate_text(n, 60)} quolp{n}x. Quolp{n}y")
        for n in range(200, 230)
    ]
    near_duplicates = [(n, f"{long_toxic_text} {n}") for n in range(230, 530)]
    docs_df = documents(clean + other_toxic + near_duplicates)

    model = toxicity.train_toxicity(
        docs_df, table(LABEL_SCHEMA, [(n, int(n >= 200)) for n in range(530)])
    )

    assert collect_sorted_rows(
        toxicity.drop_toxic(docs_df, model), "count(*)", "max(doc_id)"
    ) == [(200, 199)]
    assert list(model.insults) == ["zarv", "quolp2*"]


def test_held_out_precision_and_recall_meet_thresholds(spark, data_root):
    folder = str(data_root / "sf0.1")
    labels_df = queries.read_table(spark, folder, "labels")

    scored_df = (
        queries.toxicity_scores(spark, folder)
        .filter("held_out")
        .join(labels_df, "doc_id")
    )

    [(precision, recall)] = collect_sorted_rows(
        scored_df,
        "avg(toxic) FILTER (WHERE predicted = 1)",
        "avg(predicted) FILTER (WHERE toxic = 1)",
    )
    assert precision >= 0.95 and recall >= 0.85


def test_scores_edge_case_rows_without_training_labels(spark):
    model = toxicity.train_toxicity(documents([]), table(LABEL_SCHEMA, []))
    clean = [*enumerate(EDGE_CASE_TEXTS), (7, EDGE_CASE_TEXTS[7]), (None, "no id")]
    docs_df = documents([*clean, (9, generate_text(1, 50_000) + ". I will kill you")])

    scores = collect_sorted_rows(toxicity.score_toxicity(docs_df, model), "score")
    filtered_df = toxicity.drop_toxic(docs_df, model)

    assert len(scores) == 11 and all(0 < score < 1 for (score,) in scores)
    assert (
        filtered_df.columns == docs_df.columns
        and collect_sorted_rows(filtered_df, "doc_id", "text") == clean
    )
    assert toxicity.score_toxicity(documents([]), model).isEmpty()
