"""The recurrent network's gradients, and what it learns. The insults are made up for the tests."""

import random

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import lit

from hazeline.llm import bigru, queries, toxicity
from hazeline.llm.toxicity_model import TrainingConfig, fit
from tests.compare import collect_sorted_rows
from tests.llm.texts import EDGE_CASE_TEXTS, generate_random_text, to_ragged

FAST_TRAINING_CONFIG = TrainingConfig(steps=60)


def insulting(seed, endings=("er", "ing", "ish", "ed")):
    rng = random.Random(seed)
    words = generate_random_text(seed, 90).split()
    for index in rng.sample(range(len(words)), 3):
        words[index] = "zorblax" + rng.choice(endings)
    return " ".join(words)


@pytest.fixture(scope="module")
def model():
    texts = [
        *map(insulting, range(40)),
        *[generate_random_text(seed, 90) for seed in range(40, 200)],
    ]
    return fit(to_ragged(texts), np.arange(200) < 40, FAST_TRAINING_CONFIG)


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    weights = {
        name: w.astype(float) for name, w in bigru.initial_weights(3, 2, rng).items()
    }
    inputs = rng.normal(size=(5, 3, 3))
    mask = np.arange(5)[:, None] < [5, 2, 4]

    def forward_and_pool(tape=None):
        return bigru.pool(bigru.forward(weights, inputs, tape), mask, np.array([2, 1]))

    means, output_grads = forward_and_pool(tape := [])
    weight_grads, input_grads = bigru.backward(weights, tape, output_grads)
    for values, expected in [
        (inputs, input_grads),
        *zip(weights.values(), weight_grads.values()),
    ]:
        for index in np.ndindex(values.shape):
            values[index] += 1e-7
            numerical_grad = (forward_and_pool()[0].sum() - means.sum()) / 1e-7
            values[index] -= 1e-7
            assert numerical_grad == pytest.approx(expected[index], abs=1e-5)


def test_character_features_generalize_to_unseen_insult_variants(model):
    unseen_texts = [insulting(seed, ["ian", "OUS!"]) for seed in range(300, 320)]
    assert (model.score(to_ragged(unseen_texts)) > 0.5).mean() >= 0.9
    assert (
        model.score(
            to_ragged([generate_random_text(seed, 90) for seed in range(400, 440)])
        )
        < 0.5
    ).all()


def test_detects_toxic_passage_at_start_or_end_of_long_text(model):
    clean = generate_random_text(1, 2000)
    toxic = " ".join(map(insulting, range(500, 510)))
    scores = model.score(to_ragged([f"{toxic} {clean}", f"{clean} {toxic}", clean]))
    assert (scores > 0.5).tolist() == [True, True, False]


def test_edge_case_scores_depend_only_on_text(corpus, model):
    texts = [
        *EDGE_CASE_TEXTS,
        generate_random_text(0, 50_000),
        insulting(1),
        insulting(1),
    ]
    docs = corpus(texts, [None] * len(texts), score="clash", predicted="clash")
    scored = toxicity.score(docs, model).collect()
    assert [row.score for row in scored[:3]] == [0, 0, 0]
    assert [row.score for row in scored] == pytest.approx(
        model.score(to_ragged(texts)), abs=1e-4
    )
    assert [row.predicted for row in scored[-3:]] == [0, 1, 1]
    assert toxicity.score(corpus([]), model).collect() == []


@pytest.mark.parametrize(("label", "predicted"), [(None, 0), (0, 0), (1, 1)])
def test_training_without_both_classes_gives_constant_predictions(
    corpus, label, predicted
):
    docs = corpus(["one", "two", "two", "three"], [1, 2, 2, None])
    model = toxicity.train(docs, docs.withColumn("toxic", lit(label).cast("int")))
    assert set(collect_sorted_rows(toxicity.score(docs, model), "predicted")) == {
        (predicted,)
    }


def test_query_is_accurate_on_held_out_labels(spark, snapshots):
    data_dir = snapshots / "sf0.1"
    scores = queries.recurrent_toxicity(spark, str(data_dir)).toPandas()
    assert len(scores) == pq.read_metadata(data_dir / "documents.parquet").num_rows
    held_out = scores[scores.held_out].merge(
        pq.read_table(data_dir / "labels.parquet").to_pandas()
    )
    assert held_out[held_out.toxic == 1].predicted.mean() > 0.85
    assert held_out[held_out.toxic == 0].predicted.mean() < 0.02
