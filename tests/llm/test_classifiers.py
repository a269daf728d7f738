import numpy as np
import pytest

from tessera.llm import ftrl, quality, toxicity
from tests.conftest import data_dir


def right_share(spark, scores, label):
    """Share of right predictions among labelled documents that training never saw."""
    labels = spark.read.parquet(f"{data_dir('sf0.01')}/labels.parquet").select("doc_id", label)
    rows = scores.where("held_out").join(labels.dropna().distinct(), "doc_id").toPandas()
    assert rows["score"].between(0, 1).all()
    return (rows["predicted"] == rows[label]).mean()


def test_held_out_quality(spark):
    assert right_share(spark, quality.quality_scores(spark, data_dir("sf0.01")), "quality") > 0.9


def test_held_out_toxicity(spark):
    assert right_share(spark, toxicity.toxicity_scores(spark, data_dir("sf0.01")), "toxic") > 0.9


def costs(spark, text):
    return toxicity.letter_costs(toxicity.letter_trigrams(spark.createDataFrame([(text,), (None,)], "text string")))


@pytest.mark.parametrize("kind", ["quality", "toxicity"])
def test_odd_rows(spark, kind):
    rows = [(1, None, "a"), (2, "", "b"), (3, "two words", "c"), (3, "two words", "c"), (None, "long " * 100_000, None)]
    docs = spark.createDataFrame(rows, "doc_id int, text string, score string")

    def scored(docs):
        if kind == "quality":
            return quality.score(docs, np.ones((1 << quality.BITS) + 1, np.float32))
        return toxicity.score(docs, np.ones((1 << toxicity.BITS) + 1, np.float32), costs(spark, "two long words"))

    got = scored(docs)
    assert got.columns == ["doc_id", "score"]
    by_row = [tuple(row) for row in got.collect()]
    assert [row[0] for row in by_row] == [1, 2, 3, 3, None]
    assert by_row[0][1] == by_row[1][1] == pytest.approx(1 / (1 + np.exp(-1)))
    assert by_row[2] == by_row[3]
    assert scored(docs.limit(0)).count() == 0


def test_disguised_spelling_is_restored(spark):
    # The sentence and its disguises are made up for the test.
    restore = toxicity.Restorer(costs(spark, "you are a total idiot and a loser " * 50))
    for written in ["1d10t", "i.d.i.o.t", "idiiiiot", "i d i o t", "IDI0T!!"]:
        assert "idiot" in restore(f"well {written} then"), written
    assert restore("plain words") == {"plain", "words"}


def test_symbols_at_the_edges_and_short_spaced_words_are_restored(spark):
    # The sentence and its disguises are made up for the test.
    restore = toxicity.Restorer(costs(spark, "you stupid idiot and dumbass asshole are a fat liar " * 50))
    written = {"$tupid": "stupid", "@sshole": "asshole", "!diot": "idiot", "dumba$$": "dumbass", "f a t": "fat", '"$tupid".': "stupid"}
    for disguise, word in written.items():
        assert word in restore(f"well {disguise} then"), disguise


def test_learner_separates_and_leaves_useless_features_at_zero():
    learner = ftrl.Leader(4, alpha=0.5, l1=0.5, l2=0.01)
    one = np.ones(2)
    for _ in range(50):
        learner.learn(np.array([0, 3]), one, 1)
        learner.learn(np.array([1, 3]), one, 0)
    weights = learner.weights()
    assert weights[0] > 1 and weights[1] < -1 and weights[2] == 0
