"""Disguised words are restored and scored as the words that they stand for."""

from collections import Counter

import pytest

from tillhouse.llm import toxicity


@pytest.fixture(scope="module")
def restorer(spark):
    # Made-up text that gives the letter statistics.
    docs = spark.createDataFrame([("you stupid idiot as the ass of a bastard is to kill it and a good loser is as good " * 20,)], "text string")
    return toxicity.Restorer({r.code: r.n for r in toxicity.letter_counts(docs, "text").collect()})


# Spellings made up for the test.
@pytest.mark.parametrize(("written", "meant"), [
    ("i_d_i_o_t", "idiot"), ("i.d.i.o.t", "idiot"), ("stu-pid", "stupid"), ("st_upid", "stupid"), ("stuupid", "stupid"), ("stuuupid", "stupid"),
    ("8astard", "bastard"), ("a$$", "ass"), ("a-s-s", "ass"), ("k1ll", "kill"), ("id!ot", "idiot"), ("idiot!", "idiot"), ("1d10t!!", "idiot"), ("(lo5er)", "loser")])
def test_each_disguise_is_restored(restorer, written, meant):
    assert meant + "$" in restorer.features(written)


@pytest.mark.parametrize("written", ["455", "4.55", "$455", "good", "as"])
def test_numbers_and_plain_words_stay(restorer, written):
    assert written + "$" in restorer.features(written)
    assert "ass$" not in restorer.features(written)


def test_disguised_words_score_as_plain_ones(spark, restorer):
    model = toxicity.ToxicityModel(restorer, Counter({"idiot$": 0.9}), 0.1)
    docs = spark.createDataFrame([("an i_d_i_o_t here",), ("an idea here",), (None,)], "text string")
    assert [r.score for r in model.score(docs, "text").collect()] == [0.9, 0.1, 0.1]
