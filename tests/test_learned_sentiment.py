"""Word weights learned from ratings: by hand on a few comments, and against the word list on held-out ones."""

import math

from mealpath.operators.feedback import score_sentiment
from mealpath.operators.learned_sentiment import comment_terms, learned_polarity, term_weights
from mealpath.plans.feedback import learned_sentiment
from mealpath.sources.tables import scan_table

SCHEMA = "feedback_id BIGINT, rating INT, comment STRING"


def ranked_right(rows, score):
    """The share of pairs of a liked and a disliked comment that ``score`` puts in order; ties count half."""
    liked, disliked = ([r[score] for r in rows if r.rating in stars] for stars in ((4, 5), (1, 2)))
    return sum((a > b) + (a == b) / 2 for a in liked for b in disliked) / (len(liked) * len(disliked))


def test_weights_and_polarity_by_hand(spark):
    # Comments made up for this test.
    rows = [(1, 5, "Not bad"), (2, 1, "bad bad"), (3, 4, "good"), (4, 3, "bad good"), (5, None, "bad"), (6, 10, "bad"), (7, 2, None), (8, 1, " ")]
    feedback = spark.createDataFrame(rows, SCHEMA)
    weights = {r.term: r.weight for r in term_weights(feedback).collect()}
    good, bad = {"not": 1, "bad": 1, "not bad": 1, "good": 1}, {"bad": 1, "bad bad": 1}
    share = (4 + 1) / (4 + 2 + 2)
    expected = {t: math.log((good.get(t, 0) + 2 * share) / share) - math.log((bad.get(t, 0) + 2 * (1 - share)) / (1 - share)) for t in good | bad}
    assert weights.keys() == expected.keys() and all(math.isclose(weights[t], expected[t]) for t in expected)

    found = {r.feedback_id: r.polarity for r in learned_polarity(feedback, term_weights(feedback)).collect()}
    assert math.isclose(found[1], math.tanh((expected["not"] + expected["bad"] + expected["not bad"]) / 2))
    assert found[5] == found[6] and found[7] == found[8] == 0 and len(found) == len(rows)
    none = feedback.limit(0)
    assert term_weights(none).count() == 0
    assert {r.polarity for r in learned_polarity(feedback, term_weights(none)).collect()} == {0}


def test_terms_are_words_and_neighbours(spark):
    rows = spark.createDataFrame([("So so GOOD",), ("one",), ("",), (None,)], "comment STRING")
    assert [r[0] for r in rows.select(comment_terms()).collect()] == [["so", "good", "so so", "so good"], ["one"], [], []]


def test_beats_the_word_list_on_held_out_ratings(spark, root, tmp_path):
    learned = learned_sentiment(spark, root, str(tmp_path))
    listed = score_sentiment(scan_table(spark, root, "feedback", ["feedback_id", "comment"])).select("feedback_id", "comment", "polarity")
    rows = (learned.where("held_out").withColumnRenamed("polarity", "by_ratings").join(listed.withColumnRenamed("polarity", "by_list"), "feedback_id")
            .where("trim(comment) <> ''").collect())
    assert ranked_right(rows, "by_ratings") > max(0.9, ranked_right(rows, "by_list"))
