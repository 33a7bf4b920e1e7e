"""Benchmark search, boosted trees and unigram counts, each against a slow and plain version; and odd tables."""

import base64
import random

import numpy as np
import regex

from mealpath.llm import boosted_trees, decontamination, quality, secret_scan, unigram_counts
from mealpath.llm.pretokens import PATTERN, read_ranks


def least_distance(item, text):
    """The least edit distance of the item to any part of the text, from the whole table."""
    row = [0] * (len(text) + 1)
    for i, letter in enumerate(item, 1):
        above, row = row, [i]
        for j, other in enumerate(text, 1):
            row.append(min(above[j - 1] + (letter != other), above[j] + 1, row[-1] + 1))
    return min(row)


def edited(draw, text, edits):
    for _ in range(edits):
        at = draw.randrange(len(text) or 1)
        text = text[:at] + draw.choice(["", draw.choice("abé"), text[at:at + 1] + "b"]) + text[at + 1:]
    return text


def test_benchmark_search_equals_the_distance_table(spark):
    draw = random.Random(5)
    # Few letters, so that pieces of an item also turn up where the item is not.
    items = [(k, "".join(draw.choice("ab cé") for _ in range(draw.randint(1, 60)))) for k in range(25)]
    texts = []
    for i in range(150):
        around = ["".join(draw.choice("ab cé") for _ in range(draw.randint(0, 40))) for _ in range(2)]
        texts.append((i, around[0] + edited(draw, draw.choice(items)[1], draw.randint(0, 7)) + around[1]))
    texts += [(None, items[24][1]), (1000, None), (1001, ""), (1002, "abc " * 5000 + items[24][1])]
    docs = spark.createDataFrame([(i, t, "clash", "clash") for i, t in texts], "doc_id long, text string, id string, item string")
    found = sorted(((r.doc_id, r.item_id, r.edits) for r in decontamination.benchmark_matches(
        docs, spark.createDataFrame(items, "item_id long, text string")).collect()), key=str)
    expected = []
    for i, text in texts[:-1]:
        for k, item in items:
            distance = least_distance(item.encode(), (text or "").encode())
            if distance <= len(item.encode()) // decontamination.BYTES_PER_EDIT:
                expected.append((i, k, distance))
    assert [f for f in found if f[0] != 1002] == sorted(expected, key=str)
    assert (1002, 24, 0) in found


def test_trees_predict_as_a_plain_walk():
    draw = np.random.default_rng(2)
    rows = draw.integers(0, 6, (400, 5)).astype(np.float32)
    model = boosted_trees.fit(rows, (rows[:, 0] + rows[:, 3] > 5).astype(float), trees=12, depth=3)
    assert len(model.feature) == 12

    def walk(row):
        total = model.base
        for feature, limit, value in zip(model.feature, model.limit, model.value):
            node = 0
            while node < len(feature):
                node = 2 * node + (2 if row[feature[node]] > limit[node] else 1)
            total += value[node - len(feature)]
        return 1 / (1 + np.exp(-total))

    assert np.allclose(model.predict(rows), [walk(row) for row in rows])


def best_cut(piece, scores):
    best = [(0.0, 0)]
    for end in range(1, len(piece) + 1):
        best.append(max(((best[start][0] + scores[piece[start:end]], best[start][1] + 1) for start in range(end) if piece[start:end] in scores),
                        key=lambda cut: cut[0]))
    return best[-1][1]


def test_unigram_counts_of_whole_texts(spark, docs, texts, no_docs, tmp_path):
    words = [bytes([b]) for b in range(256)] + [b"th", b" the", b" th", b"ing", b"ore", b" stone", b"one", b"!!", "é".encode(), b"ha", b" ha"]
    path = tmp_path / "vocabulary"
    path.write_bytes(b"".join(base64.b64encode(w) + b" %d\n" % rank for rank, w in enumerate(words)))
    scores = unigram_counts.rank_scores(read_ranks(str(path)))
    expected = {}
    for i, text in texts:
        pieces = regex.findall(PATTERN, text or "")
        expected[i] = (len(pieces), sum(best_cut(piece.encode(), scores) for piece in pieces))
    found = {r.doc_id: (r.n_pretokens, r.n_tokens) for r in unigram_counts.text_token_counts(docs, str(path)).collect()}
    assert found == expected
    assert unigram_counts.text_token_counts(no_docs, str(path)).count() == 0


def test_null_ids_and_empty_tables(spark, no_docs):
    rows = spark.createDataFrame([(None, "token: abcdefghijkl0123", "clash"), (None, None, "clash"), (2, "x " * 60_000, "clash")],
                                 "doc_id long, text string, id string")  # a secret made up for this test
    assert sorted((r.doc_id or 0, r.n_assign) for r in secret_scan.secret_findings(rows).collect()) == [(0, 0), (0, 1), (2, 0)]
    assert secret_scan.secret_findings(no_docs).count() == 0
    labels = spark.createDataFrame([(None, 1), (2, 0), (2, None)], "doc_id long, quality int")
    assert sorted(r.doc_id or 0 for r in quality.quality_scores(rows, labels).collect()) == [0, 0, 2]
    assert quality.quality_scores(no_docs, labels).count() == 0
    items = spark.createDataFrame([(None, "a passage of some length that nobody wrote")], "item_id long, text string")
    assert decontamination.benchmark_matches(no_docs, items).count() == 0
    assert decontamination.benchmark_matches(rows, items.limit(0)).count() == 0
