"""Ranked search against scoring every document for every query in plain Python."""

import math
import re
from collections import Counter

import pytest

from mealpath.llm import lexical_search
from mealpath.llm.queries import benchmark_ranking

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def expected(texts, items, size):
    bags = {i: Counter(terms(text)) for i, text in texts}
    n_texts, n_terms = sum(map(bool, bags.values())), sum(b.total() for b in bags.values())
    holding = Counter(t for b in bags.values() for t in b)
    out = set()
    for item, text in items:
        scores = []
        for i, bag in bags.items():
            m = 50 + (50 * bag.total() * n_texts) // max(n_terms, 1)
            score = sum(math.floor(1000 * math.log((2 * n_texts + 2) / (2 * holding[t] + 1))) * ((1_000_000_000 * bag[t]) // (1000 * bag[t] + 20 * m))
                        for t in set(terms(text)) if bag[t])
            if score > 0:
                scores.append((-score, i))
        out |= {(item, rank, i, -score) for rank, (score, i) in enumerate(sorted(scores)[:size], 1)}
    return out


@pytest.mark.parametrize("shard, leaf, group", [(lexical_search.SHARD_DOCS, 0, 10), (7, 2, lexical_search.QUERY_TERMS), (lexical_search.SHARD_DOCS, 128, 1 << 18)])
def test_ranking_equals_brute_force(spark, docs, texts, tmp_path, monkeypatch, shard, leaf, group):
    for name, value in (("SHARD_DOCS", shard), ("LEAF", leaf), ("STEP", 3), ("QUERY_TERMS", group)):
        monkeypatch.setattr(lexical_search, name, value)
    items = [(i, text and text[:150]) for i, text in texts[::4]] + [(-1, None), (-2, "--"), (-3, "edited EDITED lake\tunseen"), (-4, "中文 é")]
    lexical_search.write_index(docs, str(tmp_path / "index"))
    asked = spark.createDataFrame([(*item, "clash") for item in items], "item_id long, text string, terms string")
    found = lexical_search.rank_documents(spark, str(tmp_path / "index"), asked, size=5)
    assert {(r.item_id, r.rank, r.doc_id, r.score) for r in found.collect()} == expected(texts, items, 5)


def test_given_documents(spark, small_root):
    documents, items = ([tuple(r) for r in spark.read.parquet(f"{small_root}/{name}.parquet").select(key, "text").collect()]
                        for name, key in (("documents", "doc_id"), ("benchmark", "item_id")))
    assert {tuple(r) for r in benchmark_ranking(spark, small_root).collect()} == expected(documents, items, 50)


def test_odd_tables(spark, no_docs, tmp_path):
    items = spark.createDataFrame([(1, "a")], "item_id long, text string")
    lexical_search.write_index(no_docs, str(tmp_path / "none"))
    assert lexical_search.rank_documents(spark, str(tmp_path / "none"), items).count() == 0
    odd = spark.createDataFrame([(None, "a b"), (2, "a b"), (2, "a b"), (3, None), (4, "c d e")], "doc_id long, text string")
    lexical_search.write_index(odd, str(tmp_path / "odd"))
    found = lexical_search.rank_documents(spark, str(tmp_path / "odd"), items).orderBy("rank").collect()
    assert [(r.rank, r.doc_id) for r in found] == [(1, 2), (2, 2), (3, None)]
    assert lexical_search.rank_documents(spark, str(tmp_path / "odd"), items.limit(0)).count() == 0
