"""Removal of repeats and linking of near duplicates, against brute force."""

import hashlib
import re
from collections import Counter

import numpy as np
import pytest

from mealpath.llm import near_duplicates, repeated_bytes, repeated_passages
from mealpath.llm.super_kmers import runs
from mealpath.llm.texts import BYTE_CODES


def split(text):
    return re.findall(r"[^\x20\x09-\x0d]+", text or "")


def sha(data):
    return hashlib.sha256(data).hexdigest()


def uncovered(size, marked, window):
    away = {k for at in marked for k in range(at, at + window)}
    return [k for k in range(size) if k not in away]


def test_passages_of_earlier_documents_go(docs, texts):
    first = {}
    for i, text in texts:
        words = split(text)
        for k in range(len(words) - 49):
            first.setdefault(tuple(words[k:k + 50]), i)
    want = {}
    for i, text in texts:
        words = split(text)
        keep = uncovered(len(words), [k for k in range(len(words) - 49) if first[tuple(words[k:k + 50])] < i], 50)
        want[i] = (len(words), len(words) - len(keep), sha(" ".join(words[k] for k in keep).encode()))
    assert {r[0]: tuple(r[1:]) for r in repeated_passages.passage_removals(docs).collect()} == want
    assert sum(removed > 0 for _, removed, _ in want.values()) > 10


@pytest.mark.parametrize("bucket_runs", [repeated_bytes.BUCKET_RUNS, 2])
def test_repeated_bytes_go_everywhere(docs, texts, monkeypatch, bucket_runs):
    monkeypatch.setattr(repeated_bytes, "BUCKET_RUNS", bucket_runs)
    data = {i: (text or "").encode() for i, text in texts}
    seen = Counter(d[k:k + 400] for d in data.values() for k in range(len(d) - 399))
    want = {}
    for i, d in data.items():
        keep = uncovered(len(d), [k for k in range(len(d) - 399) if seen[d[k:k + 400]] > 1], 400)
        away = sorted(set(range(len(d))) - set(keep))
        spans = sum(k == 0 or away[k - 1] != a - 1 for k, a in enumerate(away))
        want[i] = (len(d), len(away), spans, sha(bytes(d[k] for k in keep)))
    assert {r[0]: tuple(r[1:]) for r in repeated_bytes.byte_removals(docs).collect()} == want


def test_equal_strings_of_a_text_lie_in_different_runs():
    """Random bytes with a stretch that repeats itself, at places around the 65,536th byte."""
    draw = np.random.default_rng(2)
    for before in range(64_800, 65_600, 40):
        phrase = draw.integers(0, 256, 150, np.uint8)
        text = np.concatenate((draw.integers(0, 256, before, np.uint8), np.tile(phrase, 5)[:600], draw.integers(0, 256, 900, np.uint8)))
        starts, count, _, _ = runs(BYTE_CODES[text], np.array([0, len(text)]), 400, 96, apart=True)
        run = np.repeat(np.arange(len(starts)), count)
        assert len(run) == len(text) - 399 and count.max() <= 305
        assert (run[before:before + 51] != run[before + 150:before + 201]).all()


def test_near_duplicates_are_linked(docs, texts):
    sets = {}
    for i, text in texts:
        words = split(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets[i] = {tuple(words[k:k + 5]) for k in range(max(1, len(words) - 4))} if words else set()
    root = {i: i for i in sets}
    for a in sets:
        for b in sets:
            if sets[a] and sets[b] and root[a] != root[b] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                low, high = sorted((root[a], root[b]))
                root = {i: low if r == high else r for i, r in root.items()}
    found = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in near_duplicates.near_duplicates(docs).collect()}
    assert found == {i: (len(s), root[i], root[i] == i) for i, s in sets.items()}


def test_empty_tables(no_docs):
    assert repeated_passages.passage_removals(no_docs).count() == 0
    assert repeated_bytes.byte_removals(no_docs).count() == 0
    assert near_duplicates.near_duplicates(no_docs).count() == 0
