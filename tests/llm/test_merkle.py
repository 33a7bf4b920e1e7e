"""Proofs against a tree that is built and walked in plain Python."""

import zlib
from hashlib import sha256

import pytest

from mealpath.llm.queries import tampering_found


def digest(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def leaf(row):
    return digest(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row))


def tree(leaves):
    """The top of a tree, and for each leaf what stands before and after its own digest on each level."""
    paths, owners = [[] for _ in leaves], [[i] for i in range(len(leaves))]
    while len(leaves) > 1:
        runs = range(0, len(leaves), 16)
        for i in range(len(leaves)):
            run = i - i % 16
            for owner in owners[i]:
                paths[owner].append(("".join(leaves[run:i]), "".join(leaves[i + 1:run + 16])))
        leaves, owners = [digest(*leaves[i:i + 16]) for i in runs], [sum(owners[i:i + 16], []) for i in runs]
    return leaves[0], paths


def expected(rows):
    groups = {}
    for row in sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, leaf(r))):
        groups.setdefault(row[1], []).append(row)
    names = sorted(groups, key=lambda s: (s is not None, (s or "").encode()))
    trees = [tree([leaf(r) for r in groups[name]]) for name in names]
    root, tops = tree([top for top, _ in trees])
    out = []
    for name, (top, paths), upper in zip(names, trees, tops):
        for row, path in zip(groups[name], paths):
            path, tampered = path + upper, row
            if row[0] is not None and zlib.crc32(str(row[0]).encode()) % 5 == 0 and row[4] is not None:
                tampered = (*row[:4], "".join(c.lower() if "A" <= c <= "Z" else c for c in row[4]))
            folded = leaf(tampered)
            for before, after in path:
                folded = digest(before, folded, after)
            out.append((row[0], leaf(row), top, root, digest(*(a + b for a, b in path)), folded, folded == root))
    return out


def check(spark, tmp_path, rows):
    """Made-up documents, with a column whose name the operator uses itself."""
    docs = spark.createDataFrame([(*r, "clash") for r in rows], "doc_id long, source string, lang string, n_chars long, text string, place string")
    docs.repartition(5).write.parquet(str(tmp_path / "documents.parquet"))
    found = [tuple(r) for r in tampering_found(spark, str(tmp_path)).collect()]
    assert sorted(found, key=str) == sorted(expected(rows), key=str)
    return found


def test_proofs_equal_a_plain_tree(spark, tmp_path):
    sizes = {"blog": 300, None: 17, "été": 16, "z": 1, "a": 2, "": 33, **{f"s{i}": 1 for i in range(14)}}
    sources = [name for name, size in sizes.items() for _ in range(size)]
    rows = [(i * 7 % 1009, source, "en" if i % 3 else None, i, None if i % 11 == 0 else f"Text É{i} " * (i % 5)) for i, source in enumerate(sources)]
    found = check(spark, tmp_path, rows + [rows[5], rows[5], (None, "blog", None, None, None)])
    assert {row[-1] for row in found} == {True, False}


@pytest.mark.parametrize("rows", [[], [(1, "a", "en", 1, "x")], [(i, None, "en", 1, "X") for i in range(16)], [(i, str(i), "en", 1, "X") for i in range(3)]])
def test_small_datasets(spark, tmp_path, rows):
    if rows:
        check(spark, tmp_path, rows)
    else:
        spark.createDataFrame([], "doc_id long, source string, lang string, n_chars long, text string").write.parquet(str(tmp_path / "documents.parquet"))
        assert tampering_found(spark, str(tmp_path)).count() == 0
