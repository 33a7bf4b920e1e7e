"""How many tokens texts have under a unigram vocabulary.

Of all ways to cut a pre-token into tokens, the one with the best sum of
scores counts. The best score up to a byte depends only on the bytes before
it, so pre-tokens that begin alike share that work: the distinct pre-tokens
of a block, sorted, are a depth-first walk through their trie, and each
carries on from the scores of the prefix that it shares with the one before.
Only the current branch of the trie is held.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mealpath.llm.pretokens import character_classes, hash_pretokens, read_ranks, split
from mealpath.llm.texts import blocks

BLOCK = 1 << 22


def rank_scores(ranks: dict[bytes, int]) -> dict[bytes, float]:
    """A token's log probability by Zipf's law, from its rank in the vocabulary."""
    total = math.log(sum(1 / (rank + 1) for rank in ranks.values()))
    return {token: -math.log(rank + 1) - total for token, rank in ranks.items()}


def count_tokens(pieces: list[bytes], scores: dict[bytes, float]) -> list[int]:
    """The number of tokens in the best cut of each of the sorted pieces. Of equal scores, the last token's longest wins."""
    longest, score_of = max(map(len, scores)), scores.get
    best, tokens = [0.0], [0]  # by depth in the trie: the score and number of tokens of the prefix that ends there
    counts, previous = [], b""
    for piece in pieces:
        shared, most = 0, min(len(piece), len(previous))
        while shared < most and piece[shared] == previous[shared]:
            shared += 1
        del best[shared + 1:], tokens[shared + 1:]
        for end in range(shared + 1, len(piece) + 1):
            top, number = -math.inf, 0
            for start in range(max(0, end - longest), end):
                score = score_of(piece[start:end])
                if score is not None and best[start] + score > top:
                    top, number = best[start] + score, tokens[start] + 1
            best.append(top)
            tokens.append(number)
        counts.append(tokens[-1])
        previous = piece
    return counts


def text_token_counts(docs: DataFrame, ranks_path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per text: its number of pre-tokens and of unigram tokens, over the whole text.

    A null or empty text has none of either. Repeated rows and null ids come
    back as they are. The vocabulary must hold every single byte.
    """
    spark = docs.sparkSession
    shared = spark.sparkContext.broadcast((rank_scores(read_ranks(ranks_path)), character_classes()))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scores, classes = shared.value
        for batch in batches:
            for block in blocks(batch.column(1), BLOCK):
                starts = split(block, classes)
                bounds = np.searchsorted(starts, block.offsets)
                _, example, same = np.unique(hash_pretokens(block, starts), return_index=True, return_inverse=True)
                data, ends = block.data.tobytes(), np.append(starts[1:], len(block.data))
                pieces = [data[a:b] for a, b in zip(starts[example].tolist(), ends[example].tolist())]
                order = sorted(range(len(pieces)), key=pieces.__getitem__)
                counts = np.zeros(len(pieces), np.int64)
                counts[order] = count_tokens([pieces[i] for i in order], scores)
                total = np.concatenate(([0], np.cumsum(counts[same])))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0)[block.first:block.first + len(block)], pa.array(np.diff(bounds)), pa.array(np.diff(total[bounds]))],
                    ["id", "n_pretokens", "n_tokens"])

    id_type = docs.schema[id_col].dataType.simpleString()
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    return rows.mapInArrow(count, f"id {id_type}, n_pretokens bigint, n_tokens bigint").withColumnRenamed("id", id_col)
