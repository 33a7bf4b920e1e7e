"""Secrets in texts, found by one automaton that holds all rules.

The rules are compiled, mirrored, into a single minimal automaton. One pass
over the bytes of a text, from its end to its start, then tells for every
byte which rules have a match that starts there. From each such start the
rule's own automaton follows the match to its end. Matches of one rule don't
overlap; those of different rules may.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import accumulate
from operator import getitem, itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mealpath.llm.automaton import Parser, compile_rules, linked
from mealpath.llm.texts import blocks


@dataclass(frozen=True)
class Rule:
    """A secret is ``head`` followed by a ``value`` of at least ``least`` characters.

    The leftmost, longest match counts; one whose value is too short is
    dropped, with all it covers. ``any_case`` holds for the letters of the head.
    """

    kind: str
    head: str
    value: str
    least: int = 1
    any_case: bool = False

    def trees(self) -> tuple[tuple, tuple]:
        head = Parser(self.head, self.any_case).parse()
        return head, ("cat", [head, Parser(self.value).parse()])


#: Runs of hexadecimal digits carry their least length in the pattern: nearly every word has a shorter one.
RULES = (
    Rule("assign", r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?""", r"[A-Za-z0-9+/_.=-]+", 12, True),
    Rule("access", "", r"AKIA[A-Z0-9]+", 18),
    Rule("hex", "", r"[0-9a-f]{16,}", 16),
    Rule("git_token", "", r"gh[opsur]_[A-Za-z0-9]+", 40),
    Rule("private_key", "", r"-----BEGIN [A-Z ]*PRIVATE KEY-----[A-Za-z0-9+/=\x20\x0a\x0d]+-----END [A-Z ]*PRIVATE KEY-----"),
)

MASK = itemgetter(256)


class Scanner:
    """Finds the matches of all rules in one text."""

    def __init__(self, rules: tuple[Rule, ...] = RULES):
        if len(rules) > 8:
            raise ValueError("one scanner holds up to 8 rules")
        self.rules = rules
        trees = [rule.trees() for rule in rules]
        self.starts = compile_rules([whole for _, whole in trees], anywhere=True, backwards=True)
        self.ends = [(compile_rules([head]), compile_rules([whole])) for head, whole in trees]

    def ready(self) -> Scanner:
        """Link the tables; done once in each task, as linked rows can't be sent."""
        self.first = linked(*self.starts)[0]
        self.follow = [(linked(*head)[0], linked(*whole)[0]) for head, whole in self.ends]
        return self

    def spans(self, data: bytes) -> list[tuple[int, int, int]]:
        """(start, rule number, end) of each secret, in bytes, sorted."""
        masks = bytes(map(MASK, accumulate(reversed(data), getitem, initial=self.first)))
        masks = np.frombuffer(masks, np.uint8)[:0:-1]
        if not masks.any():
            return []
        found = []
        for k, rule in enumerate(self.rules):
            head, whole = self.follow[k]
            at = 0
            for start in np.flatnonzero(masks & (1 << k)).tolist():
                if start >= at:
                    at = longest(whole, data, start)
                    if at - longest(head, data, start) >= rule.least:
                        found.append((start, k, at))
        return sorted(found)


def longest(row: list, data: bytes, start: int) -> int:
    """Where the longest match from ``start`` ends."""
    end, at, size = start, start, len(data)
    while True:
        if row[256]:
            end = at
        elif row[0] is row and all(after is row for after in row[:256]):
            return end
        if at == size:
            return end
        row = row[data[at]]
        at += 1


def find_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Every secret of every text: one row per text with ``secrets``, an array of (kind, start, end).

    Starts and ends count characters, ends exclusive; secrets are sorted by
    start, then in the order of the rules. A null or empty text has none.
    Rows are independent: repeated rows and null ids come back as they are.
    """
    scanner, kinds = Scanner(rules), [rule.kind for rule in rules]

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ready = scanner.ready()
        for batch in batches:
            found = []
            for block in blocks(batch.column(1)):
                for i in range(len(block)):
                    data = block.text(i)
                    spans = ready.spans(data)
                    if spans and not data.isascii():
                        place = np.cumsum((np.frombuffer(data, np.uint8) & 0xC0) != 0x80)
                        spans = [(int(place[s]) - 1, k, int(place[e - 1])) for s, k, e in spans]
                    found.append([{"kind": kinds[k], "start": s, "end": e} for s, k, e in spans])
            kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, kind)], ["id", "secrets"])

    id_type = docs.schema[id_col].dataType.simpleString()
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    return rows.mapInArrow(scan, f"id {id_type}, secrets array<struct<kind: string, start: bigint, end: bigint>>") \
        .withColumnRenamed("id", id_col)


def redact_secrets(docs: DataFrame, text_col: str = "text", mark: str = "[secret]") -> DataFrame:
    """The same rows and columns, with every secret in the text replaced by ``mark``; overlapping ones by a single mark.

    A null text stays null.
    """
    scanner, mark_bytes = Scanner(), mark.encode()

    def redact(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ready = scanner.ready()
        for batch in batches:
            at = batch.schema.get_field_index(text_col)
            texts = []
            for block in blocks(batch.column(at)):
                for i in range(len(block)):
                    data, parts, done = block.text(i), [], 0
                    for start, _, end in ready.spans(data):
                        if start >= done:
                            parts += [data[done:start], mark_bytes]
                        done = max(done, end)
                    texts.append(b"".join([*parts, data[done:]]))
            column = pa.array(texts, pa.binary(), mask=batch.column(at).is_null().to_numpy(zero_copy_only=False))
            yield batch.set_column(at, batch.schema.field(at), column.cast(batch.schema.field(at).type))

    return docs.mapInArrow(redact, docs.schema)


def secret_findings(docs: DataFrame) -> DataFrame:
    """Per document: secrets by kind, a digest of the base kinds' spans, and all spans as text."""
    found = find_secrets(docs)
    base = ("assign", "access", "hex")

    def count(kind: str):
        return F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long")

    def joined(spans):
        return F.concat_ws(",", F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])))

    return found.select(
        "doc_id", *[count(kind).alias(f"n_{kind}") for kind in base],
        F.sha2(joined(F.filter("secrets", lambda s: s["kind"].isin(*base))), 256).alias("base_sha256"),
        joined(F.col("secrets")).alias("spans"))
