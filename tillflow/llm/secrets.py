"""Secret scans with a trigram index.

Each rule's pattern is turned into a Boolean query over three-letter
sequences that any match must contain. Texts are indexed by those sequences,
the query intersects and unites their postings, and only the texts that
remain are searched with the pattern itself. A rule whose pattern has no
mandatory sequence searches every text.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from itertools import product
from re import _constants as op, _parser as parser

import numpy as np
from pyspark.sql import DataFrame, SparkSession, functions as F

from tillflow.llm.common import id_and_text, map_texts, read


@dataclass(frozen=True)
class Rule:
    """A kind of secret: its pattern, and the least length of the match or of one of its groups."""

    kind: str
    pattern: str
    least: int = 0
    group: int = 0
    any_case: bool = False

    def compiled(self) -> re.Pattern:
        return re.compile(self.pattern, re.ASCII | re.IGNORECASE * self.any_case)


# A run of 32 or more hexadecimal digits is what remains of all runs once shorter ones are dropped.
RULES = (
    Rule("assign", r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 8, 2, True),
    Rule("access", r"AKIA[A-Z0-9]+", 16),
    Rule("hex", r"[0-9a-f]{32,}"),
)
MOST_STRINGS = 64


def literal_runs(pattern: str) -> list[set[str]]:
    """Sets of strings; every match contains, for each set, one of its strings (lower-cased)."""
    runs: list[set[str]] = []

    def strings(items) -> set[str] | None:
        """All strings that a short sequence can match, or None if they are many or endless."""
        found = {""}
        for item in items:
            if (more := choices(*item)) is None or len(found) * len(more) > MOST_STRINGS:
                return None
            found = {a + b for a, b in product(found, more)}
        return found

    def choices(kind, value) -> set[str] | None:
        if kind is op.LITERAL:
            return {chr(value).lower()}
        if kind is op.SUBPATTERN:
            return strings(value[3])
        if kind is op.BRANCH:
            found = [strings(branch) for branch in value[1]]
            return None if None in found else set().union(*found)
        if kind is op.IN and all(k is op.LITERAL for k, _ in value):
            return {chr(v).lower() for _, v in value}
        if kind is op.MAX_REPEAT and value[1] <= 2:
            once = strings(value[2])
            return None if once is None else {
                "".join(p) for n in range(value[0], value[1] + 1) for p in product(once, repeat=n)
            }
        return None

    current = {""}
    for item in parser.parse(pattern):
        more = choices(*item)
        if more is None or len(current) * len(more) > MOST_STRINGS:
            runs.append(current)
            current = more or {""}
        else:
            current = {a + b for a, b in product(current, more)}
    return [*runs, current]


def trigram_query(pattern: str) -> list[list[frozenset[bytes]]]:
    """An AND of ORs of ANDs of trigrams that every matching text meets; empty if none is mandatory."""
    query = []
    for run in literal_runs(pattern):
        options = {frozenset(b[i:i + 3] for i in range(len(b) - 2)) for b in (s.encode() for s in run)}
        if frozenset() not in options:
            query.append([o for o in options if not any(other < o for other in options)])
    return query


class TrigramIndex:
    """Postings of the wanted trigrams over a list of texts; upper-case ASCII counts as lower-case."""

    def __init__(self, texts: list[str], wanted: set[bytes]):
        self.size = len(texts)
        encoded = [t.encode("utf-8", "replace").lower() for t in texts]
        data = np.frombuffer(b"\0\0".join(encoded) + b"\0\0", dtype=np.uint8).astype(np.uint32)
        codes = data[:-2] << 16 | data[1:-1] << 8 | data[2:]
        flags = np.zeros(1 << 24, dtype=bool)
        flags[[int.from_bytes(t) for t in wanted]] = True
        at = np.flatnonzero(flags[codes])
        owners = np.searchsorted(np.cumsum([len(t) + 2 for t in encoded]), at, side="right")
        pairs = np.unique(codes[at].astype(np.int64) << 32 | owners)
        found, starts = np.unique(pairs >> 32, return_index=True)
        lists = np.split(pairs & 0xFFFFFFFF, starts[1:]) if len(pairs) else []
        self.postings = {t: set() for t in wanted} | {
            int(code).to_bytes(3): set(owners.tolist()) for code, owners in zip(found, lists)
        }

    def candidates(self, query: list[list[frozenset[bytes]]]) -> list[int]:
        """The texts that meet a trigram query, in order; all texts for an empty one."""
        if not query:
            return list(range(self.size))
        united = (set().union(*(set.intersection(*(self.postings[t] for t in o)) for o in part)) for part in query)
        return sorted(set.intersection(*united))


def find_secrets(
    docs: DataFrame, rules: tuple[Rule, ...] = RULES, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Per row: doc_id and spans, an array of (start, rule, end, kind) in order.

    Starts and ends are code points, the end exclusive; ``rule`` is the rule's
    place in ``rules``. Matches are the leftmost non-overlapping ones of each
    rule, less those that are too short. A null text counts as empty.
    """
    queries = [trigram_query(r.pattern) for r in rules]

    def make():
        patterns = [r.compiled() for r in rules]
        wanted = {t for query in queries for part in query for option in part for t in option}

        def compute(texts):
            index = TrigramIndex(texts, wanted)
            spans = [[] for _ in texts]
            for n, (rule, pattern, query) in enumerate(zip(rules, patterns, queries)):
                for i in index.candidates(query):
                    spans[i] += [
                        (m.start(), n, m.end(), rule.kind) for m in pattern.finditer(texts[i])
                        if len(m[rule.group]) >= rule.least
                    ]
            return {"spans": [sorted(s) for s in spans]}

        return compute

    columns = "spans array<struct<start:int,rule:int,end:int,kind:string>>"
    return map_texts(id_and_text(docs, id_col, text_col), columns, make)


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """How many secrets of each kind every document holds, and where."""
    found = find_secrets(read(spark, folder, "documents"))

    def count(n: int):
        return F.size(F.filter("spans", lambda s: s["rule"] == n)).cast("long").alias(f"n_{RULES[n].kind}")

    joined = F.array_join(F.transform("spans", lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    return found.select(
        "doc_id", *map(count, range(len(RULES))), F.sha2(joined, 256).alias("base_sha256"), joined.alias("spans")
    )
