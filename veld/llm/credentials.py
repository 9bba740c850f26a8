"""Credentials in documents: known notations, and strings of the same format.

Known notations (an assignment to a secret's name, an access key, a long hex
string) are found by pattern.  Their values are labelled examples, from which a
probabilistic automaton per notation is inferred: the prefix tree of the
examples, with states merged while their next-character frequencies agree.  Any
other long token is then scored by its likelihood under these formats.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StringType, StructField, StructType

from veld.llm.staging import share, shared, stage
from veld.llm.words import small_batches
from veld.sources.tables import read_table

KINDS = ("assign", "access", "hex", "format")  # in the order of their spans; the last is found by likelihood
ASSIGN = re.compile(r"""(?ai:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
ACCESS = re.compile(r"AKIA[A-Z0-9]{14,}")
HEX = re.compile(r"[0-9a-f]{16,}")
CANDIDATE = re.compile(r"(?<![A-Za-z0-9+/_=-])(?=[A-Za-z+/_=-]*[0-9])[A-Za-z0-9+/_=-]{16,}")
MIN_ASSIGNED = 12
EXAMPLES = 2000  # labelled values that each format learns from
MIN_EXAMPLES = 20
EXAMPLE_LENGTH = 256  # longer values are learned from by so many leading characters
ALPHABET = 68  # characters that a token can have, and its end

_SPAN = StructType([StructField("kind", StringType()), StructField("start", LongType()), StructField("end", LongType()),
                    StructField("value", StringType())])


class FormatAutomaton:
    """A probabilistic automaton inferred from example strings by merging prefix-tree states."""

    def __init__(self, examples: Iterable[str], confidence: float = 0.01):
        self.next: list[dict[str, int]] = [{}]  # by state and character
        self.seen: list[dict[str, int]] = [{}]  # how often; the empty character ends a string
        for example in sorted(examples):
            state = 0
            for character in [*example[:EXAMPLE_LENGTH], ""]:
                self.seen[state][character] = self.seen[state].get(character, 0) + 1
                if character:
                    if character not in self.next[state]:
                        self.next[state][character] = len(self.next)
                        self.next.append({})
                        self.seen.append({})
                    state = self.next[state][character]
        self.bound = math.sqrt(0.5 * math.log(2 / confidence))
        self._merge_states()

    def _merge_states(self) -> None:
        kept, parents = [0], {}
        while True:
            for state in kept:
                parents.update({child: (state, c) for c, child in self.next[state].items() if child not in kept})
            edge = {child: at for child, at in parents.items() if child not in kept and self.next[at[0]].get(at[1]) == child}
            if not edge:
                return
            new = max(edge, key=lambda s: (sum(self.seen[s].values()), -s))
            target = next((state for state in kept if self._agree(state, new)), None)
            if target is None:
                kept.append(new)
            else:
                parent, character = edge[new]
                self.next[parent][character] = target
                self._fold(target, new)
            parents = edge

    def _agree(self, a: int, b: int) -> bool:
        """Whether the frequencies after two states differ by no more than chance, all the way down."""
        pairs = [(a, b)]
        while pairs:
            a, b = pairs.pop()
            n, m = sum(self.seen[a].values()), sum(self.seen[b].values())
            if not n or not m:
                continue
            allowed = self.bound * (1 / math.sqrt(n) + 1 / math.sqrt(m))
            if allowed >= 1:
                continue  # too few examples to tell these states, or any below them, apart
            for character in self.seen[a].keys() | self.seen[b].keys():
                if abs(self.seen[a].get(character, 0) / n - self.seen[b].get(character, 0) / m) > allowed:
                    return False
            pairs += [(self.next[a][c], self.next[b][c]) for c in self.next[a].keys() & self.next[b].keys()]
        return True

    def _fold(self, target: int, state: int) -> None:
        """Add the subtree below ``state`` to what follows ``target``."""
        pairs = [(target, state)]
        while pairs:
            target, state = pairs.pop()
            for character, n in self.seen[state].items():
                self.seen[target][character] = self.seen[target].get(character, 0) + n
            for character, child in self.next[state].items():
                if character in self.next[target]:
                    pairs.append((self.next[target][character], child))
                else:
                    self.next[target][character] = child

    def likelihood(self, token: str) -> float:
        """Mean log probability of the characters of ``token``; unseen ones are rare, not impossible."""
        total, state = 0.0, 0
        for character in token:
            seen = self.seen[state] if state is not None else {}
            total += math.log((seen.get(character, 0) + 0.01) / (sum(seen.values()) + 0.01 * ALPHABET))
            state = self.next[state].get(character) if state is not None else None
        return total / max(len(token), 1)


def find_spans(text: str) -> list[tuple[str, int, int, str]]:
    """``(kind, start, end, value)`` of each known notation and, as ``format``, of each other candidate."""
    found = []
    if ":" in text or "=" in text:
        found += [("assign", *m.span(), m[2]) for m in ASSIGN.finditer(text) if len(m[2]) >= MIN_ASSIGNED]
    found += [("access", *m.span(), m[0]) for m in ACCESS.finditer(text)] if "AKIA" in text else []
    found += [("hex", *m.span(), m[0]) for m in HEX.finditer(text)]
    if re.search("[0-9]", text):
        known, at, reached = sorted((start, end) for _, start, end, _ in found), 0, 0
        for m in CANDIDATE.finditer(text):  # both are in order, so one pass finds what overlaps
            while at < len(known) and known[at][0] < m.end():
                reached, at = max(reached, known[at][1]), at + 1
            if reached <= m.start():
                found.append(("format", *m.span(), m[0]))
    return sorted(found, key=lambda s: (s[1], KINDS.index(s[0])))


def _scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    fields = ("kind", "start", "end", "value")
    kind = pa.list_(pa.struct({"kind": pa.string(), "start": pa.int64(), "end": pa.int64(), "value": pa.string()}))
    for batch in small_batches(batches, "text"):
        spans = [[dict(zip(fields, s)) for s in find_spans(text.as_py() or "")] for text in batch.column("text")]
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(spans, kind)], names=["doc_id", "spans"])


def learn_formats(spans: DataFrame) -> list[tuple[FormatAutomaton, float]]:
    """An automaton per known notation with the lowest likelihood that still counts as its format.

    It learns from ``EXAMPLES`` distinct values at most, chosen by hash.  A fifth
    of them are left out and set the limit: 99 in 100 of them lie above it.
    """
    formats = []
    for kind in KINDS[:-1]:
        values = (spans.where(F.col("kind") == kind).select("value").distinct()
                  .orderBy(F.xxhash64("value"), "value").limit(EXAMPLES).collect())
        if len(values) >= MIN_EXAMPLES:
            examples = [row[0] for row in values]
            automaton = FormatAutomaton(e for i, e in enumerate(examples) if i % 5)
            scores = sorted(map(automaton.likelihood, examples[::5]))
            formats.append((automaton, scores[len(scores) // 100]))
    return formats


def find_credentials(docs: DataFrame) -> DataFrame:
    """The credentials in each text of ``docs`` (``doc_id``, ``text``).

    Returns one row per row: doc_id and spans, an array of kind, start, end (code
    points, end exclusive) and value, ordered by start, then kind.  Null texts
    have none.  Without labelled values only the known notations are found.
    """
    schema = StructType([docs.schema["doc_id"], StructField("spans", ArrayType(_SPAN))])
    found = stage(docs.select("doc_id", "text").mapInArrow(_scan, schema), "credential-candidates")
    formats = share(docs.sparkSession, learn_formats(found.select(F.inline("spans"))))

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared(formats)
        for batch in batches:
            spans = [[s for s in row if s["kind"] != "format" or any(
                automaton.likelihood(s["value"]) >= limit for automaton, limit in known)]
                for row in batch.column("spans").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(spans, batch.column("spans").type)],
                                             names=["doc_id", "spans"])

    return found.mapInArrow(scored, schema)


def credentials_job(spark: SparkSession, tables: str) -> DataFrame:
    """Counts and places of the credentials in every document."""
    written = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return find_credentials(read_table(spark, tables, "documents")).select(
        "doc_id", count("assign"), count("access"), count("hex"),
        F.sha2(written(F.filter("spans", lambda s: s["kind"] != "format")), 256).alias("base_sha256"),
        written(F.col("spans")).alias("spans"))
