"""Secrets in documents: fixed patterns, and formats learnt from what the patterns find.

The values that the patterns capture are labelled credentials.  Grammar inference turns those of each
kind into a probabilistic automaton: it starts as a tree of all their prefixes, whose states are merged
where their continuations are statistically alike.  Every other token of the documents is scored too.
It is reported if an automaton finds it about as likely as the credentials it was inferred from, and likelier
than ordinary text, whose character pairs are counted over all documents.
"""

from __future__ import annotations

import hashlib
import math
import re
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from logmill.llm.storage import stored
from logmill.session import ship_package

#: Pattern, group that holds the secret, and least length of that group, by kind.
PATTERNS = {
    "assign": (r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    "access": (r"AKIA[A-Z0-9]+", 0, 20),
    "hex": (r"[0-9a-f]{24,}", 0, 24),
}
FORMAT = "format"
#: Credentials of each kind that an automaton is inferred from, and their characters together.
MOST_CREDENTIALS, MOST_CHARACTERS = 500, 50_000
#: Tokens that may be credentials; dots around them belong to the text.
_CANDIDATE = re.compile(r"[A-Za-z0-9+/_.=-]{6,}")
_LEAST = 6
_CACHED_TOKENS = 500_000
_COMPILED = {kind: (re.compile(p, re.ASCII), group, least) for kind, (p, group, least) in PATTERNS.items()}

#: Characters of a class count as one symbol, each as likely as the others.
_CLASSES = ("0123456789abcdef", "ghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ")
_SYMBOL = {c: (members[0], math.log(len(members))) for members in _CLASSES for c in members}


class Automaton:
    """A probabilistic automaton inferred from strings by merging compatible states of their prefix tree."""

    def __init__(self, strings: Iterable[str], certainty: float = 0.01):
        self.bound = math.sqrt(0.5 * math.log(2 / certainty))
        self.next: list[dict[str, int]] = [{}]
        self.taken: list[dict[str, int]] = [{}]
        self.ends = [0]
        strings = sorted(strings)
        for string in strings:
            state = 0
            for c in string:
                symbol = _SYMBOL.get(c, (c, 0.0))[0]
                self.taken[state][symbol] = self.taken[state].get(symbol, 0) + 1
                if symbol not in self.next[state]:
                    self.next[state][symbol] = len(self.next)
                    self.next.append({})
                    self.taken.append({})
                    self.ends.append(0)
                state = self.next[state][symbol]
            self.ends[state] += 1
        self._merge_states()
        scores = sorted(self.score(s) for s in strings)
        #: All but one in fifty of the known credentials are at least so likely.
        self.threshold = scores[len(scores) // 50] if scores else math.inf

    def _total(self, state: int) -> int:
        return self.ends[state] + sum(self.taken[state].values())

    def _alike(self, a: int, b: int) -> bool:
        """Whether the shares of ends and symbols after two states differ by chance only, all the way down."""
        todo = [(a, b)]
        while todo:
            a, b = todo.pop()
            n, m = self._total(a), self._total(b)
            if not n or not m:
                continue
            most = self.bound * (1 / math.sqrt(n) + 1 / math.sqrt(m))
            if abs(self.ends[a] / n - self.ends[b] / m) > most:
                return False
            for symbol in self.taken[a].keys() | self.taken[b].keys():
                if abs(self.taken[a].get(symbol, 0) / n - self.taken[b].get(symbol, 0) / m) > most:
                    return False
                if symbol in self.next[a] and symbol in self.next[b]:
                    todo.append((self.next[a][symbol], self.next[b][symbol]))
        return True

    def _fold(self, a: int, b: int) -> None:
        """Add the tree under ``b`` to what follows ``a``."""
        todo = [(a, b)]
        while todo:
            a, b = todo.pop()
            self.ends[a] += self.ends[b]
            for symbol, count in self.taken[b].items():
                self.taken[a][symbol] = self.taken[a].get(symbol, 0) + count
                if symbol in self.next[a]:
                    todo.append((self.next[a][symbol], self.next[b][symbol]))
                else:
                    self.next[a][symbol] = self.next[b][symbol]

    def _merge_states(self) -> None:
        settled = [0]
        while True:
            known = set(settled)
            open_states = [(s, symbol, t) for s in settled for symbol, t in sorted(self.next[s].items()) if t not in known]
            if not open_states:
                return
            source, symbol, state = max(open_states, key=lambda x: self.taken[x[0]][x[1]])
            for other in settled:
                if self._alike(other, state):
                    self.next[source][symbol] = other
                    self._fold(other, state)
                    break
            else:
                settled.append(state)

    def score(self, string: str) -> float:
        """The mean log-likelihood of a character, with the end; minus infinity if the format rules it out."""
        state, total = 0, 0.0
        for c in string:
            symbol, spread = _SYMBOL.get(c, (c, 0.0))
            if symbol not in self.next[state]:
                return -math.inf
            total += math.log(self.taken[state][symbol] / self._total(state)) - spread
            state = self.next[state][symbol]
        if not self.ends[state]:
            return -math.inf
        return (total + math.log(self.ends[state] / self._total(state))) / (len(string) + 1)


_CHARACTERS = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_.=-"
#: A number for each character of a credential; 0 for everything between words.
_NUMBER = {c: i for i, c in enumerate(_CHARACTERS, 1)}
_NUMBERS = np.array([_NUMBER.get(chr(b), 0) for b in range(256)], np.int64)
_SIZE = len(_CHARACTERS) + 1


class OrdinaryText:
    """How likely a token is as a part of the text, from how often each character follows another."""

    def __init__(self, pairs: dict[int, int]):
        counts = np.ones((_SIZE, _SIZE))
        for pair, n in pairs.items():
            counts[divmod(pair, _SIZE)] += max(n, 0)
        self.logs = np.log(counts / counts.sum(axis=1, keepdims=True)).tolist()

    def score(self, string: str) -> float:
        """The mean log-likelihood of a character, with the end."""
        before, total = 0, 0.0
        for c in string:
            number = _NUMBER.get(c, 0)
            total += self.logs[before][number]
            before = number
        return (total + self.logs[before][0]) / (len(string) + 1)


def _patterns(text: str) -> list[tuple[str, int, int, str]]:
    """What the patterns find in a text: kind, start, end and secret, by start, then kind."""
    found = []
    for kind, (pattern, group, least) in _COMPILED.items():
        found += [(kind, m.start(), m.end(), m[group]) for m in pattern.finditer(text) if len(m[group]) >= least]
    order = list(PATTERNS)
    return sorted(found, key=lambda s: (s[1], order.index(s[0])))


def _pair_counts(data: np.ndarray) -> np.ndarray:
    numbers = np.pad(_NUMBERS[data], 1)
    return np.bincount(numbers[:-1] * _SIZE + numbers[1:], minlength=_SIZE * _SIZE)


def _survey(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The secrets that the patterns find, and how often each pair of characters occurs."""
    pairs = np.zeros(_SIZE * _SIZE, np.int64)
    for batch in batches:
        texts = pc.fill_null(batch.column("text").cast(pa.large_string()), "")
        offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
        data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
        values = []
        for i, text in enumerate(texts.to_pylist()):
            found = [(kind, value) for kind, _, _, value in _patterns(text)]
            values += [s for s in found if len(s[1]) <= MOST_CHARACTERS]
            pairs += _pair_counts(data[offsets[i] : offsets[i + 1]])
            for value in {value for _, value in found}:  # what is known for a secret is no ordinary text
                pairs -= _pair_counts(np.frombuffer(value.encode(), np.uint8)) * text.count(value)
        if values:
            columns = [pa.array(c, pa.string()) for c in zip(*values, strict=True)]
            yield pa.RecordBatch.from_arrays([*columns, pa.nulls(len(values), pa.int64()), pa.nulls(len(values), pa.int64())], names=_SURVEY)
    seen = np.flatnonzero(pairs != 0)
    none = pa.nulls(len(seen), pa.string())
    yield pa.RecordBatch.from_arrays([none, none, pa.array(seen), pa.array(pairs[seen])], names=_SURVEY)


_SURVEY = ["kind", "value", "pair", "n"]


class Formats:
    """The learnt formats: tells for any token whether it looks like a credential."""

    def __init__(self, credentials: dict[str, list[str]], pairs: dict[int, int]):
        self.text = OrdinaryText(pairs)
        self.automata = [Automaton(values) for values in credentials.values() if values]
        self.judged: dict[str, bool] = {}

    def match(self, token: str) -> bool:
        found = self.judged.get(token)
        if found is None:
            if len(self.judged) >= _CACHED_TOKENS:
                self.judged.clear()
            likely = max((score for a in self.automata if (score := a.score(token)) >= a.threshold), default=-math.inf)
            found = self.judged[token] = likely > -math.inf and likely > self.text.score(token)
        return found

    def find(self, text: str, base: list[tuple]) -> list[tuple[str, int, int]]:
        """The tokens of a text that match and overlap with nothing in ``base``."""
        if not any(len(t) >= _LEAST and self.match(t) for t in {t.strip(".") for t in _CANDIDATE.findall(text)}):
            return []
        found, i, reach = [], 0, 0
        for m in _CANDIDATE.finditer(text):
            token = m[0].strip(".")
            start = m.start() + len(m[0]) - len(m[0].lstrip("."))
            end = start + len(token)
            while i < len(base) and base[i][1] < end:
                reach = max(reach, base[i][2])
                i += 1
            if reach <= start and len(token) >= _LEAST and self.match(token):
                found.append((FORMAT, start, end))
        return found


def _sample(values: DataFrame, most: int) -> dict[str, list[str]]:
    """Some different credentials of each kind, in a random order that doesn't depend on their places."""
    first = Window.partitionBy("kind").orderBy(F.xxhash64("value"), "value")
    chosen: dict[str, list[str]] = {kind: [] for kind in PATTERNS}
    left = dict.fromkeys(PATTERNS, MOST_CHARACTERS)
    for row in values.distinct().withColumn("i", F.row_number().over(first)).filter(F.col("i") <= most).orderBy("i").collect():
        if len(row["value"]) <= left[row["kind"]]:
            left[row["kind"]] -= len(row["value"])
            chosen[row["kind"]].append(row["value"])
    return chosen


def _listed(spans: list[tuple]) -> str:
    return ",".join(f"{kind}:{start}:{end}" for kind, start, end, *_ in spans)


def find_secrets(docs: DataFrame, most_credentials: int = MOST_CREDENTIALS) -> DataFrame:
    """The secrets in every whole text of ``docs(doc_id, text)``.

    Returns ``doc_id``; ``n_assign``, ``n_access`` and ``n_hex``, the number of matches of each of
    ``PATTERNS``; ``base_sha256``, the SHA-256 of their list; and ``spans``, the list with the tokens of a learnt
    format added.  Lists hold ``kind:start:end`` by start, then kind, joined by commas, in characters,
    ``end`` exclusive.  Matches of a kind don't overlap; tokens of a learnt format overlap with nothing.

    Null and empty texts have none.  Every token of 6 characters or more is scored, however long.  At most
    ``most_credentials`` values of each kind, with ``MOST_CHARACTERS`` characters in all, teach the formats; without any, only the
    patterns count.  Rows that repeat an id are searched one by one; other columns are ignored.
    """
    spark = docs.sparkSession
    ship_package(spark)
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    survey = stored(texts.select("text").mapInArrow(_survey, "kind string, value string, pair long, n long"), "secret-survey")
    credentials = _sample(survey.filter("kind is not null").select("kind", "value"), most_credentials)
    pairs = survey.filter("pair is not null").groupBy("pair").agg(F.sum("n").alias("n")).collect()
    formats = spark.sparkContext.broadcast(Formats(credentials, {r["pair"]: r["n"] for r in pairs}))

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text in batch.column("text").to_pylist():
                base = _patterns(text or "")
                spans = sorted([*base, *formats.value.find(text or "", base)], key=lambda s: s[1])  # keeps the order of kinds
                counts = [sum(s[0] == kind for s in base) for kind in PATTERNS]
                rows.append((*counts, hashlib.sha256(_listed(base).encode()).hexdigest(), _listed(spans)))
            kinds = [pa.int64()] * len(PATTERNS) + [pa.string()] * 2
            columns = [pa.array([r[i] for r in rows], kind) for i, kind in enumerate(kinds)]
            names = ["doc_id", *(f"n_{kind}" for kind in PATTERNS), "base_sha256", "spans"]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *columns], names=names)

    counts = ", ".join(f"n_{kind} long" for kind in PATTERNS)
    return texts.mapInArrow(judge, f"doc_id long, {counts}, base_sha256 string, spans string")
