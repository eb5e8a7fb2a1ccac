"""Finding credentials in text: fixed formats, and values in a credential context that are hard to guess.

The second kind is judged by what an informed attacker would need. A value is cut into common words
(those that attackers try first, and those frequent in the corpus), dates, repeats, keyboard walks and spans to be tried character by character, in the way that takes
the fewest guesses overall. ``password: letmein2019`` is cheap, ``pwd = "c7#Vq!9z.Lw"`` is not.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator, Mapping
from typing import NamedTuple

import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchform.session import materialize

#: Kinds of findings; at one place they are listed in this order.
KINDS = ("assign", "access", "hex", "guess")

_ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII
)
_ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
_HEX = re.compile(r"[0-9a-f]{24,}")
#: Wider contexts: more names, values in quotes with any characters, and passwords inside addresses.
#: ``pass`` alone also ends ordinary words (compass), so it has to start a word or follow a usual prefix.
_CONTEXT = re.compile(
    r"""(?:pass(?:word|wd|phrase|code)|(?:(?<![a-z])|(?-i:(?<=[a-z])(?=P)))(?:db|pg|(?:my)?sql|root|admin|user|smtp|ftp|e?mail|key)?pass"""
    r"""|pwd|secret|token|credentials?|api[_-]?key|private[_-]?key|auth)["']?"""
    r"""[\x20\t]*(?:[:=]|=>)[\x20\t]*(?:"([^"\n]+)"|'([^'\n]+)'|([^\s"']+))"""
    r"""|://[^\s/:@]+:([^\s/@]+)@""",
    re.IGNORECASE | re.ASCII,
)
_HINTS = ("pass", "pwd", "secret", "token", "credential", "key", "auth", "://")

#: Words that attackers try first, most common first.
COMMON_WORDS = (
    "password passwd pass admin root user login guest test demo temp default welcome letmein changeme change secret"
    " master hello love sunshine princess dragon monkey shadow football baseball summer winter spring autumn"
    " qwerty abc example sample your my the this here value token key none null true false undefined required"
    " redacted hidden placeholder insert enter"
).split()
_COMMON_RANKS = {w: i + 1 for i, w in enumerate(COMMON_WORDS)}
#: Most words of a corpus that are ranked, about 10 MB in each task, and most that a task counts before it hands them on.
MOST_WORDS, MOST_COUNTED = 100_000, 300_000
_KEYBOARD = ("1234567890", "qwertyuiop", "asdfghjkl", "zxcvbnm", "abcdefghijklmnopqrstuvwxyz", "1qaz2wsx3edc4rfv")
_WALKS = (*_KEYBOARD, *(row[::-1] for row in _KEYBOARD))
_DATE = re.compile(r"(?:19|20)\d\d(?:([-/._]?)[01]?\d\1[0-3]?\d)?|[0-3]?\d([-/._])[01]?\d\2(?:19|20)?\d\d")
#: Longest keyboard walk, and longest word that counts as one.
_LONGEST_PATTERN = max(map(len, _WALKS))
_WORD = re.compile(rf"\b[^\W\d_]{{3,{_LONGEST_PATTERN}}}\b")


class Finding(NamedTuple):
    """Place of a secret in code points, end exclusive, and for judged values the log10 of the guesses.

    ``value`` is where the secret itself starts, after the name that tells what it is.
    """

    kind: str
    start: int
    end: int
    value: int
    log_guesses: float | None


def _alphabet(char: str) -> int:
    if char.isdigit():
        return 10
    return 26 if char.isascii() and char.isalpha() else 33 if char.isascii() else 100


def frequent_words(docs: DataFrame, text: str = "text", most: int = MOST_WORDS) -> Broadcast:
    """Ranks, from 1, of the common words and then of the up to ``most`` words that most documents have.

    Words that a single document has are left out, and so is what stands in a credential context: a
    secret must not become easy to guess by being in the corpus. Of words tied for the last places
    all are left out.
    """

    def count(batches):
        held: Counter[str] = Counter()
        for batch in batches:
            for each in batch.column(0):
                value = each.as_py() or ""
                if any(hint in value.lower() for hint in _HINTS):
                    value = _ASSIGN.sub(" ", _CONTEXT.sub(" ", value))
                held.update(set(_WORD.findall(value.lower())))
                if len(held) > MOST_COUNTED:
                    yield pa.RecordBatch.from_pydict({"word": list(held), "n": list(held.values())})
                    held.clear()
        if held:
            yield pa.RecordBatch.from_pydict({"word": list(held), "n": list(held.values())})

    counts = docs.select(text).mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))
    counts = materialize(counts.where("n > 1"))
    size, least = 0, None
    for n, words in sorted(counts.groupBy("n").count().collect(), reverse=True):
        size += words
        if size > most:
            break
        least = n
    found = counts.where(F.col("n") >= least).collect() if least else []
    ordered = [r.word for r in sorted(found, key=lambda r: (-r.n, r.word))]
    ranks = {w: i + 1 for i, w in enumerate(dict.fromkeys([*COMMON_WORDS, *ordered]))}
    return docs.sparkSession.sparkContext.broadcast(ranks)


def log_guesses(value: str, rank: Mapping[str, int] = _COMMON_RANKS) -> float:
    """log10 of the guesses that the cheapest segmentation of ``value`` needs; ``rank`` has the known words.

    Each position keeps the cost of the best way to reach it, so the time grows in proportion to the
    length. Every segment after the first doubles the cost, for the ways to put them together.
    """
    low = value.lower()
    best = [0.0] + [math.inf] * len(value)
    join = math.log10(2)
    same = [len(low)] * (len(low) + 1)  # where the run of equal characters around each position ends
    for i in range(len(low) - 2, -1, -1):
        same[i] = same[i + 1] if low[i] == low[i + 1] else i + 1
    for i, char in enumerate(value):
        here = best[i] + (join if i else 0)
        best[i + 1] = min(best[i + 1], best[i] + math.log10(_alphabet(char)))
        for j in range(i + 3, min(len(value), i + _LONGEST_PATTERN) + 1):
            part = low[i:j]
            cost = math.inf
            if part in rank:
                capitals = 0 if value[i:j] == part else 1
                cost = math.log10(rank[part]) + join * (1 + capitals)
            elif any(part in walk for walk in _WALKS):
                cost = math.log10(len(_WALKS) * 12 * (j - i))
            best[j] = min(best[j], here + cost)
        if (end := same[i]) >= i + 3:
            best[end] = min(best[end], here + math.log10(_alphabet(low[i]) * (end - i)))
        if char.isdigit() and (date := _DATE.match(value, i)):
            best[date.end()] = min(best[date.end()], here + math.log10(365 * 120 if len(date[0]) > 4 else 120))
    return best[-1]


def find_secrets(text: str, min_log_guesses: float = 9.0, rank: Mapping[str, int] = _COMMON_RANKS) -> list[Finding]:
    """All findings in one text, by start and then by kind.

    A value in a wider credential context is added as ``guess`` if it needs at least
    10**``min_log_guesses`` guesses, unless a finding of fixed format covers it whole.
    """
    found: list[Finding] = []
    low = text.lower()
    if any(hint in low for hint in _HINTS):
        for m in _ASSIGN.finditer(text):
            if len(m[2]) >= 6:
                found.append(Finding("assign", m.start(), m.end(), m.start(2), log_guesses(m[2], rank)))
    if "AKIA" in text:
        found += (Finding("access", m.start(), m.end(), m.start(), None) for m in _ACCESS.finditer(text))
    found += (Finding("hex", m.start(), m.end(), m.start(), None) for m in _HEX.finditer(text))
    if any(hint in low for hint in _HINTS):
        fixed = sorted((f.start, f.end) for f in found)
        at = covered = 0
        for m in _CONTEXT.finditer(text):
            start, end = m.span(m.lastindex)
            while at < len(fixed) and fixed[at][0] <= start:
                covered = max(covered, fixed[at][1])
                at += 1
            if end <= covered or end - start < 6:
                continue
            cost = log_guesses(text[start:end], rank)
            if cost >= min_log_guesses:
                found.append(Finding("guess", start, end, start, cost))
    return sorted(found, key=lambda f: (f.start, KINDS.index(f.kind)))


def _pieces(text: str, findings: list[Finding], mark: str) -> Iterator[str]:
    """The text with one mark for each stretch of overlapping secrets; names before them stay."""
    at = 0
    for start, end in sorted((f.value, f.end) for f in findings):
        if start >= at:
            yield text[at:start]
            yield mark
        at = max(at, end)
    yield text[at:]


_FINDING = pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("value", pa.int64()), ("log_guesses", pa.float64())])


def secrets(text: str | Column, words: Broadcast | None = None) -> Column:
    """Array of findings (kind, start, end, value, log_guesses) in each text; empty for NULL.

    ``words`` are the corpus's ``frequent_words``; without them only the common words are known.
    """

    @F.arrow_udf("array<struct<kind:string,start:bigint,end:bigint,value:bigint,log_guesses:double>>")
    def find(texts: pa.Array) -> pa.Array:
        rank = words.value if words else _COMMON_RANKS
        rows = [[f._asdict() for f in find_secrets(t.as_py() or "", rank=rank)] for t in texts]
        return pa.array(rows, pa.list_(_FINDING))

    return find(F.col(text) if isinstance(text, str) else text)


def redacted(text: str | Column, words: Broadcast | None = None) -> Column:
    """Each text with every finding, as ``secrets`` has them, replaced by ``<secret>``; NULL stays NULL."""

    @F.arrow_udf("string")
    def redact(texts: pa.Array) -> pa.Array:
        rank = words.value if words else _COMMON_RANKS
        out = []
        for t in texts:
            text = t.as_py()
            found = find_secrets(text, rank=rank) if text else []
            out.append("".join(_pieces(text, found, "<secret>")) if found else text)
        return pa.array(out, pa.string())

    return redact.asNondeterministic()(F.col(text) if isinstance(text, str) else text)
