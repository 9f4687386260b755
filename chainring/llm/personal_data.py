"""Personal data in texts, disguised or plain, with offsets into the original text.

Plain e-mail addresses, IP addresses, card numbers and phone numbers are found
by their patterns. A transducer then rewrites disguises (look-alike letters,
digits of other scripts, invisible characters, "(at)" and "dot", spelled
digits) and keeps for each character it writes the source characters it stands
for, so that what the same patterns find there maps back to the original.
"""

from __future__ import annotations

import re
import unicodedata
from bisect import bisect_right
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chainring.llm.words import slices

KINDS = ("email", "ip", "card", "phone")
Span = tuple[str, int, int]

_LOCAL_PART = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)+")
# The second look-behind keeps a search from starting again inside a long run of digits.
_IP = re.compile(r"[0-9](?<![0-9][0-9])[0-9]*+(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")


def _emails(text: str) -> Iterator[Span]:
    """Matches around each @, which take linear time in texts of any make."""
    last, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > last and text[start - 1] in _LOCAL_PART:
            start -= 1
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            last = domain.end()
            yield "email", start, last
        at = text.find("@", max(at + 1, last))


def _luhn(digits: str) -> bool:
    doubled = sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (doubled + sum(map(int, digits[-1::-2]))) % 10 == 0


def plain_spans(text: str) -> list[Span]:
    """(kind, start, end) of undisguised personal data, by kind as in KINDS, then start."""
    spans = list(_emails(text))
    for m in _IP.finditer(text):
        parts = [p.lstrip("0") for p in m[0].split(".")]
        if all(len(p) <= 3 and int(p or 0) <= 255 for p in parts):
            spans.append(("ip", *m.span()))
    for m in _CARD.finditer(text):
        if m.end() - m.start() >= 16:
            digits = m[0].replace(" ", "").replace("-", "")
            if 16 <= len(digits) <= 19 and _luhn(digits):
                spans.append(("card", *m.span()))
    for m in _PHONE.finditer(text):
        if 8 <= sum(c.isdigit() for c in m[0]) <= 15:
            spans.append(("phone", *m.span()))
    return spans


_DIGIT_WORDS = {"zero": "0", "one": "1", "two": "2", "three": "3", "four": "4", "five": "5",
                "six": "6", "seven": "7", "eight": "8", "nine": "9"}
_WORD = f"(?ai:{'|'.join(_DIGIT_WORDS)})"
_SPELLED = re.compile(rf"(?<![^\W\d_]){_WORD}(?:[ ,-]+{_WORD})*(?![^\W\d_])")
_SPELLED_PART = re.compile(rf"({_WORD})[ ,-]*")
_PLUS = re.compile(rf"(?<![^\W_])(?ai:plus)[ -]+(?=[0-9 ().-]*+{_WORD}(?![^\W\d_]))")
# What makes a single digit word part of a number.
_BEFORE_DIGIT = re.compile(rf"(?:[0-9+][ -]?\(?|(?:[0-9]|{_WORD})\.|\bdot\s?[)\]}}>]?\s?|\bplus[ -]+)\Z", re.I)
_AFTER_DIGIT = re.compile(rf"\)?[ -]?[0-9]|\.(?:[0-9]|{_WORD})|\s?[(\[{{<]?\s?(?ai:dot)\b")
_SIGN = re.compile(
    r"\s?[(\[{<]\s?(?P<at>at)\s?[)\]}>]\s?|\s?[(\[{<]\s?(?P<dot>dot)\s?[)\]}>]\s?"
    r"|(?<=[A-Za-z0-9]) (?P<bare_at>at) (?=[A-Za-z0-9-]{1,63} dot [A-Za-z0-9])"
    r"|(?<=[A-Za-z0-9]) (?P<bare_dot>dot) (?=[A-Za-z0-9])|(?P<unseen>[\u00ad\u200b-\u200d\u2060\ufeff])", re.I)
_BRACKETED = re.compile(r"[(\[{<]\s?(?:at|dot)\s?[)\]}>]")
_UNSEEN = "\u00ad\u200b\u200c\u200d\u2060\ufeff"
# Cyrillic and Greek letters that look like Latin ones, and those letters.
_LOOK_ALIKES = ("АВЕКМНОРСТХаеорсухіјѕΑΒΕΖΗΙΚΜΝΟΡΤΥΧο", "ABEKMHOPCTXaeopcyxijsABEZHIKMNOPTYXo")


@lru_cache(maxsize=1)
def _single_characters() -> dict[int, str]:
    """Characters that stand for one ASCII character each."""
    table = {c: str(unicodedata.decimal(chr(c))) for c in range(0x80, 0x20000)
             if unicodedata.decimal(chr(c), None) is not None}
    table |= {c: chr(c - 0xFEE0) for c in range(0xFF01, 0xFF5F)}
    return table | str.maketrans(*_LOOK_ALIKES)


@lru_cache(maxsize=1)
def _replaceable() -> frozenset[str]:
    return frozenset(map(chr, _single_characters()))


def _spelled_digits(text: str) -> list[tuple[int, int, str]]:
    """(start, end, digit or plus sign) of the digit words beside digits, "+", "dot" or each other."""
    found = []
    for run in _SPELLED.finditer(text):
        a, b = run.span()
        parts = list(_SPELLED_PART.finditer(text, a, b))
        if len(parts) > 1 or _AFTER_DIGIT.match(text, b) or _BEFORE_DIGIT.search(text[max(0, a - 8):a]):
            found += ((m.start(), m.end(), _DIGIT_WORDS[m[1].lower()]) for m in parts)
    return found + [(*m.span(), "+") for m in _PLUS.finditer(text)] if found else found


def undisguised(text: str) -> Iterator[tuple[str, list[int], list[tuple[int, int]]]]:
    """Rewritten texts, where the segments of each start, and the source bounds of these.

    A segment is either copied, with equal length, or one character for a
    whole disguise. A text with digit words comes with and without these
    rewritten, as a number may stand beside a word that is no part of it.
    """
    plain = text
    if not text.isascii() and not _replaceable().isdisjoint(text):
        plain = text.translate(_single_characters())
    found = []
    lowered = plain.lower()
    if " dot " in lowered or _BRACKETED.search(lowered) \
            or not plain.isascii() and any(c in plain for c in _UNSEEN):
        for m in _SIGN.finditer(plain):
            found.append((m.start(), m.end(), {"a": "@", "d": ".", "u": ""}[m.lastgroup.removeprefix("bare_")[0]]))
    if spelled := _spelled_digits(plain):
        yield _rewritten(plain, found + spelled)
    if found or plain is not text:
        yield _rewritten(plain, found)


def _rewritten(plain: str, found: list[tuple[int, int, str]]) -> tuple[str, list[int], list[tuple[int, int]]]:
    out, starts, bounds, length, at = [], [], [], 0, 0
    for a, b, sign in [*sorted(found), (len(plain), len(plain), "")]:
        if a < at:
            continue
        for piece, source in ((plain[at:a], (at, a)), (sign, (a, b))):
            if piece:
                out.append(piece)
                starts.append(length)
                bounds.append(source)
                length += len(piece)
        at = b
    return "".join(out), starts, bounds


def _source(starts: list[int], bounds: list[tuple[int, int]], at: int) -> tuple[int, int]:
    """Source bounds of one character of the rewritten text."""
    i = bisect_right(starts, at) - 1
    a, b = bounds[i]
    size = (starts[i + 1] if i + 1 < len(starts) else at + 1) - starts[i]
    return (a, b) if size == 1 and b - a != 1 else (a + at - starts[i], a + at - starts[i] + 1)


def all_spans(text: str) -> list[tuple[str, int, int, bool]]:
    """Plain spans (True) and those that only a rewritten disguise shows whole (False), in order."""
    spans = [(*s, True) for s in plain_spans(text)]
    for rewritten, starts, bounds in undisguised(text):
        for kind, a, b in plain_spans(rewritten):
            a, b = _source(starts, bounds, a)[0], _source(starts, bounds, b - 1)[1]
            if not any(k == kind and start <= a and b <= end for k, start, end, _ in spans):
                spans.append((kind, a, b, False))
    return sorted(spans, key=lambda s: (KINDS.index(s[0]), s[1]))


def redacted(text: str, spans: list[tuple[str, int, int, bool]]) -> str:
    """The text with each span, overlapping ones together, replaced by its kind in brackets."""
    out, at = [], 0
    for kind, a, b, _ in sorted(spans, key=lambda s: (s[1], -s[2])):
        if a >= at:
            out += text[at:a], f"[{kind.upper()}]"
        at = max(at, b)
    return "".join([*out, text[at:]])


_SPANS = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("plain", pa.bool_())]))


def find_personal_data(docs: DataFrame, redact: bool = False) -> DataFrame:
    """`docs` with `spans`, an array of (kind, start, end, plain); a column of that name is replaced.

    Offsets count code points of the unchanged text, ends are exclusive; order
    is by kind (email, ip, card, phone), then start. `plain` is false for data
    found behind a disguise. With `redact`, each span of `text` is replaced by
    its kind, as in [EMAIL]. Null texts have no spans and stay null.
    """
    docs = docs.drop("spans")

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            texts = batch.column("text").to_pylist()
            spans = [all_spans(t) if t else [] for t in texts]
            columns = {n: batch.column(n) for n in batch.schema.names}
            if redact:
                columns["text"] = pa.array([redacted(t, s) if s else t for t, s in zip(texts, spans)], pa.string())
            names = [f.name for f in _SPANS.value_type]
            yield pa.RecordBatch.from_pydict(columns | {
                "spans": pa.array([[dict(zip(names, s)) for s in x] for x in spans], _SPANS)})

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema)
    return docs.mapInArrow(find, f"{schema}, spans array<struct<kind:string,start:long,end:long,plain:boolean>>")


def document_personal_data(spark: SparkSession, root: str) -> DataFrame:
    """Counts, a digest and the list of personal data in each text of `documents`.

    Counts and digest cover plain data; `spans` also lists disguised data.
    """
    docs = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text")
    listed = "array_join(transform({}, s -> concat_ws(':', s.kind, s.start, s.end)), ',')"
    return find_personal_data(docs).select(
        "doc_id",
        *(F.expr(f"cast(size(filter(spans, s -> s.plain and s.kind = '{k}')) as long)").alias(f"n_{k}") for k in KINDS),
        F.sha2(F.expr(listed.format("filter(spans, s -> s.plain)")), 256).alias("base_sha256"),
        F.expr(listed.format("spans")).alias("spans"))
