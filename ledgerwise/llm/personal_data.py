"""Find e-mail and IP addresses, card and phone numbers, also in disguise, as source spans.

Plain identifiers are matched in the text as it is. A transducer then rewrites disguises
(letters that look Latin, full-width and foreign digits, invisible characters, spelled
digits, "(at)" and "dot") and records for every stretch of its output which source
characters it came from. Identifiers in the output are mapped back through that record, so
all spans count code points of the source, end exclusive.
"""

from __future__ import annotations

import re
import unicodedata
from bisect import bisect_left, bisect_right
from collections import defaultdict
from collections.abc import Iterable, Iterator
from operator import itemgetter

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerwise.llm.tables import table

KINDS = ("email", "ip", "card", "phone")

_LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
# From the @ on: the part before it is read backwards, which keeps the search linear.
_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")


def _luhn(digits: str) -> bool:
    total = sum(map(int, digits[-1::-2])) + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return total % 10 == 0


def plain_identifiers(text: str) -> list[tuple[int, int, int]]:
    """(start, index of its kind, end) of every identifier, ordered. Those of one kind don't overlap."""
    found = []
    before = done = 0
    for m in _DOMAIN.finditer(text) if "@" in text else ():
        at = m.start()
        before = max(text.rfind("@", before, at) + 1, before, done)
        local = text[before:at]
        start = before + len(local.rstrip(_LOCAL))
        if start < at:
            found.append((start, 0, m.end()))
            done = m.end()
        before = at + 1
    for m in _IP.finditer(text):
        if all(len(p) <= 3 and int(p or 0) <= 255 for p in (p.lstrip("0") for p in m[0].split("."))):
            found.append((m.start(), 1, m.end()))
    for m in _CARD.finditer(text):
        if m.end() - m.start() >= 12:
            digits = m[0].replace(" ", "").replace("-", "")
            if 12 <= len(digits) <= 19 and _luhn(digits):
                found.append((m.start(), 2, m.end()))
    for m in _PHONE.finditer(text):
        if 9 <= sum(map(str.isdigit, m[0])) <= 15:
            found.append((m.start(), 3, m.end()))
    return sorted(found)


# Disguises ------------------------------------------------------------------------------

#: Cyrillic and Greek letters that look like the Latin ones below them.
_LOOKS = "АВЕКМНОРСТХаеорсухіјѕԁԛԝΑΒΕΖΗΙΚΜΝΟΡΤΥΧονρ"
_LATIN = "ABEKMHOPCTXaeopcyxijsdqwABEZHIKMNOPTYXovp"
_INVISIBLE = "\u00ad\u200b\u200c\u200d\u2060\ufeff"
#: The digits 0 to 9 as spelled in English, German, French and Spanish.
_SPELLED = [
    "zero oh null zéro cero", "one eins un uno", "two zwei deux dos", "three drei trois tres",
    "four vier quatre cuatro", "five fünf cinq cinco", "six sechs seis", "seven sieben sept siete",
    "eight acht huit ocho", "nine neun neuf nueve",
]
_DIGIT_WORDS = {word: str(d) for d, words in enumerate(_SPELLED) for word in words.split()}
_WORD = "(?:" + "|".join(sorted(_DIGIT_WORDS, key=len, reverse=True)) + ")"
_NUMBER = rf"\b(?:plus[ -]+)?{_WORD}(?:[ -]+{_WORD})*\b"
#: Runs of so many number words are digits anywhere. Shorter ones may be plain words, so the
#: text is also read without changing them.
_LONG_RUN = 4
_AT = r"\s*[(\[{<]\s*(?:at|@)\s*[)\]}>]\s*"
_DOT = r"\s*[(\[{<]\s*(?:dot|\.)\s*[)\]}>]\s*|(?<=\w)\s+dot\s+(?=\w)"
# "at" alone is a common word: it counts only before a name and a disguised or plain dot.
_BARE_AT = rf"(?<=\w)\s+at\s+(?=[\w-]+(?:\s+dot\s+|\s*[(\[{{]\s*dot|\.\w))"
# Those, no-break spaces, dashes, full-width characters, and Arabic, Persian and Indic digits.
_FOREIGN = f"[{_LOOKS}{_INVISIBLE}\u00a0\u2010-\u2015\uff01-\uff5e\u0660-\u0669\u06f0-\u06f9\u0966-\u096f]"
_REWRITE = re.compile(
    rf"(?P<at>{_AT}|{_BARE_AT})|(?P<dot>{_DOT})|(?P<number>{_NUMBER})|(?P<odd>{_FOREIGN})", re.IGNORECASE
)
_SHORT_RUN = re.compile(rf"\b{_WORD}\b", re.IGNORECASE)
_SINGLE = dict(zip(_LOOKS, _LATIN)) | dict.fromkeys(_INVISIBLE, "") | {"\u00a0": " "}
_SINGLE |= {chr(c): "-" for c in range(0x2010, 0x2016)}


# What Python's \s and \w match, and more, for Arrow's expressions, whose own are ASCII only.
_SPACE = r"[\x09-\x0d\x1c-\x1f\x{85}\pZ]"
_NAME = r"[0-9A-Za-z_\x{80}-\x{10ffff}-]"
#: Number words that can be part of an identifier: next to a digit, a plus, a dot or many others.
_DIGITS_NEAR = (
    rf"(?:[0-9+]|plus)[ ().-]*{_WORD}|{_WORD}[ ().-]*[0-9]|{_WORD}\.{_WORD}|{_WORD}(?:[ -]+{_WORD}){{3}}"
)
#: Texts without any of these have no disguises; Arrow looks for them in a whole batch. Every
#: disguise that _REWRITE needs for an identifier must be among them.
_SUSPECT = (
    rf"(?i){_SPACE}dot{_SPACE}|[(\[{{<]{_SPACE}*(?:at|@|dot|\.){_SPACE}*[)\]}}>]"
    rf"|{_SPACE}at{_SPACE}+{_NAME}+\.{_NAME}|{_DIGITS_NEAR}|{_FOREIGN}"
)


def normalise(text: str, least: int = _LONG_RUN) -> tuple[str, list[tuple[int, int, int, bool]]]:
    """The text without disguises (of number words, runs of ``least`` or more), and for each stretch of it: where it starts there, its
    source's start and end, and whether it was copied character by character."""
    out: list[str] = []
    origin: list[tuple[int, int, int, bool]] = []
    size = done = 0

    def emit(piece: str, start: int, end: int, copied: bool = False) -> None:
        nonlocal size
        if piece:
            origin.append((size, start, end, copied))
            out.append(piece)
            size += len(piece)

    for m in _REWRITE.finditer(text):
        spelled = re.findall(r"\w+", m[0]) if m["number"] else ()
        if m["number"] and len(spelled) - (spelled[0].lower() == "plus") < least:
            continue
        emit(text[done:m.start()], done, m.start(), True)
        done = m.end()
        if m["number"]:
            for word in re.finditer(r"\w+", m[0]):
                digit = _DIGIT_WORDS.get(word[0].lower(), "+")
                emit(digit, m.start() + word.start(), m.start() + word.end())
        elif m["odd"]:
            char = _SINGLE.get(m[0])
            if char is None:
                digit = unicodedata.digit(m[0], None)
                char = unicodedata.normalize("NFKC", m[0]) if digit is None else str(digit)
            emit(char, *m.span())
        else:
            emit("@" if m["at"] else ".", *m.span())
    emit(text[done:], done, len(text), True)
    return "".join(out), origin


class _Spans:
    """Spans that don't overlap others of their kind, to be looked up by place."""

    def __init__(self, spans: Iterable[tuple[int, int, int]]):
        self.of: dict[int, list[tuple[int, int]]] = defaultdict(list)
        for start, kind, end in sorted(spans):
            self.of[kind].append((start, end))

    def around(self, start: int, kind: int, end: int) -> bool:
        """Whether one of the kind contains this span."""
        at = bisect_right(self.of[kind], start, key=itemgetter(0)) - 1
        return at >= 0 and self.of[kind][at][1] >= end

    def inside(self, start: int, kind: int, end: int) -> Iterator[tuple[int, int]]:
        """Those of the kind that this span contains."""
        for at in range(bisect_left(self.of[kind], start, key=itemgetter(0)), len(self.of[kind])):
            if self.of[kind][at][1] > end:
                return
            yield self.of[kind][at]


def disguised_identifiers(text: str) -> list[tuple[int, int, int]]:
    """Like :func:`plain_identifiers`, for the text without its disguises.

    It is read with and without short runs of number words as digits, as a word such as
    "one" after a card number would spoil it. A single such word beside what is an identifier
    without it is taken for a plain word."""
    found: set[tuple[int, int, int]] = set()
    for least in (_LONG_RUN, 1) if _SHORT_RUN.search(text) else (_LONG_RUN,):
        plain, origin = normalise(text, least)
        starts = [o[0] for o in origin]
        spans, known = set(), _Spans(found)
        for start, kind, end in plain_identifiers(plain):
            first, last = origin[bisect_right(starts, start) - 1], origin[bisect_right(starts, end - 1) - 1]
            start = first[1] + (start - first[0] if first[3] else 0)
            end = last[1] + end - last[0] if last[3] else last[2]
            if not any(
                len(_SHORT_RUN.findall(f"{text[start:a]} {text[b:end]}")) < 2 for a, b in known.inside(start, kind, end)
            ):
                spans.add((start, kind, end))
        found |= spans
    return sorted(found)


def identifiers(text: str | None, disguised: bool = True) -> list[dict]:
    """All identifiers of a text by start, then kind: plain ones, and disguised ones that
    no plain one of their kind contains. ``disguised=False`` skips the latter."""
    if not text:
        return []
    plain = plain_identifiers(text)
    found = dict.fromkeys(plain, True)
    if disguised:
        known = _Spans(plain)
        for start, kind, end in disguised_identifiers(text):
            if not known.around(start, kind, end):
                found.setdefault((start, kind, end), False)
    return [{"kind": KINDS[k], "start": a, "end": b, "plain": found[a, k, b]} for a, k, b in sorted(found)]


def find_personal_data(docs: DataFrame) -> DataFrame:
    """doc_id and ``spans``: kind, start, end and whether it stood there plainly.

    Null and empty texts have no spans; each row is searched for itself. Only doc_id and
    text are read."""
    kind = docs.schema["doc_id"].dataType.simpleString()
    span = pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("plain", pa.bool_())])

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column("text")
            suspect = pc.match_substring_regex(texts, _SUSPECT)
            spans = [identifiers(text.as_py(), odd.as_py()) for text, odd in zip(texts, suspect)]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(spans, pa.list_(span))], ["doc_id", "spans"]
            )

    schema = f"doc_id {kind}, spans array<struct<kind:string,start:int,end:int,plain:boolean>>"
    return docs.select("doc_id", "text").mapInArrow(search, schema)


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def document_identifiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts of the plain identifiers of every document, a digest of them, and all spans."""
    found = find_personal_data(table(spark, data_dir, "documents"))
    plain = F.filter("spans", lambda s: s["plain"])
    kinds = F.transform(plain, lambda s: s["kind"])
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, k))).cast("long").alias(f"n_{k}") for k in KINDS]
    return found.select(
        "doc_id", *counts, F.sha2(_listed(plain), 256).alias("base_sha256"), _listed(F.col("spans")).alias("spans")
    )
