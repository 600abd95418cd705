"""Personal data in texts, also where it is written to escape detection.

Plain e-mail addresses, IP addresses, card and phone numbers are found as they stand. A text is
then rewritten step by step: look-alike characters, invisible ones, "at" and "dot" spelled out,
digits as words. Every rewritten character remembers which source characters it stands for, so
what is found in the rewritten text is reported, or masked, where it lies in the source.
"""

from __future__ import annotations

import re
import unicodedata
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.common import read_table

KINDS = ("email", "ip", "card", "phone")

_LOCAL_END = re.compile(r"[^A-Za-z0-9._%+-]")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"[0-9](?<![0-9].)[0-9]*+(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")


def find_emails(text: str) -> Iterator[tuple[int, int]]:
    done, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > done and not _LOCAL_END.match(text, start - 1):
            start -= 1
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            done = domain.end()
            yield start, done
        else:
            done = at + 1
        at = text.find("@", at + 1)


def find_ips(text: str) -> Iterator[tuple[int, int]]:
    for m in _IP.finditer(text):
        if all(len(part) <= 3 and int(part) <= 255 for part in (p.lstrip("0") or "0" for p in m[0].split("."))):
            yield m.span()


def passes_luhn(digits: str) -> bool:
    doubled = sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (doubled + sum(map(int, digits[-1::-2]))) % 10 == 0


def find_cards(text: str) -> Iterator[tuple[int, int]]:
    for m in _CARD.finditer(text):
        if m.end() - m.start() >= 13:
            digits = m[0].replace(" ", "").replace("-", "")
            if 13 <= len(digits) <= 19 and passes_luhn(digits):
                yield m.span()


def find_phones(text: str) -> Iterator[tuple[int, int]]:
    for m in _PHONE.finditer(text):
        if 9 <= sum(c.isdigit() for c in m[0]) <= 15:
            yield m.span()


FINDERS: dict[str, Callable[[str], Iterator[tuple[int, int]]]] = dict(zip(KINDS, (find_emails, find_ips, find_cards, find_phones), strict=True))

# Cyrillic and Greek letters, dashes, dots and signs that look like these ASCII characters.
LOOKALIKES = {
    "a": "аα", "c": "сϲ", "d": "ԁ", "e": "е", "h": "һ", "i": "іι", "j": "ј", "k": "κ", "l": "ӏ", "n": "ո", "o": "оοօ", "p": "рρ",
    "q": "ԛ", "s": "ѕ", "u": "υս", "v": "ν", "w": "ԝ", "x": "хχ", "y": "уγ",
    "A": "АΑ", "B": "ВΒ", "C": "СϹ", "E": "ЕΕ", "H": "НΗ", "I": "ІΙ", "J": "Ј", "K": "КΚ", "M": "МΜ", "N": "Ν", "O": "ОΟ", "P": "РΡ",
    "S": "Ѕ", "T": "ТΤ", "X": "ХΧ", "Y": "ҮΥ", "Z": "Ζ",
    "-": "\u2010\u2011\u2012\u2013\u2014\u2212", ".": "․。｡", "@": "﹫", " ": "\u00a0\u2007\u2009\u202f",
}


def lookalike_table() -> dict[str, str]:
    """The characters above, full-width and mathematical forms, and the digits of all scripts."""
    table = {c: plain for plain, like in LOOKALIKES.items() for c in like}
    for c in map(chr, range(0x80, 0x20000)):
        if unicodedata.category(c) == "Nd":
            table[c] = str(unicodedata.decimal(c))
        elif "\uff01" <= c <= "\uff5e" or "\U0001d400" <= c <= "\U0001d6a3":
            table[c] = unicodedata.normalize("NFKC", c)
    return table


_LOOKALIKE = lookalike_table()
_INVISIBLE = re.compile("[\u00ad\u200b-\u200f\u2060-\u2064\ufeff]+")

# "At" and "dot" in English, French, German and Spanish.
_AT, _DOT = "at|arobase|ät|arroba", "dot|point|punkt|punto"
_OPEN, _CLOSE, _SPACE = r"[ \t]{0,3}[\[({<][ \t]{0,3}", r"[ \t]{0,3}[\])}>][ \t]{0,3}", r"[ \t]{1,3}"
_DOTS = re.compile(rf"{_OPEN}(?:{_DOT}|\.){_CLOSE}|{_SPACE}(?:{_DOT}){_SPACE}")
# An "at" between spaces only counts before the spelled-out name of a host in one of these
# domains, since "look at the dot on it" is no address.
DOMAINS = "com org net edu gov info biz io ai app dev eu uk de fr es ch nl pl br ru cn jp"
_HOST = rf"(?:[a-z0-9.-]++(?:{_DOTS.pattern}))++(?:{'|'.join(DOMAINS.split())})(?![a-z0-9])"
_ATS = re.compile(rf"{_OPEN}(?:{_AT}|@){_CLOSE}|{_SPACE}@{_SPACE}|{_SPACE}(?:{_AT}){_SPACE}(?={_HOST})")
_HIDDEN_SIGN = re.compile(rf"[\[({{<][ \t]*+(?:{_AT}|{_DOT}|[.@])[ \t]*+[\])}}>]|[ \t](?:@|{_DOT})[ \t]")

# The digits in the same languages.
DIGIT_WORDS = {
    word: str(digit)
    for digit, words in enumerate((
        "zero zéro null cero", "one un eins uno", "two deux zwei dos", "three trois drei tres", "four quatre vier cuatro",
        "five cinq fünf cinco", "six sechs seis", "seven sept sieben siete", "eight huit acht ocho", "nine neuf neun nueve",
    ))
    for word in words.split()
}
_DIGIT = "|".join(sorted(DIGIT_WORDS, key=len, reverse=True))
_DIGIT_WORD = re.compile(rf"(?:{_DIGIT})(?!\w)")
# A digit as a word and then at least two more digits or numbers.
_GAP = r"[ \t,.()-]{1,3}"
_SPELLED = re.compile(rf"(?:{_DIGIT})(?:{_GAP}(?:{_DIGIT}|[0-9]++)(?!\w)){{2,}}")
_LETTER_DIGITS = re.compile(r"[OoIl](?<=[0-9.-].)(?=[OoIl]{0,9}[0-9])|[OoIl](?<=[0-9][ ].)(?=[0-9])|[OoIl](?<=[0-9].)(?=[.-]?[0-9])")
_PLUS = re.compile(r"[Pp](?:lus|LUS)[ \t]{1,3}(?=[(]?[0-9])")

Edit = tuple[int, int, str]


def lower(text: str) -> str:
    """The text in lower case, each character in its place."""
    lowered = text.lower()
    return lowered if len(lowered) == len(text) else "".join(c.lower() if len(c.lower()) == 1 else c for c in text)


def plain_characters(text: str) -> Iterator[Edit]:
    if not text.isascii() and (found := _LOOKALIKE.keys() & set(text)):
        for m in re.finditer("[" + re.escape("".join(found)) + "]", text):
            yield *m.span(), _LOOKALIKE[m[0]]


def plain_signs(text: str) -> Iterator[Edit]:
    text = lower(text)
    if _HIDDEN_SIGN.search(text):
        end = 0
        for start, stop, sign in sorted((*m.span(), sign) for sign, signs in (("@", _ATS), (".", _DOTS)) for m in signs.finditer(text)):
            if start >= end:
                yield start, stop, sign
                end = stop


def plain_digits(text: str) -> Iterator[Edit]:
    """Digit words as digits, without the spaces between them."""
    text = lower(text)
    for run in _SPELLED.finditer(text):
        start, end = run.span()
        if start and text[start - 1].isalpha():
            continue
        last = None
        for m in _DIGIT_WORD.finditer(text, start, end):
            if last is not None and not text[last : m.start()].strip(" \t,"):
                yield last, m.start(), ""
            yield *m.span(), DIGIT_WORDS[m[0]]
            last = m.end()


STEPS: tuple[Callable[[str], Iterator[Edit]], ...] = (
    plain_characters,
    lambda text: ((*m.span(), "") for m in _INVISIBLE.finditer(text)),
    plain_signs,
    plain_digits,
    lambda text: ((*m.span(), "0" if m[0] in "Oo" else "1") for m in _LETTER_DIGITS.finditer(text)),
    lambda text: ((*m.span(), "+") for m in _PLUS.finditer(text)),
)


def rewrite(text: str) -> tuple[str, np.ndarray, np.ndarray] | None:
    """The text without disguises, and the first and the end source position of each of its
    characters; None if no step changes it."""
    starts = ends = None
    for step in STEPS:
        edits = list(step(text))
        if not edits:
            continue
        if starts is None:
            starts = np.arange(len(text))
            ends = starts + 1
        parts, firsts, lasts, done = [], [], [], 0
        for start, end, new in edits:
            parts += text[done:start], new
            firsts += starts[done:start], np.full(len(new), starts[start])
            lasts += ends[done:start], np.full(len(new), ends[end - 1])
            done = end
        text = "".join(parts) + text[done:]
        starts, ends = np.concatenate([*firsts, starts[done:]]), np.concatenate([*lasts, ends[done:]])
    return None if starts is None else (text, starts, ends)


def find_spans(text: str) -> list[tuple[str, int, int, bool]]:
    """(kind, start, end, disguised) of all identifiers, by kind and start. Disguised ones that
    overlap a plain one of their kind are left out."""
    plain = {kind: list(find(text)) for kind, find in FINDERS.items()}
    found = [(kind, *span, False) for kind, spans in plain.items() for span in spans]
    rewritten = rewrite(text)
    if rewritten:
        clear, starts, ends = rewritten
        for kind, find in FINDERS.items():
            for start, end in find(clear):
                span = int(starts[start]), int(ends[end - 1])
                if all(span[1] <= a or b <= span[0] for a, b in plain[kind]):
                    found.append((kind, *span, True))
        found.sort(key=lambda s: (KINDS.index(s[0]), s[1]))
    return found


SPANS = "array<struct<kind: string, start: int, end: int, disguised: boolean>>"


def find_identifiers(docs: DataFrame) -> DataFrame:
    """(doc_id, spans) of each row of `docs` (doc_id, text; other columns are ignored). Positions
    are code points, ends exclusive. A null text has no spans, repeated rows have theirs each."""
    kind = docs.schema["doc_id"].dataType.simpleString()
    struct = pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("disguised", pa.bool_())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            spans = [[dict(zip(struct.names, s, strict=True)) for s in find_spans(t.as_py() or "")] for t in batch.column("text")]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(spans, pa.list_(struct))], ["doc_id", "spans"])

    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, spans {SPANS}")


def mask_identifiers(docs: DataFrame) -> DataFrame:
    """`docs` with every identifier in its texts replaced by its kind, as in `[email]`. Where
    two kinds overlap, one mark stands for both. Null texts stay null."""
    at = docs.columns.index("text")

    def masked(text: str | None) -> str | None:
        parts, done = [], 0
        for start, end, kind in sorted((s, e, k) for k, s, e, _ in find_spans(text or "")):
            if start >= done:
                parts += text[done:start], f"[{kind}]"
            done = max(done, end)
        return "".join(parts) + text[done:] if parts else text

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = pa.array([masked(t.as_py()) for t in batch.column(at)], batch.schema.field(at).type)
            yield batch.set_column(at, batch.schema.field(at), texts)

    return docs.mapInArrow(run, docs.schema)


def described(spans: Column) -> Column:
    """Spans as text: kind:start:end, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def documents_with_identifiers(spark: SparkSession, folder: str) -> DataFrame:
    """For all documents the number of plain identifiers of each kind, a digest of where they
    are, and all spans, disguised ones included."""
    found = find_identifiers(read_table(spark, folder, "documents"))
    plain = F.filter("spans", lambda s: ~s["disguised"])

    def count(kind: str) -> Column:
        return F.size(F.filter(plain, lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select("doc_id", *map(count, KINDS), F.sha2(described(plain), 256).alias("base_sha256"), described(F.col("spans")).alias("spans"))
