"""Personal data against the plain patterns, and disguised forms mapped back to their source.
All names, numbers and addresses are made up for the tests."""

from __future__ import annotations

import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tidemark.llm import identifiers

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
PIECES = ["a", "b.", "@", "@b.c", ".", "-", " ", "5", "12", "300", "+", "(", ")", "_", "+1", "4111111111111111", "1.2.3.4", "007", "é"]


def valid(kind, found):
    digits = re.sub("[^0-9]", "", found)
    if kind == "ip":
        return all(int(part) <= 255 for part in found.split("."))
    if kind == "card":
        doubled = "".join(str(int(d) * (1 + i % 2)) for i, d in enumerate(reversed(digits)))
        return 13 <= len(digits) <= 19 and sum(map(int, doubled)) % 10 == 0
    return kind == "email" or 9 <= len(digits) <= 15


@settings(max_examples=2000, deadline=None)
@given(st.lists(st.sampled_from(PIECES), max_size=14).map("".join))
def test_plain_identifiers_match_the_patterns(text):
    expected = [(kind, *m.span()) for kind, p in PATTERNS.items() for m in re.finditer(p, text) if valid(kind, m[0])]
    assert [s[:3] for s in identifiers.find_spans(text) if not s[3]] == expected


@pytest.mark.parametrize(("kind", "disguised"), [
    ("email", "jo.doe [at] example [dot] com"), ("email", "jo dot doe at mail3 dot example dot org"), ("email", "JO AT EXAMPLE DOT COM"),
    ("email", "jо@exаmple.com"), ("email", "ｊｏ＠ｅｘ．ｃｏｍ"), ("email", "jo\u00ad@exa\u200bmple.com"), ("email", "jo(arroba)ejemplo(punto)es"),
    ("ip", "192[.]168[.]0[.]1"), ("ip", "one nine two dot one six eight dot one dot one"), ("ip", "１92.168.0.١"),
    ("card", "4111\u20131111\u20131111\u20131111"), ("card", "four one one one, one one one one, one one one one, one one one one"), ("card", "4111 1l11 I111 1111"),
    ("phone", "plus one seven four three five five five three eight two four"), ("phone", "+1\u00a0(743)\u00a0555-3824"),
])
def test_disguised_identifiers_are_found_in_the_source(kind, disguised):
    text = f"İé: {disguised}, 漢字"
    assert [(k, text[a:b]) for k, a, b, hidden in identifiers.find_spans(text) if hidden] == [(kind, disguised)]


@pytest.mark.parametrize("text", [
    "look at the dot on it", "one two three go", "See you at noon. Point taken.", "We met at example dot", "the year 2004 or 2005", "О чём это он", "in 1 of 20 (5) cases",
])
def test_ordinary_text_has_none(text):
    assert identifiers.find_spans(text) == []


def test_tables(documents):
    texts = [None, "", "a@b.c 1.2.3.4", "a@b.c 1.2.3.4", "x " * 100_000 + "jo [at] b [dot] com", "+1 555 010 9999 4111"]
    docs = documents(*texts)
    got = {r.doc_id: [tuple(s)[:3] for s in r.spans] for r in identifiers.find_identifiers(docs).collect()}
    both = [("email", 0, 5), ("ip", 6, 13)]
    assert got == {0: [], 1: [], 2: both, 3: both, 4: [("email", 200_000, 200_019)], 5: [("phone", 0, 20)]}
    masked = identifiers.mask_identifiers(docs)
    assert masked.columns == docs.columns
    assert [r.text for r in masked.orderBy("doc_id").collect()] == [None, "", "[email] [ip]", "[email] [ip]", "x " * 100_000 + "[email]", "[phone]"]
    assert identifiers.find_identifiers(docs.limit(0)).count() == identifiers.mask_identifiers(docs.limit(0)).count() == 0
