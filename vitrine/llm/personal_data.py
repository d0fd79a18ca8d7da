"""Personal data in texts: e-mail and IP addresses, card and phone numbers, plain or disguised.

Plain identifiers are found as written.  For disguised ones a text passes through transducers that
undo the disguise and note, for every character they write, which source characters it came from:
look-alike letters, spelled digits, and "at" and "dot" for the signs.  Identifiers of the normalised
text are then mapped back, so every span refers to the text as it came in.
"""

from __future__ import annotations

import re
import unicodedata
from bisect import bisect_right
from collections.abc import Callable, Iterator
from copy import copy

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

KINDS = ("email", "ip", "card", "phone")
SPANS = "array<struct<kind: string, start: long, end: long, plain: boolean>>"

_DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

# Cyrillic and Greek letters that look like Latin ones.
LOOK_ALIKES = {
    "а": "a", "е": "e", "о": "o", "р": "p", "с": "c", "у": "y", "х": "x", "і": "i", "ј": "j", "ѕ": "s",
    "А": "A", "В": "B", "Е": "E", "К": "K", "М": "M", "Н": "H", "О": "O", "Р": "P", "С": "C", "Т": "T", "Х": "X",
    "α": "a", "ο": "o", "ν": "v", "ρ": "p", "Α": "A", "Β": "B", "Ε": "E", "Ο": "O", "Ρ": "P", "Τ": "T",
}
# English, German, French and Spanish names of the digits and of the signs in numbers and addresses.
DIGITS = ["zero null zéro cero", "one eins un uno", "two zwei zwo deux dos", "three drei trois tres", "four vier quatre cuatro",
          "five fünf cinq cinco", "six sechs seis", "seven sieben sept siete", "eight acht huit ocho", "nine neun neuf nueve"]
DOTS, ATS = "dot punkt point punto", "at ät arobase arobas arroba"
DIGIT_WORDS = {word: str(digit) for digit, words in enumerate(DIGITS) for word in words.split()} | dict.fromkeys(DOTS.split(), ".") | {"plus": "+", "más": "+"}
_DOT_WORD, _AT_WORD = (f"(?i:{'|'.join(sorted(x.split(), key=len, reverse=True))})" for x in (DOTS, ATS))
_DIGIT_WORD = rf"(?:{'|'.join(DIGIT_WORDS)})(?![^\W_])"
_ODD_CHARACTER = re.compile(r"[Ͱ-ӿ٠-٩۰-۹०-९​-‍⁠﻿！-～]")
# Runs of at least three number words, or of words and figures, from the closest reading to the widest: a number that
# stands before an identifier belongs to it in one reading and not in another.
_DIGITS = rf"(?:{_DIGIT_WORD}|[0-9]++(?![A-Za-z]))"
_DIGIT_RUNS = [re.compile(rf"(?<![^\W_]){part}(?:(?:{between}|\.){part}){{2,}}+", re.IGNORECASE)
               for between in ("[ -]", r"[\s,;:/()_–-]{1,4}") for part in (_DIGIT_WORD, _DIGITS)]
_DOT = re.compile(rf"\s{{0,2}}[\[({{<]\s{{0,2}}{_DOT_WORD}\s{{0,2}}[\])}}>]\s{{0,2}}|(?<=[A-Za-z0-9])\s{{1,2}}{_DOT_WORD}\s{{1,2}}(?=[A-Za-z0-9])")
# A bare "at" stands for the sign before a domain that is not itself the local part of an address.
_HOST = r"(?:[A-Za-z0-9-]{1,63}\.){1,8}[A-Za-z][A-Za-z0-9-]"
_AT = re.compile(rf"\s{{0,2}}[\[({{<]\s{{0,2}}{_AT_WORD}\s{{0,2}}[\])}}>]\s{{0,2}}"
                 rf"|(?<=[A-Za-z0-9])\s{{1,2}}{_AT_WORD}\s{{1,2}}(?={_HOST})"
                 rf"(?![A-Za-z0-9._%+-]{{1,64}}(?:@|\s{{1,2}}{_AT_WORD}\s{{1,2}}{_HOST}))")
# "Look at example.com" names a site: words that come before "at" in plain speech and are hardly a mailbox.
_SPEECH = frozenset("""
    am an and are as available back be been being bought browse but check click directly down download downloaded everything find
    first for found free go hosted her here him home is it just later learn listed live located look looked looking looks me more
    not now off on online only or out over page pages posted published read registered released see seen shopping site sites sold
    start started stay still that the them there these things this those time to today up us version visit was website were work
    worked working works written you
""".split())
_BARE_AT = re.compile(rf"([A-Za-z0-9._%+-]+)\s{{1,2}}{_AT_WORD}\s{{1,2}}([A-Za-z0-9.-]+)")


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """Matches of ``local@domain`` from left to right; looking back from each @ keeps this linear."""
    end, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > end and _is_local(text[start - 1]):
            start -= 1
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            end = domain.end()
            yield start, end
        at = text.find("@", max(end, at + 1))


def _is_local(character: str) -> bool:
    return character.isascii() and (character.isalnum() or character in "._%+-")


def _luhn(digits: str) -> bool:
    doubled = (sum(divmod(2 * int(x), 10)) for x in digits[-2::-2])
    return (sum(map(int, digits[-1::-2])) + sum(doubled)) % 10 == 0


def _digits(text: str) -> str:
    return "".join(filter(str.isdigit, text))


def find_plain(text: str) -> list[tuple[str, int, int]]:
    """Identifiers as written: (kind, start, end), by kind, then start; matches that fail their test are dropped."""
    found = [("email", *x) for x in _emails(text)]
    found += [("ip", *m.span()) for m in _IP.finditer(text) if all(len(x.lstrip("0")) <= 3 and int(x.lstrip("0") or 0) <= 255 for x in m[0].split("."))]
    found += [("card", *m.span()) for m in _CARD.finditer(text) if 13 <= len(x := _digits(m[0])) <= 19 and _luhn(x)]
    return found + [("phone", *m.span()) for m in _PHONE.finditer(text) if 9 <= len(_digits(m[0])) <= 15]


class Traced:
    """A text with the source positions of each of its characters."""

    def __init__(self, text: str):
        self.text, self.starts, self.ends = text, list(range(len(text))), list(range(1, len(text) + 1))

    def rewrite(self, pattern: re.Pattern, write: Callable[[re.Match], list[tuple[str, int, int]]]) -> None:
        """Replace every match by characters, each with the part of this text that it stands for."""
        out, starts, ends, last = [], [], [], 0
        for match in pattern.finditer(self.text):
            begin = match.start()
            out.append(self.text[last:begin])
            starts += self.starts[last:begin]
            ends += self.ends[last:begin]
            for character, start, end in write(match):
                out.append(character)
                starts.append(self.starts[start])
                ends.append(self.ends[end - 1])
            last = match.end()
        if last:
            self.text = "".join([*out, self.text[last:]])
            self.starts, self.ends = starts + self.starts[last:], ends + self.ends[last:]


def _plain_character(match: re.Match) -> list[tuple[str, int, int]]:
    character = match[0]
    if "！" <= character <= "～":
        plain = chr(ord(character) - 0xFEE0)
    elif character.isdecimal():
        plain = str(unicodedata.decimal(character))
    else:
        plain = LOOK_ALIKES.get(character, "" if unicodedata.category(character) == "Cf" else character)
    return [(plain, *match.span())] if plain else []


def _has_word(run: str) -> bool:
    return any(map(str.isalpha, run))


def _spelled_digits(match: re.Match) -> list[tuple[str, int, int]]:
    """A run as digits; what stands between two figures becomes one blank, and nothing is left beside a number word."""
    if not _has_word(match[0]):
        return [(x, match.start() + i, match.start() + i + 1) for i, x in enumerate(match[0])]
    out, figures = [], False
    for part in re.finditer(r"[^\W\d_]+|[0-9]+|\.", match[0]):
        start, end = match.start() + part.start(), match.start() + part.end()
        if part[0].isdigit():
            if figures:
                out.append((" ", out[-1][2], start))
            out += [(x, start + i, start + i + 1) for i, x in enumerate(part[0])]
        else:
            out.append((DIGIT_WORDS.get(part[0].lower(), "."), start, end))
        figures = part[0].isdigit()
    return out


def _names_site(text: str, start: int, end: int) -> bool:
    """Whether an address whose only disguise is a bare "at" is plain speech about a web site or the end of a sentence."""
    bare = _BARE_AT.fullmatch(text, start, end)
    return bool(bare) and (bare[1].lower() in _SPEECH or bare[2].lower().startswith("www.") or text.startswith("/", end)
                           or re.search(r"[a-z]\.[A-Z][a-z]+$", bare[2]) is not None)


def _readings(text: str) -> Iterator[Traced]:
    """The text without its disguises; several times if it holds spelled digits, by how far their runs reach."""
    def spelled(text: str) -> bool:
        return any(map(_has_word, _DIGIT_RUNS[-1].findall(text)))

    if not (any(p.search(text) for p in (_ODD_CHARACTER, _DOT, _AT)) or spelled(text)):
        return
    traced = Traced(text)
    traced.rewrite(_ODD_CHARACTER, _plain_character)
    traced.rewrite(_DOT, lambda match: [(".", *match.span())])
    for pattern in _DIGIT_RUNS if spelled(traced.text) else _DIGIT_RUNS[:1]:
        reading = copy(traced)
        reading.rewrite(pattern, _spelled_digits)
        reading.rewrite(_AT, lambda match: [("@", *match.span())])
        yield reading


def find_personal(text: str) -> list[tuple[str, int, int, bool]]:
    """Plain and disguised identifiers: (kind, start, end, plain) in source characters, by kind, then start.

    Of disguised ones of a kind that overlap, as different readings of spelled digits give them, the longest counts.
    """
    plain = find_plain(text)
    known = {kind: [x[1:] for x in plain if x[0] == kind] for kind in KINDS}
    hidden = set()
    for reading in _readings(text):
        for kind, a, b in find_plain(reading.text):
            start, end = reading.starts[a], reading.ends[b - 1]
            if text[start:end] == reading.text[a:b] or kind == "email" and _names_site(text, start, end):
                continue
            before = bisect_right(known[kind], end - 1, key=lambda x: x[0])
            if before and known[kind][before - 1][1] > start:  # it must add more to a plain one than a stray number word
                first, last = known[kind][before - 1]
                more = [text[x] for x, y in zip(reading.starts[a:b], reading.text[a:b], strict=True) if y.isalnum() and not first <= x < last]
                if not more or kind != "email" and len(more) < 3 and any(map(str.isalpha, more)):
                    continue
            hidden.add((kind, start, end))
    found: list[tuple[str, int, int, bool]] = []
    for kind, start, end in sorted(hidden):
        if found and found[-1][0] == kind and start < found[-1][2]:
            if end - start <= found[-1][2] - found[-1][1]:
                continue
            found.pop()
        found.append((kind, start, end, False))
    return sorted([*found, *((*x, True) for x in plain)], key=lambda x: (KINDS.index(x[0]), x[1]))


def personal_spans(text: Column) -> Column:
    """Where a text holds personal data: an array of (kind, start, end, plain), by kind, then start.

    Positions count characters, the end exclusive.  ``plain`` marks identifiers found as written; the others are
    disguised and lie within no plain one of their kind.  Null and empty texts give an empty array.
    """
    @F.pandas_udf(SPANS)
    def spans(texts: pd.Series) -> pd.Series:
        return texts.map(lambda x: [dict(zip(("kind", "start", "end", "plain"), y, strict=True)) for y in find_personal(x or "")])
    return spans(F.coalesce(text, F.lit("")))


def masked(text: Column) -> Column:
    """The text with every piece of personal data replaced by its kind in angle brackets; null stays null."""
    @F.pandas_udf("string")
    def mask(texts: pd.Series) -> pd.Series:
        return texts.map(lambda x: x if x is None else mask_personal(x))
    return mask(text)


def mask_personal(text: str) -> str:
    """Replace personal data by ``<EMAIL>`` and so on; spans of different kinds that overlap are replaced as one."""
    out, last = [], 0
    for start, end, kind in sorted((start, end, kind) for kind, start, end, _ in find_personal(text)):
        if start >= last:
            out += [text[last:start], f"<{kind.upper()}>"]
        last = max(last, end)
    return "".join([*out, text[last:]])
