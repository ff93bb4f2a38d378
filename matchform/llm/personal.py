"""Find personal data in texts, also where it is written in disguise.

E-mail addresses, IP addresses, card and phone numbers are matched in a text as
it stands.  Texts that may hold disguises are also rewritten by two transducers:
one replaces characters that only look like ASCII ones and leaves out invisible
ones, the other turns spelled digits ("plus four four") and spelled marks
("(at)", "dot") into the characters they stand for.  Both keep, for each
character they write, the place it came from, so what is found in the rewritten
text is returned as a span of the original.
"""

from __future__ import annotations

import re
import string
import unicodedata

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KINDS = ("email", "ip", "card", "phone")
SPANS = "array<struct<kind:string,start:int,end:int,value:string>>"
_ARROW_SPANS = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()),
                                   ("value", pa.string())]))

_LOCAL = frozenset(string.ascii_letters + string.digits + "._%+-")
_AT_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9]){15,}+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_DOUBLED = (0, 2, 4, 6, 8, 1, 3, 5, 7, 9)  # digit sum of twice a digit, for the Luhn check

#: Characters that look like an ASCII one but aren't a compatibility form of it.
LOOKALIKES = {
    "а": "a", "е": "e", "о": "o", "р": "p", "с": "c", "у": "y", "х": "x", "і": "i", "ј": "j", "ѕ": "s", "һ": "h",
    "ԁ": "d", "ԛ": "q", "ԝ": "w", "А": "A", "В": "B", "Е": "E", "К": "K", "М": "M", "Н": "H", "О": "O", "Р": "P",
    "С": "C", "Т": "T", "Х": "X", "І": "I", "Ј": "J", "Ѕ": "S", "ο": "o", "ν": "v", "ι": "i", "ɡ": "g", "ı": "i",
    "‐": "-", "‑": "-", "‒": "-", "–": "-", "−": "-", "。": ".",
}
_DIGITS = {"zero": "0", "oh": "0", "one": "1", "two": "2", "three": "3", "four": "4", "five": "5", "six": "6",
           "seven": "7", "eight": "8", "nine": "9"}
_DIGIT = "(?:" + "|".join(_DIGITS) + ")"
_GAP = r"[\x20,-]{1,2}"
#: Three or more spelled digits, with dots between them and a plus before them.
_SPELLED = re.compile(rf"\b(?:plus{_GAP})?{_DIGIT}(?:{_GAP}(?:dot{_GAP})?{_DIGIT}){{2,}}\b", re.I)
_AT, _DOT = (rf"\x20{{0,2}}[\[({{<]\x20?(?:{mark})\x20?[\])}}>]\x20{{0,2}}" for mark in ("at|@", r"dot|\."))
#: An address with a mark in brackets, or with both marks as bare words.
_ADDRESS = re.compile(
    rf"(?<![A-Za-z0-9-])[A-Za-z0-9-]{{1,64}}(?:(?:{_AT}|@)[A-Za-z0-9-]{{1,63}}(?:(?:{_DOT}|\x20dot\x20|\.)[A-Za-z0-9-]{{1,63}})+"
    rf"|\x20at\x20[A-Za-z0-9-]{{1,63}}(?:(?:{_DOT}|\x20dot\x20)[A-Za-z0-9-]{{1,63}})+)", re.I)
_ADDRESS_MARK = re.compile(rf"(?P<at>{_AT}|\x20at\x20)|(?P<dot>{_DOT}|\x20dot\x20)", re.I)
_BRACKETED = re.compile(r"[\[({<]\x20?(?:at|@|dot|\.)\x20?[\])}>]")
_SPELLED_PAIR = re.compile(rf"[\x20,-]{_DIGIT}{_GAP}(?:dot{_GAP})?{_DIGIT}")


def _may_spell(text: str) -> bool:
    """Whether a text may hold a spelled address or number; quick to say for most."""
    text = text.lower()
    return bool(" dot " in text or _BRACKETED.search(text) or _SPELLED_PAIR.search(text))


class _Plain(dict):
    """Code point to what it is replaced by: an ASCII character, or None to leave it out."""

    def __missing__(self, code: int) -> str | int | None:
        char = chr(code)
        if code < 128:
            new = code
        elif unicodedata.category(char) == "Cf":
            new = None
        elif char in LOOKALIKES:
            new = LOOKALIKES[char]
        elif unicodedata.decimal(char, None) is not None:
            new = str(unicodedata.decimal(char))
        else:
            form = unicodedata.normalize("NFKC", char)
            new = form if len(form) == 1 and form.isascii() else code
        self[code] = new
        return new


_PLAIN = _Plain()


def _changed(text: str) -> set[str]:
    """The characters of a text that a plain form exists for."""
    return {c for c in set(text) if _PLAIN[ord(c)] != ord(c)}


class Traced:
    """A rewritten text; character i stands for the original's characters from begin[i] to end[i]."""

    def __init__(self, text: str, begin: np.ndarray, end: np.ndarray, new: np.ndarray):
        self.text, self.begin, self.end, self.new = text, begin, end, new

    @classmethod
    def of(cls, text: str) -> Traced:
        at = np.arange(len(text) + 1, dtype=np.int32)
        return cls(text, at[:-1], at[1:], np.zeros(len(text), bool))

    def plain_characters(self) -> Traced:
        """Lookalikes become ASCII characters, invisible characters are left out."""
        changed = _changed(self.text)
        dropped = {c for c in changed if _PLAIN[ord(c)] is None}
        keep = np.fromiter((c not in dropped for c in self.text), bool, len(self.text))
        new = np.fromiter((c in changed for c in self.text), bool, len(self.text))
        # A character next to one left out counts as new, as do all that were replaced.
        new[1:] |= ~keep[:-1]
        return Traced(self.text.translate(_PLAIN), self.begin[keep], self.end[keep], (self.new | new)[keep])

    def replace(self, changes: list[tuple[int, int, str]]) -> Traced:
        """Replace spans (start, end, new text), in order, which must not overlap."""
        if not changes:
            return self
        text, begin, end, new, at = [], [], [], [], 0
        for start, stop, by in changes:
            text += [self.text[at:start], by]
            begin += [self.begin[at:start], np.full(len(by), self.begin[start])]
            end += [self.end[at:start], np.full(len(by), self.end[stop - 1])]
            new += [self.new[at:start], np.ones(len(by), bool)]
            at = stop
        return Traced("".join(text) + self.text[at:], *(np.concatenate([*parts, own[at:]]) for parts, own in (
            (begin, self.begin), (end, self.end), (new, self.new))))

    def plain_words(self) -> Traced:
        """Spelled digits and marks of addresses become the characters they stand for."""
        digits = [(m.start(), m.end(), "".join(
            _DIGITS.get(w, {"plus": "+", "dot": "."}.get(w, "")) for w in re.findall("[a-z]+", m[0].lower())))
            for m in _SPELLED.finditer(self.text)]
        out = self.replace(digits)
        marks = [(a.start() + m.start(), a.start() + m.end(), "@" if m["at"] else ".")
                 for a in _ADDRESS.finditer(out.text) for m in _ADDRESS_MARK.finditer(a[0])]
        return out.replace(marks)


def _luhn(digits: str) -> bool:
    return (sum(map(int, digits[-1::-2])) + sum(_DOUBLED[int(d)] for d in digits[-2::-2])) % 10 == 0


def identifiers(text: str) -> list[tuple[str, int, int]]:
    """(kind, start, end) of all identifiers written plainly, by kind, then start; those of a kind don't overlap.

    Takes time in proportion to the length of the text, whatever it holds.
    """
    found, floor = [], 0
    if "@" in text:
        for m in _AT_DOMAIN.finditer(text):
            start = m.start()
            while start > floor and text[start - 1] in _LOCAL:
                start -= 1
            if start < m.start():
                found.append(("email", start, m.end()))
                floor = m.end()
    found += [("ip", *m.span()) for m in _IP.finditer(text)
              if all(len(part) <= 3 and int(part or 0) <= 255 for part in (p.lstrip("0") for p in m[0].split(".")))]
    for m in _CARD.finditer(text):
        digits = m[0].replace(" ", "").replace("-", "")
        if len(digits) <= 19 and _luhn(digits):
            found.append(("card", *m.span()))
    if "+" in text:
        found += [("phone", *m.span()) for m in _PHONE.finditer(text) if 8 <= sum(c.isdigit() for c in m[0]) <= 15]
    return found


def personal_spans(text: str | None) -> tuple[list[tuple[str, int, int, str]], list[tuple[str, int, int, str]]]:
    """Identifiers written plainly, and all identifiers, as (kind, start, end, plain value) by kind, then start."""
    text = text or ""
    base = [(kind, start, end, text[start:end]) for kind, start, end in identifiers(text)]
    looks_plain = text.isascii() or not _changed(text)
    if looks_plain and not _may_spell(text):
        return base, base
    rewritten = Traced.of(text)
    if not looks_plain:
        rewritten = rewritten.plain_characters()
    if looks_plain or _may_spell(rewritten.text):
        rewritten = rewritten.plain_words()
    more = []
    for kind, start, end in identifiers(rewritten.text):
        if rewritten.new[start:end].any():
            first, last = int(rewritten.begin[start]), int(rewritten.end[end - 1])
            if not any(k == kind and s < last and first < e for k, s, e, _ in base):
                more.append((kind, first, last, rewritten.text[start:end]))
    return base, sorted(base + more, key=lambda s: (KINDS.index(s[0]), s[1])) if more else base


def _find(texts: pa.Array) -> pa.Array:
    pairs = [personal_spans(text.as_py()) for text in texts]
    columns = [pa.array([[dict(zip(("kind", "start", "end", "value"), span)) for span in pair[i]] for pair in pairs],
                        _ARROW_SPANS) for i in (0, 1)]
    return pa.StructArray.from_arrays(columns, ["base", "spans"])


def with_personal_data(docs: DataFrame) -> DataFrame:
    """Adds ``personal``: the identifiers in the column ``text`` of each row, as a struct of two lists.

    ``base`` has those written plainly, ``spans`` also the disguised ones that
    overlap none of their kind.  Each is (kind, start, end, value): places count
    code points, ends are exclusive, and the value is written plainly.  Both are
    ordered by kind (as in ``KINDS``), then start.

    Null and empty texts have none.  All other columns and repeated rows stay as
    they are; a column that is already called ``personal`` is replaced.  Spelled
    digits count from three in a row.  An address spelled with bare words needs
    both ("ann at example dot com"), which also holds for a phrase like "look at
    example dot com".
    """
    find = F.arrow_udf(_find, f"struct<base:{SPANS},spans:{SPANS}>")
    return docs.withColumn("personal", find(F.col("text")))
