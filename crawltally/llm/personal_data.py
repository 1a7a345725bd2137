"""Personal data in texts: where it stands and of which kind.

One pass of an Aho-Corasick automaton finds the places where personal data
can be: at-signs, plus signs, digits, ``://`` and words such as "account". From
there a small parser per kind goes left and right to the ends of the address
or number and validates it. Nothing else of a text is looked at twice.

Null and empty texts have no personal data. Positions are code points, ends
exclusive. Spans of one kind never overlap; those of different kinds can.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

#: Kinds in the order in which spans are listed.
KINDS = ("email", "ip", "card", "phone", "iban", "account", "login")
#: Words before an account number.
ACCOUNT_WORDS = ("account", "acct", "konto", "kontonummer", "compte", "cuenta")

LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
IP = re.compile(r"([0-9]++)\.([0-9]++)\.([0-9]++)\.([0-9]++)")
DIGITS = re.compile(r"[0-9]++")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
IBAN = re.compile(r"[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?(?![A-Za-z0-9])")
ACCOUNT = re.compile(r"(?: ?(?:number|no\.?|nr\.?|#))?[ :=#]{1,3}([0-9](?:[ -]?[0-9]){5,16})(?![0-9])", re.IGNORECASE)
LOGIN = re.compile(r"://([^\s/?#@:]++:[^\s/?#@]++)@[A-Za-z0-9\[]")


def passes_luhn(digits: str) -> bool:
    total = 0
    for i, digit in enumerate(reversed(digits)):
        value = int(digit) * (1 + i % 2)
        total += value - 9 * (value > 9)
    return total % 10 == 0


def passes_iban(text: str) -> bool:
    text = text.replace(" ", "")
    return 15 <= len(text) <= 34 and int("".join(str(int(c, 36)) for c in text[4:] + text[:4])) % 97 == 1


def _cues() -> ahocorasick.Automaton:
    found = ahocorasick.Automaton()
    for cue in ("@", "+", "://", *"0123456789"):
        found.add_word(cue, (cue if not cue.isdigit() else "0", len(cue)))
    for word in ACCOUNT_WORDS:
        for written in {word, word.capitalize(), word.upper()}:
            found.add_word(written, ("account", len(word)))
    found.make_automaton()
    return found


def personal_spans(text: str, cues: ahocorasick.Automaton) -> Iterator[tuple[str, int, int]]:
    """``kind, start, end`` of the personal data in a text, as it is found."""
    email = ip = card = iban = 0  # up to where each kind has been read
    for last, (cue, size) in cues.iter(text):
        at = last - size + 1
        if cue == "0":
            if at >= card:
                found = CARD.match(text, at)
                card = found.end() if found else at + 1
                if found:
                    digits = found[0].replace(" ", "").replace("-", "")
                    if 13 <= len(digits) <= 19 and passes_luhn(digits):
                        yield "card", at, card
            if at >= ip:
                found = IP.match(text, at)
                ip = found.end() if found else DIGITS.match(text, at).end()
                if found and all(len(part.lstrip("0")) <= 3 and int(part[-3:]) <= 255 for part in found.groups()):
                    yield "ip", at, ip
            if at >= iban + 2 and text[at - 2: at].isupper() and not text[at - 3: at - 2].isalnum():
                found = IBAN.match(text, at - 2)
                if found and passes_iban(found[0]):
                    iban = found.end()
                    yield "iban", at - 2, iban
        elif cue == "@":
            start = at
            while start > email and text[start - 1] in LOCAL:
                start -= 1
            found = DOMAIN.match(text, at) if start < at else None
            if found:
                email = found.end()
                yield "email", start, email
        elif cue == "+":
            found = PHONE.match(text, at)
            if found and 9 <= sum(c.isdigit() for c in found[0]) <= 15:
                yield "phone", at, found.end()
        elif cue == "account":
            found = ACCOUNT.match(text, last + 1)
            if found and not text[at - 1: at].isalnum():
                yield "account", *found.span(1)
        else:
            found = LOGIN.match(text, at)
            if found:
                yield "login", *found.span(1)


def find_personal_data(text: Column) -> Column:
    """The personal data of a text as an array of ``kind, start, end``, by kind
    in the order of ``KINDS``, then by start."""

    @F.arrow_udf("array<struct<kind: string, start: int, end: int>>")
    def of(texts: pa.Array) -> pa.Array:
        cues, order = _cues(), {kind: i for i, kind in enumerate(KINDS)}
        out = [sorted(personal_spans(t.as_py() or "", cues), key=lambda s: (order[s[0]], s[1])) for t in texts]
        span = pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())])
        return pa.array([[dict(zip(("kind", "start", "end"), s, strict=True)) for s in spans] for spans in out], pa.list_(span))

    return of(text)


def mask_personal_data(text: Column, spans: Column) -> Column:
    """The text with each span replaced by its kind, such as ``<EMAIL>``; of
    overlapping spans the first, or the longest of those that start together."""

    @F.arrow_udf("string")
    def of(texts: pa.Array, found: pa.Array) -> pa.Array:
        out = []
        for text, spans in zip(texts, found, strict=True):
            text, done, parts = text.as_py(), 0, []
            for span in sorted(spans.as_py() or [], key=lambda s: (s["start"], -s["end"])):
                if span["start"] >= done:
                    parts += [text[done: span["start"]], f"<{span['kind'].upper()}>"]
                    done = span["end"]
            out.append(None if text is None else "".join(parts) + text[done:])
        return pa.array(out, pa.string())

    return of(text, spans)
