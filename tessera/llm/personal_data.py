"""Personal data in texts, found by expanding anchors that an Aho-Corasick automaton reports."""

from __future__ import annotations

import re
from collections.abc import Iterator

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame

#: In the order in which spans are listed.
KINDS = ("email", "ip", "card", "phone", "address", "account")

#: Words before an account number or a secret, in lower case.
CUES = ("account", "iban", "passport", "password", "passwd", "api_key", "apikey", "secret", "ssn", "token")

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DIGITS = "0123456789"
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"[0-9]+(?:\.[0-9]+){3}")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_HOST = re.compile(r"[^\s/@:<>\"']+(?::[^\s/@<>\"']*)?@[A-Za-z0-9.-]+(?::[0-9]+)?(?:/[^\s<>\"']*)?")
_GAP = r"(?:[\x20_-]?(?:number|no|key|id)\b)?[\x20.]{0,2}[:=#]?[\x20]?[\"']?"
_NUMBER = re.compile(_GAP + r"([A-Za-z0-9][A-Za-z0-9_-]{6,}[A-Za-z0-9])")
#: Numbers printed in groups, with a plain or no-break space between them.
_IBAN = re.compile(_GAP + r"([A-Za-z]{2}[0-9]{2}(?:[\x20\xA0\u202F]?[A-Za-z0-9]){11,30})")
_SSN = re.compile(_GAP + r"((?!000|666|9)[0-9]{3}([\x20\xA0\u202F-]?)(?!00)[0-9]{2}\2(?!0000)[0-9]{4})(?![A-Za-z0-9])")
_GROUPS = re.compile(_GAP + r"((?:[A-Z]{1,2}[\x20\xA0\u202F]?)?[0-9]+(?:-[0-9]+)*(?:[\x20\xA0\u202F][0-9]+(?![A-Za-z0-9_]|[.,:/-][0-9]))*)(?![A-Za-z0-9_])")

#: How many characters an IBAN has in each country.
IBAN_LENGTHS = {x[:2]: int(x[2:]) for x in (
    "AD24 AE23 AL28 AT20 AZ28 BA20 BE16 BG22 BH22 BI27 BR29 BY28 CH21 CR22 CY28 CZ24 DE22 DJ27 DK18 DO28 EE20 EG29 "
    "ES24 FI18 FK18 FO18 FR27 GB22 GE22 GI23 GL18 GR27 GT28 HN28 HR21 HU28 IE22 IL23 IQ23 IS26 IT27 JO30 KW30 KZ20 "
    "LB28 LC32 LI21 LT20 LU20 LV21 LY25 MC27 MD24 ME22 MK19 MN20 MR27 MT31 MU30 NI28 NL18 NO15 OM23 PK24 PL28 PS29 "
    "PT25 QA29 RO24 RS22 RU33 SA24 SC31 SD18 SE24 SI19 SK24 SM27 SO23 ST25 SV28 TL23 TN24 TR26 UA29 VA22 VG24 XK20 "
    "YE30 "
).split()}


def _luhn(digits: str) -> bool:
    double = [sum(divmod(2 * int(d), 10)) for d in digits[-2::-2]]
    return (sum(double) + sum(map(int, digits[::-2]))) % 10 == 0


def _iban(text: str, start: int, end: int) -> int | None:
    """Where the IBAN that begins at ``start`` ends, if it has its country's length and check digits."""
    at = [i for i in range(start, end) if text[i].isalnum()][: IBAN_LENGTHS.get(text[start: start + 2].upper(), 0)]
    code = "".join(text[i] for i in at)
    if not at or len(at) < IBAN_LENGTHS[code[:2].upper()] or text[at[-1] + 1: at[-1] + 2].isalnum():
        return None
    return at[-1] + 1 if int("".join(str(int(c, 36)) for c in code[4:] + code[:4])) % 97 == 1 else None


def _account(text: str, at: int) -> tuple[int, int] | None:
    """The number or secret that follows a cue which ends at ``at``.

    An IBAN or a social security number ends where its form says. Else it is the longer of an
    unbroken run of 8 characters or more and of groups of digits that hold as many.
    """
    if (m := _IBAN.match(text, at)) and (end := _iban(text, *m.span(1))):
        return m.start(1), end
    if text[at - 3: at].lower() == "ssn" and (m := _SSN.match(text, at)):
        return m.span(1)
    found = []
    if (m := _NUMBER.match(text, at)) and sum(c in _DIGITS for c in m[1]) >= 4:
        found.append(m.span(1))
    if (m := _GROUPS.match(text, at)) and sum(c.isalnum() for c in m[1]) >= 8:
        found.append(m.span(1))
    return max(found, key=lambda s: s[1], default=None)


def anchors() -> ahocorasick.Automaton:
    """At-signs, plus signs, digits, address schemes and the words before an identifier."""
    found = ahocorasick.Automaton()
    for text, kind in [("@", "email"), ("+", "phone"), ("://", "address"), *((d, "digit") for d in _DIGITS), *((c, "account") for c in CUES)]:
        found.add_word(text, (kind, len(text)))
    found.make_automaton()
    return found


def find_spans(text: str, automaton: ahocorasick.Automaton) -> list[tuple[str, int, int]]:
    """Spans (kind, start, end) in code points; spans of one kind never overlap.

    Each anchor is expanded by a parser of its kind, which never looks back beyond the last span of
    that kind. A number that has the right form but fails its test (parts of an IP address over
    255, card digits that don't pass Luhn's test, too few or many digits) is passed over whole.
    """
    done = dict.fromkeys(KINDS, 0)
    out = []

    def take(kind: str, start: int, end: int, valid: bool = True) -> None:
        done[kind] = end
        if valid:
            out.append((kind, start, end))

    # The dotted capital I is the only character that gets longer in lower case, which would shift the rest.
    for last, (kind, length) in automaton.iter(text.replace("\u0130", "i").lower()):
        at = last - length + 1
        if kind == "digit":
            if at and text[at - 1] in _DIGITS:
                continue  # only the first digit of a number is an anchor
            if at >= done["ip"] and (m := _IP.match(text, at)):
                take("ip", at, m.end(), all(len(n := p.lstrip("0")) < 4 and int(n or 0) <= 255 for p in m[0].split(".")))
            if at >= done["card"] and (m := _CARD.match(text, at)):
                digits = re.sub("[^0-9]", "", m[0])
                take("card", at, m.end(), 13 <= len(digits) <= 19 and _luhn(digits))
        elif kind == "email":
            start = at
            while start > done["email"] and text[start - 1] in _LOCAL:
                start -= 1
            if start < at and (m := _DOMAIN.match(text, at + 1)):
                take("email", start, m.end())
        elif kind == "phone":
            if at >= done["phone"] and (m := _PHONE.match(text, at)):
                take("phone", at, m.end(), 9 <= sum(c in _DIGITS for c in m[0]) <= 15)
        elif kind == "address":  # an address that names its user, as in ftp://anna:secret@example.com
            start = at
            while start > done["address"] and text[start - 1].isascii() and text[start - 1].isalpha():
                start -= 1
            if done["address"] <= start < at and (m := _HOST.match(text, at + 3)):
                take("address", start, m.end())
        elif at >= done["account"] and not (at and text[at - 1].isalpha()) and (span := _account(text, last + 1)):
            take("account", *span)
    return sorted(out, key=lambda s: (KINDS.index(s[0]), s[1]))


def find_personal_data(docs: DataFrame) -> DataFrame:
    """List the personal data in every whole text.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored. Returns one row per input row:
    ``doc_id`` and ``spans``, an array of (kind, start, end) in code points with the end left out,
    ordered by :data:`KINDS` and start. A null or empty text has none.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = anchors()
        kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))
        for batch in batches:
            spans = [[dict(zip(("kind", "start", "end"), s)) for s in find_spans(t.as_py() or "", automaton)] for t in batch.column("text")]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(spans, kind)], ["doc_id", "spans"])

    return docs.selectExpr("cast(doc_id as long) doc_id", "text").mapInArrow(run, "doc_id long, spans array<struct<kind string, start long, end long>>")


def hide(text: str, spans: list[tuple[str, int, int]]) -> str:
    """Put ``<kind>`` in place of every span; of spans that overlap, the first names the place."""
    out, at = [], 0
    for kind, start, end in sorted(spans, key=lambda s: (s[1], -s[2])):
        if start >= at:
            out += [text[at:start], f"<{kind}>"]
        at = max(at, end)
    return "".join(out) + text[at:]


def redact(docs: DataFrame, column: str = "text") -> DataFrame:
    """The same rows and columns with the personal data in ``column`` replaced; null stays null."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = anchors()
        for batch in batches:
            i = batch.schema.get_field_index(column)
            texts = [None if (t := x.as_py()) is None else hide(t, find_spans(t, automaton)) for x in batch.column(i)]
            yield batch.set_column(i, batch.schema.field(i), pa.array(texts, batch.schema.field(i).type))

    return docs.mapInArrow(run, docs.schema)
