"""Spans against plain regular expressions over the whole text."""

import random
import re

from tessera.llm.personal_data import _luhn, anchors, find_personal_data, find_spans, redact

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def brute(text):
    out = []
    for kind, pattern in PATTERNS.items():
        for m in re.finditer(pattern, text):
            digits = re.sub("[^0-9]", "", m[0])
            good = {"email": True, "ip": all(int(p) <= 255 for p in m[0].split(".")) if kind == "ip" else True,
                    "card": 13 <= len(digits) <= 19 and _luhn(digits), "phone": 9 <= len(digits) <= 15}
            if good[kind]:
                out.append((kind, *m.span()))
    return out


def test_base_kinds_equal_regular_expressions():
    # Random strings made up for this test from pieces of addresses and numbers.
    rng = random.Random(3)
    pieces = ["@", ".", "a", "b-c", "1", "10", "255", "256", "+", "+49 ", "-", " ", "(0)", "4111111111111111", "378282246310005", "é", "x@y.zz", "1.2.3.4", "\n", "٣", "000001", "_%"]
    automaton = anchors()
    for _ in range(20000):
        text = "".join(rng.choice(pieces) for _ in range(rng.randint(0, 14)))
        got = [s for s in find_spans(text, automaton) if s[0] in PATTERNS]
        assert got == brute(text), text
    assert find_spans("0" * 6000 + "9.0.0.1", automaton)[0] == ("ip", 0, 6007)


def test_accounts_addresses_and_odd_rows(spark):
    # Credentials made up for this test.
    rows = [(1, 'api token = "24be64439e3e49cf" and ftp://anna:pw1@example.com/x', "k"), (2, None, "k"), (None, "", None), (4, "write to a.b@example.org or +1 (528) 555-3412", "k")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, spans string")
    found = {r.doc_id: [tuple(s) for s in r.spans] for r in find_personal_data(docs).collect()}
    assert found[2] == found[None] == []
    assert ("account", 13, 29) in found[1] and ("address", 35, 63) in found[1]
    out = {r.doc_id: r for r in redact(docs).collect()}
    assert out[4].text == "write to <email> or <phone>" and out[4].spans == "k"
    assert out[2].text is None and out[1].text.startswith('api token = "<account>" and ')
    assert find_personal_data(docs.limit(0)).count() == 0


def test_account_numbers_in_groups():
    # Account numbers and secrets made up for this test, or taken from public examples of their form.
    cases = {
        "IBAN DE89 3704 0044 0532 0130 00 until 12 May": "DE89 3704 0044 0532 0130 00",
        "IBAN: GB82 WEST 1234 5698 7654 32.": "GB82 WEST 1234 5698 7654 32",
        "iban NO93\u00a08601\u00a01117\u00a0947 and more": "NO93\u00a08601\u00a01117\u00a0947",
        "IBAN DE89370400440532013000 2024": "DE89370400440532013000",
        "SSN 123 45 6789 12 times": "123 45 6789",
        "ssn: 123-45-6789": "123-45-6789",
        "account 123 45 6789 01": "123 45 6789 01",
        "account number 1234 5678 90, please": "1234 5678 90",
        "account 40-47-84 70872490 since 2019-01-02": "40-47-84 70872490",
        "passport no. AB 12 34 567": "AB 12 34 567",
        "\u0130stanbul. Password: hunter2024x": "hunter2024x",
        "account 12345678 2024-01-02": "12345678",
        "IBAN DE88 3704 0044 0532 0130 00": "DE88 3704 0044 0532 0130 00",  # wrong check digits, hidden all the same
        "account of 12 people in 2024": None,
        "token 12 34": None,
    }
    automaton = anchors()
    for text, want in cases.items():
        got = [text[a:b] for kind, a, b in find_spans(text, automaton) if kind == "account"]
        assert got == ([want] if want else []), text


def test_lower_case_never_shifts_positions():
    assert [c for c in map(chr, range(0x110000)) if len(c.lower()) != 1] == ["\u0130"]
