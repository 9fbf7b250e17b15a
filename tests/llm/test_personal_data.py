"""Personal data against a plain search; all data below is made up for the tests."""

import re

import pytest
from pyspark.sql import functions as F

from bazaar.llm.personal_data import BASE_KINDS, estimate_truth, find_personal_data

PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
TEXTS = [
    None, "", "nothing here", "a@b.c", "a@b.c.@d.e", "x a@b@c.d_e@f.g-", "É🙂 ann.smith@mail.example.com, bob@example.org.",
    "1.2.3.4 300.1.2.3.4.5 001.02.3.255 1.2.3", "1.2.3.4.5.6.7.8 and 10.0.0.256",
    "4111 1111 1111 1111 and 4111-1111-1111-1112", "5 4111111111111111", "5-4111111111111111 4111111111111111 ",
    "41111111111111110000000 4111  1111", "+1 (555) 010-9999, +49 30 1234567 +1 2 +123456789012345678 +12345678).",
    "4111111111111111 +4111111111111111 a@b 1.1.1.1@x.y", "a" * 300_000, "1" * 100_000, "+1" + "(" * 50_000,
    "1.1.1.1 a@b.c " * 300,
]


def luhn(digits):
    total = 0
    for at, digit in enumerate(reversed(digits)):
        worth = int(digit) * (1 + at % 2)
        total += worth - 9 * (worth > 9)
    return total % 10 == 0


def plain_spans(text):
    found = []
    for kind, pattern in PLAIN.items():
        for match in re.finditer(pattern, text or "") if len(text or "") < 50_000 else ():
            digits = re.sub("[^0-9]", "", match[0])
            if {"email": lambda: True, "ip": lambda: all(int(part) <= 255 for part in match[0].split(".")),
                    "card": lambda: 16 <= len(digits) <= 19 and luhn(digits),
                    "phone": lambda: 8 <= len(digits) <= 15}[kind]():
                found.append((kind, match.start(), match.end(), match[0]))
    return found


@pytest.fixture(scope="module")
def found(documents):
    rows = find_personal_data(documents(*enumerate(TEXTS))).collect()
    return {row.doc_id: [tuple(span) for span in row.personal_data] for row in rows}


def test_rule_based_spans_equal_plain_search(found):
    for doc_id, text in enumerate(TEXTS):
        assert [span for span in found[doc_id] if span[0] in BASE_KINDS] == plain_spans(text), text


def test_secrets_are_learned_without_labels(documents):
    secrets = [(n, f'set token = "{n:08x}04dbebab91ab85687d33eeaaf9ac6991" now') for n in range(20)]
    plain = [(n, f"see https://example.org/articles/long-title-number-{n}-of-many-others today") for n in range(100, 130)]
    people = [(n, f"mail {n}@example.org") for n in range(200, 220)]
    rows = find_personal_data(documents(*secrets, *plain, *people)).select("doc_id", F.explode("personal_data.kind")).collect()
    assert {r.doc_id for r in rows if r.col == "secret"} == {n for n, _ in secrets}


def test_labelers_that_agree_are_trusted():
    counts = {"email + 0 + 0 short": 50, "secret + 0 + + middle": 40, "secret - 0 - - middle": 60,
              "secret + 0 - - middle": 5}
    truth = estimate_truth(counts)
    assert truth["secret + 0 + + middle"] > 0.9 > 0.5 > truth["secret + 0 - - middle"]
    assert truth["secret - 0 - - middle"] < 0.1


def test_odd_rows(documents):
    rows = documents((1, "a@b.c"), (1, "a@b.c"), (None, "a@b.c")).withColumnRenamed("source", "personal_data")
    assert sorted((r.doc_id or 0, len(r.personal_data)) for r in find_personal_data(rows).collect()) == [(0, 1), (1, 1), (1, 1)]
    assert find_personal_data(rows.limit(0)).count() == 0


def test_no_python_in_the_plan(documents):
    plan = find_personal_data(documents((1, "a@b.c")))._jdf.queryExecution().toString()
    assert not re.search("Python|Pandas|ArrowEval", plan)
