"""Personal data: patterns by brute force, and what the random field adds. All data are made up for the tests."""

from __future__ import annotations

import re

import numpy as np

from propspark.llm import private_data

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
TEXTS = [
    "mail ann.b+c@example.org, a@b@c.de or @x.y and a@b", "at 10.0.0.1 or 256.1.1.1 or 1.2.3.4.5.6.7.8 or 0001.2.3.4",
    "card 4111 1111 1111 1111 or 4111-1111-1111-1112 and 12345", "call +49 (30) 1234-567 or +1 2 or +12345678901234567",
    "日本 👩 x@y.zz 4111111111111111 +1 202 555 0143.", "", None, "no data", "7" * 5000, "a@" * 500 + "b.c",
]


def accepted(kind, value):
    digits = re.sub("[^0-9]", "", value)
    if kind == "ip":
        return all(int(p) <= 255 for p in value.split("."))
    if kind == "card":
        doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
        return 13 <= len(digits) <= 19 and sum(d - 9 * (d > 9) for d in doubled) % 10 == 0
    return kind == "email" or 9 <= len(digits) <= 15


def brute_force(text):
    return [(kind, m.start(), m.end()) for kind, pattern in PATTERNS.items()
            for m in re.finditer(pattern, text or "") if accepted(kind, m[0])]


def test_base_spans_equal_the_patterns(documents):
    found = {r.document.doc_id: r for r in private_data.find_private_data(documents(TEXTS)).collect()}
    for i, text in enumerate(TEXTS, 1):
        assert [tuple(s) for s in found[i].base] == brute_force(text), text
        assert set(found[i].base) <= set(found[i].spans)


def test_a_number_is_found_again_without_its_country_code(documents):
    draw = [f"{200 + i} {300 + 7 * i % 600} {1000 + 37 * i}" for i in range(120)]
    texts = [f"Please call +1 {n} today. The order has {i} parts. Again: +1 {n} is right." for i, n in enumerate(draw)]
    texts += ["The number is +12025550143 now. Nothing else. Write 12025550143 on the form, not 12 or 2024."]
    rows = {r.document.doc_id: r for r in private_data.find_private_data(documents(texts)).collect()}
    text, found = texts[-1], rows[len(texts)].spans
    assert text[found[0].start : found[0].end] == "+12025550143"
    assert {text[s.start : s.end] for s in found} == {"+12025550143", "12025550143"}


def test_repeats_without_the_plus_sign_do_not_teach_that_they_are_harmless(documents):
    numbers = [f"1{200 + i}{300 + 7 * i % 600}{1000 + 37 * i}" for i in range(120)]
    texts = [f"Please call +{n} today. The order has {i} parts. On the form write {n} instead." for i, n in enumerate(numbers)]
    for row in private_data.find_private_data(documents(texts)).collect():
        number = numbers[row.document.doc_id - 1]
        assert [row.document.text[s.start : s.end] for s in row.spans] == [f"+{number}", number]


def test_every_repeat_of_a_number_named_once_is_found():
    size = private_data.N_LABELS
    field = private_data.Field(np.zeros((private_data.N_FEATURES, size)), np.zeros((size, size)), 3 * np.eye(size))
    text = "Call +12025550143 now. " + "Or try 12025550143 later. " * 40
    graph = private_data.build_graph([text], [private_data.base_spans(text)])
    spans = private_data.added_spans([text], graph, private_data.infer(graph, field))[0]
    assert [text[a:b] for _, a, b in spans] == ["12025550143"] * 40


def test_redaction_replaces_spans_and_keeps_the_rest(documents):
    docs = documents(["x a@b.cd y 10.0.0.1.", "nothing", None, "👩 a@b.cd"])
    clean = private_data.redacted(private_data.find_private_data(docs))
    assert clean.columns == docs.columns
    assert [r.text for r in clean.orderBy("doc_id").collect()] == ["x [EMAIL] y [IP].", "nothing", None, "👩 [EMAIL]"]


def test_empty_table(documents):
    assert private_data.find_private_data(documents(["x"]).where("false")).count() == 0
