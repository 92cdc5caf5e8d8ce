"""Secrets against a plain search of every text. All credentials here are made up for the test."""

from __future__ import annotations

import random
import re

import pytest

from tessera.llm import secrets

ASSIGN = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""


def plain(text):
    """Base kinds by the plain expressions, no index."""
    found = [(m.start(), 0, "assign", m.end()) for m in re.finditer(ASSIGN, text, re.I | re.A) if len(m[2]) >= 6]
    found += [(m.start(), 1, "access", m.end()) for m in re.finditer(r"AKIA[A-Z0-9]+", text) if len(m[0]) >= 20]
    found += [(m.start(), 2, "hex", m.end()) for m in re.finditer(r"[0-9a-f]+", text) if len(m[0]) >= 24]
    return [(kind, a, b) for a, _, kind, b in sorted(found)]


def texts():
    rng = random.Random(3)
    parts = ["password", "PassWd", "api_key", "apikey", "ſecret", "toKen", "toKen", ": ", "=", " = '", '"', "abc", "hunter2x", "AKIA", "ABCD1234EFGH5678",
             "0123456789abcdef01234567", "dead", "é", " ", "\n", "word ", "AKIAAKIA"]
    made = ["".join(rng.choice(parts) for _ in range(rng.randint(1, 40))) for _ in range(400)]
    return ["", "a", "pa", "token:", *made, made[0], "x" * 5_000_000 + " secret = longvalue1 " + "f" * 100_000, "secret=" * 1000]


def test_base_kinds_equal_a_plain_search():
    found = secrets.find(texts())
    assert [[s[:3] for s in f if not s[3]] for f in found] == [plain(t) for t in texts()]


@pytest.mark.parametrize(
    ("pattern", "query"),
    [
        ("abcd", [{"abc", "bcd"}]),
        ("AB?CD", [{"acd"}, {"abc", "bcd"}]),
        ("(abc|xyz)+[0-9]+end", [{"abc", "end"}, {"xyz", "end"}]),
        ("[0-9a-f]{24,}", [set()]),
        ("ab(c|.)", [set()]),
        ("x(?:foo.*bar|ba[rz]q)", [{"foo", "bar"}, {"bar", "arq"}, {"baz", "azq"}]),
    ],
)
def test_queries_derived_from_expressions(pattern, query):
    assert secrets.trigram_query(re.compile(pattern)) == {frozenset(t.encode() for t in q) for q in query}


def test_known_tokens_are_added_and_prose_is_left_alone():
    samples = {
        "code_host": "ghp_" + "a1B2" * 9, "chat": "xoxb-1234567890-abc", "cloud_key": "AIza" + "Xy-4_" * 7, "payment": "sk_live_" + "Q7z9" * 5,
        "web_token": "eyJhbGciOiJ9.eyJzdWIiOiIx.sig", "private_key": "-----BEGIN RSA PRIVATE KEY-----\nMIIB\n-----END RSA PRIVATE KEY-----",
    }
    found = secrets.find([f"see {s} here" for s in samples.values()] + ["The secret is a token of trust: keep it, at 12:30."])
    assert [[s[:3] for s in f] for f in found] == [[(k, 4, 4 + len(s))] for k, s in samples.items()] + [[]]
    assert secrets.find(["ftp://joe:hunter2@host token=ghp_" + "a1B2" * 9])[0] == [("url_login", 3, 18, True), ("assign", 23, 69, False)]


def test_column_of_odd_rows(spark):
    rows = [(1, None, "x"), (2, "", "x"), (2, "", "x"), (3, "é token = abcdef", "x")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, kind string")
    found = docs.select("doc_id", secrets.spans(docs.text).alias("found")).collect()
    assert [(r["doc_id"], [tuple(s) for s in r["found"]]) for r in found] == [(1, []), (2, []), (2, []), (3, [("assign", 2, 16, False)])]
    assert docs.limit(0).select(secrets.spans(docs.text)).collect() == []
