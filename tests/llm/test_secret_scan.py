"""Tests for the trigram index and secret detection rules. All credentials here are fake."""

import random
import re

from hypothesis import given, settings
from hypothesis import strategies as st

from tests.helpers import assert_same_rows, concurrent, create_df, collect_rows
from tests.llm.corpus import documents
from tillroll.llm import trigram_index
from tillroll.llm.secret_scan import RULES, SecretRule, scan_secrets
from tillroll.llm.trigram_index import (
    MATCH_ALL,
    build_index,
    search_index,
    build_trigram_query,
)

FAKE_SECRETS = {
    "assign": "API_KEY\" : 'not-a-real-key",
    "access": "AKIA" + "X" * 16,
    "hex": "0123456789abcdef",
    "private_key": "-----BEGIN TEST PRIVATE KEY-----\nAAAA",
    "github": "ghp_" + "x" * 36,
    "slack": "xoxb-" + "x" * 12,
    "stripe": "sk_live_" + "x" * 16,
    "google": "AIza" + "x" * 35,
    "jwt": ".".join(["eyJxxxxxxxx"] * 3),
    "bearer": "Bearer " + "x" * 20,
    "url_login": "://someone:invented@",
}

PATTERNS = st.recursive(
    st.sampled_from(
        ["a", "B", "abc", "cab", "é", "[ab]", "[^a]", "[a-c]", ".", r"\b", "(?=a)"]
    ),
    lambda inner: st.one_of(
        st.builds("{}{}{}".format, inner, inner, inner),
        st.builds("({}|{})".format, inner, inner),
        st.builds(
            "(?i:{}){}".format, inner, st.sampled_from(["?", "*", "+", "{2}", ""])
        ),
    ),
    max_leaves=8,
)


@settings(max_examples=500, deadline=None, database=None)
@given(
    PATTERNS,
    st.lists(st.sampled_from(["a", "B", "b", "c", "abc", "cab", "é"]), max_size=8),
)
def test_trigram_query_has_no_false_negatives(pattern, parts):
    text = "".join(parts)

    def matches_text(query) -> bool:
        if isinstance(query, int):
            return query.to_bytes(3) in text.encode().lower()
        return (all if query.needs_all else any)(map(matches_text, query.parts))

    assert matches_text(build_trigram_query(pattern)) or not re.search(
        pattern, text, re.ASCII
    )


def test_only_the_hex_rule_needs_a_full_scan():
    assert [
        rule.kind for rule in RULES if build_trigram_query(rule.pattern) == MATCH_ALL
    ] == ["hex"]


@concurrent
def test_search_intersects_and_unions_posting_lists(spark):
    texts = [
        (1, b"TOKEN"),
        (2, b"tok ken"),
        (3, b"a secret"),
        (4, b"to"),
        (5, b"ken oke"),
    ]
    index = build_index(create_df(spark, texts, "entry long, text binary").coalesce(1))
    actual = search_index(index, {"named": build_trigram_query("token|secret")})
    assert sorted(collect_rows(actual)) == [(1, ["named"]), (3, ["named"])]


@concurrent
def test_each_rule_detects_its_secret_at_code_point_offsets(spark):
    rows = [
        (i, f"\U0001f511é {secret}!") for i, secret in enumerate(FAKE_SECRETS.values())
    ]
    expected = [
        (i, [{"kind": kind, "start": 3, "end": 3 + len(secret)}])
        for i, (kind, secret) in enumerate(FAKE_SECRETS.items())
    ]
    assert sorted(collect_rows(scan_secrets(documents(spark, rows)))) == expected


def test_multi_segment_index_matches_full_scan(spark, as_if_large, monkeypatch):
    monkeypatch.setattr(trigram_index, "SEGMENT_BYTES", 500)
    rng = random.Random(0)
    parts = [
        *FAKE_SECRETS.values(),
        "token=short",
        "AKIA1",
        "tok",
        "en=",
        " ",
        " ",
        "\n",
        "passwd:",
    ]
    rows = [(i % 150, "".join(rng.choices(parts, k=i % 6))) for i in range(200)] + [
        (None, None)
    ]

    def find_spans(text: str) -> list[dict]:
        spans = [
            {"kind": rule.kind, "start": match.start(), "end": match.end()}
            for rule in RULES
            for match in re.finditer(rule.pattern, text, re.ASCII)
            if len(match[rule.group]) >= rule.min_length
        ]
        return sorted(spans, key=lambda span: span["start"])

    assert_same_rows(
        scan_secrets(documents(spark, rows)),
        [(i, find_spans(t or "")) for i, t in rows],
    )


@concurrent
def test_overlapping_secrets_are_redacted_once(spark):
    rules = [SecretRule("digits", r"\d{3,}"), SecretRule("pair", r"\d-\d")]
    docs = documents(spark, [(1, "123-4 and 12 and 567"), (2, None)])
    redacted = scan_secrets(docs, rules, replacement="*").select("doc_id", "text")
    assert_same_rows(redacted, [(1, "* and 12 and *"), (2, "")])
