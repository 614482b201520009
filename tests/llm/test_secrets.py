"""Test secret detection against reference regexes and handwritten cases. All credentials are fake."""

import random
import re

from blotter.llm.secrets import CREDENTIAL_KINDS, REDACTED, find_secrets, redact_secrets
from tests.llm.support import (
    assert_same,
    make_documents_df,
    load_generated_documents,
    edge_case_documents,
)
from tests.support import get_physical_plan

# Fake credentials for testing.
ACCESS_KEY_ID = "AKIA" + "TEST" * 4
SECRET_ACCESS_KEY = "MadeUp0Key/" * 3 + "MadeUp0"

REFERENCE_PATTERNS = {
    "assign": (
        r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([\w+/.=-]+)""",
        2,
        12,
    ),
    "access": ("AKIA[A-Z0-9]+", 0, 18),
    "hex": ("[0-9a-f]+", 0, 16),
}


def secret_dense_texts():
    rng = random.Random(0)
    parts = [
        ACCESS_KEY_ID,
        ACCESS_KEY_ID[:17],
        SECRET_ACCESS_KEY,
        "token",
        "API_KEY",
        "ſecret",
        "0123abcd",
    ]
    parts += ["user=someone", "10.0.0.1", "ssh://host", "password=" + "f" * 16]
    parts += ["=", " : ", '"', "😀", "é", " ", " ", "\n", "\n\n"]
    return [(n, "".join(rng.choices(parts, k=n % 40))) for n in range(400)]


def test_high_confidence_spans_match_reference_regexes(spark):
    many_secrets_row = (0, f"é{ACCESS_KEY_ID} " * 9000)
    rows = [
        *load_generated_documents("sf0.01"),
        *edge_case_documents(),
        *secret_dense_texts(),
        many_secrets_row,
    ]
    expected = []
    for doc_id, text in rows:
        spans = [
            (kind, *match.span(), match[0])
            for kind, (pattern, group, min_length) in REFERENCE_PATTERNS.items()
            for match in re.finditer(pattern, text or "")
            if len(match[group]) >= min_length
        ]
        expected.append((doc_id, sorted(spans, key=lambda span: span[1])))
    result_df = find_secrets(make_documents_df(spark, rows))
    assert not re.search("Python|Pandas|InArrow", get_physical_plan(result_df))
    actual = [
        (
            doc_id,
            [
                (s.kind, s.start, s.end, s.value)
                for s in spans
                if s.kind in REFERENCE_PATTERNS
            ],
        )
        for doc_id, spans in result_df.select("doc_id", "secrets").collect()
    ]
    assert_same(actual, expected)


def test_low_confidence_candidates_require_related_credential_in_scope(spark):
    cases = {
        SECRET_ACCESS_KEY: [],
        "user=someone at 10.0.0.1": [],
        f"{SECRET_ACCESS_KEY} pwd=short": [],
        f"{ACCESS_KEY_ID}\n{SECRET_ACCESS_KEY}": ["access", "key"],
        f"{ACCESS_KEY_ID}\n \n{SECRET_ACCESS_KEY}": ["access"],
        f"{SECRET_ACCESS_KEY}\n[other]\n{ACCESS_KEY_ID}": ["access"],
        ACCESS_KEY_ID + " " * 299 + SECRET_ACCESS_KEY: ["access", "key"],
        ACCESS_KEY_ID + " " * 300 + SECRET_ACCESS_KEY: ["access"],
        SECRET_ACCESS_KEY + " " * 299 + ACCESS_KEY_ID: ["key", "access"],
        SECRET_ACCESS_KEY + " " * 300 + ACCESS_KEY_ID: ["access"],
        "login: someone\npassword: short\nhttps://db.example.com/x": [
            "account",
            "password",
            "url",
        ],
        "10.0.0.1\n\n10.0.0.2:5432 token=made-up-token\n\n10.0.0.3": [
            "address",
            "assign",
        ],
    }
    result_df = find_secrets(make_documents_df(spark, list(enumerate(cases))))
    assert dict(result_df.select("text", "secrets.kind").collect()) == cases


def test_detects_short_and_long_pwd_values_next_to_account(spark):
    # Fake passwords for testing.
    passwords = [
        "made",
        "made-up-pwd",
        "made-up-word",
        "Summer2024Rain",
        "made.up." * 40,
    ]
    positives = [f"user=admin pwd={password}" for password in passwords]
    negatives = ["user=admin pwd=abc", "pwd=Summer2024Rain"]
    docs_df = make_documents_df(spark, list(enumerate(positives + negatives)))
    kinds = dict(find_secrets(docs_df).select("text", "secrets.kind").collect())
    assert kinds == dict.fromkeys(positives, ["account", "password"]) | dict.fromkeys(
        negatives, []
    )
    redacted_texts = [
        row.text for row in redact_secrets(docs_df).orderBy("doc_id").collect()
    ]
    assert redacted_texts == [f"{REDACTED} {REDACTED}"] * len(positives) + negatives


def test_redaction_replaces_exactly_the_detected_spans(spark):
    docs_df = make_documents_df(spark, [*edge_case_documents(), *secret_dense_texts()])
    expected, kinds = [], set()
    for doc_id, text, spans in (
        find_secrets(docs_df).select("doc_id", "text", "secrets").collect()
    ):
        kinds.update(span.kind for span in spans)
        for span in spans:
            text = text[: span.start] + "█" * (span.end - span.start) + text[span.end :]
        text = text and re.sub("█+", REDACTED, text)
        expected.append((doc_id, text, None if text is None else len(text)))
    assert kinds == {kind.name for kind in CREDENTIAL_KINDS}
    redacted_df = redact_secrets(docs_df)
    assert redacted_df.columns == docs_df.columns
    assert_same(redacted_df.select("doc_id", "text", "n_chars").collect(), expected)


def test_empty_input_returns_no_rows(spark):
    assert find_secrets(make_documents_df(spark, [])).collect() == []
