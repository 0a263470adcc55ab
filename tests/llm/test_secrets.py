"""Tests for secret scanning and redaction. All credentials are synthetic."""

import hashlib
import random
import re
import zlib

from pyspark.sql.functions import lit

from reportlift.llm.queries import secret_scan
from reportlift.llm.secrets import (
    BASE58,
    BASE62,
    bech32_holds,
    redact_secrets,
    scan_secrets,
)
from tests.llm.support import EDGE_CASE_TEXTS, by_id, make_documents, random_text
from tests.support.compare import assert_same_rows, collect_rows

REFERENCE_RULES = [
    (
        "assign",
        r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    ("access", r"AKIA[A-Z0-9]+", 0, 20),
    ("hex", r"[0-9a-f]+", 0, 24),
]


def reference_scan(doc_id: int, text: str | None) -> dict:
    findings = sorted(
        (match.start(), rule_index, kind, match.end())
        for rule_index, (kind, pattern, group, min_length) in enumerate(REFERENCE_RULES)
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    )
    spans = ",".join(f"{kind}:{start}:{end}" for start, _, kind, end in findings)
    counts = {
        f"n_{kind}": sum(finding[2] == kind for finding in findings)
        for kind, *_ in REFERENCE_RULES
    }
    return {
        "doc_id": doc_id,
        **counts,
        "base_sha256": hashlib.sha256(spans.encode()).hexdigest(),
        "spans": spans,
    }


def encode_digits(value: int, alphabet: str, width: int) -> str:
    return "".join(
        alphabet[value // len(alphabet) ** power % len(alphabet)]
        for power in reversed(range(width))
    )


def test_prefiltered_scan_matches_regex_reference(spark, folder_of):
    rng = random.Random(1)
    fragments = [
        "token",
        "PassWord",
        "passwd",
        "api_key",
        "APIKEY",
        "secret",
        "ſecret",
        "toKen",
        "=",
        ": ",
        " ",
        '"',
    ]
    fragments += [
        "'",
        "AKIA",
        "akia",
        "QRSTUVWX",
        "0123456789ab",
        "ABCDEF",
        "abcdef",
        "x",
        "é",
        "🙂",
        "\n",
        ".",
    ]
    texts = EDGE_CASE_TEXTS + [
        "".join(rng.choices(fragments, k=60)) for _ in range(1500)
    ]
    texts += [
        "a" * 23,
        "a" * 24,
        "token=12345",
        "token=123456",
        random_text(200_000, 1) + " token=at-the-end",
        "f" * 50_000,
    ]
    input_dir = folder_of(documents=make_documents(spark, enumerate(texts)))
    assert_same_rows(
        secret_scan(spark, input_dir),
        [reference_scan(*row) for row in enumerate(texts)],
    )


def test_checksummed_formats_are_reported_only_with_valid_checksum(spark):
    body = "MadeUpForThisTestOnlyXyzXyzXyz"
    payload = bytes.fromhex("0488ade4") + bytes(range(74))
    token = body + encode_digits(zlib.crc32(body.encode()), BASE62, 6)
    checksum = hashlib.sha256(hashlib.sha256(payload).digest()).digest()[:4]
    valid_secrets = {
        "github": f"ghp_{token}",
        "npm": f"npm_{token}",
        "wallet": encode_digits(int.from_bytes(payload + checksum), BASE58, 111),
        "age": "AGE-SECRET-KEY-1" + "GFPYYSJZ" * 6 + "GFPQ4EGAEX",
    }
    texts = [f"é {secret}." for secret in valid_secrets.values()] + [
        f"é {secret[:-1]}Q." for secret in valid_secrets.values()
    ]
    secrets_by_doc = by_id(
        scan_secrets(make_documents(spark, enumerate(texts))), "secrets"
    )
    spans = [
        [
            (s["kind"], s["start"], s["end"], s["checksummed"])
            for s in secrets_by_doc[doc_id]
        ]
        for doc_id in range(8)
    ]
    assert (
        spans
        == [
            [(kind, 2, 2 + len(secret), True)] for kind, secret in valid_secrets.items()
        ]
        + [[]] * 4
    )
    assert bech32_holds("A12UEL5L") and not bech32_holds("A12UEL5X")


def test_redaction_masks_each_value_once_and_preserves_other_content(spark):
    private_key = (
        "-----BEGIN TEST PRIVATE KEY-----\n"
        + "TWFkZVVw" * 8
        + "\n-----END TEST PRIVATE KEY-----"
    )
    rows = [
        (1, f'🙂 token = "{"ab" * 20}" and AKIA{"X" * 16}.'),
        (2, private_key),
        (None, None),
        (3, ""),
        (3, ""),
    ]
    docs_df = make_documents(spark, rows).withColumns(
        {"n_secrets": lit("old"), "secrets": lit(7)}
    )
    assert [tuple(row.values()) for row in collect_rows(redact_secrets(docs_df))] == [
        (1, '🙂 token = "[REDACTED]" and [REDACTED].', 3, 7),
        (
            2,
            "-----BEGIN TEST PRIVATE KEY-----[REDACTED]-----END TEST PRIVATE KEY-----",
            1,
            7,
        ),
        (None, None, 0, 7),
        (3, "", 0, 7),
        (3, "", 0, 7),
    ]
    assert not any(
        row["secrets"] for row in collect_rows(scan_secrets(redact_secrets(docs_df)))
    )


def test_empty_input_returns_no_rows(spark, folder_of):
    assert (
        secret_scan(spark, folder_of(documents=make_documents(spark, []))).collect()
        == []
    )
