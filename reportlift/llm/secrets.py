"""Find and redact credentials.

A single Aho-Corasick pass searches for the keywords of all rules. A rule's regular expression is tried only where
one of its keywords starts, and a format that embeds a checksum is reported only if the checksum is valid.
"""

import hashlib
import re
import string
import zlib
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import ahocorasick
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from reportlift.llm.tasks import Kernel, annotate, sanitize_text

# The alphabets of the three encodings, and the generator of the Bech32 checksum (BIP 173).
BASE62 = string.digits + string.ascii_uppercase + string.ascii_lowercase
BASE58 = "123456789ABCDEFGHJKLMNPQRSTUVWXYZabcdefghijkmnopqrstuvwxyz"
BECH32 = "qpzry9x8gf2tvdw0s3jn54khce6mua7l"
_BECH32_GENERATOR = (0x3B6A57B2, 0x26508E6D, 0x1EA119FA, 0x3D4233DD, 0x2A1462B3)

# The prefilter ignores case and maps every hex digit to 0, so that a run of hex digits can be matched as a keyword.
_PREFILTER_TABLE = bytes(
    ord("0") if chr(code) in string.hexdigits else code for code in range(256)
).lower()


def _decode_base_n(digits: str, alphabet: str) -> int:
    return sum(
        alphabet.index(digit) * len(alphabet) ** power
        for power, digit in enumerate(reversed(digits))
    )


def crc32_holds(token: str) -> bool:
    """Validate a ``prefix_body`` token: its last six characters must be the base-62 CRC-32 of the rest of the body."""
    body = token.partition("_")[2]
    return zlib.crc32(body[:-6].encode()) == _decode_base_n(body[-6:], BASE62)


def base58check_holds(key: str) -> bool:
    """Validate a Base58Check key: its last four bytes must match the first four of the payload's double SHA-256."""
    value = _decode_base_n(key, BASE58)
    data = value.to_bytes((value.bit_length() + 7) // 8, "big")
    return hashlib.sha256(hashlib.sha256(data[:-4]).digest()).digest()[:4] == data[-4:]


def bech32_holds(key: str) -> bool:
    """Validate the checksum of a Bech32 string."""
    prefix, _, data = key.lower().rpartition("1")
    symbols = (
        [ord(char) >> 5 for char in prefix] + [0] + [ord(char) & 31 for char in prefix]
    )
    checksum = 1
    for symbol in symbols + [BECH32.index(char) for char in data]:
        top_bits = checksum >> 25
        checksum = (checksum & 0x1FFFFFF) << 5 ^ symbol
        for bit, term in enumerate(_BECH32_GENERATOR):
            checksum ^= term * (top_bits >> bit & 1)
    return checksum == 1


@dataclass(frozen=True)
class Rule:
    """A detection rule for one kind of secret. Every valid match of ``pattern`` must start with one of ``keywords``.

    The secret value is the pattern's last capture group, or the whole match if it has no groups. A match is dropped
    if its value is shorter than ``min_length`` or fails the ``checksum``.
    """

    kind: str
    keywords: tuple[str, ...]
    pattern: str
    min_length: int = 1
    checksum: Callable[[str], bool] | None = None


GENERIC_RULES = (
    Rule(
        "assign",
        ("password", "passwd", "secret", "token", "apikey", "api_key"),
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        min_length=6,
    ),
    Rule("access", ("AKIA",), r"AKIA[A-Z0-9]+", min_length=20),
    Rule("hex", ("0" * 24,), r"[0-9a-f]+", min_length=24),
)
FORMAT_RULES = (
    Rule(
        "github",
        ("ghp_", "gho_", "ghu_", "ghs_", "ghr_"),
        r"gh[pousr]_[0-9A-Za-z]{36}",
        checksum=crc32_holds,
    ),
    Rule("npm", ("npm_",), r"npm_[0-9A-Za-z]{36}", checksum=crc32_holds),
    Rule("wallet", ("xprv",), rf"xprv[{BASE58}]{{107}}", checksum=base58check_holds),
    Rule(
        "age",
        ("AGE-SECRET-KEY-1",),
        rf"AGE-SECRET-KEY-1[{BECH32.upper()}]{{58}}",
        checksum=bech32_holds,
    ),
    Rule(
        "pem",
        ("-----BEGIN ",),
        r"-----BEGIN [A-Z ]*PRIVATE KEY-----([\sA-Za-z0-9+/=]+)-----END",
        min_length=40,
    ),
)
RULES = GENERIC_RULES + FORMAT_RULES


class Secret(NamedTuple):
    kind: str
    start: int
    end: int
    value_start: int
    value_end: int
    checksummed: bool


def scan_secrets(
    docs: DataFrame, text_col: str = "text", rules: Sequence[Rule] = RULES
) -> DataFrame:
    """Add a ``secrets`` column with each rule's leftmost, non-overlapping matches, ordered by start and then by rule.

    Offsets are in code points, with exclusive ends. Null and empty texts have no secrets, and long texts are
    scanned in full. All rows are kept, including duplicates; an existing ``secrets`` column is replaced.
    """

    def create_kernel() -> Kernel:
        scanner = _Scanner(rules)
        return lambda texts: {
            "secrets": [scanner.find(text) for text in texts.to_pylist()]
        }

    span_type = "struct<kind string, start int, end int, value_start int, value_end int, checksummed boolean>"
    return annotate(
        docs, [sanitize_text(text_col)], f"secrets array<{span_type}>", create_kernel
    )


def redact_secrets(
    docs: DataFrame,
    text_col: str = "text",
    rules: Sequence[Rule] = RULES,
    mask: str = "[REDACTED]",
) -> DataFrame:
    """Replace each secret value in the text with ``mask``, merging overlapping values, and add ``n_secrets``.

    Texts without secrets, including nulls, are unchanged. All rows are kept; an existing ``n_secrets``
    column is replaced.
    """

    def create_kernel() -> Kernel:
        scanner = _Scanner(rules)

        def redact(column):
            texts = column.to_pylist()
            findings = [scanner.find(text or "") for text in texts]
            redacted = [
                _mask_secrets(text, secrets, mask) if secrets else text
                for text, secrets in zip(texts, findings)
            ]
            return {text_col: redacted, "n_secrets": list(map(len, findings))}

        return redact

    text = when(col(text_col).isNotNull(), sanitize_text(text_col))
    return annotate(docs, [text], f"`{text_col}` string, n_secrets int", create_kernel)


def _normalize_for_prefilter(text: str) -> str:
    """Normalize a text for keyword matching, with one character per code point so that offsets are preserved."""
    return text.encode("ascii", "replace").translate(_PREFILTER_TABLE).decode("ascii")


class _Scanner:
    def __init__(self, rules: Sequence[Rule]) -> None:
        self.rules = rules
        self.patterns = [re.compile(rule.pattern, re.ASCII) for rule in rules]
        self.keywords = ahocorasick.Automaton()
        for rule_idx, rule in enumerate(rules):
            # Truncate a rule's keywords to the same length so that its hits are ordered by start offset.
            length = min(map(len, rule.keywords))
            for keyword in {
                _normalize_for_prefilter(keyword[:length]) for keyword in rule.keywords
            }:
                self.keywords.add_word(
                    keyword, [*self.keywords.get(keyword, []), (length, rule_idx)]
                )
        self.keywords.make_automaton()

    def find(self, text: str) -> list[Secret]:
        hits = self.keywords.iter(_normalize_for_prefilter(text))
        secrets, resume_at = {}, [0] * len(self.rules)
        for start, rule_idx in (
            (last + 1 - length, rule_idx)
            for last, entries in hits
            for length, rule_idx in entries
        ):
            rule = self.rules[rule_idx]
            pattern = self.patterns[rule_idx]
            if start < resume_at[rule_idx] or not (match := pattern.match(text, start)):
                continue
            resume_at[rule_idx] = match.end()
            value = match[pattern.groups]
            has_checksum = rule.checksum is not None
            if len(value) >= rule.min_length and (
                not has_checksum or rule.checksum(value)
            ):
                secrets[start, rule_idx] = Secret(
                    rule.kind, *match.span(), *match.span(pattern.groups), has_checksum
                )
        return [secrets[key] for key in sorted(secrets)]


def _mask_secrets(text: str, secrets: list[Secret], mask: str) -> str:
    parts, cursor = [], 0
    for start, end in sorted(
        (secret.value_start, secret.value_end) for secret in secrets
    ):
        if start >= cursor:
            parts += [text[cursor:start], mask]
        cursor = max(cursor, end)
    return "".join(parts) + text[cursor:]
