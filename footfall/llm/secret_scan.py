"""Credential detection and masking using known patterns and Shannon entropy."""

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache
from math import log2
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.llm.batches import (
    Columns,
    apply_text_kernel,
    sanitize_text,
    with_struct_fields,
)


class SecretPattern(NamedTuple):
    """A regex rule for a known secret format. A match is reported if its capture `group` has at
    least `min_length` characters. `pattern` must be compatible with both `re` and RE2.
    """

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 0


class CharacterClass(NamedTuple):
    """An entropy rule that flags a run of `characters` if any `window` reaches `min_bits`."""

    kind: str
    characters: str
    window: int
    min_bits: float


class Secret(NamedTuple):
    """A finding spanning code points [start, end). The secret value begins at `value_start`."""

    kind: str
    start: int
    end: int
    value_start: int
    entropy: float | None = None


SECRET_PATTERNS = (
    SecretPattern(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        min_length=12,
    ),
    SecretPattern("access", r"AKIA[A-Z0-9]{14,}"),
    SecretPattern("hex", r"[0-9a-f]{16,}"),
)

# Each threshold is about two standard deviations below the entropy of a uniformly random window.
CHARACTER_CLASSES = (
    CharacterClass("entropy_hex", "0-9A-Fa-f", window=20, min_bits=3.0),
    CharacterClass("entropy_base64", "A-Za-z0-9+/_-", window=20, min_bits=3.7),
    CharacterClass("entropy_hex", "0-9A-Fa-f", window=16, min_bits=2.75),
    CharacterClass("entropy_base64", "A-Za-z0-9+/_-", window=16, min_bits=3.45),
    CharacterClass("entropy_base32", "A-Z2-7", window=16, min_bits=3.15),
    CharacterClass("entropy_base32", "a-z2-7", window=16, min_bits=3.15),
    CharacterClass("entropy_base36", "A-Z0-9", window=16, min_bits=3.2),
    CharacterClass("entropy_base36", "a-z0-9", window=16, min_bits=3.2),
)

# High-entropy false positives. A pattern must match the entire candidate.
ALLOW_LIST = (
    # Words, numbers, and identifiers or paths composed of them.
    r"(?:(?:[A-Z]++|[A-Z][a-z]|[a-z]*+(?:[A-Z][a-z]{2,}+)*+)[0-9]*+(?:[-_/+]++|$))++",
    # Identifiers and paths with acronyms or version numbers between words.
    r"[a-z]*+(?>.{0,6}?[-_/A-Z][a-z]{3,}+){2,}+.{0,2}",
    # UUIDs.
    r"(?i)[0-9a-f]{8}(?:-[0-9a-f]{4}){3}-[0-9a-f]{12}",
    # Subresource integrity digests.
    r"sha(?:1|256|384|512)-.*",
    # Placeholders and sequential letters or digits.
    r"(?i).*(?:example|placeholder|changeme|xxxxxx|abcdefgh|0123456789).*",
)

_SECRETS_SCHEMA = """secrets array<
    struct<kind string, start long, end long, value_start long, entropy double>>"""


@cache
def _entropy_increments(window: int) -> list[float]:
    """Return the increase in n * log2(n) as a character count reaches n, for n up to `window`."""
    terms = [count * log2(max(count, 1)) for count in range(window + 1)]
    return [0.0, *(terms[count] - terms[count - 1] for count in range(1, window + 1))]


def max_window_entropy(candidate: str, window: int) -> float:
    """Return the maximum Shannon entropy over a sliding window, in bits per character.

    Each step updates two counts, so its cost is independent of the window size. Returns 0 for
    strings shorter than `window`.
    """
    increments = _entropy_increments(window)
    counts = Counter()
    total = 0.0
    max_entropy = 0.0
    for position, incoming in enumerate(candidate):
        if position >= window:
            outgoing = candidate[position - window]
            total -= increments[counts[outgoing]]
            counts[outgoing] -= 1
        counts[incoming] += 1
        total += increments[counts[incoming]]
        if position + 1 >= window:
            max_entropy = max(max_entropy, log2(window) - total / window)
    return max_entropy


def _iter_matches(texts: pa.Array, pattern: str) -> Iterator[tuple[int, re.Match]]:
    """Yield (row index, match) for each leftmost non-overlapping match.

    Texts are prefiltered in Arrow, so only those with a match are converted to Python objects.
    """
    regex = re.compile(pattern, re.ASCII)
    for row in pc.indices_nonzero(pc.match_substring_regex(texts, pattern)).to_pylist():
        for match in regex.finditer(texts[row].as_py()):
            yield row, match


@dataclass(frozen=True)
class SecretRules:
    """Secret detection rules. The allow-list applies to entropy findings, never known patterns."""

    forms: tuple[SecretPattern, ...] = SECRET_PATTERNS
    classes: tuple[CharacterClass, ...] = CHARACTER_CLASSES
    allow_list: tuple[str, ...] = ALLOW_LIST

    def find(self, texts: pa.Array) -> list[list[Secret]]:
        findings = [[] for _ in range(len(texts))]
        for kind, pattern, group, min_length in self.forms:
            for row, match in _iter_matches(texts, pattern):
                if len(match[group]) >= min_length:
                    findings[row].append(
                        Secret(kind, *match.span(), match.start(group))
                    )
        for row, secret in self._random_strings(texts):
            findings[row].append(secret)
        return [
            sorted(secrets, key=lambda secret: secret.start) for secrets in findings
        ]

    def _random_strings(self, texts: pa.Array) -> Iterator[tuple[int, Secret]]:
        # `covered` maps each row to a mask of the characters already reported or allow-listed.
        allow_regexes = [re.compile(pattern) for pattern in self.allow_list]
        covered = {}
        for kind, characters, window, min_bits in self.classes:
            for row, match in _iter_matches(texts, f"[{characters}]{{{window},}}"):
                start, end = match.span()
                if row not in covered:
                    covered[row] = bytearray(len(match.string))
                if all(covered[row][start:end]):
                    continue
                if not any(regex.fullmatch(match[0]) for regex in allow_regexes):
                    if (entropy := max_window_entropy(match[0], window)) < min_bits:
                        continue
                    yield row, Secret(kind, start, end, start, entropy)
                covered[row][start:end] = b"\1" * (end - start)


DEFAULT_RULES = SecretRules()


def find_secrets(
    documents: DataFrame, rules: SecretRules = DEFAULT_RULES, text: str = "text"
) -> DataFrame:
    """Add a `secrets` array column with one `Secret` struct per finding, without a shuffle.

    Findings are sorted by start offset, then by rule order, and different kinds may overlap. A
    high-entropy string is reported only for the first character class that flags it. Later classes
    skip spans that were already reported or allow-listed. Null or empty text has no findings.
    """

    def scan_batch(texts: pa.Array) -> Columns:
        return {"secrets": rules.find(texts)}

    return with_struct_fields(
        documents,
        apply_text_kernel(
            documents, scan_batch, [sanitize_text(text)], _SECRETS_SCHEMA
        ),
    )


def _mask_text(text: str, secrets: list[Secret], mask: str) -> str:
    parts, cursor = [], 0
    for start, end in sorted((secret.value_start, secret.end) for secret in secrets):
        if start >= cursor:
            parts += [text[cursor:start], mask]
        cursor = max(cursor, end)
    return "".join([*parts, text[cursor:]])


def mask_secrets(
    documents: DataFrame,
    rules: SecretRules = DEFAULT_RULES,
    mask: str = "[SECRET]",
    text: str = "text",
) -> DataFrame:
    """Replace each secret with `mask`, merging overlaps. Other text and nulls are unchanged."""

    def mask_batch(texts: pa.Array) -> Columns:
        rows = zip(texts, rules.find(texts), strict=True)
        masked = [
            _mask_text(value.as_py(), secrets, mask) if secrets else None
            for value, secrets in rows
        ]
        return {"masked": masked}

    result = apply_text_kernel(
        documents, mask_batch, [sanitize_text(text)], "masked string"
    )
    return documents.withColumn(text, F.coalesce(result["masked"], F.col(text)))
