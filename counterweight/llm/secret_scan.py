"""Detect and redact credentials in documents, in a single pass without a shuffle.

Three regular expressions match secrets with a recognisable format. In addition, every assignment
in the text is lexed and constants are propagated through variables. A literal is reported if it
flows into a variable with a sensitive name and its value is a plausible secret.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce

from counterweight.llm.assignments import Assignment, parse_assignments
from counterweight.llm.batches import map_text_batches

PATTERN_KINDS = ("assign", "access", "hex")
SECRET_KINDS = (*PATTERN_KINDS, "literal")

# Matched against lower-cased text. The second group is the secret.
_ASSIGNMENT_PATTERN = re.compile(
    rb"""(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([a-z0-9+/_.=-]+)"""
)
_AWS_ACCESS_KEY_PATTERN = re.compile(rb"AKIA[A-Z0-9]{16,}")
_HEX_PATTERN = re.compile(rb"[0-9a-f]{24,}")
_MIN_SECRET_CHARS = 6

# Confidence weights for name suffixes that indicate a secret, highest first.
_SENSITIVE_NAMES = (
    (1.0, re.compile(r"(pass(word|wd|phrase|code)|pwd|secret|(^|_)(pass|pw))$")),
    (
        1.0,
        re.compile(
            r"(api|access|secret|private|signing|encryption|master|license)_?key$"
        ),
    ),
    (0.9, re.compile(r"(token|credentials?|authorization|bearer|(^|_)auth)$")),
    (0.55, re.compile(r"(^|_)(key|salt|cookie|session)$")),
)
_NAME_PART_PATTERN = re.compile(r"[A-Z]+(?![a-z])|[A-Z]?[a-z]+")
# Trailing name parts that only identify a variant; stripped before suffix matching.
_NAME_QUALIFIERS = frozenset(
    {"value", "str", "string", "raw", "plain", "prod", "dev", "old", "new"}
)
# Placeholder values and references to a secret (URLs, paths, dotted names).
_PLACEHOLDER_PATTERN = re.compile(
    r"(.)\1*|(your|my|example|dummy|sample|insert|enter)[ _-].*|change_?me|undefined|required"
    r"|optional|password|[<\[].*[>\]]|(https?://|\.{0,2}/|~/)[\w./-]*|[a-z_]+(\.[a-z_]+)+",
    re.IGNORECASE | re.DOTALL,
)
_CHARACTER_CLASSES = tuple(
    map(re.compile, ("[a-z]", "(?<=.)[A-Z]", "[0-9]", r"[^\w\s.-]"))
)

_FINDINGS_SCHEMA = "array<struct<kind: string, start: bigint, end: bigint, secret_start: bigint, score: double>>"


class Finding(NamedTuple):
    """A matched span in code points, end exclusive. The secret value begins at ``secret_start``."""

    kind: str
    start: int
    end: int
    secret_start: int
    score: float = 1.0


def with_secrets(docs: DataFrame, min_score: float = 0.5) -> DataFrame:
    """Add a ``secrets`` column of findings, sorted by start offset, then ``SECRET_KINDS`` order.

    Findings of different kinds may overlap. Each text is scanned independently and in full, in
    linear time. Null and empty texts have no findings.
    """

    def scan_batch(texts: list[bytes]) -> list[list[Finding]]:
        return [
            find_secrets(text.decode(errors="replace"), min_score) for text in texts
        ]

    return docs.withColumn("secrets", map_text_batches(scan_batch, _FINDINGS_SCHEMA))


def redact_secrets(
    docs: DataFrame, mask: str = "[REDACTED]", min_score: float = 0.5
) -> DataFrame:
    """Replace each secret with ``mask``. Nulls and texts without secrets are unchanged."""
    redacted = map_text_batches(partial(_redact_texts, mask, min_score), "string")
    return docs.withColumn("text", coalesce(redacted, "text"))


def find_secrets(text: str, min_score: float = 0.5) -> list[Finding]:
    """Return the findings for a single text."""
    # Encode one byte per code point so that byte offsets equal character offsets.
    ascii_bytes = text.encode("ascii", "replace")
    findings = [
        Finding("assign", *match.span(), match.start(2))
        for match in _ASSIGNMENT_PATTERN.finditer(ascii_bytes.lower())
        if len(match[2]) >= _MIN_SECRET_CHARS
    ]
    for kind, pattern in (("access", _AWS_ACCESS_KEY_PATTERN), ("hex", _HEX_PATTERN)):
        findings += [
            Finding(kind, *match.span(), match.start())
            for match in pattern.finditer(ascii_bytes)
        ]
    findings += _find_sensitive_literals(text, min_score)
    return sorted(
        findings, key=lambda finding: (finding.start, SECRET_KINDS.index(finding.kind))
    )


def _find_sensitive_literals(text: str, min_score: float) -> Iterator[Finding]:
    """Yield each sensitive literal once, with the highest score of any assignment it flows into."""
    scored = [
        (_score_assignment(assignment), assignment)
        for assignment in parse_assignments(text)
    ]
    visited = set()
    for score, assignment in sorted(scored, key=lambda pair: -pair[0]):
        stack = [assignment] if score and score >= min_score else []
        while stack:
            part = stack.pop()
            if part in visited:
                continue
            visited.add(part)
            if isinstance(part, Assignment):
                stack += part.parts
            elif part[0] < part[1]:
                yield Finding("literal", *part, part[0], score)


def _score_assignment(assignment: Assignment) -> float:
    """Return the name's sensitivity weight multiplied by the value's plausibility as a secret."""
    value = assignment.constant
    parts = [part.lower() for part in _NAME_PART_PATTERN.findall(assignment.name)]
    while len(parts) > 1 and parts[-1] in _NAME_QUALIFIERS:
        parts.pop()
    name = "_".join(parts)
    name_score = next(
        (weight for weight, pattern in _SENSITIVE_NAMES if pattern.search(name)), 0.0
    )
    if (
        not name_score
        or len(value) < _MIN_SECRET_CHARS
        or _PLACEHOLDER_PATTERN.fullmatch(value)
    ):
        return 0.0
    n_char_classes = sum(
        bool(char_class.search(value)) for char_class in _CHARACTER_CLASSES
    )
    value_score = (
        0.2 + 0.15 * n_char_classes + 0.2 * assignment.quoted + 0.1 * (len(value) >= 20)
    )
    return round(name_score * min(value_score - 0.15 * (" " in value), 1.0), 6)


def _redact_texts(mask: str, min_score: float, texts: list[bytes]) -> list[str | None]:
    """Return the redacted texts, with None for each text that contains no secrets."""
    redacted = []
    for text in (data.decode(errors="replace") for data in texts):
        fragments, cursor = [], 0
        for finding in sorted(
            find_secrets(text, min_score), key=lambda f: f.secret_start
        ):
            if finding.secret_start > cursor or not fragments:
                fragments.append(text[cursor : finding.secret_start])
            cursor = max(cursor, finding.end)
        redacted.append(mask.join([*fragments, text[cursor:]]) if fragments else None)
    return redacted
