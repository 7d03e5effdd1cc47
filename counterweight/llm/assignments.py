"""Parse assignments from source code and configuration embedded anywhere in a text.

Supported forms are ``name = value`` and its variants ``:=``, ``=>`` and ``name: type = value``,
keys in JSON, YAML, INI and shell files, subscripts such as ``env["name"]``, XML elements, and a
``name`` or ``key`` entry followed by a ``value`` entry. A value is a concatenation of string
literals, unquoted tokens and references to other names; strings may interpolate names.
"""

from __future__ import annotations

import re
from collections.abc import Container, Iterator
from dataclasses import dataclass, field

_IDENTIFIER = r"[A-Za-z_][\w.-]*+"
_ASSIGNMENT_TARGET = re.compile(
    rf"""(?<![\w.-]) -{{0,2}} (?P<name>{_IDENTIFIER}) ["']? \]?
         (?: [ \t]*+ : [ \t]*+ [A-Za-z][\w.\[\]]*+ (?=[ \t]++=[ \t]) )?
         [ \t]*+ (?: := | => | =(?!=) | :(?![:/]) ) [ \t]*+ (?: \( \s*+ )?
       | < (?P<element>{_IDENTIFIER}) > (?=[^<>\n]++</)""",
    re.VERBOSE | re.ASCII,
)
_STRING_LITERAL = re.compile(
    r"""[bfru]{0,2} (?: "{3} ((?s:.*?)) "{3} | '{3} ((?s:.*?)) '{3}
        | " ((?:[^"\\\n]|\\.)*+) " | ' ((?:[^'\\\n]|\\.)*+) ' | ` ([^`\n]*+) ` )""",
    re.VERBOSE,
)
_REFERENCE = re.compile(
    rf"(\$\{{|\$|%\(|\{{\{{ ?)?({_IDENTIFIER})(?: ?\}}\}}|\}}|\)s)?", re.ASCII
)
_INTERPOLATION = re.compile(
    r"\$?\{\{? ?([\w.-]++) ?\}\}?|\$(\w++)|%\(([\w.-]++)\)s", re.ASCII
)
_UNQUOTED_VALUE = re.compile(r"""[^\s"'`,;(){}\[\]<>&?]++""")
_ELEMENT_TEXT = re.compile(r"[^<>\n]++")
_CONCAT_OPERATOR = re.compile(r"[ \t]*+(?:\+|\|\||\.\.|\.(?= *[\"'$]))\s*+")

# Folded constants are only classified, never reported, so a prefix of this length is enough.
_MAX_FOLDED_CHARS = 256


@dataclass(eq=False)
class Assignment:
    """A name and the parts of its value: literal text spans and references to other assignments."""

    name: str
    parts: list[tuple[int, int] | str | Assignment] = field(default_factory=list)
    quoted: bool = False
    constant: str = ""


def parse_assignments(text: str) -> list[Assignment]:
    """Return the assignments in ``text`` in order, with references resolved and constants folded.

    A reference resolves to the latest preceding assignment to that name, or else to the first one
    that follows.
    """
    if "=" not in text and ":" not in text and "</" not in text:
        return []
    targets = list(_ASSIGNMENT_TARGET.finditer(text))
    defined_names = {target["name"] or target["element"] for target in targets}
    assignments, unquoted_end = [], 0
    for target in targets:
        if target.start() < unquoted_end:
            continue
        assignment = Assignment(target["name"] or target["element"])
        if target["element"]:
            assignment.parts.append(_ELEMENT_TEXT.match(text, target.end()).span())
        else:
            unquoted_end = _parse_value(text, target.end(), defined_names, assignment)
        previous_name = assignments[-1].name.lower() if assignments else None
        if assignment.name.lower() == "value" and previous_name in ("name", "key"):
            spans = [part for part in assignments[-1].parts if isinstance(part, tuple)]
            assignment.name = "".join(text[start:end] for start, end in spans)
        assignments.append(assignment)
    _propagate_constants(text, assignments)
    return assignments


def _parse_value(
    text: str, pos: int, defined_names: Container[str], assignment: Assignment
) -> int:
    """Parse a value into ``assignment``. Return its end offset if it ends unquoted, else 0."""
    while True:
        if token := _STRING_LITERAL.match(text, pos):
            assignment.parts += _split_interpolated_string(
                text, *token.span(token.lastindex), defined_names
            )
            assignment.quoted = True
        elif (token := _REFERENCE.match(text, pos)) and (
            token[1] or token[2] in defined_names
        ):
            assignment.parts.append(token[2])
        elif token := _UNQUOTED_VALUE.match(text, pos):
            is_call_or_subscript = text.startswith(("(", "["), token.end())
            if not is_call_or_subscript and not assignment.parts:
                assignment.parts.append(token.span())
            return token.end()
        if not token or not (concat_op := _CONCAT_OPERATOR.match(text, token.end())):
            return 0
        pos = concat_op.end()


def _split_interpolated_string(
    text: str, start: int, end: int, defined_names: Container[str]
) -> Iterator[tuple[int, int] | str]:
    for placeholder in _INTERPOLATION.finditer(text, start, end):
        name = placeholder[placeholder.lastindex]
        # A bare dollar sign inside a longer string is more often a literal than a reference.
        if (
            name in defined_names
            or not placeholder[2]
            or placeholder.span() == (start, end)
        ):
            yield from ((start, placeholder.start()), name)
            start = placeholder.end()
    yield start, end


def _propagate_constants(text: str, assignments: list[Assignment]) -> None:
    scope = {assignment.name: assignment for assignment in reversed(assignments)}
    for assignment in assignments:
        parts = [
            scope.get(part) if isinstance(part, str) else part
            for part in assignment.parts
        ]
        assignment.parts = [part for part in parts if part not in (None, assignment)]
        scope[assignment.name] = assignment
    # Fold in reverse order first to handle forward references.
    for assignment in [*reversed(assignments), *assignments]:
        folded = ""
        for part in assignment.parts:
            folded += (
                part.constant if isinstance(part, Assignment) else text[slice(*part)]
            )
            assignment.quoted |= isinstance(part, Assignment) and part.quoted
        assignment.constant = folded[:_MAX_FOLDED_CHARS]
