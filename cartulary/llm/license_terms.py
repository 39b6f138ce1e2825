"""Licence restriction scores and SPDX licence expression parsing."""

import re
from collections.abc import Iterator
from dataclasses import dataclass

# Restriction scores, from 0 (least restrictive) to 1 (most restrictive).
PUBLIC = 0.1
PERMISSIVE = 0.2
WEAK_COPYLEFT = 0.4
COPYLEFT = 0.6
UNKNOWN = 0.7
LIMITED_USE = 0.8
RESERVED = 1.0

# Licence families, as lower-case SPDX identifier prefixes. The longest matching prefix applies.
RESTRICTION_BY_FAMILY = {
    **dict.fromkeys(
        ("0bsd", "cc0", "mit-0", "public-domain", "unlicense", "wtfpl"), PUBLIC
    ),
    **dict.fromkeys(
        (
            "apache",
            "artistic",
            "bsd",
            "bsl",
            "cc-by",
            "isc",
            "mit",
            "odc-by",
            "psf",
            "zlib",
        ),
        PERMISSIVE,
    ),
    **dict.fromkeys(("cddl", "epl", "lgpl", "mpl", "ofl"), WEAK_COPYLEFT),
    **dict.fromkeys(
        ("agpl", "cc-by-sa", "eupl", "gfdl", "gpl", "odbl", "osl"), COPYLEFT
    ),
    **dict.fromkeys(("busl", "cc-by-nc", "cc-by-nd", "sspl"), LIMITED_USE),
    **dict.fromkeys(("proprietary", "reserved"), RESERVED),
}

_PRECEDENCE = {"or": 1, "and": 2, "with": 3}
_TOKEN_PATTERN = re.compile(
    r"[ \t]*([()]|[A-Za-z0-9](?:[A-Za-z0-9.-]*[A-Za-z0-9])?\+?)"
)


@dataclass(frozen=True)
class LicenseExpression:
    """A parsed expression: its fully parenthesised text, its licences, and the score of its most permissive option."""

    text: str
    licenses: frozenset[str]
    restriction: float


def get_restriction_score(identifier: str) -> float:
    """Return the restriction score for a single licence identifier."""
    parts = identifier.rstrip("+").split("-", 3)
    families = ("-".join(parts[:count]) for count in (3, 2, 1))
    return next(
        (
            RESTRICTION_BY_FAMILY[family]
            for family in families
            if family in RESTRICTION_BY_FAMILY
        ),
        UNKNOWN,
    )


def parse_expression(text: str, start: int = 0) -> LicenseExpression | None:
    """Parse the SPDX expression at ``start`` with the shunting-yard algorithm, or return None if there is none.

    Operators are case-insensitive, with precedence WITH > AND > OR. OR takes the lower restriction score, AND
    takes the higher, and a WITH exception downgrades copyleft to weak copyleft. Parsing stops at the end of the
    line or the first unexpected token. Trailing operators are dropped and open parentheses are closed implicitly.
    """
    operands = []
    operators = []
    depth = 0
    expect_operand = True

    def reduce_operators(min_precedence: int) -> None:
        while operators and _PRECEDENCE.get(operators[-1], 0) >= min_precedence:
            right = operands.pop()
            operands.append(_apply_operator(operators.pop(), operands.pop(), right))

    for token in _tokenize(text, start):
        if expect_operand and token == "(":
            operators.append(token)
            depth += 1
        elif expect_operand and token != ")" and token not in _PRECEDENCE:
            operands.append(
                LicenseExpression(
                    token, frozenset([token]), get_restriction_score(token)
                )
            )
            expect_operand = False
        elif not expect_operand and token in _PRECEDENCE:
            reduce_operators(_PRECEDENCE[token])
            operators.append(token)
            expect_operand = True
        elif not expect_operand and token == ")" and depth:
            reduce_operators(1)
            operators.pop()
            depth -= 1
        else:
            break
    while expect_operand and operators:
        expect_operand = operators.pop() == "("
    while operators:
        reduce_operators(1)
        del operators[-1:]
    return operands[0] if operands else None


def _tokenize(text: str, start: int) -> Iterator[str]:
    while match := _TOKEN_PATTERN.match(text, start):
        start = match.end()
        yield match[1].lower()


def _apply_operator(
    operator: str, left: LicenseExpression, right: LicenseExpression
) -> LicenseExpression:
    text = f"({left.text} {operator.upper()} {right.text})"
    if operator == "with":
        return LicenseExpression(
            text,
            left.licenses,
            WEAK_COPYLEFT if left.restriction == COPYLEFT else left.restriction,
        )
    combine_scores = min if operator == "or" else max
    return LicenseExpression(
        text,
        left.licenses | right.licenses,
        combine_scores(left.restriction, right.restriction),
    )
