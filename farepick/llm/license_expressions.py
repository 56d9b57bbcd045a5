"""License families, their restrictiveness scores, and SPDX expression parsing and evaluation."""

from __future__ import annotations

import re
from collections.abc import Iterable
from typing import NamedTuple

UNKNOWN = "unknown"

# Restrictiveness of each family, from 0 (unrestricted) to 1 (no rights granted).
RESTRICTIVENESS = {
    "public-domain": 0.0,
    "mit": 0.1,
    "bsd": 0.1,
    "isc": 0.1,
    "zlib": 0.1,
    "boost": 0.1,
    "apache": 0.2,
    "cc-by": 0.2,
    "mpl": 0.4,
    "epl": 0.4,
    "lgpl": 0.5,
    "cc-by-sa": 0.5,
    "gfdl": 0.5,
    "gpl": 0.6,
    "agpl": 0.7,
    "cc-by-nd": 0.8,
    "cc-by-nc": 0.8,
    UNKNOWN: 0.9,
    "reserved": 1.0,
}

# SPDX identifier prefixes that differ from their family name.
_PREFIX_ALIASES = {
    "cc0": "public-domain",
    "unlicense": "public-domain",
    "0bsd": "bsd",
    "bsl": "boost",
}

_FAMILY_BY_PREFIX = {
    **{family: family for family in RESTRICTIVENESS},
    **_PREFIX_ALIASES,
}
_FAMILY_PREFIX_PATTERN = re.compile(
    f"({'|'.join(sorted(_FAMILY_BY_PREFIX, key=len, reverse=True))})(?=$|[-+]|v?[0-9])"
)
_TOKEN_PATTERN = re.compile(
    r"[ \t]*([()]|[A-Za-z0-9](?:[A-Za-z0-9.:-]*[A-Za-z0-9])?\+?)"
)
_PRECEDENCE = {"OR": 1, "AND": 2, "WITH": 3}
# A WITH exception only grants additional permissions, so it lowers the license's restrictiveness.
_WITH_EXCEPTION_FACTOR = 0.75


class LicenseTerms(NamedTuple):
    """The restrictiveness score of an expression and the license families it references."""

    restriction: float
    families: frozenset[str]


_UNKNOWN_TERMS = LicenseTerms(RESTRICTIVENESS[UNKNOWN], frozenset([UNKNOWN]))


def get_license_family(identifier: str) -> str:
    """Return the family of an SPDX identifier, such as ``gpl`` for ``GPL-2.0-or-later``."""
    prefix_match = _FAMILY_PREFIX_PATTERN.match(identifier.lower())
    return _FAMILY_BY_PREFIX[prefix_match[1]] if prefix_match else UNKNOWN


def tokenize_expression(text: str, position: int = 0) -> list[str]:
    """Tokenize the expression at ``position``, stopping at the end of the line or at trailing prose or markup."""
    tokens, depth, expects_operator = [], 0, False
    while match := _TOKEN_PATTERN.match(text, position):
        token = match[1].upper() if match[1].upper() in _PRECEDENCE else match[1]
        if (
            expects_operator
            and token not in _PRECEDENCE
            and not (token == ")" and depth)
        ):
            break
        depth += (token == "(") - (token == ")")
        expects_operator = token != "(" and token not in _PRECEDENCE
        tokens.append(token)
        position = match.end()
    return tokens


def to_postfix(tokens: Iterable[str]) -> list[str]:
    """Convert tokens to postfix with the shunting-yard algorithm. Precedence is ``WITH`` > ``AND`` > ``OR``."""
    output = []
    operator_stack = []
    expects_operand = True
    for token in tokens:
        if expects_operand == (token == ")" or token in _PRECEDENCE):
            raise ValueError(f"{token} is out of place")
        if token == "(":
            operator_stack.append(token)
        elif token == ")":
            while operator_stack and operator_stack[-1] != "(":
                output.append(operator_stack.pop())
            if not operator_stack:
                raise ValueError("A bracket closes that never opened")
            operator_stack.pop()
        elif token in _PRECEDENCE:
            while (
                operator_stack
                and _PRECEDENCE.get(operator_stack[-1], 0) >= _PRECEDENCE[token]
            ):
                output.append(operator_stack.pop())
            operator_stack.append(token)
            expects_operand = True
        else:
            output.append(token)
            expects_operand = False
    if expects_operand or "(" in operator_stack:
        raise ValueError("The expression is unfinished")
    return output + operator_stack[::-1]


def evaluate_expression(tokens: Iterable[str]) -> LicenseTerms:
    """Score restrictiveness: ``OR`` takes the minimum, ``AND`` the maximum, and ``WITH`` discounts a single license.

    A malformed expression is treated as an unknown license.
    """
    try:
        postfix = to_postfix(tokens)
    except ValueError:
        return _UNKNOWN_TERMS
    stack, families = [], []
    for i, token in enumerate(postfix):
        if token not in _PRECEDENCE:
            families.append(get_license_family(token))
            stack.append(RESTRICTIVENESS[families[-1]])
        elif token != "WITH":
            stack[-2:] = [min(stack[-2:]) if token == "OR" else max(stack[-2:])]
        elif any(operand in _PRECEDENCE for operand in postfix[i - 2 : i]):
            return _UNKNOWN_TERMS
        else:
            families.pop()
            stack[-2:] = [stack[-2] * _WITH_EXCEPTION_FACTOR]
    return LicenseTerms(stack[0], frozenset(families))
