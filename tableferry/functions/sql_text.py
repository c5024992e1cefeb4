"""Regex patterns for Spark SQL keywords, identifiers, string literals and comments.

The patterns use Java syntax. Every quantifier is possessive, so matching never backtracks
or recurses, regardless of input length.
"""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import array, regexp_replace, transform

WORD_CHARACTERS = r"\w\p{L}\p{M}\p{N}"

WORD_END = rf"(?![{WORD_CHARACTERS}])"
STRING_LITERAL = r"""(?s:'(?:[^'\\]++|\\.)*+'|"(?:[^"\\]++|\\.)*+")"""
COMMENT = r"(?:--[^\r\n]*+|/\*(?:[^*]++|\*(?!/))*+\*/)"
TOKEN_SEPARATOR = rf"\s*+(?:{COMMENT}\s*+)*+"
KEYWORD_END = WORD_END + TOKEN_SEPARATOR
DOT = rf"{TOKEN_SEPARATOR}\.{TOKEN_SEPARATOR}"
IDENTIFIER_PART = rf"(?:[{WORD_CHARACTERS}]++|(?:`[^`]*+`)++)"
OBJECT_NAME = rf"{IDENTIFIER_PART}(?:{DOT}{IDENTIFIER_PART}){{0,2}}+(?!\.)"
# Matches an identifier's enclosing backticks, or an escaped (doubled) one. Group 1 unescapes it.
BACKTICKS = r"\A`|`\z|`(`)"

# Anything except an identifier, parenthesis or comma. Stops at an unterminated string or comment.
SKIPPED_TEXT = (
    rf"""[^{WORD_CHARACTERS}(),'"`/-]++|{STRING_LITERAL}|{COMMENT}|-|/(?!\*)"""
)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once per row even if ``body`` reuses it."""
    return transform(array(value), lambda bound: body(bound))[0]


def unquoted(part: Column) -> Column:
    """Remove backtick quoting from an identifier part."""
    return regexp_replace(part, BACKTICKS, "$1")
