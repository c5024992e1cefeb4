"""Regex patterns that split a ``CREATE VIEW`` statement into fragments and match names in them.

A *fragment* starts with a *prefix* (the header, a parenthesis, a comma or certain keywords) and
extends to the next prefix. The public patterns are case-insensitive and quoted as SQL literals.
"""

from tableferry.functions.names import CatalogAddress, quote_text
from tableferry.functions.sql_text import (
    BACKTICKS,
    COMMENT,
    DOT,
    SKIPPED_TEXT,
    TOKEN_SEPARATOR,
    OBJECT_NAME,
    IDENTIFIER_PART,
    KEYWORD_END,
    WORD_END,
)

# Functions whose arguments may contain FROM; prefixes (with whitespace removed) that start a
# non-table list; and keywords that may appear in place of a table name.
FUNCTIONS_WITH_FROM = ("extract", "trim", "substring", "substr", "overlay")
NON_TABLE_LIST_KEYWORDS = ("select", "by", "lateralview")
_RELATION_KEYWORDS = ("lateral", "table", "values", "with")
# Keywords that may follow a complete query.
_QUERY_SUFFIX_KEYWORDS = (
    "union except minus intersect order sort cluster distribute limit offset".split()
)


def _regex_literal(pattern: str) -> str:
    return quote_text(f"(?i){pattern}")


def _keyword_pattern(*keywords: str) -> str:
    """Build a pattern that matches any of the keywords, except at the start of a qualified name."""
    return rf"(?:{'|'.join(keywords)}){WORD_END}(?!{DOT}\D)"


_HEADER = (
    rf"\A\s*+CREATE{KEYWORD_END}(?:OR{KEYWORD_END}REPLACE{KEYWORD_END})?+VIEW{KEYWORD_END}"
    rf"(?:IF{KEYWORD_END}NOT{KEYWORD_END}EXISTS{KEYWORD_END})?+{OBJECT_NAME}"
)
_LIST_KEYWORD = _keyword_pattern("select", "by", f"lateral{KEYWORD_END}view")
# Match TABLE only when "TABLE name" is a complete query. Elsewhere it may be a column name.
_TABLE_QUERY = rf"table(?={KEYWORD_END}{OBJECT_NAME}{TOKEN_SEPARATOR}(?:\z|[);]|\|>|{_keyword_pattern(*_QUERY_SUFFIX_KEYWORDS)}))"
_PREFIX_KEYWORD = _keyword_pattern(
    "as", "from", "join", "values", _TABLE_QUERY, _LIST_KEYWORD, *FUNCTIONS_WITH_FROM
)
# A prefix consumes opening parentheses after it, so the first table in FROM ((a JOIN b)) is found.
_FRAGMENT_PREFIX = rf"(?:{_HEADER}|{_LIST_KEYWORD}|(?:[(),]|{_PREFIX_KEYWORD})(?:{TOKEN_SEPARATOR}\()*+{TOKEN_SEPARATOR})"

# These could be mistaken for a qualified name and the start of a FROM clause, respectively.
_DECIMAL_LITERAL = rf"[0-9]++\.[0-9]*+(?:e[+-]?[0-9]++)?+(?:bd|[df])?+{WORD_END}"
_DISTINCT_FROM = rf"distinct{KEYWORD_END}from{WORD_END}"

# A name with three or more parts may be a table-qualified column. It always directly follows a
# (possibly empty) fragment prefix so that the rewrite can find it.
_NEXT_PART = rf"{DOT}(?:{IDENTIFIER_PART}|\*)"
_ANY_NAME = rf"(?!{_PREFIX_KEYWORD}|{_DECIMAL_LITERAL}|{_DISTINCT_FROM}){IDENTIFIER_PART}(?:{_NEXT_PART})*+"
_SHORT_NAME = (
    rf"(?!{_PREFIX_KEYWORD}){IDENTIFIER_PART}(?:{_NEXT_PART})?+(?!{_NEXT_PART})"
)

# To limit the fragment count, don't split on column-list commas or parentheses containing no prefix.
_FLAT_TOKEN = rf"{SKIPPED_TEXT}|{_DECIMAL_LITERAL}|{_DISTINCT_FROM}|{_SHORT_NAME}"
_FLAT_LIST = rf"\((?:{_FLAT_TOKEN}|,)*+\)"
_FLAT_TOKEN_OR_LIST = rf"{_FLAT_TOKEN}|{_FLAT_LIST}"
_LIST_FRAGMENT = rf"{_LIST_KEYWORD}(?:{_FLAT_TOKEN_OR_LIST}|,)*+"
_OTHER_FRAGMENT = (
    rf"(?:{_FRAGMENT_PREFIX}(?:{_ANY_NAME})?+|{_ANY_NAME})(?:{_FLAT_TOKEN_OR_LIST})*+"
)
_CTE_PREFIX = r"(?:\A,|\b(?:with|recursive)\b)"

HEADER = _regex_literal(_HEADER)
SQL_FRAGMENT = _regex_literal(rf"\G(?:{_LIST_FRAGMENT}|{_OTHER_FRAGMENT})")
FRAGMENT_PREFIX = _regex_literal(rf"\A{_FRAGMENT_PREFIX}")
SPACE_OR_COMMENT = _regex_literal(rf"\s|{COMMENT}")
IDENTIFIER_QUOTES = _regex_literal(BACKTICKS)
WITH_RECURSIVE = _regex_literal(rf"\bWITH{KEYWORD_END}RECURSIVE{WORD_END}")

# Group 1 captures the CTE name being defined and the leading unqualified table name, respectively.
CTE_NAME = _regex_literal(
    rf"{_CTE_PREFIX}{TOKEN_SEPARATOR}({IDENTIFIER_PART}){TOKEN_SEPARATOR}(?:{_FLAT_LIST}{TOKEN_SEPARATOR})?+\z"
)
UNQUALIFIED_TABLE = _regex_literal(
    rf"\A(?!{_keyword_pattern(*_RELATION_KEYWORDS, '[0-9]++')})({IDENTIFIER_PART})(?!{TOKEN_SEPARATOR}[.(])"
)


def _source_name_pattern(source: CatalogAddress) -> str:
    catalog = rf"\Q{source.catalog}\E"
    return rf"\A(?!{_DECIMAL_LITERAL})(?:(?:{catalog}|`{catalog}`){DOT})?({IDENTIFIER_PART}){DOT}({IDENTIFIER_PART})"


def source_table(source: CatalogAddress) -> str:
    """Build a pattern for a leading source-catalog table, capturing its database and table name."""
    return _regex_literal(rf"{_source_name_pattern(source)}(?!{TOKEN_SEPARATOR}[.(])")


def source_qualifier_pattern(source: CatalogAddress) -> str:
    """Like :func:`source_table`, but for a table name that qualifies a column."""
    return _regex_literal(rf"{_source_name_pattern(source)}(?={DOT})")
