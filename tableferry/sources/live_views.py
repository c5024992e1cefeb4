"""Normalize view SQL and resolve view dependencies against a live catalog."""

import re
from collections.abc import Iterator

from pyspark.sql import SparkSession

from tableferry.functions.names import quote_text

_IDENTIFIER_PATTERN = r"\w+|(?:`[^`]*`)+"
_QUALIFIED_NAME_PATTERN = rf"(?:{_IDENTIFIER_PATTERN})(?:\.(?:{_IDENTIFIER_PATTERN}))*"
_SPECIAL_SYNTAX = re.compile(
    rf"""\bIDENTIFIER\s*\(\s*(?P<quote>['"])(?P<name>{_QUALIFIED_NAME_PATTERN})(?P=quote)\s*\)"""
    r"""|\br(?P<raw>'[^']*'|"[^"]*")|(?P<comment>/\*)"""
    r"""|'(?:[^'\\]++|\\.)*+'|"(?:[^"\\]++|\\.)*+"|`[^`]*`|--[^\r\n]*""",
    re.IGNORECASE | re.DOTALL,
)
_COMMENT_DELIMITER = re.compile(r"/\*(?!\+)|\*/")
_PLAN_LINE = re.compile(r"^([ :]*[+:]- )(.*)$", re.MULTILINE)
_CATALOG_OBJECT = re.compile(
    rf"SubqueryAlias ({_IDENTIFIER_PATTERN})\.({_IDENTIFIER_PATTERN})\.({_IDENTIFIER_PATTERN})"
)


def _find_comment_end(text: str, position: int) -> int | None:
    depth = 1
    for delimiter in _COMMENT_DELIMITER.finditer(text, position):
        depth += 1 if delimiter[0] == "/*" else -1
        if not depth:
            return delimiter.end()
    return None


def normalize_sql(statement: str) -> str:
    """Rewrite nested comments, raw strings and constant ``IDENTIFIER`` clauses as plain SQL."""
    parts, position = [], 0
    while match := _SPECIAL_SYNTAX.search(statement, position):
        replacement = match["name"] or match[0]
        end = match.end()
        if match["raw"]:
            replacement = quote_text(match["raw"][1:-1])
        elif match["comment"] and (comment_end := _find_comment_end(statement, end)):
            comment_body = (
                statement[end : comment_end - 2]
                .replace("/*", "/ *")
                .replace("*/", "* / ")
            )
            replacement = f"/*{comment_body}*/"
            end = comment_end
        parts += [statement[position : match.start()], replacement]
        position = end
    return "".join([*parts, statement[position:]])


def resolve_view_dependencies(
    spark: SparkSession, view_ddl: str
) -> Iterator[tuple[str, str, str]]:
    """Yield the catalog, database and name of each direct dependency of a view.

    Spark analyzes the statement without executing it. Nothing is yielded if analysis fails.
    """
    explain_output = spark.sql(f"EXPLAIN EXTENDED {view_ddl}").collect()[0][0]
    plan = explain_output.rpartition("\n== Analyzed Logical Plan ==\n")[2]
    dependency_indent = None
    for indent, node in _PLAN_LINE.findall(
        plan.rpartition("\n== Optimized Logical Plan ==\n")[0]
    ):
        if dependency_indent is None or len(indent) <= dependency_indent:
            match = _CATALOG_OBJECT.fullmatch(node)
            dependency_indent = len(indent) if match else None
            if match:
                yield tuple(
                    re.sub(r"`(`?)", r"\1", part).lower() for part in match.groups()
                )
