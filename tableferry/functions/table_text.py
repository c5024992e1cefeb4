"""Parse and rewrite ``CREATE TABLE`` statements."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    coalesce,
    concat,
    get,
    length,
    lit,
    lower,
    regexp_extract,
    regexp_extract_all,
    size,
    struct,
    substr,
    transform,
    when,
    zeroifnull,
)

from tableferry.functions.sql_text import (
    COMMENT,
    SKIPPED_TEXT,
    TOKEN_SEPARATOR,
    OBJECT_NAME,
    IDENTIFIER_PART,
    STRING_LITERAL,
    KEYWORD_END,
    WORD_END,
    let,
    unquoted,
)

_CREATE_TABLE = (
    rf"(?i)\A\s*+CREATE{KEYWORD_END}(?:EXTERNAL{KEYWORD_END})?+TABLE{KEYWORD_END}"
)
_HEADER = rf"({_CREATE_TABLE}(?:IF{KEYWORD_END}NOT{KEYWORD_END}EXISTS{KEYWORD_END})?+){OBJECT_NAME}"

_CLAUSE = "|".join(
    (
        rf"USING{KEYWORD_END}{IDENTIFIER_PART}",
        rf"ROW{KEYWORD_END}FORMAT{WORD_END}",
        rf"STORED{KEYWORD_END}AS{WORD_END}",
        rf"PARTITIONED{KEYWORD_END}BY{KEYWORD_END}\({TOKEN_SEPARATOR}{IDENTIFIER_PART}?+",
        rf"INTO{KEYWORD_END}[0-9]++{KEYWORD_END}BUCKETS{WORD_END}",
        rf"LOCATION{KEYWORD_END}{STRING_LITERAL}",
    )
)

# The regex skips parentheses nested up to two levels deep, which covers nearly all column lists.
# Deeper nesting emits parenthesis tokens, which the aggregate below uses to track depth.
_NON_PAREN_TEXT = rf"""[^()'"`/-]++|{STRING_LITERAL}|`[^`]*+`|{COMMENT}|[/-]"""
_SHALLOW_PARENS = rf"\((?:{_NON_PAREN_TEXT}|\((?:{_NON_PAREN_TEXT})*+\))*+\)"
_DDL_TOKEN = (
    rf"(?i)\G(?:{SKIPPED_TEXT}|{_SHALLOW_PARENS}|(?!{_CLAUSE}){IDENTIFIER_PART}(?:\.{IDENTIFIER_PART})*+)*+"
    rf"([()]|,{TOKEN_SEPARATOR}{IDENTIFIER_PART}?+|{_CLAUSE})"
)


def rename_table_in_ddl(ddl: Column, new_name: Column) -> Column:
    """Replace the name in the ``CREATE TABLE`` header only. Return null if there is no header."""
    header, before_name = (regexp_extract(ddl, _HEADER, group) for group in (0, 1))
    after_name = substr(ddl, length(header) + 1)
    return when(header != "", concat(before_name, new_name, after_name))


def _is_partition_clause(token: Column) -> Column:
    return token.rlike(r"(?i)\APARTITIONED")


def _extract_top_level_tokens(ddl: Column) -> Column:
    """Extract top-level clauses, plus a ``, name`` token for each additional partition column."""

    def make_state(depth: Column, in_partitions: Column, tokens: Column) -> Column:
        return struct(
            depth.alias("depth"), in_partitions.alias("listing"), tokens.alias("kept")
        )

    def update_state(state: Column, token: Column) -> Column:
        depth = state["depth"]
        in_partitions = state["listing"]
        tokens = state["kept"]
        opens_paren = (token == "(") | _is_partition_clause(token)
        should_keep = when(
            token.startswith(","), in_partitions & (depth == 1)
        ).otherwise(depth == 0)
        return make_state(
            depth + opens_paren.cast("int") - (token == ")").cast("int"),
            when(depth == 0, _is_partition_clause(token)).otherwise(in_partitions),
            when(should_keep, array_append(tokens, token)).otherwise(tokens),
        )

    initial_state = make_state(lit(0), lit(False), array().cast("array<string>"))
    return aggregate(
        regexp_extract_all(ddl, lit(_DDL_TOKEN), 1), initial_state, update_state
    )["kept"]


def table_clauses(ddl: Column) -> Column:
    """Parse table DDL into a struct of format, partition columns, bucket count and location.

    Return null if the input is not a ``CREATE TABLE`` statement.
    """

    def parse_clauses(tokens: Column) -> Column:
        def extract_values(pattern: str) -> Column:
            anchored_pattern = rf"(?is)\A{pattern}"
            matching_tokens = F.filter(
                tokens, lambda token: token.rlike(anchored_pattern)
            )
            return transform(
                matching_tokens,
                lambda token: regexp_extract(token, anchored_pattern, 1),
            )

        provider = lower(
            unquoted(get(extract_values(rf"USING{TOKEN_SEPARATOR}(.+)"), 0))
        )
        serde = when(size(extract_values("(ROW|STORED)")) > 0, "hive").otherwise("")
        partition_columns = extract_values(
            rf"(?:,|PARTITIONED{TOKEN_SEPARATOR}BY{TOKEN_SEPARATOR}\(){TOKEN_SEPARATOR}({IDENTIFIER_PART})"
        )
        num_buckets = get(
            extract_values(rf"INTO{TOKEN_SEPARATOR}([0-9]+)"), 0
        ).try_cast("int")
        location = get(extract_values(rf"LOCATION{TOKEN_SEPARATOR}.(.*)."), 0)
        return struct(
            coalesce(provider, serde).alias("table_format"),
            lower(array_join(transform(partition_columns, unquoted), ",")).alias(
                "partition_columns"
            ),
            zeroifnull(num_buckets).alias("buckets"),
            coalesce(location, lit("")).alias("table_location"),
        )

    return when(
        ddl.rlike(_CREATE_TABLE), let(_extract_top_level_tokens(ddl), parse_clauses)
    )
