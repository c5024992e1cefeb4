"""Parse ``CREATE VIEW`` statements to locate the query and the objects it references.

No syntax tree is built. The statement is tokenized into the fragments defined in
:mod:`tableferry.functions.view_patterns`. A fold over the fragment prefixes then tracks whether the
innermost parenthesis level is in a ``FROM`` list, which is enough to tell tables from columns.

A statement is *unparseable* if it lacks the header or a query, or has an unclosed string, backtick,
comment or parenthesis.
"""

from pyspark.sql import DataFrame

from tableferry.functions import view_patterns as patterns
from tableferry.functions.names import (
    CatalogAddress,
    quote_text,
    format_sql_string_list,
)
from tableferry.operators.skew import ensure_parallelism

REPLACE_VIEW = "CREATE OR REPLACE VIEW "

_FUNCTIONS_WITH_FROM = format_sql_string_list(*patterns.FUNCTIONS_WITH_FROM)
_OTHER_LISTS = format_sql_string_list(*patterns.NON_TABLE_LIST_KEYWORDS)
_WHITESPACE_SQL = quote_text(" \t\r\n")

# Fragment i without its prefix (``lead``). Appending the next prefix, which may be a parenthesis,
# distinguishes a table from a function call.
_REST_SQL = "substr(pieces[i].text, length(pieces[i].lead) + 1)"
_AFTER_LEAD_SQL = f"concat_ws('', {_REST_SQL}, get(pieces, i + 1).lead)"

# A prefix's role is Q for the AS before the query, T if a table may follow it, and '-' otherwise.
# The stack holds one parser state per open parenthesis, innermost first: H in the header, F in a
# FROM list, V in VALUES rows within a FROM list (until their alias), X directly in the arguments of
# a function like EXTRACT, and E elsewhere. It is null after an unmatched ')'.
_ROLES_SQL = f"""aggregate(
    leads,
    struct('H' AS stack, '' AS roles),
    (seen, lead) -> CASE
        WHEN lead.word = 'as' AND seen.stack = 'H'
            THEN struct(repeat('E', lead.opens + 1) AS stack, seen.roles || 'Q' AS roles)
        WHEN NOT endswith(seen.stack, 'H') AND (
            lead.word IN ('join', 'table')
            OR lead.word = 'from' AND NOT startswith(seen.stack, 'X')
            OR lead.word = ',' AND startswith(seen.stack, 'F')
            OR lead.word = ',' AND startswith(seen.stack, 'V') AND lead.opens = 0
        ) THEN struct(
            repeat('F', lead.opens + 1) || substr(seen.stack, 2) AS stack,
            seen.roles || 'T' AS roles
        )
        ELSE struct(
            lpad(if(lead.word IN ({_FUNCTIONS_WITH_FROM}), 'X', 'E'), lead.opens, 'E')
            || CASE
                WHEN lead.word IN (')', 'as') AND lead.has_text
                    AND substr(seen.stack, if(lead.word = ')', 2, 1), 1) = 'V'
                    THEN 'F' || substr(seen.stack, if(lead.word = ')', 3, 2))
                WHEN lead.word = ')' THEN if(length(seen.stack) > 1, substr(seen.stack, 2), NULL)
                WHEN (lead.word IN ({_OTHER_LISTS}) OR lead.word = 'as' AND lead.opens > 0)
                    AND seen.stack <> 'H'
                    THEN 'E' || substr(seen.stack, 2)
                WHEN lead.word = 'values' AND lead.opens > 0 AND startswith(seen.stack, 'F')
                    THEN 'V' || substr(seen.stack, 2)
                ELSE seen.stack
            END AS stack,
            seen.roles || '-' AS roles
        )
    END,
    seen -> if(seen.stack IN ('F', 'V', 'E'), split(seen.roles, ''), NULL)
)"""


def _normalize_identifier_sql(identifier: str) -> str:
    """Return SQL that lowercases an identifier and strips its backticks."""
    return f"lower(regexp_replace({identifier}, {patterns.IDENTIFIER_QUOTES}, '$1'))"


def _with_non_inlined_column(df: DataFrame, name: str, sql: str) -> DataFrame:
    """Add a column through a generator so that Spark does not inline its SQL at each use."""
    return df.selectExpr("*", f"explode(array({sql})) AS {name}")


def _tokenize_views(view_defs: DataFrame) -> DataFrame:
    """Tokenize each view into ``pieces`` (structs of ``lead`` and ``text``) and their ``roles``.

    The first ``lead`` is the header, including the view name. ``roles`` is null if the statement is
    unparseable.
    """
    texts = f"regexp_extract_all(ddl, {patterns.SQL_FRAGMENT}, 0)"
    prefix = f"regexp_extract(text, {patterns.FRAGMENT_PREFIX}, 0)"
    fragments = f"transform({texts}, text -> struct({prefix} AS lead, text))"
    tokenized = _with_non_inlined_column(
        ensure_parallelism(view_defs, "view_name"), "pieces", fragments
    )

    is_complete = f"ddl RLIKE {patterns.HEADER} AND array_join(pieces.text, '') = ddl"
    # Strip whitespace and comments from all prefixes after the header in a single pass:
    # 'FROM ( (' becomes 'from(('.
    joined = "concat_ws(';', '', slice(pieces.lead, 2, size(pieces)))"
    normalized = (
        f"split(lower(regexp_replace({joined}, {patterns.SPACE_OR_COMMENT}, '')), ';')"
    )
    word = "trim(TRAILING '(' FROM l)"
    has_text = "piece.text <> piece.lead AS has_text"
    prefix_struct = (
        f"struct({word} AS word, length(l) - length({word}) AS opens, {has_text})"
    )
    prefixes = f"if({is_complete}, zip_with({normalized}, pieces, (l, piece) -> {prefix_struct}), NULL) AS leads"
    with_roles = _with_non_inlined_column(
        tokenized.selectExpr("*", prefixes), "roles", _ROLES_SQL
    )

    last_text = f"btrim(try_element_at(pieces, -1).text, {_WHITESPACE_SQL})"
    lacks_query = f"try_element_at(roles, -1) = 'Q' AND lower({last_text}) = 'as'"
    return with_roles.selectExpr(
        "* EXCEPT (roles)", f"if({lacks_query}, NULL, roles) AS roles"
    )


def split_views(view_defs: DataFrame) -> DataFrame:
    """Split each view into ``header_tail`` (between its name and ``AS``) and the query ``body``.

    Both are null if the statement is unparseable.
    """
    header = (
        "array_join(slice(pieces.text, 1, int(array_position(roles, 'Q')) - 1), '')"
    )
    return _with_non_inlined_column(
        _tokenize_views(view_defs), "header", header
    ).selectExpr(
        "view_name",
        f"btrim(substr(header, length(get(pieces, 0).lead) + 1), {_WHITESPACE_SQL}) AS header_tail",
        f"btrim(substr(ddl, length(header || 'AS') + 1), {_WHITESPACE_SQL}) AS body",
    )


def _needs_namespace_sql() -> str:
    """Return SQL that flags each fragment: '1' for an unqualified table reference, otherwise '0'.

    A fold tracks the CTE names in scope. Each CTE shadows a table of the same name from the end of
    its definition to the end of the enclosing parentheses.
    """
    table_name = _normalize_identifier_sql(
        f"regexp_extract({_AFTER_LEAD_SQL}, {patterns.UNQUALIFIED_TABLE})"
    )
    cte_name = _normalize_identifier_sql(
        f"regexp_extract(pieces[i - 1].text, {patterns.CTE_NAME})"
    )

    def scope_entry_sql(name: str, depth: str, shadows: str) -> str:
        return f"struct({name} AS name, {depth} AS depth, {shadows} AS hides)"

    return f"""aggregate(
        sequence(1, size(pieces) - 1),
        struct(0 AS depth, array({scope_entry_sql("''", "0", "true")}) AS scope, '0' AS marks),
        (seen, i) -> struct(
            seen.depth - int(leads[i].word = ')') + leads[i].opens AS depth,
            CASE
                WHEN leads[i].word = ')' THEN transform(
                    filter(seen.scope, c -> c.depth < seen.depth),
                    c -> {scope_entry_sql("c.name", "c.depth", "c.hides OR c.depth + 1 = seen.depth")}
                )
                WHEN leads[i].word IN ('as', '') AND leads[i].opens > 0 AND {cte_name} <> '' THEN
                    seen.scope || array({scope_entry_sql(cte_name, "seen.depth", "recurs")})
                ELSE seen.scope
            END AS scope,
            seen.marks || string(int(
                roles[i] = 'T' AND {_REST_SQL} <> ''
                AND NOT array_contains(filter(seen.scope, c -> c.hides).name, {table_name})
            )) AS marks
        ),
        seen -> split(seen.marks, '')
    )"""


def qualify_tables(view_defs: DataFrame) -> DataFrame:
    """Prefix each unqualified table name in a view's ``ddl`` with the view's ``namespace``.

    A catalog resolves these names against the namespace in effect when the view was created. Left
    unqualified, they would either fail to resolve after migration or keep reading the old objects.
    """
    tokenized = _tokenize_views(view_defs).selectExpr(
        "*", f"ddl RLIKE {patterns.WITH_RECURSIVE} AS recurs"
    )
    namespace_flags = (
        f"if(namespace IS NULL OR roles IS NULL, NULL, {_needs_namespace_sql()})"
    )
    qualified = f"""transform(marks, (mark, i) ->
        if(mark = '1', pieces[i].lead || ' ' || namespace || '.' || {_REST_SQL}, pieces[i].text))"""
    ddl = f"coalesce(array_join({qualified}, ''), ddl) AS ddl"
    other_columns = (
        column for column in view_defs.columns if column not in ("ddl", "namespace")
    )
    return _with_non_inlined_column(tokenized, "marks", namespace_flags).selectExpr(
        *other_columns, ddl
    )


def _leading_object_sql(text: str, pattern: str, source: CatalogAddress) -> str:
    """Return SQL for the ``database.table`` at the start of the text, or null if there is none."""
    database, table = (
        _normalize_identifier_sql(f"regexp_extract({text}, {pattern}, {group})")
        for group in (1, 2)
    )
    name = f"({database} || '.' || {table})"
    if prefix := source.database_prefix:
        unprefixed = f"substr({name}, {len(prefix) + 1})"
        name = f"if(startswith({name}, {quote_text(prefix)}), {unprefixed}, NULL)"
    return f"if({text} RLIKE {pattern}, {name}, NULL)"


def _with_table_references(view_defs: DataFrame, source: CatalogAddress) -> DataFrame:
    """Run :func:`_tokenize_views` and add ``tables``: each fragment's source table, or null."""
    table = _leading_object_sql(_AFTER_LEAD_SQL, patterns.source_table(source), source)
    tables = f"transform(roles, (role, i) -> if(role = 'T', {table}, NULL))"
    return _with_non_inlined_column(_tokenize_views(view_defs), "tables", tables)


def extract_view_references(
    view_defs: DataFrame, source: CatalogAddress = CatalogAddress()
) -> DataFrame:
    """Return each view with ``reads``, the distinct source objects it references.

    Self-references are excluded. ``reads`` is null if the statement is unparseable.
    """
    references = "array_except(tables, array(lower(view_name), NULL)) AS reads"
    return _with_table_references(view_defs, source).selectExpr("view_name", references)


def extract_dependencies(
    view_defs: DataFrame, source: CatalogAddress = CatalogAddress()
) -> DataFrame:
    """Return one row per view and ``dependency``, a source object it references directly."""
    return extract_view_references(view_defs, source).selectExpr(
        "view_name", "explode(reads) AS dependency"
    )


def build_view_templates(view_defs: DataFrame, source: CatalogAddress) -> DataFrame:
    """Build a DDL template for each parseable view, with placeholders for source object names.

    ``template`` is an array of ``lead``, ``name`` and ``rest`` structs. Concatenating them, with a
    target name substituted for each non-null name, gives the statement that creates or replaces the
    target view. Placeholders cover the view's name and its tables, including in column qualifiers.
    """
    table_pattern = patterns.source_table(source)
    qualifier_pattern = patterns.source_qualifier_pattern(source)
    qualifier = _leading_object_sql(_REST_SQL, qualifier_pattern, source)

    def template_entry_sql(prefix: str, name: str, remainder: str) -> str:
        return f"struct({prefix} AS lead, {name} AS name, {remainder} AS rest)"

    def strip_pattern_sql(pattern: str) -> str:
        return f"regexp_replace({_REST_SQL}, {pattern}, '')"

    template = f"""transform(pieces, (piece, i) -> CASE
        WHEN i = 0 THEN {template_entry_sql(quote_text(REPLACE_VIEW), "view_name", _REST_SQL)}
        WHEN tables[i] IS NOT NULL
            THEN {template_entry_sql("piece.lead", "tables[i]", strip_pattern_sql(table_pattern))}
        WHEN roles[i] <> 'T' AND array_contains(tables, {qualifier})
            THEN {template_entry_sql("piece.lead", qualifier, strip_pattern_sql(qualifier_pattern))}
        ELSE {template_entry_sql("piece.lead", "NULL", _REST_SQL)}
    END)"""
    parseable = _with_table_references(view_defs, source).filter("roles IS NOT NULL")
    return _with_non_inlined_column(parseable, "template", template).select(
        "view_name", "template"
    )


def extract_template_dependencies(templates: DataFrame) -> DataFrame:
    """Extract dependencies from :func:`build_view_templates` output without reparsing the DDL.

    Equivalent to :func:`extract_dependencies`.
    """
    references = "array_except(template.name, array(view_name, lower(view_name), NULL))"
    return templates.selectExpr("view_name", f"explode({references}) AS dependency")
