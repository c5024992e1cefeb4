"""Tests for parsing and rewriting view DDL. All statements, valid or malformed, are synthetic."""

import random
import re
from itertools import count

from hypothesis import HealthCheck, Phase, given, settings
from hypothesis import strategies as st

from tableferry.operators.definitions import (
    resolve_object_targets,
    rewrite_view_definitions,
)
from tableferry.operators.mapping import to_moves
from tableferry.operators.view_text import (
    qualify_tables,
    split_views,
    extract_view_references,
)
from tableferry.queries import views
from tableferry.schemas import MAPPING, VIEW_DEFS
from tests.support import create_df, move

TABLE_REFERENCE_CASES = {
    "SELECT * FROM s.t": "s.t",
    "(SELECT * FROM hive_metastore.s.t)": "s.t",
    "select*from`S`.`T`join`hive_metastore`.s.`u`": "s.t s.u",
    "SELECT * FROM s . t, /* x */ s./* y */u": "s.t s.u",
    "SELECT * FROM s.`a``b`, größe.表": "s.a`b größe.表",
    "WITH q AS (SELECT * FROM s.t), r AS (SELECT 1) SELECT * FROM q, r": "s.t",
    "SELECT * FROM other.s.t, t, s.f(1), s.g (2)": "",
    "SELECT a.b, c.d FROM s.t a JOIN s.u c ON f(a.x, c.y), s.w GROUP BY a.b, c.d": "s.t s.u s.w",
    "SELECT * FROM (SELECT a.b, a.c FROM s.t a) x, s.u ORDER BY x.b, x.c": "s.t s.u",
    "SELECT * FROM ((s.t JOIN s.u ON true) JOIN (s.w) ON true)": "s.t s.u s.w",
    "SELECT (SELECT max(u.x) FROM s.u), t.y FROM s.t WHERE t.y IN (t.a, t.b)": "s.t s.u",
    "SELECT EXTRACT(YEAR FROM t.c), trim (BOTH 'x' FROM t.d), SUBSTRING(t.a FROM t.b) FROM t": "",
    "SELECT EXTRACT(YEAR FROM (SELECT max(d) FROM s.t))": "s.t",
    "SELECT t.a IS NOT DISTINCT -- why\n FROM t.b, t.c FROM s.t": "s.t",
    "SELECT 'FROM s.a', \"JOIN s.b\", 'it\\'s from s.c' /* FROM s.d */ FROM s.t -- JOIN s.e": "s.t",
    "SELECT t.from, `join` FROM s.t": "s.t",
    "SELECT 1. FROM s.t, VALUES (1.5), (2.5) v(n), s.u": "s.t s.u",
    "SELECT * FROM s.t LATERAL VIEW posexplode(t.a) e AS i, x": "s.t",
    "SELECT 1 FROM s.t UNION SELECT u.a, u.b FROM s.u": "s.t s.u",
    "SELECT * FROM extract.t, by.u, `2024`.`1`": "extract.t by.u 2024.1",
    "SELECT s.t.*, s.t.c - 1 / 2 FROM s.t": "s.t",
    "VALUES (1)": "",
    "SELECT substr((SELECT max(d) FROM s.u), 1, 4) FROM s.t": "s.t s.u",
    "SELECT substring(((SELECT d FROM s.u)) FROM t.a), trim((FROM s.w SELECT d)) FROM t": "s.u s.w",
    "SELECT overlay((SELECT d FROM s.u, s.w) PLACING a FROM t.b), trim((t.a) FROM t.b)": "s.u s.w",
    "TABLE s.t UNION ALL (TABLE s.u) EXCEPT table s.w": "s.t s.u s.w",
    "SELECT table, values, window FROM s.t values, s.u window, s.w WHERE table = a": "s.t s.u s.w",
}

SPLIT_CASES = {
    "CREATE VIEW s.v AS SELECT 1": ("", "SELECT 1"),
    " create\tor  replace\r\nview`s`.`v`as(select 1)\r\n": ("", "(select 1)"),
    "CREATE VIEW s.v (`as` COMMENT 'as') /* as */ COMMENT 'as with' As -- why\nSELECT 1 AS a": (
        "(`as` COMMENT 'as') /* as */ COMMENT 'as with'",
        "-- why\nSELECT 1 AS a",
    ),
    "CREATE VIEW s.as COMMENT '🚚' AS SELECT '🚚'": ("COMMENT '🚚'", "SELECT '🚚'"),
    "CREATE VIEW s.v (a AS b) AS SELECT 1": ("(a AS b)", "SELECT 1"),
}

UNPARSABLE_STATEMENTS = [
    None,
    "",
    "SELECT 1 AS a FROM s.t",
    "CREATE TABLE s.v AS SELECT * FROM s.t",
    "CREATE VIEW s.v",
    "CREATE VIEW s.v AS \r\n\t",
    "CREATE VIEW s.v (a, b",
    "CREATE VIEW s.v AS SELECT * FROM s.t WHERE a = 'open",
    "CREATE VIEW s.v AS SELECT * FROM s.t WHERE a = 'open\\'",
    "CREATE VIEW s.v AS SELECT * FROM s.t JOIN s.`open",
    "CREATE VIEW s.v AS SELECT * FROM s.t /* open",
    "CREATE VIEW s.v AS (SELECT * FROM s.t",
    "CREATE VIEW s.v AS SELECT 1) FROM (s.t",
]


def create_view_defs_df(spark, statements):
    return create_df(
        spark, VIEW_DEFS, *((f"{i:04}", ddl) for i, ddl in enumerate(statements))
    )


def get_referenced_tables(spark, queries) -> list[set[str]]:
    statements = (f"CREATE VIEW s.v AS {query}" for query in queries)
    return [
        set(row.reads)
        for row in sorted(
            extract_view_references(create_view_defs_df(spark, statements)).collect()
        )
    ]


def test_distinguishes_tables_from_columns_functions_and_literals(spark):
    expected = {
        query: set(names.split()) for query, names in TABLE_REFERENCE_CASES.items()
    }
    assert (
        dict(
            zip(
                TABLE_REFERENCE_CASES,
                get_referenced_tables(spark, TABLE_REFERENCE_CASES),
            )
        )
        == expected
    )


def test_splits_view_at_first_top_level_as_keyword(spark):
    actual = sorted(split_views(create_view_defs_df(spark, SPLIT_CASES)).collect())
    assert [row[1:] for row in actual] == list(SPLIT_CASES.values())


def test_unparsable_statements_return_null_parts_and_references(spark):
    view_defs_df = create_view_defs_df(spark, UNPARSABLE_STATEMENTS)
    actual = (
        split_views(view_defs_df)
        .join(extract_view_references(view_defs_df), "view_name")
        .collect()
    )
    assert [row[1:] for row in sorted(actual)] == [(None, None, None)] * len(
        UNPARSABLE_STATEMENTS
    )


def test_parses_very_long_and_deeply_nested_statements(spark):
    long_query = " UNION ALL ".join(
        f"SELECT t.a, '{'x' * 200}' FROM s.t{i} t" for i in range(3_000)
    )
    nested_query = (
        "SELECT * FROM (" * 3_000
        + "SELECT '"
        + "\\'" * 100_000
        + "' FROM s.t"
        + ")" * 3_000
    )
    assert [
        len(tables)
        for tables in get_referenced_tables(spark, [long_query, nested_query])
    ] == [3_000, 1]


def test_unqualified_table_names_use_view_namespace(spark):
    template = (
        "CREATE VIEW t AS (WITH `C`(a) AS (SELECT t FROM {0}t), d AS (VALUES 1) SELECT 'u AS (' "
        "FROM c, {0}u JOIN{0}`v`, s.t, range(1), LATERAL (FROM D), VALUES 1)"
    )
    unqualified_ddl = template.format("")
    rows = [
        ("a", unqualified_ddl, "ns"),
        ("b", unqualified_ddl, None),
        ("c", "cut off", "ns"),
    ]
    qualified_df = qualify_tables(
        create_df(spark, "view_name string, ddl string, namespace string", *rows)
    )
    assert dict(qualified_df.collect()) == {
        "a": template.format(" ns."),
        "b": unqualified_ddl,
        "c": "cut off",
    }


def test_cte_shadows_table_only_within_its_scope(spark):
    queries = [
        "WITH t AS (SELECT id FROM{0} t) SELECT id FROM t",
        "WITH t (FROM{0} t), u(n) (FROM t) FROM u, t",
        "WITH a AS (FROM{0} b), b AS (FROM a, (FROM{0} b)) FROM a, b",
        "SELECT * FROM (WITH t AS (VALUES 1), u AS (FROM t) FROM t, u),{0} t JOIN{0} u",
        "WITH RECURSIVE t(n) AS (FROM{0} u UNION ALL FROM t) FROM t",
        "SELECT * FROM{0} t LATERAL VIEW OUTER explode(m) e AS k, v WINDOW a AS (), b AS ()",
        "SELECT * FROM VALUES 1, 2, VALUES (true), (false) v(x),{0} t WHERE table IS NULL",
    ]
    templates = [f"CREATE VIEW v AS {query}" for query in queries]
    rows = ((template, template.format(""), "ns") for template in templates)
    qualified_df = qualify_tables(
        create_df(spark, "view_name string, ddl string, namespace string", *rows)
    )
    assert dict(qualified_df.collect()) == {
        template: template.replace("{0} ", "  ns.") for template in templates
    }


def get_rewritten_views(
    spark, statements: dict[str, str], *mapping_rows: dict
) -> dict[str, str | None]:
    targets_df = resolve_object_targets(
        to_moves(create_df(spark, MAPPING, *mapping_rows))
    )
    commands_df = rewrite_view_definitions(
        create_df(spark, VIEW_DEFS, *statements.items()), targets_df
    )
    return dict(commands_df.select("view_name", "command").collect())


def test_rewrite_changes_only_source_object_names(spark):
    statement = (
        "create view `s`.`v` (k COMMENT 's.t') AS SELECT s.t.id, `hive_metastore`.S.`T`.*, x.y.z, "
        "t.a /* s.t */ FROM `S`.T, s.unmapped, other.s.t, s.t.elsewhere, s.v WHERE n = 's.t'\r\n"
    )
    actual = get_rewritten_views(
        spark,
        {
            "s.v": statement,
            "s.cut": "CREATE VIEW s.cut AS (",
            "s.out_of_scope": statement,
        },
        move("s.t", "d.s.u"),
        move("s.t", "e.s.t"),
        move("s.v", "c.s.w", "VIEW"),
        move("s.cut", kind="VIEW"),
        move("s.undefined", kind="VIEW"),
    )
    assert actual == {
        "s.v": "CREATE OR REPLACE VIEW c.s.w (k COMMENT 's.t') AS SELECT d.s.u.id, d.s.u.*, x.y.z, "
        "t.a /* s.t */ FROM d.s.u, c.s.unmapped, other.s.t, s.t.elsewhere, c.s.w "
        "WHERE n = 's.t'\r\n",
        "s.cut": None,
        "s.undefined": None,
    }


# Query templates use {0} to {2} as table placeholders and ~ as a token separator placeholder.
RELATIONS = st.sampled_from(
    ["{0}", "{1}~a", "{2}~AS~b", "plain", "far.s.t0", "s.t1(a.b,~c.d)"]
)
COLUMNS = st.sampled_from(
    [
        "a.b",
        "'s.t0,~(\\''",
        "trim(~a.b~FROM~s.t1)",
        "a.b~IS~DISTINCT~FROM~s.t2",
        "f(a.b,~(c.d))",
    ]
)


def selects(inner: st.SearchStrategy[str]) -> st.SearchStrategy[str]:
    subqueries = inner.map("(~{}~)".format)
    columns = COLUMNS | subqueries
    relations = RELATIONS | subqueries
    join_operators = st.sampled_from([",", "join", "LEFT~JOIN"])
    trailing_clauses = st.sampled_from(
        ["", "~ORDER~BY~a.b,~s.t0", "~UNION~select~a.b,~s.t1"]
    )
    format_query = "SELECT~{},~{}~FROM~{}~{}~{}{}".format
    return st.builds(
        format_query,
        columns,
        columns,
        relations,
        join_operators,
        relations,
        trailing_clauses,
    )


TOKEN_SEPARATORS = st.sampled_from(
    [" ", "\r\n\t", " /* FROM s.t0 ( */ ", " -- JOIN s.t1 )\n"]
)
QUERIES = st.builds(
    str.replace,
    st.recursive(st.just("SELECT 1"), selects),
    st.just("~"),
    TOKEN_SEPARATORS,
)


@settings(
    max_examples=4,
    deadline=None,
    derandomize=True,
    phases=[Phase.generate],
    suppress_health_check=list(HealthCheck),
)
@given(queries=st.lists(QUERIES, min_size=30, max_size=30))
def test_rewrite_changes_only_table_references_in_generated_queries(spark, queries):
    source_names = ["s.t0", "`S`.`T1`", "HIVE_METASTORE.s.t2"]
    target_names = ["c.x.a", "d.y.b", "main.s.t2"]
    queries_by_view = {f"s.v{i}": query for i, query in enumerate(queries)}
    actual = get_rewritten_views(
        spark,
        {
            name: f"CREATE VIEW {name} AS {query.format(*source_names)}"
            for name, query in queries_by_view.items()
        },
        move("s.t0", target_names[0]),
        move("s.t1", target_names[1]),
        *(move(name, kind="VIEW") for name in queries_by_view),
    )
    assert actual == {
        name: f"CREATE OR REPLACE VIEW main.{name} AS {query.format(*target_names)}"
        for name, query in queries_by_view.items()
    }


def parse_tables_with_spark(spark, query: str) -> set[str]:
    plan = (
        spark._jsparkSession.sessionState()
        .sqlParser()
        .parsePlan(query)
        .treeString()
        .lower()
    )
    relations = re.findall(r"'unresolvedrelation \[(?:hive_metastore, )?(.*?)\]", plan)
    return {
        relation.replace(", ", ".")
        for relation in relations
        if relation.count(", ") == 1
    }


# A grammar of valid queries (Q), relations (R) and expressions (E). Each # is a unique table name.
# Window definitions contain no subqueries because Spark omits them from the printed plan.
GRAMMAR = {
    "Q": [
        "table s.#",
        "select E, E from R",
        "select E from R, R where E group by E, E",
        "from R join R on E select E",
        "select E from R lateral view explode(E) e as k, v",
        "select E from R window w as (order by a.b, a.c), x as ()",
        "with c as (Q), d(n) as (Q) select * from c, R",
        "(Q) union all (Q)",
    ],
    "R": [
        "s.#",
        "s.# a",
        "(Q) b",
        "(s.# join R on E)",
        "lateral (Q)",
        "values (E), (E) v(n)",
    ],
    "E": [
        "a.b",
        "(Q)",
        "(exists (Q))",
        "(E is distinct from E)",
        "cast(E as map<int, int>)",
        "extract(year from E)",
        "trim(E)",
        "trim(both E from E)",
        "substr(E, 1, E)",
        "substring(E from E for E)",
        "overlay(E placing E from E)",
    ],
}


def test_generated_query_references_match_spark_parser(spark):
    rng, table_ids = random.Random(0), count()

    def expand_symbol(symbol: str, depth: int) -> str:
        if symbol == "#":
            return f"t{next(table_ids)}"
        production = rng.choice(GRAMMAR[symbol]) if depth else GRAMMAR[symbol][0]
        return re.sub(
            "[QRE#]",
            lambda match: expand_symbol(match[0], max(depth - 1, 0)),
            production,
        )

    queries = sorted((expand_symbol("Q", 2 + i % 4) for i in range(400)), key=len)
    for query, actual in zip(queries, get_referenced_tables(spark, queries)):
        assert actual == parse_tables_with_spark(spark, query), query


def test_sample_view_dependencies_match_spark_parser(spark, data_dir):
    # Vanilla Spark does not support database-qualified table functions, so strip the qualifier.
    expected = {
        (view_name, table_name)
        for view_name, _, body in views.view_body(spark, data_dir).dropna().collect()
        for table_name in parse_tables_with_spark(
            spark, re.sub(r"\w+\.(\w+\()", r"\1", body)
        )
        - {view_name}
    }
    assert set(views.view_dependencies(spark, data_dir).collect()) == expected
