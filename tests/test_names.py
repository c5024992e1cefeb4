"""Tests that quoted identifiers and string literals round-trip through Spark SQL."""

from tableferry.functions.names import quote_name, quote_text, format_sql_string_list

# All values are synthetic test data, including the SQL injection attempt.
SPECIAL_STRINGS = [
    "",
    "it's",
    "back\\slash\\",
    "two\nlines",
    "50\\%",
    "${spark.master}",
    "'; DROP TABLE t",
]


def test_string_literals_round_trip(spark):
    row = spark.sql(
        f"SELECT {format_sql_string_list(*SPECIAL_STRINGS)}, {quote_text(None)}"
    ).first()
    assert list(row) == [*SPECIAL_STRINGS, None]


def test_quoted_identifiers_round_trip(spark):
    names = ["a b", "a.b", "a`b", "select"]
    select_list = ", ".join(f"1 AS {quote_name(name)}" for name in names)
    assert spark.sql(f"SELECT {select_list}").columns == names
