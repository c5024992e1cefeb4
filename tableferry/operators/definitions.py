"""Parse table and view DDL and rewrite it for the migration targets."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    bool_or,
    coalesce,
    col,
    concat,
    count_distinct,
    count_if,
    expr,
    inline,
    length,
    lit,
    struct,
    substr,
    transform,
    try_element_at,
    when,
)

from tableferry.functions.names import (
    TARGET_PARTS,
    CatalogAddress,
    dotted,
    first_name_part,
)
from tableferry.functions.table_text import rename_table_in_ddl, table_clauses
from tableferry.operators.mapping import ACTIONS_WITHOUT_TARGET, RECREATE, is_view
from tableferry.operators.skew import skew_aware_join, ensure_parallelism
from tableferry.operators.view_text import REPLACE_VIEW, build_view_templates
from tableferry.sources.scratch import checkpoint_reliably

NameFormatter = Callable[[Column, Column, Column], Column]


def profile_tables(table_defs: DataFrame) -> DataFrame:
    """Extract the format, partition columns, bucket count and location from each table's DDL."""
    clauses = inline(array(table_clauses(col("ddl"))))
    return ensure_parallelism(table_defs, "source_name").select("source_name", clauses)


def retarget_tables(plan: DataFrame, table_defs: DataFrame) -> DataFrame:
    """Build the ``command`` that re-creates each SerDe table in a plan; null without usable DDL."""
    command = rename_table_in_ddl(col("ddl"), col("target_name"))
    name_pairs = plan.filter(col("action") == RECREATE).select(
        "source_name", "target_name"
    )
    return skew_aware_join(
        name_pairs.dropna().distinct(), table_defs, "source_name"
    ).select("source_name", "target_name", command.alias("command"))


def resolve_view_targets(moves: DataFrame) -> DataFrame:
    """Resolve one target per view in ``moves``. If there are several, pick the first by name."""
    is_renamed = array("source_database", "source_table") != array(*TARGET_PARTS[1:])
    chosen_target = F.min(
        struct("target_name", "target_catalog", is_renamed.alias("is_renamed"))
    )
    return (
        moves.filter(is_view())
        .groupBy(col("object_name").alias("view_name"))
        .agg(
            chosen_target.alias("chosen"),
            count_distinct("target_name").alias("candidates"),
        )
        .select("view_name", "chosen.*", "candidates")
        .select(
            "view_name", "target_catalog", "target_name", "candidates", "is_renamed"
        )
    )


def resolve_object_targets(moves: DataFrame) -> DataFrame:
    """Return one row per ``object_name`` in ``moves``, with the metadata needed to rewrite views.

    ``target`` is a struct of the object's fully qualified target name and its parts. ``is_view``
    indicates whether it is migrated as a view, and ``gets_target`` whether it is migrated at all.
    The result is checkpointed because every caller joins it more than once.
    """
    target = struct("target_name", *TARGET_PARTS)
    targets = moves.groupBy("object_name").agg(
        coalesce(F.min(when(is_view(), target)), F.min(target)).alias("target"),
        (count_if(is_view()) > 0).alias("is_view"),
        bool_or(~col("action").isin(*ACTIONS_WITHOUT_TARGET)).alias("gets_target"),
    )
    return checkpoint_reliably(targets)


def rewrite_view_definitions(view_defs: DataFrame, targets: DataFrame) -> DataFrame:
    """Build templates from the view definitions and apply :func:`render_view_templates`."""
    return render_view_templates(
        build_view_templates(view_defs, CatalogAddress()), targets
    )


def render_view_templates(
    templates: DataFrame, targets: DataFrame, format_name: NameFormatter = dotted
) -> DataFrame:
    """Render the ``command`` that creates each view with references to the migrated objects.

    ``targets`` is the output of :func:`resolve_object_targets`. Unmapped objects are assumed to be
    in the view's own target catalog. ``format_name`` formats a three-part name as SQL. The command
    is null if the view has no readable definition, or if the rewritten DDL would not create the
    view's own target.
    """
    target = col("target")
    new_name = format_name(*(target[part] for part in TARGET_PARTS))
    # Attach the template only to its first referenced name, to avoid duplicating it on every row.
    names_sql = "array_distinct(array_compact(template.name))"
    references = templates.selectExpr(
        "view_name",
        f"inline(arrays_zip({names_sql}, array(template))) AS (object_name, template)",
    )
    # Each group holds one statement's references, so it is no larger than the original row.
    statements = (
        skew_aware_join(
            references,
            targets.select("object_name", new_name.alias("new_name")),
            "object_name",
        )
        .groupBy("view_name")
        .agg(
            expr("first(template, true) AS template"),
            expr(
                "map_from_entries(collect_list(struct(object_name, new_name))) AS new_names"
            ),
        )
    )

    def render_slot(slot: Column) -> Column:
        name = slot["name"]
        database = first_name_part(name)
        fallback_name = format_name(
            target["target_catalog"], database, substr(name, length(database) + 2)
        )
        resolved_name = coalesce(
            try_element_at("new_names", name), fallback_name, lit("")
        )
        return concat(slot["lead"], resolved_name, slot["rest"])

    rendered_ddl = array_join(transform("template", render_slot), "")
    return (
        targets.filter("is_view")
        .withColumnRenamed("object_name", "view_name")
        .join(statements, "view_name", "left")
        .withColumns(
            {"text": rendered_ddl, "start": concat(lit(REPLACE_VIEW), new_name)}
        )
        .selectExpr(
            "view_name",
            "target.target_name",
            "if(startswith(text, start), text, NULL) AS command",
        )
    )
