"""View lineage analysis: topological order, cycles, blockers, impact and independent groups.

``dependencies`` is the output of :func:`tableferry.operators.view_text.extract_dependencies`, and
``targets`` is the output of :func:`tableferry.operators.definitions.resolve_object_targets`.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    greatest,
    inline,
    lit,
    size,
    sort_array,
    struct,
    when,
)

from tableferry.errors import CircularViewDependencyError
from tableferry.functions.names import clean_name, dotted, first_name_part
from tableferry.operators import graph
from tableferry.operators.descriptions import OBJECT_KEYS
from tableferry.operators.mapping import is_view
from tableferry.operators.skew import skew_aware_join
from tableferry.sources.scratch import checkpoint_reliably

BLOCKING_FINDINGS = ("MISSING", "UNMAPPED", "NOT_MOVED")


def _to_edges(dependencies: DataFrame) -> DataFrame:
    return dependencies.withColumnsRenamed({"view_name": "node", "dependency": "next"})


def _get_listed_names(listing: DataFrame, column: str) -> DataFrame:
    names = listing.filter(~col("is_temporary")).select(
        dotted(*OBJECT_KEYS).alias(column)
    )
    return names.distinct().withColumn("is_listed", lit(True))


def get_mapped_views(mapping: DataFrame) -> DataFrame:
    """Return each distinct ``view_name`` in the mapping, including those from invalid rows."""
    name = clean_name("source_database", "source_table").alias("view_name")
    return mapping.filter(is_view()).select(name).dropna().distinct()


def compute_view_levels(views: DataFrame, dependencies: DataFrame) -> DataFrame:
    """Return each view's topological ``level``, which is higher than that of any view it reads.

    The level is null if the view is on a cycle or depends on one.
    """
    nodes = views.select(col("view_name").alias("node"))
    levels = graph.compute_levels(
        nodes, graph.filter_edges_by_nodes(_to_edges(dependencies), nodes)
    )
    return levels.withColumnRenamed("node", "view_name")


def find_cycles(views: DataFrame, dependencies: DataFrame) -> DataFrame:
    """Return views that are ``ON_CYCLE`` or ``BLOCKED`` by one, with the cycle's minimum view name."""
    nodes = views.select(col("view_name").alias("node"))
    edges = checkpoint_reliably(
        graph.filter_edges_by_nodes(_to_edges(dependencies), nodes)
    )
    return graph.cycles(nodes, edges).select(
        col("node").alias("view_name"),
        when(col("on_cycle"), "ON_CYCLE").otherwise("BLOCKED").alias("state"),
        "cycle_id",
    )


def require_topological_order(views: DataFrame, dependencies: DataFrame) -> DataFrame:
    """Run :func:`compute_view_levels`; if a cycle exists, raise an error naming one of its views."""
    levels = compute_view_levels(views, dependencies)
    unresolved_views = levels.filter(col("level").isNull())
    if not unresolved_views.isEmpty():
        name = (
            find_cycles(unresolved_views, dependencies)
            .agg(F.min("cycle_id"))
            .first()[0]
        )
        raise CircularViewDependencyError(
            f"View {name} depends on itself through other views"
        )
    return levels


def _classify_references(
    dependencies: DataFrame, targets: DataFrame, listing: DataFrame
) -> DataFrame:
    """Return each direct reference from an in-scope view with a ``finding``, null if it has no issue."""
    in_scope_views = targets.filter("is_view").select(
        col("object_name").alias("view_name"),
        col("target.target_catalog").alias("catalog"),
    )
    listed_objects = _get_listed_names(listing, "object_name").join(
        targets, "object_name", "left"
    )
    target_name = dotted("target.target_database", "target.target_table")
    finding = (
        when(col("is_listed").isNull(), "MISSING")
        .when(col("target").isNull(), "UNMAPPED")
        .when(~col("gets_target"), "NOT_MOVED")
        .when(col("target.target_catalog") != col("catalog"), "OTHER_CATALOG")
        .when(target_name != col("dependency"), "RENAMED")
    )
    references = dependencies.join(in_scope_views, "view_name")
    return skew_aware_join(
        references,
        listed_objects.withColumnRenamed("object_name", "dependency"),
        "dependency",
    ).select("view_name", "dependency", finding.alias("finding"))


def check_view_references(
    dependencies: DataFrame, targets: DataFrame, listing: DataFrame
) -> DataFrame:
    """Return direct references from in-scope views that will break, cross catalogs or be renamed."""
    return _classify_references(dependencies, targets, listing).filter(
        col("finding").isNotNull()
    )


def find_blocked_views(
    dependencies: DataFrame, targets: DataFrame, listing: DataFrame
) -> DataFrame:
    """Return in-scope views that depend, at any depth, on an object that will not be migrated."""
    edges = checkpoint_reliably(
        _to_edges(_classify_references(dependencies, targets, listing))
    )
    blocker_distances = graph.compute_shortest_distances(
        edges, edges.filter(col("finding").isin(*BLOCKING_FINDINGS))
    )
    nearest_blocker = F.min(struct("distance", col("goal").alias("nearest_blocker")))
    return (
        blocker_distances.groupBy(col("node").alias("view_name"))
        .agg(count("*").alias("blockers"), nearest_blocker.alias("nearest"))
        .select("view_name", "blockers", "nearest.*")
    )


def find_unmapped_dependencies(
    dependencies: DataFrame, targets: DataFrame, listing: DataFrame
) -> DataFrame:
    """Return unmapped objects that in-scope views depend on, directly or transitively."""
    edges = checkpoint_reliably(_to_edges(dependencies))
    unmapped_edges = skew_aware_join(
        edges, targets.selectExpr("object_name AS next"), "next", "left_anti"
    )
    in_scope_views = targets.filter("is_view").selectExpr("object_name AS node")
    return (
        skew_aware_join(
            graph.compute_shortest_distances(edges, unmapped_edges),
            in_scope_views,
            "node",
            "left_semi",
        )
        .groupBy(col("goal").alias("object_name"))
        .agg(count("*").alias("needed_by"), F.min("distance").alias("distance"))
        .join(_get_listed_names(listing, "object_name"), "object_name", "left")
        .fillna(False, subset="is_listed")
    )


def find_base_tables(views: DataFrame, dependencies: DataFrame) -> DataFrame:
    """Return each view's base tables (upstream objects not in ``views``) and their distances."""
    edges = checkpoint_reliably(_to_edges(dependencies))
    base_table_edges = skew_aware_join(
        edges, views.select(col("view_name").alias("next")), "next", "left_anti"
    )
    return graph.compute_shortest_distances(edges, base_table_edges).toDF(
        "view_name", "base_table", "distance"
    )


def compute_impact(dependencies: DataFrame) -> DataFrame:
    """Return the exact number of downstream views, at any depth, for each referenced object."""
    edges = checkpoint_reliably(_to_edges(dependencies))
    return (
        graph.compute_shortest_distances(edges, edges)
        .filter(col("node") != col("goal"))
        .groupBy(col("goal").alias("object_name"))
        .agg(
            count_if(col("distance") == 1).alias("direct_views"),
            count("*").alias("all_views"),
            count_distinct(first_name_part("node")).alias("database_count"),
            F.max("distance").alias("max_distance"),
        )
    )


def estimate_impact(dependencies: DataFrame) -> DataFrame:
    """Approximate :func:`compute_impact` with sketches when the transitive closure is too large."""
    reversed_edges = checkpoint_reliably(graph.reverse_edges(_to_edges(dependencies)))
    return (
        reversed_edges.groupBy("node")
        .agg(count("*").alias("direct_views"))
        .join(graph.estimate_reachable_counts(reversed_edges), "node")
        .select(
            col("node").alias("object_name"),
            "direct_views",
            greatest("direct_views", "reached").alias("all_views"),
        )
    )


def find_independent_groups(dependencies: DataFrame, listing: DataFrame) -> DataFrame:
    """Group listed objects into connected components of the view dependency graph.

    Each object is returned with its group's name (the minimum object name) and size.
    """
    objects = _get_listed_names(listing, "node")
    components = checkpoint_reliably(
        graph.find_connected_components(objects, _to_edges(dependencies))
    )
    connected = components.filter("label IS NOT NULL")
    isolated = components.filter("label IS NULL")
    groups = connected.groupBy("label").agg(F.min("node"), count("*"))
    return (
        skew_aware_join(connected, groups, "label", "inner")
        .drop("label")
        .union(isolated.select("node", "node", lit(1)))
        .toDF("object_name", "group_name", "group_size")
    )


def summarize_database_dependencies(dependencies: DataFrame) -> DataFrame:
    """Count cross-database references for each database pair and flag mutual dependencies."""
    view_database = first_name_part("view_name")
    referenced_database = first_name_part("dependency")
    count_columns = ("reference_count", "view_count", "object_count")
    database_pairs = (
        dependencies.filter(view_database != referenced_database)
        .groupBy(
            view_database.alias("view_database"),
            referenced_database.alias("read_database"),
        )
        .agg(count("*"), count_distinct("view_name"), count_distinct("dependency"))
        .toDF("view_database", "read_database", *count_columns)
    )
    # Each group holds at most two rows, one per direction, so collect_list is bounded.
    return (
        database_pairs.groupBy(sort_array(array("view_database", "read_database")))
        .agg(collect_list(struct(*database_pairs.columns)).alias("directions"))
        .select(inline("directions"), (size("directions") == 2).alias("is_mutual"))
    )
