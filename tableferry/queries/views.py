"""View reports: dependencies, migration order and rewritten definitions."""

from pyspark.sql import DataFrame, SparkSession

from tableferry.operators import definitions, lineage, mapping, view_text
from tableferry.sources.datasets import read_dataset


def _read_view_definitions(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_dataset(spark, data_dir, "view_defs")


def _read_valid_moves(spark: SparkSession, data_dir: str) -> DataFrame:
    return mapping.get_valid_moves(read_dataset(spark, data_dir, "table_mapping"))


def _read_mapped_views(spark: SparkSession, data_dir: str) -> DataFrame:
    return lineage.get_mapped_views(read_dataset(spark, data_dir, "table_mapping"))


def _read_lineage_inputs(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return the view dependencies, resolved object targets and source object listing."""
    return (
        view_dependencies(spark, data_dir),
        definitions.resolve_object_targets(_read_valid_moves(spark, data_dir)),
        read_dataset(spark, data_dir, "object_listing"),
    )


def view_body(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each view's DDL into its remaining header clauses and its query body."""
    return view_text.split_views(_read_view_definitions(spark, data_dir))


def view_dependencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each view's direct dependencies on source tables and views from its SQL."""
    return view_text.extract_dependencies(_read_view_definitions(spark, data_dir))


def view_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each mapped view's topological level so it can be created after its dependencies."""
    views = _read_mapped_views(spark, data_dir)
    dependencies = view_dependencies(spark, data_dir)
    return lineage.compute_view_levels(views, dependencies).dropna(subset="level")


def view_cycles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find mapped views that are part of a dependency cycle or downstream of one."""
    return lineage.find_cycles(
        _read_mapped_views(spark, data_dir), view_dependencies(spark, data_dir)
    )


def view_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each in-scope view to a single target catalog and name."""
    return definitions.resolve_view_targets(_read_valid_moves(spark, data_dir))


def view_rewrite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate each target view's DDL, rewritten to reference the migrated objects."""
    targets = definitions.resolve_object_targets(_read_valid_moves(spark, data_dir))
    return definitions.rewrite_view_definitions(
        _read_view_definitions(spark, data_dir), targets
    )


def view_reference_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find direct references in in-scope views that will break, cross catalogs or be renamed."""
    return lineage.check_view_references(*_read_lineage_inputs(spark, data_dir))


def blocked_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find views that would break because an upstream dependency is not being migrated."""
    return lineage.find_blocked_views(*_read_lineage_inputs(spark, data_dir))


def scope_closure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the dependencies of in-scope views that must be added to the mapping."""
    return lineage.find_unmapped_dependencies(*_read_lineage_inputs(spark, data_dir))


def view_base_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace each view's lineage through nested views to its base tables."""
    return lineage.find_base_tables(
        _read_view_definitions(spark, data_dir), view_dependencies(spark, data_dir)
    )


def table_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the views that moving or dropping each object would break, directly or transitively."""
    return lineage.compute_impact(view_dependencies(spark, data_dir))


def approx_table_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate how many views depend on each object without materializing all dependency pairs."""
    return lineage.estimate_impact(view_dependencies(spark, data_dir))


def migration_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the catalog's dependency graph into connected components that migrate independently."""
    listing = read_dataset(spark, data_dir, "object_listing")
    return lineage.find_independent_groups(view_dependencies(spark, data_dir), listing)


def database_dependencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize cross-database dependencies to decide the order in which teams migrate."""
    return lineage.summarize_database_dependencies(view_dependencies(spark, data_dir))
