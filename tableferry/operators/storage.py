"""Storage location checks for tables that are migrated in place.

Path containment is never tested pairwise. Each path is exploded into its few ancestors, which are
then equi-joined, so the cost scales with the number of paths times their depth.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    count_distinct,
    explode,
    length,
    struct,
    substr,
    when,
)

from tableferry.functions.locations import (
    MOUNT_PREFIX,
    parent_folder,
    path_and_ancestors,
    strip_trailing_slashes,
)
from tableferry.functions.names import SOURCE_PARTS, clean_name
from tableferry.operators.skew import skew_aware_join
from tableferry.sources.scratch import checkpoint_reliably


def find_overlaps(external_rows: DataFrame) -> DataFrame:
    """Return paths that are shared by several sources, contain other paths or are nested in one."""
    path = strip_trailing_slashes("table_location")
    paths = checkpoint_reliably(
        external_rows.filter((path != "") & clean_name(*SOURCE_PARTS).isNotNull())
        .groupBy(path.alias("path"))
        .agg(count_distinct(*map(clean_name, SOURCE_PARTS)).alias("sources"))
    ).withColumn("folder", parent_folder(col("path")))

    # Paths in the same folder share their ancestors, so only the folders are exploded.
    ancestors = (
        paths.groupBy("folder")
        .agg(count("*").alias("members"))
        .withColumn("path", explode(path_and_ancestors(col("folder"))))
    )
    enclosing_paths = checkpoint_reliably(
        skew_aware_join(ancestors, paths.select("path"), "path", "left_semi")
    )
    nested_counts = enclosing_paths.groupBy("path").agg(
        F.sum("members").alias("enclosed_paths")
    )
    parent_paths = enclosing_paths.groupBy("folder").agg(
        F.max("path").alias("parent_path")
    )
    return (
        skew_aware_join(
            paths.join(nested_counts, "path", "left"), parent_paths, "folder"
        )
        .filter("sources > 1 OR enclosed_paths > 0 OR parent_path IS NOT NULL")
        .select("path", "sources", "enclosed_paths", "parent_path")
        .fillna(0, subset="enclosed_paths")
    )


def _with_covering_root(locations: DataFrame, roots: DataFrame) -> DataFrame:
    """Add ``root``, a struct of the longest root at or above each distinct row's ``url``."""
    folder = strip_trailing_slashes("root_url").alias("folder")
    roots_by_folder = roots.groupBy(folder).agg(
        F.min(struct(folder, "root_url", "points_to")).alias("root")
    )
    candidates = locations.withColumn("folder", explode(path_and_ancestors(col("url"))))
    joined = skew_aware_join(candidates, roots_by_folder, "folder")
    return joined.groupBy(*locations.columns).agg(F.max("root").alias("root"))


def check_coverage(external_rows: DataFrame, storage_roots: DataFrame) -> DataFrame:
    """Resolve each location's mount and find the registered root that covers the resolved URL."""
    root_kind, url = col("root_kind"), col("url")
    locations = (
        external_rows.filter(col("table_location") != "")
        .groupBy("table_location")
        .agg(count("*").alias("mapping_rows"))
        .withColumn("url", strip_trailing_slashes("table_location"))
    )
    mounts = storage_roots.filter((root_kind == "MOUNT") & col("points_to").isNotNull())
    resolved_mount_url = concat(
        strip_trailing_slashes("root.points_to"), substr(url, length("root.folder") + 1)
    )
    resolved = (
        _with_covering_root(locations, mounts)
        .withColumn("url", coalesce(resolved_mount_url, url))
        .drop("root")
    )
    finding = (
        when(col("root").isNotNull(), "COVERED")
        .when(url.startswith(MOUNT_PREFIX), "UNKNOWN_MOUNT")
        .otherwise("UNREGISTERED")
    )
    return _with_covering_root(
        resolved, storage_roots.filter(root_kind == "REGISTERED")
    ).select(
        "table_location",
        url.alias("resolved_url"),
        col("root.root_url").alias("registered_root"),
        finding.alias("finding"),
        "mapping_rows",
    )
