"""Resume a migration started elsewhere, reusing its existing inventory and log tables."""

from functools import partial

from pyspark.sql import DataFrame

from tableferry.functions.names import unique_name
from tableferry.operators.audit import require_owner
from tableferry.operators.mapping import Policy, mapping_from_query
from tableferry.plans.migration import migrate
from tableferry.plans.scan import append_inventory, read_catalog_inventory
from tableferry.sources.catalogs import Catalogs
from tableferry.sources.scratch import checkpoint_reliably
from tableferry.sources.tables import DEFAULT_FORMAT


def scan_and_migrate(
    catalogs: Catalogs,
    inventory_table: str,
    mapping_query: str,
    *,
    owner: str,
    log_table: str,
    worklist_table: str | None = None,
    table_format: str = DEFAULT_FORMAT,
    scan_id: str | None = None,
    policy: Policy = Policy(),
) -> DataFrame:
    """Scan and map the source catalog, execute a dry run then a real run, and return both batches.

    In ``mapping_query``, ``{scan}`` refers to this scan's rows and ``{inventory}`` to the full
    inventory. Existing inventory and log tables keep their format, schema and rows; missing ones
    are created in ``table_format``. Reuse ``scan_id`` on retry to avoid appending duplicates.
    """
    require_owner(owner)
    scan = checkpoint_reliably(read_catalog_inventory(catalogs))
    scan_id = scan_id or unique_name("scan")
    inventory = append_inventory(scan, inventory_table, scan_id, table_format)
    mapping = mapping_from_query(
        catalogs.spark, mapping_query, scan=scan, inventory=inventory
    )
    run_migration = partial(
        migrate,
        checkpoint_reliably(mapping),
        owner=owner,
        log_table=log_table,
        log_format=table_format,
        catalogs=catalogs,
        policy=policy,
    )
    # Checkpoint the dry-run batch because the real run compacts the files it is read from.
    dry_run_batch = checkpoint_reliably(run_migration(dry_run=True))
    return dry_run_batch.union(
        run_migration(dry_run=False, worklist_table=worklist_table)
    )
