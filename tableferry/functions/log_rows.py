"""Status constants and row predicates for the migration log."""

from pyspark.sql import Column
from pyspark.sql.functions import expr

# Statuses with a fixed meaning. Any other status is a rejection code.
SUCCESS = "SUCCESS"
ERROR = "ERROR"
DRY_RUN_PASSED = "DRY_RUN"
NOT_ASSESSED = ""


def is_real_run() -> Column:
    return expr("NOT dry_run")


def is_real_run_success() -> Column:
    return expr(f"NOT dry_run AND status = '{SUCCESS}'")


def is_failure() -> Column:
    """Check whether the status is an error or a rejection, including in dry runs."""
    return expr(f"status NOT IN ('{SUCCESS}', '{DRY_RUN_PASSED}', '{NOT_ASSESSED}')")
