"""Prepare examples for reproducible model training."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import count

from tableferry.sources.scratch import checkpoint_reliably, checkpointed_with

_EXAMPLES_PER_PARTITION = 50_000


def order_deterministically(examples: DataFrame) -> DataFrame:
    """Repartition and sort the examples by value, independent of their input order.

    Seeded sampling and floating-point sums both depend on row order.
    """
    examples, metrics = checkpointed_with(examples, rows=count("*"))
    partitioned = examples.repartition(
        metrics["rows"] // _EXAMPLES_PER_PARTITION + 1, *examples.columns
    )
    return checkpoint_reliably(partitioned.sortWithinPartitions(*examples.columns))
