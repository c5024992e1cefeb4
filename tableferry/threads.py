"""Thread pool helpers for running independent catalog calls and Spark jobs in one session."""

from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import FIRST_COMPLETED, ThreadPoolExecutor, wait
from itertools import islice

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

DEFAULT_WORKERS = 8


def parallel_map_unordered[Item, Result](
    spark: SparkSession,
    items: Iterable[Item],
    func: Callable[[Item], Result],
    workers: int = DEFAULT_WORKERS,
) -> Iterator[Result]:
    """Apply ``func`` to each item concurrently and yield the results in completion order.

    Tasks are submitted only when a worker is free, so at most ``workers`` results are buffered.
    """
    pool = ThreadPoolExecutor(workers)
    remaining_items = iter(items)
    futures = set()
    try:
        while True:
            for item in islice(remaining_items, workers - len(futures)):
                futures.add(pool.submit(inheritable_thread_target(spark)(func), item))
            if not futures:
                return
            done, futures = wait(futures, return_when=FIRST_COMPLETED)
            # Yield successes first so that an exception does not discard completed results.
            for future in sorted(
                done, key=lambda future: future.exception() is not None
            ):
                yield future.result()
    finally:
        pool.shutdown(cancel_futures=True)


def run_concurrently(spark: SparkSession, *jobs: Callable[[], object]) -> list:
    """Run a few jobs concurrently to use idle cores, and return their results in input order."""
    with ThreadPoolExecutor(len(jobs)) as pool:
        futures = [pool.submit(inheritable_thread_target(spark)(job)) for job in jobs]
        return [future.result() for future in futures]
