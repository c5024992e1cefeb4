"""Tests that the thread pool bounds the number of in-flight tasks."""

from tableferry.threads import parallel_map_unordered


def test_parallel_map_applies_backpressure(spark):
    started, results = [], []

    def run_task(task_id: int) -> int:
        started.append(task_id)
        return task_id

    for result in parallel_map_unordered(spark, range(100), run_task, workers=3):
        assert len(started) <= len(results) + 3
        results.append(result)
    assert sorted(results) == list(range(100))
