"""Run independent Spark actions concurrently so that short jobs do not leave the cluster idle."""

from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

MAX_CONCURRENT_ACTIONS = 12


def run_concurrently[Item, Result](
    spark: SparkSession,
    action: Callable[[Item], Result],
    items: Sequence[Item],
    max_workers: int = MAX_CONCURRENT_ACTIONS,
) -> list[Result]:
    """Apply ``action`` to each item in a thread pool and return the results in input order.

    Worker threads inherit the caller's job group and tags, so cancelling by group or tag also cancels
    their jobs. If an action fails, actions that have not started are cancelled.
    """
    pool = ThreadPoolExecutor(max(1, min(max_workers, MAX_CONCURRENT_ACTIONS)))
    try:
        # Wrap each action separately so that it gets its own copy of the thread-local properties.
        futures = [
            pool.submit(
                copy_context().run, inheritable_thread_target(spark)(action), item
            )
            for item in items
        ]
        return [future.result() for future in futures]
    finally:
        pool.shutdown(cancel_futures=True)
