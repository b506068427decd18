"""Run independent Spark actions concurrently."""

from collections.abc import Callable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession


@contextmanager
def side_by_side(spark: SparkSession) -> Iterator[Callable[..., Future]]:
    """Yield a function that submits an action to a thread pool in the caller's Spark job group.

    On exit, wait for all actions to finish and re-raise the first failure in submission order.
    """
    futures: list[Future] = []
    with ThreadPoolExecutor() as pool:

        def submit(action: Callable, *args: object) -> Future:
            futures.append(pool.submit(inheritable_thread_target(spark)(action), *args))
            return futures[-1]

        yield submit
    for future in futures:
        future.result()
