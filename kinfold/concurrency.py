"""Submit independent Spark jobs concurrently so small jobs do not leave the cluster idle."""

from collections.abc import Callable, Iterable
from concurrent.futures import Future, ThreadPoolExecutor
from contextvars import copy_context

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

MAX_CONCURRENT_JOBS = 8


class JobPool(ThreadPoolExecutor):
    """Thread pool whose jobs inherit the caller's scratch scope and Spark job group.

    Cancelling the caller's job group also cancels the Spark jobs submitted through the pool.
    """

    def __init__(self, spark: SparkSession):
        super().__init__(MAX_CONCURRENT_JOBS, thread_name_prefix="kinfold")
        self._spark = spark

    def submit(self, job: Callable, /, *args, **kwargs) -> Future:
        wrapped_job = inheritable_thread_target(self._spark)(job)
        return super().submit(copy_context().run, wrapped_job, *args, **kwargs)


def run_concurrently[Item, Result](
    spark: SparkSession, job: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run `job` on each item concurrently and return the results in input order.

    A failure does not stop other jobs. Errors are raised as an ExceptionGroup after all finish.
    """
    with JobPool(spark) as pool:
        futures = [(item, pool.submit(job, item)) for item in items]
    failures = []
    for item, future in futures:
        if (failure := future.exception()) is not None:
            failure.add_note(f"while working on {item}")
            failures.append(failure)
    if failures:
        raise ExceptionGroup(f"{len(failures)} of {len(futures)} jobs failed", failures)
    return [future.result() for _, future in futures]
