"""Run independent Spark jobs concurrently so that one job's straggler tasks do not leave the cluster idle."""

from collections.abc import Callable
from concurrent.futures import Future, ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession


class JobPool(ThreadPoolExecutor):
    """A thread pool whose jobs inherit the caller's job group, scheduler pool and tags."""

    def __init__(self, spark: SparkSession, max_workers: int = 8):
        super().__init__(max_workers=max_workers)
        self._spark = spark

    def submit(self, fn: Callable, /, *args, **kwargs) -> Future:
        return super().submit(
            inheritable_thread_target(self._spark)(fn), *args, **kwargs
        )
