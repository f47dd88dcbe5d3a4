"""Simulate mid-job worker loss, as closely as a local Spark session allows."""

from __future__ import annotations

from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from threading import Event

from pyspark.sql import SparkSession


@contextmanager
def losing_shuffle_output(spark: SparkSession, every: int = 4) -> Iterator[None]:
    """Report the worker holding all shuffle output as lost, once per ``every`` jobs.

    Spark then recomputes the shuffle output, as it does after executor loss.
    """
    sc, stop_event = spark.sparkContext, Event()
    jvm_sc = sc._jsc.sc()
    host = jvm_sc.env().blockManager().blockManagerId().host()

    def inject_failures() -> int:
        n_failures, next_failure_job_id = 0, 0
        while not stop_event.wait(0.005):
            latest_job_id = max(sc.statusTracker().getActiveJobsIds(), default=-1)
            if latest_job_id >= next_failure_job_id:
                jvm_sc.dagScheduler().workerRemoved("worker", host, "lost for a test")
                n_failures = n_failures + 1
                next_failure_job_id = latest_job_id + every
        return n_failures

    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(inject_failures)
        try:
            yield
        finally:
            stop_event.set()
    assert future.result() > 0
