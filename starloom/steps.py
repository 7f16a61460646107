"""Concurrency and retry helpers for submitting the Spark jobs of a pipeline run."""

from __future__ import annotations

import logging
import time
from collections.abc import Callable, Iterable
from concurrent.futures import FIRST_COMPLETED, ThreadPoolExecutor, wait
from contextvars import copy_context
from dataclasses import dataclass
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

DEFAULT_CONCURRENCY = 6

logger = logging.getLogger(__name__)


def run_concurrently(
    spark: SparkSession,
    step: Callable[[Item], Result],
    items: Iterable[Item],
    concurrency: int = DEFAULT_CONCURRENCY,
) -> list[Result]:
    """Run ``step`` on the items concurrently, so that small tables use the cores that a large one leaves idle.

    Steps start in order, and none starts after a failure. Running steps finish before the error is raised.
    """
    futures, running = [], set()
    with ThreadPoolExecutor(concurrency) as pool:
        for item in items:
            has_capacity = len(running) < concurrency
            done, running = wait(
                running,
                timeout=0 if has_capacity else None,
                return_when=FIRST_COMPLETED,
            )
            if any(future.exception() for future in done):
                break
            futures.append(
                pool.submit(
                    copy_context().run, inheritable_thread_target(spark)(step), item
                )
            )
            running.add(futures[-1])
    return [future.result() for future in futures]


@dataclass(frozen=True)
class RetryPolicy:
    """Retries a whole step after Spark has exhausted its task retries. The step must be idempotent."""

    times: int
    delay_seconds: float = 0.0
    never_on: tuple[type[Exception], ...] = ()

    def run(self, description: str, step: Callable[[], Result]) -> Result:
        for attempt in range(1, self.times + 1):
            try:
                return step()
            except self.never_on:
                raise
            except Exception as error:
                logger.warning(
                    "%s failed, retry %d of %d: %s",
                    description,
                    attempt,
                    self.times,
                    summary(error),
                )
                time.sleep(self.delay_seconds)
        return step()


def summary(error: BaseException) -> str:
    """Format an error as one line, omitting the JVM stack trace that Spark appends."""
    return f"{type(error).__name__}: {next(iter(str(error).splitlines()), '')}"
