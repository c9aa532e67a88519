"""Named job steps that add context to logs and errors."""

from __future__ import annotations

import logging
import time
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Result = TypeVar("Result")

log = logging.getLogger(__name__)


class StepFailed(RuntimeError):
    """Raised when a job step fails. ``step`` is its name; the original error is the cause."""

    def __init__(self, name: str, error: Exception) -> None:
        super().__init__(f"step '{name}' failed: {error}")
        self.step = name


@contextmanager
def step(name: str) -> Iterator[None]:
    start_time = time.monotonic()
    try:
        yield
    except StepFailed:
        raise
    except Exception as error:
        raise StepFailed(name, error) from error
    log.info("%s took %.1f s", name, time.monotonic() - start_time)


def run_concurrently(
    spark: SparkSession, steps: Mapping[str, Callable[[], Result]]
) -> dict[str, Result]:
    """Run independent steps concurrently so that straggler tasks don't leave the cluster idle."""

    def run_step(name: str) -> Result:
        with step(name):
            return steps[name]()

    with ThreadPoolExecutor(max(len(steps), 1)) as pool:
        futures = {
            name: pool.submit(inheritable_thread_target(spark)(run_step), name)
            for name in steps
        }
    return {name: future.result() for name, future in futures.items()}
