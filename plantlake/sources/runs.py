"""Multi-step jobs that resume after an interruption and start from scratch after a completed run."""

from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

from plantlake.sources.warehouse import Transaction, Warehouse

StepRunner = Callable[[str, Callable[[Transaction], object]], None]

_MAX_CONCURRENCY = 4


@contextmanager
def resumable_run(
    warehouse: Warehouse, job: str, settings: str
) -> Iterator[StepRunner]:
    """Yield ``run_step(name, step_fn)``, which runs and commits a step in its own transaction.

    Steps already committed by an interrupted run with the same settings are skipped.
    """
    interrupted_run = warehouse.progress(f"{job} run")
    completed_steps = (
        list(interrupted_run["steps"])
        if interrupted_run and interrupted_run["settings"] == settings
        else []
    )

    def run_step(name: str, step_fn: Callable[[Transaction], object]) -> None:
        if name not in completed_steps:
            with warehouse.change() as txn:
                step_fn(txn)
                txn.record(
                    f"{job} run",
                    {"settings": settings, "steps": [*completed_steps, name]},
                )
            completed_steps.append(name)

    yield run_step
    with warehouse.change() as txn:
        txn.record(f"{job} run", None)


def run_concurrently(spark: SparkSession, *tasks: Callable[[], object]) -> list:
    """Run independent tasks in a thread pool and return their results in order.

    Concurrency keeps small stages from leaving cores idle. A failure is raised only after all running tasks finish.
    """
    with ThreadPoolExecutor(_MAX_CONCURRENCY) as pool:
        return list(
            pool.map(
                lambda task: task(),
                [inheritable_thread_target(spark)(task) for task in tasks],
            )
        )
