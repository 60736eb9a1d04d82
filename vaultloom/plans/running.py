"""What all jobs share: their context, their all-or-nothing publishing, and concurrent writes."""

import hashlib
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from datetime import datetime
from functools import cached_property, wraps

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from vaultloom.operators import ingest
from vaultloom.rules import DEFAULT_RULES, Rules
from vaultloom.schemas import (
    ACTIVE_TASKS,
    COMPLETIONS,
    DIRS,
    HISTORY,
    INDEX_NOTE,
    NOTE_FILES,
    TASK_DETAILS,
    Table,
)
from vaultloom.sources.scratch import new_scratch_path
from vaultloom.sources.state import State
from vaultloom.sources.tables import Inputs

_INPUT_TABLES = (COMPLETIONS, TASK_DETAILS, ACTIVE_TASKS, NOTE_FILES, DIRS)


@dataclass(frozen=True)
class Run:
    """One run of a job: what it reads, the state it changes, its local time and its rules."""

    inputs: Inputs
    state: State
    as_of: datetime
    rules: Rules = DEFAULT_RULES
    fresh_files: bool = False

    @classmethod
    def open(
        cls,
        spark: SparkSession,
        data_dir: str,
        as_of: datetime,
        state_dir: str | None = None,
        rules: Rules = DEFAULT_RULES,
        carry_over: bool = True,
        fresh_files: bool = False,
    ) -> "Run":
        """Prepare a run on a state folder, or on a fresh one in the shared folder.

        With ``carry_over``, state tables that the folder lacks are taken from ``data_dir``. With
        ``fresh_files``, so is the vault, in place of the files that the last job published.
        """
        inputs = Inputs(spark, data_dir, carry_over)
        state = State(spark, state_dir or new_scratch_path(spark), inputs)
        if fresh_files:
            state.forget(NOTE_FILES.name, DIRS.name, INDEX_NOTE)
        return cls(inputs, state, as_of, rules, fresh_files)

    @property
    def spark(self) -> SparkSession:
        """The session that the run works in."""
        return self.inputs.spark

    @cached_property
    def hot_tasks(self) -> list[str]:
        """The few tasks that hold a large share of feed and history, looked up once per run."""
        return ingest.hot_tasks(self.read(COMPLETIONS), self.read(HISTORY))

    def identity(self) -> str:
        """A digest of the run's time and settings, and of what its input folder holds now."""
        stamps = [self.inputs.stamp(table) for table in _INPUT_TABLES]
        folder = self.inputs.folder, self.inputs.carry_over, self.fresh_files
        return hashlib.sha256(
            repr((self.as_of, self.rules, folder, stamps)).encode()
        ).hexdigest()

    def read(self, table: Table) -> DataFrame:
        """A table as the state has it, or else as the input folder has it."""
        return self.state.read(table)

    def together(self, *actions: Callable[[], object]) -> list:
        """Run independent Spark actions at the same time and return their results in order."""
        in_this_job = inheritable_thread_target(self.spark)
        with ThreadPoolExecutor(len(actions)) as pool:
            futures = [pool.submit(in_this_job(action)) for action in actions]
            return [future.result() for future in futures]


def job(stage: Callable[..., None]) -> Callable[..., State]:
    """Turn a function that stages tables into a job that publishes them and returns the state."""

    @wraps(stage)
    def stage_and_publish(run: Run, *args, **kwargs) -> State:
        stage(run, *args, **kwargs)
        run.state.publish()
        return run.state

    return stage_and_publish


def is_done(run: Run, once: Callable[..., object]) -> bool:
    """Whether this very run has already published a :func:`job_once_per_run`."""
    return run.state.marks.get(once.__name__) == run.identity()


def job_once_per_run(stage: Callable[..., None]) -> Callable[..., State]:
    """Like :func:`job`, for work that would do more if it were applied to its own result.

    The run's identity is published with the tables. Started again after a stop, the job redoes the
    work if nothing was published and otherwise finds it done, so either way the state is the same.
    Another run time, other settings or changed input files make another run.
    """

    @wraps(stage)
    def unless_done(run: Run, *args) -> State:
        identity = run.identity()
        if run.state.marks.get(stage.__name__) == identity:
            return run.state.reopened()
        stage(run, *args)
        run.state.marks[stage.__name__] = identity
        run.state.publish()
        return run.state

    return unless_done
