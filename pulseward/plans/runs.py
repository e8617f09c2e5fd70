"""Shared job utilities for run numbering and concurrent writes."""

import contextvars
import hashlib
from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

from pulseward.sources.folders import Folder

Action = Callable[[], object]

_RUNS_DIR = "_runs"


def resolve_ledger_path(spark: SparkSession, output: str, ledger_name: str) -> str:
    """Return the ledger directory under ``output`` in which a job tracks its batches.

    Raises ``ValueError`` if ``output`` is non-empty but has no such ledger, because untracked batches
    would be mistaken for the job's own and new data would be skipped.
    """
    existing_names = Folder(spark, output).names()
    if existing_names and ledger_name not in existing_names:
        raise ValueError(
            f"{output} is not empty and has no {ledger_name} to continue from; choose a new output folder"
        )
    return f"{output}/{ledger_name}"


def is_batch_output(spark: SparkSession, output: str) -> bool:
    """Return whether ``output`` belongs to a batch job, which overwrites it on each run, rather than a stream."""
    return Folder(spark, f"{output}/{_RUNS_DIR}").exists()


def resolve_run_number(
    spark: SparkSession,
    output: str,
    input_paths: Sequence[str],
    *settings: object,
    cumulative: bool = False,
) -> int:
    """Return the run number for a job's writes under ``output``.

    If the input files and settings match the last run, its number is reused, so a retry only writes what
    the failed run left incomplete. Otherwise the next number is allocated, and its outputs replace the
    earlier ones. With ``cumulative``, as for upserts, a match with any earlier run reuses that run's number.
    """
    ledger_path = resolve_ledger_path(spark, output, _RUNS_DIR)
    files = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", True)
        .load(list(input_paths))
    )
    file_summary = files.selectExpr(
        "count(*)", "bit_xor(xxhash64(path, length, modificationTime))"
    ).first()
    fingerprint = hashlib.sha256(repr((*file_summary, *settings)).encode()).hexdigest()[
        :32
    ]
    runs = set(Folder(spark, ledger_path).names())
    for run_number in range(0 if cumulative else len(runs) - 1, len(runs)):
        if f"{run_number}-{fingerprint}" in runs:
            return run_number
    Folder(spark, f"{ledger_path}/{len(runs)}-{fingerprint}").create()
    return len(runs)


def run_concurrently(spark: SparkSession, *actions: Action) -> list:
    """Run independent Spark actions concurrently, wait for all, then return their results or raise the first error."""
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(
                contextvars.copy_context().run, inheritable_thread_target(spark)(action)
            )
            for action in actions
        ]
    return [future.result() for future in futures]
