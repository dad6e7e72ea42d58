"""Makes this library importable in Spark's Python workers."""

from __future__ import annotations

import ctypes
import gc
import tempfile
import zipfile
from collections.abc import Callable, Hashable, Iterator
from pathlib import Path
from typing import Any

import pyarrow as pa
from pyspark.sql import SparkSession

PACKAGE = Path(__file__).resolve().parents[1]
_shipped: set[str] = set()
_held: dict[Hashable, Any] = {}


def release() -> None:
    """Gives the memory of earlier tasks back to the system.

    A worker serves one operator after the other. Freed memory stays with its allocators
    otherwise, and the next operator's comes on top.
    """
    _held.clear()
    gc.collect()
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # only some C libraries have it
    if trim:
        trim(0)


def tidy(work: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]) -> Callable:
    """``work`` for ``mapInArrow``, with the worker's memory given back before and after each task.

    Idle workers would otherwise keep what their last task needed while others run.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        release()
        try:
            yield from work(batches)
        finally:
            release()
    return run


def hold(key: Hashable, build: Callable[[], Any]) -> Any:
    """What a worker has built for its tasks under ``key``.

    Workers outlive their tasks, so only the latest object is kept: operators
    that run one after the other don't add up their memory.
    """
    if key not in _held:
        release()
        _held[key] = build()
    return _held[key]


def ship(spark: SparkSession) -> None:
    """Sends the package's source files to the executors, once per application.

    Functions that run in workers are sent by name, and an executor need not have
    the library installed.
    """
    context = spark.sparkContext
    if context.applicationId in _shipped:
        return
    path = Path(tempfile.mkdtemp(prefix="rosterkit-")) / "rosterkit_workers.zip"
    with zipfile.ZipFile(path, "w", zipfile.ZIP_DEFLATED) as z:
        for f in sorted(PACKAGE.rglob("*.py")):
            z.write(f, f.relative_to(PACKAGE.parent))
    context.addPyFile(str(path))
    _shipped.add(context.applicationId)
