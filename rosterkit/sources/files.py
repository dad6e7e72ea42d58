"""Listing and reading files through the file system that Spark uses for a path."""

from __future__ import annotations

import hashlib
import re
from typing import Any

from pyspark.sql import SparkSession

HEADER_BYTES = 1 << 14
LISTED_FILES = 200


def file_system(spark: SparkSession, path: str) -> tuple[Any, Any, Any]:
    """The path's file system, the path itself and the JVM."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p, jvm


def fingerprint(spark: SparkSession, path: str) -> str | None:
    """A digest of the names, sizes and times of all files under ``path``; it changes when any of them does.

    None if there are more than ``LISTED_FILES``, which would take longer to list than to look into.
    """
    fs, root, _ = file_system(spark, path)
    total, waiting, n = hashlib.sha256(), [root], 0
    while waiting:
        found = fs.listStatus(waiting.pop())
        n += len(found)
        if n > LISTED_FILES:
            return None
        for s in found:
            total.update(re.sub(r"access_time=\d+", "", s.toString()).encode())
            if s.isDirectory():
                waiting.append(s.getPath())
    return total.hexdigest()


def data_files(spark: SparkSession, path: str) -> list[str]:
    """The files that Spark reads at ``path``, a file or a flat folder, by name; hidden and empty ones are left out."""
    fs, root, _ = file_system(spark, path)
    found = [s for s in fs.listStatus(root) if s.isFile() and s.getLen()]
    return sorted(str(s.getPath()) for s in found if s.getPath().getName()[0] not in "._")


def first_record(spark: SparkSession, path: str) -> str:
    """The first record of a CSV file in UTF-8: its text up to the first line end outside quotes."""
    fs, p, jvm = file_system(spark, path)
    codec = jvm.org.apache.hadoop.io.compress.CompressionCodecFactory(fs.getConf()).getCodec(p)
    stream, read = fs.open(p), b""
    stream = codec.createInputStream(stream) if codec else stream
    try:
        while True:
            part = bytes(stream.readNBytes(HEADER_BYTES))
            read += part
            quoted = False
            for i, c in enumerate(read):
                quoted ^= c == 0x22
                if c in b"\r\n" and not quoted:
                    return read[:i].decode("utf-8")
            if not part:
                return read.decode("utf-8")
    finally:
        stream.close()
