"""Files that Spark tasks share: plain arrays below the checkpoint folder."""

from __future__ import annotations

import os
import uuid
from functools import lru_cache

import numpy as np
from pyspark.sql import SparkSession

from ludex.session import job_dir


def shared_folder(spark: SparkSession, job: str) -> str:
    """A new folder that the driver and all executors see as ordinary files.

    It lies below ``spark.checkpoint.dir``.  That must be a mounted shared
    file system here, because workers map files from it into memory.
    """
    folder = job_dir(spark, job)
    if folder.startswith("file:"):
        folder = "/" + folder.removeprefix("file:").lstrip("/")
    if "://" in folder:
        raise ValueError(f"{job} maps files into memory; spark.checkpoint.dir must be a mounted folder, not {folder}")
    os.makedirs(folder, exist_ok=True)
    return folder


def save_array(folder: str, name: str, values: np.ndarray) -> None:
    """Write an array so that a repeated task leaves the same whole file."""
    save_arrays(folder, name, values)


def save_arrays(folder: str, name: str, *arrays: np.ndarray) -> None:
    """Write arrays one after the other into one file; those with the widest items must come first."""
    part = f"{folder}/.{name}.{uuid.uuid4().hex}"
    with open(part, "wb") as f:
        for values in arrays:
            np.save(f, values)
    os.replace(part, f"{folder}/{name}.npy")


@lru_cache(maxsize=4096)
def mapped_array(path: str) -> np.ndarray:
    """An array file mapped into memory; pages load when they are touched."""
    return np.load(path, mmap_mode="r")


@lru_cache(maxsize=4096)
def mapped_arrays(path: str) -> tuple[np.ndarray, ...]:
    """All arrays of a file, mapped into memory at once."""
    whole, arrays = np.asarray(np.memmap(path, np.uint8, "r")), []
    with open(path, "rb") as f:
        while f.tell() < len(whole):
            np.lib.format.read_magic(f)
            shape, by_column, kind = np.lib.format.read_array_header_1_0(f)
            start = f.tell()
            f.seek(int(np.prod(shape)) * kind.itemsize, os.SEEK_CUR)
            arrays.append(whole[start:f.tell()].view(kind).reshape(shape, order="F" if by_column else "C"))
    return tuple(arrays)
