"""Writing objects to a store from executors, one status row per object.

A store is a folder (or any URI ``pyarrow.fs`` understands) holding one
folder per dataset: the object ``key`` of ``dataset`` lives at
``<root>/<dataset>/<key>``.  Spark's writers cannot choose file names, so
each task writes its own objects.  A local file is first written under a
temporary name in the same folder and then renamed, so a reader never sees
half an object; a task that runs twice writes the same bytes to the same
key again.
"""

from __future__ import annotations

import hashlib
import os
import time
import uuid
from functools import lru_cache

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Concurrent copies per task, and objects per task for planned copies.
COPY_THREADS = 8
OBJECTS_PER_TASK = 2_000
# Bytes of an object held in memory while it is copied.
COPY_CHUNK = 8 << 20

STATUS_SCHEMA = ("dataset string, key string, source_path string, status string, bytes long, "
                 "error string, seconds double, md5 string")


def _filesystem(root: str):
    import pyarrow.fs as pafs

    from lensfold.runtime import local_path
    if root.startswith("file:"):
        root = local_path(root)
    fs, base = pafs.FileSystem.from_uri(root if "://" in root else "file://" + os.path.abspath(root))
    return fs, base.rstrip("/")


class ObjectWriter:
    """Context manager writing one whole object, under a temporary name that
    is renamed into place only after a clean close."""

    def __init__(self, fs, path: str):
        self.fs, self.path = fs, path
        self.parent = path.rsplit("/", 1)[0]
        self.tmp = None
        self.out = None

    def __enter__(self):
        self.fs.create_dir(self.parent, recursive=True)
        self.tmp = f"{self.parent}/.tmp-{uuid.uuid4().hex}"
        self.out = self.fs.open_output_stream(self.tmp)
        return self.out

    def __exit__(self, exc_type, exc, tb):
        self.out.close()
        if exc_type is None:
            self.fs.move(self.tmp, self.path)
        else:
            self.fs.delete_file(self.tmp)
        return False


def write_bytes(fs, path: str, data: bytes) -> None:
    """Write a whole object at once."""
    with ObjectWriter(fs, path) as out:
        out.write(data)


@lru_cache(maxsize=16)
def _store(scheme: str, authority: str):
    import pyarrow.fs as pafs
    return pafs.FileSystem.from_uri(f"{scheme}://{authority}/")


def _source(path: str):
    """File system and path of a file; its name may hold any character."""
    import pyarrow.fs as pafs

    from lensfold.runtime import local_path
    path = local_path(path)
    if "://" not in path:
        return pafs.LocalFileSystem(), path
    scheme, rest = path.split("://", 1)
    authority, _, key = rest.partition("/")
    fs, base = _store(scheme, authority)
    return fs, f"{base.rstrip('/')}/{key}"


def _copy_whole(source: str, fs, path: str) -> tuple[int, str]:
    """Stream the file at ``source`` (a path or URI) into an object; its size in bytes and its MD5."""
    src_fs, src = _source(source)
    size, digest = 0, hashlib.md5(usedforsecurity=False)
    with src_fs.open_input_stream(src) as data, ObjectWriter(fs, path) as out:
        while piece := data.read(COPY_CHUNK):
            out.write(piece)
            digest.update(piece)
            size += len(piece)
    return size, digest.hexdigest()


def copy_objects(plan: DataFrame, target_root: str, objects_per_task: int | None = None,
                 threads: int = COPY_THREADS, inventory_bytes: bool = False) -> DataFrame:
    """Write every planned object and report its status.

    ``plan`` holds ``dataset, key, source_path``.  The whole file at
    ``source_path``, a path or a URI, is streamed into the object; a source that
    cannot be read is a failure.  Where only inventories are at hand,
    ``inventory_bytes`` writes the leading bytes they captured instead: the plan
    then also holds ``content`` and ``length``, the source object's size.  A
    failure is reported in its row and does not stop the other copies.  ``md5`` is the checksum of the bytes
    written, taken while they are copied.  Copies are I/O-bound, so each task runs
    ``threads`` of them at a time; with ``objects_per_task`` the plan is
    first spread over at least one task per core and so that no task holds
    more objects than that.  The result
    is lazy: save it once (see ``save_once``) so that later actions do not
    copy again.
    """
    root = target_root

    def copy_one(fs, base, r):
        import pyarrow.fs as pafs
        t0 = time.perf_counter()
        try:
            target, md5 = f"{base}/{r.dataset}/{r.key}", None
            if r.key.endswith("/") and isinstance(fs, pafs.LocalFileSystem):
                # A folder marker: on a file system the folder itself.
                fs.create_dir(target.rstrip("/"), recursive=True)
                size = 0
            elif inventory_bytes:
                data = bytes(r.content) if r.content is not None else b""
                write_bytes(fs, target, data)
                size, md5 = r.length, hashlib.md5(data, usedforsecurity=False).hexdigest()
            else:
                size, md5 = _copy_whole(r.source_path, fs, target)
            return (r.dataset, r.key, r.source_path, "copied", int(size), None, time.perf_counter() - t0, md5)
        except Exception as e:  # reported per object, the run goes on
            return (r.dataset, r.key, r.source_path, "failed", 0, f"{type(e).__name__}: {e}",
                    time.perf_counter() - t0, None)

    def run(batches):
        from concurrent.futures import ThreadPoolExecutor

        import pandas as pd
        fs, base = _filesystem(root)
        with ThreadPoolExecutor(max_workers=max(1, threads)) as pool:
            for pdf in batches:
                out = list(pool.map(lambda r: copy_one(fs, base, r), pdf.itertuples(index=False)))
                yield pd.DataFrame(out, columns=["dataset", "key", "source_path", "status", "bytes",
                                                 "error", "seconds", "md5"])

    cols = plan.select("dataset", "key", F.col("source_path").cast("string"), *(
        ["content", F.col("length").cast("long")] if inventory_bytes else []))
    if objects_per_task:
        spark = plan.sparkSession
        n = max(spark.sparkContext.defaultParallelism, -(-cols.count() // objects_per_task))
        cols = cols.repartition(n, "dataset", "key")
    return cols.mapInPandas(run, STATUS_SCHEMA)


def save_once(df: DataFrame, path: str) -> DataFrame:
    """Run ``df`` once into Parquet at a new ``path`` and read it back.

    Cuts the lineage, so side effects in ``df`` happen in this one action.
    The path must not exist yet: nothing already there is replaced.
    """
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path)


def save_first(df: DataFrame, folder: str) -> DataFrame:
    """What an earlier attempt saved whole under ``folder``; without one, ``df`` is saved there.

    For decisions of a step that may run again after its effects have begun.
    """
    import pyarrow.fs as pafs
    fs, base = _filesystem(folder)
    for found in fs.get_file_info(pafs.FileSelector(base, allow_not_found=True)):
        if fs.get_file_info(f"{base}/{found.base_name}/_SUCCESS").type == pafs.FileType.File:
            return df.sparkSession.read.parquet(f"{folder}/{found.base_name}")
    return save_once(df, f"{folder}/attempt={uuid.uuid4().hex[:8]}")
