"""Inventories of file trees: raw class folders and object stores.

Spark's file sources skip empty files and names starting with '.' or '_',
and ``binaryFile`` reads whole files even when only a header is wanted.  So
folders are listed by executors, one folder per task after the top levels
are known, and each file's leading bytes are read with a ranged read.  The
results have the columns of the ``raw_images`` and ``*_objects`` tables, so
every job runs on a live tree as on a captured inventory.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lensfold.functions.images import JPEG_START, jpeg_walk
from lensfold.sinks.objects import _filesystem

HEADER_BYTES = 1024
# Bytes read at a marker that lies behind a file's first bytes.
MARKER_BYTES = 64
# Header reads wait on storage, so each task keeps several in flight.
READ_THREADS = 8

RAW_SCHEMA = ("path string, dataset string, class_name string, file_name string, length long, "
              "modified_at timestamp, content binary")
OBJECT_SCHEMA = ("dataset string, key string, length long, modified_at timestamp, etag string, "
                 "content binary")


def _subdirs(root: str, names: Iterable[str] | None = None) -> list[str]:
    import pyarrow.fs as pafs
    fs, base = _filesystem(root)
    infos = fs.get_file_info(pafs.FileSelector(base, allow_not_found=True))
    found = sorted(i.base_name for i in infos if i.type == pafs.FileType.Directory)
    if names is not None:
        wanted = set(names)
        found = [n for n in found if n in wanted]
    return found


def image_header(file, n: int) -> bytes:
    """The first ``n`` bytes of an open file, or a shorter header that tells a JPEG's size.

    Cameras put previews and colour profiles of any length before the frame
    header.  If it lies behind the first ``n`` bytes, the walk skips from
    segment to segment with small reads, and the start marker and the frame
    header take the place of the leading bytes.
    """
    size = file.size()
    head = file.read_at(min(n, size), 0) if size else b""
    if head[:2] != JPEG_START:
        return head
    part, at = head, 0
    status, step = jpeg_walk(head)
    while status == "truncated" and step and at + step < size:
        at += step
        part = file.read_at(min(MARKER_BYTES, size - at), at)
        status, step = jpeg_walk(part, 0)
    return head if part is head else JPEG_START + part[step:]


def _read_headers(root: str, n: int, threads: int = READ_THREADS):
    """Per partition: read the header of each file, several at a time."""
    def run(batches):
        from concurrent.futures import ThreadPoolExecutor
        fs, base = _filesystem(root)

        def head(rel):
            with fs.open_input_file(f"{base}/{rel}") as f:
                return image_header(f, n)

        with ThreadPoolExecutor(max_workers=max(1, threads)) as pool:
            for pdf in batches:
                heads = list(pool.map(head, pdf["_rel"]))
                out = pdf.drop(columns=["_rel"])
                out["content"] = heads
                yield out
    return run


def scan_raw_tree(spark: SparkSession, root: str, classes: Iterable[str] | None = None,
                  header_bytes: int = HEADER_BYTES, partitions: int | None = None) -> DataFrame:
    """``raw_images`` rows for ``<root>/<dataset>/<class>/<file>``.

    Each class folder is read on its own, not recursively: files in deeper
    folders are not part of a class.  Empty files and hidden names are kept.
    """
    folders = [(d, c) for d in _subdirs(root) for c in _subdirs(f"{root.rstrip('/')}/{d}", classes)]
    n = partitions or max(1, int(spark.conf.get("spark.sql.shuffle.partitions")))
    dirs = spark.createDataFrame(folders or [], "dataset string, class_name string")

    def list_class(batches):
        import pandas as pd
        import pyarrow.fs as pafs
        fs, base = _filesystem(root)
        for pdf in batches:
            for d, c in zip(pdf["dataset"], pdf["class_name"]):
                rows = [(f"{base}/{d}/{c}/{info.base_name}", d, c, info.base_name, info.size, info.mtime,
                         f"{d}/{c}/{info.base_name}")
                        for info in fs.get_file_info(pafs.FileSelector(f"{base}/{d}/{c}"))
                        if info.type == pafs.FileType.File]
                yield pd.DataFrame(rows, columns=["path", "dataset", "class_name", "file_name", "length",
                                                  "modified_at", "_rel"])

    listed = dirs.repartition(n).mapInPandas(list_class, RAW_SCHEMA.replace(", content binary", "")
                                             + ", _rel string")
    # Spread the files of a large folder over many tasks before reading headers.
    spread = listed.repartition(n, "path")
    return spread.mapInPandas(_read_headers(root, header_bytes), RAW_SCHEMA)


def list_tree(spark: SparkSession, root: str, top: list[str], scratch: str,
              partitions: int | None = None, missing_ok: bool = True) -> DataFrame:
    """Every file below the folders ``top`` (relative to ``root``), breadth first.

    Each level's folders are listed by executors, one folder per task slot,
    and the level is saved before the next is listed, so a deep or wide tree
    is never walked by one task.  Spark's driver only loops over levels.
    Returns ``rel, length, modified_at`` with paths relative to ``root``.
    A folder that vanishes while the tree is listed counts as empty, or fails
    the listing unless ``missing_ok``.
    """
    n = partitions or max(1, int(spark.conf.get("spark.sql.shuffle.partitions")))
    listed_schema = "kind string, rel string, length long, modified_at timestamp"

    def list_level(batches):
        import pandas as pd
        import pyarrow.fs as pafs
        fs, base = _filesystem(root)
        for pdf in batches:
            rows = []
            for rel in pdf["rel"]:
                for info in fs.get_file_info(pafs.FileSelector(f"{base}/{rel}", allow_not_found=missing_ok)):
                    sub = f"{rel}/{info.base_name}"
                    if info.type == pafs.FileType.Directory:
                        rows.append(("dir", sub, None, None))
                    elif info.type == pafs.FileType.File and not info.base_name.startswith(".tmp-"):
                        rows.append(("file", sub, info.size, info.mtime))
            yield pd.DataFrame(rows, columns=["kind", "rel", "length", "modified_at"])

    from lensfold.sinks.objects import save_once
    frontier = spark.createDataFrame([(t,) for t in top] or [], "rel string")
    levels = []
    depth = 0
    while True:
        listed = save_once(frontier.repartition(n).mapInPandas(list_level, listed_schema),
                           f"{scratch}/level={depth:03d}")
        levels.append(listed.where(F.col("kind") == "file").select("rel", "length", "modified_at"))
        frontier = listed.where(F.col("kind") == "dir").select("rel")
        if frontier.limit(1).count() == 0:
            break
        depth += 1
    out = levels[0]
    for more in levels[1:]:
        out = out.unionByName(more)
    return out


def scan_store(spark: SparkSession, root: str, scratch: str | None = None,
               header_bytes: int = HEADER_BYTES, partitions: int | None = None) -> DataFrame:
    """Object inventory of a store folder ``<root>/<dataset>/<key>``.

    The tree is listed breadth first by executors (``list_tree``), and the
    leading bytes of every object are read with ranged reads spread over
    tasks by key.  ``etag`` is null: file systems have none.  A folder is
    not an object, so folder markers do not appear; unfinished writes of
    this library (``.tmp-*``) are skipped.
    """
    from lensfold.runtime import fresh_dir
    n = partitions or max(1, int(spark.conf.get("spark.sql.shuffle.partitions")))
    scratch = scratch or fresh_dir(spark, "listing")
    files = list_tree(spark, root, _subdirs(root), scratch, n)
    rel = F.col("rel")
    listed = files.select(F.substring_index(rel, "/", 1).alias("dataset"),
                          F.expr("substr(rel, length(substring_index(rel, '/', 1)) + 2)").alias("key"),
                          "length", "modified_at", rel.alias("_rel"))
    spread = listed.repartition(n, "dataset", "key")
    heads = spread.mapInPandas(_read_headers(root, header_bytes),
                               "dataset string, key string, length long, modified_at timestamp, content binary")
    return heads.select("dataset", "key", "length", "modified_at", F.lit(None).cast("string").alias("etag"),
                        "content")
