"""Annotation documents written as named JSON files, without one huge row.

A document holds every image row of one split of one version, which can be
millions of rows.  Building it as one value would put the whole split in one
task's memory.  Instead the rows are range-partitioned in document order and
each task streams its share of every document it touches into a fragment
file; one small task per document then concatenates the fragments, in order,
between the document's header and footer, and renames the result into place.
Only file names and counts pass between the two steps.
"""

from __future__ import annotations

import hashlib
import json

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lensfold.sinks.objects import ObjectWriter, _filesystem

DOC_KEYS = ("dataset", "ver_Info", "type")
ROW_FIELDS = ("FilePath", "label_value", "Bucket", "Size", "LastModified", "Dimensions")
INDENT = " " * 4
COPY_BLOCK = 8 << 20


def document_key(ver_info: str, split: str) -> str:
    """Object key of a split's document: ``<version>train/train.json``."""
    return f"{ver_info}{split}/{split}.json"


def _doc_id(dataset: str, ver_info: str, split: str) -> str:
    return hashlib.sha1("\x00".join((dataset, ver_info, split)).encode("utf-8")).hexdigest()


def write_documents(rows: DataFrame, shells: DataFrame, store_root: str, scratch: str,
                    partitions: int | None = None, report_failures: bool = False) -> DataFrame:
    """Write one JSON file per ``(dataset, ver_Info, type)`` of ``shells``.

    ``rows`` are annotation rows (``dataset, ver_Info, type`` plus the row
    fields); ``shells`` lists every document to write, so an empty split
    gets ``"data": []``.  Files go to ``<store_root>/<dataset>/<ver_Info>
    <type>/<type>.json``, overwriting.  Returns ``dataset, ver_Info, type,
    object_key, rows`` per document written.  A document that cannot be
    written raises; with ``report_failures`` it stays a row, with the reason in
    the further column ``error``, and the others are written.
    """
    spark = rows.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    line = F.to_json(F.struct(*[F.col(c) for c in ROW_FIELDS]), {"ignoreNullFields": "false"})
    order = [F.col("dataset"), F.col("ver_Info"), F.col("type"), F.col("label_value").desc(),
             F.col("FilePath")]
    staged = (rows.select(*DOC_KEYS, "label_value", "FilePath", line.alias("line"))
              .repartitionByRange(n, *order).sortWithinPartitions(*order))
    frag_root = f"{scratch.rstrip('/')}/fragments"

    def fragments(batches):
        import pandas as pd
        from pyspark import TaskContext
        part = TaskContext.get().partitionId()
        fs, base = _filesystem(frag_root)
        current, out, count, written = None, None, 0, []

        def close():
            if out is not None:
                out.close()
                written.append((*current, part, count))

        for pdf in batches:
            for d, v, t, text in zip(pdf["dataset"], pdf["ver_Info"], pdf["type"], pdf["line"]):
                k = (d, v, t)
                if k != current:
                    close()
                    current, count = k, 0
                    folder = f"{base}/{_doc_id(d, v, t)}"
                    fs.create_dir(folder, recursive=True)
                    out = fs.open_output_stream(f"{folder}/{part:06d}")
                if count:
                    out.write(b",\n")
                out.write((INDENT * 3 + text).encode("utf-8"))
                count += 1
        close()
        yield pd.DataFrame(written, columns=[*DOC_KEYS, "part", "rows"])

    frag_schema = "dataset string, ver_Info string, type string, part int, rows long"
    parts = staged.select(*DOC_KEYS, "line").mapInPandas(fragments, frag_schema)
    parts = parts.groupBy(*DOC_KEYS).agg(
        F.sort_array(F.collect_list(F.struct("part", "rows"))).alias("parts"))
    # Rows of documents are tiny, so adaptive execution would merge them into one task.  It leaves a given number
    # of partitions alone, unless the rows are partitioned by the same columns already; hence the hash.
    docs = shells.select(*DOC_KEYS).distinct().join(parts, list(DOC_KEYS), "left").repartition(n, F.xxhash64(*DOC_KEYS))
    root = store_root

    def assemble(batches):
        import pandas as pd
        ffs, fbase = _filesystem(frag_root)
        sfs, sbase = _filesystem(root)
        for pdf in batches:
            out = []
            for r in pdf.itertuples(index=False):
                key = document_key(r.ver_Info, r.type)
                head = ("{\n" + INDENT + '"ver_Info": ' + json.dumps(r.ver_Info, ensure_ascii=False)
                        + ",\n" + INDENT + '"type": ' + json.dumps(r.type, ensure_ascii=False) + ",\n"
                        + INDENT + '"annotation": {\n' + INDENT * 2 + '"data": [\n')
                total, first = 0, True
                parts_list = [] if r.parts is None else list(r.parts)
                error = None
                try:
                    with ObjectWriter(sfs, f"{sbase}/{r.dataset}/{key}") as dst:
                        dst.write(head.encode("utf-8"))
                        for p in parts_list:
                            if p["rows"] == 0:
                                continue
                            path = f"{fbase}/{_doc_id(r.dataset, r.ver_Info, r.type)}/{int(p['part']):06d}"
                            if not first:
                                dst.write(b",\n")
                            with ffs.open_input_stream(path) as src:
                                while block := src.read(COPY_BLOCK):
                                    dst.write(block)
                            first = False
                            total += int(p["rows"])
                        dst.write(("\n" + INDENT * 2 + "]\n" + INDENT + "}\n}\n").encode("utf-8"))
                except Exception as e:
                    if not report_failures:
                        raise
                    error, total = f"{type(e).__name__}: {e}", 0
                out.append((r.dataset, r.ver_Info, r.type, key, total, error))
            yield pd.DataFrame(out, columns=[*DOC_KEYS, "object_key", "rows", "error"])

    schema = "dataset string, ver_Info string, type string, object_key string, rows long, error string"
    written = docs.mapInPandas(assemble, schema)
    return written if report_failures else written.drop("error")


def read_documents(written: DataFrame, store_root: str) -> DataFrame:
    """``dataset, object_key, text`` of written documents, read back by executors."""
    root = store_root

    def read(batches):
        import pandas as pd
        fs, base = _filesystem(root)
        for pdf in batches:
            for d, k in zip(pdf["dataset"], pdf["object_key"]):
                with fs.open_input_stream(f"{base}/{d}/{k}") as src:
                    yield pd.DataFrame({"dataset": [d], "object_key": [k], "text": [src.read().decode("utf-8")]})

    return written.select("dataset", "object_key").mapInPandas(
        read, "dataset string, object_key string, text string")
