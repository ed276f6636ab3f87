"""Raw files to served, annotated versions on real folders and real JPEGs."""

from __future__ import annotations

import datetime as dt
import json
import os
import tempfile


from lensfold.operators.annotate import annotate_versions
from lensfold.operators.splits import build_all_versions
from lensfold.plans.build import publish_all_versions
from lensfold.plans.promote import promote_latest
from lensfold.sinks.tables import LOG_SCHEMA, ParquetTable
from lensfold.sources.files import scan_raw_tree, scan_store


def jpeg(spark, w, h):
    jvm = spark.sparkContext._jvm
    out = jvm.java.io.ByteArrayOutputStream()
    jvm.javax.imageio.ImageIO.write(jvm.java.awt.image.BufferedImage(w, h, 1), "jpg", out)
    return bytes(out.toByteArray()) + bytes(5_000)  # longer than what an inventory keeps


def write(path, data):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "wb") as f:
        f.write(data)


def make_tree(spark, root):
    """A made-up camera export tree, with the usual oddities."""
    sizes = {}
    for i in range(1, 41):
        w, h = 16 + i, 8 + i % 5
        write(f"{root}/line-a/good/good ({i}).jpg", jpeg(spark, w, h))
        sizes[f"good_{i:08d}.jpg"] = f"{w} * {h}"
    for i in range(1, 16):
        write(f"{root}/line-a/defective/defective 사본 ({i}).jpg", jpeg(spark, 30, 20))
        sizes[f"defective_{i:08d}.jpg"] = "30 * 20"
    write(f"{root}/line-a/good/good.jpg", jpeg(spark, 5, 5))             # no number
    write(f"{root}/line-a/good/._good (41).jpg", b"\x00\x05\x16\x07")    # hidden copy, collides with the next
    write(f"{root}/line-a/good/good (41).jpg", jpeg(spark, 9, 9))
    write(f"{root}/line-a/good/good (42).jpg", b"")                      # empty file
    write(f"{root}/line-a/good/nested/good (43).jpg", jpeg(spark, 9, 9))  # not in the class folder itself
    write(f"{root}/line-a/unsorted/x (1).jpg", jpeg(spark, 9, 9))
    for i in range(1, 8):
        write(f"{root}/line-b/good/good ({i}).JPG", jpeg(spark, 9, 9))   # wrong extension
    return sizes


def test_files_to_documents(spark):
    top = tempfile.mkdtemp(prefix="run-")
    sizes = make_tree(spark, f"{top}/raw")
    raw = scan_raw_tree(spark, f"{top}/raw", ["good", "defective"])
    names = {r.file_name for r in raw.collect()}
    assert "._good (41).jpg" in names and "good (42).jpg" in names and "good (43).jpg" not in names
    assert "x (1).jpg" not in names

    pub = publish_all_versions(raw, f"{top}/landing", f"{top}/build")
    assert pub.status.where("status <> 'copied'").count() == 0
    quarantined = {r.file_name: r.status for r in pub.quarantine.collect()}
    assert quarantined["good.jpg"] == "no_number" and quarantined["good (41).jpg"] == "collision"
    assert quarantined["good (1).JPG"] == "not_jpg"

    # make version 4 the most recently uploaded folder
    for v in range(1, 5):
        stamp = (dt.datetime(2026, 1, v) - dt.datetime(1970, 1, 1)).total_seconds()
        for d, _, files in os.walk(f"{top}/landing/line-a/split_ver_{v}"):
            for f in files:
                os.utime(os.path.join(d, f), (stamp, stamp))

    landing = scan_store(spark, f"{top}/landing")
    built = build_all_versions(raw).select("dataset", "key")
    assert landing.select("dataset", "key").exceptAll(built).count() == 0
    assert built.exceptAll(landing.select("dataset", "key")).count() == 0

    log = ParquetTable(spark, f"{top}/folder_log", LOG_SCHEMA).create(spark.createDataFrame([], LOG_SCHEMA))
    promo = promote_latest(landing, log, f"{top}/serving", f"{top}/promote", "2026-02-01 00:00:00", landing_root=f"{top}/landing")
    for d, _, files in os.walk(f"{top}/serving/line-a"):
        for f in files:
            with open(f"{d}/{f}", "rb") as served, open(f"{d}/{f}".replace("/serving/", "/landing/").replace(
                    "/version_", "/split_ver_"), "rb") as source:
                assert served.read() == source.read()
    rows = {r.dataset: r for r in promo.promoted.collect()}
    assert rows["line-a"].target_folder == "version_4/"
    assert promote_latest(landing, log, f"{top}/serving", f"{top}/again", "2026-02-02 00:00:00",
                          landing_root=f"{top}/landing").promoted.count() == 0

    serving = scan_store(spark, f"{top}/serving")
    versions = spark.createDataFrame([("line-a", "version_4/")], "dataset string, path string")
    docs = {r.type: r.annotation.data for r in annotate_versions(serving, versions).collect()}
    v4 = built.where("key LIKE 'split_ver_4/%' AND dataset = 'line-a'").count()
    assert len(docs["train"]) + len(docs["test"]) == v4
    for row in docs["train"] + docs["test"]:
        name = row.FilePath.rsplit("/", 1)[-1]
        assert row.Dimensions == sizes.get(name), name
    labels = [r.label_value for r in docs["train"]]
    assert labels == sorted(labels, reverse=True)
    json.dumps([r.asDict() for r in docs["train"]], ensure_ascii=False)
