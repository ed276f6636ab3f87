"""The inventory of real stores, listed again after their files have changed."""

from __future__ import annotations

import os
import pathlib
import tempfile

import pytest

from lensfold.sources.inventory import StoreInventory


def test_each_listing_tells_what_changed(spark):
    root = pathlib.Path(tempfile.mkdtemp(prefix="run-"))
    stores, path = root / "stores", str(root / "inventory")
    for name, data in {"a/v/one.jpg": b"1", "a/v/two.jpg": b"22", "a/top.txt": b"", "b/deep/er/one.jpg": b"1"}.items():
        (stores / name).parent.mkdir(parents=True, exist_ok=True)
        (stores / name).write_bytes(data)
    inventory = StoreInventory(spark, str(stores), path)
    changes = lambda found: {(r.listing, r.dataset, r.key, r.change, r.length) for r in found.collect()}
    stored = lambda: {(r.dataset, r.key, r.length) for r in StoreInventory(spark, str(stores), path).objects().collect()}
    assert changes(inventory.refresh()) == {(1, "a", "v/one.jpg", "added", 1), (1, "a", "v/two.jpg", "added", 2),
                                            (1, "a", "top.txt", "added", 0), (1, "b", "deep/er/one.jpg", "added", 1)}

    (stores / "a/v/one.jpg").unlink()
    (stores / "a/v/two.jpg").write_bytes(b"333")
    os.utime(stores / "a/top.txt", (1, 1))  # written again with the same size
    (stores / "b/new").write_bytes(b"4444")
    assert changes(inventory.refresh()) == {(2, "a", "v/one.jpg", "removed", None), (2, "a", "v/two.jpg", "changed", 3),
                                            (2, "a", "top.txt", "changed", 0), (2, "b", "new", "added", 4)}
    assert stored() == {("a", "v/two.jpg", 3), ("a", "top.txt", 0), ("b", "deep/er/one.jpg", 1), ("b", "new", 4)}
    assert changes(inventory.refresh()) == set()

    (stores / "a/v/one.jpg").write_bytes(b"1")
    assert changes(inventory.refresh()) == {(4, "a", "v/one.jpg", "added", 1)}


def test_a_failed_listing_leaves_the_inventory_as_it_was(spark, monkeypatch):
    root = pathlib.Path(tempfile.mkdtemp(prefix="run-"))
    (root / "stores/a").mkdir(parents=True)
    (root / "stores/a/one").write_bytes(b"1")
    StoreInventory(spark, str(root / "stores"), str(root / "inventory")).refresh()
    gone = StoreInventory(spark, str(root / "elsewhere"), str(root / "inventory"))
    with pytest.raises(FileNotFoundError):
        gone.refresh()
    assert gone.objects().count() == 1

    # A store that vanishes after the stores were named.
    monkeypatch.setattr("lensfold.sources.inventory._subdirs", lambda root: ["a", "vanished"])
    known = StoreInventory(spark, str(root / "stores"), str(root / "inventory"))
    with pytest.raises(Exception, match="vanished"):
        known.refresh()
    assert known.objects().count() == 1 and known.table.next_version() == 2
