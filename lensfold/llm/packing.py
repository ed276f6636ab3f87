"""Packing texts into training sequences under several limits at once.

Vector bin packing: each piece has a size in tokens, segments and loss-bearing
tokens.  A sequence is filled with the piece whose sizes point most in the
direction of what is still free (the largest dot product) until none fits.
Pieces are dealt by a hash into groups of bounded size that are packed on
their own; each leaves at most a few sequences partly filled.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lensfold.llm.encoding import encoder, tokenizer_file
from lensfold.runtime import cut_lineage
from lensfold.sources.tables import read_table

SEQUENCE_TOKENS = 2048
# Segments and loss-bearing tokens that one sequence may hold.
SEQUENCE_SEGMENTS, SEQUENCE_LOSS = 256, 2048
GROUP_PIECES = 20_000
# Texts that a task encodes at a time.
TEXTS = 250
PIECES = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long"


def fill(sizes: np.ndarray, limits: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The sequence of each piece and its rank there; ``sizes`` has a row per piece.

    Pieces of equal sizes are interchangeable, so each step looks at the
    different sizes only.  A piece beyond a limit gets a sequence of its own.
    """
    kinds, kind, left = np.unique(sizes, axis=0, return_inverse=True, return_counts=True)
    members = np.split(np.argsort(kind.ravel(), kind="stable"), np.cumsum(left)[:-1])
    scaled = kinds / limits
    bins, ranks, number = np.zeros(len(sizes), np.int64), np.zeros(len(sizes), np.int64), 0
    while left.any():
        free, rank = limits.copy(), 0
        while True:
            # Different sizes are in ascending order, so those behind n are too long.
            n = np.searchsorted(kinds[:, 0], free[0], side="right")
            fits = (left[:n] > 0) & (kinds[:n, 1:] <= free[1:]).all(axis=1)
            if not fits.any():
                if rank:
                    break
                n, fits = len(kinds), left > 0  # only pieces beyond a limit remain
            i = int(np.argmax(np.where(fits, scaled[:n] @ (free / limits), -1.0)))
            left[i] -= 1
            piece = members[i][left[i]]
            bins[piece], ranks[piece] = number, rank
            free, rank = free - kinds[i], rank + 1
        number += 1
    return bins, ranks


def pack(pieces: DataFrame, tokens: str = "length", loss: str | None = None, keys: tuple[str, ...] = ("doc_id", "start"),
         limits: tuple[int, int, int] = (SEQUENCE_TOKENS, SEQUENCE_SEGMENTS, SEQUENCE_LOSS)) -> DataFrame:
    """Adds ``sequence_id`` and ``offset``, the piece's first place in its sequence.

    ``loss`` names the column of loss-bearing tokens; without it all tokens
    bear loss.  Equal rows are packed as separate pieces; an empty table stays
    empty.  ``pieces`` is read twice and should be a saved table.
    """
    groups = pieces.count() // GROUP_PIECES + 1
    schema = f"{', '.join(f'`{n}` {t}' for n, t in pieces.dtypes)}, sequence_id long, offset long"

    def place(key: tuple[int], group: pd.DataFrame) -> pd.DataFrame:
        group = group.drop(columns="__group").sort_values(list(keys), ignore_index=True)
        sizes = np.stack([group[tokens], np.ones(len(group), np.int64), group[loss or tokens]], axis=1)
        bins, ranks = fill(sizes, np.array(limits))
        group["sequence_id"] = (key[0] << 32) + bins
        order = np.lexsort((ranks, bins))
        placed = group.iloc[order]
        ends = placed[tokens].cumsum()
        group["offset"] = (ends - placed[tokens]) - (ends - placed[tokens]).groupby(bins[order]).transform("min")
        return group

    return pieces.withColumn("__group", F.pmod(F.xxhash64(*keys), F.lit(groups))).groupBy("__group").applyInPandas(place, schema)


def cut_documents(docs: DataFrame, tokenizer: str, end_id: int, length: int = SEQUENCE_TOKENS,
                  text: str = "text", key: str = "doc_id") -> DataFrame:
    """Pieces of at most ``length`` ids of every text, each text followed by ``end_id``.

    A null or empty text is that id alone.
    """
    names = ["doc_id", "start", "length", "ids_crc32", "doc_tokens"]

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), TEXTS):  # few texts at a time become Python strings
                keys, texts = (c.to_pylist() for c in batch.slice(at, TEXTS).columns)
                rows = []
                for k, ids in zip(keys, encoder(tokenizer).ids(texts), strict=True):
                    ids = np.append(ids, np.uint32(end_id)).astype("<u4", copy=False)
                    rows += [(k, i, min(length, len(ids) - i), zlib.crc32(ids[i:i + length]), len(ids))
                             for i in range(0, len(ids), length)]
                yield pa.record_batch([pa.array(c, pa.int64()) for c in zip(*rows, strict=True)], names)

    return docs.select(F.col(key).cast("long").alias("key"), F.col(text).alias("text")).mapInArrow(cut, PIECES)


def pack_documents(docs: DataFrame) -> DataFrame:
    """Every text cut and packed into sequences; see ``cut_documents`` and ``pack``."""
    return pack(cut_lineage(cut_documents(docs, tokenizer_file("byte_bpe_50k.json"), end_id=1), "pieces"))


def document_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """The place of every document's tokens in training sequences."""
    return pack_documents(read_table(spark, folder, "documents"))
