"""Features of whole texts and bounded samples of labelled documents for training."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickflow.llm.tables import stored
from clickflow.llm.words import hashed_words


def distinct_words(texts: pa.Array, plain: bool) -> list[np.ndarray]:
    """The sorted distinct word hashes of each row."""
    return [np.unique(words[a:b]) for _, words, bounds in hashed_words(texts, plain)
            for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist())]


#: Byte classes whose shares describe a text's make-up.
CLASSES = ("letters beyond ASCII", "small letters", "capital letters", "digits", "spaces", "line ends",
           "full stops and commas", "other signs")


def _byte_classes() -> np.ndarray:
    kinds = np.zeros((256, len(CLASSES)))
    for byte in range(256):
        c = chr(byte)
        kinds[byte, 0 if byte > 127 else 1 if c.islower() else 2 if c.isupper() else 3 if c.isdigit()
              else 4 if c in " \t" else 5 if c in "\r\n" else 6 if c in ".," else 7] = 1
    return kinds


def byte_shares(texts: pa.Array) -> np.ndarray:
    """For each row the length in bytes and the share of each of ``CLASSES`` in it."""
    texts = texts.cast(pa.large_binary())
    out = np.zeros((len(texts), 1 + len(CLASSES)))
    kinds = _byte_classes()
    for i, text in enumerate(texts):
        data = np.frombuffer(text.as_buffer() or b"", np.uint8) if text.is_valid else np.zeros(0, np.uint8)
        if len(data):
            counts = np.bincount(data, minlength=256) @ kinds
            out[i] = [len(data), *counts / len(data)]
    return out


def in_fold(id_col: Column, folds: int, fold: int) -> Column:
    """Whether the CRC-32 of the id written out in decimal leaves ``fold`` modulo ``folds``."""
    return F.coalesce(F.crc32(id_col.cast("string").cast("binary")) % folds == fold, F.lit(False))


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, use: Column, rows: int,
                    id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Return (id, label, text) of at most ``rows`` labelled documents, picked by a hash of the id.

    ``use`` says which rows of ``labels`` may be learned from.  Labels that are
    null, or that differ for one id, are left out, as are documents without a label.
    """
    known = (labels.where(use & F.col(label).isNotNull()).groupBy(id_col)
             .agg(F.min(label).cast("int").alias("label"), F.max(label).cast("int").alias("other"))
             .where("label = other"))
    chosen = stored(known.select(F.col(id_col).alias("labelled_id"), "label")
                    .orderBy(F.xxhash64("labelled_id"), "labelled_id").limit(rows), "labelled")
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    return (texts.join(F.broadcast(chosen), F.col("id") == F.col("labelled_id"))
            .groupBy("id").agg(F.min("label").alias("label"), F.min("text").alias("text")))
