"""Per-partition enrichment with one set-up and tear-down per partition.

``map_partitions`` runs a row function over Arrow batches (``mapInPandas``):
the resource (a connection, a loaded model, a compiled pattern set) is opened
once per partition, used for every batch, and closed in ``finally`` even when
the task fails part-way.
"""

from __future__ import annotations

import re
from contextlib import contextmanager

from pyspark.sql import DataFrame


def map_partitions(df: DataFrame, open_resource, transform, schema: str) -> DataFrame:
    """Apply ``transform(resource, pandas_df) -> pandas_df`` to every batch.

    ``open_resource()`` returns a context manager; it is entered once per
    partition.
    """
    def run(batches):
        with open_resource() as resource:
            for pdf in batches:
                yield transform(resource, pdf)

    return df.mapInPandas(run, schema)


class LineStats:
    """Example resource: compiled word and white-space patterns (built once per partition)."""

    def __init__(self):
        self.word = re.compile(r"[^\s,]+")
        self.opened = True

    def close(self):
        self.opened = False


@contextmanager
def line_stats_resource():
    res = LineStats()
    try:
        yield res
    finally:
        res.close()


def enrich_lines(resource: LineStats, pdf):
    """Add token count and character count to each line."""
    import pandas as pd
    lines = pdf["line"].fillna("")
    return pd.DataFrame({
        "line_id": pdf["line_id"],
        "n_chars": lines.str.len().astype("int64"),
        "n_tokens": lines.map(lambda s: len(resource.word.findall(s))).astype("int64"),
    })


def line_stats(lines: DataFrame) -> DataFrame:
    """line_id, n_chars, n_tokens per line, computed with a per-partition resource."""
    return map_partitions(lines.select("line_id", "line"), line_stats_resource, enrich_lines,
                          "line_id long, n_chars long, n_tokens long")
