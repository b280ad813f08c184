"""Console output of stream batches, each row prefixed by an optional label."""

from __future__ import annotations

import sys
from functools import partial


def print_rows(label: str | None, to_stderr: bool, rows) -> None:
    """Print every row as a tuple on one line."""
    for row in rows:
        print(*([label] if label else []), tuple(row), file=sys.stderr if to_stderr else sys.stdout)


def print_labelled(label: str | None, to_stderr: bool = False):
    """A per-batch callback that prints all rows, each from the task that has it."""
    return lambda rows, epoch_id: rows.foreachPartition(partial(print_rows, label, to_stderr))
