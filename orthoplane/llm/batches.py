"""Batches of texts that fit a task's memory, however long the texts are."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd

#: Characters of text that a task works on at a time.
BATCH_CHARS = 2_000_000


def by_length(batches: Iterator[pd.DataFrame], column: str = "text", chars: int = BATCH_CHARS) -> Iterator[pd.DataFrame]:
    """The rows of ``batches`` in their order, cut so that the texts of a batch have about
    ``chars`` characters together. A longer text has a batch of its own; nulls count as empty."""
    for pdf in batches:
        ends = np.cumsum(pdf[column].str.len().fillna(0).to_numpy("int64"))
        cuts = np.flatnonzero(np.diff(ends // chars)) + 1
        for start, stop in zip([0, *cuts], [*cuts, len(pdf)]):
            if stop > start:
                yield pdf.iloc[start:stop]
