"""Helpers for functions that get a sorted partition as a stream of pandas frames."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd


def whole_groups(batches: Iterator[pd.DataFrame], keys: list[str], rows: int = 1) -> Iterator[pd.DataFrame]:
    """The rows of a partition sorted by ``keys``, cut so that no group is spread over two
    frames. A frame has at least ``rows`` rows where there are as many; only the last group of a
    batch waits for the next one, and its rows are put together once."""
    done, held = [], []
    for pdf in batches:
        if not len(pdf):
            continue
        last = int((pdf[keys] == pdf[keys].iloc[-1]).all(axis=1).sum())
        if last < len(pdf) or (held and not (held[-1][keys].iloc[-1] == pdf[keys].iloc[0]).all()):
            done += [*held, pdf.iloc[: len(pdf) - last]]
            held = []
            if sum(map(len, done)) >= rows:
                yield pd.concat(done, ignore_index=True)
                done = []
        if last:
            held.append(pdf.iloc[len(pdf) - last :])
    if done or held:
        yield pd.concat([*done, *held], ignore_index=True)


def group_slices(pdf: pd.DataFrame, keys: list[str]) -> Iterator[slice]:
    """Where each group of a frame sorted by ``keys`` lies."""
    new = np.zeros(len(pdf), bool)
    for key in keys:
        values = pdf[key].to_numpy()
        new[1:] |= values[1:] != values[:-1]
    ends = [0, *np.flatnonzero(new), len(pdf)]
    yield from (slice(a, b) for a, b in zip(ends, ends[1:]) if b > a)
