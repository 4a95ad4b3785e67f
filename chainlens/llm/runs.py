"""Work on runs of rows with equal keys that may cross the borders of Arrow batches."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame


def by_key(df: DataFrame, key: str) -> DataFrame:
    """All rows of a key in one partition, next to each other."""
    return df.repartition(key).sortWithinPartitions(key)


def whole_runs(batches: Iterator[pd.DataFrame], key: str) -> Iterator[tuple[pd.DataFrame, np.ndarray]]:
    """Frames that end with a whole run, and the borders of their runs of two rows or more, as ``(start, stop)`` rows."""
    waiting: list[pd.DataFrame] = []
    for batch in batches:
        keys = batch[key].to_numpy()
        last = np.searchsorted(keys, keys[-1]) if len(keys) else 0
        if len(keys) and (last or waiting and waiting[-1][key].iloc[-1] != keys[0]):
            ended = pd.concat([*waiting, batch.iloc[:last]], ignore_index=True)
            yield ended, _borders(ended[key].to_numpy())
            waiting = []
        if len(keys):
            waiting.append(batch.iloc[last:])
    if waiting:
        ended = pd.concat(waiting, ignore_index=True)
        yield ended, _borders(ended[key].to_numpy())


def _borders(keys: np.ndarray) -> np.ndarray:
    edges = np.concatenate(([0], np.flatnonzero(keys[1:] != keys[:-1]) + 1, [len(keys)]))
    runs = np.stack((edges[:-1], edges[1:]), axis=1)
    return runs[runs[:, 1] - runs[:, 0] > 1]
