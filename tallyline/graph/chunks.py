"""Apply pandas functions to bounded-size chunks of a DataFrame.

Traversing edges is cheap in memory but costs one shuffle per hop across tasks. The graph algorithms
therefore process the edges within each chunk locally first, and shuffle only for the rest.
"""

import sys
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame

from tallyline import tuning

# Pickle the chunk functions by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__package__])


def factorize_vertices(endpoints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return an integer code per endpoint and the distinct vertices in order of first appearance.

    ``pandas.factorize`` is unsuitable because it compares strings only up to a NUL character.
    """
    encoded = pa.array(endpoints).dictionary_encode()
    return encoded.indices.to_numpy(), encoded.dictionary.to_numpy(zero_copy_only=False)


def map_chunks(
    df: DataFrame,
    func: Callable[[pd.DataFrame], pd.DataFrame],
    schema: str,
    *,
    whole: str | None = None,
    order_by: Sequence[str] = (),
) -> DataFrame:
    """Apply ``func`` to each partition in chunks of about ``rows_per_task`` rows.

    ``whole`` is an optional grouping column. Rows with the same key are colocated, sorted by
    ``order_by`` and never split across chunks. The caller must ensure that each group is small.
    """
    chunk_size = tuning.rows_per_task(df.sparkSession)
    if whole is not None:
        df = df.repartition(whole).sortWithinPartitions(whole, *order_by)
    return df.mapInPandas(
        lambda batches: map(func, _iter_chunks(batches, chunk_size, whole)), schema
    )


def _iter_chunks(
    batches: Iterator[pd.DataFrame], chunk_size: int, whole: str | None
) -> Iterator:
    buffer, n_new_rows = [], 0
    for batch in batches:
        for start in range(0, len(batch), chunk_size):
            buffer.append(batch.iloc[start : start + chunk_size])
            n_new_rows += len(buffer[-1])
            if n_new_rows < chunk_size:
                continue
            chunk = pd.concat(buffer, ignore_index=True)
            buffer = []
            n_new_rows = 0
            if whole is not None:
                in_last_group = chunk[whole] == chunk[whole].iloc[-1]
                chunk, buffer = chunk[~in_last_group], [chunk[in_last_group]]
            if len(chunk):
                yield chunk
    if buffer:
        yield pd.concat(buffer, ignore_index=True)
