"""Helpers for code that runs inside tasks, on Arrow batches."""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SEGMENT_BYTES = 4 * 2**20


def split_into_segments(
    texts: pa.Array, size: int = SEGMENT_BYTES
) -> Iterator[list[bytes]]:
    """Whole texts as UTF-8, in runs of about `size` bytes, so that working memory does not follow the batch size."""
    lengths = pc.binary_length(texts).to_numpy().astype(np.int64) + 1
    _, starts = np.unique((lengths.cumsum() - lengths) // size, return_index=True)
    for start, end in pairwise([*starts, len(texts)]):
        yield texts[start:end].cast(pa.large_binary()).to_pylist()


def expand_counts(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """List `counts[i]` items for each owner i: the owner of every item, and its number there from 0."""
    owners = np.arange(counts.size).repeat(counts)
    return owners, np.arange(owners.size) - (counts.cumsum() - counts)[owners]
