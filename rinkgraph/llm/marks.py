"""A filter of one size for any number of keys, for tasks that must find a few rows among many.

Keys fall into 2**22 buckets and the filter knows which ones are taken.  A task
that finds a row's bucket free can skip the row; the others may still be wrong
ones, so an exact join follows.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rinkgraph.llm.common import passing_shuffles

BUCKETS = 1 << 22


def key_bucket(*columns: str) -> Column:
    return F.pmod(F.xxhash64(*columns), F.lit(BUCKETS)).cast("int")


def taken_buckets(buckets: DataFrame) -> np.ndarray:
    """Which buckets occur in a one-column table; at most BUCKETS rows reach the driver."""
    taken = np.zeros(BUCKETS, bool)
    with passing_shuffles(buckets.sparkSession):
        taken[buckets.distinct().toArrow().column(0).to_numpy()] = True
    return taken
