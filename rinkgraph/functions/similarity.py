"""Token-sorted name similarity.

``token_sort`` runs on the JVM (split on white space, sort, join with one
space).  The longest common subsequence has no built-in, so ``lcs_length`` is
an Arrow-batched pandas UDF that runs the dynamic program for a whole batch of
pairs at once with NumPy, in chunks of similar length to keep padding small.
"""

from __future__ import annotations

import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from rinkgraph.functions.text import WS, col, strip_ws

_CHUNK = 4096


def token_sort(c: Column | str) -> Column:
    """Whitespace tokens sorted ascending and joined with one space."""
    t = strip_ws(col(c))
    tokens = F.filter(F.split(t, f"{WS}+"), lambda x: x != "")
    return F.array_join(F.array_sort(tokens), " ")


def _codes(strings: list[str], width: int) -> np.ndarray:
    out = np.full((len(strings), width), -1, dtype=np.int32)
    for i, s in enumerate(strings):
        if s:
            out[i, : len(s)] = np.frombuffer(s.encode("utf-32-le"), dtype=np.uint32)
    return out


def lcs_lengths(a: list[str], b: list[str]) -> np.ndarray:
    """Longest-common-subsequence length of each pair (a[i], b[i])."""
    n = len(a)
    result = np.zeros(n, dtype=np.int64)
    la = np.fromiter((len(x) for x in a), dtype=np.int64, count=n)
    lb = np.fromiter((len(x) for x in b), dtype=np.int64, count=n)
    order = np.argsort(np.maximum(la, lb), kind="stable")
    for start in range(0, n, _CHUNK):
        idx = order[start:start + _CHUNK]
        wa, wb = int(la[idx].max(initial=0)), int(lb[idx].max(initial=0))
        if wa == 0 or wb == 0:
            continue
        A = _codes([a[i] for i in idx], wa)
        B = _codes([b[i] for i in idx], wb)
        prev = np.zeros((len(idx), wb + 1), dtype=np.int32)
        for i in range(wa):
            cur = np.zeros_like(prev)
            ai = A[:, i:i + 1]
            match = (B == ai) & (ai >= 0)
            for j in range(wb):
                cur[:, j + 1] = np.where(match[:, j], prev[:, j] + 1, np.maximum(prev[:, j + 1], cur[:, j]))
            prev = cur
        # Padding never matches, so the last cell is the LCS of the real strings.
        result[idx] = prev[:, wb]
    return result


def _lcs_batch(a: pd.Series, b: pd.Series) -> pd.Series:
    return pd.Series(lcs_lengths(a.fillna("").tolist(), b.fillna("").tolist()))


# Ship this module's code with the UDF, so executors need no installed copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

lcs_length = F.pandas_udf(_lcs_batch, LongType())


def text_ratio(a: Column | str, b: Column | str) -> Column:
    """200 * LCS / (len a + len b) of two texts (0 when both empty)."""
    a, b = col(a), col(b)
    total = F.length(a) + F.length(b)
    return F.when(total > 0, F.lit(200.0) * lcs_length(a, b) / total).otherwise(F.lit(0.0))


def may_reach(a: str, b: str, threshold: float) -> Column:
    """Whether lengths and edit distance of two text columns leave room for a ``text_ratio`` of ``threshold``."""
    la, lb = F.length(a), F.length(b)
    bound = F.lit(200.0) * F.least(la, lb) / (la + lb)
    # An edit distance, which replaces letters too, is never above the number of letters inserted or deleted.
    near = F.expr(f"levenshtein({a}, {b}, cast({1 - threshold / 100} * (length({a}) + length({b})) + 1e-9 as int)) >= 0")
    return (bound >= F.lit(threshold)) & near


def sorted_token_ratio(a: Column | str, b: Column | str) -> Column:
    """``text_ratio`` of the token-sorted texts."""
    return text_ratio(token_sort(a), token_sort(b))
