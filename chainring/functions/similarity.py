"""Gestalt (Ratcliff-Obershelp) similarity, the scorer of the fuzzy matcher.

The ratio is 2M / (len(a) + len(b)), with M the characters matched by the
longest-common-block recursion of Python's difflib (argument order matters:
the probe comes first). It runs as an Arrow-batched pandas UDF, the only
Python step of entity resolution.

Within a batch, pairs are scored grouped by candidate so difflib's index of
the candidate is built once per candidate. A pair whose difflib upper bound
(`quick_ratio`, the shared-character count) is below `FLOOR` gets that bound
instead of the exact ratio: such pairs can never be reported, and the bound
is cheaper. Scores at or above `FLOOR` are always exact.
"""

from __future__ import annotations

from difflib import SequenceMatcher

import numpy as np
import pandas as pd
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

FLOOR = 0.40


def gestalt_ratio_py(a: str, b: str) -> float:
    return SequenceMatcher(None, a, b, autojunk=False).ratio()


def _batch_scorer(floor: float):
    """The batch scoring function, built as a closure so that Spark ships it to
    the Python workers by value (they need not import this package)."""
    def score(a: pd.Series, b: pd.Series) -> pd.Series:
        av, bv = a.to_numpy(dtype=object), b.to_numpy(dtype=object)
        out = np.empty(len(av), dtype="float64")
        order = sorted(range(len(bv)), key=lambda i: bv[i])
        sm, current = SequenceMatcher(None, autojunk=False), None
        for i in order:
            if bv[i] != current:
                current = bv[i]
                sm.set_seq2(current)
            sm.set_seq1(av[i])
            bound = sm.quick_ratio()
            out[i] = bound if bound < floor else sm.ratio()
        return pd.Series(out)
    return score


score_batch = _batch_scorer(FLOOR)
gestalt_ratio = F.pandas_udf(_batch_scorer(FLOOR), DoubleType())
