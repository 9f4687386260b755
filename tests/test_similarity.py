"""The batched scorer against difflib: exact at or above the floor, a bound below it."""

from __future__ import annotations

from difflib import SequenceMatcher

import pandas as pd
from hypothesis import given, settings
from hypothesis import strategies as st

from chainring.functions.similarity import FLOOR, score_batch

TEXT = st.text(alphabet="abcde fgé", min_size=0, max_size=12)


@settings(max_examples=300, deadline=None)
@given(st.lists(st.tuples(TEXT, TEXT), min_size=1, max_size=20))
def test_scores_match_difflib(pairs):
    a = pd.Series([p for p, _ in pairs])
    b = pd.Series([v for _, v in pairs])
    got = score_batch(a, b).tolist()
    for (p, v), s in zip(pairs, got):
        exact = SequenceMatcher(None, p, v).ratio()
        if exact >= FLOOR or s >= FLOOR:
            assert s == exact
        else:
            assert exact <= s < FLOOR
