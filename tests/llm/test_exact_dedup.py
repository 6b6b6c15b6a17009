import hashlib
import re

import pytest
from pyspark.sql import functions as F
from texts import table

from rinkgraph.llm.exact_dedup import drop_exact_duplicates, duplicate_groups

ROWS = [(5, "a  b"), (3, "a\tb"), (9, "a b"), (1, None), (2, ""), (4, "a b "), (None, "a b"), (7, "é" * 5000), (8, "é" * 5000), (6, "c"), (6, "c")]


def norm(text):
    return re.sub(r"[\x20\x09-\x0D]+", " ", text or "")


# The second digest puts many texts under one hash, so only the comparison of bytes tells them apart.
@pytest.mark.parametrize("digest", [F.md5, lambda c: F.substring(F.md5(c), 1, 1), lambda c: F.lit("same")])
def test_groups_match_brute_force(spark, digest):
    got = duplicate_groups(table(spark, ROWS), digest=digest).collect()
    assert len(got) == len(ROWS)
    want = []
    for i, text in ROWS:
        same = [j for j, t in ROWS if norm(t) == norm(text)]
        want.append((i, min(j for j in same if j is not None), len(same), hashlib.sha256(norm(text).encode()).hexdigest()))
    order = lambda r: (r[0] is None, r[0] or 0)
    assert sorted(((r.doc_id, r.keep_id, r.group_size, r.text_sha256) for r in got), key=order) == sorted(want, key=order)
    assert sorted(r.doc_id for r in got if r.kept) == [1, 3, 4, 6, 7]


def test_rows_that_stay_keep_their_columns(spark):
    docs = table(spark, ROWS)
    left = drop_exact_duplicates(docs)
    assert left.columns == docs.columns
    assert sorted(r.doc_id for r in left.collect()) == [1, 3, 4, 6, 7]
    assert duplicate_groups(docs.limit(0)).count() == 0
