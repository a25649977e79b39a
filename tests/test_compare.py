"""Row-by-row comparison operators against brute-force multiset arithmetic."""

from __future__ import annotations

from collections import Counter

import pytest

from sightline.operators import compare
from tests.conftest import sorted_rows

A = [(1, "x"), (1, "x"), (2, "y"), (3, None), (4, "z")]
B = [(1, "x"), (3, None), (3, None), (5, "w")]
SCHEMA = "k bigint, v string"


def _dfs(spark):
    return spark.createDataFrame(A, SCHEMA), spark.createDataFrame(B, "k2 bigint, v2 string")


def test_except_distinct(spark):
    a, b = _dfs(spark)
    assert sorted_rows(compare.except_distinct(a, b).collect()) == sorted_rows(set(A) - set(B))


def test_subtract_rows_keeps_copies(spark):
    a, b = _dfs(spark)
    expected = [r for r in A if r not in set(B)]
    assert sorted_rows(compare.subtract_rows(a, b).collect()) == sorted_rows(expected)


def test_reconcile_reports_count_differences(spark):
    a, b = _dfs(spark)
    ca, cb = Counter(A), Counter(B)
    expected = [(*k, ca[k], cb[k]) for k in set(A) | set(B) if ca[k] != cb[k]]
    assert sorted_rows(compare.reconcile(a, b).collect()) == sorted_rows(expected)
    compare.assert_reconciled(a, a.orderBy("k"))


def test_symmetric_difference_count(spark):
    a, b = _dfs(spark)
    assert compare.symmetric_difference_count(a, b).first()[0] == len(set(A) ^ set(B))


def test_assert_reconciled_raises_on_any_difference(spark):
    a, b = _dfs(spark)
    for other in (b, a.dropDuplicates(), a.selectExpr("k", "coalesce(v, 'n') AS v")):
        with pytest.raises(AssertionError):
            compare.assert_reconciled(a, other)
