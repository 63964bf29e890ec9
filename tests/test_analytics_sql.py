"""Listing, ledger, scan, quality and analysis jobs agree with DuckDB SQL."""

import pytest

from runlens import jobs
from runlens.operators import analytics as A
from runlens.operators import quality as Q

from .compare import assert_same, duck


def test_pack_pairs_low_threshold(spark, sf001):
    assert_same(jobs.pack_pair_win_rate(spark, sf001, 1), duck(sf001), A.pack_pair_win_rate_sql(1))


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_field_type_violations(spark, folder):
    import os
    from .conftest import data_root
    d = os.path.join(data_root(), folder)
    assert_same(jobs.field_type_violations(spark, d), duck(d), Q.FIELD_TYPE_VIOLATIONS_SQL)
