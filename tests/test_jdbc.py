"""Relational source checks that need no database."""

import pytest

from marketlens.sources.jdbc import read_history_range


@pytest.mark.parametrize("bad", ["2011-13-04", "03/05/2021", "2021-02-30", ""])
def test_malformed_bounds_fail_before_connecting(spark, bad):
    with pytest.raises(ValueError):
        read_history_range(spark, "jdbc:unreachable://nowhere/db", "bar_history", bad, "2021-03-05")
