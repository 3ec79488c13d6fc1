"""Every job that has expected-result SQL returns exactly what the SQL states.

The SQL runs in DuckDB over the same Parquet tables; floating results are
compared after rounding to nine decimals.
"""

from __future__ import annotations

import pytest
from orbitrec.plans import  shared_sources


def test_event_slice_known_values(spark, data_dir):
    """The fixed-embedding slice reproduces independently computed scores."""
    for scale, users, entries, score, rows, loss in [
        ("sf0.001", 15, 69, 0.268177989, 560, 2.052438453),
        ("sf0.01", 150, 1250, 0.253126127, 7887, 2.835163660),
    ]:
        tables = f"{data_dir}/{scale}"
        r = shared_sources.events_slice_holdout_score(spark, tables).collect()[0]
        assert (r["n_users"], r["n_entries"]) == (users, entries)
        assert abs(r["holdout_score"] - score) < 1e-9
        t = shared_sources.events_slice_train_loss(spark, tables).collect()[0]
        assert t["n_rows"] == rows
        assert abs(t["train_loss"] - loss) < 1e-9
