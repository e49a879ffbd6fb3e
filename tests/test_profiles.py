"""Raw-table profiles on small made-up tables."""

from __future__ import annotations

from gridshare.operators.profiling import label_variants
from tests.golden import golden_raw


def test_label_variants(spark):
    # made-up rows: "Solar", "solar" and "Solar " are one label spelled three ways
    rows = [(1, "2024-01-01", "CISO", "SUN", "Solar", "Pacific", 1),
            (2, "2024-01-02", "CISO", "SUN", "solar", "Pacific", 1),
            (3, "2024-01-03", "CISO", "SUN", "Solar ", "Pacific", 1),
            (4, "2024-01-04", "CISO", "SUN", "Solar", "Pacific", 1),
            (5, "2024-01-01", "CISO", "WND", "Wind", "Pacific", 1),
            (6, "2024-01-01", "CISO", "NG", None, "Pacific", 1)]
    got = sorted(tuple(r) for r in label_variants(golden_raw(spark, rows)).collect())
    assert got == [("solar", "Solar", 2, 3), ("solar", "Solar ", 1, 3), ("solar", "solar", 1, 3)]


def test_zone_duplicate_share(raw):
    import datetime as dt

    from gridshare.operators.profiling import zone_duplicate_share

    got = {(r["month"], r["respondent"]): (r["keys"], r["multi_zone_keys"], r["share_pct"])
           for r in zone_duplicate_share(raw).collect()}
    assert got[(dt.date(2024, 1, 1), "CISO")] == (1, 1, 100.0)
    assert got[(dt.date(2024, 1, 1), "ERCO")] == (2, 0, 0.0)
    assert got[(None, "CISO")] == (1, 0, 0.0)
