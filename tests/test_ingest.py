"""The written ingest (one aggregation for table and quarantine) equals the direct plans."""

import os
import tempfile

import pytest

from hedonic.sources import ingest


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_written_ingest_matches_direct_plans(spark, data_root, folder):
    data_dir = os.path.join(data_root, folder)
    out_dir = tempfile.mkdtemp(prefix="ingest-")
    current = ingest.ingest_flat_sales_to(spark, data_dir, out_dir)
    direct = ingest.load_current_sales(spark, data_dir)
    assert current.count() == direct.count()
    assert current.exceptAll(direct).isEmpty() and direct.exceptAll(current).isEmpty()
    quarantine = ingest.read_quarantine(spark, out_dir)
    expected = ingest.quarantined_sales(ingest.read_table(spark, data_dir, "flat_sales"))
    assert quarantine.exceptAll(expected).isEmpty() and expected.exceptAll(quarantine).isEmpty()
    # A rerun into the same folder replaces, never doubles.
    again = ingest.ingest_flat_sales_to(spark, data_dir, out_dir)
    assert again.count() == direct.count()


def test_only_asked_columns_are_read(spark, sf_small):
    every = ingest.load_current_sales(spark, sf_small)
    few = ingest.load_current_sales(spark, sf_small, ["latitude"])
    assert few.columns == ["row_id", "month", "latitude", "reported_at", "sale_year", "sale_month"]
    assert "street_name" not in few._jdf.queryExecution().executedPlan().toString()
    assert sorted(few.collect(), key=lambda r: r.row_id) == sorted(every.select(*few.columns).collect(), key=lambda r: r.row_id)
