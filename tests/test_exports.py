"""Round trips of the published outputs and header normalisation."""

from __future__ import annotations

import datetime as dt

import pytest

from panelcast.operators.ingest import normalize_columns

# Made-up region names chosen to stress CSV quoting.
AWKWARD = ['Port "Quoted", 001', "O'Neil Bay", "Ångström, Ville", "Trailing ", "plain", ""]


def test_headers_are_trimmed_and_total_preferred(spark):
    raw = spark.createDataFrame([("A", "2024-01-05", "1", "2", "x")],
                                "` State ` string, `Date` string, `Total ` string, `Sales` string, `Category` string")
    out = normalize_columns(raw)
    assert out.columns == ["state", "sale_date", "total"]
    assert out.first().total == "1"
    only_sales = normalize_columns(raw.drop("Total "))
    assert only_sales.first().total == "2"
    with pytest.raises(ValueError):
        normalize_columns(raw.drop("Date"))
