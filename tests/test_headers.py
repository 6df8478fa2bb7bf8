"""Header normalisation and resolution cases."""

from __future__ import annotations

import pytest

from wasteline.operators import headers as H


def _resolve(spark, *layouts):
    rows = [(i, f"landing/pickups/f{i}.xlsx", list(h)) for i, h in enumerate(layouts)]
    raw = spark.createDataFrame(rows, "file_id bigint, source string, raw_headers array<string>")
    from pyspark.sql import functions as F

    headers = raw.select("file_id", "source", F.transform("raw_headers", H.normalize_header).alias("headers"))
    return H.resolved_names(H.combined_header_list(headers))


def test_exact_after_normalising(spark):
    names = _resolve(spark, [" SERVICE  Date ", "Site Name", "material class", "Weight (LBS)"])
    assert names == {"service_date": "service date", "site_name": "site name",
                     "material_class": "material class", "weight": "weight (lbs)"}


def test_short_names_are_contained(spark):
    names = _resolve(spark, ["Date", "Site", "Class", "Weight"])
    assert names == {"service_date": "date", "site_name": "site", "material_class": "class", "weight": "weight"}


def test_first_loose_match_wins(spark):
    names = _resolve(spark, ["Service Date", "Site Name", "Material Class", "Net Weight (lbs)", "Gross Weight (lbs)"])
    assert names["weight"] == "net weight (lbs)"


def test_exact_match_beats_earlier_loose_match(spark):
    names = _resolve(spark, ["Date", "Site Name", "Material Class", "Weight (lbs)"], ["Service Date"])
    assert names["service_date"] == "service date"


@pytest.mark.parametrize("bad", ["service_date", "Weight (kg)"])
def test_unresolved_target_lists_headers(spark, bad):
    layout = ["Service Date", "Site Name", "Material Class", "Weight (lbs)"]
    layout = [bad if h.lower().startswith(bad.lower()[:6]) else h for h in layout]
    with pytest.raises(H.HeaderResolutionError, match="headers found"):
        _resolve(spark, layout)
