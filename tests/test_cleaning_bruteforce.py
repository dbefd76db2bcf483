"""clean_listings against a plain-Python statement of the same rules, row by row.

The Python side uses Python's own string methods and ``re`` (Unicode white
space, word boundaries), which is exactly what the Spark expressions must
reproduce on the JVM.
"""

from __future__ import annotations

import os

import pytest
from listing_rules import cleaned_row

from inmoframe.plans import cards as card_jobs
from inmoframe.sources.tables import read_table


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_clean_listings_matches_python_rules(spark, data_root, folder):
    data_dir = os.path.join(data_root, folder)
    raw = read_table(spark, data_dir, "card_sightings").collect()
    expected = sorted((cleaned_row(c) for c in raw), key=repr)
    got = sorted((tuple(r) for r in card_jobs.clean_listings(spark, data_dir).collect()), key=repr)
    assert len(got) == len(expected)
    mismatches = [(g, e) for g, e in zip(got, expected) if g != e]
    assert not mismatches[:5]
