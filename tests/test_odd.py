"""Every query on whole tables completes on tables with NULLs, repeated rows and repeated keys.

The profile merge is the exception by design: those tables hold matching source ids with two
different rows of one priority, so it stops rather than choose.
"""

import pytest

from cutover.operators.merge import MergeError
from cutover.plans import profiles

from .test_plans import QUERIES

STOPS = {profiles.enrichment_merge, profiles.merge_fidelity_profiles, profiles.merge_source_conflicts}


@pytest.mark.parametrize("query", [q for q in QUERIES if q not in STOPS], ids=lambda f: f.__name__)
def test_query_completes_on_odd_tables(spark, odd_dir, query):
    assert query(spark, odd_dir).count() >= 0


@pytest.mark.parametrize("query", sorted(STOPS, key=lambda f: f.__name__), ids=lambda f: f.__name__)
def test_profile_merge_stops_on_ambiguous_keys(spark, odd_dir, query):
    with pytest.raises(MergeError):
        query(spark, odd_dir).collect()
