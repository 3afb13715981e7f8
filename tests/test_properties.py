"""Property tests over generated profile lines (random, made up for the test)."""

from __future__ import annotations

import datetime as dt
import json

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from bistroflow.plans.rule_campaign import rule_offers
from bistroflow.sources.profiles import read_profiles
from bistroflow.sources.schemas import PROFILE_DOCS

LANDED = dt.datetime(2025, 8, 23, tzinfo=dt.timezone.utc)
SEGMENTS = ["re-engagement", "loyal", "new_customer", "Loyal", "", "vip", " loyal"]
NAME_CHARS = st.sampled_from(list("AnnLeeZoëŁukasz-'%{}") + [" ", "\t", "\xa0", " ", "\x1c", "　"])

profile = st.fixed_dictionaries(
    {},
    optional={
        "name": st.one_of(st.none(), st.text(NAME_CHARS, max_size=12)),
        "segment": st.one_of(st.none(), st.sampled_from(SEGMENTS)),
        "days_since_visit": st.one_of(st.none(), st.integers(-5, 400), st.sampled_from([60, 61, "61", " 45 ", "x", 60.5])),
        "visit_count": st.one_of(st.none(), st.integers(-2, 50)),
        "favorite_dish": st.one_of(st.none(), st.text(NAME_CHARS, max_size=8)),
        "customer_id": st.one_of(st.none(), st.integers(1, 10**12)),
    },
)


@settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(profile, min_size=1, max_size=40))
def test_rule_offers_laws(spark, profiles):
    payloads = [json.dumps(p) for p in profiles]
    docs = spark.createDataFrame([("k", i + 1, LANDED, p) for i, p in enumerate(payloads)], PROFILE_DOCS)
    offers, rejected = rule_offers(read_profiles(docs.repartition(3)))
    rows = offers.collect()
    assert len(rows) + rejected.count() == len(payloads)
    by_line = {r["line_no"]: r for r in rows}
    for line_no, p in enumerate(profiles, start=1):
        if line_no not in by_line:
            continue
        r = by_line[line_no]
        assert r["discount"] in (20, 25, 30)
        name = p.get("name") or "Valued Customer"
        first = name.split()[0]
        assert first in r["subject"] and r["body"].startswith(f"Hi {first},")
    again, _ = rule_offers(read_profiles(docs.coalesce(1)))
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, rows))
