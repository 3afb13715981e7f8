"""Model reply classification and the model campaign's message rules.

The model replies, errors and the customer below are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import json

import pytest
from bistroflow.plans.model_campaign import draft_messages, model_customers
from bistroflow.sources.profiles import read_profiles
from bistroflow.sources.schemas import COMPLETIONS, PROFILE_DOCS

T0 = dt.datetime(2025, 12, 1, 9, 0, tzinfo=dt.timezone.utc)
# Of no known segment and just past the lapse limit, so no discount rule gives 20%.
GUEST = {
    "customer_id": 31, "name": "Quill", "email": "quill@example.com", "favorite_dish": "Leek Dumplings",
    "days_since_visit": 61, "visit_count": 9, "segment": "wedding party",
}
FALLBACK_BODY = (
    "Hi Quill,\n\nIt's been 61 days since you enjoyed our Leek Dumplings. Come back for 20% off!\n\nSee you soon!"
)


def completions(spark, rows):
    full = [(i + 1, "cmp-test", 31, "email-Quill", T0 + dt.timedelta(minutes=i), c, e, 100) for i, (c, e) in enumerate(rows)]
    return spark.createDataFrame(full, COMPLETIONS)


def chosen_mira(spark):
    frame = spark.createDataFrame([("k", 1, T0, json.dumps(GUEST))], PROFILE_DOCS)
    chosen, _ = model_customers(read_profiles(frame))
    return chosen


@pytest.mark.parametrize(
    "completion, error, origin, subject, body, discount",
    [
        ('{"subject":"S","body":"B","discount":"15"}', None, "model", "S", "B", 15),
        ('{"subject":"S","body":"B","discount":90}', None, "model", "S", "B", 90),
        ('{"subject":"S","discount":15}', None, "model_default", "S", "Hi Quill, enjoy 15% off your next Leek Dumplings!", 15),
        ('{"subject":"S","discount":"20%"}', None, "model_default", "S", "Hi Quill, enjoy 20%% off your next Leek Dumplings!", None),
        ('{"body":""}', None, "model_default", "Special offer for Quill!", "", 20),
        ("{}", None, "model_default", "Special offer for Quill!", "Hi Quill, enjoy 20% off your next Leek Dumplings!", 20),
        (None, None, "model_default", "Special offer for Quill!", "Hi Quill, enjoy 20% off your next Leek Dumplings!", 20),
        ("[]", None, "fallback", "We miss you, Quill!", FALLBACK_BODY, 20),
        ('{"subject":"x"} bye', None, "fallback", "We miss you, Quill!", FALLBACK_BODY, 20),
        (None, "AccessDenied", "fallback", "We miss you, Quill!", FALLBACK_BODY, 20),
    ],
)
def test_model_messages(spark, completion, error, origin, subject, body, discount):
    msg = draft_messages(chosen_mira(spark), completions(spark, [(completion, error)]), "cmp-test").first()
    assert (msg["origin"], msg["subject"], msg["body"], msg["discount"]) == (origin, subject, body, discount)


def test_customer_without_reply_falls_back(spark):
    msg = draft_messages(chosen_mira(spark), completions(spark, []).limit(0), "cmp-test").first()
    assert msg["origin"] == "fallback" and msg["discount"] == 20


def test_model_path_requires_fields(spark):
    lines = [json.dumps({k: v for k, v in GUEST.items() if k != "favorite_dish"}), json.dumps(GUEST | {"name": " "})]
    frame = spark.createDataFrame([("k", i + 1, T0, p) for i, p in enumerate(lines)], PROFILE_DOCS)
    chosen, rejected = model_customers(read_profiles(frame))
    assert chosen.count() == 0
    assert sorted(tuple(r["reasons"]) for r in rejected.collect()) == [("blank_name",), ("missing:favorite_dish",)]


class FlakyGenerator:
    """Fails for one customer, answers the others (made up for the test)."""

    def complete(self, request):
        if request["customer_id"] == 2:
            raise RuntimeError("model unavailable")
        return json.dumps({"subject": "hi", "body": "b", "discount": "10"})


def test_model_campaign_rerun_sends_nothing_twice(spark, scratch):
    from bistroflow.plans.model_campaign import run_model_campaign
    from bistroflow.sources.tables import read_table
    from tests.conftest import data_dir

    path = data_dir("sf0.001")
    parsed = read_profiles(read_table(spark, path, "profile_docs"))
    replies = read_table(spark, path, "completions")
    first = run_model_campaign(spark, parsed, replies, "cmp-2025-12-holiday", scratch)
    messages = first["messages"].count()
    summary = first["summary"].first()
    assert summary["attempted"] == messages == summary["logged"] and summary["sent"] == summary["failed"] == 0
    second = run_model_campaign(spark, parsed, replies, "cmp-2025-12-holiday", scratch)
    assert second["receipts"].count() == messages
    assert second["summary"].first()["attempted"] == messages
    assert second["rejected"].count() > 0
