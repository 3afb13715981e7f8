"""Rule pricing and rendering on hand-built profile lines.

The profiles and payloads (including the broken ones) are made up for the
tests.
"""

from __future__ import annotations

import contextlib
import datetime as dt
import io
import json

import pytest
from bistroflow.plans.rule_campaign import encode_offer_responses, rule_offers
from bistroflow.sources.profiles import read_profiles
from bistroflow.sources.schemas import PROFILE_DOCS

LANDED = dt.datetime(2025, 8, 23, 6, 0, tzinfo=dt.timezone.utc)


def docs(spark, payloads):
    rows = [("export-1.jsonl", i + 1, LANDED, p) for i, p in enumerate(payloads)]
    return spark.createDataFrame(rows, PROFILE_DOCS)


def offers_by_line(spark, payloads):
    offers, rejected = rule_offers(read_profiles(docs(spark, payloads)))
    got = {r["line_no"]: r.asDict() for r in offers.collect()}
    bad = {r["line_no"]: list(r["reasons"]) for r in rejected.collect()}
    return got, bad


RULE_TEXTS = {
    "re-engagement": (
        "We miss your Fig Tart, {first}!",
        "Hi {first},\n\nIt's been {days} days since you enjoyed our Fig Tart. "
        "Come back for {discount}% off! We've missed you.\n\nSee you soon!",
    ),
    "loyal": (
        "VIP {discount}% off for {first} \U0001f389",
        "Hi {first},\n\nAs a loyal customer with 4 visits, enjoy {discount}% off your next Fig Tart!"
        "\n\nThank you for being awesome!",
    ),
    "anything else": (
        "Come back soon, {first}!",
        "Hi {first},\n\nWe loved serving you! Bring friends and get {discount}% off your group's meal.\n\nHope to see you again!",
    ),
}


def test_every_rule_gives_its_message_on_both_sides_of_the_lapse_limit(spark):
    base = {"re-engagement": 25, "loyal": 20, "new_customer": 30, "wedding party": 20}
    cases = [(segment, days) for segment in base for days in (60, 61)]
    payloads = [
        json.dumps({"name": f"Guest{i} Test", "email": f"guest{i}@example.com", "favorite_dish": "Fig Tart",
                    "days_since_visit": days, "visit_count": 4, "segment": segment})
        for i, (segment, days) in enumerate(cases)
    ]
    got, bad = offers_by_line(spark, payloads)
    assert not bad and len(got) == len(cases)
    for i, (segment, days) in enumerate(cases):
        offer = got[i + 1]
        discount = min(base[segment] + (5 if days > 60 else 0), 30)
        subject, body = (t.format(first=f"Guest{i}", days=days, discount=discount) for t in RULE_TEXTS.get(segment, RULE_TEXTS["anything else"]))
        assert (offer["discount"], offer["subject"], offer["body"]) == (discount, subject, body)


@pytest.mark.parametrize(
    "profile, discount, template_start",
    [
        ({"segment": "re-engagement", "days_since_visit": 60}, 25, "We miss your"),
        ({"segment": "re-engagement", "days_since_visit": 61}, 30, "We miss your"),
        ({"segment": "loyal", "days_since_visit": 60}, 20, "VIP"),
        ({"segment": "loyal", "days_since_visit": 61}, 25, "VIP"),
        ({"segment": "loyal"}, 20, "VIP"),
        ({"segment": "loyal", "days_since_visit": -1}, 20, "VIP"),
        ({"segment": "new_customer", "days_since_visit": 61}, 30, "Come back soon"),
        ({"days_since_visit": 0}, 30, "Come back soon"),
        ({"segment": "Loyal", "days_since_visit": 0}, 20, "Come back soon"),
        ({"segment": "", "days_since_visit": 0}, 20, "Come back soon"),
        ({"segment": "other", "days_since_visit": 61}, 25, "Come back soon"),
        ({"segment": None, "days_since_visit": 0}, 30, "Come back soon"),
        ({"segment": "loyal", "days_since_visit": " 61 "}, 25, "VIP"),
    ],
)
def test_discount_edges(spark, profile, discount, template_start):
    got, bad = offers_by_line(spark, [json.dumps({"name": "Ann Lee", **profile})])
    assert not bad
    assert got[1]["discount"] == discount
    assert got[1]["subject"].startswith(template_start)


@pytest.mark.parametrize(
    "name, first",
    [
        ("  Ann   Lee", "Ann"),
        ("Ann\tLee", "Ann"),
        ("Ann Lee", "Ann"),
        ("Ann Lee", "Ann"),
        ("Ann\x1cLee", "Ann"),
        ("Mary-Jo O'Neil", "Mary-Jo"),
        ("100% {x}", "100%"),
        ("Łukasz Nowak", "Łukasz"),
        (None, "Valued"),
    ],
)
def test_first_names(spark, name, first):
    payload = json.dumps({"segment": "new_customer"} | ({} if name is None else {"name": name}))
    got, bad = offers_by_line(spark, [payload])
    assert not bad
    assert got[1]["subject"] == f"Come back soon, {first}!"


@pytest.mark.parametrize("name", ["", "   ", " \t"])
def test_blank_names_are_rejected(spark, name):
    got, bad = offers_by_line(spark, [json.dumps({"name": name})])
    assert not got
    assert bad[1] == ["blank_name"]


@pytest.mark.parametrize(
    "payload, reasons",
    [
        ("oops", ["not_object"]),
        ("[]", ["not_object"]),
        ("5", ["not_object"]),
        ("null", ["not_object"]),
        ("", ["not_object"]),
        ("{'name': 'x'}", ["not_object"]),
        ('{"name": "Ann"} trailing', ["not_object"]),
        ('{"days_since_visit": "x"}', ["bad_type:days_since_visit"]),
        ('{"days_since_visit": 45.5}', ["bad_type:days_since_visit"]),
        ('{"days_since_visit": true}', ["bad_type:days_since_visit"]),
        ('{"visit_count": 99999999999}', ["bad_type:visit_count"]),
        ('{"name": 5, "segment": ["x"]}', ["bad_type:name", "bad_type:segment"]),
        ('{"name": "  ", "customer_id": "abc"}', ["bad_type:customer_id", "blank_name"]),
    ],
)
def test_invalid_lines_are_quarantined_with_reasons(spark, payload, reasons):
    got, bad = offers_by_line(spark, [payload])
    assert not got
    assert bad[1] == reasons


def test_integer_text_and_raw_values(spark):
    payload = '{"customer_id": " 42 ", "name": "Zoë", "email": " Z@Example.com ", "days_since_visit": "45", "segment": "re-engagement"}'
    got, bad = offers_by_line(spark, [payload])
    assert not bad
    row = got[1]
    assert row["customer_id"] == 42
    assert row["to_email"] == " Z@Example.com "
    assert row["customer_name"] == "Zoë"
    assert row["subject"] == "We miss your your favorite dish, Zoë!"


def test_accepted_plus_rejected_equals_distinct_lines(spark):
    payloads = ['{"name": "A"}', "oops", '{"name": " "}', '{"segment": "loyal"}', '{"days_since_visit": "x"}']
    frame = docs(spark, payloads)
    doubled = frame.unionByName(frame)
    offers, rejected = rule_offers(read_profiles(doubled))
    assert offers.count() + rejected.count() == len(payloads)


def test_responses_round_trip_through_json(spark):
    payload = json.dumps({"name": "Ann Lee", "segment": "loyal", "days_since_visit": 61, "favorite_dish": "Pho \U0001f35c"})
    offers, _ = rule_offers(read_profiles(docs(spark, [payload])))
    row = encode_offer_responses(offers, ["line_no"]).first()
    assert row["status_code"] == 200
    body = json.loads(row["response_body"])
    assert set(body) == {"subject", "body", "discount"}
    assert body["discount"] == "25"
    assert body["subject"] == "VIP 25% off for Ann \U0001f389"
    assert "0 visits" in body["body"] and "Pho \U0001f35c" in body["body"]


def test_pricing_and_rendering_stay_in_the_jvm(spark):
    frame = docs(spark, ['{"name": "A"}'])
    offers, _ = rule_offers(read_profiles(frame))
    buffer = io.StringIO()
    with contextlib.redirect_stdout(buffer):
        offers.select("subject", "body", "discount").explain()
    plan = buffer.getvalue()
    assert "Python" not in plan and "ArrowEval" not in plan
