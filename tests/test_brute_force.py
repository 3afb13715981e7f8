"""Profile-path jobs against a plain-Python implementation over whole tables."""

from __future__ import annotations

import json
from collections import defaultdict

import pandas as pd
import pytest

from bistroflow import jobs
from tests.compare import normalized_rows
from tests.conftest import data_dir
from tests.test_json_typing import INTEGER, WS, python_typing

FOLDERS = ("sf0.001", "odd")
MODEL_REQUIRED = ["customer_id", "name", "email", "favorite_dish", "days_since_visit"]
TEMPLATES = {
    "re-engagement": (
        "win-back",
        "We miss your {dish}, {first}!",
        "Hi {first},\n\nIt's been {days} days since you enjoyed our {dish}. Come back for {discount}% off! We've missed you.\n\nSee you soon!",
    ),
    "loyal": (
        "vip",
        "VIP {discount}% off for {first} \U0001f389",
        "Hi {first},\n\nAs a loyal customer with {visits} visits, enjoy {discount}% off your next {dish}!\n\nThank you for being awesome!",
    ),
}
GROUP = (
    "group",
    "Come back soon, {first}!",
    "Hi {first},\n\nWe loved serving you! Bring friends and get {discount}% off your group's meal.\n\nHope to see you again!",
)


def reasons_of(typed: dict, errors: list[str], required: list[str]) -> list[str]:
    out = list(errors)
    name = typed["name"]
    if name is not None and not name.split():
        out.append("blank_name")
    for field in required:
        if typed[field] is None and "not_object" not in errors and f"bad_type:{field}" not in errors:
            out.append(f"missing:{field}")
    return sorted(out)


def priced(typed: dict) -> dict:
    p = dict(typed)
    p["segment"] = p["segment"] if p["segment"] is not None else "new_customer"
    p["days_since_visit"] = p["days_since_visit"] if p["days_since_visit"] is not None else 0
    p["name"] = p["name"] if p["name"] is not None else "Valued Customer"
    p["favorite_dish"] = p["favorite_dish"] if p["favorite_dish"] is not None else "your favorite dish"
    p["visit_count"] = p["visit_count"] if p["visit_count"] is not None else 0
    base = {"re-engagement": 25, "loyal": 20, "new_customer": 30}.get(p["segment"], 20)
    discount = min(base + 5, 30) if p["days_since_visit"] > 60 else base
    first = p["name"].split()[0]
    template, subject, body = TEMPLATES.get(p["segment"], GROUP)
    values = {"first": first, "dish": p["favorite_dish"], "days": p["days_since_visit"], "visits": p["visit_count"], "discount": discount}
    p.update(base_discount=base, discount=discount, first_name=first, template=template,
             subject=subject.format(**values), body=body.format(**values))
    return p


def lines(folder: str) -> list[dict]:
    frame = pd.read_parquet(f"{data_dir(folder)}/profile_docs.parquet").drop_duplicates(["object_key", "line_no"])
    out = []
    for rec in frame.to_dict("records"):
        typed, errors = python_typing(rec["payload"])
        out.append({"object_key": rec["object_key"], "line_no": int(rec["line_no"]), "landed_at": rec["landed_at"],
                    "typed": typed, "errors": errors})
    return out


def spark_result(df, columns):
    return normalized_rows([r.asDict() for r in df.collect()], columns)


def expected(rows, columns):
    return normalized_rows(rows, columns)


@pytest.mark.parametrize("folder", FOLDERS)
def test_rule_path_jobs(spark, folder):
    path = data_dir(folder)
    accepted = []
    for line in lines(folder):
        if reasons_of(line["typed"], line["errors"], []):
            continue
        p = priced(line["typed"])
        accepted.append({**p, "object_key": line["object_key"], "line_no": line["line_no"], "landed_at": line["landed_at"],
                         "to_email": line["typed"]["email"], "customer_name": line["typed"]["name"]})
    checks = {
        jobs.rule_campaign: ["object_key", "line_no", "customer_id", "to_email", "customer_name", "segment", "discount", "subject", "body"],
        jobs.fill_profile_defaults: ["object_key", "line_no", "customer_id", "name", "email", "favorite_dish", "days_since_visit", "visit_count", "segment"],
        jobs.lookup_discount_job: ["object_key", "line_no", "segment", "base_discount"],
        jobs.apply_lapse_uplift_job: ["object_key", "line_no", "days_since_visit", "base_discount", "discount"],
        jobs.render_segment_messages_job: ["object_key", "line_no", "template", "subject", "body"],
    }
    for job, columns in checks.items():
        got = spark_result(job(spark, path), columns)
        assert got == expected(accepted, columns), job.__name__
    responses = {(r["object_key"], r["line_no"]): json.loads(r["response_body"]) for r in jobs.encode_offer_responses(spark, path).collect()}
    assert responses == {(a["object_key"], a["line_no"]): {"subject": a["subject"], "body": a["body"], "discount": str(a["discount"])} for a in accepted}


@pytest.mark.parametrize("folder", FOLDERS)
def test_validation_and_reject_summary(spark, folder):
    path = data_dir(folder)
    all_lines = lines(folder)
    rows = [{"object_key": l["object_key"], "line_no": l["line_no"],
             "reasons": reasons_of(l["typed"], l["errors"], MODEL_REQUIRED)} for l in all_lines]
    for r in rows:
        r["accepted"] = not r["reasons"]
    columns = ["object_key", "line_no", "accepted", "reasons"]
    assert spark_result(jobs.validate_profiles(spark, path), columns) == expected(rows, columns)

    summary = []
    for name, required in (("rule", []), ("model", MODEL_REQUIRED)):
        per_reason = defaultdict(int)
        rejected = 0
        for l in all_lines:
            reasons = reasons_of(l["typed"], l["errors"], required)
            rejected += bool(reasons)
            for reason in set(reasons):
                per_reason[reason] += 1
        summary += [{"path": name, "reason": k, "lines": v, "rejected_lines": rejected} for k, v in per_reason.items()]
    columns = ["path", "reason", "lines", "rejected_lines"]
    assert spark_result(jobs.reject_reasons_summary(spark, path), columns) == expected(summary, columns)


@pytest.mark.parametrize("folder", FOLDERS)
def test_project_messages_and_conflicts(spark, folder):
    import hashlib

    path = data_dir(folder)
    best: dict[int, dict] = {}
    variants: dict[int, dict] = defaultdict(lambda: {"lines": set(), "variants": set(), "segments": set()})
    for line in lines(folder):
        typed = line["typed"]
        if reasons_of(typed, line["errors"], []) or typed["customer_id"] is None:
            continue
        cid = typed["customer_id"]
        order = (line["landed_at"], line["object_key"], line["line_no"])
        if cid not in best or order > best[cid]["order"]:
            best[cid] = {"order": order, "p": priced(typed), "email": typed["email"]}
        v = variants[cid]
        v["lines"].add((line["object_key"], line["line_no"]))
        v["variants"].add(tuple(typed[f] for f in ("name", "email", "favorite_dish", "days_since_visit", "visit_count", "segment")))
        if typed["segment"] is not None:
            v["segments"].add(typed["segment"])
    campaign = jobs.RULE_CAMPAIGN_ID
    messages = [
        {"campaign_id": campaign, "customer_id": cid, "to_email": b["email"], "customer_name": b["p"]["name"],
         "subject": b["p"]["subject"], "body": b["p"]["body"], "discount": b["p"]["discount"], "origin": "rule",
         "message_key": hashlib.sha256(json.dumps({"campaign_id": campaign, "customer_id": cid}, separators=(",", ":")).encode()).hexdigest()}
        for cid, b in best.items()
    ]
    columns = ["campaign_id", "message_key", "customer_id", "to_email", "customer_name", "subject", "body", "discount", "origin"]
    assert spark_result(jobs.project_messages(spark, path), columns) == expected(messages, columns)

    conflicts = [
        {"customer_id": cid, "lines": len(v["lines"]), "variants": len(v["variants"]), "segments": sorted(v["segments"])}
        for cid, v in variants.items() if len(v["variants"]) > 1
    ]
    columns = ["customer_id", "lines", "variants", "segments"]
    assert spark_result(jobs.conflicting_profiles(spark, path), columns) == expected(conflicts, columns)


@pytest.mark.parametrize("folder", FOLDERS)
def test_offer_responses(spark, folder):
    frame = pd.read_parquet(f"{data_dir(folder)}/offer_events.parquet").drop_duplicates(["event_id"])
    want = {}
    for rec in frame.to_dict("records"):
        text = rec["input_text"] if rec["input_text"] is not None else "{}"
        try:
            outer = json.loads(text)
        except ValueError:
            continue
        if not isinstance(outer, dict):
            continue
        customer = outer.get("customer")
        if customer is not None and not isinstance(customer, dict):
            continue
        typed, errors = python_typing(json.dumps(customer or {}))
        if reasons_of(typed, errors, []):
            continue
        p = priced(typed)
        want[int(rec["event_id"])] = ({"subject": p["subject"], "body": p["body"], "discount": str(p["discount"])}, p["discount"])
    got = {r["event_id"]: (json.loads(r["response_body"]), r["discount"]) for r in jobs.offer_responses(spark, data_dir(folder)).collect()}
    assert got == want


def reply_of(completion, error):
    """(kind, reply dict) the way the message writer reads a recorded reply."""
    if error is not None:
        return "error", None
    if completion is None:
        return "empty", {}
    try:
        obj = json.loads(completion)
    except ValueError:
        return "invalid", None
    return ("object", obj) if isinstance(obj, dict) else ("invalid", None)


def integer_discount(value):
    """Integer value of a reply's discount: a JSON integer or integer text, else None."""
    if isinstance(value, bool) or value is None:
        return None
    if isinstance(value, str):
        text = value.strip(WS)
        value = int(text) if INTEGER.match(text) else None
    if isinstance(value, int) and -(2**31) <= value < 2**31:
        return value
    return None


def discount_text(value):
    if value is None:
        return None
    if isinstance(value, str):
        return value
    return json.dumps(value)


@pytest.mark.parametrize("folder", FOLDERS)
def test_model_campaign_messages(spark, folder):
    import hashlib

    path = data_dir(folder)
    campaign = jobs.MODEL_CAMPAIGN_ID
    chosen: dict[int, dict] = {}
    for line in lines(folder):
        typed = line["typed"]
        if reasons_of(typed, line["errors"], MODEL_REQUIRED):
            continue
        order = (line["landed_at"], line["object_key"], line["line_no"])
        cid = typed["customer_id"]
        if cid not in chosen or order > chosen[cid]["order"]:
            chosen[cid] = {"order": order, "p": typed}
    replies = pd.read_parquet(f"{path}/completions.parquet")
    replies = replies[replies["campaign_id"] == campaign].sort_values(["requested_at", "attempt_id"])
    latest = {int(r["contact_id"]): r for r in replies.to_dict("records")}
    rows = []
    for cid, c in chosen.items():
        p = c["p"]
        first = p["name"].split()[0]
        r = latest.get(cid)
        kind, reply = ("missing", None) if r is None else reply_of(r["completion"], r["error"])
        if kind in ("object", "empty"):
            subject = reply.get("subject") if isinstance(reply.get("subject"), str) else None
            body = reply.get("body") if isinstance(reply.get("body"), str) else None
            text = discount_text(reply.get("discount"))
            d_text = text if text is not None else "20"
            origin = "model" if subject is not None and body is not None else "model_default"
            subject = subject if subject is not None else f"Special offer for {first}!"
            body = body if body is not None else f"Hi {first}, enjoy {d_text}% off your next {p['favorite_dish']}!"
            discount = 20 if text is None else integer_discount(reply.get("discount"))
        else:
            origin, discount = "fallback", 20
            subject = f"We miss you, {first}!"
            body = (f"Hi {first},\n\nIt's been {p['days_since_visit']} days since you enjoyed our {p['favorite_dish']}. "
                    "Come back for 20% off!\n\nSee you soon!")
        key = hashlib.sha256(json.dumps({"campaign_id": campaign, "customer_id": cid}, separators=(",", ":")).encode()).hexdigest()
        rows.append({"customer_id": cid, "message_key": key, "to_email": p["email"], "customer_name": p["name"],
                     "subject": subject, "body": body, "discount": discount, "origin": origin, "status": "logged"})
    columns = ["customer_id", "message_key", "to_email", "customer_name", "subject", "body", "discount", "origin", "status"]
    assert spark_result(jobs.model_campaign(spark, path), columns) == expected(rows, columns)
