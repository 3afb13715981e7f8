"""Runnable jobs: one function per job, each taking ``(spark, data_dir)``.

``data_dir`` is a folder holding the campaign tables as ``<name>.parquet``.
Jobs that must keep state (outboxes, receipts, reject tables, stream
checkpoints) write into a fresh run folder under the session's shared work
folder (see :mod:`bistroflow.session`) and return what they wrote, read
back.  Parameters that a job needs beyond its tables take the defaults
below; the operators themselves accept any value.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bistroflow.functions.text import is_blank
from bistroflow.functions.timeutil import end_of_utc_day
from bistroflow.operators import completions as cmp
from bistroflow.operators import contacts as ctc
from bistroflow.operators import delivery as dlv
from bistroflow.operators import dishes as dsh
from bistroflow.operators import message_owners as own
from bistroflow.operators import messages as msg
from bistroflow.operators import offers as off
from bistroflow.operators import outages as out
from bistroflow.operators import perks as prk
from bistroflow.operators import profiles as prof
from bistroflow.operators import rendering as rnd
from bistroflow.operators import reports as rpt
from bistroflow.operators import return_visits as ret
from bistroflow.operators import segment_history as sgh
from bistroflow.operators import segments as seg
from bistroflow.operators import send_plan as pln
from bistroflow.operators import targeting as tgt
from bistroflow.operators import visits as vis
from bistroflow.operators.pricing import apply_lapse_uplift, lookup_discount
from bistroflow.plans import delivery_requests as dreq
from bistroflow.plans import incremental as inc
from bistroflow.plans import model_campaign as mdl
from bistroflow.plans import rule_campaign as rule
from bistroflow.plans import upserts
from bistroflow.session import new_run_dir, prepare
from bistroflow.sources.profiles import PROFILE_COLUMNS, read_profiles as type_profiles
from bistroflow.sources.schemas import TABLES
from bistroflow.sources.tables import read_split, read_table, table_path, write_split
from bistroflow.streaming import deliveries as sdl
from bistroflow.streaming import offers as sof
from bistroflow.streaming import profiles as spf
from bistroflow.streaming import visits as svs
from bistroflow.streaming.io import latest_per_key, parquet_stream, read_table_log, use_rocksdb_state

# Default parameters of the runnable jobs.
AS_OF = dt.date(2025, 9, 30)
FROM_DATE = dt.date(2025, 3, 31)
LAPSED_AFTER = 30
RULE_CAMPAIGN_ID = "cmp-2025-10-autumn-menu"
MODEL_CAMPAIGN_ID = "cmp-2025-12-holiday"
DEFAULT_SENDER = "hello@bistro-one.example.com"
DEFAULT_BACKEND = "mock"
QUOTA_AS_OF = dt.datetime(2025, 12, 2, tzinfo=dt.timezone.utc)
WINBACK_CAMPAIGN_ID = "cmp-2025-02-winter-return"
PLAN_START = dt.datetime(2026, 1, 5, 8, tzinfo=dt.timezone.utc)
DATA_END = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)
HISTORY_END = dt.date(2025, 12, 31)
AUDIENCE_DATE = dt.date(2025, 12, 15)
FORECAST_DATE = dt.date(2025, 11, 30)
LATE_OFFER_SECONDS = 60
LATE_TICKET_HOURS = 24
TOP_K = 10
TOP_DISHES_K = 5
FREQUENT_SHARE = 0.01

KEY = ["object_key", "line_no"]


def _profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct landed lines typed once and written to the run folder.

    Later steps read typed columns instead of re-parsing JSON, and filters
    on validation results stop at this table instead of being pushed into
    the parsing expressions.
    """
    prepare(spark)
    run = new_run_dir(spark, "typed_profiles")
    type_profiles(read_table(spark, data_dir, "profile_docs")).write.parquet(run)
    return spark.read.parquet(run)


def _accepted_defaulted(spark: SparkSession, data_dir: str) -> DataFrame:
    validated = prof.validate_profiles(_profiles(spark, data_dir), prof.RULE_REQUIRED)
    return prof.fill_profile_defaults(validated.filter(F.col("accepted")))


# --- landed profiles and the rule path -------------------------------------


def read_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed profile lines with their parse errors, one row per distinct line."""
    return _profiles(spark, data_dir).select(*KEY, *PROFILE_COLUMNS, "parse_errors")


def validate_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted flag and sorted reasons per line for the model path's required
    fields; rejected lines are written to a reject table first."""
    validated = prof.validate_profiles(_profiles(spark, data_dir), prof.MODEL_REQUIRED)
    run = new_run_dir(spark, "validate_profiles")
    write_split(validated.select(*KEY, "accepted", "reasons", "payload"), run)
    accepted = read_split(spark, run, "accepted").withColumn("accepted", F.lit(True))
    rejected = read_split(spark, run, "rejected").withColumn("accepted", F.lit(False))
    return accepted.unionByName(rejected).select(*KEY, "accepted", "reasons")


def fill_profile_defaults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted rule-path lines with absent fields defaulted."""
    return _accepted_defaulted(spark, data_dir).select(*KEY, *PROFILE_COLUMNS)


def lookup_discount_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Base discount per accepted line from its segment."""
    return lookup_discount(_accepted_defaulted(spark, data_dir)).select(*KEY, "segment", "base_discount")


def apply_lapse_uplift_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Final rule discount per accepted line."""
    priced = apply_lapse_uplift(lookup_discount(_accepted_defaulted(spark, data_dir)))
    return priced.select(*KEY, "days_since_visit", "base_discount", "discount")


def render_segment_messages_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Template, subject and body per accepted line."""
    priced = apply_lapse_uplift(lookup_discount(_accepted_defaulted(spark, data_dir)))
    return rnd.render_segment_messages(rnd.extract_first_name(priced)).select(*KEY, "template", "subject", "body")


def _rule_run(spark: SparkSession, data_dir: str) -> str:
    """Price every distinct line once and write it, partitioned by acceptance.

    The accepted partition is the messages table and the rejected partition
    the reject table, so one pass over the input feeds both.
    """
    parsed = _profiles(spark, data_dir)
    validated = prof.validate_profiles(parsed, prof.RULE_REQUIRED)
    raw = validated.withColumn("to_email", F.col("email")).withColumn("customer_name", F.col("name"))
    rendered = rule.price_and_render(prof.fill_profile_defaults(raw))
    run = new_run_dir(spark, "rule_campaign")
    write_split(
        rendered.select(*rule.RULE_OUTPUT, "landed_at", "email", "name", "reasons", "payload", "accepted"), run
    )
    return run


def rule_campaign(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rule-priced offers for every valid landed profile line (invalid lines
    are quarantined with their reasons in the same run)."""
    run = _rule_run(spark, data_dir)
    return read_split(spark, run, "accepted").select(*rule.RULE_OUTPUT)


def encode_offer_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Status 200 and JSON body per accepted landed line."""
    parsed = _profiles(spark, data_dir)
    offers, _ = rule.rule_offers(parsed)
    return rule.encode_offer_responses(offers, KEY)


def rule_messages(spark: SparkSession, data_dir: str, campaign_id: str) -> DataFrame:
    """One keyed message per customer of a rule campaign."""
    offers, _ = rule.rule_offers(_profiles(spark, data_dir))
    return msg.project_messages(offers, campaign_id)


def project_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """One keyed message per customer for the default rule campaign."""
    return rule_messages(spark, data_dir, RULE_CAMPAIGN_ID)


def write_outbox(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the rule campaign's messages to an outbox and read them back."""
    outbox = new_run_dir(spark, "outbox")
    msg.write_outbox(rule_messages(spark, data_dir, RULE_CAMPAIGN_ID), outbox)
    return msg.read_outbox(spark, outbox, RULE_CAMPAIGN_ID)


def reject_reasons_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rejected lines per reason for the rule and model paths."""
    return prof.reject_reasons_summary(_profiles(spark, data_dir))


def conflicting_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers whose accepted lines disagree across exports."""
    return prof.conflicting_profiles(prof.validate_profiles(_profiles(spark, data_dir), prof.RULE_REQUIRED))


# --- point-of-sale contacts, tickets and profiles ---------------------------


def _t(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return read_table(spark, data_dir, name)


def upsert_contacts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge all contact versions into a fresh contacts snapshot; live rows."""
    out = new_run_dir(spark, "contacts")
    return upserts.upsert_contacts(spark, _t(spark, data_dir, "contacts"), out)


def upsert_tickets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge all ticket versions into a fresh tickets snapshot."""
    out = new_run_dir(spark, "tickets")
    return upserts.upsert_tickets(spark, _t(spark, data_dir, "tickets"), out)


def contact_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validity-dated contact versions: the versions saved up to the default
    as-of date form the history table, and the later ones are merged into it."""
    run = new_run_dir(spark, "contact_history")
    contacts = _t(spark, data_dir, "contacts")
    cut = F.lit(end_of_utc_day(AS_OF))
    upserts.merge_contact_history(None, contacts.filter(F.col("updated_at") < cut)).write.parquet(f"{run}/history-1")
    first = spark.read.parquet(f"{run}/history-1")
    upserts.merge_contact_history(first, contacts.filter(F.col("updated_at") >= cut)).write.parquet(f"{run}/history-2")
    return spark.read.parquet(f"{run}/history-2").select(*upserts.HISTORY_COLUMNS)


def extract_first_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """First word of every contact version's display name."""
    return ctc.first_names(_t(spark, data_dir, "contacts"))


def shared_address_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Addresses shared by several current contacts."""
    return ctc.shared_addresses(ctc.current_contacts(_t(spark, data_dir, "contacts")))


def household_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Households of current contacts linked by address or phone."""
    return ctc.household_groups(ctc.current_contacts(_t(spark, data_dir, "contacts")), new_run_dir(spark, "households"))


def visit_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Visit count and recency per contact as of the default date."""
    return vis.visit_stats(vis.visits(_t(spark, data_dir, "tickets"), AS_OF), AS_OF).select(
        "contact_id", "visit_count", "last_visit", F.col("days_since_visit").cast("int")
    )


def favorite_dish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Favourite dish per contact as of the default date."""
    return dsh.favorite_dish(
        vis.visits(_t(spark, data_dir, "tickets"), AS_OF), _t(spark, data_dir, "ticket_lines"), _t(spark, data_dir, "dishes")
    )


def assign_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segment per current contact as of the default date."""
    return seg.assign_segments(_t(spark, data_dir, "contacts"), _t(spark, data_dir, "tickets"), AS_OF, LAPSED_AFTER)


def _profiles_table(spark: SparkSession, data_dir: str, as_of: dt.date, run: str) -> DataFrame:
    profiles = seg.build_profiles(
        _t(spark, data_dir, "contacts"),
        _t(spark, data_dir, "tickets"),
        _t(spark, data_dir, "ticket_lines"),
        _t(spark, data_dir, "dishes"),
        as_of,
        LAPSED_AFTER,
    )
    path = f"{run}/profiles/as_of={as_of.isoformat()}"
    profiles.write.parquet(path)
    return spark.read.parquet(path)


def build_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the campaign profile table as of the default date; read it back."""
    return _profiles_table(spark, data_dir, AS_OF, new_run_dir(spark, "build_profiles"))


def _pos_offers(spark: SparkSession, data_dir: str) -> DataFrame:
    run = new_run_dir(spark, "pos_offer_campaign")
    profiles = _profiles_table(spark, data_dir, AS_OF, run)
    checked = profiles.withColumn("accepted", ~is_blank(F.col("name")))
    defaulted = prof.fill_profile_defaults(checked)
    rendered = rule.price_and_render(defaulted)
    out = f"{run}/messages"
    write_split(
        rendered.select(
            "customer_id", "segment", "discount", "first_name", "subject", "body", "days_since_visit", "name", "accepted"
        ),
        out,
    )
    return read_split(spark, out, "accepted")


def pos_offer_campaign(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rule offers for every current contact from point-of-sale profiles."""
    return _pos_offers(spark, data_dir).select("customer_id", "segment", "discount", "first_name", "subject", "body")


def segment_offer_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Contacts per segment, lapse flag and discount of the point-of-sale campaign."""
    offers = _pos_offers(spark, data_dir)
    return (
        offers.groupBy("segment", (F.col("days_since_visit") > 60).alias("lapsed"), "discount")
        .agg(F.count("*").alias("customers"))
    )


def segment_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segment moves of contacts between the two default dates."""
    contacts, tickets = _t(spark, data_dir, "contacts"), _t(spark, data_dir, "tickets")
    before = seg.assign_segments(contacts, tickets, FROM_DATE, LAPSED_AFTER)
    after = seg.assign_segments(contacts, tickets, AS_OF, LAPSED_AFTER)
    return seg.segment_transitions(before, after)


def _segment_history(spark: SparkSession, data_dir: str) -> DataFrame:
    path = new_run_dir(spark, "segment_history")
    visit_rows = vis.visits(_t(spark, data_dir, "tickets"), HISTORY_END)
    sgh.segment_history(_t(spark, data_dir, "contacts"), visit_rows, HISTORY_END, LAPSED_AFTER).write.parquet(path)
    return spark.read.parquet(path)


def segment_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """From which day to which each contact was new, loyal or lapsed."""
    return _segment_history(spark, data_dir)


def lapsed_winback_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return visits after the default win-back campaign, with and without a message."""
    return sgh.lapsed_winback_effect(
        _segment_history(spark, data_dir), vis.visits(_t(spark, data_dir, "tickets")), _t(spark, data_dir, "send_attempts"),
        WINBACK_CAMPAIGN_ID, DATA_END,
    )


def predict_return_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each diner's chance of coming back within 30 days of the default date."""
    visit_rows = vis.visits(_t(spark, data_dir, "tickets"), FORECAST_DATE)
    return ret.predict_return_visits(visit_rows, FORECAST_DATE, new_run_dir(spark, "return_visits"))


def perk_offers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Perk of every current contact, from the dishes it ordered up to the audience date."""
    tables = [_t(spark, data_dir, name) for name in ("contacts", "tickets", "ticket_lines", "dishes")]
    return prk.perk_offers(*tables, AUDIENCE_DATE)


def approx_recency_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recency percentiles per segment as of the default date."""
    return seg.recency_quantiles(
        seg.assign_segments(_t(spark, data_dir, "contacts"), _t(spark, data_dir, "tickets"), AS_OF, LAPSED_AFTER)
    )


def dish_popularity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Completed visits, units and diners per dish name."""
    return dsh.dish_popularity(
        vis.completed_tickets(_t(spark, data_dir, "tickets")), _t(spark, data_dir, "ticket_lines"), _t(spark, data_dir, "dishes")
    )


def dish_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dishes ordered on the same visits, with their lift over chance."""
    counts = new_run_dir(spark, "dish_pairs")
    completed = vis.completed_tickets(_t(spark, data_dir, "tickets"))
    dsh.dish_pair_counts(completed, _t(spark, data_dir, "ticket_lines"), _t(spark, data_dir, "dishes")).write.parquet(counts)
    return dsh.dish_pairs(spark.read.parquet(counts))


def approx_dish_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact lines and estimated distinct diners per dish name."""
    return dsh.approx_dish_reach(
        vis.visits(_t(spark, data_dir, "tickets")), _t(spark, data_dir, "ticket_lines"), _t(spark, data_dir, "dishes")
    )


def approx_frequent_dishes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dish names holding at least the default share of ordered lines."""
    return dsh.frequent_dishes(_t(spark, data_dir, "ticket_lines"), _t(spark, data_dir, "dishes"), FREQUENT_SHARE)


def top_dishes_per_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top dish names per segment as of the default date."""
    contacts, tickets = _t(spark, data_dir, "contacts"), _t(spark, data_dir, "tickets")
    segments = seg.assign_segments(contacts, tickets, AS_OF, LAPSED_AFTER)
    return dsh.top_dishes_per_segment(
        segments, vis.visits(tickets, AS_OF), _t(spark, data_dir, "ticket_lines"), _t(spark, data_dir, "dishes"), TOP_DISHES_K
    )


def lapsed_high_value_contacts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top lapsed contacts by lifetime spend per home location as of the default date."""
    return tgt.lapsed_high_value_contacts(_t(spark, data_dir, "contacts"), _t(spark, data_dir, "tickets"), AS_OF)


def ticket_ingest_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Late-arriving ticket rows per closing day and location."""
    return vis.ticket_ingest_lag(_t(spark, data_dir, "tickets"), LATE_TICKET_HOURS)


# --- delivery attempts, requests and senders ------------------------------------


def format_text_receipts(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-sentence receipt and status per recorded attempt."""
    return dlv.format_text_receipts(_t(spark, data_dir, "send_attempts"))


def format_structured_receipts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Structured receipt per recorded attempt."""
    return dlv.format_structured_receipts(_t(spark, data_dir, "send_attempts"))


def campaign_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Receipt counts per campaign."""
    return rpt.campaign_summary(_t(spark, data_dir, "send_attempts"))


def latest_delivery_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current delivery state per message."""
    return rpt.latest_delivery_status(_t(spark, data_dir, "send_attempts"))


def retry_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages an explicit retry run should resend (failed ones only)."""
    return rpt.retry_candidates(_t(spark, data_dir, "send_attempts"), include_logged=False)


def daily_delivery_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attempts per day, backend and status."""
    return rpt.daily_delivery_volume(_t(spark, data_dir, "send_attempts"))


def top_delivery_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Most frequent error texts per backend."""
    return rpt.top_delivery_errors(_t(spark, data_dir, "send_attempts"), TOP_K)


def unverified_sender_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """SES failures caused by unverified sender addresses, per sender."""
    return rpt.unverified_sender_failures(_t(spark, data_dir, "send_attempts"))


def peak_send_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-second send peaks against configured rates."""
    return rpt.peak_send_rate(_t(spark, data_dir, "send_attempts"), _t(spark, data_dir, "senders"))


def quota_breaches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sends that pushed a sender past its 24-hour quota."""
    return rpt.quota_breaches(_t(spark, data_dir, "send_attempts"), _t(spark, data_dir, "senders"))


def sender_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Periods in which a sender's messages kept failing, and what is still unsent since."""
    return out.sender_outages(_t(spark, data_dir, "send_attempts"))


def sender_quota_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sends in the 24 hours before the default instant, per configured sender."""
    return rpt.sender_quota_usage(_t(spark, data_dir, "send_attempts"), _t(spark, data_dir, "senders"), QUOTA_AS_OF)


def sender_send_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sender and time for every message of the default win-back campaign."""
    outbox = new_run_dir(spark, "send_plan_outbox")
    msg.write_outbox(rule_messages(spark, data_dir, WINBACK_CAMPAIGN_ID), outbox)
    addressed = msg.read_outbox(spark, outbox, WINBACK_CAMPAIGN_ID).filter("to_email is not null")
    return pln.sender_send_plan(addressed, _t(spark, data_dir, "senders"), PLAN_START)


def resolve_backend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sender and effective backend per send request."""
    return dlv.resolve_backend(_t(spark, data_dir, "send_requests"), _t(spark, data_dir, "senders"), DEFAULT_SENDER, DEFAULT_BACKEND)


def sender_readiness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readiness and fix hint of each request's sender."""
    return dlv.sender_readiness(_t(spark, data_dir, "send_requests"), _t(spark, data_dir, "senders"), DEFAULT_SENDER, DEFAULT_BACKEND)


def route_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route per distinct delivery request."""
    return dlv.route_requests(_t(spark, data_dir, "send_requests")).select("request_id", "route", "missing", "message")


def answer_status_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sender status answer per status request."""
    return rpt.answer_status_requests(
        _t(spark, data_dir, "send_requests"),
        _t(spark, data_dir, "senders"),
        _t(spark, data_dir, "send_attempts"),
        DEFAULT_SENDER,
        DEFAULT_BACKEND,
    )


def undelivered_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requested messages without any recorded attempt."""
    return rpt.undelivered_messages(_t(spark, data_dir, "send_requests"), _t(spark, data_dir, "send_attempts"))


def messages_per_address(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inboxes receiving several messages in one campaign."""
    return rpt.messages_per_address(_t(spark, data_dir, "send_requests"))


def approx_distinct_recipients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Send requests and estimated distinct recipients per campaign."""
    return rpt.approx_distinct_recipients(_t(spark, data_dir, "send_requests"))


def handle_delivery_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route and deliver all requests through the logging transport."""
    run = new_run_dir(spark, "delivery_requests")
    return dreq.handle_delivery_requests(
        spark,
        _t(spark, data_dir, "send_requests"),
        _t(spark, data_dir, "senders"),
        run,
        f"{run}/receipts",
        DEFAULT_SENDER,
        DEFAULT_BACKEND,
    ).select(*dreq.RESULT_COLUMNS)


def deliver_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deliver the rule campaign's messages without a transport (logged)."""
    run = new_run_dir(spark, "deliver_messages")
    messages = rule_messages(spark, data_dir, RULE_CAMPAIGN_ID)
    receipts = dlv.deliver_messages(spark, messages, f"{run}/receipts")
    return receipts.select(*dlv.RECEIPT_COLUMNS)


def _owners(spark: SparkSession, messages: DataFrame, contacts: DataFrame) -> DataFrame:
    return own.update_owners(spark, new_run_dir(spark, "message_owners"), messages, contacts)


def contact_reachability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each current contact's address is usable, and its messages to front desks."""
    current = ctc.current_contacts(_t(spark, data_dir, "contacts"), columns=["email"])
    requests = _t(spark, data_dir, "send_requests")
    return own.contact_reachability(current, requests, _owners(spark, requests, current))


def campaign_audience(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which contacts a campaign on the default date would write to."""
    contacts, attempts = _t(spark, data_dir, "contacts"), _t(spark, data_dir, "send_attempts")
    emails = ctc.current_contacts(contacts, AUDIENCE_DATE, ["email"]).select("contact_id", "email")
    segments = seg.assign_segments(contacts, _t(spark, data_dir, "tickets"), AUDIENCE_DATE, LAPSED_AFTER)
    people = segments.select("contact_id", "segment").join(emails, "contact_id")
    return own.campaign_audience(people, attempts, _owners(spark, attempts, contacts), AUDIENCE_DATE)


def campaign_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Visits and spend that followed each campaign's messages within 30 days."""
    visit_rows = vis.visits(_t(spark, data_dir, "tickets"), extra=("total_cents",))
    attempts = _t(spark, data_dir, "send_attempts")
    return own.campaign_revenue(visit_rows, attempts, _owners(spark, own.sent_messages(attempts), visit_rows))


# --- model replies -------------------------------------------------------------------


def parse_completions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Kind, subject, body and discount per recorded model reply."""
    prepare(spark)
    return cmp.parse_replies(_t(spark, data_dir, "completions")).select(
        "attempt_id", "kind", "subject", "body", "discount_text", "discount"
    )


def latest_completions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The reply that counts per campaign and contact, classified."""
    prepare(spark)
    return cmp.latest_replies(_t(spark, data_dir, "completions")).select(
        "campaign_id", "contact_id", "attempt_id", "attempts", "kind", "usable"
    )


def completion_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Usable replies per campaign against the prompt's asks."""
    prepare(spark)
    return cmp.completion_quality_report(_t(spark, data_dir, "completions"))


def completion_latency_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Model call latency percentiles per campaign."""
    return cmp.completion_latency_quantiles(_t(spark, data_dir, "completions"))


def session_id_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Session ids shared by different contacts."""
    return cmp.session_id_collisions(_t(spark, data_dir, "completions"))


def campaign_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drafting-to-delivery funnel per campaign."""
    prepare(spark)
    return rpt.campaign_funnel(cmp.latest_replies(_t(spark, data_dir, "completions")), _t(spark, data_dir, "send_attempts"))


def model_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """The latest accepted line of each customer a model-written message is for."""
    chosen, _ = mdl.model_customers(_profiles(spark, data_dir))
    return chosen


def build_prompts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Model request per accepted model-path customer."""
    return cmp.build_prompts(model_customers(spark, data_dir))


def model_campaign(spark: SparkSession, data_dir: str) -> DataFrame:
    """Model-written campaign over recorded replies, delivered through the
    logging transport."""
    run = new_run_dir(spark, "model_campaign")
    out = mdl.run_model_campaign(
        spark, _profiles(spark, data_dir), _t(spark, data_dir, "completions"), MODEL_CAMPAIGN_ID, run
    )
    return out["messages"]


def render_fallback_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fallback message per customer whose reply failed or was unusable."""
    drafted = mdl.draft_messages(model_customers(spark, data_dir), _t(spark, data_dir, "completions"), MODEL_CAMPAIGN_ID)
    return drafted.filter(F.col("origin") == "fallback").select("customer_id", "subject", "body", "discount")


def model_vs_rule_discount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Model discount against rule discount for the same customers."""
    return mdl.model_vs_rule_discount(model_customers(spark, data_dir), _t(spark, data_dir, "completions"), MODEL_CAMPAIGN_ID)


# --- offer events -------------------------------------------------------------------------


def parse_offer_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed customer profile per distinct offer event."""
    prepare(spark)
    return off.parse_offer_events(off.distinct_events(_t(spark, data_dir, "offer_events"))).select(*off.profile_output())


def offer_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Responses for valid offer events; invalid ones go to a reject table."""
    prepare(spark)
    run = new_run_dir(spark, "offer_responses")
    parsed = off.parse_offer_events(off.distinct_events(_t(spark, data_dir, "offer_events")))
    validated = prof.validate_profiles(parsed, prof.RULE_REQUIRED)
    rendered = rule.price_and_render(prof.fill_profile_defaults(validated))
    answered = rendered.withColumn("status_code", F.lit(200)).withColumn("response_body", rule.offer_response_body())
    write_split(answered.select(*off.RESPONSE_COLUMNS, "reasons", "input_text", "accepted"), run)
    return read_split(spark, run, "accepted").select(*off.RESPONSE_COLUMNS)


def late_offer_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Offer events that arrived more than a minute late."""
    return off.late_offer_events(_t(spark, data_dir, "offer_events"), LATE_OFFER_SECONDS)


# --- continuous jobs (run until caught up, then read back) --------------------------


REFRESH_RUNS = 4


def table_stream(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """The table ``name``, a file or a folder of files, as a stream.

    The path is a pattern, since a stream takes no plain path of a single file.
    """
    prepare(spark)
    use_rocksdb_state(spark)
    return parquet_stream(spark, table_path(data_dir, f"{{{name}}}"), TABLES[name], glob="*")


def ingest_profile_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed profile lines ingested from the landed stream."""
    run = new_run_dir(spark, "ingest_profile_files")
    spf.ingest_profile_files(table_stream(spark, data_dir, "profile_docs"), run, f"{run}/_checkpoint")
    return read_table_log(spark, f"{run}/profiles", spf.TYPED_SCHEMA).select(*KEY, *PROFILE_COLUMNS, "parse_errors")


def stream_rule_campaign(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rule offers for landed lines, computed as they stream in."""
    run = new_run_dir(spark, "stream_rule_campaign")
    spf.stream_rule_campaign(table_stream(spark, data_dir, "profile_docs"), run, f"{run}/_checkpoint")
    messages = read_table_log(spark, f"{run}/messages", f"{spf.RULE_SCHEMA}, outcome string")
    return messages.filter(F.col("outcome") == "accepted").select(*rule.RULE_OUTPUT)


def stream_offers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Offer responses computed from the event stream."""
    run = new_run_dir(spark, "stream_offers")
    sof.stream_offers(table_stream(spark, data_dir, "offer_events"), run, f"{run}/_checkpoint")
    responses = read_table_log(spark, f"{run}/responses", f"{sof.RESPONSE_SCHEMA}, outcome string")
    return responses.filter(F.col("outcome") == "accepted").select(*off.RESPONSE_COLUMNS)


def offer_volume_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly answered-offer counts by discount from the event stream."""
    run = new_run_dir(spark, "offer_volume_by_hour")
    sof.offer_volume_by_hour(table_stream(spark, data_dir, "offer_events"), run, f"{run}/_checkpoint")
    return sof.current_hourly_volume(read_table_log(spark, f"{run}/volume", sof.VOLUME_SCHEMA))


def dedupe_send_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each delivery request once, from the request stream."""
    run = new_run_dir(spark, "dedupe_send_requests")
    sdl.dedupe_send_requests(table_stream(spark, data_dir, "send_requests"), run, f"{run}/_checkpoint")
    return read_table_log(spark, f"{run}/requests", TABLES["send_requests"]).select(*_t(spark, data_dir, "send_requests").columns)


def stream_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delivery outcomes from the request stream, one delivery per message key."""
    run = new_run_dir(spark, "stream_deliveries")
    sdl.stream_deliveries(
        spark,
        table_stream(spark, data_dir, "send_requests"),
        _t(spark, data_dir, "senders"),
        run,
        f"{run}/_checkpoint",
        DEFAULT_SENDER,
        DEFAULT_BACKEND,
    )
    return read_table_log(spark, f"{run}/outcomes", sdl.OUTCOME_SCHEMA).select(*dreq.RESULT_COLUMNS)


def stream_campaign_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Receipt counts per campaign kept current from the attempt stream."""
    run = new_run_dir(spark, "stream_campaign_summary")
    sdl.stream_campaign_summary(table_stream(spark, data_dir, "send_attempts"), run, f"{run}/_checkpoint")
    per_message = latest_per_key(
        read_table_log(spark, f"{run}/messages", sdl.MESSAGE_STATE_SCHEMA), ["campaign_id", "message_key"]
    )
    return sdl.summarize_messages(per_message)


def stream_sender_quota(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sent counts per sender over sliding 24-hour windows from the attempt stream."""
    run = new_run_dir(spark, "stream_sender_quota")
    sdl.stream_sender_quota(table_stream(spark, data_dir, "send_attempts"), run, f"{run}/_checkpoint")
    log = read_table_log(spark, f"{run}/quota", sdl.QUOTA_SCHEMA)
    return latest_per_key(log, ["sender_email", "window_start"]).select("sender_email", "window_start", "window_end", "sent")


def stream_visit_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Visit statistics per contact maintained from the ticket stream."""
    run = new_run_dir(spark, "stream_visit_stats")
    svs.stream_visit_stats(spark, table_stream(spark, data_dir, "tickets"), run, f"{run}/_checkpoint")
    return svs.current_visit_stats(spark, run)


def refresh_profiles_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profiles as of the default date, built by successive incremental runs
    that each consume one slice of ingestion time."""
    run = new_run_dir(spark, "refresh_profiles")
    contacts, tickets = _t(spark, data_dir, "contacts"), _t(spark, data_dir, "tickets")
    span = tickets.agg(F.min("ingested_at").alias("lo"), F.max("ingested_at").alias("hi")).first()
    c_hi = contacts.agg(F.max("updated_at").alias("hi")).first()["hi"]
    known = [t for t in (span["lo"], span["hi"], c_hi) if t is not None] or [dt.datetime(1970, 1, 1)]
    lo, hi = min(known), max(known)
    step = (hi - lo) / REFRESH_RUNS
    for i in range(1, REFRESH_RUNS + 1):
        until = hi if i == REFRESH_RUNS else lo + step * i
        inc.refresh_profiles(
            spark, run, i, contacts, tickets, _t(spark, data_dir, "ticket_lines"), _t(spark, data_dir, "dishes"),
            until, AS_OF, LAPSED_AFTER,
        )
    return inc.current_profiles(spark, run)
