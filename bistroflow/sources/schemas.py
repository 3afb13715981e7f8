"""Fixed schemas of the campaign tables (streams never infer a schema)."""

CONTACTS = (
    "contact_id bigint, version bigint, updated_at timestamp, display_name string, given_name string, "
    "family_name string, email string, phone string, home_location string, is_deleted boolean"
)
TICKETS = (
    "ticket_id bigint, version bigint, contact_id bigint, location_code string, source string, state string, "
    "opened_at timestamp, closed_at timestamp, total_cents bigint, ingested_at timestamp"
)
TICKET_LINES = (
    "ticket_id bigint, line_no int, dish_id bigint, item_name string, quantity int, unit_price_cents bigint, "
    "modifiers array<string>, note string"
)
DISHES = "dish_id bigint, dish_name string, category string, price_cents bigint, active boolean, added_on date"
PROFILE_DOCS = "object_key string, line_no int, landed_at timestamp, payload string"
OFFER_EVENTS = "event_id bigint, event_time timestamp, received_at timestamp, channel string, input_text string"
COMPLETIONS = (
    "attempt_id bigint, campaign_id string, contact_id bigint, session_id string, requested_at timestamp, "
    "completion string, error string, latency_ms int"
)
SEND_REQUESTS = (
    "request_id bigint, message_key string, campaign_id string, requested_at timestamp, action string, "
    "to_email string, customer_name string, subject string, body string, sender_email string"
)
SEND_ATTEMPTS = (
    "attempt_id bigint, message_key string, campaign_id string, customer_name string, sender_email string, "
    "requested_backend string, backend string, attempted_at timestamp, accepted boolean, "
    "provider_message_id string, error string"
)
SENDERS = (
    "sender_email string, backend string, sender_verified boolean, smtp_configured boolean, "
    "max_24_hour double, max_send_rate double"
)

TABLES = {
    "contacts": CONTACTS,
    "tickets": TICKETS,
    "ticket_lines": TICKET_LINES,
    "dishes": DISHES,
    "profile_docs": PROFILE_DOCS,
    "offer_events": OFFER_EVENTS,
    "completions": COMPLETIONS,
    "send_requests": SEND_REQUESTS,
    "send_attempts": SEND_ATTEMPTS,
    "senders": SENDERS,
}
