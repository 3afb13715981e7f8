"""Wording and status of delivery outcomes.

A recorded attempt names the backend that handled it and whether a provider
accepted it.  Two receipt formats are produced, each with its own wording:
a one-sentence text receipt for logs and campaign reports, and a structured
receipt (success flag, message or error, fix hint) for callers that act on
the result.  Status is ``sent``, ``logged`` (nothing reached a provider) or
``failed``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from bistroflow.functions.text import render_template

SENT, LOGGED, FAILED = "sent", "logged", "failed"

# Fix hints and messages of the structured receipt and sender status.
SES_UNVERIFIED_ERROR = "Email address not verified in SES"
SES_RECEIPT_FIX = "Run: aws ses verify-email-identity --email-address {sender}"
SES_STATUS_FIX = "Verify sender: aws ses verify-email-identity --email-address {sender}"
SMTP_RECEIPT_ERROR = "SMTP_PASSWORD not set"
SMTP_RECEIPT_FIX = "Add SMTP_PASSWORD to your environment variables"
SMTP_STATUS_FIX = "Set SMTP_PASSWORD environment variable"


def _text(value: Column) -> Column:
    """A value as Python's f-string would print it (NULL prints as None)."""
    return F.coalesce(value.cast("string"), F.lit("None"))


def delivery_status(backend: Column, accepted: Column) -> Column:
    """``sent``, ``logged`` or ``failed`` for a recorded attempt."""
    return (
        F.when(backend == "mock", F.lit(LOGGED))
        .when(backend.isin("ses", "agentcore"), F.when(accepted, F.lit(SENT)).otherwise(F.lit(FAILED)))
        .when(
            backend == "smtp",
            F.when(accepted.isNull(), F.lit(LOGGED))
            .when(accepted, F.lit(SENT))
            .otherwise(F.lit(FAILED)),
        )
        .otherwise(F.lit(FAILED))
    )


def text_receipt(
    backend: Column, accepted: Column, name: Column, message_id: Column, error: Column, requested_backend: Column
) -> Column:
    """The one-sentence receipt of the text sender."""
    n = _text(name)
    failed = F.concat(F.lit("Failed to send email: "), _text(error))
    return (
        F.when(backend == "mock", F.concat(F.lit("Email sent to "), n))
        .when(
            backend == "ses",
            F.when(accepted, F.concat(F.lit("Email sent to "), n, F.lit(" - ID: "), _text(message_id))).otherwise(failed),
        )
        .when(
            backend == "smtp",
            F.when(accepted.isNull(), F.concat(F.lit("Email logged for "), n, F.lit(" (SMTP not configured)")))
            .when(accepted, F.concat(F.lit("Email sent to "), n, F.lit(" via SMTP")))
            .otherwise(F.concat(F.lit("SMTP error: "), _text(error))),
        )
        .when(
            backend == "agentcore",
            F.when(accepted, F.concat(F.lit("Email sent to "), n, F.lit(" via AgentCore"))).otherwise(
                F.concat(F.lit("Failed to send email: "), F.coalesce(error, F.lit("Unknown error")))
            ),
        )
        .otherwise(F.concat(F.lit("Unknown email backend: "), _text(F.coalesce(backend, requested_backend))))
    )


def is_unverified_sender_error(error: Column) -> Column:
    """Provider text of an SES rejection for an unverified sender (case-sensitive)."""
    return error.contains("MessageRejected") & error.contains("not verified")


def structured_receipt(
    backend: Column, accepted: Column, name: Column, sender: Column, error: Column, requested_backend: Column
) -> dict[str, Column]:
    """``success``, ``message``, ``error`` and ``fix`` of the structured sender."""
    n = _text(name)
    ses_unverified = (backend == "ses") & ~F.coalesce(accepted, F.lit(False)) & F.coalesce(
        is_unverified_sender_error(error), F.lit(False)
    )
    smtp_unset = (backend == "smtp") & accepted.isNull()
    success = (
        F.when(backend == "mock", F.lit(True))
        .when(backend.isin("ses", "smtp", "agentcore"), F.coalesce(accepted, F.lit(False)))
        .otherwise(F.lit(False))
    )
    message = (
        F.when(backend == "mock", F.concat(F.lit("Email logged for "), n, F.lit(" (not sent)")))
        .when(success, F.concat(F.lit("Email sent to "), n))
    )
    err = (
        F.when(success, F.lit(None).cast("string"))
        .when(ses_unverified, F.lit(SES_UNVERIFIED_ERROR))
        .when(smtp_unset, F.lit(SMTP_RECEIPT_ERROR))
        .when(backend == "agentcore", F.coalesce(error, F.lit("Unknown error")))
        .when(backend.isin("ses", "smtp"), error)
        .otherwise(F.concat(F.lit("Unknown email backend: "), _text(F.coalesce(backend, requested_backend))))
    )
    fix = (
        F.when(ses_unverified, render_template(SES_RECEIPT_FIX, {"sender": _text(sender)}))
        .when(smtp_unset, F.lit(SMTP_RECEIPT_FIX))
    )
    return {"success": success, "message": message, "error": err, "fix": fix}
