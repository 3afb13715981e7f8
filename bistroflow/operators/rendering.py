"""Message templates and their rendering.

Templates are plain text with ``{first}``, ``{dish}``, ``{days}``,
``{visits}`` and ``{discount}`` slots; values are inserted literally.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bistroflow.functions.text import first_word, render_template


@dataclass(frozen=True)
class Template:
    name: str
    subject: str
    body: str


# The three rule templates: win-back for re-engagement, VIP for loyal,
# group for every other segment.
WIN_BACK = Template(
    "win-back",
    "We miss your {dish}, {first}!",
    "Hi {first},\n\nIt's been {days} days since you enjoyed our {dish}. "
    "Come back for {discount}% off! We've missed you.\n\nSee you soon!",
)
VIP = Template(
    "vip",
    "VIP {discount}% off for {first} \U0001f389",
    "Hi {first},\n\nAs a loyal customer with {visits} visits, enjoy {discount}% off "
    "your next {dish}!\n\nThank you for being awesome!",
)
GROUP = Template(
    "group",
    "Come back soon, {first}!",
    "Hi {first},\n\nWe loved serving you! Bring friends and get {discount}% off "
    "your group's meal.\n\nHope to see you again!",
)
SEGMENT_TEMPLATES = {"re-engagement": WIN_BACK, "loyal": VIP}
OTHER_TEMPLATE = GROUP

# Model path: a reply lacking subject or body gets these; a failed reply
# gets the fixed 20% win-back fallback.
MODEL_DEFAULT = Template(
    "model_default",
    "Special offer for {first}!",
    "Hi {first}, enjoy {discount}% off your next {dish}!",
)
FALLBACK = Template(
    "fallback",
    "We miss you, {first}!",
    "Hi {first},\n\nIt's been {days} days since you enjoyed our {dish}. Come back for 20% off!\n\nSee you soon!",
)
FALLBACK_DISCOUNT = 20


def extract_first_name(df: DataFrame, name: str = "name", out: str = "first_name") -> DataFrame:
    """First white-space separated word of ``name`` (NULL name reads as the default)."""
    return df.withColumn(out, first_word(F.coalesce(F.col(name), F.lit("Valued Customer"))))



def _choose(segment: Column, part: str, values: dict[str, Column], templates: dict[str, Template], other: Template) -> Column:
    expr = None
    for seg, tpl in templates.items():
        rendered = render_template(getattr(tpl, part), values)
        expr = F.when(segment == seg, rendered) if expr is None else expr.when(segment == seg, rendered)
    fallback = render_template(getattr(other, part), values)
    return fallback if expr is None else expr.otherwise(fallback)


def render_segment_messages(
    df: DataFrame,
    templates: dict[str, Template] | None = None,
    other: Template = OTHER_TEMPLATE,
    first: str = "first_name",
) -> DataFrame:
    """Add ``template``, ``subject`` and ``body`` chosen by exact segment match.

    Expects defaulted ``segment``, ``favorite_dish``, ``days_since_visit``,
    ``visit_count``, ``discount`` and a first-name column.
    """
    templates = SEGMENT_TEMPLATES if templates is None else templates
    values = {
        "first": F.col(first),
        "dish": F.col("favorite_dish"),
        "days": F.col("days_since_visit"),
        "visits": F.col("visit_count"),
        "discount": F.col("discount"),
    }
    segment = F.col("segment")
    name_expr = None
    for seg, tpl in templates.items():
        name_expr = F.when(segment == seg, F.lit(tpl.name)) if name_expr is None else name_expr.when(segment == seg, F.lit(tpl.name))
    template_name = F.lit(other.name) if name_expr is None else name_expr.otherwise(F.lit(other.name))
    return (
        df.withColumn("template", template_name)
        .withColumn("subject", _choose(segment, "subject", values, templates, other))
        .withColumn("body", _choose(segment, "body", values, templates, other))
    )


def render_fallback(first: Column, days: Column, dish: Column) -> tuple[Column, Column]:
    """Subject and body of the fixed fallback message."""
    values = {"first": first, "days": days, "dish": dish}
    return render_template(FALLBACK.subject, values), render_template(FALLBACK.body, values)


def render_model_default(first: Column, discount_text: Column, dish: Column) -> tuple[Column, Column]:
    """Subject and body used where a model reply lacks them."""
    values = {"first": first, "discount": discount_text, "dish": dish}
    return render_template(MODEL_DEFAULT.subject, values), render_template(MODEL_DEFAULT.body, values)
