"""Contacts: current versions, history, shared addresses and households."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bistroflow.functions.text import first_word, household_address, phone_digits
from bistroflow.functions.timeutil import end_of_utc_day
from bistroflow.operators.components import connected_components
from bistroflow.operators.versions import latest_version
from bistroflow.session import new_run_dir

CONTACT_COLUMNS = [
    "contact_id",
    "version",
    "updated_at",
    "display_name",
    "given_name",
    "family_name",
    "email",
    "phone",
    "home_location",
    "is_deleted",
]


def current_contacts(
    contacts: DataFrame, as_of: dt.date | str | None = None, columns: list[str] | None = None
) -> DataFrame:
    """Live contacts: each contact's highest version, dropped when it is a deletion.

    With ``as_of``, only versions saved on or before that UTC date count (the
    filter reaches the Parquet scan).  ``columns`` limits the carried columns
    (the key, version, ``updated_at`` and ``is_deleted`` are always read), so
    the scan reads only what the caller needs.
    """
    wanted = CONTACT_COLUMNS if columns is None else columns
    needed = ["contact_id", "version", "updated_at", "is_deleted"]
    rows = contacts.select(*[c for c in CONTACT_COLUMNS if c in needed or c in wanted])
    if as_of is not None:
        rows = rows.filter(F.col("updated_at") < F.lit(end_of_utc_day(as_of)))
    latest = latest_version(rows, "contact_id")
    return latest.filter(~F.col("is_deleted")).drop("is_deleted")


def contact_history(contacts: DataFrame) -> DataFrame:
    """Validity-dated versions: ``valid_from``/``valid_to`` and ``is_current``."""
    versions = contacts.select(
        "contact_id", "version", F.col("updated_at").alias("valid_from"), "display_name", "email", "is_deleted"
    )
    return contact_history_rows(versions)


def contact_history_rows(versions: DataFrame) -> DataFrame:
    """History rows from ``contact_id, version, valid_from, display_name, email, is_deleted``.

    Repeated versions count once.  The window is per contact and ordered by
    version; a contact has a handful of versions, so each group stays small.
    """
    unique = versions.dropDuplicates(["contact_id", "version"])
    per_contact = Window.partitionBy("contact_id")
    return unique.select(
        "contact_id",
        "version",
        "valid_from",
        F.lead("valid_from").over(per_contact.orderBy("version")).alias("valid_to"),
        ((F.col("version") == F.max("version").over(per_contact)) & ~F.col("is_deleted")).alias("is_current"),
        "display_name",
        "email",
        "is_deleted",
    )


def first_names(contacts: DataFrame) -> DataFrame:
    """First word of each contact version's display name.

    NULL names read as the default "Valued Customer"; empty or blank names
    give NULL, since campaigns reject them.
    """
    versions = contacts.select("contact_id", "version", "display_name").dropDuplicates(["contact_id", "version"])
    return versions.withColumn(
        "first_name", first_word(F.coalesce(F.col("display_name"), F.lit("Valued Customer")))
    )


def shared_addresses(current: DataFrame) -> DataFrame:
    """Addresses held by more than one current contact, with the sorted ids."""
    addressed = current.select("contact_id", household_address(F.col("email")).alias("address")).filter(
        F.col("address").isNotNull()
    )
    return (
        addressed.groupBy("address")
        .agg(F.count("*").alias("contacts"), F.sort_array(F.collect_list("contact_id")).alias("contact_ids"))
        .filter(F.col("contacts") > 1)
    )


def household_groups(current: DataFrame, work_path: str | None = None) -> DataFrame:
    """Connected components of contacts linked by a shared address or phone.

    Every address or phone is first anchored at its smallest contact, which
    turns a shared inbox into a star instead of all pairs.  A household's id
    is its smallest contact id.  Intermediate tables go under ``work_path``
    (a fresh folder under the session's work folder by default).
    """
    base = work_path or new_run_dir(current.sparkSession, "households")
    people = current.select("contact_id", "email", "phone")
    by_address = people.select("contact_id", F.concat(F.lit("e:"), household_address(F.col("email"))).alias("link"))
    by_phone = people.select("contact_id", F.concat(F.lit("p:"), phone_digits(F.col("phone"))).alias("link"))
    links = by_address.unionByName(by_phone).filter(F.col("link").isNotNull()).distinct()
    anchors = links.groupBy("link").agg(F.min("contact_id").alias("anchor"))
    star = links.join(anchors, "link").select(F.col("contact_id").alias("a"), F.col("anchor").alias("b"))
    members = connected_components(star, base).withColumnRenamed("node", "contact_id")
    labels = people.select("contact_id").join(members, "contact_id", "left").select(
        "contact_id", F.coalesce("component", "contact_id").alias("household_id")
    )
    sizes = labels.groupBy("household_id").agg(F.count("*").alias("household_size"))
    return labels.join(sizes, "household_id").select("contact_id", "household_id", "household_size")
