"""Published meeting fields of kept rows: defaults, classification, record.

The record's key names and order are those of the published JSON document;
a null field is left out of the JSON.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from slotwise.functions import clock, text

DURATION_MINUTES = 60  # every weekly meeting is published as one hour long


def with_defaults(kept: DataFrame) -> DataFrame:
    """Untitled name, empty notes and the constant published fields."""
    return kept.withColumns(
        {
            "name_out": F.coalesce(F.col("name"), F.lit(text.UNTITLED)),
            "notes_out": F.coalesce(F.col("notes"), F.lit("")),
            "participant_count": F.lit(""),
            "duration_minutes": F.lit(DURATION_MINUTES),
            "host_location": F.lit(""),
            "language": F.lit("en"),
        }
    )


def classify(kept: DataFrame, whole_words: bool = False) -> DataFrame:
    """Platform, must-contact, audience, open flag and feedback address."""
    return kept.withColumns(
        {
            "platform": text.platform(F.col("join_url")),
            "must_contact": text.must_contact(F.col("join_url")),
            "gender": text.gender(F.col("name"), whole_words),
            "open_meeting": text.open_flag(F.col("name")),
            "feedback_email": text.first_email(F.col("contact_info")),
        }
    )


def meeting_record(
    name: Column,
    next_occurrence: Column,
    platform: Column,
    must_contact: Column,
    meeting_id: Column,
    password: Column,
    join_url: Column,
    contact_info: Column,
    feedback_email: Column,
    notes: Column,
    open_meeting: Column,
    gender: Column,
    fellowship: Column | None = None,
) -> Column:
    """One meeting in the published key order."""
    return F.struct(
        name.alias("name"),
        clock.iso_utc(next_occurrence).alias("nextOccurrence"),
        F.struct(
            platform.alias("platform"),
            must_contact.alias("mustContactForConnectionInfo"),
            meeting_id.alias("meetingId"),
            password.alias("password"),
            join_url.alias("joinUrl"),
        ).alias("connectionDetails"),
        contact_info.alias("contactInfo"),
        feedback_email.alias("feedbackEmail"),
        notes.alias("notes"),
        F.lit("").alias("participantCount"),
        F.lit(DURATION_MINUTES).alias("durationMinutes"),
        F.struct(
            F.lit("").alias("hostLocation"),
            F.lit("en").alias("language"),
            (fellowship if fellowship is not None else F.lit(None).cast("string")).alias("fellowship"),
            F.struct(open_meeting.alias("openMeeting"), gender.alias("gender")).alias("restrictions"),
        ).alias("metadata"),
    )


def sheet_meeting_record() -> Column:
    """The record of a sheet meeting from the columns of ``classify(with_defaults(...))``."""
    return meeting_record(
        F.col("name_out"),
        F.col("next_occurrence"),
        F.col("platform"),
        F.col("must_contact"),
        F.col("meeting_id"),
        F.col("password"),
        F.col("join_url"),
        F.col("contact_info"),
        F.col("feedback_email"),
        F.col("notes_out"),
        F.col("open_meeting"),
        F.col("gender"),
    )


def sheet_meeting_json(kept: DataFrame) -> DataFrame:
    """Kept, classified rows with ``meeting_json``: the compact JSON record."""
    df = classify(with_defaults(kept))
    return df.withColumn("meeting_json", F.to_json(sheet_meeting_record()))
