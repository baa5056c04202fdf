"""Schemas for the platform's tables. Timestamps are timezone-naive and represent UTC."""

from pyspark.sql.types import (
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

ENROLMENT_KEY = ("learner_id", "course_id")


def _build_fields(**types: DataType) -> list[StructField]:
    return [StructField(name, data_type) for name, data_type in types.items()]


# The state of one enrolment (a learner in a course), in the export's column order.
_ENROLMENT_STATE_FIELDS = _build_fields(
    learner_id=LongType(),
    course_id=StringType(),
    completed_or_not=IntegerType(),
    viewed=IntegerType(),
    explored=IntegerType(),
    ndays_act=LongType(),
    nevents=LongType(),
    nplay_video=LongType(),
    nchapters=LongType(),
    nforum_posts=LongType(),
    e_value=DoubleType(),
    v_value=DoubleType(),
    normalized_pa=DoubleType(),
    grade=StringType(),
    start_time_di=StringType(),
    last_event_di=StringType(),
    motivation_label=StringType(),
    gender=StringType(),
)

LEARNER_RECORDS = StructType(_build_fields(row_id=LongType()) + _ENROLMENT_STATE_FIELDS)

LEARNER_UPDATES = StructType(
    _build_fields(
        update_id=LongType(),
        changed_at=TimestampNTZType(),
        received_at=TimestampNTZType(),
    )
    + _ENROLMENT_STATE_FIELDS
)

ACTIVITY_EVENTS = StructType(
    _build_fields(
        event_id=LongType(),
        topic=StringType(),
        event_time=TimestampNTZType(),
        received_at=TimestampNTZType(),
        learner_id=LongType(),
        course_id=StringType(),
        event_type=StringType(),
        chapter_no=IntegerType(),
        page_path=StringType(),
    )
)

TOPIC_MESSAGES = StructType(
    _build_fields(
        offset_no=LongType(),
        partition_no=LongType(),
        topic=StringType(),
        broker_time=TimestampNTZType(),
        message_key=StringType(),
        payload=StringType(),
    )
)

STREAMED_TABLES = {
    "learner_updates": LEARNER_UPDATES,
    "activity_events": ACTIVITY_EVENTS,
    "topic_messages": TOPIC_MESSAGES,
}
