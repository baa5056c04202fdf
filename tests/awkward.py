"""Edge-case test tables. All values, including the corrupted text, are synthetic."""

import csv
import io
import json
import math
import random
from collections.abc import Mapping
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from finishline.sources import schemas

SCHEMAS = {
    "learner_records": to_arrow_schema(schemas.LEARNER_RECORDS),
    **{
        name: to_arrow_schema(schema)
        for name, schema in schemas.STREAMED_TABLES.items()
    },
    "export_lines": pa.schema(
        {"file_name": "string", "line_no": "int64", "line_text": "string"}
    ),
    "documents": pa.schema({"doc_id": "int64", "text": "string", "lang": "string"}),
}
COLUMNS = schemas.LEARNER_RECORDS.names
HEADER = ",".join(COLUMNS)

COURSES = ["hot"] * 4 + [
    "Hot",
    " hot",
    "",
    None,
    'clay, "kilns"',
    "caf\u00e9",
    "cafe\u0301",
]
EDGE_CASE_DATES = [
    *(
        None,
        "",
        "2024-03-04",
        "4/3/2024",
        " 4/3/24",
        "4/3/24 ",
        "4/3/24 10:15",
        "004/3/24",
    ),
    *("31/2/24", "29/2/23", "29/2/24", "0/3/24", "4/13/24", "1/1/99", "04/03/24"),
]
EDGE_CASE_GRADES = [
    *(
        None,
        "",
        " ",
        "n/a",
        "0,75",
        "85%",
        "NaN",
        "1d",
        "1e999",
        "Infinity",
        "\t1",
        "0x1p1",
    ),
    *(" 0.2 ", "1e-2", ".5", "5.", "+1"),
]
EDGE_CASE_VALUES = {
    "learner_id": [None],
    "completed_or_not": [None, 2, -1],
    "viewed": [None],
    "explored": [None],
    "ndays_act": [None, -1, 0, 0],
    "nevents": [None, -3, 0, 197757],
    "nplay_video": [None, 197757, -2],
    "nchapters": [None],
    "nforum_posts": [None, -1],
    "e_value": [None, math.nan, math.inf, -math.inf, -0.0, 0.5, 0.5],
    "v_value": [None, math.nan, 1e-300, -3.5],
    "normalized_pa": [None, math.nan],
    "grade": EDGE_CASE_GRADES,
    "start_time_di": EDGE_CASE_DATES,
    "last_event_di": EDGE_CASE_DATES,
    "motivation_label": [None, "", "Career", "career ", "long " * 80],
    "gender": [None, "", "M", " m", "male"],
}

# Daylight saving time starts on this night in the test session's time zone.
FIRST_ARRIVAL = datetime(2024, 3, 10, 1, 30)


def record(row_id: int | None = 1, **values) -> dict:
    """Build a record with valid defaults, overridden by ``values``."""
    numeric_values = (0, 1, 0, 4, 10, 2, 3, 0, 0.5, 0.25, 0.1)
    defaults = (
        row_id,
        7,
        "course",
        *numeric_values,
        "0.3",
        "1/3/24",
        "11/3/24",
        "career",
        "m",
    )
    return dict(zip(COLUMNS, defaults)) | values


def update(update_id: int, changed_at: datetime | None, **values) -> dict:
    received_at = FIRST_ARRIVAL + timedelta(minutes=update_id)
    return (
        record(update_id=update_id, changed_at=changed_at, received_at=received_at)
        | values
    )


def event(event_id: int, event_time: datetime | None, **values) -> dict:
    defaults = {
        "topic": "web",
        "received_at": event_time,
        "learner_id": 7,
        "course_id": "course",
    }
    return {"event_id": event_id, "event_time": event_time} | defaults | values


def csv_line(row: dict, quoting: int = csv.QUOTE_MINIMAL) -> str:
    buffer = io.StringIO()
    values = ["NaN" if value != value else value for value in map(row.get, COLUMNS)]
    csv.writer(buffer, quoting=quoting, lineterminator="").writerow(values)
    return buffer.getvalue()


def make_dataframe(
    spark: SparkSession, rows: list[dict], name: str = "learner_records"
) -> DataFrame:
    return spark.createDataFrame(pa.Table.from_pylist(rows, SCHEMAS[name]))


def write_csv(path: Path, rows: list[dict]) -> str:
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text("\n".join([HEADER, *map(csv_line, rows), ""]), encoding="utf-8")
    return str(path)


def write_tables(folder: Path, tables: Mapping[str, list[dict]]) -> str:
    folder.mkdir(parents=True, exist_ok=True)
    for name, rows in tables.items():
        pq.write_table(
            pa.Table.from_pylist(rows, SCHEMAS[name]), folder / f"{name}.parquet"
        )
    return str(folder)


def append_table_file(folder: Path, name: str, rows: list[dict]) -> None:
    """Atomically add a file to a table directory, so a running stream never reads a partial file."""
    table_dir = folder / f"{name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    temp_path = table_dir / "_unfinished"
    pq.write_table(pa.Table.from_pylist(rows, SCHEMAS[name]), temp_path)
    temp_path.rename(table_dir / f"part-{len(list(table_dir.iterdir()))}.parquet")


def generate_tables(seed: int = 5) -> dict[str, list[dict]]:
    rng = random.Random(seed)
    records = [_random_record(rng, row_id) for row_id in range(-50, 850)]
    records += [row | {"row_id": 2**62 + i} for i, row in enumerate(records[:40])]
    records += [record(10_000 + i, completed_or_not=i % 2) for i in range(300)]
    records += [
        record(20_001, course_id="odd labels only", completed_or_not=2),
        record(20_002, course_id="nothing finite", e_value=math.nan),
    ]
    texts = [
        None,
        "",
        " \t\r\n",
        "a b\tA\r\nb, b",
        "no break\x0bhere  twice twice",
        " edge ",
    ]
    return {
        "learner_records": records,
        "export_lines": _random_export_lines(rng),
        "learner_updates": _simulate_redelivery(
            rng, [_random_update(rng, i) for i in range(400)]
        ),
        "activity_events": _simulate_redelivery(
            rng, [_random_event(rng, i) for i in range(1500)]
        ),
        "topic_messages": _simulate_redelivery(
            rng, [_random_message(rng, i) for i in range(300)]
        ),
        "documents": [
            {
                "doc_id": i,
                "text": rng.choice(texts),
                "lang": rng.choice(["en", "EN", None]),
            }
            for i in range(40)
        ],
    }


def _random_enrolment(rng: random.Random) -> dict:
    """Return a random enrolment key, skewed so that a third of rows share one hot key."""
    if rng.random() < 1 / 3:
        return {"learner_id": 5_000_000_000, "course_id": "hot"}
    return {
        "learner_id": 5_000_000_000 + rng.randrange(30),
        "course_id": rng.choice(COURSES),
    }


def _random_record(rng: random.Random, row_id: int) -> dict:
    effort = rng.random()
    completed = int(rng.random() < effort**3)
    row = record(
        row_id,
        **_random_enrolment(rng),
        completed_or_not=completed,
        viewed=int(rng.random() < 0.8),
        explored=int(completed or rng.random() < 0.2),
        ndays_act=rng.randint(1, 2 + int(40 * effort)),
        nevents=rng.randint(1, 2 + int(900 * effort)),
        nplay_video=rng.randrange(30),
        nchapters=int(12 * effort),
        nforum_posts=rng.choice([0, 0, 0, 2]),
        e_value=round(effort, 2),
        v_value=rng.random(),
        normalized_pa=round(0.5 * completed + 0.6 * rng.random(), 2),
        start_time_di=f"{rng.randint(1, 14)}/3/24",
        last_event_di=f"{rng.randint(8, 28)}/3/24",
        gender=rng.choice("mf"),
    )
    overrides = {
        name: rng.choice(values)
        for name, values in EDGE_CASE_VALUES.items()
        if rng.random() < 0.12
    }
    return row | overrides


def _random_export_lines(rng: random.Random) -> list[dict]:
    lines = []
    for row_id in range(700):
        row = _random_record(rng, row_id)
        if rng.random() < 0.2:
            edge_cases = [
                " 3",
                "+3 ",
                "2.5",
                "many",
                " ",
                "3000000000",
                "9" * 20,
                "1e999",
                "\t3",
                None,
            ]
            row[rng.choice(["row_id", "viewed", "nchapters", "v_value"])] = rng.choice(
                edge_cases
            )
        line = csv_line(row, rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL]))
        corrupt_lines = [
            *(
                line[: rng.randrange(len(line))],
                f"{line},,extra",
                rng.choice(lines or [line]),
            ),
            *("", "  ", HEADER, "row_id", '"', 'a note, with "quotes"'),
            csv_line(dict(zip(COLUMNS, COLUMNS)), csv.QUOTE_ALL),
        ]
        lines.append(
            rng.choice(corrupt_lines[:1] + corrupt_lines)
            if rng.random() < 0.35
            else line
        )
    files = ["b.csv", "B.csv", "a 100%.csv", "007"]
    return [
        {"file_name": files[i % 4], "line_no": i // 4 + 1, "line_text": line}
        for i, line in enumerate([HEADER, HEADER, HEADER, *lines])
    ]


def _random_update(rng: random.Random, update_id: int) -> dict:
    changed_at = FIRST_ARRIVAL - timedelta(hours=rng.randrange(60))
    state = _random_record(rng, update_id)
    return update(update_id, None if rng.random() < 0.05 else changed_at, **state)


def _random_event(rng: random.Random, event_id: int) -> dict:
    received_at = FIRST_ARRIVAL + timedelta(
        seconds=int(event_id / 3) ** 2 * 3 + rng.random()
    )
    delay = timedelta(
        seconds=rng.choice([1, 1, 5, 60, 3000, 9000, 400_000, -90_000, 10**8])
    )
    return event(
        event_id,
        None if rng.random() < 0.05 else (received_at - delay).replace(microsecond=0),
        **_random_enrolment(rng)
        | ({"learner_id": None} if rng.random() < 0.05 else {}),
        topic=rng.choice(["web", "web", "Web", ""]),
        received_at=received_at,
        event_type=rng.choice(
            ["video_play", "forum_post", "VIDEO_PLAY", "page_view", None]
        ),
        chapter_no=rng.choice([None, 1, 2, 3, -1]),
    )


def _random_message(rng: random.Random, index: int) -> dict:
    row = {
        name: value
        for name, value in _random_record(rng, index).items()
        if not isinstance(value, float) or math.isfinite(value)
    }
    if rng.random() < 0.3:
        edge_cases = [2.5, 2.0, "7", True, [1], {"a": 1}, 2**31, 2**63, 7, None]
        row[rng.choice(["viewed", "nevents", "e_value", "grade", "NEVENTS"])] = (
            rng.choice(edge_cases)
        )
    text = json.dumps(row, ensure_ascii=rng.random() < 0.5)
    corrupt_payloads = [
        *(None, "", "  ", "\t", "{}", "[1,2]", "null", "7"),
        *(text[:-1], f"{text} x", text + text, f"[{text}]", f" {text}\n", f"{text},1]"),
    ]
    return {
        "offset_no": index // 4,
        "partition_no": index % 2,
        "topic": "feed" if index % 4 < 2 else "Feed",
        "broker_time": FIRST_ARRIVAL + timedelta(minutes=index),
        "payload": rng.choice(corrupt_payloads) if rng.random() < 0.25 else text,
    }


def _simulate_redelivery(rng: random.Random, rows: list[dict]) -> list[dict]:
    delivered = rows + rng.choices(rows, k=len(rows) // 5)
    rng.shuffle(delivered)
    return delivered
