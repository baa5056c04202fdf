"""Tests for reading CSV files and broker messages. All malformed input is synthetic."""

import gzip
import json
import math
import random
from datetime import UTC, datetime

import pytest
from pyspark.sql.functions import col

from finishline.errors import UnexpectedHeaderError
from finishline.plans import preparation, quality
from finishline.runtime import create_small_dataframe
from finishline.sources.csv_export import is_malformed, read_by_header, split_fields
from finishline.sources.json_text import simplify_json
from finishline.sources.messages import from_kafka, parse_payloads
from finishline.sources.schemas import LEARNER_RECORDS, TOPIC_MESSAGES
from finishline.sources.tables import read_table
from tests import awkward
from tests.awkward import COLUMNS, HEADER, csv_line, make_dataframe, record, write_csv
from tests.comparing import assert_same_rows

# Each case is (CSV text after the row ID, expected parsed values).
CSV_LINE_CASES = [
    ('7,"a, ""b""",1', {"course_id": 'a, "b"', "completed_or_not": 1, "viewed": None}),
    ('7,"cut, inside', {"course_id": "cut, inside", "completed_or_not": None}),
    ('7,"', {"course_id": None}),
    ('7,"ends in a comma,"', {"course_id": "ends in a comma,"}),
    ('7,5" disk,0', {"course_id": '5" disk', "completed_or_not": 0}),
    ('7,"",""', {"course_id": None, "completed_or_not": None}),
    ("7, back\\slash ,0", {"course_id": " back\\slash "}),
    (
        " +7 ,c,1.0,3000000000",
        {"learner_id": 7, "completed_or_not": None, "viewed": None},
    ),
    ("7,c,,,,,,,,,.5,5.,1e999", {"e_value": 0.5, "v_value": 5, "normalized_pa": None}),
    (
        "7,c,,,,,,,,,NaN,nan,Infinity",
        {"e_value": math.nan, "v_value": None, "normalized_pa": None},
    ),
    ("," * 16, {"malformed": True}),
    ("," * 17, {"malformed": False}),
    ("," * 17 + "m,extra", {"gender": "m", "malformed": True}),
    ("," * 17 + "m" + ",x" * 30_000, {"gender": "m", "malformed": True}),
    (
        "," * 16 + '"' + "," * 30_000 + '",f',
        {"motivation_label": "," * 30_000, "malformed": False},
    ),
]

PAYLOAD_DEFECTS = {
    None: "empty",
    "  ": "empty",
    "[]": "malformed",
    '{"viewed": 1': "malformed",
    '{"viewed": 1} trailing': "malformed",
    '{"viewed": 1},{"viewed": 1}': "malformed",
    "{'viewed': 1}": "malformed",
    '{"e_value": NaN}': "malformed",
    '{"viewed": "1"}': "mistyped",
    '{"viewed": 1.0}': "mistyped",
    '{"viewed": 2147483648}': "mistyped",
    '{"grade": 0.5}': "mistyped",
    '{"e_value": true}': "mistyped",
    '{"e_value": 1, "viewed": null, "VIEWED": "x", "other": {"grade": 1}}': None,
    " {}\n": None,
    '{"viewed": 1, "other": ' + "9" * 1200 + "}": None,
    '{"viewed": 1, "other": ' + "[" * 50_000 + "]" * 50_000 + "}": None,
    '{"viewed": 1, "other": ' + "[" * 1100 + "]" * 1099 + "}": "malformed",
    '{"e_value": 0.' + "3" * 1200 + "}": None,
    '{"row_id": ' + "9" * 1200 + "}": "mistyped",
    '{"grade": {"a": 1, "a": 2}}': "mistyped",
}


def fields_by_hand(line: str) -> list[str]:
    """Split a CSV line character by character. Keep fields with text after the closing quote verbatim."""
    fields, raw, unquoted, state = [], "", "", "start"
    for char in line:
        if char == "," and state != "quoted":
            fields.append(raw if state == "text" else unquoted)
            raw, unquoted, state = "", "", "start"
            continue
        raw += char
        if state == "quoted":
            unquoted, state = (
                (unquoted, "closed") if char == '"' else (unquoted + char, state)
            )
        elif char == '"' and state != "text":
            unquoted = unquoted + '"' * (state == "closed")
            state = "quoted"
        else:
            state = "text"
    return [*fields, raw if state == "text" else unquoted]


def test_csv_round_trip_preserves_records(spark, tmp_path):
    records = [
        {
            name: None if value in ("", math.inf, -math.inf) else value
            for name, value in row.items()
        }
        for row in awkward.generate_tables()["learner_records"]
    ]
    loaded_df = preparation.csv_ingest(
        spark, write_csv(tmp_path / "export.csv", records)
    )
    assert_same_rows(
        loaded_df.collect(), [("export.csv", *row.values(), False) for row in records]
    )


def test_csv_ingest_tolerates_malformed_lines(spark, tmp_path):
    lines = [f"{row_id},{text}" for row_id, (text, _) in enumerate(CSV_LINE_CASES)]
    (tmp_path / "bad.csv").write_text("\n".join([HEADER, "", "   ", *lines, HEADER]))
    rows = preparation.csv_ingest(spark, str(tmp_path)).orderBy("row_id").collect()
    for row, (line, expected) in zip(rows, CSV_LINE_CASES, strict=True):
        assert {name: row[name] for name in expected} == pytest.approx(
            expected, nan_ok=True
        ), line


def test_split_fields_matches_reference_parser_on_random_lines(spark):
    rng = random.Random(1)
    characters = [*',,,,,,,,"" ab\\#\x00\r', chr(0xFFFF), chr(0xFEFF)]
    lines = ["".join(rng.choices(characters, k=rng.randrange(60))) for _ in range(5000)]
    line = col("line")
    actual_df = create_small_dataframe(spark, zip(lines), "line string").select(
        split_fields(line), is_malformed(line)
    )
    assert actual_df.collect() == [
        (fields, len(fields) != 19) for fields in map(fields_by_hand, lines)
    ]


def test_unicode_noncharacter_does_not_corrupt_any_row(spark, tmp_path):
    records = [record(row_id) for row_id in range(60)]
    records[3]["course_id"], records[9]["course_id"] = (
        f"a{chr(0xFFFF)}b",
        f"a,{chr(0xFFFF)}",
    )
    path = write_csv(tmp_path / "export.csv", records)
    expected = [("export.csv", *row.values(), False) for row in records]
    assert_same_rows(preparation.csv_ingest(spark, path).collect(), expected)
    assert quality.csv_file_audit(spark, path).first().n_wellformed == 60


def test_audit_and_schema_inference_handle_multiple_input_splits(
    spark, tmp_path, settings
):
    settings(
        {
            "spark.sql.files.maxPartitionBytes": "3000",
            "spark.sql.files.openCostInBytes": "1",
        }
    )
    lines = [csv_line(record(row_id, nevents=2**40)) for row_id in range(200)]
    (tmp_path / "in").mkdir()
    (tmp_path / "in/a.csv").write_text(
        "\n".join([HEADER, *lines[:150], "", "1,2", *lines[150:]])
    )
    (tmp_path / "in/b.csv").write_text("\n".join([HEADER, *lines[:7], "note"]))
    audit_df = quality.csv_file_audit(spark, str(tmp_path / "in"), str(tmp_path))
    expected = [("a.csv", 203, 1, 1, 1, 200, 0, 153), ("b.csv", 9, 0, 1, 1, 7, 7, 9)]
    assert_same_rows(audit_df.collect(), expected)
    quarantined = read_table(spark, str(tmp_path), "malformed_lines").collect()
    assert_same_rows(quarantined, [("a.csv", 153, "1,2"), ("b.csv", 9, "note")])

    inferred_df = quality.csv_schema_inference(spark, str(tmp_path / "in"))
    types = dict(inferred_df.select("column_name", "inferred_type").collect())
    columns = ["row_id", "viewed", "nevents", "grade"]
    assert [types[name] for name in columns] == ["string", "int", "bigint", "double"]


def test_reordered_header_is_reported(spark, tmp_path):
    swapped_header = HEADER.replace("ndays_act,nevents", "nevents,ndays_act")
    valid_path = write_csv(tmp_path / "in/right.csv", [record()])
    (tmp_path / "in/swapped.csv").write_text(
        f"{swapped_header}\n{csv_line(record())}\n"
    )
    quality.csv_file_audit(spark, str(tmp_path / "in"), str(tmp_path))
    unexpected_headers_df = read_table(spark, str(tmp_path), "unexpected_headers")
    assert unexpected_headers_df.collect() == [("swapped.csv", 1, swapped_header)]
    with pytest.raises(UnexpectedHeaderError, match="swapped.csv"):
        preparation.csv_ingest(spark, str(tmp_path / "in"), strict_header=True)
    assert preparation.csv_ingest(spark, valid_path, strict_header=True).count() == 1


def test_header_load_supports_arbitrary_schemas(spark, tmp_path):
    files = {
        "a.csv": "id,x.y,,id,file_name\n1,0.5,é,3000000000,f\n \nid,x.y,,id,file_name\n 2 ,NaN\n",
        "b.csv": 'x.y,ID,id\n-7,"a,b",,extra\n-7,"a,b",,extra\n',
        "c.csv": "id\n",
    }
    (tmp_path / "in").mkdir()
    for name, text in files.items():
        (tmp_path / "in" / name).write_text(text, encoding="utf-8")
    for _ in range(2):
        profile_df = preparation.csv_header_load(
            spark, str(tmp_path / "in"), str(tmp_path)
        )
    expected = [
        ("a.csv", "id", 1, "int", 2, 2, 1.0, 2.0, 0),
        ("a.csv", "x.y", 2, "double", 2, 2, 0.5, 0.5, 0),
        ("a.csv", "_c2", 3, "string", 2, 1, None, None, 1),
        ("a.csv", "_c3", 4, "bigint", 2, 1, 3e9, 3e9, 0),
        ("a.csv", "file_name", 5, "string", 2, 1, None, None, 1),
        ("b.csv", "x.y", 1, "double", 2, 2, -7.0, -7.0, 0),
        ("b.csv", "ID", 2, "string", 2, 2, None, None, 6),
        ("b.csv", "id", 3, "int", 2, 0, None, None, 0),
        ("c.csv", "id", 1, "int", 0, 0, None, None, 0),
    ]
    assert_same_rows(profile_df.collect(), expected)
    loaded_df = read_table(spark, str(tmp_path), "loaded_records")
    assert loaded_df.columns == [
        "file_name_",
        "id",
        "x.y",
        "ID_",
        "_c2",
        "_c3",
        "file_name",
    ]
    assert loaded_df.count() == 4


def test_header_load_returns_empty_result_without_files(spark, empty_dir):
    assert preparation.csv_header_load(spark, empty_dir).isEmpty()


def test_csv_ingest_preserves_file_names_and_overwrites_on_rerun(spark, tmp_path):
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()
    text = f"{HEADER}\r\n{csv_line(record())}\r\n"
    (input_dir / "week 1+2, 100%.csv").write_bytes(text.encode("utf-8-sig"))
    (input_dir / "packed.csv.gz").write_bytes(gzip.compress(text.encode()))
    for _ in range(2):
        loaded_df = preparation.csv_ingest(spark, str(input_dir), str(tmp_path / "out"))
    expected = [(path.name, *record().values(), False) for path in input_dir.iterdir()]
    assert_same_rows(loaded_df.collect(), expected)


def test_read_by_header_resolves_columns_by_name(spark, tmp_path):
    (tmp_path / "other.csv").write_text(
        "Grade,country,Completed_or_Not\n0.5,xx,1\n ,yy,no\n"
    )
    df = read_by_header(spark, str(tmp_path))
    assert df.columns == ["row_id", "completed_or_not", "grade"]
    assert_same_rows(df.drop("row_id").collect(), [(1, "0.5"), (None, " ")])
    assert len({row.row_id for row in df.collect()} - {None}) == 2


def test_read_by_header_ignores_unnamed_and_unknown_columns(spark, tmp_path):
    (tmp_path / "indexed.csv").write_text(",user.id, Viewed \n0,a,1\n1,b,1\n")
    rows = read_by_header(spark, str(tmp_path)).collect()
    assert [row.viewed for row in rows] == [1, 1] and rows[0].row_id != rows[1].row_id


def test_read_by_header_rejects_mismatched_headers(spark, tmp_path):
    (tmp_path / "a.csv").write_text("viewed,nevents\n1,50\n")
    (tmp_path / "b.csv").write_text("nevents,viewed\n50,1\n")
    with pytest.raises(Exception, match="header does not conform"):
        read_by_header(spark, str(tmp_path)).collect()


def test_audit_counts_match_quarantined_lines(spark, awkward_dir, tmp_path):
    audit_df = quality.csv_file_audit(spark, awkward_dir, str(tmp_path))
    quarantined = read_table(spark, str(tmp_path), "malformed_lines").toPandas()
    assert_same_rows(
        quarantined.groupby("file_name").line_no.agg(["count", "min"]).itertuples(),
        audit_df.select("file_name", "n_malformed", "first_malformed_line").collect(),
    )


def test_payloads_are_strictly_validated(spark):
    messages_df = make_dataframe(
        spark, [{"payload": text} for text in PAYLOAD_DEFECTS], "topic_messages"
    )
    parsed_df = parse_payloads(messages_df, LEARNER_RECORDS)
    assert dict(parsed_df.select("payload", "defect").collect()) == PAYLOAD_DEFECTS


def test_simplify_json_accepts_only_valid_json_objects():
    rng = random.Random(2)
    tokens = '{ "a" : [ 1 , { "b" : null } , [ ] ] , "b" : -0.5e1 , "c" : { } }'.split()
    for _ in range(5000):
        mutated = list(tokens)
        for _ in range(rng.randrange(3)):
            mutated[rng.randrange(len(tokens))] = rng.choice(
                [*tokens, "", "", "01", '"\\x"']
            )
        text = " ".join(mutated)
        try:
            parsed = json.loads(text)
        except ValueError:
            assert simplify_json(text, "ab") is None, text
        else:
            expected = {
                k: [] if isinstance(v, list | dict) else v
                for k, v in parsed.items()
                if k in "ab"
            }
            assert json.loads(simplify_json(text, "ab")) == expected


def test_kafka_row_round_trip_preserves_record(spark):
    sent_record = record(course_id='café "1"\n')
    timestamp = datetime(2024, 3, 10, 2, 30, 0, 1, UTC)
    kafka_df = spark.createDataFrame(
        [(b"7", json.dumps(sent_record).encode(), "feed", 3, 99, timestamp)],
        "key binary, value binary, topic string, partition int, offset long, timestamp timestamp",
    )
    messages_df = from_kafka(kafka_df)
    assert messages_df.dtypes == [
        (f.name, f.dataType.simpleString()) for f in TOPIC_MESSAGES
    ]
    assert messages_df.first()[:5] == (
        99,
        3,
        "feed",
        timestamp.replace(tzinfo=None),
        "7",
    )
    assert (
        parse_payloads(messages_df, LEARNER_RECORDS).select(*COLUMNS).first().asDict()
        == sent_record
    )
