"""Test log file parsing and reading. Malformed lines and corrupt files are synthetic."""

import gzip

import pytest
from pyspark.errors import IllegalArgumentException

from logkiln.schemas import LOG_FIELDS
from logkiln.sources import log_files
from logkiln.storage.scratch import store
from tests.builders import make_df, physical_plan, make_record, values, write_log


def parse_log_lines(spark, lines):
    rows = ({"given": line, "line": line} for line in lines)
    return log_files.parse_lines(
        make_df(spark, {"given": "string", "line": "string"}, rows)
    )


def test_classifies_lines_as_blank_well_formed_or_malformed(spark):
    expected_reasons = {
        **dict.fromkeys(
            ["{}", '\t{"Status":"x","extra":{"status":"y"}} ', '{"status":null}']
        ),
        '{"status":2147483647,"latency_ms":9223372036854775807}': None,
        **dict.fromkeys(
            ['{"status":"200"}', '{"status":2147483648}', '{"status":""}'], "bad_value"
        ),
        **dict.fromkeys(
            ['{"latency_ms":2.5}', '{"latency_ms":1e3}', '{"status":true}'], "bad_value"
        ),
        **dict.fromkeys(['{"level":"INFO"', '{"a":1,}', '{"a":NaN}'], "broken_json"),
        **dict.fromkeys(
            ['{"a":1}{"a":2}', '{"a":1},{"a":2}', '{"a":1} more', "{}]"], "broken_json"
        ),
        **dict.fromkeys(["[]", '[{"level":"INFO"}]'], "array"),
        **dict.fromkeys(
            ["42", "null", '"text"', "[boot] up {", "\f", "\r"], "not_an_object"
        ),
    }
    parsed_df = parse_log_lines(spark, [*expected_reasons, "", " \t "])
    assert dict(values(parsed_df, "given", "reason")) == expected_reasons
    assert values(log_files.malformed(parsed_df), "line") == sorted(
        k for k, v in expected_reasons.items() if v
    )


def test_detects_invalid_field_even_when_not_selected(spark):
    parsed_df = parse_log_lines(spark, ['{"level":"A","status":"x"}', '{"level":"B"}'])
    assert values(log_files.filter_well_formed(parsed_df), "level") == ["B"]


def test_numbers_in_string_fields_are_preserved_verbatim(spark):
    line = (
        '{"timestamp" : 1741763520.50,"user_id":123456789012345678901234567890,"ip":-1E+3,'
        r'"message":"said \"ip\":1.50"}'
    )
    records = log_files.filter_well_formed(parse_log_lines(spark, [line]))
    assert values(records, "timestamp", "user_id", "ip", "message") == [
        ("1741763520.50", "123456789012345678901234567890", "-1E+3", 'said "ip":1.50')
    ]


def test_filters_do_not_duplicate_json_parsing(spark, tmp_path):
    write_log(tmp_path / "a.json", make_record())
    lines_df = spark.read.text(str(tmp_path)).withColumnRenamed("value", "line")
    parsed_df = log_files.parse_lines(lines_df)
    records = log_files.filter_well_formed(parsed_df).filter(
        "level = 'INFO' AND status > 1"
    )
    plan = records._jdf.queryExecution().optimizedPlan().toString()
    # One parse runs on every line; the other only on lines with a decimal in a string field.
    assert plan.count("from_json") == 2


@pytest.fixture
def tree(tmp_path):
    write_log(
        tmp_path / "b/raw/service=x/day=1/one [1].json",
        make_record(message="one"),
        "broken",
    )
    write_log(
        tmp_path / "b/raw/service=x/day=12/two+%20ü.json.gz", make_record(message="two")
    )
    write_log(
        tmp_path / "b/raw/three.gz",
        make_record(message="three"),
        '[{"message":"listed"}]',
    )
    write_log(tmp_path / "b/raw/four.JSON", make_record(message="four"))
    write_log(tmp_path / "b/raw/empty.json")
    return tmp_path


@pytest.mark.parametrize(
    ("path", "messages"),
    [
        ("", ["one", "three", "two"]),
        ("b/raw/service=x/day=1/", ["one"]),
        ("b/raw/service=x/day=1/one [1].json", ["one"]),
        ("b/raw/service=x/day=", ["one", "two"]),
        ("b/raw/service=x/day=1/one [", ["one"]),
        ("b/raw/*/*/*.json", ["one"]),
    ],
)
def test_read_log_tree_accepts_directory_file_prefix_or_glob(
    spark, tree, path, messages
):
    records = log_files.read_log_tree(spark, f"{tree}/{path}")
    assert set(records.columns) == {"source_file", *LOG_FIELDS}
    assert values(records, "message", "service") == [
        (message, "shop") for message in messages
    ]


def test_records_include_source_object_uri(spark, tree):
    records = log_files.read_log_tree(
        spark, f"{tree}/b/raw/service=x/day=12", mirror_root=str(tree)
    )
    assert values(records, "source_file") == [
        "s3://b/raw/service=x/day=12/two+%20ü.json.gz"
    ]


def test_large_gzip_files_are_read_exactly_once(spark, tree, monkeypatch):
    monkeypatch.setattr(log_files, "LARGE_FILE_BYTES", 10)
    assert values(log_files.read_log_tree(spark, str(tree)), "message") == [
        "one",
        "three",
        "two",
    ]


def test_permissive_reader_expands_arrays_and_keeps_malformed_lines_as_nulls(
    spark, tree
):
    messages = values(log_files.read_logs(spark, str(tree)), "message")
    assert messages == ["listed", "one", "three", "two", None]


@pytest.mark.parametrize(
    "is_mounted", [False, True], ids=["local", "behind a mount table"]
)
def test_reads_files_with_hidden_or_special_character_names(
    spark, tmp_path, mounts, is_mounted
):
    names = [
        "_dir/x.json",
        "_k=v/x.json",
        "a/.z.json.gz",
        "a/_y ${z}%41.json",
        "a/x.json",
    ]
    names += [] if is_mounted else ["log-10:00.json"]
    for name in [
        *names,
        f"_draft-{'0' * 32}/x.json",
        "_bad_records/x.json",
        "a/_notes.txt",
    ]:
        write_log(tmp_path / "raw" / name, make_record(message=name))
    root = mounts.link("raw", tmp_path / "raw") if is_mounted else str(tmp_path)

    records = log_files.read_log_tree(spark, f"{root}/", mirror_root=f"{root}/")
    assert values(records, "source_file", "message") == [
        (f"s3://raw/{n}", n) for n in names
    ]
    assert "Arrow" not in physical_plan(records)
    assert values(log_files.read_logs(spark, f"{root}/raw"), "message") == names
    assert values(
        log_files.read_log_tree(spark, f"{root}/raw/{names[3]}"), "message"
    ) == [names[3]]


def test_read_fails_when_store_cannot_list_file_name(spark, tmp_path, mounts):
    write_log(tmp_path / "log-10:00.json", make_record())
    with pytest.raises(IllegalArgumentException, match="log-10:00.json"):
        log_files.read_log_tree(spark, mounts.link("raw", tmp_path) + "/raw")
