"""Round-trip, rerun and failure tests for files, JSON documents, topics and stored tables."""

import json
from dataclasses import replace
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import DataFrameReader, DataFrameWriter
from pyspark.sql import functions as F
from pyspark.sql.functions import assert_true, col, lit, raise_error, when
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from tallyhall.scratch import get_scratch_root
from tallyhall.sources import json_documents
from tallyhall.sources.csv import read_csv, write_csv
from tallyhall.sources.schemas import (
    ATHLETE_ENTRIES_SCHEMA,
    COACHES_SCHEMA,
    MESSAGES_SCHEMA,
)
from tallyhall.sources.stores import AppendTable, UpsertTable
from tallyhall.sources.tables import REPLACED_SUFFIX, read_table, replace_table
from tallyhall.sources.text_logs import read_text_log
from tallyhall.sources.topics import (
    FolderTopics,
    KafkaTopicStore,
    from_kafka_records,
    to_kafka_records,
)
from tests.support import (
    assert_same_table,
    create_df,
    minutes_after_start,
    read_document,
    sorted_rows,
    settings,
)

COUNTS_SCHEMA = "key string, amount bigint"


def create_counts_table(spark, path):
    def sum_by_key(df):
        return df.groupBy("key").agg(F.sum("amount").alias("amount"))

    return UpsertTable(spark, str(path), StructType.fromDDL(COUNTS_SCHEMA), sum_by_key)


def test_csv_round_trip_preserves_strings_but_reads_empty_as_null(spark, tmp_path):
    # Synthetic edge-case strings.
    quoting_cases = ["a,b", '"', '""', 'x"', "\\", '\\"']
    newline_cases = ["a\nb", "a\r\nb", "\r", "a\r"]
    values = [
        *quoting_cases,
        *newline_cases,
        " pad ",
        " ",
        "#",
        "\x00",
        "a\x00b",
        "null",
        "one",
        None,
    ]
    schema = StructType.fromDDL("one string, two string")
    write_csv(
        create_df(
            spark,
            [(value, value) for value in [*values, ""]] + [("one", "two")],
            schema,
        ),
        str(tmp_path),
    )
    expected_df = create_df(
        spark, [(value, value) for value in [*values, None]] + [("one", "two")], schema
    )
    assert sorted_rows(read_csv(spark, str(tmp_path), schema)) == sorted_rows(
        expected_df
    )


def test_csv_round_trip_preserves_typed_values_and_uses_export_header(
    spark, odd_dir, tmp_path
):
    entries_df = read_table(spark, odd_dir, "athletes_2012")
    write_csv(entries_df, str(tmp_path))
    assert (
        next(tmp_path.glob("part-*"))
        .read_text()
        .startswith("id,name,dob,height(m),weight(kg),")
    )
    assert_same_table(
        read_csv(spark, str(tmp_path), ATHLETE_ENTRIES_SCHEMA), entries_df.toArrow()
    )


@pytest.mark.parametrize("multiline", [True, False])
def test_csv_columns_are_resolved_by_header_name(spark, tmp_path, multiline):
    path = tmp_path / "staff.csv"
    path.write_bytes(b"Sport,notes,ID,age\r\njudo,x,c1,old\r\nluge,y,c2,40\r\n")
    coaches_df = read_csv(spark, str(path), COACHES_SCHEMA, ["id"], multiline)
    assert sorted_rows(coaches_df.select("id", "sport", "age", "name")) == [
        ("c1", "judo", None, None),
        ("c2", "luge", 40, None),
    ]
    with pytest.raises(ValueError, match="lacks the columns name"):
        read_csv(spark, str(path), COACHES_SCHEMA, ["id", "name"])


def test_text_lines_are_numbered_in_order_across_files_and_splits(scattered, tmp_path):
    lines = [f"line {number} " if number % 7 else "" for number in range(1, 601)]
    (tmp_path / "a.txt").write_bytes(
        "".join(f"{line}\r\n" for line in lines[:100]).encode()
    )
    (tmp_path / "b.txt").write_text("\n".join(lines[100:]))
    with settings(
        scattered,
        {
            "spark.sql.files.maxPartitionBytes": "700",
            "spark.sql.files.openCostInBytes": "0",
        },
    ):
        assert sorted_rows(
            read_text_log(scattered, str(tmp_path)).select("seq", "line")
        ) == list(enumerate(lines, start=1))


def test_document_part_files_concatenate_to_sorted_json(scattered, tmp_path):
    expected = {
        f"c{comp}": {
            f"u{user}": comp * user - 5 for user in range(1 if comp > 1 else 90)
        }
        for comp in range(1, 12)
    }
    expected['q"\\'] = {"\t": 0}
    items = [
        (section, name, amount)
        for section, members in expected.items()
        for name, amount in members.items()
    ]
    json_documents.write_document(
        create_df(scattered, items, "section string, name string, amount bigint"),
        str(tmp_path),
    )
    assert len(list(tmp_path.glob("part-*"))) > 1
    assert (
        read_document(tmp_path) == json.dumps(expected, indent=4, sort_keys=True) + "\n"
    )


@pytest.mark.parametrize(
    ("items", "sections", "expected"),
    [
        ([], None, {}),
        ([], {"z": json_documents.LIST, "a": json_documents.MAP}, {"z": [], "a": {}}),
        (
            [("z", "é", 1), ("z", "b", 2), ("a", "🙂", None)],
            {"z": "[]", "a": "{}"},
            {"z": ["b", "é"], "a": {"🙂": None}},
        ),
    ],
)
def test_fixed_sections_preserve_order_and_may_be_empty(
    spark, tmp_path, items, sections, expected
):
    json_documents.write_document(
        create_df(spark, items, "section string, name string, amount bigint"),
        str(tmp_path),
        sections,
    )
    assert read_document(tmp_path).isascii()
    assert list(json.loads(read_document(tmp_path)).items()) == list(expected.items())


def test_replace_table_overwrites_own_output_but_not_unrelated_files(spark, tmp_path):
    replace_table(spark.range(5), str(tmp_path))
    assert replace_table(spark.range(2), str(tmp_path)).count() == 2
    (tmp_path / "notes.txt").write_text("keep me")
    with pytest.raises(FileExistsError):
        replace_table(spark.range(1), str(tmp_path))
    assert (tmp_path / "notes.txt").exists()


def test_replace_table_keeps_old_output_on_failure_and_backs_it_up_on_success(
    spark, tmp_path
):
    path = f"{tmp_path}/year=2012"
    replace_table(spark.range(5), path)
    with pytest.raises(Exception, match="lost executor"):
        replace_table(
            spark.range(9).filter(assert_true(col("id") < 8, "lost executor").isNull()),
            path,
        )
    assert spark.read.parquet(path).count() == 5
    assert [child.name for child in tmp_path.iterdir()] == ["year=2012"]

    replace_table(spark.range(2), path)
    (backup_path,) = (tmp_path / REPLACED_SUFFIX).iterdir()
    assert (
        spark.read.parquet(str(tmp_path)).count(),
        spark.read.parquet(str(backup_path)).count(),
    ) == (2, 5)


def test_replace_table_does_not_overwrite_another_jobs_partitioned_table(
    spark, tmp_path
):
    topic_store = FolderTopics(spark, str(tmp_path))
    topic_store.publish(
        "first", create_df(spark, [(1, "a", None, b"x")], MESSAGES_SCHEMA)
    )
    with pytest.raises(FileExistsError):
        replace_table(spark.range(1), str(tmp_path))
    assert topic_store.read(["a"]).count() == 1


def test_upsert_table_vacuums_current_run_folders_and_exports_one_row_per_key(
    spark, tmp_path
):
    increment_df = create_df(spark, [("a", 1)], COUNTS_SCHEMA)
    create_counts_table(spark, tmp_path / "table").upsert(
        "of an earlier run", increment_df
    )
    table = replace(create_counts_table(spark, tmp_path / "table"), grace_seconds=0)
    for load_id in range(8):
        table.upsert(load_id, increment_df)
    assert {int(part.parent.name[:10]) for part in tmp_path.glob("table/*/part-*")} == {
        1,
        8,
        9,
    }
    assert not table.upsert(3, increment_df)
    table.export(f"{tmp_path}/export")
    assert sorted_rows(spark.read.parquet(f"{tmp_path}/export")) == [("a", 9)]


def test_upserts_are_compacted_and_idempotent_per_load(spark, tmp_path):
    table = create_counts_table(spark, tmp_path)
    assert table.read().isEmpty()
    for day in range(1, 19):
        assert table.upsert(
            f"day {day}/a",
            create_df(spark, [("all", day), (f"only {day}", 1)], COUNTS_SCHEMA),
        )
    assert not table.upsert("day 3/a", create_df(spark, [("all", 1000)], COUNTS_SCHEMA))

    superseded = table.superseded_folders()
    assert {int(Path(folder).name[:10]) for folder in superseded} == set(
        range(1, 19)
    ) - {8, 16, 17, 18}
    for part in [part for folder in superseded for part in Path(folder).glob("part-*")]:
        part.write_bytes(b"")
    reopened = create_counts_table(spark, tmp_path)
    assert dict(sorted_rows(reopened.read())) == {
        "all": sum(range(1, 19)),
        **{f"only {day}": 1 for day in range(1, 19)},
    }


def test_failed_upsert_leaves_table_unchanged(spark, tmp_path):
    table = create_counts_table(spark, tmp_path)
    table.upsert(1, create_df(spark, [("a", 1)], COUNTS_SCHEMA))
    fail_on_last_row = when(col("id") < 99, col("id")).otherwise(
        raise_error(lit("lost executor"))
    )
    with pytest.raises(Exception, match="lost executor"):
        table.upsert(
            2,
            spark.range(100).select(
                lit("a").alias("key"), fail_on_last_row.alias("amount")
            ),
        )
    assert sorted_rows(table.read()) == [("a", 1)]
    assert table.upsert(2, create_df(spark, [("a", 5)], COUNTS_SCHEMA))
    assert sorted_rows(table.read()) == [("a", 6)]


def test_retried_append_adds_only_missing_partitions(spark, tmp_path):
    table = AppendTable(spark, str(tmp_path), StructType.fromDDL(COUNTS_SCHEMA), "key")
    batch_df = create_df(spark, [("a", 1), ("b", 2)], COUNTS_SCHEMA)
    table.append(7, batch_df.filter("key = 'a'"))
    assert table.append(7, batch_df) == ["a", "b"]
    table.append(8, batch_df)
    assert sorted_rows(table.read(load=7)) == [(1, "a", "7"), (2, "b", "7")]
    assert sorted_rows(table.read(["b", "absent"])) == [(2, "b", "7"), (2, "b", "8")]


@pytest.mark.parametrize("names", [["../up"], ["a,b"], [""], ["same", "same"]])
def test_invalid_topic_names_are_rejected(spark, tmp_path, names):
    with pytest.raises(ValueError):
        FolderTopics(spark, str(tmp_path)).read(names)


def broker_columns():
    return {
        "partition": lit(2),
        "offset": lit(3),
        "timestamp": lit(minutes_after_start(9)),
    }


def test_kafka_records_take_seq_and_timestamp_from_headers_or_broker_metadata(spark):
    messages_df = create_df(
        spark,
        [(-5, "a", minutes_after_start(1), b"x"), (2**40, "b", None, None)],
        MESSAGES_SCHEMA,
    )
    records_df = to_kafka_records(messages_df).withColumns(broker_columns())
    assert "key" not in records_df.columns
    assert sorted_rows(from_kafka_records(records_df)) == [
        (*message, None) for message in sorted_rows(messages_df)
    ]

    headerless_df = records_df.withColumn(
        "headers", lit(None).cast(records_df.schema["headers"].dataType)
    )
    assert sorted_rows(from_kafka_records(headerless_df)) == [
        (3, "a", minutes_after_start(9), b"x", 2),
        (3, "b", minutes_after_start(9), None, 2),
    ]


def test_kafka_topic_store_reads_from_earliest_offset_with_headers(spark, monkeypatch):
    """No broker is available, so the connector is stubbed to record its options. The address is a placeholder."""
    messages_df = create_df(spark, [(1, "a", None, b"x")], MESSAGES_SCHEMA)
    records_df = to_kafka_records(messages_df).withColumns(broker_columns())
    calls = []

    def record_call(_, **options):
        calls.append(options)
        return records_df

    for cls, method in [
        (DataFrameWriter, "save"),
        (DataFrameReader, "load"),
        (DataStreamReader, "load"),
    ]:
        monkeypatch.setattr(cls, method, record_call)
    topic_store = KafkaTopicStore(spark, "broker.invalid:9092")
    topic_store.publish("first", messages_df)
    assert (
        sorted_rows(topic_store.read(["a", "b"]))
        == sorted_rows(topic_store.subscribe(["a", "b"]))
        == [(1, "a", None, b"x", None)]
    )

    connection_options = {
        "format": "kafka",
        "kafka.bootstrap.servers": "broker.invalid:9092",
    }
    read_options = {
        **connection_options,
        "subscribe": "a,b",
        "startingOffsets": "earliest",
        "includeHeaders": "true",
    }
    assert calls == [
        {**connection_options, "mode": "append"},
        read_options,
        read_options,
    ]


def test_scratch_root_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(
        master="yarn",
        getCheckpointDir=lambda: None,
        setCheckpointDir=lambda folder: None,
    )
    configured_session = SimpleNamespace(
        sparkContext=spark_context, conf={"spark.checkpoint.dir": "hdfs:///shared/"}
    )
    assert get_scratch_root(configured_session) == "hdfs:///shared"
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_scratch_root(SimpleNamespace(sparkContext=spark_context, conf={}))
