"""Tests for reading, cleaning and writing CSV files. All listings and malformed records are synthetic."""

from __future__ import annotations

import csv
import json
import random

import pandas as pd
import pytest
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql.functions import array, col, input_file_name
from pyspark.sql.types import StructType

from tests.support import assert_same_rows, make_df, collect_rows
from tillworks.plans.listing_files import clean_csv, import_records, profile_csv
from tillworks.schema import CSV_RECORDS
from tillworks.sources.csv_files import read_csv, read_export, write_csv

LISTINGS_CSV = """title,rating,ratings_count,initial_price,final_price,note
lamp,4.5,10,100,90,
"lamp",4.50,10,100,90

desk,4.0,5,200,180,
,4.0,5,200,180,
desk,NA,,300,250,
too,many,fields,in,this,one,record
mug,3.5,3,50,45,
"""


def make_edge_case_rows(count: int, alphabet: str) -> list[tuple]:
    rng = random.Random(count)
    lengths = [0, 1, 1, 2, 3, 5, 8] * 10 + [900]
    return [
        tuple(
            "".join(rng.choices(alphabet, k=rng.choice(lengths))) or None
            for _ in range(3)
        )
        for _ in range(count)
    ]


def pandas_to_rows(pdf: pd.DataFrame) -> list[tuple]:
    return list(
        pdf.astype(object).where(pdf.notna(), None).itertuples(index=False, name=None)
    )


@pytest.fixture
def source(tmp_path):
    (tmp_path / "source").mkdir()
    return tmp_path / "source"


@pytest.mark.parametrize(
    "block_bytes, line_end", [(311, "\n"), (1000, "\r\n"), (1 << 20, "\n")]
)
def test_reads_records_across_partition_boundaries(
    spark, source, block_bytes, line_end
):
    files = {
        "one.csv": make_edge_case_rows(400, 'a é,,""\n\n\\'),
        "two.csv": make_edge_case_rows(30, "ab\n"),
        "three.csv": [],
    }
    for name, rows in files.items():
        with open(source / name, "w", encoding="utf-8-sig", newline="") as file:
            csv.writer(file, lineterminator=line_end).writerows(
                [("a.b", "c d", "e"), *rows]
            )
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", block_bytes)
    table = read_csv(session, str(source))
    assert table.rows.columns == ["a.b", "c d", "e"]
    assert_same_rows(table.rows, [row for rows in files.values() for row in rows])
    assert table.rejected.isEmpty()


def test_rejects_only_invalid_records_and_reports_line_numbers(spark, source):
    (source / "a.csv").write_text(
        'size,count\n12" wide,1\n"two\nlines",2\n"a"b,3\nfine,x\nlast,5\n"never closed,6\n'
    )
    table = read_csv(spark, str(source), StructType.fromDDL("size string, count int"))
    assert_same_rows(table.rows, [("two\nlines", 2), ("last", 5)])
    assert_same_rows(
        table.rejected.select("line_no", "outcome", "record_text"),
        [
            (2, "malformed", '12" wide,1'),
            (5, "malformed", '"a"b,3'),
            (6, "unfit", "fine,x"),
            (8, "malformed", '"never closed,6'),
        ],
    )


@pytest.mark.parametrize("last_line", ["", '"quoted, late",-1\n'])
def test_unclosed_quote_does_not_consume_following_lines(spark, source, last_line):
    (source / "a.csv").write_text(
        'name,count\n"never closed,0\n' + "good,1\n" * 200_000 + last_line
    )
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", 50_000)
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    table = read_csv(session, str(source))
    assert table.rows.count() == 200_000 + bool(last_line)
    assert collect_rows(table.rejected.select("line_no", "record_text")) == [
        (2, '"never closed,0')
    ]
    assert (
        max(
            count
            for _, count in table.records.groupBy(input_file_name()).count().collect()
        )
        < 80_000
    )


@pytest.mark.parametrize("block_bytes", [97, 1 << 20])
def test_malformed_quote_handling_matches_sequential_parsing(
    spark, source, block_bytes
):
    # Map each line to (whether it opens a quoted field when starting a record, its effect on an open quoted field).
    effects = {
        "a,b": (False, "keeps"),
        'a,""': (False, "keeps"),
        'a,"b': (True, "breaks"),
        '"a",b': (False, "breaks"),
        'a",b': (False, "closes"),
        'a,"': (True, "closes"),
        'a","b': (True, "keeps"),
    }
    lines, record_starts, i = (
        random.Random(1).choices(list(effects), [30, 1, 2, 1, 1, 1, 1], k=2500),
        [],
        0,
    )
    while i < len(lines):
        record_starts.append((i + 2,))
        end = next(
            (j for j in range(i + 1, len(lines)) if effects[lines[j]][1] != "keeps"),
            None,
        )
        i = 1 + (
            end
            if effects[lines[i]][0] and end and effects[lines[end]][1] == "closes"
            else i
        )
    (source / "a.csv").write_text("\n".join(["x,y", *lines]))
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", block_bytes)
    assert_same_rows(
        read_csv(session, str(source)).records.select("line_no"), [(1,), *record_starts]
    )


def test_head_returns_typed_rows_in_file_order(spark, source):
    (source / "b.csv").write_text("n\n1\n0\n")
    (source / "a.csv").write_text("n\n9\n\n5,5\n10\n")
    assert collect_rows(read_csv(spark, str(source)).head(3)) == [(9,), (10,), (1,)]


def test_rejects_files_with_mismatched_headers(spark, source):
    (source / "a.csv").write_text("a,b\n1,2\n")
    (source / "b.csv").write_text("b,a\n1,2\n")
    with pytest.raises(ValueError, match="header"):
        read_csv(spark, str(source))


def test_types_are_inferred_from_every_value(spark, source):
    columns = {
        "whole": (["1", "-2", "+03"], "bigint"),
        "gappy": (["1", "NA", "3"], "double"),
        "huge": (["1", "2", "9223372036854775808"], "double"),
        "notation": (["-4.50", ".5", "1e3"], "double"),
        "nothing": (["", '""', "#N/A N/A"], "double"),
        "flag": (["TRUE", "false", ""], "boolean"),
        "suffix": (["1", "2", "12d"], "string"),
        "padded": (["1", "2", " 3"], "string"),
        "yes": (["true", "y", "false"], "string"),
        "day": (["2024-01-01"] * 3, "string"),
    }
    records = [columns, *zip(*(values for values, _ in columns.values()))]
    (source / "a.csv").write_text("\n".join(map(",".join, records)))
    profile_df = profile_csv(spark, str(source))
    assert_same_rows(
        profile_df.select("column_name", "inferred_type"),
        [(name, dtype) for name, (_, dtype) in columns.items()],
    )


def test_clean_csv_end_to_end_and_rerun(spark, source, tmp_path):
    target = tmp_path / "target"
    (source / "a.csv").write_text(LISTINGS_CSV)
    result = clean_csv(spark, str(source), str(target))
    assert (result.shape, result.duplicates_removed) == ((6, 6), 2)
    assert (
        json.loads((target / "report.json").read_text())["missing_values"]
        == result.missing_values
    )
    assert list(result.missing_values.values()) == [1, 1, 1, 0, 0, 6]
    assert collect_rows(result.quarantine.select("line_no", "outcome")) == [
        (8, "malformed")
    ]
    expected = [
        ("lamp", 4.5, 10.0, 100, 90, None, 1000.0),
        ("desk", 4.0, 5.0, 200, 180, None, 1000.0),
        ("desk", 4.1, 6.6, 300, 250, None, 1980.0),
        ("mug", 3.5, 3.0, 50, 45, None, 150.0),
    ]
    assert_same_rows(
        read_export(spark, result.export_path, result.export_schema), expected
    )

    (target / "notes.txt").write_text("not the job's")
    (source / "a.csv").write_text(LISTINGS_CSV.splitlines()[0])
    rerun = clean_csv(spark, str(source), str(target))
    assert (
        read_export(spark, rerun.export_path, rerun.export_schema).isEmpty()
        and rerun.quarantine.isEmpty()
    )
    assert (target / "notes.txt").exists()
    with pytest.raises(ValueError, match="own source"):
        clean_csv(spark, rerun.export_path, str(target))


def test_ml_models_work_in_same_session_after_clean_csv(spark, source, tmp_path):
    (source / "a.csv").write_text(LISTINGS_CSV)
    clean_csv(spark, str(source), str(tmp_path / "target"))
    train_df = spark.range(2).select(
        col("id").alias("label"), array_to_vector(array("id")).alias("features")
    )
    assert (
        len(LogisticRegression(maxIter=1).fit(train_df).transform(train_df).collect())
        == 2
    )


def test_clean_csv_matches_pandas(spark, source, tmp_path):
    rng = random.Random(11)
    choices = {
        "the.title": ["b", "a", "a, or\nb", "NA"],
        "in stock": ["True", "false", ""],
        "initial_price": ["10", "1e1", "2.5", "nan"],
        "ratings_count": ["1", "2"],
    }
    generated = pd.DataFrame(
        {name: rng.choices(values, k=200) for name, values in choices.items()}
    )
    generated.to_csv(source / "a.csv", index=False)
    raw = pd.read_csv(source / "a.csv")
    fill_values = {
        name: values.mode()[0] if values.dtype == object else values.mean()
        for name, values in raw.items()
    }
    expected = {
        tuple(
            fill_values[name] if value is None else value
            for name, value in zip(raw, row)
        )
        for row in pandas_to_rows(raw)
    }

    clean_csv(spark, str(source), str(tmp_path / "target"))
    exported = pd.concat(
        map(pd.read_csv, (tmp_path / "target" / "cleaned").glob("*.csv"))
    )
    assert list(exported.columns) == [*choices, "total_amount"]
    assert_same_rows(
        pandas_to_rows(exported), [(*row, row[2] * row[3]) for row in expected]
    )


def test_export_round_trips_with_spark_and_stdlib_csv(spark, tmp_path):
    rows, schema = make_edge_case_rows(
        3000, 'a ,""\n\r\t\\#\0\ufeff\U0001f9fa'
    ), StructType.fromDDL("a string, b string, c string")
    write_csv(make_df(spark, rows, schema), str(tmp_path / "export"))
    assert_same_rows(read_export(spark, str(tmp_path / "export"), schema), rows)
    parsed = []
    for path in (tmp_path / "export").glob("*.csv"):
        with open(path, encoding="utf-8", newline="") as file:
            header, *records = csv.reader(file)
        assert header == schema.names
        parsed += [tuple(field or None for field in record) for record in records]
    assert_same_rows(parsed, rows)


def test_export_does_not_overwrite_unrelated_files(spark, source):
    (source / "precious.csv").write_text("a\n")
    for target in (source, source / "precious.csv"):
        with pytest.raises(FileExistsError):
            write_csv(spark.range(1), str(target))
    assert (source / "precious.csv").exists()


def test_export_round_trips_extreme_numeric_values(spark, tmp_path):
    rows = [
        (float("-inf"), -(2**63), True),
        (5e-324, 2**63 - 1, False),
        (0.1 + 0.2, None, None),
    ]
    schema = StructType.fromDDL("number double, count bigint, flag boolean")
    write_csv(make_df(spark, rows, schema), str(tmp_path / "export"))
    assert (
        sorted(collect_rows(read_export(spark, str(tmp_path / "export"), schema)))
        == rows
    )


def test_import_writes_typed_rows_and_quarantines_raw_text(spark, tmp_path):
    records_df = make_df(
        spark, enumerate(["a,1", "b", "", "c,x", "d,1,2"]), CSV_RECORDS
    )
    result = import_records(
        records_df, StructType.fromDDL("name string, count bigint"), str(tmp_path)
    )
    assert_same_rows(
        result.select("record_no", "outcome"),
        enumerate(["ok", "padded", "empty", "unfit", "malformed"]),
    )
    assert_same_rows(
        spark.read.parquet(str(tmp_path / "rows")), [(0, "a", 1), (1, "b", None)]
    )
    assert_same_rows(
        spark.read.parquet(str(tmp_path / "quarantine")),
        [(3, "c,x", "unfit"), (4, "d,1,2", "malformed")],
    )
