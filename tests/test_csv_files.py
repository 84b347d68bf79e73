"""Tests for reading and writing CSV, using synthetic files with edge-case content."""

import random
from datetime import date

import pytest
from pyspark.errors import PySparkException

from salescast import cli
from salescast.errors import MalformedInputError, MissingInputError
from salescast.plans.intake import load_csv_folder
from salescast.sources.csv_files import read_csv, read_stage, write_csv
from salescast.sources.tables import normalize_headers
from salescast.sources.warehouse import Warehouse
from tests.support import plain
from tests.support.compare import assert_same_rows, get_executed_plan, collect_rows
from tests.support.tables import read_rows

HEADER = "make,body_type,year_month,units_sold"


@pytest.mark.parametrize("encoding", ["utf-8", "utf-8-sig", "latin-1"])
@pytest.mark.parametrize(
    ("sep", "end", "note"), [(",", "\n", "plain"), (";", "\r\n", "two\nlines")]
)
def test_dialects_are_detected(spark, tmp_path, encoding, sep, end, note):
    lines = [
        ["MAKE", "units.sold"],
        [" Citroën ", '"1,250"'],
        ["NA", '"N/A"'],
        [],
        ['"a ""b"" \\"', f'"{note}"'],
    ]
    path = tmp_path / "raw sales.csv"
    path.write_bytes("".join(sep.join(line) + end for line in lines).encode(encoding))
    df = normalize_headers(read_csv(spark, str(path)))
    assert df.columns == ["Make", "Units.Sold"]
    assert collect_rows(df) == [
        (" Citroën ", "1,250"),
        (None, None),
        ('a "b" \\', note),
    ]


def test_encoding_and_separator_are_detected_per_file(spark, tmp_path):
    (tmp_path / "latin 1.csv").write_bytes(
        "make;units\nCitroën;1,5\n".encode("latin-1")
    )
    (tmp_path / "b.csv").write_bytes("MAKE,units\n甲;汽,2\n".encode("utf-8-sig"))
    df = read_csv(spark, str(tmp_path))
    assert_same_rows(df, [("Citroën", "1,5"), ("甲;汽", "2")])
    assert "latin" not in get_executed_plan(df)


def test_multiline_records_are_reassembled_without_passing_file_name_to_arrow(
    spark, tmp_path
):
    (tmp_path / "a.csv").write_bytes(
        'make;note\nCitroën;"two\nlines"\n'.encode("latin-1")
    )
    (tmp_path / "b.csv").write_bytes("make,note\n甲;汽,plain\n".encode())
    df = read_csv(spark, str(tmp_path))
    assert_same_rows(df, [("Citroën", "two\nlines"), ("甲;汽", "plain")])
    (arrow_node,) = (
        node for node in get_executed_plan(df).splitlines() if "MapInArrow" in node
    )
    assert "line#" in arrow_node and "file#" not in arrow_node


def test_explicit_encoding_and_separator_override_detection(spark, tmp_path):
    (tmp_path / "a.csv").write_bytes('make|units\n"é|\n"|1,5\n'.encode())
    assert collect_rows(read_csv(spark, str(tmp_path), "ISO-8859-1", "|")) == [
        ("Ã©|\n", "1,5")
    ]


@pytest.mark.parametrize(
    ("content", "error", "complaint"),
    [
        (
            "units,make\n2,Beta\n",
            MalformedInputError,
            "bad one.csv have different headers",
        ),
        (
            'make,units\nA,1\n"B,2\n' + "C,3\n" * 1000,
            MalformedInputError,
            "bad one.csv has a quote that is never",
        ),
        (
            "make,units\nA,1,250\n",
            PySparkException,
            "bad one.csv has a record with more fields .*: A,1,250",
        ),
    ],
    ids=["other header", "unclosed quote", "surplus field"],
)
def test_malformed_file_error_includes_file_name(
    spark, tmp_path, content, error, complaint
):
    (tmp_path / "a.csv").write_text("make,units\nAlpha,1\n")
    (tmp_path / "bad one.csv").write_text(content)
    with pytest.raises(error, match=complaint):
        read_csv(spark, str(tmp_path)).count()


def test_blank_and_duplicate_headers_are_named_by_position(spark, tmp_path):
    (tmp_path / "a.csv").write_text(",make,MAKE\n0,Alpha,Beta\n")
    assert read_csv(spark, str(tmp_path)).first().asDict() == {
        "column_0": "0",
        "make": "Alpha",
        "column_2": "Beta",
    }


@pytest.mark.parametrize(
    ("field", "make"),
    [
        ('"Alpha, Ltd"', "Alpha, Ltd"),
        ('5" Wheel', '5" Wheel'),
        ('"One\nor, two\r\n\nlines"', "One\nor, two\r\n\nlines"),
    ],
    ids=["quoted separator", "stray quote", "quoted line breaks"],
)
def test_large_file_is_split_across_partitions(spark, tmp_path, settings, field, make):
    path = tmp_path / "large.csv"
    path.write_bytes(
        (
            "make,units\n" + "".join(f"{field},{units}\n" for units in range(5000))
        ).encode()
    )
    with settings({"spark.sql.files.maxPartitionBytes": "10000"}):
        df = read_csv(spark, str(path))
    assert df.selectExpr("spark_partition_id()").distinct().count() > 5
    assert_same_rows(df, [(make, str(units)) for units in range(5000)])


@pytest.mark.parametrize(
    "changed",
    [
        {"spark.sql.execution.arrow.maxRecordsPerBatch": "3"},
        {
            "spark.sql.files.maxPartitionBytes": "150",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        },
    ],
    ids=["whole files", "tiny splits"],
)
def test_every_record_in_folder_is_loaded_or_reported(
    spark, odd_dir, tmp_path, settings, changed
):
    rng, input_dir = random.Random(0), tmp_path / "in"
    contents = [
        row[-1] for row in read_rows(odd_dir, "export_files") if len(row[-1]) < 1000
    ]
    contents.append(
        f'{HEADER}\n"{"spans, many splits" + chr(10) * 9:*^500}",b,c,d,surplus\nlast'.encode()
    )
    for index in range(24):
        header = [
            HEADER,
            HEADER.replace(",", ";"),
            "\n" * 160 + f'{HEADER},"two\nlines"',
        ][index % 3]
        body = "".join(
            rng.choices(['"', '""', ",", ";", "\n", "\r\n", "\r", "é", "text"], k=100)
        )
        contents.append(f"{header}\n{body}.".encode(rng.choice(["utf-8", "latin-1"])))
    input_dir.mkdir()
    for index, content in enumerate(contents):
        (input_dir / f"export {index}+.csv").write_bytes(content)
    expected = {
        f"file:{file}": plain.validate_csv(file.read_bytes())
        for file in input_dir.iterdir()
    }

    with settings({**changed, "spark.sql.files.openCostInBytes": "0"}):
        errors_df = load_csv_folder(spark, str(input_dir), tmp_path / "out")
    assert errors_df.select("reason").distinct().count() == 5
    assert_same_rows(
        errors_df,
        [(file, *error) for file, (_, errors) in expected.items() for error in errors],
    )
    loaded_df = Warehouse(spark, tmp_path / "out").table("csv_rows")
    assert_same_rows(
        loaded_df,
        [(file, *row) for file, (rows, _) in expected.items() for row in rows],
    )


def test_strict_load_allows_missing_fields_but_rejects_extra_fields(
    spark, tmp_path, capsys
):
    input_dir = tmp_path / "in"
    out_dir = tmp_path / "out"
    input_dir.mkdir()
    (input_dir / "short.csv").write_text(f"{HEADER}\nA,SUV\n")
    errors_df = load_csv_folder(spark, str(input_dir), out_dir, strict=True)
    assert collect_rows(errors_df.drop("file")) == [(1, "missing_fields", 2, "A,SUV")]
    (input_dir / "long.csv").write_text(f"{HEADER}\nB,SUV,2023-01,1,250\n")
    assert cli.main(["load", str(input_dir), str(out_dir), "--strict"]) == 1
    assert "long.csv cannot be loaded whole: surplus_fields" in capsys.readouterr().err
    assert collect_rows(Warehouse(spark, out_dir).table("csv_rows").drop("file")) == [
        ("A", "SUV", None, None)
    ]


def test_missing_and_empty_files_raise(spark, tmp_path):
    with pytest.raises(MissingInputError, match="not found"):
        read_csv(spark, str(tmp_path / "absent.csv"))
    (tmp_path / "empty.csv").touch()
    with pytest.raises(MissingInputError, match="no header"):
        read_csv(spark, str(tmp_path / "empty.csv"))


def test_csv_round_trip_preserves_values(spark, tmp_path):
    names = [
        None,
        "",
        " ",
        " a ",
        "\t",
        "NA",
        "a\rb",
        "a\r\nb",
        "a\nb",
        '"',
        '""',
        "#x",
        "\\",
        "a,b",
        "\0",
        "𠮷",
    ]
    rows = [
        (name, number, date(2023, 1, 1) if number % 2 else None, number / 7)
        for number, name in enumerate(names)
    ]
    df = spark.createDataFrame(rows, "name string, number int, day date, ratio double")
    path = str(tmp_path / "out")
    write_csv(df.limit(3), path)
    write_csv(df, path, ["number"])
    assert_same_rows(read_stage(spark, path, df.schema), rows, tolerance=0)
    string_df = read_csv(spark, path).select("name", "number")
    assert_same_rows(
        string_df,
        [
            (None if name in ("", "NA") else name, str(number))
            for name, number, *_ in rows
        ],
    )
