"""Input tables for the tests. All names and values, including malformed ones, are synthetic."""

import codecs
import random
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

_ARROW_TYPES = {
    "string": pa.string(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "binary": pa.binary(),
}

SCHEMAS = {
    "raw_sales": "make string, body_type string, year_month string, units_sold string, "
    "model_name string, province string, remark string, loaded_at timestamp_ntz",
    "make_translations": "make string, make_english string",
    "export_files": "file_id bigint, file_name string, received_at timestamp_ntz, file_bytes binary",
    "sales_history": "make_id bigint, make string, body_type string, year_month date, units_sold bigint",
    "sales_corrections": "correction_id bigint, issued_at timestamp_ntz, change_type string, make string, "
    "body_type string, year_month date, units_sold bigint, remark string",
    "forecast_archive": "run_date date, make string, body_type string, year_month date, units_sold bigint, "
    "split string, predicted_units_sold double",
    "dealer_deliveries": "delivery_id bigint, delivered_at timestamp_ntz, reported_at timestamp_ntz, "
    "dealer_id bigint, make string, body_type string, units_sold bigint",
    "lineitem": "l_partkey bigint, l_quantity double, l_shipdate timestamp_ntz",
    "part": "p_partkey bigint, p_brand string, p_type string",
}

# The last two values sort in opposite orders by UTF-8 bytes and by UTF-16 code units.
EDGE_CASE_MAKES = [
    "Alpha",
    "alpha",
    " Alpha",
    "",
    "NA",
    'Q "R", S/T',
    "Line\nBreak",
    "Citroën",
    "甲汽",
    "Ｚ",
    "𠮷",
]
BODY_TYPES = ["SUV", "Van/Bus", "Open Top"]


def month(number, year=2018):
    """Return the first day of the month ``number`` months after January of ``year``."""
    return date(year + number // 12, number % 12 + 1, 1)


def build_series_rows(make, units, body_type="SUV", start=0):
    """Build sales history rows for consecutive months, skipping months whose value is None."""
    return [
        (1, make, body_type, month(start + offset), value)
        for offset, value in enumerate(units)
        if value is not None
    ]


def create_dataframe(spark, table_name, rows):
    return spark.createDataFrame(
        create_arrow_table(table_name, rows), SCHEMAS[table_name]
    )


def create_arrow_table(table_name, rows):
    fields = [field.split() for field in SCHEMAS[table_name].split(", ")]
    schema = pa.schema(
        [(column, _ARROW_TYPES[data_type]) for column, data_type in fields]
    )
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows], schema
    )


def write_tables(folder, **rows):
    """Write every input table to ``folder`` as Parquet. Tables not given in ``rows`` are written empty."""
    Path(folder).mkdir(exist_ok=True)
    for table_name in SCHEMAS:
        pq.write_table(
            create_arrow_table(table_name, rows.get(table_name, [])),
            Path(folder, f"{table_name}.parquet"),
        )
    return str(folder)


def append_file(folder, table_name, rows):
    """Append a Parquet part file to a table's directory."""
    table_dir = Path(folder, f"{table_name}.parquet")
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        create_arrow_table(table_name, rows),
        table_dir / f"part-{len(list(table_dir.iterdir()))}.parquet",
    )


def read_rows(folder, table_name):
    return [
        tuple(row.values())
        for row in pq.read_table(Path(folder, f"{table_name}.parquet")).to_pylist()
    ]


def build_edge_case_tables():
    """Build small, deterministic tables containing nulls, ties, duplicates, gaps and edge-case strings."""
    rng = random.Random(7)
    tables = {
        "raw_sales": _generate_raw_sales(rng),
        "make_translations": _generate_translations(),
        "sales_history": _generate_history(rng),
        "sales_corrections": _generate_corrections(rng),
        "forecast_archive": _generate_archive(rng),
        "dealer_deliveries": _generate_deliveries(rng),
        "lineitem": _generate_order_lines(rng),
    }
    for rows in tables.values():
        rows += rng.sample(rows, len(rows) // 10)
        rng.shuffle(rows)
    parts = [
        (1, "B1", "T1"),
        (2, "B1", "T1"),
        (3, "B1", "T2"),
        (4, None, "T1"),
        (5, "B2", None),
    ]
    return {**tables, "export_files": _generate_export_files(), "part": parts}


def _generate_raw_sales(rng):
    makes = [
        *EDGE_CASE_MAKES,
        None,
        "  ",
        " 甲汽 ",
        "\t甲汽",
        "甲汽\N{IDEOGRAPHIC SPACE}",
        "乙汽",
        "乙新",
        "丁汽",
        "ＡＬＰＨＡ",
    ]
    periods = [
        None,
        "",
        "201801",
        "2018-1",
        "01/2018",
        "2018-13",
        "2018-00",
        " 2018-01",
        "2018-01 ",
        "2018.01",
    ]
    periods += [
        "0000-01",
        "0001-01",
        "9999-12",
        "2018-01-15",
        "2018/01/15",
        "2018-01/15",
        "２０１８-01",
        "pending",
    ]
    counts = [
        None,
        "",
        " ",
        "0",
        "-5",
        "+7",
        "0.5",
        "12.7",
        "1,250",
        ",5",
        "5e2",
        "30 pcs",
        "abc",
        "１２",
        "+",
        "- 3",
    ]
    counts += [
        "\t8",
        "\n9",
        "\v4",
        "\N{IDEOGRAPHIC SPACE}6",
        "9" * 20,
        "0" * 25 + "3",
        "9223372036854775808",
    ]
    remarks = [
        None,
        "",
        " padded ",
        'a "quote", and\na break',
        "return\r\nand feed",
        "back\\slash\\",
    ]

    def build_row(make, body_type, period, units, loaded_month):
        loaded_at = datetime.combine(
            month(loaded_month), datetime.min.time()
        ) - timedelta(seconds=rng.randrange(2))
        extra_fields = (
            rng.choice(["M1", "M2", None]),
            rng.choice(["North", None]),
            rng.choice(remarks),
        )
        return make, body_type, period, units, *extra_fields, loaded_at

    valid_rows = [
        build_row(
            make,
            "SUV",
            month(offset).strftime(fmt),
            str(rng.randint(1, 9) * 10),
            offset + rng.randrange(4),
        )
        for make, month_count in (
            ("甲汽", 30),
            ("乙汽", 16),
            ("乙新", 10),
            ("Line\nBreak", 17),
            ("丁汽", 14),
        )
        for offset in range(month_count)
        for fmt in ("%Y-%m", "%Y/%m")
    ]
    dirty_rows = [
        build_row(
            rng.choice(makes),
            rng.choice(["SUV", "SUV", "SUV ", "suv", "Van/Bus", " ", None]),
            rng.choice(periods),
            rng.choice(counts),
            rng.randrange(-1, 15),
        )
        for _ in range(1200)
    ]
    return [*valid_rows, *dirty_rows, build_row("戊汽", "SUV", "2018-01", "0", 1)]


def _generate_translations():
    entries = [
        ("甲汽", "Alpha"),
        (" 甲汽", "Omega"),
        ("乙汽", "Beta"),
        ("乙新", "Beta"),
        ("乙新", None),
        ("丁汽", None),
    ]
    entries += [
        ("戊汽", "Delta"),
        ("未用", "Unused"),
        (None, "Nobody"),
        ("", "Blank"),
        ("Ｚ", ""),
        ("𠮷", " Padded "),
    ]
    chain = [
        (f"Step {step * 7 % 20}", f"Step {(step + 1) * 7 % 20}") for step in range(19)
    ]
    cycles = [
        ("alpha", "alpha"),
        ("Into", "Ring A"),
        ("Ring A", "Ring B"),
        ("Ring B", "Ring A"),
        ("To", "alpha"),
    ]
    return [*entries, *chain, *cycles]


def _generate_history(rng):
    rows = [
        *build_series_rows("Constant", [50] * 26),
        *build_series_rows("Fifteen", range(1, 16), start=3),
        *build_series_rows("Sixteen", [800, 801, 200, 201] * 4, start=4),
        *build_series_rows("Twin A", [20000, 20201, 7], start=14),
        *build_series_rows("Twin B", [20000, 20201, 7], start=14),
        (9000, "Undated", "SUV", None, 4),
        (2, "Undated", "SUV", None, 4),
    ]
    for make_id, make in enumerate(EDGE_CASE_MAKES):
        for body_type in rng.sample(BODY_TYPES, rng.randint(1, 2)):
            start = rng.randrange(20)
            base_units = rng.choice([3, 40, 900])
            rows.append((make_id * 3, make, body_type, None, base_units))
            for offset in range(start, start + rng.choice([1, 2, 9, 14, 19, 30])):
                for _ in range(rng.choices([0, 1, 3], [1, 14, 1])[0]):
                    units = (
                        rng.randint(base_units, 2 * base_units)
                        * rng.choices([1, 12], [20, 1])[0]
                    )
                    rows.append((make_id * 3, make, body_type, month(offset), units))
    return rows


def _generate_corrections(rng):
    rows = [
        (
            correction_id,
            datetime(2020, 3, rng.randint(1, 3)),
            rng.choice(["upsert", "upsert", "upsert", "delete", "DELETE", None]),
            rng.choice([*EDGE_CASE_MAKES[:4], "Newcomer", None]),
            rng.choice(["SUV", "SUV", "Van/Bus", None]),
            rng.choice([month(10), month(15), month(21), month(70), None]),
            rng.choice([None, -1, 0, 1, 25, 300]),
            None,
        )
        for correction_id in rng.sample(range(1000), 300)
    ]
    issued_at = datetime(2020, 4, 1)
    delete_existing_month = (
        1001,
        issued_at,
        "delete",
        "Sixteen",
        "SUV",
        month(5),
        None,
        None,
    )
    upsert_new_month = (1002, issued_at, "upsert", "Fifteen", "SUV", month(0), 5, None)
    return [*rows, delete_existing_month, upsert_new_month]


def _generate_archive(rng):
    rows = [(date(2019, 6, 1), "Alpha", "SUV", month(0), 5, "Train", 4.0)]
    for run_date in (date(2019, 1, 15), date(2020, 1, 15), date(2021, 1, 15)):
        for make in rng.sample(EDGE_CASE_MAKES, 9):
            body_type = rng.choice(["SUV", "SUV", "SUV", "Open Top"])
            noise = rng.choice([0, 0, 4, 30, None])
            for offset in rng.sample(range(14), 11):
                split = (
                    "Train" if offset < 8 else "Validation" if offset < 11 else "Test"
                )
                units = 20 if noise == 0 else rng.randint(1, 40)
                predicted = (
                    None
                    if noise is None or rng.random() < 0.1
                    else units + rng.uniform(-noise, noise)
                )
                rows.append(
                    (run_date, make, body_type, month(offset), units, split, predicted)
                )
    return rows


def _generate_deliveries(rng):
    rows = []
    for delivery_id in range(500):
        month_boundary = datetime.combine(
            month(rng.choice([1, 2, 3, 6, 12, 13])), datetime.min.time()
        )
        delivered_at = month_boundary - timedelta(seconds=rng.randrange(2))
        reported_at = month_boundary + timedelta(
            days=rng.choice([0, 10, 10, 150]), microseconds=-rng.randrange(2)
        )
        rows.append(
            (
                delivery_id,
                rng.choices([delivered_at, None], [20, 1])[0],
                reported_at,
                rng.choice([1, 2, 3, None]),
                rng.choice([*EDGE_CASE_MAKES[:7], None]),
                rng.choice(["SUV", "SUV", "SUV", "Open Top", None]),
                rng.choice([None, -20, -5, 0, 5, 5, 20, 60]),
            )
        )
    return rows


def _generate_order_lines(rng):
    quantities = [
        None,
        float("nan"),
        float("inf"),
        float("-inf"),
        -30.0,
        0.0,
        2.5,
        7.0,
        11.0,
        40.0,
    ]
    ship_dates = [
        None,
        *(
            datetime.combine(month(offset), datetime.min.time()) + timedelta(days=9)
            for offset in range(22)
        ),
    ]
    part_keys = [1, 2, 3, 3, 4, 5, 6, None]
    return [
        (rng.choice(part_keys), rng.choice(quantities), rng.choice(ship_dates))
        for _ in range(1500)
    ]


def _generate_export_files():
    header = "make,body_type,year_month,units_sold"
    csv_texts = [
        f"{header}\nAlpha,SUV,2018-01,5\nAlpha,SUV,2018-01,5\n",
        f'\r\n\n{header.upper()},Remark\r\n"Q ""R"", S","Open\r\nTop",2018-02,"1,250",x\r\n\r\n 甲汽 ,\t,2018/03,7',
        'Units_Sold;"Note, long";Make;Body_Type;Year_Month\n1,5;"a;b";Citroën;SUV;2018-04\n;;;;\n1;2;3;4;5;6\n',
        f'{header}\nshort\n""\n \nNA,"N/A",null,#N/A N/A\nna, NA,Null,-1.#IND\na,b,c,d,\n"a\n\nb",c,d,"e"\n',
        f'{header}\n"{"long, " * 20000}",SUV,2018-05,""""\n',
        f"{header}\n",
        header,
        "",
        "\n\r\n",
        header.replace(",", "\t") + "\nAlpha\tSUV\t2018-01\t5\n",
        "make, body_type,units_sold\nAlpha,SUV,5\n",
    ]
    contents = [text.encode() for text in csv_texts]
    contents += [
        csv_texts[2].encode("latin-1"),
        codecs.BOM_UTF8 + contents[0],
        codecs.BOM_UTF8,
    ]
    contents += [
        codecs.BOM_UTF8 + contents[0] + b"\xe9",
        contents[0] + b"\xed\xa0\x80,\x85,\x00,1\n",
    ]
    contents += [contents[0], contents[7], contents[0], contents[10]]
    return [
        (
            100 - index * 13 % 97,
            "export.csv",
            datetime(2024, 1, 1 + index * 5 % 28),
            content,
        )
        for index, content in enumerate(contents)
    ]
