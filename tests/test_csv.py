"""Tests for reading and writing CSV. All names and malformed lines are synthetic."""

from __future__ import annotations

import csv
import io

import pytest

from tallyhouse.jobs import loading
from tallyhouse.operators import constraints
from tallyhouse.schemas import ACCOUNTS, BANK_TABLES, CUSTOMERS
from tallyhouse.sources import csv_export, csv_files, filesystem
from tallyhouse.sources.bank import DataFolder
from tallyhouse.sources.csv_format import parse_lines
from tests.comparison import assert_same_rows
from tests.rows import make_landing_lines, table, values


def test_fields_are_unquoted_but_never_trimmed(spark):
    lines = [
        '1,"Ray, ""Bee""", Hill ,1.5,2024-02-29\r',
        '"02",a\\b,"\\N",,\\N',
        "",
        "\r",
    ]
    parsed_df = parse_lines(
        make_landing_lines(spark, {"a/customers.csv": lines}), CUSTOMERS
    )
    assert values(
        parsed_df, "customer_id", "full_name", "region", "income", "fault"
    ) == [
        (1, 'Ray, "Bee"', " Hill ", "1.50", None),
        (2, "a\\b", None, None, None),
    ]


def test_reports_first_parse_error_per_line(spark):
    cases = {
        "1,1,credit,,,": ("malformed", "*"),
        '1,1,cre"dit,,': ("malformed", "*"),
        '1,1,"credit"x,,': ("malformed", "*"),
        ",x,credit,,": ("missing_value", "account_id"),
        "x,1,,,": ("missing_value", "account_type"),
        "1,1,credit ,,": ("bad_value", "account_type"),
        "1,1,credit,1.005,": ("bad_value", "credit_limit"),
        "1,1,credit,,2023-02-29": ("bad_value", "opened_date"),
        "1,1,credit,,2024-01-01\r\r": ("bad_value", "opened_date"),
    }
    parsed_df = parse_lines(
        make_landing_lines(spark, {"a/accounts.csv": list(cases)}), ACCOUNTS
    )
    assert {row.raw_line: tuple(row.fault) for row in parsed_df.collect()} == cases


def test_long_quoted_field_is_not_truncated(spark):
    name = 'a,"' * 200_000
    line = '1,"' + name.replace('"', '""') + '",,,'
    violations_df = constraints.check_types(
        make_landing_lines(spark, {"a/customers.csv": [line]})
    )
    assert values(violations_df, "rule", "raw_value") == [("length", name)]


def test_line_numbers_are_preserved_across_file_splits(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "700")
    landing_dir = tmp_path / "in box"
    files = {
        "a b+c/loans.csv": [f"line {n}\r" if n % 7 else "" for n in range(1, 400)],
        "d/e/loans.csv": ["x\ry"],
    }
    for name, lines in files.items():
        (landing_dir / name).parent.mkdir(parents=True)
        (landing_dir / name).write_bytes(
            "".join(f"{line}\n" for line in lines).encode()
        )
    expected = [
        (name, line_no, line)
        for name, lines in files.items()
        for line_no, line in enumerate(lines, 1)
    ]
    assert_same_rows(
        csv_files.read_lines(session, str(landing_dir)).collect(), expected
    )


def test_landing_lines_round_trip_through_chunked_files(spark, awkward_dir, tmp_path):
    long_name_df = make_landing_lines(
        spark, {f"{'Северное отделение +100% ' * 20}/loans.csv": ["1,,,,,,"]}
    )
    lines_df = DataFolder(spark, awkward_dir).landing_lines.union(long_name_df)
    csv_files.write_file_chunks(lines_df, str(tmp_path), lines_per_file=100)
    actual_df = csv_files.read_lines(spark, str(tmp_path))
    assert_same_rows(
        actual_df.filter("raw_line != ''").collect(),
        lines_df.filter("raw_line != ''").collect(),
    )


def test_each_exported_file_is_standard_csv_with_one_header(spark, tmp_path):
    names = [
        "plain",
        'q"uote',
        "com,ma",
        " pad ",
        "back\\",
        "two\nlines",
        "cr\r\nlf",
        "名前",
    ]
    df = table(
        spark,
        CUSTOMERS.schema,
        [(customer_id, name, "", "-0.5") for customer_id, name in enumerate(names)],
    )
    records = []
    csv_export.write_csv(df.repartition(2), str(tmp_path), lines_per_file=3)
    for path in tmp_path.glob("*.csv"):
        text = path.read_bytes().decode()
        header, *body = csv.reader(io.StringIO(text, newline=""))
        assert header == list(CUSTOMERS.columns)
        assert text.endswith("\r\n")
        assert 1 <= len(body) <= 3
        records += body
    assert sorted(records) == [
        [str(n), name.replace("\n", " "), "", "-0.50", ""]
        for n, name in enumerate(names)
    ]


def test_smaller_export_removes_stale_records_and_preserves_unrelated_files(
    spark, tmp_path
):
    (tmp_path / "notes.csv").write_text("mine")
    for size in (9, 2, 0):
        csv_export.write_csv(
            spark.range(size, 2 * size, numPartitions=1),
            str(tmp_path),
            lines_per_file=3,
        )
        records_df = csv_export.read_records(spark, str(tmp_path), ["id"])
        assert sorted(int(row.record) for row in records_df.collect()) == list(
            range(size, 2 * size)
        )
    assert (tmp_path / "notes.csv").read_text() == "mine"
    assert not any(path.is_dir() for path in tmp_path.iterdir())


def test_reading_interrupted_export_raises(spark, tmp_path, monkeypatch):
    def fail_on_data_file(
        session, staged_path, path, original_put=filesystem.put_in_place
    ):
        if path.endswith(".csv"):
            raise InterruptedError
        original_put(session, staged_path, path)

    df = table(spark, CUSTOMERS.schema, [(1,)])
    csv_export.write_csv(df, str(tmp_path / "customers"))
    monkeypatch.setattr(filesystem, "put_in_place", fail_on_data_file)
    with pytest.raises(InterruptedError):
        csv_export.write_csv(df, str(tmp_path / "customers"))
    with pytest.raises(RuntimeError, match="stopped midway"):
        csv_files.read_lines(spark, str(tmp_path))


def test_export_saves_multiline_text_in_sidecar_table(spark, awkward_dir, tmp_path):
    bank = DataFolder(spark, awkward_dir)
    loading.export_tables(bank, str(tmp_path))
    multiline_df = (
        loading.multiline_text_table(spark, str(tmp_path))
        .read()
        .filter("column_name = 'full_name'")
    )
    expected = values(
        bank.customers.filter(r"contains(full_name, '\n')"), "customer_id", "full_name"
    )
    assert expected and values(multiline_df, "record_id", "text") == expected


def test_exported_tables_round_trip(spark, small_dir, tmp_path):
    bank = DataFolder(spark, small_dir)
    loading.export_tables(bank, str(tmp_path))
    lines_df = csv_files.read_lines(spark, str(tmp_path))
    for core_table in BANK_TABLES:
        actual_df = (
            parse_lines(lines_df, core_table)
            .filter("fault IS NULL")
            .select(*core_table.columns)
        )
        assert_same_rows(
            actual_df.collect(), bank.scan(core_table).replace("", None).collect()
        )
