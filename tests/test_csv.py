"""Tests for reading CSV exports and writing CSV tables. The malformed lines are synthetic."""

import gzip

import pytest

from tests.support import assert_same_rows, collect_by_key, rows_of, table
from txnscore.jobs.dataset import build_dataset, build_training_set
from txnscore.jobs.feature_store import FeatureStore
from txnscore.jobs.ingest import ingest_exports, read_line_statuses
from txnscore.jobs.scoring import score_files
from txnscore.schema import MissingColumnsError, UnusableInputError
from txnscore.sources.outputs import OutputFolder
from txnscore.sources.tables import (
    read_table,
    read_transactions,
    read_written_csv,
    write_csv,
)

HEADER = "CustomerId,Amount,Value,TransactionStartTime"


def export(spark, *files):
    rows = (
        (file_id, *line)
        for file_id, lines in enumerate(files)
        for line in enumerate(lines, 5)
    )
    return table(spark, "file_id bigint, line_no bigint, line_text string", *rows)


@pytest.fixture
def source(tmp_path):
    source_dir = tmp_path / "source"
    source_dir.mkdir()
    return source_dir


def test_ingest_records_status_for_every_data_line(spark, tmp_path):
    cases = {
        '" a,""b""",1.5,2,junk': ("ok", ' a,"b"', 1.5),
        '"NA",n/a': ("ok", None, None),
        "c,1,2,t,other": ("ok", "c", 1.0),
        "c,1,2,t,other,more": ("bad_line", None, None),
        'c,x,2,"cut': ("bad_line", None, None),
        "c,1,2.5,t": ("bad_number", None, None),
        HEADER: ("bad_number", None, None),
    }
    lines_df = export(
        spark, [f"{HEADER},CustomerId", "", *cases], ["customerid,Amount", "c,1"]
    )
    statuses_df = read_line_statuses(ingest_exports(lines_df, tmp_path))
    actual = rows_of(
        statuses_df, "file_id", "line_no", "status", "customer_id", "amount"
    )
    assert [row[2:] for row in actual] == [
        *cases.values(),
        ("missing_columns", None, None),
    ]


def test_ingest_is_idempotent(spark, tmp_path):
    first_file = [HEADER, "a,1,1,t", "a,x,1,t"]
    second_file = [HEADER, "b,1,1,t"]
    for files in ([first_file], [first_file, second_file], [first_file, second_file]):
        folder = ingest_exports(export(spark, *files), tmp_path)
    assert rows_of(folder.read("transactions"), "customer_id") == [("a",), ("b",)]
    assert rows_of(folder.read("quarantine"), "status", "line_text") == [
        ("bad_number", "a,x,1,t")
    ]


def test_read_table_infers_schema_and_normalizes_column_names(spark, source):
    (source / "t.csv").write_text('CustomerId,Amount,n\n"a""b",1.5,NA\nc,null,2\n')
    df = read_table(spark, source)
    assert df.dtypes == [
        ("customer_id", "string"),
        ("amount", "double"),
        ("n", "bigint"),
    ]
    assert rows_of(df) == [('a"b', 1.5, None), ("c", None, 2)]


def test_csv_round_trip_preserves_values(spark, tmp_path):
    texts = [
        None,
        "",
        " pad ",
        '"',
        '""',
        "a,b",
        "\\",
        '\\"',
        "NA",
        "two\nlines",
        "#",
        "é" * 9000,
    ]
    df = table(
        spark,
        "text string, x double",
        *((text, 0.1 + 0.2) for text in texts),
        ("a", None),
    )
    write_csv(df, f"{tmp_path}/out")
    assert rows_of(read_written_csv(spark, f"{tmp_path}/out", df.schema)) == rows_of(df)


def test_build_dataset_parses_each_file_with_its_own_header(spark, source, tmp_path):
    with_ids = f'\ufeffTransactionId,{HEADER}\nt1,a,1,1,2024-01-01\n,a,1,1,2024-01-02\nt3,"cut\n'
    without_ids = "Value,Amount,TransactionStartTime,CustomerId\n5,2,,a\n7,,2024-03-01,b\n9,1,,c\n"
    (source / "with ids.csv").write_text(with_ids, encoding="utf-8")
    (source / "without_ids.csv.gz").write_bytes(gzip.compress(without_ids.encode()))
    (source / "refused.csv").write_text(
        "CustomerId,TransactionStartTime\nz,2030-01-01\n"
    )
    output_path = f"{tmp_path}/new/folder"
    dataset_df = build_dataset(spark, source, output_path)
    expected = [("a", 2, 7, 60), ("b", 0, 7, 1), ("c", 1, 9, None)]
    assert (
        rows_of(dataset_df, "customer_id", "frequency", "monetary", "recency")
        == expected
    )

    assert_same_rows(build_dataset(spark, source, output_path), dataset_df)
    folder = OutputFolder(spark, output_path)
    output_dfs = {
        name: spark.read.csv(folder.paths(name), header=True, escape='"')
        for name in ("modeling_table", "refused_files", "unreadable_lines")
    }
    assert len(collect_by_key(output_dfs["modeling_table"], "customer_id")) == 3
    assert rows_of(output_dfs["refused_files"], "missing_columns") == [
        ("Amount,Value",)
    ]
    assert rows_of(output_dfs["unreadable_lines"], "line_no", "status") == [
        ("4", "bad_line")
    ]


def test_raises_on_missing_required_columns(spark, source, tmp_path):
    (source / "refused.csv").write_text(
        "CustomerId,TransactionStartTime\nz,2030-01-01\n"
    )
    with pytest.raises(MissingColumnsError, match=r"\['Amount', 'Value'\]"):
        build_dataset(spark, source, f"{tmp_path}/out")
    with pytest.raises(MissingColumnsError, match=r"\['Amount', 'Value'\]"):
        read_transactions(spark, source)


@pytest.fixture
def days(source):
    """Write two nested CSV files with decimal values, day-first timestamps and one invalid line."""
    contents = {
        "day=1/a.csv": "a,1,1000.0,02/01/2024 10:00\n\na,1,2.5,2024-01-01\nb,x,1,03/01/2024 10:00",
        "day=2/more/b.csv": "b,1,7,12/01/2024 10:00\nc,1,1, 13/01/2024 10:00\nc,1,1,1/1/2024 1:00",
    }
    for name, lines in contents.items():
        (source / name).parent.mkdir(parents=True)
        (source / name).write_text(f"{HEADER}\n{lines}\n")
    return source


@pytest.mark.parametrize(
    ("pattern", "total"), [("", 1011.5), ("day=1/*", 1002.5), ("day=*", 1011.5)]
)
def test_reads_nested_directories_and_globs_with_decimal_values(
    spark, days, pattern, total
):
    transactions_df, _ = read_transactions(spark, f"{days}/{pattern}")
    assert rows_of(transactions_df.groupBy().sum("txn_value")) == [(total,)]


def test_scoring_uses_custom_time_format_and_writes_rejects(
    spark, days, tiny_dir, tmp_path
):
    (days / "refused.txt").write_text("CustomerId,Value\nz,1\n")
    folder = score_files(
        spark, days, tmp_path / "out", tiny_dir, time_format="dd/MM/yyyy HH:mm"
    )
    scores = rows_of(folder.read("scores"), "customer_id", "monetary", "recency")
    assert scores == [("a", 1002.5, 11), ("b", 7.0, 1), ("c", 2.0, None)]
    assert rows_of(folder.read("rejected_lines"), "line_no", "status", "line_text") == [
        (2, "missing_columns", "z,1"),
        (5, "bad_number", "b,x,1,03/01/2024 10:00"),
    ]
    rejected_files = rows_of(
        folder.read("refused_files"), "data_lines", "missing_columns"
    )
    assert rejected_files == [(1, "Amount,TransactionStartTime")]


def test_feature_store_writes_rejected_lines_once_per_batch(spark, days, tmp_path):
    transactions_df, rejects = read_transactions(spark, days)
    store = FeatureStore(spark, tmp_path / "store")
    assert [store.merge(transactions_df, "first", rejects) for _ in range(2)] == [
        True,
        False,
    ]
    assert rows_of(store.set_aside.read("rejected_lines"), "line_no") == [(5,)]


def test_rejected_line_numbers_are_correct_across_file_splits(spark, source, settings):
    lines = [
        HEADER,
        *("a,1,1,t" if line_no % 100 else "a,x" for line_no in range(2, 1001)),
    ]
    (source / "long.data").write_text("\n".join(lines))
    settings({"spark.sql.files.maxPartitionBytes": "2000"})
    transactions_df, rejects = read_transactions(spark, source, file_format="csv")
    assert transactions_df.count() == 989
    assert rows_of(rejects["rejected_lines"], "line_no") == [
        (n,) for n in range(100, 1001, 100)
    ]


def test_training_set_requires_parseable_timestamp(spark, days, tmp_path):
    with pytest.raises(UnusableInputError, match="time format"):
        build_training_set(spark, days / "day=2", tmp_path / "out")
