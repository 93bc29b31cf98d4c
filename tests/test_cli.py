"""End-to-end CLI tests, from CSV ingestion to scoring."""

import json

import pandas as pd
import pytest

from tests.support import rows_of
from txnscore.cli import main
from txnscore.jobs.feature_store import FeatureStore
from txnscore.schema import TRANSACTION_FIELDS
from txnscore.sources.outputs import OutputFolder
from txnscore.streaming.runner import current_rows


@pytest.fixture(scope="module")
def raw(tiny_dir):
    return pd.read_parquet(
        f"{tiny_dir}/raw_transactions.parquet", dtype_backend="numpy_nullable"
    )


@pytest.fixture
def export(raw, tmp_path):
    headers = {name: header for header, name, _ in TRANSACTION_FIELDS}
    raw.rename(columns=headers).to_csv(tmp_path / "export.csv", index=False)
    return tmp_path / "export.csv"


def run(command, input_path, output_path, *options):
    main(
        [
            *command.split(),
            "--input",
            str(input_path),
            "--output",
            str(output_path),
            *map(str, options),
        ]
    )


def test_trains_on_csv_export_and_scores_with_best_model(spark, raw, export, tmp_path):
    run(
        "train --families random_forest --exclude monetary", export, tmp_path / "models"
    )
    assert (
        OutputFolder(spark, tmp_path / "models/jobs").read("rejected_lines").isEmpty()
    )
    registry_args = ("--registry", tmp_path / "models/registry")
    run("ingest", export, tmp_path / "typed")
    run("score-book", tmp_path / "typed", tmp_path / "book", *registry_args)
    scores_df = OutputFolder(spark, tmp_path / "book").read("scores")
    assert scores_df.count() == raw["customer_id"].nunique()

    run("merge-features", export, tmp_path / "store")
    features = (
        FeatureStore(spark, tmp_path / "store").read().drop("monetary").first().asDict()
    )
    (tmp_path / "requests.jsonl").write_text(
        json.dumps({"features": features}) + "\n\n{}\n"
    )
    run(
        "score-requests",
        tmp_path / "requests.jsonl",
        tmp_path / "answers",
        *registry_args,
    )
    responses_df = OutputFolder(spark, tmp_path / "answers").read("responses")
    score = scores_df.where(
        scores_df["customer_id"] == features["customer_id"]
    ).first()["credit_score"]
    assert rows_of(responses_df, "line_no", "credit_score") == [(1, score), (3, None)]


def test_labels_and_profiles_csv_export(spark, raw, export, tmp_path):
    run("build-dataset --clusters 4 --seed 1", export, tmp_path / "dataset")
    modeling_pdf = pd.concat(
        map(pd.read_csv, tmp_path.glob("dataset/*/modeling_table/*.csv"))
    )
    assert set(modeling_pdf["risk_cluster"]) == {0, 1, 2, 3}
    run("profile", export, tmp_path / "report")
    overview_df = OutputFolder(spark, tmp_path / "report").read("table_overview")
    assert set(rows_of(overview_df, "row_count", "column_count")) == {raw.shape}


def test_stream_and_query_commands_write_results(spark, raw, tiny_dir, tmp_path):
    run(
        "stream-daily-profile",
        f"{tiny_dir}/raw_transactions.parquet",
        tmp_path / "days",
    )
    daily_df = current_rows(spark, tmp_path / "days", "txn_day")
    assert rows_of(daily_df.groupBy().sum("row_count")) == [(len(raw),)]
    run("query preview_rows", tiny_dir, tmp_path / "preview")
    assert len(pd.read_parquet(tmp_path / "preview")) == 5


def test_missing_model_exits_with_error_message(tiny_dir, tmp_path, capsys):
    with pytest.raises(SystemExit, match="1"):
        run("score-requests", f"{tiny_dir}/scoring_requests.parquet", tmp_path)
    assert "Give a saved model or a registry" in capsys.readouterr().err
