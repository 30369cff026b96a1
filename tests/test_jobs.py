"""End-to-end tests for the season jobs and their CLI commands."""

import csv
from dataclasses import replace

import pytest

from resow import Boosting, Settings, jobs
from resow.cli import main
from resow.model.classifier import RetentionModel
from resow.plans.catalog import QUERIES
from resow.plans.statements import build_statement
from resow.plans.upkeep.queries import run_season_jobs, uploads_to_predictions
from resow.sources.schemas import CONTACTS, ORDERS
from resow.sources.tables import Tables
from resow.storage.commits import LOG_DIR, Commit, CommitLog
from resow.storage.store import Store
from tests.compare import assert_same_rows, run_reference_sql
from tests.rows import (
    contact,
    export_line,
    header_line,
    numbered_lines,
    orders_from_quantities,
    upload,
)

SMALL_MODEL_SETTINGS = Settings(boosting=Boosting(trees=3))


def test_season_jobs_are_idempotent(spark, odd_dir, tmp_path):
    def expected_row_count(name: str) -> int:
        return len(run_reference_sql(build_statement(name), odd_dir))

    for _ in range(2):
        assert sorted(
            run_season_jobs(
                spark, odd_dir, SMALL_MODEL_SETTINGS, str(tmp_path)
            ).collect()
        ) == [
            ("features", 2019, expected_row_count("customer_lag_panel")),
            ("model", 2019, None),
            ("predictions", 2020, expected_row_count("next_season_panel")),
            ("report", 2019, expected_row_count("campaign_report")),
        ]


def test_predict_trains_only_if_no_model_is_stored(spark, small_dir, tmp_path):
    store = Store(spark, str(tmp_path))
    model_paths = set()
    for _ in range(2):
        jobs.run(
            "predict", "2018", Tables(spark, small_dir), store, SMALL_MODEL_SETTINGS
        )
        model_paths.add(store.folder(jobs.MODEL, 2018).path)
    assert len(model_paths) == 1 and store.seasons(jobs.PREDICTIONS) == [2019]


def test_predict_uses_feature_settings_from_training(spark, small_dir, tmp_path):
    store = Store(spark, str(tmp_path))
    tables = Tables(spark, small_dir)
    custom_settings = replace(
        SMALL_MODEL_SETTINGS, lags=3, recent_streaks=True, activity_lag=1
    )
    predictions = []
    for settings in (custom_settings, SMALL_MODEL_SETTINGS):
        jobs.predict(tables, store, settings)
        predictions.append(sorted(jobs.read_predictions(store, 2020).collect()))
    assert predictions[0] == predictions[1]
    assert jobs.read_model(store, 2019).settings == custom_settings


def test_failed_model_save_commits_no_outputs(spark, small_dir, tmp_path, monkeypatch):
    def failing_save(model: RetentionModel, folder) -> None:
        model.encoding.save(folder)
        raise OSError("disk full")

    monkeypatch.setattr(RetentionModel, "save", failing_save)
    store = Store(spark, str(tmp_path))
    with pytest.raises(OSError):
        jobs.run("train", 2019, Tables(spark, small_dir), store, SMALL_MODEL_SETTINGS)
    assert jobs.list_outputs(store).isEmpty()


def test_failed_retraining_commit_keeps_model_and_features_consistent(
    spark, tables, tmp_path, monkeypatch
):
    store = Store(spark, str(tmp_path))
    original_append = CommitLog.append
    old_tables, new_tables = (
        Tables(spark, tables(order_lines=orders_from_quantities({customer: [1, 1, 0]})))
        for customer in ("NE1", "NE2")
    )
    jobs.train(old_tables, store, SMALL_MODEL_SETTINGS)
    for output in (jobs.SHEET, jobs.FEATURES, jobs.MODEL):

        def failing_append(
            log: CommitLog, commit: Commit, output: str = output
        ) -> bool:
            if log.folder.path.endswith(f"/{output}/{LOG_DIR}"):
                raise OSError("disk full")
            return original_append(log, commit)

        monkeypatch.setattr(CommitLog, "append", failing_append)
        with pytest.raises(OSError):
            jobs.train(new_tables, store, Settings(boosting=Boosting(trees=1)))
        for as_csv in (False, True):
            model, features_df = jobs.read_model_with_features(store, 2019, as_csv)
            assert model.settings == SMALL_MODEL_SETTINGS
            assert {row.customer_id for row in features_df.collect()} == {"NE1"}


def test_each_run_season_is_predicted_from_its_own_uploads(spark, tables, tmp_path):
    exports = {
        2015: {"NE1": [1, 1, 1]},
        2016: {"NE1": [3, 4, 5, 6], "NE2": [1, 0, 2, 2], "NE3": [0, 7, 1, 0]},
        2017: {"NE4": [1, 0, 1, 1, 9]},
        2018: {"NE5": [1, 0, 1, 1, 1, 1]},
    }
    uploads = [upload(year, input_year=str(year)) for year in exports]
    uploads += [
        upload(-year, "activities", input_year=str(year)) for year in (2015, 2016, 2017)
    ]
    lines = {
        year: [
            export_line(line, ORDERS.fields).encode()
            for line in orders_from_quantities(quantities)
        ]
        + [b"bad"]
        for year, quantities in exports.items()
    }
    data_dir = tables(uploads=uploads, upload_lines=numbered_lines(lines))
    rows = uploads_to_predictions(
        spark, data_dir, SMALL_MODEL_SETTINGS, str(tmp_path)
    ).collect()
    assert sorted(row[:5] for row in rows) == [
        (2016, "NE1", 2017, 6, 4),
        (2016, "NE2", 2017, 2, 4),
        (2017, "NE4", 2018, 9, 2),
    ]
    assert all(row.prediction in (0, 1) and 0.5 <= row.probability <= 1 for row in rows)
    assert Store(spark, str(tmp_path)).seasons(jobs.PREDICTIONS) == [2017, 2018]


def test_returns_no_predictions_without_uploads(spark, empty_dir):
    assert uploads_to_predictions(spark, empty_dir).collect() == []


@pytest.mark.parametrize(
    ("action", "season"),
    [("dance", 2019), ("train", "Select year"), ("train", 19), ("train", 1999)],
)
def test_rejects_invalid_action_or_season(spark, small_dir, tmp_path, action, season):
    with pytest.raises(ValueError):
        jobs.run(action, season, Tables(spark, small_dir), Store(spark, str(tmp_path)))


def test_cli_end_to_end_from_upload_to_fetch(spark, tables, tmp_path, capsys):
    orders = orders_from_quantities(
        {"NE1": [3, 4, 5, 6], "NE2": [1, 0, 2, 2], "NE3": [0, 7, 1, 0]}
    )
    contacts = [contact("NE1", "1.2.2016", visit="Farm Visit; Prüfung")]
    for kind, rows in ((ORDERS, orders), (CONTACTS, contacts)):
        lines = [
            header_line(kind.fields),
            *(export_line(row, kind.fields) for row in rows),
        ]
        # Append a deliberately malformed line.
        content = "\n".join(lines).encode(kind.encoding) + b"\nGr\xfcn"
        (tmp_path / f"{kind.name}.csv").write_bytes(content)
    (tmp_path / "market_size.csv").write_text("N1;10\n")
    (tmp_path / "settings.toml").write_text("[boosting]\ntrees = 2\n")

    def run_cli(*args, season: int = 2016) -> int:
        return main(
            [
                *map(str, args),
                "--store",
                str(tmp_path / "store"),
                "--season",
                str(season),
            ]
        )

    for kind in ("transactions", "activities", "market_size"):
        assert run_cli("upload", kind, tmp_path / f"{kind}.csv") == 0
    for action in jobs.ACTIONS:
        assert run_cli(action, "--settings", tmp_path / "settings.toml") == 0

    def run_and_read_csv(*command: str, season: int = 2016) -> list[dict]:
        output_dir = tmp_path / f"{command[-1]}-{season}"
        assert run_cli(*command, "--to", output_dir, season=season) == 0
        parts = (part.read_text().splitlines() for part in output_dir.glob("*.csv"))
        return [row for part in parts for row in csv.DictReader(part)]

    (quarantined_row,) = run_and_read_csv("quarantine", "transactions")
    assert (quarantined_row["reason"], quarantined_row["line"]) == (
        "bad_encoding",
        "Gr\ufffdn",
    )
    assert len(run_and_read_csv("fetch", "features")) == 7
    assert sorted(row["status"] for row in run_and_read_csv("ledger")) == [
        "churn",
        "retained",
        "retained",
    ]
    predictions = run_and_read_csv("fetch", "predictions", season=2017)
    assert sorted(row["customer_id"] for row in predictions) == ["NE1", "NE2"]
    report = run_and_read_csv("fetch", "report")
    penetration = {
        row["period"]: row["value"] for row in report if row["series"] == "penetration"
    }
    assert penetration == {"2015": "0.3", "2016": "0.2"}

    assert run_cli("tables", "--to", tmp_path / "tables") == 0
    expected = Tables(spark, tables(order_lines=orders, crm_contacts=contacts))
    actual = Tables(spark, str(tmp_path / "tables"))
    assert_same_rows(actual.orders, expected.orders)
    assert_same_rows(actual.contacts, expected.contacts)

    assert run_cli("fetch", "report", season=2015) == 1
    assert run_cli("upload", "transactions", tmp_path / "settings.toml") == 1
    assert run_cli("upload", "transactions", tmp_path / "absent.csv") == 1
    assert "only .csv files" in capsys.readouterr().err


def test_cli_lists_and_runs_queries(spark, small_dir, tmp_path, capsys):
    assert main(["queries"]) == 0
    assert len(capsys.readouterr().out.splitlines()) == len(QUERIES)
    output_dir = str(tmp_path / "result")
    assert (
        main(["query", "volume_bridge", "--tables", small_dir, "--to", output_dir]) == 0
    )
    assert_same_rows(
        spark.read.parquet(output_dir),
        run_reference_sql(build_statement("volume_bridge"), small_dir),
    )


@pytest.mark.parametrize(
    "text",
    [
        "lag = 3",
        "lags = 1",
        "season_start_month = 13",
        "campaigns = []",
        "[boosting]\nx = 1",
    ],
)
def test_rejects_invalid_settings(tmp_path, text):
    (tmp_path / "settings.toml").write_text(text)
    with pytest.raises(ValueError):
        Settings.from_toml(str(tmp_path / "settings.toml"))
