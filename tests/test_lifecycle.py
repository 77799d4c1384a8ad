import json
import math
from dataclasses import replace
from pathlib import Path

import pytest

from modelyard import cli, config
from modelyard.config import load_config
from modelyard.tuning import families
from tests.brute_force import logistic
from tests.support import table

EXAMPLE_CONFIG_PATH = (
    Path(__file__).parent.parent / "examples" / "subscriber_value.toml"
)


def test_relative_workspace_path_is_rejected_on_cluster(spark, monkeypatch):
    monkeypatch.setattr(config, "is_local", lambda spark: False)
    with pytest.raises(ValueError, match="all executors share"):
        load_config(spark, EXAMPLE_CONFIG_PATH)


def test_cli_runs_resumes_and_scores_example_project(
    spark, small_folder, tmp_path, capsys
):
    def write_config(schema):
        text = (
            EXAMPLE_CONFIG_PATH.read_text()
            .replace("n_trials = 10", "n_trials = 1")
            .replace("data/", f"{small_folder}/")
        )
        text = text.replace("workspaces/", f"{tmp_path}/").replace(
            '"subscriber_value"', f'"{schema}"'
        )
        (tmp_path / "project.toml").write_text(text)
        return str(tmp_path / "project.toml")

    cli.main(["run", write_config("first_session"), "--until", "train"])
    run_id = json.loads(capsys.readouterr().out)["run_id"]
    cli.main(["run", write_config("second_session"), "--run-id", run_id])
    assert json.loads(capsys.readouterr().out)["served_version"] == 1
    cli.main(
        ["score", write_config("third_session"), f"{small_folder}/test_set.parquet"]
    )
    scored_rows = spark.read.parquet(capsys.readouterr().out.strip()).collect()
    assert len(scored_rows) == len(table(small_folder, "test_set"))
    assert all(
        row.version == 1 and math.isfinite(row.prediction) for row in scored_rows
    )


@pytest.mark.parametrize(
    ("right", "wrong"),
    [
        ("[split]", "[spilt]"),
        ("seed =", "sead ="),
        ("label =", "lable ="),
        ("n_trials", "trials"),
    ],
)
def test_load_config_reports_unknown_key(spark, tmp_path, right, wrong):
    (tmp_path / "project.toml").write_text(
        EXAMPLE_CONFIG_PATH.read_text().replace(right, wrong)
    )
    with pytest.raises(ValueError, match=wrong.strip("[] =")):
        load_config(spark, tmp_path / "project.toml")


def test_plugins_are_loaded_by_import_path(spark, tmp_path):
    plugins_toml = """
        [plugins]
        metrics = ["modelyard.queries.selection:RMSE"]
        readers = { requests = "modelyard.queries.ingest:read_request_records" }
    """
    (tmp_path / "project.toml").write_text(
        EXAMPLE_CONFIG_PATH.read_text() + plugins_toml
    )
    project, workspace = load_config(spark, tmp_path / "project.toml")
    assert project.readers["requests"].__name__ == "read_request_records"
    assert [family.name for family in project.families] == ["forest", "linear"]
    assert Path(workspace.folder).is_absolute()
