"""Smoke tests for the README examples and the example settings file."""

import re
from pathlib import Path

from changeflow.settings import Settings

PROJECT_ROOT = Path(__file__).parents[1]


def test_readme_python_examples_run(spark, data_root, tmp_path):
    namespace = {"spark": spark, "lake": data_root / "sf0.001", "out": tmp_path}
    for example in re.findall(
        r"```python\n(.*?)```", (PROJECT_ROOT / "README.md").read_text(), re.DOTALL
    ):
        exec(example, namespace)
    assert (
        namespace["current"].count() > 0
        and namespace["targets"].read("accounts").count() > 0
    )
    assert Path(namespace["exported"].path).is_file()


def test_example_settings_are_valid(spark, tmp_path, monkeypatch):
    # Dummy credentials; no connection is opened.
    monkeypatch.setenv("WAREHOUSE_USER", "nobody")
    monkeypatch.setenv("WAREHOUSE_PASSWORD", "nothing")
    path = tmp_path / "settings.toml"
    path.write_text(
        (PROJECT_ROOT / "examples/settings.toml")
        .read_text()
        .replace("s3a://example-lake", str(tmp_path))
    )
    settings = Settings.read(spark, path)
    empty_history_df = spark.createDataFrame(
        [], "table_name string, commit_version bigint, commit_timestamp timestamp"
    )
    plan = settings.group_runner().plan(settings.deliveries(), empty_history_df)
    assert plan.select("action", "problem").collect() == [("skip", None)] * 4
