import re
from pathlib import Path

from changeflow import llm


def test_readme_example_runs_and_output_persists_after_cleanup(
    spark, data_root, tmp_path
):
    [example] = re.findall(
        r"```python\n(.*?)```",
        Path(llm.__file__).with_name("README.md").read_text(),
        re.DOTALL,
    )
    exec(example, {"spark": spark, "lake": data_root / "sf0.001", "out": tmp_path})
    assert spark.read.parquet(f"{tmp_path}/batches").count() > 0
