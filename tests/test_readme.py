"""Check that the README examples run as written."""

from __future__ import annotations

import re
from pathlib import Path

from tallyard.sources.tables import read_table


def test_readme_examples_run(spark, sample_root, tmp_path):
    data_dir = f"{sample_root}/sf0.001"
    input_dir = str(tmp_path / "inbox")
    queue_df = read_table(spark, data_dir, "queue_messages")
    queue_df.write.parquet(input_dir)

    namespace = {
        "spark": spark,
        "data_dir": data_dir,
        "inbox": input_dir,
        "out": str(tmp_path),
    }
    readme = (Path(__file__).parents[1] / "README.md").read_text(encoding="utf-8")
    for example in re.findall(r"```python\n(.*?)```", readme, re.DOTALL):
        exec(example, namespace)

    assert not namespace["july"].isEmpty()
    assert not namespace["recovered"].where("destination = 'loaded'").isEmpty()
    assert namespace["stream"].result().count() == queue_df.count()
