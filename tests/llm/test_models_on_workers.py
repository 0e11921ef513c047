"""Models work on executors that do not have this package, and clashing columns survive the filters."""

import os
import subprocess
import sys

SCRIPT = """
import sys, os
sys.path.insert(0, {root!r})
from pyspark.sql import SparkSession
from intake.llm import decontamination, lm_scoring, page_text, quality, toxicity
# Workers start in another folder and get no path to the package.
os.environ.pop("PYTHONPATH", None)
spark = SparkSession.builder.master("local[2]").config("spark.ui.enabled", "false").config("spark.sql.shuffle.partitions", "2").getOrCreate()
spark.sparkContext.setCheckpointDir({scratch!r})
folder = {folder!r}
read = lambda name: spark.read.parquet(f"{{folder}}/{{name}}.parquet")

def importable(batches):
    import importlib.util, pyarrow as pa
    for _ in batches:
        yield pa.RecordBatch.from_pydict({{"found": [importlib.util.find_spec("intake") is not None]}})

assert not any(r.found for r in spark.range(1).mapInArrow(importable, "found boolean").collect())
docs, labels, pages = read("documents"), read("labels"), read("pages")
own = docs.selectExpr("*", "'mine' AS Quality_Score", "7 AS n_words", "'x' AS test_items")
machine = quality.train(docs, labels)
assert quality.score(docs, machine).where("quality_score BETWEEN 0 AND 1").count() == docs.count()
kept = quality.remove_low_quality(own, machine)
assert kept.columns == own.columns and 0 < kept.where("Quality_Score = 'mine'").count() == kept.count()
kept = decontamination.remove_contaminated(own, read("benchmark"))
assert kept.columns == own.columns and 0 < kept.where("n_words = 7 AND test_items = 'x'").count() == kept.count()
assert toxicity.find_toxic(docs, toxicity.train(docs, labels)).count() == docs.count()
assert page_text.extract_text(pages, page_text.train(pages)).count() == pages.count()
assert lm_scoring.score(docs, lm_scoring.train(docs, contexts=2000)).where("score < 0").count() == docs.count()
print("all ran")
"""


def test_models_reach_workers_without_the_package(data_root, tmp_path):
    root = os.path.dirname(os.path.dirname(os.path.dirname(os.path.abspath(__file__))))
    script = SCRIPT.format(root=root, scratch=str(tmp_path / "shared"), folder=f"{data_root}/sf0.001")
    environment = {k: v for k, v in os.environ.items() if k != "PYTHONPATH"}
    done = subprocess.run([sys.executable, "-c", script], capture_output=True, text=True, cwd=tmp_path, env=environment, timeout=600)
    assert "all ran" in done.stdout, done.stderr[-3000:]
