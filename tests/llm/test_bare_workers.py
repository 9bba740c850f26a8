"""Operators run on executors that do not have the package: only what is sent with the tasks is there."""

import os
import subprocess
import sys

PROGRAM = """
import random, sys
sys.path.insert(0, {root!r})  # for this process; Spark's workers do not inherit it
from veld.session import build_session
spark = build_session("local[2]", shuffle_partitions=2, extra={{"spark.sql.warehouse.dir": {folder!r}}})
from veld.llm import credentials, decontamination, hard_negatives, language, near_duplicates, periodic_runs, threshold_search
rng = random.Random(1)
# Keys made up for the test.
rows = [(i, f"some words in text {{i}} token = {{''.join(rng.choice('ABCDEF0123456789') for _ in range(20))}}", "en") for i in range(60)]
docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
items = spark.createDataFrame([("a", "some words in text 7 token")], "item_id string, text string")
print(credentials.find_credentials(docs).count(), decontamination.find_items(docs, items).count(),
      decontamination.clean_documents(docs, items).count(), language.identify(docs, language.learn(docs)).where("NOT rejected").count(),
      near_duplicates.near_duplicates(docs).count(), periodic_runs.periodic_runs(docs).count())
vectors = spark.createDataFrame([(i, [i, i % 7], i % 2) for i in range(40)], "vec_id long, vector array<long>, label int")
print(threshold_search.nearest(vectors, vectors, 2).count(), hard_negatives.hard_negatives(vectors, vectors).count() > 0)
"""


def test_no_package_on_the_workers(tmp_path):
    root = os.path.dirname(os.path.dirname(os.path.dirname(os.path.abspath(__file__))))
    environment = {name: value for name, value in os.environ.items() if name != "PYTHONPATH"}
    program = PROGRAM.format(root=root, folder=f"{tmp_path}/warehouse")
    done = subprocess.run([sys.executable, "-c", program], cwd=tmp_path, env=environment, capture_output=True, text=True, timeout=600)
    assert done.stdout.split() == ["60", "60", "59", "60", "60", "60", "80", "True"], done.stderr[-3000:]
