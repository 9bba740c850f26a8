"""Made-up documents for the tests, and plain versions of what operators compute."""

from __future__ import annotations

import random
import re

from pyspark.sql import DataFrame, SparkSession

WORDS = ["amber", "basin", "cedar", "delta", "ember", "fjord", "grove", "haven", "inlet", "jetty", "knoll", "lagoon",
         "meadow", "nook", "orchard", "prairie", "quarry", "ridge", "summit", "tundra", "upland", "valley", "wharf", "yard"]


def sentence(seed: int, n: int) -> str:
    """``n`` invented words; the same for the same seed."""
    rng = random.Random(seed)
    return " ".join(rng.choice(WORDS) + str(rng.randrange(50)) for _ in range(n))


def lower_ascii(text: str) -> str:
    return re.sub("[A-Z]", lambda m: m[0].lower(), text)


def docs(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Documents of ``(doc_id, text)`` with extra columns whose names operators use themselves."""
    schema = ("doc_id long, text string, class string, digest string, value string, n long, kept string, start string, "
              "lang string")
    return spark.createDataFrame([(*row, "x", None, "y", 7, "z", "s", "en") for row in rows], schema).repartition(3)


def collect(df: DataFrame, *columns: str) -> list[tuple]:
    """Rows of ``df`` as sorted tuples, null first."""
    rows = [tuple(row) for row in (df.select(*columns) if columns else df).collect()]
    return sorted(rows, key=lambda r: [(v is not None, v) for v in r])


#: Odd rows: null and empty texts, no words, no letters, repeated rows, a null id.
ODD = [(901, None), (902, ""), (903, " \t\n"), (904, "?!"), (905, "one"), (905, "one"), (None, "one two"), (906, "é ß 漢字 😀")]
