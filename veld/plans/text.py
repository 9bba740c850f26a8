"""Text jobs: word tokens of documents, text line reading, and the custom row mapper.

Tokenising is one native ``regexp_extract_all`` per document followed by
``posexplode``, so whole documents are tokenised inside the JVM and the work
spreads over documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from veld.functions.text import WORD_PATTERN
from veld.operators.mapping import flat_map_rows
from veld.sources.files import read_lines, strip_line_break
from veld.sources.tables import read_table


def word_tokens(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per token: id, 1-based position in the document, token as written."""
    tokens = F.regexp_extract_all(F.col(text_col), F.lit(WORD_PATTERN), 0)
    return docs.select(F.col(id_col), F.posexplode(tokens).alias("__pos", "token")).select(
        F.col(id_col), (F.col("__pos") + 1).cast("int").alias("position"), "token"
    )


def word_tokens_job(spark: SparkSession, base: str) -> DataFrame:
    """Word tokens of every document with their positions."""
    return word_tokens(read_table(spark, base, "documents", ["doc_id", "text"]))


def text_lines(spark: SparkSession, uri: str) -> DataFrame:
    """One row per line of a text file set, line break (LF or CRLF) removed."""
    return read_lines(spark, uri)


LINE_FIELD_SCHEMA = T.StructType(
    [
        T.StructField("line_no", T.LongType()),
        T.StructField("field_no", T.IntegerType()),
        T.StructField("field", T.StringType()),
    ]
)


def line_fields(record: dict) -> list[dict]:
    """Example row function: one output row per comma-separated field of a line."""
    parts = (record["line"] or "").split(",")
    return [{"line_no": record["line_no"], "field_no": i + 1, "field": p.strip()} for i, p in enumerate(parts)]


def custom_row_mapper_job(spark: SparkSession, base: str) -> DataFrame:
    """Runs a caller-style Python row function over every customer line.

    Each line gets a stable number from Spark (``monotonically_increasing_id``
    is stable for a given input layout) and the function splits it into
    numbered fields, showing the one-to-many form of the extension point.
    """
    lines = read_table(spark, base, "profile_lines", ["value"]).select(
        F.monotonically_increasing_id().alias("line_no"), strip_line_break(F.col("value")).alias("line")
    )
    return flat_map_rows(lines, line_fields, LINE_FIELD_SCHEMA)


# ------------------------------------------------- reference SQL (DuckDB)

DOCUMENT_WORD_TOKENS_SQL = r"""
WITH t AS (SELECT doc_id, regexp_extract_all(text, '[a-zA-Z'']+') AS toks FROM documents)
SELECT doc_id, CAST(generate_subscripts(toks, 1) AS INTEGER) AS position, unnest(toks) AS token FROM t
"""
