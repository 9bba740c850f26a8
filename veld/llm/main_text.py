"""Main text of web pages by wrapper induction.

Pages of one host come from a few templates, each with a layout of its own.  A
page's tree is aligned with a reference tree of its layout.  A text that most
pages of the layout have at the same place belongs to the template; places where
texts vary are slots, and hold the content.  Menus, forms and other furniture are
recognised by their markup.
"""

from __future__ import annotations

import json
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StringType, StructField, StructType
from pyspark.sql.window import Window

from veld.llm.html_tree import Node, align, parse
from veld.llm.staging import stage
from veld.llm.words import small_batches
from veld.sources.tables import read_table

MIN_PAGES = 5  # different pages that must have a place before it can be part of a template
CONSTANT = 0.8  # share of them with the same text there
LAYOUTS = 16  # of a host that have a reference tree; pages of rarer ones use that of the most frequent
LAYOUT_DEPTH = 4  # levels of a page that tell its layout
CACHED_TREES = 10_000

_BLOCK = StructType([StructField("text", StringType()), StructField("place", IntegerType())])


def _layout(nodes: list[Node]) -> str:
    """The kinds of elements in the upper levels of a page, however often each occurs."""
    found, level = set(), [(0, "")]
    for _ in range(LAYOUT_DEPTH):
        level = [(child, f"{path}/{nodes[child].label}") for node, path in level for child in nodes[node].children]
        found.update(path for _, path in level)
    return " ".join(sorted(found))


def _written(nodes: list[Node]) -> str:
    """A tree as text: the label and the children of each node."""
    return json.dumps([(node.label, node.children) for node in nodes], separators=(",", ":"))


def _outlines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Layout and tree of each page."""
    for batch in small_batches(batches, "html"):
        trees = [parse(page.as_py())[0] for page in batch.column("html")]
        yield pa.RecordBatch.from_arrays(
            [batch.column("host"), pa.array(map(_layout, trees), pa.string()), pa.array(map(_written, trees), pa.string())],
            names=["host", "layout", "tree"])


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The reference tree of each page, by its number, and the page's text blocks with their places in that tree."""
    references: dict[str, list[Node]] = {}
    alignments: dict[tuple[str, str], dict[int, int]] = {}
    kind = pa.list_(pa.struct({"text": pa.string(), "place": pa.int32()}))
    for batch in small_batches(batches, "html"):
        numbers, rows = [], []
        for page, known in zip(batch.column("html"), batch.column("references").to_pylist()):
            nodes, blocks = parse(page.as_py() or "")
            layout, places, number = _layout(nodes), {}, None
            if known:
                number = next((i for i, reference in enumerate(known) if reference["layout"] == layout), 0)
                key = _written(nodes), known[number]["tree"]
                if key not in alignments:
                    if len(alignments) >= CACHED_TREES:
                        alignments.clear()
                        references.clear()
                    if key[1] not in references:
                        references[key[1]] = [Node(label, False, children) for label, children in json.loads(key[1])]
                    alignments[key] = align(nodes, references[key[1]])
                places = alignments[key]
            numbers.append(number)
            rows.append([{"text": text, "place": places.get(node)} for node, text in blocks])
        yield pa.RecordBatch.from_arrays(
            [*(batch.column(c) for c in ("page_id", "url", "host")), pa.array(numbers, pa.int32()), pa.array(rows, kind)],
            names=["page_id", "url", "host", "reference", "blocks"])


def _references(pages: DataFrame) -> DataFrame:
    """``(host, references)``: layout and reference tree of each host's frequent layouts, the most frequent first.

    A short page has the template and little content, so its tree is quick to
    align with; the shortest quarter may be error pages.
    """
    outlines = stage(pages.where("length(html) > 0").select("host", "html").mapInArrow(
        _outlines, StructType([pages.schema["host"], StructField("layout", StringType()), StructField("tree", StringType())])),
        "page-outlines")
    usual = outlines.groupBy("host", "layout").agg(F.count("*").alias("pages"),
                                                   F.percentile_approx(F.length("tree"), 0.25).alias("usual"))
    by_frequency = Window.partitionBy("host").orderBy(F.desc("pages"), "layout")
    frequent = stage(usual.withColumn("rank", F.row_number().over(by_frequency)).where(F.col("rank") <= LAYOUTS)
                     .where((F.col("rank") == 1) | (F.col("pages") >= MIN_PAGES)), "page-layouts")
    shortest = F.min(F.struct(F.length("tree"), "tree"))["tree"]
    trees = (outlines.join(frequent, ["host", "layout"]).where(F.length("tree") >= F.col("usual"))
             .groupBy("host", "rank", "layout").agg(shortest.alias("tree")))
    ranked = F.array_sort(F.collect_list(F.struct("rank", "layout", "tree")))
    return trees.groupBy("host").agg(F.transform(ranked, lambda r: F.struct(r["layout"], r["tree"])).alias("references"))


def extract_main_text(pages: DataFrame) -> DataFrame:
    """The main text of each row of ``pages`` (``page_id``, ``url``, ``html``).

    Returns page_id, url and text: the blocks of the article in page order with
    an empty line between them, character references decoded and white space
    inside a block turned into single spaces.  The text is empty for a null
    page or one without content.  Pages without a host in their ``url`` share their templates.
    """
    host = F.coalesce(F.lower(F.regexp_extract("url", r"^[^:/?#]+://([^/?#]*)", 1)), F.lit(""))
    pages = pages.select("page_id", "url", "html", host.alias("host"))
    # Tables with a row per host are written first: where they are small, Spark then joins them
    # without moving any page.
    references = stage(_references(pages), "reference-trees")
    schema = StructType([*(pages.schema[c] for c in ("page_id", "url", "host")), StructField("reference", IntegerType()),
                         StructField("blocks", ArrayType(_BLOCK))])
    parsed = stage(pages.join(references, "host", "left").mapInArrow(_blocks, schema), "page-blocks")
    # Copies of a page say nothing about its template, so each different page counts once.
    texts = (parsed.select("host", "reference", F.xxhash64("blocks.text").alias("page"), F.inline("blocks"))
             .where("place IS NOT NULL")
             .select("host", "reference", "page", "place", F.xxhash64("place", "text").alias("text")).distinct()
             .groupBy("host", "reference", "place", "text").agg(F.count("*").alias("pages")))
    pages_with = (parsed.select("host", "reference", F.xxhash64("blocks.text").alias("page"), F.explode("blocks.place").alias("place"))
                  .distinct().groupBy("host", "reference", "place").agg(F.count("*").alias("all")))
    constant = texts.where(F.col("pages") >= MIN_PAGES * CONSTANT).join(
        pages_with.where(F.col("all") >= MIN_PAGES), ["host", "reference", "place"]).where(F.col("pages") >= CONSTANT * F.col("all"))
    templates = stage(constant.groupBy("host", "reference").agg(F.collect_set("text").alias("template")), "page-templates")
    template = F.coalesce("template", F.array().cast("array<bigint>"))
    slots = F.filter("blocks", lambda b: b["place"].isNull() | ~F.array_contains(template, F.xxhash64(b["place"], b["text"])))
    return parsed.join(templates, ["host", "reference"], "left").select(
        "page_id", "url", F.array_join(F.transform(slots, lambda b: b["text"]), "\n\n").alias("text"))


def main_text_job(spark: SparkSession, tables: str) -> DataFrame:
    """The main text of every page with its length in code points."""
    return extract_main_text(read_table(spark, tables, "pages")).withColumn("n_chars", F.char_length("text").cast("long"))
