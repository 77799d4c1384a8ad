"""Extract the article of each web page with a wrapper induced from all pages of its host.

1. The distinct layouts of a host are aligned and merged into one tree of slots; see :mod:`modelyard.llm.wrappers`.
2. Every page is aligned with that tree, and Spark counts the distinct articles for each (slot, text) pair.
3. Texts that are constant in their slot form the template. The article is extracted from the variable slots; see
   :mod:`modelyard.llm.main_text`.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from modelyard.llm.dom import Node, parse
from modelyard.llm.frames import broadcast_or_salted_join, settle
from modelyard.llm.main_text import extract_article_blocks, extract_headline_and_body
from modelyard.llm.texts import iter_text_blocks
from modelyard.llm.wrappers import Slot, make_aligner, merge_layouts

_HOST_PATTERN = r"^\s*(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/?#]*@)?([^/?#]+)"
_TEXT_TYPE = pa.struct(
    {"own_slot": pa.int32(), "text": pa.int64(), "is_headline": pa.bool_()}
)
_HASH_FIELDS = dict.fromkeys(["page", "story", "body"], pa.int64())
_OUTLINE_SCHEMA = pa.schema(
    {
        "host": pa.string(),
        **_HASH_FIELDS,
        "layout": pa.string(),
        "texts": pa.list_(_TEXT_TYPE),
    }
)
_PACK_TYPE = pa.struct({"part": pa.int64(), "start": pa.int32(), "length": pa.int32()})
_SHINGLE_SCHEMA = pa.schema(
    {
        "story": pa.int64(),
        "body": pa.int64(),
        "own": pa.list_(pa.int64()),
        "packs": pa.list_(_PACK_TYPE),
    }
)
_PAGE_KEY_COLUMNS = ["host", "page"]
_PARTITIONS_PER_HOST = 1024
# Target number of bodies per partition when hash-partitioning the shingles under one headline.
_BODIES_PER_PARTITION = 16

# Thresholds for a text to be constant in a slot: (minimum article count, minimum share of articles that fill the slot).
# The stricter pair applies where the text could be article content: in a headline or alongside variable text.
_EVIDENCE, _STRONG_EVIDENCE = (2, 0.6), (5, 0.9)


def extract_articles(pages: DataFrame) -> DataFrame:
    """Return each row's ``page_id``, ``url`` and ``text``: its article blocks in page order, joined by a space.

    The HTML is never truncated. Character references are decoded and whitespace is collapsed. If a host has only one
    article, or a URL is null or has no host, no template can be inferred and all slots are treated as variable.

    Null or empty HTML and pages without an article produce empty text. Ids may be null, duplicate rows are preserved,
    other columns are ignored, and empty input produces empty output.
    """
    outlines = _build_outlines(pages)
    return _extract_with_wrappers(
        pages, outlines, _induce_from_outlines(pages, outlines)
    )


def induce_wrappers(pages: DataFrame) -> DataFrame:
    """Return ``slots`` and ``template`` as JSON for each ``host`` with a template. Duplicate articles count once."""
    return _induce_from_outlines(pages, _build_outlines(pages))


def apply_wrappers(pages: DataFrame, wrappers: DataFrame) -> DataFrame:
    """Like :func:`extract_articles`, but use existing wrappers, such as those from an earlier crawl."""
    return _extract_with_wrappers(pages, _build_outlines(pages), wrappers)


def _with_host(pages: DataFrame) -> DataFrame:
    url = F.col("url").cast("string")
    html = F.col("html").cast("string").cast("binary")
    host = F.lower(F.regexp_extract(F.coalesce(url, F.lit("")), _HOST_PATTERN, 1))
    normalized = pages.select(
        F.col("page_id").cast("long"),
        url.alias("url"),
        html.alias("html"),
        host.alias("host"),
    )
    return normalized.withColumn("page", F.xxhash64("html"))


def _build_outlines(pages: DataFrame) -> DataFrame:
    host_pages = (
        _with_host(pages).where("host != ''").select(*_PAGE_KEY_COLUMNS, "html")
    )
    return settle(
        host_pages.mapInArrow(
            _outline_batches, from_arrow_schema(_OUTLINE_SCHEMA)
        ).dropDuplicates(_PAGE_KEY_COLUMNS)
    )


def _induce_from_outlines(pages: DataFrame, outlines: DataFrame) -> DataFrame:
    # Merge each host's layouts per partition first, so that a very large host is spread across tasks.
    partial_layouts = _merge_partition_layouts(
        outlines.select("host", "layout")
        .distinct()
        .withColumn("part", _hash_partition("layout"))
    )
    wrappers = settle(
        _merge_partition_layouts(partial_layouts.withColumn("part", F.lit(0))).toDF(
            "host", "slots"
        )
    )

    with_originals = broadcast_or_salted_join(
        outlines, _find_near_duplicates(pages, outlines), "body", "left"
    )
    slot_texts = _assign_slots(
        with_originals.withColumn("article", F.coalesce("original", "body")),
        wrappers,
        "article",
    )
    constants = _find_constant_texts(
        slot_texts.withColumn("slot", F.struct("host", "number"))
    )
    template = F.to_json(
        F.sort_array(F.collect_list(F.array("slot.number", "text")))
    ).alias("template")
    return settle(wrappers.join(constants.groupBy("slot.host").agg(template), "host"))


def _find_near_duplicates(pages: DataFrame, outlines: DataFrame) -> DataFrame:
    """Map each ``body`` that shares most of its shingles with another under the same headline to its ``original``.

    Each shingle is attributed to the longest body containing it. A body whose shingles are mostly attributed to other
    bodies is compared only with those, which avoids an all-pairs comparison when many pages share a headline.
    """
    bodies = settle(
        outlines.groupBy("host", "story", "body").agg(F.min("page").alias("page"))
    )
    shared_headlines = settle(bodies.groupBy("story").count().where("count > 1"))
    candidate_pages = broadcast_or_salted_join(
        _with_host(pages),
        settle(broadcast_or_salted_join(bodies, shared_headlines, "story", "inner")),
        _PAGE_KEY_COLUMNS,
        "inner",
    )
    shingled = settle(
        candidate_pages.mapInArrow(_shingle_batches, from_arrow_schema(_SHINGLE_SCHEMA))
    )

    packs = shingled.select("*", F.inline("packs"))
    packs = packs.selectExpr(
        "story",
        "part",
        "body",
        "size(own) AS size",
        "slice(own, start + 1, length) AS own",
    )
    shingles = (
        packs.repartition("story", "part")
        .withColumn("phrase", F.explode("own"))
        .drop("own")
    )
    longest_first = Window.partitionBy("story", "part", "phrase").orderBy(
        F.desc("size"), "body"
    )
    source_body = F.first("body").over(
        longest_first.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    overlaps = (
        shingles.withColumn("original", source_body)
        .where("body != original")
        .groupBy("body", "size")
    )
    candidates = overlaps.agg(
        F.count("*").alias("n"), F.collect_set("original").alias("lenders")
    ).where("2 * n > size")
    candidate_pairs = settle(
        candidates.select("body", F.explode("lenders").alias("original"))
    )

    sources = shingled.selectExpr("body AS original", "own AS theirs")
    sources = settle(
        broadcast_or_salted_join(
            sources, candidate_pairs.select("original").distinct(), "original", "semi"
        )
    )
    pairs = broadcast_or_salted_join(
        shingled.join(candidate_pairs, "body"), sources, "original", "inner"
    )
    matches = pairs.withColumn("n", F.size(F.array_intersect("own", "theirs"))).where(
        "2 * n > size(own)"
    )
    duplicates = settle(
        matches.groupBy("body").agg(
            F.max_by("original", F.struct("n", "original")).alias("original")
        )
    )

    # Resolve duplicate chains by pointer jumping. Chains lead to ever longer bodies, and each pass halves the path.
    while (
        not (
            next_hops := broadcast_or_salted_join(
                duplicates, duplicates.toDF("original", "next"), "original", "left"
            )
        )
        .dropna()
        .isEmpty()
    ):
        duplicates = settle(
            next_hops.select("body", F.coalesce("next", "original").alias("original"))
        )
    return duplicates


def _extract_with_wrappers(
    pages: DataFrame, outlines: DataFrame, wrappers: DataFrame
) -> DataFrame:
    """Extract articles, joining each page to only the constants it contains, regardless of its host's wrapper size."""
    pairs = wrappers.select(
        "host", F.explode(F.from_json("template", "array<array<long>>")).alias("pair")
    )
    constants = settle(
        pairs.selectExpr("host", "int(pair[0]) AS number", "pair[1] AS text")
    )
    matched_outlines = broadcast_or_salted_join(
        outlines, wrappers.select("host"), "host", "semi"
    )
    page_constants = broadcast_or_salted_join(
        _assign_slots(matched_outlines, wrappers, "page"),
        constants,
        ["host", "number", "text"],
        "semi",
    )
    templates = settle(
        page_constants.groupBy(_PAGE_KEY_COLUMNS).agg(
            F.collect_set(F.array("own_slot", "text")).alias("template")
        )
    )
    with_templates = broadcast_or_salted_join(
        _with_host(pages), templates, _PAGE_KEY_COLUMNS, "left"
    ).drop(*_PAGE_KEY_COLUMNS)
    return with_templates.mapInArrow(
        _extract_batches, "page_id long, url string, text string"
    )


def _hash_partition(column_name: str) -> Column:
    return F.pmod(F.xxhash64(column_name), F.lit(_PARTITIONS_PER_HOST))


def _merge_partition_layouts(layouts: DataFrame) -> DataFrame:
    """Merge layouts into one ``layout`` per host and partition, streaming them in sorted order for determinism."""

    def merge_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in batch.to_pylist())
        for (host, _), group in groupby(rows, itemgetter("host", "part")):
            yield pa.record_batch(
                {
                    "host": [host],
                    "layout": [merge_layouts(map(itemgetter("layout"), group))],
                }
            )

    sorted_layouts = layouts.repartition("host", "part").sortWithinPartitions(
        "host", "part", "layout"
    )
    return sorted_layouts.mapInArrow(merge_batches, "host string, layout string")


def _assign_slots(outlines: DataFrame, wrappers: DataFrame, key: str) -> DataFrame:
    """Return one row per page text, with the page's ``key`` column and the ``number`` of its slot in the wrapper.

    Each wrapper is shuffled once per host partition and sorted before the pages, rather than copied to every page.
    """
    passthrough_cols = ["host", key, "texts"]

    def align_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current_host = None
        for batch in batches:
            slot_numbers = []
            for i, row in enumerate(batch.select(["host", "layout"]).to_pylist()):
                if row["host"] != current_host:
                    current_host = row["host"]
                    align = lru_cache(1)(make_aligner(batch["slots"][i].as_py()))
                slot_numbers.append(row["layout"] and align(row["layout"]))
            yield batch.select(passthrough_cols).append_column(
                "numbers", pa.array(slot_numbers, pa.list_(pa.int32()))
            )

    pages = outlines.select(
        *passthrough_cols, "layout", _hash_partition("page").alias("part")
    )
    host_partitions = pages.groupBy("host").agg(F.collect_set("part").alias("parts"))
    wrapper_rows = wrappers.join(host_partitions, "host").select(
        "host", "slots", F.explode("parts").alias("part")
    )
    combined = pages.unionByName(wrapper_rows, allowMissingColumns=True).repartition(
        "host", "part"
    )
    schema = combined.select(
        *passthrough_cols, F.lit(None).cast("array<int>").alias("numbers")
    ).schema
    aligned = combined.sortWithinPartitions(
        "host", F.asc_nulls_first("layout")
    ).mapInArrow(align_batches, schema)
    texts = aligned.select("host", key, "numbers", F.inline("texts"))
    return texts.withColumn("number", F.col("numbers")[F.col("own_slot")]).drop(
        "numbers"
    )


def _find_constant_texts(slot_texts: DataFrame) -> DataFrame:
    """Return the constant (``slot``, ``text``) pairs, given one row per page, slot and text."""
    occurrences = settle(
        slot_texts.select("slot", "is_headline", "text", "article").distinct()
    )
    text_counts = settle(
        occurrences.groupBy("slot", "is_headline", "text").agg(F.count("*").alias("n"))
    )
    article_counts = occurrences.groupBy("slot").agg(
        F.count_distinct("article").alias("pages")
    )
    slot_stats = (
        text_counts.groupBy("slot")
        .agg(F.count("*").alias("texts"))
        .join(article_counts, "slot")
    )
    has_evidence, has_strong_evidence = (
        F.expr(f"n >= greatest({min_count}, {min_share} * pages)")
        for min_count, min_share in (_EVIDENCE, _STRONG_EVIDENCE)
    )
    candidates = broadcast_or_salted_join(
        text_counts.where("n > 1"), settle(slot_stats), "slot", "inner"
    ).where(has_evidence)
    n_variable = F.col("texts") - F.count("*").over(Window.partitionBy("slot"))
    flagged = candidates.withColumn(
        "doubtful", F.col("is_headline") | (2 * n_variable >= F.col("pages"))
    )
    return flagged.where(has_strong_evidence | ~F.col("doubtful"))


def _outline_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield each page's layout and the hashes of the distinct texts in each slot."""

    def build_outline(host: str, page: int, html: bytes | None) -> dict:
        root = _parse_html(html)
        layout, (headline, body) = Slot.of(root), extract_headline_and_body(root)
        texts = [
            (slot_number, text_hash, slot.label.startswith("h1."))
            for slot_number, slot in enumerate(layout.walk())
            for text_hash in sorted({_hash_text(leaf.text) for leaf in slot.leaves})
        ]
        story_key = f"{host}\n{headline}"
        hashes = {
            "page": page,
            "story": _hash_text(story_key),
            "body": _hash_text("\n".join([story_key, *body])),
        }
        return {"host": host, **hashes, "layout": layout.to_json(), "texts": texts}

    for batch in batches:
        for rows, _ in iter_text_blocks(batch["html"]):
            yield pa.RecordBatch.from_pylist(
                [build_outline(**row) for row in batch[rows].to_pylist()],
                _OUTLINE_SCHEMA,
            )


def _shingle_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield each article's distinct 3-word shingle hashes, grouped by partition. A shorter block is one shingle."""

    def build_shingles(story: int, body: int, count: int, html: bytes | None) -> dict:
        shingles = []
        for text in extract_headline_and_body(_parse_html(html))[1]:
            words = text.encode(errors="replace").split()
            shingles += (
                zip(words, words[1:], words[2:], strict=False)
                if len(words) > 2
                else [words]
            )
        hashes = np.unique(
            np.fromiter(
                map(xxhash.xxh3_64_intdigest, map(b" ".join, shingles)), np.uint64
            )
        ).view(np.int64)
        partition_ids = hashes % (count // _BODIES_PER_PARTITION + 1)
        order = np.argsort(partition_ids, kind="stable")
        packs = np.column_stack(
            np.unique(partition_ids[order], return_index=True, return_counts=True)
        )
        return {
            "story": story,
            "body": body,
            "own": hashes[order],
            "packs": list(map(tuple, packs.tolist())),
        }

    for batch in batches:
        for rows, _ in iter_text_blocks(batch["html"]):
            pages = batch[rows].select(["story", "body", "count", "html"]).to_pylist()
            yield pa.RecordBatch.from_pylist(
                [build_shingles(**page) for page in pages], _SHINGLE_SCHEMA
            )


def _extract_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def extract_text(html: bytes | None, template: list[list[int]] | None) -> str:
        page, template_nodes = _parse_html(html), set()
        if template:
            constants = set(map(tuple, template))
            for slot_number, slot in enumerate(Slot.of(page).walk()):
                template_nodes.update(
                    leaf
                    for leaf in slot.leaves
                    if (slot_number, _hash_text(leaf.text)) in constants
                )
        return " ".join(extract_article_blocks(page, template_nodes))

    for batch in batches:
        for rows, _ in iter_text_blocks(batch["html"]):
            texts = [
                extract_text(**row)
                for row in batch[rows].select(["html", "template"]).to_pylist()
            ]
            yield batch[rows].select(["page_id", "url"]).append_column(
                "text", pa.array(texts, pa.string())
            )


def _parse_html(html: bytes | None) -> Node:
    return parse((html or b"").decode(errors="replace"))


def _hash_text(text: str) -> int:
    return xxhash.xxh3_64_intdigest(text.encode(errors="replace")) - 2**63
