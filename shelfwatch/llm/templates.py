"""Extract the main text of web pages by removing their site's template.

Every element's subtree is hashed, the hashes are counted per host, and subtrees that recur in many
of the host's articles are removed. A container (box) whose text varies between pages, such as a
comment section, is counted by its shape: it is removed if that shape recurs and is usually outside
the article body. Near-duplicate pages count as one article, so a recrawled article is not mistaken
for a template.

Counting detects nothing on hosts with few pages, so elements that a page's own markup identifies as
boilerplate are removed too, and the article is extracted from the remainder.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    broadcast,
    col,
    collect_list,
    count,
    countDistinct,
    count_if,
    explode,
    expr,
    inline,
    make_valid_utf8,
    when,
)
from xxhash import xxh3_64_intdigest

from shelfwatch.llm.arrays import sizes_to_bounds, map_slices
from shelfwatch.llm.article import ContentSelection
from shelfwatch.llm.chosen_path import NUM_MINHASHES, compute_minhashes
from shelfwatch.llm.corpus import url_host
from shelfwatch.llm.outline import Element, Outline, read_outline
from shelfwatch.llm.shingles import ngram_sets
from shelfwatch.operators.joins import is_broadcastable, lookup_join
from shelfwatch.runtime import configure, materialize, tidy

_TABLE_CELL_TAGS = ("td", "th", "tr")

# Number of MinHash values used as blocking keys to find candidate versions of an article.
_NUM_VERSION_KEYS = 6
_SHINGLE_WORDS = 3
# Minimum Jaccard similarity for versions with the same headline and with different headlines.
_REVISED, _RETITLED = 0.4, 0.85

_PAGE_SUBTREES_SCHEMA = (
    "host string, page struct<key: long, headline: long, sketch: array<long>>, keys array<int>, "
    "subtrees array<struct<digest: long, is_shape: boolean, is_prose: boolean>>"
)


@dataclass(frozen=True)
class RecurrenceThresholds:
    """Thresholds on how many of a host's articles must contain a subtree for it to be a template.

    Boxes often rotate or appear in only one section of a site, so a low ``box_share`` is enough.
    Articles quote each other, so subtrees that look like article text must exceed ``prose_share``.
    """

    articles: int = 3
    box_share: float = 0.02
    prose_share: float = 0.6


@tidy
def find_templates(
    pages: DataFrame, thresholds: RecurrenceThresholds = RecurrenceThresholds()
) -> DataFrame:
    """Find the recurring subtrees that make up each host's template.

    Returns ``host``, ``digest``, ``is_shape`` and the number of ``articles`` with the subtree.
    Duplicate rows, copies and versions of a page count as one article. Pages without a host or text
    are ignored, long pages are not truncated, and empty input returns no rows. Because a subtree
    must occur in a minimum share of articles, a host's template has at most ``1 / box_share`` times
    as many subtrees as its average article.
    """
    configure(pages.sparkSession)
    pages_with_host = _prepare_pages(pages).filter("host != ''").select("host", "html")
    page_subtrees = materialize(
        map_slices(pages_with_host, _list_subtrees, _PAGE_SUBTREES_SCHEMA, "html")
    )
    page_subtrees = page_subtrees.filter("size(subtrees) > 0")
    articles = materialize(_group_article_versions(page_subtrees))
    recurring = (
        page_subtrees.select("host", "page.key", "subtrees")
        .join(articles, ["host", "key"])
        .select("host", "article", inline("subtrees"))
        .groupBy("host", "digest", "is_shape", "article")
        .agg(bool_and("is_prose").alias("is_prose"))
        .groupBy("host", "digest", "is_shape")
        .agg(count("*").alias("articles"), count_if("is_prose").alias("as_prose"))
        .filter(col("articles") >= thresholds.articles)
        .filter("not is_shape or 2 * as_prose < articles")
    )
    is_prose = col("as_prose") == col("articles")
    share_threshold = when(is_prose, thresholds.prose_share).otherwise(
        thresholds.box_share
    )
    host_totals = articles.groupBy("host").agg(countDistinct("article").alias("total"))
    return (
        lookup_join(recurring, host_totals, ["host"])
        .filter(col("articles") > share_threshold * col("total"))
        .select("host", "digest", "is_shape", "articles")
    )


def extract_text(pages: DataFrame, templates: DataFrame) -> DataFrame:
    """Extract each page's main text after removing its host's ``templates`` (a stored table).

    Returns one row per input row, including duplicates: ``page_id``, ``url``, ``text``, ``n_chars``
    and ``template_blocks``, the number of blocks inside a template. Other columns are dropped.
    Character references are decoded, whitespace within a block is collapsed to one space, and
    blocks are joined with newlines. Null pages and pages without main text yield an empty string,
    and long pages are not truncated. Invalid UTF-8 is replaced with U+FFFD. Empty input returns no
    rows.
    """
    configure(pages.sparkSession)
    host_templates = templates.groupBy("host").agg(
        collect_list("digest").alias("template")
    )
    if is_broadcastable(templates):
        joined_df = _prepare_pages(pages, "page_id").join(
            broadcast(host_templates), "host", "left"
        )
    else:
        joined_df = lookup_join(
            _prepare_pages(pages, "page_id"), host_templates, ["host"], "left"
        )
    schema = "page_id long, url string, text string, n_chars long, template_blocks long"
    return map_slices(joined_df, _extract_batch, schema, "html")


def _prepare_pages(pages: DataFrame, *passthrough_cols: str) -> DataFrame:
    sanitised_df = pages.select(
        *passthrough_cols,
        *(make_valid_utf8(name).alias(name) for name in ("url", "html"))
    )
    return sanitised_df.withColumn("host", url_host(col("url")))


def _group_article_versions(page_subtrees: DataFrame) -> DataFrame:
    """Map each host and text ``key`` to an ``article`` ID, the smallest key among its versions.

    To bound the number of comparisons, a page is compared only with the smallest-keyed page in each
    of its MinHash buckets. Sketches keep one bit per MinHash, so two sketches differ in about half
    of the positions where their MinHashes differ.
    """
    bucketed = page_subtrees.select("host", "page", explode("keys").alias("token"))
    representatives = bucketed.groupBy("host", "token").agg(
        F.min("page").alias("first"), count("*").alias("pages")
    )
    hamming_distance = expr(
        "aggregate(zip_with(page.sketch, first.sketch, (one, other) -> bit_count(one ^ other)),"
        " 0, (sum, more) -> sum + more)"
    )
    min_similarity = when(expr("page.headline = first.headline"), _REVISED).otherwise(
        _RETITLED
    )
    is_version = 1 - 2 * hamming_distance / NUM_MINHASHES >= min_similarity
    article_id = when(is_version, col("first.key")).otherwise(col("page.key"))
    return (
        lookup_join(
            bucketed, representatives.filter("pages > 1"), ["host", "token"], "left"
        )
        .groupBy("host", col("page.key").alias("key"))
        .agg(F.min(article_id).alias("article"))
    )


def _list_subtrees(batch: pa.RecordBatch) -> dict:
    texts, headlines, subtrees = [], [], []
    for page in map(read_outline, batch["html"].to_pylist()):
        selection = ContentSelection(page)
        subtrees.append(_fingerprint_subtrees(page, selection))
        selection.narrow_to_article()
        texts.append(selection.text() or "-")
        headlines.append(selection.headline())
    shingles = ngram_sets(pa.array(texts, pa.large_string()), _SHINGLE_WORDS)
    minhashes = compute_minhashes(
        np.concatenate(shingles), sizes_to_bounds(list(map(len, shingles)))
    )
    sketches = np.packbits(minhashes & 1, axis=1).view(np.int64).tolist()
    content_hashes = (
        [xxh3_64_intdigest(text) >> 1 for text in column]
        for column in (texts, headlines)
    )
    return {
        "host": batch["host"],
        "page": list(zip(*content_hashes, sketches)),
        "keys": minhashes[:, :_NUM_VERSION_KEYS].tolist(),
        "subtrees": subtrees,
    }


def _fingerprint_subtrees(
    page: Outline, selection: ContentSelection
) -> list[tuple[int, bool, bool]]:
    """Return a page's subtree digests and box shapes, flagging those that look like article text."""
    digests = {
        element.digest: is_prose
        for element, is_prose in zip(page.elements, selection.prose())
        if not _is_data_cell(element, page)
    }
    peripheral_box_ids = set(map(id, selection.boxes_beside()))
    article_shapes = {
        box.shape for box in selection.boxes if id(box) not in peripheral_box_ids
    }
    shapes = {box.shape for box in selection.boxes}
    return [
        *((digest, False, is_prose) for digest, is_prose in digests.items()),
        *((shape, True, shape in article_shapes) for shape in shapes),
    ]


def _is_data_cell(element: Element, page: Outline) -> bool:
    """Check for a short table cell or a row of short cells, which recur without being templates."""
    block_indices = range(element.first, element.end)
    return element.tag in _TABLE_CELL_TAGS and all(
        page.blocks[i].count(" ") < 3 for i in block_indices
    )


def _extract_batch(batch: pa.RecordBatch) -> dict:
    texts, removed_counts, templates = [], [], {}
    for row, (host, html) in enumerate(
        zip(batch["host"].to_pylist(), batch["html"].to_pylist())
    ):
        if host not in templates:
            templates[host] = set(batch["template"][row].as_py() or ())
        page, template = read_outline(html), templates[host]
        selection = ContentSelection(page)
        recurring = selection.remove_recurring(
            [element for element in page.elements if element.digest in template]
        )
        recurring += selection.remove_beside_story(
            [box for box in selection.boxes if box.shape in template]
        )
        selection.narrow_to_article()
        texts.append(selection.text())
        removed_counts.append(sum(selection.inside(recurring)))
    return {
        "page_id": batch["page_id"],
        "url": batch["url"],
        "text": texts,
        "n_chars": list(map(len, texts)),
        "template_blocks": removed_counts,
    }
