"""Extract a page's main text by diffing it against the page with the nearest URL.

Adjacent pages on a host are built from the same template. The longest common subsequence of their
lines is treated as that template, and the remaining lines are the page-specific text.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections import defaultdict
from collections.abc import Callable, Sequence
from os.path import commonprefix

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from deskledger.llm.batches import apply_row_udf
from deskledger.llm.frames import sanitize_text, unpack_row, pack_row
from deskledger.llm.html_lines import extract_lines

RANGES_PER_TASK = 8
MAX_RANGES = 50_000
# Only range boundaries are truncated to this length. Pages are sorted by their full URL.
RANGE_BOUNDARY_CHARS = 1000

_CONTENT_LINE_SCHEMA = "struct<line int, text string, parent int, in_article boolean>"


def _lcs_lengths(left: Sequence[int], right: Sequence[int]) -> np.ndarray:
    """Return the longest common subsequence (LCS) length of ``left`` and each prefix of ``right``.

    Uses Hunt-Szymanski, which visits only matching pairs of lines, when matches are sparse.
    Otherwise fills the dynamic programming table row by row. Both give the same lengths.
    """
    positions = defaultdict(list)
    for pos in reversed(range(len(right))):
        positions[right[pos]].append(pos)
    if sum(len(positions[value]) for value in left) <= len(left) * (
        1 + len(right) // 64
    ):
        thresholds: list[int] = []
        for pos in (pos for value in left for pos in positions[value]):
            length = bisect_left(thresholds, pos)
            thresholds[length : length + 1] = [pos]
        return np.searchsorted(thresholds, np.arange(len(right) + 1))
    values = np.array(right)
    lengths = np.zeros(len(right) + 1, np.int32)
    for value in left:
        extended = np.where(values == value, lengths[:-1] + 1, lengths[1:])
        lengths[1:] = np.maximum.accumulate(extended)
    return lengths


def _align(left: list[tuple[int, int]], right: list[int]) -> list[int]:
    start = len(commonprefix([[value for _, value in left], right]))
    shared, left, right = [pos for pos, _ in left[:start]], left[start:], right[start:]
    if len(left) < 2 or not right:
        return shared + [pos for pos, value in left if value in right]
    values = [value for _, value in left]
    middle = len(left) // 2
    forward_lengths = _lcs_lengths(values[:middle], right)
    backward_lengths = _lcs_lengths(values[middle:][::-1], right[::-1])
    split = int(np.argmax(forward_lengths + backward_lengths[::-1]))
    return (
        shared
        + _align(left[:middle], right[:split])
        + _align(left[middle:], right[split:])
    )


def find_common_lines(left: list[int], right: list[int]) -> list[int]:
    """Return the indices in ``left`` of an LCS, using Hirschberg's linear-space algorithm."""
    common_values = set(left).intersection(right)
    return _align(
        [(pos, value) for pos, value in enumerate(left) if value in common_values],
        [value for value in right if value in common_values],
    )


def _parse(html: str) -> tuple[list[int], list[tuple]]:
    lines = extract_lines(html)
    hashes = [xxh3_64_intdigest(line.text.encode()) >> 1 for line in lines]
    content = [
        (line_number, line.text, line.parent, line.in_article)
        for line_number, line in enumerate(lines)
        if line.is_content
    ]
    return hashes, content


def _remove_shared_lines(content: list[dict], shared: set[int]) -> list[str]:
    """Remove shared lines, except those the markup identifies as part of the article."""
    spans: dict[int, range] = {}
    for line in content:
        if line["parent"] and line["line"] not in shared:
            first = (
                spans[line["parent"]].start if line["parent"] in spans else line["line"]
            )
            spans[line["parent"]] = range(first, line["line"])
    return [
        line["text"]
        for line in content
        if line["line"] not in shared
        or line["in_article"]
        or line["line"] in spans.get(line["parent"], ())
    ]


def _diff_page(page: dict, content: list[dict], *neighbours: dict | None) -> tuple:
    """Return the page's text, its partner's URL, and the counts of shared and deleted lines."""
    same_host = [
        n for n in neighbours if n and page["host"] and n["host"] == page["host"]
    ]
    same_host.sort(key=lambda n: -len(commonprefix([n["path"], page["path"]])))
    partner_url, shared = None, set()
    for neighbour in same_host:
        aligned = set(find_common_lines(page["hashes"], neighbour["hashes"]))
        if not content or any(line["line"] not in aligned for line in content):
            partner_url, shared = neighbour["url"], aligned
            break
    main_lines = _remove_shared_lines(content, shared)
    return (
        " ".join(main_lines),
        partner_url,
        len(shared),
        len(page["hashes"]) - len(main_lines),
    )


def _with_url_sort_key(pages: DataFrame) -> DataFrame:
    """Add the URL's ``host`` and ``path``, and the sort key ``place``, which orders by both."""
    url = sanitize_text("url")
    pattern = r"^\s*(?:[A-Za-z][\w+.-]*:)?//(?:[^/?#]*@)?([^/?#]*?)(?::\d*)?(/[^#]*|\?[^#]*|#|$)"
    host = F.lower(F.regexp_extract(url, pattern, 1))
    path = F.regexp_extract(url, pattern, 2)
    sort_key = F.concat_ws("\0", host, path, F.col("page_id").cast("string"))
    packed = pages.select(
        pack_row().dropFields("html").alias("row"), "page_id", "url", "html"
    )
    return packed.withColumns({"host": host, "path": path, "place": sort_key})


def _build_range_partitioner(keyed_pages: DataFrame) -> Callable[[str, str], list[int]]:
    """Build a function that maps a sort key and its digest to range ids, primary range first.

    Boundaries are randomly sampled from the pages, so a large host spans many ranges. The first and
    last page of each range are replicated to the adjacent range, so every page is compared with
    its actual neighbours regardless of where the boundaries fall.
    """
    spark = keyed_pages.sparkSession
    num_ranges = min(
        RANGES_PER_TASK * int(spark.conf.get("spark.sql.shuffle.partitions")),
        MAX_RANGES,
    )
    truncated = keyed_pages.selectExpr(
        f"left(place, {RANGE_BOUNDARY_CHARS})", "xxhash64(place) as lot"
    )
    sample = truncated.orderBy("lot").limit(num_ranges).collect()
    boundaries = spark.sparkContext.broadcast(
        sorted({boundary for boundary, _ in sample})
    )
    range_id = apply_row_udf(
        lambda key: bisect_right(boundaries.value, key), "int", F.col("place")
    )
    digests = F.array(F.sha2(F.min("place"), 256), F.sha2(F.max("place"), 256))
    by_range = keyed_pages.select("place", range_id.alias("range")).groupBy("range")
    endpoint_digests = spark.sparkContext.broadcast(
        dict(by_range.agg(digests).collect())
    )

    def get_range_ids(sort_key: str, digest: str) -> list[int]:
        primary = bisect_right(boundaries.value, sort_key)
        first, last = endpoint_digests.value[primary]
        return (
            [primary]
            + [primary - 1] * (digest == first)
            + [primary + 1] * (digest == last)
        )

    return get_range_ids


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Replace ``html`` with ``text``: the page-specific lines, in order, joined by single spaces.

    Pages are sorted by host, path with query, and id. A page's partner is the previous or next page
    on its host, whichever shares the longer path prefix, with ties going to the previous page. If
    that neighbour matches every content line, it counts as a duplicate and the other is tried. All
    visible lines are aligned and the shared ones removed, except paragraphs inside a declared
    article or between page-specific paragraphs.

    Ads, comments and menus often vary between pages, so page-specific lines are also removed if
    they are outside the article, or in an element marked as boilerplate by its tag or an exact
    class name, id or role. The article element and its ancestors never count as boilerplate.

    Also adds ``partner_url``, ``n_shared_lines`` and ``n_deleted_lines``. A page that is the only
    one on its host, or whose URL is null or has no host, has no partner and is cleaned using markup
    only. Null or empty HTML yields empty text. Duplicate rows are preserved, and pages are never
    truncated. Parsed lines are shuffled once, without forcing a whole host into a single task.
    """
    keyed_pages = _with_url_sort_key(pages)
    get_range_ids = _build_range_partitioner(keyed_pages)
    parsed = apply_row_udf(
        lambda html, *key_and_digest: (*_parse(html), get_range_ids(*key_and_digest)),
        f"hashes array<long>, content array<{_CONTENT_LINE_SCHEMA}>, ranges array<int>",
        sanitize_text("html"),
        F.col("place"),
        F.sha2("place", 256),
    )
    exploded = (
        keyed_pages.withColumn("parsed", parsed)
        .withColumn("page", F.struct("url", "host", "path", "parsed.hashes"))
        .select("row", "place", "page", "parsed.content", "parsed.ranges")
        .select("*", F.posexplode_outer("ranges").alias("turn", "range"))
    )
    window = Window.partitionBy("range").orderBy("place", F.xxhash64("page"))
    neighbour_cols = {
        "before": F.lag("page").over(window),
        "after": F.lead("page").over(window),
    }
    with_neighbours = exploded.withColumns(neighbour_cols).filter("turn = 0")
    schema = (
        "text string, partner_url string, n_shared_lines long, n_deleted_lines long"
    )
    diff = apply_row_udf(
        _diff_page, schema, *map(F.col, ("page", "content", "before", "after"))
    )
    result = with_neighbours.select("row", diff.alias("outcome")).select(
        "row", "outcome.*"
    )
    return unpack_row(result, **{name: F.col(name) for name in result.columns[1:]})
