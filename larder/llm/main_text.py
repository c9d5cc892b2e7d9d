"""Main text of web pages: the run of tokens with the highest score.

A page is read as a sequence of words and tags. Words score positive, tags
negative, and the contiguous run with the highest sum is the article; one scan
finds it. How much each tag costs is learned from labelled pages, which are
those that mark their content with an ``article`` or ``main`` element: tags
usual inside content cost next to nothing, tags usual outside it a lot, and tags
hardly seen what they cost on most pages. Parts
that are no text of their own anywhere (menus, forms, scripts, adverts, reader
comments and the like) are left out first, inside the article too, unless they
hold an ``article`` or ``main`` element themselves.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache
from html import unescape
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.sources.tables import read_source

TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<(script|style|noscript|template|textarea|title|iframe)\b[^>]*>.*?(?:</\1\s*>|\Z)|<(/?)([a-z][a-z0-9:-]*)((?:[^>\"']|\"[^\"]*\"|'[^']*'|[\"'])*+)>|<[!?][^>]*>",
    re.I | re.S,
)
CONTENT = {"article", "main"}
#: Elements that never hold main text; a header does inside an article.
LEFT_OUT = {"nav", "footer", "aside", "form", "menu", "dialog", "select", "button", "svg", "object", "canvas", "header"}
#: Parts of a class, id or role that mark such elements by themselves or at the end of a name, like ``site-footer``.
MARKS = re.compile(
    r"ads?|advert\w*|sponsor\w*|promos?|promo(?:tion|ted)\w*|banners?|cookies?|consent|notices?|alerts?|popup|modal|nav\w*|menus?|breadcrumbs?|sidebar|footer"
    r"|comments?|replies|disqus|share|sharing|social|related|newsletter|subscribe|login"
)
#: What may follow them in a name, as in ``comment-list`` or ``related-posts``.
CONTAINERS = set(
    "area author bar block body box button buttons card container content count form group header heading icon icons inner item items left link links list "
    "main meta module nav outer overlay panel post posts primary right row section slot stories text thread title top unit widget widgets wrap wrapper".split()
)
#: Parts that say something about what else an element holds, as in ``has-sidebar``.
STATES = {"has", "hide", "is", "no", "not", "show", "with", "without"}
ATTRIBUTE = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
BLOCKS = set(
    "address article aside blockquote body center dd details div dl dt fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 "
    "header hr html li main menu nav ol p pre section summary table tbody td tfoot th thead tr ul".split()
)
INLINE = set("a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split())
#: Elements whose closing tag may be missing, and the tags before which they then end.
_CELLS = {"tr", "tbody", "thead", "tfoot"}
ENDED_BY = {
    "p": BLOCKS - {"body", "html", "center", "summary", "figcaption"} | {"hr"}, "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"},
    "td": _CELLS | {"td", "th"}, "th": _CELLS | {"td", "th"}, "tr": _CELLS, "tbody": _CELLS - {"tr"}, "thead": _CELLS - {"tr"},
}
#: Costs of tags that labelled pages hold rarely or never: text may be made of any of these.
USUAL_COSTS = dict.fromkeys([*BLOCKS, *INLINE, "br"], 0.05) | {"a": 0.2, "div": 0.2, "section": 0.2, "body": 0.5, "html": 0.5, "?": 0.5}
#: How many tags seen outweigh the usual cost.
USUAL_WEIGHT = 4
GAP = "gap"
WORD_SCORE = 1.0
#: A tag costs at least the first and at most the second.
COSTS = (0.01, 3.0)


def _ends(tags: list[re.Match]) -> list[int]:
    """For every opening tag, the number of the tag that ends its element: its own closing tag, or the one before which it ends."""
    ends, opened, places, blocks = [len(tags)] * len(tags), [], {}, []

    def close(k: int) -> None:
        at = opened.pop()
        ends[at] = k
        name = tags[at][3].lower()
        places[name].pop()
        if name in BLOCKS:
            blocks.pop()

    for k, tag in enumerate(tags):
        name = (tag[3] or "").lower()
        if not name or name in VOID and name != "hr":
            continue
        if tag[2]:
            # A closing tag ends all that is open inside its element; one of an inline element ends no block.
            place = places[name][-1] if places.get(name) else -1
            if place >= 0 and (name in BLOCKS or not blocks or place > blocks[-1]):
                while len(opened) > place:
                    close(k)
            continue
        while blocks and name in ENDED_BY.get(tags[opened[blocks[-1]]][3].lower(), ()):
            place = blocks[-1]
            while len(opened) > place:
                close(k)
        if name not in VOID:
            places.setdefault(name, []).append(len(opened))
            if name in BLOCKS:
                blocks.append(len(opened))
            opened.append(k)
    return ends


@lru_cache(1 << 16)
def _is_marked(names: str) -> bool:
    """Whether one of the names in a class, id or role says that an element is no main text."""
    for name in names.lower().split():
        parts = re.split("[_-]+", name.strip("_-"))
        while len(parts) > 1 and parts[-1] in CONTAINERS and any(map(MARKS.fullmatch, parts[:-1])):
            parts.pop()
        if MARKS.fullmatch(parts[-1]) and not STATES.intersection(parts):
            return True
    return False


def tokens(html: str) -> Iterator[tuple[str, str, bool]]:
    """(tag name, text, inside a content element) in page order; closing tags begin with a slash.

    Text has no tag name. A part that is left out yields one ``GAP``, which costs nothing.
    """
    tags = list(TOKEN.finditer(html))
    ends = _ends(tags)
    content = [0, *accumulate((t[3] or "").lower() in CONTENT and not t[2] for t in tags)]
    at, depth, k = 0, 0, 0
    while k < len(tags):
        match = tags[k]
        if match.start() > at:
            yield "", html[at : match.start()], depth > 0
        at = match.end()
        name, k = (match[3] or "").lower(), k + 1
        if not name:
            continue
        if name in CONTENT and match[2]:
            depth = max(0, depth - 1)
        if not match[2] and name not in VOID and name not in CONTENT | {"html", "body"}:
            marked = any(_is_marked(next(filter(None, a.groups()), "")) for a in ATTRIBUTE.finditer(match[4])) if match[4] else False
            end = ends[k - 1]
            if (marked or (name in LEFT_OUT and not (name == "header" and depth))) and content[end] == content[k]:
                yield GAP, "", depth > 0
                own = end < len(tags) and tags[end][2] == "/" and tags[end][3].lower() == name
                k, at = end + own, len(html) if end == len(tags) else tags[end].end() if own else tags[end].start()
                continue
        yield match[2] + name, "", depth > 0
        if name in CONTENT and not match[2]:
            depth += 1
    if at < len(html):
        yield "", html[at:], depth > 0


def _kind(tag: str) -> str:
    """Known tags by name, all others as one, so that the table of costs is bounded."""
    return tag if tag.lstrip("/") in BLOCKS or tag.lstrip("/") in INLINE else "?"


def _usual_cost(tag: str) -> float:
    return USUAL_COSTS[_kind(tag).lstrip("/")]


def learn_costs(pages: DataFrame, html_col: str = "html") -> dict[str, float]:
    """The cost of each kind of tag, from all pages that mark their content."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: Counter = Counter()
        for batch in batches:
            for html in batch.column("html").to_pylist():
                found.update((_kind(tag), inside) for tag, _, inside in tokens(html) if tag and tag != GAP)
        rows = [{"tag": tag, "inside": inside, "n": n} for (tag, inside), n in found.items()]
        yield pa.RecordBatch.from_pylist(rows, pa.schema([("tag", pa.string()), ("inside", pa.bool_()), ("n", pa.int64())]))

    labelled = pages.select(F.col(html_col).cast("string").alias("html")).where(F.col("html").rlike("(?i)<(article|main)[ >]"))
    counts = labelled.mapInArrow(run, "tag string, inside boolean, n bigint").groupBy("tag").agg(
        F.sum(F.when(F.col("inside"), F.col("n")).otherwise(0)).alias("inside"), F.sum("n").alias("n")
    )
    return costs_from_counts({r.tag: (r.inside, r.n) for r in counts.collect()})


def costs_from_counts(counts: dict[str, tuple[int, int]]) -> dict[str, float]:
    """The cost of each tag, given how often it stands inside content and how often at all."""
    low, high = COSTS
    likely = {tag: USUAL_WEIGHT * math.exp(-_usual_cost(tag)) for tag in counts}
    return {tag: min(high, max(low, -math.log((inside + likely[tag]) / (n + USUAL_WEIGHT)))) for tag, (inside, n) in counts.items()}


def best_run(html: str, costs: dict[str, float]) -> list[tuple[str, str]]:
    """The contiguous tokens with the highest sum of scores; of equally good runs the first."""
    page = [(tag, text) for tag, text, _ in tokens(html)]
    best, total, start, found = 0.0, 0.0, 0, (0, 0)
    for k, (tag, text) in enumerate(page):
        total += 0 if tag == GAP else -(costs[kind] if (kind := _kind(tag)) in costs else _usual_cost(tag)) if tag else WORD_SCORE * len(text.split())
        if total <= 0:
            total, start = 0.0, k + 1
        elif total > best:
            best, found = total, (start, k + 1)
    return page[slice(*found)]


def article_text(html: str, costs: dict[str, float]) -> str:
    """Text of the best run: one line per block, white space inside it as single spaces."""
    blocks, block = [], []
    for tag, text in [*best_run(html, costs), ("p", "")]:
        if not tag:
            block.append(text)
        elif tag == GAP or tag.lstrip("/") in BLOCKS:
            blocks.append(" ".join(unescape("".join(block)).split()))
            block = []
        elif tag == "br":
            block.append(" ")
    return "\n".join(b for b in blocks if b)


def extract_main_text(pages: DataFrame, costs: dict[str, float], id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """``text``, the main text of every page, next to its id and URL; one row per input row.

    Null and empty pages, and pages without words, give an empty text.
    """
    rows = pages.select(F.col(id_col).alias("id"), F.col(url_col).cast("string").alias("url"), F.coalesce(F.col(html_col).cast("string"), F.lit("")).alias("html"))
    id_type = rows.schema["id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low in range(0, len(batch), 256):
                some = batch.slice(low, 256)
                texts = [article_text(html.as_py(), costs) for html in some.column("html")]
                yield pa.RecordBatch.from_arrays([some.column("id"), some.column("url"), pa.array(texts, pa.string())], ["id", "url", "text"])

    return rows.mapInArrow(run, f"id {id_type}, url string, text string").withColumnsRenamed({"id": id_col, "url": url_col})


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main text and its length for every page, with the page's URL."""
    pages = read_source(spark, tables_dir, "pages")
    found = extract_main_text(pages, learn_costs(pages))
    return found.select("page_id", "url", "text", F.length("text").cast("bigint").alias("n_chars"))
