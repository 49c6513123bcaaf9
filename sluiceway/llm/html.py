"""Main text of web pages by a maximum-scoring subsequence.

A page is read as a sequence of words and tags.  Each kind of token has a weight:
how much likelier it is inside an article than outside.  Words in paragraphs weigh
positive; tags, and words of menus and footers, weigh negative.  One linear scan
finds the contiguous region with the largest sum, and the text blocks of that
region are the article.

The weights are learned from pages that mark their article with an ``article`` or
``main`` element.  Kinds not seen there take the weight of words or tags in
general.  Scripts, styles, forms and marked adverts, notices or reader comments are
left out even within the region and don't count for or against it.  An element that holds
an article or most of the page's paragraphs is never left out, whatever its marks.

Null and empty pages have an empty text.  A page without any word has one too.
Pages are read one at a time and whole; rows never meet, so repeated pages and
clashing extra columns don't matter.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from html import unescape
from typing import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluiceway.session import ship_package
from sluiceway.sources.tables import read_table

# Most pages that the weights are learned from.
LABELLED_PAGES = 2000

# A comment, a raw-text element with its content, a tag, or text.
TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<(?P<raw>script|style|noscript|template|textarea|svg|iframe|select|title)\b.*?(?:</(?P=raw)\s*>|\Z)"
    r"|<(?P<close>/?)(?P<tag>[a-zA-Z][a-zA-Z0-9-]*)(?P<rest>(?:[^>\"']|\"[^\"]*\"|'[^']*')*)>|<[!?/][^>]*>|(?P<text>[^<]+|<)",
    re.S | re.I)
INLINE = frozenset("a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark q s samp "
                   "small span strike strong sub sup time tt u var wbr".split())
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
KNOWN = INLINE | VOID | frozenset(
    "article main section div p ul ol li dl dt dd table thead tbody tfoot tr td th caption "
    "blockquote pre figure figcaption nav header footer aside form button address body html head details summary".split())
# Elements that never hold article text, and the words in class, id or role that mark such parts.
DROPPED = frozenset("nav aside footer form button".split())
# An article may have a header of its own; others belong to the page.
ARTICLE = frozenset("article main".split())
MARKED = re.compile(
    r"\b(?:class|id|role|aria-label)\s*=\s*[\"']?[^\"'>]*?(?<![a-z])(?:ads?|advert\w*|sponsor\w*|promo\w*|banner|cookies?|"
    r"consent|notices?|alert|popup|modal|newsletter|subscribe|sidebar|menu|nav(?:igation|bar)?|breadcrumbs?|footer|"
    r"comments?|respond|replies|related|share|sharing|social|complementary|contentinfo|search)(?![a-z])", re.I)


def _may_drop(tag: str, rest: str) -> bool:
    return tag not in VOID and (tag in DROPPED or tag not in ("body", "html", "article", "main") and bool(MARKED.search(rest)))


def _main_holders(found: list[re.Match]) -> set[int]:
    """Places of start tags whose element holds an article or most of the paragraph words.

    Paragraphs inside articles decide, without these all paragraphs, and without any all words.
    Menus and asides may hold short articles, so for them only the words count.
    """
    # Articles that are in no other one, and words of paragraphs in articles, of all paragraphs, and of the page.
    seen, depth, paragraph = [0, 0, 0, 0], 0, False
    opened: dict[str, list] = {}
    spans = []
    for i, m in enumerate(found):
        if m["text"] is not None:
            n = len(m["text"].split())
            seen[3] += n
            seen[2] += n * paragraph
            seen[1] += n * (paragraph and depth > 0)
        elif m["tag"]:
            tag = m["tag"].lower()
            if tag in INLINE and not opened.get(tag) and not MARKED.search(m["rest"]) or tag in VOID:
                continue
            if tag not in INLINE:
                paragraph = tag == "p" and not m["close"]
            if m["close"]:
                if opened.get(tag):
                    spans.append((*opened[tag].pop(), list(seen)))
                if tag in ("article", "main"):
                    depth = max(0, depth - 1)
            else:
                opened.setdefault(tag, []).append((i, tag, list(seen)))
                if tag in ("article", "main"):
                    seen[0] += not depth
                    depth += 1
    spans += [(*one, seen) for left in opened.values() for one in left]
    by = next((k for k in (1, 2, 3) if seen[k]), 3)
    return {i for i, tag, before, after in spans
            if 2 * (after[by] - before[by]) > seen[by] or after[0] > before[0] and tag not in ("nav", "aside", "footer", "button")}


def tokens(page: str) -> Iterator[tuple[str, str, bool, bool]]:
    """(kind, text, breaks, dropped) per tag and text run of a page; tags have no text.

    ``kind`` names the element, for a text the block element around it, ``breaks`` tells whether a tag
    ends a text block, ``dropped`` whether the part can't belong to an article.
    """
    blocks, linked, hidden, depth, articles = ["body"], 0, "", 0, 0
    found = list(TOKEN.finditer(page))
    holders = _main_holders(found)
    for i, m in enumerate(found):
        text, tag = m["text"], (m["tag"] or "").lower()
        if text is not None:
            yield "word:" + ("dropped" if hidden else "link" if linked else blocks[-1]), text, False, bool(hidden)
        elif tag:
            closes, name = bool(m["close"]), "heading" if tag in HEADINGS else tag if tag in KNOWN else "other"
            if hidden and tag == hidden:
                depth += -1 if closes else 1
                if not depth:
                    hidden = ""
            elif not hidden and not closes and i not in holders and (_may_drop(tag, m["rest"]) or tag == "header" and not articles):
                hidden, depth = tag, 1
            if tag in ARTICLE and not hidden:
                articles = max(0, articles + (-1 if closes else 1))
            if tag == "a":
                linked = 0 if closes else 1
            elif tag not in INLINE and tag not in VOID:
                if not closes:
                    blocks.append(name)
                elif name in blocks[1:]:
                    while blocks.pop() != name:
                        pass
            yield "tag:" + ("dropped" if hidden else "/" * closes + name), "", tag not in INLINE and tag != "br", bool(hidden)
            if tag == "br":
                yield "word:break", " ", False, bool(hidden)
        elif m["raw"]:
            yield f"tag:{m['raw'].lower()}", "", m["raw"].lower() in ("textarea", "select", "title"), True


def count_kinds(page: str) -> Counter:
    """Tokens by (kind, whether inside the marked article); words count one by one."""
    seen, inside = Counter(), 0
    for kind, text, _, _ in tokens(page):
        if kind in ("tag:/article", "tag:/main"):
            inside = max(0, inside - 1)
        seen[kind, inside > 0] += len(text.split()) if text else 1
        if kind in ("tag:article", "tag:main"):
            inside += 1
    return seen


def weights(counts: dict[tuple[str, bool], int]) -> dict[str, float]:
    """Log odds of each kind inside against outside an article, with a general weight per class of kinds."""
    general: Counter = Counter()
    for (kind, inside), n in counts.items():
        general[kind.split(":")[0], inside] += n
    total = {side: 2 + sum(n for (_, s), n in general.items() if s == side) for side in (True, False)}
    odds = lambda a, b: math.log((a + 0.5) / total[True]) - math.log((b + 0.5) / total[False])
    found = {"word": max(0.1, odds(general["word", True], general["word", False])),
             "tag": min(-0.5, odds(general["tag", True], general["tag", False]))}
    for kind in {k for k, _ in counts}:
        found[kind] = odds(counts.get((kind, True), 0), counts.get((kind, False), 0))
    return found


def main_text(page: str | None, weight: dict[str, float]) -> str:
    """The text blocks of the best region, white space collapsed, joined by an empty line."""
    parts, scores, inside = [], [], 0
    for kind, text, breaks, dropped in tokens(page or ""):
        if kind in ("tag:/article", "tag:/main"):
            inside = max(0, inside - 1)
        # What an open article holds doesn't count against it; elements that no labelled page has weigh like paragraphs.
        free = dropped or inside and not text
        value = 0.0 if free else weight.get(kind, weight.get("tag:p", weight["tag"]) if not text else weight["word"])
        if kind in ("tag:article", "tag:main"):
            inside += 1
        if text:
            text = unescape(text)
            scores.append(value * len(text.split()))
        else:
            scores.append(value)
        parts.append((text, breaks, dropped))
    best, start, end, here, since = 0.0, 0, 0, 0.0, 0
    for i, score in enumerate(scores):
        if here <= 0:
            here, since = 0.0, i
        here += score
        if here > best:
            best, start, end = here, since, i + 1
    blocks, block = [], []
    for text, breaks, dropped in parts[start:end] + [("", True, False)]:
        if breaks:
            joined = " ".join("".join(block).split())
            if joined:
                blocks.append(joined)
            block = []
        elif text and not dropped:
            block.append(text)
    return "\n\n".join(blocks)


def learn_weights(pages: DataFrame, html: str = "html", most: int = LABELLED_PAGES) -> dict[str, float]:
    """Weights from at most ``most`` pages that mark their article, chosen by hash."""
    marked = (pages.select(F.col(html).alias("html")).where(F.col("html").rlike(r"(?i)<(article|main)\b"))
              .withColumn("key", F.xxhash64("html")))
    keys = marked.select("key").distinct()
    # Keys are chosen first, about twice as many as wanted by their hash, so that no task gathers pages.
    share = min(1.0, 2 * most / max(1, keys.count()))
    near = keys.where(F.pmod(F.xxhash64("key"), F.lit(1 << 31)) < int(share * (1 << 31))).orderBy("key").limit(most)
    chosen = marked.join(F.broadcast(near), "key").dropDuplicates(["key"])

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total: Counter = Counter()
        for batch in batches:
            for page in batch["html"]:
                total.update(count_kinds(page))
        yield pd.DataFrame([(k, s, n) for (k, s), n in total.items()], columns=["kind", "inside", "n"])

    # Kinds are built from a fixed list of elements, so this is a small table.
    counted = chosen.mapInPandas(count, "kind string, inside boolean, n bigint").groupBy("kind", "inside").agg(F.sum("n").alias("n"))
    return weights({(r["kind"], r["inside"]): r["n"] for r in counted.collect()})


def extract_main_text(pages: DataFrame, weight: dict[str, float], html: str = "html") -> DataFrame:
    """Replace ``html`` by ``text``, the main text of each page; other columns pass through."""
    ship_package(pages.sparkSession)
    kept = [c for c in pages.columns if c not in (html, "text")]

    def extract(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield batch[kept].assign(text=[main_text(page, weight) for page in batch[html]])

    schema = ", ".join([*(f"`{c}` {pages.schema[c].dataType.simpleString()}" for c in kept), "text string"])
    return pages.select(*kept, html).mapInPandas(extract, schema)


def page_main_text(spark: SparkSession, folder: str) -> DataFrame:
    """Every page's main text and its length in code points."""
    ship_package(spark)
    pages = read_table(spark, folder, "pages").select("page_id", "url", "html")
    return extract_main_text(pages, learn_weights(pages)).select(
        "page_id", "url", "text", F.length("text").cast("bigint").alias("n_chars"))
