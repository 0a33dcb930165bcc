"""Extracting the main text of web pages by the container that pages of a host agree on.

Each page scores its containers and votes for the best one by its path of tags and classes,
numbers in class names left out. Spark sums the votes per host, and every page is read again
by the winning path of its host.
"""

from __future__ import annotations

import html
import re
from collections import defaultdict
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vistaspark.llm.frames import map_batches, read, write_and_read
from vistaspark.llm.markup import read_attributes, read_tags
from vistaspark.sources.shipping import ship_package

CONTAINERS = {"html", "body", "main", "article", "section", "div", "td", "center", "nav", "header", "footer", "aside",
              "form", "dialog", "figure", "ul", "ol", "dl", "table", "menu", "fieldset", "button", "head"}
INLINE = {"a", "abbr", "acronym", "b", "bdi", "bdo", "big", "cite", "code", "data", "del", "dfn", "em", "font", "i",
          "img", "ins", "kbd", "label", "mark", "q", "rp", "rt", "ruby", "s", "samp", "small", "span", "strike",
          "strong", "sub", "sup", "time", "tt", "u", "var", "wbr"}
DROPPED_TAGS = {"nav", "footer", "aside", "form", "dialog", "menu", "button", "fieldset", "head"}
DROPPED_ROLES = {"navigation", "banner", "complementary", "contentinfo", "search", "alert", "alertdialog", "dialog", "menu"}
# Words in a class or id that mark page furniture.
DROPPED_WORDS = {
    "ad", "ads", "adbox", "advert", "adverts", "advertisement", "advertising", "alert", "banner", "breadcrumb",
    "breadcrumbs", "comment", "comments", "consent", "cookie", "cookies", "disqus", "footer", "gdpr", "login", "menu",
    "modal", "nav", "navbar", "navigation", "newsletter", "notice", "notices", "pagination", "popup", "promo",
    "recommended", "related", "replies", "respond", "share", "sharing", "sidebar", "signup", "social", "sponsor",
    "sponsored", "subscribe", "toolbar", "widget",
}
# Of these, the ones for parts that can hold more text than the article beside them.
LONG_PARTS = {
    "alert", "comment", "comments", "consent", "cookie", "cookies", "disqus", "gdpr", "login", "modal", "newsletter",
    "notice", "notices", "popup", "recommended", "related", "replies", "respond", "signup", "subscribe",
}
# And those for lists of links. Such a name inside an article may also be a part of the text.
LINK_LISTS = {
    "breadcrumb", "breadcrumbs", "menu", "nav", "navbar", "navigation", "pagination", "recommended", "related", "social", "toolbar",
}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}

Block = tuple[tuple[str, ...], str, int]


@dataclass(eq=False)
class Named:
    """A container with a listed word in its name: page furniture, or a layout that is named after some."""

    long_part: bool
    in_article: bool = False  # and named after a list of links
    has_main: bool = False
    has_title: bool = False  # or an article
    text: int = 0
    links: int = 0

    def is_layout(self, total: int, has_article: bool) -> bool:
        """Whether it holds the main element or, with a title, most of the page's text.

        Without a title it must hold nearly all, on a page that has no article element. A part of an
        article that is named after a list of links must hold text with few of them.
        """
        if self.in_article:
            return self.text > 3 * self.links
        if self.has_main or self.has_title:
            return self.has_main or self.text > total * 0.5
        return not has_article and self.text > total * 0.75


def _listed_words(attributes: dict[str, str]) -> set[str]:
    return DROPPED_WORDS.intersection(re.split(r"[^a-z]+", f"{attributes.get('class', '')} {attributes.get('id', '')}".lower()))


def _hidden(attributes: dict[str, str]) -> bool:
    return (
        "hidden" in attributes
        or attributes.get("aria-hidden") == "true"
        or re.search(r"display:none|visibility:hidden", re.sub(r"\s", "", attributes.get("style", "")).lower()) is not None
    )


def _furniture(tag: str, attributes: dict[str, str], inside_article: bool) -> bool:
    if tag in DROPPED_TAGS or (tag == "header" and not inside_article):
        return True
    return attributes.get("role", "").lower() in DROPPED_ROLES or _hidden(attributes)


def _step(tag: str, attributes: dict[str, str]) -> str:
    """A container's part of a path: its tag and classes, with any numbers generalised.

    Every path starts at the body, whether or not a page writes its tags.
    """
    if tag in ("html", "body"):
        return ""
    classes = sorted({re.sub(r"\d+", "0", c) for c in attributes.get("class", "").lower().split()})
    return ".".join([tag, *classes])


def read_blocks(page: str) -> list[Block]:
    """Blocks of text outside page furniture, in page order: container path, text, characters in links.

    End tags that match nothing are ignored, and unclosed elements end with what holds them.
    Whether a name marks furniture or a layout around the article shows when all text is read.
    """
    blocks: list[tuple[Block, list[Named]]] = []
    stack: list[tuple[str, str | None, Named | None]] = []  # open containers: tag, step or None for furniture, name
    text: list[str] = []
    links = link_depth = dropped = articles = 0
    has_article = False
    hidden_inline: list[str] = []

    def open_names() -> list[Named]:
        return [name for _, _, name in stack if name]

    def end_block() -> None:
        nonlocal links
        if text:
            joined = " ".join(html.unescape("".join(text)).split())
            if joined:
                block = ("body", *(s for _, s, _ in stack if s)), joined, min(links, len(joined))
                blocks.append((block, open_names()))
            text.clear()
        links = 0

    def add(raw: str) -> None:
        nonlocal links
        if raw and not dropped and not hidden_inline:
            text.append(raw)
            links += len(raw) if link_depth else 0

    def leave(tag: str) -> None:
        """Close the innermost open element of this kind and what it holds."""
        nonlocal dropped, articles
        while True:
            t, step, _ = stack.pop()
            dropped -= step is None
            articles -= t in ("article", "main")
            if t == tag:
                break

    at = 0
    for start, end, tag, closing, raw in read_tags(page):
        add(page[at:start])
        at = end
        if not tag:
            continue
        given = read_attributes(raw) if raw and not closing else {}
        if tag in INLINE:
            if tag == "a":
                link_depth = 0 if closing else 1
            if closing and tag in hidden_inline[-1:]:
                hidden_inline.pop()
            elif not closing and tag not in VOID and (_hidden(given) or tag in hidden_inline):
                hidden_inline.append(tag)
            continue
        end_block()
        link_depth = 0
        hidden_inline.clear()
        inner = stack[-1][0] if stack else ""
        if inner not in CONTAINERS and tag not in VOID and inner in ("p", tag):
            leave(inner)  # a hidden one, which ends here even without its end tag
            if closing and tag == inner:
                continue
        if tag not in CONTAINERS:
            if closing:
                if any(t == tag for t, _, _ in stack):
                    leave(tag)
            elif given and tag not in VOID and _hidden(given):
                stack.append((tag, None, None))
                dropped += 1
            elif tag == "h1" and not dropped:
                for name in open_names():
                    name.has_title = True
            continue
        if not closing:
            out = _furniture(tag, given, articles > 0)
            listed = _listed_words(given)
            if not dropped and not out:
                has_article |= tag == "main" or (tag == "article" and not listed)
                for name in open_names():
                    name.has_main |= tag == "main" or given.get("role", "").lower() == "main"
                    name.has_title |= tag == "article" and not listed
            named = None
            if listed and tag not in ("html", "body", "article", "main"):
                named = Named(not LONG_PARTS.isdisjoint(listed), articles > 0 and listed <= LINK_LISTS)
            stack.append((tag, None if out else _step(tag, given), named))
            dropped += out
            articles += tag in ("article", "main")
        elif any(t == tag for t, _, _ in stack):
            leave(tag)
    add(page[at:])
    end_block()
    total = 0
    for (_, joined, linked), names in blocks:
        for name in names:
            name.links += linked
            if name.in_article:
                name.text += len(joined) - linked
        if not any(name.long_part and not name.has_title for name in names):
            total += len(joined) - linked
            for name in names:
                name.text += 0 if name.in_article else len(joined) - linked
    return [block for block, names in blocks if all(name.is_layout(total, has_article) for name in names)]


def best_container(blocks: list[Block]) -> tuple[str, float]:
    """The path of the best container and its score.

    A container's own blocks count in full and those of its inner containers less with each
    level, so that the score falls where a container only holds the one with the text. Text in
    links counts against a container.
    """
    scores: dict[tuple[str, ...], float] = defaultdict(float)
    for path, text, links in blocks:
        worth = len(text) - 2.0 * links
        for level in range(len(path), 0, -1):
            scores[path[:level]] += worth
            worth *= 0.8
    if not scores:
        return "", 0.0
    path, score = max(scores.items(), key=lambda s: (s[1], len(s[0]), s[0]))
    return ">".join(path), max(score, 0.0)


def _within(blocks: list[Block], path: tuple[str, ...]) -> list[Block]:
    return [b for b in blocks if b[0][: len(path)] == path]


def widen(blocks: list[Block], path: tuple[str, ...]) -> tuple[str, ...]:
    """The path of the whole article that a container is part of.

    That is the nearest article element. Without one it is the main element or else the parent, if
    what it holds besides the container is text with few links. The body is never taken.
    """
    tags = [step.split(".")[0] for step in path]
    if "article" in tags:
        return path[: len(tags) - tags[::-1].index("article")]
    for outer in (path[: tags.index("main") + 1] if "main" in tags else (), path[:-1]):
        others = [b for b in _within(blocks, outer) if b[0][: len(path)] != path]
        if len(outer) > 1 and 4 * sum(links for _, _, links in others) <= sum(len(text) for _, text, _ in others):
            return outer
    return path


def extract(page: str | None, path: str | None) -> str:
    """The text of the articles around containers with this path; if the page has none, around its own best."""
    blocks = read_blocks(page or "")
    wanted = tuple(path.split(">")) if path else ()
    if blocks and not (wanted and _within(blocks, wanted)):
        wanted = tuple(best_container(blocks)[0].split(">"))
    return " ".join(text for _, text, _ in _within(blocks, widen(blocks, wanted)))


def _vote(batch: pa.RecordBatch) -> pa.RecordBatch:
    votes = [best_container(read_blocks(page or "")) for page in batch.column("html").to_pylist()]
    arrays = [batch.column("host"), pa.array([v[0] for v in votes], pa.string()), pa.array([v[1] for v in votes], pa.float64())]
    return pa.RecordBatch.from_arrays(arrays, names=["host", "path", "score"])


def _extract(batch: pa.RecordBatch) -> pa.RecordBatch:
    pages = zip(batch.column("html").to_pylist(), batch.column("path").to_pylist(), strict=True)
    found = [extract(page, path) for page, path in pages]
    arrays = [batch.column("page_id"), batch.column("url"), pa.array(found, pa.string()), pa.array(map(len, found), pa.int64())]
    return pa.RecordBatch.from_arrays(arrays, names=["page_id", "url", "text", "n_chars"])


def host_paths(pages: DataFrame) -> DataFrame:
    """The winning path of each host. A page's vote weighs the square root of its score.

    So long pages count for more than short ones, but none outvotes a host alone.
    """
    votes = map_batches(pages.select("host", "html"), _vote, "host string, path string, score double")
    summed = votes.where("score > 0").groupBy("host", "path").agg(F.sum(F.sqrt("score")).alias("votes"))
    return summed.groupBy("host").agg(F.max_by("path", F.struct("votes", "path")).alias("path"))


def extract_pages(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """The main text of every page: page_id, url, text and n_chars, its length in code points.

    White space inside a block becomes one space, and blocks are joined by one. Null or empty
    pages give an empty text. Pages without a url count as one host. Repeated rows are kept, and
    other columns of the input are ignored.
    """
    ship_package(pages.sparkSession)
    host = F.coalesce(F.lower(F.regexp_extract(F.col(url_col), r"^(?:[A-Za-z][\w+.-]*:)?//([^/?#]*)", 1)), F.lit(""))
    rows = pages.select(
        F.col(id_col).cast("long").alias("page_id"),
        F.col(url_col).cast("string").alias("url"),
        F.col(html_col).cast("string").alias("html"),
        host.alias("host"),
    )
    # Read back from files, the winners have a known size: Spark sends them to the pages while
    # they are small and splits a shuffle of a very frequent host when they aren't.
    paths = write_and_read(host_paths(rows), "host-paths")
    ruled = rows.join(paths, "host", "left").select("page_id", "url", "html", "path")
    return map_batches(ruled, _extract, "page_id long, url string, text string, n_chars long")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every web page."""
    return extract_pages(read(spark, data_dir, "pages"))
