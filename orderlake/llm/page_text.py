"""The main text of web pages, without menus, adverts and other boilerplate.

Most pages mark their article, and that mark decides: what it holds is kept, even where
other pages of the host share it. In pages without such a mark, boilerplate is what
repeats. For these, the token streams of a host's pages are taken as one text, and its
suffixes are brought together by their first RUN tokens, as its suffix array would order
them. Where enough pages share such a start, its tokens count as repeated; blocks of nothing else are dropped.
"""

from __future__ import annotations

import html
import re
import zlib
from collections.abc import Iterator
from urllib.parse import urlsplit

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.llm.common import stored, table

RUN = 10  # tokens
SHARED_BY = 3  # pages

# A comment, a declaration, or a tag with its name and attributes. No part runs past the next "<" in search of its end.
MARKUP = re.compile(
    r"""<!--.*?(?:-->|\Z)|<[!?][^>]*>?|<(/?)([a-zA-Z][^\s/<>]*+)((?:[^<>"']++|"[^"<]*+"|'[^'<]*+')*+|[^<>]*+)(?:>|(?=<)|\Z)""",
    re.DOTALL,
)
# Every attribute in turn, so that neither data-id nor the text of a title is taken for a class or an id.
ATTRIBUTE = re.compile(r"""([^\s"'<>/=]++)(?:\s*+=\s*+(?:"([^"]*)"|'([^']*)'|([^\s"'>]+)))?""")

# Elements whose content isn't markup, or never text of the page.
UNREAD = {"script", "style", "title", "textarea", "noscript", "template", "iframe", "svg", "math", "object", "xmp"}
BOILERPLATE = {"nav", "footer", "aside", "form", "button", "select", "menu", "dialog", "head", "fieldset"}
MAIN = {"article", "main"}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}
INLINE = {
    "a", "abbr", "acronym", "b", "bdi", "bdo", "big", "cite", "code", "data", "del", "dfn", "em", "font", "i", "ins", "kbd",
    "mark", "q", "rp", "rt", "ruby", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time", "tt", "u", "var",
    "br", "img", "wbr",
}
# Elements that end where the next of their kind starts, if they aren't closed.
SELF_CLOSING = {"p": {"p"}, "li": {"li", "p"}, "dt": {"dt", "dd", "p"}, "dd": {"dt", "dd", "p"}, "tr": {"tr", "td", "th", "p"}}
SELF_CLOSING |= {"td": {"td", "th", "p"}, "th": {"td", "th", "p"}}
# Class names, ids and roles that mark boilerplate, alone or as the last part of a longer name, as in "article-comments".
MARKS = {
    "ad", "ads", "advert", "advertisement", "adverts", "alert", "banner", "breadcrumb", "breadcrumbs", "comment", "comments",
    "complementary", "consent", "contentinfo", "cookie", "cookies", "disclaimer", "footer", "gdpr", "login", "menu", "modal",
    "nav", "navbar", "navigation", "newsletter", "notice", "pagination", "popup", "promo", "related", "replies", "respond",
    "search", "share", "sharing", "sidebar", "signup", "skip", "social", "sponsor", "sponsored", "subscribe", "toolbar", "widget",
}
# After such a mark, names of containers don't change it: "ad-box". Other words do: "comments-open".
CONTAINERS = {
    "area", "bar", "block", "box", "buttons", "container", "form", "inner", "item", "items", "link", "links", "list", "panel",
    "posts", "section", "slot", "thread", "unit", "wrap", "wrapper",
}
# Before a mark, these tell how a wrapper of other content looks: "has-sidebar".
STATES = {"has", "hide", "is", "no", "show", "with", "without"}


def is_mark(name: str) -> bool:
    """Whether a class name, id or role marks boilerplate."""
    parts = [part for part in re.split("[-_]+", name) if part]
    while len(parts) > 1 and parts[-1] in CONTAINERS:
        parts.pop()
    return bool(parts) and parts[-1] in MARKS and parts[0] not in STATES


def marked(attributes: str) -> tuple[bool, bool]:
    """Whether a tag's attributes mark boilerplate, and whether they mark the main text."""
    boilerplate = main = False
    for name, *values in ATTRIBUTE.findall(attributes):
        if (name := name.lower()) in ("class", "id", "role"):
            words = "".join(values).lower().split()
            boilerplate |= any(map(is_mark, words))
            main |= name == "role" and "main" in words
    return boilerplate, main


def blocks(page: str | None) -> tuple[list[str], bool]:
    """The text blocks of a page in order, and whether they come from a part marked as its main text.

    Where there is such a part, only its blocks are returned. References are decoded and
    white space in a block becomes one space. Boilerplate elements are left out. So is what
    a class, id or role marks as boilerplate. Themes give such names to wrappers of the whole
    page as well, so the main text inside the fewest marked elements always stays; comments
    and teasers lie deeper, even where each is an article element of its own.
    """
    page = page or ""
    found: list[tuple[bool, list[tuple[int, str]]]] = []
    parts: list[tuple[int, str]] = []  # each with the innermost marked element around it
    around = [()]  # for each marked element, it and those that hold it; the first stands for none
    stack = [("", False, False, 0)]  # name, boilerplate, main, innermost marked element
    at = 0

    def end_block() -> None:
        nonlocal parts
        if parts:
            found.append((stack[-1][2], parts))
            parts = []

    def cut_to(names: set[str], through: set[str]) -> None:
        """Close the innermost open element of ``names`` if only elements of ``through`` are open inside it."""
        for i in range(len(stack) - 1, 0, -1):
            if stack[i][0] in names:
                del stack[i:]
                return
            if stack[i][0] not in through:
                return

    while at < len(page):
        tag = MARKUP.search(page, at)
        if not stack[-1][1]:
            parts.append((stack[-1][3], page[at : tag.start()] if tag else page[at:]))
        if not tag:
            break
        at = tag.end()
        closing, name, attributes = tag.groups()
        if not name:
            continue
        name = name.lower()
        if name in INLINE:
            if name == "br" and not stack[-1][1]:
                parts.append((stack[-1][3], " "))
        else:
            end_block()
        if closing:
            if any(name == open_name for open_name, *_ in stack[1:]):
                while stack.pop()[0] != name:
                    pass
        elif name in ("svg", "math") and attributes.endswith("/"):
            continue  # only these can be closed in their own tag
        elif name in UNREAD:
            end = re.compile(rf"</{name}\s*>", re.IGNORECASE).search(page, at)
            at = end.end() if end else len(page)
        elif name not in VOID:
            if name not in INLINE:
                cut_to(SELF_CLOSING.get(name, {"p"}), INLINE | {"p"})
            _, dropped, main, mark = stack[-1]
            boilerplate, role = marked(attributes) if "=" in attributes else (False, False)
            main |= name in MAIN or role
            if boilerplate and name not in ("html", "body"):
                around.append((*around[mark], len(around)))
                mark = len(around) - 1
            dropped |= name in BOILERPLATE or name == "header" and not main
            stack.append((name, dropped, main, mark))
    end_block()
    marks_of_main = [around[mark] for inside, block in found if inside for mark, text in block if text.strip()]
    fewest = min(map(len, marks_of_main), default=0)
    kept = {0}.union(*(marks for marks in marks_of_main if len(marks) == fewest))
    texts = [(inside, "".join(text for mark, text in block if mark in kept)) for inside, block in found]
    texts = [(inside, " ".join(html.unescape(text).split())) for inside, text in texts]
    main = [text for inside, text in texts if inside and text]
    return (main, True) if main else ([text for _, text in texts if text], False)


def host(url: str | None) -> str:
    try:
        return (urlsplit(url or "").hostname or "").lower()
    except ValueError:
        return ""


def heads(tokens: list[str], name: str) -> list[int]:
    """For each suffix of a page's tokens that is long enough, a hash of the host and the first RUN tokens."""
    codes = [zlib.crc32(t.encode("utf-8", "replace")) for t in tokens]
    return [hash((name_code, *codes[i : i + RUN])) for name_code in [zlib.crc32(name.encode())] for i in range(len(codes) - RUN + 1)]


def read_pages(pages: DataFrame) -> DataFrame:
    """The text of each page that marks its main text or has none; of others, the blocks and the start of every suffix of their tokens."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["page_id", "url", "text", "blocks", "heads"]
        kinds = [pa.int64(), pa.string(), pa.string(), pa.list_(pa.string()), pa.list_(pa.int64())]
        for batch in batches:
            for at in range(0, len(batch), 1000):
                rows = []
                for page_id, url, page in zip(*(batch.slice(at, 1000)[c].to_pylist() for c in ("page_id", "url", "html"))):
                    texts, main = blocks(page)
                    if main or not texts:
                        rows.append((page_id, url, "\n".join(texts), None, None))
                    else:
                        rows.append((page_id, url, None, texts, heads(" ".join(texts).split(" "), host(url))))
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names)

    found = pages.mapInArrow(run, "page_id long, url string, text string, blocks array<string>, heads array<long>")
    return stored(found.withColumn("row", F.monotonically_increasing_id()), "pages")


def without_repeats(unmarked: DataFrame, shared_by: int) -> DataFrame:
    """page_id, url and text of unmarked pages, without the runs of tokens that enough pages of their host share.

    A run counts once per distinct text: copies of a page under several addresses are one page.
    """

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts = [unique_text(b, [] if s is None else s) for b, s in zip(batch["blocks"], batch["starts"])]
            yield batch[["page_id", "url"]].assign(text=texts)

    content = F.xxhash64(F.array_join("blocks", " ")).alias("content")
    suffixes = unmarked.select("row", content, F.posexplode("heads").alias("start", "head"))
    shared = suffixes.select("content", "head").distinct().groupBy("head").count().where(F.col("count") >= shared_by)
    covered = suffixes.join(shared, "head").groupBy("row").agg(F.collect_list("start").alias("starts"))
    joined = unmarked.join(covered, "row", "left").select("page_id", "url", "blocks", "starts")
    return joined.mapInPandas(run, "page_id long, url string, text string")


def unique_text(texts: list[str], starts: list[int]) -> str:
    """The blocks that aren't wholly covered by the RUN tokens from each start on.

    Menus and notices repeat as whole blocks. A block that only quotes what others have stays whole.
    """
    covered = {i for start in starts for i in range(start, start + RUN)}
    at, kept = 0, []
    for text in texts:
        end = at + text.count(" ") + 1
        if not covered.issuperset(range(at, end)):
            kept.append(text)
        at = end
    return "\n".join(kept)


def main_text(pages: DataFrame, shared_by: int = SHARED_BY) -> DataFrame:
    """page_id, url, text and n_chars of every row of ``pages`` (page_id, url, html). Null html counts as empty; repeated rows each get their text."""
    rows = pages.select(F.col("page_id").cast("long"), "url", "html")
    read = read_pages(rows)
    marked = read.where("blocks is null").select("page_id", "url", "text")
    found = marked.unionByName(without_repeats(read.where("blocks is not null"), shared_by))
    return found.withColumn("n_chars", F.length("text").cast("long"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of all ``pages``."""
    return main_text(table(spark, folder, "pages"))
