"""Extracting the main text of web pages by the layout that a host's pages share.

Each page votes for the container that scores best: the innermost one with all
the page's readable text, where links count for nothing and text that stands on
many pages of the host, such as a sidebar's, counts against a container. The
container is named by its path of tags and classes without the parts that
vary. Votes are counted per host, and every page is read again at its host's
winning path. What lies outside goes, but for the headline. A page that has
text of its own outside that path is read at its own best container.

Names and tags such as ``nav``, ``comments`` or ``sidebar`` only settle what
goes inside a container. They do not count on an element that wraps the page.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Collection, Iterator
from hashlib import blake2b
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crimelens.llm.tables import stored

_TOKEN = re.compile(r"<!--.*?(?:-->|$)|<!\[CDATA\[.*?\]\]>|<[!?][^>]*>|<(/?)([a-zA-Z][^\s/>]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*)>", re.S)
_NAMES = re.compile(r"\b(class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
# Elements whose content is code or an embedded object and ends only with their own end tag.
_RAW = {"script", "style", "noscript", "template", "textarea", "title", "iframe", "svg", "math", "object", "canvas"}
_VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
_BLOCKS = {
    "address", "article", "aside", "blockquote", "body", "center", "dd", "details", "dialog", "div", "dl", "dt",
    "fieldset", "figcaption", "figure", "footer", "form", "h1", "h2", "h3", "h4", "h5", "h6", "head", "header",
    "html", "li", "main", "menu", "nav", "ol", "p", "pre", "section", "summary", "table", "tbody", "td", "tfoot",
    "th", "thead", "tr", "ul",
}
# An article's own head: its title, and what introduces it.
_OWN_HEAD = re.compile(r"(?:^|\s)(?:entry|post|article|story|content|page)[_-]+(?:header|head|title)(?:$|\s)", re.I)
_HEADS = re.compile(r"(?:^|[\s_-])(?:header|masthead|banner)(?:$|[\s_-])", re.I)
_ASIDE_TAGS = {"nav", "footer", "aside", "form", "menu", "dialog", "head", "button", "select"}
_ASIDE_NAMES = re.compile(
    r"(?:^|[\s_-])(?:ads?|adverts?|advertisement|breadcrumbs?|comments?|comment-?list|consent|cookies?|disqus|"
    r"footer|menu|modal|nav|navbar|navigation|newsletter|notices?|popup|promo|related|replies|respond|"
    r"share|sharing|sidebar|social|sponsored|subscribe|toolbar|widget)(?:$|[\s_-])",
    re.I,
)
# An opening tag ends these open elements, as HTML leaves their end tags out.
_CLOSES = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}}


class Block(NamedTuple):
    """One block of text, with the generalised path of the elements around it."""

    path: tuple[str, ...]
    text: str
    links: bool

    @property
    def key(self) -> int:
        """Tells texts apart on the pages of a host."""
        return int.from_bytes(blake2b(self.text.encode("utf-8", "surrogatepass"), digest_size=8).digest(), "little", signed=True)


def _is_aside(tag: str, names: str, in_article: bool) -> bool:
    if tag in ("html", "body", "main", "article"):
        return False
    if tag in _ASIDE_TAGS or _ASIDE_NAMES.search(names):
        return True
    return not in_article and (tag == "header" or bool(_HEADS.search(names))) and not _OWN_HEAD.search(names)


def text_blocks(page: str) -> list[Block]:
    """The blocks of text outside menus, adverts and the like, in page order.

    An element that looks like one of these by its tag or names is a wrapper
    after all if it holds most of the page's text and its headline, or nearly
    all of the text.
    """
    found: list[tuple[Block, tuple[int, ...]]] = []
    # Open elements: tag, path part (empty if inline), number among the elements beside the main text or None.
    stack: list[tuple[str, str, int | None]] = []
    held: list[int] = []
    headed: list[bool] = []
    words: list[str] = []
    linked = 0

    def flush() -> None:
        nonlocal linked
        text = " ".join(html.unescape("".join(words)).split())
        if text:
            asides = tuple(aside for *_, aside in stack if aside is not None)
            block = Block(tuple(part for _, part, _ in stack if part), text, 2 * linked > len(text))
            found.append((block, asides))
            for aside in asides:
                held[aside] += 0 if block.links else len(text)
                headed[aside] |= any(tag == "h1" for tag, *_ in stack)
        words.clear()
        linked = 0

    def text(piece: str) -> None:
        nonlocal linked
        words.append(piece)
        if any(tag == "a" for tag, *_ in stack):
            linked += len(piece.strip())

    at = 0
    while match := _TOKEN.search(page, at):
        text(page[at : match.start()])
        at = match.end()
        tag = (match[2] or "").lower()
        if not tag:
            continue
        if tag in _RAW:
            if not match[1] and not match[3].endswith("/"):
                end = re.compile(rf"</{tag}\s*>", re.I).search(page, at)
                at = end.end() if end else len(page)
            continue
        block = tag in _BLOCKS
        if match[1]:
            opened = next((i for i in range(len(stack) - 1, -1, -1) if stack[i][0] == tag), None)
            if opened is not None and (block or not any(t in _BLOCKS for t, *_ in stack[opened:])):
                if block:
                    flush()
                del stack[opened:]
            continue
        if tag in _VOID:
            if tag == "hr":
                flush()
            words.append(" ")
            continue
        if block:
            flush()
            ended = _CLOSES.get(tag, set())
            for i in range(len(stack) - 1, -1, -1):
                if stack[i][0] == "p" or stack[i][0] in ended:
                    del stack[i:]
                    break
                if stack[i][0] in _BLOCKS:
                    break
        names = " ".join(a or b or c for _, a, b, c in _NAMES.findall(match[3]))
        classes = " ".join(a or b or c for k, a, b, c in _NAMES.findall(match[3]) if k.lower() == "class")
        aside = None
        if _is_aside(tag, names, any(t in ("article", "main") for t, *_ in stack)):
            aside = len(held)
            held.append(0)
            headed.append(False)
        general = ".".join([tag, *sorted({re.sub(r"\d+", "#", c) for c in classes.split()})])
        stack.append((tag, general if block else "", aside))
    # A tag that the page's end cuts off is no text; any other "<" is.
    cut_off = re.compile(r"<[a-zA-Z/!?]").search(page, at)
    text(page[at : cut_off.start() if cut_off else len(page)])
    flush()
    total = sum(len(block.text) for block, _ in found if not block.links)
    wraps = [2 * size > total and (head or 10 * size >= 9 * total) for size, head in zip(held, headed, strict=True)]
    return [block for block, asides in found if all(wraps[aside] for aside in asides)]


def _best_path(blocks: list[tuple[tuple[str, ...], int, bool]]) -> tuple[str, ...]:
    """The path that scores best among those around ``path, size, repeated`` of all blocks but links.

    Text that many pages repeat counts against a path, unless the page holds nothing else.
    """
    new = any(not repeated for *_, repeated in blocks)
    score: Counter[tuple[str, ...]] = Counter()
    for path, size, repeated in blocks:
        for depth in range(len(path)):
            score[path[:depth]] += -size if repeated and new else size
    return max(score, key=lambda path: (score[path], len(path)), default=())


def best_container(blocks: list[Block], repeated: Collection[int] = ()) -> tuple[str, ...]:
    """The innermost path that holds all readable text but links and ``repeated`` texts, given by their keys."""
    return _best_path([(b.path, len(b.text), b.key in repeated) for b in blocks if not b.links])


def main_text(page: str, path: tuple[str, ...] | None, repeated: Collection[int] = ()) -> str:
    """A page's text at ``path``, or at its own best container if new text lies outside that path."""
    blocks = text_blocks(page)
    inside = [path is not None and b.path[: len(path)] == path for b in blocks]
    heads = [any(part.split(".")[0] == "h1" for part in b.path) for b in blocks]
    missed = any(not (here or head or b.links or b.key in repeated) for b, here, head in zip(blocks, inside, heads, strict=True))
    if missed or not any(inside):
        path = best_container(blocks, repeated)
        inside = [b.path[: len(path)] == path for b in blocks]
    if True in inside and not any(here and head for here, head in zip(inside, heads, strict=True)):
        # The headline may stand outside, before the text.
        before = [k for k in range(inside.index(True)) if heads[k] and blocks[k].key not in repeated]
        for k in before[-1:]:
            inside[k] = True
    return "\n".join(b.text for b, here in zip(blocks, inside, strict=True) if here)


def _layouts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Path, size and key of every block but links, page by page."""
    for batch in batches:
        pages = [[b for b in text_blocks(x or "") if not b.links] for x in batch.column("html").to_pylist()]
        columns = [
            pa.array([["\t".join(b.path) for b in page] for page in pages], pa.list_(pa.string())),
            pa.array([[len(b.text) for b in page] for page in pages], pa.list_(pa.int32())),
            pa.array([[b.key for b in page] for page in pages], pa.list_(pa.int64())),
        ]
        yield pa.RecordBatch.from_arrays([batch.column("host"), *columns], ["host", "paths", "sizes", "keys"])


def _vote(paths: pa.Array, sizes: pa.Array, keys: pa.Array, repeated: pa.Array) -> pa.Array:
    votes = []
    for own, size, key, again in zip(*(x.to_pylist() for x in (paths, sizes, keys, repeated)), strict=True):
        known = set(again or ())
        blocks = [(tuple(p.split("\t")) if p else (), n, k in known) for p, n, k in zip(own, size, key, strict=True)]
        votes.append("\t".join(_best_path(blocks)))
    return pa.array(votes, pa.string())


def _read(pages: pa.Array, paths: pa.Array, repeated: pa.Array) -> pa.Array:
    split = (None if p is None else tuple(p.split("\t")) if p else () for p in paths.to_pylist())
    rows = zip(pages.to_pylist(), split, repeated.to_pylist(), strict=True)
    return pa.array([main_text(x or "", p, set(again or ())) for x, p, again in rows], pa.string())


# Text repeats on a host if at least this many of its pages hold it, and this share of them.
REPEATED_PAGES, REPEATED_SHARE = 3, 0.2


def _repeated_texts(layouts: DataFrame) -> DataFrame:
    """``host, repeated``: keys of the texts that many pages of a host hold.

    Their number is bounded: at most five times the blocks of an average page.
    """
    pages = layouts.groupBy("host").agg(F.count(F.lit(1)).alias("pages"))
    holders = layouts.select("host", F.explode(F.array_distinct("keys")).alias("key")).groupBy("host", "key").agg(
        F.count(F.lit(1)).alias("holders")
    )
    many = (F.col("holders") >= REPEATED_PAGES) & (F.col("holders") >= REPEATED_SHARE * F.col("pages"))
    return holders.where(F.col("holders") >= REPEATED_PAGES).join(pages, "host").where(many).groupBy("host").agg(
        F.collect_list("key").alias("repeated")
    )


_LAYOUT = "host string, paths array<string>, sizes array<int>, keys array<long>"


def extract_text(pages: DataFrame) -> DataFrame:
    """The main text of each page: ``page_id, url, text``.

    Takes ``page_id``, ``url`` and ``html``; other columns are ignored.
    Character references are decoded, white space within a block becomes one
    space, and blocks are joined by line feeds. A page without readable text,
    or null, gives an empty text. Pages without a host in their ``url`` vote
    together. Of paths with equal votes the first by name wins.
    """
    host = F.coalesce(F.lower(F.regexp_extract("url", r"^[a-zA-Z][a-zA-Z0-9+.-]*://([^/?#]*)", 1)), F.lit("")).alias("host")
    layouts = stored(pages.select(host, "html").mapInArrow(_layouts, _LAYOUT), "page-layouts")
    repeated = stored(_repeated_texts(layouts), "repeated-texts")
    vote = F.arrow_udf(_vote, "string")
    votes = layouts.where(F.size("paths") > 0).join(repeated, "host", "left")
    winners = (
        votes.select("host", vote("paths", "sizes", "keys", "repeated").alias("path"))
        .groupBy("host", "path")
        .count()
        .groupBy("host")
        .agg(F.min_by("path", F.struct(-F.col("count"), F.col("path"))).alias("path"))
    )
    hosts = stored(winners.join(repeated, "host", "left"), "host-paths")
    read = F.arrow_udf(_read, "string")
    joined = pages.select("page_id", "url", "html", host).join(hosts, "host", "left")
    return joined.select("page_id", "url", read("html", "path", "repeated").alias("text"))
