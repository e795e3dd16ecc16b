"""Main text of web pages, found by agreement among the pages of a host.

On each page every container is scored by the text that stands directly in it, without links. The best
container is widened, step by step, to take in the rest of its article, such as the headline above a body or further
sections. Its path of tags and classes, with digits removed, gets the page's vote for its host. Each page is
then read again and the text below its host's winning path is taken; a page without that path uses its own.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerloom.llm.url_filter import host_of
from ledgerloom.session import broadcast_if_small, new_dir

_TOKEN = re.compile(r"""<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][a-zA-Z0-9:-]*+)((?:[^>"']|"[^"]*"|'[^']*')*+)>|<[!?/][^>]*+>|[^<]++|<(?![a-zA-Z!?/])""", re.S)
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)
_CLASS = re.compile(r"""\bclass\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)
#: Their content is no markup.
_RAW = {"script", "style", "textarea", "title", "xmp", "noembed", "noframes", "iframe"}
_VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
_INLINE = {"a", "abbr", "b", "bdi", "bdo", "big", "br", "cite", "code", "data", "del", "dfn", "em", "font", "i", "img", "ins",
           "kbd", "label", "mark", "q", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time", "tt", "u",
           "var", "wbr"}
_LEAF = {"p", "h1", "h2", "h3", "h4", "h5", "h6", "li", "pre", "dt", "dd", "td", "th", "tr", "tbody", "blockquote", "ul", "ol",
         "table", "figcaption", "dl"}
_CLOSED_BY = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr"}, "td": {"td", "th"}, "th": {"td", "th"},
              "option": {"option"}}
#: Elements, and words in classes, ids and roles, of what is not the article.
_ASIDE_TAGS = {"nav", "header", "footer", "aside", "form", "button", "select", "noscript", "template", "dialog", "svg", "head",
               "menu", *_RAW}
_ASIDE_WORDS = {"ad", "ads", "advert", "adverts", "advertisement", "banner", "breadcrumb", "breadcrumbs", "comment", "comments",
                "consent", "cookie", "cookies", "disqus", "footer", "header", "masthead", "menu", "modal", "nav", "navbar",
                "navigation", "newsletter", "notice", "notices", "popup", "promo", "related", "replies", "share", "sharing",
                "sidebar", "social", "sponsor", "sponsored", "subscribe", "widget"}
#: A class with one of these says how the page is laid out, as in ``no-sidebar``, and not what the element is.
_STATE_WORDS = {"no", "not", "with", "without", "has", "hide", "show", "enabled", "disabled", "on", "off"}
_NEVER_ASIDE = {"html", "body", "main", "article"}
_HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
_DEEPEST = 512  # elements nested deeper count as part of the one above them, as in browsers
_FURTHEST = 40  # containers so far above a text get no share of its score worth counting


def _is_aside(tag: str, attributes: str) -> bool:
    if tag in _NEVER_ASIDE or tag in _ASIDE_TAGS or not attributes:
        return tag in _ASIDE_TAGS
    for name in " ".join(next(filter(None, m), "") for m in _NAMES.findall(attributes)).split():
        parts = set(re.split(r"[^a-z]+", re.sub(r"([a-z])([A-Z])", r"\1 \2", name).lower()))
        if parts & _ASIDE_WORDS and not parts & _STATE_WORDS:
            return True
    return False


class Page:
    """A page's text blocks outside asides, each with its container.

    Containers with the same path of tags and classes are one. ``containers`` has each one's parent and last step; the first
    is the page itself.
    """

    def __init__(self, html: str):
        self.containers: list[tuple[int, str]] = [(0, "")]
        self.blocks: list[tuple[int, str, int, bool]] = []  # container, text, characters in links, heading
        self._numbers: dict[tuple[int, str], int] = {}
        self._read(html)

    def _container(self, parent: int, step: str) -> int:
        number = self._numbers.setdefault((parent, step), len(self.containers))
        if number == len(self.containers):
            self.containers.append((parent, step))
        return number

    def _read(self, html: str) -> None:
        # Each open element has its tag, container, whether it is an aside, links around it and the place of an open paragraph.
        stack: list[tuple[str, int, bool, int, int]] = [("", 0, False, 0, 0)]
        text: list[str] = []
        linked = at = 0

        def end_block():
            nonlocal linked
            joined = " ".join(unescape("".join(text)).split())
            if joined:
                self.blocks.append((stack[-1][1], joined, linked, stack[-1][0] in _HEADINGS))
            text.clear()
            linked = 0

        while at < len(html):
            m = _TOKEN.match(html, at)
            if not m:  # a tag with an open quote ends at the next bracket; without one, nothing more can be read
                at = html.find(">", at) + 1
                if at:
                    continue
                break
            at = m.end()
            closing, tag, attributes = m[1], (m[2] or "").lower(), m[3] or ""
            _, container, aside, links, paragraph = stack[-1]
            if not tag:
                if (m[0][0] != "<" or m[0] == "<") and not aside:
                    text.append(m[0])
                    linked += len(m[0]) if links else 0
                continue
            if tag not in _INLINE:
                end_block()
            elif tag in ("br", "img"):
                text.append(" ")
            if closing:
                depth = next((i for i in range(len(stack) - 1, 0, -1) if stack[i][0] == tag), None)
                if depth and not (tag in _INLINE and any(t[0] not in _INLINE for t in stack[depth:])):
                    del stack[depth:]
                continue
            if tag in _RAW:
                found = re.compile(rf"</{tag}\b[^>]*>", re.I).search(html, at)
                at = found.end() if found else len(html)
                continue
            if tag in _VOID or attributes.endswith("/") and tag in _INLINE:
                continue
            if tag not in _INLINE:
                if paragraph:  # it ends where another block begins, and its open inline elements with it
                    del stack[paragraph:]
                if tag in _CLOSED_BY:
                    for i in range(len(stack) - 1, 0, -1):
                        if stack[i][0] in _CLOSED_BY[tag]:
                            del stack[i:]
                            break
                        if stack[i][0] in ("ul", "ol", "dl", "table"):
                            break
            if len(stack) > _DEEPEST:
                continue
            _, container, aside, links, paragraph = stack[-1]
            if tag not in _INLINE and tag not in _LEAF:
                names = next((next(filter(None, c), "") for c in _CLASS.findall(attributes)), "")
                container = self._container(container, ".".join([tag, *sorted({re.sub(r"\d+", "", n) for n in names.split()})]))
            stack.append((tag, container, aside or _is_aside(tag, attributes), links + (tag == "a"), len(stack) if tag == "p" else paragraph))
        end_block()

    def path(self, container: int) -> str:
        steps = []
        while container:
            container, step = self.containers[container]
            steps.append(step)
        return " ".join(reversed(steps))

    def best_container(self) -> int:
        """The container of the article.

        It is the one with most text directly in it, where those above it get half as much at each step, widened to the
        ``article`` element around it. Without one it is widened as long as the text that this adds is mostly no links and has
        a heading or a tenth of the length of the rest: not for a line about copyright, and never to the whole page.
        """
        scores = [0.0] * len(self.containers)
        totals = [[0, 0, 0] for _ in self.containers]  # characters, those in links, headings
        for container, text, linked, heading in self.blocks:
            worth, up = float(max(len(text) - 2 * linked, 0)), container
            for total, n in enumerate((len(text), linked, heading)):
                totals[container][total] += n
            for _ in range(_FURTHEST):
                scores[up] += worth
                worth /= 2
                if not up:
                    break
                up = self.containers[up][0]
        for container in range(len(self.containers) - 1, 0, -1):
            above = totals[self.containers[container][0]]
            for i, n in enumerate(totals[container]):
                above[i] += n
        if len(scores) == 1:
            return 0
        best = up = max(range(1, len(scores)), key=scores.__getitem__)
        tag = lambda container: self.containers[container][1].split(".")[0]
        while up:
            if tag(up) == "article":
                return up
            up = self.containers[up][0]
        inner = best
        while (up := self.containers[inner][0]) and tag(up) not in ("html", "body"):
            n, linked, headings = (a - b for a, b in zip(totals[up], totals[inner]))
            if n and (2 * linked >= n or not headings and 10 * n < totals[inner][0]):
                break
            best, inner = up if n else best, up
        return best

    def text_below(self, path: str | None) -> str:
        """The blocks below ``path``, or below the page's own best container if it has no such path."""
        def below(wanted: int) -> list[str]:
            inside = [wanted == 0] * len(self.containers)
            for container in range(1, len(inside)):
                inside[container] = container == wanted or inside[self.containers[container][0]]
            return [text for container, text, *_ in self.blocks if inside[container]]

        container = 0
        for step in (path or "").split():
            container = self._numbers.get((container, step), -1)
        return "\n\n".join((below(container) if container > 0 else []) or below(self.best_container()))


def extract_text(pages: DataFrame) -> DataFrame:
    """``page_id, url, text, n_chars`` for every row of ``pages`` (``page_id, url, html``).

    ``text`` has the article's blocks in page order with an empty line between them; it is empty for NULL
    pages and pages without text. Pages without a host vote together. An empty table gives no rows. Other columns are ignored.
    """
    spark = pages.sparkSession
    pages = pages.select("page_id", "url", "html", host_of(F.col("url")).alias("_host"))

    def vote(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batches:
            found = [Page(h or "") for h in rows.column("html").to_pylist()]
            paths = [page.path(page.best_container()) for page in found]
            yield pa.RecordBatch.from_arrays([rows.column("_host"), pa.array(paths, pa.string())], names=["_host", "_path"])

    votes = (pages.select("_host", "html").mapInArrow(vote, "_host string, _path string").where("_path <> ''")
                  .groupBy("_host", "_path").agg(F.count(F.lit(1)).alias("_votes")))
    first = F.row_number().over(Window.partitionBy("_host").orderBy(F.desc("_votes"), "_path"))
    path = new_dir(spark, "host-paths")
    votes.withColumn("_place", first).where("_place = 1").select("_host", "_path").write.parquet(path)

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batches:
            texts = [Page(h or "").text_below(p) for h, p in zip(rows.column("html").to_pylist(), rows.column("_path").to_pylist())]
            yield pa.RecordBatch.from_arrays([rows.column("page_id"), rows.column("url"), pa.array(texts, pa.string()),
                                              pa.array(map(len, texts), pa.int64())], names=["page_id", "url", "text", "n_chars"])

    kind = dict(pages.dtypes)["page_id"]
    return (pages.join(broadcast_if_small(spark.read.parquet(path)), "_host", "left").select("page_id", "url", "html", "_path")
                 .mapInArrow(extract, f"page_id {kind}, url string, text string, n_chars long"))
