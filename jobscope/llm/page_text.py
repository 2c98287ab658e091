"""Main text of web pages by composite text density.

A page becomes a tree of elements. Each element's density is its characters
per tag, lowered when much of its text is links. The element whose children
have the largest densities together holds the article; on its path up to the
body every element that is at least as dense as the whole page belongs to the
article too, so a heading beside the paragraphs isn't lost.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from html.parser import HTMLParser
from math import e, log

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Elements without an end tag.
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that flow inside a line of text; all others begin and end a block.
INLINE = set("a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q rp rt ruby s samp small span strike strong sub sup time tt u var wbr".split())
#: Elements whose content is never article text; a form is judged as elements with telling names are.
FURNITURE = set("aside audio button canvas dialog embed footer head iframe input menu nav noscript object option script select style svg template textarea title video".split())
#: Words in a class, id or role that mark menus, adverts, notices, side matter and reader comments, unless the element holds the article.
FURNITURE_NAMES = set(
    "ad ads advert advertisement adverts alert banner breadcrumb breadcrumbs comment comments complementary consent contentinfo cookie cookies "
    "dialog disqus footer gdpr menu modal nav navbar navigation newsletter notice popup promo related respond search share sharing sidebar social "
    "sponsor sponsored subscribe toolbar widget".split()
)
#: Elements that end when another of them starts.
NO_NESTING = {"li": "ul ol", "dt": "dl", "dd": "dl", "tr": "table", "td": "tr table", "th": "tr table", "option": "select"}
ARTICLE = {"article", "main"}


class _Page(HTMLParser):
    """Elements in page order: parent, tag, whether it is page furniture for certain or by its name; and the texts with their elements."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.parents, self.tags, self.skipped, self.named = [-1], ["html"], [False], [False]
        self.texts: list[tuple[int, str]] = []
        self.open, self.count = [0], Counter({"html": 1})

    def _is_named(self, tag: str, attrs: list[tuple[str, str | None]]) -> bool:
        if tag in ("html", "body", "main"):
            return False
        names = " ".join(v or "" for k, v in attrs if k in ("class", "id", "role")).lower()
        return tag == "form" or bool(names) and not FURNITURE_NAMES.isdisjoint(re.split(r"[^a-z0-9]+", names))

    def _close(self, tag: str, within: tuple[str, ...] = ()) -> None:
        """Ends the nearest open ``tag`` and all inside it, unless one of ``within`` lies between."""
        if not self.count[tag]:
            return
        for depth in range(len(self.open) - 1, 0, -1):
            here = self.tags[self.open[depth]]
            if here == tag:
                for node in self.open[depth:]:
                    self.count[self.tags[node]] -= 1
                del self.open[depth:]
                self._gap(tag)
                return
            if here in within:
                return

    def _gap(self, tag: str) -> None:
        if tag not in INLINE:
            self.texts.append((self.open[-1], " "))

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in ("html", "body") and self.count[tag]:
            return
        if tag not in INLINE and tag not in VOID:
            self._close("p", ("article", "section", "div", "td", "th", "li", "blockquote", "button"))
        if tag in NO_NESTING:
            self._close(tag, tuple(NO_NESTING[tag].split()))
        self._gap(tag)
        node = len(self.tags)
        self.parents.append(self.open[-1])
        self.tags.append(tag)
        furniture = tag in FURNITURE or tag == "header" and not any(self.count[t] for t in ARTICLE)
        self.skipped.append(self.skipped[self.open[-1]] or furniture)
        self.named.append(not self.skipped[-1] and self._is_named(tag, attrs))
        if tag not in VOID:
            self.open.append(node)
            self.count[tag] += 1

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)  # a slash ends no HTML element

    def handle_endtag(self, tag: str) -> None:
        if tag not in ("html", "body"):
            self._close(tag)

    def handle_data(self, data: str) -> None:
        self.texts.append((self.open[-1], data))

    def skip_named(self) -> None:
        """Skips the elements whose name marks furniture, but for those that hold the article.

        An element holds it if an article or main element without such a name
        lies inside. Where the page has none, the element must hold more than
        half of the text that is no link.
        """
        if not any(self.named):
            return
        n = len(self.tags)
        linked, chars, marked = [False] * n, [0] * n, [0] * n
        for i in range(1, n):
            linked[i] = linked[self.parents[i]] or self.tags[i] == "a"
            marked[i] = int(self.tags[i] in ARTICLE and not self.named[i] and not self.skipped[i])
        for node, text in self.texts:
            if not linked[node] and not self.skipped[node]:
                chars[node] += len(text.strip())
        for i in range(n - 1, 0, -1):
            chars[self.parents[i]] += chars[i]
            marked[self.parents[i]] += marked[i]
        for i in range(1, n):
            held = marked[i] > 0 if marked[0] else 2 * chars[i] > chars[0]
            self.skipped[i] = self.skipped[i] or self.skipped[self.parents[i]] or self.named[i] and not held

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        return self.parse_bogus_comment(i)


def main_text(html: str | None) -> str:
    """The article of a page as one line of text; empty if there is none."""
    page = _Page()
    page.feed(html or "")
    page.close()
    page.skip_named()
    n, parents, tags = len(page.tags), page.parents, page.tags
    chars, links, count, link_count = [0] * n, [0] * n, [0] * n, [0] * n
    for node, text in page.texts:
        if not page.skipped[node]:
            chars[node] += len(text.strip())
    for node in range(n - 1, 0, -1):  # children stand behind their parents
        if page.skipped[node]:
            continue
        if tags[node] == "a":
            links[node], link_count[node] = chars[node], link_count[node] + 1
        up = parents[node]
        chars[up] += chars[node]
        links[up] += links[node]
        count[up] += count[node] + 1
        link_count[up] += link_count[node]
    # Where the page marks its article, the search stays inside the fullest one.
    marked = [i for i in range(n) if tags[i] in ARTICLE and not page.skipped[i]]
    root = max(marked, key=lambda i: (chars[i], -i), default=next((i for i in range(n) if tags[i] == "body"), 0))
    link_share = links[root] / max(chars[root], 1)

    def density(i: int) -> float:
        if not chars[i]:
            return 0.0
        plain, tag_count = max(chars[i] - links[i], 1), max(count[i], 1)
        base = log(chars[i] / plain * links[i] + link_share * chars[i] + e)
        ratio = chars[i] / max(links[i], 1) * tag_count / max(link_count[i], 1)
        return chars[i] / tag_count * log(max(ratio, 1.0)) / log(max(base, 1.0001))

    inside = [False] * n
    dense, total = [0.0] * n, [0.0] * n
    for i in range(n):
        inside[i] = i == root or i > 0 and inside[parents[i]] and not page.skipped[i]
        if inside[i]:
            dense[i] = density(i)
            if i != root:
                total[parents[i]] += dense[i]
    best = max((i for i in range(n) if inside[i] and tags[i] not in INLINE), key=lambda i: (total[i], -i), default=root)
    while best != root and (parents[best] != root or tags[root] in ARTICLE or tags[best] in INLINE | {"p"}) and dense[parents[best]] >= dense[root]:
        best = parents[best]
    chosen = [False] * n
    for i in range(best, n):
        chosen[i] = i == best or i > best and chosen[parents[i]] and not page.skipped[i]
    return " ".join("".join(text for node, text in page.texts if chosen[node]).split())


def extract_text(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """page_id, url, text and n_chars (code points) of every page row.

    Null and empty pages, and pages without an article, have an empty text.
    Broken markup is read the way browsers read it. Repeated rows give
    repeated results; other columns are ignored.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = pa.array([main_text(h.as_py()) for h in batch.column(2)], pa.string())
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), texts], ["page_id", "url", "text"])

    rows = pages.select(F.col(id_col).alias("page_id"), F.col(url_col).alias("url"), F.col(html_col).alias("html"))
    schema = f"page_id {rows.schema['page_id'].dataType.simpleString()}, url string, text string"
    return rows.mapInArrow(run, schema).withColumn("n_chars", F.length("text").cast("long"))
