"""Main text of web pages, by the template that pages of a host share.

The tokens of a page are its containers, each named by its path from the root,
and its text blocks. Tokens that occur on the same pages have equal occurrence
vectors and form an equivalence class. A class of several tokens, found once a
page and on at least half of a host's pages, is template: on most pages the
frame of the site, on fewer a nested part of it such as a notice. What remains
are the slots. The article is the article or main element of the template that
holds most text over all pages; on pages without one, all text that neither is
template nor lies beside the article.

Element names and class names are weak evidence for what lies beside it: they
never remove a container that holds the article.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from swellgrade.llm.urls import host_of
from swellgrade.sources.sinks import keep

# A template shows on at least so many pages of a host.
LEAST_PAGES = 3

# A quote that no other quote closes before the next tag is an ordinary character.
_MARKUP = re.compile(r"""<!--.*?(?:-->|\Z)|<[!?][^>]*(?:>|\Z)|<(/?)([a-zA-Z][^\s/>]*+)((?:[^>"']++|"[^"<]*+"|'[^'<]*+'|["'])*+)(?:>|\Z)""", re.DOTALL)
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.IGNORECASE)
# Elements whose content is not text of the page.
_RAW = {"script", "style", "noscript", "template", "iframe", "textarea", "title", "svg", "object", "select", "button"}
# Elements inside a line; all others start a new block of text.
_INLINE = set("a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q rp rt ruby s samp small span strike strong sub sup time tt u var wbr".split())
# Elements that hold others and so make up the page's structure.
_CONTAINERS = set("html body main article section div header footer nav aside form ul ol dl table tbody tr td th figure details dialog blockquote center".split())
_ARTICLES = {"article", "main"}
# What lies beside an article, by element and by the words of its class, id or role.
_ASIDE_TAGS = {"nav", "aside", "footer", "form", "dialog", "head"}
_ASIDE_NAMES = set(
    "ad ads advert adverts advertisement banner breadcrumb breadcrumbs consent cookie cookies footer form masthead menu nav navbar navigation"
    " newsletter notice notices popup promo promoted related search share sharing sidebar social sponsor sponsored subscribe toolbar widget".split()
)
_COMMENT_NAMES = {"comment", "comments", "disqus", "replies"}
# Names such as has-sidebar or no-comments tell what an element has, not what it is.
_PROPERTY = {"has", "no", "not", "with", "without", "is", "hide", "show", "js"}


def what_names_say(names: str) -> int:
    """0 if nothing in an element's class, id and role places it beside an article, 1 for a hint, 2 for reader comments."""
    words = {word for name in names.split() if (parts := re.split(r"[^a-z]+", name))[0] not in _PROPERTY for word in parts}
    return 2 if words & _COMMENT_NAMES else int(bool(words & _ASIDE_NAMES))


class Container(NamedTuple):
    above: int
    tag: str
    names: int
    token: int


class Page:
    """The containers and text blocks of a page, in page order.

    However broken the page, end tags close what they can and a cut-off tag
    ends it. Reading takes time in proportion to its length.
    """

    def __init__(self, source: str):
        self.containers = [Container(-1, "", 0, 0)]
        #: (innermost container, what names say of the block's own element, text)
        self.blocks: list[tuple[int, int, str]] = []
        self._read(source)
        self._weigh()

    def _read(self, source: str) -> None:
        line: list[str] = []
        stack, opened, own, at = [0], Counter(), 0, 0

        def end_block() -> None:
            text = " ".join("".join(line).split())
            line.clear()
            if text:
                self.blocks.append((stack[-1], own, text))

        while True:
            tag = _MARKUP.search(source, at)
            line.append(html.unescape(source[at : tag.start() if tag else len(source)]))
            if tag is None:
                break
            at, name = tag.end(), (tag[2] or "").lower()
            if not name or name in _INLINE:
                line.append(" " if name == "br" else "")
                continue
            if name in _RAW:
                if not tag[1]:
                    end = re.compile(rf"</{re.escape(name)}\b[^>]*(?:>|\Z)", re.IGNORECASE).search(source, at)
                    at = end.end() if end else len(source)
                continue
            end_block()
            own = 0
            if tag[1]:
                if opened[name]:
                    while (closed := self.containers[stack.pop()].tag) != name:
                        opened[closed] -= 1
                    opened[name] -= 1
                continue
            names = " ".join(x or y or z for x, y, z in _NAMES.findall(tag[3])).lower() if "=" in tag[3] else ""
            said = what_names_say(names) if names else 0
            if name in _CONTAINERS:
                path = f"{self.containers[stack[-1]].token} {name} {re.sub('[0-9]+', '', names)}"
                stack.append(len(self.containers))
                self.containers.append(Container(stack[-2], name, said, xxhash.xxh64_intdigest(path) >> 1))
                opened[name] += 1
            else:
                own = said
        end_block()

    def _weigh(self) -> None:
        """Find out for each container whether it lies beside the article, and how much article text it holds."""
        size, has_article = [0] * len(self.containers), [False] * len(self.containers)
        for inside, _, text in self.blocks:
            size[inside] += len(text)
        for i in range(len(self.containers) - 1, 0, -1):
            each = self.containers[i]
            size[each.above] += size[i]
            has_article[each.above] |= has_article[i] or each.tag in _ARTICLES
        self.beside, in_article = [False], [False]
        for i, each in enumerate(self.containers[1:], 1):
            most = 2 * size[i] > size[0]
            if has_article[i] or each.tag in ("html", "body"):
                own = False
            elif each.tag in _ARTICLES:
                own = each.names == 2 and not most
            else:
                by_tag = each.tag in _ASIDE_TAGS and not (each.tag == "form" and most) or each.tag == "header" and not in_article[each.above]
                own = by_tag or each.names == 2 or each.names == 1 and not most
            self.beside.append(self.beside[each.above] or own)
            in_article.append(in_article[each.above] or each.tag in _ARTICLES)
        self.texts = [(inside, text) for inside, own, text in self.blocks if not own and not self.beside[inside]]
        self.size = [0] * len(self.containers)
        for inside, text in self.texts:
            self.size[inside] += len(text)
        for i in range(len(self.containers) - 1, 0, -1):
            self.size[self.containers[i].above] += self.size[i]

    def articles(self) -> dict[int, int]:
        """Text size of the article and main elements, by token, if their token occurs once."""
        times = Counter(each.token for each in self.containers)
        return {each.token: self.size[i] for i, each in enumerate(self.containers) if each.tag in _ARTICLES and times[each.token] == 1 and self.size[i]}

    def text_of(self, slot: int) -> str:
        """The blocks in the container with this token."""
        inside = [False]
        for each in self.containers[1:]:
            inside.append(each.token == slot or inside[each.above])
        return "\n\n".join(text for at, text in self.texts if inside[at])


def block_token(text: str) -> int:
    return xxhash.xxh64_intdigest(text) >> 1


def page_tokens(source: str) -> Iterator[tuple[int, int, int, bool]]:
    """(token, times on the page, article text inside, whether it is a text block).

    The blocks of pages with an article element are left out: their template
    needs no text to be told from the article.
    """
    page = Page(source)
    articles = page.articles()
    for token, times in Counter(each.token for each in page.containers[1:]).items():
        yield token, times, articles.get(token, 0), False
    if not articles:
        for token, times in Counter(block_token(text) for _, text in page.texts).items():
            yield token, times, 0, True


def article_text(source: str, slot: int | None = None, template: Iterable[int] = ()) -> str:
    """Main text of a page of a host whose articles lie in `slot` and whose repeated texts are `template`."""
    page = Page(source)
    articles = page.articles()
    if articles:
        return page.text_of(slot if slot in articles else max(articles, key=lambda token: (articles[token], token)))
    template = set(template)
    own = [text for _, text in page.texts if block_token(text) not in template]
    # Pages that are copies of each other share their article too.
    if 2 * sum(map(len, own)) < sum(len(text) for _, text in page.texts):
        own = [text for _, text in page.texts]
    return "\n\n".join(own)


def host_templates(pages: DataFrame) -> DataFrame:
    """(host, slot, template) of every host in `pages` (host, html) that has a template.

    `slot` is the token of the element with the articles, if there is one, and
    `template` lists the text blocks that belong to the template.
    """

    def tokens(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = [(host, number, *token) for host, number, source in zip(batch["host"], batch["page"], batch["html"], strict=True) for token in page_tokens(source)]
            yield pd.DataFrame(rows, columns=["host", "page", "token", "times", "size", "is_text"])

    numbered = pages.select("host", "html", F.xxhash64(F.monotonically_increasing_id()).alias("page"))
    found = numbered.mapInPandas(tokens, "host string, page long, token long, times int, size long, is_text boolean")
    # The sum of page numbers stands for the occurrence vector of a token found once a page.
    vector = F.sum(F.col("page").cast("decimal(38,0)")).alias("vector")
    sums = found.groupBy("host", "token").agg(F.count("*").alias("pages"), F.max("times").alias("times"), F.sum("size").alias("size"), F.max("is_text").alias("is_text"), vector)
    sizes = pages.groupBy("host").agg(F.count("*").alias("host_pages"))
    frequent = sums.where(f"times = 1 AND pages >= {LEAST_PAGES}").join(sizes, "host").where("2 * pages >= host_pages")
    classes = frequent.groupBy("host", "vector").agg(F.collect_list(F.struct("token", "size", "is_text")).alias("members")).where("size(members) > 1")
    members = classes.select("host", F.inline("members"))
    return members.groupBy("host").agg(
        F.max(F.when(F.col("size") > 0, F.struct("size", "token")))["token"].alias("slot"), F.collect_list(F.when(F.col("is_text"), F.col("token"))).alias("template")
    )


def main_texts(pages: DataFrame) -> DataFrame:
    """(page_id, url, text, n_chars) of every page.

    A null or empty page has an empty text. Pages without a URL count as one
    host. Repeated rows are pages of their own.
    """
    pages = pages.select("page_id", "url", F.coalesce("html", F.lit("")).alias("html"), host_of(F.col("url")).alias("host"))
    # Stored, so that the planner knows its size and need not move the pages for the join.
    templates = keep(host_templates(pages), "host-templates")

    def extract(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            slots = [None if pd.isna(slot) else int(slot) for slot in batch["slot"]]
            template = [() if each is None else each for each in batch["template"]]
            texts = [article_text(*page) for page in zip(batch["html"], slots, template, strict=True)]
            yield batch[["page_id", "url"]].assign(text=texts, n_chars=[len(text) for text in texts])

    id_type = dict(pages.dtypes)["page_id"]
    known = pages.join(templates, "host", "left").select("page_id", "url", "html", F.col("slot").cast("string").alias("slot"), "template")
    return known.mapInPandas(extract, f"page_id {id_type}, url string, text string, n_chars long")


def page_main_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every crawled page."""
    return main_texts(spark.read.parquet(f"{folder}/pages.parquet"))
