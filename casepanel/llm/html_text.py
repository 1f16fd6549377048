"""Main text of web pages by template deduction over the pages of one host.

1. A page is read as blocks of text within nested elements.  Its tokens are the block tags, the texts of its
   blocks and of its links, each with the tag around it, so the same words elsewhere are another token.  A token
   has an occurrence vector: how often it stands on every page of the host.  A vector is summed to two
   hashes, so equal vectors are found by grouping, and no page or host has to fit into one task.
2. Tokens with the same vector form an equivalence class, which is valid if it has several tokens on five pages
   or more.  Classes on at least half of the host's pages are its outer template.  The rarer ones are nested
   in its slots: of those only links count, which are the menus of a section; other texts are copies of articles.
   Exact copies of a page count once, so an article that is copied often is no template.
3. What stands between template tokens are the slots, and their texts are the result.  A heading of the template
   that a slot's text follows within the same element is part of that slot ("Summary").  Slots in menus, headers,
   footers, sidebars, notices, adverts, forms and comments are left out by the tags around them, but no such
   tag counts if it is around the article itself.

Where a page marks its article, only slots within it count, and of the template only links are left out there.
Blocks are joined by two line breaks, and white space within a block becomes one space.

Defined results: a null or empty page has an empty text, and an empty table gives an empty one.  Hosts with under
five different pages have no template; their pages are read by their tags, and rows of links outside an article
are menus.  Repeated pages get the same text each time.  A page that is all template keeps what is no link.
"""

from __future__ import annotations

import hashlib
import html
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import groupby

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from casepanel.llm.tables import table
from casepanel.session import materialize

LEAST_PAGES = 5
LEAST_SHARE = 0.5
LEAST_CLASS = 2
LINKS = 3  # in a row, outside an article: a menu where there is no template
#: Templates up to this many tokens in all (8 bytes each) are sent to every task; beyond, they are joined.
BROADCAST_TOKENS = 1_000_000
PARTS = 32

#: Pages are closed by a ">", so that every tag ends and none is searched twice.
MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(script|style|noscript|template|svg|iframe|textarea|select|title)\b[^>]*>.*?(?:</\1\s*>|\Z)"
    r"|<[!?/]?[a-zA-Z](?:=\s*+(?:\"[^\"]*\"|'[^']*')|[^>])*+>",
    re.S | re.I,
)
TAG = re.compile(r"<(/?)([a-zA-Z][a-zA-Z0-9-]*)")
NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)

ARTICLE = {"article", "main"}
DROPPED_TAGS = {"head", "nav", "aside", "footer", "form", "button", "dialog"}
#: Words in a tag's class, id or role that mark what is not the article.
DROPPED_NAMES = set(
    "ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments consent cookie "
    "cookies disqus footer form menu modal nav navbar navigation newsletter notice notices popup promo promotion related "
    "replies reply share sharing sidebar social sponsor sponsored subscribe widget".split()
)
#: Words that may stand beside those; with any other word ("share-price") the name says nothing.
NEUTRAL_NAMES = set(
    "area bar block bottom box button buttons container fixed global icons inner item items left link links list main nav outer "
    "page panel post posts right section signup site slot sticky thread top unit wrap wrapper".split()
)
#: A heading within these is no title of an article.
TITLE_ELSEWHERE = {"head", "nav", "header", "aside", "footer", "dialog"}
HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
INLINE = set(
    "a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong sub "
    "sup time tt u var wbr".split()
)
EMPTY = set("area base br col embed hr img input link meta param source track wbr".split())


def _token(text: str) -> int:
    return int.from_bytes(hashlib.blake2b(text.encode("utf-8", "replace"), digest_size=8).digest(), "little", signed=True)


def _pieces(page: str) -> Iterator[tuple[str, str]]:
    """Texts (``""``, text) and tags (name, tag) of a page, in order; comments, scripts and styles are skipped."""
    at = 0
    for found in MARKUP.finditer(page + ">"):
        if found.start() > at:
            yield "", page[at : found.start()]
        at = found.end()
        name = TAG.match(found[0])
        if name and not found[1]:
            yield name[1] + name[2].lower(), found[0]
    if at < len(page):
        yield "", page[at:]


@dataclass
class Element:
    name: str
    tag: str
    parent: int
    left_out: bool  # by its own tag
    article: bool


@dataclass
class Block:
    element: int
    heading: bool = False
    parts: list[str] = field(default_factory=list)
    links: list[str] = field(default_factory=list)
    text: str = ""

    def close(self) -> Block:
        self.text = " ".join("".join(self.parts).split())
        self.links = [link for link in (" ".join(part.split()) for part in self.links) if link]
        return self

    def only_links(self) -> bool:
        """Whether hardly more than signs stands between its links."""
        return bool(self.links) and len(re.findall(r"\w", self.text)) == len(re.findall(r"\w", "".join(self.links)))


def _left_out(name: str, tag: str) -> bool:
    """Whether a tag opens something that is not the article."""
    if name in DROPPED_TAGS:
        return True
    for found in NAMES.findall(tag):
        for one in "".join(found).lower().split():
            words = set(re.findall("[a-z]+", one))
            if words & DROPPED_NAMES and words <= DROPPED_NAMES | NEUTRAL_NAMES:
                return True
    return False


def read_page(page: str) -> tuple[list[Element], list[Block]]:
    """The elements of a page, each after its parent, and its blocks of text."""
    elements, open_ = [Element("", "", 0, False, False)], [0]
    names: Counter[str] = Counter()  # of the open elements
    blocks, in_link = [Block(0)], False
    for name, text in _pieces(page):
        tag = name.lstrip("/")
        if not name:
            plain = html.unescape(text)
            blocks[-1].parts.append(plain)
            if in_link:
                blocks[-1].links[-1] += plain
            continue
        if tag == "a":
            in_link = name == "a"
            if in_link:
                blocks[-1].links.append("")
        if tag == "br":
            blocks[-1].parts.append(" ")
        if tag in INLINE:
            continue
        if name[0] == "/":
            while names[tag]:
                closed = elements[open_.pop()].name
                names[closed] -= 1
                if closed == tag:
                    break
        elif tag == "body":
            del open_[1:]
            names.clear()
        elif tag not in EMPTY:
            out = _left_out(tag, text)
            if out or tag not in HEADINGS | {"p", "li"}:
                if tag in ARTICLE and elements[open_[-1]].name in ("nav", "header", "head"):
                    del open_[1:]  # the tag before was never closed
                    names.clear()
                header = tag == "header" and not any(names[a] for a in ARTICLE)
                elements.append(Element(tag, text, open_[-1], out or header, tag in ARTICLE))
                open_.append(len(elements) - 1)
                names[tag] += 1
        blocks.append(Block(open_[-1], name in HEADINGS))
        if in_link:
            blocks[-1].links.append("")
    return elements, [block for block in map(Block.close, blocks) if block.text]


def page_tokens(page: str) -> dict[int, list[int]]:
    """How often each token stands on a page, and whether it is a block of links."""
    elements, blocks = read_page(page)
    found: dict[int, list[int]] = {}
    for text, links in [
        *((element.tag, 0) for element in elements[1:]),
        *((elements[b.element].tag + b.text, int(b.only_links())) for b in blocks),
        *((f"{elements[b.element].tag}a {link}", 0) for b in blocks for link in b.links),
    ]:
        found.setdefault(_token(text), [0, links])[0] += 1
    return found


def _regions(elements: list[Element], blocks: list[Block]) -> tuple[list[bool], list[bool]]:
    """Which elements are left out, and which are within a marked article."""

    hidden, elsewhere = [], []  # by any tag around
    for i, element in enumerate(elements):
        hidden.append(element.left_out or (i > 0 and hidden[element.parent]))
        elsewhere.append(element.name in TITLE_ELSEWHERE or (i > 0 and elsewhere[element.parent]))
    # What the article is in: where it is marked, or else where its title is.
    homes = [i for i, element in enumerate(elements) if element.article]
    homes = homes or [b.element for b in blocks if b.heading and not elsewhere[b.element]]
    holders: set[int] = set()
    if homes and all(hidden[i] for i in homes):
        i = homes[0]
        while i:
            holders.add(i)
            i = elements[i].parent
    out, within = [], []
    for i, element in enumerate(elements):
        out.append((element.left_out and i not in holders) or (i > 0 and out[element.parent]))
        within.append((element.article and not out[i]) or (i > 0 and within[element.parent]))
    return out, within


def main_text(page: str, template: frozenset[int], menus: frozenset[int] = frozenset()) -> str:
    """The text in the slots of a page between the tokens of ``template``, without the links of ``menus``."""
    elements, blocks = read_page(page)
    out, within = _regions(elements, blocks)
    blocks = [b for b in blocks if not out[b.element]]
    article = [b for b in blocks if within[b.element]]
    blocks = article or blocks
    tokens = [_token(elements[b.element].tag + b.text) for b in blocks]
    fixed = [token in template for token in tokens]
    links = [b.only_links() for b in blocks]

    def slot_at(i: int, element: int) -> bool:
        return 0 <= i < len(blocks) and not fixed[i] and blocks[i].element == element

    kept = []
    for i, block in enumerate(blocks):
        before, after = (slot_at(j, block.element) for j in (i - 1, i + 1))
        if links[i] and (fixed[i] or tokens[i] in menus):
            continue
        if article or not fixed[i] or (after and (before or block.heading)):
            kept.append(i)
    if not template and not article:
        kept = [i for row in _rows(kept, links) for i in row]
    if not kept:
        kept = [i for i in range(len(blocks)) if not links[i]]
    return "\n\n".join(blocks[i].text for i in kept)


def _rows(kept: list[int], links: list[bool]) -> Iterator[list[int]]:
    """Blocks in order, without rows of ``LINKS`` or more that are only links."""
    for only_links, row in groupby(kept, lambda i: links[i]):
        row = list(row)
        if not only_links or len(row) < LINKS:
            yield row


def host_of(url: Column) -> Column:
    return F.lower(F.coalesce(F.regexp_extract(url, r"^(?:[a-zA-Z][a-zA-Z0-9+.-]*:)?//([^/?#]*)", 1), F.lit("")))


def templates(pages: DataFrame) -> DataFrame:
    """``(host, template, menus)``: the tokens of the outer valid classes of every host, and the links of the nested ones."""

    def vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sums: dict[tuple[str, int], list[int]] = {}
            for host, page in zip(batch["host"].to_pylist(), batch["html"].to_pylist(), strict=True):
                own = _token(page)
                for token, (n, links) in [(0, (1, 0)), *page_tokens(page).items()]:  # token 0 counts the host's pages
                    cell = sums.setdefault((host, token), [0, 0, 0, links])
                    draw = _token(f"{own} {n}")
                    cell[0] += 1
                    cell[1] += draw & 0x7FFFFFFF
                    cell[2] += (draw >> 32) & 0x7FFFFFFF
            hosts, tokens = zip(*sums, strict=True) if sums else ((), ())
            n, one, two, links = zip(*sums.values(), strict=True) if sums else ((), (), (), ())
            columns = [pa.array(hosts, pa.string()), *(pa.array(c, pa.int64()) for c in (tokens, n, one, two, links))]
            yield pa.RecordBatch.from_arrays(columns, ["host", "token", "n", "one", "two", "links"])

    rows = pages.where("html IS NOT NULL").select(host_of(F.col("url")).alias("host"), "html").distinct()
    found = rows.mapInArrow(vectors, "host STRING, token BIGINT, n BIGINT, one BIGINT, two BIGINT, links BIGINT")
    found = found.groupBy("host", "token").agg(*[F.sum(c).alias(c) for c in ("n", "one", "two")], F.max("links").alias("links"))
    found = materialize(found.where(F.col("n") >= LEAST_PAGES))
    sizes = found.where("token = 0").select("host", F.col("n").alias("pages"))
    sized = found.where("token <> 0").join(sizes, "host").withColumn("outer", F.col("n") >= LEAST_SHARE * F.col("pages"))
    alike = ["host", "n", "one", "two"]
    valid = sized.groupBy(*alike).agg(F.count("*").alias("size")).where(F.col("size") >= LEAST_CLASS)
    tokens = sized.where("outer OR links = 1").join(valid, alike, "left_semi")
    return tokens.groupBy("host").agg(
        F.collect_list(F.when(F.col("outer"), F.col("token"))).alias("template"),
        F.collect_list(F.when(~F.col("outer"), F.col("token"))).alias("menus"),
    )


def extract_text(pages: DataFrame) -> DataFrame:
    """``(page_id, url, text)`` for each page."""
    found = materialize(templates(pages))
    rows = pages.select("page_id", "url", "html", host_of(F.col("url")).alias("host"))
    if (found.agg(F.sum(F.size("template") + F.size("menus"))).first()[0] or 0) <= BROADCAST_TOKENS:
        rows = rows.join(F.broadcast(found), "host", "left")
    else:  # a host may have a third of all pages: its template is repeated, and its pages are parted
        parts = F.explode(F.sequence(F.lit(0), F.lit(PARTS - 1)))
        own = F.pmod(F.xxhash64("page_id", "url"), F.lit(PARTS)).cast("int")
        rows = rows.withColumn("part", own).join(found.withColumn("part", parts), ["host", "part"], "left")

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: dict[str, tuple[frozenset[int], ...]] = {}
        for batch in batches:
            hosts = batch["host"].to_pylist()
            texts = []
            for i, page in enumerate(batch["html"].to_pylist()):
                if hosts[i] not in known:
                    known = known if len(known) < 1000 else {}
                    known[hosts[i]] = tuple(frozenset(batch[c][i].as_py() or ()) for c in ("template", "menus"))
                texts.append(main_text(page or "", *known[hosts[i]]))
            yield pa.RecordBatch.from_arrays(
                [batch["page_id"], batch["url"], pa.array(texts, pa.string())], ["page_id", "url", "text"]
            )

    kind = rows.schema["page_id"].dataType.simpleString()
    rows = rows.select("page_id", "url", "html", "host", "template", "menus")
    return rows.mapInArrow(extract, f"page_id {kind}, url STRING, text STRING")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every page of the ``pages`` table, and its length."""
    found = extract_text(table(spark, data_dir, "pages"))
    return found.select("page_id", "url", "text", F.char_length("text").cast("long").alias("n_chars"))
