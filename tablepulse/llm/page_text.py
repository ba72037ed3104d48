"""Main text of web pages by wrappers inferred per host.

Pages of one host share a template.  Every text of a page stands in a slot: the
containers around it, with their names, and the block element it is in.  A
host's wrapper is the regular expression without alternatives over the slots
that at least half of its pages have: some are optional, some repeat.  Slots
that read the same on every page belong to the template, all others vary.

The main text of a page is what stands in its varying slots and in slots of its
own, without menus, headers, footers, sidebars, notices, adverts, forms and
comments.  A page with an article or main element has its main text in there.
Slots are counted by host and slot, so a host may have any number of pages and
of container names.
"""

from __future__ import annotations

import hashlib
import html
import re
from collections import defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Tasks that the pages of one host are dealt to.
SPREAD = 32
#: Pages that must agree on a slot's text before it counts as part of the template.
TEMPLATE_PAGES = 3
LONGEST_GROUP = 6

_TAG = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<svg\b[^>]*/>"
    r"|<(script|style|title|textarea|noscript|template|svg|iframe)\b[^>]*>.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-z][a-z0-9:-]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*+|[^>]*)>"
    r"|<[!?][^>]*>",
    re.S | re.I,
)
_NAMES = re.compile(r"\b(?:class|id|role|itemprop)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
_WORDS = re.compile(r"[a-z]+")
#: What may stand beside a word for surroundings in the name of something inside an article.
_PLAIN_WORDS = frozenset("area bar block bottom box btn button buttons container content footer header inline item items left link links list page post posts right section site slot top unit wrap wrapper".split())

CONTAINERS = frozenset("html body main article section div nav header footer aside form table ul ol dl menu dialog figure select button fieldset".split())
BLOCKS = CONTAINERS | frozenset("address blockquote br caption center dd details dt figcaption h1 h2 h3 h4 h5 h6 hr li option p pre summary tbody td tfoot th thead tr".split())
ARTICLES = frozenset(("article", "main"))
#: Elements, and words of class, id and role names, that mark text around the article.
AROUND = frozenset("nav header footer aside form menu dialog select button".split())
AROUND_WORDS = AROUND | frozenset(
    "ad ads advert advertisement banner breadcrumb breadcrumbs comment comments consent cookie cookies disqus login masthead modal navbar navigation"
    " newsletter notice notices pagination popup promo promoted related replies search share sharing sidebar social sponsor sponsored subscribe toolbar widget".split()
)


def _label(tag: str, attributes: str) -> str:
    """The tag with the words of each of its classes, id and role, such as ``div.page.main-content``."""
    names = " ".join("".join(x) for x in _NAMES.findall(attributes)).lower().split() if "=" in attributes else []
    return ".".join([tag, *filter(None, dict.fromkeys("-".join(_WORDS.findall(name)) for name in names))])


def _names_surroundings(name: str, inside: bool) -> bool:
    """Whether a class or id marks text around the article; ``inside`` an article, nothing else may be in the name.

    A list of comments is no part of the article around it, a notice period is.
    """
    words = set(name.split("-"))
    return not AROUND_WORDS.isdisjoint(words) and (not inside or words <= AROUND_WORDS | _PLAIN_WORDS)


def read_page(page: str | None) -> list[tuple[str, str]]:
    """The blocks of text of a page as (slot, text) in page order."""
    page = page or ""
    blocks: list[tuple[str, str]] = []
    open_: list[str] = []
    within: list[str] = []
    line: list[str] = []
    at = 0

    def close_block() -> None:
        text = " ".join(html.unescape("".join(line)).split())
        line.clear()
        if text:
            blocks.append(("/".join(open_ + within), text))

    for tag in _TAG.finditer(page):
        if tag.start() > at:
            line.append(page[at : tag.start()])
        at = tag.end()
        name = (tag[3] or "").lower()
        if name not in BLOCKS:
            continue
        close_block()
        if name not in CONTAINERS:
            if name not in ("br", "hr"):
                within = [] if tag[2] else [_label(name, tag[4])]
        elif not tag[2]:
            open_.append(_label(name, tag[4]))
            within = []
        else:
            for depth in range(len(open_) - 1, -1, -1):
                if open_[depth].partition(".")[0] == name:
                    del open_[depth:]
                    within = []
                    break
    line.append(page[at:])
    close_block()
    return blocks


def fold(tokens: list[str]) -> list[str]:
    """Replace adjacent repeats of up to ``LONGEST_GROUP`` tokens by one group, shortest groups first."""
    for size in range(1, LONGEST_GROUP + 1):
        out: list[str] = []
        at = 0
        while at < len(tokens):
            group, after = tokens[at : at + size], at + size
            while tokens[after : after + size] == group:
                after += size
            if after > at + size:
                inner = " ".join(group)
                out.append(inner if size == 1 and inner.endswith(")+") else f"({inner})+")
                at = after
            else:
                out.append(tokens[at])
                at += 1
        tokens = out
    return tokens


def in_article(slot: str) -> bool:
    return any(label.partition(".")[0] in ARTICLES for label in slot.split("/"))


def is_around(slot: str, outer_names: bool = True) -> bool:
    """Whether a slot lies in a menu or the like; ``outer_names`` counts names of containers around an article too.

    The names of ``html`` and ``body`` describe the layout of the page, not its text.
    """
    inside = False
    for label in slot.split("/"):
        tag, *names = label.split(".")
        inside = inside or tag in ARTICLES
        if tag in AROUND and not (inside and tag == "header"):
            return True
        if (inside or outer_names) and tag not in ("html", "body") and any(_names_surroundings(name, inside) for name in names):
            return True
    return False


def container(slot: str) -> str:
    """The containers of a slot, without the block element in the innermost one."""
    around, _, block = slot.rpartition("/")
    return slot if block.partition(".")[0] in CONTAINERS else around


def select_text(blocks: list[tuple[str, str]], template: frozenset[str]) -> str:
    """The main text among the blocks of a page whose host has the slots of ``template`` on every page alike.

    A heading that all pages share is still theirs if what varies stands beside it.
    """
    free = [block for block in blocks if not is_around(block[0])]
    free = [block for block in free if in_article(block[0])] or free
    varying = {container(slot) for slot, _ in free if slot not in template}
    own = [block for block in free if in_article(block[0]) or container(block[0]) in varying]
    if not own:  # an article in a container named after its sidebar, or a page that repeats the host's others
        own = free or [block for block in blocks if in_article(block[0]) and not is_around(block[0], outer_names=False)]
    return " ".join(text for _, text in own)


def wrapper_slots(pages: DataFrame) -> DataFrame:
    """``(host, slot, place, optional, repeated, template)``: the slots that half of a host's pages have, of ``pages(host, html)``."""

    def slots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows: list[tuple[str, str, int, int, int]] = []
            for host, page in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                texts: dict[str, list[str]] = defaultdict(list)
                for slot, text in read_page(page):
                    texts[slot].append(text)
                for place, (slot, found) in enumerate(texts.items()):
                    digest = hashlib.blake2b("\n".join(found).encode("utf-8", "replace"), digest_size=8).digest()
                    rows.append((host, slot, place, len(found), int.from_bytes(digest, "big", signed=True)))
            columns = zip(*rows, strict=True) if rows else [()] * 5
            yield pa.RecordBatch.from_arrays([pa.array(x, kind) for x, kind in zip(columns, kinds, strict=True)], names)

    names, kinds = ["host", "slot", "place", "blocks", "digest"], [pa.string(), pa.string(), pa.int32(), pa.int32(), pa.int64()]
    found = pages.select("host", "html").mapInArrow(slots, "host string, slot string, place int, blocks int, digest long")
    found = found.groupBy("host", "slot").agg(
        F.count("*").alias("having"),
        F.min("place").alias("place"),
        (F.max("blocks") > 1).alias("repeated"),
        ((F.min("digest") == F.max("digest")) & (F.count("*") >= TEMPLATE_PAGES)).alias("template"),
    )
    totals = pages.where(F.length("html") > 0).groupBy("host").agg(F.count("*").alias("pages"))
    common = found.join(totals, "host").where(2 * F.col("having") >= F.col("pages"))
    return common.select("host", "slot", "place", (F.col("having") < F.col("pages")).alias("optional"), "repeated", "template")


def infer_wrappers(pages: DataFrame) -> DataFrame:
    """``(host, wrapper)`` for every host of ``pages(host, html)``: its wrapper written out, with ``#`` for text."""

    @F.arrow_udf("string")
    def written(hosts: pa.Array) -> pa.Array:
        out = []
        for slots in hosts.to_pylist():
            parts = []
            for slot in slots:
                around, _, block = slot["slot"].rpartition("/")
                if block.partition(".")[0] in CONTAINERS:
                    around, block = slot["slot"], ""
                tokens = [*filter(None, [block]), "#"]
                part = " ".join(filter(None, [around, *fold(tokens * 2 if slot["repeated"] else tokens)]))
                parts.append(f"({part})?" if slot["optional"] else part)
            out.append(" ".join(parts))
        return pa.array(out, pa.string())

    slots = F.sort_array(F.collect_list(F.struct("place", "slot", "optional", "repeated")))
    return wrapper_slots(pages).groupBy("host").agg(slots.alias("slots")).select("host", written("slots").alias("wrapper"))


def main_text(pages: DataFrame, url_col: str = "url", html_col: str = "html") -> DataFrame:
    """``pages`` without its HTML, with ``text``: the main text, empty where a page has none.

    White space inside a block counts as one space, and blocks are joined by
    one space.  Pages without a host share one wrapper; a NULL page is empty.
    Repeated rows are extracted one by one; a column ``text`` is replaced.
    """
    host = F.lower(F.coalesce(F.regexp_extract(url_col, r"^(?:[a-zA-Z][a-zA-Z0-9+.-]*:)?//([^/?#]+)", 1), F.lit("")))
    named = pages.select(host.alias("host"), F.struct(*[c for c in pages.columns if c not in (html_col, "text")]).alias("page"), F.col(html_col).alias("html"))
    templates = wrapper_slots(named).where("template").groupBy("host").agg(F.collect_list("slot").alias("template"))

    @F.arrow_udf("string")
    def extract(page: pa.Array, template: pa.Array) -> pa.Array:
        rows = zip(page.to_pylist(), template.to_pylist(), strict=True)
        return pa.array([select_text(read_page(text), frozenset(slots or ())) for text, slots in rows], pa.string())

    # A host may have a third of all pages: each of its parts gets a copy of the template.
    named = named.withColumn("part", F.pmod(F.xxhash64("html"), F.lit(SPREAD)))
    templates = templates.withColumn("part", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(SPREAD - 1).cast("long"))))
    return named.join(templates, ["host", "part"], "left").select("page.*", extract("html", "template").alias("text"))
