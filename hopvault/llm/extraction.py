"""Extracting the main text of web pages in two passes over their blocks.

A page is cut into blocks at its block-level tags. Blocks in parts that mark
themselves as something else (menus, footers, adverts, forms, comments, ...)
are left out. The first pass judges each remaining block alone: dense in links
outside running text, it is boilerplate; long and rich in function words, it
is content; anything else stays open. The second pass gives every open block
the label of the nearest judged block, content winning ties. Where no block is
found to be content, the open ones are, and all blocks of a marked article.

Function words are known for a few languages. On a page where no block is rich
in them, long blocks that are not mostly links count as content in any language.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame

from hopvault.llm.textbytes import result_schema

#: Frequent function words of English, French, German and Spanish.
STOP_WORDS = frozenset(
    "a an and are as at be by for from in is it of on or that the this to was with "
    "au avec dans de des du elle en est et il la le les ou par pas pour que qui sur un une "
    "auf das den der die ein eine für ist mit nicht sich und von zu "
    "al como con del el es las los no para por se su y".split()
)
#: Elements whose content is never text of the page.
UNREAD = frozenset("iframe math noscript object script style svg template textarea title".split())
#: Of these, the ones in which a "<" begins no tag: only their own end tag ends them.
RAW = frozenset("iframe script style textarea title".split())
#: Elements that hold something other than the article.
APART = frozenset("aside button dialog footer form head header menu nav select".split())
#: Words in class, id or role that mark a part as something other than the article.
APART_NAMES = frozenset(
    "ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments complementary consent contentinfo "
    "cookie cookies disclaimer disqus gdpr login menu modal nav navbar navigation newsletter notice notices popup promo "
    "related reply respond search share sharing sidebar signup social sponsor sponsored subscribe toolbar widget".split()
)
#: Words that only say what kind of part a name stands for, as in "ad-box" or "comments-list".
PART_WORDS = frozenset("area bar block bottom box container content footer form header inner left links list main outer panel posts right section top wrap wrapper".split())
#: Whole class or id names of page headers and footers; an article's own heading may be called "entry-header".
FRAME_NAMES = frozenset("header footer masthead page-header page-footer site-header site-footer".split())
#: Elements that begin and end a block.
BLOCKS = APART | frozenset(
    "address article blockquote body caption center dd details div dl dt fieldset figcaption figure h1 h2 h3 h4 h5 h6 "
    "hr html legend li main ol p pre section summary table tbody td tfoot th thead tr ul".split()
)
#: Elements that hold running text, where a link does not make a menu.
RUNNING = frozenset("blockquote dd figcaption h1 h2 h3 h4 h5 h6 p pre".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
SIBLING = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}}

MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)|<[!?][^>]*(?:>|\Z)"
    r"""|<(?P<end>/?)(?P<tag>[a-zA-Z][^\s/>]*)(?P<rest>(?:"[^"]*"|'[^']*'|[^'">])*+(?=>)|[^>]*+)(?:>|\Z)""",
    re.DOTALL,
)
NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.IGNORECASE)
HIDDEN = re.compile(r"display\s*:\s*none|(?:^|\s)hidden(?:\s|=|/|$)", re.IGNORECASE)
LONG_CHARS = 70
STOP_SHARE = 0.2
LINK_SHARE = 0.5


@dataclass
class Block:
    tag: str
    in_article: bool
    parts: list[str] = field(default_factory=list)
    linked: int = 0

    def text(self) -> str:
        return " ".join(html.unescape("".join(self.parts)).split())


def stands_apart(tag: str, rest: str) -> bool:
    """Whether an element marks itself as something other than the article."""
    if tag in APART:
        return True
    if not rest or tag in ("html", "body"):
        return False
    names = " ".join("".join(found) for found in NAMES.findall(rest)).lower().split()
    parts = [[word for word in re.split("[_-]+", name) if word and word not in PART_WORDS] for name in names]
    if tag in ("article", "main"):
        return any(words and set(words) <= {"comment", "comments"} for words in parts)
    # A name says so by its last word ("site-nav"), or by its first before mere part words ("nav-bar").
    return any(words and words[-1] in APART_NAMES for words in parts) or not FRAME_NAMES.isdisjoint(names) or bool(HIDDEN.search(rest))


def markup_of(page: str) -> Iterator[re.Match[str]]:
    """The tags, comments and declarations of a page, none from within raw elements."""
    at, drawing = 0, ""
    while markup := MARKUP.search(page, at):
        yield markup
        at, tag = markup.end(), (markup["tag"] or "").lower()
        if tag in ("svg", "math"):
            drawing = "" if markup["end"] or markup["rest"].endswith("/") else tag
        elif tag in RAW and not markup["end"] and not drawing:
            closing = re.compile(rf"</{tag}(?=[\s/>])", re.IGNORECASE).search(page, at)
            at = closing.start() if closing else len(page)


def blocks_of(page: str) -> list[Block]:
    """The non-empty blocks of a page outside the parts that stand apart."""
    found: list[Block] = []
    open_tags: list[tuple[str, bool, bool]] = []  # tag, stands apart, within an article
    n_open: Counter[str] = Counter()
    block, links, at, unread, nested = Block("body", False), 0, 0, "", 0

    def close_last() -> str:
        tag = open_tags.pop()[0]
        n_open[tag] -= 1
        return tag

    for markup in [*markup_of(page), None]:
        upto = markup.start() if markup else len(page)
        apart, in_article = open_tags[-1][1:] if open_tags else (False, False)
        if upto > at and not unread and not apart:
            piece = page[at:upto]
            block.parts.append(piece)
            block.linked += len(piece.strip()) if links else 0
        if markup is None:
            break
        at, tag = markup.end(), (markup["tag"] or "").lower()
        if not tag:
            continue
        if unread:
            if tag == unread and not markup["rest"].endswith("/"):
                nested += -1 if markup["end"] else 1
                unread = unread if nested else ""
            continue
        if tag in UNREAD and not markup["end"]:
            unread, nested = "" if markup["rest"].endswith("/") and tag in ("svg", "math") else tag, 1
            continue
        if tag == "a":
            links = 0 if markup["end"] else 1
        elif tag == "br":
            block.parts.append(" ")
        if tag in BLOCKS:
            if markup["end"]:
                while n_open[tag] and close_last() != tag:
                    pass
            else:
                while open_tags and (open_tags[-1][0] == "p" or open_tags[-1][0] in SIBLING.get(tag, ())):
                    close_last()
                apart, in_article = open_tags[-1][1:] if open_tags else (False, False)
                if tag not in VOID:
                    n_open[tag] += 1
                    open_tags.append((tag, apart or stands_apart(tag, markup["rest"]), in_article or tag in ("article", "main")))
            found.append(block)
            block, links = Block(open_tags[-1][0] if open_tags else "body", bool(open_tags) and open_tags[-1][2]), 0
        elif not markup["end"] and tag not in VOID and markup["rest"] and stands_apart(tag, markup["rest"]):
            unread, nested = tag, 1
    found.append(block)
    return [b for b in found if b.text()]


def has_stop_words(text: str) -> bool:
    words = [word.strip(".,;:!?()\"'*#$%&|").lower() for word in text.split()]
    return sum(word in STOP_WORDS for word in words) >= STOP_SHARE * len(words)


def judged(blocks: list[Block], texts: list[str]) -> list[bool | None]:
    """Per block True for content, False for boilerplate, None where the block alone does not tell."""
    menus = [block.linked > LINK_SHARE * len(text) and block.tag not in RUNNING for block, text in zip(blocks, texts)]
    long = [not menu and len(text) >= LONG_CHARS for menu, text in zip(menus, texts)]
    rich = [wide and has_stop_words(text) for wide, text in zip(long, texts)]
    return [False if menu else True if content else None for menu, content in zip(menus, rich if any(rich) else long)]


def main_text(page: str | None) -> str:
    """The content blocks of a page, one per line; empty if it has none."""
    blocks = blocks_of(page or "")
    in_article = any(block.in_article for block in blocks)
    if in_article:
        blocks = [block for block in blocks if block.in_article]
    texts = [block.text() for block in blocks]
    labels = judged(blocks, texts)
    if True not in labels:
        return "\n".join(text for text, label in zip(texts, labels) if in_article or label is None)
    before, last = [], None
    for i, label in enumerate(labels):
        last = i if label is not None else last
        before.append(last)
    kept, following = [], None
    for i in range(len(blocks) - 1, -1, -1):
        following = i if labels[i] is not None else following
        near = [(abs(i - j), not labels[j]) for j in (before[i], following) if j is not None]
        if not min(near)[1]:
            kept.append(texts[i])
    return "\n".join(reversed(kept))


def extract_text(pages: DataFrame, columns: tuple[str, ...] = ("page_id",), html_column: str = "html") -> DataFrame:
    """``columns`` of every page and ``main_text``, never null.

    A null or empty page, and one of boilerplate only, gives an empty text. Time
    grows with a page's length, however deep its elements are nested.
    Repeated rows are each extracted; an empty table gives no rows.
    """

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = pa.array((main_text(page.as_py()) for page in batch.column(len(columns))), pa.string())
            yield pa.RecordBatch.from_arrays([*batch.columns[: len(columns)], texts], schema=target)

    rows = pages.select(*columns, html_column)
    schema, target = result_schema(rows, "main_text string", len(columns))
    return rows.mapInArrow(extract, schema)
