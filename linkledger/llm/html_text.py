"""Main text of web pages, by deducing the template of each site.

Pages of one host are made from a template. Tokens of the template (tags with their
classes, and fixed texts) occur equally often on the same pages, so:

1. every token of a group of same-host pages gets its occurrence vector, the number
   of times it stands on each page;
2. tokens with one vector form an equivalence class; a class is valid when its
   tokens stand in the same order on every page;
3. the class of tokens found once on every page is the frame. Other valid
   classes are nested where they stand inside one of its gaps, as lists are;
4. what the template leaves open are slots. Slots inside menus, footers,
   notices and the like are dropped by the template tags around them; the
   text of the others, less the template's own fixed texts, is the article.

Pages are sorted by host over range partitions, which split large hosts by
themselves, and are taken ``GROUP`` at a time.
"""

from __future__ import annotations

import html
import re
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Pages that share one deduction, and how many a fixed text must stand on to count as the template's.
GROUP, SUPPORT = 64, 8

#: Elements whose content is never text of the page. A head needs no end tag, but holds nothing else.
SILENT = "script|style|noscript|template|svg|iframe|textarea|select|title|object|canvas|math"
#: Elements that begin and end a block of text.
BLOCKS = frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure footer "
    "form h1 h2 h3 h4 h5 h6 header hr html legend li main menu nav ol p pre section summary table tbody td tfoot th "
    "thead tr ul".split()
)
#: Blocks that hold text alone and are often left open; they don't nest.
LEAVES = frozenset("p li dt dd td th tr hr h1 h2 h3 h4 h5 h6".split())
#: Elements, and words in classes, ids and roles, that mark what isn't the article.
ASIDE_TAGS = frozenset("nav footer aside form menu dialog".split())
ASIDE_WORDS = frozenset(
    "ad ads adv advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments complementary "
    "consent contentinfo cookie cookies disqus feedback footer login masthead menu modal nav navbar navigation newsletter notice "
    "notices pagination popup promo promotion related reply respond search share sharing sidebar signup social sponsor "
    "sponsored subscribe toolbar topbar widget".split()
)

_SILENT = re.compile(rf"<!--.*?(?:-->|$)|<(?:svg|math)\b[^>]*/>|<({SILENT})\b[^>]*>.*?(?:</\1\s*>|$)", re.S | re.I)
_TAG = re.compile(r"<(/?)([a-zA-Z][a-zA-Z0-9-]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*)>|<[!?][^>]*>")
_ID = re.compile(r"\bid=\S*")
_NAMES = re.compile(r"\b(class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)


class Token(NamedTuple):
    key: str  # what makes two tokens equal
    tag: str  # "" for a text
    closes: bool
    text: str


def tokens_of(page: str) -> list[Token]:
    """Tags that shape a page, and the texts between them with white space made single."""
    page = _SILENT.sub(" ", page)
    found: list[Token] = []
    parts: list[str] = []

    def end_text() -> None:
        text = " ".join(html.unescape("".join(parts)).split())
        parts.clear()
        if text:
            found.append(Token("=" + text, "", False, text))

    at = 0
    for tag in _TAG.finditer(page):
        parts.append(page[at : tag.start()])
        at = tag.end()
        name = (tag[2] or "").lower()
        if name in BLOCKS:
            end_text()
            names = " ".join(f"{m[1].lower()}={m[2] or m[3] or m[4] or ''}" for m in _NAMES.finditer(tag[3]))
            found.append(Token(f"<{tag[1]}{name} {names}>", name, bool(tag[1]), names.lower()))
        elif name == "br":
            parts.append(" ")
    parts.append(page[at:])
    end_text()
    return found


def _in_order(keys: Iterable[str], pages: list[dict[str, int]]) -> list[str]:
    """Those of ``keys``, found once on every page, that keep their order on all pages."""
    frame: list[str] = []
    for key in sorted(keys, key=pages[0].__getitem__):
        if not frame or all(page[frame[-1]] < page[key] for page in pages):
            frame.append(key)
    return frame


def fixed_texts(pages: list[list[Token]]) -> set[str]:
    """Keys of the texts that belong to the template of these pages."""
    if len(pages) < SUPPORT:
        return set()
    vectors: dict[str, Counter] = defaultdict(Counter)
    places = [{token.key: i for i, token in enumerate(page)} for page in pages]
    for number, page in enumerate(pages):
        for token in page:
            vectors[token.key][number] += 1
    classes: dict[tuple, list[str]] = defaultdict(list)
    for key, counts in vectors.items():
        if len(counts) == len(pages):
            classes[tuple(counts[i] for i in range(len(pages)))].append(key)
    once = (1,) * len(pages)
    frame = _in_order(classes.pop(once, []), places)
    fixed = {key for key in frame if key[0] == "="}
    # A class that repeats inside one gap of the frame is a list; its texts are labels.
    for keys in classes.values():
        gaps = {key: [sum(page[f] < page[key] for f in frame) for page in places] for key in keys}
        if len({tuple(g) for g in gaps.values()}) == 1 and any(key[0] == "<" for key in keys):
            fixed.update(key for key in keys if key[0] == "=")
    # Copies of one article also agree in its text: a template leaves most of the text open.
    for page in pages:
        texts = [token for token in page if not token.tag]
        if 2 * sum(len(t.text) for t in texts if t.key in fixed) > sum(len(t.text) for t in texts):
            return set()
    return fixed


def _aside(token: Token, in_article: bool) -> bool:
    """Whether an element isn't the article. Ids inside an article are anchors named for its sections' topics."""
    if token.tag in ASIDE_TAGS or token.tag == "header" and not in_article:
        return True
    names = re.split(r"[^a-z]+", _ID.sub("", token.text) if in_article and token.tag == "section" else token.text)
    return not ASIDE_WORDS.isdisjoint(names) or "header" in names and not in_article


def article_text(page: list[Token], fixed: set[str]) -> str:
    """The texts in the page's open slots, one block a line."""
    stack: list[tuple[str, bool, bool]] = [("", False, False)]
    inside: list[str] = []
    anywhere: list[str] = []
    marked = False
    for token in page:
        name, aside, article = stack[-1]
        if token.tag:
            # A paragraph or list item can be marked too; it ends where the next block begins.
            marked = token.tag in LEAVES and not token.closes and _aside(token, True)
        if not token.tag:
            if not aside and not marked and token.key not in fixed:
                anywhere.append(token.text)
                if article:
                    inside.append(token.text)
        elif token.tag in LEAVES:
            continue
        elif token.closes:
            open_at = next((i for i in range(len(stack) - 1, 0, -1) if stack[i][0] == token.tag), 0)
            if open_at:
                del stack[open_at:]
        else:
            body = token.tag in ("html", "body")
            here = article or token.tag in ("article", "main") or "role=main" in token.text
            stack.append((token.tag, aside or not body and _aside(token, article), here))
    return "\n".join(inside or anywhere)


def page_texts(
    pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html"
) -> DataFrame:
    """``[<id_col>, <url_col>, text]``: the article of every page.

    Text is that inside ``article`` or ``main`` elements where a page has them, else
    all that no template tag marks as something else. Defined cases: a null or empty page
    gives an empty text; pages without a host in their url are grouped together;
    repeated pages each get their row; other columns are ignored.
    """
    rows = pages.select(
        F.col(id_col).cast("long").alias("id"),
        F.col(url_col).alias("url"),
        F.coalesce(F.col(html_col), F.lit("")).alias("html"),
        F.lower(F.regexp_extract(F.coalesce(F.col(url_col), F.lit("")), r"^[^:/?#]+://([^/?#]*)", 1)).alias("host"),
    )

    def groups(batches: Iterator[pa.RecordBatch]) -> Iterator[list[tuple]]:
        group: list[tuple] = []
        for batch in batches:
            for row in zip(*batch.columns):
                row = tuple(x.as_py() for x in row)
                if group and (row[3] != group[0][3] or len(group) == GROUP):
                    yield group
                    group = []
                group.append(row)
        if group:
            yield group

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in groups(batches):
            parsed = [tokens_of(row[2]) for row in group]
            fixed = fixed_texts([page for page in parsed if page])
            columns = [
                pa.array([row[0] for row in group], pa.int64()),
                pa.array([row[1] for row in group], pa.string()),
                pa.array([article_text(page, fixed) for page in parsed], pa.string()),
            ]
            yield pa.RecordBatch.from_arrays(columns, names=["id", "url", "text"])

    sorted_rows = rows.repartitionByRange("host", "id").sortWithinPartitions("host", "id")
    found = sorted_rows.mapInArrow(extract, "id long, url string, text string")
    return found.select(F.col("id").alias(id_col), F.col("url").alias(url_col), "text")
