"""Main text of web pages as the best-scoring contiguous region.

A page is read as a sequence of words and tags. Words score positive and tags
negative, with weights fitted on pages whose markup names its main part, and
one linear scan finds the stretch with the highest sum. Elements that are never
part of an article (menus, forms, adverts, comments and the like) are left out
before the scan, so they neither join nor split the region.
"""

from __future__ import annotations

import html
import math
import re
from bisect import bisect_right
from collections import Counter, defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from propspark.llm.samples import distinct_texts
from propspark.llm.words import slices, text_column

# Comments, elements without readable text, and tags with quoted attributes.
MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)|<(script|style|noscript|template|title|textarea|select|iframe)(?=[\s/>]).*?(?:</\1\s*>|\Z)"
    r"|<svg(?=[\s/>])(?:[^>]*/>|.*?(?:</svg\s*>|\Z))"
    r"|<(/?)([a-zA-Z][a-zA-Z0-9:-]*)((?>[^<>\"']*(?:\"[^\"<]*\"[^<>\"']*|'[^'<]*'[^<>\"']*)*)|[^>]*)>|<[!?][^>]*>",
    re.S | re.I)
INLINE = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q rp rt ruby s samp small span "
    "strike strong sub sup time tt u var wbr".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
MAIN = frozenset(("article", "main"))
LEFT_OUT = frozenset("nav footer aside button menu dialog".split())
# Elements that hold the article or a piece of it whatever their class; ids of headings repeat their words.
NEVER_AROUND = MAIN | frozenset("html body form h1 h2 h3 h4 h5 h6".split())
# Whole names in class, id or role of parts around an article. "has-sidebar" or "related-work" are no such names.
AROUND = re.compile(
    r"(?:ads?|advert\w*|banner|breadcrumbs?|comments?|cookies?|disqus|footer|masthead|menu|modal|nav(?:bar|igation)?|"
    r"newsletter|notice|popup|promo(?:s|tion|tions)?|related|replies|share|sharing|sidebar|social|sponsor(?:s|ed)?|subscribe|"
    r"toolbar|widget|ads?[_-](?:banner|box|container|slot|unit|wrapper)|(?:comments?|reply|respond)[_-](?:area|form|list|section)|"
    r"comment-respond|disqus_thread|cookies?[_-](?:banner|bar|consent|notice)|(?:newsletter|subscribe)[_-](?:box|form|signup)|"
    r"promo[_-](?:banner|box)|related[_-](?:articles|content|links|posts|stories)|"
    r"(?:share|sharing|social)[_-](?:bar|buttons|icons|links|media|share)|"
    r"(?:main|page|primary|secondary|site|top)[_-](?:footer|menu|nav|navigation|sidebar)|site[_-]header|"
    r"(?:footer|nav|sidebar)[_-](?:links|menu|widgets?))", re.I)
# HTML's rules for omitted end tags. These start tags end an open p.
END_P = frozenset(
    "address article aside blockquote center dd details dialog dir div dl dt fieldset figcaption figure footer form h1 "
    "h2 h3 h4 h5 h6 header hgroup hr li main menu nav ol p pre search section summary table ul".split())
P_SCOPE = frozenset("html body table caption td th button object marquee applet".split())
ITEM_SCOPE = (END_P | P_SCOPE) - frozenset("address div p".split())
CELLS, ROWS = frozenset("td th caption colgroup".split()), frozenset("tr td th caption colgroup".split())
GROUPS = ROWS | frozenset("thead tbody tfoot".split())
TABLE = frozenset(("table",))
# By start tag: the open elements that it ends, and the elements beyond which it ends none.
ENDED = {
    "li": (frozenset(("li",)), ITEM_SCOPE),
    **dict.fromkeys(("dt", "dd"), (frozenset(("dt", "dd")), ITEM_SCOPE)),
    **dict.fromkeys(("td", "th"), (CELLS, TABLE)),
    "tr": (ROWS, TABLE),
    **dict.fromkeys(("thead", "tbody", "tfoot"), (GROUPS, TABLE)),
    "option": (frozenset(("option",)), ITEM_SCOPE),
    "optgroup": (frozenset(("option", "optgroup")), ITEM_SCOPE),
}
NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)
WORD_RANGE, TAG_RANGE = (0.5, 3.0), (-3.0, -0.1)


def _is_around(tag: str, attributes: str, in_main: bool) -> bool:
    if tag in LEFT_OUT or tag == "header" and not in_main:
        return True
    if not attributes or tag in NEVER_AROUND:
        return False
    return any(AROUND.fullmatch(name) for a, b, c in NAMES.findall(attributes) for name in (a or b or c).split())


class _OpenElements:
    """The elements that are open at a place in a page; finding one takes no walk over the others."""

    def __init__(self):
        self.entries: list[tuple[str, int]] = []  # name, number of the part around the article that it starts
        self.depths: dict[str, list[int]] = defaultdict(list)
        self.around: list[int] = []

    def open(self, name: str, around: int = 0) -> None:
        self.depths[name].append(len(self.entries))
        self.entries.append((name, around))
        if around:
            self.around.append(around)

    def close_from(self, depth: int) -> None:
        while len(self.entries) > depth:
            name, around = self.entries.pop()
            self.depths[name].pop()
            if around:
                self.around.pop()

    def last(self, name: str) -> int | None:
        """Depth of the innermost open element of a name."""
        return self.depths[name][-1] if self.depths[name] else None

    def ended_by(self, tag: str) -> int | None:
        """Depth of the outermost open element that a start tag ends, if any."""
        found = []
        for ended, scope in filter(None, (ENDED.get(tag), (frozenset(("p",)), P_SCOPE) if tag in END_P else None)):
            if any(self.depths[name] for name in ended):
                border = max((self.depths[name][-1] for name in scope - ended if self.depths[name]), default=-1)
                for name in ended:
                    found += self.depths[name][bisect_right(self.depths[name], border) :][:1]
        return min(found, default=None)


def read_page(page: str) -> Iterator[tuple[str, str, bool]]:
    """Blocks and tags of a page in order: ("block", text, in_main) and ("tag", name, in_main).

    Text of elements around the article is left out, unless they hold the page's
    only article or main element. So are forms, except those that enclose the main
    part: an article or main element or, on pages without one, most of the
    words. Inline tags do not end a block.
    """
    parts, holding = _read_parts(page)
    parts = [part for part in parts if not part[4] or part[4] in holding]
    words: Counter = Counter()
    with_main = set()
    for kind, value, _, form, _ in parts:
        if kind == "block":
            words[form] += value.count(" ") + 1
        elif value in MAIN:
            with_main.add(form)
    whole = with_main or {form for form, n in words.items() if 2 * n > words.total()}
    for kind, value, in_main, form, _ in parts:
        if not form or form in whole:
            yield kind, value, in_main


def _read_parts(page: str) -> tuple[list[tuple[str, str, bool, int, int]], set[int]]:
    """All parts of a page, and the elements around the article that hold the only main part.

    Each part is what ``read_page`` gives, with the numbers of the form and of the
    innermost element around the article that it lies in (0: none).
    """
    opened = _OpenElements()
    parts: list[tuple[str, str, bool, int, int]] = []
    holding: set[int] = set()
    free_main = False
    text: list[str] = []
    inside = at = forms = form = arounds = 0
    skipped = None  # depth of an inline element that is left out

    def end_block() -> None:
        words = " ".join(html.unescape("".join(text)).split())
        text.clear()
        if words:
            parts.append(("block", words, inside > 0, form, opened.around[-1] if opened.around else 0))

    for m in MARKUP.finditer(page):
        if skipped is None:
            text.append(page[at : m.start()])
        at = m.end()
        tag = (m[3] or "").lower()
        if not tag:
            continue
        if tag in INLINE:
            if m[2]:
                if skipped is not None and opened.last(tag) == skipped == len(opened.entries) - 1:
                    opened.close_from(skipped)
                    skipped = None
            elif tag not in VOID and (skipped is not None or m[4] and _is_around(tag, m[4], True)):
                if skipped is None:
                    skipped = len(opened.entries)
                    opened.open(tag)
            continue
        if skipped is None:
            end_block()
        depth = opened.last(tag) if m[2] else opened.ended_by(tag)
        if depth is not None:
            opened.close_from(depth)
            inside = len(opened.depths["article"]) + len(opened.depths["main"])
            if skipped is not None and skipped >= depth:
                skipped = None
            if not opened.depths["form"]:
                form = 0
        if m[2]:
            continue
        if skipped is None:
            parts.append(("tag", tag, inside > 0, form, opened.around[-1] if opened.around else 0))
        if tag not in VOID:
            left_out = _is_around(tag, m[4], inside > 0)
            arounds += left_out
            opened.open(tag, arounds if left_out else 0)
            if tag in MAIN:
                inside += 1
                free_main |= not opened.around
                holding.update(opened.around)
            if tag == "form" and not form:
                forms += 1
                form = forms
    if skipped is None:
        text.append(page[at:])
        end_block()
    return parts, set() if free_main else holding


def fit_weights(pages: DataFrame, html_col: str, sample: int, sample_chars: int) -> dict[str, float]:
    """Score of a word ("") and of each tag: how much likelier it is inside the main part than outside.

    Learned from at most ``sample`` different pages that mark their main part
    with an article or main element. Words stay positive and tags
    negative within fixed ranges; without such pages a word scores one.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: Counter = Counter()
        for batch in batches:
            for page in text_column(batch.column("text")).to_pylist():
                for kind, value, inside in read_page(page):
                    seen[(value if kind == "tag" else "", inside)] += 1 if kind == "tag" else value.count(" ") + 1
        yield pa.RecordBatch.from_pydict({
            "token": [k[0] for k in seen], "inside": [k[1] for k in seen], "n": list(seen.values())},
            schema=pa.schema([("token", pa.string()), ("inside", pa.bool_()), ("n", pa.int64())]))

    labelled = pages.where(F.col(html_col).rlike("(?i)<(article|main)\\b"))
    counts = distinct_texts(labelled, html_col, sample, sample_chars).select("text").mapInArrow(count, "token string, inside boolean, n long").groupBy("token").agg(
        F.sum(F.when(F.col("inside"), F.col("n")).otherwise(0)).alias("inside"), F.sum("n").alias("n")).collect()
    total = sum(r.n for r in counts)
    inside = sum(r.inside for r in counts)
    weights = {"": 1.0}
    for r in counts:
        odds = math.log((r.inside + 1) / (inside + 2)) - math.log((r.n - r.inside + 1) / (total - inside + 2))
        low, high = TAG_RANGE if r.token else WORD_RANGE
        weights[r.token] = min(high, max(low, odds))
    return weights


def main_text(page: str, weights: dict[str, float]) -> str:
    """The text blocks of the contiguous region with the highest score, joined by spaces."""
    word, other = weights.get("", 1.0), TAG_RANGE[1]
    blocks: list[str] = []
    total, start, best, region = 0.0, 0, 0.0, (0, 0)
    for kind, value, _ in read_page(page):
        if kind == "tag":
            total += weights.get(value, other)
        else:
            total += word * (value.count(" ") + 1)
            blocks.append(value)
            if total > best:
                best, region = total, (start, len(blocks))
        if total <= 0:
            total, start = 0.0, len(blocks)
    return " ".join(blocks[slice(*region)])


def extract_main_text(
    pages: DataFrame, *, id_col: str = "page_id", url_col: str = "url", html_col: str = "html", sample: int = 2000,
    sample_chars: int = 200_000,
) -> DataFrame:
    """Main text of every page: id, URL, ``text`` and ``n_chars`` (its code points).

    A null page counts as empty; a page without readable text has an empty
    text. Rows that repeat an id are read each by itself. ``sample`` bounds the pages that the weights are fitted on, and
    ``sample_chars`` their length.
    """
    weights = fit_weights(pages, html_col, sample, sample_chars)

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, html_col):
                texts = [main_text(page, weights) for page in text_column(part.column(html_col)).to_pylist()]
                yield pa.RecordBatch.from_arrays(
                    [part.column(id_col), part.column(url_col), pa.array(texts, pa.string()),
                     pa.array([len(t) for t in texts], pa.int64())], [id_col, url_col, "text", "n_chars"])

    kind = pages.schema[id_col].dataType.simpleString()
    return pages.select(id_col, url_col, html_col).mapInArrow(
        extract, f"`{id_col}` {kind}, `{url_col}` string, text string, n_chars long")
