"""Main text of web pages by wrapper induction.

Pages of one host come from one template.  A few of them are parsed into trees
and aligned by simple tree matching, the largest order-preserving match of equal
tags.  Nodes that read the same on all of them belong to the template; nodes
whose text varies are slots.  Extraction keeps slots, but not those that hold
menus, adverts, forms or comments, and keeps to the article where a page marks one.
Inside articles, lines that stand in the same place on all pages are template too,
except headings.
"""

from __future__ import annotations

import html
import re
from collections import defaultdict
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tarmac.session import cut_lineage

TOKEN = re.compile(r"""<!--.*?(?:-->|\Z)|<(script|style|noscript|template|svg|iframe)\b.*?(?:</\1\s*>|\Z)|"""
                   r"""<(/?)([a-z][a-z0-9:-]*)((?:[^>"']|"[^"]*"|'[^']*')*+)(?:>|\Z)|<[!?][^>]*(?:>|\Z)""", re.I | re.S)
NAMED = re.compile(r"""\b(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s>]+)""", re.I)
INLINE = frozenset("a abbr b bdi bdo big cite code del dfn em font i img ins kbd label mark q s samp small span strike "
                   "strong sub sup time tt u var wbr br".split())
EMPTY = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Opening one of these ends an open one of the same list.
ENDS = {"p": {"p"}, "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"},
        "th": {"td", "th"}, "option": {"option"}}
HOLDERS = frozenset("ul ol dl table tbody thead select article main section div body".split())
ARTICLE = frozenset(("article", "main"))
AROUND = frozenset("head nav footer aside form button select textarea menu dialog".split())
#: Names of elements around the text; "no-sidebar" or "has-banner" tell of the page, not of the element.
AROUND_NAMES = re.compile(r"(?:^|[\s_-])(?<!\bno[_-])(?<!\bhas[_-])(?<!\bwith[_-])(?<!\bwithout[_-])(?:ads?|advert\w*|sponsor\w*|promo\w*|banner|menu|nav\w*|sidebar|footer|cookies?|consent|"
                          r"notice|popup|modal|newsletter|subscribe|share|social|comments?|respond|related|breadcrumbs?|"
                          r"login|search)(?:$|[\s_-])", re.I)
#: Names of parts of an article's element that are not the article; each must be one whole name.
PART_NAMES = re.compile(r"(?<!\S)(?:ads?|advert\w*|ad-\w+|sponsor\w*|promo\w*|(?:\w+-)?comments?(?:-(?:list|body|section|area|form|thread|content))?|respond|disqus\w*|"
                        r"(?:related|recommended|more)-(?:posts?|articles?|stories|news|links)|newsletter\S*|cookies?(?:-\w+)?|popup|modal|"
                        r"social(?:-\w+)?|share(?:-\w+)?|sharing|subscribe\S*|sidebar|breadcrumbs?)(?!\S)", re.I)
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
#: Elements nested deeper, or with more parts, are aligned by their text only.
DEEPEST, MOST_PARTS = 50, 500
PAGES_PER_HOST = 8
#: Marks template lines that stand inside articles; no text starts with it.
INSIDE = "\t"
#: What a matched pair of elements weighs in an alignment, against 1 for a text that both have.
PAIR = 1 << 16
#: Templates up to this size in all are broadcast; larger ones are joined by host.
BROADCAST_BYTES = 8 << 20


@dataclass
class Node:
    tag: str
    names: str = ""
    children: list[Node | str] = field(default_factory=list)
    #: How many articles are somewhere inside, comments not counted.
    articles: int = 0
    #: True if all of the page's articles are inside.
    holds: bool = False


def parse(page: str) -> Node:
    """The page's elements as a tree, whatever is missing or left open; scripts, styles and markup notes are left out."""
    root = Node("")
    stack, at, links = [root], 0, []
    for m in TOKEN.finditer(page):
        if m.start() > at:
            stack[-1].children.append(page[at:m.start()])
        at = m.end()
        tag = (m.group(3) or "").lower()
        if not tag:
            continue
        if m.group(2):
            for i in range(len(stack) - 1, 0, -1):
                if stack[i].tag == tag:
                    del stack[i:]
                    break
                if tag in INLINE and stack[i].tag not in INLINE:
                    break
            continue
        ends = {"p"} if tag in ENDS and tag != "p" or tag not in INLINE and tag not in ENDS else ENDS.get(tag, set())
        ends = ends | ENDS.get(tag, set())
        for i in range(len(stack) - 1, 0, -1) if ends else ():
            if stack[i].tag in ends:
                del stack[i:]
                break
            if stack[i].tag in HOLDERS:
                break
        node = Node(tag, " ".join(x.strip("\"'") for x in NAMED.findall(m.group(4))))
        stack[-1].children.append(node)
        links.append((stack[-1], node))
        if tag not in EMPTY and not m.group(4).endswith("/"):
            stack.append(node)
    stack[-1].children.append(page[at:])
    for around, node in reversed(links):
        around.articles += node.articles + is_article(node)
    for _, node in links:
        node.holds = 0 < node.articles == root.articles
    return root


def is_article(node: Node) -> bool:
    return node.tag in ARTICLE and not PART_NAMES.search(node.names)


def clean(parts: list[str]) -> str:
    return " ".join(html.unescape("".join(parts)).split())


def blocks(node: Node, keep=lambda node, inside: True, inside: bool = False) -> list[tuple[Node, str]]:
    """(element, text) of each block in page order; elements that `keep` refuses are skipped with all they hold."""
    found, parts = [], []

    def flush(owner: Node) -> None:
        text = clean(parts)
        parts.clear()
        if text:
            found.append((owner, text))

    stack = [(node, iter(node.children), node, inside)]
    while stack:
        current, rest, owner, within = stack[-1]
        child = next(rest, None)
        if child is None:
            stack.pop()
            if current.tag not in INLINE:
                flush(owner)
        elif isinstance(child, str):
            parts.append(child)
        elif child.tag in EMPTY:
            parts.append(" ")
        elif keep(child, within):
            if child.tag not in INLINE:
                flush(owner)
            stack.append((child, iter(child.children), child if child.tag not in INLINE else owner,
                          within or child.tag in ARTICLE))
    return found


def wanted(node: Node, inside: bool) -> bool:
    """False for elements that hold no article text; a header counts as part of the article inside one.

    Outside of articles any name that tells of surroundings counts, but not on the
    page's root, its body or what holds all of its articles; inside, only names of
    parts such as comments and adverts do.
    """
    if node.tag in AROUND or node.tag == "header" and not inside:
        return False
    if inside or node.tag in ARTICLE:
        return not PART_NAMES.search(node.names)
    return node.holds or node.tag in ("html", "body") or not AROUND_NAMES.search(node.names)


def _running(node: Node) -> str:
    """An inline element's text as it runs on in its block."""
    parts, stack = [], [node]
    while stack:
        x = stack.pop()
        if isinstance(x, str):
            parts.append(x)
        elif x.tag in EMPTY:
            parts.append(" ")
        else:
            stack += reversed(x.children)
    return "".join(parts)


def _folded(node: Node, depth: int = 0) -> Node:
    """A copy for matching: blocks only, neighbours of one kind as one, text gathered in the block that shows it."""
    out, own = Node(node.tag, node.names), []
    if depth == DEEPEST or sum(isinstance(c, Node) and c.tag not in INLINE for c in node.children) > MOST_PARTS:
        out.text = "\n".join(t for _, t in blocks(node))  # type: ignore[attr-defined]
        return out
    for child in node.children:
        if isinstance(child, str):
            own.append(child)
        elif child.tag in INLINE or child.tag in EMPTY:
            own.append(_running(child))
        else:
            new = _folded(child, depth + 1)
            last = out.children[-1] if out.children else None
            if last is not None and (last.tag, last.names) == (new.tag, new.names):
                last.more.append(new.text)  # type: ignore[attr-defined]
            else:
                new.more = [new.text]  # type: ignore[attr-defined]
                out.children.append(new)
    for child in out.children:
        child.text = "\n".join(child.more)  # type: ignore[attr-defined]
    out.text = clean(own)  # type: ignore[attr-defined]
    return out


def _lines(node: Node) -> set[str]:
    return set(node.text.split("\n")) - {""}  # type: ignore[attr-defined]


def align(a: Node, b: Node) -> tuple[int, list[tuple[Node, Node]]]:
    """Simple tree matching: weight of the largest match that keeps order and ancestry, and its pairs.

    Among matches of one size, that with the most pairs that share a line of text is taken.
    """
    if (a.tag, a.names) != (b.tag, b.names):
        return 0, []
    n, m = len(a.children), len(b.children)
    weight, inner = np.zeros((n, m), int), {}
    alike, shown = defaultdict(list), defaultdict(list)
    for j, y in enumerate(b.children):
        alike[y.tag, y.names].append(j)
        for line in _lines(y):
            shown[line].append(j)
    for i, x in enumerate(a.children):
        same = alike[x.tag, x.names]
        weight[i, same] = PAIR
        for line in _lines(x):
            weight[i, [j for j in shown[line] if weight[i, j]]] = PAIR + 1
        if x.children:
            for j in same:
                if b.children[j].children:
                    inner[i, j] = align(x, b.children[j])
                    weight[i, j] = inner[i, j][0]
    best = np.zeros((n + 1, m + 1), int)
    for i in range(n):
        best[i + 1, 1:] = np.maximum.accumulate(np.maximum(best[i, 1:], best[i, :-1] + weight[i]))
    pairs, i, j = [(a, b)], n, m
    while i and j:
        if best[i, j] == best[i - 1, j]:
            i -= 1
        elif best[i, j] == best[i, j - 1]:
            j -= 1
        else:
            i, j = i - 1, j - 1
            pairs += inner[i, j][1] if (i, j) in inner else [(a.children[i], b.children[j])]
    return int(best[n, m]) + PAIR + (not _lines(a).isdisjoint(_lines(b))), pairs


def induce(pages: list[str]) -> list[str]:
    """Texts that a host's template puts on every page: those of nodes that read alike wherever they are aligned.

    Copies of a page count once, and it takes three different pages to tell
    template from content.  Inside articles, where paragraphs are aligned as one,
    single lines count, marked with INSIDE; articles that agree in half of their
    text or more are versions of one text, and nothing in them is template.
    """
    trees = {t.text_key: t for t in map(_keyed, dict.fromkeys(pages))}
    trees = list(trees.values())
    if len(trees) < 3:
        return []
    first, same = trees[0], None
    for other in trees[1:]:
        alike = set()
        for a, b in align(first, other)[1]:
            alike |= {(id(a), line) for line in _lines(a) & _lines(b)}
            if a.text and a.text == b.text:
                alike.add((id(a), None))
        same = alike if same is None else same & alike
    found, inner, stack = [], set(), [(first, False)]
    while stack:
        node, inside = stack.pop()
        inside = inside or node.tag in ARTICLE
        stack += [(c, inside) for c in node.children]
        if inside:
            inner |= {line for line in _lines(node) if (id(node), line) in same}
        elif (id(node), None) in same:
            found += node.text.split("\n")
    if 2 * sum(map(len, inner)) < max(len(t.text_key) for t in trees):
        found += [INSIDE + line for line in inner]
    return sorted(set(found))


def _keyed(page: str) -> Node:
    tree = parse(page)
    folded = _folded(tree)
    folded.text_key = "\n".join(main_blocks(tree))  # type: ignore[attr-defined]
    return folded


def main_blocks(root: Node, template: frozenset[str] = frozenset()) -> list[str]:
    """Texts of the blocks in a page's articles, or of all wanted ones where it marks no article, without the template's."""
    marked = []
    stack = [root]
    while stack:
        node = stack.pop()
        if node.tag in ARTICLE:
            marked += [node] if is_article(node) else []
        elif not node.tag or wanted(node, False):
            stack += [c for c in reversed(node.children) if isinstance(c, Node)]
    if marked:
        return [t for node in marked for block, t in blocks(node, wanted, True) if block.tag in HEADINGS or INSIDE + t not in template]
    return [t for _, t in blocks(root, wanted) if t not in template]


def extract(page: str | None, template: frozenset[str] = frozenset()) -> str:
    """The page's main text, one line for each block."""
    return "\n".join(main_blocks(parse(page or ""), template))


def host(url) -> F.Column:
    return F.coalesce(F.lower(F.regexp_extract(url, r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]+)", 1)), F.lit(""))


def extract_pages(df: DataFrame, key: str = "page_id", url: str = "url", page: str = "html") -> DataFrame:
    """Every row's key, url and main text; NULL and empty pages have an empty text.

    A host's template is learned from PAGES_PER_HOST pages, chosen by a hash of
    their keys; rows without a host share one template.  Repeated rows stay.
    """
    rows = df.select(F.col(key).alias("key"), F.col(url).cast("string").alias("url"),
                     F.coalesce(F.col(page).cast("string"), F.lit("")).alias("page"), host(F.col(url)).alias("host"))
    order = Window.partitionBy("host").orderBy(F.xxhash64("key"), "key")
    chosen = rows.select("host", "key").withColumn("n", F.row_number().over(order)).where(F.col("n") <= PAGES_PER_HOST)

    def learn(group: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame({"host": [group["host"].iloc[0]],
                             "template": ["\n".join(induce(sorted(set(group["page"]))[:2 * PAGES_PER_HOST]))]})

    sample = rows.join(chosen.select("host", "key"), ["host", "key"], "left_semi").select("host", "page")
    templates = cut_lineage(sample.groupBy("host").applyInPandas(learn, "host string, template string"))
    size = templates.agg(F.sum(F.length("template") + F.length("host") + 32)).first()[0] or 0

    def read(template: pd.Series, pages: pd.Series) -> pd.Series:
        return pd.Series([extract(p, frozenset(t.split("\n")) if t else frozenset()) for t, p in zip(template, pages)],
                         dtype=object)

    known = rows.join(F.broadcast(templates) if size <= BROADCAST_BYTES else templates, "host", "left")
    text = F.pandas_udf(read, "string")(F.coalesce("template", F.lit("")), "page")
    return known.select(F.col("key").alias(key), F.col("url").alias(url), text.alias("text"))
