"""The main text of web pages, by two passes of rules over their blocks.

The first pass decides every block it can: by its share of linked text, its length and its
share of stop words, of which blocks inside an article element need fewer. What lies in
menus, footers and other side elements is left out. The second pass decides the others by the
blocks around them: a short block takes the label of the nearest decided one.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html import unescape

from pyspark.sql import DataFrame

from seqtab.llm.batches import map_slices

# A tag, a comment or declaration, or an element whose content is raw text up to its end tag.
_MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)|<[!?][^>]*>?"
    r"|<(script|style|noscript|textarea|title|iframe)(?=[\s/>]).*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-z][^\s/>]*)((?:\"[^\"]*\"|'[^']*'|[^>\"'])*)>?", re.S | re.I)
# Elements with markup inside that is not text either; those that cannot contain themselves.
_HIDDEN, _FLAT = frozenset("button object select svg template".split()), frozenset(("button", "select"))
# Elements inside a line of text; all others end a block.
_INLINE = frozenset("a abbr acronym b bdi bdo big br cite code data del dfn em font i img input ins kbd label mark "
                    "q rp rt ruby s samp small span strike strong sub sup time tt u var wbr".split())
_CONTAINERS = frozenset("article aside details dialog div dl fieldset figure footer form header main menu nav ol "
                        "section table ul".split())
# Elements, and class, id and role names, that mark what is not the article. A name counts as a
# whole: "site-footer" and "sidebar-left" do, "has-sidebar" does not.
_ARTICLE = frozenset(("article", "main"))
_OUTSIDE = frozenset("aside dialog footer header menu nav".split())
_NAMES = re.compile(r"""(?<![^\s"'])(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
_SIDE = (r"(?:ads?|advert[a-z]*|banner|breadcrumbs?|comments?|complementary|consent|contentinfo|cookies?|copyright|dialog|"
         r"disclaimer|discussion|footer|header|legal|login|menu|modal|nav|navbar|navigation|newsletter|notices?|pager|"
         r"pagination|popup|promo[a-z]*|related|replies|reply|search|share|sharing|sidebar|signup|social|sponsor[a-z]*|"
         r"subscribe|toolbar|widget)\d*")
_BEFORE = r"(?:blog|bottom|box|desktop|global|js|left|main|mobile|page|post|primary|right|secondary|site|sticky|top|user|wp)"
_AFTER = (r"(?:\d+|area|articles|bar|block|body|bottom|box|buttons|col|column|content|form|icons|inner|items?|left|links|list|"
          r"main|media|posts?|primary|right|secondary|section|slot|stories|text|thread|top|unit)")
_OUTSIDE_NAME = re.compile(rf"(?!(?:page|post)[-_]header)(?:{_BEFORE}[-_]+)*{_SIDE}(?:[-_]+(?:{_SIDE}|{_AFTER}))*", re.I)
_STOP_WORDS = frozenset(
    "a an and are as at be been but by for from had has have he her his in is it its not of on or she that the their "
    "there they this to was we were which will with you "
    "au aux avec ce ces dans de des du elle en est et il ils la le les leur lui mais ne nous on ou par pas pour que qui "
    "sa se ses son sont sur un une vous "
    "aber als am auch auf aus bei das dem den der des die durch ein eine einem einen einer er es für hat ich im ist mit "
    "nach nicht oder sich sie sind über um und von vor war werden wie wird zu zum zur "
    "al como con del el ella entre era es esta este fue ha la las lo los más muy no o para pero por porque se ser sin su "
    "sus también una uno y ya".split())
_WORD = re.compile(r"[^\W\d_]+")
# Characters of a short and of a long block; shares of stop words and of linked characters.
SHORT, LONG = 70, 200
FEW_STOPS, MANY_STOPS, MANY_LINKS = 0.15, 0.30, 0.35


def _named_outside(attributes: str) -> bool:
    return any(_OUTSIDE_NAME.fullmatch(name) for found in _NAMES.findall(attributes) for name in "".join(found).split())


def _visible(html: str) -> Iterator[tuple[re.Match, int]]:
    """The page's tags and where the text after each goes on: behind the end tag of a hidden element.

    A hidden element without an end tag hides nothing.
    """
    tags = list(_MARKUP.finditer(html))
    ends: dict[int, int] = {}
    started: dict[str, list[int]] = {name: [] for name in _HIDDEN}
    for i, tag in enumerate(tags):
        if tag[3] is None or (name := tag[3].lower()) not in _HIDDEN:
            continue
        if tag[2]:
            if started[name]:
                ends[started[name].pop()] = i
        elif not (name == "svg" and tag[4].endswith("/")):
            if name in _FLAT:
                started[name].clear()
            started[name].append(i)
    i = 0
    while i < len(tags):
        last = ends.get(i, i)
        yield tags[i], tags[last].end()
        i = last + 1


def blocks(html: str) -> list[tuple[str, float, bool | None]]:
    """The page's blocks: text, linked share, and whether markup puts them in an article (None: it does not say).

    Forms, and articles within side elements, belong to the page's text only if they hold
    more of it than all the rest: then they wrap the page.
    """
    found, wrapped, text, linked, links, at = [], [], [], 0, 0, 0
    # Name, whether inside an article, and whether in a possible wrapper.
    open_: list[tuple[str, bool | None, bool]] = []

    def close() -> None:
        nonlocal linked
        raw = "".join(text)
        if line := " ".join(unescape(raw).split()):
            found.append((line, linked / max(len(raw), 1), open_[-1][1] if open_ else None))
            wrapped.append(bool(open_) and open_[-1][2])
        text.clear()
        linked = 0

    for tag, hidden in _visible(html):
        text.append(html[at : tag.start()])
        linked += (tag.start() - at) * (links > 0)
        at = hidden
        if tag[3] is None or tag[3].lower() in _HIDDEN:
            continue
        name, ends = tag[3].lower(), bool(tag[2])
        if name == "a":
            links = 0 if ends else 1
        if name == "br":
            text.append(" ")
        if name in _INLINE:
            continue
        close()
        links = 0
        if name in _CONTAINERS:
            if not ends:
                _, inside, wraps = open_[-1] if open_ else ("", None, False)
                # A header inside the article holds its title.
                if name in _OUTSIDE and not (name == "header" and inside) or _named_outside(tag[4]):
                    inside = False
                elif name in _ARTICLE and not (inside is False and any(n in _ARTICLE for n, *_ in open_)):
                    inside, wraps = True, wraps or inside is False
                open_.append((name, inside, wraps or name == "form"))
            elif any(name == n for n, *_ in open_):
                while open_.pop()[0] != name:
                    pass
    text.append(html[at:])
    close()
    size = [0, 0]
    for (line, share, inside), wraps in zip(found, wrapped):
        size[wraps] += len(line) * (inside is not False and share <= MANY_LINKS)
    if size[True] <= size[False]:
        found = [(line, share, False if wraps else inside) for (line, share, inside), wraps in zip(found, wrapped)]
    return found


def _nearest(labels: list[bool | None]) -> list[tuple[tuple[int, bool], ...]]:
    """For each block the distance and label of the nearest decided one before and after."""
    sides = []
    for order in (range(len(labels)), range(len(labels) - 1, -1, -1)):
        distance, last = len(labels) + 1, False
        side = [(distance, last)] * len(labels)
        for i in order:
            distance, last = (0, labels[i]) if labels[i] is not None else (distance + 1, last)
            side[i] = distance, last
        sides.append(side)
    return list(zip(*sides))


def main_text(html: str | None) -> str:
    """The article's blocks in page order, one per line; empty if there is none.

    Where markup would leave nothing of the page, the blocks are judged by their text alone.
    """
    page = blocks(html or "")
    return _article(page) or _article([(line, linked, None) for line, linked, _ in page])


def _article(page: list[tuple[str, float, bool | None]]) -> str:
    labels: list[bool | None] = []
    # Open blocks other than short ones: they are kept beside kept text.
    likely: list[int] = []
    for i, (line, linked, inside) in enumerate(page):
        words = _WORD.findall(line.lower())
        stops = sum(w in _STOP_WORDS for w in words) / max(len(words), 1)
        short = len(line) < SHORT
        label: bool | None = None
        if inside is False or linked > MANY_LINKS and not inside:
            label = False
        elif inside and stops >= FEW_STOPS / 2 and linked <= MANY_LINKS:
            label = True
        elif not short and (stops >= MANY_STOPS or len(line) >= LONG and stops >= FEW_STOPS):
            label = True
        elif not short and (inside or stops >= FEW_STOPS):
            likely.append(i)
        elif not short:
            label = False
        labels.append(label)

    def around() -> list[tuple[tuple[int, bool], ...]]:
        # What surrounds an article says nothing about the blocks inside it.
        own = _nearest([label if inside else None for label, (_, _, inside) in zip(labels, page)])
        return [a if inside else b for a, b, (_, _, inside) in zip(own, _nearest(labels), page)]

    # Where there is more likely than sure text, as in other languages, it is the article.
    sure = sum(len(line) for (line, _, _), label in zip(page, labels) if label)
    alone = sum(len(page[i][0]) for i in likely) > sure
    near = around()
    for i in likely:
        labels[i] = alone or any(keep for _, keep in near[i])
    if not any(labels):
        labels = [label is None and bool(inside) for label, (_, _, inside) in zip(labels, page)]
    # Between equally near neighbours the later one decides: headings precede their text.
    return "\n".join(line for (line, _, _), (before, after) in zip(page, around())
                     if (after if after[0] <= before[0] else before)[1])


def extract_main_text(pages: DataFrame) -> DataFrame:
    """page_id, url, text and n_chars (code points) of every page's whole html.

    Character references are decoded, white space inside a block becomes one space. A page
    that is null, empty or has no article gives an empty text. One row per input row; other
    columns are ignored.
    """
    def make():
        def apply(rows):
            texts = [main_text(html) for html in rows.column(2).to_pylist()]
            return [rows.column(0), rows.column(1), texts, [len(t) for t in texts]]
        return apply

    return map_slices(pages.select("page_id", "url", "html"), "page_id long, url string, text string, n_chars long", make)
