"""Main text of web pages by scoring their element trees.

Every block of text earns points for its length and its commas.  It passes them to the
elements around it, half as many with every step, and an element's score falls with the
share of its text that lies in links.  The best container is the core of the article; headings,
paragraphs and other text around it belong to it, lists of links don't.  Parts whose tag
says that they aren't article text earn nothing and are left out.  So are parts whose class
says so, unless the article is in them: ``layout has-sidebar`` names the frame of a page, not
its sidebar.  Within an article the whole name must say so: ``share-buttons`` does, but
``share-price`` doesn't.

Sizes and points are summed from the innermost elements outwards, so time grows with the
length of a page and not with how deep its elements are nested.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Callable, Iterator, Set
from html.parser import HTMLParser

from pyspark.sql import DataFrame, SparkSession

from daily_events.llm.work import map_rows, read_table

#: Elements that have no end tag.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that stand within a line of text.
INLINE = frozenset(
    "a abbr b bdi bdo big cite code data del dfn em font i img ins kbd mark q s samp small span strike strong sub sup "
    "time tt u var wbr br".split()
)
#: Elements that never hold article text.
UNSEEN = frozenset(
    "head title script style noscript template iframe object svg math canvas audio video nav footer aside menu dialog "
    "button select option textarea label datalist".split()
)
#: Words in a class, id or role that mark parts around an article.
ASIDE = frozenset(
    "ad ads advert advertisement advertisements adverts banner breadcrumb breadcrumbs comment comments consent cookie "
    "cookies disclaimer discussion disqus footer gdpr login masthead menu modal nav navbar navigation newsletter notice "
    "notices overlay pager pagination popup promo promoted promotion recommended related replies share sharing sidebar "
    "signup social sponsor sponsored subscribe toolbar widget".split()
)
#: Those of them that name parts whose text can well be longer than the article's.
LENGTHY = frozenset(
    "comment comments consent cookie cookies disclaimer discussion disqus gdpr notice notices promo promoted promotion "
    "recommended related replies sponsor sponsored".split()
)
#: How much more text than the rest of the page such a part must hold to be taken for a frame.
LENGTHY_SHARE = 20
#: Words that add nothing to such a name.
NEUTRAL = frozenset(
    "area article articles bar block body bottom box btn button buttons container content entry form group header "
    "icon icons inline inner item items left link links list module outer page panel placeholder post posts right row "
    "section site slot stories story text title top unit wrap wrapper".split()
)
#: A name with one of these words says what an element has around or in it, not what it is.
STATES = frozenset("has no with without".split())
#: Start tags that end an open paragraph, and items that end an open item of their kind.
ITEMS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}}
ARTICLE = frozenset({"article", "main"})
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
#: Share of linked text from which a part beside the article is a list of links.
MOST_LINKED = 0.5


class Element:
    __slots__ = (
        "tag", "parent", "parts", "left_out", "score", "own", "length", "linked", "marks", "in_link", "in_article", "beneath", "plain", "told"
    )

    def __init__(self, tag: str, parent: Element | None, left_out: bool):
        self.tag, self.parent, self.left_out = tag, parent, left_out
        self.parts: list[Element | str] = []
        self.score, self.own, self.length, self.linked = 0.0, 0, 0, 0
        self.marks: set[str] = set()
        self.in_link = tag == "a" or (parent is not None and parent.in_link)
        self.in_article = parent is not None and parent.in_article
        self.beneath = parent is not None and (parent.beneath or parent.tag in ARTICLE)
        self.plain, self.told = 0, 0  # text outside links, and what of it stands in article elements

    def above(self) -> Iterator[Element]:
        element = self.parent
        while element:
            yield element
            element = element.parent


class PageTree(HTMLParser):
    """The elements of a page, with missing end tags filled in."""

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self.root = self.open = Element("html", None, False)
        self.opened: Counter[str] = Counter()
        self.feed(html)
        self.close()
        _leave_out_marked(self.root)

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in ("html", "body"):
            return
        if tag not in INLINE:
            self._end({"p"} | ITEMS.get(tag, set()), within=True)
        if tag in VOID:
            self.open.parts.append(" ")
            return
        names = [set(re.split(r"[^a-z]+", n)) for k, v in attrs if k in ("class", "id", "role") and v for n in v.lower().split()]
        names = [words - {""} for words in names if not words & STATES]
        if self.open.in_article:
            names = [words for words in names if words <= ASIDE | NEUTRAL]
        named = {w for words in names for w in words}
        out = self.open.left_out or tag in UNSEEN
        in_page = not self.open.beneath and self.open.tag not in ARTICLE
        heads_page = not out and in_page and (tag == "header" or "header" in named)
        element = Element(tag, self.open, out or (heads_page and tag == "header"))
        if tag not in ARTICLE:
            element.marks = named & ASIDE | ({"header"} if heads_page else set())
        elif tag == "main" or not named & LENGTHY:
            element.in_article = True
        self.open.parts.append(element)
        self.open = element
        self.opened[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        self._end({tag}, within=tag in INLINE or tag == "p")

    def _end(self, tags: set[str], within: bool) -> None:
        """Close the innermost open element of ``tags``; ``within`` a block, not beyond it."""
        if not any(self.opened[tag] for tag in tags):
            return
        ended: list[str] = []
        element = self.open
        while element.tag not in tags:
            if within and element.tag not in INLINE:
                return
            ended.append(element.tag)
            element = element.parent
        self.opened.subtract([*ended, element.tag])
        self.open = element.parent

    def handle_data(self, data: str) -> None:
        if self.open.left_out or not data:
            return
        self.open.parts.append(data)
        size = len(data.strip())
        self.open.own += size


def _measure(root: Element) -> None:
    """Sum up how much text each element holds, and how much of it lies in links."""
    order = list(_elements(root))
    for element in order:
        element.length, element.linked = element.own, 0
        element.plain = 0 if element.in_link else element.own
        element.told = element.plain if element.in_article else 0
    for element in reversed(order):
        if element.tag == "a":
            element.linked = element.length
        if element.parent:
            element.parent.length += element.length
            element.parent.linked += element.linked
            element.parent.plain += element.plain
            element.parent.told += element.told


def _marked(element: Element) -> list[Element]:
    """The outermost marked elements within ``element``."""
    stack, out = [element], []
    while stack:
        for part in stack.pop().parts:
            if isinstance(part, Element) and not part.left_out:
                (out if part.marks else stack).append(part)
    return out


def _leave_out_marked(root: Element) -> None:
    """Leave out the marked elements, but not those that frame the article.

    A frame holds more text than all that isn't marked.  On pages with article elements
    only the text in those counts.
    """
    _measure(root)
    size = (lambda e: e.told) if root.told else (lambda e: e.plain)
    around = _marked(root)
    rest = size(root) - sum(map(size, around))
    while frames := [e for e in around if size(e) > rest * (LENGTHY_SHARE if e.marks & LENGTHY else 1)]:
        frame = max(frames, key=lambda e: (not e.marks & LENGTHY, size(e)))
        within = _marked(frame)
        frame.marks = set()
        rest += size(frame) - sum(map(size, within))
        around = [e for e in around if e is not frame] + within
    for element in around:
        element.left_out = True
    _measure(root)


def _texts(element: Element, inside: list[str], out: list[str]) -> None:
    """Append the blocks under ``element`` to ``out``; ``inside`` gathers the block being read."""
    stack: list[tuple[Element, Iterator]] = [(element, iter(element.parts))]
    while stack:
        now, parts = stack[-1]
        part = next(parts, None)
        if isinstance(part, str):
            inside.append(part)
            continue
        if part is not None and part.left_out:
            continue
        if (part or now).tag not in INLINE:  # a block starts or ends here
            if text := " ".join("".join(inside).split()):
                out.append(text)
            inside.clear()
        if part is None:
            stack.pop()
        else:
            stack.append((part, iter(part.parts)))


def _plain(element: Element) -> list[str]:
    out: list[str] = []
    _texts(element, [], out)
    return out


def _own_text(element: Element) -> str:
    """Text that stands in a block itself and not in a block within it."""
    stack, out = [element], []
    while stack:
        for part in stack.pop().parts:
            if isinstance(part, str):
                out.append(part)
            elif part.tag in INLINE and not part.left_out:
                stack.append(part)
    return "".join(out)


def _elements(root: Element) -> Iterator[Element]:
    stack = [root]
    while stack:
        element = stack.pop()
        if not element.left_out:
            yield element
            stack.extend(p for p in element.parts if isinstance(p, Element))


def _density(element: Element) -> float:
    return element.linked / element.length if element.length else 0.0


def main_text(html: str | None) -> str:
    """The page's article: its blocks in page order, parted by an empty line."""
    root = PageTree(html or "").root
    for element in reversed(list(_elements(root))):
        if element is root:
            continue
        text = "" if element.tag in INLINE else _own_text(element).strip()
        points = 1 + text.count(",") + min(len(text) / 100, 3) if text else 0
        element.parent.score += points + element.score / 2
    if not root.length:
        return ""
    scored = [e for e in _elements(root) if e.tag not in INLINE and e.tag != "p" and e.score > 0]
    best = max(scored, key=lambda e: e.score * (1 - _density(e)), default=root)
    if best.tag in ARTICLE or best.beneath:
        # Article elements hold the whole article, which may go on in a further one.
        outermost = [e for e in _elements(root) if e.tag in ARTICLE and not e.beneath]
        around = {best, *best.above()}
        told = [e for e in reversed(outermost) if e in around or _density(e) < MOST_LINKED]
        return "\n\n".join(block for e in told for block in _without_forms(e))
    if best.parent is None:
        return "\n\n".join(_without_forms(best))
    container, inner = best, best
    for above in best.above():
        if any(_belongs(part) for part in above.parts if part is not inner):
            container = above
        inner = above
    path = {best, *best.above()}
    for element in path - {best}:
        flows = any(isinstance(part, str) and part.strip() for part in element.parts)
        for part in element.parts:
            if isinstance(part, Element) and part not in path and part.tag not in HEADINGS:
                part.left_out |= _density(part) >= MOST_LINKED and not (flows and part.tag in INLINE)
    return "\n\n".join(_without_forms(container, path))


def _belongs(part: Element | str) -> bool:
    """Whether a part beside the article's core shows that the article goes on there."""
    if isinstance(part, str):
        return bool(part.strip())
    if part.left_out or part.tag == "form" or not part.length:
        return False
    return part.tag in HEADINGS or _density(part) < MOST_LINKED


def _without_forms(container: Element, path: Set[Element] = frozenset()) -> list[str]:
    """The blocks of ``container`` without its forms, but for those on the ``path`` to the article."""
    for element in _elements(container):
        for part in element.parts:
            if isinstance(part, Element) and part.tag == "form" and part not in path:
                part.left_out = True
    return _plain(container)


EXTRACTED = "page_id long, url string, text string, n_chars long"


def extracted_texts(pages: DataFrame) -> DataFrame:
    """The main text of every row of ``pages`` (page_id, url, html).

    Returns page_id, url, text and n_chars (its code points).  White space inside a
    block becomes one space.  Pages without html or text give an empty text.
    """

    def start() -> Callable[..., tuple]:
        def per_row(page_id: int | None, url: str | None, html: str | None) -> tuple:
            text = main_text(html)
            return page_id, url, text, len(text)

        return per_row

    return map_rows(pages.selectExpr("cast(page_id AS long) page_id", "url", "html"), start, EXTRACTED)


def page_texts(spark: SparkSession, tables: str) -> DataFrame:
    """The main text of every page."""
    return extracted_texts(read_table(spark, tables, "pages"))
