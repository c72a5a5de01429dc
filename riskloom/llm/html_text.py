"""Extract the main text of web pages by scoring their DOM trees.

Each paragraph is scored on its length and comma count, and the score propagates to its ancestors.
Container scores are discounted by link density, and the top-scoring container is kept along with
siblings that have similar content. Pages are processed independently, so no shuffle is needed.
"""

import re
from collections import defaultdict
from dataclasses import dataclass
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_PARAGRAPH_TAGS = set(
    "address caption dd dt figcaption h1 h2 h3 h4 h5 h6 li p pre summary th".split()
)
# Block elements treated as body text regardless of length.
_PROSE_TAGS = _PARAGRAPH_TAGS | set("blockquote dl figure ol table ul".split())
_BLOCK_TAGS = _PROSE_TAGS | set(
    """article aside body br center details dialog div fieldset footer form header hgroup hr html
    main menu nav section tbody td tfoot thead tr""".split()
)
# Start tags mapped to the open elements they implicitly close, in addition to <p>.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}
_NON_CONTENT_TAGS = set(
    """aside audio button canvas dialog footer iframe menu nav noscript object script select style
    svg template textarea title video""".split()
)
# Keywords in a tag, class, id or role that identify the article, reader comments and boilerplate.
_ARTICLE_KEYWORDS = set("article content entry main post story".split())
_COMMENT_KEYWORDS = set(
    "comment commentlist comments discussion disqus replies reply".split()
)
_BOILERPLATE_KEYWORDS = set(
    """ad ads adsbygoogle advert advertisement adverts alert banner breadcrumb breadcrumbs
    complementary consent contentinfo cookie cookies dialog foot footer form gdpr header masthead
    menu modal nav navbar navigation newsletter notice pager pagination popup promo related share
    sharing side sidebar social sponsor sponsored subscribe toolbar topbar widget""".split()
)
_NAME_TOKEN_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
# Modifiers such as "has-comments" describe what a wrapper contains, not its role, so they are ignored.
_MODIFIER_PATTERN = re.compile(r"\b(?:has|no|with|without)[-_]\S+")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)

# Fraction of a paragraph's points added to its container and each successive ancestor.
_ANCESTOR_WEIGHTS = (1, 1 / 2, 1 / 6, 1 / 9, 1 / 12)
_ARTICLE_BONUS = 25
_SIBLING_SCORE_RATIO = 0.2
_PROSE_LINK_DENSITY = 0.5
_MENU_LINK_DENSITY = 0.8


def extract_text(pages: DataFrame) -> DataFrame:
    """Add a ``text`` column by applying ``extract_main_text`` to each row's ``html``."""

    @F.arrow_udf("string")
    def extract(html: pa.Array) -> pa.Array:
        return pa.array((extract_main_text(page.as_py()) for page in html), pa.string())

    return pages.withColumn("text", extract("html"))


def extract_main_text(html: str | None) -> str:
    """Return a page's article text in document order, one block per line, with whitespace collapsed.

    Handles malformed and arbitrarily nested markup. Returns an empty string if the page is null,
    empty or all boilerplate. Ties between containers are broken by document order.
    """
    page = _ParsedPage()
    page.feed(html or "")
    page.close()
    _mark_boilerplate(page.elements)
    blocks = [
        runs
        for block in page.blocks
        if (
            runs := [
                (element, text) for element, text in block if not element.is_furniture
            ]
        )
    ]
    texts = [" ".join("".join(text for _, text in runs).split()) for runs in blocks]
    paragraphs = [(runs[0][0].block, text) for runs, text in zip(blocks, texts) if text]
    if not paragraphs:
        return ""
    _score_elements(page.elements, paragraphs)
    _mark_article(page.elements)
    return "\n".join(text for element, text in paragraphs if element.is_kept)


@dataclass(eq=False)
class _Element:
    tag: str
    parent: "_Element | None" = None
    block: "_Element | None" = None
    article: "_Element | None" = None
    is_link: bool = False
    is_furniture: bool = False
    is_suspect: bool = False
    is_favoured: bool = False
    holds_headline: bool = False
    is_kept: bool = False
    own_chars: int = 0
    chars: int = 0
    link_chars: int = 0
    points: float = 0.0
    score: float = 0.0

    @property
    def link_density(self) -> float:
        return self.link_chars / max(1, self.chars)


class _ParsedPage(HTMLParser):
    """Parser that collects elements in pre-order and text blocks as lists of (element, text) runs."""

    def __init__(self):
        super().__init__()
        root = _Element("")
        root.block = root
        self.elements, self.blocks = [root], [[]]
        self._open = [root]
        self._depths = defaultdict(list)

    def handle_starttag(self, tag, attrs):
        if tag in _BLOCK_TAGS:
            self.blocks.append([])
            while (
                open_tag := self._open[-1].block.tag
            ) == "p" or open_tag in _IMPLIED_END_TAGS.get(tag, ()):
                self.handle_endtag(open_tag)
        elif tag == "a":
            self.handle_endtag("a")
        if tag not in _VOID_TAGS:
            self._depths[tag].append(len(self._open))
            self._open.append(_create_element(tag, dict(attrs), self._open[-1]))
            self.elements.append(self._open[-1])

    def handle_endtag(self, tag):
        if tag in _BLOCK_TAGS:
            self.blocks.append([])
        if not self._depths[tag]:
            return
        depth = self._depths[tag][-1]
        is_formatting = (
            tag not in _BLOCK_TAGS and tag not in _NON_CONTENT_TAGS and tag != "a"
        )
        if is_formatting and self._open[depth].block is not self._open[-1].block:
            return
        while len(self._open) > depth:
            self._depths[self._open.pop().tag].pop()

    def handle_data(self, data):
        self._open[-1].own_chars += len(data.strip())
        self.blocks[-1].append((self._open[-1], data))

    def parse_marked_section(self, start, report=True):
        """Parse ``<![...>`` as a comment, as browsers do; the base class may raise on it."""
        return self.parse_bogus_comment(start)


def _create_element(
    tag: str, attrs: dict[str, str | None], parent: _Element
) -> _Element:
    attr_text = " ".join(attrs.get(name) or "" for name in ("class", "id", "role"))
    tokens = {
        tag,
        *map(
            str.lower, _NAME_TOKEN_PATTERN.findall(_MODIFIER_PATTERN.sub("", attr_text))
        ),
    }
    if parent.article:
        tokens.discard("header")
    is_hidden = "hidden" in attrs or bool(
        _HIDDEN_STYLE_PATTERN.search(attrs.get("style") or "")
    )
    is_top_level = tag in ("html", "body", "main")
    is_comment = not is_top_level and not tokens.isdisjoint(_COMMENT_KEYWORDS)
    element = _Element(
        tag,
        parent,
        is_link=parent.is_link or (tag == "a" and "href" in attrs),
        is_furniture=parent.is_furniture
        or tag in _NON_CONTENT_TAGS
        or is_hidden
        or is_comment,
        is_suspect=not is_top_level and not tokens.isdisjoint(_BOILERPLATE_KEYWORDS),
        is_favoured=not tokens.isdisjoint(_ARTICLE_KEYWORDS),
        holds_headline=tag in ("article", "main", "h1"),
    )
    element.block = element if tag in _BLOCK_TAGS else parent.block
    element.article = element if tag in ("article", "main") else parent.article
    return element


def _compute_text_lengths(elements: list[_Element]) -> None:
    """Compute the text and link text lengths of every subtree, excluding boilerplate."""
    for element in elements:
        element.chars = 0 if element.is_furniture else element.own_chars
        element.link_chars = element.chars * element.is_link
    for element in reversed(elements[1:]):
        element.parent.chars += element.chars
        element.parent.link_chars += element.link_chars
        element.parent.holds_headline |= element.holds_headline


def _mark_boilerplate(elements: list[_Element]) -> None:
    """Mark keyword matches as boilerplate unless they wrap the page, as a form or "sidebar-left" can."""
    _compute_text_lengths(elements)
    for element in elements[1:]:
        has_most_text = 2 * element.chars > elements[0].chars
        wraps_page = (
            has_most_text and element.holds_headline and element.tag != "header"
        )
        if element.parent.is_furniture or (element.is_suspect and not wraps_page):
            element.is_furniture = True
    _compute_text_lengths(elements)


def _score_elements(
    elements: list[_Element], paragraphs: list[tuple[_Element, str]]
) -> None:
    """Set each element's ``points`` (its subtree total) and ``score`` (weighted by paragraph depth)."""
    for element, text in paragraphs:
        n_commas = sum(map(text.count, ",，、،"))
        points = min(len(text) / 25, 1) + min(len(text) / 100, 3) + n_commas
        element.points += points
        ancestor = element.parent if element.tag in _PARAGRAPH_TAGS else element
        for weight in _ANCESTOR_WEIGHTS:
            ancestor.score += weight * points
            if not (ancestor := ancestor.parent):
                break
    for element in reversed(elements):
        if element.score:
            bonus = _ARTICLE_BONUS * element.is_favoured
            element.score = (element.score + bonus) * (1 - element.link_density)
        if element.parent:
            element.parent.points += element.points


def _mark_article(elements: list[_Element]) -> None:
    """Mark the top-scoring container and similar siblings as kept, excluding nested link lists.

    If the container is an explicit ``<article>``, a sibling is included only if it is a headline
    or matches an article keyword.
    """
    best = max(elements, key=lambda element: element.score)
    if not best.score:
        return
    if best.article and best.article.tag == "article":
        best = best.article
    while best.parent and (best.parent.chars == best.chars or best.tag in _PROSE_TAGS):
        best = best.parent
    best.is_kept = True
    for element in elements[1:]:
        if element.parent.is_kept:
            is_container = (
                element.tag in _BLOCK_TAGS and element.tag not in _PARAGRAPH_TAGS
            )
            element.is_kept = not (
                is_container and element.link_density > _MENU_LINK_DENSITY
            )
        elif (
            element.parent is best.parent and element.link_density < _PROSE_LINK_DENSITY
        ):
            points = element.points * (1 - element.link_density)
            is_similar = (
                element.tag in _PROSE_TAGS
                or points >= _SIBLING_SCORE_RATIO * best.points
            )
            is_eligible = (
                best.tag != "article" or element.tag == "h1" or element.is_favoured
            )
            element.is_kept |= is_similar and is_eligible
