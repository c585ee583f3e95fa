"""Extract the main text of web pages by scoring the element tree.

Each paragraph is scored by its length and comma count, and the score is propagated to its ancestors. An ancestor's
score is discounted by its link density. The top-scoring container is selected, along with siblings that continue it.
Class names, ids and article markup only weight the scores.
"""

import re
from collections import Counter
from dataclasses import dataclass
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame

from fleetfuel.llm.texts import annotate, sanitize_text

_HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# Block tags that are part of the body text rather than containers for it.
_TEXT_BLOCK_TAGS = _HEADING_TAGS | frozenset(
    """p pre blockquote address figure figcaption hgroup summary ul ol li dl dt dd
    caption thead tbody tfoot tr th""".split()
)
_BLOCK_TAGS = _TEXT_BLOCK_TAGS | frozenset(
    "article aside center details dialog div fieldset footer form header hr main menu nav section table td".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
# The open elements that each start tag implicitly closes, innermost first.
_IMPLIED_END_TAGS = {
    "li": ["li"],
    "dt": ["dt", "dd"],
    "dd": ["dt", "dd"],
    "td": ["td", "th"],
    "th": ["td", "th"],
}
_IMPLIED_END_TAGS["tr"] = ["td", "th", "tr"]

_NON_TEXT_TAGS = frozenset(
    "script style title template noscript noframes iframe object svg canvas audio video button select textarea".split()
)
_BOILERPLATE_TAGS = frozenset("nav aside footer menu dialog".split())
_BOILERPLATE_ROLES = frozenset(
    "navigation banner complementary contentinfo search form menu menubar dialog alert alertdialog".split()
)
# Class and id keywords that indicate user comments, other boilerplate, lists of links or buttons, and article content.
_COMMENT_KEYWORDS = frozenset("comment comments reply replies disqus".split())
_BOILERPLATE_KEYWORDS = _COMMENT_KEYWORDS | frozenset(
    """ad ads adsense advert adverts advertisement advertising sponsor sponsored promo banner cookie cookies consent
    gdpr notice popup modal newsletter subscribe signup login sidebar widget header masthead footer""".split()
)
_LINK_LIST_KEYWORDS = frozenset(
    """related recommended share sharing social menu nav navbar navigation breadcrumb breadcrumbs pagination pager
    paywall""".split()
)
_ARTICLE_KEYWORDS = frozenset("article content main post entry story body text".split())
# Classes such as "has-sidebar" and "tag-social", which describe the surrounding layout or categorize the content.
_MODIFIER_CLASS = re.compile(
    r"(?<!\S)(?:has|with|without|no|tag|category)[-_]\S*|\bcomments-(?:open|closed)"
)
_NAME_TOKEN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)

# Matches a comment, tag or declaration. An unclosed one consumes the rest of the page, which keeps parsing linear.
# The standard library's parser does not guarantee that for malformed markup.
_MARKUP = re.compile(
    r"""<!--(?:-?>|.*?(?:--!?>|\Z))
    | <(?P<closing>/?)(?P<tag>[a-zA-Z][^\s/>]*+)(?P<attributes>(?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?)*+)>?
    | <[!?/][^>]*+>?""",
    re.DOTALL | re.VERBOSE,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?""")
# End-tag patterns for raw text elements, whose content is not parsed as markup.
_RAW_TEXT_ENDS = {
    tag: re.compile(rf"</{tag}\b|\Z", re.IGNORECASE)
    for tag in ("script", "style", "title", "textarea")
}
_OVERSIZED_CHAR_REF = re.compile(r"&#[0-9]{100,};?")

_SHORT_PARAGRAPH_CHARS = 25
# The fraction of a paragraph's score that each ancestor container receives, nearest first.
_ANCESTOR_WEIGHTS = (1, 1 / 2, 1 / 6, 1 / 9, 1 / 12)
_MIN_SIBLING_SCORE_RATIO = 0.2
_MAX_COMMAS = 10
# The score at which a block counts as prose, and the link density at which it counts as a link list instead.
_PROSE_SCORE_THRESHOLD = 3
_LINK_LIST_DENSITY = 0.25
# Score multipliers for paragraphs inside elements with boilerplate keywords, and inside possible article wrappers.
_BOILERPLATE_WEIGHT = 0.02
_WRAPPER_WEIGHT = 0.2
# The minimum total score, after penalties, for penalized paragraphs to count as the article.
_MIN_PENALIZED_SCORE = 0.15


@dataclass(slots=True, eq=False)
class _Element:
    tag: str
    parent: "_Element | None"
    is_furniture: bool = False
    words: frozenset[str] = frozenset()
    bonus: float = 1.0
    trust: float = 1.0
    # The nearest ancestor-or-self of each kind. ``doubted`` is the nearest penalized one (less trust than its parent).
    block: "_Element | None" = None
    container: "_Element | None" = None
    article: "_Element | None" = None
    doubted: "_Element | None" = None
    holds_headline: bool = False
    is_kept: bool = False
    chars: float = 0
    link_chars: float = 0
    links: int = 0
    prose: float = 0.0
    points: float = 0.0

    @property
    def link_density(self) -> float:
        return min(self.link_chars / self.chars, 1) if self.chars else 0

    @property
    def score(self) -> float:
        return self.points * self.bonus * (1 - self.link_density)


@dataclass(slots=True)
class _Paragraph:
    text: str
    link_chars: int
    block: _Element

    @property
    def points(self) -> float:
        length = len(self.text)
        commas = min(sum(map(self.text.count, ",，、،")), _MAX_COMMAS)
        score = (
            length / _SHORT_PARAGRAPH_CHARS
            if length < _SHORT_PARAGRAPH_CHARS
            else 1 + commas + min(length / 100, 3)
        )
        return score * self.block.trust


def _create_element(tag: str, attributes: dict[str, str], parent: _Element) -> _Element:
    """Create an element, classify it by tag and attributes, and set its nearest block, container and article."""
    element = _Element(tag, parent, tag in _NON_TEXT_TAGS or tag in _BOILERPLATE_TAGS)
    keywords = {"header"} if tag == "header" else set()
    role = attributes.get("role")
    if attributes:
        class_and_id = f"{attributes.get('class', '')} {attributes.get('id', '')}"
        keywords.update(
            word.lower()
            for word in _NAME_TOKEN.findall(_MODIFIER_CLASS.sub("", class_and_id))
        )
        is_hidden = (
            "hidden" in attributes
            or _HIDDEN_STYLE.search(attributes.get("style", "")) is not None
        )
        element.is_furniture |= is_hidden or role in _BOILERPLATE_ROLES
    if parent.article or not keywords.isdisjoint(_ARTICLE_KEYWORDS - {"main"}):
        keywords.discard("header")
    if tag not in _HEADING_TAGS:
        element.words = frozenset(keywords)
    is_article = tag in ("article", "main") or role in ("article", "main")
    element.bonus = (
        4 if is_article else 1 if keywords.isdisjoint(_ARTICLE_KEYWORDS) else 1.5
    )
    element.holds_headline = tag in ("h1", "main")
    element.block = element if tag in _BLOCK_TAGS else parent.block
    element.container = (
        element
        if tag in _BLOCK_TAGS and tag not in _TEXT_BLOCK_TAGS
        else parent.container
    )
    element.article = element if is_article else parent.article
    return element


class _PageParser:
    """Collects a page's elements and paragraphs in document order, tolerating unclosed and unmatched tags."""

    def __init__(self):
        root = _Element("", None)
        root.block = root.container = root
        self.elements = [root]
        self.paragraphs: list[_Paragraph] = []
        self._current = root
        self._open_tags = Counter()
        self._muting = self._open_labels = 0
        self._has_running_text = False
        self._text: list[str] = []
        self._link_chars = 0

    def read(self, html: str) -> None:
        position = 0
        while markup := _MARKUP.search(html, position):
            self._add_text(html[position : markup.start()])
            position = markup.end()
            tag = (markup["tag"] or "").lower()
            is_self_closing = markup[0].endswith("/>") and tag != "a"
            if tag and not markup["closing"]:
                self._start(tag, markup["attributes"])
            if markup["closing"] or is_self_closing:
                self._end(tag)
            elif tag in _RAW_TEXT_ENDS:
                position = _RAW_TEXT_ENDS[tag].search(html, position).start()
        self._add_text(html[position:])
        self._end_paragraph()

    def _start(self, tag: str, raw_attributes: str) -> None:
        if tag in ("html", "head", "body"):
            return
        if tag in _BLOCK_TAGS:
            self._end_paragraph()
            for implied_end_tag in ("p", *_IMPLIED_END_TAGS.get(tag, ())):
                if self._current.block.tag == implied_end_tag:
                    self._end(implied_end_tag)
        elif tag == "br":
            self._end_paragraph()
        elif tag == "a":
            self._end("a")
            self._current.block.links += 1
        if tag not in _VOID_TAGS:
            attributes = {
                name.lower(): value.strip("\"'")
                for name, value in _ATTRIBUTE.findall(raw_attributes)
            }
            self._current = _create_element(tag, attributes, self._current)
            self.elements.append(self._current)
            self._open_tags[tag] += 1
            self._muting += self._mutes(self._current)
            self._open_labels += self._is_label(self._current)

    def _end(self, tag: str) -> None:
        if tag in _BLOCK_TAGS:
            self._end_paragraph()
        while self._open_tags[tag]:
            closed = self._current
            if closed.block is closed:
                self._end_paragraph()
            self._current = closed.parent
            self._open_tags[closed.tag] -= 1
            self._muting -= self._mutes(closed)
            self._open_labels -= self._is_label(closed)
            if closed.tag == tag:
                break

    def _add_text(self, raw_text: str) -> None:
        if raw_text and not self._muting:
            text = unescape(
                _OVERSIZED_CHAR_REF.sub("\N{REPLACEMENT CHARACTER}", raw_text)
            )
            self._text.append(text)
            self._has_running_text |= not (self._open_labels or text.isspace())
            if self._open_tags["a"]:
                self._link_chars += len(text.strip())

    def _end_paragraph(self) -> None:
        if self._has_running_text and (text := " ".join("".join(self._text).split())):
            self.paragraphs.append(
                _Paragraph(text, self._link_chars, self._current.block)
            )
        self._text, self._link_chars, self._has_running_text = [], 0, False

    @staticmethod
    def _mutes(element: _Element) -> bool:
        """Return whether the element is inline boilerplate or hidden inline content.

        Its text must be skipped during parsing because it has no paragraph of its own to filter out later.
        """
        return element.is_furniture and element.block is not element

    @staticmethod
    def _is_label(element: _Element) -> bool:
        """Return whether the element is inline, outside ``<pre>``, and has a boilerplate keyword.

        Its text is kept within body text but does not form a paragraph on its own.
        """
        is_inline = element.block is not element and element.block.tag != "pre"
        return is_inline and not element.words.isdisjoint(_BOILERPLATE_KEYWORDS)


def _compute_element_stats(
    elements: list[_Element], paragraphs: list[_Paragraph]
) -> None:
    """Aggregate text length, link text length and paragraph scores over each subtree, weighted by ``trust``."""
    for element in elements:
        element.chars = element.link_chars = element.prose = 0
    for paragraph in paragraphs:
        paragraph.block.chars += len(paragraph.text) * paragraph.block.trust
        paragraph.block.link_chars += paragraph.link_chars * paragraph.block.trust
        paragraph.block.prose += paragraph.points
    for element in reversed(elements[1:]):
        element.parent.chars += element.chars
        element.parent.link_chars += element.link_chars
        element.parent.prose += element.prose


def _get_name_weight(element: _Element) -> float:
    """Return the score multiplier for a block's tag, class and id. A keyword match alone never removes content."""
    if not element.words.isdisjoint(_BOILERPLATE_KEYWORDS):
        has_article_name = element.words.isdisjoint(
            _COMMENT_KEYWORDS
        ) and not element.words.isdisjoint(_ARTICLE_KEYWORDS)
        return (
            _WRAPPER_WEIGHT
            if element.holds_headline or has_article_name
            else _BOILERPLATE_WEIGHT
        )
    if element.tag == "form":
        return _WRAPPER_WEIGHT
    if element.words.isdisjoint(_LINK_LIST_KEYWORDS):
        return 1
    is_text = (
        element.prose >= _PROSE_SCORE_THRESHOLD
        or element.bonus > 1
        or element.tag in ("td", "th", "tr")
    )
    return (
        1
        if is_text and element.link_density < _LINK_LIST_DENSITY
        else _BOILERPLATE_WEIGHT
    )


def _remove_boilerplate(
    elements: list[_Element], paragraphs: list[_Paragraph]
) -> list[_Paragraph]:
    """Drop paragraphs in boilerplate elements and link-only lists, and set each element's ``trust`` weight."""
    _compute_element_stats(elements, paragraphs)
    for element in reversed(elements[1:]):
        element.parent.links += element.links
        element.parent.holds_headline |= element.holds_headline
    for element in elements[1:]:
        is_menu = (
            element.links >= 3
            and element.tag in ("ul", "ol")
            and element.link_density > 0.9
        )
        element.is_furniture |= element.parent.is_furniture or is_menu
        name_weight = _get_name_weight(element) if element.block is element else 1
        element.trust = element.parent.trust * name_weight
        element.doubted = element if name_weight < 1 else element.parent.doubted
    return [paragraph for paragraph in paragraphs if not paragraph.block.is_furniture]


def _propagate_scores(paragraphs: list[_Paragraph]) -> None:
    """Add a weighted fraction of each paragraph's score to its nearest containers.

    An enclosing ``<article>`` receives the full score regardless of depth.
    """
    for paragraph in paragraphs:
        weights = {}
        container = paragraph.block.container
        article = paragraph.block.article
        for weight in _ANCESTOR_WEIGHTS:
            weights[container] = weight
            if not container.parent:
                break
            container = container.parent.container
        if article and article.tag == "article":
            weights[article] = 1
        score = paragraph.points
        for ancestor, weight in weights.items():
            ancestor.points += weight * score


def _is_continuation(sibling: _Element, best: _Element, best_score: float) -> bool:
    if best is best.article:
        return sibling.tag == best.tag and sibling.score >= 0.5 * best_score
    if (
        sibling.tag in _TEXT_BLOCK_TAGS
        or sibling.tag == "table"
        or sibling.holds_headline
    ):
        return sibling.link_density < 0.5
    return (
        sibling.score >= _MIN_SIBLING_SCORE_RATIO * best_score
        and sibling.link_density < 0.5
    )


def _select_main_paragraphs(
    elements: list[_Element], paragraphs: list[_Paragraph]
) -> list[_Paragraph]:
    """Return the paragraphs of the top-scoring element and of the siblings that continue it."""
    best = max(elements, key=lambda element: element.score)
    if not (best_score := best.score):
        return []
    while best.parent and best.parent.chars == best.chars and best is not best.article:
        best = best.parent
    best.is_kept = True
    for element in elements[1:]:
        is_sibling = element.parent is best.parent
        element.is_kept |= element.parent.is_kept or (
            is_sibling and _is_continuation(element, best, best_score)
        )
    return [paragraph for paragraph in paragraphs if paragraph.block.is_kept]


def _drop_penalized_paragraphs(paragraphs: list[_Paragraph]) -> list[_Paragraph]:
    """Drop a penalized element's paragraphs unless it wraps the content that scores highest despite the penalty."""
    scores_by_wrapper = Counter({None: 0})
    for paragraph in paragraphs:
        scores_by_wrapper[paragraph.block.doubted] += paragraph.points
    [(wrapper, score)] = scores_by_wrapper.most_common(1)
    allowed_wrappers = {None}
    while wrapper and score >= _MIN_PENALIZED_SCORE:
        allowed_wrappers.add(wrapper)
        wrapper = wrapper.parent.doubted
    return [
        paragraph
        for paragraph in paragraphs
        if paragraph.block.doubted in allowed_wrappers
    ]


def extract_article_text(html: str) -> str:
    """Return a page's article text in document order, one paragraph per line."""
    parser = _PageParser()
    parser.read(html)
    elements = parser.elements
    paragraphs = _remove_boilerplate(parser.elements, parser.paragraphs)
    _compute_element_stats(elements, paragraphs)
    _propagate_scores(paragraphs)
    return "\n".join(
        paragraph.text
        for paragraph in _drop_penalized_paragraphs(
            _select_main_paragraphs(elements, paragraphs)
        )
    )


def _extract_batch(pages: pa.Array) -> dict:
    return {"text": [extract_article_text(html) for html in pages.to_pylist()]}


def extract_main_text(pages: DataFrame, html_column: str = "html") -> DataFrame:
    """Add a ``text`` column with each page's article text, replacing any existing column of that name.

    Menus, page headers and footers, sidebars, notices, ads, forms, scripts, styles, hidden elements and user
    comments are excluded. Character references are decoded, and Unicode whitespace within a block is collapsed to a
    single space. Blocks and lines ended by ``<br>`` are joined with newlines.

    A page that is null, empty, or only boilerplate and links yields ``''``. Pages are parsed in full regardless of
    length, nesting depth or malformed markup. Score ties go to the first container. Rows are processed independently,
    including duplicates, and empty input returns an empty DataFrame.
    """
    return annotate(
        pages, [sanitize_text(html_column)], "text string", lambda: _extract_batch
    )
