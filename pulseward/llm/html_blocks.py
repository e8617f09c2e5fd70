"""Parse HTML into a sequence of leaf text blocks and extract features that separate the article from boilerplate."""

import re
from bisect import bisect
from collections import Counter
from dataclasses import dataclass, field
from html.parser import HTMLParser

from pulseward.llm.crf import ChainStep

# Link types between consecutive blocks: same container, related container, unrelated container, or different landmarks.
NUM_LINK_TYPES = 4

# Tags that delimit a block. All other tags, including unknown ones, are treated as inline by default.
_BLOCK_TAGS = frozenset(
    "address article aside blockquote body button caption center col colgroup dd details dialog dir div dl dt"
    " fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 head header hgroup hr html label legend li main menu"
    " nav ol p pre search section summary table tbody td tfoot th thead tr ul".split()
)
_INLINE_TAGS = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i img input ins kbd mark nobr q rp rt ruby s samp"
    " small span strike strong sub sup time tt u var wbr".split()
)
_VOID_INLINE_TAGS = frozenset(
    "area base embed img input link meta param source track wbr".split()
)
_HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_VOID_BLOCK_TAGS = frozenset(("col", "hr"))
_NON_TEXT_TAGS = frozenset(
    "annotation audio canvas iframe noscript object script select style svg template textarea title video".split()
)
# Tags that only group the items of a list, table or quotation and do not count as containers themselves.
_GROUPING_TAGS = frozenset(
    "blockquote dl figure ol table tbody tfoot thead tr ul".split()
)
# Maps a start tag to the open elements it implicitly closes, in addition to an open paragraph.
_IMPLICITLY_CLOSED_TAGS = {
    "body": {"head"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "li": {"li"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}

# Keywords found in tags, classes, ids and roles, grouped by the landmark (page region) they indicate.
CONTENT_LANDMARK = "content"
_LANDMARK_KEYWORDS = {
    "advert": "ad ads adsbygoogle adsense advert advertisement advertising adverts promo promoted sponsor sponsored",
    "comment": "comment comments discussion disqus feedback replies reply respond responses",
    "notice": "alert alertdialog consent cookie cookies dialog disclaimer gdpr modal notice overlay popup",
    "form": "button fieldset form label login newsletter search signup subscribe",
    "menu": "breadcrumb breadcrumbs crumbs menu nav navbar navigation pager pagination skip tags toolbar",
    "side": "aside complementary popular rail recommended related share sharing side sidebar social trending",
    "footer": "colophon contentinfo copyright foot footer legal",
    "header": "header logo masthead topbar",
    # These two depend on the element's position in the page; see ``_resolve_landmark``.
    "banner": "banner",
    "widget": "widget widgets",
    CONTENT_LANDMARK: "article content entry main post story",
}
_KEYWORD_TO_LANDMARK = {
    keyword: landmark
    for landmark, keywords in _LANDMARK_KEYWORDS.items()
    for keyword in keywords.split()
}
_NAME_TOKEN_RE = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
# Names are often concatenated without a separator, as in ``mainmenu`` and ``commentlist``.
_COMPOUND_NAME_RE = re.compile(
    f"(?:article|bottom|left|main|page|post|reader|right|site|sub|top|user)?({'|'.join(_KEYWORD_TO_LANDMARK)})"
    "(?:area|banner|bar|block|body|box|container|form|links|list|posts|section|slot|text|unit|wrap|wrapper)?"
)
# Classes that describe a state or topic rather than the element's role, such as ``has-sidebar`` and ``tag-social``.
_MODIFIER_CLASS_RE = re.compile(
    r"(?<!\S)(?:(?:category|has|no|tag|with|without)[-_]\S*|comments-(?:open|closed)|ad-free)"
)
_COMMENTS_HEADING_RE = re.compile(
    r"[\W\d]*(?:reader |user )?(?:comments?|replies|responses|kommentare?|commentaires?|comentarios?)[\W\d]*",
    re.IGNORECASE,
)
_HIDDEN_STYLE_RE = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
# Used to truncate numeric character references that could exceed Python's digit limit for int conversion.
_LONG_CHAR_REF_RE = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")
_MARKUP_START_RE = re.compile(r"<[A-Za-z/!?]")
_SENTENCE_TERMINATORS = tuple('.!?…。！？"”»)')


@dataclass(slots=True, eq=False)
class Element:
    """A block-level element. ``prose`` counts the non-link characters in its subtree, and ``blocks`` the text blocks."""

    tag: str
    parent: "Element | None" = None
    landmark: str | None = None
    names: dict[str, str] = field(default_factory=dict)
    prose: int = 0
    blocks: int = 0
    has_headline: bool = False
    first_block: int | None = None
    # For an inline element treated as a block, the number of open descendants with the same tag.
    nested: int = 0
    # The remaining fields are populated top-down after the whole page is parsed.
    container: "Element | None" = None
    tags: frozenset[str] = frozenset()
    landmarks: frozenset[str] = frozenset()
    nearest: str | None = None
    below_story: int | None = None
    # Whether the element is in a section that starts with its own heading.
    titled: bool = False
    # Features of the nearest enclosing element that is named or has multiple blocks, excluding the story and its ancestors.
    traits: frozenset[str] = frozenset()


@dataclass(slots=True, eq=False)
class TextBlock:
    """A run of text between block-level tags, with character references decoded and whitespace collapsed."""

    element: Element
    text: str
    prose: int

    def is_marked_as_content(self) -> bool:
        """Return whether the block is inside a content landmark and outside all boilerplate landmarks."""
        return self.element.landmarks == {CONTENT_LANDMARK}

    def is_in_article_element(self) -> bool:
        """Return whether the block is inside an ``article`` element."""
        return self.element.tag == "article" or "under=article" in self.element.tags


class HtmlPage(HTMLParser):
    """Parse a page into leaf ``blocks`` in document order, handling malformed markup much as a browser would."""

    def __init__(self, html: str):
        super().__init__()
        self.blocks: list[TextBlock] = []
        self._elements = [Element("#root")]
        self._open = self._elements[:]
        self._open_tags: Counter[str] = Counter()
        self._pieces: list[str] = []
        self._link_chars = 0
        self._link_holder: Element | None = None
        self._unseen: list[str] = []
        self._hidden_inline: list[str] = []
        self._after_break = False
        self._title = ""
        truncated_tag = _MARKUP_START_RE.search(html, html.rfind(">") + 1)
        self.feed(
            _LONG_CHAR_REF_RE.sub(
                r"&#\1", html[: truncated_tag.start()] if truncated_tag else html
            )
        )
        self.close()
        self._end_block()
        self._headline = self._find_headline()
        self._sum_up()
        self._story = self._find_story()
        self._hand_down()

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if self._unseen or tag in _NON_TEXT_TAGS:
            if not self._unseen or tag == self._unseen[0]:
                self._unseen.append(tag)
        elif (
            tag in self._hidden_inline[:1]
            or not self._hidden_inline
            and self._hides_inline_text(tag, attrs)
        ):
            self._hidden_inline.append(tag)
        elif tag == "a":
            self._link_holder = (
                self._open[-1] if any(name == "href" for name, _ in attrs) else None
            )
        elif tag == "br":
            if self._after_break:
                self._end_block()
            self._pieces.append(" ")
            self._after_break = True
        elif tag not in _BLOCK_TAGS and tag == self._open[-1].tag:
            self._open[-1].nested += 1
        elif tag in _BLOCK_TAGS or self._stands_alone(tag, attrs):
            self._end_block()
            while self._open[-1].tag == "p" or self._open[
                -1
            ].tag in _IMPLICITLY_CLOSED_TAGS.get(tag, ()):
                self._close_element()
            if tag not in _VOID_BLOCK_TAGS:
                self._elements.append(
                    Element(
                        tag,
                        self._open[-1],
                        _detect_landmark(tag, attrs),
                        _get_class_and_id(attrs),
                    )
                )
                self._open.append(self._elements[-1])
                self._open_tags[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        if self._unseen:
            if tag == self._unseen[0]:
                self._unseen.pop()
        elif tag in self._hidden_inline[:1]:
            self._hidden_inline.pop()
        elif tag == "a":
            self._link_holder = None
        elif self._open[-1].nested and tag == self._open[-1].tag:
            self._open[-1].nested -= 1
        elif self._open_tags[tag] or tag == "p":
            self._end_block()
            while self._open_tags[tag] and self._close_element() != tag:
                pass

    def handle_data(self, data: str) -> None:
        if self._unseen[:1] == ["title"]:
            self._title += data
        elif (
            not self._unseen
            and not self._hidden_inline
            and (self._pieces or not data.isspace())
        ):
            self._pieces.append(data)
            self._link_chars += len(data) if self._link_holder else 0
            self._after_break &= data.isspace()

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Skip ``<![...>`` as a comment, because the base class raises an error on unknown keywords."""
        return self.parse_bogus_comment(i)

    def marked_article(self) -> list[bool]:
        """Return a mask of the blocks marked up as content, preferring ``article`` as more specific than ``main``."""
        content_mask = [block.is_marked_as_content() for block in self.blocks]
        article_mask = [
            is_marked and block.is_in_article_element()
            for block, is_marked in zip(self.blocks, content_mask)
        ]
        return article_mask if any(article_mask) else content_mask

    def has_doubtful_parts(self) -> bool:
        """Return whether the markup may mislabel boilerplate as article content.

        This is the case if the story element has titled sections, or a marked block is outside it or is mostly links.
        """
        marked_blocks = [
            block
            for block, is_marked in zip(self.blocks, self.marked_article())
            if is_marked
        ]
        return (
            any(
                block.element.titled and block.element.below_story is not None
                for block in self.blocks
            )
            or any(
                self._story and block.element.below_story is None
                for block in marked_blocks
            )
            or any(2 * block.prose < len(block.text) for block in marked_blocks)
        )

    def steps(self) -> list[ChainStep]:
        """Return one CRF step per block, holding its features and its link type to the previous block."""
        prose_by_container = Counter()
        for block in self.blocks:
            prose_by_container[block.element.container] += block.prose
        max_prose = max(prose_by_container.values(), default=0) or 1
        position = "before" if self._headline else "unknown"
        story_size_bin = bisect((3, 5), self._story.blocks) if self._story else None
        any_marked = any(block.is_marked_as_content() for block in self.blocks)
        steps = []
        previous = None
        in_comments = False
        comments_heading_tag = ""
        comments_keyword = ""
        for block in self.blocks:
            element, container, text = (
                block.element,
                block.element.container,
                block.text,
            )
            position = (
                "headline"
                if block is self._headline
                else "after" if position == "headline" else position
            )
            in_comments &= position != "headline"
            length_bin = bisect((12, 30, 80, 200), len(text))
            link_density_bin = bisect((0.05, 0.5, 0.9), 1 - block.prose / len(text))
            prose_ratio_bin = bisect(
                (0.1, 0.3, 0.6, 1), prose_by_container[container] / max_prose
            )
            if position != "headline" and _is_comments_heading(block):
                in_comments = True
                comments_heading_tag = element.tag
                comments_keyword = _NAME_TOKEN_RE.findall(text.lower())[-1]
            elif _is_heading(block) and element.tag <= comments_heading_tag:
                in_comments = False
            first_block = self.blocks[container.first_block]
            is_marked = block.is_marked_as_content()
            is_titled = element.titled
            features = [
                f"tag={element.tag}",
                f"container={container.tag}",
                *element.tags,
                *element.landmarks,
                *element.traits,
                *(
                    f"story {trait}"
                    for trait in element.traits
                    if element.below_story is not None
                ),
                f"nearest={element.nearest}",
                f"furniture={not element.landmarks <= {CONTENT_LANDMARK}}",
                f"marked={is_marked},{block.is_in_article_element()}",
                f"in article={block.is_in_article_element()},outside={element.below_story is None},{position}",
                f"marked={is_marked},{any_marked},titled={is_titled}",
                f"marked={is_marked},{any_marked},{position}",
                f"opens short={len(first_block.text) < 30 and first_block is not self._headline},{min(container.blocks, 4)}",
                f"titled={is_titled},{is_marked},{element.below_story}",
                f"place={position}",
                f"place={position},{element.tag},{link_density_bin},{element.landmarks <= {CONTENT_LANDMARK}}",
                f"story={element.below_story},{position}",
                f"outside={element.below_story is None},{position},{story_size_bin},{is_titled}",
                f"after comments title={in_comments}",
                f"after comments title={in_comments and (comments_keyword, element.below_story)}",
                f"last={block is self.blocks[-1]},{'©' in text}",
                f"last={block is self.blocks[-1]},{'©' in text},{element.tag},{container.tag}",
                f"share={prose_ratio_bin}",
                f"size={length_bin}",
                f"linked={link_density_bin}",
                f"linked={link_density_bin},{element.tag}",
                f"sentence={text.endswith(_SENTENCE_TERMINATORS)}",
                f"copyright={'©' in text}",
                f"container size={bisect((20, 60, 150), container.prose / container.blocks)}",
            ]
            steps.append(ChainStep(features, _get_link_type(previous, element)))
            previous = element
        return steps

    def _stands_alone(self, tag: str, attrs: list[tuple[str, str | None]]) -> bool:
        """Return whether an inline element between blocks should be treated as block-level."""
        between_blocks = (
            not self._pieces
            and self._open[-1].tag != "p"
            and self._open[-1].tag not in _HEADING_TAGS
        )
        landmark = (
            between_blocks
            and tag not in _VOID_INLINE_TAGS
            and _detect_landmark(tag, attrs)
        )
        return (
            landmark in ("advert", "notice")
            or bool(landmark)
            and tag not in _INLINE_TAGS
        )

    def _hides_inline_text(self, tag: str, attrs: list[tuple[str, str | None]]) -> bool:
        is_inline = (
            bool(attrs) and tag not in _BLOCK_TAGS and tag not in _VOID_INLINE_TAGS
        )
        return (
            is_inline and _is_hidden(dict(attrs)) and not self._stands_alone(tag, attrs)
        )

    def _close_element(self) -> str:
        element = self._open.pop()
        self._open_tags[element.tag] -= 1
        if element is self._link_holder:
            self._link_holder = None
        return element.tag

    def _end_block(self) -> None:
        if self._pieces and (text := " ".join("".join(self._pieces).split())):
            self.blocks.append(
                TextBlock(self._open[-1], text, max(len(text) - self._link_chars, 0))
            )
        self._pieces, self._hidden_inline, self._link_chars, self._after_break = (
            [],
            [],
            0,
            False,
        )

    def _find_headline(self) -> TextBlock | None:
        """Return the longest h1 or h2 found in the title, falling back to the first top-ranked one that is not a link."""
        headings = [block for block in self.blocks if block.element.tag in ("h1", "h2")]
        title = " ".join(self._title.split())
        if title_matches := [block for block in headings if block.text in title]:
            return max(title_matches, key=lambda block: len(block.text))
        candidates = [
            block
            for block in headings
            if block.prose and not _is_comments_heading(block)
        ]
        return min(candidates, key=lambda block: block.element.tag, default=None)

    def _sum_up(self) -> None:
        """Aggregate block statistics bottom-up through the element tree."""
        for index, block in enumerate(self.blocks):
            element = block.element
            while element and element.first_block is None:
                element.first_block, element = index, element.parent
            block.element.prose += block.prose
            block.element.blocks += 1
            block.element.has_headline |= block is self._headline
        for element in reversed(self._elements[1:]):
            element.parent.prose += element.prose
            element.parent.blocks += element.blocks
            element.parent.has_headline |= element.has_headline

    def _find_story(self) -> Element | None:
        """Return the story element: the innermost ancestor of the headline that is not just a header."""
        ancestors = [
            element
            for element in self._elements
            if element.has_headline and element.blocks > 1
        ]
        candidates = [
            e
            for e in ancestors
            if e.landmark not in ("header", "banner")
            and (e.landmark == CONTENT_LANDMARK or e.prose > self._headline.prose + 60)
        ]
        return (candidates or ancestors or [None])[-1]

    def _hand_down(self) -> None:
        """Propagate ancestor context top-down through the element tree."""
        (root, *descendants), story = self._elements, self._story
        is_widget_layout = any(
            element.landmark == "widget" and element.has_headline
            for element in descendants
        )
        signature_counts = Counter(map(_get_structure_signature, descendants))
        root.container, root.below_story = root, 0 if root is story else None
        for element in descendants:
            parent = element.parent
            landmark = _resolve_landmark(element, root, is_widget_layout)
            element.titled = parent.titled
            if element.blocks > 1 and not element.has_headline:
                first_block = self.blocks[element.first_block]
                element.titled |= _is_heading(first_block)
                landmark = "comment" if _is_comments_heading(first_block) else landmark
            element.container = (
                element
                if element.blocks > 1 and element.tag not in _GROUPING_TAGS
                else parent.container
            )
            element.tags = (
                parent.tags | {f"under={parent.tag}"}
                if parent.tag in _BLOCK_TAGS
                else parent.tags
            )
            element.traits = parent.traits
            is_section = (
                element.container is element
                or element.blocks
                and (landmark or element.names)
            )
            if (
                is_section
                and not element.has_headline
                and (landmark or parent.landmarks <= {CONTENT_LANDMARK})
            ):
                first_block = self.blocks[element.first_block]
                element.traits = _extract_landmark_features(
                    element,
                    landmark,
                    first_block,
                    signature_counts[_get_structure_signature(element)],
                )
            element.landmarks = (
                parent.landmarks | {landmark} if landmark else parent.landmarks
            )
            element.nearest = landmark or parent.nearest
            if element is story:
                element.below_story = 0
            elif parent.below_story is not None:
                element.below_story = min(
                    parent.below_story + (element.container is element), 3
                )


def _get_link_type(previous: Element | None, element: Element) -> int:
    if previous and previous.landmarks - {CONTENT_LANDMARK} != element.landmarks - {
        CONTENT_LANDMARK
    }:
        return 3
    previous_container = (previous or element).container
    container = element.container
    if previous_container is container:
        return 0
    return (
        1
        if previous_container.parent in (container, container.parent)
        or container.parent is previous_container
        else 2
    )


def _get_structure_signature(element: Element) -> tuple:
    return element.parent, element.tag, element.names.get("class"), element.blocks > 1


def _is_heading(block: TextBlock) -> bool:
    return block.element.tag in _HEADING_TAGS and block.prose > 0


def _is_comments_heading(block: TextBlock) -> bool:
    return (
        _is_heading(block)
        and len(block.text) < 40
        and bool(_COMMENTS_HEADING_RE.fullmatch(block.text))
    )


def _resolve_landmark(
    element: Element, root: Element, is_widget_layout: bool
) -> str | None:
    """Resolve an element's landmark from its context. Wrappers of the story or the whole page are not boilerplate."""
    landmark = element.landmark
    in_content = element.parent.nearest == CONTENT_LANDMARK
    if landmark in (None, CONTENT_LANDMARK):
        return landmark
    wraps_story = (
        element.has_headline
        and element.parent.below_story is None
        and 2 * element.prose > root.prose
    )
    wraps_page = (
        element.tag == "form" and element.blocks == root.blocks and element.prose > 400
    )
    if wraps_story or wraps_page:
        return None
    if landmark == "widget":
        return None if is_widget_layout else "side"
    if landmark == "banner" and not element.has_headline:
        return "advert"
    if landmark in ("header", "banner"):
        in_story = (
            element.has_headline
            or element.parent.below_story is not None
            or not root.has_headline
        )
        return None if in_content and in_story else "header"
    return landmark


def _is_hidden(attr_values: dict[str, str | None]) -> bool:
    hidden_style = _HIDDEN_STYLE_RE.search(attr_values.get("style") or "")
    return (
        "hidden" in attr_values
        or attr_values.get("aria-hidden") == "true"
        or bool(hidden_style)
    )


def _get_class_and_id(attrs: list[tuple[str, str | None]]) -> dict[str, str]:
    return {
        name: value.lower()
        for name, value in attrs
        if value and name in ("class", "id")
    }


def _extract_landmark_features(
    element: Element, landmark: str | None, first_block: TextBlock, signature_count: int
) -> frozenset[str]:
    """Return features that indicate how reliable a landmark is, based on its source and the element's structure."""
    name_tokens = _NAME_TOKEN_RE.findall(" ".join(element.names.values()))
    if list(element.names) == ["id"] and name_tokens == _NAME_TOKEN_RE.findall(
        first_block.text[:200].lower()
    ):
        source = "heading"
    elif name_tokens:
        source = f"{'class' if 'class' in element.names else 'id'},{all(map(_COMPOUND_NAME_RE.fullmatch, name_tokens))}"
    else:
        source = "tag" if element.landmark else "none"
    first_block_type = (
        first_block.element.tag
        if _is_heading(first_block)
        else "short" if len(first_block.text) < 30 else "long"
    )
    landmark_type = landmark and (landmark == "comment", landmark == CONTENT_LANDMARK)
    block_count = min(element.blocks, 3)
    feature_crosses = [
        (source,),
        (source, first_block_type),
        (source, first_block_type, element.tag),
        (source, signature_count > 1, block_count),
    ]
    feature_crosses += [
        (first_block_type, min(signature_count, 3), block_count),
        ("prose", first_block_type, bisect((1, 40), element.prose - first_block.prose)),
    ]
    feature_crosses += [
        (source, element.tag, first_block.element.tag, signature_count > 1)
    ]
    heading_tokens = (
        _NAME_TOKEN_RE.findall(first_block.text.lower())
        if _is_comments_heading(first_block)
        else []
    )
    keywords = (
        match[1]
        for match in map(_COMPOUND_NAME_RE.fullmatch, name_tokens + heading_tokens)
        if match
    )
    return frozenset(
        [
            *(f"box={landmark_type},{cross}" for cross in feature_crosses),
            *(f"box word={keyword}" for keyword in keywords),
        ]
    )


def _detect_landmark(tag: str, attrs: list[tuple[str, str | None]]) -> str | None:
    """Detect a landmark from the tag and attributes. Boilerplate takes precedence over content, as in ``post-comments``."""
    if not attrs or tag in ("html", "body"):
        return _KEYWORD_TO_LANDMARK.get(tag)
    attr_values = {name: value or "" for name, value in attrs}
    if _is_hidden(attr_values):
        return "hidden"
    # These ids are anchor slugs generated from the heading text, so they do not indicate the element's role.
    if (
        tag in _HEADING_TAGS
        or tag == "section"
        and attr_values.get("id", "").count("-") > 1
    ):
        attr_values.pop("id", None)
    names = " ".join(
        [
            tag,
            *(
                attr_values.get(name, "")
                for name in ("class", "id", "role", "itemprop")
            ),
        ]
    )
    matches = (
        _COMPOUND_NAME_RE.fullmatch(token.lower())
        for token in _NAME_TOKEN_RE.findall(_MODIFIER_CLASS_RE.sub("", names))
    )
    matched_landmarks = {_KEYWORD_TO_LANDMARK[match[1]] for match in matches if match}
    return next(
        (landmark for landmark in _LANDMARK_KEYWORDS if landmark in matched_landmarks),
        None,
    )
