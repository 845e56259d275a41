"""Tokenize an HTML page into tags and text runs, each annotated with its layout context.

Like a browser, the parser tolerates malformed HTML: unclosed, doubly closed or truncated tags.
"""

import re
from collections import Counter
from collections.abc import Mapping
from dataclasses import dataclass
from html import unescape
from operator import attrgetter
from string import digits
from typing import NamedTuple

# HTML elements that start a new line, have no end tag, or are closed by the next tag of that name.
_BLOCK_TAGS = frozenset(
    "address article aside blockquote body br caption center dd details dialog div dl dt fieldset"
    " figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup hr html legend li main menu nav"
    " ol p pre section summary table tbody td tfoot th thead tr ul".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
_IMPLICITLY_CLOSED_TAGS = frozenset("dd dt li td th".split())
# Elements that count as article containers even when they hold a single line.
_CONTAINER_TAGS = frozenset("article body main section td".split())
_SUBHEADING_TAGS = frozenset("h2 h3 h4 h5 h6".split())
_PROSE_TAGS = _SUBHEADING_TAGS | {"blockquote", "h1", "p", "pre"}

# Tags, and keywords in class, id and role attributes, that indicate boilerplate or content.
_BOILERPLATE_TAGS = frozenset(
    "aside audio button canvas dialog footer header iframe menu nav noscript object select svg"
    " template video".split()
)
_BOILERPLATE_NAMES = frozenset(
    "ad ads adsbygoogle advert advertisement adverts alert banner breadcrumb breadcrumbs byline"
    " comment comments complementary consent contentinfo cookie cookies copyright dialog discussion"
    " foot footer gdpr header login masthead menu modal nav navbar navigation newsletter notice"
    " pagination popup promo recommended related replies reply respond search share sharing side"
    " sidebar signup social sponsor sponsored subscribe toolbar topbar widget".split()
)
_ARTICLE_NAMES = frozenset("article entry post story".split())
_CONTENT_NAMES = _ARTICLE_NAMES | {"content", "main"}
# Modifier classes describe an element's topic or features rather than its role.
_MODIFIER_CLASS_PATTERN = re.compile(
    r"(?<![\w-])(?:category|tag|has|no|with|without)[-_][\w-]+"
)
# Headings that start a comment section or a list of related articles.
_BOILERPLATE_HEADING_PATTERN = re.compile(
    r"(?:\d+ )?(?:reader |user )?(?:comments?|replies|comentarios|commentaires|kommentare)[ \d():]*"
    r"|leave a (?:comment|reply)|related (?:articles|posts|stories)",
    re.IGNORECASE,
)

_MARKUP_PATTERN = re.compile(
    r"""<!--.*?(?:-->|\Z)
      | <(?P<raw>script|style|textarea|title)(?=[\s/>]).*?(?:</(?P=raw)\s*>|\Z)
      | <(?P<end>/?)(?P<tag>[a-z][^\s/>]*)(?P<attributes>(?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*+)>?
      | <[!?/][^>]*>?""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE | re.ASCII,
)
_ATTRIBUTE_PATTERN = re.compile(r"""([^\s=]++)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
_NAME_PART_PATTERN = re.compile(r"[A-Z]?[a-z0-9]+|[A-Z]+")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
_LONG_LINE_WORDS = 10
# Maximum word count of an article header (headline, author and date).
_MAX_HEADER_WORDS = 30


class LayoutContext(NamedTuple):
    """Layout features of a token, independent of its text.

    `in_core` marks tokens in the main content element, which holds most of the page's body text.
    `frame` is "article" or "outside" if an `<article>` encloses the main content, otherwise
    "undeclared". `kind` is "tag", or the type of the block containing the text: "headline",
    "prose", "links" or "other". `is_furniture` marks boilerplate.
    """

    frame: str
    in_core: bool
    kind: str
    is_long: bool = False
    is_furniture: bool = False


class Token(NamedTuple):
    """A tag (empty `text`) or a text run, with its word count (`words`) and `line` number."""

    text: str
    words: int
    line: int
    context: LayoutContext


@dataclass(eq=False, slots=True)
class _Element:
    tag: str
    parent: "_Element | None"
    names: frozenset[str] = frozenset()
    css_class: str = ""
    is_hidden: bool = False
    block: "_Element | None" = None
    in_link: bool = False
    in_code: bool = False
    has_blocks: bool = False
    has_headline: bool = False
    has_content: bool = False
    words_before: int = 0
    own_words: int = 0
    links: int = 0
    link_words: int = 0
    all_words: int = 0
    all_link_words: int = 0
    in_content: bool = False
    is_furniture: bool = False
    article: "_Element | None" = None
    in_core: bool = False


_RawToken = tuple[_Element, str, int, int]


def tokenize_page(html: str) -> list[Token]:
    """Return the page's tokens in order, skipping comments, scripts, styles and the title."""
    elements, raw_tokens = _scan(html)
    _mark_boilerplate(elements)
    main_content = _find_main_content(elements)
    for element in elements:
        element.in_core = element is main_content or bool(
            element.parent and element.parent.in_core
        )

    words_per_line = Counter()
    for _, _, word_count, line in raw_tokens:
        if word_count:
            words_per_line[line] += word_count
    tokens = []
    for element, text, word_count, line in raw_tokens:
        region = "article" if element.article is main_content.article else "outside"
        frame = region if main_content.article else "undeclared"
        if text:
            kind = _classify_block(element.block)
            is_long = words_per_line[line] >= _LONG_LINE_WORDS
            context = LayoutContext(
                frame, element.in_core, kind, is_long, element.is_furniture
            )
        else:
            context = LayoutContext(frame, element.in_core, "tag")
        tokens.append(Token(text, word_count, line, context))
    return tokens


def _scan(html: str) -> tuple[list[_Element], list[_RawToken]]:
    """Parse HTML into elements (parents first) and (element, text, word count, line) tokens."""
    root = _Element("", None)
    root.block = root
    elements, stack, open_tags, raw_tokens = [root], [root], Counter(), []
    line = position = words_seen = 0

    def add_text(raw: str) -> None:
        nonlocal words_seen
        if text := unescape(
            re.sub(r"&#0*(\d{1,8})\d*", r"&#\1", raw) if "&#" in raw else raw
        ):
            element, word_count = stack[-1], len(text.split())
            if element.in_link:
                element.block.link_words += word_count
            else:
                element.block.own_words += word_count
            if (
                element.block.tag in _SUBHEADING_TAGS
                and _BOILERPLATE_HEADING_PATTERN.fullmatch(text.strip())
            ):
                _label_boilerplate_sections(element.block, words_seen)
            words_seen += word_count
            raw_tokens.append((element, text, word_count, line))

    def close_tag(tag: str) -> _Element:
        while open_tags[tag]:
            closed = stack.pop()
            open_tags[closed.tag] -= 1
            if closed.tag == tag:
                return closed
        return stack[-1]

    for match in _MARKUP_PATTERN.finditer(html):
        add_text(html[position : match.start()])
        position = match.end()
        if not match["tag"]:
            continue
        tag = match["tag"].lower()
        line += tag in _BLOCK_TAGS
        if match["end"]:
            raw_tokens.append((close_tag(tag), "", 0, line))
            continue
        block_tag = stack[-1].block.tag
        if (block_tag == "p" and tag in _BLOCK_TAGS and tag != "br") or (
            block_tag == tag and tag in _IMPLICITLY_CLOSED_TAGS
        ):
            close_tag(block_tag)
        element = _create_element(tag, match["attributes"], stack[-1])
        element.words_before = words_seen
        elements.append(element)
        raw_tokens.append((element, "", 0, line))
        if tag not in _VOID_TAGS and (
            tag == "a" or not match["attributes"].endswith("/")
        ):
            stack.append(element)
            open_tags[tag] += 1
    add_text(html[position:])
    return elements, raw_tokens


def _create_element(tag: str, raw_attributes: str, parent: _Element) -> _Element:
    element = _Element(
        tag, parent, block=parent.block, in_link=parent.in_link or tag == "a"
    )
    element.in_code = parent.in_code or tag in ("code", "pre")
    parent.block.links += tag == "a"
    if tag in _BLOCK_TAGS:
        element.block, parent.block.has_blocks = element, True
    if raw_attributes:
        attributes = {
            name.lower(): value
            for name, value in _ATTRIBUTE_PATTERN.findall(raw_attributes)
        }
        element.names = _extract_element_names(element, attributes)
        element.css_class = attributes.get("class", "")
        style = attributes.get("style", "")
        element.is_hidden = "hidden" in attributes or bool(
            _HIDDEN_STYLE_PATTERN.search(style)
        )
    return element


def _extract_element_names(
    element: _Element, attributes: Mapping[str, str]
) -> frozenset[str]:
    """Extract lowercase keywords from the class, id, role and itemprop attributes.

    Elements inside code are skipped because their classes are only for syntax highlighting.
    Heading ids are skipped because they only repeat the heading text.

    An `aria-hidden` element is either decorative or the whole page behind an open dialog, so it
    gets a boilerplate keyword, from which page wrappers are exempt.
    """
    if element.in_code:
        return frozenset()
    is_heading = element.tag == "h1" or element.tag in _SUBHEADING_TAGS
    keys = (
        ("class", "role", "itemprop")
        if is_heading
        else ("class", "id", "role", "itemprop")
    )
    raw_names = _MODIFIER_CLASS_PATTERN.sub(
        "", " ".join(attributes.get(key, "") for key in keys)
    )
    names = frozenset(
        part.lower().rstrip(digits) for part in _NAME_PART_PATTERN.findall(raw_names)
    )
    return names | {"widget"} if "true" in attributes.get("aria-hidden", "") else names


def _label_boilerplate_sections(heading: _Element, words_before: int) -> None:
    """Label each ancestor that starts with this heading (e.g. "3 comments") as "comments"."""
    ancestor = heading.parent
    while ancestor and ancestor.words_before == words_before:
        ancestor.names |= {"comments"}
        ancestor = ancestor.parent


def _mark_boilerplate(elements: list[_Element]) -> None:
    """Aggregate subtree statistics bottom-up, then flag boilerplate elements top-down."""
    for element in reversed(elements[1:]):
        parent = element.parent
        element.all_words += element.own_words
        element.all_link_words += element.link_words
        element.in_content = not _CONTENT_NAMES.isdisjoint(
            [element.tag, *element.names]
        )
        parent.all_words += element.all_words
        parent.all_link_words += element.all_link_words
        parent.has_headline |= element.has_headline or element.tag in ("h1", "main")
        parent.has_content |= element.has_content or element.in_content
    for element in elements[1:]:
        parent = element.parent
        element.is_furniture = parent.is_furniture or _is_boilerplate(
            element, elements[0].all_words
        )
        element.article = parent.article or (
            element if element.tag == "article" else None
        )
        element.in_content |= parent.in_content


def _is_boilerplate(element: _Element, page_word_count: int) -> bool:
    """Return whether the element is boilerplate, based on its tag, keywords and visibility.

    Keywords on page wrappers are misleading (`<body class="sidebar-left">`) and are ignored. An
    article's own header counts as content. A nested article that follows other text is a comment
    on the outer article, per the HTML standard.
    """
    parent, tag = element.parent, element.tag
    is_post_header = element.has_headline and (
        parent.tag == "main" or parent.names & _ARTICLE_NAMES
    )
    exempt = (
        {"header"}
        if parent.article or is_post_header or element.names & _ARTICLE_NAMES
        else set()
    )
    if element.is_hidden or (tag in _BOILERPLATE_TAGS and tag not in exempt):
        return True
    if tag == "article" and parent.article and not element.has_headline:
        if element.words_before - parent.article.words_before > _MAX_HEADER_WORDS:
            return True
    has_boilerplate_name = tag == "form" or bool(
        (element.names & _BOILERPLATE_NAMES) - exempt
    )
    if not has_boilerplate_name or tag in ("html", "body", "main"):
        return False
    contains_article = element.has_headline or (tag == "form" and element.has_content)
    return not (contains_article and 2 * element.all_words > page_word_count)


def _find_main_content(elements: list[_Element]) -> _Element:
    """Return the element that holds the page's main content.

    Each line of body text adds its word count to its container's score, and half of that to the
    score of the container's parent.
    """
    scores, headline_containers = Counter(), set()
    for block in elements:
        if block.own_words and not block.is_furniture:
            is_line = (
                block.parent
                and not block.has_blocks
                and block.tag not in _CONTAINER_TAGS
            )
            container = (
                block.parent.block if is_line or block.tag in _PROSE_TAGS else block
            )
            scores[container] += block.own_words
            if container.parent:
                scores[container.parent.block] += block.own_words / 2
            if block.tag == "h1":
                headline_containers.add(container)

    def boosted_score(element: _Element) -> float:
        num_signals = (
            bool(element.article)
            + element.in_content
            + (element in headline_containers)
        )
        return scores[element] * 3**num_signals

    best = max(scores, key=boosted_score, default=elements[0])
    # If the article is split across siblings with the same tag and class, use their parent.
    sibling_key = attrgetter("parent", "tag", "css_class")
    num_parts = sum(sibling_key(other) == sibling_key(best) for other in scores)
    is_part = (
        num_parts > 1
        and best.tag != "article"
        and (best.css_class or best.tag == "section")
    )
    return best.parent if is_part or _is_post_body(best) else best


def _is_post_body(element: _Element) -> bool:
    """Return whether the element has no headline but its parent is a post that has one."""
    post = element.parent
    if post is None or post.tag == "body" or element.has_headline:
        return False
    return post.has_headline and bool(post.names & _ARTICLE_NAMES)


def _classify_block(block: _Element) -> str:
    if block.tag in _PROSE_TAGS:
        return "headline" if block.tag == "h1" else "prose"
    return "links" if _is_menu(block) else "other"


def _is_menu(block: _Element) -> bool:
    """Return whether the block is a menu, i.e. consists mostly of link text.

    A single link does not count if it is part of a sentence, or of a mostly text list or table row.
    """
    if block.link_words <= block.own_words:
        return False
    if block.links > 1:
        return True
    if block.tag in _IMPLICITLY_CLOSED_TAGS:
        return block.parent.all_link_words > block.parent.all_words
    return not block.own_words
