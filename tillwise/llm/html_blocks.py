"""Parse HTML into leaf text blocks, with features for classifying each as main content or boilerplate."""

import re
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache
from html import unescape
from typing import NamedTuple

# Keywords in a tag name, class, id or role that identify each kind of boilerplate.
BOILERPLATE_KEYWORDS = {
    "menu": "nav navbar navigation menu menubar breadcrumb breadcrumbs pagination pager toolbar toc skip tabs",
    "header": "header masthead topbar banner logo branding",
    "footer": "footer foot contentinfo copyright colophon legal imprint",
    "sidebar": "aside sidebar side widget widgets rail complementary",
    "notice": "cookie cookies consent gdpr notice alert modal popup overlay dialog disclaimer paywall notification",
    "advert": "ad ads advert adverts advertisement advertising adsbygoogle adslot sponsor sponsored promo promotion",
    "form": "form search newsletter subscribe subscription signup login",
    "comments": "comment comments commentlist reply replies respond responses discussion disqus feedback",
    "related": "related recommended recommendations popular trending teaser teasers share sharing social tags",
    "byline": "byline meta dateline bio",
}
# Keywords that indicate main content, mapped to the multiplier they apply to an element's score.
CONTENT_WEIGHTS = {
    "article": 6,
    "main": 3,
    "content": 3,
    "post": 3,
    "entry": 3,
    "story": 3,
    "prose": 3,
}

_BOILERPLATE_KIND_BY_KEYWORD = {
    word: kind for kind, words in BOILERPLATE_KEYWORDS.items() for word in words.split()
}
_CONTAINER_TAGS = set(
    "article aside center dialog div fieldset footer form header main menu nav section td".split()
)
_HEADING_TAGS = {f"h{level}" for level in range(1, 7)}
_BLOCK_TAGS = {
    *_CONTAINER_TAGS,
    *_HEADING_TAGS,
    *"address blockquote caption dd details dl dt figcaption figure hgroup hr legend li ol p pre summary".split(),
    *"table tbody tfoot th thead tr ul".split(),
}
_VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_NON_TEXT_TAGS = set(
    "audio button canvas datalist noscript object select svg template video".split()
)
# Elements implicitly closed by each start tag, innermost first. Any block-level tag also closes an open paragraph.
_IMPLIED_END_TAGS = {
    "li": ["li"],
    "dt": ["dd", "dt"],
    "dd": ["dd", "dt"],
    "td": ["td", "th"],
    "th": ["td", "th"],
}
_IMPLIED_END_TAGS |= {
    "tr": ["td", "th", "tr"],
    **dict.fromkeys(_HEADING_TAGS, sorted(_HEADING_TAGS)),
}

_MARKUP = re.compile(
    r"""<(?: !--.*?(?:-->|\Z)
           | (script|style|title|textarea|iframe|noframes)(?=[\s>]).*?(?:</\1\s*>|\Z)
           | (/?)([a-z][^\s/>]*)((?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*)(?:>|\Z)
           | [!?/][^>]*(?:>|\Z) )""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE | re.ASCII,
)
_ATTRIBUTE = re.compile(r"""([^\s=]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
_NAME_WORD = re.compile("[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_DESCRIPTIVE_NAME = re.compile("(?:has|with|without|no|is|category|tag)[-_]")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
_OVERLONG_REFERENCE = re.compile("&#[0-9]{32,};?")
_BOILERPLATE_PHRASE = re.compile(
    "©|cookies|rights reserved|privacy policy|subscribe|sign up|advertis|sponsored|comments"
)


class BlockFeatures(NamedTuple):
    """Classification features of a block. ``core`` refers to the main container, which has most of the page's prose."""

    tag: str
    ancestors: frozenset[str]
    clutter: str
    clutter_around_core: str
    steps_from_core: int
    shares_content: int
    in_content: bool
    core_in_content: bool
    before_core: bool
    links: int
    length: int
    is_sentence: bool
    has_stock_phrase: bool

    def features(self) -> list[str]:
        """Return the names of the active indicator features."""
        position_feature = f"place {self.steps_from_core}/{self.shares_content}"
        kind = (
            self.tag
            if self.tag in ("h1", "li", "p")
            else "heading" if self.tag in _HEADING_TAGS else "other"
        )
        if self.clutter:
            return [
                "clutter",
                f"clutter {self.clutter}",
                f"clutter {self.clutter} {kind} {self.shares_content > 0}",
            ]
        return [
            "plain",
            position_feature,
            f"tag {self.tag}",
            *(f"in {tag}" for tag in sorted(self.ancestors)),
            f"steps {self.steps_from_core}",
            f"shares content {self.shares_content}",
            f"content {self.in_content}/{self.core_in_content}",
            f"around core {self.clutter_around_core} {self.core_in_content}",
            f"around core {self.clutter_around_core not in ('', 'form')} {self.core_in_content}",
            f"{kind} outside {self.steps_from_core > 0} before {self.before_core}",
            f"links {self.links}",
            f"links {self.links} {kind}",
            f"length {self.length} outside {self.steps_from_core > 0}",
            f"sentence {self.is_sentence} {kind}",
            f"stock phrase {self.has_stock_phrase} {kind}",
        ]


class Block(NamedTuple):
    """A leaf text block. ``follows_sibling`` is true if the previous block is in the same container."""

    text: str
    traits: BlockFeatures
    follows_sibling: bool


def extract_leaf_blocks(html: str) -> list[Block]:
    """Extract the visible text between block-level tags, decoding character references and collapsing whitespace.

    Parsing tolerates missing or unmatched end tags, as browsers do. A single ``<br>`` is treated as whitespace, and
    two in a row end a block. Runs in time linear in the page size, regardless of nesting depth.
    """
    runs = list(_BlockParser().runs(html))
    if not runs:
        return []
    main_container = _find_main_container(runs)
    common_ancestors, element = {}, main_container
    while element:
        common_ancestors[element], element = element, element.parent

    blocks = []
    before_main = True
    prev_container = None
    for text, link_chars, text_element in runs:
        path, ancestor = [], text_element
        while ancestor not in common_ancestors:
            path.append(ancestor)
            ancestor = ancestor.parent
        ancestor = common_ancestors[ancestor]
        common_ancestors.update(dict.fromkeys(path, ancestor))
        before_main = before_main and ancestor is not main_container
        in_boilerplate_branch = text_element.clutter_depth > ancestor.depth
        features = BlockFeatures(
            tag=text_element.box.tag,
            ancestors=text_element.tags,
            clutter=text_element.clutter if in_boilerplate_branch else "",
            clutter_around_core="" if in_boilerplate_branch else text_element.clutter,
            steps_from_core=min(main_container.depth - ancestor.depth, 3),
            shares_content=ancestor.content,
            in_content=text_element.content > 0,
            core_in_content=main_container.content > 0,
            before_core=before_main,
            links=min(4, -(-4 * link_chars // len(text))),
            length=min(len(text).bit_length(), 9),
            is_sentence=text[-1] in '.!?"”。',
            has_stock_phrase=len(text) < 200
            and bool(_BOILERPLATE_PHRASE.search(text.lower())),
        )
        blocks.append(Block(text, features, text_element.container is prev_container))
        prev_container = text_element.container
    return blocks


class _Element:
    """An HTML element whose inherited state is computed from its ancestors when it is opened."""

    def __init__(self):
        self.tag = "body"
        self.parent = None
        self.depth = 0
        self.tags = frozenset()
        self.box = self.container = self
        self.is_link = self.is_hidden = False
        self.clutter = ""
        self.clutter_depth = 0
        self.clutter_count = 0
        self.content = 0

    def child(self, tag: str, attributes: str) -> "_Element":
        child = object.__new__(_Element)
        child.__dict__.update(self.__dict__)
        child.tag, child.parent, child.depth = tag, self, self.depth + 1
        if tag in _BLOCK_TAGS:
            child.box, child.tags = child, self.tags | {tag}
        if tag in _CONTAINER_TAGS:
            child.container = child
        boilerplate_kind, content_weight, is_link, is_hidden = _classify_element(
            tag, attributes
        )
        child.is_link, child.is_hidden = (
            self.is_link or is_link,
            self.is_hidden or is_hidden,
        )
        if boilerplate_kind:
            child.clutter, child.clutter_depth, child.clutter_count = (
                boilerplate_kind,
                child.depth,
                self.clutter_count + 1,
            )
        elif tag == "main":
            child.clutter, child.clutter_depth, child.clutter_count = "", 0, 0
        child.content = 0 if boilerplate_kind else max(self.content, content_weight)
        return child


class _TextRun(NamedTuple):
    """A block's text, its link character count, and the outermost element that directly contains part of the text."""

    text: str
    link_chars: int
    holder: _Element


class _BlockParser:
    """Parser that splits a single page into text runs while tracking its open elements."""

    def __init__(self):
        self.current, self.open = _Element(), Counter()
        self.pieces = []
        self.link_chars = 0
        self.holder = None
        self.after_break = False

    def runs(self, html: str) -> Iterator[_TextRun]:
        offset = 0
        for markup in _MARKUP.finditer(html):
            if markup.start() > offset:
                self._add_text(html[offset : markup.start()])
            offset = markup.end()
            _, closing, tag, attributes = markup.groups()
            if (
                not tag
                or (tag := tag.lower()) in ("html", "head", "body")
                or (closing and not self.open[tag])
            ):
                continue
            block_element = self.current.box
            ends_block = tag in _BLOCK_TAGS or (tag == "br" and self.after_break)
            if closing:
                self._close(tag)
            else:
                self._open(tag, attributes)
            if self.holder and (ends_block or self.current.box is not block_element):
                yield self._take_run()
        self._add_text(html[offset:])
        if self.holder:
            yield self._take_run()

    def _open(self, tag: str, attributes: str) -> None:
        if tag in _BLOCK_TAGS:
            for implied_tag in ("p", *_IMPLIED_END_TAGS.get(tag, ())):
                if self.current.box.tag == implied_tag:
                    self._close(implied_tag)
        elif tag == "a" and self.open["a"]:
            self._close("a")
        elif tag == "br":
            self.pieces.append(" ")
            self.after_break = True
        if tag not in _VOID_TAGS and not (attributes.endswith("/") and tag != "a"):
            self.current = self.current.child(tag, attributes)
            self.open[tag] += 1

    def _close(self, tag: str) -> None:
        closed_tag = None
        while closed_tag != tag:
            closed_tag, self.current = self.current.tag, self.current.parent
            self.open[closed_tag] -= 1

    def _add_text(self, raw: str) -> None:
        element = self.current
        if element.is_hidden:
            return
        text = unescape(_OVERLONG_REFERENCE.sub("�", raw)) if "&" in raw else raw
        self.pieces.append(text)
        if text and not text.isspace():
            self.after_break = False
            self.link_chars += len(text.strip()) if element.is_link else 0
            if not self.holder or element.depth < self.holder.depth:
                self.holder = element

    def _take_run(self) -> _TextRun:
        run = _TextRun(
            " ".join("".join(self.pieces).split()), self.link_chars, self.holder
        )
        self.pieces, self.link_chars, self.holder = [], 0, None
        return run


@lru_cache(maxsize=1024)
def _classify_element(tag: str, attributes: str) -> tuple[str, int, bool, bool]:
    """Return ``(boilerplate_kind, content_weight, is_link, is_hidden)`` for an element."""
    attrs = {
        name.lower(): value.strip("\"'")
        for name, value in _ATTRIBUTE.findall(attributes)
    }
    names = " ".join(
        attrs.get(name, "") for name in ("class", "id", "role", "itemprop")
    ).split()
    words = [
        word.lower()
        for name in names
        if not _DESCRIPTIVE_NAME.match(name)
        for word in _NAME_WORD.findall(name)
    ]
    words += tag.split("-")
    is_hidden = (
        tag in _NON_TEXT_TAGS
        or "hidden" in attrs
        or bool(_HIDDEN_STYLE.search(attrs.get("style", "")))
    )
    boilerplate_kind = next(
        (
            _BOILERPLATE_KIND_BY_KEYWORD[word]
            for word in words
            if word in _BOILERPLATE_KIND_BY_KEYWORD
        ),
        "",
    )
    return (
        boilerplate_kind,
        max(CONTENT_WEIGHTS.get(word, 0) for word in words),
        tag == "a" and "href" in attrs,
        is_hidden,
    )


def _find_main_container(runs: list[_TextRun]) -> _Element:
    """Return the container with the most non-link text in it or one level below, weighted by keywords and headline."""
    scores, headline_containers = Counter(), set()
    for text, link_chars, element in runs:
        weight = (
            max(len(text) - link_chars, 1)
            * max(element.content, 1)
            * 0.004 ** min(element.clutter_count, 2)
        )
        container = element.container
        parent_container = container.parent.container if container.parent else container
        scores[container] += weight
        scores[parent_container] += 0.4 * weight
        if element.box.tag == "h1" and not link_chars:
            headline_containers.add(container)
    return max(
        scores,
        key=lambda container: scores[container]
        * (4 if container in headline_containers else 1),
    )
