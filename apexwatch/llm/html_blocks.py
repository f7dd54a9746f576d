"""Parse HTML into a sequence of leaf text blocks and derive features from their DOM ancestors and text."""

import math
import re
from collections import Counter
from dataclasses import dataclass
from html.parser import HTMLParser

# Element categories from the HTML standard.
INLINE_TAGS = frozenset(
    "a abbr b bdi bdo big cite code data del dfn em font i img ins kbd mark nobr picture q rp rt ruby s samp small "
    "source span strike strong sub sup time tt u var wbr".split()
)
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
SKIPPED_TAGS = frozenset(
    "audio button canvas datalist iframe noscript object script select style svg template textarea title video".split()
)
# Maps a start tag to the open elements it implicitly closes, since their end tags are optional.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
}
_IMPLIED_END_TAGS["tr"] = {"td", "th", "tr"}

# Keywords in class, id and role attributes, grouped by the page region they usually indicate.
ROLE_WORDS = {
    "content": "article blog body content entry main post prose story text",
    "menu": "breadcrumb breadcrumbs crumbs links menu menubar nav navbar navigation pager pagination tabs toolbar",
    "header": "branding hdr head header logo masthead top topbar",
    "footer": "bottom colophon contentinfo copyright foot footer ftr imprint legal",
    "sidebar": "aside complementary more popular rail recommended related side sidebar tags teaser trending widget",
    "notice": "alert consent cookie cookies dialog disclaimer gdpr modal notice notification overlay paywall popup",
    "advert": "ad ads adsbygoogle advert advertisement advertising banner promo promoted sponsor sponsored",
    "form": "login newsletter search share sharing signup social subscribe subscription",
    "comments": "cmt comment commentlist comments discussion feedback replies reply respond responses thread",
}
_ROLE_BY_WORD = {
    word: role for role, words in ROLE_WORDS.items() for word in words.split()
}
_ROLE_BY_TAG = {
    **dict.fromkeys(("article", "main"), "content"),
    **{
        "nav": "menu",
        "menu": "menu",
        "header": "header",
        "footer": "footer",
        "aside": "sidebar",
    },
    **{"dialog": "notice", "form": "form"},
}
_CONTAINER_TAGS = frozenset("div section td center".split()) | set(_ROLE_BY_TAG)

_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
# Modifier classes such as has-sidebar or tag-social do not indicate the element's own role.
_MODIFIER = re.compile(
    r"(?<!\S)(?:tag|category)[-_]\S+|\b(?:has|no|with|without)[-_]\S+"
)
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)


@dataclass(frozen=True, slots=True)
class DomContext:
    """Context that text inherits from its enclosing elements. ``roles`` are ordered outermost to innermost."""

    block_tag: str = "body"
    landmarks: frozenset[str] = frozenset()
    roles: tuple[str, ...] = ()
    container: int = 0
    outer_container: int = 0
    depth: int = 0
    unread: bool = False


@dataclass(frozen=True, slots=True)
class Block:
    """A text block. ``fork`` is the depth of its lowest common ancestor with the previous block."""

    text: str
    linked_share: float
    place: DomContext
    fork: int


def extract_text_blocks(html: str) -> list[Block]:
    """Extract the visible text between block tags, decoding character references and collapsing whitespace."""
    parser = _BlockParser()
    parser.feed(html.removeprefix("\ufeff"))
    parser.close()
    parser.end_block()
    return parser.blocks


def block_features(blocks: list[Block]) -> list[list[str]]:
    """Return the feature names for each block."""
    prose_lengths = Counter()
    block_counts = Counter(map(_container_id, blocks))
    for block in blocks:
        prose_lengths[_container_id(block)] += _prose_length(block)
    max_prose_length = max(prose_lengths.values(), default=0) or 1
    page_markers = set().union(*(_content_markers(block.place) for block in blocks))

    features = []
    for block, headline_kind in zip(blocks, _headline_kinds(blocks), strict=True):
        context, text = block.place, block.text
        block_markers = _content_markers(context)
        innermost_role = context.roles[-1] if context.roles else "none"
        features.append(
            [
                "block",
                f"tag={context.block_tag}",
                *(f"within={tag}" for tag in sorted(context.landmarks)),
                *(f"role={role}" for role in context.roles),
                *(
                    f"outside={marker}"
                    for marker in sorted(page_markers - block_markers)
                ),
                f"innermost={innermost_role}",
                f"innermost={innermost_role},content={bool(block_markers)},title={context.block_tag == 'h1'}",
                f"container={math.floor(4 * prose_lengths[_container_id(block)] / max_prose_length)}",
                f"neighbours={min(block_counts[_container_id(block)].bit_length(), 4)},page={not _container_id(block)}",
                f"headline={headline_kind},named={bool(context.roles)}",
                f"length={min(len(text).bit_length(), 10)}",
                f"linked={math.ceil(3 * block.linked_share)}",
                f"sentence={text[-1] in '.!?。'}",
                f"copyright={'©' in text}",
            ]
        )
    return features


def _container_id(block: Block) -> int:
    """Return the ID of the block's container. A ``div`` with bare text counts as a paragraph, not a container."""
    return (
        block.place.outer_container
        if block.place.block_tag == "div"
        else block.place.container
    )


def _prose_length(block: Block) -> float:
    """Count potential article characters, excluding link text and blocks in boilerplate regions."""
    roles = block.place.roles
    return (
        len(block.text)
        * (1 - block.linked_share)
        * (roles[-1:] in ((), ("content",)) and "comments" not in roles)
    )


def _headline_kinds(blocks: list[Block]) -> list[str]:
    """Classify each block by the ``h1`` it falls under, to locate articles that no tag or class identifies.

    A headline's scope ends at the next headline, or at the end of its lowest common ancestor with the following
    block. If that ancestor spans the whole page, the headline is treated as the site title. Of the remaining
    headlines, the one with the most prose is the main headline.
    """
    page_depth = min((block.fork for block in blocks[1:]), default=0)
    headline_indices, prose_lengths, headline_index, scope_depth = (
        [],
        Counter(),
        None,
        0,
    )
    for index, block in enumerate(blocks):
        if block.place.block_tag == "h1" and index + 1 < len(blocks):
            scope_depth = blocks[index + 1].fork
            headline_index = index if scope_depth > page_depth else None
        elif block.fork < scope_depth:
            headline_index = None
        headline_indices.append(headline_index)
        if headline_index is not None:
            prose_lengths[headline_index] += _prose_length(block)
    if not prose_lengths:
        return ["absent"] * len(blocks)
    kinds = {None: "none", max(prose_lengths, key=prose_lengths.get): "main"}
    return [kinds.get(headline_index, "minor") for headline_index in headline_indices]


def _content_markers(context: DomContext) -> set[str]:
    return {"article", "main", "content"}.intersection(
        (*context.landmarks, *context.roles)
    )


class _BlockParser(HTMLParser):
    """HTML parser that tracks a stack of open elements and closes unclosed tags as a browser would."""

    def __init__(self):
        super().__init__()
        self.blocks: list[Block] = []
        self._open: list[tuple[str, DomContext]] = [("", DomContext())]
        self._open_counts: Counter[str] = Counter()
        self._containers = 0
        self._pieces: list[str] = []
        self._linked = 0
        self._fork = 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in ("html", "head", "body"):
            return
        attr_map = {name: value or "" for name, value in attrs}
        skip_text = (
            tag in SKIPPED_TAGS
            or "hidden" in attr_map
            or bool(_HIDDEN_STYLE.search(attr_map.get("style", "")))
        )
        if tag not in INLINE_TAGS and tag not in SKIPPED_TAGS:
            self.end_block()
            for implied_tag in ("p", *sorted(_IMPLIED_END_TAGS.get(tag, ()))):
                if self._open[-1][1].block_tag == implied_tag:
                    self.handle_endtag(implied_tag)
        if tag not in VOID_TAGS:
            self._open.append((tag, self._enter(tag, attr_map, skip_text)))
            self._open_counts[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        while self._open_counts[tag]:
            if tag in INLINE_TAGS and self._open[-1][0] not in INLINE_TAGS:
                return
            if self._open[-1][0] not in INLINE_TAGS:
                self.end_block()
            closed_tag, _ = self._open.pop()
            self._open_counts[closed_tag] -= 1
            self._fork = min(self._fork, self._open[-1][1].depth)
            if closed_tag == tag:
                return

    def handle_data(self, data: str) -> None:
        if not self._open[-1][1].unread:
            self._pieces.append(data)
            self._linked += len(data.strip()) if self._open_counts["a"] else 0

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Parse ``<![...>`` as a comment, as browsers do. The base class raises on unknown keywords."""
        return self.parse_bogus_comment(i, report)

    def end_block(self) -> None:
        if self._pieces and not (context := self._open[-1][1]).unread:
            if text := " ".join("".join(self._pieces).split()):
                self.blocks.append(
                    Block(text, min(self._linked / len(text), 1), context, self._fork)
                )
                self._fork = context.depth
            self._pieces, self._linked = [], 0

    def close(self) -> None:
        super().close()
        while self._open[-1][1].unread:
            self._open.pop()

    def _enter(self, tag: str, attr_map: dict[str, str], skip_text: bool) -> DomContext:
        parent = self._open[-1][1]
        if skip_text or parent.unread:
            return DomContext(tag, depth=parent.depth, unread=True)
        if tag in INLINE_TAGS:
            return parent
        names = " ".join(
            attr_map[attr]
            for attr in ("class", "id", "role", "itemprop")
            if attr in attr_map
        )
        roles = (
            {
                _ROLE_BY_WORD.get(word.lower())
                for word in _NAME_WORD.findall(_MODIFIER.sub("", names))
            }
            if names
            else set()
        )
        roles = (roles | {_ROLE_BY_TAG.get(tag)}) - {None}
        # Other roles take precedence over content: in post-comments, "post" only qualifies "comments".
        roles = sorted(roles - {"content"} or roles)
        self._containers += tag in _CONTAINER_TAGS
        return DomContext(
            tag,
            parent.landmarks | {tag} if tag in _ROLE_BY_TAG else parent.landmarks,
            (
                (*(role for role in parent.roles if role not in roles), *roles)
                if roles
                else parent.roles
            ),
            self._containers if tag in _CONTAINER_TAGS else parent.container,
            parent.container if tag in _CONTAINER_TAGS else parent.outer_container,
            parent.depth + 1,
        )
