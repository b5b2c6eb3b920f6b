"""Parse HTML into leaf text blocks and featurize each by its tag path and hashed words."""

import re
from collections import Counter
from collections.abc import Iterator, Sequence
from html import unescape
from itertools import chain
from typing import NamedTuple
from zlib import crc32

import numpy as np

# Block-level elements. All others are treated as inline, except for custom elements.
BLOCK_TAGS = """address article aside blockquote body button caption center dd details dialog div dl
    dt fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 header label legend li main menu nav
    ol p pre section summary table td th tr ul""".split()

# Common keywords in class, id or role attributes that indicate an element's role.
ROLE_WORDS = {
    "content": "article content entry main post story",
    "menu": "breadcrumb breadcrumbs menu nav navbar navigation pager pagination toc",
    "header": "banner header masthead topbar",
    "footer": "contentinfo copyright foot footer legal",
    "sidebar": "aside complementary recommended related side sidebar teaser widget",
    "notice": "alert consent cookie cookies dialog gdpr modal notice popup",
    "advert": "ad ads advert advertisement adverts promo sponsor sponsored",
    "form": "login newsletter search share signup social subscribe",
    "comment": "comment comments discussion replies reply",
    "hidden": "hidden",
}

# One bit flag per tag and per role. Role keys are prefixed with a dot.
FEATURE_FLAGS = {
    name: 1 << bit
    for bit, name in enumerate([*BLOCK_TAGS, *(f".{role}" for role in ROLE_WORDS)])
}
WORD_BUCKETS = 64

_BYTE_ORDER_MARK = chr(0xFEFF)
_ROLE_FLAG_BY_WORD = {
    word: FEATURE_FLAGS[f".{role}"]
    for role, words in ROLE_WORDS.items()
    for word in words.split()
}
_MARKUP = re.compile(
    r"""<!--(?:-?>|.*?(?:-->|\Z))|<[!?][^>]*+>?"""
    r"""|<(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)>?""",
    re.DOTALL,
)
# End tag patterns for elements whose content is never rendered as text.
_NON_RENDERED_END_TAGS = {
    tag: re.compile(rf"</{tag}(?=[\s/>])[^>]*+>?|\Z", re.IGNORECASE)
    for tag in """audio canvas iframe noscript script select style svg template textarea title
        video""".split()
}
# Open elements that each start tag implicitly closes, in addition to <p>.
_IMPLIED_END_TAGS = {
    "li": ("li",),
    "dd": ("dd", "dt"),
    "dt": ("dd", "dt"),
    "td": ("td", "th"),
    "th": ("td", "th"),
    "tr": ("td", "th", "tr"),
}
_ROLE_ATTRIBUTE = re.compile(
    r"""(?<![\w-])(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|\S+)""", re.IGNORECASE
)
_MODIFIER = re.compile(r"\b(?:has|no|with)[-_]\S+")
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN = re.compile(
    r"""(?i)display\s*:\s*none|\shidden(?![\w-])|aria-hidden=["']?true"""
)
_LONG_CHAR_REFERENCE = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")


class Block(NamedTuple):
    words: list[bytes]
    # Feature flags of the enclosing element alone (own) and with all its ancestors (path).
    own: int
    path: int
    link_share: float
    # Number of elements closed, then opened, since the previous block.
    closed: int
    opened: int


def parse_blocks(html: str) -> list[Block]:
    """Return the text between block tags as blocks, in document order. Accepts any string."""
    blocks = []
    stack = [("", 0, 0)]
    open_counts = Counter()
    fragments, link_chars, in_link = [], 0, False
    prev_depth = min_depth = 1
    for text, is_end, tag, attributes in _tokenize_html(
        html.removeprefix(_BYTE_ORDER_MARK)
    ):
        if text:
            fragments.append(
                unescape(_LONG_CHAR_REFERENCE.sub(r"&#\1", text))
                if "&" in text
                else text
            )
            link_chars += in_link * len(fragments[-1])
        if tag == "a":
            in_link = not is_end
        elif tag == "br":
            fragments.append(" ")
        elif tag in FEATURE_FLAGS or tag == "hr" or "-" in tag:
            if fragments and (
                words := (block_text := "".join(fragments)).encode().split()
            ):
                depth_changes = prev_depth - min_depth, len(stack) - min_depth
                blocks.append(
                    Block(
                        words,
                        *stack[-1][1:],
                        link_chars / len(block_text),
                        *depth_changes,
                    )
                )
                prev_depth = min_depth = len(stack)
            fragments, link_chars = [], 0
            if is_end:
                initial_count = open_counts[tag]
                while initial_count and open_counts[tag] == initial_count:
                    open_counts[stack.pop()[0]] -= 1
                in_link = False
            else:
                while stack[-1][0] == "p" or stack[-1][0] in _IMPLIED_END_TAGS.get(
                    tag, ()
                ):
                    open_counts[stack.pop()[0]] -= 1
            min_depth = min(min_depth, len(stack))
            if not is_end and tag != "hr":
                role_flags = (
                    _parse_role_flags(attributes) if attributes and tag != "body" else 0
                )
                own_flags = FEATURE_FLAGS.get(tag, 0) | role_flags
                stack.append((tag, own_flags, own_flags | stack[-1][2]))
                open_counts[tag] += 1
    return blocks


def vectorize_blocks(blocks: Sequence[Block]) -> np.ndarray:
    """Build a feature row per block: own and path flags, hashed word counts and structural stats."""
    if not blocks:
        return np.empty((0, 0), np.float32)
    words, own_flags, path_flags, link_share, closed, opened = zip(*blocks)
    lengths = np.array([len(block_words) for block_words in words])
    flag_bits = (
        np.array([own_flags, path_flags]).T[..., None] >> np.arange(len(FEATURE_FLAGS))
        & 1
    )
    hashes = np.fromiter(map(crc32, chain.from_iterable(words)), np.int64)
    bucket_indices = (
        np.repeat(np.arange(len(blocks)) * WORD_BUCKETS, lengths)
        + hashes % WORD_BUCKETS
    )
    counts = np.bincount(bucket_indices, minlength=len(blocks) * WORD_BUCKETS).reshape(
        len(blocks), -1
    )
    stats = np.log1p([lengths, link_share, closed, opened]).T / [3, 1, 1, 1]
    features = [
        flag_bits.reshape(len(blocks), -1),
        counts / (lengths[:, None] + 2),
        stats.clip(max=2),
    ]
    return np.concatenate(features, axis=1, dtype=np.float32)


def _tokenize_html(html: str) -> Iterator[tuple[str, bool, str, str]]:
    """Yield (preceding text, is_end, tag, attributes) per token, then an <hr> to flush the rest."""
    position = 0
    while match := _MARKUP.search(html, position):
        is_end, tag, attributes = match.groups("")
        tag = tag.lower()
        yield html[position : match.start()], bool(is_end), tag, attributes
        position = match.end()
        if (
            tag in _NON_RENDERED_END_TAGS
            and not is_end
            and not attributes.endswith("/")
        ):
            position = _NON_RENDERED_END_TAGS[tag].search(html, position).end()
    yield html[position:], False, "hr", ""


def _parse_role_flags(attributes: str) -> int:
    flags = FEATURE_FLAGS[".hidden"] if _HIDDEN.search(attributes) else 0
    for attribute_value in _ROLE_ATTRIBUTE.findall(attributes):
        for word in _NAME_WORD.findall(_MODIFIER.sub("", attribute_value)):
            flags |= _ROLE_FLAG_BY_WORD.get(word.lower(), 0)
    return flags
