"""Page region features extracted from an HTML element's tag and attributes.

A class, id or role names a region *explicitly* if all its words are layout terms, as in
``ad-slot``. With any other word, as in ``side-effects`` or ``overflow-hidden``, it is only a *hint*.
Neither is a hard rule: both are features for the classifier, which learns how to weight them.
"""

import re
import zlib
from collections.abc import Iterator
from typing import NamedTuple

# Page regions and the keywords that commonly identify them in class names, ids and roles.
REGION_WORDS = {
    "article": "article content entry main post prose story",
    "header": "banner brand header logo masthead tagline topbar",
    "byline": "author byline dateline meta tags",
    "menu": (
        "breadcrumb breadcrumbs menu menubar nav navbar navigation pager pagination share sharing "
        "social toc"
    ),
    "footer": "colophon contentinfo copyright foot footer legal",
    "sidebar": "aside complementary popular rail recommended related side sidebar trending widget",
    "notice": "alert consent cookie cookies dialog disclaimer gdpr modal notice popup",
    "advert": (
        "ad ads adsbygoogle adsense advert advertisement advertising promo sponsor sponsored"
    ),
    "form": "form login newsletter search signup subscribe",
    "comments": "comment commentlist comments discussion disqus replies reply respond responses",
    "hidden": "hidden",
}
# Generic words that only describe a region's structure, position or owner.
LAYOUT_WORDS = """
    area articles bar block body bottom box buttons col column container global inline inner item
    items left links list outer page panel posts primary reader right secondary section site slot
    text thread top unit user wrap wrapper
""".split()
# Region keywords that can also be the topic of a section whose id is derived from its title.
TOPIC_WORDS = """
    advertising brand consent cookie cookies copyright dialog discussion form legal logo menu
    navigation rail responses search sharing social
""".split()
# Modifiers indicating that a name describes an element's state rather than its region.
STATE_WORDS = "disabled enabled free has no with without".split()
# Classes that common CSS frameworks use to hide an element.
HIDING_CLASSES = "d-none is-hidden screen-reader-text sr-only visually-hidden".split()
# Attributes that advert scripts use to locate their slots.
ADVERT_ATTRIBUTES = "data-ad data-ad-client data-ad-slot data-ad-unit".split()
# Controls and embedded media. They can appear inside a paragraph, but their text is not prose.
CONTROL_TAGS = """
    audio button canvas datalist label noscript object select svg template video
""".split()
# Semantic tags that identify a region on their own.
REGION_TAGS = {
    "article": "article main",
    "header": "header",
    "menu": "nav menu",
    "footer": "footer",
    "sidebar": "aside",
    "notice": "dialog",
    "form": "form fieldset",
    "hidden": " ".join(CONTROL_TAGS),
}
BLOCK_TAGS = """
    body div section p h1 h2 h3 h4 h5 h6 ul ol li dl dt dd table tr td th caption blockquote pre
    figure figcaption address center details summary hgroup article main header nav menu footer
    aside dialog form fieldset
""".split() + CONTROL_TAGS
REGIONS = list(REGION_WORDS)
TAG_NUMBERS = {tag: index for index, tag in enumerate(BLOCK_TAGS)}
NO_REGION = -1

# A tag path is a bitmask of block tags, explicit regions, hinted regions, links, hidden elements,
# and hash buckets for all other words in names.
_NAME_BITS = 32
LINK = 1 << len(BLOCK_TAGS) + 2 * len(REGIONS)
_HIDDEN_BIT = LINK << 1
PATH_BITS = _HIDDEN_BIT.bit_length() + _NAME_BITS

_REGION_OF_WORD, _REGION_OF_TAG = (
    {
        word: REGIONS.index(region)
        for region, words in mapping.items()
        for word in words.split()
    }
    for mapping in (REGION_WORDS, REGION_TAGS)
)
_KNOWN_WORDS = frozenset([*_REGION_OF_WORD, *LAYOUT_WORDS])
_NAMING_ATTRIBUTES = ("class", "id", "role", "itemprop")
_ATTRIBUTE = re.compile(
    r"""([^\s/=]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?""", re.ASCII
)
_INVISIBLE = re.compile(
    r"(?:^|;)\s*+(?:display\s*+:\s*+none|visibility\s*+:\s*+hidden)", re.I
)
_RESPONSIVE_DISPLAY_CLASS = re.compile(
    r"\b(?:sm|md|lg|xl)[:-](?:block|flex|grid|inline|table)\b"
)
_NAME_WORDS = re.compile(r"[A-Z]?[^\W\dA-Z_]+|[A-Z]+")


class ElementFeatures(NamedTuple):
    """An element's own path bits and the ``REGIONS`` indices of its explicit and hinted regions."""

    bits: int
    region: int
    hint: int


def region_bit(region: str) -> int:
    """Return the tag path bit that is set when an element on the path explicitly names ``region``."""
    return 1 << len(BLOCK_TAGS) + REGIONS.index(region)


def parse_attributes(text: str) -> dict[str, str]:
    """Parse a start tag's attributes, keyed by lower-case name, keeping the first of duplicates."""
    matches = reversed(_ATTRIBUTE.findall(text))
    return {
        name.lower(): double_quoted or single_quoted or unquoted
        for name, double_quoted, single_quoted, unquoted in matches
    }


def extract_element_features(
    tag: str, attribute_text: str, is_article_section: bool = False
) -> ElementFeatures:
    """Extract an element's features. If several regions match, use the last in ``REGIONS``.

    The id of an article section or heading does not count as a region if it could be the topic.
    """
    bits = 1 << TAG_NUMBERS[tag] if tag in TAG_NUMBERS else 0
    explicit_regions = [_REGION_OF_TAG[tag]] if tag in _REGION_OF_TAG else []
    hinted_regions = []
    attributes = parse_attributes(attribute_text) if attribute_text else {}
    if "-" in tag:
        # Custom element names are author-defined, so treat them as class names.
        attributes["class"] = f"{tag} {attributes.get('class', '')}"
    if attributes:
        bits |= LINK if tag == "a" and "href" in attributes else 0
        if "hidden" in attributes or _INVISIBLE.search(attributes.get("style", "")):
            bits |= _HIDDEN_BIT
            explicit_regions.append(REGIONS.index("hidden"))
        for attribute, words in _tokenize_names(attributes):
            unknown_words = words - _KNOWN_WORDS
            regions = [
                _REGION_OF_WORD[word] for word in words if word in _REGION_OF_WORD
            ]
            is_topic = (
                is_article_section and attribute == "id" and words.issubset(TOPIC_WORDS)
            )
            if regions and words.isdisjoint(STATE_WORDS) and not is_topic:
                (hinted_regions if unknown_words else explicit_regions).extend(regions)
            for word in unknown_words:
                bits |= _HIDDEN_BIT << 1 + zlib.crc32(word.encode()) % _NAME_BITS
    for offset in (
        *explicit_regions,
        *(len(REGIONS) + region for region in hinted_regions),
    ):
        bits |= 1 << len(BLOCK_TAGS) + offset
    return ElementFeatures(
        bits,
        max(explicit_regions, default=NO_REGION),
        max(hinted_regions, default=NO_REGION),
    )


def _tokenize_names(attributes: dict[str, str]) -> Iterator[tuple[str, set[str]]]:
    """Yield the source attribute and the set of words for each of an element's names."""
    for attribute, value in attributes.items():
        if attribute in _NAMING_ATTRIBUTES:
            names = {
                "hidden" if name in HIDING_CLASSES else name for name in value.split()
            }
            if "hidden" in names and _RESPONSIVE_DISPLAY_CLASS.search(value):
                names.remove("hidden")
            yield from ((attribute, _words(name)) for name in names)
        elif attribute in ADVERT_ATTRIBUTES:
            yield attribute, {"ad"}
        elif attribute == "aria-label" and (words := _words(value)) <= _KNOWN_WORDS:
            yield attribute, words


def _words(name: str) -> set[str]:
    return set(map(str.lower, _NAME_WORDS.findall(name)))
