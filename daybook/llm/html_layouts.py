"""Labelled training pages for unlabelled corpora.

Pages with semantic article markup can be labelled from that markup, but they generalise poorly to
pages without it. Their text is therefore also rendered into random layouts with known labels,
using semantic tags, semantic class names, or neither. Many of these layouts give the content
misleading names and insert boilerplate in the middle of paragraphs.
"""

import random
import re
import string
from collections.abc import Callable, Sequence
from html import escape
from typing import NamedTuple

from daybook.llm.html_blocks import Block, extract_leaf_blocks
from daybook.llm.html_names import (
    BLOCK_TAGS,
    CONTROL_TAGS,
    LAYOUT_WORDS,
    REGION_TAGS,
    REGION_WORDS,
    REGIONS,
    region_bit,
)

# Common boilerplate phrases for the regions around an article.
PHRASES = {
    "header": "Skip to content|The Daily Journal|News and opinion since 1998|Welcome to our site",
    "byline": "By our staff|Posted on 3 May 2021|5 min read|Share this article|Tags: news, world",
    "menu": "Home|News|About us|Contact|Products|Blog|Sign in|Help|Next page|Archive|Sport",
    "footer": "© 2021 All rights reserved.|Privacy policy|Terms of use|Copyright Example Ltd.",
    "sidebar": "Related articles|Most read|You may also like|Popular posts|More stories|Follow us",
    "notice": (
        "We use cookies to improve your experience. By continuing you accept our cookie policy."
        "|This site uses cookies.|Please enable JavaScript to use this site.|Accept all"
        "|Subscribe to continue reading."
    ),
    "advert": "Advertisement|Sponsored|Buy now and save 50%!|Limited offer: free shipping today!",
    "form": "Subscribe to our newsletter|Your email address|Search|Sign up|Password|Send",
    "comments": "Comments|3 comments|Leave a reply|Reader comments|Join the discussion",
    "commenter": "Guest says:|reader42 wrote:|Posted by anna, 2 hours ago|Anonymous, 4 May 2021",
    "hidden": "Loading...|Close|Open menu",
}
# Non-paragraph article content, as (container tag, block tag, max words per block).
_INSERTED_BLOCK_SPECS = (
    ("", "h2", 8),
    ("", "h3", 8),
    ("", "h4", 6),
    ("", "pre", 30),
    ("", "blockquote", 40),
    ("ul", "li", 20),
    ("ul", "li", 3),
    ("ol", "li", 20),
    ("ol", "li", 3),
    ("blockquote", "p", 40),
    ("blockquote", "footer", 4),
    ("section", "p", 60),
    ("table", "td", 4),
    ("table", "th", 3),
    ("dl", "dd", 20),
    ("dl", "dt", 3),
    ("details", "summary", 4),
    ("figure", "figcaption", 12),
)
_LINK_ITEMS = (
    "<li>{}</li>",
    "<li>{}</li>",
    "<div>{}</div>",
    "<p>{}",
    "{} | ",
    "{}<br>",
)
_INLINE_TAGS = ("span", "span", "ins", "small", 'a href="/"')
_INLINE_REGIONS = (
    "advert advert advert comments form hidden menu notice sidebar".split()
)
_CONTENT_MARKER = "\ue000"
_HEADLINE = re.compile(f"<h1[^>]*>{_CONTENT_MARKER}")
_BOILERPLATE_MASK = sum(map(region_bit, REGIONS)) - region_bit("article")


class LabelledPage(NamedTuple):
    """A page's blocks and their labels: True for content, False for boilerplate, None if unknown."""

    blocks: Sequence[Block]
    is_content: Sequence[bool | None]


def label_by_landmarks(blocks: Sequence[Block]) -> LabelledPage | None:
    """Label a page from its markup, or return None if at most a third of its text is content.

    Article blocks that only have a hint of another region are left unlabelled.
    """

    def is_content(block: Block) -> bool | None:
        allowed_mask = region_bit("header") if BLOCK_TAGS[block.tag] == "h1" else 0
        in_article = block.path >> BLOCK_TAGS.index("article") & 1
        if not in_article or block.path & _BOILERPLATE_MASK & ~allowed_mask:
            return False
        return None if block.hint > REGIONS.index("article") else True

    labels = [is_content(block) for block in blocks]
    content_chars = sum(
        len(block.text) for block, label in zip(blocks, labels) if label
    )
    has_enough_content = 3 * content_chars > sum(len(block.text) for block in blocks)
    return LabelledPage(blocks, labels) if has_enough_content else None


def generate_random_layouts(
    words: Sequence[str], count: int, seed: int
) -> list[LabelledPage]:
    """Generate ``count`` pages from spans of ``words``, padding short input with random words."""
    rng = random.Random(seed)
    words = [*words, *(_generate_random_word(rng) for _ in range(1_000 - len(words)))]
    pages = []
    for _ in range(count):
        blocks = extract_leaf_blocks(_LayoutGenerator(rng, words).page())
        clean_blocks = [
            block._replace(text=block.text.replace(_CONTENT_MARKER, ""))
            for block in blocks
        ]
        pages.append(
            LabelledPage(
                clean_blocks, [_CONTENT_MARKER in block.text for block in blocks]
            )
        )
    return pages


def _generate_random_word(rng: random.Random) -> str:
    return "".join(rng.choices(string.ascii_lowercase, k=rng.randint(3, 8)))


class _LayoutGenerator:
    """Generator for one random page, with content text prefixed by ``_CONTENT_MARKER``."""

    def __init__(self, rng: random.Random, words: Sequence[str]):
        self.chance, self.words = rng, words
        self.telling_tags = rng.choice((0, 0, 0.6, 1, 1))
        self.telling_names = rng.choice((0, 0, 0.6, 1, 1))
        self.misleading = rng.choice((0, 0.1, 0.25, 0.5))
        self.interrupted = rng.choice((0, 0, 0.1, 0.4))
        self.item_tags = ("div", "li", "article" if self.telling_tags else "div")
        self.fullness = rng.choice((0, 0.3, 0.3, 0.5, 0.5, 0.5, 0.8, 0.8, 0.8))
        self.paragraph_words = rng.choice((2, 4, 12, 30, 30, 60, 60, 120, 400))
        self.is_flat = self.maybe(0.3)
        self.in_article = False

    def page(self) -> str:
        top = self.some(
            self.notice, self.header, self.menu, self.menu, self.advert, self.hidden
        )
        after = self.some(self.comments, self.form, self.sidebar, self.advert)
        column = self.plain(
            (self.article() if self.maybe(0.97) else self.withheld()) + after
        )
        if self.maybe(0.15 if self.is_flat else 0.45):
            column = self.region("article", lambda _: self.some(self.menu) + column)
        columns = [column, self.some(self.sidebar)]
        self.chance.shuffle(columns)
        bottom = self.some(self.footer, self.footer, self.notice)
        if self.maybe(0.12):
            footer_html = bottom or self.phrase("footer", False) + " " + self.run(8)
            rows = top, "<td>".join(columns), footer_html
            return (
                "<table>" + "".join(f"<tr><td>{row}</tr>" for row in rows) + "</table>"
            )
        page = self.plain(top + self.plain("".join(columns)) + bottom)
        return f"<form>{page}</form>" if self.maybe(0.03) else page

    def article(self) -> str:
        if self.maybe(0.1):
            lines = self.several(lambda: f"{self.sentences(60)}<br>", 4)
            return self.block(
                _CONTENT_MARKER + lines, "div", "div", "p", "span", "pre", "section"
            )
        self.in_article = True
        headline = self.content(self.chance.choice(("h1", "h1", "h1", "h2")), 12)
        byline = self.some(self.byline)
        header = headline + byline if self.maybe(0.85) else ""
        if self.maybe(0.2):
            header = f"<header>{header}</header>"
        elif self.maybe(0.2):
            header = self.plain(header)
        tag = self.chance.choice(("p", "p", "p", "p", "div"))
        parts = [self.passage(tag)]
        for _ in range(self.chance.choice((0, 0, 1, 1, 2, 3, 4, 6, 9, 15))):
            if self.maybe(0.2 * self.fullness):
                renderers = (
                    self.advert,
                    self.advert,
                    self.sidebar,
                    self.form,
                    self.notice,
                )
                parts.append(
                    self.chance.choice((*renderers, self.hidden, self.named_line))()
                )
            if self.maybe(0.05 * self.telling_names):
                class_name = self.hinting_name("advert")
                parts.append(f'<div class="{class_name}">{self.aside(True, 1)}</div>')
            parts.append(self.insert() if self.maybe(0.2) else "")
            if self.maybe(0.12):
                parts.append(self.content(self.chance.choice(("h2", "h2", "h3")), 4))
            parts.append(self.passage(tag))
        parts.append(self.insert() if self.maybe(0.2) else "")
        body = self.plain("".join(parts)) if self.maybe(0.4) else "".join(parts)
        if self.maybe(0.1):
            lines = self.several(
                lambda: f"{self.sentences(self.paragraph_words)}<br>", 6
            )
            header, body = (
                header * self.maybe(0.5),
                f"<p></p>{_CONTENT_MARKER}{lines}<p></p>",
            )
        if self.maybe(0.3):
            body += self.some(self.byline, self.footer, self.comments, self.hidden)
        self.in_article = False
        if self.maybe(0.05):
            return header + body
        if self.maybe(0.15 if header else 0.4):
            return self.plain(f"<div>{header}{body}</div>")
        if self.maybe(0.15):
            return header + self.region("article", lambda _: body)
        return self.region("article", lambda _: header + body)

    def passage(self, tag: str) -> str:
        """Render a paragraph, or a section of paragraphs whose id resembles a boilerplate name."""
        if not self.maybe(self.misleading / 2):
            return self.content(tag, self.paragraph_words)
        heading = self.content("h2", 6) * self.maybe(0.5)
        inner_html = heading + self.several(
            lambda: self.content(tag, self.paragraph_words), 2
        )
        outer_tag = self.chance.choice(("section", "section", "div"))
        return (
            f'<{outer_tag} id="{self.false_hint(outer_tag)}">{inner_html}</{outer_tag}>'
        )

    def insert(self) -> str:
        """Render non-paragraph content, such as a heading, list or table."""
        outer_tag, inner_tag, max_words = self.chance.choice(_INSERTED_BLOCK_SPECS)
        if not outer_tag:
            return self.content(inner_tag, max_words)
        children = self.several(lambda: self.content(inner_tag, max_words), 4)
        return f"<{outer_tag}{self.false_name(outer_tag)}>{'<tr>' * (outer_tag == 'table')}{children}</{outer_tag}>"

    def header(self) -> str:
        def render_body(is_explicit: bool) -> str:
            site_name = self.phrase("header", is_explicit)
            site_name = self.link(site_name) if self.maybe(0.3) else site_name
            title = self.block(site_name, "h1", "h1", "h2", "div", "p")
            return title + self.some(
                lambda: self.block(self.phrase("header", is_explicit)), self.menu
            )

        return self.region("header", render_body)

    def menu(self) -> str:
        return self.region(
            "menu",
            lambda is_explicit: self.links("menu", 3) + self.aside(is_explicit, 0.2),
        )

    def byline(self) -> str:
        return self.region(
            "byline", lambda is_explicit: self.block(self.phrase("byline", is_explicit))
        )

    def footer(self) -> str:
        def render_body(is_explicit: bool) -> str:
            phrases = self.several(lambda: self.phrase("footer", is_explicit) + " ", 3)
            legal_notice = self.block(phrases, "p", "div", "span", "address")
            return (
                self.some(lambda: self.links("footer", 3))
                + legal_notice
                + self.aside(is_explicit)
            )

        return self.region("footer", render_body)

    def sidebar(self) -> str:
        def render_teaser() -> str:
            title = self.block(self.link(self.run(9)), "h3", "h4", "div")
            return self.block(
                title + self.block(self.sentences(20), "p"), *self.item_tags
            )

        def render_body(is_explicit: bool) -> str:
            heading = self.block(
                self.phrase("sidebar", is_explicit), "h2", "h3", "h4", "div"
            )
            if is_explicit and self.maybe(0.4):
                return self.some(lambda: heading) + self.paragraphs()
            items = (
                self.several(render_teaser, 3)
                if self.maybe(0.3)
                else self.links("sidebar", 9)
            )
            return heading + items + self.aside(is_explicit)

        return self.region("sidebar", render_body)

    def notice(self) -> str:
        def render_body(is_explicit: bool) -> str:
            text = self.aside(is_explicit) or self.block(
                self.phrase("notice", False), "p", "span"
            )
            return text + self.some(lambda: self.block("Accept", "button"))

        return self.region("notice", render_body)

    def advert(self) -> str:
        def render_body(is_explicit: bool) -> str:
            ad_text = (
                self.phrase("advert", False)
                + " "
                + self.some(lambda: self.link(self.run(12)))
            )
            return self.aside(is_explicit, 0.7) or self.block(ad_text, "p", "span")

        return self.region("advert", render_body)

    def form(self) -> str:
        def render_body(is_explicit: bool) -> str:
            def render_field() -> str:
                return self.block(
                    self.phrase("form", is_explicit), "label", "button", "p", "h3"
                )

            return self.aside(is_explicit) + self.several(render_field, 3)

        return self.region("form", render_body)

    def comments(self) -> str:
        def render_body(is_explicit: bool) -> str:
            has_author = not is_explicit or self.maybe(0.6)
            has_reply_link = self.maybe(0.5)
            tag = self.chance.choice(self.item_tags)

            def render_comment() -> str:
                author = (
                    self.block(
                        self.phrase("commenter", is_explicit), "div", "p", "b", "h4"
                    )
                    * has_author
                )
                text = self.block(
                    self.sentences(self.chance.choice((15, 40, 100))), "p"
                )
                return self.block(
                    author + text + self.link("Reply") * has_reply_link, tag
                )

            heading = self.block(self.phrase("comments", is_explicit), "h2", "h3", "h4")
            thread = (
                self.paragraphs()
                if is_explicit and self.maybe(0.3)
                else self.several(render_comment, 5)
            )
            return heading * (not is_explicit or self.maybe(0.6)) + thread

        return self.region("comments", render_body)

    def paragraphs(self) -> str:
        """Render boilerplate prose that differs from an article only in markup and may be longer."""
        return self.several(
            lambda: f"<p>{self.sentences(40)}</p>", self.chance.choice((3, 3, 24))
        )

    def hidden(self) -> str:
        if self.maybe(0.3):
            return self.block(
                self.aside(True, 0.5) or self.sentences(12), *CONTROL_TAGS
            )
        tag = self.chance.choice(("div", "p"))
        attribute = self.chance.choice(("hidden", "class=hidden"))
        prose = (
            self.aside(True) if tag == "div" else self.sentences(self.paragraph_words)
        )
        return f"<{tag} {attribute}>{prose or self.phrase('hidden', True)}</{tag}>"

    def withheld(self) -> str:
        tag = self.chance.choice(("article", "article", "div"))
        return f"<{tag} hidden><h1>{self.run(9)}</h1>{self.paragraphs()}</{tag}>"

    def named_line(self) -> str:
        class_name = self.telling_name(
            self.chance.choice((*_INLINE_REGIONS, "byline", "footer"))
        )
        return f'<p class="{class_name}">{self.sentences(self.paragraph_words)}</p>'

    def region(self, name: str, render_body: Callable[[bool], str]) -> str:
        """Render a region, passing ``render_body`` whether the markup identifies it explicitly."""
        use_semantic_tag = name in REGION_TAGS and self.maybe(self.telling_tags)
        tags = (
            REGION_TAGS[name].split()
            if use_semantic_tag
            else ("div", "div", "div", "section")
        )
        tag = "div" if name == "advert" else self.chance.choice((tags[0], *tags))
        is_explicit = use_semantic_tag
        class_names = [_generate_random_word(self.chance)] * self.maybe(0.4)
        if self.maybe(self.telling_names):
            is_hint = self.maybe(0.3)
            class_names.append(
                self.hinting_name(name) if is_hint else self.telling_name(name)
            )
            # On a section or inside the article, a hint needs supporting phrases or links.
            is_ambiguous = tag == "section" or (self.in_article and name != "advert")
            is_explicit |= not (is_hint and is_ambiguous)
        inner_html = render_body(is_explicit)
        if name == "article":
            class_names.append(self.wrapper_name(inner_html))
        return f'<{tag} class="{" ".join(class_names)}">{inner_html}</{tag}>'

    def plain(self, html: str) -> str:
        for _ in range(0 if self.is_flat else self.chance.choice((0, 0, 1, 1, 2))):
            class_names = f"{_generate_random_word(self.chance) * self.maybe(0.7)} {self.wrapper_name(html)}"
            html = f'<div class="{class_names}">{html}</div>'
        return html

    def content(self, tag: str, max_words: int) -> str:
        is_fragment = tag[0] in "ht" or (tag in ("li", "footer") and self.maybe(0.5))
        text = self.run(max_words) if is_fragment else self.sentences(max_words)
        if tag in ("h1", "h2") and self.maybe(0.12):
            return f"<{tag}>{self.link(_CONTENT_MARKER + text)}</{tag}>"
        if max_words > 12 and self.maybe(0.2):
            text += f" {self.link(self.run(5))} {self.sentences(max_words // 2)}"
        text = _CONTENT_MARKER + text
        if self.maybe(self.interrupted):
            suffix = _CONTENT_MARKER + self.chance.choice(
                (".", self.sentences(max_words))
            )
            prefix = _CONTENT_MARKER + self.run(max_words)
            before, after = self.chance.choice(
                ((text, ""), ("", text), *[(prefix, suffix)] * 2)
            )
            text = f"{before} {self.interruption()} {after}"
        return f"<{tag}{self.false_name(tag)}>{text}</{tag}>"

    def interruption(self) -> str:
        """Render a control, or an inline element holding boilerplate or part of the sentence."""
        if self.maybe(0.2):
            return self.block(
                self.phrase("hidden", True) * self.maybe(0.5), *CONTROL_TAGS
            )
        tag = self.chance.choice(_INLINE_TAGS)
        if self.maybe(0.5):
            region = self.chance.choice(_INLINE_REGIONS)
            text = self.sentences(20) if self.maybe(0.4) else self.phrase(region, True)
            is_hidden = region == "hidden" and self.maybe(0.6)
            is_hint = region == "advert" and self.maybe(0.3)
            class_name = (
                self.hinting_name(region) if is_hint else self.telling_name(region)
            )
            attribute = "hidden" if is_hidden else f"class={class_name}"
        else:
            class_name = self.false_hint(tag) if self.maybe(0.8) else "author"
            text = _CONTENT_MARKER + self.run(8)
            attribute = f"class={class_name}"
        return f"<{tag} {attribute}>{text}</{tag.split()[0]}>"

    def telling_name(self, region: str) -> str:
        layout_suffix = f"-{self.chance.choice(LAYOUT_WORDS)}" * self.maybe(0.3)
        return self.chance.choice(REGION_WORDS[region].split()) + layout_suffix

    def hinting_name(self, region: str) -> str:
        return self.telling_name(region) + self.several(
            lambda: f"-{_generate_random_word(self.chance)}", 2
        )

    def false_hint(self, tag: str) -> str:
        """Return a boilerplate-like name for content, with no advert hints on div or inline tags."""
        advert_regions = ["advert"] * (0 if tag in ("div", *_INLINE_TAGS) else 3)
        other_regions = [region for region in REGIONS[1:] if region != "advert"]
        return self.hinting_name(
            self.chance.choice((*other_regions, *advert_regions, "comments", "sidebar"))
        )

    def false_name(self, tag: str) -> str:
        return (
            f' class="{self.false_hint(tag)}"'
            if self.maybe(self.misleading / 2)
            else ""
        )

    def wrapper_name(self, inner_html: str) -> str:
        """Randomly name a wrapper like boilerplate, explicitly only if it contains the headline."""
        if not self.maybe(self.misleading):
            return ""
        if _HEADLINE.search(inner_html) and self.maybe(0.5):
            return self.telling_name(self.chance.choice(REGIONS[1:]))
        return self.false_hint("section")

    def aside(self, is_explicit: bool, probability: float = 0.4) -> str:
        """Randomly render non-article prose, kept short when only its position identifies it."""
        prose = self.sentences(
            self.chance.choice((10, 30, 100) if is_explicit else (10, 25))
        )
        return self.block(prose, "p", "div", "span") * self.maybe(
            probability if is_explicit else probability / 2
        )

    def links(self, region: str, max_words: int) -> str:
        def render_item() -> str:
            label = (
                self.run(max_words) if self.maybe(0.6) else self.phrase(region, False)
            )
            return template.format(self.link(label))

        template = self.chance.choice(_LINK_ITEMS)
        return self.block(
            render_item() + self.several(render_item, 5),
            "ul" if "<li>" in template else "div",
        )

    def phrase(self, category: str, is_explicit: bool) -> str:
        if self.maybe(0.5 if is_explicit else 0.25 * (not self.in_article)):
            return self.run(6 if is_explicit else 3)
        return self.chance.choice(PHRASES[category].split("|"))

    def sentences(self, max_words: int) -> str:
        return self.run(max_words).rstrip(".,") + "." * self.maybe(0.85)

    def run(self, max_words: int) -> str:
        length = self.chance.randint(
            1 if self.maybe(0.3) else max_words // 3 + 1, max_words
        )
        start = self.chance.randrange(len(self.words) - length)
        return escape(
            " ".join(self.words[start : start + length]).replace(_CONTENT_MARKER, "?")
        )

    def link(self, text: str) -> str:
        return f'<a href="/">{text}</a>'

    def block(self, inner_html: str, *tags: str) -> str:
        tag = self.chance.choice(tags or ("p", "div", "span"))
        return f"<{tag}>{inner_html}</{tag}>"

    def several(self, render: Callable[[], str], max_count: int) -> str:
        return "".join(render() for _ in range(self.chance.randint(1, max_count)))

    def some(self, *renderers: Callable[[], str]) -> str:
        fragments = [render() for render in renderers if self.maybe(self.fullness)]
        if self.maybe(0.3):
            self.chance.shuffle(fragments)
        return "".join(fragments)

    def maybe(self, probability: float) -> bool:
        return self.chance.random() < probability
