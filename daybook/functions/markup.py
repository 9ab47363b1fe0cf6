"""Extract records from HTML pages by CSS class.

Published pages are often malformed, so parsing is lenient: an end tag closes the nearest open
element with that name and all its descendants, unmatched end tags are ignored, and unclosed
elements are closed at the end of the page. Scripts, styles and comments are treated as raw text.
"""

import html
import re
from collections import defaultdict
from collections.abc import Mapping, Sequence
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from daybook import schemas

# Maps each record's CSS class to the CSS classes of its fields.
RecordSpec = Mapping[str, Sequence[str]]

# HTML elements that never have content.
_VOID_TAGS = (
    "area base br col embed hr img input link meta param source track wbr".split()
)

# Matches text and the markup after it. Possessive quantifiers avoid backtracking on malformed HTML.
_TOKEN = re.compile(
    rf"""
    (?P<text> (?: [^<]++ | <(?![a-z!?/]) )*+ )
    (?:
        # A start tag: its name, then attributes, whose quoted values may hold anything.
        <(?P<start>
            (?: (?P<text_only>script|style)(?=[\s/>])
              | (?:{"|".join(_VOID_TAGS)})(?=[\s/>])
              | (?P<name>[a-z][^\s/>]*+) )
            (?: [^>=]++ | =\s*"[^"]*+" | =\s*'[^']*+' | = )*+ )
        # A leaf, which holds nothing but text, is taken together with its end tag.
        (?: (?<!/)
            (?P<leaf> > (?(text_only) (?: [^<]++ | <(?!/\s*(?P=text_only)\s*>) )*+ | [^<]*+ ) )
            (?(text_only) [^>]*+>? | </(?P=name)> )
          | > )
      | </\s*(?P<end>[a-z][^\s/>]*+)[^>]*+>
      | <(?P<comment>!--.*?)(?:--\s*>|\Z)
        # A declaration, or a tag that the end of the page cuts off.
      | <[^>]*+>?
    )?
    """,
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE = re.compile(
    r"""([^\s/=]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?|(/)\Z"""
)
_TAG_NAME = re.compile(r"[^\s/]+", re.ASCII)
# Python rejects integers with thousands of digits, and eight already exceed the largest code point.
_OVERLONG_NUMBER = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")


def extract_records(page: Column, spec: RecordSpec) -> Column:
    """Parse an HTML column into an array of ``(record_class, pos, fields)`` structs.

    ``fields`` has an entry for each field class found on a descendant of the record. Its
    text is null if the first matching element is empty or has multiple children.
    """
    result_type = DataType.fromDDL(f"ARRAY<STRUCT<{schemas.RECORD}>>")
    arrow_type = to_arrow_type(result_type)

    @F.arrow_udf(result_type)
    def parse_records(pages: pa.Array) -> pa.Array:
        parser = RecordParser(spec)
        return pa.array(
            [parser.records(body.as_py() or "") for body in pages], arrow_type
        )

    # Mark the UDF nondeterministic so the optimizer does not re-run it in downstream filters.
    return parse_records.asNondeterministic()(page)


def decode_entities(text: str) -> str:
    """Decode HTML character references of any length. Out-of-range code points become U+FFFD."""
    if "&" not in text:
        return text
    return html.unescape(_OVERLONG_NUMBER.sub(r"&#\1", text))


class RecordParser:
    """Single-pass HTML parser that extracts records from one page at a time."""

    def __init__(self, spec: RecordSpec):
        self.spec = spec
        self.wanted = set(spec).union(*spec.values())
        self.read_tag = lru_cache(maxsize=4_096)(self._read_tag)

    def records(self, page: str) -> list[tuple]:
        """Return records in document order, each with a zero-based position within its class."""
        counts, records = defaultdict(int), []
        for name, matches in self._scan(page):
            fields = [
                (key, _get_single_child_text(matches[key]))
                for key in self.spec[name]
                if key in matches
            ]
            records.append((name, counts[name], fields))
            counts[name] += 1
        return records

    def _scan(self, page: str) -> list[tuple[str, dict]]:
        """Return each record's class and the children of its first descendant per target class.

        ``children`` and ``matches`` track the innermost open element. When that element closes,
        its matches are merged into its parent's.
        """
        records, stack, open_count = [], [], defaultdict(int)
        children, matches, pending_text = [], {}, ""

        def close_innermost() -> str:
            nonlocal children, matches
            child_matches = matches
            tag, children, matches = stack.pop()
            open_count[tag] -= 1
            for name, content in child_matches.items():
                matches.setdefault(name, content)
            return tag

        for text, start, text_only, _, leaf, end, comment in _TOKEN.findall(page):
            pending_text += text
            if not (start or comment or open_count[end := end.lower()]):
                continue
            if pending_text:
                children.append(pending_text)
                pending_text = ""
            if start:
                tag, classes, is_empty = self.read_tag(start)
                content, child_matches = [], {}
                if len(leaf) > 1:
                    content.append(
                        _escape_entities(leaf[1:]) if text_only else leaf[1:]
                    )
                children.append(content)
                for name in classes:
                    matches.setdefault(name, content)
                    if name in self.spec:
                        records.append((name, child_matches))
                if not (leaf or is_empty):
                    stack.append((tag, children, matches))
                    open_count[tag] += 1
                    children, matches = content, child_matches
            elif comment:
                children.append(_escape_entities(comment.removeprefix("!--")))
            else:
                while close_innermost() != end:
                    pass
        if pending_text:
            children.append(pending_text)
        while stack:
            close_innermost()
        return records

    def _read_tag(self, start: str) -> tuple[str, list[str], bool]:
        """Return a start tag's name, its target classes and whether it is void or self-closing."""
        tag = _TAG_NAME.match(start)[0]
        classes, slash = "", ""
        for name, double_quoted, single_quoted, bare, slash in _ATTRIBUTE.findall(
            start, len(tag)
        ):
            if name.lower() == "class":
                classes = double_quoted or single_quoted or bare
        target_classes = sorted(
            self.wanted.intersection(decode_entities(classes).split())
        )
        return tag.lower(), target_classes, bool(slash) or tag.lower() in _VOID_TAGS


def _get_single_child_text(content: list | str) -> str | None:
    """Descend to the text node, or return None if any level has zero or multiple children."""
    while isinstance(content, list):
        if len(content) != 1:
            return None
        content = content[0]
    return decode_entities(content)


def _escape_entities(text: str) -> str:
    """Escape ampersands in raw text so that :func:`decode_entities` restores it verbatim."""
    return text.replace("&", "&amp;")
