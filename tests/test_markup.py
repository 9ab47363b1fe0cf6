import time

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from daybook.functions.markup import RecordParser, decode_entities
from tests import brute_force

SPEC = {"r": ("a", "b"), "s": ("a", "r")}
FINDER = RecordParser(SPEC)


def find_records(html, record_class="r"):
    return [
        dict(fields) for name, _, fields in FINDER.records(html) if name == record_class
    ]


# The malformed HTML in this file is synthetic test data.
@pytest.mark.parametrize(
    ("inner", "value"),
    [
        ("plain", "plain"),
        ("  A &amp; B&nbsp;\n", "  A & B\N{NO-BREAK SPACE}\n"),
        ("<b><i>deep</i></b>", "deep"),
        ("A <b>B</b>", None),
        ("one<br>two", None),
        ("<br>", None),
        ("", None),
        ("<!-- a &amp; b -->", " a &amp; b "),
        ("<!---->", ""),
        ("text<!-- note -->", None),
        ("left</font>right", "leftright"),
        ("1 < 2", "1 < 2"),
        ("<script>'<b>&amp;'</script>", "'<b>&amp;'"),
    ],
)
def test_field_value_requires_single_child_node(inner, value):
    assert find_records(f'<li class="r"><p class="a">{inner}</p></li>') == [
        {"a": value}
    ]


@pytest.mark.parametrize(
    ("tag", "is_record"),
    [
        ('<LI CLASS="x\n r y">', True),
        ("<li class=r>", True),
        ("<li title='a > b' class = 'r r'>", True),
        ('<li class="R">', False),
        ('<li class="r-list">', False),
        ('<li data-class="r">', False),
        ("<li title='class=\"r\"'>", False),
        ('<!-- <li class="r"> -->', False),
        ("<script>'<li class=\"r\">'</script>", False),
        ('<li class="r"', False),
    ],
)
def test_record_requires_exact_class_token_on_valid_tag(tag, is_record):
    assert find_records(tag) == [{}] * is_record


def test_unclosed_record_takes_missing_fields_from_next_record():
    html = "<li class=r><p class=a>1</p><li class=r><p class=a>2</p><p class=b>3"
    assert find_records(html) == [{"a": "1", "b": "3"}, {"a": "2", "b": "3"}]


def test_closed_and_self_closing_records_ignore_later_fields():
    assert find_records(
        '<ul><li class="r"></ul><div class="r"/><p class="a">1</p>'
    ) == [{}, {}]


def test_oversized_numeric_entity_decodes_to_replacement_character():
    (record,) = find_records(f'<li class="r"><p class="a">&#{"9" * 5000};</p></li>')
    assert record == {"a": "\N{REPLACEMENT CHARACTER}"}


@pytest.mark.parametrize("zeros", [0, 7, 5_000])
def test_decode_entities_ignores_leading_zeros(zeros):
    text = "".join(
        f"&#{'0' * zeros}{code_point};" for code_point in (65, 128_578, 0, 650_000_000)
    )
    assert decode_entities(text) == "A🙂" + 2 * "\N{REPLACEMENT CHARACTER}"


@pytest.mark.parametrize("piece", ["<li class=r>", "<a ", "<!--", "<b></i>", '<a x=">'])
def test_pathological_html_parses_in_linear_time(piece):
    start_time = time.perf_counter()
    FINDER.records(piece * 50_000)
    assert time.perf_counter() - start_time < 5


HTML_FRAGMENTS = st.sampled_from(
    [
        *(
            f'<{tag} class="{css_class}">'
            for tag in ("p", "li")
            for css_class in "r s a b".split()
        ),
        *(
            "<div class='r a'>",
            "<DIV class=b>",
            "<b>",
            "<p class='a'/>",
            "<img class=a>",
            "<br>",
        ),
        *("</p>", "</li>", "</div>", "</B>", "</font>", "</br>"),
        *("x", " ", "&eacute;", "<!-- c -->"),
        *("<style>p>b{}</style>", "<script class=a><p></script>"),
    ]
)


@settings(max_examples=2_000, deadline=None, database=None, derandomize=True)
@given(st.lists(HTML_FRAGMENTS, max_size=25).map("".join))
def test_parser_matches_dom_reference_on_arbitrary_html(html):
    for record_class, fields in SPEC.items():
        assert find_records(html, record_class) == brute_force.records(
            html, record_class, fields
        )
