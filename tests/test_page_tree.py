"""Readings of small made-up pages, with values worked out by hand."""

import pytest

from harvestry.functions.html_tree import own_text, parse, resolve, select_first, stripped_text, visible_text


@pytest.mark.parametrize(
    ("written", "href"),
    [
        ("?x=1&copy=2", "?x=1&copy=2"),
        ("?a&copy=2&amp;b=3&#38;c", "?a&copy=2&b=3&c"),
        ("?x=&copy;", "?x=\N{COPYRIGHT SIGN}"),
        ("?x&copyright=1", "?x&copyright=1"),
        ("/plain", "/plain"),
    ],
)
def test_references_in_links(written, href):
    for quote in ('"', "'"):
        anchor = select_first(parse(f"<a class=x href={quote}{written}{quote}>t</a>"), [("a", frozenset())])
        assert anchor.attrs["href"] == href


def test_an_invalid_address_stays_as_written():
    assert resolve("http://a.example/b", "http://[bad/x.pdf") == "http://[bad/x.pdf"
    assert resolve("http://a.example/b/c", "d") == "http://a.example/b/d"


def test_one_text_is_one_node_and_a_comment_parts_two():
    cell = select_first(parse("<td>Peso < 5 kg &amp; más</td>"), [("td", frozenset())])
    assert stripped_text(cell) == own_text(cell) == "Peso < 5 kg & más"
    cell = select_first(parse("<td> a <!-- x --> b </td>"), [("td", frozenset())])
    assert stripped_text(cell) == "ab"


def test_deeply_nested_pages_are_read():
    root = parse("<div>" * 5000 + "x")
    assert visible_text(root) == stripped_text(root) == "x"


def test_plainly_and_otherwise_written_tags_give_the_same_tree():
    page = "<DIV class={q}a b{q} ID={q}1{q}><p>one<p class={q}a{q}>two</P><script>if (a<b) {{ '</p>' }}</script><br>three</DIV>"

    def tree(node):
        return node if isinstance(node, str) else (node.tag, node.attrs, node.classes, [tree(c) for c in node.children])

    plain, other = (parse(page.format(q=q)) for q in ('"', "'"))
    assert tree(plain) == tree(other)
    assert visible_text(plain) == "one\ntwo\nthree"
