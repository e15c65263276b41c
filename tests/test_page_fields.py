"""Page extraction on small hand-written pages, including broken markup.

All pages and names below are made up for the test.
"""

from harvestry.functions.html_tree import own_text, parse, select_first, stripped_text, visible_text
from harvestry.functions.page_fields import full_record_fields, item_fields, listing_fields
from harvestry.profiles import DEFAULT_PROFILE as P, css

BASE = "https://repo.example.org/handle/1/2"


def first(html, steps):
    return select_first(parse(html), steps)


def test_three_text_readings():
    td = first("<table><tr><td> 2020 <b>x</b> -05 </td></tr></table>", css(("td", "")))
    assert visible_text(td) == "2020 x -05"
    assert stripped_text(td) == "2020x-05"
    assert own_text(td) == "2020-05"


def test_visible_text_rules():
    html = (
        "<div id='t'>Tom &amp Jerry&am <!-- hidden --><script>var x='</div>';</script>"
        "<style>p{}</style>a  b<br>c<p>d</p>  e  </div>"
    )
    node = first(html, css(("div", "")))
    assert visible_text(node) == "Tom & Jerry&am a b\nc\nd\ne"


def test_line_breaks_in_text_are_spaces():
    node = first("<h2 class='page-header first-page-header'>\n   Deta\n únsari  </h2>", P.title)
    assert visible_text(node) == "Deta únsari"


def test_unclosed_paragraph_is_closed_by_its_block():
    root = parse("<div class='a'><p>one<div class='b'>two</div></div><div class='c'>three</div>")
    assert visible_text(select_first(root, css(("div", "a")))) == "one\ntwo"
    assert visible_text(select_first(root, css(("div", "c")))) == "three"


def test_unclosed_cells_and_items():
    root = parse("<table><tr><td>a<td>b<tr><td>c</table><ul><li>x<li>y</ul>")
    rows = [tr for tr in root.elements() if tr.tag == "tr"]
    assert [[stripped_text(td) for td in tr.child_elements("td")] for tr in rows] == [["a", "b"], ["c"]]
    lis = [li for li in root.elements() if li.tag == "li"]
    assert [visible_text(li) for li in lis] == ["x", "y"]


def test_listing_links_only_in_main_column():
    html = (
        "<div class='col-xs-12 col-sm-12 col-md-9 main-content'>"
        "<h4 class='artifact-title'><a href='/handle/1/5'>A</a></h4>"
        "<div class='artifact-title'><span><a>no href</a></span></div>"
        "<a class='next-page-link' href='/browse?type=title&amp;offset=20'>next</a></div>"
        "<div class='col-md-3 sidebar'><h4 class='artifact-title'><a href='/decoy'>D</a></h4></div>"
    )
    out = listing_fields(parse(html), "https://repo.example.org/browse?offset=0", P)
    assert out["item_links"] == ["https://repo.example.org/handle/1/5", None]
    assert out["next_links"] == ["https://repo.example.org/browse?type=title&offset=20"]


def test_item_fields():
    html = (
        "<h2 class='page-header first-page-header'>T&amp;1<br>two</h2>"
        "<div class='simple-item-view-authors item-page-field-wrapper table'><h5>Autor</h5>"
        "<div>Núñez, José M.</div><div> </div><div><div>Ana</div></div></div>"
        "<div class='simple-item-view-authors item-page-field-wrapper table'><div>Second block</div></div>"
        "<div class='simple-item-view-description item-page-field-wrapper table'><h5>Resumen</h5><div>Body text.</div></div>"
        "<div class='simple-item-view-uri item-page-field-wrapper table'><a href=''>empty</a></div>"
        "<ul class='ds-referenceSet-list'><li><a href='/c/1'>Tesis</a></li><li><a href='/c/2'> </a></li>"
        "<li><a href='/c/1'>Tesis</a></ul>"
        "<div class='simple-item-view-show-full item-page-field-wrapper table'><a href='?show=full'>Full</a></div>"
        "<div class='item-page-field-wrapper table word-break'><a href='/bitstream/1/2/a.pdf'>f</a><a>x</a></div>"
    )
    out = item_fields(parse(html), BASE, P)
    assert out["has_title"] and out["title"] == "T&1\ntwo"
    assert out["authors_raw"] == ["Núñez, José M.", "Ana", "Ana"]
    assert out["abstract"] == "Resumen\nBody text."
    assert out["abstract_body"] == "Body text."
    assert out["persistent_url"] is None
    assert out["collections"] == ["Tesis", "Tesis"]
    assert out["full_record_url"] == BASE + "?show=full"
    assert out["fallback_links"] == ["https://repo.example.org/bitstream/1/2/a.pdf", None]


def test_item_without_blocks():
    out = item_fields(parse("<ul class='ds-referenceSet-list'><li><a> </a></li></ul>"), BASE, P)
    assert out["has_title"] is False and out["title"] is None
    assert out["authors_raw"] is None and out["abstract"] is None
    assert out["collections"] == []
    empty = item_fields(parse("<div class='simple-item-view-authors item-page-field-wrapper table'><h5>A</h5></div>"), BASE, P)
    assert empty["authors_raw"] == [] and empty["collections"] is None


def test_full_record_rows():
    html = (
        "<table class='ds-includeSet-table x'><tr><th>Campo</th><th>Valor</th></tr>"
        "<tr><td class='label-cell'>dc.identifier</td><td>es</td><td class='word-break'>ID/4</td></tr>"
        "<tr><td class='label-cell extra'>dc.identifier.isbn</td><td class='word-break'>978</td></tr>"
        "<tr><td class='label-cell'>dc.date.issued</td><td class='word-break'> 2005 <span>rev</span> -02 </td></tr>"
        "<tr><td class='label-cell'>dc.title</td></tr></table>"
        "<table class='ds-includeSet-table'><tr><td class='label-cell'>dc.subject</td><td class='word-break'>s</td></tr></table>"
        "<div class='file-list'><div class='file-link col-xs-6 col-xs-offset-6 col-sm-2 col-sm-offset-0'>"
        "<a href='/bitstream/a.pdf?sequence=1&amp;isAllowed=y'>v</a></div></div>"
    )
    out = full_record_fields(parse(html), BASE + "?show=full", P)
    rows = out["metadata"]
    assert [r["row_pos"] for r in rows] == [0, 1, 2, 3, 4, 5]
    assert [r["in_export_table"] for r in rows] == [True] * 5 + [False]
    assert rows[0]["cells"] == [] and rows[0]["label"] is None
    assert (rows[1]["label"], rows[1]["value_text"], rows[1]["cells"]) == ("dc.identifier", "ID/4", ["dc.identifier", "es", "ID/4"])
    assert rows[2]["label"] is None
    assert (rows[3]["value_text"], rows[3]["value_own_text"]) == ("2005 rev -02", "2005-02")
    assert (rows[4]["label"], rows[4]["value_text"]) == ("dc.title", None)
    assert out["primary_links"] == ["https://repo.example.org/bitstream/a.pdf?sequence=1&isAllowed=y"]
    assert out["has_export_table"]
