"""The page scanner on hand-written markup."""

import pyarrow as pa
import pytest

from shoptrail.functions.html import PAGES_AT_ONCE, PageScanner, Scope, Selector, asked_classes, scan_batches, scan_page
from shoptrail.operators.pages import PAGE_SELECTORS

# Made-up shop pages for the test.
LISTING = """<h2 class="load-more-heading" data-total="37">2 of 37</h2>
<a class="link">Outside the list</a>
<ul class="products-listing small">
  <li><article class="hm-product-item" data-articlecode="0000042001" data-category="slim">
    <a class="link">Slim Jeans</a><span class="price sale">$ 9.99</span></article></li>
  <li><article class="hm-product-item new" data-articlecode="0000043001" data-category="loose">
    <a class="link">Loose Jeans</a><span class="price regular">$ 29.99</span></article></li>
</ul>"""

PRODUCT = """<h1 class="primary product-item-headline">
  Slim Jeans</h1>
<div class="primary-row product-item-price"><span>$ 24.99</span></div>
<a class="filter-option miniature active" data-articlecode="0000042001" data-color="Light blue/Washed"></a>
<a class="filter-option miniature" data-articlecode="0000042002" data-color="Black"></a>
<div class="pdp-description-list-item">
  <dt>Fit</dt>
  <dd>Slim fit</dd>
</div>
<div class="pdp-description-list-item">
  <dt>Composition</dt>
  <dd>Shell: Cotton 70%, Polyester 20%, Modal 8%, Spandex 2%</dd>
  <dd>Pocket lining: Polyester 65%, Cotton 35%</dd>
</div>
<div class="pdp-description-list-item">
  <dt>Size</dt>
  <dd>Height 187cm, size 31/32</dd>
</div>
<div class="pdp-description-list-item">
  <dt>Art. No.</dt>
  <dd>0000042001</dd>
</div>"""


def found(html, selectors=PAGE_SELECTORS):
    return dict(zip([s.name for s in selectors], scan_page(html, selectors)))


def test_listing_lists_and_scope():
    f = found(LISTING)
    assert f["total"][0]["attrs"] == [("data-total", "37")]
    assert [dict(t["attrs"])["data-articlecode"] for t in f["tiles"]] == ["0000042001", "0000043001"]
    # The link outside the product list is not a tile name.
    assert [n["text"] for n in f["tile_names"]] == ["Slim Jeans", "Loose Jeans"]
    # Only the exact class 'price regular' counts, so one price for two tiles.
    assert [p["text"] for p in f["tile_prices"]] == ["$ 29.99"]
    tiles, price = f["tiles"], f["tile_prices"][0]
    assert not (tiles[0]["idx"] < price["idx"] <= tiles[0]["last"])
    assert tiles[1]["idx"] < price["idx"] <= tiles[1]["last"]


def test_product_page_text_and_exact_classes():
    f = found(PRODUCT)
    assert f["headline"][0]["text"] == "\n  Slim Jeans"
    assert f["price_box"][0]["text"] == "$ 24.99"
    assert len(f["swatches_active"]) == 1 and len(f["swatches"]) == 1
    assert f["items"][1]["text"] == ("\nComposition\nShell: Cotton 70%, Polyester 20%, Modal 8%, "
                                     "Spandex 2%\nPocket lining: Polyester 65%, Cotton 35%\n")


def test_white_space_between_elements():
    """One newline if it holds one, else a space, or a newline for selectors that read lines."""
    html = '<div class="x"><b>$ 56.78</b>   <b>$ 79.99</b> \n\t <i>c</i></div>'
    texts = [found[0]["text"] for found in scan_page(html, [Selector("d", "div", "x"), Selector("l", "div", "x", blank="\n")])]
    assert texts == ["$ 56.78 $ 79.99\nc", "$ 56.78\n$ 79.99\nc"]


def test_entities_comments_scripts_and_void_elements():
    sel = [Selector("d", "div", "x")]
    html = ('<div class="x">Cr&egrave;me &amp; <!-- hidden --><br>blue'
            '<script>var s = "</p><div class=\'x\'>no</div>";</script><img src=a>!</div>')
    assert scan_page(html, sel)[0][0]["text"] == "Crème & blue!"


def test_stray_end_tags_and_unclosed_elements():
    sel = [Selector("d", "div", "x"), Selector("h", "h1", None, first=True)]
    html = '<div class="x">one</span><p>two</div><h1>truncated head'
    d, h = scan_page(html, sel)
    assert d[0]["text"] == "onetwo"
    assert h[0]["text"] == "truncated head"


def test_scope_is_first_container_only():
    box = Scope("ul", "list", "exact")
    sel = [Selector("i", "li", None, within=box)]
    html = '<li>out</li><ul class="list"><li>a</li><li>b</li></ul><ul class="list"><li>c</li></ul>'
    assert [m["text"] for m in scan_page(html, sel)[0]] == ["a", "b"]


def test_token_and_exact_class_modes():
    tok = [Selector("t", "span", "price", "token")]
    exact = [Selector("e", "span", "price regular", "exact")]
    html = '<span class="price regular">1</span><span class="regular  price">2</span>'
    assert len(scan_page(html, tok)[0]) == 2
    assert [m["text"] for m in scan_page(html, exact)[0]] == ["1"]


def test_duplicate_attribute_keeps_last_value():
    sel = [Selector("a", "a", None, text=False)]
    assert dict(scan_page('<a data-color="Red" data-color="Blue"></a>', sel)[0][0]["attrs"]) == {
        "data-color": "Blue"}


def test_unknown_declarations_count_as_comments():
    from shoptrail.functions.html import scan_page
    from shoptrail.operators.pages import PAGE_SELECTORS
    page = '<p><![foo]><![if x]>a</p><h1 class="primary product-item-headline">Slim<![endif]> Jeans</h1>'
    found = dict(zip([s.name for s in PAGE_SELECTORS], scan_page(page, PAGE_SELECTORS)))
    assert [m["text"] for m in found["headline"]] == ["Slim Jeans"]


def test_many_pages_are_handed_on_a_few_at_a_time():
    n = 2 * PAGES_AT_ONCE + 5
    batch = pa.RecordBatch.from_pydict({"page_id": list(range(n)), "html": [PRODUCT, None, LISTING] * (n // 3) + [PRODUCT] * (n % 3)})
    out = list(scan_batches([batch], PAGE_SELECTORS, "html", ["page_id"]))
    assert max(b.num_rows for b in out) <= PAGES_AT_ONCE
    rows = pa.Table.from_batches(out).to_pylist()
    assert [r["page_id"] for r in rows] == list(range(n))
    assert rows[0]["headline"][0]["text"] == "\n  Slim Jeans" and rows[1]["headline"] is None


@pytest.mark.parametrize("page", [
    LISTING, PRODUCT, "<!DOCTYPE html><title>A &amp; B</title><script>1 > 0</script>" + PRODUCT + "<br/></p><!-- end -->tail",
    PRODUCT.replace('data-color="Black"', "data-color='R&amp;D' hidden")])
def test_plain_pages_need_no_parser_and_read_the_same(page):
    plain, parser = PageScanner(PAGE_SELECTORS), PageScanner(PAGE_SELECTORS)
    assert plain.read_plain(page, asked_classes(PAGE_SELECTORS))
    parser.feed(page)

    def matches(scanner):
        return [[(m.parts, m.attrs, m.idx, m.last) for m in found] for found in scanner.finish()]

    assert matches(plain) == matches(parser)


def test_reading_ends_with_the_last_element_asked_for():
    price = [s for s in PAGE_SELECTORS if s.name == "price_box"]
    scanner = PageScanner(price)
    assert scanner.read_plain(PRODUCT, asked_classes(price))
    assert scanner.count == 3  # headline, price box and its span
    assert "".join(scanner.finish()[0][0].parts) == "$ 24.99"


def test_nothing_is_read_after_the_last_element_that_can_match():
    items = [s for s in PAGE_SELECTORS if s.name == "items"]
    block = '<div class="pdp-description-list-item"><dt>Fit</dt><dd>Slim</dd></div>'
    page = f"<main>{block}</main><ul>" + "<li><a href='/x'>more</a></li>" * 50 + "</ul>&copy; Shop"
    scanner = PageScanner(items)
    assert scanner.read_plain(page, asked_classes(items))
    assert scanner.count == 4  # main, the block and its two lines
    assert len(scanner.finish()[0]) == 1
    # A class written with a character reference, and a block left open, are still read to their end.
    coded = page + block.replace("pdp-", "pdp&#45;")
    assert [m["text"] for m in scan_page(coded, items)[0]] == ["FitSlim"] * 2
    assert scan_page(page.replace("</div>", "").replace("</main>", ""), items)[0][0]["text"].endswith("more&copy; Shop".replace("&copy;", "\xa9"))
