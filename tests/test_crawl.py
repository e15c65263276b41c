"""A first harvest of a small made-up site, whole and broken off."""

import pytest
from test_harvest_scenarios import full, item, listing

from harvestry.plans.crawl import Crawl
from harvestry.releases import Releases
from harvestry.sources.fetch import Response, fetch_urls

SITE = "https://repo.example.org"


def site():
    """Made-up pages and one file behind two links."""
    files = "<div class='item-page-field-wrapper table word-break'><a href='/f/1.pdf'>f</a><a href='/f/none.pdf'>f</a></div>"
    pages = {
        "/browse?offset=0": listing(0, [1, 2]),
        "/browse?offset=40": listing(40, [2, 3]),
        "/handle/1/1": item("One") + files,
        "/handle/1/1?show=full": full("11"),
        "/handle/1/2": item("Two", full=False) + files,
    }
    bodies = {f"{SITE}{path}": html.encode() for path, html in pages.items()} | {f"{SITE}/f/1.pdf": b"%PDF"}

    def answer(url):
        return Response(200, url, None, bodies[url]) if url in bodies else Response(404, url, None, b"")

    return answer


class Down(Exception):
    pass


def test_crawl_until_nothing_is_pending(spark, tmp_path):
    asked = []

    def fetch(requests, rounds=None):
        urls = [r.url for r in requests.collect()]
        if len(asked) == rounds:
            raise Down
        asked.append(urls)
        return fetch_urls(requests, site(), 0.0)

    want = None
    for broken_after in (None, 0, 1, 2, 3, 5):
        asked.clear()
        releases = Releases(spark, str(tmp_path / str(broken_after)))
        if broken_after is not None:
            with pytest.raises(Down):
                Crawl(releases, SITE + "/browse?offset={offset}", 59, lambda r: fetch(r, broken_after), round_urls=2).run()
        crawl = Crawl(releases, SITE + "/browse?offset={offset}", 59, fetch, round_urls=2)
        crawl.run()
        urls = [u for own in asked for u in own]
        assert len(urls) == len(set(urls)) == 9 and all(len(own) <= 2 for own in asked)
        if broken_after is None:
            # Each kind is asked for in order of URL, so a round needs only one stretch of the site.
            kinds = {r.url: r.kind for r in crawl.report().collect()}
            for kind in set(kinds.values()):
                rounds = [own for own in asked if kinds[own[0]] == kind]
                assert all(max(a) < min(b) for a, b in zip(rounds, rounds[1:]))
        found = {tuple(r) for r in crawl.report().collect()}
        catalog = {(r.item_index, r.title, r.storage_key, len(r.attachments)) for r in releases.read("catalog").collect()}
        files = {(r.path, bytes(r.content)) for r in releases.read("stored_files").collect()}
        want = want or (found, catalog, files)
        assert (found, catalog, files) == want
    assert want[0] == {
        (f"{SITE}/browse?offset=0", "listing", True, None), (f"{SITE}/browse?offset=20", "listing", False, None),
        (f"{SITE}/browse?offset=40", "listing", True, None), (f"{SITE}/handle/1/1", "item", True, None),
        (f"{SITE}/handle/1/2", "item", True, None), (f"{SITE}/handle/1/3", "item", False, None),
        (f"{SITE}/handle/1/1?show=full", "full_record", True, None),
        (f"{SITE}/f/1.pdf", "attachment", True, 4), (f"{SITE}/f/none.pdf", "attachment", False, None),
    }
    assert want[1] == {(1, "One", "11", 2), (2, "Two", "Two", 2)}
    assert want[2] == {("doc/11_doc_1", b"%PDF"), ("doc/Two_doc_1", b"%PDF")}
