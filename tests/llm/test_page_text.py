from rosterspark.llm.page_text import default_model, extract_text

PROSE = "The ferry will not run this winter, the town said, because its engine has to be replaced. "


def page(main, around=""):
    return f'<html><body><ul class="menu"><li><a href="/">Home</a></li><li><a href="/n">News</a></li></ul>{main}{around}</body></html>'


def test_only_the_article_is_kept():
    others = (
        f'<div class="sidebar"><p>{PROSE}</p></div><div id="cookie-notice"><p>We use cookies.</p></div><div class="ad">Buy now!</div>'
        f'<section class="comments"><p>{PROSE}</p></section><form>Mail <input></form><script>var a = "</p>";</script><footer>&copy; Me</footer>')
    article = f"<article><h1>No ferry&nbsp;&amp; no bus</h1><p>{PROSE}<p>Short <b>bo</b>ld.<br>Next\n line<p>{PROSE}</article>"
    assert default_model().text(page(article, others)) == f"No ferry & no bus {PROSE}Short bold. Next line {PROSE.strip()}"


def test_odd_pages(spark):
    pages = [(1, None), (2, ""), (3, "<"), (4, "<p>" * 3000), (5, page(f"<article><p>{PROSE * 2000}</p></article>"))]
    table = spark.createDataFrame(pages, "page_id long, html string")
    found = {r["page_id"]: r for r in extract_text(table, ["page_id"]).collect()}
    assert [found[i]["text"] for i in (1, 2, 3)] == ["", "", ""]
    assert found[5]["n_chars"] == len((PROSE * 2000).strip())
    assert extract_text(table.where("false"), ["page_id"]).count() == 0
