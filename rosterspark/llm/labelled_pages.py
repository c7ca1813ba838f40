"""Made-up pages with marked main text, from which the page model learns.

``data-main`` is 1 on elements that hold the article and 0 on what isn't part
of it; elements without the mark take that of the element around them.
"""

_LONG = (
    "The council met on Tuesday to discuss the new bridge, which has been delayed twice since spring. "
    "Engineers told members that the river bed is softer than expected, and that costs will rise. "
)
_SHORT = "Nobody was hurt."


def _list(n: int, word: str) -> str:
    return "<ul>" + "".join(f'<li><a href="/{i}">{word} {i}</a></li>' for i in range(n)) + "</ul>"


def _page(body: str) -> str:
    return f"<html data-main=0><head><title>Bridge</title></head><body>{body}</body></html>"


PAGES = [
    _page(
        f'<nav>{_list(6, "Section")}</nav><div class="ad">Buy two pairs of shoes and get one free today.</div>'
        f"<article data-main=1><h1>Bridge delayed</h1><p>{_LONG}</p><p>{_SHORT}</p><p>{_LONG}</p><p>{_LONG}</p></article>"
        f'<footer>&copy; 2020 Example <a href="/c">Contact</a></footer>'
    ),
    _page(
        f'<header class="site-header"><a href="/">Example News</a>{_list(4, "Topic")}</header>'
        f'<div class="cookie notice banner"><p>We use cookies to improve this site.</p><button>Accept</button></div>'
        f"<main data-main=1><h1>Bridge</h1><p>{_LONG}</p><h2>Costs</h2><p>{_LONG}</p><ul><li>{_LONG}</li><li>{_SHORT}</li></ul>"
        f'<blockquote><p>{_SHORT}</p></blockquote><aside data-main=0 class="related"><h3>Related</h3>{_list(3, "Story")}</aside>'
        f"<p>{_LONG}</p></main>"
        f'<section id="comments" class="comments"><h3>Comments</h3><div class="comment"><p>I never liked that bridge at all.</p></div>'
        f'<div class="comment"><p>{_LONG}</p></div><form><label>Name</label><textarea></textarea></form></section>'
        f'<footer class="footer"><p>All rights reserved.</p></footer>'
    ),
    _page(
        f'<div id="header"><div class="logo">Daily</div><div class="menu nav">{_list(5, "Page")}</div></div>'
        f'<div id="wrapper"><div class="sidebar"><h3>Popular</h3>{_list(5, "Item")}<div class="widget promo">Win a trip.</div></div>'
        f'<div data-main=1 class="post content entry"><h1>Bridge</h1><div class="entry-content post-body text"><p>{_LONG}</p><p>{_LONG}</p>'
        f'<div data-main=0 class="advert ads sponsored"><p>Our partner offers cheap loans to everyone.</p></div><p>{_LONG}</p>'
        f"<table><tr><td>Length</td><td>90 m</td></tr><tr><td>Cost</td><td>4 million</td></tr></table><pre>{_SHORT}</pre></div>"
        f'<div data-main=0 class="share social tags">{_list(3, "Share")}</div></div></div>'
        f'<div id="disqus_thread" class="comments responses replies"><ol><li><p>{_LONG}</p></li><li><p>First!</p></li></ol></div>'
        f'<div id="footer"><p>Imprint and privacy policy.</p></div>'
    ),
    _page(
        f'<div role="banner"><p>Example</p></div><div role="navigation" class="breadcrumb">{_list(3, "Up")}</div>'
        f'<div role="main" class="main article" data-main=1><div class="title headline"><h1>Bridge</h1></div><p>{_LONG}</p>'
        f"<section><h2>History</h2><p>{_LONG}</p><p>{_SHORT}</p></section><section><h2>Plans</h2><p>{_LONG}</p></section>"
        f'<figure><figcaption>{_SHORT}</figcaption></figure><div data-main=0 class="newsletter subscribe signup"><form><p>Get our letter '
        f"every week by mail.</p><input></form></div><dl><dt>Span</dt><dd>{_SHORT}</dd></dl></div>"
        f'<div role="complementary" class="sidebar aside"><p>{_LONG}</p>{_list(4, "More")}</div>'
        f'<div class="popup modal alert notice consent gdpr"><p>{_SHORT} Please read our new terms.</p></div>'
        f'<div role="contentinfo" class="copyright"><p>Example Ltd.</p></div>'
    ),
    _page(
        f'<nav class="nav top">{_list(8, "Go")}</nav><aside class="notice"><p>This site will be closed on Sunday for repairs.</p></aside>'
        f"<article data-main=1><h1>Bridge</h1><p>{_LONG}</p><p>{_SHORT}</p><p>{_LONG}</p>"
        f'<section data-main=0 class="comments"><h2>Reader comments</h2><article class="comment"><p>{_LONG}</p></article>'
        f'<article class="comment"><p>{_SHORT}</p></article></section></article>'
        f"<form><p>Search this site</p><input></form><footer>{_list(6, 'Legal')}<p>{_LONG}</p></footer>"
    ),
    _page(
        f'<div class="topbar">{_list(3, "Edition")}</div><article data-main=1><header><h1>Bridge</h1></header><p>{_SHORT}</p><p>{_LONG}</p>'
        f"<h2>Costs</h2><p>{_LONG}</p><p>{_SHORT}</p>"
        f'<div data-main=0 class="comments reader discussion"><h2>Comments</h2><article class="comment"><h3>Ann</h3><p>{_LONG}</p></article>'
        f'<article class="comment reply"><h3>Bob</h3><p>{_LONG}</p><p>{_SHORT}</p></article></div></article>'
        f'<aside class="sidebar"><h2>Latest</h2><p>{_LONG}</p><h3>Weather</h3><p>{_SHORT}</p></aside>'
    ),
]
