"""Made-up pages that teach the extractor which parts of a page are its main text.

``data-main="1"`` marks an element as main text with all it holds, ``data-main="0"`` what is not.
"""

_WORDS = "The river rose in the night and the town woke to water in every street."
_SHORT = "It rained."
_LONG = " ".join([_WORDS, "Boats were found on the market square, and nobody knew who had tied them there.", _WORDS])

PAGES = [
    f"""<html><head><title>Flood</title></head><body><nav><ul><li><a href="/">Home</a></li><li><a href="/n">News</a></li>
    <li><a href="/s">Sport</a></li></ul></nav><div class="ad">Buy new boots today.</div><article data-main="1"><h1>Flood in town</h1>
    <p>{_LONG}</p><p>{_SHORT}</p><p><b>{_WORDS}</b></p></article><footer>&copy; The Paper<p>All rights reserved.</p></footer></body></html>""",
    f"""<html><body><header class="site-header"><a href="/">The Paper</a><form class="search"><label>Search</label><button>Go</button></form></header>
    <div class="cookie-notice banner"><p>This site uses cookies to work better for you.</p><button>Accept</button></div>
    <main data-main="1"><h1>Flood</h1><p>{_LONG}</p><blockquote>{_SHORT}</blockquote><ul><li>{_WORDS}</li><li>{_SHORT}</li></ul></main>
    <aside class="sidebar related"><h3>Read more</h3><ul><li><a href="/1">Bridge closed</a></li><li><a href="/2">Road open</a></li></ul></aside>
    <section class="comments" id="comments"><h3>Comments</h3><div class="comment"><p>I saw the boats too, it was a strange morning for us all.</p></div></section>
    <footer class="footer"><a href="/about">About</a></footer></body></html>""",
    f"""<html><body><div id="header"><div class="menu"><a href="/">Start</a> <a href="/b">Blog</a></div></div><div id="content" class="post entry-content" data-main="1">
    <h2>A wet night</h2><p>{_LONG}</p><div class="advert ads sponsored promo" data-main="0"><p>Our sponsor sells boots for every kind of weather.</p></div>
    <p>{_WORDS} <a href="/map">See the map</a>.</p><table><tr><td>{_SHORT}</td><td>12 cm</td></tr></table><pre>level = 12</pre></div>
    <div id="sidebar" class="widget"><p>{_SHORT}</p><a href="/tags">Tags</a></div><div class="comment-list"><p>{_WORDS}</p></div>
    <div id="footer"><p>Contact the editor by mail.</p></div></body></html>""",
    f"""<html><body><nav class="breadcrumb navigation"><a href="/">Home</a> / <a href="/w">Weather</a></nav><article class="article-body" data-main="1"><header><h1>Rain</h1></header>
    <p>{_SHORT}</p><p>{_SHORT}</p><h2>Later</h2><p>{_LONG}</p><figure><figcaption>{_SHORT}</figcaption></figure>
    <div class="share social" data-main="0"><a href="/t">Share</a><a href="/m">Mail</a></div><aside data-main="0"><p>{_WORDS}</p></aside>
    <form class="newsletter subscribe" data-main="0"><p>Get our letter every week.</p><input name="mail"></form>
    <nav data-main="0"><a href="/next">Next</a></nav><section class="comments" data-main="0"><p>{_WORDS}</p><p>{_LONG}</p></section><footer data-main="0"><p>{_SHORT}</p></footer></article>
    <div class="popup modal notice alert"><p>{_WORDS}</p></div></body></html>""",
    f"""<html><body><div class="top-nav"><ul><li><a href="/a">A</a></li><li><a href="/b">B</a></li></ul></div><div class="main"><div class="text story" data-main="1"><p>{_LONG}</p>
    <p>{_SHORT}</p><p><i>{_WORDS}</i></p></div></div><div class="ad"><p>{_WORDS}</p></div><div class="related"><a href="/r">{_WORDS}</a></div></body></html>""",
    f"""<html><body><header><nav><ul><li><a href="/">Home</a></li><li><a href="/n">News</a></li></ul></nav></header><article data-main="1"><h1>What to do</h1>
    <p>{_WORDS}</p><h3>Before the flood</h3><ul><li>{_SHORT}</li><li><a href="/sand">Sand</a></li><li>{_WORDS}</li></ul><h4>After it</h4>
    <ol><li>{_SHORT}</li><li>{_LONG}</li></ol><section><h5>Levels</h5><table><thead><tr><th>Day</th><th>cm</th></tr></thead><tbody><tr><td>1</td><td>12</td></tr></tbody></table>
    <h6>Notes</h6><dl><dt>cm</dt><dd>{_SHORT}</dd></dl><blockquote><p>{_WORDS}</p></blockquote></section></article>
    <aside><h3>More</h3><ul><li><a href="/1">{_WORDS}</a></li></ul><h4>Tags</h4><ul><li>rain</li></ul></aside><section class="comments"><h3>Comments</h3><ul><li><p>{_WORDS}</p></li>
    <li>{_LONG}</li></ul></section><footer><h4>Contact</h4><ul><li><a href="/c">Mail</a></li></ul><p>{_SHORT}</p></footer></body></html>""",
]
