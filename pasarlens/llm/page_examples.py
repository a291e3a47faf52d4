"""Labelled pages from which the page extractor learns.

``data-main`` marks what belongs to an article and ``data-other`` what does not,
for an element and all below it. The pages are made up; they follow common
layouts of news sites, blogs, manuals, shops and forums. TEXT stands for a
paragraph, WORDS for a few words, LINKS for a list of links.
The last ones are plainer: headings that are links, lists of sources, preformatted
and bare text, and pages without any elements.
"""

LINKS = '<ul><li><a href="#">One</a></li><li><a href="#">Two more</a></li><li><a href="#">Three</a></li></ul>'
WORDS = "Some short words"
TEXT = ("This paragraph tells a part of the story, as an article does. It has several sentences, and they are long "
        "enough to be read on their own. There is always more to say about it.")

PAGES = [page.replace("LINKS", LINKS).replace("WORDS", WORDS).replace("TEXT", TEXT) for page in (
    """<body><nav>LINKS</nav><div class="ad">TEXT</div><article data-main><h1>WORDS</h1><p>TEXT</p><p>WORDS</p>
    <p>TEXT</p></article><footer>&copy; WORDS</footer></body>""",
    """<body><header><div class="logo">WORDS</div><nav>LINKS</nav></header><main data-main><h1>WORDS</h1><p>TEXT</p>
    <h2>WORDS</h2><p>TEXT</p><ul><li>WORDS</li><li>TEXT</li></ul></main><aside class="sidebar"><h3>WORDS</h3>LINKS
    <p>TEXT</p></aside><footer><p>TEXT</p>LINKS</footer></body>""",
    """<body><div id="cookie-notice"><p>TEXT</p><button>OK</button></div><div id="header"><div class="menu">LINKS</div>
    </div><div id="content"><div class="post" data-main><h1 class="title">WORDS</h1><div class="entry-content"><p>TEXT</p>
    <p>TEXT</p><blockquote>WORDS</blockquote></div><div class="share social" data-other>WORDS LINKS</div></div>
    <div id="comments"><h3>WORDS</h3><div class="comment"><p>TEXT</p></div><div class="comment"><p>TEXT</p></div>
    <form><p>WORDS</p></form></div></div><div id="footer">WORDS</div></body>""",
    """<body><article data-main><header><h1>WORDS</h1></header><p>TEXT</p><div class="advert ads" data-other><p>TEXT</p>
    </div><p>TEXT</p><aside data-other><h4>WORDS</h4>LINKS</aside><p>TEXT</p><section class="comments" data-other>
    <h2>WORDS</h2><p>TEXT</p><p>TEXT</p></section><footer data-other>WORDS</footer></article></body>""",
    """<body><div class="navbar">LINKS</div><div class="banner notice"><p>TEXT</p></div><div class="container">
    <div class="main article-body" data-main><h1>WORDS</h1><p>WORDS</p><p>TEXT</p><pre>WORDS</pre><table><tr><td>WORDS</td>
    <td>WORDS</td></tr></table></div><div class="widget related"><h3>WORDS</h3>LINKS</div></div>
    <div class="footer copyright">TEXT</div></body>""",
    """<body><div role="navigation">LINKS</div><div role="main" data-main><h2>WORDS</h2><p>TEXT</p><p>TEXT</p>
    <form class="newsletter subscribe" data-other><p>TEXT</p></form><p>WORDS</p></div><div role="complementary">
    <p>TEXT</p></div><div role="contentinfo"><p>WORDS</p></div></body>""",
    """<body><div class="top-bar"><p>WORDS</p></div><div class="breadcrumb">LINKS</div><div data-main><h1>WORDS</h1>
    <p>TEXT</p><p>TEXT</p><p>TEXT</p></div><div class="promo sponsored"><p>TEXT</p></div><div class="popup modal">
    <p>TEXT</p></div><div class="footer-links">LINKS</div></body>""",
    """<body><section class="hero banner"><p>WORDS</p></section><nav class="menu">LINKS</nav><section class="content story"
    data-main><h1>WORDS</h1><p>WORDS</p><p>TEXT</p><ol><li>TEXT</li><li>WORDS</li></ol><figure><figcaption>WORDS
    </figcaption></figure></section><section class="recommended more-links"><h2>WORDS</h2>LINKS</section>
    <div class="disqus comments-area"><ul><li class="comment reply"><p>TEXT</p></li></ul></div><footer>LINKS</footer>
    </body>""",
    """<body><article data-main>TEXT<p>WORDS</p><div class="notice alert" data-other>TEXT</div><div><p>TEXT</p></div>
    <nav data-other>LINKS</nav></article><aside><p>TEXT</p></aside></body>""",
    """<body><article data-main><h1>WORDS</h1><p>WORDS</p></article><footer><p>TEXT</p></footer></body>""",
    """<body><nav><p>WORDS</p>LINKS</nav><main><article data-main><h1>WORDS</h1><section><h2>WORDS</h2><p>TEXT</p>
    </section></article><form><p>TEXT</p></form><section class="comments"><article class="comment"><p>TEXT</p></article>
    <article class="comment"><p>WORDS</p></article></section></main></body>""",
    """<body><nav>LINKS</nav><article data-main><h1><a href="#">WORDS</a></h1><p>TEXT</p><p><a href="#">TEXT</a></p>
    <h2><a href="#">WORDS</a></h2><p>TEXT</p><h2>WORDS</h2>LINKS</article><footer>LINKS</footer></body>""",
    """<body><header><h2><a href="#">WORDS</a></h2>LINKS</header><div class="post" data-main><h2><a href="#">WORDS</a></h2>
    <p>TEXT</p><div class="references sources"><h3>WORDS</h3>LINKS</div></div><div class="sidebar">LINKS</div></body>""",
    """<body><div class="menu">LINKS</div><section id="comments-on-law" data-main><h1>WORDS</h1><p>TEXT</p><p>TEXT</p>
    <p>TEXT</p></section><div id="comments"><div class="comment"><p>WORDS</p></div></div></body>""",
    """<body><main data-main><h1>WORDS</h1><p><a href="#">WORDS</a></p><p>TEXT</p><ul><li><a href="#">WORDS</a></li><li>
    <a href="#">TEXT</a></li></ul></main><nav>LINKS</nav></body>""",
    """<body data-main>TEXT<br>WORDS<br><br>TEXT</body>""",
    """<body data-main><h1>WORDS</h1>TEXT<br>TEXT<p>TEXT</p><div data-other class="nav">LINKS</div></body>""",
    """<body data-main><pre>TEXT</pre></body>""",
    """<body><pre data-main>WORDS</pre></body>""",
    """<pre data-main>TEXT</pre>""",
    """<span data-main>TEXT WORDS</span>""",
    """<span data-main>WORDS</span>""",
    """<h1 data-main>WORDS</h1><p data-main>TEXT</p><p data-main>TEXT</p>""",
    """<p data-main>TEXT</p><p data-main>TEXT</p><p data-main>WORDS</p>""",
    """<p data-main>TEXT</p>""",
    """<body><nav>LINKS</nav><section data-main><h1>WORDS</h1><p>TEXT</p><p>TEXT</p></section><section data-main><h2>WORDS</h2>
    <p>TEXT</p><p>TEXT</p></section><footer>WORDS</footer></body>""",
    """<body><div class="menu">LINKS</div><section id="the-state-of-trade" data-main><h2>WORDS</h2><p>TEXT</p><p>TEXT</p>
    </section><section id="what-comes-next" data-main><h2>WORDS</h2><p>TEXT</p></section></body>""",
)]
