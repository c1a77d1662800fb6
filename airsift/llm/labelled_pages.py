"""Small labelled web pages that the page model learns from.

The pages are made up for training. ``data-main`` marks what an element and everything in it is: 1 for the
article, 0 for what stands around it, or for parts inside the article that don't belong to its text.
"""

PAGES = (
    """<html data-main=1><head><title>t</title></head><body><nav data-main=0><ul><li><a>Home</a></li><li><a>News</a></li></ul></nav>
    <div class="ad banner" data-main=0>Buy now</div><article><h1>Rivers in spring</h1><p>Water rose again <b>this week</b> in the north.</p>
    <p>Boats stayed <a>in port</a> for <i>three</i> days.</p></article><footer data-main=0>&copy; River press <a>Imprint</a></footer></body></html>""",
    """<html data-main=1><body><header class="site-header top" data-main=0><div class="logo"><a>Daily</a></div><form class="search"><label>Search</label>
    <button>Go</button></form></header><div id="page" class="wrapper container"><div class="sidebar widget" data-main=0><h3>Popular</h3><ul><li><a>One</a></li>
    <li><a>Two</a></li></ul></div><main class="content"><h1>Bread at home</h1><div class="entry-content post-body"><p>Mix flour and water.</p><ul><li>flour</li>
    <li>salt</li></ul><blockquote><p>Patience helps.</p></blockquote><pre>450 g</pre><table><tr><th>hour</th><td>step</td></tr></table></div></main></div>
    <div id="comments" class="comments" data-main=0><h3>Comments</h3><ol class="comment-list"><li class="comment"><p>Great recipe, thank you!</p></li></ol>
    <form><p>Leave a reply</p><textarea>text</textarea></form></div><footer data-main=0><p>All rights reserved</p></footer></body></html>""",
    """<html data-main=1><body><div class="cookie notice consent" role="alert" data-main=0><p>We use cookies.</p><button>Accept</button></div>
    <div class="menu navigation" role="navigation" data-main=0><span><a>Start</a></span><span><a>About</a></span></div><div class="main article"><h1>Old maps</h1>
    <h2>Paper</h2><p>Maps were drawn by hand.</p><figure><img><figcaption>A coast line</figcaption></figure><h2>Ink</h2><p>Ink was made of soot.</p>
    <aside class="related" data-main=0><h4>Read also</h4><p><a>New maps</a></p></aside><div class="share social" data-main=0><a>Share</a><a>Mail</a></div>
    <p>They last for ages.</p></div><div class="footer" data-main=0><div>Contact <a>us</a></div></div></body></html>""",
    """<html data-main=1><body><section class="newsletter promo subscribe" data-main=0><h2>Join us</h2><p>Get the letter.</p><form><input></form></section>
    <section class="text story"><article class="post"><header><h1>Night trains</h1></header><section><h2>Routes</h2><p>Trains cross the border at two.</p><dl><dt>seat</dt>
    <dd>blue</dd></dl></section><footer data-main=0>Posted by an editor</footer></article></section><section class="comments discussion" data-main=0>
    <article class="comment"><p>I took this train once.</p></article></section><aside data-main=0><div class="advert sponsored ads"><p>Cheap beds</p></div></aside></body></html>""",
    """<html data-main=1><body><div class="breadcrumb breadcrumbs" data-main=0><a>Home</a> <a>Food</a></div><article><h1>Tea</h1><div><p>Boil the water first.</p>
    <div class="ad advertisement" data-main=0><p>Kettles on sale</p></div><p>Wait <em>four</em> minutes, then pour.</p><span>Drink it warm.</span></div></article>
    <div class="modal popup overlay" role="dialog" data-main=0><p>Log in</p></div><div class="copyright legal" data-main=0>Terms</div></body></html>""",
    """<html data-main=1><body><div class="content"><h1>Bridges</h1><h3>Stone</h3><p>See <a>arches</a> too.</p><p><a>Roman bridges</a> and <a>aqueducts</a></p>
    <ol><li><a>Pont du Gard</a> in France</li><li>Old <a>Mostar</a></li></ol><h4>Steel</h4><p>By <a>Eiffel</a>, as <a>told here</a>.</p><div>It stands <a>today</a>.</div>
    <p><span>Long</span> <a>spans</a></p><p>Another <a>link</a> follows.</p></div><div class="pagination pager" data-main=0><a>Next</a></div></body></html>""",
    """<html data-main=1><body><div><div><h1>Clouds</h1><div><p>They form <a>above</a> the sea.</p><p>Rain <a>falls</a>.</p></div><section><h3>Kinds</h3><ul><li>high</li>
    <li><a>low</a></li></ul><p>Wind moves them.</p></section><div><p>Some <a>glow</a> at night.</p><div>Few know why.</div></div></div></div></body></html>""",
    """<html data-main=1><body><header data-main=0><h2>The Valley Post</h2><p>News since long ago</p></header><nav data-main=0><p>Sections of today</p><ul><li>Local</li></ul></nav>
    <main><h1>A new well</h1><p>The village dug for a month.</p><p>Now there is water.</p></main><aside data-main=0><h3>The author</h3><p>I write about villages.</p></aside>
    <footer data-main=0><p>Printed in the valley</p></footer></body></html>""",
    """<html data-main=1><body><header data-main=0><h1>Hill Radio</h1><p>On air all day</p></header><div><article><header><h1>Snow</h1><p>It fell early.</p></header><p>Roads were closed.</p>
    <aside data-main=0><p>Listen live at noon.</p></aside><p>Schools stayed open.</p></article><aside data-main=0><p>Our studio is on the hill.</p></aside></div>
    <nav data-main=0><p>More from the hill</p><a>Archive</a></nav><footer data-main=0><p>Call the studio</p></footer></body></html>""",
)
