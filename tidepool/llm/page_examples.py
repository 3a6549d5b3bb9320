"""Labelled pages from which the main-text model learns.

All of them are made up. Text runs that start with § belong to the main text.
"""

PAGES = (
    """<html><head><title>River levels fall</title></head><body>
    <header><a href="/">The Daily Post</a></header>
    <nav><ul><li><a href="/a">News</a></li><li><a href="/b">Sport</a></li><li><a href="/c">Weather</a></li></ul></nav>
    <article><h1>§River levels fall</h1><p>§The river fell by a metre on Monday, and roads in the valley opened again.
    </p><p>§Shops on the quay dry their floors.</p><p>§More rain is due.</p></article>
    <aside class="sidebar"><h3>Most read</h3><ul><li><a href="/1">Ten walks near the coast</a></li></ul></aside>
    <footer>&copy; The Daily Post. All rights reserved.</footer></body></html>""",
    """<html><head><title>Bread</title><style>p{}</style></head><body><div class="ad">Fly to the sun for less than you think.</div>
    <nav><a href="/">Home</a> <a href="/food">Food</a></nav><article><h1>§How to bake bread</h1><p>§Mix flour, water, salt and
    yeast, and leave the dough in a warm place for an hour.<p>§Knead it.<p>§Bake for forty minutes.</article>
    <div class="ad">New kitchens at half the price, this week only.</div>
    <footer>&copy; bake.example.com &middot; Made by people who like bread and butter.</footer></body></html>""",
    """<html><head><title>Museum opens</title></head><body><div id="cookie-notice" class="notice banner">We use cookies to
    make this site work. <button>Accept</button></div><div id="header"><div class="logo">City Times</div>
    <div class="menu"><a href="/x">Culture</a> | <a href="/y">Money</a></div></div>
    <div id="content" class="main post"><h1>§Museum opens new wing</h1><p>§The museum opened its new wing on Friday with a
    show of maps.</p><p>§Entry is free.</p><blockquote>§We waited ten years for this, said its director.</blockquote></div>
    <div id="comments" class="comments"><h2>Comments</h2><div class="comment"><p>I went there on Saturday and the queue was
    very long, but the maps are wonderful.</p></div><div class="comment"><p>Great news!</p></div>
    <form action="/c"><label>Your comment</label><textarea></textarea><button>Send</button></form></div>
    <div id="footer" class="footer"><p>Contact us. Terms of use. Privacy.</p></div></body></html>""",
    """<html><head><title>Bees</title></head><body><div class="topbar nav"><ul class="menu"><li><a href="/1">Start</a></li>
    <li><a href="/2">About</a></li></ul></div><main><h1>§Keeping bees in town</h1><h2>§Where to begin</h2><p>§A roof or a small
    garden is enough for one hive, if flowers grow within a mile.</p><ul><li>§A hive</li><li>§A veil and gloves</li></ul>
    <h2>§Costs</h2><table><tr><td>§Hive</td><td>§200</td></tr></table><p>§Ask your neighbours first.</p></main>
    <div class="related"><h3>Read next</h3><a href="/3">Ants at home</a> <a href="/4">Wasps</a></div>
    <div class="newsletter subscribe"><form><p>Sign up for our letter and never miss a story again.</p><input></form></div>
    <footer><p>&copy; Garden Page</p></footer></body></html>""",
    """<html><head><title>Match report</title></head><body><header class="site-header"><p>Sport every day, since 1950.</p></header>
    <div class="wrapper"><div class="article-body entry"><h1>§Late goal wins the cup</h1><p>§A goal in the last minute won the
    cup for the visitors in front of a full house.</p><div class="advert promo"><p>Buy two shirts and get one free in our shop
    today.</p></div><p>§The captain wept.</p><p>§It was the club's first cup since the war, and the town will mark it with a
    parade on Sunday.</p></div><div class="sidebar widget"><h4>Table</h4><p>All results of the season on one page.</p></div></div>
    <div class="footer-links"><a href="/t">Terms</a> <a href="/p">Privacy</a></div></body></html>""",
    """<html><head><title>Notes</title></head><body><p>§I moved this page to a new machine last night, which took longer than
    I had hoped.</p><p>§All links should work.</p><p>§Write to me if one does not, and name the page.</p></body></html>""",
    """<html><body><div>§The office is closed on Monday.</div></body></html>""",
    """<html><head><title>Trains</title></head><body><nav class="breadcrumb"><a href="/">Home</a> &gt; <a href="/t">Travel</a></nav>
    <section class="story text"><header><h1>§Night trains return</h1></header><p>§Two night trains will run again from May,
    after a gap of eight years.</p><figure><img><figcaption>§A sleeper leaves the north station.</figcaption></figure>
    <p>§Tickets go on sale in March.</p></section><section class="share social"><a href="/s">Share</a></section>
    <section class="comments" id="disqus"><p>Finally! I have waited for this since they took the old train away.</p><p>Too dear for me.</p></section>
    <aside><p>Our travel letter has the best offers every week.</p></aside><footer><p>Published by Travel Page, Main Street 1.</p></footer></body></html>""",
    """<html><head><title>Shop</title></head><body><nav><ul><li><a href="/1">Tools</a></li></ul></nav>
    <div class="banner sponsored">Paid for by a maker of fine hammers.</div><article class="post"><h1>§Choosing a hammer</h1>
    <div><p>§The head should weigh about as much as a loaf of bread.</p><p>§Steel lasts.</p></div><h2>§Handles</h2><div>§Ash is light
    and takes shocks well.</div></article><div class="popup modal"><p>Wait! Take ten per cent off your first order before you
    go.</p></div><footer>&copy; Tool Shop &middot; All prices include tax, and we ship to most countries.</footer></body></html>""",
)
