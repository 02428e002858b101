"""Page texts and URL verdicts; pages and hosts are made up."""

from mailspark.llm import html_text, url_filter

WORDS = "The garden of the house is open to all who walk with care on the paths, and it was planted by a few people. "
PAGE = f"""<html><head><title>T</title><style>p{{}}</style></head><body><header>Site</header><nav><a href=/>Home</a></nav>
<div class="cookie-notice"><p>We use cookies. {WORDS}</p></div><article><h1>Roses &amp; more</h1><p><b>First<br>  part <p>{WORDS}
<ul><li>one<li>two</ul><script>var x = "<p>no</p>";</script><form><input><button>Send</button></form></article>
<aside>{WORDS}</aside><div id=comments><p>{WORDS}</p></div><footer>&copy; us</footer></body></html>"""


def test_article_without_what_surrounds_it(spark):
    pages = spark.createDataFrame([(1, "u", PAGE, "x"), (2, None, None, "x"), (3, "u", "", "x"), (4, "u", "plain <i>words</i>", "x")], "page_id long, url string, html string, text string")
    texts = {r.page_id: r.text for r in html_text.extract(pages).collect()}
    assert texts[1] == "Roses & more\nFirst part\n" + WORDS.strip() + "\none\ntwo"
    assert (texts[2], texts[3], texts[4]) == ("", "", "plain words")
    assert html_text.main_text("<div>" * 5000 + "deep") == "deep"


def test_titles_and_short_parts_beside_the_text_stay():
    body, text = f"<p>{WORDS * 5}</p>" * 4, "\n".join([(WORDS * 5).strip()] * 4)
    read = lambda inner: html_text.main_text(f"<html><head><title>T</title></head><body><nav><a href=/>Home</a></nav>{inner}</body></html>")
    assert read(f"<div><h1>Roses</h1><div class=by>By Ann</div><div>{body}</div></div>") == f"Roses\nBy Ann\n{text}"
    assert read(f"<section>{body}</section><section><p>The end.</p></section>") == f"{text}\nThe end."
    assert read(f"<div><header><h1>Roses</h1></header>{body}</div>") == f"Roses\n{text}"
    assert read(f"<header><h1>Our site</h1></header><div>{body}</div>") == text
    assert read(f'<div><header class="site-nav"><h1>Menu</h1></header>{body}</div>') == text
    assert read(f'<div>{body}<p class="share-price">Up</p><p class="related-work">Down</p></div>') == f"{text}\nUp\nDown"
    assert read(f'<div>{body}</div><div class="main left-sidebar">Aside</div><div id="related-posts">More</div><ul><li><a href=/a>Other pages</a></ul>') == text
    assert html_text.main_text(f"<html><head><title>T<body><div>{body}</div>") == text
    assert html_text.main_text(f"<title>T<meta charset=utf-8><div>{body}</div>") == text


def test_urls_rules_and_hosts(spark):
    good, bad = f"<p>{WORDS}</p>", "<p>" + " ".join(w + "###" for w in WORDS.split()) + "</p>"
    rows = [(1, "http://WWW.Example.com/en/a?x=/fr/", good), (2, "https://a.example.com/en/#t", good), (3, "http://b.com", good), (4, "http://x.net/es/1", good), (5, None, None), (6, "no url", good)]
    rows += [(100 + i, f"http://junk.org/{i}", bad) for i in range(60)] + [(200 + i, f"http://fine.org/{i}", good) for i in range(60)]
    pages = spark.createDataFrame([(*r, "v") for r in rows], "page_id long, url string, html string, verdict string")
    got = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in url_filter.judge(pages).collect()}
    assert len(got) == len(rows)
    assert got[1] == ("www.example.com", "/en/a", "www.example.com/en/", "allow")
    assert got[2] == ("a.example.com", "/en/", "example.com/en/", "block")
    assert got[3][:3] == ("b.com", "", None) and got[4][2:] == ("net/es/", "block")
    assert got[5][:3] == got[6][:3] == ("", "", None)
    assert got[100] == ("junk.org", "/0", None, "block") and got[200][3] == "allow"
    assert url_filter.judge(pages.limit(0)).count() == 0
