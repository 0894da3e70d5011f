from curata.llm.main_text import extract_main_text, main_text

PAGE = """<!DOCTYPE html><html><head><title>No &amp; no</title><style>p{}</style><script>var t="<p>no</p>";</script></head>
<body class="comments-open"><header><h2>Site name</h2></header><nav><ul><li><a href="/">Home</a></li><li><a>News</a></li></ul></nav>
<!-- <p>no</p> --><div class="top ad"><div>Buy this</div> now</div><div id=cookie-notice>We use cookies</div>
<article><header><h1>The  &eacute;vent</h1></header><p>First <b>bold</b>
part, <a href="x?a>b">a link</a>.<br>More text.<p>Second &lt;one&gt;
<aside>Read also</aside><ul><li>Item</li></ul></article>
<section class="comments"><p>A reader's long comment on the text, longer than all.</p></section>
<form><p>Search</p></form><footer>&copy; Us</footer></body></html>"""


def test_keeps_the_article_only():
    assert main_text(PAGE) == "The évent\n\nFirst bold part, a link. More text.\n\nSecond <one>\n\nItem"


def test_far_and_light_stretches_are_left_out():
    far = "".join(f"<div><a href='/{i}'>Topic {i}</a></div>" for i in range(9))
    body = "<div>" + "Long text of the page. " * 20 + "</div>"
    assert main_text(f"<div>Hello</div>{far}{body}{far}<div>Imprint</div>") == ("Long text of the page. " * 20).strip()


def test_names_that_only_contain_a_noise_word():
    text = "Long text of the page. " * 20
    want = text.strip()
    assert main_text(f'<div class="layout with-sidebar"><p>{text}</p><div class="sidebar">Read also</div></div>') == want
    assert main_text(f'<div class="sidebar"><p>{text}</p><div class="site-footer">Imprint</div></div>') == want
    assert main_text('<article><section id="related-work"><p>One</p></section><div class="social-science">Two</div></article>') == "One\n\nTwo"


def test_an_article_is_kept_whole():
    links = "".join(f"<li><a href='/{i}'>Source {i}</a></li>" for i in range(4))
    page = f"<article><h1><a href='/'>Headline</a></h1><p>{'long ' * 1000}</p><ul>{links}</ul><p>Last section</p></article><p>Imprint</p>"
    got = main_text(page).split("\n\n")
    assert got[0] == "Headline" and got[2:] == ["Source 0", "Source 1", "Source 2", "Source 3", "Last section"]


def test_the_heaviest_text_wins_over_a_short_article_element():
    text = "Long text of the page. " * 20
    assert main_text(f"<article><p>Read this next</p></article><div><p>{text}</p><p>{text}</p></div>") == f"{text.strip()}\n\n{text.strip()}"
    assert main_text(f"<p>An unmarked notice of some length</p><article><p>Short, but an article</p></article>") == "Short, but an article"


def test_menus_and_owner_lines_inside_main_go():
    links = "".join(f"<li><a href='/{i}'>Topic {i}</a></li>" for i in range(5))
    text = "Long text of the page. " * 20
    page = f"<main><ul>{links}</ul><h1><a href='/'>Headline</a></h1><p>{text}</p><ul>{links}</ul><p>A short last section</p><p>&copy; 2024 The owner</p></main>"
    assert main_text(page) == f"Headline\n\n{text.strip()}\n\nA short last section"


def test_inline_elements_belong_to_their_sentence():
    assert main_text("<article><p>A <span class='alert'>storm</span> is near</p><p><span class='alert'>Storm</span> over</p></article>") == "A storm is near\n\nStorm over"
    assert main_text("<article><p>Text</p><p><span class='ad'>Buy this</span></p><span class=ad><div>Buy</div><div>that</div></span><p>End</p></article>") == "Text\n\nEnd"


def test_odd_pages():
    assert main_text(None) == main_text("") == main_text("<nav><p>x</p></nav>") == main_text("<p> &nbsp; </p>") == ""
    assert main_text("plain text, 1 < 2") == "plain text, 1 < 2"
    assert main_text("<article><p>cut &amp; en") == "cut & en"
    assert main_text("<article><p>cut</p><div cla") == "cut"
    assert main_text('<p>one</p><p title="never closed>two</p>') == "one\n\ntwo"
    assert main_text("<nav><p>menu<article><p>text</article>") == "text"
    assert main_text("<article>" + "<p>w</p>" * 50000).count("w") == 50000


def test_table(spark):
    pages = spark.createDataFrame([(1, "u", PAGE, "old"), (2, None, None, None), (None, "u", PAGE, ""), (1, "u", PAGE, "old")],
                                  "page_id long, url string, html string, text string")
    got = extract_main_text(pages)
    assert got.columns == ["page_id", "url", "html", "text"]
    assert sorted(r.text for r in got.collect()) == ["", main_text(PAGE), main_text(PAGE), main_text(PAGE)]
    assert extract_main_text(pages.limit(0)).count() == 0
