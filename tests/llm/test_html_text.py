from tidewise.llm.html_text import extracted, main_text


def test_keeps_the_article_only():
    html = """<html><head><title>T</title><style>p{}</style></head><body><header>Site</header><nav><a>Home</a></nav>
      <article><h1>A &amp; B</h1><p>One <b>two</b><br>three<p>Four&nbsp;five</p><div class="share-box">Share</div>
      <aside>More</aside><form>Mail</form><script>var x = "</p>";</script><ul><li>x<li>y</ul>
      <div id="comments"><p>Nice</p></div></article><div class="ad">Buy</div><footer>&copy; me</footer>"""
    assert main_text(html) == "A & B\n\nOne two three\n\nFour five\n\nx\n\ny"
    assert main_text(None) == main_text("") == main_text("<nav>a</nav><p hidden>b</p>") == ""
    assert main_text("plain  text < 3") == "plain text < 3"
    assert main_text("<p>" + "word " * 200_000) == ("word " * 200_000).strip()


def test_site_template_goes_but_repeated_articles_stay(spark):
    page = "<body><div>Our shop since 1999</div><div><p>Text {}</p></div><div>Call us</div></body>"
    rows = [(i, f"http://shop.test/{i}", page.format(i // 2), "x") for i in range(20)]
    rows += [(50, "http://single.test/", page.format("only"), "x"), (51, None, page.format("x"), "x"), (52, "http://a.b/", None, "x")]
    found = {r.page_id: r for r in extracted(spark.createDataFrame(rows, "page_id bigint, url string, html string, text string")).collect()}
    assert [found[i].text for i in range(20)] == [f"Text {i // 2}" for i in range(20)]
    assert found[50].text == "Our shop since 1999\n\nText only\n\nCall us" and found[50].n_chars == len(found[50].text)
    assert found[52].text == "" and found[52].n_chars == 0 and found[51].text.endswith("Call us")
    assert extracted(spark.createDataFrame([], "page_id bigint, url string, html string")).count() == 0


def test_a_box_on_few_of_many_pages_is_template(spark):
    page = "<body>{}<div><p>Text {}</p></div></body>"
    rows = [(i, f"http://big.test/{i}", page.format("<div>Section news</div>" if i < 10 else "", i)) for i in range(200)]
    found = extracted(spark.createDataFrame(rows, "page_id bigint, url string, html string")).collect()
    assert {r.page_id: r.text for r in found} == {i: f"Text {i}" for i in range(200)}


def test_main_part_is_chosen_by_its_text():
    body = "<h1>Title</h1><p>" + "A long story. " * 20 + "</p>"
    story = "Title\n\n" + ("A long story. " * 20).strip()
    card = "<article><h2>Related</h2><p>Another story</p></article>"
    assert main_text(f"<main>{body}</main><div>{card}</div>") == story
    assert main_text(f"<div>{body}</div>{card * 30}").startswith(story)
    assert main_text(f"<main><h1>Title</h1><article>{body[14:]}</article></main>") == story
    wrapped = f"<div class='layout has-sidebar'><article>{body}</article><div class='sidebar'>Links</div></div>"
    assert main_text(wrapped) == story
    comments = "<div id='comments'><article>Nice</article></div>"
    assert main_text(f"<article>{body}</article>{comments}") == story


def test_copies_are_one_page(spark):
    story = "<body><div><p>The same story</p></div></body>"
    rows = [(i, "http://copies.test/", story) for i in range(9)]
    found = extracted(spark.createDataFrame(rows, "page_id bigint, url string, html string")).collect()
    assert [r.text for r in found] == ["The same story"] * 9


def test_words_in_other_places_reject_nothing():
    assert main_text('<p>Read <a title="The hidden life of trees">this book on trees</a></p>') == "Read this book on trees"
    assert main_text('<p data-note="is hidden now">Seen</p><p class=x hidden>Not seen</p>') == "Seen"
    code = '<article><pre><span class="token comment"># adds</span> a + b</pre></article>'
    assert main_text(code) == "# adds a + b"


def test_parts_of_an_article_named_after_their_topic():
    text = "What others found about trees. " * 10
    for start in ('<section id="related-work">', '<div class="social-history">'):
        assert main_text(f"<article><p>One</p>{start}{text}</div></section></article>") == f"One\n\n{text.strip()}"
        links = "<ul>" + f"<li><a href='/'>{text}</a></li>" * 3 + "</ul>"
        assert main_text(f"<article><p>One</p>{start}{links}</article>") == "One"
        assert main_text(f"<article><p>One</p>{start}Follow us</article>") == "One"
    assert main_text(f"<article><p>One</p><div class='comments'>{text}</div></article>") == "One"


def test_a_page_within_a_form():
    text = "A page as some servers make it. " * 20
    assert main_text(f"<body><form id=f><nav>Home</nav><p>{text}</p><select><option>x</select></form></body>") == text.strip()
    assert main_text(f"<body><form><article><p>{text}</p></article><div class=ad>Buy</div></form></body>") == text.strip()
    assert main_text(f"<body><p>{text}</p><form>Your name <input></form></body>") == text.strip()
