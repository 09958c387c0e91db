import random

from demandlake.llm.html_text import learned_stop_words, main_text, page_texts

# Made-up pages for the tests.
LONG = "This is a paragraph of the story, and it is long enough to be told from the rest of the page by its words."


def test_marked_article_without_its_surroundings():
    page = f"""<!DOCTYPE html><html><head><title>No</title><style>p{{}}</style><script>if (a<b) "</p>"</script></head><body>
    <nav><ul><li><a href="/a">Home</a></ul></nav><div class="cookie-notice">We use cookies.</div>
    <article><header><h1>The &amp; title</h1></header><p>Short.<p>{LONG}
    <b>bold</b>&nbsp;&eacute;</p><div class="ad">Buy this</div><form><label>Name</label><input></form><aside>More</aside>
    <p title="a > b">#### %%%%</p><section id="comments"><p>{LONG}</p></section></article>
    <div class="sidebar"><p>{LONG}</p></div><footer>&copy; me</footer></body></html>"""
    assert main_text(page) == f"The & title\nShort.\n{LONG} bold é\n#### %%%%"


def test_unmarked_page_is_judged_by_its_blocks():
    links = "".join(f'<a href="/{i}">Some section of the site {i}</a> ' for i in range(6))
    page = f"<body><div>{links}</div><p>{LONG}</p><p>Yes.</p><p>{LONG}</p><div>{links}</div><p>Imprint</p></body>"
    assert main_text(page) == f"{LONG}\nYes.\n{LONG}"


def test_blocks_of_an_article_are_judged_too():
    links = "".join(f'<li><a href="/{i}">Another story of the day {i}</a></li>' for i in range(4))
    code = "<pre>" + "x[i]=y[i]+1; " * 10 + "</pre>"
    page = f"<article><h1><a href='/'>Title</a></h1><p>{LONG}</p>{code}<ul>{links}</ul><p>{LONG}</p></article><div><p>{LONG} {LONG}</p><p>Imprint</p></div>"
    assert main_text(page).split("\n") == ["Title", LONG, ("x[i]=y[i]+1; " * 10).strip(), LONG, f"{LONG} {LONG}"]


def test_names_of_wrappers_do_not_empty_a_page():
    notice = "<p>We use cookies on this site to show it to you as it is meant to be and to learn from the visits.</p>"
    assert main_text(f"{notice}<div class='right-sidebar'><article><p>{LONG}</p><p>{LONG}</p></article></div>") == f"{LONG}\n{LONG}"
    assert main_text(f"<div class='no-sidebar'><p>{LONG}</p></div><div class='sidebar'><p>{LONG}</p></div>") == LONG
    assert main_text(f"<div class='sidebar-layout'><p>{LONG}</p></div>") == LONG
    assert main_text(f"<p>{LONG}</p><p>{LONG}</p><div class='sidebar'><article>Teaser</article></div>") == f"{LONG}\n{LONG}"


def test_pages_in_other_languages_and_code_are_not_lost(spark):
    rng = random.Random(2)
    menu = "<div>" + "".join(f'<a href="/{i}">Menu {i} </a>' for i in range(9)) + "</div>"
    words = ["".join(rng.choice("абвгдежзиклмн") for _ in range(7)) for _ in range(3000)]
    russian = [" ".join(w for _ in range(12) for w in (rng.choice(["и", "в", "не"]), *rng.sample(words, 2))) for _ in range(30)]
    chinese = "".join(chr(0x4E00 + rng.randrange(3000)) for _ in range(60))
    code = ("x[i]=y[i]+1; " * 10).strip()
    texts = [*russian, chinese, f"{LONG}\n{code}\n{code}\n{code}"]
    pages = [(i, "u", menu + "".join(f"<p>{p}</p>" for p in t.split("\n")) + menu) for i, t in enumerate(texts)]
    frame = spark.createDataFrame(pages, "page_id long, url string, html string")
    assert learned_stop_words(frame) == {"CYRILLIC": {"и", "в", "не"}}
    assert {r.page_id: r.text for r in page_texts(frame).collect()} == dict(enumerate(texts))


def test_broken_and_empty_pages(spark):
    pages = [(1, "u", None), (1, "u", ""), (2, None, "<article><p>Cut of"), (3, "u", "<article><p>a</p><p cla"), (4, "u", "<nav>x</nav>"), (5, "u", "1 < 2 & 3"), (6, "u", "<article><p>" + "é " * 50_000)]
    frame = spark.createDataFrame(pages, "page_id long, url string, html string")
    rows = [(r.page_id, r.text, r.n_chars) for r in page_texts(frame).collect()]
    assert rows == [(1, "", 0), (1, "", 0), (2, "Cut of", 6), (3, "a", 1), (4, "", 0), (5, "1 < 2 & 3", 9), (6, ("é " * 50_000).strip(), 99_999)]
    assert page_texts(frame.limit(0)).count() == 0


def test_parts_of_an_article_stay_and_adverts_inside_a_paragraph_go():
    running = "This is the text of an article that is long enough to be told from the menus and the notices of the page."
    parts = [
        f'<p>{running} <span class="ad">Buy now!</span></p>',
        '<p><a href="x">The report that this text is about</a></p>',
        f"<p>{running} <math><mi>a</mi><mo>=</mo><mn>2</mn><annotation>a=2</annotation></math></p>",
        f'<section id="related-work"><h2 id="search">Search</h2><p>{running}</p></section>',
        '<div class="related-posts"><p>Another text</p></div>',
    ]
    wanted = [running, "The report that this text is about", f"{running} a=2", "Search", running]
    assert main_text(f"<body><article>{''.join(parts)}</article></body>").split("\n") == wanted
