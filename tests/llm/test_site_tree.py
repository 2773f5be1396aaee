import pytest

from marquee.llm.site_tree import Page, extract_text

SCHEMA = "page_id long, url string, html string, text string, n_chars string"
ARTICLE = "<article><h1>Title</h1><p>One <b>bo</b>ld &amp; two.<p>Three&nbsp;\n four <br>five</article>"


@pytest.mark.parametrize(
    "html, text",
    [
        ("", ""),
        ("just text", "just text"),
        (ARTICLE, "Title One bold & two. Three four five"),
        (f"<html><head><title>no</title><style>p{{}}</style></head><body><nav><a>no</a></nav>{ARTICLE}<footer>no</footer>", "Title One bold & two. Three four five"),
        ("<script>var t = '<p>no</p>';</script><p>yes<!-- no <p> --></p>", "yes"),
        ('<header><h1>Site</h1></header><main><header><h1>Own title</h1></header>body</main>', "Own title body"),
        ('<div class="cookie-notice">no</div><div id="comments"><p>no</p></div><form>no</form><p>yes', "yes"),
        ('<div class="layout no-sidebar"><p>yes</p></div><aside>no</aside>', "yes"),
        ("<p title=it's>yes</p> &lt;b&gt; 1 < 2 &eacute;", "yes <b> 1 < 2 é"),
        ("<p hidden>no</p><p style='display: none'>no</p><ul><li>a<li>b</ul></div></p>c", "a b c"),
        ("<p>" * 3000 + "deep", "deep"),
        (f'<body><form id="page"><input><select><option>no</select><div>{ARTICLE}</div><button>no</button></form>', "Title One bold & two. Three four five"),
        ("<form><div><p>all that the page says</p></div><textarea>no</textarea></form><form><label>no</label><input></form>", "all that the page says"),
        ("<article>yes<form><p>Your name</p><p>Ten words or more that explain how to fill in this form</p><input></form></article>", "yes"),
        ('<article><h2 id="social-search">Social search</h2><h2 id="comments">Comments</h2><section class="related-work">Related work</section><div class="related">no</div></article>', "Social search Comments Related work"),
        ("<p>foo<img src=x>bar <math><mi>x</mi></math></p>", "foobar x"),
        ("<form><div>a body of ten words or more is no search box</div><button>no</button>", "a body of ten words or more is no search box"),
        (f'<div class="overlay">no<div class="widget">{ARTICLE}</div>no</div>', "Title One bold & two. Three four five"),
        ('<body class="fixed-header"><main>yes<div id="comments"><article>no</article></div></main><div id="comments"><article class="comment">no</article></div>', "yes"),
        ('<article><a title="The hidden city">yes</a><i title=hidden>yes</i><b class="x"hidden>no</b><b hidden="">no</b></article>', "yesyes"),
    ],
)
def test_text_of_one_page(html, text):
    assert Page(html).text() == text


def test_branches_that_all_pages_repeat_are_removed(spark):
    # Made-up pages of one site: nothing but repetition tells its menu and its closing words from the text.
    def page(i):
        return f'<body><div class="top"><ul><li>Home<li>News<li>About us</ul></div><div class="story"><p>Story {i} is told here.</p><p>It has part {i * 7}.</p></div><div class="end">All rights reserved</div>'

    rows = [(i, f"http://site.example/{i}", page(i), "x", "y") for i in range(30)]
    rows += [(100, "http://other.example/", page(1), "x", "y"), (101, None, None, "x", "y"), (102, "no address", "<p>kept</p>", "x", "y")]
    found = {r.page_id: r for r in extract_text(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert [found[i].text for i in range(30)] == [f"Story {i} is told here. It has part {i * 7}." for i in range(30)]
    assert found[100].text == "Home News About us Story 1 is told here. It has part 7. All rights reserved"
    assert (found[101].text, found[101].n_chars, found[102].text) == ("", 0, "kept")
    assert extract_text(spark.createDataFrame([], SCHEMA)).collect() == []


def test_repeated_articles_stay(spark):
    rows = [(i, f"http://site.example/{i}", f"<body><div>Menu</div>{ARTICLE}", "x", "y") for i in range(40)]
    assert {r.text for r in extract_text(spark.createDataFrame(rows, SCHEMA)).collect()} == {"Title One bold & two. Three four five"}


@pytest.mark.parametrize("groups", [1, 5])
def test_copies_of_a_page_without_an_article_keep_their_text(spark, groups):
    rows = [(i, f"http://site.example/{i}", f"<body><div><p>Story {i % groups} is told here.</p></div>", "x", "y") for i in range(200)]
    found = extract_text(spark.createDataFrame(rows, SCHEMA)).collect()
    assert len(found) == 200 and all(r.text == f"Story {r.page_id % groups} is told here." for r in found)


def test_two_pages_are_enough_to_tell_a_menu(spark):
    # Made-up pages: two different ones of a site, and two of another that differ in their date only.
    menu = "<body><ul><li>Home<li>News</ul>"
    pages = [
        ("a", f"{menu}<p>The first of two stories."),
        ("a", f"{menu}<p>Another story, told later."),
        ("b", f"{menu}<p>A story that is there twice.</p><i>Monday</i>"),
        ("b", f"{menu}<p>A story that is there twice.</p><i>Tuesday</i>"),
    ]
    rows = [(i, f"http://{host}.example/{i}", html, "x", "y") for i, (host, html) in enumerate(pages)]
    found = {r.page_id: r.text for r in extract_text(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert found[0] == "The first of two stories." and found[1] == "Another story, told later."
    assert found[2] == "Home News A story that is there twice. Monday" and found[3].endswith("twice. Tuesday")
