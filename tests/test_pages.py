from forkcast.operators.pages import cleaned_text, raw_text, without_furniture

# Made-up pages for the test.
PAGES = [
    (1, "http://a.example/x", "<HTML><head><Title>Hi &amp; bye</Title><style>p{x:1}</style>"
                              "<SCRIPT>var t=\"</p><b>\";</script></head><body><p>One &lt;two&gt;</p>"
                              "<p>&quot;q&quot; &#39;s&#39;&nbsp;end</p>\n\t <div>tail <b"),
    (2, "http://a.example/y", "<body><nav>Menu</nav><div class=\"ad\">Buy now</div><p>Shared footer text</p>"
                              "<article><p>Only here</p></article></body>"),
    (3, "http://a.example/z", "<body><nav>Menu</nav><p>Shared footer text</p><p>Also unique</p></body>"),
]


def test_raw_text_rules(spark):
    df = spark.createDataFrame(PAGES, "page_id long, url string, html string")
    rows = {r.page_id: r for r in raw_text(df).collect()}
    assert rows[1].title == "Hi & bye"
    assert rows[1].text == "Hi & bye One <two> \"q\" 's' end tail"
    assert rows[2].title is None and rows[2].text == "Menu Buy now Shared footer text Only here"


def test_markup_inside_scripts_and_styles(spark):
    # Made-up pages whose scripts and styles mention other elements.
    pages = [("<style>/* <script> */</style><p>kept</p><script>x</script>", None, "kept"),
             ("<script>'<title>wrong</title>'</SCRIPT ><title>a <b>b</b>c</title>", "a bc", "a bc"),
             ("<p>a<!-- <p>no</p> --></p>un<b>brok</b>en<br>line<script>never closed <p>x", None, "a unbroken line"),
             ("x &amp;lt; y<b-side>z", None, "x &lt; y z"), ("", None, ""), (None, None, None)]
    df = spark.createDataFrame([(i, "u", html) for i, (html, _, _) in enumerate(pages)], "page_id long, url string, html string")
    assert {r.page_id: (r.title, r.text) for r in raw_text(df).collect()} == {i: (t, x) for i, (_, t, x) in enumerate(pages)}


def test_cleaned_text_drops_navigation_ads_and_repeated_blocks(spark):
    df = spark.createDataFrame(PAGES, "page_id long, url string, html string")
    rows = {r.page_id: r.text for r in cleaned_text(df).collect()}
    assert rows[2] == "Only here" and rows[3] == "Also unique"


def test_nested_blocks_go_whole(spark):
    # Made-up pages with elements inside navigation and ad elements of the same name.
    pages = ["<div>a<div class='top ad'>x<div>y<div>z</div></div>w</div>b</div>c", "<nav>m<nav>n</nav>o</nav>kept",
             "<DIV id=\"promo\">x<span>y</span></DIV >t<div class=\"shade\">u</div>", "</div><div class='ads'>x<div>y</div></div>z",
             "<div class='ad'>never closed <span>q</span>", "<aside>x<div class='ad'>y</div>z</aside>un<span>brok</span>en", "", None]
    kept = ["<div>a </div>b</div>c", " </nav>kept", " </DIV >t<div class=\"shade\">u</div>", "</div> </div>z",
            pages[4], " </aside>un<span>brok</span>en", ""]
    rows = [(i, "u", html) for i, html in enumerate(pages)]
    df = spark.createDataFrame([*rows, rows[0]], "page_id long, url string, html string")
    got = {r.page_id: " ".join(r.html.split()) for r in without_furniture(df).collect()}
    assert got == {i: " ".join(html.split()) for i, html in enumerate(kept)}
    texts = {r.page_id: r.text for r in cleaned_text(df, "cleaned").collect()}
    assert texts == {0: "a b c", 1: "kept", 2: "t u", 3: "z", 4: "never closed q", 5: "unbroken", 6: "", 7: ""}
