"""Whole articles of pages whose markup resembles side matter. All pages are made up."""

import time

import pytest

from carteira.llm.html_text import extract_pages, main_text

STORY = " ".join(f"word{i}" for i in range(60))
ARTICLE = f"<h1>Title</h1><p>{STORY}</p>"
SIDE = "<nav>Menu one two</nav><div class='ad'>Buy this</div><aside class='sidebar'>Other stories</aside><footer>Imprint</footer>"


@pytest.mark.parametrize(
    "page",
    [
        f"<body>{SIDE}<div class='content has-sidebar'>{ARTICLE}<div class='sidebar'>More</div></div></body>",
        f"<body class='has-sidebar'>{SIDE}<div class='site comments-open'>{ARTICLE}<div id='comments'>First! {STORY[:200]}</div></div></body>",
        f"<body>{SIDE}<article class='post category-social'>{ARTICLE}</article></body>",
        f"<body><form action='/'>{SIDE}<div>{ARTICLE}</div><input type='hidden'></form></body>",
        f"<body>{SIDE}<article><header><h1>Title</h1></header><p>{STORY}</p><footer>Shared 3 times</footer></article></body>",
        f"<body><header>The Daily</header>{SIDE}<main><div class='head'><h1>Title</h1></div><div class='text'>{STORY}</div></main></body>",
        f"<body>{SIDE}<div class='lead'><h1>Title</h1></div><div class='text'>{STORY}</div></body>",
    ],
)
def test_article_is_kept_whole(page):
    assert main_text(page) == f"Title {STORY}"


def test_lead_in_a_container_of_its_own():
    page = f"<body>{SIDE}<div class='page'><div class='lead'>A short lead.</div><div class='text'>{STORY}</div></div></body>"
    assert main_text(page) == f"A short lead. {STORY}"


def test_pages_of_side_matter_only_have_no_text():
    assert main_text(f"<body>{SIDE}</body>") == ""
    assert main_text(f"<body><article><h1>Title</h1></article><div class='comments'>{STORY}</div></body>") == "Title"


def test_long_pages_take_time_in_proportion():
    def seconds(blocks):
        start = time.process_time()
        assert main_text(f"<body>{SIDE}<article>{f'<p>{STORY}</p>' * blocks}</article>").count("word59") == blocks
        return time.process_time() - start

    seconds(50)
    assert seconds(8000) < 12 * max(seconds(2000), 0.05)


def test_pages_with_missing_values_and_repeated_rows(spark):
    rows = [(1, None, None, "x"), (1, None, None, "x"), (2, "http://a.example/", f"<p>{STORY}", "x"), (None, "", "", None)]
    table = spark.createDataFrame(rows, "page_id long, url string, html string, text string")
    assert sorted(r["text"] for r in extract_pages(table).collect()) == ["", "", "", STORY]
    assert extract_pages(table.limit(0)).count() == 0
