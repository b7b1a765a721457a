"""Test main-text extraction on synthetic page layouts, and check the minimum cut against brute force."""

import html
import random
import re
from itertools import product

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from ledgerhound.llm.block_classifier import BlockClassifier
from ledgerhound.llm.corpus import read_pages
from ledgerhound.llm.extraction import extract_main_text
from ledgerhound.llm.html_blocks import extract_blocks, split_blocks
from ledgerhound.llm.min_cut import find_min_cut
from ledgerhound.llm.queries import main_texts
from tests.llm.support import (
    random_words,
    make_pages_df,
    read_sample_rows,
    add_conflicting_columns,
)
from tests.support import data_folder


def random_sentence(seed: int, word_count: int) -> str:
    return " ".join(random_words(seed, word_count)).capitalize() + "."


FIRST = random_sentence(1, 60)
SECOND = random_sentence(2, 45)
THIRD = random_sentence(3, 30)
CHATTER = random_sentence(4, 50)
TITLE = "<h1>A title</h1>"
BODY = (
    f"<p>{FIRST}</p><p>Short.</p><h2>More</h2><p>{SECOND} <a href='/x'>Link</a></p>"
    f"<ul><li>One<li>Two</ul><p>{THIRD}</p>"
)
ARTICLE = f"A title\n{FIRST}\nShort.\nMore\n{SECOND} Link\nOne\nTwo\n{THIRD}"
LINKS = (
    "<ul>"
    + "".join(
        f"<li><a href='/{word}'>{word} news</a></li>" for word in random_words(5, 6)
    )
    + "</ul>"
)
HEAD = "<!DOCTYPE html><html><head><title>Site</title><style>p{}</style><script>var t='</p><p>x';</script></head>"

PAGES = {
    "semantic": (
        f"{HEAD}<body><header><h1>Site</h1><p>{CHATTER}</p></header><nav>{LINKS}</nav><main><article>"
        f"<header>{TITLE}</header>{BODY}<footer>Filed under x</footer></article><section id='comments'>"
        f"{f'<article><p>{CHATTER}</p></article>' * 9}</section></main><aside><p>{CHATTER}</p></aside>"
        f"<form><label>{CHATTER}</label><textarea>x</textarea></form><footer><p>{CHATTER}</p></footer>",
        ARTICLE,
    ),
    "named divisions": (
        f"<body class='has-sidebar'><div class='cookieBanner'>{CHATTER}</div><div class='page with-sidebar'>"
        f"<div id='menu'>{LINKS}</div><div class='post-content'>{TITLE}<div class='ad-slot'>{CHATTER}</div>{BODY}</div>"
        f"<div class='sidebar'><p>{CHATTER}</p></div><div class='comment-content'><p>{CHATTER}</p></div></div>",
        ARTICLE,
    ),
    "unnamed divisions": (
        f"<div><div>Site name</div>{LINKS}</div><div>This site uses cookies to improve your visit, as most do.</div>"
        f"<div><div>{TITLE}{BODY}</div><div><h3>Also read</h3>{LINKS}</div>"
        f"<div><h3>2 replies</h3>{f'<div><div>ann says</div><p>{random_sentence(6, 25)}</p></div>' * 2}</div></div>"
        "<div>&copy; Example. All of it is ours.</div>",
        ARTICLE,
    ),
    "unnamed comments longer than the article": (
        f"<main><div class='a1'>{TITLE}{BODY}</div><div class='b2'>{f'<div class=c3><p>{CHATTER}</p></div>' * 8}</div>"
        f"<div class='d4'><h3>About</h3><p>{CHATTER}</p></div></main>",
        ARTICLE,
    ),
    "comments under a heading": (
        f"<body>{LINKS}{TITLE}{BODY}<h3>Comments (2)</h3>{f'<p>{CHATTER}</p>' * 2}",
        ARTICLE,
    ),
    "title and lead apart from sections": (
        f"<div><p>{CHATTER}</p></div><div><div>{TITLE}<p>A lead.</p></div>"
        f"<section>{f'<p>{FIRST}</p>' * 9}</section><section><p>{THIRD}</p></section></div><div><p>{CHATTER}</p></div>",
        "\n".join(["A title", "A lead.", *[FIRST] * 9, THIRD]),
    ),
    "a table of figures": (
        f"<div>{LINKS}</div><div>{TITLE}<p>{FIRST}</p><table>{'<tr><td>Year</td><td>1999</td></tr>' * 6}</table></div>",
        "\n".join(["A title", FIRST, *["Year", "1999"] * 6]),
    ),
    "table in a form": (
        f"<form><table><tr><td>{LINKS}<td>{TITLE}{BODY}<tr><td>Powered by an example</table></form>",
        ARTICLE,
    ),
    "split by a list of links": (
        f"<article>{TITLE}<div><p>{FIRST}</p></div>{LINKS}<div><p>{SECOND}</p><p>End</p></div></article>",
        f"A title\n{FIRST}\n{SECOND}\nEnd",
    ),
    "a wrapper named for what it holds": (
        f"<div class='has-sidebar'><div><h2>A title</h2>{BODY}</div><div class='sidebar'><p>{CHATTER}</p></div></div>",
        ARTICLE,
    ),
    "an article named for its topics": (
        f"<article class='post tag-social category-ads'><h2>A title</h2>{BODY}</article>",
        ARTICLE,
    ),
    "a heading between adverts": (
        f"<article><p>{FIRST}</p><div class=ad>Buy</div><h2>More</h2><div class=ad>Buy</div><p>{SECOND}</p></article>",
        f"{FIRST}\nMore\n{SECOND}",
    ),
    "a linked title and a linked paragraph": (
        f"<article><h1><a href=/>A title</a></h1><p>{FIRST}</p><p><a href=/r>The report</a></p><p>{SECOND}</p>",
        f"A title\n{FIRST}\nThe report\n{SECOND}",
    ),
    "prose with the words of a notice": (
        f"<article><p>{FIRST}</p><p>The race was sponsored by a bank.</p><div>Sponsored by a bank</div></article>",
        f"{FIRST}\nThe race was sponsored by a bank.",
    ),
    "two words between a menu and a footer": (
        f"<nav>{LINKS}</nav><div><p>Hi there</p></div><footer>x",
        "Hi there",
    ),
    "references, spaces and hidden text": (
        "<article><p> Fish &amp;\n\tchips&nbsp;&#233;&#x4E2D; <b>bo</b>ld<br>next &lt;p&gt;<!-- no --></p>"
        "<p hidden>no</p><div style='display: none'><p>no</div><p>last<noscript>no</noscript> words",
        "Fish & chips é中 bold next <p>\nlast words",
    ),
    "broken markup": (
        f"</div><![if x]><![odd[x]]><article><p><b>{FIRST}<p>1 < 2</i></article><script>x",
        f"{FIRST}\n1 < 2",
    ),
    "deep": ("<div>" * 5_000 + FIRST, FIRST),
    "long": (
        f"{LINKS}<div>{f'<p>{THIRD}</p><p>Yes</p>' * 10_000}</div>",
        "\n".join([THIRD, "Yes"] * 10_000),
    ),
    "bare text": (FIRST, FIRST),
    "only a menu": (f"<body>{LINKS}</body>", ""),
    "empty": ("", ""),
    "null": (None, ""),
}


@pytest.fixture(scope="module", params=["nothing", "the same pages", "another layout"])
def extracted(spark, request):
    """Return extraction results by page name, using a classifier fitted on the parametrized training set."""
    pages = make_pages_df(spark, [page for page, _ in PAGES.values()], urls=list(PAGES))
    pages = add_conflicting_columns(pages, "text", "blocks", "page", "draw")
    sample_pages = read_pages(spark, data_folder("sf0.01"))
    training_sets = {
        "nothing": pages.limit(0),
        "the same pages": pages,
        "another layout": sample_pages,
    }
    return {
        row.url: row
        for row in extract_main_text(
            pages, BlockClassifier.fit(training_sets[request.param])
        ).collect()
    }


@pytest.mark.parametrize("name", PAGES)
def test_extracts_only_article_text(extracted, name):
    assert extracted[name].text.split("\n") == PAGES[name][1].split("\n")
    assert (extracted[name].n_chars, extracted[name].blocks) == (
        len(PAGES[name][1]),
        "extra",
    )


def test_extracts_article_text_from_sample_pages(spark):
    expected = {}
    for page in read_sample_rows("pages"):
        paragraphs = re.search("<article>(.*)</article>", page["html"], re.DOTALL)[
            1
        ].split("<p>")
        blocks = (
            " ".join(html.unescape(re.sub("<[^>]*>", "", paragraph)).split())
            for paragraph in paragraphs
        )
        expected[page["page_id"]] = "\n".join(filter(None, blocks))
    assert {
        row.page_id: row.text
        for row in main_texts(spark, data_folder("sf0.01")).collect()
    } == expected


def test_classifier_generalizes_to_pages_without_semantic_tags(spark):
    verse_and_advert = [
        (random_sentence(seed, 4)[:-1] + ",", random_sentence(-seed, 30))
        for seed in range(100)
    ]
    training_html = [
        f"<article><p>{verse}</article><aside><p>{advert}"
        for verse, advert in verse_and_advert[:80]
    ]
    held_out = make_pages_df(
        spark, [f"<p>{verse}<p>{advert}" for verse, advert in verse_and_advert[80:]]
    )

    def count_correctly_ranked(classifier: BlockClassifier) -> int:
        odds = held_out.select(
            F.transform(extract_blocks(F.col("html")), classifier.odds)
        ).collect()
        return sum(verse > advert for ((verse, advert),) in odds)

    fitted = BlockClassifier.fit(make_pages_df(spark, training_html), sample_pages=30)
    assert (
        count_correctly_ranked(BlockClassifier()),
        count_correctly_ranked(fitted),
    ) == (0, 20)
    assert fitted == BlockClassifier.fit(
        make_pages_df(spark, training_html).repartition(5), sample_pages=30
    )


@pytest.mark.parametrize("copies", [0, 2])
def test_preserves_row_count(spark, copies):
    pages = make_pages_df(spark, [FIRST] * copies, [None] * copies)
    assert extract_main_text(pages).filter("n_chars > 0").count() == copies


FRAGMENTS = [
    *(
        f"<{slash}{tag}>"
        for tag in "p div a b li td tr h1 article nav form button script".split()
        for slash in ("", "/")
    ),
    *(
        "<",
        ">",
        "<!",
        "<![",
        "<?",
        "<!--",
        "-->",
        "<a href",
        "<p hidden>",
        "<div class=ad>",
        "<br/>",
        "<h2>Comments",
    ),
    *("&", "&#xD800;", "&#" + "9" * 5_000, "\x00", " ", "words"),
]


@settings(max_examples=1_000, deadline=None)
@given(st.lists(st.sampled_from(FRAGMENTS), max_size=40))
def test_arbitrary_markup_yields_normalized_blocks(fragments):
    for block in split_blocks("".join(fragments)):
        assert (
            block.text.encode()
            and block.text == " ".join(block.text.split())
            and 0 <= block.link_share <= 1
        )


@pytest.mark.parametrize("seed", range(60))
def test_min_cut_matches_brute_force(seed):
    rng = random.Random(seed)
    terminals = [rng.randint(-6, 6) for _ in range(9)]
    edges = [(*rng.sample(range(9), 2), rng.randint(0, 4)) for _ in range(12)]

    def cost(labels) -> tuple[int, int]:
        unary_cost = sum(
            abs(value)
            for value, label in zip(terminals, labels)
            if label != (value > 0)
        )
        return unary_cost + sum(
            weight for a, b, weight in edges if labels[a] != labels[b]
        ), sum(labels)

    assert tuple(find_min_cut(terminals, edges)) == min(
        product([False, True], repeat=9), key=cost
    )
