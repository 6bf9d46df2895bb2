import random
import re
from collections import Counter
from html import unescape
from itertools import groupby

import pytest
from pyspark.sql.functions import spark_partition_id

from plantlake.llm import jobs
from plantlake.llm.articles import ArticleExtractor
from plantlake.llm.html_extraction import (
    _bucket_pages_by_host,
    extract_main_text,
    infer_wrappers,
)
from plantlake.llm.inputs import PAGES
from plantlake.llm.markup import parse
from plantlake.llm.wrappers import Term
from tests.llm.support import (
    assert_handles_edge_case_tables,
    generate_random_words,
    read_table_rows,
)
from tests.support import values

# Site templates. {title} and {body} hold the article; the other placeholders hold boilerplate.
LAYOUTS = {
    "semantic": """<header><h1>The Site</h1><nav>{links}</nav></header><div class="cookie-notice">We use cookies.</div>
        <main><article><header><h1>{title}</h1><ul>{links}</ul></header>{body}<aside>{long}</aside>
        <div class="ad-slot">{short}</div><form><p>{short}</p><button>Send</button></form></article>
        <section id="comments">{comments}</section></main><footer>{short}</footer>""",
    "classes": """<div id="top"><ul class="menu">{links}</ul></div><div class="page with-sidebar"><div class="post-{n}">
        <h1 class="title">{title}</h1><div class="text">{body}<ul>{links}</ul></div></div>
        <div class="sidebar"><p>{long}</p></div><div class="comments">{comments}</div></div>""",
    "meaningless classes": """<div class="k1"><h1>The Site</h1>{links}</div><div class="k2"><p>{legal}</p></div>
        <div class="k3"><div class="k4"><h1>{title}</h1>{body}<div class="k5">Please subscribe.</div></div>
        <div class="k6"><h3>Readers say</h3>{comments}</div><div class="k7">{short}</div></div>""",
    "no classes": """<div><ul>{links}</ul></div><div><h1>{title}</h1>{body}</div><div>{comments}</div>
        <div><p>{legal}</p></div>""",
    "tables in a form": """<form><table><tr><td><ul>{links}</ul><td><h1>{title}</h1>{body}
        <tr><td>{legal}</table></form>""",
    "flat": """<div class="k1">{short}<ul>{links}</ul></div><h1>{title}</h1>{body}<div class="k6">{comments}</div>""",
    "comments inside": """<article><h1>{title}</h1><section>{body}</section>
        <div class="k9">{comments}</div></article>""",
    "comments as a list": """<article><h1>{title}</h1>{body}<h3>Comments</h3>
        <ol><li><p>{n}</p><p>{long}</p><li><p>{short}</p></ol></article>""",
    "comments in a section": """<main><h1>{title}</h1>{body}<section><h3>Readers say</h3>{comments}</section></main>""",
    "comments as articles": """<main><article><h1>{title}</h1>{body}</article>
        <article><p>{long}</p></article><article><p>{short}</p></article></main>""",
    "labelled widgets": """<article><h1>{title}</h1>{body}<h3>Read on</h3><ul>{links}</ul>
        <h4>{n} comments</h4><div class="comments">{comments}</div></article>""",
    "notices as paragraphs": """<article><h1>{title}</h1><p>This site uses cookies.</p>{body}
        <p><a href="/back">{short}</a> | <a href="/on">Next</a></p><p>Sign up today.</p></article>""",
    "grid": """<div class="row"><div class="col-8">{short}</div></div>
        <div class="row"><div class="col-8"><h1>{title}</h1>{body}</div><div class="col-4"><p>{long}</p></div></div>""",
    "lesser headline": """<div id="k1"><h1>The Site</h1></div>
        <div id="k2"><h2>{title}</h2><div class="entry share-enabled">{body}</div></div><div id="k3">{legal}</div>""",
    "comments in another language": """<main><h1>{title}</h1>{body}<section class="kommentare"><h2>Kommentare</h2>
        <ul><li>{long}<li>{short}<li>{long} {long}</ul></section></main>""",
    "signed posts without a heading": """<article><h1>{title}</h1>{body}
        <div class="k2"><ol><li><b>{n}</b><p>{long}</p><li><b>{n}</b><p>{short}</p></ol></div></article>""",
    "custom and inline elements": """<site-header>{short}</site-header>
        <story-view><div><h1>{title}<a hidden href="#">link</a></h1><span class="share">Share {n}</span>{body}
        <amp-ad>{short}</amp-ad><a class="ad" href="/buy">{long}</a></div></story-view>""",
}


def generate_site_pages(layout, count=6):
    """Yield ``(html, expected article text)`` for ``count`` pages rendered from the layout."""
    for page_index in range(count):

        def random_text(num_words, seed):
            return " ".join(generate_random_words(num_words, (page_index, seed)))

        title, blocks = random_text(4, "title"), [
            random_text(30, i) for i in range(2 + page_index % 3)
        ]
        comment_template = (
            '<div class="k8"><div class="k0"><a href="/u">{}</a></div><p>{}</p></div>'
        )
        slots = {
            "body": "".join(
                f"<p>{block}</p>" if i != 2 else f"<h2>{block}</h2>"
                for i, block in enumerate(blocks)
            ),
            "links": "".join(
                f'<li><a href="/{word}">{word}</a></li>'
                for word in generate_random_words(3 + page_index, page_index)
            ),
            "comments": "".join(
                comment_template.format(random_text(1, i), random_text(25, -i - 1))
                for i in range(page_index % 3 * 3)
            ),
            "legal": "The same long legal notice stands on every page. " * 60,
        }
        html = layout.format(
            n=page_index,
            title=title,
            short=random_text(6, "short"),
            long=random_text(50, "long"),
            **slots,
        )
        yield f"<html><head><title>{title}</title></head><body>{html}</body></html>", "\n\n".join(
            [title, *blocks]
        )


def learn_wrapper_from_pages(*pages):
    wrapper = Term()
    for html in pages:
        wrapper.add_page(parse(html))
    return wrapper


def matches_page(term, node):
    """Return whether the wrapper term matches a parsed page, using ``re`` as the reference matcher."""
    by_label = {child.label: child for child in term.children}
    pattern = ""
    for loop, group in groupby(term.children, lambda child: child.loop):
        group_pattern = "".join(
            f"(?:<{re.escape(child.label)}>){'?' * child.is_optional}"
            for child in group
        )
        pattern += f"(?:{group_pattern})+" if loop else group_pattern
    matches = re.fullmatch(
        pattern, "".join(f"<{child.label}>" for child in node.children)
    )
    return bool(matches) and all(
        matches_page(by_label[child.label], child) for child in node.children
    )


def test_mismatches_generalize_to_text_slots_optionals_and_repeats():
    pages = [
        "<h1>Books</h1><p>by Ada Vale, whom you know</p><dl><dt>One<dd>1990</dl>",
        "<h1>Books</h1><p>by Bo Moss, who is new here</p><h2>Sale</h2><dl><dt>Two<dd>2001<dt>Three<dd>2002</dl>",
    ]
    expected = "<body><h1>#constant</h1><p>#text</p>(<h2>#text</h2>)?<dl>(<dt>#text</dt><dd>#text</dd>)+</dl></body>"
    assert (
        str(learn_wrapper_from_pages(*pages))
        == str(Term.unpack(learn_wrapper_from_pages(*reversed(pages)).pack()))
        == expected
    )


def test_wrapper_matches_all_pages_regardless_of_partitioning():
    def collect_stats(term):
        term_stats = (
            term.label,
            term.occurrences,
            term.repeats,
            term.chars,
            term.wording,
            term.stories,
        )
        return (
            term_stats,
            term.opening,
            term.closing,
            sorted(map(collect_stats, term.children)),
        )

    for seed in range(300):
        rng = random.Random(seed)
        fragments = [
            "<p>a</p>",
            "<h2>b</h2>",
            "<pre>c</pre>",
            "<ul><li>d<li>e</ul>",
            "<ul></ul>",
            "f",
        ]
        pages = ["".join(rng.choices(fragments, k=rng.randrange(5))) for _ in range(4)]
        single_pass, merged = learn_wrapper_from_pages(
            *pages
        ), learn_wrapper_from_pages(*pages[2:])
        merged.add_wrapper(learn_wrapper_from_pages(*pages[:2]))
        assert all(
            matches_page(wrapper, parse(html))
            for wrapper in (single_pass, merged)
            for html in pages
        )
        assert collect_stats(single_pass) == collect_stats(merged)


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_from_each_layout(layout):
    pages = dict(generate_site_pages(LAYOUTS[layout]))
    extractor = ArticleExtractor(learn_wrapper_from_pages(*pages))
    assert ["\n\n".join(extractor.read(parse(html))) for html in pages] == list(
        pages.values()
    )


@pytest.mark.parametrize(
    ("html", "blocks"),
    [
        # The malformed markup is synthetic test data.
        (
            "<P>caf&eacute; &amp;amp; &#x41;&#66; &lt;b&gt;\n\t x&nbsp;y<br>z",
            ["café &amp; AB <b> x y z"],
        ),
        (
            "<p>un<b>break</b><a href='/>'>able</a> 1 < 2<p><b>unclosed<p> </p>",
            ["unbreakable 1 < 2", "unclosed"],
        ),
        (
            '<script>"</p><p>"</script><style>p{}</style><!-- <p>x -->a<svg><text>b</text></svg>c<p hidden>d',
            ["ac"],
        ),
        ("</div></p>stray<hr>ends<p>cut off <a hre", ["stray", "ends", "cut off"]),
        ("one<br>line<br> <br><br>and another", ["one line", "and another"]),
        (
            "<div class='k'><h2>in</h2><div>plain</div><div>divisions</div></div>outside",
            ["in", "plain", "divisions"],
        ),
        (
            "<div id=a><h1>T</h1><div id=b>lead</div><div class='no-ads'>the whole body</div>end",
            ["T", "lead", "the whole body"],
        ),
        ("<nav><p>only</p></nav><footer>chrome</footer>", []),
        ("<article></article><div class='k'>beside an empty article</div>", []),
        ("<div class='a'>tied</div><div class='b'>text</div>", ["tied"]),
        ("<div>" * 5000 + "deep<nav>menu</nav>", ["deep"]),
        ("&#" + "9" * 5000 + ";", ["\ufffd"]),
    ],
    ids=range(12),
)
def test_extracts_text_with_single_page_wrapper(html, blocks):
    assert ArticleExtractor(learn_wrapper_from_pages(html)).read(parse(html)) == blocks


def test_duplicate_article_is_not_treated_as_boilerplate():
    pages = [
        f"<div class='k1'>{variant}</div><div class='k2'><ul><li>The one and only article</ul></div>"
        for variant in "abc"
    ]
    assert ArticleExtractor(learn_wrapper_from_pages(*pages)).read(parse(pages[0])) == [
        "The one and only article"
    ]


@pytest.mark.parametrize(
    "article",
    [
        "<h2>Methods</h2><div class='ad'>Advert</div><p>{0}</p><h2>Discussion</h2><h3>Limits</h3><p>{1}</p>",
        "<p>{0}</p><h2>{1}</h2><p>{0}</p><h2>Comments</h2><p>{1}</p>",
        "<p>{0}</p><p><a href='/'>{1}</a></p><p><a href='/'>{1}</a> or <a href='/'>{0}</a></p>",
        "<p>{0}</p><p>The same line.</p><p>{1}</p><pre>code <span class='comment'>remark</span></pre>",
        "<p>{0} {0} {0}</p>"
        + "<div class='k'><h2>{0}</h2><p>{1}</p><div class='ad'>Advert</div></div>" * 2,
        "<header><h1>{2}</h1><p>{1}</p></header><p>{0}</p>",
        "<div class='k'><h1>{2}</h1><p>{1}</p><div class='k1'>Advert</div></div><p>{0} {0} {0}</p><p>{0} {0} {0}</p>",
        "<p>{0}</p><div class='section' id='binary-search'><h2>{1}</h2><p>{0}</p></div>",
        "<p>{0}</p><section class='side-effects'><h2>Side effects</h2><p>{1}</p></section>",
        "<p>{0}</p><div class='social-history'><p>{1}</p></div><p>{0}</p>",
        "<section id='discussion'><h2>Discussion</h2><p>{0}</p></section><section><h2>End</h2><p>{1}</p></section>",
        "<p>{0}</p><h2 class='sub'>Ingredients</h2><ul><li>{1}<li>{0}</ul><div><h3>Method</h3></div><p>{1}</p>",
        "<p>{0}</p><section class='k'><h2>All the ingredients you need</h2><ul><li>{1}<li>{0}</ul></section>",
    ],
    ids=[
        *(
            "fixed outline",
            "a section about comments",
            "linked words",
            "a repeated line",
            "sections with adverts",
        ),
        *(
            "lead in a header",
            "lead in a box",
            "telling id",
            "telling class",
            "telling class amid the text",
        ),
        *(
            "telling name among sections",
            "fixed subheadings with classes",
            "a closing list",
        ),
    ],
)
def test_keeps_article_content_that_resembles_boilerplate(article):
    titled_article = article if "<h1>" in article else f"<h1>{{2}}</h1>{article}"
    pages = [
        f"<article>{titled_article}</article>".format(*generate_random_words(3, seed))
        for seed in range(8)
    ]
    extractor = ArticleExtractor(learn_wrapper_from_pages(*pages))
    for html in pages:
        blocks = re.split("<[^>]*>", re.sub(r"</?(a|span)\b[^>]*>|Advert", "", html))
        assert extractor.read(parse(html)) == list(filter(None, blocks))


@pytest.mark.parametrize(("labels", "depth"), [(400, 50), (510, 50), (3, 5000)])
def test_extraction_is_unaffected_by_label_count_and_nesting_depth(labels, depth):
    menu = "".join(
        f"<li class='{word}'><a href='/'>{word}</a>"
        for word in generate_random_words(labels, "menu")
    )
    article_layout = "<div class='k1'><p>{short}</p></div><div class='k2'><h1>{title}</h1>{body}</div>"
    pages = dict(
        generate_site_pages(f"<ul>{menu}</ul>{'<div>' * depth}{article_layout}")
    )
    wrapper = Term()
    wrapper.add_wrapper(Term.unpack(learn_wrapper_from_pages(*pages).pack()))
    wrapper.fold()
    extractor = ArticleExtractor(wrapper)
    assert ["\n\n".join(extractor.read(parse(html))) for html in pages] == list(
        pages.values()
    ) and str(wrapper)


def test_randomly_nested_articles_are_fully_extracted_with_bounded_wrapper_size():
    rng = random.Random(1)
    words = iter(generate_random_words(200_000, "nested"))

    def nested_html(depth):
        if depth == 6 or rng.random() < 0.35:
            return f"<p>{next(words)}</p>"
        tag = rng.choice(["div", "section", "blockquote", "figure", "details"])
        return f"<{tag}>{''.join(nested_html(depth + 1) for _ in range(rng.randrange(1, 3)))}</{tag}>"

    articles = [
        f"<h1>{next(words)}</h1>{nested_html(0)}{nested_html(0)}{nested_html(0)}"
        for _ in range(3200)
    ]
    pages = [
        f"<div>Site</div><article>{body}<div class='k'>Sign up!</div></article>"
        for body in articles
    ]
    sizes = []
    for count in (50, 800, 3200):
        wrapper = learn_wrapper_from_pages(*pages[:count])
        wrapper.fold()
        sizes.append(len(list(wrapper.walk())))
        extractor = ArticleExtractor(wrapper)
        assert all(
            extractor.read(parse(html)) == re.findall(r"\bw\w+", html)
            for html in pages[:count]
        )
    assert sizes[2] < 1.2 * sizes[1] < 1000


def test_keeps_ending_shared_by_few_distinct_articles():
    pages = [
        f"<article><h1>Story {i % 4}</h1><p>Told</p><p>The end</p></article>"
        for i in range(40)
    ]
    assert ArticleExtractor(learn_wrapper_from_pages(*pages)).read(parse(pages[0])) == [
        "Story 0",
        "Told",
        "The end",
    ]


def test_large_plain_text_page_does_not_affect_other_pages_of_host():
    pages = [
        "skip<article><h1>Title</h1><p>Words</p></article>",
        "<div class='k'><p>Other words</p></div>",
    ]
    extractor = ArticleExtractor(
        learn_wrapper_from_pages("plain text " * 50_000, *pages)
    )
    assert [extractor.read(parse(html)) for html in pages] == [
        ["Title", "Words"],
        ["Other words"],
    ]


def test_learns_wrappers_across_partitions_and_handles_edge_case_pages(
    frame, either_scale
):
    rows = [
        (f"https://{name}/", *page)
        for name, layout in LAYOUTS.items()
        for page in generate_site_pages(layout, 30)
    ]
    rows += [
        rows[0],
        (None, "<p>no host</p>", "no host"),
        ("https://classes/", None, ""),
        ("https://blank/", "", ""),
    ]
    rows.append(
        ("https://long/", "<p>on and on" * 30_000, "\n\n".join(["on and on"] * 30_000))
    )
    extracted = extract_main_text(
        frame("url string, html string, expected string", rows).repartition(5)
    ).collect()
    assert len(extracted) == len(rows) and all(
        row.text == row.expected for row in extracted
    )


def test_stored_wrappers_apply_to_new_pages_and_cover_hosts_without_template(frame):
    *training_pages, (html, text) = generate_site_pages(LAYOUTS["meaningless classes"])
    untemplated_rows = [
        ("s://shapeless", f"<div class='{word}'>text</div>")
        for word in generate_random_words(60, "classes")
    ]
    crawl_df = frame(
        "url string, html string",
        [("s://site", page) for page, _ in training_pages] + untemplated_rows,
    )
    wrappers_df = infer_wrappers(crawl_df, max_terms=100)
    assert values(wrappers_df, "host") == [("shapeless",), ("site",)]
    new_pages_df = frame(
        "url string, html string",
        [("s://SITE/new", f"<div class='added'>New!</div>{html}"), untemplated_rows[0]],
    )
    assert values(extract_main_text(new_pages_df, wrappers_df), "text") == [
        ("text",),
        (text,),
    ]


def test_extraction_is_unchanged_when_page_specific_labels_exceed_term_limit(frame):
    article_layout = (
        "<h1>{title}</h1><p>This site uses cookies.</p>{body}<p>Sign up today.</p>"
    )
    layout = (
        f'<div id="FIRST">{article_layout}</div><div id="SECOND"><p>{{legal}}</p></div>'
    )
    rows = []
    digits_to_letters = str.maketrans("0123456789", "qxzjkvwyfh")
    for count in (8, 1200):
        for i, (html, text) in enumerate(generate_site_pages(layout, count)):
            for host, suffix in (
                ("numbered", str(i)),
                ("lettered", str(i).translate(digits_to_letters)),
            ):
                page = html.replace("FIRST", f"post{suffix}").replace(
                    "SECOND", f"box{suffix}"
                )
                rows.append((f"s://{host}{count}", page, text))
    pages_df = frame("url string, html string, expected string", rows).repartition(3)
    wrappers_df = infer_wrappers(pages_df)
    assert sum(
        row.text == row.expected
        for row in extract_main_text(pages_df, wrappers_df).collect()
    ) == len(rows)
    assert [
        len(list(Term.unpack(row.wrapper).walk())) for row in wrappers_df.collect()
    ] == [11] * 4


def test_oversized_page_is_fully_extracted_without_affecting_other_pages(frame):
    words = generate_random_words(450, "outsized")
    sections = "".join(
        f"<section class='{word}'><h2>{word}</h2><p>{word}</p></section>"
        for word in words
    )
    oversized_page = f"<main>{sections}</main>", "\n\n".join(
        word for word in words for _ in range(2)
    )
    assert len(list(learn_wrapper_from_pages(oversized_page[0]).walk())) > 2000
    rows = [
        ("s://site", *page)
        for page in (
            oversized_page,
            *generate_site_pages(LAYOUTS["notices as paragraphs"], 200),
        )
    ]
    extracted = extract_main_text(
        frame("url string, html string, expected string", rows).repartition(2)
    ).collect()
    assert sum(row.text == row.expected for row in extracted) == len(rows)


def test_wrapper_still_matches_pages_after_folding_high_cardinality_labels():
    pages = [
        f"<div id='k{n // 3}'><p>{n}</div><h2>and</h2><div id='k{n // 3 + 500}'><p>x</div>"
        for n in range(900)
    ]
    wrapper = learn_wrapper_from_pages(*pages)
    wrapper.fold()
    assert [child.occurrences for child in wrapper.children] == [900] * 3
    for page in map(parse, pages):
        wrapper.relabel(page)
        assert matches_page(wrapper, page)


def test_skewed_host_is_spread_across_partitions_without_copying_wrapper_per_page(
    frame, configure
):
    configure({"spark.sql.adaptive.enabled": False})
    hosts = ["large" if i % 3 == 0 else f"small{i % 500}" for i in range(9000)]
    pages_df = frame(
        "n int, url string, html string",
        [(n, f"s://{host}", "<p>Same") for n, host in enumerate(hosts)],
    )
    bucketed_df = _bucket_pages_by_host(
        pages_df,
        frame("host string, wrapper binary", [(host, b"any") for host in set(hosts)]),
        "url",
    )
    rows = bucketed_df.withColumn("task", spark_partition_id()).collect()
    pages_by_task = Counter(row.task for row in rows if row.page)
    assert (
        pages_by_task.total() == 9000 and max(pages_by_task.values()) < 1.6 * 9000 / 8
    )
    assert Counter(row.host for row in rows if row.wrapper) == dict.fromkeys(
        hosts, 1
    ) | {"large": 22}


def test_preserves_extra_columns_and_is_unaffected_by_downstream_filter(
    frame, either_scale
):
    rows = [
        (n, "s://site", *page)
        for n, page in enumerate(
            generate_site_pages(LAYOUTS["notices as paragraphs"], 8)
        )
    ]
    extra_columns = (
        "map('k', n) AS m",
        "array(struct(n)) AS a",
        "timestamp_ntz'2026-03-08 00:30' AS t",
        "1.5 AS d",
    )
    pages_df = frame(
        "n int, url string, html string, expected string", rows
    ).selectExpr("*", *extra_columns)
    (row,), (page,) = (
        extract_main_text(pages_df).filter("n = 3").collect(),
        pages_df.filter("n = 3").collect(),
    )
    assert tuple(row) == (*page, page.expected)


def test_handles_edge_case_tables(frame, either_scale):
    assert_handles_edge_case_tables(
        frame,
        lambda df: extract_main_text(df, url="html"),
        "html",
        "s://host/<p>Words</p>",
    )


def test_job_extracts_article_element_from_every_page(spark, sample_dir):
    def extract_article_text(html):
        blocks = re.split(
            "<[^>]*>", re.search("<article>(.*)</article>", html, re.DOTALL)[1]
        )
        return "\n\n".join(
            filter(None, (" ".join(unescape(block).split()) for block in blocks))
        )

    expected = [
        (page["page_id"], page["url"], extract_article_text(page["html"]))
        for page in read_table_rows(PAGES, sample_dir)
    ]
    assert values(jobs.page_texts(spark, sample_dir)) == sorted(
        (*page, len(page[-1])) for page in expected
    )
