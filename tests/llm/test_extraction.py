"""Test that inferred wrappers match their training pages and extract only the article. All pages are synthetic."""

import html
import random
import re
import zlib

import pyarrow as pa
import pytest

from fieldmetrics.llm import extraction, hosts, queries, wrappers
from fieldmetrics.llm.articles import extract_article_text
from fieldmetrics.llm.expressions import Expression
from fieldmetrics.llm.markup import parse
from tests.comparing import assert_rows_equal, get_executed_plan
from tests.llm.corpus import prose, read_stored_rows, table

MENU = "".join(
    f'<li><a href="/{name}">{name}</a>' for name in ("Home", "News", "About us")
)
NOTICE = "This site uses cookies, and by reading on you agree to all of them."
LAYOUTS = {
    "semantic": """<header><h1>The Site</h1></header><nav><ul>{menu}</ul></nav><main><article>
        <header><h1>{title}</h1><p>By {other}</p></header>{body}<aside>{other}</aside>
        <footer>{other}</footer></article>
        <section id="comments"><article><p>{long}</p></article></section></main>""",
    "named boxes": """<body class="has-sidebar"><div class="cookie-notice">{notice}</div>
        <div class="page with-sidebar"><div class="post"><h1>{title}</h1><div class="entry-content">{body}
        <div class="ad-slot">{other}</div></div></div><div id="sidebar"><p>{long}</p></div></div>
        <div class="commentList"><p>{long}</p></div><form><p>{other}</p><button>Send</button></form>""",
    "meaningless names": """<div class="xq"><ul>{menu}</ul></div><div class="zk">{notice}</div>
        <div class="pw"><div class="mv"><h1>{title}</h1>{body}<div class="tt">{notice}</div></div>
        <div class="rr"><p>{other}</p></div></div>
        <div class="cc"><div class="uu"><p>{long}</p></div></div>""",
    "no names": """<div><ul>{menu}</ul></div><div>{other}</div><div><h2>{title}</h2>{body}</div>
        <div><h3>Popular</h3><a href="/1">{other}</a></div><div>{notice}</div>""",
    "tables": """<table><tr><td><a href="/">Home</a> <a href="/{other}">{other}</a><td><h1>{title}</h1>{body}
        <tr><td>{notice}</table>""",
    "bare": "<ol>{menu}</ol><h1>{title}</h1>{body}<div>{notice}</div><footer>{other}</footer>",
    "in two parts": """<div class="content"><p>{title}</p></div><div class="ad">{other}</div>
        <div class="content">{body}</div>""",
    "all in a form": "<form><nav>{other}</nav><div><h1>{title}</h1>{body}</div></form>",
    "headline apart": """<div class="story"><div class="story-header"><h1>{title}</h1><p>{other}</p></div>
        <div class="story-text share-enabled">{body}</div></div>""",
    "unnamed comments beside": '<div class="aa"><h2>{title}</h2>{body}</div><div class="bb">{replies}</div>',
    "unnamed comments within": '<div><h1>{title}</h1>{body}<div class="bb">{replies}</div></div>',
}


def site(layout: str, num_pages: int) -> list[tuple[str, str]]:
    """Generate (HTML, expected main text) pairs for pages that share a layout."""
    pages = []
    for seed in range(num_pages):
        rng = random.Random(seed)
        title, *blocks = [
            prose(rng.random(), rng.randint(20, 60)) for _ in range(rng.randint(4, 9))
        ]
        tags = [
            "<p>{}</p>",
            "<p>{}",
            "<p><a href='/x'>{}</a></p>",
            "<h2>{}</h2>",
            "<ul><li>{}</ul>",
        ]
        body = "".join(
            rng.choices(tags, [6, 2, 1, 1, 1])[0].format(block) for block in blocks
        )
        boilerplate = {
            "menu": MENU,
            "notice": NOTICE,
            "other": prose(-seed, 8),
            "long": prose(seed + 99, 600),
        }
        boilerplate["replies"] = "".join(
            f'<div class="cc"><b>{prose(n, 2)}</b><p>{prose(n + seed, 70)}</p></div>'
            for n in range(seed)
        )
        pages.append(
            (
                layout.format(title=title, body=body, **boilerplate),
                "\n".join([title, *blocks]),
            )
        )
    return pages


def learn_page_wrapper(pages) -> wrappers.Wrapper:
    wrapper: wrappers.Wrapper = {}
    for page in map(parse, pages):
        wrappers.align(wrapper, page, wrappers.compute_slots(page))
    return wrapper


def extract_page_text(source: str, wrapper: wrappers.Wrapper) -> str:
    page = parse(source)
    return extract_article_text(page, wrappers.compute_slots(page), wrapper)


def matches_wrapper(source: str, wrapper: wrappers.Wrapper) -> bool:
    page = parse(source)
    return wrappers.matches(wrapper, page, wrappers.compute_slots(page))


def make_class_name(number: int) -> str:
    """Encode a number as a letters-only class name, because templates ignore digits."""
    return "x" + str(number).translate(str.maketrans("0123456789", "bcdfghjklm"))


def scrambled(layout: str) -> str:
    def obfuscate_names(match: re.Match) -> str:
        return " ".join(
            make_class_name(zlib.crc32(name.encode())) for name in match[0].split()
        )

    return re.sub(r'(?:(?<=class=")|(?<=id="))[^"]*', obfuscate_names, layout)


def render_layout(layout: str, seed: int) -> tuple[str, str]:
    """Render a layout and return its HTML and expected main text.

    ``[+n]`` expands to n random words of main text, ``[-n]`` to n random words of boilerplate,
    and ``[=...]`` to literal main text.
    """
    expected_blocks = []

    def expand_placeholder(match: re.Match) -> str:
        words = (
            match[2]
            if match[1] == "="
            else prose(seed * 1000 + match.start(), int(match[2]))
        )
        expected_blocks.extend([words] * (match[1] != "-"))
        return words

    return re.sub(r"\[([-+=])(.*?)\]", expand_placeholder, layout), "\n".join(
        expected_blocks
    )


STORY = "<p>[+40]</p><p>[+35]</p><p>[+45]</p>"
SUBSCRIBE = "Subscribe to our newsletter today!"
HARD_CASES = {
    "ids that sound like furniture": f"""<article><h1>[+6]</h1><h2 id="side-effects">[+3]</h2>{STORY}
        <section id="market-share"><h2>[+3]</h2><p>[+20]</p></section></article>""",
    "a section named like furniture": f"""<article><h1>[+6]</h1>{STORY}
        <section id="cookies"><h2>[+3]</h2><p>[+20]</p></section><p>[+30]</p></article>""",
    "headers of the article and its sections": f"""<header><h1>The Site</h1></header><article>
        <header><h1>[+6]</h1><p>[+25]</p></header><section><header><h2>[+3]</h2></header>{STORY}</section>
        <section><header><h2>[=Outlook]</h2></header><p>[+30]</p></section></article>""",
    "fixed table heads": f"""<article><h1>[+6]</h1>{STORY}<h2>[=Figures]</h2>
        <table><tr><th>[=Item]<th>[=Price]<tr><td>[+2]<td>[+1]<tr><td>[=Total]<td>[+1]</table></article>""",
    "fixed headings": f"""<div class="content"><h2>[=Ingredients]</h2><ul><li>[+4]<li>[+4]</ul>
        <h2>[=Method]</h2>{STORY}<h2>More recipes</h2></div>""",
    "fixed headings of sections": f"""<h1>The Site</h1><section><h2>[=Ingredients]</h2><p>[+20]</p></section>
        <section><h2>[=Method]</h2>{STORY}</section><div><p>[-20]</p></div>""",
    "mostly a table": "<div><p>[+12]</p><table><tr><th>[=Name]<th>[=Remark]"
    + "<tr><td>[+3]<td>[+30]" * 20
    + "</table></div>",
    "a teaser after the story": f"""<div id="content"><h1>[+6]</h1>{STORY}</div>
        <article><h2>[-6]</h2><p>[-15]</p></article>""",
    "a teaser before a story without a headline": f"""<article><h2>[-6]</h2><p>[-15]</p></article>
        <div id="content">{STORY}</div>""",
    "a teaser beside an article": f"<article><h1>[+6]</h1>{STORY}</article><article><p>[-9]<p>[-9]</article>",
    "two parts": f"""<article><h1>[+6]</h1>{STORY}</article><div class="ad">[-8]</div>
        <article><p>[+30]</p><p>[+30]</p></article><div><p>[-30]</p></div>""",
    "two equal parts": f"<main><article>{STORY}</article><article>{STORY}</article></main>",
    "named parts": f"""<div class="post"><h1>[+6]</h1><div class="intro"><p>[+30]</p></div>
        <div class="text">{STORY}</div><div class="ending"><h3>[=In short]</h3><p>[+15]</p></div></div>""",
    "a notice among the paragraphs": f"<article><h1>[+6]</h1>{STORY}<p>{SUBSCRIBE}</p></article>",
    "a notice under the headline": f"<article><h1>[+6]</h1><p>{SUBSCRIBE}</p>{STORY}</article>",
    "notices within": f"""<article><h1>[+6]</h1>{STORY}<div><p>{SUBSCRIBE}</p></div><p>[+30]</p>
        <p class="plea">{SUBSCRIBE}</p><p>[+30]</p></article>""",
    "a notice between paragraphs": f"<div><h1>[+6]</h1>{STORY}<p>{SUBSCRIBE}<p><b>[=Method]</b>{STORY}</div>",
    "a short lead": f"<article><header><h1>[+6]</h1><p>[+8]</p></header>{STORY}</article>",
    "a short second part": f"<article><h1>[+6]</h1>{STORY}{STORY}</article><article><p>[+40]</p></article>",
    "code, a quote and a fixed table": f"""<article><h1>[+6]</h1>{STORY}
        <blockquote><p>[+9]</p><footer>[+2]</footer></blockquote><div><pre>[+4]</pre></div>
        <table><tr><th>[=Price]<tr><td>[=5]</table></article>""",
    "steps": f"<article><h1>[+6]</h1>{STORY}{'<div><h4>[+3]</h4><p>[+30]</p></div>' * 4}</article>",
    "comments as articles": f"""<article><h1>[+6]</h1>{STORY}
        <section><h2>Comments</h2>{'<article><p>[-30]</p></article>' * 3}</section></article>""",
    "related links within": f"""<article><h1>[+6]</h1>{STORY}
        <div class="more"><h3>See also</h3><ul><li><a>[-8]</a><li><a>[-8]</a></ul></div>
        <p>[+30]</p></article>""",
}


def test_mismatches_generalize_to_slots_optionals_and_repeated_groups():
    wrapper = learn_page_wrapper(
        [
            "<h1>Books</h1><dl><dt>A<dd>1<dt>B<dd>2</dl>",
            "<h1>Books</h1><p>Sale</p><dl><dt>C<dd>3</dl>",
        ]
    )
    expected = "<h1>#FIXED</h1>(<p>#FIXED</p>)?<dl>(<dt>#SLOT</dt><dd>#SLOT</dd>)+</dl>"
    assert wrappers.pattern(wrapper) == expected
    assert matches_wrapper("<h1>Books</h1><dl>" + "<dt>X<dd>9" * 5, wrapper)
    for mismatch in (
        "<h1>Books</h1>",
        "<h1>Toys</h1><dl><dt>A<dd>1",
        "<h1>Books</h1><dl><dt>A<dt>B<dd>1",
    ):
        assert not matches_wrapper(mismatch, wrapper)


def test_expression_accepts_source_streams_and_agrees_with_its_regex():
    rng = random.Random(0)
    for _ in range(500):
        streams = [rng.choices(range(6), k=rng.randrange(6)) for _ in range(4)]
        expr1, expr2, expr3, expr4 = map(Expression.of_stream, streams)
        merged = expr1.aligned(expr2).aligned(
            Expression.parse(str(expr3.aligned(expr4)))
        )
        assert all(map(merged.accepts, streams))
        regex = re.compile(str(merged).replace(" ", ""))
        for candidate in (rng.choices(range(7), k=rng.randrange(5)) for _ in range(20)):
            assert merged.accepts(candidate) == bool(
                regex.fullmatch("".join(map(str, candidate)))
            )


def test_wrapper_matches_training_pages_and_extraction_is_order_independent():
    rng = random.Random(0)
    fragments = (
        "<p> </p> <div> </div> <h2>t</h2> <ul><li> </ul> <pre>x</pre> a b <br>".split()
    )
    fragments += ["<article>", "<nav>", "<td>"]
    fragments += [
        "<h1>",
        "</h1>",
        "<section>",
        "<header>",
        '<div class="ad">',
        "<a>",
        "<table>",
        "<form>",
    ]
    for _ in range(600):
        pages = ["".join(rng.choices(fragments, k=rng.randrange(14))) for _ in range(6)]
        wrapper, reversed_wrapper = learn_page_wrapper(pages), learn_page_wrapper(
            pages[::-1]
        )
        assert all(matches_wrapper(page, wrapper) for page in pages), pages
        assert [extract_page_text(page, wrapper) for page in pages] == [
            extract_page_text(page, reversed_wrapper) for page in pages
        ]


@pytest.mark.parametrize("naming", [str, scrambled])
@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_only_article_text(layout, naming):
    pages = site(naming(LAYOUTS[layout]), 12)
    wrapper = learn_page_wrapper(page for page, _ in pages)
    assert [extract_page_text(page, wrapper) for page, _ in pages] == [
        text for _, text in pages
    ]


@pytest.mark.parametrize("naming", [str, scrambled])
@pytest.mark.parametrize("case", HARD_CASES)
def test_extracts_full_article_without_boilerplate(case, naming):
    layout = f"<body><nav><ul>{MENU}</ul></nav>{HARD_CASES[case]}<footer>[-9]</footer></body>"
    pages = [render_layout(naming(layout), seed) for seed in range(8)]
    wrapper = learn_page_wrapper(page for page, _ in pages)
    assert [extract_page_text(page, wrapper) for page, _ in pages] == [
        text for _, text in pages
    ]


def test_text_statistics_override_misleading_class_names():
    layout = f'<div class="content"><p>[-9]</p></div><div class="sidebar"><h1>[+6]</h1>{STORY}</div>'
    pages = [render_layout(layout, seed) for seed in range(8)]
    assert (
        extract_page_text(pages[0][0], learn_page_wrapper(page for page, _ in pages))
        == pages[0][1]
    )


@pytest.mark.parametrize("article", ["", "<h1>[+1]</h1>", "<p>[+1]</p>"])
@pytest.mark.parametrize("count", [1, 8])
def test_tag_and_class_names_distinguish_ad_from_near_empty_article(article, count):
    layout = (
        f'<div class="ad">[-30]</div><article>{article}</article><footer>[-30]</footer>'
    )
    pages = [render_layout(layout, seed) for seed in range(count)]
    assert (
        extract_page_text(pages[0][0], learn_page_wrapper(page for page, _ in pages))
        == pages[0][1]
    )


@pytest.mark.parametrize("frame", ["<form>", '<div class="content-sidebar-wrap">'])
def test_extracts_single_page_nested_in_boilerplate_container(frame):
    page, text = render_layout(f"{frame}<nav>[-9]</nav><div>{STORY}</div>", 0)
    assert extract_page_text(page, {}) == text


def test_removes_hidden_and_ad_spans_without_splitting_paragraph():
    page = """<p>One <span class="ad">buy <span>now</span> too</span>two<span hidden>no</span>
        <b style="display: none">no</b><img hidden><span class="ad-hoc">three</span><p><i hidden>no<p>four"""
    assert extract_page_text(page, {}) == "One two three\nfour"


@pytest.mark.parametrize("depth", [55, 65, 5000])
def test_extraction_is_independent_of_nesting_depth(depth):
    pages = site("<div>" * depth + LAYOUTS["semantic"], 4)
    assert (
        extract_page_text(pages[0][0], learn_page_wrapper(page for page, _ in pages))
        == pages[0][1]
    )


@pytest.mark.parametrize("size", [1900, 2100, 500_000])
def test_ignores_markup_in_attributes_of_any_length(size):
    for quote in "\"'":
        assert (
            extract_page_text(
                f"<p data-tip={quote}<b>{'x' * size}</b>{quote}>kept</p>", {}
            )
            == "kept"
        )


@pytest.mark.parametrize("shared", [30, 50])
def test_class_names_with_long_common_prefix_get_distinct_slots(shared):
    page = parse(
        f'<div class="{"x" * shared}a"></div><div class="{"x" * shared}b"></div>'
    )
    assert len(set(wrappers.compute_slots(page))) == 3


def test_wrapper_finds_article_shorter_than_ad():
    layout = (
        '<div class="aa"><p>{other}</p></div><div class="bb"><p>{title}</p>{body}</div>'
    )
    short_page = layout.format(other=prose(1, 30), title="Brief.", body="")
    wrapper = learn_page_wrapper([short_page, *(page for page, _ in site(layout, 10))])
    assert (
        extract_page_text(short_page, wrapper)
        == "Brief."
        != extract_page_text(short_page, {})
    )


def test_duplicate_articles_are_not_treated_as_boilerplate():
    [(page, text)] = site(LAYOUTS["semantic"], 1)
    assert extract_page_text(page, learn_page_wrapper([page] * 5)) == text
    for layout in (
        '<div class="ad">[-20]</div><article><h1>[=Same]</h1><p>[=Brief]</p></article>',
        "<article><h1>[=Same]</h1><p>[=First]</p><p>[+30]</p><p>[=Last]</p></article>",
    ):
        pages = [render_layout(layout, seed) for seed in range(8)]
        assert (
            extract_page_text(
                pages[0][0], learn_page_wrapper(page for page, _ in pages)
            )
            == pages[0][1]
        )


def make_multi_layout_pages(num_layouts: int) -> list[tuple[str, str]]:
    """Generate three pages per layout, with a notice identifiable as boilerplate only by its constant text."""
    pages = []
    for n in range(3 * num_layouts):
        article_html = f'<div class="{make_class_name(n // 3)}"><h1>{prose(-n, 5)}</h1><p>{prose(n, 40)}</p>'
        pages.append(
            (
                f'{article_html}<div class="tt">{NOTICE}</div></div>',
                f"{prose(-n, 5)}\n{prose(n, 40)}",
            )
        )
    return pages


def make_large_template_pages(num_pages: int) -> list[tuple[str, str]]:
    """Generate pages that share the same 600 notices with non-descriptive class names."""
    notices = "".join(
        f'<div class="{make_class_name(n)}">Rule {n}</div>' for n in range(600)
    )
    return [(f"<p>{prose(n, 40)}</p>{notices}", prose(n, 40)) for n in range(num_pages)]


@pytest.mark.parametrize("partitions", [1, 5])
def test_merged_nodes_and_statistics_match_sequential_alignment(spark, partitions):
    sites = {
        "a": make_multi_layout_pages(400),
        "b": make_large_template_pages(6),
        "c": site(LAYOUTS["bare"], 6),
    }
    rows = [
        (n, f"//{host}/", *page)
        for host, host_pages in sites.items()
        for n, page in enumerate(host_pages)
    ]
    pages_df = table(spark, "pages", [row[:3] for row in rows]).repartition(partitions)
    wrappers_df = extraction.infer_wrappers(pages_df)
    result_df = extraction.extract_main_text(pages_df, wrappers_df)
    assert_rows_equal(result_df, [(n, url, text, True) for n, url, _, text in rows])
    stat_exprs = "size(witnesses), size(constants), pages, count, chars, prose"
    assert_rows_equal(
        wrappers_df.selectExpr("host", "slot", *stat_exprs.split(",")),
        [
            (host, slot, len(node.witnesses), len(node.constants))
            + (node.pages, node.count, node.chars, node.prose)
            for host, host_pages in sites.items()
            for slot, node in learn_page_wrapper(page for page, _ in host_pages).items()
        ],
    )


def test_page_specific_ids_do_not_grow_wrapper_with_page_count(spark, tmp_path):
    def make_page(n: int) -> tuple[str, str]:
        sections = "".join(
            f'<h2 id="{make_class_name(5 * n + k)}">[+2]</h2><p>[+5]</p>'
            for k in range(5)
        )
        return render_layout(
            f'<div class="frame"><div id="p{make_class_name(n)}">{sections}</div></div>',
            n,
        )

    rows = [
        (n, f"//{size}/", *make_page(n)) for size in (1000, 10_000) for n in range(size)
    ]
    table(spark, "pages", [row[:3] for row in rows]).write.parquet(f"{tmp_path}/pages")
    pages_df = spark.read.parquet(f"{tmp_path}/pages")
    wrappers_df = extraction.infer_wrappers(pages_df)
    expected = "<div.frame><div>(<h2>#SLOT</h2><p>#SLOT</p>)+</div></div>"
    assert (
        extraction.format_host_wrapper(wrappers_df, "1000")
        == extraction.format_host_wrapper(wrappers_df, "10000")
        == expected
    )
    result_df = extraction.extract_main_text(pages_df, wrappers_df)
    assert_rows_equal(result_df, [(n, url, text, True) for n, url, _, text in rows])
    assert not re.search("Join|Exchange", get_executed_plan(result_df))


def test_each_host_shard_receives_full_wrapper(spark, monkeypatch):
    monkeypatch.setattr(hosts, "_BROADCAST_BYTES", 0)
    monkeypatch.setattr(hosts, "_SHARE_BYTES", 1)
    sites = enumerate(site(scrambled(layout), 12) for layout in LAYOUTS.values())
    rows = [
        (n, f"//h{host}/", *page, True)
        for host, host_pages in sites
        for n, page in enumerate(host_pages)
    ]
    rows += [
        rows[0],
        (None, None, "<p>no host", "no host", False),
        (None, "//empty/", None, "", True),
    ]
    result_df = extraction.extract_main_text(
        table(spark, "pages", [row[:3] for row in rows])
    )
    assert_rows_equal(
        result_df,
        [(n, url, text, fits_wrapper) for n, url, _, text, fits_wrapper in rows],
    )


def test_task_flushes_all_nodes_at_memory_limit(spark, monkeypatch):
    monkeypatch.setattr(extraction, "_NODES_IN_MEMORY", 20)
    pages = make_multi_layout_pages(20)
    slices = (
        (pa.record_batch({"host": ["a"], "html": [page]}), [None]) for page, _ in pages
    )
    flushed_batches = list(extraction._infer_wrapper_batches(slices))
    assert len(flushed_batches) > 5
    wrappers_df = extraction._merge_nodes(
        spark.createDataFrame(pa.Table.from_batches(flushed_batches))
    )
    pages_df = table(spark, "pages", [(0, "//a/", page) for page, _ in pages])
    result_df = extraction.extract_main_text(pages_df, wrappers_df)
    assert_rows_equal(result_df, [(0, "//a/", text, True) for _, text in pages])


def test_query_returns_article_text_for_each_page(spark, sample_dir):
    expected = []
    for page_id, url, page in read_stored_rows(
        sample_dir, "pages", "page_id", "url", "html"
    ):
        blocks = re.split("<[^>]*>", re.search("(?s)<article>(.*)</article>", page)[1])
        text = "\n".join(
            filter(None, (" ".join(html.unescape(block).split()) for block in blocks))
        )
        expected.append((page_id, url, text, len(text), True))
    assert_rows_equal(queries.page_texts(spark, sample_dir), expected)


def test_handles_edge_case_pages(spark):
    expected_texts = {
        None: "",
        "": "",
        "just  text &amp;amp; a < b": "just text &amp; a < b",
        "<p>&#233;&eacute;&#xE9; &lt;p&gt; &#" + "9" * 5000 + ";": "ééé <p> �",
        '<P title="a>b">un<B>bro</B>ken<br>next\n line': "unbroken\nnext line",
        '<p>shown<script>"</p>"</script><!-- <p>no -->': "shown",
        "<div>" * 20_000 + "deep" + "</p>" * 20_000: "deep",
        "<p>kept</p><script>never closed": "kept",
        "<p>kept</p>" + '<a href="' * 20_000: "kept",
        "<p>word</p>" * 30_000: "\n".join(["word"] * 30_000),
    }
    urls = [None, "no url", "https://user@Host.example:8080/a?b"]
    rows = [(n, urls[n % 3], page) for n, page in enumerate(expected_texts)]
    rows += [rows[2], (None, None, "")]
    result_df = extraction.extract_main_text(table(spark, "pages", rows))
    assert_rows_equal(
        result_df.drop("fits_wrapper"),
        [(n, url, expected_texts[page]) for n, url, page in rows],
    )


def test_existing_wrappers_extract_new_pages_and_flag_layout_changes(spark):
    known_pages = site(LAYOUTS["meaningless names"], 40)
    wrappers_df = extraction.infer_wrappers(
        table(
            spark, "pages", [(0, "//a.example/", page) for page, _ in known_pages[1:]]
        )
    )
    assert_rows_equal(
        wrappers_df.filter(wrappers_df.slot == wrappers.ROOT).select("host", "pages"),
        [("a.example", 39)],
    )
    new_pages = [known_pages[0], site(LAYOUTS["semantic"], 1)[0]]
    pages_df = table(
        spark,
        "pages",
        [(n, "http://A.example/new", page) for n, (page, _) in enumerate(new_pages)],
    )
    result_df = extraction.extract_main_text(pages_df, wrappers_df).select(
        "page_id", "text", "fits_wrapper"
    )
    assert_rows_equal(
        result_df, [(0, new_pages[0][1], True), (1, new_pages[1][1], False)]
    )
