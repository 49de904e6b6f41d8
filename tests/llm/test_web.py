"""Page text and archives on small made-up pages."""

import hashlib

import pytest

from orderflow.llm import html_text, warc


def test_main_text_leaves_out_everything_around_the_article():
    page = """<html><body class='x-sidebar'><header><h1>Site</h1></header><nav>menu</nav>
    <div id=cookie-notice>We use cookies, a lot of them, and this is a long text about them</div>
    <div class=content><article><header><h1>T &amp; U</h1></header><p>Long  text one <b>two</b> three.<p class=ad>buy</p>
    <p>Ok.</p><form><input>Search<button>x</button></form></article></div><aside>Long text beside the article text</aside>
    <div class='comments'><p>This reader comment is very long, longer than the article itself, but it is not part of it</p></div>"""
    assert html_text.main_text(page) == "T & U\nLong text one two three.\nOk."


@pytest.mark.parametrize(
    "page",
    [
        "<div class='content has-sidebar'><article>{}</article><div class=sidebar>Other</div></div>",
        "<div id=page class=no-sidebar>{}</div><div class=footer>Other</div>",
        "<article class='post has-comments'>{}</article><div id=comments><article class=comment>Long reader comment, longer than it all</article></div>",
        "<main><div class='entry social-ready'>{}</div><p class=ad>Buy</p></main>",
    ],
)
def test_layout_classes_do_not_hide_the_article(page):
    assert html_text.main_text(page.format("<p>First words of the text.</p><p>More words.</p>")) == "First words of the text.\nMore words."


@pytest.mark.parametrize("tag", ["article", "div"])
def test_all_parts_of_an_article_stay(tag):
    long, short = "A long part of the text. " * 17, "A part that is much shorter than the other one, and still text."
    page = f"<body><nav>Menu</nav><{tag}><h1>A headline of the page</h1><div>{long}</div><div>{short}</div></{tag}></body>"
    assert html_text.main_text(page) == f"A headline of the page\n{long.strip()}\n{short}"


@pytest.mark.parametrize(("page", "text"), [("", ""), ("<p>x", "x"), ("a <b>c</b>d<script>f(1)", "a cd"), ("</div></p>&lt;", "<"), ("<nav>m", ""),
                                            ("a<![foo[x]]>b", "ab"), ("a<![ x", "a"), ("<p>a<![endif]-->b", "ab"), ("a<![CDATA[b]]>c", "ac")])
def test_broken_and_empty_pages(page, text):
    assert html_text.main_text(page) == text


def test_columns_to_keep_may_clash(spark):
    pages = spark.createDataFrame([(1, "u", None, "t"), (2, None, "<p>a</p>", "t")], "page_id long, url string, html string, text string")
    assert sorted(tuple(x) for x in html_text.extract_text(pages).collect()) == [(1, "u", ""), (2, None, "a")]


def arc_file(version, records):
    fields = "URL IP-address Archive-date Content-type Archive-length"
    extra = ""
    if version == 2:
        fields, extra = fields.replace("Archive-length", "Result-code Checksum Location Offset Filename Archive-length"), " 200 - - 0 a.arc"
    body = f"{version} 0 Made Up\n{fields}\n\n".encode()
    out = f"filedesc://a.arc 0.0.0.0 20010101000000 text/plain{extra} {len(body)}\n".encode() + body + b"\n"
    for url, date, block in records:
        out += f"{url} 192.0.2.1 {date} text/html{extra} {len(block)}\n".encode() + block + b"\n"
    return out


def test_archives_survive_conversion(spark, tmp_path):
    http = b"HTTP/1.1 200 OK\r\nX: y\r\n\r\n"
    same, raw = b"p" * 150, bytes(range(256)) + b"\r\n\r\nWARC/1.1\r\n"
    archives = [
        ("one", arc_file(1, [("http://a/ b", "20010102030405", http + same), ("http://c", "20010102030406", http + raw), ("dns:c", "20010102", b"c 1.2.3.4")])),
        ("two", arc_file(2, [("http://d", "20000102030405", http + same), ("http://e", "20010101000000", http), ("http://f", "20010101000001", http)])),
        ("three", arc_file(2, [])),
    ]
    target = f"{tmp_path}/warc"
    warc.convert_archives(spark.createDataFrame(archives, "path string, content binary"), target)
    found = {x.url: x for x in warc.read_warc(spark, target).collect() if x.type != "warcinfo"}
    assert {u: x.type for u, x in found.items()} == {
        "http://a/ b": "revisit", "http://c": "response", "dns:c": "resource", "http://d": "response", "http://e": "response", "http://f": "response",
    }
    assert found["http://a/ b"].refers_to == found["http://d"].record_id
    assert (found["http://a/ b"].payload_bytes, found["http://a/ b"].refers_to_date) == (150, "2000-01-02T03:04:05Z")
    assert found["http://c"].digest == "sha256:" + hashlib.sha256(raw).hexdigest()
    assert (found["dns:c"].date, found["http://e"].payload_bytes) == ("2001-01-02T00:00:00Z", 0)


def test_cut_archive_is_an_error():
    content = arc_file(1, [("http://a", "20010102030405", b"x" * 50)])
    with pytest.raises(ValueError, match="ends within a record"):
        list(warc.arc_records("cut", content[:-20]))
