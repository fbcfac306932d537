"""Page and vector operators on small invented rows."""

import hashlib
import random

from pyspark.sql import functions as F

from dockflow.config import job_dir
from dockflow.llm.components import connected_components
from dockflow.llm.hamming_search import binary_code, nearest_codes
from dockflow.llm.page_text import extract_text, main_text, template_texts
from dockflow.llm.queries import search_embeddings
from dockflow.llm.url_rules import judge_urls
from dockflow.llm.warc import read_archives, write_archives

PAGES = "page_id long, url string, html string"


def test_components_of_a_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, 200 + i) for i in range(50)] + [(7, 7), (200, 100), (300, 300)]
    found = connected_components(spark.createDataFrame(links, "a long, b long")).collect()
    assert dict(found) == {**{i: 0 for i in range(41)}, 100: 100, **{200 + i: 100 for i in range(50)}}


def test_url_rules(spark):
    rules = spark.createDataFrame(
        [("com", "/", "allow"), ("Example.com", "/en/", "block"), ("www.example.com", "/en/", "allow"), ("net", "/e", "block"), (None, "/", "block")],
        "host string, path string, verdict string",
    )
    urls = {
        "https://a.EXAMPLE.com/en/x?q=/": ("com example", "example.com/en/", "block"),
        "http://www.example.com/en/": ("", "www.example.com/en/", "allow"),
        "http://shop.com/": ("", "com/", "allow"),
        "http://shop.com": ("", None, "allow"),
        "ftp://x.net/english/a": ("", "net/e", "block"),
        "http://xnet/english": ("", None, "allow"),
        "no scheme": ("", None, "allow"),
        "": ("", None, "allow"),
        None: ("", None, "allow"),
    }
    pages = spark.createDataFrame([(i, url, None) for i, url in enumerate(urls)], PAGES)
    found = {row["page_id"]: (row["rule"], row["verdict"]) for row in judge_urls(pages, rules).collect()}
    assert found == {i: (rule.lower() if rule else None, verdict) for i, (_, rule, verdict) in enumerate(urls.values())}
    assert {row["verdict"] for row in judge_urls(pages, rules.limit(0), "block").collect()} == {"block"}


def test_archives_round_trip(spark):
    same = "<p>the same long page</p>" * 9
    texts = [None, "", same, "short", "short", same, "ü" * 200, same, "\r\n\r\nWARC/1.1\r\n" * 20]
    pages = spark.createDataFrame([(i, f"http://x/{i}\n", text) for i, text in enumerate(texts)], PAGES)
    folder = job_dir(spark, "archives")
    manifest = write_archives(pages, folder, file_bytes=500)
    found = {row["page_id"]: row for row in read_archives(manifest, folder).collect()}
    assert len(found) == len(texts)
    for i, text in enumerate(texts):
        payload = (text or "").encode()
        assert (found[i]["payload_bytes"], found[i]["payload_digest"]) == (len(payload), hashlib.sha256(payload).hexdigest())
        assert found[i]["refers_to"] == (2 if i in (5, 7) else None)
        assert found[i]["html"] == (None if i in (5, 7) else text or "")
    again = write_archives(pages.repartition(3), job_dir(spark, "archives"), file_bytes=500)
    assert sorted(manifest.collect()) == sorted(again.collect())
    assert write_archives(pages.limit(0), job_dir(spark, "archives")).count() == 0


def test_page_text(spark):
    page = (
        "<html><head><title>T</title></head><body><nav><a>Home</a></nav><div class='cookie-notice'>Accept</div><article><header><h1>Big\n news</h1></header>"
        "<p>One &amp; <b>two<br>three<p>Four {}</p><script>x('</p>')</script><form>Mail</form><div id=comments>Nice!</div><div>Share this page</div></article><footer>(c)"
    )
    rows = [(i, "http://a/", page.format(i)) for i in range(6)] + [(10, "http://b/", None), (11, None, "plain"), (12, "http://b/", "<p>cut <b>here</b> <a hre")]
    found = {row["page_id"]: row["text"] for row in extract_text(spark.createDataFrame(rows, PAGES)).collect()}
    assert found[3] == "Big news\n\nOne & two three\n\nFour 3"
    assert (found[10], found[11], found[12]) == ("", "plain", "cut here")
    assert "Share this page" in template_texts([page.format(i) for i in range(6)])


def test_page_text_of_a_host_with_large_pages_and_two_layouts(spark):
    """Neither layout marks its hint by tag or class; copies of a page do not make its text a template."""
    large = "<div><p>Read our other pages</p></div><section>{}</section>"
    rows = [(i, "http://a/", large.format("".join(f"<p>text {i} {k}</p>" for k in range(500)))) for i in range(5)]
    rows += [(10 + i, "http://a/", f"<table><td>Call us today</td></table><ul><li>entry {i}</li></ul>") for i in range(40)]
    rows += [(100 + i, "http://b/", "<p>said once</p>") for i in range(9)]
    found = {row["page_id"]: row["text"] for row in extract_text(spark.createDataFrame(rows, PAGES)).collect()}
    assert all(found[i] == "\n\n".join(f"text {i} {k}" for k in range(500)) for i in range(5))
    assert all(found[10 + i] == f"entry {i}" for i in range(40))
    assert all(found[100 + i] == "said once" for i in range(9))


def test_page_text_inside_marked_wrappers():
    comments = "<div id=comments><article class=comment>Nice, I like it very much!</article></div>"
    wrapped = f"<div class='content no-sidebar'><article><p>Text</p></article></div><div class=sidebar>More</div>{comments}"
    assert main_text(wrapped, set()) == "Text"
    assert main_text("<div class='no-sidebar'><article class='post share'>Text</article></div><p>Some other text</p>", set()) == "Text"
    assert main_text("<div class='share-page'><p>A long text without an article</p><div class=share>Share</div></div><p>End</p>", set()) == "A long text without an article\n\nEnd"


def test_nearest_codes_equal_brute_force(spark):
    rng = random.Random(3)
    centres = [rng.getrandbits(64) for _ in range(9)]
    codes = [rng.choice(centres) ^ sum(1 << rng.randrange(64) for _ in range(rng.randrange(6))) & (1 << 64) - 1 for _ in range(400)]
    codes += [codes[0]] * 50 + [rng.getrandbits(64) for _ in range(50)]
    signed = [c - (1 << 64) if c >> 63 else c for c in codes]
    rows = spark.createDataFrame([*enumerate(signed), (999, None)], "id long, code long")
    found = nearest_codes(rows, rows.where("id % 50 = 0").withColumnRenamed("id", "query_id"), k=5).collect()
    want = {(q, rank + 1, i, d) for q in range(0, 500, 50) for rank, (d, i) in enumerate(sorted(((codes[q] ^ c).bit_count(), i) for i, c in enumerate(codes))[:5])}
    assert {tuple(row) for row in found} == want
    assert nearest_codes(rows, rows.limit(0).withColumnRenamed("id", "query_id"), k=5).count() == 0


def test_binary_code_of_odd_vectors(spark):
    vectors = spark.createDataFrame([([1.0, 2.0],), ([2.0, 4.0],), ([1.0],), (None,), ([float("nan"), 1.0],)], "v array<double>")
    codes = [row[0] for row in vectors.select(binary_code(F.col("v"), 2)).collect()]
    assert codes[0] == codes[1] is not None and codes[2:] == [None, None, None]


def test_search_with_one_longer_vector(spark, tmp_path):
    rng = random.Random(5)
    rows = [(i, [rng.gauss(0, 1) for _ in range(8)]) for i in range(60)] + [(60, [1.0] * 9), (61, []), (62, None)]
    spark.createDataFrame(rows, "vec_id long, embedding array<double>").write.parquet(str(tmp_path / "embeddings.parquet"))
    found = search_embeddings(spark, str(tmp_path)).collect()
    assert sorted((r["query_id"], r["rank"]) for r in found) == [(q, rank) for q in (0, 50) for rank in range(1, 11)]
    assert {r["id"] for r in found} <= set(range(60))


def test_texts_that_articles_repeat_stay(spark):
    report = "<nav>Home</nav><article><h1>Daily report</h1><p>Text {}</p><p>Thank you for reading.</p></article><p>Seen {} times</p>"
    rows = [(i, "http://a/", report.format(i, i)) for i in range(6)] + [(10 + i, "http://b/", report.format(0, i)) for i in range(6)]
    found = {row["page_id"]: row["text"] for row in extract_text(spark.createDataFrame(rows, PAGES)).collect()}
    assert found == {i: f"Daily report\n\nText {i % 10 if i < 10 else 0}\n\nThank you for reading." for i, *_ in rows}


def test_deep_elements_and_sections_about_related_work():
    deep = "<div>" * 150
    page = f"{deep}<nav><div><a>Home</a></div></nav><p>One</p><p>Two <b>and</b> three</p><div class=menu>Menu</div>{'</div>' * 150}<p>End</p>"
    assert main_text(page, set()) == "One\n\nTwo and three\n\nEnd"
    assert main_text(f"<article>{page}</article>", set()) == "One\n\nTwo and three\n\nEnd"
    section = "<article><p>Text</p><section id='related-work'><p>Others found the same.</p></section><div class='box related-posts'>More</div></article>"
    assert main_text(section, set()) == "Text\n\nOthers found the same."


def test_archives_keep_pages_without_an_id(spark):
    same = "<p>the same long page</p>" * 9
    pages = spark.createDataFrame([(None, "http://x/a", same), (None, None, same), (1, "http://x/b", same), (2, "http://x/c", same)], PAGES)
    folder = job_dir(spark, "archives")
    found = read_archives(write_archives(pages, folder), folder)
    assert sorted((r["page_id"] or 0, r["record_type"], r["refers_to"] or 0) for r in found.collect()) == [
        (0, "response", 0), (0, "response", 0), (1, "response", 0), (2, "revisit", 1)
    ]


def test_archives_are_read_by_several_tasks(spark):
    pages = spark.createDataFrame([(i, "http://x/", "text" * 100) for i in range(400)], PAGES)
    folder = job_dir(spark, "archives")
    manifest = write_archives(pages, folder, file_bytes=2000)
    tasks = read_archives(manifest, folder).select(F.spark_partition_id().alias("task")).distinct().count()
    assert manifest.count() >= 16 and tasks >= 8


def test_search_without_codes_or_queries(spark):
    rows = spark.createDataFrame([(1, 5), (2, None)], "id long, code long")
    queries = spark.createDataFrame([(1, 5)], "query_id long, code long")
    assert nearest_codes(rows.limit(0), queries, k=3).count() == 0
    assert nearest_codes(rows.where("code IS NULL"), queries, k=3).count() == 0
    assert [tuple(r) for r in nearest_codes(rows, queries, k=3).collect()] == [(1, 1, 1, 0)]
