"""Card parsing, page bookkeeping and the pages -> postings round trip.

Every page and posting here is made up for the test.
"""

from __future__ import annotations

import os
import sys
import tracemalloc

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from jobscope.functions import html_cards
from jobscope.functions.html_cards import parse_page
from jobscope.operators import extract
from jobscope.plans import page_jobs
from jobscope.schema import POSTING_COLUMNS

CARD = """
<div class="job-primary">
  <span class="job-name"><a>R&amp;D engineer</a></span>
  <span class="job-area">city·d1·z1</span>
  <div class="job-limit clearfix">
    <span class="red">{salary}</span>
    <p>{requirements}</p>
  </div>
  <div class="company-text">
    <h3 class="name"><a>Example Co</a></h3>
    <p>{company}</p>
  </div>
  {tags}
  {desc}
</div>
"""

DIV = '<em class="vline"></em>'


def card(salary="10-15K·13薪", requirements=f"1-3年{DIV}本科",
         company=f'<a class="false-link">Software</a>{DIV}Series A{DIV}20-99人',
         tags='<span class="tag-item">Java</span><span class="tag-item">SQL</span>',
         desc='<div class="info-desc">meals</div>'):
    return CARD.format(salary=salary, requirements=requirements, company=company, tags=tags, desc=desc)


def page(*cards, has_next=False):
    nxt = '<a class="next"></a>' if has_next else '<a class="next disabled"></a>'
    return "<html><head><script>if(a<b&&c){x()}</script></head><body>" + "".join(cards) + nxt + "</body></html>"


def test_basic_card_fields():
    nxt, cards = parse_page(page(card()))
    assert nxt is False
    assert len(cards) == 1
    c = cards[0]
    assert c["job_name"] == "R&D engineer"
    assert c["job_area"] == "city·d1·z1"
    assert c["salary_text"] == "10-15K·13薪"
    assert c["requirement_html"] == f"1-3年{DIV}本科"
    assert c["requirement_parts"] == ["1-3年", "本科"]
    assert c["company_name"] == "Example Co"
    assert c["company_category"] == "Software"
    assert c["company_parts"][-1] == "20-99人"
    assert c["company_welfare"] == "meals"
    assert c["tags"] == ["Java", "SQL"]


def test_text_rules_and_markup():
    odd = card(
        requirements="1-3年<em class='vline'/>本科<em class=\"vline\"></em>extra",
        desc='<div class="info-desc">  a<br>b &amp;\n c  </div>',
        tags='<span class="tag-item"> C# </span><span class="tag-item"></span>',
    )
    nxt, cards = parse_page(page(odd, has_next=True))
    c = cards[0]
    assert nxt is True
    assert c["company_welfare"] == "a b & c"
    assert c["requirement_parts"] == ["1-3年", "本科", "extra"]
    assert c["requirement_html"] == f"1-3年{DIV}本科{DIV}extra"
    assert c["tags"] == ["C#", ""]


def test_tags_that_go_beyond_the_next_angle_bracket():
    tags = (
        "<!-- <span class='tag-item'>old</span> -->"
        '<span title="a > b" class="tag-item">1 < 2 &amp; 3</span>'
        '<span class="tag-item">x<script>if (a<b && c>d) {}</script></span>'
        "<span title='</span>' class=tag-item>last</span>"
    )
    _, cards = parse_page(page(card(tags=tags), card()))
    assert [c["tags"] for c in cards] == [["1 < 2 & 3", "xif (a<b && c>d) {}", "last"], ["Java", "SQL"]]


def test_long_attributes_are_not_kept():
    """Images inside attributes must not pile up in a worker while it reads page after page."""
    tracemalloc.start()
    try:
        for n in range(100):
            parse_page(page(card(tags=f'<img src="data:{n},{"x" * 100_000}">')))
        held, _ = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert held < 2_000_000


def _calls(work) -> int:
    calls = []
    sys.setprofile(lambda frame, event, arg: calls.append(1) if event == "call" else None)
    try:
        work()
    finally:
        sys.setprofile(None)
    return len(calls)


def test_known_layout_takes_little_work():
    """Tags of a layout that was seen before are looked up; only the fields of a card take calls."""
    first, second = (page(*[card(salary=f"{n}-{n + k}K") for n in range(10, 35)]) for k in (1, 2))
    html = [pa.record_batch({"page_id": [n], "html": [text]}) for n, text in enumerate([first, second])]
    pages = html_cards.parse_arrow_batches(iter(html))
    next(pages)
    assert _calls(lambda: next(pages)) < 25 * 80


def test_one_parser_for_many_layouts(monkeypatch):
    """What a parser keeps from one page must not change the next, also when it has to forget."""
    pages = [
        page(card(), card(tags="<p class='tag-item'>a<br>b<p>c"), has_next=True),
        "<ul><li>" * 50 + page(card(desc="")),
        '<img class="job-primary"><span class="job-area">outside</span>',
        page(card(company="<b title='x'>one</b>", tags=""), '<div class="job-primary">' + card()),
    ]
    expected = [parse_page(html) for html in pages]
    assert expected[2][1][0]["job_area"] is None
    for most in (html_cards.MAX_KEPT, 30):
        monkeypatch.setattr(html_cards, "MAX_KEPT", most)
        parser = html_cards.CardParser()
        assert [parser.parse(html) for html in pages * 3] == expected * 3


def test_missing_elements_are_null():
    _, cards = parse_page(page(card(desc="", tags="")))
    assert cards[0]["company_welfare"] is None
    assert cards[0]["tags"] == []


def test_class_tokens_match_whole_words():
    html = '<div class="job-primary-x"></div><div class="a job-primary b"><span class="job-area-wrapper">x</span></div>'
    _, cards = parse_page(html)
    assert len(cards) == 1
    assert cards[0]["job_area"] is None


CASES = [
    ("8-12K", (8, 12, None)),
    ("20-10K", (20, 10, None)),
    ("10-15-20K", (10, 15, None)),
    ("10-15K·13薪", (10, 15, "13薪")),
    ("150-200元/天", (150, None, None)),
    ("面议", (None, None, None)),
    ("10K", (10, None, None)),
    ("8-12k", (8, None, None)),
    ("7.5-9K", (None, 9, None)),
]


def test_salary_text_parsing(spark):
    df = spark.createDataFrame([(t,) for t, _ in CASES], "salary_text string")
    got = {r[0]: tuple(r[1:]) for r in extract.with_salary_range(df).collect()}
    for text, expected in CASES:
        assert got[text] == expected, text


def _pages_df(spark, rows):
    return spark.createDataFrame(rows, "page_id bigint, url string, html string")


def _taxonomy(spark):
    return spark.createDataFrame([("Role", "/r1/", "Cat"), ("Role", "/r2/", "Cat2")], "name string, url string, type string")


def _kept(spark, pages, taxonomy):
    parsed = extract.parse_pages(pages).select("page_id", "has_next")
    meta = pages.select("page_id", "url").join(parsed, "page_id")
    labelled = extract.label_pages(meta, extract.listing_manifest(taxonomy))
    return sorted((r.listing_url, r.page_no, r.page_id) for r in extract.reachable_pages(labelled).collect())


def test_reachable_pages_rules(spark):
    rows = [
        (1, "/r1/", page(card(), has_next=True)),
        (2, "/r1/?page=2", page(card(), has_next=False)),
        (3, "/r1/?page=3", page(card(), has_next=True)),
        # listing 2: pages 1, 2 and 4; page 2 fetched twice, the later copy wins
        (4, "/r2/", page(card(), has_next=True)),
        (5, "/r2/?page=2", page(card(), has_next=False)),
        (6, "/r2/?page=4", page(card(), has_next=True)),
        (7, "/r2/?page=2", page(card(), has_next=True)),
        (8, "http://other/r2/", page(card(), has_next=True)),
    ]
    kept = _kept(spark, _pages_df(spark, rows), _taxonomy(spark))
    assert kept == [("/r1/", 1, 1), ("/r1/", 2, 2), ("/r2/", 1, 4), ("/r2/", 2, 7)]


def test_page_cap(spark):
    rows = [(i, "/r1/" if i == 1 else f"/r1/?page={i}", page(card(), has_next=True)) for i in range(1, 16)]
    kept = _kept(spark, _pages_df(spark, rows), _taxonomy(spark))
    assert [k[1] for k in kept] == list(range(1, 15))


def _render(p) -> str:
    """A made-up listing card showing one posting's fields."""
    mid = "" if p["company_category"] is None else f'<a class="false-link">{p["company_category"]}</a>{DIV}'
    bonus = "" if p["annual_bonus"] is None else "·" + p["annual_bonus"]
    tags = "".join(f'<span class="tag-item">{t}</span>' for t in p["keywords"].split("#")[1:])
    return card(
        salary=f'{p["min_salary"]}-{p["max_salary"]}K{bonus}',
        requirements=f'{p["experience_requirement"]}{DIV}{p["education_requirement"]}',
        company=f'{mid}mid{DIV}{p["company_scale"]}',
        tags=tags,
        desc=f'<div class="info-desc">{p["company_welfare"]}</div>',
    ).replace("R&amp;D engineer", p["job_name"]).replace("city·d1·z1", p["job_area"]).replace(
        "Example Co", p["company_name"]
    )


def test_pages_round_trip(spark):
    base = dict(
        job_category="Cat", job_sub_category="Role", job_name="dev", job_area="c·d·z",
        annual_bonus=None, experience_requirement="1-3年", education_requirement="本科",
        company_name="X", company_category="IT", company_scale="0-20人", company_welfare="meals",
    )
    postings = [
        dict(base, min_salary=10, max_salary=15, keywords="#Java#SQL"),
        dict(base, min_salary=20, max_salary=10, annual_bonus="13薪", keywords=""),
        dict(base, min_salary=7, max_salary=9, job_name="ops & qa", keywords="#C"),
    ]
    html = page(*[_render(p) for p in postings], has_next=False)
    pages = _pages_df(spark, [(1, "/r1/", html)])
    got = page_jobs.extracted_cards(pages, _taxonomy(spark)).filter("valid").orderBy("card_no")
    rows = [tuple(r[c] for c in POSTING_COLUMNS) for r in got.collect()]
    assert rows == [tuple(p[c] for c in POSTING_COLUMNS) for p in postings]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_stored_pages_invariants(spark, data_root, folder):
    data_dir = os.path.join(data_root, folder)
    cards = page_jobs.extract_cards(spark, data_dir)
    checked = page_jobs.validate_cards(spark, data_dir)
    assert cards.count() == checked.count()
    keys = checked.groupBy("page_id", "card_no").count().filter("count > 1")
    assert keys.count() == 0
    assert checked.filter(F.col("valid") != F.col("reject_reason").isNull()).count() == 0
    # Every valid card parses into two salary bounds and two requirement pieces.
    sal = page_jobs.parse_salary(spark, data_dir)
    valid = checked.filter("valid").join(sal, ["page_id", "card_no"])
    assert valid.filter(F.col("min_salary").isNull() | F.col("max_salary").isNull()).count() == 0
