"""What belongs to an article by its place, and pages with bad markup."""

import time

from ordermart.llm import html_text, secret_scan


def test_headings_tables_and_odd_attributes_inside_an_article_stay():
    page = (
        "<body><header class='header'><p>Site.</p></header><article><header class='entry-header'><h1>Title</h1>"
        "<p>A lead, in short.</p></header><p data-id='related 12'>The text, at length.</p>"
        "<table class='share-price'><tr><td>5.20</td></tr></table><div class='share-buttons'>Share</div>"
        "<div class='ad-slot'>Buy.</div><div id='comments'><p>First!</p></div></article></body>"
    )
    assert html_text.main_text(page).split("\n") == ["Title", "A lead, in short.", "The text, at length.", "5.20"]


def test_unclosed_tags_take_linear_time():
    start = time.monotonic()
    assert html_text.main_text("<div>x " * 150_000).count("x") == 150_000
    assert html_text.main_text("<p><ul><li><div>x" * 50_000).count("x") == 50_000
    assert time.monotonic() - start < 60


def test_redaction_leaves_a_column_named_findings(spark, tmp_path):
    # A made-up credential.
    rows = [(1, "password = abcdefgh12345678", "old"), (2, None, None)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, findings string")
    got = sorted(map(tuple, secret_scan.redact(frame, str(tmp_path / "ledger")).collect()))
    assert [(i, f) for i, _, f in got] == [(1, "old"), (2, None)]
    assert "abcdefgh12345678" not in got[0][1] and got[1][1] is None
