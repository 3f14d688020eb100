"""Layout of small pages made up for the tests."""

import time

from hurstlab.llm.page_text import render, visible_text


def test_blocks_lists_and_hidden_parts():
    page = """<!DOCTYPE html><title>No</title><style>p{}</style><h1>Head &amp;
      shoulders</h1><p>One <b>two</b>,<br>three<p>Four<script>var t="</p>";</script>
      <ul><li>a<li>b<ol><li>x<li>y</ol></ul><div hidden>secret</div><div style="display: none">secret<br>more</div>end"""
    assert visible_text(page) == "Head & shoulders\n\nOne two,\nthree\n\nFour\n\n- a\n- b\n  1. x\n  2. y\n\nend"


def test_tables_are_aligned():
    page = "<table><tr><th>Name<th>No<tr><td>Anna B<td>7<tr><td>Li<td>12<br>13</table>after"
    assert visible_text(page) == "Name    No\nAnna B  7\nLi      12\n        13\n\nafter"


def test_preformatted_text_keeps_its_space():
    assert visible_text("<pre>a  b\n  c</pre>d  e") == "a  b\n  c\n\nd e"


def test_odd_markup(spark):
    odd = [None, "", "plain", "</p></table>x", "<li>a", "<td>b", "<p" , "<div>" * 3000 + "deep", "<table><td>a<table><td>b</table>c</table>"]
    rows = spark.createDataFrame([(i, x, "t") for i, x in enumerate(odd)], "page_id int, html string, text string")
    got = {r.page_id: r.text for r in render(rows).collect()}
    assert [got[i] for i in (0, 1, 2, 3, 7)] == ["", "", "plain", "x", "deep"]
    assert got[4] == "- a" and got[5] == "b" and [x for x in got[8].split("\n") if x] == ["a", "b", "c"]


def test_text_ends_an_open_head():
    assert visible_text("<html><head><title>No</title> <meta name=a>\nHello <u>world</u><p>x") == "Hello world\n\nx"


def test_cells_that_span():
    assert visible_text("<table><tr><th colspan=2>Both<th>C<tr><td>a<td>bb<td>c</table>") == "Both   C\na  bb  c"
    assert visible_text("<table><tr><td rowspan=2>A<td>b<td>c<tr><td>d<td>e</table>") == "A  b  c\n   d  e"


def test_long_cells_wrap():
    rows = "<tr><td>a<td>b</tr>" * 400
    text = visible_text("<table><tr><td>" + "word " * 12_000 + "<td>b</tr>" + rows + "</table>")
    assert len(text) < 200_000 and text.split().count("word") == 12_000 and max(map(len, text.split("\n"))) <= 83


def test_visible_parts_of_invisible_ones():
    assert visible_text("<p style='visibility: hidden'>no <b style='visibility:visible'>yes</b> no<p>end") == "yes\n\nend"


def test_many_open_tags_take_little_time():
    start = time.process_time()
    assert visible_text("<div>" * 20_000 + "x") == visible_text("<p><button>" + "<div>" * 20_000 + "x") == "x"
    assert time.process_time() - start < 5
