"""Layout, implied end tags and visibility on small made-up pages."""

import os

import pytest

from keyflow.llm.pagetext import page_texts, visible_text

CASES = [
    ("<p>One<p>Two  words<br>next &amp; last", "One\n\nTwo words\nnext & last"),
    ("<title>no</title><body>a<b>b</b> <i>c</i><script>var t='</p>';</script>d", "ab cd"),
    ("<ul><li>x<li>y<ol start=3><li>in<li>ner</ol></ul>after", "- x\n- y\n  3. in\n  4. ner\n\nafter"),
    ("<table><tr><th>Name<th>Age<tr><td>Ann</td><td>7</td></tr><tr><td>Bartholomew<td>12</table>end",
     "Name         Age\nAnn          7\nBartholomew  12\n\nend"),
    ("<div hidden>no</div><div style='display: none'><p>no</p></div><p data-x='a > b' title=\"hidden\">yes</p><template>no</template>", "yes"),
    ('<a title="The hidden life of trees">a</a> <div class="nav hidden md:flex">b</div><p data-css="display:none">c<p HIDDEN=>no<p style="color:red; Display : none">no', "a\nb\n\nc"),
    ("x<iframe srcdoc='" + "<p>no</p>" * 1000 + "'></iframe><b data-x=\"" + "<i>no</i>" * 1000 + '">y</b>', "xy"),
    ("<p>so <math><mfrac><mi>a</mi><mn>2</mn></mfrac><mo>=</mo><mi>b</mi><annotation>no</annotation></math> holds", "so a 2=b holds"),
    ("<svg><title>no</title><defs><text>no</text></defs><desc/><path d='M0'/><g><text x=1>North</text> <text>South</text></g></svg>", "North\nSouth"),
    ("in <select name=c><option>Red<option selected>Blue<option>Green</select> or <select><option>One</option><option>Two</option></select>!", "in Blue or One!"),
    ("<select multiple><option>One<option>Two</select>", "One\nTwo"), ("<object data=x.swf><param name=a>instead</object>", "instead"),
    ("a<!-- <p>no</p> -->b<!-- open <p>no", "ab"),
    ("<pre>  two\n   lines</pre>", "  two\n   lines"),
    ("<div>a</div><div>b</div></div></p>c <3 d", "a\nb\n\nc <3 d"),
    ("", ""), ("   ", ""), ("&lt;p&gt;", "<p>"), ("<p title='never closed>text", "text"),
    ("<table><tr><td><table><tr><td>in<td>side</table><td>out</table>", "in side  out"),
    ("<table><tr><th rowspan=2>Town<th colspan=2>People<tr><td>1900<td>2000<tr><td>Ulm<td>42<td>117</table>",
     "Town  People\n      1900  2000\nUlm   42    117"),
    ("<table><tr><td>a<td rowspan=0>b<tr><td>c<td>d<tbody><tr><td>e<td>f</table>", "a  b\nc     d\ne  f"),
    ("<details><summary>More</summary>no<p>no</p></details><details open><summary>Less</summary>yes</details>", "More\nLess\nyes"),
    ("<dialog>no</dialog><dialog open>yes</dialog> <ruby>k<rp>(</rp><rt>r</rt><rp>)</rp></ruby><progress>no</progress>", "yes kr"),
    ("<title>The <table> tag</title><p>shown<textarea><b>as typed</b></textarea>", "shown<b>as typed</b>"),
    ("<ol><li>a<li value=7>b<li>c</ol>", "1. a\n7. b\n8. c"),
]


@pytest.mark.parametrize("html,text", CASES)
def test_layout(html, text):
    assert visible_text(html) == text


def test_depth_and_length_are_no_trouble():
    assert visible_text("<div>" * 50_000 + "deep" + "</div>" * 50_000) == "deep"
    assert visible_text("<b title=\"" * 3000 + "x") == ""
    assert visible_text("<table><tr>" + "<td colspan=1000 rowspan=9>x" * 20_000).count("x") == 20_000
    assert visible_text("<p>word</p>" * 20_000).count("word") == 20_000


def test_whole_tables(spark, data_root):
    pages = spark.createDataFrame([(1, "<p>a", 5), (2, None, 6), (2, None, 6), (None, "<p>b", 7)], "page_id long, html string, text int")
    assert sorted(map(tuple, page_texts(pages).collect()), key=str) == sorted([(1, "a", 1), (2, "", 0), (2, "", 0), (None, "b", 1)], key=str)
    assert page_texts(pages.limit(0)).count() == 0
    real = page_texts(spark.read.parquet(os.path.join(data_root, "sf0.001", "pages.parquet")))
    assert real.where("text = '' or text like '%<p>%' or text like '%track(%'").count() == 0
