"""Top-k search, URL filter, license notices and page texts."""

from __future__ import annotations

import time

import numpy as np
import pytest

from tidemark.llm.hosts import filter_urls, spread_trust
from tidemark.llm.knn import top_k
from tidemark.llm.licenses import scan_licenses
from tidemark.llm.rendering import extract_text, render


def test_top_k_equals_brute_force(spark):
    rng = np.random.default_rng(0)
    vectors = rng.integers(-40, 40, (400, 6))
    vectors[100:180] = vectors[100]  # a large group of ties
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    data = spark.createDataFrame([*rows, (900, None), (901, [1, None]), (None, [1])], "id long, vector array<long>")
    found: dict = {}
    for r in top_k(data, data.where("id % 20 = 0")).orderBy("query_id", "rank").collect():
        found.setdefault(r.query_id, []).append((r.vec_id, r.score))
    for query in range(0, 400, 20):
        scores = vectors @ vectors[query]
        order = [int(i) for i in np.lexsort([np.arange(400), -scores]) if i != query][:5]
        assert found[query] == [(i, scores[i]) for i in order]


def test_top_k_of_few_rows(spark):
    data = spark.createDataFrame([(1, [1, 2]), (2, [3]), (3, [])], "id long, vector array<long>")
    assert [tuple(r) for r in top_k(data, data.where("id = 1")).orderBy("rank").collect()] == [(1, 1, 2, 3), (1, 2, 3, 0)]
    assert top_k(data.where("id > 9"), data).count() == top_k(data, data.where("id > 9")).count() == 0


def test_urls_by_rule_and_by_linked_trust(spark):
    to = lambda *hosts: "".join(f'<p><a class="x" href="http://{h}/">x</a>' for h in hosts)
    pages = [("http://Good.com/a?b", to("friend.org")), ("http://bad.net/es/1", ""), ("https://farm.org", to("bad.net", "bad.net")),
             ("x://friend.org/#c", to("other.org")), ("http://other.org/x", None), ("no url", ""), (None, None), ("http://notcom/", "")]
    table = spark.createDataFrame([(*p, "h") for p in pages], "url string, html string, host string")
    rules = [("allow", "com/"), ("block", "net/es/"), ("allow", "net/")]
    found = {r.row.url: (r.host, r.path, r.rule, r.verdict) for r in filter_urls(table, rules).collect()}
    assert found == {
        "http://Good.com/a?b": ("good.com", "/a", "com/", "allow"), "http://bad.net/es/1": ("bad.net", "/es/1", "net/es/", "block"),
        "https://farm.org": ("farm.org", "", None, "block"), "x://friend.org/#c": ("friend.org", "/", None, "allow"),
        "http://other.org/x": ("other.org", "/x", None, "allow"), "no url": ("", "", None, "allow"), None: ("", "", None, "allow"),
        "http://notcom/": ("notcom", "/", None, "allow")}
    assert filter_urls(table.where("false"), rules).count() == 0


def test_license_notices_with_places(spark, docs):
    text = "Écrit.\nReleased under the MIT Licence text License. Then licensed under the apache license, version 2.0!"
    row = scan_licenses(spark.createDataFrame([(text,)], "text string")).first()
    assert [(n.license, text[n.start:n.end]) for n in row.licenses] == [
        ("MIT", "Released under the MIT Licence text License"), ("Apache-2.0", "licensed under the apache license, version 2.0")]
    assert scan_licenses(docs).where("size(licenses) > 0").count() == 0


def test_distrust_reaches_hosts_many_links_away(spark):
    links = spark.createDataFrame([(f"h{i + 1}", f"h{i}", 1) for i in range(23)], "source string, target string, weight long").coalesce(1)
    seeds = spark.createDataFrame([("h0", 0, 1)], "host string, trust int, distrust int")
    found = {r.host: r.distrust for r in spread_trust(links, seeds, least=0.5).collect()}
    assert len(found) == 24 and abs(found["h23"] - 0.85**23) < 1e-9


def licenses_in(spark, texts):
    found = {r.row.text: [n.license for n in r.licenses] for r in scan_licenses(spark.createDataFrame([(t,) for t in texts], "text string")).collect()}
    return [found[text] for text in texts]


def test_neighbouring_licenses_are_told_apart(spark):
    header = "This program is free software: you can redistribute it and/or modify it under the terms of the GNU %s Public License as published by the Free Software Foundation"
    creative = "Licensed under a Creative Commons Attribution%s 4.0 International License"
    wanted = {
        "Licensed under the GNU General Public License, version 2": ["GPL-2.0"],
        "Licensed under the GNU General Public Licence, version 3": ["GPL-3.0"],
        "Licensed under the GNU General Public License, version 7": [],
        "Licensed under the GNU Lesser General Public License, version 3 or later": ["LGPL-3.0-or-later"],
        header % "General": ["GPL"], header % "Lesser General": ["LGPL"], header % "Affero General": ["AGPL"],
        header % "Affero General" + ", either version 3 of the License, or (at your option) any later version.": ["AGPL-3.0-or-later"],
        creative % "": ["CC-BY-4.0"], creative % "-NonCommercial": ["CC-BY-NC-4.0"], creative % "-NoDerivatives": ["CC-BY-ND-4.0"],
        creative % "-NonCommercial-ShareAlike": ["CC-BY-NC-SA-4.0"], "Licensed under CC BY-SA 4.0": ["CC-BY-SA-4.0"]}
    assert licenses_in(spark, list(wanted)) == list(wanted.values())


def test_common_notices_are_known(spark):
    isc = "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted"
    wanted = {
        "// SPDX-License-Identifier: EPL-2.0\n": ["EPL-2.0"],
        "(SPDX-License-Identifier: (MIT OR Apache-2.0) AND GPL-2.0-only WITH Classpath-exception-2.0).":
            ["(MIT OR Apache-2.0) AND GPL-2.0-only WITH Classpath-exception-2.0"],
        f"{isc}, provided that the above copyright notice and this permission notice appear in all copies.": ["ISC"],
        f"{isc}.\n\nTHE SOFTWARE IS PROVIDED": ["0BSD"],
        "To the extent possible under law, the author has waived all copyright and related or neighboring rights to this work.": ["CC0-1.0"],
        "This is free and unencumbered software released into the public domain.": ["Unlicense"],
        "This program and the accompanying materials are made available under the terms of the Eclipse Public License v1.0": ["EPL-1.0"],
        "GNU GENERAL PUBLIC LICENSE\n Version 2, June 1991": ["GPL-2.0"], "Released under the BSD 3-Clause License": ["BSD-3-Clause"]}
    assert licenses_in(spark, list(wanted)) == list(wanted.values())


def test_page_layout():
    page = """<head><title>T</title></head><p>One<p>Two &amp; <b>three</b><span hidden>no</span><script>"</p>"</script>
      <ul><li>a<li>b<ol><li>c</ol></ul><table><tr><th>Name<th>Qty<tr><td>apple<td>3</table><pre>  x\n y</pre>1 < 2<br>end"""
    assert render(page) == "One\n\nTwo & three\n\n- a\n- b\n  1. c\n\nName   Qty\napple  3\n\n  x\n y\n\n1 < 2\nend"


def test_head_ends_without_its_end_tag():
    assert render("<html><head><title>T</title><p>Text") == render("<html><title>T</title><p>Text") == "Text"
    assert render("<head><meta charset=x><style>a</style>\n Text <b>on</b>") == "Text on"
    assert render("<head><noscript><p>no</noscript><link rel=x><script>no</script></head><body>Text") == "Text"


def test_only_hiding_attributes_hide():
    shown = ['title="the hidden cost of"', 'data-note="a hidden gem here"', 'title="display:none"', "class=hidden", 'data-hidden="1"',
             'style="--display:none"', 'style="display:none;display:block"']
    unseen = ["hidden", 'HIDDEN=""', 'title="a"hidden', 'style="color:red; Display : none !important"', "style=visibility:hidden", "style='display:none'"]
    for attributes in shown:
        assert render(f"<div {attributes}>a</div>b") == "a\nb", attributes
    for attributes in unseen:
        assert render(f"<div {attributes}>a</div>b") == "b", attributes


def test_formulas_and_labels_of_drawings_are_shown():
    assert render("So <math><semantics><mrow><mi>x</mi><mo>=</mo><mspace/><mn>2</mn></mrow><annotation>x=2</annotation></semantics></math>.") == "So x=2."
    drawing = "<svg><title>no</title><defs><text>no</text></defs>no<g><text x=1>One</text><path d='M0'/><text>T<tspan>wo</tspan></text></g></svg>"
    assert render(f"<p>See {drawing} here") == "See One Two here"
    assert render('<a href="/"><svg class="icon"/>Home</a> <a><svg><title/><use href="#a"/></svg>Shop</a>') == "Home Shop"
    assert render("<svg><path><p>Text") == "Text"
    assert render("<svg><foreignObject><div>In</div></foreignObject><style>a</style></svg>side") == "In\nside"


def test_odd_pages(spark):
    pages = ["", None, "plain", "<", '<a href="', "</p></table>", "<td>loose", "<div>" * 3000 + "deep", "<!-- open", "<script>x"]
    table = spark.createDataFrame([(p, "t") for p in pages], "html string, text string")
    found = {r.row.html: r.text for r in extract_text(table).collect()}
    assert [found[p] for p in pages] == ["", "", "plain", "<", '<a href="', "", "loose", "deep", "", ""]


@pytest.mark.parametrize("part", ['<a href="', "<a ", "<b", "<a 'x' \"", "<!x ", '<p title="\'>"', "</a '"])
def test_broken_tags_take_time_in_proportion(part):
    begin = time.monotonic()
    for tail in ("", ">", '">'):
        render(part * (1_000_000 // len(part)) + tail)
    assert time.monotonic() - begin < 60


def test_tags_that_never_end_are_text():
    assert render('a <b title="x>y">c</b> <i title="d') == 'a c <i title="d'
    assert render("1 <2 <!d <? <b") == "1 <2 <!d <? <b" and render("a<!-- b > c") == "a" and render("a<!d>b<?e?>") == "ab"


def test_width_of_aligned_cells():
    page = "<table><tr><td>abc<td>d<tr><td>abcdef<td>e</table>"
    assert render(page) == "abc     d\nabcdef  e" and render(page, widest=3) == "abc  d\nabcdef  e"
