"""Main text: exact chances against all states of small trees, held-out layouts, and odd pages."""

import itertools

import numpy as np
import pytest

from gridcast.llm.main_text import INSIDE, default_model, extract_main_text, gather, main_texts, marginals, states
from gridcast.llm.page_layouts import Layout
from gridcast.llm.page_tree import PageTree, looks


def test_chances_equal_a_sum_over_all_states():
    draw = np.random.default_rng(1)
    trees = [PageTree("<div>a<p>b</p></div><ul><li>c</ul>"), PageTree(""), PageTree("<p>d")]
    found = [looks(tree) for tree in trees]
    known = {look: i for i, look in enumerate(sorted({x for page in found for names in page for x in names}))}
    weights, pairs = draw.normal(size=(len(known), 3)), draw.normal(size=(2, 3, 3))
    chances, _ = marginals(gather(trees, found, known), weights, pairs)
    first = 0
    for tree, names in zip(trees, found):
        total = np.zeros((len(names), 3))
        for chosen in itertools.product(range(3), repeat=len(names)):
            if any(tree.texts[i] is not None and chosen[i] == 1 for i in range(len(names))):
                continue
            score = sum(weights[known[x], chosen[i]] for i in range(len(names)) for x in names[i])
            score += sum(pairs[int(tree.texts[i] is not None), chosen[tree.parents[i]], chosen[i]] for i in range(1, len(names)))
            total[np.arange(len(names)), chosen] += np.exp(score)
        assert np.allclose(chances[first: first + len(names)], total / total.sum(1, keepdims=True))
        first += len(names)


def test_main_text_of_unseen_layouts_is_found():
    right = 0
    for seed in range(5_000, 5_200):
        page = Layout(seed).page()
        tree = PageTree(page)
        wanted = "\n".join(text for text, state in zip(tree.texts, states(tree)) if text and state == INSIDE)
        right += main_texts([page], default_model()) == [wanted]
    assert right >= 190


PAGES = [
    (None, ""), ("", ""), ("<html>", ""), ("<script>var a = '</p>';</script>", ""),
    ('<!DOCTYPE html><html><head><title>x</title><style>p{}</style></head><body><nav><ul><li><a href="/">a</a></li><li><a href="/">b</a></li></ul></nav>'
     '<!-- ad --><div class="ad">Buy this now.</div><article><h1>One &amp; two</h1><p><b>Some\n  text,&nbsp;here.<br><p>Über <i>all</i>em.<script>x</script> End'
     '<p></p><p>Of.</article><footer>&copy; me</footer>', "One & two\nSome text, here.\nÜber allem. End\nOf."),
    ("<![odd[ x ]]><!x><?y><//><article><p>A sentence of some words. <p>And one more.</article", "A sentence of some words.\nAnd one more."),
]


@pytest.mark.parametrize("html, text", PAGES)
def test_odd_pages(html, text):
    assert main_texts([html or ""], default_model()) == [text]


def test_all_columns_stay_and_huge_pages_are_read_whole(spark):
    long = "<article>" + "<p>Some words of this text.</p>" * 30_000 + "</article>"
    deep = "<div>" * 20_000 + "x"
    rows = [(i, html, "old", i) for i, (html, _) in enumerate(PAGES)] + [(10, long, "old", 1), (None, deep, None, None), (10, long, "old", 1)]
    table = spark.createDataFrame(rows, "page_id long, html string, text string, row int")
    found = extract_main_text(table)
    assert found.columns == ["page_id", "row", "text"]
    texts = sorted(((r.page_id, r.text) for r in found.collect() if r.page_id is not None))
    assert texts == [(i, text) for i, (_, text) in enumerate(PAGES)] + [(10, "\n".join(["Some words of this text."] * 30_000))] * 2
    assert extract_main_text(table.limit(0)).count() == 0
