"""URL rules, repeated lines and benchmark leaks against plain Python."""

import random
import re

import numpy as np
import pyarrow as pa

from gridcast.llm.benchmark_overlap import Index, Terms, find_leaks, split_items
from gridcast.llm.line_runs import drop_repeated_lines
from gridcast.llm.url_rules import judge_urls, site_rule, word_rule
from gridcast.llm.words import hashed_words

SITES = [(False, "com/"), (True, "example.com/en/"), (False, "www.example.com/en/"), (True, "net/es/"), (True, "org/en")]


def plain_verdict(url):
    rest = url.split("://", 1)[1] if url and "://" in url else ""
    host = re.match(r"[^/?#]*", rest)[0]
    path = re.match(r"[^?#]*", rest[len(host):])[0]
    host = "".join(c.lower() if c.isascii() else c for c in host)
    fitting = [(len(s), b, s) for b, s in SITES for h, p in [s.split("/", 1)]
               if (host == h or host.endswith("." + h)) and path.startswith("/" + p)]
    if fitting:
        _, block, site = max(fitting)
        return host, path, site, "block" if block else "allow"
    return host, path, None, "block" if re.search(r"(?i)(?<![a-z0-9])free-money(?![a-z0-9])", host + path) else "allow"


def test_url_verdicts(spark):
    urls = [None, "", "no scheme", "http://", "http://com", "http://com/", "http://a.COM/x?y#z", "https://example.com/en/1", "http://x.example.com/en",
            "http://www.example.com/en/2", "http://m.www.example.com/en/2", "http://notexample.com/en/", "https://a.net/es/", "https://a.net/ES/",
            "http://b.org/english", "http://b.org/e", "http://free-money.org/e", "http://a.org/get/FREE-money", "http://a.org/free-moneys",
            "http://a.org?u=http://b.com/", "a://b://c.com/d", "http://exa\nmple.com/en/\nx", "http://ÉXAMPLE.com/", "http://a.net/es/"]
    table = spark.createDataFrame([(i, u, "h") for i, u in enumerate(urls)], "page_id long, url string, host string")
    rules = [site_rule(*s) for s in SITES] + [word_rule("free-money")]
    found = {r.page_id: tuple(r)[1:] for r in judge_urls(table, rules).collect()}
    assert found == {i: plain_verdict(u) for i, u in enumerate(urls)}
    assert judge_urls(table.limit(0), rules).count() == 0


def earlier(texts, least):
    """Lines of runs of at least so many words that occur earlier, by trying all runs."""
    lines = [(d, i, tuple(line.split())) for d in sorted(texts) for i, line in enumerate((texts[d] or "").split("\n")) if line.split()]
    found, seen = set(), set()
    for at, (d, _, _) in enumerate(lines):
        words, run = 0, []
        for other, number, line in lines[at:]:
            if other != d:
                break
            run.append((d, number))
            words += len(line)
            key = tuple(x[2] for x in lines[at:at + len(run)])
            if words >= least:
                if key in seen:
                    found.update(run)
                seen.add(key)
    return found


def test_repeated_runs_go_and_all_else_stays(spark):
    draw = random.Random(8)

    def line(n):
        return " ".join(f"w{draw.randrange(10 ** 6)}" for _ in range(n))

    shared = [[line(draw.choice((3, 8, 14, 60))) for _ in range(draw.randint(1, 9))] for _ in range(6)]
    texts = {}
    for d in range(60):
        parts = [[line(draw.randint(1, 20)) for _ in range(draw.randint(0, 6))] for _ in range(2)]
        run = draw.choice(shared)
        first = draw.randrange(len(run))
        texts[d] = "\n".join([*parts[0], *run[first:first + draw.randint(1, 9)], "", *parts[1]])
    long = [line(10) for _ in range(8)]
    # Two runs of 40 words from different documents, side by side, are no run of 80.
    halves = {200 + i: [line(10) for _ in range(4)] for i in range(20)}
    texts |= {d: "\n".join(half) for d, half in halves.items()}
    texts |= {300 + i: "\n".join([*halves[200 + i], *halves[201 + i]]) for i in range(0, 20, 2)}
    texts |= {70: None, 71: "", 72: "\n \n", 73: texts[4], 74: "\n".join([line(30)] * 5), 75: "\n".join(long), 76: "\r\n".join(long),
              77: "\n".join("\t" + x.replace(" ", "\u00a0 ", 3) for x in long), 78: "x\n" + "\n\n".join(long) + "\ny"}
    rows = [(d, t, 0) for d, t in texts.items()] + [(5, texts[5], 0)]
    table = spark.createDataFrame(rows, "doc_id long, text string, line int")
    found = drop_repeated_lines(table).collect()
    assert len(found) == len(rows)
    gone = earlier(texts, 50)
    assert {76, 77, 78} <= {d for d, _ in gone} and not any(d >= 200 for d, _ in gone)
    for r in found:
        if texts[r.doc_id] is None:
            assert r.text is None
            continue
        lines = texts[r.doc_id].split("\n")
        assert r.text == "\n".join(x for i, x in enumerate(lines) if (r.doc_id, i) not in gone)
        assert r.removed_lines == sum((r.doc_id, i) in gone for i in range(len(lines)))
    assert drop_repeated_lines(table.limit(0)).count() == 0


def words_of(texts):
    return hashed_words(pa.array(texts), fold=True, marks=False)


def test_retrieval_misses_nothing_above_the_threshold():
    draw = np.random.default_rng(1)
    vocabulary = np.array([f"t{i}" for i in range(400)])
    weights = 1 / np.arange(1, 401)
    weights /= weights.sum()
    items = [" ".join(draw.choice(vocabulary, draw.integers(4, 30), p=weights)) for _ in range(40)]
    texts = [" ".join([*draw.choice(vocabulary, 90, p=weights), items[i % 40], *draw.choice(vocabulary, 40, p=weights)]) for i in range(50)]
    questions, answers, words = words_of(items), words_of([""] * 40), words_of([*texts, ""])
    terms = Terms(questions.hashes)
    frequencies = np.array([sum(h in set(words.of(i).tolist()) for i in range(50)) for h in terms.hashes.tolist()])
    index = Index(list(range(40)), questions, answers, terms, frequencies, 50, 0.7)
    found = {(text, first, item): round(score, 9) for text, first, item, score in index.search(words)}
    expected = {}
    for text in range(50):
        for first in range(0, len(words.of(text)), index.window):
            passage = set(words.of(text)[first:first + 2 * index.window].tolist())
            for item in range(40):
                part = slice(index.items.starts[item], index.items.starts[item + 1])
                held = [terms.hashes[t] in passage for t in index.items.values[part]]
                if (score := index.items.weights[part][held].sum()) >= 0.7 - 1e-9:
                    expected[text, first, item] = round(score, 9)
    assert found == expected and len(found) > 50


def test_leaks_are_found_and_clean_documents_left_alone(spark):
    draw = random.Random(9)

    def prose(n):
        return " ".join(f"w{int(draw.paretovariate(0.6))}" for _ in range(n))

    items = [(i, f"{prose(20)}? {prose(6)}.") for i in range(25)] + [(30, None), (31, ""), (32, "?"), (33, "one sentence of seven words in all"), (34, "Élan près du ñandú, où ça? Überall wächst ähnlich")]
    texts = {i: prose(draw.randint(0, 400)) for i in range(40)}
    expected = set()
    for i in range(40, 70):
        item = items[i % 25]
        body = item[1] if i % 2 else item[1].upper().replace(" ", "\n", 3)
        texts[i] = f"{prose(draw.randint(0, 300))} {body} {prose(draw.randint(0, 300))}"
        expected.add((i, item[0]))
    texts |= {80: None, 81: "", 82: items[3][1][:60], 83: "x, one sentence of seven words in ALL!",
              84: "AVANT! ÉLAN PRÈS DU ÑANDÚ, OÙ ÇA?! ÜBERALL WÄCHST ÄHNLICH"}
    table = spark.createDataFrame([(i, t, 0) for i, t in texts.items()], "doc_id long, text string, item_id int")
    benchmark = split_items(spark.createDataFrame(items, "item_id long, text string"))
    assert {(r.doc_id, r.item_id) for r in find_leaks(table, benchmark).collect()} == expected | {(83, 33), (84, 34)}
    assert find_leaks(table.limit(0), benchmark).count() == 0
    assert find_leaks(table, benchmark.limit(0)).count() == 0
