"""Embeddings, web archives, URL rules and connected components on small made-up rows."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter, defaultdict

import numpy as np
from pyspark.sql import functions as F

from chargewise.llm import url_rules, vectors, warc
from chargewise.llm.components import connected_components
from chargewise.llm.tiles import in_tiles


def groups_of(pairs: list[tuple], nodes: list) -> dict:
    """Smallest member of each node's group, by plain merging."""
    group = {n: n for n in nodes}
    for a, b in pairs:
        low, high = sorted((group[a], group[b]))
        group = {n: low if g == high else g for n, g in group.items()}
    return group


def test_components_of_chains_hubs_and_rings(spark):
    chain = [(i, i + 1) for i in range(60)]
    hub = [(1000, 1000 + i) for i in range(1, 200)]
    ring = [(2000 + i, 2000 + (i + 1) % 9) for i in range(9)]
    pairs = [*chain, *hub, *ring, (5, 5), (7, 6), (7, 6)]
    links = spark.createDataFrame([*pairs, (None, 3), (4000, 4000)], "left long, right long")
    found = {r.node: r.component for r in connected_components(links).collect()}
    expected = groups_of(pairs, sorted({n for p in pairs for n in p}))
    assert found.keys() == expected.keys()
    assert len({(found[n], expected[n]) for n in found}) == len(set(expected.values())) == len(set(found.values()))
    assert connected_components(links.limit(0)).collect() == []


def test_tiles_bring_every_two_rows_of_a_group_together(spark):
    rows = spark.createDataFrame([(0, i) for i in range(50)] + [(1, i) for i in range(3)], "g long, name long")
    tiles = defaultdict(set)
    for r in in_tiles(rows, ["g"], "name", 10).collect():
        tiles[r.g, r.tile_a, r.tile_b].add(r.name)
    for g, count in ((0, 50), (1, 3)):
        met = {(a, b) for (group, *_), names in tiles.items() if group == g for a in names for b in names}
        assert len(met) == count * count
    assert max(map(len, tiles.values())) < 40


def made_up_vectors() -> list[tuple]:
    """Made-up vectors around a few centres, with copies, scaled copies and unusable ones."""
    rng = np.random.default_rng(8)
    centres = rng.standard_normal((12, 16))
    rows = [(i, (centres[i % 12] + 0.05 * rng.standard_normal(16)).tolist(), i % 2) for i in range(150)]
    rows += [(150, rows[3][1], 1), (151, [3e200 * x for x in rows[3][1]], 1), (152, rows[3][1], None)]
    odd = [None, [], [0.0] * 16, [float("nan")] + [1.0] * 15, [None] + [1.0] * 15, [float("inf")] * 16, [1.0, 2.0]]
    return rows + [(160 + i, v, 1) for i, v in enumerate(odd)] + [rows[5], rows[5]]


def test_vector_links_and_groups(spark, monkeypatch):
    monkeypatch.setattr(vectors, "CELL_VALUES", 40 * 16)  # so that the small table has several cells
    rows = made_up_vectors()
    usable = {i: np.array(v) / np.max(np.abs(v)) for i, (_, v, label) in enumerate(rows) if label is not None and v
              and all(x is not None and np.isfinite(x) for x in v) and any(v)}
    unit = {i: v / np.sqrt((v * v).sum()) for i, v in usable.items()}
    pairs = [(i, j) for i in unit for j in unit if i != j and rows[i][2] == rows[j][2] and len(unit[i]) == len(unit[j])
             and (unit[i] * unit[j]).sum() >= 0.98]
    links, group = Counter(i for i, _ in pairs), groups_of(pairs, list(range(len(rows))))
    smallest = defaultdict(list)
    for i, g in group.items():
        smallest[g].append(rows[i][0])
    expected = Counter((r[0], links[i], min(smallest[group[i]]), r[0] == min(smallest[group[i]]))
                       for i, r in enumerate(rows))
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")
    table = table.withColumns({c: F.lit(0) for c in ("node", "vector", "space", "n_links", "kept")})
    assert Counter(map(tuple, vectors.near_duplicates(table).collect())) == expected
    assert vectors.near_duplicates(table.limit(0)).collect() == []


def test_close_pairs_of_a_dense_label_are_found_in_deep_trees(spark, monkeypatch):
    monkeypatch.setattr(vectors, "CELL_VALUES", 25 * 64)  # so that the small table has deep trees
    rng = np.random.default_rng(9)
    unit = lambda x: x / np.sqrt((x * x).sum(axis=1))[:, None]
    # Pairs at a cosine of about 0.981 in a label whose vectors have one of 0.9 on average.
    apart = unit(rng.standard_normal((800, 63)))
    near = unit(apart + 0.72 * unit(rng.standard_normal((800, 63))))
    both = np.concatenate([apart, near])
    both = np.hstack([np.full((1600, 1), 0.9 ** 0.5), 0.1 ** 0.5 * both])
    expected = ((both @ both.T) >= 0.98).sum(axis=1) - 1
    assert expected.sum() > 800
    table = spark.createDataFrame([(i, v.tolist(), 1) for i, v in enumerate(both)],
                                  "vec_id long, embedding array<double>, label int")
    found = {r.vec_id: r.n_links for r in vectors.near_duplicates(table).collect()}
    assert [found[i] for i in range(1600)] == expected.tolist()


def test_archives_keep_every_page(spark):
    long, short = "<p>made up</p>" * 20, "tiny"
    rows = [(3, "http://a.net/", long), (1, "http://a.net/\r\nX: y", long), (2, None, long), (4, "u", short), (5, "u", short),
            (6, "u", None), (7, "u", ""), (8, "http://b.org/é", "é" * 60 + "\r\n\r\nWARC/1.1\r\n"), (8, "v", "é" * 70)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").coalesce(2)
    records = warc.read_archives(warc.write_archives(pages))
    captures = warc.assemble_captures(records).collect()
    found = Counter()
    for c in captures:
        assert c.request.record_type == "request" and c.metadata.record_type == "metadata"
        assert c.request.target_uri == c.response.target_uri
        found[c.response.record_id.split(":")[2], c.response.record_type, c.response.refers_to, c.response.payload_length,
              c.response.payload_digest, c.response.payload and bytes(c.response.payload)] += 1
    expected = Counter()
    for name, _, html in rows:
        payload = (html or "").encode()
        again = html == long and name != 1
        expected[str(name), "revisit" if again else "response", "urn:capture:1" if again else None, len(payload),
                 hashlib.sha256(payload).hexdigest(), None if again else payload] += 1
    assert {k[:5]: n for k, n in found.items()} == {k[:5]: n for k, n in expected.items()}
    assert {k[5] for k in found if k[1] == "response" and k[5]} == {k[5] for k in expected if k[5]}
    assert warc.assemble_captures(warc.read_archives(warc.write_archives(pages.limit(0)))).collect() == []


def test_url_decisions_reach_aliases(spark):
    canonical = '<link href="{}" rel="canonical">'
    refresh = '<meta http-equiv="refresh" content="0; url={}">'
    pages = [(1, "http://Bad.NET/x", None), (2, "http://alias.com/a?q", canonical.format("http://bad.net/y")),
             (3, "http://other.com/b", refresh.format("//alias.com/a?q")), (4, "http://good.net/en/1", ""),
             (5, "http://free.com/", canonical.format("/home")), (6, None, "x"), (7, "no scheme", "x"),
             (8, "http://both.com/1", canonical.format("http://good.net/en/1") + refresh.format("http://bad.net/z")),
             (9, "http://notbad.net.com/", ""), (2, "http://alias.com/a?q", None)]
    table = spark.createDataFrame(pages, "page_id long, url string, html string").withColumn("verdict", F.lit("x"))
    rules = spark.createDataFrame([("net/", "block"), ("good.net/en/", "allow"), (None, "block")], "rule string, verdict string")
    found = url_rules.judge_urls(table, url_rules.alias_links(table), rules).collect()
    assert sorted((r.page_id, r.host, r.rule, r.verdict) for r in found if r.rule) == [
        (1, "bad.net", "net/", "block"), (4, "good.net", "good.net/en/", "allow")]
    assert sorted((r.page_id, r.verdict) for r in found if not r.rule) == [
        (2, "block"), (2, "block"), (3, "block"), (5, "allow"), (6, "allow"), (7, "allow"), (8, "allow"), (9, "allow")]
    empty = table.limit(0)
    assert url_rules.judge_urls(empty, url_rules.alias_links(empty), rules).collect() == []
    assert {r.verdict for r in url_rules.judge_urls(table, url_rules.alias_links(table), rules.limit(0)).collect()} == {"allow"}


def test_longest_fitting_rule_of_many(spark):
    rng = random.Random(12)
    labels, letters = ["a", "b", "com", "a-b"], "ab/"
    made_up_host = lambda: ".".join(rng.choices(labels, k=rng.randint(1, 4)))
    made_up_path = lambda: "/" + "".join(rng.choices(letters, k=rng.randint(0, 4)))
    rules = {made_up_host() + made_up_path(): rng.choice(["allow", "block"]) for _ in range(300)}
    rules["com"] = "block"  # no slash: any path
    urls = [f"http://{made_up_host().upper()}{made_up_path()}{end}" for _ in range(300) for end in ("", "?a/b", "#/a")]
    urls += ["http://com", "HTTP://x.com?/a", "com/a", "", None, "http://.com/", "http://b.com/" + "a" * 200_000,
             "http://" + "a." * 50_000 + "com/"]

    def expected(url: str | None) -> tuple:
        rest = url.partition("://")[2] if url else ""
        host, path = re.match(r"([^/?#]*)([^?#]*)", rest).groups()
        fitting = []
        for rule, verdict in rules.items():
            rule_host, slash, rule_path = rule.partition("/")
            if f".{host.lower()}".endswith(f".{rule_host}") and path.startswith(slash + rule_path):
                fitting.append((len(rule), len(rule_host), rule, verdict))
        return max(fitting)[2:] if fitting else (None, "allow")

    pages = spark.createDataFrame([(i, u, None) for i, u in enumerate(urls)], "page_id long, url string, html string")
    table = spark.createDataFrame(list(rules.items()), "rule string, verdict string")
    found = {r.page_id: (r.rule, r.verdict) for r in url_rules.judge_urls(pages, url_rules.alias_links(pages), table).collect()}
    assert [found[i] for i in range(len(urls))] == [expected(u) for u in urls]


def test_aliases_are_found_however_they_are_written(spark):
    targets = ["HTTP://Bad.NET/x?a=1&amp;b=2", "//BAD.net/x?a=1&amp;b=2#top", "http://bad.net/x?a=1&b=2"]
    pages = [(i, f"http://c{i}.com/", f'<link rel="canonical" href="{t}">') for i, t in enumerate(targets)]
    pages += [(3, "http://d.com/one/two/three", '<link rel=canonical href="../four">'),
              (4, "http://d.com/one/four#part", '<link rel=canonical href="http://bad.net">'),
              (5, "http://e.com/", '<link rel=canonical href="http://[">'), (6, "http://D.com/one/four", None)]
    table = spark.createDataFrame(pages, "page_id long, url string, html string")
    rules = spark.createDataFrame([("bad.net/", "block")], "rule string, verdict string")
    found = url_rules.judge_urls(table, url_rules.alias_links(table), rules).collect()
    assert {r.page_id for r in found if r.verdict == "block"} == {0, 1, 2, 3, 4, 6}
