"""Mixing, shared lines, chat rendering and URL rules on small made-up rows and the stored tables."""

import os
import random

import duckdb
import pytest

from beatwise.llm import chats, jobs, lines, mixing, urls

DOCS = "doc_id long, text string, source string, lang string, n_chars long, size string, rule string"


def docs(spark, rows):
    """Documents with two columns whose names the operators use themselves."""
    return spark.createDataFrame([(i, t, s, "en", len(t or ""), "own", "own") for i, t, s in rows], DOCS)


def rows_of(df):
    return sorted(map(tuple, df.collect()), key=repr)


@pytest.mark.parametrize("job, sql", [("shared_line_removal", lines.SHARED_LINES_SQL),
                                      ("url_verdicts", urls.URL_VERDICTS_SQL)])
def test_jobs_match_their_sql(spark, sf_medium, job, sql):
    con = duckdb.connect()
    for name in ("documents", "pages"):
        con.sql(f"create view {name} as select * from read_parquet('{os.path.join(sf_medium, name)}.parquet')")
    assert rows_of(getattr(jobs, job)(spark, sf_medium)) == sorted(con.sql(sql).fetchall(), key=repr)


@pytest.mark.parametrize("job", ["source_mixture", "shared_line_removal", "chat_texts", "url_verdicts"])
def test_jobs_take_odd_and_empty_tables(spark, odd_dir, tmp_path, job):
    assert getattr(jobs, job)(spark, odd_dir).count() > 0
    for name in ("documents", "pages", "conversations"):
        spark.read.parquet(os.path.join(odd_dir, f"{name}.parquet")).limit(0).write.parquet(str(tmp_path / f"{name}.parquet"))
    assert getattr(jobs, job)(spark, str(tmp_path)).count() == 0


def test_targets_are_capped_and_the_excess_shared_by_weight(spark):
    sources = spark.createDataFrame([("a", 5, 100), ("b", 2, 1000), ("c", 1, 1000), (None, 1, 10), ("z", 3, 0)],
                                    "source string, weight int, source_size long")
    got = {r["source"]: r["target"] for r in mixing.capped_targets(sources, 1000.0, 2.0).collect()}
    assert got["a"] == 200 and got[None] == 20 and got["z"] == 0
    assert got["b"] == pytest.approx(2 * got["c"]) and sum(got.values()) == pytest.approx(1000)
    everything = mixing.capped_targets(sources, 1e9, 2.0).collect()
    assert all(r["target"] == 2 * r["source_size"] for r in everything)


def test_mix_meets_targets_and_its_texts_hold_the_taken_words(spark):
    rng = random.Random(1)
    rows = [(i, "\n ".join(["word"] * rng.choice([0, 1, 5, 80])) or None, rng.choice(["a", "b", "c", None]))
            for i in range(300)] + [(7, "same row", "a")] * 3 + [(None, "no id", "b")] * 4
    table = docs(spark, rows)
    sizes = mixing.document_sizes(table).persist()
    plan = mixing.mixing_plan(sizes, mixing.cyclic_weights(sizes, (5, 2, 1)), 1.5)
    taken = mixing.mixed_sizes(sizes, plan).collect()
    assert len(taken) == len(rows) and all(0 <= r["taken"] <= 2 * r["size"] for r in taken)
    by_source = {}
    for r in taken:
        by_source.setdefault((r["source_size"], r["target"]), []).append(r["taken"])
    for (_, target), parts in by_source.items():
        assert abs(sum(parts) - target) <= 4
    mixed = mixing.mixed_documents(table, plan)
    assert mixed.columns == table.columns
    assert sum(len((r["text"] or "").split()) for r in mixed.collect()) == sum(r["taken"] for r in taken)


def test_shared_lines_stay_only_in_the_largest_document(spark):
    line = "  This LINE is in several documents.\t"
    rows = [(1, f"one\n{line}\n{line}", "s"), (2, line.strip().upper(), "s"), (2, line.strip().upper(), "s"),
            (5, f"five\n{line}\n", "s"), (6, None, "s"), (7, "", "s"), (8, "short\nshort", "s"), (9, "short", "s"),
            (10, "short", "s"), (None, f"none\n{line}", "s")]
    got = lines.drop_shared_lines(docs(spark, rows))
    assert got.columns == docs(spark, rows).columns + ["n_lines", "n_dropped"]
    texts = sorted(((r["doc_id"], r["text"], r["n_lines"], r["n_dropped"]) for r in got.collect()), key=repr)
    assert texts == sorted([(1, "one", 3, 2), (2, "", 1, 1), (2, "", 1, 1), (5, f"five\n{line}\n", 3, 0), (6, "", 1, 0),
                            (7, "", 1, 0), (8, "short\nshort", 2, 0), (9, "short", 1, 0), (10, "short", 1, 0),
                            (None, "none", 2, 1)], key=repr)


def test_snapshots_of_a_longer_conversation_go(spark):
    # made-up chat turns
    said = ["hi", "hello", "help me", "sure", None]
    rows = [(1, k, "user", said[k]) for k in range(2)] + [(2, k, "user", said[k]) for k in range(4)]
    rows += [(3, k, "user", said[k]) for k in range(4)] + [(4, 0, "user", "hi"), (4, 1, "bot", "hello")]
    rows += [(5, 0, "user", "hi"), (5, 0, "user", "hi"), (None, 0, None, None)]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    got = {r["conv_id"]: (r["n_turns"], r["text"]) for r in chats.render_conversations(turns).collect()}
    assert set(got) == {2, 4, None}
    assert got[4] == (2, "<|user|>\nhi\n<|bot|>\nhello\n") and got[None] == (1, "<||>\n\n")


def test_turns_without_a_conversation_are_texts_of_their_own(spark):
    # made-up chat turns
    rows = [(None, 0, "user", "hi"), (None, 0, "user", "hi"), (None, 1, "bot", "hello"), (1, 0, "user", "hi")]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    hi, hello = "<|user|>\nhi\n", "<|bot|>\nhello\n"
    assert rows_of(chats.render_conversations(turns)) == sorted(
        [(None, 1, hi), (None, 1, hi), (None, 1, hello), (1, 1, hi)], key=repr)


def brute_verdict(url, rules):
    rest = url.split("://", 1)[1] if url and "://" in url else ""
    cut = min([rest.find(c) for c in "/?#" if c in rest] or [len(rest)])
    host = rest[:cut].translate({c: c + 32 for c in range(65, 91)})
    tail = rest[cut:]
    path = tail[:min([tail.find(c) for c in "?#" if c in tail] or [len(tail)])]
    fits = [(len(h + p), len(h), h + p, v) for h, p, v in rules if h and (host == h or host.endswith("." + h)) and path.startswith(p)]
    return (host, path, *(max(fits)[2:] if fits else (None, "allow")))


def test_url_rules_match_testing_every_rule(spark, monkeypatch):
    monkeypatch.setattr(urls, "PART_URLS", 3)
    rng = random.Random(2)
    hosts = ["a.org", "b.a.org", "org", "x.com", "A.Org:80", "notorg", ".org", ""]
    paths = ["", "/", "/a", "/a/b", "/a/b/c", "/ab", "/é", "/a?x=/b", "#/a"]
    rules = sorted({(rng.choice(["org", "a.org", "com", "b.a.org"]), rng.choice(["", "/", "/a", "/a/", "/a/b", "/é"]),
                     rng.choice(["allow", "block"])) for _ in range(25)})
    rules = list({(h, p): (h, p, v) for h, p, v in rules}.values())  # block sorts last and stays
    links = [f"http://{rng.choice(hosts)}{rng.choice(paths)}" for _ in range(300)] + [None, "", "no scheme", "http://"]
    pages = spark.createDataFrame([(i, u, "own") for i, u in enumerate(links)], "page_id long, url string, host string")
    table = spark.createDataFrame(rules, "host string, path string, verdict string")
    got = {r["page_id"]: (r["host"], r["path"], r["rule"], r["verdict"]) for r in urls.filter_urls(pages, table).collect()}
    assert got == {i: brute_verdict(u, rules) for i, u in enumerate(links)}
    assert urls.filter_urls(pages, table.limit(0)).where("verdict = 'allow' AND rule IS NULL").count() == len(links)
