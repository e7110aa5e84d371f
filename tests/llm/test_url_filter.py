"""Tests for URL filtering. All URLs and rules in this file are synthetic."""

import random
import re
from functools import partial

import pytest

from shelfwing import workspace
from shelfwing.llm import queries, queries_sql
from shelfwing.llm.url_filter import UrlRules
from shelfwing.operators import skew
from tests.llm.support import (
    make_arrow_table,
    assert_leading_columns_match_sql,
    make_table_df,
)
from tests.support import assert_rows, get_physical_plan, rows


def make_url_rules(spark, records, **options):
    return UrlRules(
        spark.createDataFrame(make_arrow_table("rule string, verdict string", records)),
        **options,
    )


def make_pages_df(spark, urls):
    return make_table_df(
        spark, "pages", [(page_id, url, None) for page_id, url in enumerate(urls)]
    )


def reference_url_verdict(url, rules):
    host, slash, rest = re.split("[?#]", (url or "").partition("://")[2])[0].partition(
        "/"
    )
    host = re.sub("[A-Z]", lambda match: match[0].lower(), host)
    path = slash + rest
    matching_rules = []
    for rule, verdict in rules:
        rule_host = rule.partition("/")[0]
        if f".{host}".endswith(f".{rule_host}") and path.startswith(
            rule[len(rule_host) :]
        ):
            matching_rules.append((len(rule), verdict == "block", rule, verdict))
    return host, path, *(max(matching_rules)[2:] if matching_rules else (None, "allow"))


def test_sample_verdicts_match_sql(spark, sample_dir):
    verdicts_df = queries.url_verdicts(spark, sample_dir)
    assert_leading_columns_match_sql(verdicts_df, queries_sql.URL_VERDICTS, sample_dir)
    assert not re.search(
        "Cartesian|NestedLoop|Python|Arrow|html", get_physical_plan(verdicts_df)
    )


@pytest.mark.parametrize("prefix_bytes, broadcast", [(1, True), (4, False)])
def test_many_rules_with_prefix_collisions_or_broadcast_disabled(
    spark, monkeypatch, prefix_bytes, broadcast
):
    rng = random.Random(3)

    def random_host_and_path(max_labels, path_length_limit):
        host = ".".join(
            rng.choices(["a", "b", "ab", "é", "c"], k=rng.randint(2, max_labels))
        )
        return (
            host
            + rng.choice(["/"] * 9 + [""])
            + "".join(rng.choices("ab/", k=rng.randrange(path_length_limit)))
        )

    session = spark.newSession()
    if not broadcast:
        session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
        monkeypatch.setattr(workspace.F, "broadcast", lambda df: df)
    rules = [
        (random_host_and_path(3, 5), rng.choice(["allow", "block"])) for _ in range(500)
    ]
    urls = [
        f"https://{random_host_and_path(5, 8)}{rng.choice(['', '?b/', '#a'])}"
        for _ in range(1000)
    ] + ["x://a.b/a"] * 500
    verdicts_df = make_url_rules(session, rules, prefix_bytes=prefix_bytes).judge(
        make_pages_df(session, urls)
    )
    expected = [
        (page_id, *reference_url_verdict(url, rules))
        for page_id, url in enumerate(urls)
    ]
    assert_rows(verdicts_df.select("page_id", "judgement.*"), expected)
    assert ("Broadcast" in get_physical_plan(verdicts_df)) == broadcast


def test_broad_rule_matching_default_verdict_avoids_page_shuffle(spark, monkeypatch):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    monkeypatch.setattr(
        skew, "broadcast_if_small", partial(workspace.broadcast_if_small, limit=10_000)
    )
    rules = make_url_rules(
        session, [("org/", "allow"), ("7.org/", "block"), ("7.org/10", "allow")]
    )
    pages_df = session.range(2000).selectExpr(
        "id", "IF(id > 0, concat('x://', id % 1000, '.org/', id), NULL) AS url"
    )
    allowed_df = rules.drop_blocked(pages_df)
    assert "hashpartitioning" in get_physical_plan(
        rules.judge(pages_df)
    ) and "hashpartitioning" not in get_physical_plan(allowed_df)
    assert sorted(rows(allowed_df.select("id"))) == [
        (page_id,) for page_id in range(2000) if page_id != 7
    ]


def test_edge_case_urls(spark):
    urls = [
        None,
        "",
        "example.org/es/",
        "://",
        "x://org",
        "x://org/",
        "x://.org/?",
        "x://notorg/",
        "x://a.org:80/",
    ]
    urls += [
        "HTTP://WWW.Example.ORG/en/12#/es/",
        "x://example.org/EN/1",
        "x://example.org?/es/",
        "x://É.İ.com/de/\n",
    ]
    urls += [
        "?to=x://a.com/fr/://b.org/",
        f"x://{'a.' * 100_000}example.org/es/{'long/' * 100_000}",
        "x://a.org./",
    ]
    rules = list(queries.PAGE_RULES.items())
    verdicts_df = make_url_rules(spark, rules).judge(make_pages_df(spark, urls))
    expected = [
        (page_id, *reference_url_verdict(url, rules))
        for page_id, url in enumerate(urls)
    ]
    assert_rows(verdicts_df.select("page_id", "judgement.*"), expected)


def test_edge_case_rules_duplicate_rows_and_column_name_collisions(spark):
    rule_rows = [
        ("A.org/X", "allow"),
        ("a.org/X", "block"),
        ("b.org", "allow"),
        ("b.org", "allow"),
    ]
    rules = make_url_rules(
        spark,
        [*rule_rows, (None, "allow"), ("org", None), ("/", "allow"), ("", "allow")],
    )
    allowed_rows = [(None, "x://b.org", "<p>")] * 2
    pages_df = make_table_df(
        spark,
        "pages",
        [
            *allowed_rows,
            (1, "x://a.org/X", None),
            (2, "x://c.org/", ""),
            (3, None, None),
        ],
    )
    pages_df = pages_df.withColumns(
        {
            name: pages_df.url
            for name in ("judgement", "judgement__stem", "rule", "stem", "host")
        }
    )
    allowed_df = rules.drop_blocked(pages_df, default="block")
    assert (
        allowed_df.dtypes == pages_df.dtypes
        and rows(allowed_df.select("page_id", "url", "html")) == allowed_rows
    )
    with pytest.raises(ValueError, match="'deny'"):
        make_url_rules(spark, [("org/", "deny")])


def test_empty_tables(spark):
    assert (
        rows(make_url_rules(spark, [("org/", "block")]).judge(make_pages_df(spark, [])))
        == []
    )
    assert rows(make_url_rules(spark, []).drop_blocked(make_pages_df(spark, []))) == []
    verdicts_df = make_url_rules(spark, []).judge(make_pages_df(spark, ["x://a.org/b"]))
    assert rows(verdicts_df.select("judgement.*")) == [("a.org", "/b", None, "allow")]
