import random
import re

import pyarrow as pa
import pytest

from stayledger.llm.url_filter import ALLOW, BLOCK, Rule, evaluate_urls, create_rules_df
from tests.llm.corpus import sorted_tuples, table, with_colliding_columns

PAGES_SCHEMA = pa.schema([("page_id", pa.int64()), ("url", pa.string())])


def reference_verdict(url, rules):
    host, path = re.match(
        r"([^/?#]*)([^?#]*)", (url or "").partition("://")[2]
    ).groups()
    host = host.encode().lower().decode()
    matches = [
        (len(rule.host + rule.path), rule.action == BLOCK, len(rule.host), rule)
        for rule in rules
        if f".{host}".endswith(f".{rule.host}") and path.startswith(rule.path)
    ]
    if not matches:
        return host, path, None, ALLOW
    best_rule = max(matches)[-1]
    return host, path, best_rule.host + best_rule.path, best_rule.action


def run_url_filter(spark, urls, rules, **options):
    pages = with_colliding_columns(
        table(spark, [(None, url) for url in urls], PAGES_SCHEMA)
    )
    result = evaluate_urls(pages, create_rules_df(spark, rules), **options)
    return result.select("row.url", "host", "path", "rule", "verdict")


@pytest.mark.parametrize("prefix_bytes", [1, 4])
def test_verdicts_match_brute_force_reference(
    spark, request, assert_native, prefix_bytes
):
    if prefix_bytes == 1:
        request.getfixturevalue("nothing_is_few")
    rng = random.Random(6)

    def generate_host_and_path():
        host = ".".join(rng.choices(["a", "ab", "b", "é"], k=rng.randint(1, 3)))
        return host, "".join(rng.choices(["/", "/x", "/xy", "/X"], k=rng.randint(0, 3)))

    rules = [
        Rule(*generate_host_and_path(), rng.choice([ALLOW, BLOCK])) for _ in range(80)
    ]
    urls = [
        f"http://{''.join(generate_host_and_path())}{rng.choice(['', '?q=/x', '#/x'])}"
        for _ in range(400)
    ]
    urls += [
        None,
        None,
        "",
        "a.b/x",
        "://",
        "x://A.AB/X",
        "x://É.a",
        "x://a?b://c/",
        "x://a:80/\n",
    ]
    urls += [f"x://{'a.' * 20_000}b{'/x' * 50_000}", "x://.a./", "x://u@b/x"]
    result = run_url_filter(spark, urls, rules + rules[:5], prefix_bytes=prefix_bytes)
    assert sorted_tuples(result.collect()) == sorted_tuples(
        (url, *reference_verdict(url, rules)) for url in urls
    )
    assert_native(result)


def test_rule_precedence_and_match_boundaries(spark):
    rules = [
        Rule("NET", "/", BLOCK),
        Rule("example.net", "/en/", ALLOW),
        Rule(None, "/", BLOCK),
    ]
    rules += [
        Rule("x.org", None, ALLOW),
        Rule("org", "/a", BLOCK),
        Rule("x.org", "/b", None),
    ]
    expected = [
        ("http://badexample.net/en/1", "net/", BLOCK),
        ("http://example.net", None, BLOCK),
        ("http://example.net/en", "net/", BLOCK),
        ("http://m.Example.net/en/1", "example.net/en/", ALLOW),
        ("http://x.org/a", "org/a", BLOCK),
        ("http://x.org/b", "x.org", ALLOW),
    ]
    result = run_url_filter(spark, [row[0] for row in expected], rules, default=BLOCK)
    assert sorted_tuples(result.drop("host", "path").collect()) == expected


def test_handles_empty_inputs_and_rejects_unknown_actions(spark):
    assert run_url_filter(spark, [], [Rule("a", "/", BLOCK)]).collect() == []
    assert sorted_tuples(run_url_filter(spark, ["x://a/"], []).collect()) == [
        ("x://a/", "a", "/", None, ALLOW)
    ]
    with pytest.raises(ValueError, match="an action must be"):
        run_url_filter(spark, [], [Rule("a", "/", "deny")])
