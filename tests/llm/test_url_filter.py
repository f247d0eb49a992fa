"""Test that the Bloom filter cascade matches a brute-force check of every rule on every URL."""

import random
import re

import pyarrow as pa

from courtledger.llm import bloom, queries
from courtledger.llm.bloom import build_cascade
from courtledger.llm.url_filter import classify_urls
from courtledger.session import ship_library
from tests import plans
from tests.llm import corpus
from tests.llm.corpus import records


def create_rules_df(spark, rules):
    return spark.createDataFrame(rules, "verdict string, host string, path string")


def pages(spark, urls):
    return corpus.numbered(spark, urls, "page_id").withColumnRenamed("text", "url")


def brute_force_verdict(url, rules):
    url_without_scheme = (url or "").partition("://")[2]
    host, path = re.match("([^/?#]*)([^?#]*)", url_without_scheme).groups()
    host = host.encode().lower().decode()
    matching_rules = [
        (len(rule_host + rule_path), len(rule_host), verdict, rule_host + rule_path)
        for verdict, rule_host, rule_path in rules
        if f".{host}".endswith(f".{rule_host}") and path.startswith(rule_path)
    ]
    *_, verdict, rule = max(matching_rules, default=("allow", None))
    return host, path, rule, verdict


def collect_verdicts(classified_df):
    rows = records(classified_df, "page_id")
    return [(row["host"], row["path"], row["rule"], row["verdict"]) for row in rows]


def test_bloom_filter_has_one_row_per_slice_regardless_of_partition_count(spark):
    ship_library(spark)
    key_dfs = [
        spark.range(0, 30_000, 1, num_partitions).selectExpr("string(id) AS key")
        for num_partitions in (1, 32)
    ]
    single_partition, multi_partition = (
        sorted(bloom._build_slices(df, 5, 256, 4, 0).collect()) for df in key_dfs
    )
    assert single_partition == multi_partition and len(single_partition) == 5
    fingerprints = bloom.compute_fingerprints(pa.array(map(str, range(130_000))))
    might_contain = bloom.build_filter(key_dfs[1], error=0.01).admits(fingerprints)
    assert might_contain[:30_000].all() and might_contain[30_000:].mean() < 0.013


def test_multi_level_cascade_is_exact_on_its_universe(spark):
    universe_df = spark.range(6000).selectExpr("string(id) AS key")
    cascade = build_cascade(
        universe_df.filter("int(key) % 3 = 0"), universe_df, error=0.1
    )
    assert len(cascade.levels) > 3
    is_member = cascade.contains(pa.array(map(str, range(6000))))
    assert is_member.tolist() == [key % 3 == 0 for key in range(6000)]


def test_query_matches_brute_force_without_join_or_shuffle(spark, sample):
    classified_df = queries.url_verdicts(spark, str(sample))
    urls = [page["url"] for page in corpus.read_sample_rows(sample, "pages")]
    assert collect_verdicts(classified_df) == [
        brute_force_verdict(url, queries.URL_RULES) for url in urls
    ]
    assert not re.search("Join|Exchange", plans.get_physical_plan(classified_df))


def test_rules_split_across_cascades_match_brute_force(spark):
    rng = random.Random(0)

    def random_host_and_path(max_depth):
        labels, segments = (
            rng.choices("abc", k=rng.randint(1, max_depth)) for _ in range(2)
        )
        return ".".join(labels), "/" + "/".join(segments)[1:]

    rules = [
        (rng.choice(["allow", "block"]), *random_host_and_path(3)) for _ in range(60)
    ]
    urls = ["http://" + "".join(random_host_and_path(4)) for _ in range(400)]
    classified_df = classify_urls(
        pages(spark, urls), create_rules_df(spark, rules), rules_per_cascade=40
    )
    assert collect_verdicts(classified_df) == [
        brute_force_verdict(url, rules) for url in urls
    ]


def test_url_edge_cases(spark):
    expected = {
        None: ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        "example.com/en/": ("", "", None, "allow"),
        "X://WWW.Example.COM/en/?b#c": (
            "www.example.com",
            "/en/",
            "www.example.com/en/",
            "allow",
        ),
        "x://É.example.com/en/": ("É.example.com", "/en/", "example.com/en/", "block"),
        "x://notexample.com/en/": ("notexample.com", "/en/", "com/", "allow"),
        "x://example.com/EN/": ("example.com", "/EN/", "com/", "allow"),
        "x://example.com?to=y://a.net/es/": ("example.com", "", None, "allow"),
        "x://net/es/\n": ("net", "/es/\n", "net/es/", "block"),
        f"x://{'a.' * 50_000}net/fr/": (
            f"{'a.' * 50_000}net",
            "/fr/",
            "net/fr/",
            "block",
        ),
    }
    input_df = corpus.with_colliding_columns(
        pages(spark, [*expected, *expected]), "host", "rule", "verdict"
    )
    classified_df = classify_urls(input_df, create_rules_df(spark, queries.URL_RULES))
    assert collect_verdicts(classified_df) == [*expected.values()] * 2
    assert corpus.are_colliding_columns_preserved(records(classified_df))


def test_rule_edge_cases(spark):
    rules = [
        ("allow", "tie.org", "/"),
        ("block", "TIE.org", "/"),
        ("block", "whole.org", None),
        ("block", "whole.org", None),
        ("block", None, "/"),
        (None, "a.org", "/"),
        ("block", "a.or", "g/"),
    ]
    urls = ["x://tie.org/", "x://whole.org", "x://a.org/"]
    classified_df = classify_urls(pages(spark, urls), create_rules_df(spark, rules))
    expected = [("tie.org/", "block"), ("whole.org", "block"), (None, "allow")]
    assert [row[2:] for row in collect_verdicts(classified_df)] == expected


def test_empty_tables(spark):
    assert (
        collect_verdicts(
            classify_urls(pages(spark, []), create_rules_df(spark, queries.URL_RULES))
        )
        == []
    )
    unmatched_df = classify_urls(
        pages(spark, ["x://a/"]), create_rules_df(spark, []), default="block"
    )
    assert collect_verdicts(unmatched_df) == [("a", "/", None, "block")]
