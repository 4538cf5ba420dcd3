import random
from pathlib import Path

from kerbside.llm import queries
from kerbside.llm.url_filter import apply_url_rules, create_rules_df
from tests.llm.corpus import assert_native_plan, table, with_conflicting_columns
from tests.support.compare import assert_matches_statement, collect_sorted_rows

RULE_SCHEMA = "verdict string, host string, path string"


def test_longest_matching_rule_wins_across_range_partitions(
    configure, nothing_broadcast
):
    configure("spark.sql.shuffle.partitions", 23)
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    rng = random.Random(5)

    def generate_url_parts() -> tuple[str, str]:
        host = ".".join(rng.choices(["a", "ab", "a-b", "é"], k=rng.randint(1, 3)))
        return host, "/" + "".join(rng.choices("a/😀", k=rng.randint(0, 5)))

    url_parts = [generate_url_parts() for _ in range(1500)]
    rules = [
        (rng.choice(["allow", "block"]), *generate_url_parts()) for _ in range(200)
    ]

    def find_longest_match(host: str, path: str) -> tuple:
        matches = [
            (len(domain + prefix), len(domain), domain + prefix, verdict)
            for verdict, domain, prefix in rules
            if f".{host}".endswith(f".{domain}") and path.startswith(prefix)
        ]
        return max(matches, default=(None, "allow"))[-2:]

    pages_df = table(
        "pages", enumerate(f"http://{host}{path}" for host, path in url_parts)
    )
    verdicts_df = apply_url_rules(pages_df, table(RULE_SCHEMA, rules))
    assert verdicts_df.orderBy("page_id").select("rule", "verdict").collect() == [
        find_longest_match(*parts) for parts in url_parts
    ]
    assert_native_plan(verdicts_df)


def test_edge_case_urls_duplicate_rows_and_conflicting_columns(spark):
    cases = {
        None: ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        "example.com/en/": ("", "", None, "allow"),
        "http://example.com": ("example.com", "", None, "allow"),
        "http://example.com?to=/en/": ("example.com", "", None, "allow"),
        "HTTP://É.Example.COM/en/x#/y": (
            "É.example.com",
            "/en/x",
            "example.com/en/",
            "block",
        ),
        "http://example.com/EN/": ("example.com", "/EN/", "com/", "allow"),
        "http://badexample.com/en/": ("badexample.com", "/en/", "com/", "allow"),
        "://a.www.example.com/en/?u=http://b.net/es/": (
            "a.www.example.com",
            "/en/",
            "www.example.com/en/",
            "allow",
        ),
        f"http://{'a.' * 50_000}net/fr/\n": (
            f"{'a.' * 50_000}net",
            "/fr/\n",
            "net/fr/",
            "block",
        ),
    }
    pages_df = with_conflicting_columns(
        table("pages", [(None, url) for url in cases] * 2)
    )
    conflicting_df = pages_df.withColumns(
        dict.fromkeys(["host", "path", "rule", "verdict"], pages_df.url)
    )
    verdicts_df = apply_url_rules(
        conflicting_df, create_rules_df(spark, queries.URL_RULES)
    )
    assert collect_sorted_rows(
        verdicts_df.drop("host", "path", "rule", "verdict")
    ) == collect_sorted_rows(pages_df)
    assert {row.url: row[-4:] for row in verdicts_df.collect()} == cases


def test_edge_case_rules():
    rules = [
        ("allow", "a.org", None),
        ("block", "A.org", ""),
        ("block", None, "/"),
        ("maybe", "b.org", "/"),
    ] * 2
    pages_df = table("pages", [(1, "http://a.org"), (2, "http://b.org/")])
    verdicts_df = apply_url_rules(pages_df, table(RULE_SCHEMA, rules))
    assert collect_sorted_rows(verdicts_df.select("page_id", "rule", "verdict")) == [
        (1, "a.org", "block"),
        (2, None, "allow"),
    ]


def test_empty_tables(spark):
    assert apply_url_rules(
        table("pages", []), create_rules_df(spark, queries.URL_RULES)
    ).isEmpty()
    verdicts_df = apply_url_rules(
        table("pages", [(1, "http://a.org/")]),
        create_rules_df(spark, []),
        default="block",
    )
    assert collect_sorted_rows(verdicts_df.select("rule", "verdict")) == [
        (None, "block")
    ]


def test_sample_verdicts_match_reference_sql(spark, sample_dir):
    statement = Path(queries.__file__).with_name("url_verdicts.sql").read_text()
    assert_matches_statement(
        queries.url_verdicts(spark, sample_dir), sample_dir, statement
    )
