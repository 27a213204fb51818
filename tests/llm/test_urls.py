"""Test URL classification using the curated allow/block list and mined association rules. All URLs are synthetic."""

import random
import re
from statistics import fmean
from zlib import crc32

import pytest
from pyspark.sql.functions import array_join, lit

from gangway.llm.queries import URL_LIST, url_association_rules, url_rule_quality
from gangway.llm.urls import MiningConfig, classify_urls, mine_rules
from tests.llm.brute_force import association_rules
from tests.support import assert_rows, physical_plan

ENTRIES_SCHEMA = "host string, path string, verdict string"
EXAMPLES_SCHEMA = "url string, blocked boolean"
RULES_SCHEMA = (
    "tokens array<string>, index_token string, confidence double, support bigint"
)

URL_VERDICT_CASES = [
    ("http://Example.COM/en/a?b#c", "example.com", "/en/a", "example.com/en/", "block"),
    (
        "http://a.www.example.com/en/",
        "a.www.example.com",
        "/en/",
        "www.example.com/en/",
        "allow",
    ),
    ("http://notexample.com/en/", "notexample.com", "/en/", "com/", "allow"),
    ("http://example.com/EN/", "example.com", "/EN/", "com/", "allow"),
    ("http://example.com?to=/en/", "example.com", "", None, "allow"),
    ("http://example.com:80/en/", "example.com:80", "/en/", None, "allow"),
    ("x://Ä.net/fr/\n://y", "Ä.net", "/fr/\n://y", "net/fr/", "block"),
    ("http://free-bets.com/", "free-bets.com", "/", "com/", "allow"),
    ("http://bets.FREE.org/", "bets.free.org", "/", None, "block"),
    ("http://free.org/bets", "free.org", "/bets", None, "allow"),
    (
        "http://" + "a." * 20_000 + "net/es/",
        "a." * 20_000 + "net",
        "/es/",
        "net/es/",
        "block",
    ),
    ("http://tie.org/", "tie.org", "/", "tie.org/", "block"),
    ("free-bets.net/es/", "", "", None, "allow"),
    ("", "", "", None, "allow"),
    (None, "", "", None, "allow"),
]


def test_uses_longest_list_match_and_falls_back_to_mined_rules(frame):
    conflicting_columns = dict.fromkeys(
        ["host", "rule", "verdict", "tokens", "confidence"], lit("mine")
    )
    pages_df = frame(
        "url string", [row[0] for row in URL_VERDICT_CASES * 2]
    ).withColumns(conflicting_columns)
    entries_df = frame(
        ENTRIES_SCHEMA,
        [
            *URL_LIST,
            ("tie.org", "/", "allow"),
            ("tie.org", "/", "block"),
            ("org", None, "block"),
        ],
    )
    classified_df = classify_urls(
        pages_df,
        entries_df,
        frame(RULES_SCHEMA, [(["host:bets", "host:free"], "host:bets", 1.0, 9)]),
    )
    assert_rows(
        classified_df.where("tokens = 'mine'").select(
            "url", "host", "path", "rule", "verdict"
        ),
        URL_VERDICT_CASES * 2,
    )
    assert not re.search(
        "Python|Arrow|Pandas|NestedLoop|Cartesian", physical_plan(classified_df)
    )


def test_mined_rules_match_brute_force(frame):
    rng, examples = random.Random(0), []
    for i in range(600):
        words = set(
            rng.sample(
                [
                    "free",
                    "bets",
                    "news",
                    "shop",
                    "cheap",
                    "pills",
                    "blog",
                    "spam",
                    "wiki",
                ],
                4,
            )
        )
        blocked = (
            {"free", "bets"} <= words
            or {"cheap", "pills", "shop"} <= words
            or ("spam" in words and i % 20 > 0)
        )
        examples.append(
            (
                f"http://{'-'.join(words)}/{i}",
                blocked,
                sorted(f"host:{word}" for word in words),
            )
        )
    minimal_rules = association_rules(
        [(tokens, blocked) for _, blocked, tokens in examples]
    )

    rules_df = mine_rules(
        frame(
            EXAMPLES_SCHEMA,
            [*(row[:2] for row in examples * 2), (None, True), ("http://news/", None)],
        )
    )
    assert {len(itemset) for itemset in minimal_rules} == {1, 2, 3}
    expected = [
        (" ".join(itemset), *metrics) for itemset, metrics in minimal_rules.items()
    ]
    assert_rows(
        rules_df.select(array_join("tokens", " "), "confidence", "support"), expected
    )


def test_query_blocks_unlisted_spam_using_rules_validated_on_held_out_pages(
    spark, frame, tmp_path
):
    rng, pages = random.Random(0), []
    for key in range(1500):
        words = rng.sample(
            ["free", "bets", "news", "shop", "spam", "scam", "wiki", "blog", "lucky"], 3
        )
        url = f"https://{'-'.join(words)}.org/{key}"
        fold = crc32(url.encode()) % 5
        # "lucky" predicts spam only in the training folds.
        is_spam = (
            {"free", "bets"} <= {*words}
            or "scam" in words
            or ("spam" in words and key % 25 > 0)
        )
        blocked = (is_spam or ("lucky" in words and fold > 0)) if key < 1200 else None
        pages.append(
            (
                key,
                url,
                sorted(f"host:{word}" for word in [*words, "org"]),
                blocked,
                fold,
            )
        )
    frame("page_id bigint, url string", [page[:2] for page in pages]).write.parquet(
        f"{tmp_path}/pages.parquet"
    )
    labels = [
        (key, 1 - blocked * (key % 2), blocked * (1 - key % 2))
        for key, _, _, blocked, _ in pages[:1200]
    ]
    frame("doc_id bigint, quality int, toxic int", labels).write.parquet(
        f"{tmp_path}/labels.parquet"
    )

    def mine_validated_rules(train_folds: range) -> list[tuple]:
        rules = association_rules(
            [
                (tokens, label)
                for _, _, tokens, label, fold in pages[:1200]
                if fold in train_folds
            ]
        )
        held_out = [
            (set(tokens), label)
            for _, _, tokens, label, fold in pages[:1200]
            if fold == 0
        ]
        precision = {
            rule: fmean(label for tokens, label in held_out if tokens >= set(rule))
            for rule in rules
        }
        assert precision[("host:lucky",)] < 0.8
        return [
            (*metrics, rule, precision[rule])
            for rule, metrics in rules.items()
            if precision[rule] >= 0.8
        ]

    def find_best_rule(rules: list[tuple], tokens: list[str]) -> tuple:
        return max(
            (candidate for candidate in rules if set(candidate[2]) <= set(tokens)),
            default=(None,) * 4,
        )

    rules, expected = mine_validated_rules(range(1, 5)), []
    for key, _, tokens, *_ in pages:
        confidence, _, rule, precision = find_best_rule(rules, tokens)
        expected.append(
            (
                key,
                None,
                "block" if rule else "allow",
                rule and ",".join(rule),
                confidence,
                precision,
            )
        )
    assert {row[3] for row in expected[1200:]} == {
        None,
        "host:scam",
        "host:spam",
        "host:bets,host:free",
    }
    assert_rows(
        url_association_rules(spark, str(tmp_path)).drop("host", "path"), expected
    )

    rules = mine_validated_rules(range(2, 5))
    predictions = [
        (bool(find_best_rule(rules, tokens)[2]), label)
        for _, _, tokens, label, fold in pages[:1200]
        if fold == 1
    ]
    precision_hits = [label for predicted, label in predictions if predicted]
    recall_hits = [predicted for predicted, label in predictions if label]
    assert_rows(
        url_rule_quality(spark, str(tmp_path)),
        [
            (
                len(predictions),
                len(precision_hits),
                fmean(precision_hits),
                fmean(recall_hits),
            )
        ],
    )


def test_mining_time_is_bounded_with_many_frequent_tokens(frame):
    path = "/".join("x" * size for size in range(1, 60))
    examples = [
        (f"http://{'spam' if i % 2 else 'ham'}/{path}/{i}", i % 2 == 1)
        for i in range(40)
    ]
    assert_rows(
        mine_rules(frame(EXAMPLES_SCHEMA, examples), MiningConfig(max_tokens=6)).select(
            "tokens"
        ),
        [(["host:spam"],)],
    )


def test_mines_multi_token_rules_from_long_urls(frame):
    path = "/".join("x" * size for size in range(1, 14))
    url_specs = [
        (f"free-bets/{path}", True, 10),
        (f"free/{path}", False, 30),
        (f"bets/{path}", False, 30),
    ]
    url_specs += [
        (f"spam/{path}", True, 30),
        ("pills", True, 9),
        (f"pills/{path}", True, 1),
    ]
    examples = [
        (f"http://{prefix}/{i}", blocked)
        for prefix, blocked, n in url_specs
        for i in range(n)
    ]
    rules_df = mine_rules(frame(EXAMPLES_SCHEMA, examples)).select(
        array_join("tokens", " "), "confidence", "support"
    )
    assert_rows(
        rules_df,
        [
            ("host:bets host:free", 1.0, 10),
            ("host:pills", 1.0, 10),
            ("host:spam", 1.0, 30),
        ],
    )


@pytest.mark.parametrize("urls", [[], ["http://a.org/"]])
def test_empty_inputs(frame, urls):
    classified_df = classify_urls(
        frame("url string", urls),
        frame(ENTRIES_SCHEMA, []),
        mine_rules(frame(EXAMPLES_SCHEMA, [])),
    )
    assert_rows(classified_df.select("verdict"), [("allow",)] * len(urls))
