import math
import random
import re
from collections import Counter
from itertools import permutations

import numpy as np
import pytest
from pyspark.ml.classification import GBTClassifier, RandomForestClassifier
from pyspark.ml.linalg import Vectors
from pyspark.sql.functions import col, xxhash64

from plantlake.llm import jobs
from plantlake.llm.characters import entropy
from plantlake.llm.inputs import PAGES
from plantlake.llm.trees import Ensemble, fit_ensemble
from plantlake.llm.url_examples import generate_seed_urls
from plantlake.llm.url_filter import UrlModel, UrlRule, fit_url_model, classify_urls
from plantlake.llm.urls import extract_host
from tests.llm.support import (
    assert_handles_edge_case_tables,
    assert_uses_native_expressions,
    apply_to_texts,
    read_table_rows,
)
from tests.support import values

LABELLED_URL_SCHEMA = "url string, blocked boolean"
LONG_URL_BLOCKING_MODEL = UrlModel(Ensemble("if(x[0] > 100, 1D, 0D)"))
SUFFIX_RATE_ENSEMBLE = Ensemble("x[15]")


def test_applies_longest_matching_rule_and_falls_back_to_model(frame):
    expected = {
        "HTTP://WWW.Example.COM/en/A?x=/#y": (
            "www.example.com",
            "/en/A",
            "www.example.com/en/",
            "allow",
        ),
        "http://m.example.com/en/": (
            "m.example.com",
            "/en/",
            "example.com/en/",
            "block",
        ),
        "http://example.com/EN/": ("example.com", "/EN/", "com/", "allow"),
        "http://notexample.com/en/": ("notexample.com", "/en/", "com/", "allow"),
        "http://example.com?to=http://a.net/es/": ("example.com", "", None, "allow"),
        "x://net/fr/1#/": ("net", "/fr/1", "net/fr/", "block"),
        "http://É.planet/es/\n": ("É.planet", "/es/\n", None, "allow"),
        "http://a.org/" + "x" * 200_000: ("a.org", "/" + "x" * 200_000, None, "block"),
        "example.com/en/": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    rows = apply_to_texts(
        frame,
        lambda df: classify_urls(df, jobs.CRAWL_RULES, LONG_URL_BLOCKING_MODEL),
        expected,
        "url",
    )
    assert {
        row.url: (row.host, row.path, row.rule, row.verdict) for row in rows
    } == expected


def test_rule_ties_prefer_longer_host_then_block_verdict(frame):
    rules = [
        UrlRule("allow", "a.org"),
        UrlRule("block", "org", "/ab"),
        UrlRule("block", "b.org"),
        UrlRule("allow", "b.org"),
    ]
    rows = apply_to_texts(
        frame,
        lambda df: classify_urls(df, rules, LONG_URL_BLOCKING_MODEL),
        ["s://a.org/ab", "s://b.org/"],
        "url",
    )
    assert [(row.rule, row.verdict) for row in rows] == [
        ("a.org/", "allow"),
        ("b.org/", "block"),
    ]


def test_entropy_is_in_bits_per_character(frame):
    texts = ["", "aaaa", "abab", "a🙂é/.\\$a"]
    rows = apply_to_texts(
        frame, lambda df: df.withColumn("bits", entropy(col("text"))), texts
    )
    expected = [
        -sum(n / len(text) * math.log2(n / len(text)) for n in Counter(text).values())
        for text in texts
    ]
    assert [row.bits for row in rows] == pytest.approx(expected)


@pytest.mark.parametrize("boosted", [True, False])
def test_sql_ensemble_scores_match_spark_ml(frame, monkeypatch, boosted):
    points = (np.random.default_rng(0).normal(size=(200, 2)) * [1e-5, 1e8]).tolist()
    df = frame(
        "point array<double>, label boolean",
        [(point, point[0] * point[1] > 100) for point in points],
    )
    estimator = (
        GBTClassifier(maxIter=3, maxDepth=2)
        if boosted
        else RandomForestClassifier(numTrees=3)
    )
    fitted_models = []
    monkeypatch.setattr(
        estimator,
        "fit",
        lambda train_df, fit=estimator.fit: fitted_models.append(fit(train_df))
        or fitted_models[0],
    )
    ensemble = fit_ensemble(estimator, df, col("point"), "label", max_rows=150)
    for point, score in (
        df.limit(40).select("point", ensemble.score(col("point"))).collect()
    ):
        vector, (model,) = Vectors.dense(point), fitted_models
        mean_vote = np.mean([tree.predict(vector) for tree in model.trees])
        assert score == pytest.approx(
            model.predictProbability(vector)[1] if boosted else mean_vote
        )


def test_classifies_unseen_hosts_by_lexical_features(frame):
    rng = random.Random(0)
    words = "news garden city paper river music school travel recipe history".split()

    def make_labelled_url(blocked):
        host = "".join(rng.sample(words, 2)) + rng.choice([".com", ".org", ".de"])
        path = rng.choice(words)
        random_host_url = (
            f"{rng.getrandbits(50):x}.{rng.choice(['xyz', 'top', 'com'])}/{path}"
        )
        long_query_url = f"{host}/go?" + "&".join(
            f"{word}={rng.getrandbits(20)}" for word in rng.sample(words, 4)
        )
        benign_url = (
            f"{host}/{path}/{rng.randrange(3000)}{rng.choice(['', '?page=2', '.html'])}"
        )
        return (
            "https://"
            + (
                rng.choice([random_host_url, long_query_url]) if blocked else benign_url
            ),
            blocked,
        )

    urls = [make_labelled_url(i % 3 == 0) for i in range(900)]
    model = fit_url_model(
        frame(
            LABELLED_URL_SCHEMA, [*urls[:600], (None, True), ("https://a.org", None)]
        ),
        max_rows=500,
        trees=4,
    )
    predictions = classify_urls(
        frame(LABELLED_URL_SCHEMA, urls[600:]), [], model
    ).collect()
    assert (
        np.mean([(row.verdict == "block") == row.blocked for row in predictions])
        >= 0.97
    )
    assert model.suffix_rates["xyz"] > 2 * model.suffix_rates["org"]


def test_suffix_excludes_port(frame):
    urls = ["http://a.com/", "http://b.com:8080/", "http://c.com:/"]
    assert fit_url_model(
        frame(LABELLED_URL_SCHEMA, [(url, True) for url in urls])
    ).suffix_rates == {"com": 3 / 13}


def test_suffix_rate_lookup_handles_high_cardinality(frame, either_scale):
    urls = [(f"http://a.s{i}/", i % 2 == 0) for i in range(2500)] + [
        ("http://a." + "x" * 70, True)
    ]
    model = UrlModel(
        SUFFIX_RATE_ENSEMBLE,
        fit_url_model(frame(LABELLED_URL_SCHEMA, urls), trees=1, depth=1).suffix_rates,
    )
    predictions = classify_urls(
        frame(LABELLED_URL_SCHEMA, [*urls, ("http://a.unseen/", False), (None, False)]),
        [],
        model,
    ).collect()
    assert (
        sum(row.block_score == row.blocked / 11 for row in predictions)
        == len(predictions)
        == len(urls) + 2
    )
    assert_handles_edge_case_tables(
        frame, lambda df: classify_urls(df, [], model), "url", "s://a.s0/"
    )


@pytest.mark.parametrize(
    ("labels", "verdict"), [([], "allow"), ([False], "allow"), ([True, None], "block")]
)
def test_empty_or_single_class_labels_give_constant_verdict(frame, labels, verdict):
    model = fit_url_model(
        frame(LABELLED_URL_SCHEMA, [("https://a.org/", label) for label in labels])
    )
    assert (
        classify_urls(frame("url string", [("https://b.org/",)]), [], model)
        .first()
        .verdict
        == verdict
    )


def test_training_suffix_rate_excludes_own_host_labels(frame):
    # These URLs are separable only through target leakage: a suffix rate that includes the host's own labels.
    urls = [
        (f"http://a.{first}{second}/{page}", first < second)
        for first, second in permutations("bcdfg", 2)
        for page in "wxyz"
    ]
    model = fit_url_model(frame(LABELLED_URL_SCHEMA, urls), trees=2)
    assert (
        SUFFIX_RATE_ENSEMBLE.sql not in model.trees.sql
        and model.suffix_rates["bc"] > model.suffix_rates["cb"]
    )


def test_starter_model_generalizes_to_held_out_hosts_and_allows_hyphenated_hosts(
    spark, frame
):
    labelled_df = generate_seed_urls(spark).withColumn(
        "held_out", xxhash64(extract_host("url")) % 4 == 0
    )
    model = fit_url_model(labelled_df.filter("NOT held_out"))
    confusion_matrix = Counter(
        values(
            classify_urls(labelled_df.filter("held_out"), [], model),
            "verdict",
            "blocked",
        )
    )
    true_positives = confusion_matrix["block", True]
    error_counts = (confusion_matrix["block", False], confusion_matrix["allow", True])
    assert (
        min(true_positives / (true_positives + count) for count in error_counts) >= 0.97
    )

    # Synthetic URLs, mostly using words outside the generator's vocabulary.
    allowed = [
        "my-city-library.example",
        "st-marys-primary-school.example.org",
        "alphabet.example.com/casino",
    ]
    allowed += [
        "www.roads.example.net",
        "support.example.com/login",
        "ab-cd.example.de/2026/04/report.pdf",
    ]
    blocked = [
        "poker.example.org",
        "xxx.adult.net",
        "supercasino.example.com",
        "k3j9x0q7w2m8z5v1.top",
    ]
    urls = [f"https://{url}" for url in allowed + blocked]
    rows = apply_to_texts(frame, lambda df: classify_urls(df, [], model), urls, "url")
    assert [row.verdict for row in rows] == ["allow"] * len(allowed) + ["block"] * len(
        blocked
    )


def test_handles_edge_case_tables(frame):
    assert_handles_edge_case_tables(
        frame,
        lambda df: classify_urls(df, jobs.CRAWL_RULES, LONG_URL_BLOCKING_MODEL),
        "url",
        "s://com/",
    )


def test_job_matches_reference_rules_and_model_flags_unwanted_hosts(spark, sample_dir):
    def build_expected_row(page):
        host, path = re.search("://([^/?#]*)([^?#]*)", page["url"]).groups()
        host_rules = [
            rule for rule in jobs.CRAWL_RULES if f".{host}".endswith(f".{rule.host}")
        ]
        matching_rules = [rule for rule in host_rules if path.startswith(rule.path)]
        rule = max(
            matching_rules, key=lambda rule: len(rule.host + rule.path), default=None
        )
        is_unwanted = bool(re.search(r"\b(casino|bets|pills|ads|spam|adult)\b", host))
        rule_and_verdict = (
            (rule.host + rule.path, rule.verdict)
            if rule
            else (None, "block" if is_unwanted else "allow")
        )
        return page["page_id"], host, path, *rule_and_verdict, is_unwanted

    verdicts_df = jobs.url_verdicts(spark, sample_dir)
    actual = values(verdicts_df.withColumn("block_score", col("block_score") > 0.5))
    assert actual == sorted(
        map(build_expected_row, read_table_rows(PAGES, sample_dir))
    ) and any(row[-1] for row in actual)
    assert_uses_native_expressions(verdicts_df)
