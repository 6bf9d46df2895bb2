"""URL-based allow/block filtering of pages.

Explicit rules take precedence. All other URLs are scored by gradient-boosted trees over lexical features,
which generalise from labelled sites to unlisted ones. Everything runs as Spark SQL expressions. Pages are
shuffled only if the table of block rates per host suffix is too large to broadcast.
"""

import json
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from typing import Literal

from pyspark.ml.classification import GBTClassifier
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    count,
    count_if,
    from_json,
    length,
    lit,
    pmod,
    regexp_count,
    regexp_extract,
    regexp_replace,
    struct,
    substring_index,
    when,
    xxhash64,
)

from plantlake.functions.logic import case_when
from plantlake.llm.characters import entropy, match_ratio
from plantlake.llm.columns import let, text_or_empty, unique_column_name, expand_struct
from plantlake.llm.trees import (
    Ensemble,
    build_feature_array,
    fit_ensemble,
    sample_training_rows,
)
from plantlake.llm.urls import extract_host, extract_path, extract_query
from plantlake.llm.word_weights import WordWeights, fit_word_weights, extract_words
from plantlake.operators.joins import join_lookup
from plantlake.sources.checkpoints import materialize

# Smooth each suffix's block rate with this many extra allowed URLs, so that rare and unseen suffixes get
# similar rates.
_PRIOR_URL_COUNT = 10
_NUM_FOLDS = 5
# "supercasino" should match "casino", but "alphabet" and "roads" must not match "bet" and "ads".
_MIN_WORD_SUFFIX_LENGTH = 5
# Inline up to this many rates in the query plan. Larger sets are joined as a table, with the same result.
_MAX_INLINE_RATES = 2000

SuffixRates = Mapping[str, float] | DataFrame


@dataclass(frozen=True)
class UrlRule:
    """An allow/block rule for URLs on a lowercase host or its subdomains whose path starts with ``path``."""

    verdict: Literal["allow", "block"]
    host: str
    path: str = "/"


@dataclass(frozen=True)
class UrlModel:
    """Gradient-boosted trees over ``build_url_features``, with block rates per suffix and host word weights.

    The rates are a mapping or, if there are many, a DataFrame with ``suffix`` and ``rate`` columns.
    """

    trees: Ensemble
    suffix_rates: SuffixRates = field(default_factory=dict)
    host_words: WordWeights = WordWeights()


def _extract_suffix(host: Column) -> Column:
    return substring_index(regexp_replace(host, ":[0-9]*$", ""), ".", -1)


def _extract_host_words(host: Column) -> Column:
    return extract_words(regexp_replace(host, r"\.[^.]*+$", ""))


def _with_suffix_rate(
    df: DataFrame, url_col: str, rates: SuffixRates
) -> tuple[DataFrame, Column]:
    """Return a DataFrame and its suffix block rate expression. Joining a rate table appends one column."""
    suffix = _extract_suffix(extract_host(url_col))
    if isinstance(rates, Mapping):
        return df, from_json(lit(json.dumps(rates)), "map<string, double>")[suffix]
    join_key = unique_column_name(df, "suffix")
    rate_col = unique_column_name(df, "rate")
    lookup_df = rates.select(col("suffix").alias(join_key), col("rate").alias(rate_col))
    return join_lookup(df.withColumn(join_key, suffix), lookup_df, join_key).drop(
        join_key
    ), col(rate_col)


def build_url_features(
    url: Column, suffix_rate: Column, host_word_weights: WordWeights
) -> Column:
    """Build the feature array for a non-null URL: lexical features, suffix block rate and host word weights."""

    def build_features(parts: Column) -> Column:
        full_url, host, path, query = (parts[i] for i in range(4))
        suffix = _extract_suffix(host)
        features = {
            "length": length(full_url),
            "host_length": length(host),
            "path_length": length(path),
            "host_depth": regexp_count(host, lit(r"\.")),
            "path_depth": regexp_count(path, lit("/[^/]")),
            "digit_ratio": match_ratio(full_url, "[0-9]"),
            "host_digit_ratio": match_ratio(host, "[0-9]"),
            "host_vowel_ratio": match_ratio(host, "[aeiou]"),
            "host_hyphens": regexp_count(host, lit("-")),
            "entropy": entropy(full_url),
            "host_entropy": entropy(host),
            "parameters": regexp_count(query, lit("[^&]+")),
            "tracking_parameters": regexp_count(
                query, lit(r"(^|&)(utm_\w+|ref|aff|gclid|fbclid)=")
            ),
            "query_length": length(query),
            "suffix_length": length(suffix),
            "suffix_block_rate": suffix_rate,
            "suffix_digit_ratio": match_ratio(suffix, "[0-9]"),
            "domain_length": length(substring_index(host, ".", -2)),
            "extension_length": length(regexp_extract(path, r"\.(\w{1,8})$", 1)),
        }
        return concat(
            build_feature_array(features),
            host_word_weights.features(
                _extract_host_words(host), _MIN_WORD_SUFFIX_LENGTH
            ),
        )

    return let(
        array(url, extract_host(url), extract_path(url), extract_query(url)),
        build_features,
    )


def _with_out_of_fold_rates(examples_df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the examples with an out-of-fold suffix ``rate`` (folds are split by host), and the overall rates."""
    host = extract_host("url")
    folds_df = examples_df.withColumns(
        {"suffix": _extract_suffix(host), "fold": pmod(xxhash64(host), lit(_NUM_FOLDS))}
    )
    counts_df = folds_df.groupBy("suffix", "fold").agg(
        count_if("blocked").alias("hits"), count("*").alias("urls")
    )
    totals = {
        f"all_{name}": F.sum(name).over(Window.partitionBy("suffix"))
        for name in ("hits", "urls")
    }
    counts_df = materialize(counts_df.withColumns(totals))
    out_of_fold_df = counts_df.selectExpr(
        "suffix",
        "fold",
        f"(all_hits - hits) / (all_urls - urls + {_PRIOR_URL_COUNT}) AS rate",
    )
    overall_df = counts_df.selectExpr(
        "suffix", f"all_hits / (all_urls + {_PRIOR_URL_COUNT}) AS rate"
    ).distinct()
    return join_lookup(folds_df, out_of_fold_df, ["suffix", "fold"]), materialize(
        overall_df
    )


def fit_url_model(
    labelled_df: DataFrame,
    max_rows: int = 50_000,
    max_words: int = 2000,
    trees: int = 16,
    depth: int = 4,
    learning_rate: float = 0.3,
) -> UrlModel:
    """Fit boosted trees on at most ``max_rows`` distinct pairs of ``url`` and boolean ``blocked``, ignoring nulls.

    Block rates are computed for every suffix, with the port stripped, from all labelled rows. Training uses
    out-of-fold rates that exclude a URL's own host, which avoids target leakage and reflects unseen hosts.
    Weights are fitted for the ``max_words`` most frequent host words in the sample, counting each host once.
    """
    estimator = GBTClassifier(
        maxIter=trees,
        maxDepth=depth,
        stepSize=learning_rate,
        checkpointInterval=-1,
        seed=0,
    )
    examples_df, rates_df = _with_out_of_fold_rates(
        labelled_df.select("url", "blocked").dropna()
    )
    sample_df = materialize(sample_training_rows(examples_df, "blocked", max_rows))
    hosts_df = sample_df.select(extract_host("url").alias("host"), "blocked").distinct()
    word_weights = fit_word_weights(
        hosts_df, _extract_host_words(col("host")), "blocked", max_words
    )
    ensemble = fit_ensemble(
        estimator,
        sample_df,
        build_url_features(col("url"), col("rate"), word_weights),
        "blocked",
        max_rows,
    )
    return UrlModel(
        ensemble,
        dict(rates_df.collect()) if rates_df.count() <= _MAX_INLINE_RATES else rates_df,
        word_weights,
    )


def classify_urls(
    pages_df: DataFrame,
    rules: Sequence[UrlRule],
    model: UrlModel,
    threshold: float = 0.5,
    url_col: str = "url",
) -> DataFrame:
    """Add ``host``, ``path``, the matching ``rule``, the ``verdict`` and the model's ``block_score``.

    The longest matching rule (host plus path) takes precedence; ties go to the longer host, then to block. If no
    rule matches, a score above ``threshold`` blocks the URL. Null is treated as an empty URL, which matches no
    rule, and long URLs are not truncated. Rules are inlined in the query plan, which scales to a few thousand.
    """
    rules_by_precedence = sorted(
        rules,
        key=lambda rule: (len(rule.host + rule.path), len(rule.host), rule.verdict),
    )[::-1]

    def classify_page(page: Column) -> Column:
        def matches_rule(rule: UrlRule) -> Column:
            return concat(lit("."), page["host"]).endswith(f".{rule.host}") & page[
                "path"
            ].startswith(rule.path)

        rule_and_verdict = case_when(
            (
                (matches_rule(rule), lit([rule.host + rule.path, rule.verdict]))
                for rule in rules_by_precedence
            ),
            array(
                lit(None), when(page["score"] > threshold, "block").otherwise("allow")
            ),
        )
        return struct(
            page["host"].alias("host"),
            page["path"].alias("path"),
            rule_and_verdict[0].alias("rule"),
            rule_and_verdict[1].alias("verdict"),
            page["score"].alias("block_score"),
        )

    with_rate_df, suffix_rate = _with_suffix_rate(pages_df, url_col, model.suffix_rates)
    score = model.trees.score(
        build_url_features(text_or_empty(url_col), suffix_rate, model.host_words)
    )
    page = struct(
        extract_host(url_col).alias("host"),
        extract_path(url_col).alias("path"),
        score.alias("score"),
    )
    return expand_struct(with_rate_df, let(page, classify_page)).drop(
        *with_rate_df.columns[len(pages_df.columns) :]
    )
