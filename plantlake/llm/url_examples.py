"""Synthetic labelled URLs for bootstrapping the URL filter until manually reviewed URLs are available.

URLs follow common naming patterns of benign and unwanted sites. Any resemblance to a real site is coincidental.
Hyphens, subdomains, digits and tracking parameters occur in both classes, so none of them alone gets a URL blocked.
"""

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    concat,
    concat_ws,
    format_string,
    lit,
    replace,
    when,
)

from plantlake.llm.draws import (
    SYLLABLES,
    with_round_robin_columns,
    random_column_choice,
    random_concat,
    number,
    random_choice,
)

# Hostname keywords that indicate a gambling, adult, pill-selling, spam or advertising site.
_BLOCKED_WORDS = """casino poker slots jackpot roulette bet bets betting lottery adult porn xxx escort pills viagra
    payday warez spam ads adserver tracker""".split()
_BENIGN_WORDS = """my the city library news garden paper river music school travel recipe history museum club health
    daily open local tech shop home farm best top online world free cheap win track photo science book team art x
    example market radio sport family green studio""".split()
_PHISHING_WORDS = (
    "secure login account verify update signin support billing confirm".split()
)
_TRACKING_PARAMS = "aff subid clickid campaign zone offer pid cid redirect".split()
_COMMON_SUFFIXES = (
    "com com com com org org net net edu gov de fr es co.uk io info example".split()
)
_SUSPICIOUS_SUFFIXES = "xyz top click icu buzz".split()
_SUBDOMAINS = ["", "", "", "www.", "www.", "m.", "blog.", "en.", "docs.", "cdn2."]
_URL_ENDINGS = [
    "",
    "",
    "/",
    ".html",
    ".php?id=7",
    "?page=2",
    "?page=3&sort=new",
    "?utm_source=mail",
    "?ref=home",
    "#top",
]


def _generate_host(name: Column, suffix: Column) -> Column:
    joined_name = replace(name, lit(" "), random_choice("glue", ["-", "-", "."]))
    numbered_name = concat(
        joined_name, random_choice("number", [""] * 9 + ["24", "365", "2026"])
    )
    platform = random_column_choice(
        "platform", "", "", concat(random_choice("provider", _BENIGN_WORDS), lit("."))
    )
    return concat(
        random_choice("subdomain", _SUBDOMAINS),
        numbered_name,
        lit("."),
        platform,
        suffix,
    )


def generate_seed_urls(spark: SparkSession, n_rows: int = 8000) -> DataFrame:
    """Generate ``n_rows`` deterministic rows with ``url`` and ``blocked`` columns."""
    common_tld = random_choice("suffix", _COMMON_SUFFIXES)
    suspicious_tld = random_choice("suffix", _SUSPICIOUS_SUFFIXES)
    low_risk_tld, high_risk_tld = (
        when(number("price", odds) == 0, suspicious_tld).otherwise(common_tld)
        for odds in (30, 3)
    )
    benign_name = random_concat(_BENIGN_WORDS, 1, 3, " ")
    blocked_word = random_choice("topic", _BLOCKED_WORDS)
    pseudoword = random_concat(
        SYLLABLES + "th st n r s t nd tion ing er ly".split() * 4, 2, 5
    )
    blocked_name = random_column_choice(
        "order",
        blocked_word,
        concat_ws(" ", benign_name, blocked_word),
        concat_ws(" ", blocked_word, pseudoword),
    )
    benign_host = _generate_host(
        random_column_choice(
            "name",
            benign_name,
            benign_name,
            replace(benign_name, lit(" ")),
            pseudoword,
            pseudoword,
        ),
        low_risk_tld,
    )
    path_segments = random_concat(
        [*_BENIGN_WORDS, *"en de fr es 2026".split() * 4], 1, 3, "/", "folders"
    )
    nested_path = format_string(
        "/%s/%d%s",
        path_segments,
        number("page", 5000),
        random_choice("ending", _URL_ENDINGS),
    )
    page_path = when(number("depth", 3) > 0, nested_path).otherwise(
        random_choice("home", ["", "/", "/about"])
    )
    random_host = concat_ws(
        ".",
        random_concat(string.ascii_lowercase + string.digits * 2, 12, 28),
        high_risk_tld,
    )
    ip_address = random_concat([str(octet) for octet in range(1, 255, 3)], 4, 4, ".")
    tracking_path = concat(
        lit("/go?"),
        random_concat(
            [f"{param}={len(param) * 7919}" for param in _TRACKING_PARAMS], 4, 8, "&"
        ),
    )

    url_templates = [
        *[(False, col("ordinary"), col("page"))] * 7,
        (
            False,
            _generate_host(
                concat_ws(" ", random_choice("service", _PHISHING_WORDS), benign_name),
                common_tld,
            ),
            col("page"),
        ),
        *[(True, col("themed"), col("page"))] * 4,
        (True, random_host, col("page")),
        (
            True,
            ip_address,
            concat(
                lit("/"), pseudoword, random_choice("file", [".exe", ".apk", ".sh"])
            ),
        ),
        (
            True,
            _generate_host(random_concat(_PHISHING_WORDS, 3, 5, " "), high_risk_tld),
            col("page"),
        ),
        (True, col("ordinary"), tracking_path),
    ]
    url_components = {
        "ordinary": benign_host,
        "themed": _generate_host(blocked_name, high_risk_tld),
        "page": page_path,
    }
    urls_df = with_round_robin_columns(
        spark.range(n_rows, numPartitions=1).withColumns(url_components),
        ("blocked", "host", "rest"),
        url_templates,
    )
    return urls_df.select(
        concat(random_choice("scheme", ["http://", "https://"]), "host", "rest").alias(
            "url"
        ),
        "blocked",
    )
