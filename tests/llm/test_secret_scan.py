"""Tests for secret scanning. All credentials are synthetic: randomly generated or hand-written."""

import base64
import math
import random
import re
import string
import uuid
from collections import Counter

import pytest

from plantlake.llm import jobs
from plantlake.llm.characters import entropy
from plantlake.llm.inputs import DOCUMENTS
from plantlake.llm.secret_examples import generate_synthetic_findings
from plantlake.llm.secret_scan import (
    SecretModel,
    find_candidates,
    fit_secret_model,
    scan_secrets,
)
from plantlake.llm.trees import Ensemble
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    LONG_TEXT,
    assert_handles_edge_case_tables,
    assert_uses_native_expressions,
    apply_to_texts,
    read_table_rows,
)

ALWAYS_POSITIVE_MODEL = SecretModel(Ensemble("1D"))


def random_string(length, alphabet=string.ascii_letters + string.digits, seed=0):
    return "".join(random.Random(f"{length} {seed}").choices(alphabet, k=length))


def hexadecimal(length, seed=0):
    return random_string(length, "0123456789abcdef", seed)


@pytest.fixture(scope="module")
def starter_model(spark):
    return fit_secret_model(generate_synthetic_findings(spark))


def exact_redaction_rates(frame, model, templates):
    """Return, per template, the fraction of 20 random samples in which only the inserted value is redacted."""

    def make_template_values(seed):
        password = random_string(14, seed=seed)
        login = base64.b64encode(f"admin:{password}".encode()).decode()
        keys = {
            "key": random_string(32, seed=seed),
            "hex": hexadecimal(40, seed),
            "issued": f"acme_{random_string(36, seed=seed)}",
        }
        return keys | {
            "password": password,
            "login": login,
            "letters": random_string(12, string.ascii_lowercase, seed),
        }

    texts = [
        template.format(**make_template_values(seed))
        for template in templates
        for seed in range(20)
    ]
    redacted_counts = Counter(
        row.redacted
        for row in apply_to_texts(frame, lambda df: scan_secrets(df, model), texts)
    )
    return {
        template: redacted_counts[
            template.format(**dict.fromkeys(make_template_values(0), "[SECRET]"))
        ]
        / 20
        for template in templates
    }


def test_redacts_common_credential_formats(frame, starter_model):
    templates = [
        "DB_PASS={password}",
        "SECRET_KEY_BASE_PRODUCTION={hex}",
        "Authorization: Basic {login}",
    ]
    templates += [
        "<password>{password}</password>",
        "curl -u admin:{password} host",
        'password = "{letters}"',
    ]
    rates = exact_redaction_rates(
        frame, starter_model, [*templates, "I pasted {issued} by mistake"]
    )
    assert min(rates.values()) >= 0.95, rates


def test_generalizes_to_unseen_key_names_and_syntax(frame, starter_model):
    secrets = [
        *(
            "PGPASSWORD={password} psql",
            "ENV SMTP_PASS={password}",
            "spring.datasource.password={password}",
        ),
        *(
            "Server=db;Uid=sa;Pwd={password};",
            'const stripeApiKey = "{key}";',
            "X-Vault-Token: {key}",
        ),
        *(
            'conn.setPassword("{password}");',
            "$env:NUGET_APIKEY = '{key}'",
            "<ftpPass>{password}</ftpPass>",
        ),
        *(
            "//registry.test/:_authToken={hex}",
            "wpa_passphrase={letters}",
            "  jwt_secret_previous: {hex}",
        ),
        *(
            "Proxy-Authorization: Basic {login}",
            "amqps://worker:{password}@queue",
            "MASTER_KEY_EU_WEST={key}",
        ),
        *(
            "<add secret='{key}'/>",
            "ldap.bindpw={password}",
            '#define WIFI_PASSWORD "{key}"',
        ),
        *(
            "machine ftp.test login me password {key}",
            "mysqldump --password={password} shop",
        ),
    ]
    non_secrets = [
        *(
            "X-Request-Id: {key}",
            "GIT_COMMIT={hex}",
            "<sha1sum>{hex}</sha1sum>",
            "image@sha256:{hex}",
            "traceId={hex}",
        ),
        *(
            'nonce="{key}"',
            "Merge {hex} into main",
            "boundary={key}",
            'video_name = "{letters}"',
            "ref: {hex}",
        ),
    ]
    rates = exact_redaction_rates(frame, starter_model, secrets + non_secrets)
    recall, false_positive_rate = (
        sum(map(rates.get, templates)) / len(templates)
        for templates in (secrets, non_secrets)
    )
    assert recall >= 0.9 and false_positive_rate <= 0.1, rates


def test_distinguishes_credentials_from_similar_non_secrets(frame, starter_model):
    secrets = [
        ('then token = "{}" follows', hexadecimal(40)),
        ("export SERVICE_API_KEY={}", random_string(32)),
        ('{{"refresh_token": "{}", "expires": 60}}', random_string(48)),
        ("curl -H 'Authorization: Bearer {}' host", random_string(40)),
        ("I pasted {} by mistake", "ghp_" + random_string(36)),
        ("user {} was locked", "AKIA" + random_string(16).upper()),
        ("mysql://root:{}@db.internal/shop", "Tr0ub4dor3xQ"),
        ("db_password = '{}'", "k9#Vq2!mZp7w"),
        (
            "see\n{}\nbelow",
            f"-----BEGIN RSA PRIVATE KEY-----\n{random_string(62)}==\n-----END RSA PRIVATE KEY-----",
        ),
        (
            "{}",
            f"-----BEGIN PGP PRIVATE KEY BLOCK-----\n\n{random_string(64)}\n-----END PGP PRIVATE KEY BLOCK-----",
        ),
        (
            "{}\nand so on",
            f"-----BEGIN EC PRIVATE KEY-----\n{random_string(64)}\n{random_string(64, seed=1)}",
        ),
        ("database:\n  password: {}\n  port: 5432", "k9Vq2mZp7w"),
        ("password = {}", "Tr0ub4dor3xQ"),
        ("my password is {}.", "Tr0ub4dor3xQ"),
        ("login --password {} --verbose", "k9#Vq2!mZp7w"),
        ("'password' => '{}',", "k9#Vq2!mZp7w"),
        ('password   =   "{}"', "k9#Vq2!mZp7w"),
        ("redis://:{}@cache:6379", "Tr0ub4dor3xQ"),
        ("secret_key" + " " * 45 + "= {}", random_string(40)),
    ]
    non_secrets = [
        f"commit {hexadecimal(40)} fixed it",
        f'"sha256": "{hexadecimal(64)}"',
        f"request_id={uuid.UUID(hexadecimal(32))}",
        'api_key = "YOUR_API_KEY_HERE"',
        'token = "xxxxxxxxxxxxxxxxxxxxxxxx"',
        "password=${DATABASE_PASSWORD}",
        "call ConnectionFactoryProvider with src/main/resources/application",
        "the key is internationalization, not Donaudampfschifffahrtsgesellschaft",
        "order 4929174305861127 has shipped",
        '<a href="https://www.example.org/about/team.html">',
        "key = hashlib.sha256(data)",
        "token = arguments[1]",
        "rotate the key: 2026-04-15",
    ]
    texts = [template.format(secret) for template, secret in secrets] + non_secrets
    rows = apply_to_texts(frame, lambda df: scan_secrets(df, starter_model), texts)
    assert all(row.n_candidates for row in rows)
    assert [row.redacted for row in rows] == [
        template.format("[SECRET]") for template, _ in secrets
    ] + non_secrets


def test_redacts_value_when_key_name_is_also_a_candidate(frame, starter_model):
    # Synthetic test credentials.
    secrets = [
        ("AWS_SECRET_ACCESS_KEY={}", random_string(40)),
        ("POSTGRES_PASSWORD={}", random_string(24)),
        ('aws_secret_access_key = "{}"', random_string(40, seed=1)),
        ("run -e MYSQL_ROOT_PASSWORD={} -e MYSQL_DATABASE_NAME=shop", "k9Vq2mZp7w"),
        ('{{"service_client_secret": "{}"}}', hexadecimal(32)),
    ]
    non_secrets = [
        f"RELEASE_ARCHIVE_SHA256={hexadecimal(64)}",
        "POSTGRES_PASSWORD=${DATABASE_PASSWORD}",
    ]
    texts = [template.format(secret) for template, secret in secrets] + non_secrets
    rows = apply_to_texts(frame, lambda df: scan_secrets(df, starter_model), texts)
    assert [row.redacted for row in rows] == [
        template.format("[SECRET]") for template, _ in secrets
    ] + non_secrets


def test_context_matches_source_text_with_many_candidates(frame):
    # Synthetic test keys and passwords.
    parts = [
        random_string(16) + "=",
        random_string(200),
        " ",
        "\n",
        "🙂 é ",
        " " * 70,
        "://:abcdef@",
        "some words " * 20,
    ]
    texts = [random_string(60, parts, seed) for seed in range(30)] + [
        "://:abcdef@" * 50,
        (random_string(16) + "=") * 50,
    ]
    rows = apply_to_texts(frame, find_candidates, texts)
    assert len(rows) > 300
    for row in rows:
        assert (
            row.before
            == re.sub(" +", " ", row.text[: row.start][-160:].split("\n")[-1])[-40:]
        )
        assert row.after == row.text[row.end :][:40].split("\n")[0]


def test_plain_words_after_credential_keyword_are_not_candidates(frame):
    texts = [
        "password: required",
        "The secret is patience.",
        "a token 2026-04-15 was issued",
        "the key: C4",
    ]
    assert apply_to_texts(frame, find_candidates, texts) == []


def test_entropy_counts_code_points_for_any_length_and_alphabet(frame):
    ideographs = random_string(
        300_000, [chr(0x4E00 + offset) for offset in range(5000)]
    )
    texts = ["", "aaaa", "🙂🙂🙃\n", *EDGE_CASE_TEXTS, ideographs, "z" * 300_000 + "y"]
    for row in apply_to_texts(
        frame, lambda df: df.withColumn("bits", entropy(df["text"])), texts
    ):
        probabilities = [count / len(row.text) for count in Counter(row.text).values()]
        assert row.bits == pytest.approx(-sum(p * math.log2(p) for p in probabilities))


def test_offsets_are_code_points_and_long_texts_are_fully_scanned(frame):
    keys = [random_string(20, seed=seed) for seed in range(300)]
    texts = ["🙂 é ".join(keys), f"{keys[0]} {LONG_TEXT} {keys[0]}"]
    many_keys_row, long_text_row = apply_to_texts(
        frame, lambda df: scan_secrets(df, ALWAYS_POSITIVE_MODEL, marker="*"), texts
    )
    assert [
        many_keys_row.text[secret.start : secret.end]
        for secret in many_keys_row.secrets
    ] == keys
    assert (
        many_keys_row.redacted == "🙂 é ".join("*" * len(keys))
        and long_text_row.redacted == f"* {LONG_TEXT} *"
    )


def test_texts_without_secrets_are_unchanged_and_tied_vote_is_negative(frame):
    texts = [None, "", *EDGE_CASE_TEXTS, f'key="{random_string(30)}"']
    rows = apply_to_texts(
        frame, lambda df: scan_secrets(df, SecretModel(Ensemble("0.5D"))), texts
    )
    assert [(row.redacted, row.secrets) for row in rows] == [
        (text, []) for text in texts
    ]
    assert [row.n_candidates for row in (rows[0], rows[1], rows[-1])] == [0, 0, 1]


def test_model_learns_path_feature_from_reviewed_findings(frame):
    paths = ["deploy/.env", "tests/fixtures.py", None]
    records = [(i, f"token={hexadecimal(32, i)}", paths[i % 3]) for i in range(240)]
    files_df = frame("n int, text string, path string", records)
    reviewed_df = find_candidates(files_df.filter("n < 180")).selectExpr(
        "*", "n % 3 != 1 AS is_secret"
    )
    held_out = scan_secrets(
        files_df.filter("n >= 180"), fit_secret_model(reviewed_df, depth=4), path="path"
    ).collect()
    assert [len(row.secrets) for row in held_out] == [
        row.path != paths[1] for row in held_out
    ]


def test_handles_edge_case_tables(frame):
    length_model = SecretModel(Ensemble("x[0] / 30"))
    assert_handles_edge_case_tables(
        frame, lambda df: scan_secrets(df, length_model), value=f"a {random_string(20)}"
    )


def test_job_finds_all_assigned_tokens_without_false_positives(spark, sample_dir):
    token_pattern = re.compile('(?<=token = ")[0-9a-f]{40}', re.IGNORECASE)
    documents = read_table_rows(DOCUMENTS, sample_dir)
    expected = {
        row["doc_id"]: [match.span() for match in token_pattern.finditer(row["text"])]
        for row in documents
    }
    findings_df = jobs.secret_findings(spark, sample_dir)
    rows = findings_df.collect()
    assert {
        row.doc_id: [secret[:2] for secret in row.secrets] for row in rows
    } == expected
    assert (
        sum(row.n_candidates for row in rows)
        > 2 * sum(row.n_secrets for row in rows)
        > 0
    )
    assert_uses_native_expressions(findings_df)
