"""Test HMAC tokenization and the tokenized data release. All secrets are dummy values or published test vectors."""

import hmac

import pytest
from pyspark.sql.functions import col, lit

from plantlake.cli import main
from plantlake.functions.tokens import TokenKey, hmac_sha256
from plantlake.plans.badges import badge_keyed_release
from plantlake.sources.tables import SWIPES
from plantlake.sources.warehouse import Warehouse
from tests.support import assert_text_not_stored, at, key_of, values

# Test cases 1, 2 and 6 of RFC 4231: key, message and HMAC-SHA-256.
HMAC_TEST_VECTORS = [
    (
        b"\x0b" * 20,
        "Hi There",
        "b0344c61d8db38535ca8afceaf0bf12b881dc200c9833da726e9376c2e32cff7",
    ),
    (
        b"Jefe",
        "what do ya want for nothing?",
        "5bdcc146bf60754e6a042426089575c75a003f089d2739839dec58b964ec3843",
    ),
    (
        b"\xaa" * 131,
        "Test Using Larger Than Block-Size Key - Hash Key First",
        "60e431591ee0b67f0d8a26aacbf5b77f8e0bc6213728c5140546040f0ee37f54",
    ),
]


def compute_hmac_token(secret, message):
    return hmac.new(secret, message.encode(), "sha256").hexdigest().upper()


def test_hmac_matches_rfc_4231_test_vectors(spark):
    result_df = spark.range(1).select(
        *(
            hmac_sha256(spark, key)(lit(message))
            for key, message, _ in HMAC_TEST_VECTORS
        )
    )
    assert list(result_df.first()) == [
        digest.upper() for _, _, digest in HMAC_TEST_VECTORS
    ]


@pytest.mark.parametrize("length", [0, 64, 65])
def test_hmac_matches_stdlib_and_query_plans_do_not_leak_padded_key(
    spark, frame, length
):
    secret = b"k" * length
    messages = ["", " é🙂\0", "x" * 1000]
    result_df = frame("text string", zip([None, *messages])).withColumn(
        "token", hmac_sha256(spark, secret)(col("text"))
    )
    assert dict(result_df.collect()) == {None: None} | {
        message: compute_hmac_token(secret, message) for message in messages
    }
    query_plans = result_df._jdf.queryExecution().toString().upper()
    assert not [pad for pad in ("36", "5C", "5D", "37") if pad * 8 in query_plans]


def test_key_rotation_changes_tokens_preserves_counts_and_stores_no_pii(
    spark, inputs, output_dir, tmp_path
):
    cards = ("CARD-7", "card-7 ", None)
    swipes = [
        (at(f"2026-04-14 0{hour}:00"), card, "S-GATE", " person-1")
        for card in cards
        for hour in (7, 8)
    ]
    input_dir = inputs({SWIPES: swipes})
    keys = [TokenKey(3, b"made-up old"), TokenKey(4, "made-up néw".encode() * 9)]
    summary_rows = values(badge_keyed_release(spark, input_dir, output_dir, keys=keys))
    for row, (version, secret) in zip(
        summary_rows, ((key.version, key.secret) for key in keys), strict=True
    ):
        person_token = compute_hmac_token(secret, f"person:{key_of('PERSON-1')}")
        card_token = min(compute_hmac_token(secret, f"card:{c}") for c in cards[:2])
        assert row == (version, person_token, 1, 6, 2, card_token)
        points_df = Warehouse(spark, f"{output_dir}/key_version_{version}").read(
            "badge_map_point"
        )
        assert set(values(points_df, "path_id", "person_token")) == {
            (int(person_token[:8], 16) % 2**31, person_token)
        }
    for sensitive_value in ("person-1", key_of("PERSON-1")[:8], "CARD-7", "made-up"):
        assert_text_not_stored(output_dir, sensitive_value)

    cli_args = [
        "run",
        "badge_keyed_release",
        "--input",
        input_dir,
        "--output",
        output_dir,
        "--key-version",
        "3",
    ]
    with pytest.raises(SystemExit):
        main(cli_args)
    (tmp_path / "secret").write_bytes(b"made-up other")
    with pytest.raises(ValueError, match="was built with the key"):
        main([*cli_args, "--secret-file", str(tmp_path / "secret")])
