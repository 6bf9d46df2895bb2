"""Tokenized map points and sessions, to prevent re-identification by recipients who know IDs or card numbers."""

import logging
from collections.abc import Sequence
from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import concat, count, lit

from plantlake.config import AS_OF
from plantlake.functions.identity import to_integer_key
from plantlake.functions.tokens import TokenKey, hmac_sha256
from plantlake.plans.badges.paths import MAP_POINT_TABLE, build_map_points
from plantlake.plans.badges.sessions import SESSION_TABLE, build_sessions
from plantlake.plans.badges.swipes import EMPLOYEE_KEY
from plantlake.sources.checkpoints import materialize
from plantlake.sources.loads import require_same_settings
from plantlake.sources.tables import DOOR_LOCATIONS, SWIPES
from plantlake.sources.warehouse import Warehouse

logger = logging.getLogger(__name__)

# For demos only. These secrets are public, so they provide no protection.
DEMO_TOKEN_KEYS = (TokenKey(1, b"trial-secret-one"), TokenKey(2, b"trial-secret-two"))


def tokenize_identifiers(df: DataFrame, key: TokenKey) -> DataFrame:
    """Replace a badge table's employee key and, if present, its card number and path ID with HMAC-based tokens."""
    tokenize = hmac_sha256(df.sparkSession, key.secret)
    df = df.withColumn(EMPLOYEE_KEY, tokenize(concat(lit("person:"), EMPLOYEE_KEY)))
    if "card_number" in df.columns:
        df = df.withColumn("card_number", tokenize(concat(lit("card:"), "card_number")))
    if "path_id" in df.columns:
        df = df.withColumn("path_id", to_integer_key(EMPLOYEE_KEY))
    return df.withColumnsRenamed(
        {EMPLOYEE_KEY: "person_token", "card_number": "card_token"}
    )


def publish_release(
    key: TokenKey, root: str, points: DataFrame, sessions: DataFrame
) -> Warehouse:
    """Publish both products together in ``<root>/key_version_<n>``. A version is never reused for another secret."""
    release = Warehouse(points.sparkSession, f"{root}/key_version_{key.version}")
    key_fingerprint = f"the key {key.check_value}"
    require_same_settings(release, "key", key_fingerprint)
    points = tokenize_identifiers(points, key)
    sessions = tokenize_identifiers(sessions, key)
    # Re-sort by token, since the original row order would leak the rank of each unkeyed hash.
    with release.change() as txn:
        txn.replace(
            MAP_POINT_TABLE,
            points.orderBy("person_token", "card_token", "point_sequence"),
        )
        txn.replace(SESSION_TABLE, sessions.orderBy("person_token", "session_number"))
        txn.record("key", key_fingerprint)
    return release


def summarize_release_by_person(release: Warehouse) -> DataFrame:
    """Return the session, map point and card counts and the minimum card token for each person token in a release."""
    sessions = release.read(SESSION_TABLE).select("person_token", "session_number")
    points = release.read(MAP_POINT_TABLE).select(
        "person_token", "point_sequence", "card_token"
    )
    return (
        sessions.unionByName(points, allowMissingColumns=True)
        .groupBy("person_token", "card_token")
        .agg(
            count("session_number").alias("sessions"),
            count("point_sequence").alias("points"),
        )
        .groupBy("person_token")
        .agg(
            F.sum("sessions").alias("session_count"),
            F.sum("points").alias("point_count"),
            count("card_token").alias("card_count"),
            F.min("card_token").alias("min_card_token"),
        )
    )


def badge_keyed_release(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    as_of: datetime = AS_OF,
    keys: Sequence[TokenKey] = DEMO_TOKEN_KEYS,
) -> DataFrame:
    """Publish HMAC-tokenized map points and sessions for each key, and return row counts per person token.

    Within a key version, a person has the same token in both tables. To rotate the secret, rerun with a new
    version: all tokens change, but the counts stay the same.
    """
    if set(keys) & set(DEMO_TOKEN_KEYS):
        logger.warning(
            "the trial secrets are public; pass a key of your own for a real release"
        )
    swipes = SWIPES.read(spark, input_dir)
    root = Warehouse(spark, output_dir).root
    points = build_map_points(swipes, DOOR_LOCATIONS.read(spark, input_dir), as_of)
    sessions = materialize(build_sessions(swipes, as_of))
    releases = {
        key.version: publish_release(key, root, points, sessions) for key in keys
    }
    summaries = [
        summarize_release_by_person(release).select(
            lit(version).alias("key_version"), "*"
        )
        for version, release in releases.items()
    ]
    return reduce(DataFrame.union, summaries)
