"""HMAC-based tokenization. Unlike an anonymous key, a token can't be computed from the id alone."""

import hashlib
import hmac
from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import concat, sha2, unhex, upper

# SHA-256's block size, and the inner and outer padding bytes of HMAC (RFC 2104).
_BLOCK_BYTES = 64
_INNER_PAD = 0x36
_OUTER_PAD = 0x5C


def hmac_sha256(spark: SparkSession, secret: bytes) -> Callable[[Column], Column]:
    """Return a function that computes the upper-case hex HMAC-SHA-256 of a string or binary column.

    Uses Spark's built-in ``sha2`` and preserves nulls. The padded keys are passed as a scalar subquery rather than
    as literals, so they don't appear in query plans or event logs.
    """
    key = (
        hashlib.sha256(secret).digest() if len(secret) > _BLOCK_BYTES else secret
    ).ljust(_BLOCK_BYTES, b"\0")
    padded_keys = [
        bytes(byte ^ pad for byte in key) for pad in (_INNER_PAD, _OUTER_PAD)
    ]
    padded_keys_col = spark.createDataFrame(
        [(padded_keys,)], "pads array<binary>"
    ).scalar()

    def compute_hmac(message: Column) -> Column:
        inner_hash = unhex(
            sha2(concat(padded_keys_col[0], message.cast("binary")), 256)
        )
        return upper(sha2(concat(padded_keys_col[1], inner_hash), 256))

    return compute_hmac


@dataclass(frozen=True)
class TokenKey:
    """An HMAC secret of any length, and the key version that identifies its tokens to recipients."""

    version: int
    secret: bytes = field(repr=False)

    @property
    def check_value(self) -> str:
        """Key check value that distinguishes secrets while revealing no more about them than a token does."""
        return hmac.new(self.secret, b"key check", "sha256").hexdigest()[:16]
