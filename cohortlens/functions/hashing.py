"""Deterministic identifiers and buckets from SHA-256, all JVM-side."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def sha256_hex(text: Column) -> Column:
    return F.sha2(text.cast("string"), 256)


def prefixed_hash(prefix: str, text: Column, hex_digits: int = 32) -> Column:
    """``prefix`` followed by the first ``hex_digits`` lowercase hex of SHA-256(text)."""
    return F.concat(F.lit(prefix), F.substring(sha256_hex(text), 1, hex_digits))


def document_id(respondent_id: Column, salt: str = "survey") -> Column:
    """Pseudonymous document id: ``submission_`` + 32 hex of SHA-256(``salt:id``)."""
    return prefixed_hash("submission_", F.concat_ws(":", F.lit(salt), respondent_id))


def version_event_id(doc_id: Column, version: Column | int = 1) -> Column:
    """Event id of a document version: ``evt_`` + 32 hex of SHA-256(``document_id:version``)."""
    v = F.lit(version) if isinstance(version, int) else version
    return prefixed_hash("evt_", F.concat_ws(":", doc_id, v.cast("string")))


def stable_bucket(identifier: Column, seed: str | int = 42, purpose: str = "school", n: int = 4) -> Column:
    """First 8 hex of SHA-256(``seed:purpose:id``) read as an integer, modulo ``n``."""
    digest = sha256_hex(F.concat_ws(":", F.lit(str(seed)), F.lit(purpose), identifier))
    value = F.conv(F.substring(digest, 1, 8), 16, 10).cast("long")
    return F.pmod(value, F.lit(n).cast("long"))
