"""Copies of the tables that can be shown outside, with aliases for people, cities and ids.

Aliases are computed from a secret kept in a small table of its own, so the
same secret gives the same aliases again, and nobody without it can test a
guess by computing its alias. The secret is read as a scalar subquery: it
appears in no plan, no event log and no copy.

* Texts become 32 hex digits of a keyed SHA-256 hash. Two texts sharing them is
  as unlikely as a hash collision.
* Ids become other ids by a keyed permutation (a Feistel network over the 63
  bits below the sign), so different ids can't share an alias, and ids that
  aren't negative stay so.

Each column has aliases of its own: a first name that is also a last name gets
two. Hashing takes most of the time. Providers are few and stand on most rows, so
their aliases can be computed once and looked up; all else works on single rows.
Weeks and figures stay as they are; whoever knows a provider's exact figures
can still find them in a copy.
"""

from __future__ import annotations

import secrets

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

TEXTS = ["full_name", "first_name", "last_name", "reporting_city"]
IDS = ["doctor_id", "subscriber_id", "booking_id", "view_id"]
USER_ID = "doctor_user_id"
#: Feistel rounds; an even number, so that both halves end where they began.
ROUNDS = 6
#: Parts of the lookup of providers' aliases, which is read once per table.
LOOKUP_PARTS = 16
_LOW, _HIGH = (1 << 32) - 1, (1 << 31) - 1
_SECRET = "_alias_secret"
_KNOWN = "_known_alias"


def alias_secret(spark: SparkSession, path: str) -> DataFrame:
    """The secret kept at ``path``, made at random if there is none yet."""
    fresh = spark.createDataFrame([(secrets.token_hex(32),)], "secret string")
    fresh.coalesce(1).write.mode("ignore").parquet(path)
    return spark.read.parquet(path)


def text_alias(secret: Column, column: str) -> Column:
    """The alias of a text; NULL stays NULL."""
    return F.substring(F.sha2(F.concat(secret, F.lit(f":{column}:"), F.sha2(column, 256)), 256), 1, 32)


def _with_id_aliases(keyed: DataFrame, ids: list[str]) -> DataFrame:
    """``keyed`` with aliases in its columns ``ids``; NULL stays NULL.

    Each round is a step on plain columns, which Spark compiles; functions over arrays are interpreted.
    """
    mixed = keyed.withColumns(
        {f"_left_{c}": F.shiftright(c, 32).bitwiseAND(F.lit(_HIGH)) for c in ids}
        | {f"_right_{c}": F.col(c).bitwiseAND(F.lit(_LOW)) for c in ids})
    for i in range(ROUNDS):
        halves = {}
        for c in ids:
            left, right = F.col(f"_left_{c}"), F.col(f"_right_{c}")
            digest = F.sha2(F.concat(F.col(_SECRET), F.lit(f":{c}:{i}:"), right.cast("string")), 256)
            bits = F.conv(F.substring(digest, 1, 8), 16, 10).cast("long").bitwiseAND(F.lit(_LOW if i % 2 else _HIGH))
            halves |= {f"_left_{c}": right, f"_right_{c}": left.bitwiseXOR(bits)}
        mixed = mixed.withColumns(halves)
    return mixed.withColumns({
        c: F.shiftleft(f"_left_{c}", 32).bitwiseOR(F.col(f"_right_{c}")).bitwiseOR(F.col(c).bitwiseAND(F.lit(-(1 << 63))))
        for c in ids
    })


def provider_aliases(roster: DataFrame, secret: DataFrame) -> DataFrame:
    """One row per doctor id of ``roster`` with its alias, for :func:`with_aliases`."""
    listed = roster.select("doctor_id", F.col("doctor_id").alias(_KNOWN)).distinct().coalesce(LOOKUP_PARTS)
    return with_aliases(listed, secret).select(F.col(_KNOWN).alias("doctor_id"), F.col("doctor_id").alias(_KNOWN))


def with_aliases(table: DataFrame, secret: DataFrame, providers: DataFrame | None = None) -> DataFrame:
    """``table`` row for row, with aliases in every column that names a person, a city or an id.

    A typed user id gets the alias of its row's doctor between its old first and last letter.
    ``providers`` holds aliases from :func:`provider_aliases`. They are looked up instead of
    computed on every row; other doctors' aliases are computed.
    """
    keyed = table.withColumn(_SECRET, secret.select("secret").scalar())
    look_up = providers is not None and "doctor_id" in table.columns
    if look_up:
        # Without an id there is nothing to hash.
        keyed = keyed.join(providers, "doctor_id", "left").withColumn(
            "doctor_id", F.when(F.col(_KNOWN).isNull(), F.col("doctor_id")))
    aliased = _with_id_aliases(keyed, [c for c in IDS if c in table.columns])
    if look_up:
        aliased = aliased.withColumn("doctor_id", F.coalesce(_KNOWN, "doctor_id"))
    aliased = aliased.withColumns({c: text_alias(F.col(_SECRET), c) for c in TEXTS if c in table.columns})
    if USER_ID in table.columns:
        first, last = F.substring(USER_ID, 1, 1), F.substring(USER_ID, -1, 1)
        aliased = aliased.withColumn(USER_ID, F.concat(first, F.col("doctor_id").cast("string"), last))
    return aliased.select(*table.columns)
