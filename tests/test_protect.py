"""Column encryption: exact round trips, Fernet compatibility and failure modes."""

import base64
import hashlib
import hmac
import os

import pytest
from pyspark.sql import functions as F

from basketlake.functions.fernet import InvalidKey
from basketlake.operators import protect

# Published Fernet specification test vector (key, token, message).
SPEC_KEY = "cw_0x689RpI-jtRR7oE8h_eQsKImvJapLeSbXpwF4e4="
SPEC_TOKEN = (
    "gAAAAAAdwJ6wAAECAwQFBgcICQoLDA0ODy021cpGVWKZ_eEwCGM4BLLF_5CV9dOPmrhuVUPgJobwOz7JcbmrR64jVmpU4IwqDA=="
)


def new_key():
    return base64.urlsafe_b64encode(os.urandom(32)).decode()


@pytest.fixture
def people(spark):
    # Made-up personal data for the test, with odd values: accents, empty, NULL, long, repeats.
    rows = [
        (1, "ana@example.com", "maçã", "bronze"),
        (2, "", None, "prata"),
        (3, None, " 007 ", "ouro"),
        (4, "x" * 200, "ação", "bronze"),
        (4, "x" * 200, "ação", "bronze"),
    ]
    return spark.createDataFrame(rows, "id long, email string, note string, segment string")


def test_round_trip_is_exact(spark, people):
    key = new_key()
    sealed = protect.encrypt_columns(people, key, ["email", "note"])
    back = protect.decrypt_columns(sealed, key, ["email", "note"])
    assert sorted(back.collect()) == sorted(people.collect())


def test_tokens_are_fernet_signed_single_line_and_random(spark, people):
    key = new_key()
    raw_key = base64.urlsafe_b64decode(key)
    rows = protect.encrypt_columns(people, key, ["email"]).collect()
    tokens = [r.email for r in rows if r.email is not None]
    assert len(set(tokens)) == len(tokens)
    for t in tokens:
        assert "\n" not in t and "\r" not in t
        body = base64.urlsafe_b64decode(t)
        assert body[0] == 0x80
        assert hmac.compare_digest(hmac.new(raw_key[:16], body[:-32], hashlib.sha256).digest(), body[-32:])
    assert [r.email for r in rows if r.id == 3] == [None]


def test_decrypts_the_specification_vector(spark):
    df = spark.createDataFrame([(SPEC_TOKEN,)], "t string")
    assert protect.decrypt_columns(df, SPEC_KEY, ["t"]).collect()[0].t == "hello"


def test_wrong_key_or_damaged_token_fails(spark, people):
    key = new_key()
    sealed = protect.encrypt_columns(people, key, ["email"])
    with pytest.raises(Exception, match="invalid token"):
        protect.decrypt_columns(sealed, new_key(), ["email"]).collect()
    damaged = sealed.withColumn("email", F.concat(F.substring("email", 1, 20), F.lit("AAAA"), F.substring("email", 25, 1000)))
    with pytest.raises(Exception, match="invalid token"):
        protect.decrypt_columns(damaged, key, ["email"]).collect()


@pytest.mark.parametrize("bad", [None, "", "not base64 !!", base64.urlsafe_b64encode(b"short").decode()])
def test_bad_keys_fail_before_any_job(spark, people, bad):
    with pytest.raises(InvalidKey):
        protect.encrypt_columns(people, bad, ["email"])


def test_non_string_column_fails_before_any_job(spark, people):
    with pytest.raises(TypeError):
        protect.encrypt_columns(people, new_key(), ["id"])


def test_key_never_in_plan(spark, people):
    key = new_key()
    raw = base64.urlsafe_b64decode(key)
    sealed = protect.encrypt_columns(people, key, ["email"])
    plan = sealed._jdf.queryExecution().toString()
    for fragment in (key, raw.hex().upper(), raw[16:].hex().upper(), raw[:16].hex().upper()):
        assert fragment not in plan.upper()


def test_decrypt_by_prefix_keeps_ids_and_drops_the_rest(spark, people):
    key = new_key()
    df = people.select("id", F.col("email").alias("secret_email"), F.col("note").alias("Secret_note"), "segment")
    sealed = protect.encrypt_columns(df, key, ["secret_email"])
    out = protect.decrypt_by_prefix(sealed, key, "secret_", keep=["id"])
    assert out.columns == ["id", "secret_email"]
    assert sorted(out.collect()) == sorted(people.select("id", F.col("email").alias("secret_email")).collect())
