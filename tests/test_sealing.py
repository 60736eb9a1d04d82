"""Tests for column encryption. All passwords and secrets here are dummy values."""

from tests.support import (
    assert_rows,
    collect_by_key,
    get_executed_plan,
    settings,
    sql,
    collect_tuples,
)
from vaultloom.operators import sealing
from vaultloom.queries import exchange

TEXTS = [(1, "same", "same"), (2, "", None), (3, "é🌱", "x" * 5_000)]
SCHEMA = "id int, a string, b string"
COLUMNS = ["a", "b"]


def encrypt_sample_rows(spark, password="right"):
    return collect_tuples(
        sealing.encrypt_columns(spark.createDataFrame(TEXTS, SCHEMA), COLUMNS, password)
    )


def decrypt_rows(spark, rows, password="right"):
    return sealing.decrypt_columns(
        spark.createDataFrame(rows, SCHEMA), COLUMNS, password
    )


def test_values_decrypt_only_with_correct_password(spark):
    rows = encrypt_sample_rows(spark)
    assert_rows(decrypt_rows(spark, rows), TEXTS)
    assert_rows(
        decrypt_rows(spark, rows, "wrong"), [(key, None, None) for key, *_ in TEXTS]
    )

    ciphertexts = [value for row in sorted(rows) for value in row[1:] if value]
    assert [len(value) for value in ciphertexts] == [
        2 * (44 + size) for size in (4, 4, 0, 6, 5_000)
    ]
    assert len({value[:56] for value in ciphertexts}) == len(ciphertexts)
    assert all(value == value.lower() for value in ciphertexts)


def test_corrupted_ciphertext_decrypts_to_null(spark):
    ciphertext = sorted(encrypt_sample_rows(spark))[0][1]
    tampered = ciphertext[:-1] + ("0" if ciphertext[-1] != "0" else "1")
    corrupted_values = [
        tampered,
        ciphertext[:-1],
        ciphertext[:-2],
        ciphertext[:60],
        "z" * len(ciphertext),
        ciphertext + "\n",
        "",
    ]
    rows = [
        (key, corrupted, ciphertext.upper())
        for key, corrupted in enumerate(corrupted_values)
    ]
    assert_rows(decrypt_rows(spark, rows), [(key, None, "same") for key, *_ in rows])


def test_query_plan_does_not_expose_passwords_or_keys(spark):
    encrypted_df = spark.createDataFrame(
        encrypt_sample_rows(spark, "old-secret"), SCHEMA
    )
    plan = get_executed_plan(
        sealing.change_password(encrypted_df, COLUMNS, "old-secret", "new-secret")
    )
    assert "-secret" not in plan and "0x" not in plan.replace("0x,", "").replace(
        "0x)", ""
    )


def test_no_shuffle_or_sort_after_key_derivation(spark):
    encrypted_df = spark.createDataFrame(encrypt_sample_rows(spark), SCHEMA)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        for result_df in (
            sealing.decrypt_columns(encrypted_df, COLUMNS, "right"),
            sealing.change_password(encrypted_df, COLUMNS, "right", "new"),
        ):
            downstream_plan, upstream_plan = get_executed_plan(result_df).split(
                "ArrowEvalPython"
            )
            assert "Exchange" not in downstream_plan and "Sort" not in downstream_plan
            assert "aesDecrypt" in downstream_plan and "aes" not in upstream_plan


def test_task_records_encryption_round_trip(spark, small_data):
    encrypted_df = exchange.encrypt_columns(spark, small_data)
    assert_rows(
        sealing.decrypt_columns(
            encrypted_df, ["content", "url"], exchange.EXAMPLE_PASSWORD
        ),
        collect_tuples(
            sql(small_data, "SELECT id, parent_id, content, url FROM task_details")
        ),
    )


def test_change_password_updates_only_decryptable_profiles(spark, medium_data):
    stored = collect_by_key(
        sql(medium_data, "SELECT profile_id, api, vault FROM sealed_settings")
    )
    decrypted = collect_by_key(exchange.decrypt_columns(spark, medium_data))
    decryptable = {
        key: (api, vault)
        for key, (api, vault, is_decrypted) in decrypted.items()
        if is_decrypted
    }
    assert len(stored) / 2 < len(decryptable) < len(stored)

    result_df = exchange.change_password(spark, medium_data)
    changed_df, unchanged_df = (
        result_df.filter(predicate).drop("changed")
        for predicate in ("changed", "NOT changed")
    )
    assert collect_by_key(unchanged_df) == {
        key: row for key, row in stored.items() if key not in decryptable
    }

    def decrypt_changed(password):
        return collect_by_key(
            sealing.decrypt_columns(changed_df, ["api", "vault"], password)
        )

    assert decrypt_changed(exchange.EXAMPLE_NEW_PASSWORD) == decryptable
    assert set(decrypt_changed(exchange.EXAMPLE_PASSWORD).values()) == {(None, None)}
