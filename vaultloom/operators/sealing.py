"""Password-based, authenticated encryption of table columns.

An encrypted value is the hex encoding of a 16-byte salt, a 12-byte nonce, the AES-256-GCM
ciphertext and its 16-byte tag. The key is derived from the password and salt with
PBKDF2-HMAC-SHA256, which is deliberately slow, so each task derives it once per salt rather than
per value. The cipher itself runs in the JVM.

Passwords and keys are never literals, so they do not appear in query plans or event logs. Keys are
derived after the last shuffle and sort, so neither keys nor plaintext are written to disk.
"""

import hashlib
import os
from collections.abc import Collection, Iterator, Sequence
from functools import lru_cache, partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aes_encrypt,
    array,
    array_compact,
    arrow_udf,
    col,
    concat,
    length,
    lit,
    lower,
    rlike,
    size,
    spark_partition_id,
    substr,
    substring,
    try_aes_decrypt,
    try_validate_utf8,
    unhex,
    when,
)

from vaultloom.functions import ColumnLike
from vaultloom.operators.keyed import repartition_across_cores

SALT_BYTES = 16
NONCE_BYTES = 12
TAG_BYTES = 16
KEY_BYTES = 32
ITERATIONS = 100_000

_KEY_CACHE_SIZE = 4_096


def derive_key(password: str, salt: bytes) -> bytes:
    """Derive the AES key from a password and a salt."""
    return hashlib.pbkdf2_hmac("sha256", password.encode(), salt, ITERATIONS, KEY_BYTES)


def _generate_salt_and_key(password: str) -> bytes:
    """Return a random salt concatenated with its derived key."""
    salt = os.urandom(SALT_BYTES)
    return salt + derive_key(password, salt)


def _encrypt_value(plaintext: ColumnLike, secret: str) -> Column:
    salt = substring(secret, 1, SALT_BYTES)
    key = substring(secret, SALT_BYTES + 1, KEY_BYTES)
    return lower(F.hex(concat(salt, aes_encrypt(plaintext, key))))


def encrypt_columns(df: DataFrame, columns: Sequence[str], password: str) -> DataFrame:
    """Encrypt the given columns, preserving nulls.

    Each task generates its own salt, which keeps the number of values per key far below the safe
    limit for random nonces. The output is nondeterministic, so write the result only once.
    """

    @arrow_udf("binary")
    def generate_secret(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        secret = _generate_salt_and_key(password)
        for batch in batches:
            yield pa.repeat(secret, len(batch))

    with_key = df.withColumn("_secret", generate_secret.asNondeterministic()(lit(True)))
    return with_key.withColumns(
        {name: _encrypt_value(name, "_secret") for name in columns}
    ).drop("_secret")


def _extract_salt(column: str) -> Column:
    """Return the salt of an encrypted value, or null if the value is malformed."""
    min_length = 2 * (SALT_BYTES + NONCE_BYTES + TAG_BYTES)
    is_hex = rlike(column, lit(rf"\A\p{{XDigit}}{{{min_length},}}+\z"))
    return when(
        is_hex & (length(column) % 2 == 0), unhex(substring(column, 1, 2 * SALT_BYTES))
    )


def _with_keys(
    df: DataFrame,
    columns: Sequence[str],
    password: str,
    new_password: str | None = None,
) -> DataFrame:
    """Add ``_keys``: each column's ``old`` key, and a ``fresh`` salt and key for a new password.

    Only encrypted values are shuffled and sorted. Rows are partitioned by their salts and their
    input partition, so a salt shared by most rows does not cause skew.
    """

    @arrow_udf("old array<binary>, fresh binary")
    def derive_keys(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        get_key = lru_cache(_KEY_CACHE_SIZE)(partial(derive_key, password))
        new_secret = (
            None if new_password is None else _generate_salt_and_key(new_password)
        )
        for batch in batches:
            old_keys = [
                [salt and get_key(salt) for salt in salts]
                for salts in batch.to_pylist()
            ]
            fields = pa.array(old_keys, pa.list_(pa.binary())), pa.array(
                [new_secret] * len(old_keys), pa.binary()
            )
            yield pa.StructArray.from_arrays(fields, ["old", "fresh"])

    partition_cols = {
        "_salts": array(*map(_extract_salt, columns)),
        "_origin": spark_partition_id(),
    }
    partitioned = repartition_across_cores(
        df.withColumns(partition_cols), *partition_cols
    ).sortWithinPartitions("_salts")
    return partitioned.withColumn(
        "_keys", derive_keys.asNondeterministic()("_salts")
    ).drop(*partition_cols)


def _decrypt_expressions(columns: Sequence[str]) -> dict[str, Column]:
    def decrypt(name: str, key: Column) -> Column:
        payload = unhex(substr(name, lit(2 * SALT_BYTES + 1)))
        return try_validate_utf8(try_aes_decrypt(payload, key).cast("string"))

    return {
        name: decrypt(name, col("_keys.old")[index])
        for index, name in enumerate(columns)
    }


def decrypt_columns(df: DataFrame, columns: Sequence[str], password: str) -> DataFrame:
    """Decrypt the given columns. A corrupt value or a wrong password yields null."""
    return (
        _with_keys(df, columns, password)
        .withColumns(_decrypt_expressions(columns))
        .drop("_keys")
    )


def all_not_null(columns: Collection[ColumnLike]) -> Column:
    """Return a condition that is true when all the columns are non-null."""
    return size(array_compact(array(*columns))) == len(columns)


def change_password(
    df: DataFrame, columns: Sequence[str], old_password: str, new_password: str
) -> DataFrame:
    """Re-encrypt the columns with a new password and add a ``changed`` flag.

    A row changes only if all the given columns decrypt, so no row ends up mixing two passwords.
    """
    decrypted = _decrypt_expressions(columns)
    reencrypted = {
        name: when(col("changed"), _encrypt_value(text, "_keys.fresh")).otherwise(
            col(name)
        )
        for name, text in decrypted.items()
    }
    return (
        _with_keys(df, columns, old_password, new_password)
        .withColumn("changed", all_not_null(decrypted.values()))
        .withColumns(reencrypted)
        .drop("_keys")
    )
