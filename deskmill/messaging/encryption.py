"""Encrypt text columns with AES-GCM, using one key per owner, such as the sender or the tenant.

``key_index`` identifies each row's owner. Rows with a null ``key_index`` are left unchanged.
"""

from __future__ import annotations

import secrets
from collections.abc import Callable, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from deskmill.operators.joins import salted_lookup
from deskmill.sources.tables import read_or_empty

KEY_SCHEMA = "key_index bigint, secret_key binary"
KEY_BYTES = 32


def get_or_create_keys(df: DataFrame, key_table_path: str) -> DataFrame:
    """Append a random key for each owner without one and return the key table. Not safe for concurrent writers.

    Keys are generated by the operating system because Spark's random functions are predictable. They are only
    used after being read back from the table, so a task retry cannot leave data encrypted with a lost key.
    """

    def generate_keys(owner_ids: pa.Array) -> pa.Array:
        return pa.array(
            [secrets.token_bytes(KEY_BYTES) for _ in range(len(owner_ids))], pa.binary()
        )

    spark = df.sparkSession
    owners = df.select("key_index").dropna().distinct()
    owners_without_keys = owners.join(
        read_or_empty(spark, key_table_path, KEY_SCHEMA), "key_index", "left_anti"
    )
    generate_keys_udf = F.arrow_udf(generate_keys, "binary").asNondeterministic()
    owners_without_keys.withColumn(
        "secret_key", generate_keys_udf("key_index")
    ).write.mode("append").parquet(key_table_path)
    return read_or_empty(spark, key_table_path, KEY_SCHEMA)


def encrypt_columns(
    df: DataFrame, id_col: str, columns: Sequence[str], keys: DataFrame
) -> DataFrame:
    """Replace the values in ``columns`` with their Base64-encoded ciphertext."""

    def encrypt(plaintext: Column, key: Column) -> Column:
        return F.replace(
            F.base64(F.aes_encrypt(plaintext.cast("binary"), key)), F.lit("\r\n")
        )

    return _transform_with_keys(df, id_col, columns, keys, encrypt)


def decrypt_columns(
    df: DataFrame, id_col: str, columns: Sequence[str], keys: DataFrame
) -> DataFrame:
    """Decrypt the output of `encrypt_columns`. Values that were altered or encrypted with another key become null."""

    def decrypt(ciphertext: Column, key: Column) -> Column:
        return F.try_aes_decrypt(F.unbase64(ciphertext), key).cast("string")

    return _transform_with_keys(df, id_col, columns, keys, decrypt)


def _transform_with_keys(
    df: DataFrame,
    id_col: str,
    columns: Sequence[str],
    keys: DataFrame,
    transform: Callable[[Column, Column], Column],
) -> DataFrame:
    missing_key_error = F.raise_error(
        F.format_string("there is no key for owner %s", "key_index")
    )
    transformed_columns = {
        name: F.when(F.col("key_index").isNull(), F.col(name))
        .when(F.col("secret_key").isNull(), missing_key_error)
        .otherwise(transform(F.col(name), F.col("secret_key")))
        for name in columns
    }
    return (
        salted_lookup(df, keys, ["key_index"], id_col)
        .withColumns(transformed_columns)
        .drop("secret_key")
    )
