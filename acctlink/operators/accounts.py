"""Account-level data-quality reports over typed registrations.

Vertex ids (``short_id``) that carry several accounts turn into self-loops or
merged edges in the similarity graph; accounts registered under several
vertex ids are never paired with each other. Both are worth reviewing before
clustering.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def shared_short_ids(clean: DataFrame) -> DataFrame:
    """Vertex ids with two or more distinct account ids, listed in byte order.

    Distinct ``(short_id, account_id)`` pairs are formed first (a combining
    aggregate), so the per-id list holds each account once.
    """
    pairs = clean.select("short_id", "account_id").distinct()
    return (pairs.groupBy("short_id")
            .agg(F.count(F.lit(1)).cast("bigint").alias("n_accounts"),
                 F.sort_array(F.collect_list("account_id")).alias("account_ids"))
            .where(F.col("n_accounts") >= 2))


def reregistered_accounts(clean: DataFrame) -> DataFrame:
    """Accounts registered under two or more vertex ids, with first and last
    registration time (nulls ignored)."""
    per_id = (clean.groupBy("account_id", "short_id")
              .agg(F.min("reg_time").alias("lo"), F.max("reg_time").alias("hi")))
    return (per_id.groupBy("account_id")
            .agg(F.count(F.lit(1)).cast("bigint").alias("n_short_ids"),
                 F.min("lo").cast("bigint").alias("first_reg_time"),
                 F.max("hi").cast("bigint").alias("last_reg_time"))
            .where(F.col("n_short_ids") >= 2))


CONTROLS_AND_SPACE = "".join(map(chr, range(0x21)))


@F.pandas_udf(T.StringType())
def _composed(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
    """Accented letters as one character each (NFC)."""
    for text in texts:
        yield text.map(lambda t: unicodedata.normalize("NFC", t), na_action="ignore")


def nickname_series(regs: DataFrame) -> DataFrame:
    """Nicknames that differ only in a closing number, used by several accounts.

    Case, accents written in two ways and surrounding spaces make no difference. Returns
    per ``stem`` (the text before the number) with two or more nicknames and accounts
    their numbers and the first and last registration time. Nicknames without a number, or
    with nothing before it, belong to no series.

    Only distinct texts outside ASCII pass through Python; a stem that many rows
    share is counted over partial groups.
    """
    rows = (regs.select(F.lower("nickname").alias("raw"), "account_id", "reg_time").where(F.col("raw").rlike("[0-9]"))
            .groupBy("raw", "account_id").agg(F.min("reg_time").alias("lo"), F.max("reg_time").alias("hi")))
    plain = F.octet_length("raw") == F.length("raw")
    named = rows.where(plain).withColumn("text", F.col("raw")).unionByName(rows.where(~plain).withColumn("text", _composed("raw")))
    named = named.withColumn("nickname", F.btrim("text", F.lit(CONTROLS_AND_SPACE)))
    stems = named.withColumn("stem", F.rtrim("nickname", F.lit("0123456789"))).where("stem != '' and stem != nickname")
    return (stems.groupBy("stem")
            .agg(F.count_distinct("account_id").alias("n_accounts"), F.count_distinct("nickname").alias("n_nicknames"),
                 F.min("lo").cast("bigint").alias("first_reg_time"), F.max("hi").cast("bigint").alias("last_reg_time"))
            .where("n_accounts > 1 and n_nicknames > 1"))


SHARED_SHORT_IDS_SQL = """
SELECT short_id, count(*) AS n_accounts, list_sort(list(account_id)) AS account_ids
FROM (SELECT DISTINCT short_id, coalesce(account_id, '') AS account_id FROM registrations)
GROUP BY short_id HAVING count(*) >= 2
"""

REREGISTERED_ACCOUNTS_SQL = """
SELECT account_id, count(DISTINCT short_id) AS n_short_ids,
       CAST(min(reg_time) AS BIGINT) AS first_reg_time,
       CAST(max(reg_time) AS BIGINT) AS last_reg_time
FROM (SELECT coalesce(account_id, '') AS account_id, short_id, reg_time FROM registrations)
GROUP BY account_id HAVING count(DISTINCT short_id) >= 2
"""

NICKNAME_SERIES_SQL = r"""
WITH n AS (
  SELECT trim(nfc_normalize(lower(nickname)), (SELECT string_agg(chr(i::INTEGER), '') FROM range(1, 33) t(i))) AS nickname,
         account_id, reg_time
  FROM registrations
), s AS (SELECT *, regexp_replace(nickname, '[0-9]+$', '') AS stem FROM n)
SELECT stem, count(DISTINCT account_id) AS n_accounts, count(DISTINCT nickname) AS n_nicknames,
       CAST(min(reg_time) AS BIGINT) AS first_reg_time, CAST(max(reg_time) AS BIGINT) AS last_reg_time
FROM s WHERE stem <> '' AND stem <> nickname
GROUP BY stem HAVING count(DISTINCT account_id) > 1 AND count(DISTINCT nickname) > 1
"""
