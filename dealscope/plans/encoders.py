"""Jobs that encode categories, managers and clients."""

from __future__ import annotations

from pyspark.ml.feature import StringIndexerModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dealscope.operators import encoders as E
from dealscope.operators import features as FT
from dealscope.operators.ordering import global_rank
from dealscope.session import job_dir
from dealscope.sources.tables import reviews


def manager_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sorted numbering of account managers, saved and reloaded before use.

    The fitted indexer is written to the work folder and the numbering is
    produced by the reloaded copy.  It is fitted with ``handleInvalid='error'``,
    so applying it to a manager it has not seen raises instead of inventing a code.
    """
    df = reviews(spark, data_dir).select("manager")
    model = E.manager_indexer(df).fit(df)
    path = job_dir(spark, data_dir, "manager_index", "indexer")
    model.write().overwrite().save(path)
    reloaded = StringIndexerModel.load(path)
    managers = df.where(F.col("manager").isNotNull()).distinct()
    return reloaded.transform(managers).select(
        "manager", F.col("manager_index").cast("int").alias("manager_index"))


MANAGER_INDEX_SQL = """
SELECT manager, CAST(row_number() OVER (ORDER BY manager) - 1 AS INTEGER)
FROM (SELECT DISTINCT manager FROM deal_reviews WHERE manager IS NOT NULL)"""


def manager_one_hot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Size and hot position of each row's manager indicator vector."""
    df = reviews(spark, data_dir).select("row_id", "manager")
    encoded, levels = E.manager_one_hot(df)
    index = F.col("manager_index")
    return encoded.select("row_id", F.lit(levels).cast("int").alias("levels"),
                          F.when(index < levels, index.cast("int")).alias("hot_position"))


MANAGER_ONE_HOT_SQL = """
WITH v AS (SELECT manager, CAST(row_number() OVER (ORDER BY manager) - 1 AS INTEGER) AS i
           FROM (SELECT DISTINCT manager FROM deal_reviews WHERE manager IS NOT NULL))
SELECT r.row_id, CAST((SELECT count(*) FROM v) AS INTEGER), v.i
FROM deal_reviews r LEFT JOIN v ON r.manager = v.manager"""


def categorical_frame(df: DataFrame) -> DataFrame:
    """The seven categorical feature columns of each review (row_id kept)."""
    return FT.derive_features(df, with_client=False).select("row_id", *FT.CATEGORICAL_COLUMNS)


def one_hot_auto(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per row and categorical column: vocabulary width and the value's hot position."""
    cats = categorical_frame(reviews(spark, data_dir))
    return E.hot_positions(cats, FT.CATEGORICAL_COLUMNS, E.level_positions(cats, FT.CATEGORICAL_COLUMNS))


def _one_hot_sql() -> str:
    derived = {
        "category": "category",
        "deal_type": "deal_type",
        "area": "coalesce(area, 'Null')",
        "risk": "coalesce(risk, 'in_progress')",
        "unit": "string_split(replace(business_unit, ' ', ''), '-')[1]",
        "sub_unit": "string_split(replace(business_unit, ' ', ''), '-')[2]",
        "city": ("regexp_replace(split_part(sales_unit, '(', 1), "
                 "'[\\t\\n\\x0B\\f\\r\\x1C-\\x1F \\x{85}\\x{A0}\\x{1680}\\x{2000}-\\x{200A}"
                 "\\x{2028}\\x{2029}\\x{202F}\\x{205F}\\x{3000}]+$', '')"),
    }
    select = ", ".join(f"{e} AS {c}" for c, e in derived.items())
    parts = []
    for c in derived:
        parts.append(f"""
SELECT d.row_id, '{c}' AS source_column,
       CAST((SELECT count(DISTINCT {c}) FROM d) AS INTEGER) AS width,
       CAST(v.i AS INTEGER) AS value_position
FROM d LEFT JOIN (SELECT {c} AS val, row_number() OVER (ORDER BY {c}) - 1 AS i
                  FROM (SELECT DISTINCT {c} FROM d WHERE {c} IS NOT NULL)) v ON d.{c} = v.val""")
    return f"WITH d AS (SELECT row_id, {select} FROM deal_reviews)" + " UNION ALL ".join(parts)


ONE_HOT_AUTO_SQL = _one_hot_sql()


def client_first_seen_code(spark: SparkSession, data_dir: str) -> DataFrame:
    """Client codes numbered from 1 in order of first appearance."""
    return E.client_codes(reviews(spark, data_dir).select("row_id", "client_tax_id"))


CLIENT_FIRST_SEEN_CODE_SQL = """
SELECT client_tax_id, row_number() OVER (ORDER BY first_row_id) AS code, first_row_id
FROM (SELECT client_tax_id, min(row_id) AS first_row_id FROM deal_reviews GROUP BY client_tax_id)"""


def client_code_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each review row's client code."""
    df = reviews(spark, data_dir).select("row_id", "client_tax_id")
    return E.attach_client_codes(df, E.client_codes(df)).select("row_id", "client_code")


CLIENT_CODE_LOOKUP_SQL = f"""
WITH c AS ({CLIENT_FIRST_SEEN_CODE_SQL})
SELECT r.row_id, c.code FROM deal_reviews r
JOIN c ON r.client_tax_id IS NOT DISTINCT FROM c.client_tax_id"""


def client_bits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each row's client code as binary digits, wide enough for every client."""
    df = reviews(spark, data_dir).select("row_id", "client_tax_id")
    codes = E.client_codes(df).checkpoint(eager=True)
    max_code = codes.agg(F.max("code")).first()[0] or 0
    width = E.code_width(max_code)
    return (E.attach_client_codes(df, codes)
            .select("row_id", "client_code", E.code_bits("client_code", width).alias("bits")))


def dense_row_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keys 0..n-1 in row_id order, for matching replies to rows."""
    df = reviews(spark, data_dir).select("row_id")
    return global_rank(df, ["row_id"], "key", start=0).select("row_id", "key")


DENSE_ROW_KEY_SQL = "SELECT row_id, row_number() OVER (ORDER BY row_id) - 1 AS key FROM deal_reviews"


def managers_per_deal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct non-null managers per deal."""
    return reviews(spark, data_dir).groupBy("deal_id").agg(
        F.count_distinct("manager").alias("managers"))


MANAGERS_PER_DEAL_SQL = """
SELECT deal_id, count(DISTINCT manager) AS managers FROM deal_reviews GROUP BY deal_id"""


def shared_deal_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """1 on every row of a deal handled by more than one manager."""
    df = reviews(spark, data_dir).select("row_id", "deal_id", "manager")
    return FT.with_shared_flag(df).select("row_id", "deal_id", "is_shared")


SHARED_DEAL_FLAG_SQL = """
SELECT row_id, deal_id,
  CASE WHEN count(DISTINCT manager) OVER (PARTITION BY deal_id) > 1 THEN 1 ELSE 0 END
FROM deal_reviews"""


def distinct_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct deals and distinct clients (null counted once)."""
    return reviews(spark, data_dir).agg(
        F.count_distinct("deal_id").alias("deals"),
        (F.count_distinct("client_tax_id")
         + F.max(F.col("client_tax_id").isNull().cast("long"))).alias("clients"))


DISTINCT_KEYS_SQL = """
SELECT count(DISTINCT deal_id) AS deals,
       count(DISTINCT client_tax_id) + max(CASE WHEN client_tax_id IS NULL THEN 1 ELSE 0 END)
FROM deal_reviews"""
